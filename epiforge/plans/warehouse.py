"""Warehouse loads: facts numbered from the four feeds, dimension reloads, full refresh.

Tables are written through :class:`~epiforge.sources.store.TableStore`: each
load stages a new immutable version and only then makes it current, so a
failed feed or a stopped job never leaves a half-replaced table, and a
rerun over the same inputs writes identical rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiforge import __version__
from epiforge.functions import to_json_record
from epiforge.operators.ids import assign_ids
from epiforge.plans.context import SEED_TABLES, Inputs
from epiforge.plans.dimensions import require_countries
from epiforge.operators.rollup import sum_measures
from epiforge.plans.feeds import ALL_MEASURES, FEEDS, FeedSpec, clean_feed, countries_of, country_totals
from epiforge.plans.landed_totals import landed_place_totals
from epiforge.session import new_run_id
from epiforge.sources.files import files_state
from epiforge.sources.store import TableStore

log = logging.getLogger(__name__)

STATEMENT_COLUMNS = (
    "id_statement", "_date", "confirmed", "deaths", "recovered", "active", "total_tests",
    "id_disease", "id_country",
)

# Parents before children: the order in which tables are (re)loaded.
DIMENSION_LOAD_ORDER = ("climat_type", "continent", "region", "country", "country_climat_type")
WAREHOUSE_TABLES = ("disease",) + DIMENSION_LOAD_ORDER + ("statement",)

FACT_INPUTS = tuple(spec.table for spec in FEEDS) + SEED_TABLES

# Child table -> parent tables it refers to (foreign keys).
REFERENCES = {
    "statement": ("disease", "country"),
    "country": ("continent", "region"),
    "country_climat_type": ("country", "climat_type"),
}


def conform_facts(df: DataFrame) -> DataFrame:
    """A cleaned feed in the fact layout: all five measures as decimal(20,0), missing ones NULL."""
    return df.select(
        "_date",
        *[
            (F.col(m) if m in df.columns else F.lit(None)).cast("decimal(20,0)").alias(m)
            for m in ALL_MEASURES
        ],
        F.col("id_disease").cast("int"),
        F.col("id_country").cast("int"),
    )


def facts_frame(inputs: Inputs) -> DataFrame:
    """The facts without their ids, as reports read them."""
    return statements_frame(inputs).drop("id_statement")


def number_facts(facts: DataFrame, start: int = 1) -> DataFrame:
    """Give facts ids 1, 2, ... in ascending (id_disease, _date, id_country).

    Counted per (disease, day) - a small table - and numbered inside each
    group, so no task ever holds more than one day of one disease.
    """
    numbered = assign_ids(
        facts, ["id_disease", "_date", "id_country"], "id_statement",
        start=start, group_cols=["id_disease", "_date"],
    )
    return numbered.select(*STATEMENT_COLUMNS)


def statements_frame(inputs: Inputs) -> DataFrame:
    """The fact table as a load would write it, built once for each state of the input files.

    The first reader writes it to the shared folder under a name that the input files determine; later readers,
    in this session or another, scan that table. Request-log jobs write elsewhere, so it never holds their changes.
    """
    store = TableStore(inputs.spark)
    name = f"facts-{__version__}-{files_state(inputs.spark, inputs.data_dir, FACT_INPUTS)}"
    if store.exists(name):
        return store.read(name)
    return store.replace(name, number_facts(conform_facts(country_totals(inputs, FEEDS, landed_place_totals(inputs)))))


# --------------------------------------------------------------------------- loads


def stage_feeds(inputs: Inputs, store: TableStore) -> tuple[list[DataFrame], list[tuple]]:
    """Clean and stage each feed on its own; a failing feed is reported, not fatal."""
    staged, status = [], []
    for spec in FEEDS:
        try:
            frame = store.replace(f"staging_{spec.feed}", conform_facts(clean_feed(inputs, spec)))
            staged.append(frame)
            status.append((spec.feed, "loaded", frame.count(), None))
        except Exception as exc:  # one bad feed must not stop the others
            log.warning("feed %s failed: %s", spec.feed, exc)
            status.append((spec.feed, "failed", 0, str(exc)))
    return staged, status


def load_statements_into(inputs: Inputs, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Replace the statement table with the staged feeds; returns (table, per-feed status)."""
    staged, status = stage_feeds(inputs, store)
    spark = inputs.spark
    status_df = spark.createDataFrame(
        status, "feed string, status string, row_count bigint, error string"
    )
    store.write("load_status", status_df.coalesce(1))
    if not staged:
        raise RuntimeError("no feed could be staged; the statement table is left unchanged")
    facts = staged[0]
    for part in staged[1:]:
        facts = facts.unionByName(part)
    table = store.replace("statement", number_facts(facts), sort_within=["id_statement"])
    return table, status_df


def load_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the fact table with the four cleaned feeds, numbered; returns the new table."""
    table, _ = load_statements_into(Inputs(spark, data_dir), TableStore(spark))
    return table


def _row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [(name, int(df.count())) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def load_dimensions_into(inputs: Inputs, store: TableStore) -> dict[str, DataFrame]:
    """Write climates, continents, regions, countries and the bridge, parents first."""
    dims = inputs.dims
    require_countries(dims["country"])
    written = {}
    for name in DIMENSION_LOAD_ORDER:
        written[name] = store.replace(name, dims[name])
    return written


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the five dimension tables and report each table's row count."""
    written = load_dimensions_into(Inputs(spark, data_dir), TableStore(spark))
    return _row_counts(spark, written)


def refresh_warehouse_into(inputs: Inputs, store: TableStore) -> dict[str, DataFrame]:
    """Rebuild all seven tables in one session: diseases, dimensions, then facts."""
    written = {"disease": store.replace("disease", inputs.dims["disease"])}
    written.update(load_dimensions_into(inputs, store))
    written["statement"], _ = load_statements_into(inputs, store)
    return written


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild from landed files; one row per table with its row count."""
    written = refresh_warehouse_into(Inputs(spark, data_dir), TableStore(spark))
    return _row_counts(spark, {t: written[t] for t in WAREHOUSE_TABLES})


def warehouse_frames(inputs: Inputs) -> dict[str, DataFrame]:
    """All seven warehouse tables as a refresh would write them (lazy, nothing written)."""
    tables = {name: inputs.dims[name] for name in ("disease",) + DIMENSION_LOAD_ORDER}
    tables["statement"] = statements_frame(inputs)
    return tables


def trace_facts_to_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact with the archive members or tables it was summed from, to audit wrong totals and late members.

    One row per fact and source: how many raw rows support it, in how many spellings of the place, and what they add up
    to. Rows are first combined per source, date and spelling, so counting these counts the spellings exactly. These sums are
    the ones that the facts are built from, so the feeds are read once.
    """
    inputs = Inputs(spark, data_dir)
    landed, sums = landed_place_totals(inputs), ["raw_rows", "confirmed", "deaths"]
    per_place = sum_measures(landed, ["feed", "source", "_date", "place"], sums)
    spelled = per_place.join(countries_of(inputs, landed), "place").withColumn("spellings", F.lit(1).cast("bigint"))
    support = sum_measures(spelled, ["feed", "source", "_date", "id_country"], [*sums, "spellings"])
    feeds = spark.createDataFrame([(spec.feed, spec.disease) for spec in FEEDS], "feed string, name string")
    diseases = feeds.join(inputs.dims["disease"], "name").groupBy("feed").agg(F.min("id_disease").alias("id_disease"))  # a row per feed
    facts = statements_frame(inputs).select("id_statement", "id_disease", "_date", "id_country")
    return support.join(F.broadcast(diseases), "feed").join(facts, ["id_disease", "_date", "id_country"]).select(
        "id_statement", "source", *(F.col(c).cast("bigint") for c in ("raw_rows", "spellings")), *(F.col(c).cast("decimal(30,0)") for c in ("confirmed", "deaths")))


# --------------------------------------------------------------------------- truncate


def cascade_closure(table: str) -> set[str]:
    """``table`` and every table that refers to it, directly or through others."""
    emptied = {table}
    changed = True
    while changed:
        changed = False
        for child, parents in REFERENCES.items():
            if child not in emptied and emptied.intersection(parents):
                emptied.add(child)
                changed = True
    return emptied


def truncate_cascade_tables(tables: dict[str, DataFrame], table: str) -> dict[str, DataFrame]:
    """Empty ``table`` and its referrers whole; the others keep their rows."""
    if table not in tables:
        raise ValueError(f"unknown warehouse table: {table}")
    emptied = cascade_closure(table)
    return {name: (df.limit(0) if name in emptied else df) for name, df in tables.items()}


def truncate_cascade(spark: SparkSession, data_dir: str, table: str = "region") -> DataFrame:
    """Empty one table and everything referring to it; report every table's row count.

    The emptied tables are written as new empty versions, so their next
    inserts number from 1 again.
    """
    inputs = Inputs(spark, data_dir)
    tables = truncate_cascade_tables(warehouse_frames(inputs), table)
    store = TableStore(spark)
    emptied = cascade_closure(table)
    for name in WAREHOUSE_TABLES:
        if name in emptied:
            store.write(name, tables[name])
    return _row_counts(spark, {name: tables[name] for name in WAREHOUSE_TABLES})


# --------------------------------------------------------------------------- reads


def preview_statements(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` facts by id (a top-k, planned as TakeOrderedAndProject)."""
    facts = statements_frame(Inputs(spark, data_dir))
    return facts.orderBy("id_statement").limit(n)


def export_statements_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every fact as one JSON record in the API's statement shape; also written as JSON lines."""
    facts = statements_frame(Inputs(spark, data_dir))
    records = facts.select(
        "id_statement",
        to_json_record(*STATEMENT_COLUMNS).alias("json"),
    )
    store = TableStore(spark)
    path = out_dir or f"{store.root}/statement_json/v={new_run_id()}"
    written = spark.read.parquet(store.write("statement_json_records", records))
    written.select("json").write.mode("errorifexists").text(path)
    return written


# --------------------------------------------------------------------------- constraints


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Not-null, unique, foreign-key and type-bound violations over the seven tables."""
    from epiforge.operators.checks import check_bounds, check_foreign_key, check_not_null, check_unique

    keys = {
        "disease": ["id_disease"], "climat_type": ["id_climat_type"], "continent": ["id_continent"],
        "region": ["id_region"], "country": ["id_country"],
        "country_climat_type": ["id_climat_type", "id_country"], "statement": ["id_statement"],
    }
    mandatory = {
        "disease": ["id_disease", "name", "is_pandemic"],
        "climat_type": ["id_climat_type", "name"],
        "continent": ["id_continent", "name"],
        "region": ["id_region", "name"],
        "country": ["id_country", "name", "iso_code", "population", "id_continent"],
        "country_climat_type": ["id_climat_type", "id_country"],
        "statement": ["id_statement", "_date", "confirmed", "deaths", "id_disease"],
    }
    lengths = {
        "disease": {"name": 50}, "continent": {"name": 50}, "region": {"name": 50},
        "country": {"name": 50, "iso_code": 5},
        "climat_type": {"name": 255, "description": 255},
    }
    decimals = {
        "country": {"pib": (18, 2)},
        "statement": {m: (20, 0) for m in ALL_MEASURES},
    }
    parts = []
    for t, df in tables.items():
        parts.append(check_not_null(df, t, keys[t], mandatory[t]))
        parts.append(check_unique(df, t, keys[t], keys[t]))
        if t in lengths or t in decimals:
            parts.append(check_bounds(df, t, keys[t], lengths.get(t, {}), decimals.get(t, {})))
    parts.append(check_unique(tables["continent"], "continent", keys["continent"], ["name"]))
    parts.append(check_unique(tables["climat_type"], "climat_type", keys["climat_type"], ["name"]))
    fks = (
        ("country", "id_continent", "continent", "id_continent"),
        ("country", "id_region", "region", "id_region"),
        ("country_climat_type", "id_country", "country", "id_country"),
        ("country_climat_type", "id_climat_type", "climat_type", "id_climat_type"),
        ("statement", "id_disease", "disease", "id_disease"),
        ("statement", "id_country", "country", "id_country"),
    )
    for child, col, parent, pk in fks:
        parts.append(check_foreign_key(tables[child], child, keys[child], col, tables[parent], pk))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint checks over all seven built tables; a correct build gives no rows."""
    return constraint_violations(warehouse_frames(Inputs(spark, data_dir)))
