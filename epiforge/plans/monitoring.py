"""Feed hygiene: place resolution reports, rejected rows, duplicates, member inventory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiforge.functions import is_csv_member, parse_count, parse_iso_date
from epiforge.operators.repeats import count_repeated
from epiforge.operators.resolve import country_ids_by_code, resolve_places
from epiforge.plans.context import Inputs
from epiforge.plans.feeds import FEEDS, FeedSpec, member_filter, raw_places
from epiforge.session import bounded_broadcast, materialize
from epiforge.sources.store import TableStore

# Every table whose place texts are resolved: (table, place column).
PLACE_SOURCES = (
    ("covid_daily", "country_region"),
    ("h1n1_reports", "country"),
    ("sars_reports", "country"),
    ("mpox_reports", "location"),
    ("covid_summary", "country"),
)
FEED_TABLES = ("covid_daily", "h1n1_reports", "sars_reports", "mpox_reports", "covid_summary")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolve_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw place text of the feeds with its ISO3 code (NULL when unresolved)."""
    inputs = Inputs(spark, data_dir)
    places = _union([
        inputs.table(t).select(F.col(c).alias("place")).distinct() for t, c in PLACE_SOURCES
    ])
    return resolve_places(places, inputs.table("name_aliases"), alias_bound=inputs.bounds["name_aliases"])


def _feed_rows_by_place(inputs: Inputs, spec: FeedSpec) -> DataFrame:
    """Raw row counts per exact place text of one feed (read members only)."""
    raw = inputs.table(spec.table).filter(member_filter(spec))
    return raw.groupBy(F.col(spec.place_col).alias("place")).agg(F.count(F.lit(1)).alias("rows"))


def unresolved_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw place texts whose rows are lost: no code, or a code that names no country."""
    inputs = Inputs(spark, data_dir)
    known = bounded_broadcast(
        country_ids_by_code(inputs.dims["country"]).select("iso_code").withColumn("_known", F.lit(True)),
        inputs.bounds["country_payload"],
    )
    parts = []
    for spec in FEEDS:
        counts = _feed_rows_by_place(inputs, spec)
        codes = resolve_places(counts.select("place"), inputs.table("name_aliases"),
                               alias_bound=inputs.bounds["name_aliases"])
        lost = counts.join(codes, counts["place"].eqNullSafe(codes["place"]), "left").drop(codes["place"])
        lost = lost.join(known, "iso_code", "left").filter(F.col("_known").isNull())
        parts.append(lost.select(F.lit(spec.feed).alias("feed"), "place", "iso_code", F.col("rows").cast("bigint")))
    return _union(parts)


REJECT_REASONS = ("excluded_member", "bad_date", "unresolved_place", "unknown_country", "missing_measure")


def resolved_places(inputs: Inputs) -> DataFrame:
    """Place texts of all feeds that have a code: ``_place, _code`` and ``_id``, the country's id if the code names one.

    One row per spelling, counted before it is broadcast, so that raw feed rows are joined where they are read.
    """
    codes = resolve_places(raw_places(inputs, FEEDS), inputs.table("name_aliases"), alias_bound=inputs.bounds["name_aliases"])
    known = codes.where("iso_code IS NOT NULL").join(country_ids_by_code(inputs.dims["country"]), "iso_code", "left")
    return bounded_broadcast(materialize(known.select(F.col("place").alias("_place"), F.col("iso_code").alias("_code"), F.col("id_country").alias("_id"))))


def _reasons(inputs: Inputs, spec: FeedSpec, places: DataFrame) -> DataFrame:
    """Every raw row of one feed with the first reason it is dropped (NULL when kept)."""
    raw = inputs.table(spec.table)
    date = parse_iso_date(spec.date_col)
    measures_ok = F.lit(True)
    for _, src in spec.measures:
        measures_ok = measures_ok & parse_count(src).isNotNull()
    placed = raw.join(places, raw[spec.place_col] == places["_place"], "left")
    member_ok = member_filter(spec)
    reason: Column = (
        F.when(~member_ok, "excluded_member")
        .when(date.isNull(), "bad_date")
        .when(F.col("_code").isNull(), "unresolved_place")
        .when(F.col("_id").isNull(), "unknown_country")
        .when(~measures_ok, "missing_measure")
    )
    return placed.withColumn("reason", reason).drop("_place", "_code", "_id")


def feed_rejects_report(spark: SparkSession, data_dir: str, quarantine: bool = True) -> DataFrame:
    """Raw rows the fact load drops, counted per feed and first failing reason.

    The rejected rows themselves, with feed and reason, are written to a
    quarantine table (one folder per feed, raw columns kept as text).
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark)
    places = resolved_places(inputs)
    parts = []
    for spec in FEEDS:
        rejected = _reasons(inputs, spec, places).filter(F.col("reason").isNotNull())
        if quarantine:
            rejected = store.replace(
                f"quarantine_{spec.feed}", rejected.withColumn("feed", F.lit(spec.feed))
            )
        parts.append(rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(spec.feed).alias("feed"), "reason", "rows"))
    return _union(parts)


def duplicate_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed table: values occurring more than once and the extra copies.

    Nulls compare equal. Whole rows are only grouped where a hash of the row
    occurs more than once, so memory doesn't hold every distinct row.
    """
    inputs = Inputs(spark, data_dir)
    parts = []
    for table in FEED_TABLES:
        parts.append(count_repeated(inputs.table(table)).agg(
            F.count(F.lit(1)).alias("groups"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("extra_rows")
        ).select(F.lit(table).alias("feed"), F.col("groups").cast("bigint"), F.col("extra_rows").cast("bigint")))
    return _union(parts)


def landed_member_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed members with row counts and whether the fact load reads them."""
    inputs = Inputs(spark, data_dir)
    parts = [
        inputs.table(table).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(feed).alias("feed"), "source_file", F.col("rows").cast("bigint"),
                is_csv_member("source_file").alias("included"))
        for feed, table in (("covid", "covid_daily"), ("covid_summary", "covid_summary"))
    ]
    return _union(parts)


def approx_distinct_places(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct raw place spellings per feed and month (HyperLogLog++ sketches).

    The sketches merge map-side, so a month with a huge number of rows costs
    one small state per task, never a shuffle of the texts.
    """
    inputs = Inputs(spark, data_dir)
    parts = []
    for spec in FEEDS:
        raw = inputs.table(spec.table).select(
            F.trunc(parse_iso_date(spec.date_col), "month").alias("month"), F.col(spec.place_col).alias("place")
        ).filter(F.col("month").isNotNull())
        parts.append(raw.groupBy("month").agg(F.approx_count_distinct("place", rsd).alias("places"))
                     .select(F.lit(spec.feed).alias("feed"), "month", F.col("places").cast("bigint")))
    return _union(parts)


def place_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolved normalised place spellings grouped into clusters of near-identical names.

    Texts: distinct normalised place texts (white space stripped, lower-cased)
    that are non-empty and resolve to no code. Two texts link when their edit
    distance is at most 2; clusters are the connected components.
    """
    from epiforge.functions import normalize_name
    from epiforge.operators.clusters import near_duplicate_components

    codes = resolve_place_names(spark, data_dir)
    unresolved = codes.filter(F.col("iso_code").isNull()).select(normalize_name("place").alias("text")).filter(
        F.col("text").isNotNull() & (F.col("text") != "")
    )
    comps = near_duplicate_components(unresolved)
    return comps.select(F.col("text").alias("place"), "cluster", "cluster_size")
