"""Outbreak feeds: parse, resolve places and roll running totals up per day and country.

The four cleaners share one plan driven by a :class:`FeedSpec`:

1. scan only the needed columns (``source_file`` filter pushed to the scan);
2. parse the date and each measure cell (text -> date / bigint, junk -> NULL);
3. drop rows with a NULL date or measure;
4. pre-aggregate per (date, raw place text) - a partial aggregate on the
   map side, so a country holding a large share of the rows is combined
   before the shuffle;
5. resolve only the distinct place texts to country ids (broadcast joins
   against size-checked dimensions);
6. sum again per (date, country) and tag the disease id.

The measures are running totals: they are summed across provinces and
spellings of one day, never across days.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiforge.functions import as_of_literal, is_csv_member, parse_count, parse_date_or_default, parse_iso_date
from epiforge.operators.resolve import attach_country_id, resolve_places
from epiforge.operators.rollup import all_present, sum_measures, to_counts
from epiforge.plans.context import Inputs
from epiforge.session import bounded_broadcast, materialize
from epiforge.sources.files import read_input

ALL_MEASURES = ("confirmed", "deaths", "recovered", "active", "total_tests")
FEED_MEASURES = ALL_MEASURES[:4]  # no daily feed reports tests


@dataclass(frozen=True)
class FeedSpec:
    """How one feed maps onto the fact columns."""

    feed: str                      # short feed name used in reports
    table: str                     # landed input table
    disease: str                   # disease name in the disease dimension
    date_col: str
    place_col: str
    measures: tuple[tuple[str, str], ...]   # (fact measure, source column)
    member_col: str | None = None  # archive member column; only '.csv' members are read

    @property
    def measure_names(self) -> list[str]:
        return [m for m, _ in self.measures]


COVID = FeedSpec(
    "covid", "covid_daily", "covid", "date", "country_region",
    (("confirmed", "confirmed"), ("deaths", "deaths"), ("recovered", "recovered"), ("active", "active")),
    member_col="source_file",
)
H1N1 = FeedSpec(
    "h1n1", "h1n1_reports", "h1n1", "date", "country",
    (("confirmed", "cumulative_cases"), ("deaths", "cumulative_deaths")),
)
SARS = FeedSpec(
    "sars", "sars_reports", "sars", "date", "country",
    (("confirmed", "cumulative_cases"), ("deaths", "deaths"), ("recovered", "recovered")),
)
MPOX = FeedSpec(
    "monkeypox", "mpox_reports", "monkeypox", "date", "location",
    (("confirmed", "total_cases"), ("deaths", "total_deaths")),
)
FEEDS = (COVID, H1N1, SARS, MPOX)
FEED_BY_NAME = {s.feed: s for s in FEEDS}


def member_filter(spec: FeedSpec) -> Column:
    """Rows of archive members that the fact load reads."""
    if spec.member_col is None:
        return F.lit(True)
    return is_csv_member(spec.member_col)


def parse_feed(raw: DataFrame, spec: FeedSpec, *more: Column) -> DataFrame:
    """Raw feed rows (members already filtered) -> _date, place, parsed measures and any further columns."""
    return raw.select(
        parse_iso_date(spec.date_col).alias("_date"),
        F.col(spec.place_col).alias("place"),
        *[parse_count(src).alias(m) for m, src in spec.measures],
        *more,
    )


def place_codes(inputs: Inputs, places: DataFrame) -> DataFrame:
    """Distinct raw place text -> ISO3 code (NULL when unresolved)."""
    return resolve_places(places, inputs.table("name_aliases"), alias_bound=inputs.bounds["name_aliases"])


def place_country_ids(inputs: Inputs, places: DataFrame) -> DataFrame:
    """Distinct raw place text -> id_country, for places that reach a country."""
    return attach_country_id(
        place_codes(inputs, places), inputs.dims["country"], inputs.bounds["country_payload"]
    )


def raw_places(inputs: Inputs, feeds) -> DataFrame:
    """Distinct raw place texts of the given feeds (rows of read members only)."""
    out = None
    for spec in feeds:
        part = (
            inputs.table(spec.table).filter(member_filter(spec))
            .select(F.col(spec.place_col).alias("place")).distinct()
        )
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def parsed_rows(inputs: Inputs, feeds: Sequence[FeedSpec], **more: Column) -> DataFrame:
    """The raw rows of the read members: feed, source (archive member or table), _date, place, measures.

    ``accepted`` tells whether a row has a date and all measures of its feed. ``more`` names further columns to take from the raw rows.
    """
    parts = []
    for spec in feeds:
        raw = inputs.table(spec.table).filter(member_filter(spec))
        source = F.col(spec.member_col) if spec.member_col else F.lit(spec.table)
        parsed = parse_feed(raw, spec, source.alias("source"), *(c.alias(name) for name, c in more.items()))
        parts.append(parsed.select(
            F.lit(spec.feed).alias("feed"), "source", *more, "_date", "place",
            *[(F.col(m) if m in spec.measure_names else F.lit(None).cast("bigint")).alias(m) for m in FEED_MEASURES],
            all_present(["_date", *spec.measure_names]).alias("accepted"),
        ))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked


def sum_accepted(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sums of the accepted rows of :func:`parsed_rows` per key, and how many these are (``raw_rows``).

    The others are left out within the sums: a filter before them would parse every cell twice.
    """
    counted = rows.select(*keys, F.col("accepted").cast("bigint").alias("raw_rows"), *[F.when(F.col("accepted"), F.col(m)).alias(m) for m in FEED_MEASURES])
    return sum_measures(counted, keys, ["raw_rows", *FEED_MEASURES]).where("raw_rows > 0")


def roll_up_feeds(inputs: Inputs, feeds: tuple[FeedSpec, ...]) -> DataFrame:
    """Several feeds rolled up in one plan: one staged pre-aggregate, one resolution.

    Each feed is parsed and filtered on its own measures, the feeds are
    stacked with a ``feed`` tag (a measure a feed lacks is NULL), and the
    per-(feed, date, place) pre-aggregate is written once. The places are
    resolved once over all feeds, and a single aggregate gives one row per
    (feed, date, country) with the feed's disease id. Output columns: _date,
    id_country, id_disease, the four measures, feed.
    """
    return country_totals(inputs, feeds, materialize(sum_accepted(parsed_rows(inputs, feeds), ["feed", "_date", "place"]).drop("raw_rows")))


def countries_of(inputs: Inputs, per_place: DataFrame) -> DataFrame:
    """Place text -> id_country for the places of a frame, broadcast unless the spellings themselves are very many."""
    return bounded_broadcast(materialize(place_country_ids(inputs, per_place.select("place"))))


def country_totals(inputs: Inputs, feeds: Sequence[FeedSpec], per_place: DataFrame) -> DataFrame:
    """Written sums per feed, date and place text (any number of rows each) to one row per feed, date and country."""
    measures = FEED_MEASURES
    per_country = sum_measures(per_place.join(countries_of(inputs, per_place), "place", "inner"), ["feed", "_date", "id_country"], measures)
    disease = inputs.dims["disease"]
    disease_id = None
    for spec in feeds:
        found = disease.filter(F.col("name") == F.lit(spec.disease)).agg(F.min("id_disease")).scalar()
        checked = F.coalesce(found, F.raise_error(F.lit(f"unknown disease: {spec.disease}")).cast("int"))
        cond = F.col("feed") == F.lit(spec.feed)
        disease_id = F.when(cond, checked) if disease_id is None else disease_id.when(cond, checked)
    return per_country.select(
        "_date", F.col("id_country").cast("int"), disease_id.cast("int").alias("id_disease"),
        *to_counts(measures), "feed",
    )


def clean_feed(inputs: Inputs, spec: FeedSpec) -> DataFrame:
    """One feed, cleaned and rolled up: _date, id_country, id_disease and the feed's measures."""
    out = roll_up_feeds(inputs, (spec,))
    return out.select("_date", "id_country", "id_disease", *spec.measure_names)


def clean_covid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily COVID-19 running totals per day and country (four measures)."""
    return clean_feed(Inputs(spark, data_dir), COVID)


def clean_h1n1(spark: SparkSession, data_dir: str) -> DataFrame:
    """H1N1 cumulative cases and deaths per day and country."""
    return clean_feed(Inputs(spark, data_dir), H1N1)


def clean_sars(spark: SparkSession, data_dir: str) -> DataFrame:
    """SARS cumulative cases, deaths and recoveries per day and country."""
    return clean_feed(Inputs(spark, data_dir), SARS)


def clean_mpox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monkeypox cumulative cases and deaths per day and country, resolved by location."""
    return clean_feed(Inputs(spark, data_dir), MPOX)


# --------------------------------------------------------------------------- legacy staging


SUMMARY_MEASURES = (
    ("confirmed", "total_confirmed"),
    ("deaths", "total_deaths"),
    ("recovered", "total_recovered"),
    ("active", "active_cases"),
    ("total_tests", "total_tests"),
)

# Legacy feed map: feed -> (table, place column, date column or None, measures, disease id).
LEGACY_FEEDS = (
    ("covid_summary", "country", None, SUMMARY_MEASURES, 1),
    ("h1n1_reports", "country", "date",
     (("confirmed", "cumulative_cases"), ("deaths", "cumulative_deaths")), 2),
    ("sars_reports", "country", "date",
     (("confirmed", "cumulative_cases"), ("deaths", "deaths"), ("recovered", "recovered")), 3),
    ("mpox_reports", "location", "date",
     (("confirmed", "total_cases"), ("deaths", "total_deaths")), 4),
)


def _stage(raw: DataFrame, place_col: str, date_col: str | None, measures, disease_id: int, as_of) -> DataFrame:
    present = dict(measures)
    date = as_of_literal(as_of) if date_col is None else parse_date_or_default(date_col, as_of)
    return raw.select(
        F.col(place_col).alias("country"),
        date.alias("_date"),
        *[
            (parse_count(present[m]) if m in present else F.lit(None).cast("bigint")).alias(m)
            for m in ALL_MEASURES
        ],
        F.lit(disease_id).cast("int").alias("id_disease"),
    )


def clean_covid_summary_frame(summary: DataFrame, as_of=None) -> DataFrame:
    """Undated snapshot rows -> report rows at the run date with all five measures."""
    return _stage(summary, "country", None, SUMMARY_MEASURES, 1, as_of)


def harmonize_frames(frames: dict[str, DataFrame], as_of=None) -> DataFrame:
    """Stack the legacy feeds row for row: raw country text, parsed date, five measures."""
    staged = None
    for table, place_col, date_col, measures, disease_id in LEGACY_FEEDS:
        part = _stage(frames[table], place_col, date_col, measures, disease_id, as_of)
        staged = part if staged is None else staged.unionByName(part)
    return staged


# Fixed run date for the registered legacy jobs, so reruns write the same rows.
DEFAULT_AS_OF = "2024-01-01"


def clean_covid_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Undated COVID-19 snapshot as dated report rows."""
    return clean_covid_summary_frame(read_input(spark, data_dir, "covid_summary"), as_of)


def harmonize_feeds(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, store=None) -> DataFrame:
    """Stack snapshot, H1N1, SARS and monkeypox rows into the legacy staging table.

    The staging table is replaced (a new committed version) and the stacked
    rows are returned as written.
    """
    from epiforge.sources.store import TableStore

    frames = {t: read_input(spark, data_dir, t) for t, *_ in LEGACY_FEEDS}
    stacked = harmonize_frames(frames, as_of)
    store = store or TableStore(spark)
    return store.replace("legacy_statement_staging", stacked)
