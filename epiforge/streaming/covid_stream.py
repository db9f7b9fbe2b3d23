"""The daily COVID-19 roll-up kept current as feed members land.

The stream parses each landed row, keeps the accepted ones and maintains
running sums per (date, raw place text) in Spark's checkpointed state store
(update mode, no watermark: a late member may revise any old date). Each
micro-batch upserts the changed (date, place) sums into a result table. The
country roll-up is then a small batch step over that table - resolve the
distinct places, attach country ids, sum per (date, country) - so its output
equals the batch roll-up of everything processed so far, whatever the
batching and however often the stream was stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiforge.operators.resolve import attach_country_id, disease_id_column, resolve_places
from epiforge.operators.rollup import all_present, sum_measures, to_counts
from epiforge.plans.context import Inputs
from epiforge.plans.feeds import COVID, member_filter, parse_feed
from epiforge.schemas import INPUT_SCHEMAS
from epiforge.session import bounded_broadcast
from epiforge.sources.store import TableStore
from epiforge.streaming.common import stream_home, table_source, upsert_batch

PLACE_TOTALS = "place_totals"


def start_covid_stream(spark: SparkSession, source: str, home: str, max_files_per_trigger: int | None = None,
                       file_glob: str | None = None):
    """Start (or resume) the incremental per-(date, place) aggregation over folder ``source``.

    ``file_glob`` restricts which landed files of the folder are read.

    Runs until all currently landed files are processed (``availableNow``).
    Returns the streaming query; call ``awaitTermination()`` on it.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS["covid_daily"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    raw = reader.parquet(source)
    measures = COVID.measure_names
    parsed = parse_feed(raw.filter(member_filter(COVID)), COVID)
    per_place = sum_measures(parsed.filter(all_present(["_date", *measures])), ["_date", "place"], measures)
    store = TableStore(spark, f"{home}/tables")

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(store, PLACE_TOTALS, ["_date", "place"], batch)

    return (
        per_place.writeStream.outputMode("update")
        .option("checkpointLocation", f"{home}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def covid_roll_up_from_totals(totals: DataFrame, inputs: Inputs) -> DataFrame:
    """Per-(date, place) running sums -> the per-(date, country) COVID-19 roll-up."""
    measures = COVID.measure_names
    codes = resolve_places(totals.select("place"), inputs.table("name_aliases"),
                           alias_bound=inputs.bounds["name_aliases"])
    ids = attach_country_id(codes, inputs.dims["country"], inputs.bounds["country_payload"])
    per_country = sum_measures(totals.join(ids, "place", "inner"), ["_date", "id_country"], measures)
    tagged = disease_id_column(per_country, inputs.dims["disease"], COVID.disease, inputs.bounds["disease_catalog"])
    return tagged.select("_date", F.col("id_country").cast("int"), "id_disease",
                         *to_counts(measures))


def run_covid_stream(spark: SparkSession, source: str, data_dir: str, home: str | None = None,
                     max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Process every landed file of ``source`` not yet seen, then return the current roll-up.

    Seeds (aliases, countries, diseases) are read from ``data_dir``.
    """
    home = home or stream_home(spark, "covid", f"{source}/{file_glob or ''}")
    start_covid_stream(spark, source, home, max_files_per_trigger, file_glob).awaitTermination()
    store = TableStore(spark, f"{home}/tables")
    inputs = Inputs(spark, data_dir)
    if not store.exists(PLACE_TOTALS):
        totals = spark.createDataFrame([], "_date date, place string, " + ", ".join(f"{m} bigint" for m in COVID.measure_names))
    else:
        totals = store.read(PLACE_TOTALS)
    return covid_roll_up_from_totals(totals, inputs)


def stream_covid_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The COVID-19 feed of ``data_dir`` read as a stream; the roll-up after all landed rows."""
    source, name = table_source(spark, data_dir, "covid_daily")
    return run_covid_stream(spark, source, data_dir, file_glob=name)
