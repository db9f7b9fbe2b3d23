"""API request counts per hour, method and resource, from the request log read as a stream.

A grouped count in update mode with no watermark: requests that arrive late
(earlier ``requested_at`` than rows already processed) still update their
hour. The state holds one counter per (hour, method, resource), which stays
small however long the log grows. Each micro-batch upserts the changed
counters into a result table; the checkpoint makes restarts exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiforge.schemas import INPUT_SCHEMAS
from epiforge.sources.store import TableStore
from epiforge.streaming.common import stream_home, table_source, upsert_batch

RATES = "request_rates"


def resource_of(path: Column) -> Column:
    """Path segment after '/api/' or '/swagger/', up to the next '/' or '?'."""
    return F.regexp_extract(path, r"^/(?:api|swagger)/([^/?]*)", 1)


def start_rates_stream(spark: SparkSession, source: str, home: str, max_files_per_trigger: int | None = None,
                       file_glob: str | None = None):
    """Start (or resume) the per-(hour, method, resource) count over folder ``source``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS["api_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    log = reader.parquet(source)
    counts = log.groupBy(
        F.date_trunc("hour", F.col("requested_at")).cast("timestamp_ntz").alias("hour"),
        F.col("method"),
        resource_of(F.col("path")).alias("resource"),
    ).agg(F.count(F.lit(1)).alias("requests"))
    store = TableStore(spark, f"{home}/tables")

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(store, RATES, ["hour", "method", "resource"], batch)

    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{home}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def run_rates_stream(spark: SparkSession, source: str, home: str | None = None,
                     max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Process every landed log file not yet seen; return the counts so far."""
    home = home or stream_home(spark, "request-rates", f"{source}/{file_glob or ''}")
    start_rates_stream(spark, source, home, max_files_per_trigger, file_glob).awaitTermination()
    store = TableStore(spark, f"{home}/tables")
    if not store.exists(RATES):
        return spark.createDataFrame([], "hour timestamp_ntz, method string, resource string, requests bigint")
    return store.read(RATES).select("hour", "method", "resource", F.col("requests").cast("bigint"))


def stream_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log of ``data_dir`` read as a stream; counts after all landed requests."""
    source, name = table_source(spark, data_dir, "api_requests")
    return run_rates_stream(spark, source, file_glob=name)
