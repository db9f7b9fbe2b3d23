"""Streams against the batch jobs: several landings and restarts, no loss, no double count."""

import os
import tempfile

from conftest import data_root
from epiforge.plans import feeds
from epiforge.streaming.covid_stream import run_covid_stream
from epiforge.streaming.request_rates import run_rates_stream
from oracle import assert_same_rows
from epiforge.plans.monitoring_sql import STREAM_REQUEST_RATES_SQL


def _land_in_parts(spark, table_path, folder, parts):
    df = spark.read.parquet(table_path)
    split = df.randomSplit([1.0] * parts, seed=7)
    landed = []
    for i, piece in enumerate(split):
        path = os.path.join(folder, f"part-{i:03d}")
        piece.write.parquet(path)
        landed.append(path)
    return landed


def test_covid_stream_resumes_exactly(spark):
    small = os.path.join(data_root(), "sf0.001")
    staging = tempfile.mkdtemp(prefix="epiforge-land-")
    landing = tempfile.mkdtemp(prefix="epiforge-feed-")
    home = tempfile.mkdtemp(prefix="epiforge-stream-")
    pieces = _land_in_parts(spark, os.path.join(small, "covid_daily.parquet"), staging, 3)
    result = None
    for i, piece in enumerate(pieces):
        for name in os.listdir(piece):
            if name.endswith(".parquet"):
                os.link(os.path.join(piece, name), os.path.join(landing, f"{i}-{name}"))
        # Each call is a restart from the checkpoint, processing only new files.
        result = run_covid_stream(spark, landing, small, home=home, max_files_per_trigger=1)
    expected = {tuple(r) for r in feeds.clean_covid(spark, small).collect()}
    got = [tuple(r) for r in result.collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_request_rates_stream(spark):
    small = os.path.join(data_root(), "sf0.001")
    out = run_rates_stream(spark, small, home=tempfile.mkdtemp(prefix="epiforge-rates-"),
                           file_glob="api_requests.parquet")
    assert_same_rows(out, STREAM_REQUEST_RATES_SQL, small)
