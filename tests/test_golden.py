"""Golden cases on small made-up inputs: dimensions and the feed roll-ups."""

import datetime as dt
import tempfile

import pytest

from epiforge.plans import analytics, dimensions, feeds, warehouse
from epiforge.plans.context import Inputs
from fixtures import write_inputs


@pytest.fixture(scope="module")
def fixture_dir(spark):
    return write_inputs(spark, tempfile.mkdtemp(prefix="epiforge-fixture-"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_country_dimension(spark, fixture_dir):
    country = dimensions.build_country_job(spark, fixture_dir)
    got = rows(country, "id_country", "name", "iso_code", "pib", "id_continent", "id_region")
    assert [(r[0], r[1], r[2], str(r[3]), r[4], r[5]) for r in got] == [
        (1, "aland", "ALD", "2500000000.00", 4, 2),
        (2, "bora-nui", "BNU", "250000000.00", 6, 1),
    ]


def test_regions_and_bridge(spark, fixture_dir):
    assert rows(dimensions.build_region_job(spark, fixture_dir), "id_region", "name") == [
        (1, "east zone"), (2, "west zone")]
    bridge = dimensions.build_country_climat_type_job(spark, fixture_dir)
    assert rows(bridge, "id_country", "id_climat_type") == [(1, 6), (2, 4), (2, 9)]


def test_unmatched_keys_reported(spark, fixture_dir):
    got = rows(dimensions.unmatched_dimension_keys_job(spark, fixture_dir), "kind", "value")
    assert ("continent", "atlantis") in got and ("climate", "lunar") in got


def test_region_key_mismatch_found(spark, fixture_dir):
    got = rows(dimensions.region_key_mismatches_job(spark, fixture_dir), "key", "title_cased")
    assert got == [("Cay and Dune", "Cay And Dune")]


def test_clean_covid_golden(spark, fixture_dir):
    got = rows(feeds.clean_covid(spark, fixture_dir),
               "_date", "id_country", "id_disease", "confirmed", "deaths", "recovered", "active")
    d22, d23 = dt.date(2020, 1, 22), dt.date(2020, 1, 23)
    assert got == [(d22, 1, 1, 17, 1, 3, 13), (d22, 2, 1, 6, 0, 0, 6), (d23, 1, 1, 20, 2, 4, 14)]


def test_clean_h1n1_keeps_row_without_recovered(spark, fixture_dir):
    got = rows(feeds.clean_h1n1(spark, fixture_dir), "_date", "id_country", "confirmed", "deaths")
    assert got[0] == (dt.date(2020, 1, 22), 1, 117, 2)


def test_harmonize_keeps_every_row(spark, fixture_dir):
    out = feeds.harmonize_frames({
        "covid_summary": spark.read.parquet(f"{fixture_dir}/covid_summary.parquet"),
        "h1n1_reports": spark.read.parquet(f"{fixture_dir}/h1n1_reports.parquet"),
        "sars_reports": spark.read.parquet(f"{fixture_dir}/sars_reports.parquet"),
        "mpox_reports": spark.read.parquet(f"{fixture_dir}/mpox_reports.parquet"),
    }, "2024-01-01")
    assert out.count() == 1 + 3 * 12
    bad = out.filter("id_disease = 2 AND confirmed = 1 AND country = 'Bora-Nui'").collect()
    assert bad[0]["_date"] == dt.date(2024, 1, 1)


def test_fact_ids_are_dense_and_ordered(spark, fixture_dir):
    facts = warehouse.statements_frame(Inputs(spark, fixture_dir))
    got = [tuple(r) for r in facts.select("id_statement", "id_disease", "_date", "id_country").orderBy("id_statement").collect()]
    assert [g[0] for g in got] == list(range(1, len(got) + 1))
    assert [g[1:] for g in got] == sorted(g[1:] for g in got)


def test_truncate_cascade_closure():
    assert warehouse.cascade_closure("region") == {"region", "country", "country_climat_type", "statement"}
    assert warehouse.cascade_closure("disease") == {"disease", "statement"}
    assert warehouse.cascade_closure("climat_type") == {"climat_type", "country_climat_type"}


def test_daily_increments(spark, fixture_dir):
    got = rows(analytics.daily_new_cases(spark, fixture_dir).filter("id_disease = 1 AND id_country = 1"),
               "_date", "new_confirmed")
    assert got == [(dt.date(2020, 1, 22), None), (dt.date(2020, 1, 23), 3)]
