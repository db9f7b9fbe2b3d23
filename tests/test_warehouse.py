"""Written warehouse tables: constraints, replacement, and facts that follow their input files."""

from __future__ import annotations

import glob
import os
from datetime import date
from decimal import Decimal

import pytest
from fixtures import COVID, write_inputs
from pyspark.sql import functions as F

from epiforge.plans import analytics, dimensions, warehouse
from epiforge.plans.context import Inputs
from epiforge.plans.feeds import FEED_BY_NAME, FEEDS, parsed_rows, sum_accepted
from epiforge.plans.landed_totals import landed_place_totals
from epiforge.plans.monitoring import _reasons, resolved_places
from epiforge.schemas import INPUT_SCHEMAS, WAREHOUSE_SCHEMAS
from epiforge.sources import TableStore


def test_a_broken_warehouse_violates_every_rule(spark):
    # Rows made up to break the rules.
    rows = {
        "disease": [(1, None, True)], "continent": [(1, "asia"), (2, "asia")], "region": [(1, "r" * 51)], "climat_type": [(1, "dry", None)],
        "country": [(1, "a", "TOOLONG", 5, None, 0.0, 0.0, 9, 1)], "country_climat_type": [(1, 1), (1, 1), (2, 1)],
        "statement": [(1, date(2020, 1, 1), None, Decimal(0), None, None, None, 1, 7)],
    }
    tables = {name: spark.createDataFrame(rows[name], schema) for name, schema in WAREHOUSE_SCHEMAS.items()}
    assert sorted(tuple(r) for r in warehouse.constraint_violations(tables).collect()) == [
        ("continent", "unique", "name", "1"), ("continent", "unique", "name", "2"),
        ("country", "bounds", "iso_code", "1"), ("country", "foreign_key", "id_continent", "1"),
        ("country_climat_type", "foreign_key", "id_climat_type", "2,1"),
        ("country_climat_type", "unique", "id_climat_type,id_country", "1,1"),
        ("disease", "not_null", "name", "1"), ("region", "bounds", "name", "1"),
        ("statement", "foreign_key", "id_country", "1"), ("statement", "not_null", "confirmed", "1"),
    ]


def test_builds_replace_their_tables(spark, tmp_path):
    folder, store = write_inputs(spark, str(tmp_path / "full")), TableStore(spark)
    jobs = {"region": dimensions.build_region_job, "climat_type": dimensions.build_climat_type_job, "country": dimensions.build_country_job,
            "country_climat_type": dimensions.build_country_climat_type_job}
    for table, job in jobs.items():
        assert sorted(job(spark, folder).collect()) == sorted(store.read(table).collect()) != []
    warehouse.load_statements(spark, folder)
    assert not store.read("statement").isEmpty()
    assert dimensions.build_disease_job(spark, folder).count() == store.read("disease").count() == 4
    assert store.read("statement").isEmpty()
    with pytest.raises(RuntimeError, match="no country survived"):
        dimensions.build_country_job(spark, write_inputs(spark, str(tmp_path / "none"), country_payload=[]))
    assert store.read("country").count() == 2


def test_facts_are_built_once_until_a_file_changes(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path))
    first = warehouse.statements_frame(Inputs(spark, folder))
    assert warehouse.statements_frame(Inputs(spark, folder)).inputFiles() == first.inputFiles()
    late = [("late row", "Aland", None, None, "2020-03-01", "90", "9", "9", "72", None, "covid-feed/late.csv")]
    spark.createDataFrame(late, INPUT_SCHEMAS["covid_daily"]).write.mode("append").parquet(f"{folder}/covid_daily.parquet")
    assert warehouse.statements_frame(Inputs(spark, folder)).count() == first.count() + 1


def test_a_late_file_adds_its_part_without_reading_the_others(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path))
    totals = landed_place_totals(Inputs(spark, folder))
    late = [("late rows", "aland", None, None, day, "90", "9", "9", "72", None, "covid-feed/late.csv") for day in ("2020-01-22", "2020-03-01")]
    spark.createDataFrame(late, INPUT_SCHEMAS["covid_daily"]).coalesce(1).write.mode("append").parquet(f"{folder}/covid_daily.parquet")
    before = set(totals.inputFiles())
    after = landed_place_totals(Inputs(spark, folder))
    new_sums = [file for file in after.inputFiles() if "/sums/" in file and file not in before]
    assert spark.read.parquet(*new_sums).count() == 2
    again = landed_place_totals(Inputs(spark, folder))
    assert set(again.inputFiles()) == set(after.inputFiles())
    whole = sorted(map(str, warehouse.load_statements(spark, folder).collect()))
    assert sorted(map(str, warehouse.statements_frame(Inputs(spark, folder)).collect())) == whole

    # A removed file no longer counts; the folder is the test's own.
    (late_file,) = [path for path in glob.glob(f"{folder}/covid_daily.parquet/part-*.parquet") if spark.read.parquet(path).count() == 2]
    os.remove(late_file)
    assert landed_place_totals(Inputs(spark, folder)).count() == totals.count()


def test_rejected_rows_are_found_without_moving_the_feed(spark, tmp_path):
    inputs = Inputs(spark, write_inputs(spark, str(tmp_path)))
    reasons = _reasons(inputs, FEEDS[0], resolved_places(inputs))
    plan = reasons._jdf.queryExecution().optimizedPlan().toString() + reasons._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert reasons.count() == len(COVID)


def test_forecast_shares_silent_weeks_and_uses_all(spark, tmp_path):
    # Weekly totals growing by 10 a week, with two weeks missing.
    days = [("2020-01-06", 10), ("2020-01-13", 20), ("2020-02-03", 50), ("2020-02-10", 60)]
    rows = [(None, "Aland", None, None, day, str(n), "0", "0", "0", None, "feed.csv") for day, n in days]
    folder = write_inputs(spark, str(tmp_path), covid_daily=rows)
    found = analytics.forecast_weekly_cases(spark, folder).where(F.col("id_disease") == 1).first()
    assert found.weeks_used == 3 and found.forecast_new_confirmed == pytest.approx(10)


def test_cells_of_a_feed_are_parsed_once(spark, tmp_path):
    inputs = Inputs(spark, write_inputs(spark, str(tmp_path)))
    plan = sum_accepted(parsed_rows(inputs, [FEED_BY_NAME["covid"]]), ["_date", "place"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as decimal(38,18)") == len(FEED_BY_NAME["covid"].measures)


def test_sources_are_traced_without_reading_the_feeds_again(spark, tmp_path, monkeypatch):
    folder = write_inputs(spark, str(tmp_path))
    facts = warehouse.statements_frame(Inputs(spark, folder)).agg(F.sum("confirmed")).first()[0]
    read = Inputs._read
    monkeypatch.setattr(Inputs, "_read", lambda self, name: pytest.fail(f"{name} is read") if name in {spec.table for spec in FEEDS} else read(self, name))
    assert warehouse.trace_facts_to_sources(spark, folder).agg(F.sum("confirmed")).first()[0] == facts > 0
