"""Plan shape of the fact path and accuracy of the approximate reports."""

import math
import os

import duckdb

from conftest import data_root
from epiforge.plans import analytics, feeds, monitoring


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_path_stays_in_the_jvm_and_broadcasts_dimensions(spark):
    small = os.path.join(data_root(), "sf0.001")
    plan = plan_text(feeds.clean_covid(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "partial_sum" in plan  # map-side combine before the shuffle


def test_approx_distinct_places_within_error(spark):
    small = os.path.join(data_root(), "sf0.01")
    got = {(r["feed"], r["month"]): r["places"] for r in monitoring.approx_distinct_places(spark, small).collect()}
    con = duckdb.connect()
    exact = dict(((f, m), n) for f, m, n in con.execute(f"""
        SELECT 'covid', CAST(date_trunc('month', TRY_CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS DATE) m,
               count(DISTINCT country_region)
        FROM '{small}/covid_daily.parquet'
        WHERE regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
        GROUP BY 2""").fetchall())
    covid = {k: v for k, v in got.items() if k[0] == "covid"}
    assert set(covid) == set(exact)
    close = sum(abs(covid[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)


def test_approx_quantiles_rank_error(spark):
    small = os.path.join(data_root(), "sf0.001")
    from epiforge.plans.analytics import daily_new_cases_frame
    from epiforge.plans.context import Inputs
    from pyspark.sql import functions as F

    inputs = Inputs(spark, small)
    daily = daily_new_cases_frame(inputs).filter(F.col("new_confirmed").isNotNull())
    country = inputs.dims["country"].select("id_country", "id_continent")
    values = {}
    for r in daily.join(country, "id_country").collect():
        values.setdefault((r["id_continent"], r["id_disease"]), []).append(r["new_confirmed"])
    names = {r["id_continent"]: r["name"] for r in inputs.dims["continent"].collect()}
    for r in analytics.approx_new_case_quantiles(spark, small).collect():
        key = next(k for k in values if names[k[0]] == r["continent"] and k[1] == r["id_disease"])
        vals = sorted(values[key])
        n = len(vals)
        assert r["n_values"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)
