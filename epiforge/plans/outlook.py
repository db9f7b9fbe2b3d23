"""Looking ahead: cases in neighbouring countries as an early warning, and how far forecasts can be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiforge.operators.geography import places_within
from epiforge.plans.analytics import SERIES, daily_new_cases_frame, weekly_new_cases
from epiforge.plans.context import Inputs
from epiforge.plans.warehouse import facts_frame
from epiforge.session import bounded_broadcast, materialize


def nearby_case_load(spark: SparkSession, data_dir: str, radius_km: float = 2000.0) -> DataFrame:
    """New cases of the past seven days in each country and in its neighbours, for every fact.

    A day's new cases count for that day and the six after it, so a neighbour also counts on days when it is silent.
    Corrections, which are negative, are kept. ``neighbours`` are the countries within ``radius_km`` that reported new cases in
    those days; without any, their cases are NULL.
    """
    inputs = Inputs(spark, data_dir)
    countries = inputs.dims["country"].select("id_country", "latitude", "longitude", "population")
    near = places_within(countries, "id_country", radius_km).join(countries.select(F.col("id_country").alias("other"), "population"), "other")
    itself = countries.select(F.col("id_country").alias("other"), F.lit(None).cast("bigint").alias("population"), "id_country")
    reach = materialize(near.select("other", "population", "id_country", F.lit(True).alias("near")).unionByName(itself.withColumn("near", F.lit(False))))

    daily = materialize(daily_new_cases_frame(inputs).select(*SERIES, "_date", "new_confirmed"))
    counted_on = F.explode(F.sequence("_date", F.date_add("_date", 6))).alias("_date")
    weeks = daily.where("new_confirmed IS NOT NULL").select("id_disease", F.col("id_country").alias("other"), counted_on, F.col("new_confirmed").cast("decimal(20,0)").alias("cases"))
    # Partitioned by disease and day, both sums below need no further exchange; a day has a row per country and day of its week.
    weeks = weeks.repartition("id_disease", "_date").groupBy("id_disease", "_date", "other").agg(F.sum("cases").alias("cases"))
    load = weeks.join(bounded_broadcast(reach), "other").groupBy("id_disease", "_date", "id_country").agg(
        F.sum(F.when(~F.col("near"), F.col("cases"))).cast("decimal(30,0)").alias("own_cases"), F.count_if("near").alias("neighbours"),
        F.sum(F.when(F.col("near"), F.col("cases"))).cast("decimal(30,0)").alias("nearby_cases"),
        F.sum(F.when(F.col("near"), F.col("population").cast("decimal(20,0)"))).alias("people"),
    )
    per_million = F.try_divide(F.col("nearby_cases").cast("double") * 1_000_000, F.col("people").cast("double"))
    return daily.join(load, [*SERIES, "_date"], "left").select(
        *SERIES, "_date", "own_cases", F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"), "nearby_cases", per_million.alias("nearby_per_million"))


def _tested(so_far: Column, week: Column, half_life: float) -> Column:
    """The state of a series after one more week, which is first forecast from the weeks before it.

    The state holds the weighted sums behind the trend line, with the latest week at 0, and the errors added up.
    """
    s, y = so_far, week["new_cases"]
    step = F.coalesce(F.datediff(week["week_start"], s["week_start"]) / 7, F.lit(0.0))
    slope = F.coalesce(F.try_divide(s["w"] * s["wxy"] - s["wx"] * s["wy"], s["w"] * s["wxx"] - s["wx"] * s["wx"]), F.lit(0.0))
    forecast = F.greatest(F.try_divide(s["wy"] - slope * s["wx"], s["w"]) + slope * step, F.lit(0.0))
    repeated = F.greatest(s["last"], F.lit(0.0))
    add = lambda name, error: (s[name] + F.when(s["weeks"] >= 2, error).otherwise(0.0)).alias(name)
    fade = F.pow(F.lit(2.0), -step / half_life)
    return F.struct(
        (s["weeks"] + 1).alias("weeks"), week["week_start"].alias("week_start"), y.alias("last"),
        (s["w"] * fade + 1).alias("w"), ((s["wx"] - step * s["w"]) * fade).alias("wx"), (s["wy"] * fade + y).alias("wy"),
        ((s["wxx"] - 2 * step * s["wx"] + step * step * s["w"]) * fade).alias("wxx"), ((s["wxy"] - step * s["wy"]) * fade).alias("wxy"),
        add("forecast_error", F.abs(forecast - y)), add("repeat_error", F.abs(repeated - y)), add("bias", forecast - y),
    )


def forecast_accuracy(spark: SparkSession, data_dir: str, half_life: float = 4.0) -> DataFrame:
    """How far the weekly forecasts would have missed in every past week, against repeating the week before.

    Each week of a country and disease with at least two earlier ones is forecast from these alone, as ``forecast_weekly_cases`` does; after
    silent weeks the trend line is extended to the week in question. A series is walked through once, in order, so later
    facts cannot touch a forecast. Output per disease: weeks tested, mean absolute error of both methods, and the mean of forecast minus actual.
    """
    weekly = weekly_new_cases(facts_frame(Inputs(spark, data_dir))).where("new_cases IS NOT NULL")
    series = weekly.groupBy(*SERIES).agg(F.sort_array(F.collect_list(F.struct("week_start", "new_cases"))).alias("weeks"))  # a row per week at most
    zeros = [F.lit(0.0).alias(name) for name in ("last", "w", "wx", "wy", "wxx", "wxy", "forecast_error", "repeat_error", "bias")]
    start = F.struct(F.lit(0).alias("weeks"), F.lit(None).cast("date").alias("week_start"), *zeros)
    walked = series.select("id_disease", F.aggregate("weeks", start, lambda so_far, week: _tested(so_far, week, half_life)).alias("s")).where("s.weeks > 2")
    tests = F.sum(F.col("s.weeks") - 2)
    return walked.groupBy("id_disease").agg(tests.cast("bigint").alias("tests"), *((F.sum(f"s.{e}") / tests).alias(e) for e in ("forecast_error", "repeat_error", "bias")))
