"""Reporting jobs over the fact table: increments, rolling means, latest totals, rankings.

All of them read the written facts (see ``warehouse.statements_frame``) joined to the small dimensions, which are
broadcast behind the seed-size bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiforge.operators.timeseries import (
    date_gaps,
    increments,
    latest_per_series,
    top_n_per_group,
    trailing_days_mean,
)
from epiforge.functions import parse_count
from epiforge.operators.rollup import sum_measures
from epiforge.plans.context import Inputs
from epiforge.plans.feeds import place_country_ids
from epiforge.plans.warehouse import facts_frame
from epiforge.session import bounded_broadcast, materialize

SERIES = ("id_disease", "id_country")


def _country(inputs: Inputs, *cols: str) -> DataFrame:
    return bounded_broadcast(
        inputs.dims["country"].select("id_country", *cols), inputs.bounds["country_payload"]
    )


def daily_new_cases_frame(inputs: Inputs) -> DataFrame:
    facts = facts_frame(inputs).select(*SERIES, "_date", "confirmed", "deaths")
    out = increments(facts, SERIES, "_date", {"confirmed": "new_confirmed", "deaths": "new_deaths"})
    return out.select(*SERIES, "_date", "new_confirmed", "new_deaths")


def daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily increments of cases and deaths per country and disease."""
    return daily_new_cases_frame(Inputs(spark, data_dir))


def rolling_7day_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-calendar-day mean of the daily new cases per country and disease."""
    daily = daily_new_cases_frame(Inputs(spark, data_dir))
    out = trailing_days_mean(daily, SERIES, "_date", "new_confirmed", 7, "avg_new_confirmed", "days_reported")
    return out.select(*SERIES, "_date", "avg_new_confirmed", "days_reported")


def latest_totals_frame(inputs: Inputs) -> DataFrame:
    facts = facts_frame(inputs)
    latest = latest_per_series(facts, SERIES, "_date", ["confirmed", "deaths", "recovered", "active"])
    disease = bounded_broadcast(
        inputs.dims["disease"].select("id_disease", F.col("name").alias("disease")),
        inputs.bounds["disease_catalog"],
    )
    country = _country(inputs, F.col("name").alias("country"))
    return latest.join(disease, "id_disease", "left").join(country, "id_country", "left").select(
        "id_disease", "disease", "id_country", "country", "last_date",
        "confirmed", "deaths", "recovered", "active",
    )


def latest_totals_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest running totals per country and disease, with names."""
    return latest_totals_frame(Inputs(spark, data_dir))


def weekly_totals_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cases and deaths per continent from each country's last report of the week."""
    inputs = Inputs(spark, data_dir)
    facts = facts_frame(inputs).withColumn("week_start", F.date_trunc("week", "_date").cast("date"))
    last_of_week = latest_per_series(
        facts, [*SERIES, "week_start"], "_date", ["confirmed", "deaths"]
    )
    continent = F.broadcast(
        inputs.dims["continent"].select("id_continent", F.col("name").alias("continent"))
    )
    placed = last_of_week.join(_country(inputs, "id_continent"), "id_country", "inner").join(
        continent, "id_continent", "inner"
    )
    return placed.groupBy("continent", "id_disease", "week_start").agg(
        F.sum("confirmed").alias("confirmed"),
        F.sum("deaths").alias("deaths"),
        F.count(F.lit(1)).alias("countries"),
    )


def totals_by_region_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per health region and disease."""
    inputs = Inputs(spark, data_dir)
    region = bounded_broadcast(
        inputs.dims["region"].select("id_region", F.col("name").alias("region")),
        inputs.bounds["country_attributes"],
    )
    facts = facts_frame(inputs).join(_country(inputs, "id_region"), "id_country", "inner").join(
        region, "id_region", "inner"
    )
    return facts.groupBy("region", "id_disease", "_date").agg(
        *[F.sum(m).alias(m) for m in ("confirmed", "deaths", "recovered", "active")],
        F.count(F.lit(1)).alias("countries"),
    )


def totals_by_climate_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cases and deaths per climate type, a country counting under each of its climates."""
    inputs = Inputs(spark, data_dir)
    latest = latest_totals_frame(inputs).select("id_disease", "id_country", "confirmed", "deaths")
    b = inputs.bounds
    bridge = bounded_broadcast(inputs.dims["country_climat_type"])
    climate = bounded_broadcast(
        inputs.dims["climat_type"].select("id_climat_type", F.col("name").alias("climate")),
        b["climate_types"],
    )
    linked = latest.join(bridge, "id_country", "inner").join(climate, "id_climat_type", "inner")
    return linked.groupBy("climate", "id_disease").agg(
        F.sum("confirmed").alias("confirmed"),
        F.sum("deaths").alias("deaths"),
        F.countDistinct("id_country").alias("countries"),
    )


def case_fatality_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths over confirmed cases at the latest report."""
    latest = latest_totals_frame(Inputs(spark, data_dir))
    ratio = F.when(
        F.col("confirmed").isNotNull() & (F.col("confirmed") != 0) & F.col("deaths").isNotNull(),
        F.col("deaths").cast("double") / F.col("confirmed").cast("double"),
    )
    return latest.select("id_disease", "id_country", ratio.alias("fatality"))


def cases_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cases and deaths per million inhabitants."""
    inputs = Inputs(spark, data_dir)
    latest = latest_totals_frame(inputs).join(_country(inputs, "population"), "id_country", "left")

    def per_million(c: str):
        return (F.col(c).cast("double") * F.lit(1_000_000.0) / F.col("population").cast("double"))

    return latest.select(
        "id_disease", "id_country",
        per_million("confirmed").alias("confirmed_per_million"),
        per_million("deaths").alias("deaths_per_million"),
    )


def top_countries_by_day(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` countries with the most confirmed cases per disease and day."""
    facts = facts_frame(Inputs(spark, data_dir)).filter(F.col("confirmed").isNotNull())
    ranked = top_n_per_group(
        facts, ["id_disease", "_date"], [F.col("confirmed").desc(), F.col("id_country").asc()], n
    )
    return ranked.select("id_disease", "_date", "rank", "id_country", "confirmed")


def peak_day_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of the largest daily increase per country and disease (earliest on ties)."""
    daily = daily_new_cases_frame(Inputs(spark, data_dir)).filter(F.col("new_confirmed").isNotNull())
    order = F.struct(F.col("new_confirmed"), F.datediff(F.lit("9999-12-31").cast("date"), F.col("_date")))
    peak = daily.groupBy(*SERIES).agg(
        F.max_by("_date", order).alias("peak_date"), F.max("new_confirmed").alias("peak_new_confirmed")
    )
    return peak.select(*SERIES, "peak_date", "peak_new_confirmed")


def cumulative_decrease_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports where a running total falls below the previous report."""
    daily = daily_new_cases_frame(Inputs(spark, data_dir))
    long = daily.select(
        *SERIES, "_date",
        F.explode(F.array(
            F.struct(F.lit("confirmed").alias("measure"), F.col("new_confirmed").alias("inc")),
            F.struct(F.lit("deaths").alias("measure"), F.col("new_deaths").alias("inc")),
        )).alias("m"),
    )
    drops = long.filter(F.col("m.inc") < 0)
    return drops.select(
        *SERIES, "_date", F.col("m.measure").alias("measure"), F.abs(F.col("m.inc")).cast("bigint").alias("drop")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing report days inside each series' reporting period."""
    facts = facts_frame(Inputs(spark, data_dir)).select(*SERIES, "_date")
    return date_gaps(facts, SERIES, "_date")


def approx_new_case_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily new cases per continent and disease.

    ``percentile_approx`` keeps a mergeable sketch per group, so groups of any
    size are summarised map-side without sorting their values.
    """
    inputs = Inputs(spark, data_dir)
    daily = daily_new_cases_frame(inputs).filter(F.col("new_confirmed").isNotNull())
    continent = F.broadcast(
        inputs.dims["continent"].select("id_continent", F.col("name").alias("continent"))
    )
    placed = daily.join(_country(inputs, "id_continent"), "id_country", "inner").join(
        continent, "id_continent", "inner"
    )
    q = placed.groupBy("continent", "id_disease").agg(
        F.percentile_approx("new_confirmed", [0.5, 0.9], accuracy).alias("q"),
        F.count(F.lit(1)).alias("n_values"),
    )
    return q.select(
        "continent", "id_disease",
        F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
        "n_values",
    )


def growth_phases(daily: DataFrame) -> DataFrame:
    """Mark outbreak waves: maximal runs of reports whose new cases keep rising.

    A report belongs to a growth phase while its new confirmed cases are
    positive and its trailing 7-day mean of new cases is above that of the
    previous report. Consecutive such reports form one wave (numbered from
    1 per series), however short.
    """
    smoothed = trailing_days_mean(daily, SERIES, "_date", "new_confirmed", 7, "_avg7", "_n7")
    w = Window.partitionBy(*SERIES).orderBy("_date")
    growing = smoothed.withColumn(
        "_growing",
        (F.col("new_confirmed") > 0) & (F.col("_avg7") > F.lag("_avg7").over(w)),
    ).withColumn("_growing", F.coalesce("_growing", F.lit(False)))
    starts = growing.withColumn(
        "_start", (F.col("_growing") & ~F.coalesce(F.lag("_growing").over(w), F.lit(False))).cast("int")
    )
    waves = starts.withColumn("wave", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return waves.filter(F.col("_growing"))


def doubling_time_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case doubling time of each outbreak wave, from a log-linear fit of the running total.

    Within each growth phase, ln(confirmed) is regressed on the day number
    with Spark's ``regr_*`` aggregates (one pass, partial aggregation); the
    doubling time is ln 2 over the slope. Output per (disease, country,
    wave): wave start and end, points, daily growth rate, doubling days
    (NULL when the fit does not grow) and the fit's R^2.
    """
    inputs = Inputs(spark, data_dir)
    facts = facts_frame(inputs).select(*SERIES, "_date", "confirmed", "deaths")
    daily = increments(facts, SERIES, "_date", {"confirmed": "new_confirmed"})
    phase = growth_phases(daily).filter(F.col("confirmed") > 0)
    day_no = F.datediff(F.col("_date"), F.lit("1970-01-01").cast("date")).cast("double")
    y = F.log(F.col("confirmed").cast("double"))
    fit = phase.groupBy(*SERIES, "wave").agg(
        F.min("_date").alias("wave_start"),
        F.max("_date").alias("wave_end"),
        F.count(F.lit(1)).alias("points"),
        F.regr_slope(y, day_no).alias("growth_rate"),
        F.regr_r2(y, day_no).alias("r2"),
    )
    return fit.select(
        *SERIES, F.col("wave").cast("int"), "wave_start", "wave_end", F.col("points").cast("bigint"),
        "growth_rate",
        F.when(F.col("growth_rate") > 0, F.log(F.lit(2.0)) / F.col("growth_rate")).alias("doubling_days"),
        "r2",
    )


def weekly_new_cases(facts: DataFrame) -> DataFrame:
    """New cases per series and week with a report: the change of the running total since the last report of an earlier week.

    It is shared evenly among the weeks since then when some had no report. The first week has none (NULL).
    """
    facts = facts.where("confirmed IS NOT NULL").withColumn("week_start", F.date_trunc("week", "_date").cast("date"))
    weekly = latest_per_series(facts, [*SERIES, "week_start"], "_date", ["confirmed"])
    before = Window.partitionBy(*SERIES).orderBy("week_start")
    weeks_between = F.datediff("week_start", F.lag("week_start").over(before)) / 7
    return weekly.select(*SERIES, "week_start", ((F.col("confirmed") - F.lag("confirmed").over(before)).cast("double") / weeks_between).alias("new_cases"))


def forecast_weekly_cases(spark: SparkSession, data_dir: str, half_life: float = 4.0) -> DataFrame:
    """Next week's new confirmed cases per country and disease from a weighted linear trend over all weeks.

    A week counts half as much as one ``half_life`` weeks later. The line through the weeks is extended by one week and floored at 0; a single week is repeated.
    """
    weekly = weekly_new_cases(facts_frame(Inputs(spark, data_dir))).select(
        *SERIES, "week_start", F.col("new_cases").alias("y"),
        (F.datediff("week_start", F.max("week_start").over(Window.partitionBy(*SERIES))) / 7).alias("x"),  # 0 in the last week
    ).where("y IS NOT NULL").withColumn("weight", F.pow(F.lit(2.0), F.col("x") / half_life))

    def total(value: Column) -> Column:
        return F.sum(F.col("weight") * value)

    x, y = F.col("x"), F.col("y")
    sums = weekly.groupBy(*SERIES).agg(
        F.max("week_start").alias("last_week_start"), F.count(F.lit(1)).cast("int").alias("weeks_used"), F.max_by("y", "x").alias("last"),
        total(F.lit(1)).alias("w"), total(x).alias("wx"), total(y).alias("wy"), total(x * x).alias("wxx"), total(x * y).alias("wxy"),
    )
    slope = (F.col("w") * F.col("wxy") - F.col("wx") * F.col("wy")) / (F.col("w") * F.col("wxx") - F.col("wx") * F.col("wx"))
    trend = F.when(F.col("weeks_used") > 1, (F.col("wy") - slope * F.col("wx")) / F.col("w") + slope).otherwise(F.col("last"))
    return sums.select(
        *SERIES, "last_week_start", F.date_add("last_week_start", 7).alias("forecast_week_start"), "weeks_used",
        F.greatest(trend, F.lit(0.0)).alias("forecast_new_confirmed"),
    )


def outbreak_totals_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals per continent and worldwide on every reporting date, each country counting with its latest report.

    A report counts as a change against the country's report before it, so a running sum of the changes on each date
    holds every country's latest report, also that of countries silent on that date. Output: one row per disease, area (a
    continent or ``world``) and date from the area's first report on, with the countries counted and those that report on the date.
    """
    inputs = Inputs(spark, data_dir)
    continent = F.broadcast(inputs.dims["continent"].select("id_continent", F.col("name").alias("area")))
    facts = facts_frame(inputs).select(*SERIES, "_date", "confirmed", "deaths")
    facts = facts.join(_country(inputs, "id_continent"), "id_country").join(continent, "id_continent")
    before = Window.partitionBy(*SERIES).orderBy("_date")
    zero = F.lit(0).cast("decimal(20,0)")
    first = F.lag("_date").over(before).isNull()
    changes = [first.cast("long").alias("countries")]
    for m in ("confirmed", "deaths"):
        known, was_known = F.col(m).isNotNull().cast("long"), F.coalesce(F.lag(F.col(m).isNotNull().cast("long")).over(before), F.lit(0))
        changes += [(F.coalesce(m, zero) - F.coalesce(F.lag(m).over(before), zero)).alias(m), (known - was_known).alias(f"{m}_known")]
    summed = ("countries", "confirmed", "confirmed_known", "deaths", "deaths_known", "reporting")
    changes = facts.select("id_disease", "area", "_date", *changes, F.lit(1).cast("long").alias("reporting"))
    by_area = changes.groupBy("id_disease", "area", "_date").agg(*(F.sum(c).alias(c) for c in summed))
    world = by_area.groupBy("id_disease", F.lit("world").alias("area"), "_date").agg(*(F.sum(c).alias(c) for c in summed))
    by_area = by_area.unionByName(world)

    # Continents have a row on every date of their disease, also when none of their countries reports.
    every_date = by_area.where("area = 'world'").select("id_disease", "_date").join(by_area.select("id_disease", "area").distinct(), "id_disease")
    so_far = Window.partitionBy("id_disease", "area").orderBy("_date").rowsBetween(Window.unboundedPreceding, 0)
    running = every_date.join(by_area, ["id_disease", "area", "_date"], "left").select(
        "id_disease", "area", "_date", F.coalesce("reporting", F.lit(0)).alias("reporting"), *(F.sum(c).over(so_far).alias(c) for c in summed[:-1]))
    return running.where("countries > 0").select(
        "id_disease", "area", "_date", *(F.when(F.col(f"{m}_known") > 0, F.col(m)).cast("decimal(30,0)").alias(m) for m in ("confirmed", "deaths")), "countries", "reporting")


def testing_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests, share of positive tests and tests per million inhabitants, per snapshot and country.

    Rows without a country, a number of cases or a number of tests are left out; spellings of a country are summed, snapshots never.
    """
    inputs = Inputs(spark, data_dir)
    rows = inputs.table("covid_summary").select("source_file", F.col("country").alias("place"), parse_count("total_confirmed").alias("confirmed"), parse_count("total_tests").alias("tests"))
    per_place = materialize(sum_measures(rows.where("confirmed IS NOT NULL AND tests IS NOT NULL"), ["source_file", "place"], ["confirmed", "tests"]))
    ids = bounded_broadcast(place_country_ids(inputs, per_place.select("place")), per_place.count())
    totals = sum_measures(per_place.join(ids, "place"), ["source_file", "id_country"], ["confirmed", "tests"]).join(_country(inputs, "population"), "id_country")
    confirmed, tests = F.col("confirmed").cast("double"), F.col("tests").cast("double")
    return totals.select(
        "source_file", "id_country", F.col("confirmed").cast("decimal(30,0)"), F.col("tests").cast("decimal(30,0)"),
        F.when(tests != 0, confirmed / tests).alias("positivity"), F.try_divide(tests * 1_000_000, F.col("population").cast("double")).alias("tests_per_million"),
    )


def outcomes_by_wealth(spark: SparkSession, data_dir: str, groups: int = 5) -> DataFrame:
    """Case load and fatality per disease in equal groups of countries, from the poorest (1) to the richest."""
    inputs = Inputs(spark, data_dir)
    latest = latest_totals_frame(inputs).where("confirmed IS NOT NULL AND deaths IS NOT NULL")
    placed = latest.join(_country(inputs, "pib", "population"), "id_country")
    by_wealth = Window.partitionBy("id_disease").orderBy(F.col("pib").cast("double") / F.col("population"), "id_country")
    people = F.sum("population").cast("double")
    return placed.withColumn("wealth_group", F.ntile(groups).over(by_wealth)).groupBy("id_disease", "wealth_group").agg(
        F.count(F.lit(1)).alias("countries"),
        (F.sum(F.col("pib").cast("double")) / people).alias("gdp_per_head"),
        (F.sum(F.col("confirmed").cast("double")) * 1_000_000 / people).alias("confirmed_per_million"),
        F.try_divide(F.sum(F.col("deaths").cast("double")), F.sum(F.col("confirmed").cast("double"))).alias("fatality"),
    )
