"""Facts put right: false dips in country totals repaired, and edits kept when newly landed files refresh the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiforge.functions import normalize_name, parse_count, parse_iso_date
from epiforge.operators.ids import assign_ids
from epiforge.operators.repeats import drop_repeated
from epiforge.operators.rollup import sum_measures
from epiforge.plans.api_log import MEASURES, ApiContext, _statement_values, changed_tables
from epiforge.plans.api_replay import SUCCESS, first_counts, log_writes, settle
from epiforge.plans.context import Inputs
from epiforge.plans.feeds import COVID, FEEDS, clean_feed, countries_of, country_totals, member_filter
from epiforge.plans.landed_totals import landed_place_totals
from epiforge.plans.warehouse import STATEMENT_COLUMNS, conform_facts, number_facts, statements_frame
from epiforge.session import materialize

FACT_KEY = ("id_disease", "id_country", "_date")


def repair_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """COVID-19 totals per day and country in which a province without a readable report counts with its latest one.

    A total is the sum over the provinces that report on the day, so it dips when one is missing. Here each report counts as a change
    against the province's report before it; running sums of a country's changes then hold every province's latest report, without
    a row per province and day. Rows that are equal in every column count once, and a row needs only the measure in question.
    ``carried`` counts the provinces whose confirmed cases come from an earlier date.
    """
    inputs = Inputs(spark, data_dir)
    rows = drop_repeated(inputs.table(COVID.table).where(member_filter(COVID))).select(
        parse_iso_date("date").alias("_date"), F.col("country_region").alias("place"), F.coalesce(normalize_name("province_state"), F.lit("")).alias("province"),
        parse_count("confirmed").alias("confirmed"), parse_count("deaths").alias("deaths"),
    ).where("_date IS NOT NULL AND (confirmed IS NOT NULL OR deaths IS NOT NULL)")
    per_place = materialize(sum_measures(rows, ["_date", "place", "province"], ["confirmed", "deaths"]))
    reports = sum_measures(per_place.join(countries_of(inputs, per_place), "place"), ["id_country", "province", "_date"], ["confirmed", "deaths"])

    before = Window.partitionBy("id_country", "province").orderBy("_date").rowsBetween(Window.unboundedPreceding, -1)
    changes = []
    for m in ("confirmed", "deaths"):
        last = F.last(m, ignorenulls=True).over(before)
        changes += [(F.col(m) - F.coalesce(last, F.lit(0))).alias(m), (F.col(m).isNotNull() & last.isNull()).cast("long").alias(f"{m}_new")]
    summed = ("confirmed", "confirmed_new", "deaths", "deaths_new")
    changes = reports.select("id_country", "_date", F.col("confirmed").isNotNull().cast("long").alias("reporting"), *changes)
    by_day = changes.groupBy("id_country", "_date").agg(*(F.sum(c).alias(c) for c in (*summed, "reporting")))
    so_far = Window.partitionBy("id_country").orderBy("_date").rowsBetween(Window.unboundedPreceding, 0)
    running = by_day.select("id_country", "_date", "reporting", *(F.sum(c).over(so_far).alias(f"_{c}") for c in summed))
    # Every total has a row here, since the rows behind it have a date, a country and both measures.
    return clean_feed(inputs, COVID).select("_date", "id_country", "confirmed", "deaths").join(running, ["_date", "id_country"]).select(
        "_date", "id_country", "confirmed", "deaths", F.col("_confirmed").cast("decimal(30,0)").alias("repaired_confirmed"),
        F.when(F.col("_deaths_new") > 0, F.col("_deaths")).cast("decimal(30,0)").alias("repaired_deaths"), (F.col("_confirmed_new") - F.col("reporting")).alias("carried"),
    )


def facts_before(spark: SparkSession, data_dir: str, late_members: str) -> DataFrame:
    """The numbered facts as they were before the COVID-19 members landed whose name contains ``late_members``."""
    inputs = Inputs(spark, data_dir)
    early = landed_place_totals(inputs).where((F.col("feed") != COVID.feed) | ~F.col("source").contains(late_members))
    return materialize(number_facts(conform_facts(country_totals(inputs, FEEDS, early))))


def keep_edits(ctx: ApiContext, new: DataFrame) -> DataFrame:
    """``new`` facts with the edits that the requests of ``ctx`` made to its facts: the fact columns, ``origin`` and ``feed_changed``.

    Facts of both loads match by disease, country and date, because a refresh numbers them anew. An updated fact takes the id of the new fact that
    it stands for; inserted rows are numbered after the last fact, in the order in which they were made.
    """
    old = ctx.tables["statement"]
    ctx.requests = ctx.requests.where("resource = 'statement'")
    writes = materialize(log_writes(ctx))
    settled = settle(writes.drop("body"), *first_counts(ctx, writes)).where(F.col("outcome").isin(*SUCCESS)).join(writes.select("seq", "body"), "seq")
    last = materialize(settled.groupBy(F.col("key").cast("bigint").alias("edited")).agg(F.max_by(F.struct("op", "body"), "seq").alias("last")).select("edited", "last.*"))

    # Only facts that requests touched are compared; the others of both loads are never joined with each other.
    touched = materialize(old.join(last, F.col("id_statement") == F.col("edited"), "left_semi"))
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(f"was.{m}").eqNullSafe(F.col(f"now.{m}"))
    matching = touched.alias("was").join(new.alias("now"), list(FACT_KEY)).select(
        F.col("was.id_statement").alias("edited"), F.col("now.id_statement").alias("id_statement"), (~same).alias("feed_changed"))
    edits = materialize(last.where("op != 'delete'").select("edited", *_statement_values()).join(matching, "edited", "left").withColumn(
        "feed_changed", F.coalesce("feed_changed", F.lit(False))))
    after_last = new.agg(F.coalesce(F.max("id_statement"), F.lit(0)) + 1).scalar()
    added = assign_ids(edits.where("id_statement IS NULL").drop("id_statement"), ["edited"], "id_statement", start=after_last)
    edits = edits.where("id_statement IS NOT NULL").unionByName(added).withColumn("origin", F.lit("edit"))
    kept = new.join(touched, list(FACT_KEY), "left_anti").withColumns({"origin": F.lit("feed"), "feed_changed": F.lit(False)})
    return kept.select(*STATEMENT_COLUMNS, "origin", "feed_changed").unionByName(edits.drop("edited"))


def refresh_keeping_edits(spark: SparkSession, data_dir: str, late_members: str = "late") -> DataFrame:
    """Refresh the facts with late members without losing edits, and flag edits whose source data has changed since.

    The logged inserts, updates and deletions of facts apply to the facts as they were before the late members landed. Feed facts that were
    updated or deleted stay so; all others are taken from the refreshed load. The merged table is written to this job's
    folder. Output: one row per fact, with ``origin`` (``feed`` or ``edit``) and ``feed_changed``.
    """
    ctx = ApiContext(spark, data_dir)
    ctx.tables["statement"] = facts_before(spark, data_dir, late_members)
    merged = keep_edits(ctx, statements_frame(ctx.inputs))
    changed_tables(spark, "refresh_keeping_edits").write("statement", merged.select(*STATEMENT_COLUMNS))
    return merged.select("origin", "_date", *MEASURES, "id_disease", "id_country", "feed_changed")
