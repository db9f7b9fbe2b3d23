"""Mix sources to target weights by entropy balancing.

Each source gets a target number of words. Documents get rates as close as
possible to 1 in relative entropy, between 0 and ``most`` copies, such that the
expected words of every source meet its target. The dual of that convex problem
has one multiplier per source, and the rate of a document is its size tilted
exponentially by the multiplier: ``most / (1 + (most - 1) exp(-m size))``.
Newton steps, each one aggregate over all documents, find the multipliers. Rates are then
rounded to copies by a hash of the document id plus an offset per source, chosen by further
aggregates so that the words taken, not just those expected, come near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiforge.llm.text import count_words
from epiforge.session import materialize

TOLERANCE = 1e-4  # of the words expected; rounding settles the rest


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size`` (one row each).

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``share``
    of all sizes. A target stops at ``most`` times its source's size; the excess goes to the others by weight until
    none is above. In order of size per weight, the stopped sources come first, so running sums find the level
    at which the rest share what is left.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.array(*map(F.lit, weights))[(F.row_number().over(by_name) - 1) % len(weights)]
    ceiling = F.col("source_size") * most
    rows = sources.withColumn("weight", weight.cast("double")).withColumn("room", ceiling / F.col("weight"))
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(ceiling).over(before), F.lit(0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = rows.withColumn("level", left / weights_left)
    # From the first source with room above its level on, that level holds for all.
    shared = F.first(F.when(F.col("room") >= F.col("level"), F.col("level")), ignorenulls=True).over(by_room)
    return level.withColumn("shared", shared).select("source", "source_size", F.coalesce(F.least(ceiling.cast("double"), F.col("shared") * F.col("weight")), ceiling.cast("double")).alias("target"))


def _rate(most: int) -> Column:
    """Copies expected of a document; sizes count in units of the source's mean."""
    return F.when(F.col("full"), F.lit(float(most))).otherwise(most / (1 + (most - 1) * F.exp(-F.col("multiplier") * F.col("size") / F.col("mean_size"))))


def balance(sizes: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """Add each source's ``multiplier`` to its target.

    Newton's method on the log-odds of the words expected, which are nearly linear in the multiplier.
    """
    # Documents of one size have one rate, so steps run over the distinct sizes of a source.
    counts = materialize(sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")))
    means = counts.groupBy("source").agg(F.greatest(F.sum(F.col("size") * F.col("docs")), F.lit(1)).alias("words"), F.sum("docs").alias("docs")).select("source", (F.col("words") / F.col("docs")).alias("mean_size")).withColumnRenamed("source", "name")
    room = most * F.col("source_size")
    state = targets.join(means, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    state = state.withColumns({"full": F.col("target") >= room, "multiplier": F.lit(0.0)})
    while True:
        words = F.col("size") * F.col("docs") * _rate(most)
        slope = words * (1 - _rate(most) / most) * F.col("size") / F.col("mean_size")
        expected = (counts.withColumnRenamed("source", "name").join(state, F.col("source").eqNullSafe(F.col("name")))
                    .groupBy(*state.columns).agg(F.sum(words).alias("words"), F.sum(slope).alias("slope")))

        def odds(amount: Column) -> Column:
            return F.log(amount / (room - amount))

        done = F.col("full") | (F.abs(F.col("words") - F.col("target")) <= TOLERANCE * F.col("target"))
        step = (odds(F.col("target")) - odds(F.col("words"))) * F.col("words") * (1 - F.col("words") / room) / F.col("slope")
        state = materialize(expected.select(*targets.columns, "mean_size", "full", F.when(done, F.col("multiplier")).otherwise(F.col("multiplier") + step).alias("multiplier"), done.alias("done")))
        if state.where(~F.col("done")).isEmpty():
            return state.drop("done")
        state = state.drop("done")


def _chance() -> Column:
    """A number in [0, 1) fixed by a document's id."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)


def round_offsets(sizes: DataFrame, balanced: DataFrame, most: int, bins: int = 4096) -> DataFrame:
    """Add the rounding ``offset`` at which each source's copies come nearest to its target.

    A document gains its j-th copy at offset j - rate - chance. Each pass adds up the sizes gained in every one of
    ``bins`` stretches of offsets, and the next pass looks into the stretch in which the sum passes the target.
    """
    state = balanced.withColumns({"low": F.lit(-1.0), "high": F.lit(1.0), "under": F.lit(0.0), "over": F.lit(0.0)})
    columns = [c for c in state.columns if c != "source"]
    for _ in range(3):  # 4096 ** 3 stretches: finer than the chances
        known = state.withColumnRenamed("source", "name")
        same = F.col("source").eqNullSafe(F.col("name"))
        gained = (sizes.join(known, same).withColumn("at", F.explode(F.transform(F.sequence(F.lit(1), F.lit(most)), lambda j: j - _rate(most) - _chance())))
                  .where(F.col("at") <= F.col("high"))
                  .withColumn("bin", F.greatest(F.ceil((F.col("at") - F.col("low")) / (F.col("high") - F.col("low")) * bins), F.lit(0)))
                  .groupBy("source", "bin").agg(F.sum("size").alias("gain")))
        by_source = Window.partitionBy("source").orderBy("bin")  # at most one row for each stretch
        sums = gained.withColumns({"taken": F.sum("gain").over(by_source), "next": F.lead("bin").over(by_source)})
        sums = sums.withColumn("more", F.lead("taken").over(by_source))
        near = sums.join(known, same, "right").withColumn("fits", F.col("taken") <= F.col("target"))
        # The last bin that fits, or what lies before the first bin if none does.
        best = near.groupBy("name", *columns).agg(F.max_by(F.struct("bin", "taken", "next", "more"), F.when(F.col("fits"), F.col("bin"))).alias("last"), F.min_by(F.struct("bin", "taken"), "bin").alias("first"))
        width = (F.col("high") - F.col("low")) / bins
        upper = F.coalesce(F.when(F.col("last").isNull(), F.col("first.bin")).otherwise(F.col("last.next")), F.lit(0))
        total = F.coalesce(F.when(F.col("last").isNull(), F.col("first.taken")).otherwise(F.col("last.more")), F.col("last.taken"), F.lit(0))
        best = best.select(F.col("name").alias("source"), *balanced.columns[1:], (F.col("low") + width * (upper - 1)).alias("low"), (F.col("low") + width * upper).alias("high"),
                           (F.col("target") - F.coalesce("last.taken", F.lit(0))).alias("under"), (total - F.col("target")).alias("over"))
        state = materialize(best)
    offset = F.when(F.col("full"), F.lit(0.0)).when(F.abs("over") < F.abs("under"), F.col("high")).otherwise(F.col("low"))
    return state.select("source", *balanced.columns[1:], offset.alias("offset"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs``.

    A document's size is its number of words; ``copies`` (0 to ``most``) is how often the mix takes
    it. Reruns agree. Null sources form one source, the last. Null and empty texts have size 0 and
    are taken or left by the same rule. Repeated rows get the same copies. An empty table gives an empty
    result. Other columns are ignored.
    """
    sizes = materialize(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sources, weights, share, most))
    plan = round_offsets(sizes, balance(sizes, targets, most), most).withColumnRenamed("source", "name")
    copies = F.least(F.greatest(F.floor(_rate(most) + _chance() + F.col("offset")), F.lit(0)), F.lit(most)).cast("long")
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies")))
