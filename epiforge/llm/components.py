"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiforge.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Root of every linked node: ``node, root``, where root is the smallest node reachable.

    ``links`` has two columns of one ordered type. Alternates the large-star and
    small-star steps until no link changes, so long chains shrink by halves. Each
    step keeps at most as many links as it got, and nothing is gathered on the
    driver but a count and a checksum. Nodes without a link to another are left out.
    """
    left, right = links.columns
    links = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
    links = materialize(links.where("node > root").distinct())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links
        seen = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").select(F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("low").alias("root"))
        links = materialize(small.distinct())
