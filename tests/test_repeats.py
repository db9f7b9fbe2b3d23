"""Repeated rows against plain grouping, and what a task holds to find them."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from epiforge.operators import repeats


def test_repeated_rows_match_a_plain_count(spark, monkeypatch):
    rows = [("a", None), (None, "a"), ("a", None), ("a", "b"), (None, None), (None, None), (None, None), ("A", "b"), ("", None)]
    frame = spark.createDataFrame(rows, "x string, y string").repartition(3)
    expected = {row: n for row, n in Counter(rows).items() if n > 1}
    for same_hash in (False, True):  # rows must also be told apart when all hashes are equal
        if same_hash:
            monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(1).cast("long"))
        assert {(r.x, r.y): r.n for r in repeats.count_repeated(frame).collect()} == expected
        assert Counter(map(tuple, repeats.drop_repeated(frame).collect())) == Counter(set(rows))


def test_only_hashes_are_grouped_for_all_rows(spark, tmp_path):
    wide = spark.range(1000).select(*(F.concat(F.lit(f"{i} "), "id").alias(f"c{i}") for i in range(5)))
    wide.write.parquet(f"{tmp_path}/wide")
    plan = repeats.count_repeated(spark.read.parquet(f"{tmp_path}/wide"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [c0") < plan.index("Join LeftSemi")  # whole rows are grouped above the join that leaves the repeated ones
