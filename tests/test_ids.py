"""Consecutive ids: both distributed methods give 1..N in order, with no gaps."""

from pyspark.sql import functions as F

from epiforge.operators.ids import assign_ids


def test_range_partitioned_ids(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    got = assign_ids(df, ["k"], "n").orderBy("k").collect()
    assert [r["n"] for r in got] == list(range(1, 5001))
    assert [r["k"] for r in got] == list(range(5000))


def test_grouped_ids_with_start(spark):
    df = spark.range(0, 600).select((F.col("id") % 6).alias("g"), (F.col("id") / 6).cast("int").alias("k"))
    got = assign_ids(df, ["g", "k"], "n", start=11, group_cols=["g"]).orderBy("g", "k").collect()
    assert [r["n"] for r in got] == list(range(11, 611))


def test_bounded_single_task_ids(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "k int")
    got = assign_ids(df, ["k"], "n", bound=3).orderBy("k").collect()
    assert [r["n"] for r in got] == [1, 2, 3]
