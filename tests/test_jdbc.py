"""JDBC append, reload and partitioned scan against an in-process, in-memory database."""

from decimal import Decimal

from epiforge.sources import jdbc_append, jdbc_scan

URL = "jdbc:derby:memory:epiforge_test;create=true"
DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_append_reload_and_partitioned_scan(spark):
    rows = [(i, f"c{i}", Decimal(i * 10)) for i in range(1, 21)]
    df = spark.createDataFrame(rows, "id_statement int, country string, confirmed decimal(20,0)")
    jdbc_append(df, URL, "facts", batchsize=7, properties=DRIVER)
    jdbc_append(df.limit(5), URL, "facts", properties=DRIVER)
    scanned = jdbc_scan(spark, URL, "facts", ["id_statement", "confirmed"], "id_statement", 1, 20, 4, DRIVER)
    assert scanned.rdd.getNumPartitions() == 4
    assert scanned.count() == 25
    # A reload empties the table first, so a rerun does not duplicate.
    jdbc_append(df, URL, "facts", properties=DRIVER, truncate_first=True)
    again = jdbc_scan(spark, URL, "facts", properties=DRIVER)
    assert sorted(r["id_statement"] for r in again.filter("id_statement > 15").collect()) == [16, 17, 18, 19, 20]
    assert again.count() == 20
