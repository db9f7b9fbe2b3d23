"""Tables landed as folders of part files, long chains of names, and strict request bodies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epiforge.operators.checks import is_json_object, last_keys_win
from epiforge.operators.rollup import sum_measures, to_counts
from epiforge.plans import analytics, dimensions
from epiforge.streaming.request_rates import stream_request_rates


def test_stream_reads_a_table_of_part_files(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/api_requests.parquet")
    log.repartition(3).write.parquet(f"{tmp_path}/api_requests.parquet")
    assert stream_request_rates(spark, str(tmp_path)).agg(F.sum("requests")).first()[0] == log.count()


@pytest.mark.parametrize("body, expected", [('{"name": "x"}', True), (' {"a": [1, 2]} ', True), ("{'name':'x'}", False), ('{"name":"y"} junk', False),
                                            ('{"a":1,"a":2}', True), ('{"a":{"b":1,"b":2}}', True), ('{"a":1}] [{}', False), ('{"a":1}} {"x":{}', False), ('{"a":NaN}', False),
                                            ('{"a":1},{"b":2}', False), ("[1]", False), ("", False), (None, False)])
def test_only_a_whole_json_object_passes(spark, body, expected):
    # Bodies made up for the test.
    frame = spark.createDataFrame([(body,)], "body string")
    assert frame.select(is_json_object(F.col("body"))).first()[0] is expected


def test_the_last_of_repeated_keys_wins(spark):
    # Bodies made up for the test.
    bodies = ['{"a":1,"b":"x","a":2}', '{"a": 1}', "junk", None, '{"n":null,"n":true,"n":[1,{"k":2}]}']
    frame = spark.createDataFrame([(body,) for body in bodies], "body string")
    assert [row[0] for row in frame.select(last_keys_win(F.col("body"))).collect()] == ['{"b":"x","a":2}', '{"a": 1}', "junk", None, '{"n":[1,{"k":2}]}']


def test_an_overflowing_place_does_not_vanish_from_its_country(spark):
    rows = spark.createDataFrame([("a", "x", 2**63 - 1), ("a", "x", 1), ("a", "y", 5), ("b", "z", 7)], "country string, place string, n long")
    totals = sum_measures(sum_measures(rows, ["country", "place"], ["n"]), ["country"], ["n"])
    assert {row.country: row.n for row in totals.select("country", *to_counts(["n"])).collect()} == {"a": None, "b": 7}


@pytest.mark.parametrize("values", [(2**63 - 1, 5, -10), (2**63 - 1, -10, 5), (-(2**63), -1, 6), (-1, -(2**40), 3)])
def test_sums_pass_64_bits_on_the_way_in_any_order(spark, values):
    rows = spark.createDataFrame([("a", value) for value in values], "country string, n long").coalesce(1)
    assert sum_measures(rows, ["country"], ["n"]).select(*to_counts(["n"])).first().n == sum(values)


def test_dimension_list_and_wealth_groups(spark, sf0001):
    listed = dimensions.list_dimension_rows(spark, sf0001).toPandas()
    assert set(listed.resource) == {"disease", "region", "continent", "climat_type", "country_climat_type"}
    assert not listed.duplicated(["resource", "row_key"]).any()
    wealth = analytics.outcomes_by_wealth(spark, sf0001).toPandas()
    for _, disease in wealth.groupby("id_disease"):
        ranked = disease.sort_values("wealth_group")
        assert ranked.gdp_per_head.is_monotonic_increasing and ranked.countries.max() - ranked.countries.min() <= 1
