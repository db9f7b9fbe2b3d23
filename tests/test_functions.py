"""Column functions on small made-up rows, including odd ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from epiforge.functions import (
    billions_to_dollars,
    normalize_name,
    pair_element,
    parse_count,
    parse_date_or_default,
    parse_iso_date,
    parse_money,
    title_case,
)


def one_col(spark, values, col_type="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {col_type}")


def test_parse_count_is_lenient(spark):
    cells = ["12", "12.5", "-3.7", " 5 ", "1,234", "NaN", "abc", "", None, "1e5", "99999999999999999999", ".5"]
    got = [r[0] for r in one_col(spark, cells).select(parse_count("v")).collect()]
    assert got == [12, 12, -3, 5, None, None, None, None, None, 100000, None, 0]


def test_parse_iso_date_rejects_other_shapes(spark):
    cells = ["2020-01-22", "2021-02-30", "2020-13-01", "31/12/2020", "0000-00-00", None, "2020-1-5"]
    got = [r[0] for r in one_col(spark, cells).select(parse_iso_date("v")).collect()]
    assert got == [dt.date(2020, 1, 22), None, None, None, None, None, None]


def test_parse_date_or_default_uses_run_date(spark):
    got = [r[0] for r in one_col(spark, ["2020-01-22", "junk"]).select(
        parse_date_or_default("v", "2024-01-01")).collect()]
    assert got == [dt.date(2020, 1, 22), dt.date(2024, 1, 1)]


def test_normalize_strips_unicode_space(spark):
    # Made-up spellings with a tab and a no-break space around them.
    got = [r[0] for r in one_col(spark, ["  Aland\t", "ÉCOSSE", None]).select(normalize_name("v")).collect()]
    assert got == ["aland", "écosse", None]


def test_title_case_starts_a_run_after_hyphen_and_apostrophe(spark):
    got = [r[0] for r in one_col(spark, ["guinea-bissau", "cote d'ivoire", "bosnia and herzegovina", None]).select(
        title_case("v")).collect()]
    assert got == ["Guinea-Bissau", "Cote D'Ivoire", "Bosnia And Herzegovina", None]


def test_parse_money(spark):
    got = [r[0] for r in one_col(spark, ["$1,234.50", None, "12"]).select(parse_money("v")).collect()]
    assert got == [1234.5, None, 12.0]
    with pytest.raises(Exception):
        one_col(spark, ["abc"]).select(parse_money("v")).collect()
    lenient = [r[0] for r in one_col(spark, ["abc"]).select(parse_money("v", strict=False)).collect()]
    assert lenient == [None]


def test_billions_to_dollars_exact_cents(spark):
    got = [r[0] for r in one_col(spark, [2.5, 0.25, 1.0000000001], "double").select(
        billions_to_dollars("v")).collect()]
    assert got == [Decimal("2500000000.00"), Decimal("250000000.00"), Decimal("1000000000.10")]


def test_pair_element_needs_two_items(spark):
    df = spark.createDataFrame([([10.0, 20.0],), ([7.0],), (None,)], "v array<double>")
    got = [tuple(r) for r in df.select(pair_element("v", 1), pair_element("v", 2)).collect()]
    assert got == [(10.0, 20.0), (None, None), (None, None)]
