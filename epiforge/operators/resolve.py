"""Place-name resolution: free-text country names to ISO3 codes and country ids.

Resolution runs on the *distinct* place texts, never per feed row: the
number of spellings is tiny next to the number of reports, so the alias
joins (an equi-join for exact aliases, a nested-loop join with a regular
expression for pattern aliases) touch a few thousand rows at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiforge.functions.text import normalize_name
from epiforge.session import bounded_broadcast


def resolve_places(places: DataFrame, aliases: DataFrame, place_col: str = "place",
                   alias_bound: int | None = None) -> DataFrame:
    """Map every distinct raw text of ``place_col`` to an ISO3 code.

    The text is normalised (Unicode white space stripped at both ends, then
    lower-cased). An exact alias matches when its pattern equals the
    normalised text; a regex alias when its expression finds a match in it
    (patterns carry their own anchors). Among matches the lowest priority
    wins, then exact before regex, then the smallest code. NULL, empty or
    unmatched texts get a NULL code; texts with equal normal forms always
    get equal codes.

    Output: ``place`` (raw text, NULL kept as one value), ``iso_code``.
    """
    distinct = places.select(F.col(place_col).alias("place")).distinct()
    normal = distinct.select("place", normalize_name("place").alias("n"))
    names = normal.select("n").filter(F.col("n").isNotNull() & (F.col("n") != "")).distinct()

    alias_cols = aliases.select(
        F.col("pattern"), F.col("is_regex"), F.col("iso_code"), F.col("priority")
    )
    exact_aliases = bounded_broadcast(alias_cols.filter(~F.col("is_regex")), alias_bound)
    regex_aliases = bounded_broadcast(alias_cols.filter(F.col("is_regex")), alias_bound)

    exact = names.join(exact_aliases, names["n"] == exact_aliases["pattern"], "inner")
    by_pattern = names.join(regex_aliases, F.expr("regexp_like(n, pattern)"), "inner")
    matches = exact.unionByName(by_pattern).select("n", "iso_code", "priority", "is_regex")
    best = matches.groupBy("n").agg(
        F.min_by("iso_code", F.struct("priority", "is_regex", "iso_code")).alias("iso_code")
    )
    return normal.join(best, "n", "left").select("place", "iso_code")


def country_ids_by_code(country: DataFrame) -> DataFrame:
    """ISO3 code -> id_country; of several countries with one code the highest id wins."""
    return country.groupBy("iso_code").agg(F.max("id_country").alias("id_country"))


def attach_country_id(place_codes: DataFrame, country: DataFrame, country_bound: int | None = None) -> DataFrame:
    """Place text -> id_country for the places whose code names a country.

    Unresolved places and codes missing from the dimension drop out (inner
    join); the dimension is aggregated per code first so rows never multiply.
    """
    ids = bounded_broadcast(country_ids_by_code(country), country_bound)
    return place_codes.join(ids, "iso_code", "inner").select("place", "id_country")


def disease_id_column(df: DataFrame, disease: DataFrame, name: str, disease_bound: int | None = None) -> DataFrame:
    """Add ``id_disease`` for the disease called ``name``; an unknown name is an error.

    The id is a scalar subquery over the (seed-sized) disease table, so the
    lookup stays in the plan and runs once, not per row or on the driver.
    """
    found = disease.filter(F.col("name") == F.lit(name)).agg(F.min("id_disease")).scalar()
    checked = F.coalesce(found, F.raise_error(F.lit(f"unknown disease: {name}")).cast("int"))
    return df.withColumn("id_disease", checked.cast("int"))
