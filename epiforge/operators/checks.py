"""Constraint checks that a relational database would enforce, as data-quality operators.

Each check returns violations as rows ``(table_name, rule, column_name, row_key)``
rather than raising, so a whole table or change batch is checked in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

VIOLATION_COLUMNS = ("table_name", "rule", "column_name", "row_key")


def row_key(cols: Sequence[str]) -> Column:
    """Primary key rendered as text (composite keys joined with ',')."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def missing_required_key(body: Column, required: Sequence[str]) -> Column:
    """First required member absent from a JSON object body (an explicit null is present).

    NULL when all are present or when the body is not a JSON object.
    """
    keys = F.json_object_keys(body)
    absent = F.array_except(F.array(*[F.lit(k) for k in required]), keys)
    return F.try_element_at(absent, F.lit(1))


def is_json_object(body: Column) -> Column:
    """True for a body that is one JSON object and nothing else; a key may be repeated.

    Inside brackets, and as the member of an object, text after the object breaks the parse or makes a second element.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", STRICT_JSON)
    member = F.from_json(F.concat(F.lit('{"b":'), body, F.lit("}")), "map<string,map<string,string>>", STRICT_JSON)
    return F.coalesce((F.size(listed) == 1) & (F.size(member) == 1), F.lit(False))


def last_keys_win(body: Column) -> Column:
    """A JSON object body in which each repeated key keeps its last value; every other text as it is."""
    entries = F.map_entries(F.from_json(body, "map<string,variant>", STRICT_JSON))
    last = F.filter(entries, lambda entry, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later.key == entry.key))
    return F.when(F.try_parse_json(body).isNull() & is_json_object(body), F.coalesce(F.to_json(F.map_from_entries(last)), body)).otherwise(body)


def check_not_null(df: DataFrame, table: str, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One violation per NULL in a mandatory column (all columns checked in one pass)."""
    flagged = F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    )
    return df.select(row_key(key).alias("row_key"), F.explode(flagged).alias("column_name")).select(
        F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"), "column_name", "row_key"
    )


def check_unique(df: DataFrame, table: str, key: Sequence[str], columns: Sequence[str],
                 label: str | None = None) -> DataFrame:
    """One violation per row key whose ``columns`` value occurs more than once (NULLs ignored).

    Counts per value with a partial aggregate, then reports only the rows of
    repeated values (a semi join), never pairs of rows.
    """
    present = df
    for c in columns:
        present = present.filter(F.col(c).isNotNull())
    repeated = present.groupBy(*columns).count().filter(F.col("count") > 1).drop("count")
    dupes = present.join(repeated, list(columns), "left_semi")
    return dupes.select(
        F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
        F.lit(label or ",".join(columns)).alias("column_name"), row_key(key).alias("row_key"),
    ).distinct()


def check_foreign_key(df: DataFrame, table: str, key: Sequence[str], column: str,
                      parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose non-NULL ``column`` matches no parent key (an anti join)."""
    parents = parent.select(F.col(parent_key).alias(column)).distinct()
    orphans = df.filter(F.col(column).isNotNull()).join(parents, column, "left_anti")
    return orphans.select(
        F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"),
        F.lit(column).alias("column_name"), row_key(key).alias("row_key"),
    )


def check_bounds(df: DataFrame, table: str, key: Sequence[str],
                 max_lengths: dict[str, int], decimals: dict[str, tuple[int, int]]) -> DataFrame:
    """Over-long strings and numbers outside their declared precision, in one pass."""
    flags = [F.when(F.length(c) > n, F.lit(c)) for c, n in max_lengths.items()]
    for c, (p, s) in decimals.items():
        limit = F.lit(str(10 ** (p - s))).cast("decimal(38,0)")
        flags.append(F.when(F.abs(F.col(c).cast("decimal(38,6)")) >= limit, F.lit(c)))
    if not flags:
        return df.limit(0).select(*[F.lit(None).cast("string").alias(c) for c in VIOLATION_COLUMNS])
    return df.select(row_key(key).alias("row_key"), F.explode(F.array_compact(F.array(*flags))).alias("column_name")).select(
        F.lit(table).alias("table_name"), F.lit("bounds").alias("rule"), "column_name", "row_key"
    )
