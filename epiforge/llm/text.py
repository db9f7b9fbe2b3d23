"""Column functions over whole texts, where a word is a run of characters other than ASCII blanks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def collapse_blanks(text: Column) -> Column:
    """Null as empty, and every run of space, tab, line feed, vertical tab, form feed or carriage return as one space.

    Plain replacements do nearly all the work; the pattern only sees texts that hold a longer run.
    """
    text = F.coalesce(text, F.lit(""))
    for blank in "\t\n\v\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return _let(text, lambda t: F.when(t.contains("  "), F.regexp_replace(t, " {2,}", " ")).otherwise(t))


def count_words(text: Column) -> Column:
    """Number of words as a long; 0 for null, empty and blank texts."""
    def gaps(words: Column) -> Column:
        return F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit("")))

    return _let(F.trim(collapse_blanks(text)), lambda t: F.when(t == "", 0).otherwise(gaps(t) + 1)).cast("long")
