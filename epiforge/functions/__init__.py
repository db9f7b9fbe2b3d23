"""Column -> Column helpers; all run JVM-side inside whole-stage codegen."""

from epiforge.functions.arrays import first_element, pair_element
from epiforge.functions.dates import as_of_literal, parse_date_or_default, parse_iso_date
from epiforge.functions.json import to_json_record
from epiforge.functions.numbers import billions_to_dollars, parse_count, parse_money
from epiforge.functions.text import (
    is_csv_member,
    is_empty,
    normalize_name,
    strip_unicode,
    title_case,
)

__all__ = [
    "as_of_literal",
    "billions_to_dollars",
    "first_element",
    "is_csv_member",
    "is_empty",
    "normalize_name",
    "pair_element",
    "parse_count",
    "parse_date_or_default",
    "parse_iso_date",
    "parse_money",
    "strip_unicode",
    "title_case",
    "to_json_record",
]
