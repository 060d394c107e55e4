"""Text cleaning rules for spreadsheet values and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that a spreadsheet export uses for "no value" (the default
# missing-value markers of common CSV readers). Matched exactly: no trimming,
# case-sensitive, so ' ' and '-' are values.
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                  "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

# What follows a street line and a comma in a full address.
CITY = "Toronto, Canada"


def is_present(value: Column) -> Column:
    return value.isNotNull() & ~value.isin(*MISSING_TOKENS)


def clean_value(value: Column) -> Column:
    """The value, or null when it is a missing-value marker."""
    return F.when(is_present(value), value)


def normalize_address(address: Column) -> Column:
    """Lower-case, collapse white-space runs to one space and trim."""
    return F.trim(F.regexp_replace(F.lower(address), r"\s+", " "))


def full_address(street: Column, city: str = CITY) -> Column:
    """Street line, comma and city; null when the street is null."""
    return F.concat(street, F.lit(f", {city}"))


def to_double(text: Column) -> Column:
    """Text to double; null when it is not a finite decimal number (a type suffix as in ``1.5d`` is not one)."""
    number = text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    d = F.when(number, text.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def to_long(text: Column) -> Column:
    """Text holding an integer to bigint; null otherwise."""
    return F.when(text.rlike(r"^\s*[+-]?\d+\s*$"), F.trim(text).try_cast("bigint"))


def _one_value(text: Column) -> Column:
    # within a list and within an object: text after the value breaks one or the other
    return ((F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
            & F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}"))).isNotNull())


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else; never null.

    Spark's JSON functions ignore text after the value and take single quotes,
    and VARIANT refuses repeated member names, so no single one of them tells.
    """
    strict = F.from_json(text, "_corrupt string", {"columnNameOfCorruptRecord": "_corrupt",
                                                   "allowSingleQuotes": "false"})
    return F.coalesce(text.rlike(r"^[ \t\n\r]*\{") & strict["_corrupt"].isNull() & _one_value(text), F.lit(False))


def is_json_value(text: Column) -> Column:
    """True when the text is one JSON value of any kind and nothing else; never null."""
    return is_json_object(text) | F.coalesce(~text.rlike(r"^[ \t\n\r]*\{") & F.try_parse_json(text).isNotNull()
                                             & _one_value(text), F.lit(False))
