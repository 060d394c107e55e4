"""Checking rows against a stored table's declaration before writing them.

A declaration lists, per column, whether it may be null, its longest text in
characters and its integer range. Each row gets a ``violations`` array of
codes ``<column>:null``, ``<column>:too_long`` or ``<column>:out_of_range`` in
declaration order; valid rows have an empty array. Rows are split, never
dropped: valid ones go to the table, the rest to a reject table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT32 = (-(2 ** 31), 2 ** 31 - 1)


@dataclass(frozen=True)
class ColumnRule:
    name: str
    not_null: bool = False
    max_length: int | None = None
    int_range: tuple[int, int] | None = None


# Declared columns of the stored count changelog.
CHANGELOG_RULES = (
    ColumnRule("group_name", max_length=1000),
    ColumnRule("group_city", max_length=100),
    ColumnRule("response", max_length=10),
    ColumnRule("group_lat", not_null=True),
    ColumnRule("group_lon", not_null=True),
    ColumnRule("response_count", not_null=True, int_range=INT32),
    ColumnRule("batch_id", not_null=True, int_range=INT32),
)

# Declared columns of the stored tagged-business table.
BUSINESS_RULES = (
    ColumnRule("neighbourhood", not_null=True, max_length=1000),
    ColumnRule("rating", not_null=True),
    ColumnRule("review_count", not_null=True, int_range=INT32),
)

# Declared columns of the stored tables of tagged RSVP counts and organizations.
RESPONSE_RULES = (
    ColumnRule("neighbourhood", max_length=100),
    ColumnRule("group_name", max_length=1000),
    ColumnRule("response_count", int_range=INT32),
)
ORGANIZATION_RULES = (
    ColumnRule("neighbourhood", max_length=100),
    ColumnRule("organization", max_length=1000),
)

# Declared columns of the stored scorecard table.
SCORECARD_RULES = (
    ColumnRule("neighbourhood", not_null=True, max_length=1000),
    ColumnRule("sum_responses", not_null=True, int_range=INT32),
    ColumnRule("avg_rating", not_null=True),
    ColumnRule("sum_reviews", not_null=True, int_range=INT32),
    ColumnRule("incubator_count", not_null=True, int_range=INT32),
    ColumnRule("combined", not_null=True),
)


def violations(rules: tuple[ColumnRule, ...]) -> Column:
    codes = []
    for r in rules:
        c = F.col(r.name)
        if r.not_null:
            codes.append(F.when(c.isNull(), F.lit(f"{r.name}:null")))
        if r.max_length is not None:
            codes.append(F.when(F.char_length(c) > r.max_length, F.lit(f"{r.name}:too_long")))
        if r.int_range is not None:
            lo, hi = r.int_range
            codes.append(F.when((c < F.lit(lo)) | (c > F.lit(hi)), F.lit(f"{r.name}:out_of_range")))
    return F.array_compact(F.array(*codes)).cast("array<string>")


def conform(rows: DataFrame, rules: tuple[ColumnRule, ...]) -> DataFrame:
    """``rows`` plus the ``violations`` array."""
    return rows.withColumn("violations", violations(rules))


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the array, rejected rows with it)."""
    return (checked.where(F.size("violations") == 0).drop("violations"),
            checked.where(F.size("violations") > 0))
