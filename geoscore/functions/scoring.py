"""The area score: capped responses, review bins and the product."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring constants: responses are capped at 50; review sums fall into bins of
# 1000 reviews, bin 1 up to 1000 (inclusive), at most 5 bins.
RESPONSE_CAP = 50
REVIEW_BIN_WIDTH = 1000
MAX_REVIEW_BIN = 5

METRICS = ("avg_rating", "sum_reviews", "sum_responses", "incubator_count", "combined")


def capped(responses: Column, cap: int = RESPONSE_CAP) -> Column:
    return F.least(responses, F.lit(cap).cast("bigint"))


def review_bin(sum_reviews: Column, max_bin: int = MAX_REVIEW_BIN, width: int = REVIEW_BIN_WIDTH) -> Column:
    """Right-closed bins: up to ``width`` is 1, up to 2 x ``width`` is 2, ...; at most ``max_bin``."""
    return F.least(F.lit(max_bin).cast("bigint"),
                   F.greatest(F.lit(1).cast("bigint"), F.ceil(sum_reviews / F.lit(width))))


def combined_score(sum_responses: Column, avg_rating: Column, incubator_count: Column, bin_: Column) -> Column:
    """Product in this operand order: responses, rating, organizations, bin."""
    return sum_responses * avg_rating * incubator_count * bin_
