"""Per-area aggregates, their merge and the combined score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoscore.functions.scoring import MAX_REVIEW_BIN, RESPONSE_CAP, capped, combined_score, review_bin

AREA = "neighbourhood"


def area_businesses(tagged: DataFrame) -> DataFrame:
    """Per area: rows, plain mean rating and total reviews (nulls skipped)."""
    return tagged.groupBy(AREA).agg(F.count(F.lit(1)).alias("n_businesses"),
                                    F.avg("rating").alias("avg_rating"),
                                    F.sum("review_count").cast("bigint").alias("sum_reviews"))


def area_responses(tagged_counts: DataFrame) -> DataFrame:
    """Per area: sum of response counts, yes and no alike, uncapped."""
    return tagged_counts.groupBy(AREA).agg(F.sum("response_count").cast("bigint").alias("sum_responses"))


def area_incubators(tagged: DataFrame) -> DataFrame:
    """Per area: non-null organizations (repeats counted) and all tagged rows."""
    return tagged.groupBy(AREA).agg(F.count("organization").alias("incubator_count"),
                                    F.count(F.lit(1)).alias("tagged_rows"))


def merge_metrics(businesses: DataFrame, responses: DataFrame, incubators: DataFrame) -> DataFrame:
    """One row per area name found in any input; a metric is null where its source has no row.

    Each input has one row per area, so both full outer joins are one-to-one
    and their sides are as small as the number of areas.
    """
    b = businesses.select(AREA, "avg_rating", "sum_reviews")
    r = responses.select(AREA, "sum_responses")
    i = incubators.select(AREA, "incubator_count")
    return (b.join(r, on=AREA, how="full").join(i, on=AREA, how="full")
            .select(AREA, "avg_rating", "sum_reviews", "sum_responses", "incubator_count"))


def merge_metrics_as_written(businesses: DataFrame, responses: DataFrame, incubators: DataFrame) -> DataFrame:
    """The merge that keys both joins on the business side, losing other names.

    An area without businesses gets a null name; with responses and
    organizations it gives two separate rows.
    """
    b = businesses.select(F.col(AREA).alias("_b"), "avg_rating", "sum_reviews")
    r = responses.select(F.col(AREA).alias("_r"), "sum_responses")
    i = incubators.select(F.col(AREA).alias("_i"), "incubator_count")
    return (b.join(r, F.col("_b") == F.col("_r"), "full").join(i, F.col("_b") == F.col("_i"), "full")
            .select(F.col("_b").alias(AREA), "avg_rating", "sum_reviews", "sum_responses", "incubator_count"))


def score(merged: DataFrame, max_bin: int = MAX_REVIEW_BIN, cap: int = RESPONSE_CAP,
          keep: tuple[str, ...] = ()) -> DataFrame:
    """Fill missing metrics with 0, cap responses, bin reviews and multiply.

    The cap comes after the fill: ``least(NULL, cap)`` would be ``cap``. Columns in ``keep`` stay.
    """
    filled = merged.na.fill(0, subset=["avg_rating", "sum_reviews", "sum_responses", "incubator_count"])
    bin_ = review_bin(F.col("sum_reviews"), max_bin)
    resp = capped(F.col("sum_responses").cast("bigint"), cap)
    return filled.select(
        *keep,
        AREA,
        resp.alias("sum_responses"),
        F.col("avg_rating").cast("double").alias("avg_rating"),
        F.col("sum_reviews").cast("bigint").alias("sum_reviews"),
        F.col("incubator_count").cast("bigint").alias("incubator_count"),
        combined_score(resp, F.col("avg_rating").cast("double"), F.col("incubator_count").cast("bigint"),
                       bin_).cast("double").alias("combined"))
