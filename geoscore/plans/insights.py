"""Exploratory views: business hotspots and a next-week response forecast."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscore.functions.text import to_double
from geoscore.operators.spatial import tag_points
from geoscore.plans.rsvp import _city_positions
from geoscore.sources.areas import read_areas
from geoscore.sources.tables import read_table

HOURS_PER_WEEK = 168


def business_hotspots(spark: SparkSession, root: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Cluster directory positions into ``k`` hotspots with distributed k-means.

    Listings without a position or at (0, 0) are left out. One row per
    hotspot: its centre (mean position of its businesses) and size.
    """
    pts = (read_table(spark, root, "listings")
           .where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
                  & ~((F.col("longitude") == 0) & (F.col("latitude") == 0)))
           .select("business_id", "longitude", "latitude"))
    # a degree of longitude is shorter than one of latitude: scale it, so that distances are those on the ground
    middle = pts.agg(F.avg("latitude")).first()[0] or 0.0
    scaled = pts.withColumn("east", F.col("longitude") * math.cos(math.radians(middle)))
    features = VectorAssembler(inputCols=["east", "latitude"], outputCol="features").transform(scaled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="hotspot").fit(features)
    return (model.transform(features).groupBy("hotspot")
            .agg(F.avg("longitude").alias("longitude"), F.avg("latitude").alias("latitude"),
                 F.count(F.lit(1)).alias("businesses"))
            .select(F.col("hotspot").cast("int"), "longitude", "latitude", "businesses"))


def _hourly_history(spark: SparkSession, root: str, city: str) -> tuple[DataFrame, DataFrame]:
    """Responses per area and hour of the week, and the one-row span of the history in weeks."""
    rows = (_city_positions(spark, root, city, extra=("mtime",), columns=("response",))
            .where(F.col("response").isNotNull()))
    rows = rows.withColumn("_ms", to_double(F.col("mtime"))).where(F.col("_ms").isNotNull())
    # hour of the week from epoch milliseconds (UTC, Sunday 00:00 is 0; the epoch fell on a Thursday)
    hour_of_week = F.pmod(F.floor(F.col("_ms") / 3600000) + 96, F.lit(HOURS_PER_WEEK)).alias("hour_of_week")
    per_pos = rows.groupBy("_lon", "_lat", hour_of_week).agg(F.count(F.lit(1)).alias("_n"),
                                                             F.min("_ms").alias("_lo"), F.max("_ms").alias("_hi"))
    tagged = tag_points(per_pos, read_areas(spark, root), "_lon", "_lat")
    # the history's span from the per-position extremes: one pass over the records
    span = (per_pos.agg(((F.max("_hi") - F.min("_lo")) / (7 * 86400 * 1000.0)).alias("_w"))
            .select(F.greatest(F.lit(1.0), F.col("_w")).alias("weeks"), F.lit(1).alias("_k")))
    per_hour = tagged.groupBy("neighbourhood", "hour_of_week").agg(F.sum("_n").alias("_n"))
    return per_hour, span


def area_response_profile(spark: SparkSession, root: str, city: str = "Toronto") -> DataFrame:
    """Expected responses per area and hour of the week: the mean over the weeks the history spans."""
    per_hour, span = _hourly_history(spark, root, city)
    return (per_hour.withColumn("_k", F.lit(1)).join(F.broadcast(span), "_k")
            .select("neighbourhood", F.col("hour_of_week").cast("int"),
                    F.col("_n").alias("history_responses"),
                    (F.col("_n") / F.col("weeks")).alias("expected_responses")))


def response_forecast(spark: SparkSession, root: str, city: str = "Toronto") -> DataFrame:
    """Expected responses per area next week, from an hour-of-week seasonal mean.

    History: city records with a response, by the RSVP's own time. For each
    area and hour of the week the expected count is the mean over the weeks
    the history spans; the area's forecast sums its 168 hours. The span is a
    one-row aggregate joined on a constant key.
    """
    per_hour, span = _hourly_history(spark, root, city)
    per_area = per_hour.groupBy("neighbourhood").agg(
        F.sum("_n").alias("history_responses"),
        F.max_by("hour_of_week", F.struct("_n", F.negative("hour_of_week"))).alias("peak_hour_of_week"))
    return (per_area.withColumn("_k", F.lit(1)).join(F.broadcast(span), "_k")
            .select("neighbourhood", "history_responses", F.col("weeks").alias("history_weeks"),
                    (F.col("history_responses") / F.col("weeks")).alias("expected_next_week"),
                    F.col("peak_hour_of_week").cast("int")))
