"""Jobs that help to choose a place: what areas lack, single addresses and the venues where events take place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscore.functions.text import to_double, to_long
from geoscore.operators import metrics
from geoscore.operators.spatial import OUTSIDE, nearest_within, tag_points
from geoscore.plans import businesses, incubators, rsvp, scorecard
from geoscore.sources.areas import read_areas


def underserved_categories(spark: SparkSession, root: str) -> DataFrame:
    """Open businesses of each category per area, against the number that the city's mix suggests.

    Every area with a business meets every category of the city, also those that it lacks. ``ratio`` is below 1
    where it has fewer than expected.
    """
    kinds = F.array_distinct(F.array_compact("categories")).alias("categories")
    opened = businesses.listings(spark, root).where(~F.col("is_closed")).select("longitude", "latitude", kinds)
    placed = (tag_points(opened, read_areas(spark, root), "longitude", "latitude").where(F.col("neighbourhood") != OUTSIDE)
              .groupBy("neighbourhood", "categories").agg(F.count(F.lit(1)).alias("n")))
    carried = (placed.select("neighbourhood", F.explode("categories").alias("category"), "n")
               .groupBy("neighbourhood", "category").agg(F.sum("n").alias("businesses")))
    # one row, with an entry for each area of the layer
    areas = (placed.groupBy("neighbourhood").agg(F.sum("n").alias("area_total"))
             .agg(F.collect_list(F.struct("neighbourhood", "area_total")).alias("areas"), F.sum("area_total").alias("city_total")))
    pairs = (carried.groupBy("category").agg(F.sum("businesses").alias("city_businesses")).crossJoin(F.broadcast(areas))
             .select("category", (F.col("city_businesses") / F.col("city_total")).alias("share"), F.inline("areas")))
    scores = scorecard.area_scorecard(spark, root).select("neighbourhood", "combined")
    found = F.coalesce("businesses", F.lit(0).cast("bigint"))
    expected = F.col("area_total") * F.col("share")
    return (pairs.join(carried, ["neighbourhood", "category"], "left").join(scores, "neighbourhood", "left")
            .select("neighbourhood", "category", found.alias("businesses"), expected.alias("expected"),
                    (found / expected).alias("ratio"), F.coalesce("combined", F.lit(0.0)).alias("combined")))


def site_scorecard(spark: SparkSession, root: str, k: int = businesses.DEFAULT_K,
                   radius_m: float = businesses.DEFAULT_RADIUS_M) -> DataFrame:
    """The area score for every placed address of the gazetteer, with the businesses nearest to the address itself.

    Responses and organizations are those of the address's area; an address in no area has none. Addresses at one
    position share one search.
    """
    sites = incubators.gazetteer_best(spark, root).where(F.col("latitude").isNotNull()).select("address_key", "longitude", "latitude")
    positions = sites.select("longitude", "latitude").distinct().withColumn("site", F.struct("longitude", "latitude"))
    listed = businesses.listings(spark, root).select("business_id", "rating", "review_count", "longitude", "latitude")
    found = (nearest_within(positions, listed, radius_m, k, centre_key="site").groupBy("site")
             .agg(F.count(F.lit(1)).alias("businesses"), F.avg("rating").alias("avg_rating"), F.sum("review_count").alias("sum_reviews")))
    around = tag_points(positions.join(found, "site", "left").na.fill(0, ["businesses"]), read_areas(spark, root), "longitude", "latitude")
    # rows outside all areas are pooled under one name, which is no place
    of_area = (rsvp.area_responses(spark, root).join(incubators.area_incubators(spark, root), "neighbourhood", "full")
               .where(F.col("neighbourhood") != OUTSIDE).select("neighbourhood", "sum_responses", "incubator_count"))
    merged = sites.join(around.drop("site"), ["longitude", "latitude"]).join(of_area, "neighbourhood", "left")
    return (metrics.score(merged, keep=("address_key", "longitude", "latitude", "businesses"))
            .select("address_key", "longitude", "latitude", "neighbourhood", "businesses", "avg_rating", "sum_reviews",
                    "sum_responses", "incubator_count", "combined"))


def venue_directory(spark: SparkSession, root: str, city: str = rsvp.DEFAULT_CITY) -> DataFrame:
    """Venues of the city's groups with their area, events, yes responses and expected attendees.

    Each RSVP counts through its newest version. Name and position of a venue come from its newest RSVP.
    """
    fields = ("response", "guests", "group_city", "event_id", "venue_id", "venue_name", "lon", "lat")
    rows = rsvp.newest_versions(spark, root, fields).where((F.col("group_city") == city) & F.col("venue_id").isNotNull())
    people = F.when(F.col("response") == "yes", 1 + F.greatest(F.lit(0), F.coalesce(to_long(F.col("guests")), F.lit(0)))).otherwise(0)
    venues = (rows.groupBy("venue_id")
              .agg(F.max(F.struct(*rsvp.NEWEST, "venue_name", "lon", "lat")).alias("_v"), F.countDistinct("event_id").alias("events"),
                   F.count_if(F.col("response") == "yes").alias("yes_responses"), F.sum(people).alias("attendees"))
              .select("venue_id", F.col("_v.venue_name").alias("venue_name"), to_double(F.col("_v.lon")).alias("longitude"),
                      to_double(F.col("_v.lat")).alias("latitude"), "events", "yes_responses", "attendees"))
    return (tag_points(venues, read_areas(spark, root), "longitude", "latitude")
            .select("venue_id", "venue_name", "longitude", "latitude", "neighbourhood", "events", "yes_responses", "attendees"))
