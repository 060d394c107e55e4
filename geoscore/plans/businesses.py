"""Business jobs: radius search around area centres, nearest-k, tagging and per-area metrics.

The search service that once returned businesses near each centre is
replaced by a distributed radius join of the centres against the business
directory, followed by a per-centre top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscore.operators import metrics
from geoscore.operators.spatial import OUTSIDE, nearest_k as _nearest_k, radius_join as _radius_join, tag_points
from geoscore.sources.areas import read_areas
from geoscore.sources.tables import read_table
from geoscore.plans.sql_common import AREA_EDGES_CTE, BUSINESS_HITS_CTE, haversine_sql, tag_cte

DEFAULT_RADIUS_M = 2000.0
DEFAULT_K = 50
LISTING_COLUMNS = ("business_id", "name", "rating", "review_count", "longitude", "latitude")


def listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")


def _pairs(spark: SparkSession, root: str, radius_m: float) -> DataFrame:
    areas = read_areas(spark, root)
    points = listings(spark, root).select(*LISTING_COLUMNS)
    return _radius_join(areas.select("feature_index", "longitude", "latitude"), points, radius_m)


def radius_join(spark: SparkSession, root: str, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Every (area centre, business) pair within ``radius_m`` metres, with the haversine distance."""
    return _pairs(spark, root, radius_m).select("feature_index", "business_id", "distance_m")


def search_hits(spark: SparkSession, root: str, k: int = DEFAULT_K, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """The ``k`` nearest businesses of each centre with their listing columns and rank."""
    return _nearest_k(_pairs(spark, root, radius_m), k)


def nearest_k(spark: SparkSession, root: str, k: int = DEFAULT_K, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Per centre, the ``k`` nearest businesses within the radius, ranked from 1."""
    return (search_hits(spark, root, k, radius_m)
            .select("feature_index", "business_id", "distance_m", F.col("rank").cast("int")))


def distinct_businesses(spark: SparkSession, root: str) -> DataFrame:
    """One hit per business: the nearest centre (then the smallest feature index) and the hit count."""
    hits = nearest_k(spark, root)
    return (hits.groupBy("business_id")
            .agg(F.min(F.struct("distance_m", "feature_index")).alias("_best"), F.count(F.lit(1)).alias("hits"))
            .select("business_id", F.col("_best.feature_index").alias("feature_index"),
                    F.col("_best.distance_m").alias("distance_m"), "hits"))


def business_collection(spark: SparkSession, root: str, k: int = DEFAULT_K,
                        radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Businesses found near any centre, once each, tagged by their own position."""
    found = (search_hits(spark, root, k, radius_m)
             .select(*LISTING_COLUMNS)
             .dropDuplicates(["business_id"]))
    tagged = tag_points(found, read_areas(spark, root), "longitude", "latitude")
    return tagged.select("business_id", "name", "rating", "review_count", "neighbourhood")


def point_in_polygon(spark: SparkSession, root: str) -> DataFrame:
    """Every directory business tagged with the latest area strictly containing it, else 'NA'."""
    pts = listings(spark, root).select("business_id", "longitude", "latitude")
    return tag_points(pts, read_areas(spark, root), "longitude", "latitude").select("business_id", "neighbourhood")


def area_category_mix(spark: SparkSession, root: str) -> DataFrame:
    """Collected businesses per area and directory category, and their share of the area's businesses."""
    categories = F.array_distinct(F.array_compact("categories"))
    listed = read_table(spark, root, "listings").select("business_id", categories.alias("categories"))
    found = business_collection(spark, root).select("business_id", "neighbourhood").join(listed, "business_id")
    totals = found.groupBy("neighbourhood").agg(F.count(F.lit(1)).alias("_all"))
    return (found.select("neighbourhood", F.explode("categories").alias("category")).groupBy("neighbourhood", "category")
            .agg(F.count(F.lit(1)).alias("businesses")).join(totals, "neighbourhood")
            .select("neighbourhood", "category", "businesses", (F.col("businesses") / F.col("_all")).alias("share")))


def area_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Per area: businesses, plain mean rating and total reviews of the collected businesses."""
    return metrics.area_businesses(business_collection(spark, root))


def area_businesses_as_written(spark: SparkSession, root: str) -> DataFrame:
    """Per-area metrics that count a business once per centre search that returned it."""
    hits = search_hits(spark, root).select(*LISTING_COLUMNS)
    tagged = tag_points(hits, read_areas(spark, root), "longitude", "latitude")
    return (metrics.area_businesses(tagged)
            .select("neighbourhood", F.col("n_businesses").alias("hits"), "avg_rating", "sum_reviews"))


def centre_area_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per centre: hits inside its own area, in another area, and in none."""
    areas = read_areas(spark, root)
    hits = search_hits(spark, root).select("feature_index", "longitude", "latitude")
    tagged = tag_points(hits, areas, "longitude", "latitude")
    own = areas.select("feature_index", F.col("area_name").alias("_own"))
    t = tagged.join(own, on="feature_index", how="left")
    inside = F.col("neighbourhood") == F.col("_own")
    na = F.col("neighbourhood") == F.lit(OUTSIDE)
    return (t.groupBy("feature_index")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count(F.when(inside, 1)).alias("hits_inside"),
                 F.count(F.when(~inside & ~na, 1)).alias("hits_elsewhere"),
                 F.count(F.when(na & ~inside, 1)).alias("hits_na")))


def rating_shrinkage(spark: SparkSession, root: str, m: float = 10.0) -> DataFrame:
    """Mean rating per area pulled toward the city mean by ``m`` pseudo-businesses.

    The city mean comes from the per-area sums, so the businesses are read
    once and no value travels through the driver.
    """
    rows = business_collection(spark, root)
    per_area = rows.groupBy("neighbourhood").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"),
                                                 F.sum("rating").alias("_sum"), F.count("rating").alias("_rated"))
    # the city mean from the per-area sums: one row, joined on a constant key
    city = (per_area.agg((F.sum("_sum") / F.sum("_rated")).alias("_c")).withColumn("_k", F.lit(1)))
    shrunk = (F.col("_sum") + F.lit(float(m)) * F.col("_c")) / (F.col("n") + F.lit(float(m)))
    return (per_area.withColumn("_k", F.lit(1)).join(F.broadcast(city), on="_k", how="inner")
            .select("neighbourhood", "n", "avg_rating", shrunk.alias("shrunk_rating")))


def approx_review_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of review counts per area, with the exact row count."""
    rows = business_collection(spark, root).where(F.col("review_count").isNotNull())
    q = F.percentile_approx("review_count", [0.5, 0.9], accuracy)
    return (rows.groupBy("neighbourhood").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("neighbourhood", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def listing_quality(spark: SparkSession, root: str) -> DataFrame:
    """Directory rows whose position or numbers would distort area metrics, with every reason."""
    base = listings(spark, root).select("business_id", "longitude", "latitude", "review_count", "rating")
    tagged = tag_points(base, read_areas(spark, root), "longitude", "latitude")
    # positions held by more than one listing
    shared = (base.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).select("latitude", "longitude", F.lit(True).alias("_shared")))
    t = tagged.join(shared, on=["latitude", "longitude"], how="left")
    null_xy = F.col("latitude").isNull() | F.col("longitude").isNull()
    zero_xy = (F.col("latitude") == 0) & (F.col("longitude") == 0)
    r = F.col("rating")
    bad_rating = r.isNull() | (r < 1) | (r > 5) | (F.floor(r * 2) != r * 2)
    reasons = F.array_compact(F.array(
        F.when(null_xy, F.lit("null_coordinates")),
        F.when(zero_xy, F.lit("zero_coordinates")),
        F.when(~null_xy & ~zero_xy & (F.col("neighbourhood") == F.lit(OUTSIDE)), F.lit("outside_areas")),
        F.when(F.col("_shared"), F.lit("shared_position")),
        F.when(F.col("review_count").isNull(), F.lit("null_review_count")),
        F.when(bad_rating, F.lit("rating_out_of_range")),
    ))
    return t.select("business_id", reasons.alias("reasons")).where(F.size("reasons") > 0)


# --------------------------------------------------------------------------- reference SQL (DuckDB)


POINT_IN_POLYGON_SQL = ("WITH " + AREA_EDGES_CTE + ","
                        + tag_cte("lt", "(SELECT business_id, longitude, latitude FROM listings)",
                                  "longitude", "latitude")
                        + "SELECT business_id, neighbourhood FROM lt")

RADIUS_JOIN_SQL = f"""
SELECT c.feature_index, p.business_id,
       {haversine_sql('c.longitude', 'c.latitude', 'p.longitude', 'p.latitude')} AS distance_m
FROM areas c CROSS JOIN listings p
WHERE p.longitude IS NOT NULL AND p.latitude IS NOT NULL
  AND {haversine_sql('c.longitude', 'c.latitude', 'p.longitude', 'p.latitude')} <= 2000
"""

NEAREST_K_SQL = ("WITH " + BUSINESS_HITS_CTE
                 + "SELECT feature_index, business_id, distance_m, CAST(rank AS INTEGER) AS rank FROM bz_hits")

DISTINCT_BUSINESSES_SQL = ("WITH " + BUSINESS_HITS_CTE + """
SELECT business_id, arg_min(feature_index, (distance_m, feature_index)) AS feature_index,
       min(distance_m) AS distance_m, count(*) AS hits
FROM bz_hits GROUP BY business_id""")

BUSINESS_COLLECTION_SQL = ("WITH " + AREA_EDGES_CTE + "," + BUSINESS_HITS_CTE + ","
                           + tag_cte("bz_tagged", "bz_found", "longitude", "latitude")
                           + "SELECT business_id, name, rating, review_count, neighbourhood FROM bz_tagged")

AREA_BUSINESSES_SQL = ("WITH " + AREA_EDGES_CTE + "," + BUSINESS_HITS_CTE + ","
                       + tag_cte("bz_tagged", "bz_found", "longitude", "latitude") + """
SELECT neighbourhood, count(*) AS n_businesses, avg(rating) AS avg_rating,
       CAST(sum(review_count) AS BIGINT) AS sum_reviews
FROM bz_tagged GROUP BY neighbourhood""")

AREA_BUSINESSES_AS_WRITTEN_SQL = ("WITH " + AREA_EDGES_CTE + "," + BUSINESS_HITS_CTE + ","
                                  + tag_cte("bz_hit_tagged", "bz_hits", "longitude", "latitude") + """
SELECT neighbourhood, count(*) AS hits, avg(rating) AS avg_rating, CAST(sum(review_count) AS BIGINT) AS sum_reviews
FROM bz_hit_tagged GROUP BY neighbourhood""")

RATING_SHRINKAGE_SQL = ("WITH " + AREA_EDGES_CTE + "," + BUSINESS_HITS_CTE + ","
                        + tag_cte("bz_tagged", "bz_found", "longitude", "latitude") + """,
city AS (SELECT avg(rating) AS c FROM bz_tagged)
SELECT neighbourhood, count(*) AS n, avg(rating) AS avg_rating,
       (sum(rating) + 10 * any_value(city.c)) / (count(*) + 10) AS shrunk_rating
FROM bz_tagged CROSS JOIN city GROUP BY neighbourhood""")

CENTRE_AREA_MISMATCH_SQL = ("WITH " + AREA_EDGES_CTE + "," + BUSINESS_HITS_CTE + ","
                            + tag_cte("bz_hit_tagged", "bz_hits", "longitude", "latitude") + """
SELECT h.feature_index, count(*) AS hits,
       count(*) FILTER (WHERE h.neighbourhood = a.area_name) AS hits_inside,
       count(*) FILTER (WHERE h.neighbourhood <> a.area_name AND h.neighbourhood <> 'NA') AS hits_elsewhere,
       count(*) FILTER (WHERE h.neighbourhood = 'NA' AND h.neighbourhood <> a.area_name) AS hits_na
FROM bz_hit_tagged h JOIN areas a USING (feature_index)
GROUP BY h.feature_index""")

LISTING_QUALITY_SQL = ("WITH " + AREA_EDGES_CTE + ","
                       + tag_cte("lt", "(SELECT business_id, longitude, latitude, review_count, rating FROM listings)",
                                 "longitude", "latitude") + """,
shared AS (
  SELECT latitude, longitude FROM listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY latitude, longitude HAVING count(*) > 1),
flagged AS (
  SELECT business_id, list_filter([
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'null_coordinates' END,
    CASE WHEN latitude = 0 AND longitude = 0 THEN 'zero_coordinates' END,
    CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
              AND neighbourhood = 'NA' THEN 'outside_areas' END,
    CASE WHEN (latitude, longitude) IN (SELECT (latitude, longitude) FROM shared) THEN 'shared_position' END,
    CASE WHEN review_count IS NULL THEN 'null_review_count' END,
    CASE WHEN rating IS NULL OR rating < 1 OR rating > 5 OR floor(rating * 2) <> rating * 2
         THEN 'rating_out_of_range' END], lambda x: x IS NOT NULL) AS reasons
  FROM lt)
SELECT business_id, reasons FROM flagged WHERE len(reasons) > 0""")
