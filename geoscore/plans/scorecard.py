"""The area scorecard and the views served from it.

combined = min(responses, 50) * mean rating * organizations * review bin,
computed per area from three independently tagged sources merged by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoscore.functions.scoring import MAX_REVIEW_BIN, METRICS
from geoscore.operators import metrics
from geoscore.operators.spatial import OUTSIDE, tag_points
from geoscore.plans import businesses, incubators, rsvp, search
from geoscore.sources.areas import read_areas
from geoscore.plans.sql_common import (AREA_EDGES_CTE, BUSINESS_HITS_CTE, LATEST_COUNTS_CTE, ORGANIZATIONS_CTE,
                                       score_ctes, score_select, tag_cte)


def _sources(spark: SparkSession, root: str, business_rows: DataFrame | None = None,
             response_rows: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    b = business_rows if business_rows is not None else businesses.business_collection(spark, root)
    r = response_rows if response_rows is not None else rsvp.rsvp_area_enrichment(spark, root)
    i = incubators.incubator_collection(spark, root)
    return metrics.area_businesses(b), metrics.area_responses(r), metrics.area_incubators(i)


def merge_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The three per-area aggregates side by side, one row per area name from any source."""
    return metrics.merge_metrics(*_sources(spark, root))


def merge_metrics_as_written(spark: SparkSession, root: str) -> DataFrame:
    """The merge keyed on the business side only: names of other areas are lost."""
    return metrics.merge_metrics_as_written(*_sources(spark, root))


def area_scorecard(spark: SparkSession, root: str, max_bin: int = MAX_REVIEW_BIN) -> DataFrame:
    """Flagship: the per-area score from collected businesses, latest RSVP counts and organizations."""
    return metrics.score(merge_metrics(spark, root), max_bin=max_bin)


def area_scorecard_six_bins(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard with a sixth review bin for review sums above 5000."""
    return area_scorecard(spark, root, max_bin=6)


def area_scorecard_as_written(spark: SparkSession, root: str) -> DataFrame:
    """A scorecard variant that sums every cumulative count, counts a business once per search hit and
    merges on the business side only, reproducing figures computed that way."""
    b = businesses.area_businesses_as_written(spark, root)
    r = rsvp.response_totals_as_written(spark, root)
    i = incubators.area_incubators(spark, root)
    return metrics.score(metrics.merge_metrics_as_written(b, r, i))


def area_scorecard_from_search(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard with businesses taken from the saved search responses."""
    merged = metrics.merge_metrics(*_sources(spark, root, business_rows=search.business_hits_tagged(spark, root)))
    return metrics.score(merged)


def scorecard_by_run(spark: SparkSession, root: str) -> DataFrame:
    """One scorecard for each collection run, from the businesses that it found, next to the run before.

    RSVP responses and organizations are the same in every run. ``centre_searched`` tells a low score from a
    missing search. Runs stand in order of their first call; a run whose calls all failed has rows too.
    """
    calls = search.responses(spark, root)
    order = F.row_number().over(Window.orderBy("run_started", "run_id"))
    # one row a run
    runs = calls.groupBy("run_id").agg(F.min("fetched_at").alias("run_started")).withColumn("_no", order)
    areas = read_areas(spark, root)
    hits = tag_points(search.latest_hits(spark, root, ("run_id", "business_id")), areas, "longitude", "latitude")
    b = hits.groupBy("run_id", "neighbourhood").agg(F.avg("rating").alias("avg_rating"),
                                                    F.sum("review_count").cast("bigint").alias("sum_reviews"))
    fixed = (rsvp.area_responses(spark, root).select("neighbourhood", "sum_responses")
             .join(incubators.area_incubators(spark, root).select("neighbourhood", "incubator_count"), "neighbourhood", "full"))
    # every run has the areas of the fixed sources
    listed = runs.agg(F.collect_list("run_id").alias("_runs"))
    every = fixed.select("neighbourhood").join(F.broadcast(listed)).select(F.explode("_runs").alias("run_id"), "neighbourhood")
    names = every.unionByName(b.select("run_id", "neighbourhood")).distinct()
    merged = names.join(b, ["run_id", "neighbourhood"], "left").join(fixed, "neighbourhood", "left")
    scored = metrics.score(merged, keep=("run_id",)).join(F.broadcast(runs), "run_id")
    before = scored.select((F.col("_no") + 1).alias("_no"), "neighbourhood", F.col("combined").alias("_before"))
    searched = (search.parsed_responses(spark, root).where(search.succeeded()).select("run_id", "feature_index").distinct()
                .join(F.broadcast(areas.select("feature_index", F.col("area_name").alias("neighbourhood"))), "feature_index")
                .select("run_id", "neighbourhood", F.lit(True).alias("_searched")).distinct())
    return (scored.join(before, ["_no", "neighbourhood"], "left").join(searched, ["run_id", "neighbourhood"], "left")
            .select("run_id", "run_started", "neighbourhood", "sum_responses", "avg_rating", "sum_reviews", "incubator_count",
                    "combined", F.coalesce("_searched", F.lit(False)).alias("centre_searched"),
                    F.when(F.col("_no") > 1, F.coalesce("_before", F.lit(0.0))).alias("previous_combined")))


def live_response_rows(spark: SparkSession, root: str) -> DataFrame:
    """Response counts straight from the message topic, tagged by group position."""
    return tag_points(rsvp.rsvp_counts(spark, root), read_areas(spark, root), "group_lon", "group_lat")


def area_scorecard_live(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard with RSVP responses counted directly from the message topic."""
    merged = metrics.merge_metrics(*_sources(spark, root, response_rows=live_response_rows(spark, root)))
    return metrics.score(merged)


def long_format(scores: DataFrame) -> DataFrame:
    """One row per area and metric name, the value as double, as a map viewer selects them."""
    return scores.unpivot("neighbourhood", [F.col(m).cast("double").alias(m) for m in METRICS], "metric", "value")


def metric_long_format(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard in long format."""
    return long_format(area_scorecard(spark, root))


def best_areas(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best real areas by combined score; 'NA' pools unplaced points and is excluded.

    A global top-k: Spark keeps ``k`` rows per partition before the final sort.
    """
    real = scores.where(F.col("neighbourhood") != F.lit(OUTSIDE))
    top = real.orderBy(F.col("combined").desc(), F.col("neighbourhood").asc()).limit(k)
    # rank over the k kept rows only
    w = F.row_number().over(Window.orderBy(F.col("combined").desc(), F.col("neighbourhood").asc()))
    return top.select("neighbourhood", "combined", w.cast("int").alias("rank"))


def top_areas(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The best areas of the scorecard."""
    return best_areas(area_scorecard(spark, root), k)


def area_coverage(areas: DataFrame, business_rows: DataFrame, response_rows: DataFrame,
                  organization_rows: DataFrame) -> DataFrame:
    """Per area feature: which of the three tagged sources has no data there."""
    areas = areas.select("feature_index", "area_name")
    b = (business_rows.select(F.col("neighbourhood").alias("area_name")).distinct()
         .withColumn("has_businesses", F.lit(True)))
    r = (response_rows.where(F.col("response_count") > 0)
         .select(F.col("neighbourhood").alias("area_name")).distinct().withColumn("has_responses", F.lit(True)))
    i = (organization_rows.where(F.col("organization").isNotNull())
         .select(F.col("neighbourhood").alias("area_name")).distinct().withColumn("has_incubators", F.lit(True)))
    flags = ("has_businesses", "has_responses", "has_incubators")
    t = areas.join(b, "area_name", "left").join(r, "area_name", "left").join(i, "area_name", "left")
    t = t.select("feature_index", "area_name", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags])
    missing = sum((F.when(~F.col(f), 1).otherwise(0) for f in flags), F.lit(0))
    return t.withColumn("missing_sources", missing.cast("int"))


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of every area by the collected businesses, latest RSVP counts and organizations."""
    return area_coverage(read_areas(spark, root), businesses.business_collection(spark, root),
                         rsvp.rsvp_area_enrichment(spark, root), incubators.incubator_collection(spark, root))


def unplaced_points(spark: SparkSession, root: str) -> DataFrame:
    """Per source: tagged rows and those that fall outside every area."""
    def count(df: DataFrame, source: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("points"),
                      F.count(F.when(F.col("neighbourhood") == F.lit(OUTSIDE), 1)).alias("na_points")) \
            .select(F.lit(source).alias("source"), "points", "na_points")

    return (count(businesses.business_collection(spark, root), "business")
            .unionByName(count(incubators.incubator_collection(spark, root), "organization"))
            .unionByName(count(rsvp.rsvp_area_enrichment(spark, root), "rsvp_key")))


# --------------------------------------------------------------------------- reference SQL (DuckDB)


_SOURCES_CTE = ("WITH " + AREA_EDGES_CTE + "," + BUSINESS_HITS_CTE + ","
                + tag_cte("bz_tagged", "bz_found", "longitude", "latitude") + ","
                + ORGANIZATIONS_CTE + "," + tag_cte("org_tagged", "org_located", "longitude", "latitude") + ","
                + LATEST_COUNTS_CTE + "," + tag_cte("cl_tagged", "cl_latest", "group_lon", "group_lat") + """,
b AS (SELECT neighbourhood, avg(rating) AS avg_rating, CAST(sum(review_count) AS BIGINT) AS sum_reviews
      FROM bz_tagged GROUP BY neighbourhood),
r AS (SELECT neighbourhood, CAST(sum(response_count) AS BIGINT) AS sum_responses FROM cl_tagged GROUP BY neighbourhood),
i AS (SELECT neighbourhood, count(organization) AS incubator_count FROM org_tagged GROUP BY neighbourhood),""")

AREA_SCORECARD_SQL = _SOURCES_CTE + score_select("b", "r", "i")

AREA_SCORECARD_SIX_BINS_SQL = _SOURCES_CTE + score_select("b", "r", "i", max_bin=6)

MERGE_METRICS_SQL = _SOURCES_CTE + """
names AS (SELECT neighbourhood FROM b UNION SELECT neighbourhood FROM r UNION SELECT neighbourhood FROM i)
SELECT n.neighbourhood, b.avg_rating, b.sum_reviews, r.sum_responses, i.incubator_count
FROM names n LEFT JOIN b USING (neighbourhood) LEFT JOIN r USING (neighbourhood) LEFT JOIN i USING (neighbourhood)
"""


def adjacent_area_groups(spark: SparkSession, root: str) -> DataFrame:
    """Contiguous clusters of bordering areas that all score above zero."""
    from geoscore.operators.graph import connected_components
    from geoscore.plans.areas import area_adjacency

    areas = read_areas(spark, root).select("feature_index", "area_name")
    scored = area_scorecard(spark, root).where(F.col("combined") > 0).select(F.col("neighbourhood").alias("area_name"))
    vertices = areas.join(scored, "area_name", "left_semi")
    comp = connected_components(vertices, area_adjacency(spark, root), vid="feature_index", src="feature_a",
                                dst="feature_b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (vertices.join(comp.withColumnRenamed("id", "feature_index"), "feature_index")
            .join(sizes, "component")
            .select("feature_index", "area_name", F.col("component").alias("group_id"), "group_size"))


def map_features(scores: DataFrame, areas: DataFrame, metric: str = "avg_rating") -> DataFrame:
    """One map feature per scored area: the chosen metric and the area's original geometry."""
    from geoscore.plans.areas import feature_json

    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    values = scores.select(F.col("neighbourhood").alias("area_name"), F.col(metric).cast("double").alias("value"))
    return (areas.select("feature_index", "area_name", "geometry").join(values, "area_name", "inner")
            .select("feature_index", "area_name", "value",
                    feature_json(F.col("area_name"), F.col("geometry")).alias("feature")))


def map_layer_export(spark: SparkSession, root: str, metric: str = "avg_rating") -> DataFrame:
    """The scorecard as map features."""
    return map_features(area_scorecard(spark, root), read_areas(spark, root), metric)


_SCORED_CTE = _SOURCES_CTE + score_ctes("b", "r", "i")

METRIC_LONG_FORMAT_SQL = _SCORED_CTE + """
SELECT neighbourhood, metric, value FROM (
  SELECT neighbourhood, 'avg_rating' AS metric, CAST(avg_rating AS DOUBLE) AS value FROM scored
  UNION ALL SELECT neighbourhood, 'sum_reviews', CAST(sum_reviews AS DOUBLE) FROM scored
  UNION ALL SELECT neighbourhood, 'sum_responses', CAST(sum_responses AS DOUBLE) FROM scored
  UNION ALL SELECT neighbourhood, 'incubator_count', CAST(incubator_count AS DOUBLE) FROM scored
  UNION ALL SELECT neighbourhood, 'combined', CAST(combined AS DOUBLE) FROM scored)
"""

TOP_AREAS_SQL = _SCORED_CTE + """
SELECT neighbourhood, combined, CAST(rank AS INTEGER) AS rank FROM (
  SELECT neighbourhood, combined, row_number() OVER (ORDER BY combined DESC, neighbourhood) AS rank
  FROM scored WHERE neighbourhood <> 'NA') WHERE rank <= 10
"""

COVERAGE_GAPS_SQL = _SOURCES_CTE.rstrip().rstrip(",") + """
SELECT feature_index, area_name, has_b AS has_businesses, has_r AS has_responses, has_i AS has_incubators,
       CAST((NOT has_b)::INT + (NOT has_r)::INT + (NOT has_i)::INT AS INTEGER) AS missing_sources
FROM (
  SELECT a.feature_index, a.area_name,
         a.area_name IN (SELECT neighbourhood FROM bz_tagged) AS has_b,
         a.area_name IN (SELECT neighbourhood FROM cl_tagged WHERE response_count > 0) AS has_r,
         a.area_name IN (SELECT neighbourhood FROM org_tagged WHERE organization IS NOT NULL) AS has_i
  FROM areas a)
"""

UNPLACED_POINTS_SQL = _SOURCES_CTE.rstrip().rstrip(",") + """
SELECT 'business' AS source, count(*) AS points, count(*) FILTER (WHERE neighbourhood = 'NA') AS na_points
FROM bz_tagged
UNION ALL SELECT 'organization', count(*), count(*) FILTER (WHERE neighbourhood = 'NA') FROM org_tagged
UNION ALL SELECT 'rsvp_key', count(*), count(*) FILTER (WHERE neighbourhood = 'NA') FROM cl_tagged
"""

_ORG_AND_COUNTS_CTE = (ORGANIZATIONS_CTE + "," + tag_cte("org_tagged", "org_located", "longitude", "latitude") + ","
                       + LATEST_COUNTS_CTE + "," + tag_cte("cl_tagged", "cl_latest", "group_lon", "group_lat") + """,
r AS (SELECT neighbourhood, CAST(sum(response_count) AS BIGINT) AS sum_responses FROM cl_tagged GROUP BY neighbourhood),
i AS (SELECT neighbourhood, count(organization) AS incubator_count FROM org_tagged GROUP BY neighbourhood),""")

AREA_SCORECARD_FROM_SEARCH_SQL = ("WITH " + AREA_EDGES_CTE + "," + search.SEARCH_HITS_CTE + """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY fetched_at DESC, request_id DESC, position)
             AS rn FROM hits WHERE business_id IS NOT NULL) WHERE rn = 1),"""
                                  + tag_cte("hit_tagged", "latest", "longitude", "latitude") + ","
                                  + _ORG_AND_COUNTS_CTE + """
b AS (SELECT neighbourhood, avg(rating) AS avg_rating, CAST(sum(review_count) AS BIGINT) AS sum_reviews
      FROM hit_tagged GROUP BY neighbourhood),""" + score_select("b", "r", "i"))

_AS_WRITTEN_CTE = ("WITH " + AREA_EDGES_CTE + "," + BUSINESS_HITS_CTE + ","
                   + tag_cte("bz_hit_tagged", "bz_hits", "longitude", "latitude") + ","
                   + ORGANIZATIONS_CTE + "," + tag_cte("org_tagged", "org_located", "longitude", "latitude") + ","
                   + tag_cte("all_tagged", "rsvp_changelog", "group_lon", "group_lat") + """,
b AS (SELECT neighbourhood, avg(rating) AS avg_rating, CAST(sum(review_count) AS BIGINT) AS sum_reviews
      FROM bz_hit_tagged GROUP BY neighbourhood),
r AS (SELECT neighbourhood, CAST(sum(response_count) AS BIGINT) AS sum_responses FROM all_tagged
      GROUP BY neighbourhood),
i AS (SELECT neighbourhood, count(organization) AS incubator_count FROM org_tagged GROUP BY neighbourhood),
merged AS (
  SELECT b.neighbourhood, b.avg_rating, b.sum_reviews, r.sum_responses, i.incubator_count
  FROM b FULL JOIN r ON b.neighbourhood = r.neighbourhood FULL JOIN i ON b.neighbourhood = i.neighbourhood)
""")

AREA_SCORECARD_AS_WRITTEN_SQL = _AS_WRITTEN_CTE + """
SELECT neighbourhood, least(coalesce(sum_responses, 0), 50) AS sum_responses, coalesce(avg_rating, 0) AS avg_rating,
       coalesce(sum_reviews, 0) AS sum_reviews, coalesce(incubator_count, 0) AS incubator_count,
       least(coalesce(sum_responses, 0), 50) * coalesce(avg_rating, 0) * coalesce(incubator_count, 0)
         * least(5, greatest(1, CAST(ceil(coalesce(sum_reviews, 0) / 1000) AS BIGINT))) AS combined
FROM merged
"""

MERGE_METRICS_AS_WRITTEN_SQL = (_SOURCES_CTE + """
merged AS (
  SELECT b.neighbourhood, b.avg_rating, b.sum_reviews, r.sum_responses, i.incubator_count
  FROM b FULL JOIN r ON b.neighbourhood = r.neighbourhood FULL JOIN i ON b.neighbourhood = i.neighbourhood)
SELECT * FROM merged""")
