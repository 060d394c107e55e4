"""Saved business-search responses: unnesting, retries, tagging and staleness.

A response body is parsed once into a VARIANT, so each field is read with its
own type check and one odd value never voids the whole response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscore.functions.text import is_json_object
from geoscore.operators.spatial import tag_points
from geoscore.plans.sql_common import AREA_EDGES_CTE, tag_cte
from geoscore.sources.areas import read_areas
from geoscore.sources.tables import read_table


def responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_responses")


def parsed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses with the body parsed once into ``_v`` (a VARIANT, null when not one JSON object).

    The parse sits in a generator so that filters on it are not pushed below
    it and evaluated a second time.
    """
    parsed = F.array(F.struct(F.when(is_json_object(F.col("body")), F.try_parse_json(F.col("body"))).alias("_v")))
    return responses(spark, root).select("*", F.inline(parsed))


def _is_object() -> Column:
    return F.col("_v").isNotNull()


def _has_error() -> Column:
    return F.try_variant_get(F.col("_v"), "$.error", "variant").isNotNull()


def succeeded() -> Column:
    """True when the call returned 200 and a JSON object without an ``error`` member."""
    return (F.col("http_status") == 200) & _is_object() & ~_has_error()


def reject_code() -> Column:
    """Why a call does not count: the service's error code, else a parse or status label."""
    code = F.coalesce(F.try_variant_get(F.col("_v"), "$.error.code", "string"), F.lit("error"))
    return (F.when(~_is_object(), F.lit("unparseable"))
            .when(_has_error(), code)
            .when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string"))))


def search_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Calls that do not count, kept apart with their code."""
    return (parsed_responses(spark, root).where(~succeeded())
            .select("request_id", "run_id", "feature_index", "attempt", "http_status",
                    reject_code().alias("code")))


UNNEST_COLUMNS = ("request_id", "position", "run_id", "feature_index", "business_id", "name", "rating",
                  "review_count", "latitude", "longitude", "distance_m")


def _hits(spark: SparkSession, root: str) -> DataFrame:
    ok = (parsed_responses(spark, root).where(succeeded())
          .select("request_id", "run_id", "feature_index", "fetched_at",
                  F.try_variant_get(F.col("_v"), "$.businesses", "array<variant>").alias("_b")))
    hits = ok.select("request_id", "run_id", "feature_index", "fetched_at",
                     F.posexplode("_b").alias("position", "_e"))

    def get(path: str, typ: str) -> Column:
        return F.try_variant_get(F.col("_e"), path, typ)

    return hits.select("request_id", F.col("position").cast("int"), "run_id", "feature_index", "fetched_at",
                       get("$.id", "string").alias("business_id"), get("$.name", "string").alias("name"),
                       get("$.rating", "double").alias("rating"), get("$.review_count", "bigint").alias("review_count"),
                       get("$.coordinates.latitude", "double").alias("latitude"),
                       get("$.coordinates.longitude", "double").alias("longitude"),
                       get("$.distance", "double").alias("distance_m"), get("$.is_closed", "boolean").alias("is_closed"))


def search_response_unnest(spark: SparkSession, root: str) -> DataFrame:
    """One row per business of every successful response, all runs and retries kept."""
    return _hits(spark, root).select(*UNNEST_COLUMNS)


def latest_hits(spark: SparkSession, root: str, key: tuple[str, ...] = ("business_id",),
                fields: tuple[str, ...] = ("name", "rating", "review_count", "longitude", "latitude")) -> DataFrame:
    """``fields`` of one hit per ``key``, a business by default: from the latest fetched response, then the greatest request id."""
    hits = _hits(spark, root).where(F.col("business_id").isNotNull())
    order = ("fetched_at", "request_id")
    newest = F.max(F.struct(*order, (-F.col("position")).alias("_p"), *(c for c in fields if c not in order)))
    return hits.groupBy(*key).agg(newest.alias("_h")).select(*key, *[F.col(f"_h.{c}").alias(c) for c in fields])


def business_hits_tagged(spark: SparkSession, root: str) -> DataFrame:
    """One tagged row per business found by the saved searches."""
    tagged = tag_points(latest_hits(spark, root), read_areas(spark, root), "longitude", "latitude")
    return tagged.select("business_id", "name", "rating", "review_count", "neighbourhood")


def search_retry_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Per search of a centre in a run: attempts, success and the call that succeeded."""
    calls = parsed_responses(spark, root).withColumn("_ok", succeeded())
    return (calls.groupBy("run_id", "feature_index")
            .agg(F.count(F.lit(1)).alias("attempts"), F.max("_ok").alias("succeeded"),
                 F.min(F.when(F.col("_ok"), F.struct("attempt", "request_id"))).alias("_s"),
                 F.max(F.struct("attempt", "http_status")).alias("_l"))
            .select("run_id", "feature_index", "attempts", "succeeded",
                    F.col("_s.request_id").alias("success_request_id"),
                    F.col("_l.http_status").alias("last_status")))


def search_staleness(spark: SparkSession, root: str) -> DataFrame:
    """How far the latest search hit of each business is from its directory listing."""
    hits = latest_hits(spark, root).select("business_id", F.col("rating").alias("_hr"),
                                           F.col("review_count").alias("_hc"))
    listed = read_table(spark, root, "listings").select("business_id", "rating", "review_count")
    j = hits.join(listed, on="business_id", how="inner")
    rating_diff = F.col("_hr") - F.col("rating")
    reviews_diff = F.col("_hc") - F.col("review_count")
    stale = F.coalesce(rating_diff != 0, F.lit(False)) | F.coalesce(reviews_diff != 0, F.lit(False))
    return j.select("business_id", rating_diff.alias("rating_diff"), reviews_diff.alias("reviews_diff"),
                    stale.alias("stale"))


def approx_distinct_businesses(spark: SparkSession, root: str, lg_config_k: int = 16) -> DataFrame:
    """Per collection run: distinct businesses returned, estimated with an HLL sketch.

    With ``lg_config_k`` 16 the relative standard error is about 0.4%. The
    sketches are partial aggregates, merged per run after the shuffle.
    """
    hits = search_response_unnest(spark, root).where(F.col("business_id").isNotNull())
    return (hits.groupBy("run_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("business_id", lg_config_k)).cast("double")
                 .alias("businesses_estimate")))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

SEARCH_HITS_CTE = """
ok AS (
  SELECT request_id, run_id, feature_index, fetched_at, body FROM search_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract(body, '$.error') IS NULL),
el AS (
  SELECT request_id, run_id, feature_index, fetched_at, body,
         unnest(range(CAST(coalesce(json_array_length(body, '$.businesses'), 0) AS BIGINT))) AS position
  FROM ok),
hits AS (
  SELECT request_id, CAST(position AS INTEGER) AS position, run_id, feature_index, fetched_at,
         json_extract_string(body, '$.businesses[' || position || '].id') AS business_id,
         json_extract_string(body, '$.businesses[' || position || '].name') AS name,
         TRY_CAST(json_extract_string(body, '$.businesses[' || position || '].rating') AS DOUBLE) AS rating,
         TRY_CAST(json_extract_string(body, '$.businesses[' || position || '].review_count') AS BIGINT)
           AS review_count,
         TRY_CAST(json_extract_string(body, '$.businesses[' || position || '].coordinates.latitude') AS DOUBLE)
           AS latitude,
         TRY_CAST(json_extract_string(body, '$.businesses[' || position || '].coordinates.longitude') AS DOUBLE)
           AS longitude,
         TRY_CAST(json_extract_string(body, '$.businesses[' || position || '].distance') AS DOUBLE) AS distance_m
  FROM el)
"""

SEARCH_RESPONSE_UNNEST_SQL = ("WITH " + SEARCH_HITS_CTE + """
SELECT request_id, position, run_id, feature_index, business_id, name, rating, review_count, latitude, longitude,
       distance_m FROM hits""")

SEARCH_RETRY_OUTCOME_SQL = """
WITH calls AS (
  SELECT *, (http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
             AND json_extract(body, '$.error') IS NULL) AS ok
  FROM search_responses)
SELECT run_id, feature_index, count(*) AS attempts, bool_or(ok) AS succeeded,
       arg_min(request_id, attempt) FILTER (WHERE ok) AS success_request_id,
       arg_max(http_status, attempt) AS last_status
FROM calls GROUP BY run_id, feature_index
"""

BUSINESS_HITS_TAGGED_SQL = ("WITH " + AREA_EDGES_CTE + "," + SEARCH_HITS_CTE + """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY fetched_at DESC, request_id DESC, position)
             AS rn FROM hits WHERE business_id IS NOT NULL) WHERE rn = 1),""" +
                            tag_cte("hit_tagged", "latest", "longitude", "latitude") + """
SELECT business_id, name, rating, review_count, neighbourhood FROM hit_tagged""")
