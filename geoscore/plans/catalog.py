"""Saved open-data catalog calls: choosing each package's resource and loading its records.

Every saved call is a row; pages of a resource are separate rows, so all pages
are read in parallel, and repeated fetches of a page collapse to the newest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscore.sources.tables import read_table

RESOURCE_TYPE = "array<struct<id: string, datastore_active: boolean>>"


def calls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_responses")


def _ok() -> Column:
    """A successful call: status 200 and ``success`` true in the body."""
    success = F.try_variant_get(F.try_parse_json(F.col("body")), "$.success", "boolean")
    return (F.col("http_status") == 200) & F.coalesce(success, F.lit(False))


def catalog_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Failed calls, kept apart with their status."""
    return calls(spark, root).where(~_ok()).select("request_id", "endpoint", "package_id", "resource_id",
                                                   "page_offset", "http_status")


def first_active_resource(spark: SparkSession, root: str) -> DataFrame:
    """Per package: the first resource (array order) active in the datastore, from its latest good listing."""
    shows = calls(spark, root).where((F.col("endpoint") == "package_show") & _ok())
    latest = (shows.groupBy("package_id")
              .agg(F.max_by("body", F.struct("fetched_at", "request_id")).alias("body")))
    resources = F.try_variant_get(F.try_parse_json(F.col("body")), "$.result.resources", RESOURCE_TYPE)
    return (latest.select("package_id", resources.alias("_r"))
            .select("package_id", F.get(F.filter("_r", lambda r: r["datastore_active"]), 0)["id"].alias("resource_id"),
                    F.size("_r").cast("int").alias("n_resources"))
            .where(F.col("resource_id").isNotNull()))


def _latest_pages(spark: SparkSession, root: str) -> DataFrame:
    """Successful datastore pages, one per (resource, page offset): the newest fetch."""
    pages = calls(spark, root).where((F.col("endpoint") == "datastore_search") & _ok())
    return (pages.groupBy("resource_id", "page_offset")
            .agg(F.max_by("body", F.struct("fetched_at", "request_id")).alias("body")))


def _typed(v: Column, path: str, kinds: tuple[str, ...], to: str) -> Column:
    field = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(field)
    ok = kind.isin(*kinds) | (F.lit("DECIMAL" in kinds) & kind.startswith("DECIMAL"))
    return F.when(ok, F.try_variant_get(v, path, to))


def catalog_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every saved datastore page, typed: ids and counts only when integers."""
    recs = F.try_variant_get(F.try_parse_json(F.col("body")), "$.result.records", "array<variant>")
    rows = _latest_pages(spark, root).select("resource_id", F.explode(recs).alias("_v"))
    v = F.col("_v")
    integer = ("BIGINT", "INT", "SMALLINT", "TINYINT")
    number = integer + ("DOUBLE", "FLOAT", "DECIMAL")
    return rows.select("resource_id",
                       _typed(v, "$._id", integer, "bigint").alias("record_id"),
                       _typed(v, "$.AREA_ID", integer, "bigint").alias("area_id"),
                       F.try_variant_get(v, "$.AREA_NAME", "string").alias("area_name"),
                       _typed(v, "$.POPULATION", integer, "bigint").alias("population"),
                       _typed(v, "$.LONGITUDE", number, "double").alias("longitude"),
                       _typed(v, "$.LATITUDE", number, "double").alias("latitude"))


def neighbourhood_catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """Per package: every record of its first active resource, as a text map.

    Values keep their text: strings as they are, numbers in shortest decimal
    form, JSON null as null.
    """
    chosen = first_active_resource(spark, root).select("package_id", "resource_id")
    records = F.from_json(F.col("body"), "struct<result: struct<records: array<map<string, string>>>>")
    pages = _latest_pages(spark, root).select("resource_id", records["result"]["records"].alias("_recs"))
    return (pages.join(chosen, on="resource_id", how="inner")
            .select("package_id", "resource_id", F.explode("_recs").alias("record"))
            .select("package_id", "resource_id", F.col("record")["_id"].try_cast("bigint").alias("record_id"),
                    "record"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

FIRST_ACTIVE_RESOURCE_SQL = """
WITH shows AS (
  SELECT package_id, body, row_number() OVER (PARTITION BY package_id ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM catalog_responses
  WHERE endpoint = 'package_show' AND http_status = 200 AND json_valid(body)
    AND json_extract_string(body, '$.success') = 'true'),
res AS (
  SELECT package_id, body, unnest(range(CAST(coalesce(json_array_length(body, '$.result.resources'), 0) AS BIGINT)))
           AS i
  FROM shows WHERE rn = 1)
SELECT package_id,
       arg_min(json_extract_string(body, '$.result.resources[' || i || '].id'), i)
         FILTER (WHERE json_extract_string(body, '$.result.resources[' || i || '].datastore_active') = 'true')
         AS resource_id,
       CAST(max(json_array_length(body, '$.result.resources')) AS INTEGER) AS n_resources
FROM res GROUP BY package_id
HAVING resource_id IS NOT NULL
"""

CATALOG_RECORDS_SQL = """
WITH pages AS (
  SELECT resource_id, body,
         row_number() OVER (PARTITION BY resource_id, page_offset ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM catalog_responses
  WHERE endpoint = 'datastore_search' AND http_status = 200 AND json_valid(body)
    AND json_extract_string(body, '$.success') = 'true'),
recs AS (
  SELECT resource_id, unnest(CAST(json_extract(body, '$.result.records') AS JSON[])) AS r FROM pages WHERE rn = 1)
SELECT resource_id,
       CASE WHEN json_type(r, '$._id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(r, '$._id') AS BIGINT) END
         AS record_id,
       CASE WHEN json_type(r, '$.AREA_ID') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(r, '$.AREA_ID') AS BIGINT) END AS area_id,
       json_extract_string(r, '$.AREA_NAME') AS area_name,
       CASE WHEN json_type(r, '$.POPULATION') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(r, '$.POPULATION') AS BIGINT) END AS population,
       CASE WHEN json_type(r, '$.LONGITUDE') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(r, '$.LONGITUDE') AS DOUBLE) END AS longitude,
       CASE WHEN json_type(r, '$.LATITUDE') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(r, '$.LATITUDE') AS DOUBLE) END AS latitude
FROM recs
"""
