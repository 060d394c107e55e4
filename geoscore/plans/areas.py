"""Jobs over the polygon layer alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscore.functions.geometry import geometry_type, signed_ring_area
from geoscore.plans.sql_common import AREA_EDGES_CTE
from geoscore.operators.spatial import tag_points
from geoscore.sources import areas as area_src
from geoscore.sources.features import read_features


def area_polygons(spark: SparkSession, root: str) -> DataFrame:
    """One row per ring of every feature, keeping file order, parts and ring order."""
    return area_src.area_rings(area_src.read_areas(spark, root))


def load_point_layer(spark: SparkSession, path: str, areas: DataFrame) -> DataFrame:
    """The businesses of a GeoJSON point layer, in file order, tagged with the area that contains them.

    The layer is one FeatureCollection of any size. A feature without a position is in no area ('NA').
    """
    shape = "properties struct<business_id: string, name: string, categories: array<string>>, geometry struct<coordinates: array<double>>"
    f = read_features(spark, path).select("feature_index", F.from_json("feature", shape).alias("f"))
    rows = f.select("feature_index", "f.properties.*", F.get("f.geometry.coordinates", F.lit(0)).alias("longitude"),
                    F.get("f.geometry.coordinates", F.lit(1)).alias("latitude"))
    return tag_points(rows, areas, "longitude", "latitude")


def area_centres(spark: SparkSession, root: str) -> DataFrame:
    """Each feature's name and published centre, the points businesses are searched from."""
    return (area_src.read_areas(spark, root)
            .select("feature_index", "area_name", "longitude", "latitude"))


def area_polygon_checks(spark: SparkSession, root: str) -> DataFrame:
    """Shape counts, closure, short rings and clockwise outer rings per feature."""
    a = area_src.with_parts(area_src.read_areas(spark, root))
    rings = F.flatten(F.col("parts"))
    ok = F.col("parts").isNotNull()

    def count_rings(pred) -> F.Column:
        return F.size(F.filter(rings, pred))

    outer = F.transform(F.col("parts"), lambda p: p[0])
    return a.select(
        "feature_index",
        ok.alias("parse_ok"),
        geometry_type(F.col("geometry")).alias("geom_type"),
        F.when(ok, F.size("parts")).cast("int").alias("n_parts"),
        F.when(ok, F.size(rings)).cast("int").alias("n_rings"),
        F.when(ok, F.aggregate(F.transform(rings, lambda r: F.size(r).cast("bigint")), F.lit(0).cast("bigint"),
                               lambda acc, n: acc + n)).alias("n_positions"),
        F.when(ok, count_rings(lambda r: (F.size(r) > 0) & (r[0] != r[F.size(r) - 1]))).cast("int")
        .alias("unclosed_rings"),
        F.when(ok, count_rings(lambda r: F.size(r) < 4)).cast("int").alias("short_rings"),
        F.when(ok, F.size(F.filter(outer, lambda r: signed_ring_area(r) < 0))).cast("int").alias("clockwise_outer"),
    )


def area_geojson_features(spark: SparkSession, root: str) -> DataFrame:
    """Each feature as minimal GeoJSON text ``{"type":"Feature","id":name,"geometry":G}``.

    The geometry text is embedded with its line breaks made spaces, so type and
    coordinates are the feature's own and a feature takes one line.
    """
    a = area_src.read_areas(spark, root)
    return a.select("feature_index", feature_json(F.col("area_name"), F.col("geometry")).alias("feature"))


def feature_json(name: F.Column, geometry: F.Column) -> F.Column:
    """GeoJSON feature text keyed by ``name`` around the raw geometry text."""
    id_json = F.to_json(F.struct(name.alias("id")), {"ignoreNullFields": "false"})
    # id_json is {"id":...}; drop its braces and splice in the geometry
    id_member = F.substr(id_json, F.lit(2), F.length(id_json) - 2)
    return F.concat(F.lit('{"type":"Feature",'), id_member, F.lit(',"geometry":'), F.regexp_replace(geometry, r"[\r\n]+", " "), F.lit("}"))


def _segments(areas: DataFrame) -> DataFrame:
    """Distinct undirected segments of each feature: consecutive ring positions, ends ordered."""
    rings = area_src.area_rings(areas).select("feature_index", "coords")
    idx = (F.when(F.size("coords") >= 2, F.sequence(F.lit(0), F.size("coords") - 2))
           .otherwise(F.array().cast("array<int>")))
    pairs = rings.select("feature_index", F.explode(F.transform(
        idx,
        lambda i: F.struct(F.struct(F.col("coords")[i][0].alias("x"), F.col("coords")[i][1].alias("y")).alias("a"),
                           F.struct(F.col("coords")[i + 1][0].alias("x"),
                                    F.col("coords")[i + 1][1].alias("y")).alias("b")))).alias("s"))
    seg = F.struct(F.least("s.a", "s.b").alias("p"), F.greatest("s.a", "s.b").alias("q"))
    return pairs.where(F.col("s.b").isNotNull() & F.col("s.a").isNotNull()).select("feature_index",
                                                                                   seg.alias("seg")).distinct()


def area_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of features sharing at least one exact segment, with the number of shared segments.

    A self equi-join on the segment key: each segment is usually held by one
    or two features, so the join emits about one pair per shared segment.
    """
    s = _segments(area_src.read_areas(spark, root))
    a = s.select(F.col("feature_index").alias("feature_a"), "seg")
    b = s.select(F.col("feature_index").alias("feature_b"), "seg")
    return (a.join(b, on="seg").where(F.col("feature_a") < F.col("feature_b"))
            .groupBy("feature_a", "feature_b").agg(F.count(F.lit(1)).alias("shared_segments")))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

AREA_ADJACENCY_SQL = "WITH " + AREA_EDGES_CTE + """,
seg AS (
  SELECT DISTINCT feature_index,
         CASE WHEN (x1, y1) <= (x2, y2) THEN x1 ELSE x2 END AS px,
         CASE WHEN (x1, y1) <= (x2, y2) THEN y1 ELSE y2 END AS py,
         CASE WHEN (x1, y1) <= (x2, y2) THEN x2 ELSE x1 END AS qx,
         CASE WHEN (x1, y1) <= (x2, y2) THEN y2 ELSE y1 END AS qy
  FROM area_edge0)
SELECT a.feature_index AS feature_a, b.feature_index AS feature_b, count(*) AS shared_segments
FROM seg a JOIN seg b ON a.px = b.px AND a.py = b.py AND a.qx = b.qx AND a.qy = b.qy
WHERE a.feature_index < b.feature_index
GROUP BY a.feature_index, b.feature_index
"""

AREA_CENTRES_SQL = "SELECT feature_index, area_name, longitude, latitude FROM areas"

_PARTS_CTE = """
geo AS (
  SELECT feature_index, area_name, json_extract_string(geometry, '$.type') AS gtype,
         CASE WHEN json_extract_string(geometry, '$.type') = 'Polygon'
              THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
              WHEN json_extract_string(geometry, '$.type') = 'MultiPolygon'
              THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS parts
  FROM areas)
"""

AREA_POLYGONS_SQL = "WITH " + _PARTS_CTE + """,
p AS (SELECT feature_index, area_name, parts, unnest(range(1, len(parts) + 1)) AS pi FROM geo),
r AS (SELECT feature_index, area_name, parts, pi, unnest(range(1, len(parts[pi]) + 1)) AS ri FROM p)
SELECT feature_index, area_name, CAST(pi - 1 AS INTEGER) AS part_index, CAST(ri - 1 AS INTEGER) AS ring_index,
       parts[pi][ri] AS coords
FROM r
"""

AREA_POLYGON_CHECKS_SQL = "WITH " + _PARTS_CTE + """,
rings AS (SELECT feature_index, flatten(parts) AS rs, list_transform(parts, lambda p: p[1]) AS outer_rings, gtype, parts
          FROM geo)
SELECT feature_index, parts IS NOT NULL AS parse_ok, gtype AS geom_type,
       CAST(len(parts) AS INTEGER) AS n_parts, CAST(len(rs) AS INTEGER) AS n_rings,
       CAST(list_sum(list_transform(rs, lambda r: len(r))) AS BIGINT) AS n_positions,
       CAST(len(list_filter(rs, lambda r: len(r) > 0 AND r[1] <> r[len(r)])) AS INTEGER) AS unclosed_rings,
       CAST(len(list_filter(rs, lambda r: len(r) < 4)) AS INTEGER) AS short_rings,
       CAST(len(list_filter(outer_rings, lambda r:
         list_sum(list_transform(range(1, len(r) + 1), lambda i:
           r[i][1] * r[CASE WHEN i = len(r) THEN 1 ELSE i + 1 END][2]
           - r[CASE WHEN i = len(r) THEN 1 ELSE i + 1 END][1] * r[i][2])) < 0)) AS INTEGER) AS clockwise_outer
FROM rings
"""
