"""Spatial joins: point in polygon, radius search and nearest-k.

Spark has no spatial index, and a bare containment predicate plans as a
nested-loop join. Both joins here become equi-joins on grid cells instead:

* Point in polygon. Every polygon part is cut into grid cells of a size that
  suits the part. A cell wholly inside the part stores the area's name only, a
  cell that the boundary meets stores the edges that meet it and which rings
  lie around a reference point of the cell. The parts of one cell are collected
  into one candidate array, latest feature first. A point looks up its single
  cell with a left equi-join, so each input row yields exactly one output row
  and no aggregation is needed: the tag works on streams and keeps duplicate
  rows. In a boundary cell, the edges between the point and the reference point
  tell which rings lie around the point; points on any edge are excluded.
* Radius search. Each centre is exploded to the cells its search circle
  covers; points join on their own cell and are filtered on the haversine
  distance.

The cell tables are derived from the area layer, a dimension. They are
broadcast only when their measured size is within a limit; beyond it the join
shuffles on the cell key and adaptive execution splits skewed cells.
"""

from __future__ import annotations

import math
from collections import OrderedDict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoscore.functions.geometry import EARTH_RADIUS_M, haversine_m, inside_sql, reference_point, side_of_edge
from geoscore.operators.joins import DEFAULT_BROADCAST_LIMIT, maybe_broadcast
from geoscore.sources.areas import with_parts

# Smallest grid cell side in degrees for the polygon index (about 550 m of
# latitude), the most cells along a part, and how much coarser the next size is.
DEFAULT_CELL_DEG = 0.005
MAX_CELLS_PER_SIDE = 32
CELL_STEP = 8
# How often the cells of a nearest-k search may halve: from 2 km to 4 m.
FINEST_LEVEL = 9
# The value for a point that no feature contains.
OUTSIDE = "NA"


class IndexLevel(NamedTuple):
    """The cells ``[_gx, _gy, _cands]`` of all parts that one cell size suits."""
    table: DataFrame
    cell: float


def _boxed_parts(areas: DataFrame, min_cell: float) -> DataFrame:
    """One row for each polygon part, with its west side and the cell size that suits it."""
    positions = F.flatten("rings")
    xs, ys = F.transform(positions, lambda p: p[0]), F.transform(positions, lambda p: p[1])
    span = F.greatest(F.array_max(xs) - F.array_min(xs), F.array_max(ys) - F.array_min(ys))
    steps = F.ceil(F.log(float(CELL_STEP), span / (min_cell * MAX_CELLS_PER_SIDE)))
    return (with_parts(areas)
            .select("feature_index", "area_name", F.posexplode("parts").alias("part_no", "rings"))
            .select("feature_index", "area_name", "part_no", "rings", F.array_min(xs).alias("xmin"),
                    F.greatest(F.lit(0), F.coalesce(F.when(span > 0, steps), F.lit(0))).cast("int").alias("level")))


def polygon_index(areas: DataFrame, min_cell: float = DEFAULT_CELL_DEG, level: int = 0) -> DataFrame:
    """Cell table ``[_gx, _gy, _cands]`` of the parts whose cells are ``CELL_STEP ** level`` times ``min_cell`` wide.

    ``_cands`` is an array of ``struct<feature_index, area_name, edges, rings>``, one for each part that may
    contain a point of the cell, ordered by ``feature_index`` descending so the first hit wins. ``edges`` is
    empty in a cell wholly inside the part. Otherwise it holds the edges that meet the cell, and ``rings`` the
    numbers of the rings around the cell's reference point.

    An edge is exploded into the cells it meets. Where it crosses the latitude of a row's reference points, it
    also counts for the cells west of the crossing, which settles ``rings`` and finds the inner cells.
    """
    cell = float(min_cell) * CELL_STEP ** level
    margin = cell * 1e-6
    parts = (_boxed_parts(areas, float(min_cell)).where(F.col("level") == level)
             .repartition(areas.sparkSession.sparkContext.defaultParallelism))
    part = ("feature_index", "area_name", "part_no", "xmin")
    rings = parts.select(*part, F.posexplode("rings").alias("ring_no", "ring"))
    n = F.size("ring")
    closed = (F.when((n >= 2) & (F.col("ring")[0] != F.col("ring")[n - 1]), F.concat(F.col("ring"), F.array(F.col("ring")[0])))
              .otherwise(F.col("ring")))
    rings = rings.withColumn("ring", closed).where(F.size("ring") >= 2)
    m = F.size("ring")
    pairs = F.arrays_zip(F.slice("ring", 1, m - 1).alias("a"), F.slice("ring", 2, m - 1).alias("b"))
    ends = (rings.select(*part, "ring_no", F.explode(pairs).alias("p"))
            .select(*part, F.struct(F.col("p.a")[0].alias("x1"), F.col("p.a")[1].alias("y1"), F.col("p.b")[0].alias("x2"),
                                    F.col("p.b")[1].alias("y2"), F.col("ring_no").alias("ring")).alias("e"))
            .withColumn("_gy", F.explode(F.sequence(F.floor((F.least("e.y1", "e.y2") - margin) / cell),
                                                    F.floor((F.greatest("e.y1", "e.y2") + margin) / cell)))))

    def lon_at(lat: Column) -> Column:
        share = (lat - F.col("e.y1")) / F.nullif(F.col("e.y2") - F.col("e.y1"), F.lit(0.0))
        return F.col("e.x1") + F.least(F.lit(1.0), F.greatest(F.lit(0.0), share)) * (F.col("e.x2") - F.col("e.x1"))

    south, north = lon_at(F.col("_gy") * cell - margin), lon_at((F.col("_gy") + 1) * cell + margin)
    level_edge = F.col("e.y1") == F.col("e.y2")
    west = F.when(level_edge, F.least("e.x1", "e.x2")).otherwise(F.least(south, north))
    east = F.when(level_edge, F.greatest("e.x1", "e.x2")).otherwise(F.greatest(south, north))
    ref_lon, ref_lat = reference_point("_at", "_gy", cell)
    # the column of the crossing counts only if its own reference point lies west of the edge
    passed = F.expr(f"(({side_of_edge('e', ref_lon, ref_lat)} > 0) = (e.y2 > e.y1))")
    first = F.floor((F.col("xmin") - margin) / cell)
    ends = (ends.withColumns({"_at": F.floor(lon_at(F.expr(ref_lat)) / cell),
                              "_met": F.sequence(F.floor((west - margin) / cell), F.floor((east + margin) / cell))})
            .withColumn("_last", F.when(F.expr(f"(e.y1 > {ref_lat}) <> (e.y2 > {ref_lat})"),
                                        F.col("_at") - F.when(passed, 0).otherwise(1))))
    around = F.when(F.col("_last") >= first, F.sequence(first, F.col("_last"))).otherwise(F.array().cast("array<bigint>"))
    cells = F.concat(F.transform("_met", lambda c: F.struct(c.alias("_gx"), F.lit(True).alias("met"))),
                     F.transform(around, lambda c: F.struct(c.alias("_gx"), F.lit(False).alias("met"))))
    per_part = (ends.select("feature_index", "area_name", "part_no", "_gy", "e", F.inline(cells))
                .groupBy("_gx", "_gy", "feature_index", "part_no")
                .agg(F.first("area_name").alias("area_name"), F.collect_list(F.when(F.col("met"), F.col("e"))).alias("edges"),
                     F.collect_list(F.when(~F.col("met"), F.col("e.ring"))).alias("crossed")))
    odd = F.filter(F.array_distinct("crossed"), lambda r: F.size(F.filter("crossed", lambda s: s == r)) % 2 == 1)
    per_part = (per_part.select("_gx", "_gy", "feature_index", "area_name", "edges", odd.alias("rings"))
                .where((F.size("edges") > 0) | (F.col("rings") == F.array(F.lit(0)))))
    return (per_part.groupBy("_gx", "_gy")
            .agg(F.sort_array(F.collect_list(F.struct("feature_index", "area_name", "edges", "rings")), asc=False)
                 .alias("_cands")))


def _index_row_bytes() -> Column:
    per_cand = F.transform("_cands", lambda c: F.size(c["edges"]) * 48 + F.size(c["rings"]) * 4
                           + F.coalesce(F.length(c["area_name"]), F.lit(0)) + 64)
    return F.aggregate(per_cand, F.lit(0), lambda a, b: a + b) + 32


def _layer_key(areas: DataFrame) -> tuple[int, int]:
    """The layer's plan and the files it reads: a replaced or extended layer has another key."""
    return areas.semanticHash(), hash(tuple(sorted(areas.inputFiles())))


_levels: dict[tuple[tuple[int, int], float], list[int]] = {}


def index_levels(areas: DataFrame, min_cell: float = DEFAULT_CELL_DEG) -> list[int]:
    """The levels of cell size that the layer's parts need: a few numbers, found once for each layer.

    A part spans at most ``MAX_CELLS_PER_SIDE`` cells, so one very large polygon does not make the cells of
    small ones coarse, and small ones do not cut it into millions of cells.
    """
    key = (_layer_key(areas), float(min_cell))
    if key not in _levels:
        _levels[key] = sorted(r["level"] for r in _boxed_parts(areas, float(min_cell)).select("level").distinct().collect())
    return _levels[key]


# Prepared indexes by session, area plan, cell size and limit. Handing every
# join of a query the same index object gives the joins one identical
# subplan, so Spark builds and broadcasts the index once and reuses it. The
# oldest entries are dropped beyond a few, so long-running streams (a session
# per micro-batch) do not accumulate them.
_prepared: OrderedDict[tuple[int, tuple[int, int], float, int], tuple[object, list[IndexLevel]]] = OrderedDict()
_PREPARED_KEEP = 16


def prepared_index(areas: DataFrame, cell_deg: float | None = None,
                   broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> list[IndexLevel]:
    """``polygon_index`` of each level in use, marked for broadcast when its measured size allows."""
    cell = float(cell_deg or DEFAULT_CELL_DEG)
    session = areas.sparkSession
    key = (id(session), _layer_key(areas), cell, int(broadcast_limit))
    # the entry keeps its session alive, so its id cannot be reused by another session
    if key not in _prepared or _prepared[key][0] is not session:
        levels = [IndexLevel(maybe_broadcast(polygon_index(areas, cell, k), _index_row_bytes(), broadcast_limit),
                             cell * CELL_STEP ** k) for k in index_levels(areas, cell)]
        _prepared[key] = (session, levels)
        while len(_prepared) > _PREPARED_KEEP:
            _prepared.popitem(last=False)
    return _prepared[key][1]


def containing_sql(cands: str, lon: str, lat: str, cell: float) -> str:
    """SQL for the latest feature of a cell's candidates that strictly contains the point, or null."""
    ref_lon, ref_lat = reference_point(f"floor({lon} / {cell!r}D)", f"floor({lat} / {cell!r}D)", cell)
    inside = inside_sql("c", lon, lat, ref_lon, ref_lat)
    return (f"transform(slice(filter({cands}, c -> size(c.edges) = 0 OR {inside}), 1, 1), "
            f"c -> struct(c.feature_index, c.area_name))")


def latest_name_sql(hits: list[str]) -> str:
    """SQL for the name of the latest of several levels' features, 'NA' if there is none."""
    found = f"concat({', '.join(f'coalesce({h}, array())' for h in hits)})" if hits else "array()"
    return f"coalesce(get(sort_array({found}, false), 0).area_name, '{OUTSIDE}')" if hits else f"'{OUTSIDE}'"


def tag_points(points: DataFrame, areas: DataFrame, lon: str | Column, lat: str | Column,
               out: str = "neighbourhood", cell_deg: float | None = None,
               broadcast_limit: int = DEFAULT_BROADCAST_LIMIT, index: list[IndexLevel] | None = None) -> DataFrame:
    """Add ``out``: the name of the latest feature strictly containing the point.

    Points outside every feature, on a boundary, or with a null coordinate get
    ``'NA'``. One output row per input row, duplicates included; works on
    streaming frames (a stream-static join without state). Each level of cell
    size in the layer takes one join; a city's layer has one or two.
    """
    lon_c = (F.col(lon) if isinstance(lon, str) else lon).cast("double")
    lat_c = (F.col(lat) if isinstance(lat, str) else lat).cast("double")
    if index is None:
        index = prepared_index(areas, cell_deg, broadcast_limit)
    keep = [F.col(f"`{c}`") for c in points.columns if c != out]
    found = points.select("*", lon_c.alias("_plon"), lat_c.alias("_plat"),
                          *[F.floor(x / level.cell).alias(f"_{g}{k}") for k, level in enumerate(index)
                            for g, x in (("gx", lon_c), ("gy", lat_c))])
    for k, level in enumerate(index):
        table = level.table.withColumnsRenamed({"_gx": f"_gx{k}", "_gy": f"_gy{k}", "_cands": f"_cands{k}"})
        found = found.join(table, on=[f"_gx{k}", f"_gy{k}"], how="left")
    hits = [containing_sql(f"_cands{k}", "_plon", "_plat", level.cell) for k, level in enumerate(index)]
    return found.select(*keep, F.expr(latest_name_sql(hits)).alias(out))


# --------------------------------------------------------------------------- radius search

def _lat_span_deg(radius_m: float) -> float:
    return math.degrees(radius_m / EARTH_RADIUS_M)


def _reached_cells(centres: DataFrame, span: Column, cell: Column) -> DataFrame:
    """One row for each cell ``[_gx, _gy]`` that a circle of ``span`` degrees of latitude around ``[_clon, _clat]`` may meet."""
    clat = F.col("_clat")
    pole = F.least(F.lit(89.999999), F.abs(clat) + span)
    lon_span = F.least(F.lit(180.0), span / F.cos(F.radians(pole)))

    def columns(turn: int) -> Column:
        return F.sequence(F.floor((F.col("_clon") + turn - lon_span) / cell),
                          F.floor((F.col("_clon") + turn + lon_span) / cell))

    # a circle that crosses longitude 180 goes on at the other side
    none = F.array().cast("array<bigint>")
    reached = F.array_distinct(F.concat(
        columns(0), F.when(F.col("_clon") + lon_span >= 180, columns(-360)).otherwise(none),
        F.when(F.col("_clon") - lon_span <= -180, columns(360)).otherwise(none)))
    return (centres.withColumn("_gx", F.explode(reached))
            .withColumn("_gy", F.explode(F.sequence(F.floor((clat - span) / cell), F.floor((clat + span) / cell)))))


def radius_join(centres: DataFrame, points: DataFrame, radius_m: float = 2000.0,
                centre_key: str = "feature_index", centre_lon: str = "longitude", centre_lat: str = "latitude",
                point_lon: str = "longitude", point_lat: str = "latitude", cell_deg: float | None = None,
                broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Pairs of (centre, point) within ``radius_m`` metres, with ``distance_m``.

    Keeps all point columns plus ``centre_key`` and ``distance_m``. Points
    with a null coordinate never match. Each centre is exploded to the cells
    that its circle's bounding box covers (the longitude span is widened by
    1/cos of the circle's poleward latitude); each point has one cell, so a
    pair is produced at most once.
    """
    span = _lat_span_deg(radius_m) * 1.000001 + 1e-9
    cell = float(cell_deg) if cell_deg else max(span, 1e-6)
    c = (centres.select(F.col(centre_key).alias("_ckey"), F.col(centre_lon).cast("double").alias("_clon"),
                        F.col(centre_lat).cast("double").alias("_clat"))
         .where(F.col("_clon").isNotNull() & F.col("_clat").isNotNull())
         .transform(lambda c: _reached_cells(c, F.lit(span), F.lit(cell))))
    c = maybe_broadcast(c, F.lit(48), broadcast_limit)
    p = (points.where(F.col(point_lon).isNotNull() & F.col(point_lat).isNotNull())
         .withColumn("_gx", F.floor(F.col(point_lon).cast("double") / cell))
         .withColumn("_gy", F.floor(F.col(point_lat).cast("double") / cell)))
    dist = haversine_m(F.col("_clon"), F.col("_clat"), F.col(point_lon).cast("double"),
                       F.col(point_lat).cast("double"))
    return (p.join(c, on=["_gx", "_gy"], how="inner")
            .withColumn("distance_m", dist)
            .where(F.col("distance_m") <= F.lit(float(radius_m)))
            .withColumnRenamed("_ckey", centre_key)
            .drop("_gx", "_gy", "_clon", "_clat"))


def nearest_k(pairs: DataFrame, k: int = 50, centre_key: str | list[str] = "feature_index",
              point_key: str = "business_id", distance: str = "distance_m") -> DataFrame:
    """Keep the ``k`` nearest points per centre and add their ``rank`` (from 1).

    Order: distance rounded to the millimetre, then point key ascending.
    Filtering directly on ``row_number`` lets Spark insert a partial
    per-partition group limit before the shuffle, so a centre with very many
    pairs sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(centre_key).orderBy(F.round(F.col(distance), 3), F.col(point_key))
    return (pairs.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def nearest_within(centres: DataFrame, points: DataFrame, radius_m: float, k: int, centre_key: str,
                   point_key: str = "business_id") -> DataFrame:
    """``nearest_k`` of ``radius_join`` for very many centres among many points, without all pairs within the radius.

    Grids halve their cells from one level to the next. If a centre's own cell holds ``k`` points, none of its
    nearest ones is farther away than the cell's farthest corner, so it searches no farther than that in the finest
    such grid. Points travel once to each cell with centres nearby; its pairs are then ranked where they are made.
    Centres and points have a ``longitude`` and a ``latitude``; ``centre_key`` is unique.
    """
    span = F.lit(_lat_span_deg(radius_m) * 1.000001 + 1e-9) / F.pow(F.lit(2.0), F.col("_level"))
    side = span / math.sqrt(2)
    levels = F.explode(F.sequence(F.lit(0), F.lit(FINEST_LEVEL))).alias("_level")
    home = ["_level", "_hx", "_hy"]

    def at_home(rows: DataFrame, lon: str, lat: str) -> DataFrame:
        return rows.withColumns({"_hx": F.floor(F.col(lon) / side), "_hy": F.floor(F.col(lat) / side)})

    p = (points.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
         .withColumns({"_plon": F.col("longitude").cast("double"), "_plat": F.col("latitude").cast("double")})
         .drop("longitude", "latitude"))
    c = (centres.select(centre_key, F.col("longitude").cast("double").alias("_clon"), F.col("latitude").cast("double").alias("_clat"))
         .where(F.col("_clon").isNotNull() & F.col("_clat").isNotNull()))
    full = (at_home(p.select("_plon", "_plat", levels), "_plon", "_plat").groupBy(*home).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= k))
    c = at_home(at_home(c.select("*", levels), "_clon", "_clat").join(full, home, "left").groupBy(centre_key, "_clon", "_clat")
                .agg(F.max(F.when(F.col("_n").isNotNull(), F.col("_level"))).alias("_found"))
                .withColumn("_level", F.coalesce("_found", F.lit(0))), "_clon", "_clat")
    # to the cell's farthest corner, and a centimetre more, as distances are compared in millimetres
    corner = F.greatest(*(haversine_m(F.col("_clon"), F.col("_clat"), (F.col("_hx") + x) * side, (F.col("_hy") + y) * side)
                          for x in (0, 1) for y in (0, 1))) + 0.01
    c = c.withColumn("_reach", F.least(F.lit(float(radius_m)), F.when(F.col("_found").isNotNull(), corner))).drop("_found")
    # the circles of all centres in a cell lie in one around its middle
    cells = (c.groupBy(*home).agg(F.max("_reach").alias("_far"))
             .withColumns({"_clon": (F.col("_hx") + 0.5) * side, "_clat": (F.col("_hy") + 0.5) * side})
             .withColumn("_far", F.col("_far") + corner))
    around = maybe_broadcast(_reached_cells(cells, span * 1.51, span), F.lit(72))
    near = (p.select("*", levels).withColumns({"_gx": F.floor(F.col("_plon") / span), "_gy": F.floor(F.col("_plat") / span)})
            .join(around, ["_level", "_gx", "_gy"])
            .where(haversine_m(F.col("_clon"), F.col("_clat"), F.col("_plon"), F.col("_plat")) <= F.col("_far"))
            .drop("_gx", "_gy", "_clon", "_clat", "_far"))
    pairs = (near.hint("merge").join(c, home)
             .withColumn("distance_m", haversine_m(F.col("_clon"), F.col("_clat"), F.col("_plon"), F.col("_plat")))
             .where(F.col("distance_m") <= F.col("_reach")))
    return (nearest_k(pairs, k, [*home, centre_key], point_key).withColumnsRenamed({"_plon": "longitude", "_plat": "latitude"})
            .drop(*home, "_clon", "_clat", "_reach"))


# --------------------------------------------------------------------------- lookup for SQL users

def register_area_function(spark: SparkSession, areas: DataFrame, name: str = "area_of",
                           min_cell: float = DEFAULT_CELL_DEG) -> None:
    """Let SQL queries of this session call ``name(lon, lat)``: the area of a point, as ``tag_points`` gives it.

    The function looks the point's cell up in views over the polygon index, so Spark plans each call as
    equi-joins on the cell. It follows the layer as it is now; register it again after the layer changed.
    """
    hits, cells, looked_up = [], ["lon DOUBLE", "lat DOUBLE"], ["lon", "lat"]
    for k, level in enumerate(prepared_index(areas, min_cell)):
        view = f"{name}_cells_{k}"
        level.table.createOrReplaceTempView(view)
        hits.append(containing_sql(f"cands{k}", "lon", "lat", level.cell))
        cells.append(f"cands{k} {level.table.schema['_cands'].dataType.simpleString()}")
        looked_up.append(f"(SELECT any_value(_cands) FROM {view} WHERE _gx = floor(lon / {level.cell!r}D) "
                         f"AND _gy = floor(lat / {level.cell!r}D))")
    # a function of its own, as the containment test takes no subqueries
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}_in_cells({', '.join(cells)}) RETURNS STRING "
              f"RETURN {latest_name_sql(hits)}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(lon DOUBLE, lat DOUBLE) RETURNS STRING "
              f"RETURN {name}_in_cells({', '.join(looked_up)})")
