"""Column expressions for planar polygons and great-circle distances.

Geometry arrives as GeoJSON text. A Polygon is a list of rings and a
MultiPolygon a list of such parts; each ring is a list of [longitude, latitude]
positions. Everything here is built from Spark's own functions and
higher-order functions, so it runs inside the JVM without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# array of parts, each an array of rings, each an array of [lon, lat] positions
PARTS_TYPE = "array<array<array<array<double>>>>"

# Mean Earth radius in metres used by the business-search distance rule.
EARTH_RADIUS_M = 6371008.8


def geometry_type(geometry: Column) -> Column:
    return F.get_json_object(geometry, "$.type")


def geometry_parts(geometry: Column) -> Column:
    """Parse GeoJSON Polygon or MultiPolygon text into a uniform parts array.

    Polygon coordinates are three levels deep and MultiPolygon four, so the
    Polygon's coordinate text is wrapped in one more list before parsing.
    Anything else, or unparsable text, gives null.
    """
    parsed = F.from_json(geometry, "type string, coordinates string")
    coords = (F.when(parsed["type"] == "Polygon", F.concat(F.lit("["), parsed["coordinates"], F.lit("]")))
              .when(parsed["type"] == "MultiPolygon", parsed["coordinates"]))
    return F.from_json(coords, PARTS_TYPE)


def ring_edges(ring: Column) -> Column:
    """Consecutive position pairs of a ring as ``struct<x1,y1,x2,y2>``.

    An unclosed ring gets its closing edge, so containment does not depend on
    whether the file repeats the first position.
    """
    n = F.size(ring)

    def edge(i):
        return F.struct(ring[i][0].alias("x1"), ring[i][1].alias("y1"),
                        ring[i + 1][0].alias("x2"), ring[i + 1][1].alias("y2"))

    inner = F.transform(F.sequence(F.lit(0), n - 2), edge)
    closing = F.array(F.struct(ring[n - 1][0].alias("x1"), ring[n - 1][1].alias("y1"),
                               ring[0][0].alias("x2"), ring[0][1].alias("y2")))
    empty = F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>")
    with_inner = F.when(n >= 2, inner).otherwise(empty)
    unclosed = (n >= 2) & (ring[0] != ring[n - 1])
    return F.when(unclosed, F.concat(with_inner, closing)).otherwise(with_inner)


# Where a cell's reference point lies in the cell: off any round coordinate, so that a line from
# a point of the cell to it meets no vertex and the point itself lies on no edge.
REFERENCE_X, REFERENCE_Y = 0.5176380902050415, 0.4142135623730951


def reference_point(column: str, row: str, cell: float) -> tuple[str, str]:
    """SQL for the longitude and latitude of a cell's reference point."""
    return f"(({column} + {REFERENCE_X}D) * {cell!r}D)", f"(({row} + {REFERENCE_Y}D) * {cell!r}D)"


def side_of_edge(edge: str, lon: str, lat: str) -> str:
    """SQL that is 0 on the edge's line and positive when the point is left of the edge."""
    return f"(({edge}.x2 - {edge}.x1) * ({lat} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({lon} - {edge}.x1))"


def inside_sql(part: str, lon: str, lat: str, ref_lon: str, ref_lat: str) -> str:
    """SQL for: strictly inside the outer ring (number 0) of ``part`` and strictly outside each hole.

    ``part.edges`` holds the edges that meet the point's cell and ``part.rings`` the rings around the cell's
    reference point. A ring is around the point too unless the line between both crosses it an odd number of
    times. Each ring is judged on its own, so holes may overlap or leave the outer ring.
    """
    def ahead(x: str, y: str) -> str:
        return f"(({ref_lon} - {lon}) * (e.{y} - {lat}) - ({ref_lat} - {lat}) * (e.{x} - {lon}) >= 0)"

    between = f"({side_of_edge('e', lon, lat)} > 0) <> ({side_of_edge('e', ref_lon, ref_lat)} > 0)"
    crossed = f"transform(filter({part}.edges, e -> {ahead('x1', 'y1')} <> {ahead('x2', 'y2')} AND {between}), e -> e.ring)"
    on_edge = (f"exists({part}.edges, e -> {side_of_edge('e', lon, lat)} = 0 "
               f"AND {lon} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) "
               f"AND {lat} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))")
    # the one-element list binds the rings, which are then computed once
    return (f"(exists(array(concat({part}.rings, {crossed})), rings -> size(filter(rings, r -> r = 0)) % 2 = 1 "
            f"AND NOT exists(rings, h -> h > 0 AND size(filter(rings, r -> r = h)) % 2 = 1)) AND NOT {on_edge})")


def signed_ring_area(ring: Column) -> Column:
    """Shoelace area in the longitude-latitude plane; negative when clockwise."""
    terms = F.transform(ring_edges(ring), lambda e: e["x1"] * e["y2"] - e["x2"] * e["y1"])
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t) / 2


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres; the asin argument is clamped to 1."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
