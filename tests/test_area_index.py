"""The polygon index against exact arithmetic, and the lookup that SQL queries call."""

from __future__ import annotations

import json
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from geoscore.operators.spatial import index_levels, polygon_index, register_area_function, tag_points
from geoscore.plans.businesses import point_in_polygon
from geoscore.sources.areas import read_areas
from geoscore.sources.tables import read_table
from tables import data_dir, rows_of

SCHEMA = "feature_index bigint, area_name string, geometry string"


def layer(spark, polygons):
    """One feature for each list of rings, named by its position."""
    return spark.createDataFrame([(k, f"A{k}", json.dumps({"type": "Polygon", "coordinates": rings}))
                                  for k, rings in enumerate(polygons)], SCHEMA)


def square(x, y, side):
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def exact_name(polygons, x, y) -> str:
    """Name of the last polygon that strictly contains the point, in rational numbers."""
    px, py = Fraction(x), Fraction(y)

    def inside(ring) -> bool | None:
        odd = False
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
            ax, ay, bx, by = map(Fraction, (ax, ay, bx, by))
            cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
            if cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
                return None
            if (ay > py) != (by > py) and (cross > 0) == (by > ay):
                odd = not odd
        return odd

    for k in reversed(range(len(polygons))):
        sides = [inside(ring) for ring in polygons[k]]
        if None not in sides and sides[0] and not any(sides[1:]):
            return f"A{k}"
    return "NA"


@pytest.fixture(scope="module")
def polygons():
    """Made-up stars of very different sizes, with holes that may overlap or leave the outer ring."""
    draw = random.Random(12)

    def star(x, y, size, n):
        turns = sorted(draw.random() for _ in range(n))
        # a sixteenth of the last binary digit kept, so that points can lie exactly on vertices and edges
        return [[round(x * 1024 + size * 1024 * r * math.cos(t * 2 * math.pi)) / 1024,
                 round(y * 1024 + size * 1024 * r * math.sin(t * 2 * math.pi)) / 1024]
                for t in turns for r in [draw.uniform(0.3, 1)]]

    out = []
    for k in range(40):
        x, y, size = draw.uniform(-5, 5), draw.uniform(-5, 5), 0.05 * 3 ** draw.randrange(5)
        out.append([star(x, y, size, draw.randrange(4, 40))]
                   + [star(x + size * draw.uniform(-0.5, 0.5), y, size / 3, draw.randrange(3, 12)) for _ in range(k % 3)])
    return out


def test_tags_equal_exact_arithmetic(spark, polygons):
    draw = random.Random(13)
    points = [(draw.uniform(-8, 8), draw.uniform(-8, 8)) for _ in range(1_500)]
    points += [(draw.randrange(-8_000, 8_000) / 1024, draw.randrange(-8_000, 8_000) / 1024) for _ in range(500)]
    for rings in polygons:
        for ring in rings:
            (ax, ay), (bx, by) = ring[:2]
            # a vertex, the middle of an edge, and points beside both
            points += [(ax, ay), ((ax + bx) / 2, (ay + by) / 2), (ax + 1e-9, ay), ((ax + bx) / 2, (ay + by) / 2 - 1e-9)]
    areas = layer(spark, polygons)
    assert len(index_levels(areas)) > 1
    got = [tuple(r) for r in tag_points(spark.createDataFrame(points, "x double, y double"), areas, "x", "y").collect()]
    assert sorted(got) == sorted((x, y, exact_name(polygons, x, y)) for x, y in points)


def test_only_boundary_cells_hold_edges(spark):
    areas = layer(spark, [[square(0, 0, 40), square(10, 10, 10)], [square(50, 0, 0.0625)]])
    assert index_levels(areas) == [0, 3]
    cells = polygon_index(areas, level=3).select("_gx", "_gy", F.inline("_cands"))
    side = 0.005 * 8 ** 3
    inner = {(r["_gx"], r["_gy"]) for r in cells.where(F.size("edges") == 0).collect()}
    at = range(int(40 / side) + 1)

    def within(x, y, low, high):
        return all(low < v * side and (v + 1) * side < high for v in (x, y))

    def apart(x, y):
        return any((v + 1) * side < 10 or v * side > 20 for v in (x, y))

    assert inner == {(x, y) for x in at for y in at if within(x, y, 0, 40) and apart(x, y)}
    # a straight side's edge lies in the cells along it only
    assert cells.agg(F.max(F.size("edges"))).first()[0] <= 2


def test_sizes_do_not_depend_on_each_other(spark):
    small, large = [[square(50, 0, 0.0625)]], [[square(0, 0, 40)]]
    alone = polygon_index(layer(spark, small)).count()
    assert polygon_index(layer(spark, small + large)).count() == alone
    assert polygon_index(layer(spark, small + large), level=3).count() <= 33 ** 2


def test_no_areas(spark):
    points = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert tag_points(points, layer(spark, [[square(0, 0, 1)]]).limit(0), "x", "y").first()["neighbourhood"] == "NA"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sql_lookup_agrees_with_tagging(spark, folder):
    register_area_function(spark, read_areas(spark, data_dir(folder)))
    read_table(spark, data_dir(folder), "listings").createOrReplaceTempView("listed")
    found = spark.sql("SELECT business_id, area_of(longitude, latitude) AS neighbourhood FROM listed")
    assert rows_of(found) == rows_of(point_in_polygon(spark, data_dir(folder)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "Python" not in plan


def test_sql_lookup_over_several_levels(spark, polygons):
    areas = layer(spark, polygons)
    register_area_function(spark, areas, "star_of")
    points = spark.range(300).select((F.col("id") % 17 - 8 + 0.3).alias("x"), (F.col("id") % 19 - 9 + 0.1).alias("y"))
    assert rows_of(points.selectExpr("x", "y", "star_of(x, y)")) == rows_of(tag_points(points, areas, "x", "y"))
    assert spark.sql("SELECT star_of(NULL, 1)").first()[0] == "NA"
