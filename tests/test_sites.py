"""Jobs that help to choose a place, and the directory refresh, against plain Python over their inputs."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from geoscore.functions.geometry import EARTH_RADIUS_M
from geoscore.functions.text import to_double
from geoscore.operators.spatial import nearest_k, nearest_within, radius_join, tag_points
from geoscore.plans import businesses, directory, incubators, rsvp, scorecard, search, sites
from geoscore.sources.areas import read_areas
from geoscore.sources.tables import read_table
from geoscore.sources.versions import read_current
from tables import data_dir, ready, rows_of

FOLDERS = pytest.mark.parametrize("root", [data_dir("sf0.001"), data_dir("odd")], ids=["plain", "odd"])


@FOLDERS
def test_underserved_categories(spark, root):
    area = {r["business_id"]: r["neighbourhood"] for r in businesses.point_in_polygon(spark, root).collect()}
    score = {r["neighbourhood"]: r["combined"] for r in scorecard.area_scorecard(spark, root).collect()}
    total, count, city = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in read_table(spark, root, "listings").collect():
        name = area[r["business_id"]]
        if not r["is_closed"] and name != "NA":
            total[name] += 1
            for c in set(r["categories"]) - {None}:
                count[name, c] += 1
                city[c] += 1
    everywhere = sum(total.values())
    want = [(a, c, count[a, c], n * m / everywhere, count[a, c] * everywhere / (n * m), score.get(a, 0.0))
            for a, n in total.items() for c, m in city.items()]
    assert want and rows_of(sites.underserved_categories(spark, root)) == ready(want)


@FOLDERS
def test_site_scorecard(spark, root):
    listed = [r for r in read_table(spark, root, "listings").collect() if r["latitude"] is not None and r["longitude"] is not None]
    best = incubators.gazetteer_best(spark, root).where("latitude is not null")
    card = {r["neighbourhood"]: r for r in scorecard.area_scorecard(spark, root).collect() if r["neighbourhood"] != "NA"}

    def metres(a, b) -> float:
        lat_a, lat_b = math.radians(a["latitude"]), math.radians(b["latitude"])
        h = (math.sin((lat_b - lat_a) / 2) ** 2
             + math.cos(lat_a) * math.cos(lat_b) * math.sin(math.radians(b["longitude"] - a["longitude"]) / 2) ** 2)
        return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))

    want = []
    for s in tag_points(best, read_areas(spark, root), "longitude", "latitude").collect():
        near = sorted((round(d, 3), b["business_id"], b["rating"], b["review_count"]) for b in listed if (d := metres(s, b)) <= 2000)[:50]
        ratings = [r for _, _, r, _ in near if r is not None]
        rating, reviews = sum(ratings) / len(ratings) if ratings else 0.0, sum(n or 0 for *_, n in near)
        own = card.get(s["neighbourhood"])
        responses, organizations = (own["sum_responses"], own["incubator_count"]) if own else (0, 0)
        score = responses * rating * organizations * min(5, max(1, math.ceil(reviews / 1000)))
        want.append((s["address_key"], s["longitude"], s["latitude"], s["neighbourhood"], len(near), rating, reviews, responses, organizations, score))
    assert want and rows_of(sites.site_scorecard(spark, root)) == ready(want)


def test_nearest_of_dense_points(spark):
    # a crowd, a sparse ring around it, many at one position, and both sides of longitude 180
    near = F.when(F.col("id") % 5 == 0, 0.02).when(F.col("id") % 5 == 1, 0.0).otherwise(0.0005)
    points = spark.range(6_000).select(
        F.format_string("b%05d", F.col("id") * 7 % 6_000).alias("business_id"),
        (F.when(F.col("id") % 2 == 0, -79.4).otherwise(179.9999) + near * F.sin(F.col("id") * 1.7)).alias("longitude"),
        (43.7 + near * F.cos(F.col("id") * 2.3)).alias("latitude"))
    points = points.withColumn("longitude", F.when(F.col("longitude") > 180, F.col("longitude") - 360).otherwise(F.col("longitude")))
    centres = points.where("business_id < 'b00300'").select(F.col("business_id").alias("site"), F.col("longitude") + 0.0001, "latitude").toDF("site", "longitude", "latitude")
    columns = ("site", "business_id", "rank", "longitude", "latitude")
    want = nearest_k(radius_join(centres, points, 2000.0, centre_key="site"), 20, centre_key="site").select(*columns)
    found = nearest_within(centres, points, 2000.0, 20, "site")
    assert rows_of(found.select(*columns)) == rows_of(want) and want.count() > 5_000


@FOLDERS
def test_venue_directory(spark, root):
    fields = ("response", "guests", "group_city", "event_id", "venue_id", "venue_name", "lon", "lat")
    newest = {}
    rows = rsvp.flat_rows(spark, root, extra=("rsvp_id", "mtime"), columns=fields).withColumns({"x": to_double(F.col("lon")), "y": to_double(F.col("lat"))})
    for r in tag_points(rows, read_areas(spark, root), "x", "y").collect():
        if r["rsvp_id"] is not None:
            place = (float(r["mtime"]) if r["mtime"] else float("-inf"), r["broker_time"], r["partition"], r["offset"])
            newest[r["rsvp_id"]] = max(newest.get(r["rsvp_id"], (place, r)), (place, r), key=lambda v: v[0])
    venues = defaultdict(list)
    for place, r in newest.values():
        if r["group_city"] == "Toronto" and r["venue_id"] is not None:
            venues[r["venue_id"]].append((place, r))
    want = []
    for venue, found in venues.items():
        last = max(found, key=lambda v: v[0])[1]
        yes = [max(0, int(r["guests"])) if re.fullmatch(r"-?\d+", r["guests"] or "") else 0 for _, r in found if r["response"] == "yes"]
        want.append((venue, last["venue_name"], last["x"], last["y"], last["neighbourhood"],
                     len({r["event_id"] for _, r in found} - {None}), len(yes), len(yes) + sum(yes)))
    assert want and rows_of(sites.venue_directory(spark, root)) == ready(want)


@FOLDERS
def test_directory_refresh(spark, root):
    fields = (*directory.VALUES, "fetched_at")
    hits = {r["business_id"]: r for r in search.latest_hits(spark, root, fields=fields).collect()}
    # made up for the test: a fifth of the directory is missing and two fifths are older than the searches
    part = F.pmod(F.xxhash64("business_id"), F.lit(5))
    aged = F.when(part < 3, F.col("updated_at") - F.expr("INTERVAL 100 DAYS")).otherwise(F.col("updated_at"))
    listed = read_table(spark, root, "listings").where(part > 0).withColumn("updated_at", aged)
    old = {r["business_id"]: r for r in listed.collect()}
    want = []
    for key in hits.keys() | old.keys():
        hit, row = hits.get(key), old.get(key)
        before = [row[c] if row else None for c in directory.VALUES]
        if not hit or (row and row["updated_at"] >= hit["fetched_at"]):
            want.append((key, *before, row["updated_at"], "kept"))
            continue
        placed = hit["latitude"] is not None and hit["longitude"] is not None
        after = [hit[c] if hit[c] is not None and (placed or c not in ("latitude", "longitude")) else v
                 for c, v in zip(directory.VALUES, before)]
        want.append((key, *after, hit["fetched_at"], "added" if not row else "updated" if after != before else "confirmed"))
    got = directory.refresh(listed, search.latest_hits(spark, root, fields=fields))
    assert len({r[-1] for r in want}) > 1 and rows_of(got) == ready(want)
    again = directory.refresh(got, search.latest_hits(spark, root, fields=fields))
    assert {r["action"] for r in again.select("action").distinct().collect()} == {"kept"}


def test_published_directory(spark, scratch):
    root = data_dir("odd")
    directory.publish_directory(spark, root, scratch + "/directory")
    assert rows_of(read_current(spark, scratch + "/directory")) == rows_of(directory.directory_refresh(spark, root))
    assert read_current(spark, scratch + "/directory_rejects").count() == search.search_rejects(spark, root).count()
