"""Jobs that compare areas, runs, events and organizations, against plain Python over their inputs."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from geoscore.functions.text import CITY, MISSING_TOKENS
from geoscore.operators.spatial import tag_points
from geoscore.plans import businesses, catalog, incubators, profiles, publish, rsvp, scorecard, search
from geoscore.sources.areas import read_areas
from geoscore.sources.tables import read_table
from tables import data_dir, ready, rows_of

FOLDERS = pytest.mark.parametrize("root", [data_dir("sf0.001"), data_dir("odd")], ids=["plain", "odd"])


@FOLDERS
def test_changelog_reconciliation(spark, root):
    key = ("group_name", "group_city", "group_lat", "group_lon", "response")
    stored = {tuple(r[k] for k in key): r["response_count"] for r in rsvp.latest_counts(spark, root).collect() if r["group_city"] == "Toronto"}
    topic = {tuple(r[k] for k in key): r["response_count"] for r in rsvp.rsvp_counts(spark, root).collect()}
    want = [(*k, stored.get(k), topic.get(k), topic.get(k, 0) - stored.get(k, 0)) for k in stored.keys() | topic.keys()
            if stored.get(k) != topic.get(k)]
    got = rsvp.changelog_reconciliation(spark, root)
    assert rows_of(got) == ready(want)
    assert sum(r["difference"] for r in got.collect()) == sum(topic.values()) - sum(stored.values())


@FOLDERS
def test_event_attendance(spark, root):
    rows = rsvp.flat_rows(spark, root, extra=("rsvp_id", "mtime"),
                          columns=("response", "guests", "group_city", "group_lat", "group_lon", "event_id", "event_name")).collect()
    newest = {}
    for r in rows:
        if r["rsvp_id"] is not None:
            place = (float(r["mtime"]) if r["mtime"] else float("-inf"), r["broker_time"], r["partition"], r["offset"])
            newest[r["rsvp_id"]] = max(newest.get(r["rsvp_id"], (place, r)), (place, r), key=lambda x: x[0])
    # the area of a record's group, as the row-by-row lookup gives it
    area = {(r["partition"], r["offset"]): r["neighbourhood"] for r in rsvp.area_lookup_column(spark, root).collect()}
    events = defaultdict(list)
    for place, r in newest.values():
        if r["group_city"] == "Toronto" and r["response"] == "yes" and r["event_id"] is not None:
            guests = int(r["guests"]) if re.fullmatch(r"-?\d+", r["guests"] or "") else 0
            events[r["event_id"], area[place[2:]]].append((place, r["event_name"], 1 + max(0, guests)))
    size = {k: sum(n for *_, n in v) for k, v in events.items()}
    want = []
    for (event, name), v in events.items():
        others = {k: n for k, n in size.items() if k[1] == name}
        ahead = sum((-n, k[0].encode()) < (-size[event, name], event.encode()) for k, n in others.items())
        want.append((event, name, max(v, key=lambda x: x[0])[1], len(v), size[event, name], size[event, name] / sum(others.values()), ahead + 1))
    assert want and rows_of(rsvp.event_attendance(spark, root)) == ready(want)


@FOLDERS
def test_scorecard_by_run(spark, scratch, root):
    # the tables hold one run: its calls are dealt to four, one of them without a call that counts
    stored, root = root, scratch
    for table in os.listdir(stored):
        if table != "search_responses.parquet":
            os.symlink(os.path.join(stored, table), os.path.join(root, table))
    run = F.when(F.col("http_status") != 200, 7).otherwise(F.col("request_id") % 3)
    read_table(spark, stored, "search_responses").withColumn("run_id", run.cast("long")).write.parquet(f"{root}/search_responses.parquet")
    calls = search.responses(spark, root).collect()
    started = {}
    for c in calls:
        started[c["run_id"]] = min(c["fetched_at"], started.get(c["run_id"], c["fetched_at"]))
    order = sorted(started, key=lambda r: (started[r], r))
    hits = search._hits(spark, root)
    tagged = tag_points(hits, read_areas(spark, root), "longitude", "latitude").collect()
    latest = {}
    for h in tagged:
        if h["business_id"] is not None:
            at, place = (h["run_id"], h["business_id"]), (h["fetched_at"], h["request_id"], -h["position"])
            latest[at] = max(latest.get(at, (place, h)), (place, h), key=lambda x: x[0])
    found = defaultdict(list)
    for (run, _), (_, h) in latest.items():
        found[run, h["neighbourhood"]].append((h["rating"], h["review_count"]))
    responses = {r["neighbourhood"]: r["sum_responses"] for r in rsvp.area_responses(spark, root).collect()}
    orgs = {r["neighbourhood"]: r["incubator_count"] for r in incubators.area_incubators(spark, root).collect()}
    names = {r["feature_index"]: r["area_name"] for r in read_areas(spark, root).collect()}
    good = {r["request_id"] for r in search.parsed_responses(spark, root).where(search.succeeded()).select("request_id").collect()}
    searched = {(c["run_id"], names.get(c["feature_index"])) for c in calls if c["request_id"] in good}
    score, rows = {}, {}
    for run in order:
        for name in responses.keys() | orgs.keys() | {n for r, n in found if r == run}:
            ratings = [x for x, _ in found[run, name] if x is not None]
            reviews = sum(n or 0 for _, n in found[run, name])
            metrics = (min(responses.get(name, 0), 50), sum(ratings) / len(ratings) if ratings else 0.0, reviews, orgs.get(name, 0))
            score[run, name] = metrics[0] * metrics[1] * metrics[3] * min(5, max(1, -(-reviews // 1000)))
            rows[run, name] = metrics
    want = [(run, started[run], name, *m, float(score[run, name]), (run, name) in searched,
             None if run == order[0] else float(score.get((order[order.index(run) - 1], name), 0))) for (run, name), m in rows.items()]
    assert len(order) >= 3 and rows_of(scorecard.scorecard_by_run(spark, root)) == ready(want)


def sheet_sites(spark, root):
    """Kept sheet rows with a name: cleaned name, address key, area, program and sectors."""
    missing = {None, *MISSING_TOKENS}
    area = {}
    for r in tag_points(incubators.gazetteer_best(spark, root), read_areas(spark, root), "longitude", "latitude").collect():
        area[r["address_key"]] = r["neighbourhood"]
    for r in incubators.sheet(spark, root).collect():
        if not {r["street_address"], r["postal_code"], r["organization"]} & missing:
            key = " ".join(f"{r['street_address']}, {CITY}".lower().split())
            sectors = [] if r["sector"] in missing else [x.strip(" ") for x in r["sector"].split(";") if x.strip(" ")]
            yield (" ".join(r["organization"].split()), key, area.get(key, "NA"),
                   None if r["program_type"] in missing else r["program_type"], sectors)


@FOLDERS
def test_organizations(spark, root):
    by_name, programs = defaultdict(list), defaultdict(list)
    for row in sheet_sites(spark, root):
        by_name[row[0].lower()].append(row)
        programs[row[2], row[3]].append(row)
    want = [(min((r[0] for r in rows), key=str.encode), len(rows), len({r[1] for r in rows}), sorted({r[2] for r in rows}, key=str.encode))
            for rows in by_name.values()]
    assert rows_of(incubators.organization_directory(spark, root)) == ready(want)
    want = [(*k, len({r[0].lower() for r in rows}), len({r[1] for r in rows}), sorted({x for r in rows for x in r[4]}, key=str.encode))
            for k, rows in programs.items()]
    assert rows_of(incubators.area_programs(spark, root)) == ready(want)


@FOLDERS
def test_category_mix(spark, root):
    categories = {r["business_id"]: r["categories"] for r in read_table(spark, root, "listings").collect()}
    count, total = defaultdict(int), defaultdict(int)
    for r in businesses.business_collection(spark, root).collect():
        total[r["neighbourhood"]] += 1
        for c in set(categories[r["business_id"]] or []) - {None}:
            count[r["neighbourhood"], c] += 1
    assert rows_of(businesses.area_category_mix(spark, root)) == ready((*k, n, n / total[k[0]]) for k, n in count.items())


@FOLDERS
def test_profiles_per_capita(spark, root):
    records = defaultdict(list)
    for r in catalog.neighbourhood_catalog_load(spark, root).collect():
        records[r["package_id"], r["record"].get("AREA_ID")].append((r["record_id"] or 0, r["record"].get("POPULATION") or ""))
    values = [{r["neighbourhood"]: r[c] for r in f(spark, root).collect()} for f, c in (
        (rsvp.area_responses, "sum_responses"), (businesses.area_businesses, "n_businesses"), (incubators.area_incubators, "incubator_count"))]
    want = []
    for a in read_areas(spark, root).collect():
        for (package, area_id), stated in records.items():
            if area_id == str(a["area_id"]):
                people = max(((k, int(n)) for k, n in stated if re.fullmatch(r"\d+", n) and int(n) > 0), default=(0, None))[1]
                found = [v.get(a["area_name"]) or 0 for v in values]
                want.append((package, a["feature_index"], a["area_name"], people, *found, *[people and n * 1000 / people for n in found]))
    assert want and rows_of(profiles.area_profiles_per_capita(spark, root)) == ready(want)


@FOLDERS
def test_scorecard_rejects(spark, root):
    lost = [r for r in scorecard.area_scorecard_as_written(spark, root).collect() if r["neighbourhood"] is None]
    got = publish.scorecard_rejects(spark, root)
    assert rows_of(got) == ready(("area_scorecard_as_written", *r, ["neighbourhood:null"]) for r in lost)
