"""RSVP jobs over the broker records and the stored count changelog.

Per-area RSVP metrics aggregate first by group position (map-side partial
aggregation), then tag each distinct position with its area, then roll up per
area. Messages far outnumber positions, so the containment test runs once
per position and partition rather than once per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoscore.functions.text import to_double, to_long
from geoscore.operators import counts, metrics
from geoscore.operators.spatial import tag_points
from geoscore.sources import rsvp as src
from geoscore.sources.areas import read_areas
from geoscore.sources.tables import read_table
from geoscore.plans.sql_common import AREA_EDGES_CTE, LATEST_COUNTS_CTE, tag_cte

DEFAULT_CITY = "Toronto"


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rsvp_messages")


def changelog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rsvp_changelog")


POSITION = ("group_name", "group_city", "group_lat", "group_lon", "response")


def flat_rows(spark: SparkSession, root: str, extra: tuple[str, ...] = (),
              columns: tuple[str, ...] = src.FLAT_COLUMNS) -> DataFrame:
    return src.flatten(messages(spark, root), extra=extra, columns=columns)


# --------------------------------------------------------------------------- parsing

def rsvp_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Every broker record decoded, parsed against the all-text schema and flattened to 22 fields."""
    return flat_rows(spark, root)


def rsvp_city_filter(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Records whose group city equals ``city`` exactly; coordinates stay text."""
    return (src.city_rows(flat_rows(spark, root, columns=POSITION), city)
            .select("partition", "offset", "group_name", "group_city", "group_lat", "group_lon", "response"))


def rsvp_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records that cannot become an RSVP row, with the first reason each fails."""
    return (messages(spark, root)
            .select("partition", "offset", src.quarantine_reason(F.col("value")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def rsvp_publish(spark: SparkSession, root: str) -> DataFrame:
    """Valid records (strict UTF-8, one JSON object) as message text to republish without a key."""
    return (messages(spark, root).where(src.publishable(F.col("value")))
            .select("partition", "offset", F.col("value").cast("string").alias("message")))


# --------------------------------------------------------------------------- counts

def keyed_counts(rows: DataFrame) -> DataFrame:
    """Response counts per group position and response, coordinates as doubles."""
    return counts.response_counts(src.with_group_position(rows))


def rsvp_counts(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Batch count of responses per group position and response for one city; every record counts."""
    return keyed_counts(src.city_rows(flat_rows(spark, root, columns=POSITION), city))


def latest_counts(spark: SparkSession, root: str) -> DataFrame:
    """The newest cumulative count of each changelog key."""
    return counts.latest_counts(changelog(spark, root))


def changelog_reconciliation(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Keys whose stored count differs from a recount of the topic, or that only one side has.

    Both sides are grouped together, so null keys meet and a hot key is combined before the shuffle.
    """
    none = F.lit(None).cast("bigint")
    stored = (counts.latest_counts(changelog(spark, root)).where(F.col("group_city") == city)
              .select(*counts.COUNT_KEY, F.col("response_count").alias("stored_count"), none.alias("topic_count")))
    topic = rsvp_counts(spark, root, city).select(*counts.COUNT_KEY, none.alias("stored_count"),
                                                  F.col("response_count").alias("topic_count"))
    both = (stored.unionByName(topic).groupBy(*counts.COUNT_KEY)
            .agg(F.max("stored_count").alias("stored_count"), F.max("topic_count").alias("topic_count")))
    return (both.where(~F.col("stored_count").eqNullSafe(F.col("topic_count")))
            .withColumn("difference", F.coalesce("topic_count", F.lit(0)) - F.coalesce("stored_count", F.lit(0))))


def rsvp_area_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Newest count per changelog key, tagged with the area of the group position."""
    latest = counts.latest_counts(changelog(spark, root)).drop("batch_id")
    return tag_points(latest, read_areas(spark, root), "group_lon", "group_lat")


def area_responses(spark: SparkSession, root: str) -> DataFrame:
    """Per area: sum of the newest response counts, yes and no alike."""
    return metrics.area_responses(rsvp_area_enrichment(spark, root))


def response_totals_as_written(spark: SparkSession, root: str) -> DataFrame:
    """Per area: the sum of every changelog row's cumulative count (the overcount)."""
    per_position = (changelog(spark, root).groupBy("group_lon", "group_lat")
                    .agg(F.sum("response_count").alias("response_count")))
    tagged = tag_points(per_position, read_areas(spark, root), "group_lon", "group_lat")
    return metrics.area_responses(tagged)


# --------------------------------------------------------------------------- versions

def _mtime_number() -> Column:
    return to_double(F.col("mtime"))


# Newest version of an RSVP: greatest mtime as a number, then latest broker time, partition and offset.
NEWEST = ("_m", "broker_time", "partition", "offset")


def newest_versions(spark: SparkSession, root: str, fields: tuple[str, ...]) -> DataFrame:
    """``fields`` of each RSVP's newest version, with its place in time and the number of its records.

    The max of a struct is a partial aggregate, so a much repeated RSVP loads no single task.
    """
    rows = flat_rows(spark, root, extra=("rsvp_id", "mtime"), columns=fields).where(F.col("rsvp_id").isNotNull())
    newest = F.max(F.struct(_mtime_number().alias("_m"), "broker_time", "partition", "offset", *fields))
    return (rows.groupBy("rsvp_id").agg(newest.alias("_v"), F.count(F.lit(1)).alias("versions"))
            .select("rsvp_id", "_v.*", "versions"))


def rsvp_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of each RSVP and the number of records it had."""
    fields = ("response", "group_id", "group_name", "group_city", "group_lat", "group_lon", "member_id", "event_id")
    return (newest_versions(spark, root, fields)
            .select("rsvp_id", F.col("_m").cast("bigint").alias("mtime"), *fields, "versions"))


def event_attendance(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Yes responses and expected attendees per event and area, ranked within the area.

    Each RSVP counts through its newest version, and a yes brings its guests along. Events are added up by
    group position before positions are tagged.
    """
    fields = ("response", "guests", "group_city", "group_lat", "group_lon", "event_id", "event_name")
    yes = (newest_versions(spark, root, fields)
           .where((F.col("group_city") == city) & (F.col("response") == "yes") & F.col("event_id").isNotNull()))
    guests = F.greatest(F.lit(0), F.coalesce(to_long(F.col("guests")), F.lit(0)))
    named = F.max(F.struct(*NEWEST, "event_name"))
    placed = (yes.groupBy("event_id", to_double(F.col("group_lon")).alias("_lon"), to_double(F.col("group_lat")).alias("_lat"))
              .agg(F.count(F.lit(1)).alias("yes_responses"), F.sum(guests + 1).alias("attendees"), named.alias("_named")))
    events = (tag_points(placed, read_areas(spark, root), "_lon", "_lat").groupBy("event_id", "neighbourhood")
              .agg(F.max("_named")["event_name"].alias("event_name"), F.sum("yes_responses").alias("yes_responses"),
                   F.sum("attendees").alias("attendees")))
    area = Window.partitionBy("neighbourhood")
    rank = F.row_number().over(area.orderBy(F.col("attendees").desc(), "event_id"))
    return events.select("*", (F.col("attendees") / F.sum("attendees").over(area)).alias("area_share"), rank.alias("area_rank"))


def rsvp_counts_deduped(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Responses per group position counted once per RSVP, from each RSVP's newest version."""
    latest = rsvp_latest_state(spark, root)
    return keyed_counts(latest.where(F.col("group_city") == F.lit(city)))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """RSVP versions (rsvp_id, mtime) delivered in two or more records."""
    rows = (flat_rows(spark, root, extra=("rsvp_id", "mtime"), columns=())
            .where(F.col("rsvp_id").isNotNull() & F.col("mtime").isNotNull()))
    return (rows.groupBy("rsvp_id", "mtime")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("broker_time").alias("first_time"),
                 F.max("broker_time").alias("last_time"))
            .where(F.col("copies") >= 2))


def late_arrivals(spark: SparkSession, root: str, threshold: float = 3600.0) -> DataFrame:
    """Records that reached the broker more than ``threshold`` seconds after their mtime."""
    rows = flat_rows(spark, root, extra=("rsvp_id", "mtime"), columns=())
    lag = (F.unix_micros(F.col("broker_time")).cast("double") - _mtime_number() * 1000.0) / 1e6
    return (rows.select("partition", "offset", "rsvp_id", lag.alias("lag_seconds"))
            .where(F.col("lag_seconds") > F.lit(float(threshold))))


def group_directory(spark: SparkSession, root: str) -> DataFrame:
    """Per group: newest attributes, record count and distinct members.

    Two aggregation levels instead of a distinct count: first per (group,
    member), then per group, so a hot group's records are combined map-side
    and no row is duplicated for the distinct count.
    """
    rows = (flat_rows(spark, root, extra=("mtime",),
                      columns=("group_id", "group_name", "group_city", "group_lat", "group_lon", "member_id"))
            .where(F.col("group_id").isNotNull()))
    newest = F.struct(_mtime_number().alias("_m"), "broker_time", "partition", "offset",
                      "group_name", "group_city", "group_lat", "group_lon")
    per_member = (rows.groupBy("group_id", "member_id")
                  .agg(F.max(newest).alias("_v"), F.count(F.lit(1)).alias("_n")))
    return (per_member.groupBy("group_id")
            .agg(F.max("_v").alias("_v"), F.sum("_n").alias("n_records"), F.count("member_id").alias("n_members"))
            .select("group_id", F.col("_v.group_name").alias("group_name"),
                    F.col("_v.group_city").alias("group_city"),
                    to_double(F.col("_v.group_lat")).alias("group_lat"),
                    to_double(F.col("_v.group_lon")).alias("group_lon"),
                    F.col("n_records").cast("bigint").alias("n_records"), "n_members"))


def heavy_groups_approx(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Groups sending at least ``min_share`` of all records, with their share.

    One pass over the records: exact per-group counts (combined map-side),
    and the total summed from those counts as a one-row table joined on a
    constant key.
    """
    rows = flat_rows(spark, root, columns=("group_id",)).where(F.col("group_id").isNotNull())
    per_group = rows.groupBy("group_id").agg(F.count(F.lit(1)).alias("_n"))
    total = per_group.agg(F.sum("_n").alias("_t")).withColumn("_k", F.lit(1))
    return (per_group.withColumn("_k", F.lit(1)).join(F.broadcast(total), on="_k")
            .select("group_id", (F.col("_n") / F.col("_t")).alias("share_estimate"))
            .where(F.col("share_estimate") >= F.lit(min_share)))


# --------------------------------------------------------------------------- per-area views

def _city_positions(spark: SparkSession, root: str, city: str, extra: tuple[str, ...] = (),
                    columns: tuple[str, ...] = ()) -> DataFrame:
    needed = tuple(dict.fromkeys(("group_city", "group_lon", "group_lat") + tuple(columns)))
    rows = src.city_rows(flat_rows(spark, root, extra=extra, columns=needed), city)
    return (rows.withColumn("_lon", to_double(F.col("group_lon")))
            .withColumn("_lat", to_double(F.col("group_lat"))))


def area_lookup_column(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Each city record tagged with the area of its group position; row by row, no state."""
    rows = _city_positions(spark, root, city)
    return tag_points(rows, read_areas(spark, root), "_lon", "_lat").select("partition", "offset", "neighbourhood")


def area_yes_share(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Per area: yes and no counts and the yes share."""
    c = rsvp_counts(spark, root, city)
    per_pos = (c.groupBy("group_lon", "group_lat")
               .agg(F.sum(F.when(F.col("response") == "yes", F.col("response_count")).otherwise(0)).alias("_y"),
                    F.sum(F.when(F.col("response") == "no", F.col("response_count")).otherwise(0)).alias("_n")))
    tagged = tag_points(per_pos, read_areas(spark, root), "group_lon", "group_lat")
    out = tagged.groupBy("neighbourhood").agg(F.sum("_y").cast("bigint").alias("yes_count"),
                                              F.sum("_n").cast("bigint").alias("no_count"))
    total = F.col("yes_count") + F.col("no_count")
    return out.withColumn("yes_share", F.when(total > 0, F.col("yes_count") / total))


def area_guest_weighted(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Per area: yes records and expected attendees (each yes plus its guests)."""
    rows = _city_positions(spark, root, city, columns=("response", "guests")).where(F.col("response") == "yes")
    g = to_long(F.col("guests"))
    guests = F.when(g.isNull() | (g < 0), F.lit(0)).otherwise(g)
    per_pos = rows.groupBy("_lon", "_lat").agg(F.count(F.lit(1)).alias("_r"), F.sum(guests + 1).alias("_a"))
    tagged = tag_points(per_pos, read_areas(spark, root), "_lon", "_lat")
    return tagged.groupBy("neighbourhood").agg(F.sum("_r").cast("bigint").alias("yes_records"),
                                               F.sum("_a").cast("bigint").alias("attendees"))


def area_responses_by_venue(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Per area of the event venue: records with a response."""
    rows = src.city_rows(flat_rows(spark, root, columns=("group_city", "lon", "lat", "response")), city)
    per_pos = (rows.groupBy(to_double(F.col("lon")).alias("_lon"), to_double(F.col("lat")).alias("_lat"))
               .agg(F.count("response").alias("_r")))
    tagged = tag_points(per_pos, read_areas(spark, root), "_lon", "_lat")
    return tagged.groupBy("neighbourhood").agg(F.sum("_r").cast("bigint").alias("responses"))


def _member_positions(spark: SparkSession, root: str, city: str) -> DataFrame:
    return (_city_positions(spark, root, city, columns=("response", "member_id"))
            .where(F.col("response").isNotNull()))


def area_member_reach(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Per area: distinct members responding to groups based there.

    Members are made distinct per position, then per area, and counted
    (nulls are not members): no distinct-count expansion.
    """
    per_pos = _member_positions(spark, root, city).select("_lon", "_lat", "member_id").distinct()
    tagged = tag_points(per_pos, read_areas(spark, root), "_lon", "_lat")
    return (tagged.select("neighbourhood", "member_id").distinct()
            .groupBy("neighbourhood").agg(F.count("member_id").alias("members")))


def approx_members_per_area(spark: SparkSession, root: str, city: str = DEFAULT_CITY,
                            lg_config_k: int = 14) -> DataFrame:
    """Per area: distinct responding members estimated with mergeable HLL sketches.

    One sketch per group position, tagged, then unioned per area: the sketch
    travels instead of the member ids.
    """
    per_pos = (_member_positions(spark, root, city).groupBy("_lon", "_lat")
               .agg(F.hll_sketch_agg("member_id", lg_config_k).alias("_s")))
    tagged = tag_points(per_pos, read_areas(spark, root), "_lon", "_lat")
    return (tagged.groupBy("neighbourhood").agg(F.hll_union_agg("_s", True).alias("_u"))
            .select("neighbourhood", F.hll_sketch_estimate("_u").cast("double").alias("members_estimate")))


def area_topic_counts(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Per area and topic: distinct groups carrying it and the smallest topic name seen."""
    rows = _city_positions(spark, root, city, columns=("group_id", "group_topics")).where(F.col("group_id").isNotNull())
    pairs = (rows.select("group_id", "_lon", "_lat", F.explode("group_topics").alias("t"))
             .where(F.col("t.urlkey").isNotNull())
             .groupBy("group_id", "_lon", "_lat", F.col("t.urlkey").alias("urlkey"))
             .agg(F.min("t.topic_name").alias("topic_name")))
    tagged = tag_points(pairs, read_areas(spark, root), "_lon", "_lat")
    per_group = tagged.groupBy("neighbourhood", "urlkey", "group_id").agg(F.min("topic_name").alias("topic_name"))
    return (per_group.groupBy("neighbourhood", "urlkey")
            .agg(F.min("topic_name").alias("topic_name"), F.count(F.lit(1)).alias("groups")))


# --------------------------------------------------------------------------- reference SQL (DuckDB)


LATEST_COUNTS_SQL = "WITH " + LATEST_COUNTS_CTE + "SELECT * FROM cl_latest"

RSVP_AREA_ENRICHMENT_SQL = ("WITH " + AREA_EDGES_CTE + "," + LATEST_COUNTS_CTE + ","
                            + tag_cte("cl_tagged", "(SELECT * EXCLUDE (batch_id) FROM cl_latest)",
                                      "group_lon", "group_lat")
                            + "SELECT * FROM cl_tagged")

AREA_RESPONSES_SQL = ("WITH " + AREA_EDGES_CTE + "," + LATEST_COUNTS_CTE + ","
                      + tag_cte("cl_tagged", "cl_latest", "group_lon", "group_lat")
                      + "SELECT neighbourhood, CAST(sum(response_count) AS BIGINT) AS sum_responses "
                        "FROM cl_tagged GROUP BY neighbourhood")

RESPONSE_TOTALS_AS_WRITTEN_SQL = ("WITH " + AREA_EDGES_CTE + ","
                                  + tag_cte("all_tagged", "rsvp_changelog", "group_lon", "group_lat")
                                  + "SELECT neighbourhood, CAST(sum(response_count) AS BIGINT) AS sum_responses "
                                    "FROM all_tagged GROUP BY neighbourhood")
