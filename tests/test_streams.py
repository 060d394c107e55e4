"""Streaming jobs equal their batch twins, also across a restart and a replayed batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from geoscore.sources.versions import read_current
from tables import data_dir, rows_of
from geoscore.operators import counts
from geoscore.plans import rsvp, scorecard
from geoscore.streaming import rsvp_streams as rs
from geoscore.streaming import sinks


def _split_topic(spark, root, folder, parts=3):
    """Write the stored broker records as ``parts`` files, by offset order, into ``folder``."""
    msgs = spark.read.parquet(os.path.join(root, "rsvp_messages.parquet"))
    bounds = msgs.approxQuantile("offset", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf")] + bounds + [float("inf")]
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part{i}")
        msgs.where((F.col("offset") > edges[i]) & (F.col("offset") <= edges[i + 1])).coalesce(1) \
            .write.mode("overwrite").parquet(p)
        paths.append(p)
    return paths


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changelog_stream_equals_batch_counts(spark, folder):
    root = data_dir(folder)
    assert rows_of(rs.rsvp_stream_changelog(spark, root)) == rows_of(rsvp.rsvp_counts(spark, root))


def test_stream_restart_neither_recounts_nor_skips(spark, scratch):
    root = data_dir("sf0.01")
    parts = _split_topic(spark, root, os.path.join(scratch, "src"))
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    ckpt, log = os.path.join(scratch, "ckpt"), os.path.join(scratch, "log")
    for i, p in enumerate(parts):
        # each run sees one more file of the topic, then stops
        os.symlink(p, os.path.join(topic, f"part{i}"))
        stream = rs.topic_stream(spark, os.path.join(topic, "*"))
        rs.start_changelog(rs.running_counts(stream), log, ckpt, available_now=True).awaitTermination()
    final = sinks.latest_rows(sinks.read_changelog(spark, log), counts.COUNT_KEY, ("response_count",))
    assert rows_of(final) == rows_of(rsvp.rsvp_counts(spark, root))
    # a replayed micro-batch rewrites only its own partition: latest counts stay the same
    batches = sinks.read_changelog(spark, log)
    last = batches.agg(F.max("batch_id")).first()[0]
    sinks.append_batch(batches.where(F.col("batch_id") == last).drop("batch_id"), last, log)
    again = sinks.latest_rows(sinks.read_changelog(spark, log), counts.COUNT_KEY, ("response_count",))
    assert rows_of(again) == rows_of(final)


def test_dedup_stream_counts_each_version_once(spark):
    root = data_dir("sf0.01")
    rows = (rsvp.flat_rows(spark, root, extra=("rsvp_id", "mtime"))
            .where((F.col("group_city") == "Toronto") & F.col("rsvp_id").isNotNull() & F.col("mtime").isNotNull())
            .withColumn("nth", F.row_number().over(Window.partitionBy("rsvp_id", "mtime")
                                                   .orderBy("broker_time", "partition", "offset"))).where("nth = 1"))
    assert rows_of(rs.rsvp_stream_dedup(spark, root)) == rows_of(rsvp.keyed_counts(rows))


def test_area_stream_equals_batch(spark):
    root = data_dir("odd")
    batch = (rsvp.area_lookup_column(spark, root)
             .join(rsvp.rsvp_city_filter(spark, root), ["partition", "offset"])
             .groupBy("neighbourhood").agg(F.count("response").alias("responses")))
    assert rows_of(rs.area_responses_stream(spark, root)) == rows_of(batch)


def test_live_scorecard_equals_batch(spark):
    root = data_dir("sf0.01")
    assert rows_of(rs.live_scorecard_stream(spark, root)) == rows_of(scorecard.area_scorecard_live(spark, root))


def test_compaction_is_replay_safe_and_matches_latest(spark, scratch):
    root = data_dir("odd")
    log = spark.read.parquet(os.path.join(root, "rsvp_changelog.parquet"))
    table = os.path.join(scratch, "current")
    one_by_one = rs.compact_changelog(spark, log.where(F.col("batch_id") <= 20), table, batches_per_upsert=1)
    assert one_by_one.count() > 0
    # resume from batch 21 in one upsert, then replay everything: nothing changes
    done = rs.compact_changelog(spark, log, table)
    replay = rs.compact_changelog(spark, log, table)
    want = rows_of(rsvp.latest_counts(spark, root))
    assert rows_of(done) == want
    assert rows_of(replay) == want


def test_hourly_stream_equals_batch(spark):
    root = data_dir("odd")
    tagged = rsvp.area_lookup_column(spark, root)
    rows = (rsvp.flat_rows(spark, root, extra=("mtime",), columns=("group_city", "response"))
            .where(F.col("group_city") == "Toronto")
            .join(tagged, ["partition", "offset"])
            .withColumn("_ms", F.col("mtime").try_cast("double")).where(F.col("_ms").isNotNull()))
    batch = (rows.groupBy(F.timestamp_seconds(F.floor(F.col("_ms") / 3600000) * 3600).alias("window_start"),
                          "neighbourhood")
             .agg(F.count("response").alias("responses"),
                  F.count(F.when(F.col("response") == "yes", 1)).alias("yes_responses")))
    assert rows_of(rs.rsvp_windowed_area_counts(spark, root)) == rows_of(batch)


def test_empty_topic_gives_empty_counts_and_a_scorecard(spark, scratch):
    root = data_dir("sf0.01")
    empty = os.path.join(scratch, "empty-topic")
    spark.read.parquet(os.path.join(root, "rsvp_messages.parquet")).limit(0).write.parquet(empty)
    stream = rs.topic_stream(spark, empty)
    assert rs._final_changelog(spark, rs.running_counts(stream), "empty", counts.COUNT_KEY,
                               ("response_count",)).count() == 0
    folder = os.path.join(scratch, "live")
    rs.start_live_scorecard(spark, rs.topic_stream(spark, empty), root, folder, available_now=True).awaitTermination()
    card = read_current(spark, os.path.join(folder, "scorecard"))
    assert card.count() > 0 and card.where(F.col("sum_responses") != 0).count() == 0


def _grow_topic(spark, scratch, root, name):
    """Yield a topic glob that gains one more file of the stored records per step."""
    parts = _split_topic(spark, root, os.path.join(scratch, f"{name}-src"))
    topic = os.path.join(scratch, f"{name}-topic")
    os.makedirs(topic)
    for i, p in enumerate(parts):
        os.symlink(p, os.path.join(topic, f"part{i}"))
        yield os.path.join(topic, "*")


def test_dedup_state_survives_restarts(spark, scratch):
    root = data_dir("sf0.01")
    ckpt, log = os.path.join(scratch, "ckpt"), os.path.join(scratch, "log")
    for glob in _grow_topic(spark, scratch, root, "dedup"):
        updates = rs.earliest_records(rs.topic_stream(spark, glob))
        rs.start_changelog(updates, log, ckpt, available_now=True).awaitTermination()
    assert rows_of(rs.deduped_counts(sinks.read_changelog(spark, log))) == rows_of(rs.rsvp_stream_dedup(spark, root))


def test_live_scorecard_survives_restarts(spark, scratch):
    root = data_dir("sf0.01")
    folder = os.path.join(scratch, "live")
    def run(glob):
        rs.start_live_scorecard(spark, rs.topic_stream(spark, glob), root, folder,
                                available_now=True).awaitTermination()
    glob = None
    for glob in _grow_topic(spark, scratch, root, "live"):
        run(glob)
    run(glob)  # a restart with nothing new to read keeps the scorecard
    card = read_current(spark, os.path.join(folder, "scorecard"))
    assert rows_of(card) == rows_of(scorecard.area_scorecard_live(spark, root))
