"""Structured Streaming jobs over the RSVP topic.

The topic is read as a stream of broker records (Kafka in production, or a
folder of stored broker records). Messages are parsed and filtered with the
same column functions as the batch jobs, counted in stateful streaming
aggregations in update mode, and each micro-batch's changed rows are written
through ``foreachBatch`` to an idempotent changelog (see ``sinks``). Every
query is checkpointed, so a restart resumes from the last committed offsets
and state without recounting or skipping records.

The functions taking ``(spark, root)`` run a job over everything available
(``availableNow``) into a fresh folder below the cluster's shared checkpoint
folder and return its final result, for backfills and checks.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoscore.functions.text import to_double
from geoscore.operators import counts, metrics
from geoscore.operators.spatial import tag_points
from geoscore.session import shared_dir
from geoscore.sources import rsvp as src
from geoscore.sources import versions
from geoscore.sources.areas import read_areas
from geoscore.sources.tables import table_path
from geoscore.streaming import sinks

# Micro-batch cadence of the live jobs.
DEFAULT_INTERVAL = "20 seconds"


# --------------------------------------------------------------------------- sources

def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored broker records under ``path`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(src.ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                       min_partitions: int | None = None) -> DataFrame:
    """The live topic; needs the Spark Kafka connector on the classpath.

    ``min_partitions`` splits each micro-batch's offset ranges into at least
    that many tasks, so JSON parsing is not limited to the topic's partitions.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if min_partitions:
        reader = reader.option("minPartitions", int(min_partitions))
    return reader.load()


def table_stream(spark: SparkSession, root: str, name: str = "rsvp_messages") -> DataFrame:
    """A stored table read as a stream; the glob form works for a single file or a folder."""
    path = table_path(root, name)
    return topic_stream(spark, path[:-1] + "[" + path[-1] + "]")


# --------------------------------------------------------------------------- streaming plans

POSITION = ("group_name", "group_city", "group_lat", "group_lon", "response")


def city_records(envelopes: DataFrame, city: str = "Toronto", extra: tuple[str, ...] = (),
                 columns: tuple[str, ...] = POSITION) -> DataFrame:
    return src.city_rows(src.flatten(envelopes, extra=extra, columns=columns), city)


def running_counts(envelopes: DataFrame, city: str = "Toronto") -> DataFrame:
    """Running response count per group position and response; every record counts."""
    return counts.response_counts(src.with_group_position(city_records(envelopes, city)))


VERSION = ("rsvp_id", "mtime")


def earliest_records(envelopes: DataFrame, city: str = "Toronto") -> DataFrame:
    """The earliest record of each RSVP version (rsvp_id, mtime): by broker time, partition and offset.

    The state keeps one record a version, so it grows with versions, not with
    deliveries. A copy that arrives later but was sent earlier replaces it.
    """
    rows = (city_records(envelopes, city, extra=VERSION)
            .where(F.col("rsvp_id").isNotNull() & F.col("mtime").isNotNull()))
    first = F.min(F.struct("broker_time", "partition", "offset", *POSITION)).alias("first")
    return rows.groupBy(*VERSION).agg(first)


def deduped_counts(changelog: DataFrame) -> DataFrame:
    """Response counts over the newest state of each version in a changelog of ``earliest_records``."""
    newest = sinks.latest_rows(changelog, VERSION, ("first",))
    return counts.response_counts(src.with_group_position(newest.select("first.*")))


def tagged_records(envelopes: DataFrame, areas: DataFrame, city: str = "Toronto",
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """City records tagged with the area of the group position, row by row (no state)."""
    rows = (city_records(envelopes, city, extra=extra)
            .withColumn("_lon", to_double(F.col("group_lon"))).withColumn("_lat", to_double(F.col("group_lat"))))
    return tag_points(rows, areas, "_lon", "_lat").drop("_lon", "_lat")


def running_area_responses(envelopes: DataFrame, areas: DataFrame, city: str = "Toronto") -> DataFrame:
    return tagged_records(envelopes, areas, city).groupBy("neighbourhood").agg(F.count("response").alias("responses"))


def hourly_area_responses(envelopes: DataFrame, areas: DataFrame, city: str = "Toronto") -> DataFrame:
    """Responses per area and UTC hour of the RSVP's own time; no watermark, so late records count."""
    rows = tagged_records(envelopes, areas, city, extra=("mtime",))
    ms = to_double(F.col("mtime"))
    # the UTC hour, by arithmetic on epoch milliseconds (independent of the session time zone)
    hour_start = F.timestamp_seconds(F.floor(ms / 3600000) * 3600)
    rows = rows.where(ms.isNotNull())
    return (rows.groupBy(hour_start.alias("window_start"), "neighbourhood")
            .agg(F.count("response").alias("responses"),
                 F.count(F.when(F.col("response") == "yes", 1)).alias("yes_responses")))


# --------------------------------------------------------------------------- running a stream

@contextmanager
def _state_partitions(spark: SparkSession, partitions: int | None):
    """Start a query with ``partitions`` state partitions, leaving the session as it was.

    A streaming query copies the session's settings when it starts, and its
    first checkpoint fixes the number of state partitions for good, so the
    setting is applied only around ``start()``. The default is the cluster's
    core count.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_changelog(updates: DataFrame, changelog_path: str, checkpoint_path: str, available_now: bool = False,
                    interval: str = DEFAULT_INTERVAL, console: bool = False,
                    state_partitions: int | None = None) -> StreamingQuery:
    """Run an update-mode aggregation and append each micro-batch's changed rows with its batch id.

    One query feeds both the changelog and, optionally, the console from the
    same persisted micro-batch, so the stream is computed once.
    """
    def fan_out(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        sinks.append_batch(batch, batch_id, changelog_path)
        if console:
            batch.show(truncate=False)
        batch.unpersist()

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    with _state_partitions(updates.sparkSession, state_partitions):
        return writer.foreachBatch(fan_out).start()


def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/geoscore-runs/{name}-{uuid.uuid4().hex}"


def _changelog(spark: SparkSession, updates: DataFrame, name: str) -> DataFrame:
    """Run ``updates`` over all that is stored and return the changelog written."""
    folder = _run_folder(spark, name)
    start_changelog(updates, f"{folder}/changelog", f"{folder}/checkpoint", available_now=True).awaitTermination()
    try:
        return sinks.read_changelog(spark, f"{folder}/changelog")
    except AnalysisException:
        # an empty topic ran no micro-batch: no changelog, no rows
        return spark.createDataFrame([], updates.schema).withColumn(sinks.BATCH_COLUMN, F.lit(0).cast("bigint"))


def _final_changelog(spark: SparkSession, updates: DataFrame, name: str, key: tuple[str, ...],
                     values: tuple[str, ...]) -> DataFrame:
    return sinks.latest_rows(_changelog(spark, updates, name), key, values)


def rsvp_stream_changelog(spark: SparkSession, root: str, city: str = "Toronto") -> DataFrame:
    """Final running counts of the RSVP stream: newest cumulative count per key."""
    return _final_changelog(spark, running_counts(table_stream(spark, root), city), "rsvp_stream_changelog",
                            counts.COUNT_KEY, ("response_count",))


def rsvp_stream_dedup(spark: SparkSession, root: str, city: str = "Toronto") -> DataFrame:
    """Final counts with each RSVP version counted once, through its earliest record."""
    updates = earliest_records(table_stream(spark, root), city)
    return deduped_counts(_changelog(spark, updates, "rsvp_stream_dedup"))


def area_responses_stream(spark: SparkSession, root: str, city: str = "Toronto") -> DataFrame:
    """Final running responses per area, tagged inside the stream."""
    updates = running_area_responses(table_stream(spark, root), read_areas(spark, root), city)
    return _final_changelog(spark, updates, "area_responses_stream", ("neighbourhood",), ("responses",))


def rsvp_windowed_area_counts(spark: SparkSession, root: str, city: str = "Toronto") -> DataFrame:
    """Final hourly responses per area by RSVP time, late records included."""
    updates = hourly_area_responses(table_stream(spark, root), read_areas(spark, root), city)
    return _final_changelog(spark, updates, "rsvp_windowed_area_counts", ("window_start", "neighbourhood"),
                            ("responses", "yes_responses"))


# --------------------------------------------------------------------------- live scorecard

def start_live_scorecard(spark: SparkSession, envelopes: DataFrame, root: str, folder: str,
                         available_now: bool = False, interval: str = DEFAULT_INTERVAL,
                         city: str = "Toronto", state_partitions: int | None = None) -> StreamingQuery:
    """Keep the scorecard table current while RSVPs stream in.

    Business and organization aggregates are static: they are computed once
    and written to tables in ``folder``. Each micro-batch upserts its changed
    counts into a keyed table of current counts, then recomputes the whole
    scorecard from the current counts and replaces the scorecard table; capped
    values and products are never summed across micro-batches.
    """
    from geoscore.plans import businesses, incubators

    versions.replace_table(metrics.area_businesses(businesses.business_collection(spark, root)),
                         f"{folder}/business_metrics")
    versions.replace_table(metrics.area_incubators(incubators.incubator_collection(spark, root)),
                         f"{folder}/incubator_metrics")

    def refresh(s: SparkSession) -> None:
        """Replace the scorecard from the current counts (none yet: no responses)."""
        current = versions.read_current(s, f"{folder}/current_counts")
        if current is None:
            responses = s.createDataFrame([], "neighbourhood string, sum_responses bigint")
        else:
            responses = metrics.area_responses(tag_points(current, read_areas(s, root), "group_lon", "group_lat"))
        merged = metrics.merge_metrics(versions.read_current(s, f"{folder}/business_metrics"), responses,
                                       versions.read_current(s, f"{folder}/incubator_metrics"))
        versions.replace_table(metrics.score(merged), f"{folder}/scorecard")

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        sinks.upsert_batch(s, batch, batch_id, f"{folder}/current_counts", counts.COUNT_KEY, "response_count")
        refresh(s)

    # the scorecard exists from the start, also after a restart with nothing new to read
    refresh(spark)
    writer = (running_counts(envelopes, city).writeStream.outputMode("update")
              .option("checkpointLocation", f"{folder}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    with _state_partitions(spark, state_partitions):
        return writer.foreachBatch(apply).start()


def live_scorecard_stream(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard after the RSVP stream has consumed everything available."""
    folder = _run_folder(spark, "live_scorecard_stream")
    start_live_scorecard(spark, table_stream(spark, root), root, folder, available_now=True).awaitTermination()
    return versions.read_current(spark, f"{folder}/scorecard")


# --------------------------------------------------------------------------- changelog compaction

def compact_changelog(spark: SparkSession, changelog: DataFrame, table: str,
                      batches_per_upsert: int | None = None) -> DataFrame:
    """Upsert a stored count changelog into a keyed table of current counts.

    Batches are applied in ``batch_id`` order, each pending group of
    consecutive batches as one upsert whose version is its last batch id.
    Within a group the newest batch of a key wins, then the largest count,
    which is what applying the batches one by one gives. Batches at or below
    the table's version are skipped, so a replayed batch changes nothing and a
    stopped run resumes from the last applied batch. ``batches_per_upsert=1``
    applies one upsert per batch.
    """
    done = versions.newest_version(spark, table)
    pending = changelog if done is None else changelog.where(F.col("batch_id") > F.lit(done.number))
    # the pending batch ids are a small control list (one entry per micro-batch)
    ids = [r["batch_id"] for r in pending.select("batch_id").distinct().orderBy("batch_id").collect()]
    step = len(ids) if not batches_per_upsert else int(batches_per_upsert)
    for start in range(0, len(ids), max(step, 1)):
        group = ids[start:start + max(step, 1)]
        rows = pending.where(F.col("batch_id").between(group[0], group[-1]))
        sinks.upsert_batch(spark, rows, group[-1], table, counts.COUNT_KEY, "batch_id")
    current = versions.read_current(spark, table)
    return current if current is not None else changelog.where(F.lit(False))


def changelog_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The keyed table of current counts after applying the stored changelog."""
    changelog = spark.read.parquet(table_path(root, "rsvp_changelog"))
    table = _run_folder(spark, "changelog_compaction") + "/current_counts"
    return compact_changelog(spark, changelog, table)


# --------------------------------------------------------------------------- publishing raw lines

def valid_messages(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that are strict UTF-8 JSON objects, as unkeyed messages (``value`` text)."""
    return lines.where(src.publishable(F.col(value))).select(F.col(value).cast("string").alias("value"))


def invalid_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that may not be published, with the first reason."""
    reason = src.quarantine_reason(F.col(value))
    return lines.withColumn("reason", reason).where(~src.publishable(F.col(value)))


def start_publish(lines: DataFrame, checkpoint_path: str, servers: str | None = None, topic: str | None = None,
                  out_path: str | None = None, rejects_path: str | None = None,
                  available_now: bool = False) -> StreamingQuery:
    """Publish each valid line as one unkeyed message; invalid lines go to a reject folder.

    With ``servers`` and ``topic`` the messages go to Kafka (the connector must
    be on the classpath); otherwise to JSON-lines files under ``out_path``.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good = valid_messages(batch)
        if servers and topic:
            good.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
        else:
            good.write.mode("overwrite").text(f"{out_path}/batch_id={int(batch_id)}")
        if rejects_path:
            invalid_lines(batch).write.mode("overwrite").parquet(f"{rejects_path}/batch_id={int(batch_id)}")
        batch.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.foreachBatch(publish).start()
