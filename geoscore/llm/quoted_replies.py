"""Conversations from messages that quote each other.

Lines that start with ``>`` are quotes; the number of marks is their level. The
text of each level is normalised (case, white space) and hashed: as a whole, by
unbroken run of lines, by paragraph and by line, so that quotes of parts with
answers in between are found too. So are the words that every message adds
itself. A message
answers the newest earlier one whose own words it quotes: at the lowest level
that is found, with the longest passage. Messages can quote each other within
one ``scope`` (a mailing list, a channel) only.

Following the replies upwards gives each message the first one of its
conversation and its distance from it. Distances double from round to round,
so long threads take few rounds. Ordered by conversation, distance and number,
every message stands behind the one that it answers.

A message that quotes nothing known starts a conversation. Null texts stay null.
The text keeps its own words only, without quotes and the lines that announce
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MARKS = r"^\s*(>[>\s]*)?"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"\s", ""))


def _at_level(lines: Column, level: Column) -> Column:
    """The lines of one quote level, without their marks, as one text."""
    own = F.filter(lines, lambda x: x["level"] == level)
    return F.array_join(F.transform(own, lambda x: x["text"]), "\n")


def _runs_at_level(lines: Column, level: Column) -> Column:
    """The same with a form feed in place of every other line, so that unbroken runs stay apart."""
    return F.array_join(F.transform(lines, lambda x: F.when(x["level"] == level, x["text"]).otherwise("\f")), "\n")


def passages(text: Column) -> Column:
    """Hash and length of a text's passages: the whole, its runs between form feeds, its paragraphs and lines."""
    parts = F.array_distinct(F.concat(F.split(text, "\f"), F.split(text, r"\n\s*\n"), F.split(text, "\n"), F.array(text)))
    plain = F.transform(parts, lambda p: F.trim(F.regexp_replace(F.lower(p), r"\s+", " ")))
    return F.transform(F.array_distinct(F.filter(plain, lambda p: p != "")),
                       lambda p: F.struct(F.xxhash64(p).alias("hash"), F.length(p).alias("size")))


def split_quotes(messages: DataFrame) -> DataFrame:
    """``[scope, message, text, levels]``: own words, and the runs of lines of each level, own words included."""
    lines = F.transform(F.split("text", "\n", -1), lambda x: F.struct(
        _level(x).alias("level"), F.regexp_replace(x, _MARKS, "").alias("text"), x.rlike(r"(?i)^on .*\bwrote:\s*$").alias("intro")))
    levels = F.array_sort(F.array_distinct(F.transform("lines", lambda x: x["level"])))
    return (messages.withColumn("lines", F.filter(lines, lambda x: (x["level"] > 0) | ~x["intro"]))
            .select("scope", "message", F.regexp_replace(_at_level(F.col("lines"), F.lit(0)), r"^\s+|\s+$", "").alias("text"),
                    F.transform(levels, lambda n: F.struct(
                        n.alias("level"), _runs_at_level(F.col("lines"), n).alias("text"))).alias("levels")))


def link_replies(split: DataFrame) -> DataFrame:
    """``[scope, message, parent]`` of the messages that quote an earlier one."""
    said = (split.select("scope", "message", F.explode("levels").alias("q"))
            .select("scope", "message", "q.level", F.explode(passages(F.col("q.text"))).alias("p"))
            .select("scope", "message", "p.hash", "p.size", "level"))
    # the newest original before each quote, without pairing all equal passages
    before = Window.partitionBy("scope", "hash").orderBy("message").rangeBetween(Window.unboundedPreceding, -1)
    source = F.last(F.when(F.col("level") == 0, F.col("message")), ignorenulls=True).over(before)
    found = said.withColumn("source", source).where("level > 0 and source is not null")
    return found.groupBy("scope", "message").agg(
        F.max_by("source", F.struct(-F.col("level"), "size", "source")).alias("parent"))


def follow_up(messages: DataFrame, links: DataFrame) -> DataFrame:
    """``[scope, message, parent, conversation, depth]``: the first message above each one, and the steps to it."""
    state = (messages.select("scope", "message").join(links, ["scope", "message"], "left")
             .withColumn("top", F.coalesce("parent", "message"))
             .withColumn("depth", F.col("parent").isNotNull().cast("long")).checkpoint())
    while True:
        above = (state.where("depth > 0")
                 .select("scope", F.col("message").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more")))
        state = (state.join(above, ["scope", "top"], "left")
                 .select("scope", "message", "parent", F.coalesce("higher", "top").alias("top"),
                         (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                         F.col("higher").isNotNull().alias("moved")).checkpoint())
        if state.where("moved").isEmpty():
            return state.select("scope", "message", "parent", F.col("top").alias("conversation"), "depth")
        state = state.drop("moved")


def reply_conversations(messages: DataFrame) -> DataFrame:
    """``[scope, conversation, depth, message, parent, text]`` in reply order.

    ``messages`` has ``scope``, ``message`` (a number that grows with time) and ``text``; a pair of the
    first two stands for one message.
    """
    split = split_quotes(messages.select("scope", F.col("message").cast("long").alias("message"),
                                         F.col("text").cast("string").alias("text")))
    placed = follow_up(split, link_replies(split))
    same = (F.col("s.scope").eqNullSafe(F.col("p.scope"))) & (F.col("s.message").eqNullSafe(F.col("p.message")))
    return (split.alias("s").join(placed.alias("p"), same)
            .select("s.scope", "conversation", "depth", "s.message", "parent", "text")
            .sort("scope", "conversation", "depth", "message"))
