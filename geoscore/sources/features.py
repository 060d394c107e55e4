"""Features of large GeoJSON documents, read by many tasks.

A FeatureCollection is one JSON object, so a JSON reader takes the whole file in
one task. Here the file is read as text that is split at each ``"Feature"``.
The last quote of that word always ends a JSON string, so every piece starts
outside of strings, wherever a task begins. What is still open there, braces and
brackets, follows from sums over the earlier blocks of the file. Each task then
cuts out its features; only the few that lie across blocks are joined afterwards.

Other members of the document may be plain values, objects or lists of plain
values, in any order. Blanks and line breaks between tokens do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_WORD = '"Feature"'
_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*(?:"|\Z)'
_STRINGS = re.compile(_STRING, re.DOTALL)
_BRACES = re.compile(_STRING + r"|[{}]", re.DOTALL)
_BRACES_AND_BRACKETS = re.compile(_STRING + r"|[][{}]", re.DOTALL)


def _open_marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Braces and brackets that each piece leaves open."""
    for rows in batches:
        bare = [_STRINGS.sub("", text) for text in rows["value"]]
        yield pd.DataFrame({"file": rows["file"], "block": rows["block"],
                            "braces": [b.count("{") - b.count("}") for b in bare],
                            "brackets": [b.count("[") - b.count("]") for b in bare]})


class _Cutter:
    """Cuts the features out of the pieces of one block, in order."""

    def __init__(self, file: str, block: int, braces: int, brackets: int):
        self.place, self._braces, self._brackets = (file, block), braces, brackets
        # the open feature's text in this block, None outside; whether it began here; features that ended here
        self._text = [] if braces > 1 and brackets > 0 else None
        self._begins, self._ended = False, 0

    def pieces(self, text: str) -> Iterator[tuple]:
        """Rows of the features that end in this piece."""
        at = start = 0
        while mark := (_BRACES if self._braces > 1 else _BRACES_AND_BRACKETS).search(text, at):
            at, kind = mark.end(), mark.group()
            if kind == "{":
                self._braces += 1
                if self._braces == 2 and self._brackets == 1:
                    start, self._text, self._begins = mark.start(), [], True
            elif kind == "}":
                self._braces -= 1
                if self._braces == 1 and self._text is not None:
                    self._text.append(text[start:at])
                    yield self._row(True)
                    self._text, self._brackets, self._ended = None, 1, self._ended + 1
            elif kind in "[]":
                self._brackets += 1 if kind == "[" else -1
        if self._text is not None:
            self._text.append(text[start:] + _WORD)

    def _row(self, ends: bool) -> tuple:
        return (*self.place, self._ended, self._begins, ends, "".join(self._text))

    def rest(self) -> list[tuple]:
        """The feature that goes on in the next block."""
        return [self._row(False)] if self._text else []


_CUT = "file string, block long, ordinal long, begins boolean, ends boolean, feature string"


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cutter, columns = None, ["file", "block", "ordinal", "begins", "ends", "feature"]
    for rows in batches:
        found = []
        for file, block, text, braces, brackets in rows.itertuples(index=False, name=None):
            if cutter is None or cutter.place != (file, block):
                found += cutter.rest() if cutter else []
                cutter = _Cutter(file, block, braces, brackets)
            found += cutter.pieces(text)
        yield pd.DataFrame(found, columns=columns)
    if cutter:
        yield pd.DataFrame(cutter.rest(), columns=columns)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """``[feature_index, feature]``: each feature's JSON text and its position in the document, from 0.

    With several documents at ``path``, positions go on from one to the next in order of their names.
    """
    place = ["file", "block"]
    # one row for each block of the file, so a single task can add them up
    earlier = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)

    def before(name: str) -> Column:
        return F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name)

    pieces = (spark.read.option("lineSep", _WORD).text(path)
              .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"))
    marks = (pieces.mapInPandas(_open_marks, "file string, block long, braces long, brackets long")
             .groupBy(*place).agg(F.sum("braces").alias("braces"), F.sum("brackets").alias("brackets"))
             .select(*place, before("braces"), before("brackets")))
    # stored, as features are counted before they get their positions
    cut = (pieces.join(F.broadcast(marks), place).select(*place, "value", "braces", "brackets")
           .mapInPandas(_cut, _CUT).checkpoint())
    first = cut.groupBy(*place).agg(F.count_if("ends").alias("first")).select(*place, before("first"))
    placed = cut.join(F.broadcast(first), place).withColumn("feature_index", F.col("first") + F.col("ordinal"))
    whole = F.col("begins") & F.col("ends")
    parts = F.sort_array(F.collect_list(F.struct(*place, "feature")))
    across = placed.where(~whole).groupBy("feature_index").agg(F.array_join(parts["feature"], "").alias("feature"))
    return placed.where(whole).select("feature_index", "feature").unionByName(across)
