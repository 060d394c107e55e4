"""Shared pieces of the text operators: table reads and bounded Arrow batches.

Operators that compute in numpy run as one ``mapInArrow`` over the rows. Spark
decides the partitions; here each incoming batch is cut into pieces of bounded
text size, so that a few very long texts never meet in one piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from geoscore.operators.joins import maybe_broadcast
from geoscore.sources.tables import table_path

PIECE_BYTES = 4_000_000
PIECE_ROWS = 2_000


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, as it is."""
    return spark.read.parquet(table_path(root, name))


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``[doc_id, text]`` only, so that other columns can neither clash nor be read."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))


def remainder(id_col: Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a fixed split of the documents."""
    return F.crc32(id_col.cast("string")) % modulus


def _pieces(batch: pa.RecordBatch, by: str, piece_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    if not batch.num_rows:
        return
    column = batch.column(by)
    length = pc.list_value_length(column) if pa.types.is_list(column.type) else pc.binary_length(column)
    size = pc.fill_null(length, 0).to_numpy(zero_copy_only=False)
    piece = np.maximum(np.cumsum(size, dtype=np.int64) // piece_bytes, np.arange(len(size)) // PIECE_ROWS)
    starts = np.flatnonzero(np.diff(piece, prepend=-1))
    for lo, hi in zip(starts, [*starts[1:], len(size)]):
        yield batch.slice(lo, hi - lo)


def map_texts(df: DataFrame, work: Callable[[pa.RecordBatch], dict | None], schema: pa.Schema,
              by: str = "text", piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Apply ``work`` to pieces bounded by the length of column ``by``; it returns columns by name, None for no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _pieces(batch, by, piece_bytes):
                out = work(piece)
                if out is not None:
                    yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in schema], schema=schema)

    return df.mapInArrow(run, from_arrow_schema(schema))


def keep_texts(docs: DataFrame, keep: Callable[[list[str | None]], np.ndarray], text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text ``keep`` marks True. No shuffle brings texts and marks together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _pieces(batch, text_col):
                yield piece.filter(pa.array(np.asarray(keep(piece[text_col].to_pylist()), bool)))

    return docs.mapInArrow(run, docs.schema)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the documents in ``ids``, which go to every task while they are few."""
    ids = ids.select("doc_id").distinct().checkpoint()
    return docs.join(maybe_broadcast(ids, F.lit(16)), "doc_id", "left_anti").select(docs.columns)
