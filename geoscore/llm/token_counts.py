"""Token counts of whole texts, without their tokens.

Texts reach the tokenizer in Arrow batches and only lengths come back. Long
texts are cut into sections at places that no token spans, sections are dealt
into loads of equal size, and a task encodes each distinct word once while it
remembers it.

A null text counts as empty and an empty text has no tokens. Every row has its
own result, so repeated rows are counted alike; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from geoscore.llm.common import map_texts, read, texts
from geoscore.llm.word_encoding import CUT, WordEncoder, tokenizer_file

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SECTION_CHARS = 500_000
# words that a task remembers, and the longest of them: about 150 MB at most
KNOWN_WORDS = 1_000_000
KNOWN_CHARS = 64


def sections(text: str, size: int) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut where no token lies across."""
    start = 0
    while len(text) - start > size and (cut := CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class TokenCounter:
    """Counts tokens of texts and remembers the counts of short words."""

    def __init__(self, encoder: WordEncoder, section_chars: int = SECTION_CHARS):
        self._encoder, self._known, self._size = encoder, {}, section_chars

    def count(self, texts: list[str]) -> np.ndarray:
        total, load, size = np.zeros(len(texts), np.int64), [], 0
        for row, text in enumerate(texts):
            # a section's own start is no start of a text: its words keep the blank before them
            whole = " " + text if text and self._encoder.adds_blank else text
            for section in sections(whole, self._size) if self._encoder.splits else [whole]:
                load.append((row, section))
                size += len(section)
                if size >= self._size:
                    self._add(load, total)
                    load, size = [], 0
        self._add(load, total)
        return total

    def _add(self, load: list[tuple[int, str]], total: np.ndarray) -> None:
        blank = self._encoder.adds_blank
        words = [self._encoder.split(section[blank:]) for _, section in load]
        if len(self._known) > KNOWN_WORDS:
            self._known = {}
        new = [word for word in set().union(*words) if word not in self._known]
        counts = dict(zip(new, self._encoder.encode(new)[1].tolist()))
        self._known.update(counts)
        for (row, _), parts in zip(load, words):
            total[row] += sum(map(self._known.__getitem__, parts))
        for word in new:
            if len(word) > KNOWN_CHARS:
                del self._known[word]


@lru_cache(maxsize=2)
def _counter(name: str, content: bytes) -> TokenCounter:
    """One counter a Python worker, kept for its later tasks."""
    return TokenCounter(WordEncoder(name, content))


def count_tokens(docs: DataFrame, tokenizer: str = TOKENIZER_FILE, folder: str | None = None,
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """``[doc_id, n_bytes, n_tokens, over_limit]`` of every text, as the tokenizer file's library counts them.

    No begin, end or added special tokens, no truncation and no padding. Special tokens' strings within
    a text are read as the library does by default. ``over_limit`` marks more than ``limit`` tokens.
    """
    name, content = tokenizer_file(tokenizer, folder)

    def work(piece: pa.RecordBatch) -> dict:
        written = [t or "" for t in piece["text"].to_pylist()]
        n_tokens = _counter(name, content).count(written)
        return {"doc_id": piece["doc_id"], "n_bytes": [len(t.encode()) for t in written], "n_tokens": n_tokens,
                "over_limit": n_tokens > limit}

    return map_texts(texts(docs), work, pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                                                   ("n_tokens", pa.int64()), ("over_limit", pa.bool_())]))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(read(spark, root, "documents"))
