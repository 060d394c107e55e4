"""Byte-level BPE encoding and decoding by reduction over a tree of text halves.

A text is halved until its parts are short. Parts are encoded on their own and
neighbours are joined on the way up. Only tokens near a join can differ from
those of the whole text, so the join encodes a window around it anew. The
window doubles until both of its ends are stable cuts. A stable cut lies
between a visible ASCII character and a space or line break. No match of the
split pattern spans such a place, and the pattern never looks back, so the
tokens on its far side are the same with or without the rest of the text.
Decoding concatenates bytes up the same kind of tree.

Null texts count as empty. An empty text has no tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from geoscore.llm.common import map_texts, read, texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 2_048
WINDOW_CHARS = 64
_STABLE_CUT = re.compile(r"(?<=[!-~])[ \n]")


class TreeTokenizer:
    """Encodes and decodes whole texts; ``ranks`` is the content of a rank file (base64 token, rank per line)."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        codec = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self._leaf, self._bytes, self._leaf_chars = codec.encode_ordinary, codec.decode_bytes, max(2, leaf_chars)
        self.names = {rank: str(rank) for rank in table.values()}

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._leaf_chars:
            return self._leaf(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, middle: int, left: list[int], right: list[int]) -> list[int]:
        width, start, end = WINDOW_CHARS, None, None
        while start is None or end is None:
            if start is None:
                low = max(0, middle - width)
                cuts = [m.start() for m in _STABLE_CUT.finditer(text, low, middle)]
                start = cuts[-1] if cuts else 0 if low == 0 else None
            if end is None:
                high = min(len(text), middle + width)
                # the search starts behind the join, so that the cut is one of the right half alone too
                cut = _STABLE_CUT.search(text, middle + 1, high)
                end = cut.start() if cut else high if high == len(text) else None
            width *= 2
        kept = len(left) - len(self._leaf(text[start:middle]))
        return left[:kept] + self._leaf(text[start:end]) + right[len(self._leaf(text[middle:end])):]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self._leaf_chars:
            return self._bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes) -> TreeTokenizer:
    return TreeTokenizer(ranks)


def _ranks(tokenizer_dir: str | None) -> bytes:
    """The rank file (under 1 MB), read where the job is built and sent along with it."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``[doc_id, token_ids]`` of every text."""
    ranks = _ranks(tokenizer_dir)

    def work(piece: pa.RecordBatch) -> dict:
        encode = _tokenizer(ranks).encode
        return {"doc_id": piece["doc_id"], "token_ids": [encode(t or "") for t in piece["text"].to_pylist()]}

    return map_texts(texts(docs), work, pa.schema([("doc_id", pa.int64()), ("token_ids", pa.list_(pa.int32()))]))


def decode_tokens(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``[doc_id, content]``: the UTF-8 bytes that each row's ``token_ids`` stand for."""
    ranks = _ranks(tokenizer_dir)

    def work(piece: pa.RecordBatch) -> dict:
        decode = _tokenizer(ranks).decode
        return {"doc_id": piece["doc_id"], "content": [decode(ids or []) for ids in piece["token_ids"].to_pylist()]}

    return map_texts(encoded.select("doc_id", "token_ids"), work,
                     pa.schema([("doc_id", pa.int64()), ("content", pa.binary())]), by="token_ids")


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every text.

    The ids stay in the task that made them: only the digests are returned.
    """
    ranks = _ranks(tokenizer_dir)

    def work(piece: pa.RecordBatch) -> dict:
        codec = _tokenizer(ranks)
        encoded = [codec.encode(t or "") for t in piece["text"].to_pylist()]
        listed = (" ".join(map(codec.names.__getitem__, ids)).encode() for ids in encoded)
        return {"doc_id": piece["doc_id"], "n_tokens": [len(ids) for ids in encoded],
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in listed],
                "decoded_sha256": [hashlib.sha256(codec.decode(ids)).hexdigest() for ids in encoded]}

    return map_texts(texts(docs), work, pa.schema([
        ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    return token_digests(read(spark, root, "documents"))
