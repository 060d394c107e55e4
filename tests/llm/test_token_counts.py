"""Counts equal those of the tokenizer's own library over whole texts."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
import tokenizers

from geoscore.llm import token_counts
from geoscore.llm.word_encoding import WordEncoder, tokenizer_file

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json")
PARTS = ["the", " ", "  ", "\n", "\t", "'s", "'", "12", "é", "漢字", "。", "!!", " ", "aaaa", "\U0001f600", ".", "\x1c", "▁",
         "<|endoftext|>", "<s>", "of", " and", "\r\n", " ", "Ⅷ", "ﬁ"]


def whole(name: str, texts: list[str]) -> list[int]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return [len(ids) for ids in sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)]
    codec = tokenizers.Tokenizer.from_file(path)
    return [len(codec.encode(t, add_special_tokens=False).ids) for t in texts]


@pytest.mark.parametrize("name", FILES)
def test_counts_equal_the_library(name):
    draw = random.Random(3)
    texts = ["".join(draw.choice(PARTS) for _ in range(n % 60)) for n in range(3_000)]
    encoder = WordEncoder(*tokenizer_file(name))
    assert token_counts.TokenCounter(encoder, section_chars=50).count(texts).tolist() == whole(name, texts)


def test_new_words_are_looked_up_without_a_walk_over_the_known_ones():
    class Known(dict):
        def __iter__(self):
            raise AssertionError("all remembered words are visited")

        keys = items = values = __iter__

    texts = ["one two three", "two three four", "", "one two three"]
    counter = token_counts.TokenCounter(WordEncoder(*tokenizer_file(FILES[0])), section_chars=10)
    counter._known = Known()
    assert counter.count(texts).tolist() == whole(FILES[0], texts) and len(counter._known) > 3


def test_counts_of_odd_rows(docs, no_docs):
    rows = docs.collect()
    repeated = docs.union(docs)
    got = sorted(map(tuple, token_counts.count_tokens(repeated, limit=60).collect()))
    n_tokens = whole(FILES[0], [r["text"] or "" for r in rows])
    assert got == sorted(2 * [(r["doc_id"], len((r["text"] or "").encode()), n, n > 60) for r, n in zip(rows, n_tokens)])
    assert token_counts.count_tokens(no_docs).count() == 0
