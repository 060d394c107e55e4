"""Alignments equal a plain comparison of all byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from geoscore.llm import token_alignment
from geoscore.llm.word_encoding import byte_alphabet


@pytest.fixture(scope="module")
def plain():
    """Both tokenizations of a text as lists of ``(id, bytes)``."""
    folder = os.environ["TOKENIZER_DIR"]
    one = tokenizers.Tokenizer.from_file(os.path.join(folder, token_alignment.FILE_A))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.FILE_B))
    alphabet = byte_alphabet()

    def encode(text: str):
        a = [(k, bytes(alphabet[c] for c in one.id_to_token(k))) for k in one.encode(" " + text, add_special_tokens=False).ids]
        b = [(k, bytes([int(p[3:5], 16)]) if other.is_byte(k) else p.replace("▁", " ").encode())
             for k in other.encode(text) for p in [other.id_to_piece(k)]]
        return a, b

    return encode


def brute_force(rows, encode) -> list[tuple]:
    """One row a text, in the columns of ``alignment_support`` with the digest of its groups."""
    aligned = []
    for doc_id, text in rows:
        a, b = encode(text) if text else ([], [])
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
            a = b = []
        ends = [[sum(len(x) for _, x in side[:k + 1]) for k in range(len(side))] for side in (a, b)]
        cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
        groups = [[[k for (k, _), end in zip(side, stops) if low < end <= high] for side, stops in zip((a, b), ends)]
                  for low, high in zip(cuts, cuts[1:])]
        aligned.append((doc_id, len(a), len(b), groups, [(x, y) for one, other in groups for x in one for y in other]))
    count = Counter(pair for *_, links in aligned for pair in set(links))
    best = {}
    for (a, _), n in count.items():
        best[a] = max(n, best.get(a, 0))
    written = [";".join("|".join(",".join(map(str, side)) for side in g) for g in groups) for _, _, _, groups, _ in aligned]
    return sorted((doc_id, n_a, n_b, len(groups), len(links), sum(count[p] == best[p[0]] for p in links),
                   sum(count[p] for p in links), hashlib.sha256(w.encode()).hexdigest() if w else "")
                  for (doc_id, n_a, n_b, groups, links), w in zip(aligned, written))


@pytest.mark.parametrize("frequent", [1_000_000, 40, 0])
def test_alignment_equals_brute_force(spark, docs, no_docs, plain, frequent):
    draw = random.Random(4)
    parts = ["the", " ", "  ", "\n", "'s", "12", "é", "漢字", "。", "!!", " unbelievable", "aaaa", "\U0001f600", ".", "▁",
             "<|endoftext|>", "<s>", "of", " and", " internationalisation", "xyz" * 9]
    rows = [(100 + k, "".join(draw.choice(parts) for _ in range(draw.randrange(30)))) for k in range(150)]
    rows += [(r["doc_id"], r["text"]) for r in docs.collect()]
    rows += rows[-12:]
    got = token_alignment.alignment_support(
        token_alignment.align_texts(spark.createDataFrame(rows, "doc_id long, text string"), digest=True), frequent)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, plain)
    assert token_alignment.alignment_support(token_alignment.align_texts(no_docs)).count() == 0


def test_large_groups_count_each_id_pair_once():
    rng = np.random.default_rng(6)
    a, b = rng.integers(0, 5, 60), rng.integers(0, 7, 50)
    text, one, other, links = token_alignment.linked_ids(a, b, np.array([[0, 0, 50, 0, 40], [1, 50, 60, 40, 50]]))
    got = Counter()
    for row in zip(text.tolist(), one.tolist(), other.tolist(), links.tolist()):
        got[row[:3]] += row[3]
    assert got == Counter([(0, x, y) for x in a[:50].tolist() for y in b[:40].tolist()]
                          + [(1, x, y) for x in a[50:].tolist() for y in b[40:].tolist()])
