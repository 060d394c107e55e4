"""Operators against brute force, round trips and defined results for odd rows."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import time

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from geoscore.llm import (bpe, decontamination, language_id, language_model, line_quality, main_text,
                          quoted_replies, shingle_join, spot_signatures)

IDS = set(range(1, 13))


def by_id(df) -> dict:
    rows = df.collect()
    assert len(rows) == len({r["doc_id"] for r in rows})
    return {r["doc_id"]: r for r in rows}


# tokens

def plain_codec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE), "rb") as f:
        raw = f.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    return raw, tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tree_encoding_equals_whole_encoding():
    raw, codec = plain_codec()
    tree, draw = bpe.TreeTokenizer(raw, leaf_chars=7), random.Random(1)
    pieces = ["the", " ", "  ", "\n", "\t", "'s", "'", "12", "é", "漢字", "!!", " ", "aaaa", "\U0001f600", ".", "\x1c"]
    for n in itertools.chain(range(30), [200] * 60):
        text = "".join(draw.choice(pieces) for _ in range(n))
        ids = tree.encode(text)
        assert ids == codec.encode_ordinary(text)
        assert tree.decode(ids) == text.encode()


def test_tokens_of_odd_rows(docs, no_docs):
    _, codec = plain_codec()
    got = by_id(bpe.token_digests(docs))
    for r in docs.collect():
        ids, text = codec.encode_ordinary(r["text"] or ""), (r["text"] or "").encode()
        assert tuple(got[r["doc_id"]])[1:] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                                               hashlib.sha256(text).hexdigest())
    back = by_id(bpe.decode_tokens(bpe.encode_texts(docs)))
    assert all(bytes(back[r["doc_id"]]["content"]) == (r["text"] or "").encode() for r in docs.collect())
    assert bpe.token_digests(no_docs).count() == 0


# language

def test_letters_of_all_planes():
    # emoji, digits and signs are no letters; Gothic, rare Han characters and mathematical letters are
    texts = ["\U0001f600 12 \U0001f680!", None, "", "\U00010330", "\U00020000a", "\U0001d400 \U0010ffff"]
    assert language_id.grams(texts)[2].tolist() == [0, 0, 0, 1, 2, 1]


def test_language(spark, docs, no_docs):
    said = {"en": "the weather and the river were with them that morning", "de": "der Fluss und das Wetter waren nicht schön"}
    labelled = spark.createDataFrame([(k, said[lang], lang) for k in range(40) for lang in said] + [(99, None, None)],
                                     "doc_id long, text string, lang string")
    model = language_id.train(labelled)
    asked = spark.createDataFrame([(1, "the river that morning"), (2, "das Wetter und der Fluss"), (3, None), (4, "12 !")],
                                  "doc_id long, text string")
    got = by_id(language_id.identify(asked, model))
    assert [got[k]["lang_pred"] for k in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert set(by_id(language_id.identify(docs, model))) == IDS
    nothing = language_id.train(no_docs)
    assert {r["lang_pred"] for r in language_id.identify(docs, nothing).collect()} == {"und"}


# quality

def test_marginals_equal_enumeration():
    rng = np.random.default_rng(3)
    count, change = np.array([3, 1, 4]), 0.7
    unary = rng.normal(size=count.sum())
    got, at = line_quality.marginals(unary, change, count), 0
    for n in count:
        total = np.zeros(n)
        whole = 0.0
        for y in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(np.dot(y, unary[at:at + n]) - change * sum(a != b for a, b in zip(y, y[1:])))
            whole += weight
            total += weight * np.array(y)
        assert np.allclose(got[at:at + n], total / whole)
        at += n


def test_quality_learns_and_scores_odd_rows(spark, docs, no_docs):
    good, bad = "A calm line of plain prose that ends well.", "BUY!! NOW!! $$$ ### BUY!! NOW!!"
    rows = [(k, f"{good}\n{good} {k}" if k % 2 else f"{bad}\n{bad} {k}") for k in range(60)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string")
    model = line_quality.train(labelled, labelled.select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    got = by_id(line_quality.score_quality(labelled, model))
    assert all((got[k]["score"] >= line_quality.GOOD) == bool(k % 2) for k in range(60))
    odd = by_id(line_quality.score_quality(docs, model))
    assert set(odd) == IDS and all(0 <= r["score"] <= 1 for r in odd.values())
    assert line_quality.score_quality(no_docs, model).count() == 0


# pages

def test_main_text(spark):
    page = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body class="with-sidebar"><nav><a href=x>Home</a></nav>
      <div class="ad">Buy this thing now</div><article><h1>A  title &amp; more</h1><p>Some wo<b>rds</b> in a first paragraph.<p>Second.
      <aside>Related stories</aside><section class="comments"><p>Great post, thank you for writing all of this down!</p></section>
      </article><form><label>Name</label></form><footer>&copy; someone</footer></body>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>cut off <a hre")],
                                  "page_id long, url string, html string")
    got = {r["page_id"]: r for r in main_text.extract_main_text(pages).collect()}
    assert got[1]["text"] == "A title & more Some words in a first paragraph. Second."
    assert (got[2]["text"], got[3]["text"], got[2]["n_chars"]) == ("", "", 0) and len(got) == 4


def test_cut_is_minimal():
    rng = random.Random(5)
    for _ in range(60):
        n = rng.randint(1, 7)
        scores = [rng.choice([-3, -1, -0.5, 0.5, 1, 2]) for _ in range(n)]
        ties = [(a, b, rng.choice([0.3, 0.7, 2])) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(side):
            return (sum(-s if side[k] and s < 0 else s if not side[k] and s > 0 else 0 for k, s in enumerate(scores))
                    + sum(w for a, b, w in ties if side[a] != side[b]))

        best = min(map(cost, itertools.product((False, True), repeat=n)))
        assert abs(cost(main_text.content_side(scores, ties)) - best) < 1e-6


# similar documents

def brute_groups(rows) -> dict:
    sets = {r["doc_id"]: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (r["text"] or "").encode().lower().split())
            else set() for r in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_equal_brute_force(spark, docs, no_docs):
    draw = random.Random(2)
    vocabulary = [f"w{k}" for k in range(300)]
    shared = [draw.choice(vocabulary) for _ in range(30)]
    rows = []
    for family in range(12):
        base = [draw.choice(vocabulary) for _ in range(60)]
        for _ in range(6):
            text = list(base)
            for _ in range(draw.randint(0, 4)):
                text[draw.randrange(60)] = draw.choice(vocabulary)
            rows.append((100 + len(rows), " ".join(text + shared * (family % 2))))
    many = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(many).collect()}
    assert got == brute_groups(many.collect())
    assert shingle_join.near_duplicates(no_docs).count() == 0


def test_tree_loses_no_similar_pair():
    rng = np.random.default_rng(4)
    sets = [set(rng.choice(10_000, 80, replace=False).tolist()) for _ in range(30)]
    sets += [set(list(s)[4:]) | {20_000 + k} for k, s in enumerate(sets)]
    bits = np.zeros((len(sets), shingle_join.BITS), bool)
    for row, s in zip(bits, sets):
        row[[x % shingle_join.BITS for x in s]] = True
    packed = np.packbits(bits, axis=1).view(np.uint64)
    found = {tuple(sorted(p)) for p in shingle_join.tree_pairs(packed, np.array([len(s) for s in sets]), np.arange(len(sets)))}
    alike = {(a, b) for a, b in itertools.combinations(range(len(sets)), 2)
             if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert alike and alike <= found and len(found) < 200


def sets_of_sizes(sizes, seed: int) -> list[np.ndarray]:
    draw = np.random.default_rng(seed)
    return [np.unique(draw.integers(0, 1 << 63, n, np.uint64)) for n in sizes]


def pairs_in_one_bucket(sets: list[np.ndarray]) -> set:
    found = shingle_join.bucket_pairs([shingle_join.bitmap(s) for s in sets], np.array([len(s) for s in sets]), np.arange(len(sets)))
    assert len(found) == len(set(map(frozenset, found)))
    return {(int(min(p)), int(max(p))) for p in found}


def test_bitmaps_of_all_lengths_lose_no_similar_pair():
    sets = []
    for whole in sets_of_sizes((3, 40, 1_000, 1_024, 1_100, 2_100, 4_500, 9_000, 18_000, 40_000), 1):
        sets += [whole, whole[:-(-len(whole) * 4 // 5)], whole[len(whole) // 10:], whole[:len(whole) // 3]]
    similar = {(i, j) for i, j in itertools.combinations(range(len(sets)), 2)
               if 100 * len(np.intersect1d(sets[i], sets[j])) >= shingle_join.LEAST * len(np.union1d(sets[i], sets[j]))}
    assert len(similar) >= 20 and similar <= pairs_in_one_bucket(sets)


def test_long_texts_with_little_in_common_are_no_candidates():
    sets = sets_of_sizes([3_900, 4_000, 4_100, 4_200, 8_000, 8_200, 15_000, 16_000], 2)
    assert pairs_in_one_bucket([np.union1d(s, sets[0][:1_000]) for s in sets]) == set()


def test_fingerprints(docs, no_docs):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    got = by_id(spot_signatures.robustness(docs))
    for k in IDS:
        text, following = texts[k], texts[k % 12 + 1]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert got[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert got[1]["fingerprint"] == got[2]["fingerprint"] and got[1]["near_next"] == 1
    assert got[3]["near_next"] == 0 and got[4]["near_next"] == 1
    assert spot_signatures.robustness(no_docs).count() == 0


def test_likeness_is_that_of_whole_sets():
    draw = random.Random(11)
    words = [draw.choice(("the", "of", "and", *(f"w{k}" for k in range(500)))) for _ in range(6_000)]
    prints = []
    for text in (words, [*words[:3_000], "the", "other", "word", *words[3_000:]], words[:4_500]):
        prints.append((set(spot_signatures.signatures(" ".join(text)).tolist()), spot_signatures.fingerprint(
            spot_signatures.signatures(" ".join(text)))))
    for (a, one), (b, other) in itertools.combinations(prints, 2):
        assert one != other and spot_signatures.likeness(one, other) == len(a & b) / len(a | b)


def test_edited_texts_are_signed_as_whole_texts(monkeypatch):
    sigma = "ΟΔΟΣ ΟΔΟΣ Σ' Σ ΑΣ.Β ΟΔΟΣ"
    texts = ["", " ", "!? !? !? !?", "漢字漢字漢字漢字", "İİ İ x", sigma, sigma, " the a of b ", "word", "one two three four five six",
             "the river ran by the old mill and " * 40, ""]
    read, codes = [], spot_signatures.word_codes
    monkeypatch.setattr(spot_signatures, "word_codes", lambda text: read.append(len(text)) or codes(text))
    signed = [spot_signatures.Signed(k, t) for k, t in enumerate(texts)]
    rows = [one.compared(other) for one, other in itertools.product(signed, repeat=2)]
    monkeypatch.undo()
    for row, (text, following) in zip(rows, itertools.product(texts, repeat=2)):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        own, changed, other = (spot_signatures.fingerprint(spot_signatures.signatures(t)) for t in (text, edited, following))
        assert row[1:] == (len(text), hashlib.sha256(edited.encode()).hexdigest(), own, changed,
                           spot_signatures.likeness(own, changed), spot_signatures.likeness(own, other))
    # an edited text's kept words are not read again
    assert sum(read) < sum(map(len, texts)) * (1 + 0.4 * len(texts))


def test_short_and_long_texts_are_signed_alike():
    text = ("the river and the old mill were quiet that evening as the boats came in from the sea with fish for the market "
            "and a few of the men sang on the way to the inn by the bridge where it was warm an")
    one, other = (spot_signatures.fingerprint(spot_signatures.signatures(t)) for t in (text[:199], text + " hour or so later"))
    assert len(text) < 200 < len(text) + 17 and spot_signatures.likeness(one, other) > 0.7


# lines


def test_documents_go_only_if_nothing_is_left(spark):
    licence = "this text may be copied by all who name its author"
    rows = [(1, licence), (2, f"{licence}\n春の海ひねもすのたりのたりかな"), (3, f"{licence}\n\n \t"), (4, f"milk\n{licence}\nbread")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {1: licence, 2: "春の海ひねもすのたりのたりかな", 4: "milk\nbread"}


# language model

def test_base_scores_equal_counts(docs, no_docs):
    got = by_id(language_model.score_texts(docs, F.col("doc_id") % 3 != 0))
    words = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), None] for r in docs.collect()}
    seen = [w for k, ws in words.items() if k % 3 for w in ws]
    count = {w: seen.count(w) for w in set(seen)}
    for k, ws in words.items():
        base = sum(np.log10((count.get(w, 0) + 1) / (len(seen) + len(count) + 1)) for w in ws)
        r = got[k]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in count for w in ws), len(seen))
        assert np.isclose(r["base_score"], base) and r["score"] <= 0
    assert language_model.score_texts(no_docs, F.lit(True)).count() == 0


def test_contexts_of_all_texts_are_learned(spark):
    # the first word, met in five texts only, tells the second
    said = [(k, f"k{k % 4_000} {('alpha', 'beta')[k % 2]}") for k in range(20_000)]
    asked = [(20_000 + k, f"k{k} {('beta', 'alpha')[k % 2]}") for k in range(4_000)]
    got = by_id(language_model.score_texts(spark.createDataFrame(said + asked, "doc_id long, text string"), F.col("doc_id") < 20_000))
    assert np.mean([got[k]["score"] > got[20_000 + k]["score"] for k in range(4_000)]) > 0.95


def test_words_are_split_at_ascii_white_space_only():
    draw = random.Random(3)
    texts = [None, "", " \n", "a", "A b\tc\x0bd ", "\x1c\x85 \x00a \x00", "x" * 20_000 + " y"]
    texts += ["".join(draw.choices("abAB \t\n\xa0é", k=draw.randrange(40))) for _ in range(500)]
    code, _, count = language_model.tokens(pa.array(texts))
    words = [w for t in texts for w in [*(t or "").encode().lower().split(), b""]]
    assert count.tolist() == [len((t or "").encode().split()) + 1 for t in texts]
    # equal words have equal hashes, others do not
    assert len(code) == len(words) and len(set(zip(words, code.tolist()))) == len(set(words)) == len(set(code.tolist()))


def test_words_are_not_hashed_one_by_one():
    text = " ".join(f"w{k}" for k in range(300_000))

    def seconds(work) -> float:
        start = time.process_time()
        work()
        return time.process_time() - start

    batch = pa.array([text])
    one_by_one = min(seconds(lambda: {w: xxhash.xxh3_64_intdigest(w) for w in text.encode().split()}) for _ in range(5))
    assert min(seconds(lambda: language_model.tokens(batch)) for _ in range(5)) < one_by_one


def test_the_table_of_weights_has_a_bound(docs):
    weights = language_model.train_classes(docs.select("doc_id", "text"), np.zeros(0, np.uint64), 100, 1 << 19)
    assert weights.any() and np.isfinite(weights).all() and weights.nbytes <= 32 << 20


# benchmark passages

def test_leaks(spark, docs, no_docs):
    draw = random.Random(8)
    words = [f"t{k}x" for k in range(900)]
    item = [draw.choice(words) for _ in range(30)]
    around = [[draw.choice(words) for _ in range(80)] for _ in range(4)]
    rows = [(101, " ".join(around[0] + item + around[1])), (102, " ".join(around[2])),
            (103, " ".join(around[3] + item[:9] + ["new"] + item[11:]).upper())]
    many = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(many, benchmark).collect()} == {(101, 5), (103, 5)}
    assert decontamination.find_leaks(no_docs, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_long_items_are_found(spark):
    draw = random.Random(9)
    items = [" ".join(f"v{draw.randrange(20_000)}" for _ in range(300)) for _ in range(60)]
    docs = spark.createDataFrame([(k, f"before it {text} after it") for k, text in enumerate(items)], "doc_id long, text string")
    found = decontamination.find_leaks(docs, docs.select(F.col("doc_id").alias("item_id"), "text"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(k, k) for k in range(60)]


def test_half_of_a_long_item_is_found(spark):
    draw = random.Random(10)
    item = [f"v{draw.randrange(20_000)}" for _ in range(200)]
    docs = spark.createDataFrame([(1, " ".join(item[:100])), (2, " ".join(item[60:100] + ["own"] * 90)), (3, " ".join(item[:12]))],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, " ".join(item[:150]) + "\n" + " ".join(item[150:]))], "item_id long, text string")
    assert sorted(r["doc_id"] for r in decontamination.find_leaks(docs, benchmark).collect()) == [1, 2]


# replies

def test_reply_conversations(spark):
    # an invented mail thread
    rows = [("l", 1, "Shall we meet?"), ("l", 2, "On Monday Ann wrote:\n> Shall we meet?\nYes, at noon."),
            ("l", 3, ">> shall we  meet?\n> Yes, at noon.\n\nFine."), ("l", 4, "> Shall we meet?\nI cannot."),
            ("l", 5, "> never said\nOdd."), ("l", 6, None), ("m", 2, "> Shall we meet?\nWrong list.")]
    got = {(r["scope"], r["message"]): r for r in quoted_replies.reply_conversations(
        spark.createDataFrame(rows, "scope string, message long, text string")).collect()}
    assert [(got["l", k]["conversation"], got["l", k]["depth"], got["l", k]["parent"]) for k in range(1, 7)] == [
        (1, 0, None), (1, 1, 1), (1, 2, 2), (1, 1, 1), (5, 0, None), (6, 0, None)]
    assert [got["l", k]["text"] for k in (2, 3, 6)] == ["Yes, at noon.", "Fine.", None]
    assert got["m", 2]["parent"] is None


def test_quotes_with_answers_in_between(spark):
    # an invented mail thread
    rows = [("l", 1, "Shall we meet?\n\nWho brings the\nold map?"), ("l", 2, "Unrelated."),
            ("l", 3, "> Shall we meet?\nYes.\n> Who brings the\n> old map?\nI do."), ("l", 4, "> old map?\nWhich one?"),
            ("l", 5, ">> Who brings the\n>> old map?\n> I do.\nGood.")]
    got = {r["message"]: r for r in quoted_replies.reply_conversations(
        spark.createDataFrame(rows, "scope string, message long, text string")).collect()}
    assert [got[k]["parent"] for k in range(1, 6)] == [None, None, 1, 1, 3]
    assert got[3]["text"] == "Yes.\nI do."
