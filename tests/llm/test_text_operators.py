"""The text operators against brute-force versions, public libraries and exact round trips.

All texts here are made up. Each table has nulls, empty texts, repeated rows
and a column whose name an operator uses itself.
"""

from __future__ import annotations

import importlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from thermoload.llm import bpe, hidden_markov, importance, language, queries, words
from thermoload.llm.benchmark_matches import benchmark_matches, least_distance
from thermoload.llm.components import components
from thermoload.llm.near_copies import _sketch, near_copies
from thermoload.llm.repeated_spans import cut_repeats
from thermoload.llm.token_counts import count_tokens

WORDS = "amber birch cedar dune ember fjord grove heath inlet knoll marsh north ocean pine quarry ridge".split()
DOCS = "doc_id long, text string, component_id string"


def words_of(text):
    return [w for w in re.split(rb"[\x20\x09-\x0D]+", (text or "").encode().lower()) if w]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "s", "er", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Chains of edited copies, exact copies, and odd rows."""
    rows, number = [], 0
    for family in range(12):
        words = prose(family, 60).split()
        for _ in range(8):
            rows.append((number, " ".join(words)))
            number += 1
            words[(number * 7) % 60] = f"edit{number}"
    odd = [None, "", "  \n", "one", "One", "two words", "x" * 30000, prose(99, 6000), prose(0, 60), "École über\tNaïve 東京 \x00!"]
    rows += [(1000 + k, t) for k, t in enumerate(odd)] + [(0, rows[0][1])]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts] + [(None, texts[0][1], "x")], DOCS)


def near_by_brute_force(texts):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words_of(t)) else set() for i, t in texts}
    root = {i: i for i in sets}
    for _ in sets:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] < root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    root[b], changed = root[a], True
        if not changed:
            break
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("blocks", [{}, {"block_shingles": 120, "anchors": 1}])
def test_near_copies(docs, texts, blocks):
    got = near_copies(docs, **blocks).collect()
    assert len(got) == len(texts) + 1
    want = near_by_brute_force(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == want
    assert all(r["kept"] == (r["doc_id"] in (None, r["component_id"])) for r in got)


def test_near_copies_of_texts_that_share_a_passage(spark, monkeypatch):
    """Texts chained into one group by a common passage are confirmed in blocks of bounded size."""
    passage = prose(500, 30)
    rows = [(k, f"{passage} {prose(1000 + k, 30)}") for k in range(300)]
    rows += [(300 + k, f"{rows[k][1]} end") for k in range(0, 300, 10)]
    confirm = importlib.import_module("thermoload.llm.near_copies")._confirm

    def bounded(size, percent):
        run = confirm(size, percent)

        def checked(block):
            if block.num_rows > 80:
                raise ValueError(f"{block.num_rows} texts in one block")
            return run(block)

        return checked

    monkeypatch.setattr("thermoload.llm.near_copies._confirm", bounded)
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), block_shingles=2000, anchors=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {k: k % 300 for k, _ in rows}


def test_components(spark):
    links = [(k, k + 1) for k in range(40)] + [(50, 60), (70, 60), (60, 50), (80, 80), (None, 3)]
    got = components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert sorted(map(tuple, got)) == [(k, 0) for k in range(41)] + [(50, 50), (60, 50), (70, 50)]


def test_least_distance():
    def slow(item, text):
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            last, row = row, [i]
            for j, d in enumerate(text, 1):
                row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (c != d)))
        return min(row)

    r = random.Random(1)
    for _ in range(300):
        item = "".join(r.choice("abc") for _ in range(r.randint(1, 12)))
        text = "".join(r.choice("abc") for _ in range(r.randint(0, 30)))
        assert least_distance(item, text) == slow(item, text)


def test_benchmark_matches(spark):
    item = prose(5, 20)
    edited = item.replace("a", "A").replace(" ", ", ", 3)[:40] + "zz" + item.replace("a", "A").replace(" ", ", ", 3)[42:]
    rows = [(1, f"{prose(1, 50)} {item} {prose(2, 50)}"), (2, f"... {edited}!"), (3, prose(3, 500)), (4, None), (5, ""), (6, item[: len(item) // 2])]
    items = spark.createDataFrame([(7, item), (8, "short"), (9, None), (None, item)], "item_id long, text string")
    found = benchmark_matches(spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS), items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 7), (2, 7)]
    small = benchmark_matches(spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS), items, block_bytes=20).collect()
    assert sorted(small) == sorted(found)


def test_cut_repeats(spark):
    passage = " ".join(f"{prose(k, 8).capitalize()}." for k in range(40, 47))
    rows = [(2, f"{prose(1, 9)}. {passage} {prose(2, 9)}."), (1, f"{prose(3, 9)}.\n{passage}\n{prose(4, 9)}."), (3, passage), (4, None), (5, "")]
    got = {r["doc_id"]: r for r in cut_repeats(spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS)).collect()}
    assert got[1]["text"] == rows[1][1]
    assert got[2]["text"] == f"{prose(1, 9)}. {prose(2, 9)}."
    assert (got[3]["text"], got[4]["text"], got[5]["text"], got[2]["component_id"]) == ("", None, "", "x")


def test_cut_repeats_without_sentences(spark):
    """A repeated passage of 50 words needs no punctuation, nor blanks in scripts that have none."""
    spoken, r = prose(600, 70), random.Random(3)
    han = [chr(r.randrange(0x4E00, 0x9000)) for _ in range(200)]
    written = "".join(han[:70])
    rows = [(1, f"{prose(601, 40)} {spoken} {prose(602, 40)}"), (2, f"{prose(603, 33)} {spoken.upper()}\n{prose(604, 9)}")]
    rows += [(3, "".join(han[70:100]) + written), (4, written + "".join(han[100:130])), (5, prose(605, 90))]
    for k in range(50):
        passage = prose(700 + k, 50)
        rows += [(10 + 2 * k, f"{prose(800 + k, k)} {passage}"), (11 + 2 * k, f"{passage} {prose(900 + k, 30)}")]
    got = {r["doc_id"]: r["text"] for r in cut_repeats(spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS)).collect()}
    was = dict(rows)
    assert all(got[k] == was[k] for k in (1, 3, 5, *range(10, 110, 2)))
    assert got[2].startswith(prose(603, 33)) and got[2].endswith(prose(604, 9))
    assert len(got[2].split()) <= 33 + 9 + 48 and len(got[4]) <= 30 + 48
    assert all(len(got[k].split()) <= 30 + 24 for k in range(11, 110, 2))


def test_documents_without_repeats_are_returned_too(spark, scratch):
    rows = [(1, prose(610, 80)), (2, prose(610, 80)), (3, prose(611, 80)), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/repeats/documents.parquet")
    got = {r["doc_id"]: r for r in queries.documents_without_repeats(spark, f"{scratch}/repeats").collect()}
    assert {k: r["text"] for k, r in got.items()} == dict(rows) | {2: ""}
    assert {k: bool(r["spans"]) for k, r in got.items()} == {1: False, 2: True, 3: False, 4: False}
    assert got[1]["spans"] == []


def test_byte_pairs_equal_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, coder = Tokenizer.from_file(path), bpe.vocabulary(path)
    r = random.Random(2)
    parts = ["a", "the", "  ", " ", "\n", "\t", "é", "東", " ", "12", "!", "'s", "-" * 9, "<|endoftext|>", "x" * 40]
    odd = ["".join(r.choices(parts, k=r.randint(0, 40))) for _ in range(500)] + ["ab" * 3000, "=" * 5000]
    odd += ["".join(r.choices("etaoinsh", k=4000))]
    for text in odd:
        ids = coder.encode(text)
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert coder.decode(ids, step=3) == library.decode(ids, skip_special_tokens=False)
    rows = bpe.decode_ids(bpe.encode_texts(docs, path), path).collect()
    assert Counter(r["decoded"] for r in rows) == Counter([t or "" for _, t in texts] + [texts[0][1]])


def test_token_counts(spark, docs, texts, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, cache = Tokenizer.from_file(path), f"{scratch}/token-cache"
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts}
    for _ in range(2):  # the second run finds every count in the cache
        got = count_tokens(docs, path, cache, limit=100).collect()
        assert len(got) == len(texts) + 1
        assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in got if r["doc_id"] is not None} == want
        assert all(r["over_limit"] == (r["n_tokens"] > 100) for r in got)
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("content").distinct().count()


def test_hidden_markov_scores(spark, docs, texts):
    training = docs.where("doc_id % 2 = 0")
    got = hidden_markov.score_texts(docs, training).collect()
    assert len(got) == len(texts) + 1
    counts = Counter(w for i, t in texts if i % 2 == 0 for w in [*words_of(t), None])
    total, distinct = sum(counts.values()), len(counts)
    by_id = dict(texts)
    for r in (r for r in got if r["doc_id"] is not None):
        tokens = [*words_of(by_id[r["doc_id"]]), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r["base_score"] == pytest.approx(base, abs=1e-6) and r["score"] < 0
    nothing = hidden_markov.score_texts(docs, docs.limit(0)).collect()
    assert len(nothing) == len(got) and all(r["n_known"] == 0 for r in nothing)


def test_forward_recursion_sums_over_all_paths():
    import itertools

    import numpy as np

    r = np.random.default_rng(1)
    model = hidden_markov.Model.of(r.random((hidden_markov.CLASSES + hidden_markov.STATES + 1, hidden_markov.STATES)))
    texts = [np.array(t) for t in ([5, 7, 0], [0], [9, 0])]
    for text, got in zip(texts, model.log10(texts)):
        total = 0.0
        for path in itertools.product(range(hidden_markov.STATES), repeat=len(text)):
            p = model.start[path[0]] * model.emit[text[0], path[0]]
            for a, b, c in zip(path, path[1:], text[1:]):
                p *= model.move[a, b] * model.emit[c, b]
            total += p
        assert got == pytest.approx(math.log10(total))


def test_long_texts_of_rare_words_keep_their_probability():
    """Texts of several lengths at once, of a word with a chance of 1e-18 in every state."""
    import numpy as np

    n = hidden_markov.STATES
    emit = np.full((hidden_markov.CLASSES, n), 1e-18)
    emit[0] = 1.0
    model = hidden_markov.Model(np.full(n, 1 / n), np.full((n, n), 1 / n), emit)
    lengths = [1, 7, 8, 9, 300]
    got = model.log10([np.array([5] * length + [0]) for length in lengths])
    assert got == pytest.approx([-18.0 * length for length in lengths])


def test_language_of_held_out_texts(spark):
    sounds = {"aa": "ka lo mi ta ru", "bb": "schw ing ung ach rei"}
    rows = []
    for number in range(400):
        lang = random.Random(number).choice(sorted(sounds))
        r = random.Random(-number)
        rows.append((number, " ".join("".join(r.choices(sounds[lang].split(), k=3)) for _ in range(30)), lang))
    table = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    network = language.train(table.where("doc_id % 4 != 0"))
    got = {r["doc_id"]: r for r in language.identify(table, network).collect()}
    held = [r for r in rows if r[0] % 4 == 0]
    assert sum(got[i]["lang_pred"] == lang for i, _, lang in held) > 0.97 * len(held)
    assert all(got[k]["lang_pred"] == "und" and got[k]["score"] == 0 for k in (900, 901, 902))
    assert language.train(table.limit(0)) is None
    assert {r["lang_pred"] for r in language.identify(table, None).collect()} == {"und"}


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "Ein Satz", None), (2, "東京", None), (3, "12 !", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_rows_that_share_an_id_are_documents_of_their_own(spark):
    """Of every distinct text exactly one copy stays, whatever ids the rows have."""
    a, b, c = prose(701, 80), prose(702, 80), prose(703, 80)
    rows = [(1, a), (5, a), (5, b), (7, c), (7, c), (None, b), (None, prose(704, 80)), (9, None), (9, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "").collect()
    assert Counter(r["text"] for r in kept) == Counter([a, b, c, prose(704, 80), None, ""])
    assert all(r["row"] == "x" for r in kept)
    cut = cut_repeats(docs).collect()
    assert Counter(r["text"] for r in cut if r["text"]) == Counter([a, b, c, prose(704, 80)])
    assert len(cut) == len(rows) and Counter(r["doc_id"] for r in cut) == Counter(i for i, _ in rows)


def test_pipeline_stages_on_odd_rows(spark, scratch):
    item, passage = prose(710, 30), " ".join(f"{prose(k, 9).capitalize()}." for k in range(711, 719))
    rows = [(1, f"{prose(720, 40)} {item}"), (2, f"{prose(721, 40)}. {passage}"), (3, f"{prose(722, 40)}. {passage}"), (1, prose(723, 50)), (4, None), (5, " "), (None, passage)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/stages/benchmark.parquet")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns
    got = Counter((r["doc_id"], r["text"]) for r in cut.collect())
    assert got == Counter([rows[0], (2, f"{prose(721, 40)}. "), (3, f"{prose(722, 40)}. "), rows[3], rows[6]])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, f"{scratch}/stages").collect()
    assert Counter((r["doc_id"], r["text"]) for r in clean) == Counter(rows[1:])
    ids = corpus_pipeline.encode_documents(spark, docs, "").collect()
    assert sorted(len(r["ids"]) > 0 for r in ids) == [False] + [True] * 6
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), f"{scratch}/stages").count() == 0, name


def test_weights_of_a_corpus_by_hand(spark):
    """Weights from counts and chances worked out in plain loops."""
    texts = [prose(k, 10 + 13 * (k % 5)) for k in range(40)]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = importance.feature_counts(table)
    assert counts.sum() == sum(2 * len(t.split()) - 1 for t in texts)
    ratios = importance.log_ratios(importance.feature_counts(table.limit(10)), counts)
    every = []
    for text in texts:
        words, pairs, _ = importance._features(pa.array([text]))
        each = [ratios[w] + ratios[p + importance.COUNTERS] for w, p in zip(words, pairs)]
        every.append([sum(each[k : k + importance.STRETCH]) for k in range(0, len(each), importance.STRETCH)])
    values, share = importance.stretch_shares(table, ratios)
    stretches = [x for own in every for x in own]
    assert share == pytest.approx([sum(x <= v for x in stretches) / (len(stretches) + 1) for v in values])
    for own in every:
        reached = next(s for v, s in zip(values, share) if v >= min(own))
        got = importance.log_weights(np.array([min(own)]), np.array([len(own)]), values, share)[0]
        assert got == pytest.approx(math.log(1 - (1 - reached) ** len(own)))


def test_resampling_prefers_the_target(spark):
    good, bad = [prose(k, 80) for k in range(200)], [prose(k, 80).replace("a", "zq") for k in range(200)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(good + bad)] + [(None, None, "x"), (500, "", "x")], DOCS)
    got = importance.resample(docs, docs.where("doc_id < 50"), 0.5).collect()
    assert len(got) == 402 and sum(r["kept"] for r in got) == 201
    assert sum(r["kept"] for r in got if r["doc_id"] is not None and r["doc_id"] < 200) > 190
    assert importance.resample(docs.limit(0), docs, 0.5).count() == 0


def test_empty_tables(spark, docs, scratch):
    none, folder = docs.limit(0), os.environ["TOKENIZER_DIR"]
    assert near_copies(none).count() == cut_repeats(none).count() == benchmark_matches(none, none, item_col="doc_id").count() == 0
    assert hidden_markov.score_texts(none, none).count() == 0
    assert bpe.encode_texts(none, f"{folder}/byte_bpe_50k.json").count() == 0
    assert count_tokens(none, f"{folder}/word_bpe_49k.json", f"{scratch}/no-tokens").count() == 0


def test_sketches_of_many_texts_take_little_memory():
    """Four megabytes of made-up texts are hashed a part at a time, and what stays in the worker is small."""
    texts = [" ".join(f"w{k * j % 9973}" for j in range(1, 801)) for k in range(1, 1001)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    before, words._powers[:] = list(words._powers), [np.ones(1, np.uint64)] * 2
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in _sketch(5)(iter([batch]))) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 20_000_000
    finally:
        tracemalloc.stop()
        words._powers[:] = before
