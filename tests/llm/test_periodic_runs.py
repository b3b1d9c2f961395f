"""Runs of made-up texts against a search over every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from thermoload.llm.periodic_runs import lyndon_lengths, runs_of, without_runs


def by_every_period(words, least):
    found, n = [], len(words)
    for p in range(1, n // 2 + 1):
        k = 0
        while k < n - p:
            end = k
            while end < n - p and words[end] == words[end + p]:
                end += 1
            run = words[k : end + p]
            if len(run) >= max(least, 2 * p) and not any(run[:-q] == run[q:] for q in range(1, p)):
                found.append((k, len(run), p))
            k = max(end, k + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic(r, most):
    words = [r.randrange(r.randint(1, 5)) for _ in range(r.randint(0, most))]
    if words and r.random() < 0.7:
        a = r.randrange(len(words))
        p = r.randint(1, max(1, (len(words) - a) // 2))
        words = words[:a] + [words[a + (k - a) % p] for k in range(a, len(words))]
    return words


def test_lyndon_lengths():
    r = random.Random(1)
    for _ in range(600):
        words = np.unique([r.randrange(r.randint(1, 4)) for _ in range(r.randint(1, 40))], return_inverse=True)[1].tolist()
        longest = [next((j for j in range(i + 1, len(words)) if words[j:] < words[i:]), len(words)) - i for i in range(len(words))]
        assert lyndon_lengths(words) == longest


@pytest.mark.parametrize("least", [2, 4, 12])
def test_runs_of_several_texts(least):
    r = random.Random(least)
    for _ in range(500):
        texts = [periodic(r, 60) for _ in range(r.randint(1, 4))]
        first = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        got = runs_of(np.array(sum(texts, []), np.uint64), first, least)
        assert list(map(tuple, got.tolist())) == [(k, *run) for k, t in enumerate(texts) for run in by_every_period(t, least)]


def test_texts_without_their_runs(spark):
    r, names = random.Random(9), ["oak", "Oak", "élan", "東京", "-"]
    texts = [" \n".join(names[w] for w in periodic(r, 80)) for _ in range(80)]
    texts += [None, "", " \t ", "one", "the " * 30000, texts[0], "\x0bno-break\xa0space\x0b" * 20]
    table = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "id long, text string, runs string").repartition(3)
    got = {row["id"]: row["found"] for row in table.select("id", without_runs(table["text"]).alias("found")).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        want = by_every_period(words, 12) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert list(map(tuple, got[k]["runs"])) == want
        assert got[k]["text"] == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    assert table.limit(0).select(without_runs(table["text"])).count() == 0
