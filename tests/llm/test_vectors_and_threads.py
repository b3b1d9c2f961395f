"""Embedding groups against all pairs, and reply threads of made-up messages."""

from __future__ import annotations

import numpy as np
import pytest

from thermoload.llm.embedding_copies import near_vectors
from thermoload.llm.quotes import link_replies


def linked_by_brute_force(rows):
    unit = {}
    for i, v, label in rows:
        if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            unit[i] = (label, np.array(v) / np.linalg.norm(v))
    near = {i: [j for j in unit if j != i and unit[i][0] == unit[j][0] and len(unit[i][1]) == len(unit[j][1]) and unit[i][1] @ unit[j][1] >= 0.98] for i in unit}
    want = {}
    for i, _, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = set(near.get(todo.pop(), [])) - seen
            seen |= new
            todo += new
        want[i] = (len(near.get(i, [])), min(seen))
    return want


@pytest.mark.parametrize("block", [1024, 8])
def test_near_vectors(spark, block):
    r, rows = np.random.default_rng(4), []
    for group in range(15):
        centre = r.normal(size=24)
        for _ in range(12):
            rows.append((len(rows), [float(x) for x in centre + r.normal(size=24) * 0.1], group % 3))
    rows += [(500 + k, rows[0][1], 0) for k in range(30)]
    rows += [(600, None, 0), (601, [], 0), (602, [0.0] * 24, 0), (603, [float("nan")] * 24, 0), (604, rows[0][1], None), (605, [1.0, 2.0], 0), (606, [None, 1.0], 0)]
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, label int, n_links int")
    got = near_vectors(table, block=block).collect()
    assert {x["vec_id"]: (x["n_links"], x["component_id"]) for x in got} == linked_by_brute_force(rows)
    assert all(x["kept"] == (x["vec_id"] == x["component_id"]) for x in got)
    assert near_vectors(table.limit(0)).count() == 0


def test_reply_threads(spark):
    rows = [
        ("a", 1, "Shall we meet on Monday?\n\nThe room is free."),
        ("b", 2, "On Sunday A wrote:\n> Shall we meet on  Monday?\n\nYes, at nine."),
        ("c", 3, "On Sunday B wrote:\n> On Sunday A wrote:\n>> Shall we meet on Monday?\n>\n> Yes, at nine.\n\nToo early for me."),
        ("d", 4, "> The room is free.\nNot any more."),
        ("e", 5, "> Nobody wrote this.\nIndeed."),
        ("f", 6, None),
        ("g", 7, ""),
        ("a", 8, "A second message with the first one's id."),
        (None, 9, "No id."),
    ]
    got = link_replies(spark.createDataFrame([(*r, 1) for r in rows], "message_id string, sent int, text string, depth int")).collect()
    assert [(r["thread_id"], r["depth"], r["message_id"], r["parent_id"], r["text"]) for r in got] == [
        ("a", 0, "a", None, "Shall we meet on Monday?\n\nThe room is free."),
        ("a", 1, "b", "a", "Yes, at nine."),
        ("a", 1, "d", "a", "Not any more."),
        ("a", 2, "c", "b", "Too early for me."),
        ("e", 0, "e", None, "Indeed."),
        ("f", 0, "f", None, ""),
        ("g", 0, "g", None, ""),
    ]


def test_lines_of_many_marks(spark):
    rows = [("a", 1, "First."), ("b", 2, ">" * 100_000 + " First.\nSecond."), ("c", 3, "> " * 50_000)]
    got = link_replies(spark.createDataFrame(rows, "message_id string, sent int, text string")).collect()
    assert [(r["message_id"], r["parent_id"], r["text"]) for r in got] == [("a", None, "First."), ("b", "a", "Second."), ("c", None, "")]
    assert link_replies(spark.createDataFrame([], "message_id string, sent int, text string")).count() == 0
