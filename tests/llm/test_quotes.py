"""Reply threads against a plain search through all pairs of messages."""

from __future__ import annotations

import random
import re

from thermoload.llm.quotes import link_replies

# Sentences made up for the test; the first ones are written by many messages.
COMMON = ["Thanks.", "I agree with all of this.", "See you then!"]


def plain(text):
    return re.sub(r"[\W_]+", " ", text.lower()).strip()


def made_messages(n, seed):
    """(id, sent, lines) with each line as (level, sentence); most answer an earlier message and quote all or part of it."""
    r, out = random.Random(seed), []
    for i in range(n):
        lines = []
        if out and r.random() < 0.8:
            lines = [(level + 1, said) for level, said in r.choice(out)[2]]
            if r.random() < 0.4:
                lines = r.sample(lines, r.randint(1, len(lines)))
        own = [r.choice(COMMON)] if r.random() < 0.6 else []
        own += [f"Point {r.randrange(10**6)} is number {k} of mine." for k in range(r.randint(0 if own else 1, 3))]
        out.append((f"m{i:03}", i // 2, lines + [(0, said) for said in own]))
    return out


def parent_by_search(message, messages):
    """The parent by the documented rule, from every other message in turn."""
    name, sent, lines = message
    quoted = {plain(s): min(level for level, t in lines if level and plain(t) == plain(s)) for level, s in lines if level}
    chars = {}
    for level, s in {(level, plain(s)) for level, s in lines if level}:
        chars[s] = chars.get(s, 0) + len(s)
    found = {}
    for said, level in quoted.items():
        writers = sorted((m[1], m[0]) for m in messages if any(not at and plain(s) == said for at, s in m[2]))
        if writers and writers[0] < (sent, name):
            found.setdefault(writers[0], []).append((said, level, len(writers) == 1))
    whole = [(level - 1, plain(s)) for level, s in lines if level]
    same = sorted((m[1], m[0]) for m in messages if [(level, plain(s)) for level, s in m[2]] == whole)
    if whole and same and same[0] < (sent, name):
        found.setdefault(same[0], [])
    best = None
    for writer, parts in found.items():
        is_whole = bool(whole) and same == [writer]
        only = sum(chars[s] for s, _, alone in parts if alone)
        level = min([level for _, level, _ in parts] + ([1] if whole and same and same[0] == writer else []))
        rank = (is_whole, only > 0, -level, only, sum(chars[s] for s, _, _ in parts), writer)
        best = max(best or rank, rank)
    return best[-1][1] if best else None


def test_parents_match_a_search_through_all_messages(spark):
    messages = made_messages(150, 5)
    # A blank line between sentences keeps each a passage of its own.
    rows = [(name, sent, "\n\n".join("> " * level + said for level, said in lines)) for name, sent, lines in messages]
    got = {r["message_id"]: r for r in link_replies(spark.createDataFrame(rows, "message_id string, sent int, text string")).collect()}
    want = {m[0]: parent_by_search(m, messages) for m in messages}
    assert {name: r["parent_id"] for name, r in got.items()} == want
    assert sum(p is not None for p in want.values()) > 80
    for name, r in got.items():
        assert (r["thread_id"], r["depth"]) == ((name, 0) if want[name] is None else (got[want[name]]["thread_id"], got[want[name]]["depth"] + 1))


def test_cut_edited_and_wrapped_quotations(spark):
    rows = [
        ("a", 1, "The pump failed on Friday. We ordered a new one. It arrives next week."),
        ("b", 2, "Thanks."),
        ("c", 3, "> The pump failed on Friday. We ordered a new one. It arrives next week.\n\nThanks."),
        ("d", 4, "> [...] We ordered\n> a new one. It arrives some day.\nFrom whom?"),
        ("e", 5, ">> The pump failed on Friday. We ordered a new one. It arrives next week.\n>\n> Thanks.\n\nNot at all."),
    ]
    got = link_replies(spark.createDataFrame(rows, "message_id string, sent int, text string")).collect()
    assert {r["message_id"]: r["parent_id"] for r in got} == {"a": None, "b": None, "c": "a", "d": "a", "e": "c"}
