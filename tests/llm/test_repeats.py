"""Repeated passages, strings and lines against plain comparisons of every window."""

import collections
import random

import pytest

from quarry.llm import lines, substrings, suffixes

NO_ID = 1 << 63


def made_up_texts(separator, seed):
    """Texts invented for the test: shared passages, runs of one word, NULL, empty and repeated rows."""
    rnd = random.Random(seed)
    passages = [[rnd.choice("abcdefghij") * rnd.choice([1, 2]) for _ in range(rnd.randint(3, 60))] for _ in range(6)]
    rows = []
    for doc in range(40):
        words = []
        for _ in range(rnd.randint(0, 6)):
            shared = rnd.random() < 0.6
            words += rnd.choice(passages) if shared else [rnd.choice("abcdefghijklmnop") for _ in range(rnd.randint(1, 30))]
            words += ["x"] * rnd.choice([0, 0, 0, rnd.randint(1, 30)])
        rows.append((doc, separator.join(words)))
    rows += [(900, None), (901, ""), (None, rows[5][1]), (902, rows[7][1]), (902, rows[7][1])]
    # Different texts without an id, and with the same one.
    rows += [(None, separator.join(["new", *rows[i][1].split(separator)[i:]])) for i in range(8, 14)]
    return rows + [(903, rows[i][1]) for i in range(15, 19)] + [(None, "short"), (903, "short")]


def frame(spark, rows):
    """With columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, id int, spans string")


def runs(flags):
    return sum(x and not (i and flags[i - 1]) for i, x in enumerate(flags))


def marked(length, size, repeated):
    gone = [False] * length
    for at in range(length - size + 1):
        if repeated(at):
            gone[at : at + size] = [True] * size
    return gone


@pytest.mark.parametrize("size", [50, 12])
def test_passages(spark, size):
    rows = made_up_texts(" ", 1)
    words = [(t or "").encode().split() for _, t in rows]
    order = [NO_ID if d is None else d for d, _ in rows]
    first = {}
    for own, w in zip(order, words):
        for at in range(len(w) - size + 1):
            key = tuple(w[at : at + size])
            first[key] = min(first.get(key, own), own)
    want = []
    for (doc, _), own, w in zip(rows, order, words):
        gone = marked(len(w), size, lambda at: first[tuple(w[at : at + size])] < own)
        want.append((doc, len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode()))
    got = substrings.remove_repeated_passages(frame(spark, rows), size).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(want)
    assert any(r[2] for r in want)


@pytest.mark.parametrize("size", [60, 40])
def test_strings(spark, size):
    rows = made_up_texts(" ", 2)
    data = [(t or "").encode() for _, t in rows]
    places = collections.Counter(t[at : at + size] for t in data for at in range(len(t) - size + 1))
    want = []
    for (doc, _), t in zip(rows, data):
        gone = marked(len(t), size, lambda at: places[t[at : at + size]] > 1)
        want.append((doc, len(t), sum(gone), runs(gone), bytes(x for x, g in zip(t, gone) if not g)))
    got = suffixes.remove_repeated_strings(frame(spark, rows), size, batches=3).collect()
    assert collections.Counter((*r[:4], bytes(r[4])) for r in got) == collections.Counter(want)


@pytest.mark.parametrize("size", [1, 2, 4])
def test_lines(spark, size):
    rows = made_up_texts("\n", 3)
    rows.append((950, "\n\n a \r\n\nb\n"))
    split, first = [], {}
    for doc, text in rows:
        own, parts = NO_ID if doc is None else doc, (text or "").split("\n")
        full = [i for i, x in enumerate(parts) if x.strip()]
        split.append((own, parts, full))
        for at in range(len(full) - size + 1):
            key = tuple(parts[i] for i in full[at : at + size])
            first[key] = min(first.get(key, (own, at)), (own, at))
    want = []
    for (doc, text), (own, parts, full) in zip(rows, split):
        gone = marked(len(full), size, lambda at: first[tuple(parts[i] for i in full[at : at + size])] < (own, at))
        drop = {i for i, g in zip(full, gone) if g}
        left = None if text is None else "\n".join(x for i, x in enumerate(parts) if i not in drop)
        want.append((doc, left, 1, "x", len(full), len(drop)))
    got = lines.remove_repeated_lines(frame(spark, rows), size).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(want)


def test_single_repeated_lines_go_by_default(spark):
    rows = [(1, "a\nsubscribe now\nb"), (2, "c\nsubscribe now\nd"), (3, "subscribe now\ne\nsubscribe now")]
    got = lines.remove_repeated_lines(frame(spark, rows)).collect()
    assert {r.doc_id: r.text for r in got} == {1: "a\nsubscribe now\nb", 2: "c\nd", 3: "e"}


def test_empty_tables(spark):
    empty = frame(spark, [(1, "a")]).limit(0)
    assert substrings.remove_repeated_passages(empty).collect() == []
    assert suffixes.remove_repeated_strings(empty).collect() == []
    assert lines.remove_repeated_lines(empty).collect() == []
