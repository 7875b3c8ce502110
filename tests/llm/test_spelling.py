"""Spelling variants against a comparison of all pairs of words."""

import collections
import random
import re

from quarry.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words, min_length, min_count):
    n = {w: c for w, c in collections.Counter(words).items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_apart(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}
    rows = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return rows


def test_variants_equal_all_pairs(spark):
    # Words made up for the test: few letters, so that many are near, and runs of one letter.
    rnd = random.Random(3)
    words = []
    for _ in range(500):
        word = "".join(rnd.choice("aabé") for _ in range(rnd.randint(2, 6)))
        words += [word] * rnd.choice([1, 1, 2, 3, 20, 250])
    words += ["aaaaaaaaaa"] * 1000 + ["aaaaaaaaa"] * 90 + ["aaaaaaaa"] * 8 + ["aaaaaaaab"] * 90
    df = spark.createDataFrame([(w, "x", 1) for w in [*words, None, ""]], "word string, id string, n int")
    got = [tuple(r) for r in spelling.spelling_variants(df, 3, 2).collect()]
    want = expected(words, 3, 2)
    assert len(got) == len(want) and set(got) == want
    assert any(root != form for _, form, root, *_ in want if form)


def test_very_long_and_no_words(spark):
    long = "ab" * 20_000
    df = spark.createDataFrame([(w,) for w in [long, long, long + "c", long + "c"]], "word string")
    got = {r.word: r.n_near for r in spelling.spelling_variants(df).collect()}
    assert got == {long: 1, long + "c": 1}
    assert spelling.spelling_variants(df.limit(0)).collect() == []


def test_letter_runs(spark):
    texts = [(1, "Ärger, ÄRGER don't x2y ÿ"), (2, None), (3, ""), (None, "Ωmega One")]
    df = spark.createDataFrame([(*t, "w") for t in texts], "doc_id long, text string, word string")
    got = [(r.doc_id, r.word) for r in spelling.letter_runs(df).collect()]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = [(i, w.translate(lower)) for i, t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert [r.word for r in spelling.letter_runs(df, 5).collect()] == ["Ärger", "Ärger"]
