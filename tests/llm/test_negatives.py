"""Hard negatives against a comparison of every anchor with every row."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import negatives


def expected(rows, every, n_positives=5, n_negatives=10):
    usable = {}
    for vec_id, vector, label in rows:
        fine = vector and all(x is not None and math.isfinite(x) for x in vector)
        if vec_id is None or label is None or not fine:
            continue
        whole = [math.floor(256 * x) for x in vector]
        if sum(x * x for x in whole) < 1 << 52:
            usable[vec_id] = min(usable.get(vec_id, (str(label), whole)), (str(label), whole))
    found = set()
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        scores = sorted(
            (-sum(x * y for x, y in zip(vector, w)), i, own) for i, (own, w) in usable.items() if i != anchor and len(w) == len(vector)
        )
        for given, positive, _ in [s for s in scores if s[2] == label][:n_positives]:
            fits = [(i, -s) for s, i, own in scores if own != label and -30 * given <= -100 * s <= -90 * given]
            for rank, (i, score) in enumerate(fits[:n_negatives], 1):
                found.add((anchor, positive, rank, i, -given, score))
    return found


def made_up_vectors(seed, n=900, width=6):
    """Vectors invented for the test: loose clusters, many copies, ties and unusable rows."""
    rnd = random.Random(seed)
    centres = [[rnd.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = []
    for i in range(n):
        vector = [c + rnd.gauss(0, rnd.choice([0, 0.05, 1])) for c in rnd.choice(centres)]
        rows.append((i, vector, rnd.choice([0, 0, 1, 2])))
    rows += [(5000, None, 1), (5010, [], 1), (5020, [1.0, None] * 3, 1), (5030, [math.nan] * width, 1), (5040, [math.inf] * width, 1)]
    rows += [(5050, [1.0] * width, None), (None, [1.0] * width, 1), (5060, [0.0] * width, 1), (5070, [1e12] * width, 1)]
    return rows + [(5080, [1.0, 2.0], 1), (5081, [1.0, 2.1], 1), (5082, [0.4, 0.9], 0), rows[10], rows[20], (30, [0.5] * width, 0)]


def test_equal_to_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(negatives, "LEAF", 20)
    monkeypatch.setattr(negatives, "QUERIES", 7)
    rows = made_up_vectors(2)
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, tree int")
    got = [tuple(r) for r in negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    want = expected(rows, 10)
    assert len(got) == len(want) > 1000 and set(got) == want
    assert negatives.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_search_skips_what_its_bounds_rule_out():
    rnd = np.random.default_rng(1)
    centres = rnd.normal(size=(20, 8)) * 1000
    vectors = np.floor(centres.repeat(500, 0) + rnd.normal(size=(10_000, 8)) * 5)
    tree = negatives.CoverTree(np.arange(10_000), np.zeros(10_000, np.int64), vectors)
    read = []

    def allowed(rows, members):
        read.append(len(members))
        return np.ones((len(rows), len(members)), bool)

    wide = np.full(1, np.inf)
    _, members, scores = tree.search(vectors[:1], -wide, wide, allowed, 5)
    products = vectors @ vectors[0]
    assert scores.tolist() == np.sort(products)[::-1][:5].tolist() == products[members].tolist()
    assert sum(read) < 3000
