"""Near-duplicate groups against a comparison of all pairs of texts."""

import random

import numpy as np
import pyarrow as pa

from quarry.llm import minhash
from quarry.llm.packed import chunks

NO_ID = 1 << 63


def shingles(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def expected(rows):
    """(doc_id, n_shingles, component_id, kept) of every row, by comparing all pairs."""
    ids = [NO_ID if i is None else i for i, _ in rows]
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 85 * (len(sets[i]) + len(sets[j]) - common) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(i for i, h in zip(ids, group) if h == g) for g in set(group)}
    return [
        (doc, len(s), None if least[g] == NO_ID else least[g], own == least[g])
        for (doc, _), own, s, g in zip(rows, ids, sets, group)
    ]


def made_up_texts(seed):
    """Texts invented for the test: copies of a few base texts with one change to very many, and odd rows."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(8):
        base = [f"w{rnd.randint(0, 300)}" for _ in range(rnd.choice([5, 30, 80, 200]))]
        for _ in range(30):
            copy = list(base)
            for _ in range(rnd.choice([0, 1, 1, 2, 3, 5, 8])):
                copy[rnd.randrange(len(copy))] = f"n{rnd.randint(0, 9999)}"
            rows.append((len(rows) * 7 % 1000, " ".join(copy)))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "One"), (2004, "one"), (2005, "one two"), (2006, "ONE\ttwo ")]
    return rows + [(None, rows[0][1]), (None, rows[40][1] + " more"), (None, "alone here now"), (None, None), rows[3], rows[3]]


def test_groups_equal_all_pairs(spark, monkeypatch):
    rows = made_up_texts(5)
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, row int, node string")
    want = sorted(expected(rows), key=str)
    assert sorted((tuple(r) for r in minhash.near_duplicates(df).collect()), key=str) == want
    monkeypatch.setattr(minhash, "BLOCK", 4)  # shared band values now span several blocks
    assert sorted((tuple(r) for r in minhash.near_duplicates(df.repartition(7)).collect()), key=str) == want
    assert minhash.near_duplicates(df.limit(0)).collect() == []


def test_links_without_a_common_centre():
    """Three chained texts that only resemble their neighbours, and one of another group, become one."""
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words[i : i + 90]) for i in (0, 5, 10)]
    (chunk,) = chunks(pa.array(texts))
    hashes, bounds = minhash.shingle_sets(chunk, 3)
    samples, sketch = minhash.odd_sketches(hashes, bounds)
    table = pa.table(
        {
            "node": [3, 4, 5], "component": [3, 4, 5], "n_shingles": np.diff(bounds), "samples": samples,
            "sketch": list(sketch.view(np.int64)), "set": [hashes[a:b].view(np.int64) for a, b in zip(bounds, bounds[1:])],
        }
    )
    links = minhash.links_between_groups(table).to_pylist()
    assert sorted(tuple(sorted(x.values())) for x in links) == [(3, 4), (4, 5)]


def test_very_long_text(spark):
    long = " ".join(f"w{i}" for i in range(300_000))
    df = spark.createDataFrame([(2, long), (1, long + " end"), (3, "short")], "doc_id long, text string")
    assert sorted(tuple(r) for r in minhash.near_duplicates(df).collect()) == [
        (1, 299_999, 1, True), (2, 299_998, 1, False), (3, 1, 3, True)
    ]
