"""License scan and benchmark overlap against plain searches."""

import random
import re

from pyspark.sql import functions as F

from quarry.llm import contamination, licenses


def words(text):
    lower = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


# Invented texts.
DOCS = [
    (1, "Released UNDER the MIT-License. Apache License, Version 2.0; cc by nc cc by nc"),
    (2, "under the mit Kicense"),
    (3, None),
    (4, ""),
    (5, "This work is licensed under the old GNU General Public License, version 3."),
    (6, "one two three four five six seven eight nine ten eleven " * 2),
    (7, "Short item!"),
    (7, "Short item!"),
    (None, "zwei drei É vier short ITEM"),
    (8, "zwei drei é vier"),
]


def test_licenses(spark):
    df = spark.createDataFrame([(*d, 0) for d in DOCS], "doc_id long, text string, label int")
    got = {r.doc_id: r for r in licenses.license_scan(df).collect()}
    assert licenses.license_scan(df).count() == len(DOCS)
    assert tuple(got[1])[1:] == (16, 4, 1, 13, "apache-2,cc-by-nc,mit", "apache-2,cc-by-nc,mit", 1.0)
    assert tuple(got[2])[2:7] == (0, None, None, "", "")
    assert got[3].n_words == got[4].n_words == 0 and got[3].score == 0.0
    assert got[5].base_labels == "" and got[5].labels == "gpl-3" and 0.7 < got[5].score < 1
    assert licenses.license_scan(df.limit(0)).collect() == []


def test_license_notices_with_a_changed_word(spark):
    notices = dict(licenses.NOTICES)
    rows, want = [], []
    for label in ("gpl-3", "cc-by", "cc-by-sa", "bsd"):
        parts = notices[label].split()
        for i in range(len(parts)):
            rows.append((None, "see " + " ".join([*parts[:i], "changed", *parts[i + 1 :]])))
            want.append(label)
    rows.append((None, "this work is licensed under the terms of the old project license"))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = licenses.license_scan(df.withColumn("doc_id", F.monotonically_increasing_id())).orderBy("doc_id").collect()
    assert all(label in r.labels.split(",") for r, label in zip(got, want))
    assert got[-1].labels == ""
    # Without ids, texts keep their own labels.
    assert sorted(r.labels for r in licenses.license_scan(df).collect()) == sorted(r.labels for r in got)


def test_overlap(spark):
    items = [(1, "two three four five six seven eight nine ten eleven one"), (2, "SHORT item"), (None, "drei é vier"),
             (3, None), (4, "nowhere short"), (2, "SHORT item")]
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.contamination(docs, benchmark).collect()
    assert len(found) == len(DOCS)
    windows = [(i, w[a : a + 10]) for i, t in items if (w := words(t)) for a in range(max(1, len(w) - 9))]
    texts = dict(DOCS)
    for r in found:
        w, hit, ids = words(texts[r.doc_id]), set(), set()
        for item, window in windows:
            for at in range(len(w) - len(window) + 1):
                if w[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    ids |= {str(item)} if item else set()
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (len(w), len(hit), sorted(ids), bool(hit))
    assert contamination.contamination(docs, benchmark.limit(0)).filter("contaminated").count() == 0
    left = contamination.without_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 3, 4, 5]


def test_overlap_of_texts_without_an_id(spark):
    rows = [(None, "a short item"), (None, "clean"), (None, None), (7, "short item"), (7, "also clean")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, row int")
    benchmark = spark.createDataFrame([(1, "short item")], "item_id long, text string")
    found = contamination.contamination(docs, benchmark).collect()
    assert sorted((r.n_words, r.n_hit) for r in found) == [(0, 0), (1, 0), (2, 0), (2, 2), (3, 2)]
    left = contamination.without_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert {(r.doc_id, r.text) for r in left.collect()} == {(None, "clean"), (None, None), (7, "also clean")}


def test_long_texts(spark):
    """Texts made up of few words and a very long one, which hold phrases and item words at all places."""
    rnd = random.Random(4)
    texts = [[rnd.choice("abc") for _ in range(rnd.randint(60, 200))] for _ in range(12)]
    texts.append([f"w{i}" for i in range(300_000)])
    phrase, item = ["under", "the", "mit", "license"], [rnd.choice("abc") for _ in range(6)]
    for text in texts:
        for _ in range(9):
            at = rnd.randrange(len(text))
            text[at:at] = phrase if rnd.random() < 0.5 else item
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")

    def places(text, part):
        return [at for at in range(len(text)) if text[at : at + len(part)] == part]

    for r in licenses.license_scan(docs).collect():
        found = places(texts[r.doc_id], phrase)
        assert (r.n_base, r.first_word, r.last_word) == (len(found), min(found, default=None), max(found, default=None))
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    for r in contamination.contamination(docs, items).collect():
        assert r.n_hit == len({at + i for at in places(texts[r.doc_id], item) for i in range(len(item))})
