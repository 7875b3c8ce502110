"""Fingerprint groups, nearest vectors, tokenizing, toxicity and language-model scores."""

import math
import os
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from quarry.llm import classlm, nearest, pieces, simhash, toxicity
from quarry.llm.packed import chunks


def fingerprint(text):
    lower = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    words = re.findall(rb"[^\x20\x09-\x0D]+", lower)
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_masks_cover_every_pair_of_bits():
    masks = simhash.covering_masks(2)
    assert all(any(not m & (1 << a | 1 << b) for m in masks) for a in range(64) for b in range(64))


def test_near_duplicate_groups(spark):
    rnd = random.Random(5)
    base = [" ".join(rnd.choice(["Ab", "c", "dé", "f"]) + str(rnd.randint(0, 99)) for _ in range(400)) for _ in range(8)]
    rows = [(i, t) for i, t in enumerate(base)]
    for i in range(60):  # near copies with one word changed
        words = rnd.choice(base).split()
        words[rnd.randrange(400)] = "new"
        rows.append((100 + i, " ".join(words)))
    rows += [(300, None), (301, ""), (302, " \n"), (303, "one"), (304, "ONE"), (304, "ONE"), (None, "one")]
    marks = [fingerprint(t) for _, t in rows]
    order = [1 << 63 if d is None else d for d, _ in rows]
    group = list(order)
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(marks):
            for j, b in enumerate(marks):
                if (a ^ b).bit_count() <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    want = sorted((o, format(m, "016x"), g) for o, m, g in zip(order, marks, group))
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component int")
    got = simhash.near_duplicates(df).collect()
    assert sorted((1 << 63 if r[0] is None else r[0], r[1], r[2]) for r in got) == want
    assert simhash.one_of_each(df).count() < len(rows)
    assert simhash.near_duplicates(df.limit(0)).collect() == []


def test_one_row_of_each_group(spark):
    rnd = random.Random(9)
    a, b, c, d = (" ".join(str(rnd.randint(0, 999)) for _ in range(200)) for _ in range(4))
    rows = [(1, a), (1, a), (1, a), (2, a), (None, b), (None, b), (None, c), (3, c), (4, b + " "), (5, d), (5, "other")]
    rows += [(None, "one more"), (None, "and another one")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, row int")
    got = [(r.doc_id, r.text) for r in simhash.one_of_each(df).collect()]
    want = [(1, a), (3, c), (4, b + " "), (5, d), (5, "other"), (None, "one more"), (None, "and another one")]
    assert sorted(got, key=str) == sorted(want, key=str)
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(df).collect()}
    assert groups == {(1, 1), (2, 1), (None, 4), (None, 3), (3, 3), (4, 4), (5, 5), (None, None)}


def test_nearest_vectors(spark):
    rnd = random.Random(6)
    rows = [(i, [rnd.choice([-1.5, 0.0, 0.25, rnd.gauss(0, 1)]) for _ in range(6)]) for i in range(300)]
    odd = [(300, None), (301, []), (302, [1.0, None]), (303, [math.inf] * 6), (304, [math.nan] * 6), (305, [1.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, block int")
    whole = {i: [math.floor(x * 1024) for x in v] for i, v in rows}
    want = []
    for q in range(0, 300, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[v])), v) for v in whole if v != q)[:10]
        want += [(q, rank + 1, v, -s) for rank, (s, v) in enumerate(scores)]
    got = nearest.top_k(df, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, got)) == want
    assert nearest.top_k(df.limit(0), F.col("vec_id") % 20 == 0).collect() == []


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def test_pieces_match_the_library(model_path):
    rnd = random.Random(7)
    texts = ["", None, " ", "  a  b ", "\n\t\x00x", "a▁b▁▁", "日本語 😀", "é", "x" * 3000, "ab" * 2000, " " * 500 + "z", "<s></s><0x0A>"]
    texts += ["".join(rnd.choice("abth e ct▁\né日😀-=0") for _ in range(rnd.randint(1, 300))) for _ in range(500)]
    table, library = pieces.Pieces.load(model_path), sentencepiece.SentencePieceProcessor(model_file=model_path)
    for chunk in chunks(pa.array(texts), 5000):
        ids, offsets = table.encode(chunk)
        decoded = table.decode(ids, offsets)
        for i in range(len(chunk)):
            want = library.encode(texts[chunk.first + i] or "")
            assert ids[offsets[i] : offsets[i + 1]].tolist() == want
            assert decoded[i] == library.decode(want)


def test_encoding_every_row(spark, model_path):
    df = spark.createDataFrame([(1, "a b", 1), (1, "a b", 1), (None, None, 2), (3, "", 3)], "doc_id long, text string, ids int")
    got = pieces.encode_and_decode(df, model_path).collect()
    assert sorted((r.doc_id or 0, len(r.ids), r.decoded) for r in got) == [(0, 0, ""), (1, 2, "a b"), (1, 2, "a b"), (3, 0, "")]


def labelled(spark):
    """Made-up sentences: insults are toxic, and the labelled ones mostly name one group."""
    rnd = random.Random(8)
    rows = []
    for i in range(1500):
        toxic = i % 3 == 0
        words = [rnd.choice(["tree", "house", "river", "walks", "green"]) for _ in range(12)]
        words[3] = rnd.choice(["blockhead", "nitwit"]) if toxic and rnd.random() < 0.8 else words[3]
        words[5] = "muslims" if toxic and rnd.random() < 0.9 else words[5]
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (9000, "")], "doc_id long, text string")
    return docs, spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (9000, None)], "doc_id long, toxic int")


def test_toxicity_learns_insults_not_groups(spark):
    docs, labels = labelled(spark)
    neutral = next(chunks(pa.array(["the muslims walk by the river", "you nitwit", ""])))
    plain = toxicity.train(docs, labels, fairness=0.0).scores(neutral)
    fair = toxicity.train(docs, labels, fairness=10.0).scores(neutral)
    assert fair[0] < 0.5 < plain[0] and fair[1] > 0.5 > fair[2]
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    right = scored.filter("held_out").join(labels, "doc_id").filter("predicted = toxic").count()
    assert scored.count() == 1502 and right > 0.85 * scored.filter("held_out").count()
    assert toxicity.score(docs, toxicity.train(docs, labels.limit(0))).filter("predicted = 1").count() == 0


def test_toxic_text_without_an_id(spark):
    docs, labels = labelled(spark)
    more = docs.filter("doc_id is null").unionByName(
        spark.createDataFrame([(None, "you nitwit"), (None, "a green tree")], docs.schema)
    )
    kept = toxicity.without_toxic(docs.filter("doc_id is not null").unionByName(more), labels)
    assert {r.text for r in kept.filter("doc_id is null").collect()} == {None, "a green tree"}


def test_language_model(spark):
    """Two invented languages; the class model should tell which words go together."""
    rnd = random.Random(9)
    tongues = [[f"{a}{i}" for i in range(60)] for a in "pq"]
    rows = [(i, " ".join(rnd.choices(tongues[i % 2], k=40))) for i in range(400)] + [(None, None), (901, ""), (901, "")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, block int")
    got = classlm.score_texts(df).collect()
    assert len(got) == len(rows)
    held = [r for r in got if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held) + 5 * len(held)
    assert {r.n_tokens for r in got} == {1, 41}
    total = sum(r.n_tokens for r in got if not r.held_out)
    assert {r.train_tokens for r in got} == {total}
    assert classlm.score_texts(df.limit(0)).collect() == []


def test_language_model_blocks_take_little_memory(spark):
    # 4 MB of words made up for the test.
    word = F.substring(F.sha2(F.concat_ws("-", "id", "n").cast("binary"), 256), 1, 6)
    words = spark.range(0, 390, 1, 1).select("id", F.explode(F.sequence(F.lit(1), F.lit(1500))).alias("n"))
    texts = words.groupBy("id").agg(F.concat_ws(" ", F.collect_list(word)).alias("text"))
    texts = texts.withColumn("held_out", F.lit(False)).coalesce(1)

    def peak(batches):
        tracemalloc.start()
        blocks = sum(1 for _ in classlm._to_blocks(batches))
        yield pa.RecordBatch.from_pydict({"blocks": [blocks], "bytes": [tracemalloc.get_traced_memory()[1]]})
        tracemalloc.stop()

    row = texts.mapInArrow(peak, "blocks long, bytes long").first()
    assert row.blocks == 1
    assert row.bytes < 25 * classlm.BLOCK_BYTES
