"""The jobs over whole tables against plain Python: digests, scores and the corpus pipeline."""

import collections
import hashlib
import math
import os
import re
import zlib

import pytest
import sentencepiece

import corpus_pipeline
from quarry.llm import classlm, contamination, licenses, pieces, substrings, suffixes

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, root):
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: (r.text or "").encode() for r in rows}


def windows(spark, root):
    """Windows of ten words (or all words of a shorter item) with the ids of their items."""
    found = collections.defaultdict(set)
    for r in spark.read.parquet(f"{root}/benchmark.parquet").collect():
        w = plain_words((r.text or "").encode())
        for at in range(max(1, len(w) - 9) if w else 0):
            found[tuple(w[at : at + 10])].add(str(r.item_id))
    return found


def lower(text):
    return re.sub(rb"[A-Z]", lambda m: m[0].lower(), text)


def plain_words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def sha(data):
    return hashlib.sha256(data).hexdigest()


def marked(n, size, hit):
    """Which of n places a window of ``size`` covers that starts where ``hit`` is true."""
    gone, upto = [], 0
    for at in range(n):
        if at <= n - size and hit(at):
            upto = at + size
        gone.append(at < upto)
    return gone


def overlap(text, items):
    w, hit, ids = plain_words(text), set(), set()
    for size in {len(window) for window in items}:
        for at in range(len(w) - size + 1):
            if found := items.get(tuple(w[at : at + size])):
                hit.update(range(at, at + size))
                ids |= found
    return len(w), len(hit), sorted(ids)


def test_benchmark_overlap(spark, root, texts):
    items = windows(spark, root)
    got = {tuple(r)[:6] for r in contamination.benchmark_overlap(spark, root).collect()}
    want = set()
    for doc, text in texts.items():
        n, hit, ids = overlap(text, items)
        want.add((doc, n, hit, len(ids), sha(",".join(ids).encode()), hit > 0))
    assert got == want and any(r[5] for r in want)


def test_passage_digests(spark, root, texts):
    split = {doc: re.findall(rb"[^\x20\x09-\x0D]+", text) for doc, text in texts.items()}
    first = {}
    for doc in sorted(split):
        for at in range(len(split[doc]) - 49):
            first.setdefault(tuple(split[doc][at : at + 50]), doc)
    want = set()
    for doc, w in split.items():
        gone = marked(len(w), 50, lambda at: first[tuple(w[at : at + 50])] < doc)
        want.add((doc, len(w), sum(gone), sha(b" ".join(x for x, g in zip(w, gone) if not g))))
    assert {tuple(r) for r in substrings.passage_digests(spark, root).collect()} == want
    assert any(r[2] for r in want)


def test_string_digests(spark, root, texts):
    places = collections.Counter(hash(t[at : at + 400]) for t in texts.values() for at in range(len(t) - 399))
    want = set()
    for doc, t in texts.items():
        gone = marked(len(t), 400, lambda at: places[hash(t[at : at + 400])] > 1)
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        want.add((doc, len(t), sum(gone), spans, sha(bytes(x for x, g in zip(t, gone) if not g))))
    assert {tuple(r) for r in suffixes.string_digests(spark, root).collect()} == want
    assert any(r[2] for r in want)


def test_encoding_digests(spark, root, texts):
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    want = set()
    for doc, text in texts.items():
        ids = model.encode(text.decode())
        want.add((doc, len(ids), sha(",".join(map(str, ids)).encode()), sha(model.decode(ids).encode())))
    assert {tuple(r)[:4] for r in pieces.encoded_documents(spark, root).collect()} == want


def test_license_phrases(spark, root, texts):
    got = {r.doc_id: r for r in licenses.document_licenses(spark, root).collect()}
    assert set(got) == set(texts)
    for doc, text in texts.items():
        w, starts, labels = plain_words(text), [], set()
        for phrase, label in PHRASES.items():
            parts = phrase.encode().split()
            at = [i for i in range(len(w)) if w[i : i + len(parts)] == parts]
            starts += at
            labels |= {label} if at else set()
        r = got[doc]
        assert (r.n_words, r.n_base, r.base_labels) == (len(w), len(starts), ",".join(sorted(labels)))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_language_model_counts(spark, root, texts):
    tokens = {doc: [*re.findall(rb"[^\x20\x09-\x0D]+", lower(text)), None] for doc, text in texts.items()}
    held = {doc: zlib.crc32(str(doc).encode()) % 7 == 2 for doc in texts}
    seen = collections.Counter(t for doc in texts if not held[doc] for t in tokens[doc])
    total = sum(seen.values())
    got = classlm.language_model_scores(spark, root).collect()
    assert len(got) == len(texts)
    for r in got:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[r.doc_id], len(own), sum(t in seen for t in own), total
        )
        base = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in own)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    # The class model predicts texts that it hasn't seen better than single words do.
    out = [r for r in got if r.held_out]
    assert sum(r.score for r in out) > sum(r.base_score for r in out)


def test_pipeline(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    everything = {r.doc_id for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id").collect()}
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{root}/labels.parquet").collect() if r.doc_id in everything}
    items = windows(spark, root)
    got = corpus_pipeline.run(spark, root).collect()
    kept = {r.doc_id for r in got}
    assert len(kept) == len(got) and kept < everything
    assert not any(overlap(r.decoded.encode(), items)[1] for r in got)
    toxic, clean = ({d for d, flag in labels.items() if flag == value} for value in (1, 0))
    # With some fifty toxic examples the classifier misses about a quarter of them.
    assert len(kept & toxic) <= len(toxic) / 3 and len(kept & clean) >= 0.7 * len(clean)
    long_texts = [r.decoded for r in got if len(r.decoded.split()) > 20]
    assert len(set(long_texts)) == len(long_texts)
