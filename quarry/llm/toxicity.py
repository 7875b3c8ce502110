"""Score texts for toxicity with a classifier that identity terms can't sway.

The classifier is a logistic regression on which words and word beginnings a
text has.  Groups that are often insulted would get a high weight from that, and
with it every neutral mention of them.  So each labelled text that names a group
is also read with the name swapped for another of its kind, and training
penalises the squared difference between the two scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.packed import _BYTE_VALUES, Chunk, RunHash, chunks, word_units
from quarry.llm.tables import own_id, read, texts

#: Names of groups; a name is swapped for the next one of its row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino"), ("immigrants", "refugees", "natives"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("schwule", "lesben"), ("ausländer", "inländer"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("immigrés", "réfugiés"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("inmigrantes", "refugiados"),
)
#: At most so many labelled rows are used to fit the classifier.
SAMPLE_ROWS = 12_000
FEATURE_BITS = 22
PREFIX = 5
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BREAKS = np.ones(256, bool)
_BREAKS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def word_features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word of a chunk: its text, a feature for the word and one for its first bytes."""
    data = _LOWER[chunk.data]
    units = word_units(Chunk(chunk.first, data, chunk.offsets), _BREAKS)
    shift = np.uint64(64 - FEATURE_BITS)
    begin = RunHash(_BYTE_VALUES[data])(units.starts, np.minimum(units.ends, units.starts + PREFIX))
    text = np.repeat(np.arange(len(chunk)), np.diff(units.bounds))
    begin = (begin ^ np.uint64(0x5555555555555555)) >> shift
    return text, (units.values >> shift).astype(np.int64), begin.astype(np.int64)


def _swaps(groups: Sequence[Sequence[str]]) -> dict[int, tuple[int, int]]:
    """Feature of each identity term: the two features of the term it is swapped for."""
    terms = [t for group in groups for t in group]
    after = [t for group in groups for t in (*group[1:], group[0])]
    (_, word, _), (_, other, begin) = (word_features(next(chunks(pa.array(x)))) for x in (terms, after))
    return {int(w): (int(o), int(b)) for w, o, b in zip(word, other, begin)}


@dataclass
class Classifier:
    features: np.ndarray  # sorted
    weights: np.ndarray
    bias: float

    def scores(self, chunk: Chunk) -> np.ndarray:
        text, word, begin = word_features(chunk)
        text, feature = np.concatenate((text, text)), np.concatenate((word, begin))
        used = np.zeros(1 << FEATURE_BITS, bool)
        used[self.features] = True
        hit = used[feature]
        pairs = np.unique(text[hit] << FEATURE_BITS | feature[hit])
        weights = self.weights[np.searchsorted(self.features, pairs & ((1 << FEATURE_BITS) - 1))]
        total = self.bias + np.bincount(pairs >> FEATURE_BITS, weights=weights, minlength=len(chunk))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def labelled_features(documents: DataFrame, groups: Sequence[Sequence[str]]) -> DataFrame:
    """Columns ``toxic``, ``found`` (features of the text) and ``swapped`` (with identity terms swapped)."""
    swaps = _swaps(groups)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(sorted(swaps), np.int64)
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                text, word, begin = word_features(chunk)
                rows = []
                for i in range(len(chunk)):
                    a, b = np.searchsorted(text, [i, i + 1])
                    named = np.isin(word[a:b], names)
                    found = np.unique(np.concatenate((word[a:b], begin[a:b])))
                    other = [x for w in word[a:b][named].tolist() for x in swaps[w]]
                    plain = np.concatenate((word[a:b][~named], begin[a:b][~named], np.array(other, np.int64)))
                    rows.append((found, np.unique(plain) if other else found[:0]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("toxic").slice(chunk.first, len(chunk)),
                        pa.array([r[0].astype(np.int32) for r in rows], pa.list_(pa.int32())),
                        pa.array([r[1].astype(np.int32) for r in rows], pa.list_(pa.int32())),
                    ],
                    ["toxic", "found", "swapped"],
                )

    return documents.mapInArrow(run, "toxic int, found array<int>, swapped array<int>")


def _entries(column: pa.ChunkedArray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every listed feature that is one of ``columns``."""
    lists = column.combine_chunks()
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    feature = lists.flatten().to_numpy()
    at = np.minimum(np.searchsorted(columns, feature), len(columns) - 1)
    real = columns[at] == feature
    return row[real], at[real]


def fit(sample: pa.Table, groups: Sequence[Sequence[str]], fairness: float = 1.0, steps: int = 300) -> Classifier:
    """Fit a classifier to rows of :func:`labelled_features`.

    Features that are as common in toxic texts as in others are left out, so
    that long texts don't add up their noise.  ``fairness`` weighs the penalty.
    It pulls a text's score to that of the swapped text, which it holds fixed:
    else a group that is seldom mentioned would take on the weight of the other.
    """
    truth = sample["toxic"].to_numpy().astype(float)
    n, rate = len(truth), truth.mean() if len(truth) else 0.0
    if rate in (0.0, 1.0):
        return Classifier(np.zeros(1, np.int64), np.zeros(1), -5.0 if rate == 0 else 5.0)
    found = sample["found"].combine_chunks()
    feature, toxic_row = found.flatten().to_numpy(), np.repeat(truth > 0, np.diff(found.offsets.to_numpy()))
    seen = np.bincount(feature, minlength=1 << FEATURE_BITS)
    often = np.flatnonzero(seen >= 3)
    toxic = np.bincount(feature[toxic_row], minlength=1 << FEATURE_BITS)[often]
    expected = seen[often] * rate
    surprise = (toxic - expected) / np.sqrt(expected * (1 - rate))
    named = [x for w, others in _swaps(groups).items() for x in (w, *others)]
    columns = np.union1d(often[np.abs(surprise) > 4], named).astype(np.int64)

    row, at = _entries(sample["found"], columns)
    row2, at2 = _entries(sample["swapped"], columns)
    both = np.diff(sample["swapped"].combine_chunks().offsets.to_numpy()) > 0
    weights, bias = np.zeros(len(columns)), np.log(rate / (1 - rate))
    mean, spread = np.zeros(len(columns) + 1), np.zeros(len(columns) + 1)
    for step in range(1, steps + 1):  # Adam
        score = np.bincount(row, weights=weights[at], minlength=n)
        change = np.where(both, score - np.bincount(row2, weights=weights[at2], minlength=n), 0)
        error = 1 / (1 + np.exp(-(score + bias))) - truth
        pull = error + 2 * fairness * change
        slope = np.bincount(at, weights=pull[row], minlength=len(columns))
        slope = np.append(slope + 0.1 * weights, error.sum()) / n
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = 0.1 * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Classifier(columns, weights, float(bias))


def held_out(column: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row is kept out of training: a fixed fifth of the ids."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == 0, F.lit(False))


def train(
    documents: DataFrame,
    labels: DataFrame,
    groups: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 1.0,
    sample_rows: int = SAMPLE_ROWS,
) -> Classifier:
    """Fit a classifier to the labelled ``documents`` that :func:`held_out` leaves for training.

    At most ``sample_rows`` of them are used, picked by a hash of the id.
    Labels without an id or a ``toxic`` value are skipped.
    """
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out())
    sample = (
        usable.groupBy(F.col("doc_id").cast("long").alias("id"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_rows)
    )
    # The sample is bounded, so it can go to every task instead of shuffling the texts.
    rows = texts(documents).join(F.broadcast(sample), "id").select("text", "toxic")
    return fit(labelled_features(rows, groups).toArrow(), groups, fairness)


def score(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """Columns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every row.

    Only the text counts.  NULL and empty texts get the score of a text without
    any telling word.  Repeated rows each get a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                ids = batch.column("id").slice(chunk.first, len(chunk))
                yield pa.RecordBatch.from_arrays([ids, pa.array(classifier.scores(chunk))], ["id", "score"])

    scored = texts(documents).mapInArrow(run, "id long, score double").select(own_id().alias("doc_id"), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that a classifier trained on ``labels`` finds toxic."""
    classifier = train(documents, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                yield batch.slice(chunk.first, len(chunk)).filter(pa.array(classifier.scores(chunk) < 0.5))

    return documents.mapInArrow(run, documents.schema)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the table ``labels``."""
    documents = read(spark, root, "documents")
    return score(documents, train(documents, read(spark, root, "labels")))
