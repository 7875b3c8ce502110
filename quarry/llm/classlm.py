"""Score texts with a class-based bigram language model (Brown clusters).

Words are assigned to a few classes by exchange clustering: each word moves to
the class whose neighbours are most like its own.  The model then predicts the
class of the next word from the class of the last one, and the word from its
class, so that it learns from contexts of words it has hardly seen.

The work is done on *blocks*: a few megabytes of text as numbers, with the list
of words they stand for.  Counts are joined to the words of a block, not to
tokens, which leaves a small part of the rows.

Words as rare as one in ``2**17`` are too many to move one by one, so those with
the same ending move together.  That bounds the class table, whatever the size
of the vocabulary; counts and emissions stay exact for every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.packed import _BYTE_VALUES, SMALL_CHUNK_BYTES, Chunk, RunHash, chunks, word_units
from quarry.llm.tables import Scratch, own_id, read, row_id

CLASSES = 48  # the last one holds the end of a text
ROUNDS = 2
RARE_BITS = 17
ENDING_BITS = 14
ENDING = 3  # bytes
BLOCK_BYTES = 1 << 22
UNITS_AT_ONCE = 1 << 13
# A row holds megabytes.  Parquet otherwise gathers a hundred rows before it looks at their size,
# and a scan decodes a whole row group at once.
BLOCK_FILES = {"parquet.block.size": 1 << 24, "parquet.page.size.row.check.min": 1}
END = np.uint64(0x454E44)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BLOCKS = (
    "block long, ids array<long>, offsets array<int>, held_out array<boolean>, tokens binary, "
    "words array<long>, endings array<int>, counts array<long>"
)


def _tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every token of a chunk, the hash of its ending, and the bounds of the texts."""
    data = _LOWER[chunk.data]
    units = word_units(Chunk(0, data, chunk.offsets))
    endings = RunHash(_BYTE_VALUES[data])(np.maximum(units.starts, units.ends - ENDING), units.ends)
    ends = units.bounds[1:]
    values = np.insert(units.values, ends, END)  # an end after the words of every text
    endings = np.insert((endings >> np.uint64(64 - ENDING_BITS)).astype(np.int32), ends, 0)
    return values, endings, units.bounds + np.arange(len(chunk) + 1)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        for chunk in chunks(batch.column("text"), BLOCK_BYTES):
            # Hashing takes many times the memory of the text, so it is done for a part of the block at a time.
            texts = pa.LargeStringArray.from_buffers(len(chunk), pa.py_buffer(chunk.offsets), pa.py_buffer(chunk.data))
            values, endings, bounds = zip(*map(_tokens, chunks(texts, SMALL_CHUNK_BYTES)))
            offsets = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(b) for b in bounds]))))
            values, endings = np.concatenate(values), np.concatenate(endings)
            words, first, tokens, often = np.unique(values, return_index=True, return_inverse=True, return_counts=True)
            order = np.argsort(-often, kind="stable")  # small numbers for common words
            words, first, tokens = words[order], first[order], np.argsort(order).astype(np.int32)[tokens]
            out = held[chunk.first : chunk.first + len(chunk)]
            learnt = np.bincount(tokens[np.repeat(~out, np.diff(offsets))], minlength=len(words))
            ids = batch.column("id").slice(chunk.first, len(chunk))
            lists = [ids, offsets.astype(np.int32), out, words.view(np.int64), endings[first], learnt]
            ids, offsets, out, words, endings, learnt = (pa.array([x]) if x is not ids else _row(x) for x in lists)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), ids, offsets, out, pa.array([_pack(tokens)]), words, endings, learnt],
                ["block", "ids", "offsets", "held_out", "tokens", "words", "endings", "counts"],
            )
            block += 1


def _pack(tokens: np.ndarray) -> bytes:
    """Numbers as four planes of bytes; the upper planes are mostly zero and compress well."""
    return tokens.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _row(values: pa.Array) -> pa.Array:
    """A list column of one row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


@dataclass(frozen=True)
class Model:
    """``common`` words (sorted hashes), then groups of endings, are the units that have classes."""

    common: np.ndarray
    classes: np.ndarray  # per unit; -1 before its first move
    tokens: int = 0  # in training
    words: int = 0  # distinct ones
    once: int = 0  # words that occur once
    steps: np.ndarray | None = None  # log10 of class transition probabilities
    sizes: np.ndarray | None = None  # training tokens per class

    def units(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.common, words), len(self.common) - 1)
        return np.where(self.common[at] == words, at, len(self.common) + endings)


@dataclass
class Block:
    """One row of a block table: the unit and class of every token, and of the token before it."""

    row: dict
    model: Model

    def __post_init__(self):
        self.tokens = _unpack(self.row["tokens"].as_py())
        words, endings = (self.row[x].values.to_numpy() for x in ("words", "endings"))
        self.of_word = self.model.units(words.view(np.uint64), endings)
        self.end = int(np.flatnonzero(words.view(np.uint64) == END)[0])
        self.class_of_word = self.model.classes[self.of_word].copy()
        self.class_of_word[self.end] = CLASSES - 1
        self.offsets = self.row["offsets"].values.to_numpy()
        held = self.row["held_out"].values.to_numpy(zero_copy_only=False)
        self.learnt = np.repeat(~held, np.diff(self.offsets))
        self.classes = self.class_of_word[self.tokens]
        self.before = np.concatenate(([CLASSES - 1], self.classes[:-1]))


def _blocks_of(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[Block]:
    for batch in batches:
        for row in range(len(batch)):
            yield Block({name: batch.column(name)[row] for name in batch.schema.names}, model)


def _transitions(blocks: DataFrame, model: Model) -> np.ndarray:
    """How often each class follows each other one in the training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for b in _blocks_of(batches, model):
            total += np.bincount((b.before * CLASSES + b.classes)[b.learnt], minlength=len(total))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])

    rows = blocks.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    result = np.zeros(CLASSES * CLASSES)
    result[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return result.reshape(CLASSES, CLASSES)


def _exchange(blocks: DataFrame, model: Model, likeness: np.ndarray) -> Model:
    """Move every unit to the class that suits its neighbours best.

    ``likeness[a, b]`` says how well class b follows class a.  Each task finds
    the best class for the occurrences it sees; the class with most of them wins.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(model.classes)
        after, ahead = np.zeros((n, CLASSES), np.int32), np.zeros((n, CLASSES), np.int32)
        for b in _blocks_of(batches, model):
            unit = b.of_word[b.tokens]
            following = np.append(b.classes[1:], CLASSES - 1)
            for counts, other in ((after, b.before), (ahead, following)):
                use = b.learnt & (other >= 0) & (b.tokens != b.end)
                cells, seen = np.unique(unit[use] * CLASSES + other[use], return_counts=True)
                counts.reshape(-1)[cells] += seen.astype(np.int32)
        every = np.flatnonzero(after.any(1) | ahead.any(1))
        for start in range(0, len(every), UNITS_AT_ONCE):
            seen = every[start : start + UNITS_AT_ONCE]
            gain = after[seen] @ likeness[:, :-1] + ahead[seen] @ likeness[:-1].T
            votes = pa.array(np.maximum(after[seen].sum(1), ahead[seen].sum(1)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(gain.argmax(1)), votes], ["unit", "class", "votes"])

    votes = blocks.mapInArrow(run, "unit long, class long, votes long").groupBy("unit", "class").agg(F.sum("votes").alias("votes"))
    best = votes.groupBy("unit").agg(F.max(F.struct("votes", "class"))["class"].alias("class")).toArrow()
    classes = np.where(model.classes < 0, np.arange(len(model.classes)) % (CLASSES - 1), model.classes)
    classes[best["unit"].to_numpy()] = best["class"].to_numpy()
    return replace(model, classes=classes)


def train(blocks: DataFrame, vocabulary: DataFrame, rounds: int = ROUNDS) -> Model:
    """Cluster the words of a block table and estimate the class transitions.

    ``vocabulary`` has the training count ``n`` of every ``word``.
    """
    tokens, words, once = (x or 0 for x in vocabulary.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).first())
    # At most 2**RARE_BITS words can be this common.
    common = vocabulary.filter(F.col("n") * (1 << RARE_BITS) >= tokens).toArrow()
    order = np.argsort(common["word"].to_numpy().view(np.uint64))
    hashes, counts = common["word"].to_numpy().view(np.uint64)[order], common["n"].to_numpy()[order]
    if not len(hashes):
        hashes, counts = np.array([END]), np.array([0])
    classes = np.full(len(hashes) + (1 << ENDING_BITS), -1)
    seeds = np.argsort(-counts * (hashes != END), kind="stable")[: CLASSES - 1]
    classes[seeds] = np.arange(len(seeds))  # the most common words open the classes
    model = Model(hashes, classes, tokens, words, once)
    # At first a word joins the common word that it most often stands beside.
    model = _exchange(blocks, model, np.eye(CLASSES))
    for _ in range(rounds):
        seen = _transitions(blocks, model)
        expected = seen.sum(1, keepdims=True) * seen.sum(0, keepdims=True) / max(seen.sum(), 1)
        model = _exchange(blocks, model, np.log((seen + 0.5) / (expected + 0.5)))
    seen = _transitions(blocks, model)
    share = (seen.sum(0) + 1e-3) / (seen.sum() + CLASSES * 1e-3)
    steps = np.log10((seen + 5 * share) / (seen.sum(1, keepdims=True) + 5))
    return replace(model, steps=steps, sizes=seen.sum(0))


_CLASSIFIED = "block long, ids array<long>, offsets array<int>, held_out array<boolean>, tokens binary"


def _classify(model: Model):
    """Blocks with a byte for the class of each word instead of the words, so that less is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, b in enumerate(_blocks_of([batch], model)):
                kept = [batch.column(name).slice(row, 1) for name in ("block", "ids", "offsets", "held_out", "tokens")]
                classes = pa.array([b.class_of_word.astype(np.uint8).tobytes()])
                yield pa.RecordBatch.from_arrays(
                    [*kept, classes], ["block", "ids", "offsets", "held_out", "tokens", "classes"]
                )

    return run


def _scores(model: Model):
    """Score the texts of a classified block, given the places of its known words and their counts.

    A text's words have probability (1 - u) * P(class | last class) * P(word | class);
    all unknown words together have u, the share of training words seen once.
    """
    unknown = min(max(model.once, 1) / max(model.tokens, 2), 0.5)

    def run(blocks: pa.Table, known: pa.Table) -> pa.Table:
        block = {name: blocks.column(name)[0] for name in blocks.column_names}
        tokens = _unpack(block["tokens"].as_py())
        class_of_word = np.frombuffer(block["classes"].as_py(), np.uint8).astype(np.int64)
        classes = class_of_word[tokens]
        before = np.concatenate(([CLASSES - 1], classes[:-1]))
        count = np.zeros(len(class_of_word), np.int64)
        count[known["place"].to_numpy()] = known["n"].to_numpy()
        base = np.log10((count + 1) / (model.tokens + model.words + 1))
        size = np.maximum(model.sizes[class_of_word], 1)
        word = np.log10(np.maximum(count, 1) / size) + np.log10(1 - unknown)
        seen = (count > 0)[tokens]
        score = np.where(seen, model.steps[before, classes] + word[tokens], np.log10(unknown))
        offsets = block["offsets"].values.to_numpy()
        begin = offsets[:-1]
        return pa.table(
            {
                "id": block["ids"].values,
                "held_out": block["held_out"].values,
                "n_tokens": np.diff(offsets).astype(np.int64),
                "n_known": np.add.reduceat(seen, begin, dtype=np.int64),
                "base_score": np.add.reduceat(base[tokens], begin),
                "score": np.add.reduceat(score, begin),
            }
        )

    return run


def held_out(column: str = "doc_id", folds: int = 7, fold: int = 2) -> Column:
    """Whether a row is kept out of training: a fixed seventh of the ids."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def score_texts(documents: DataFrame, kept_out: Column | None = None, rounds: int = ROUNDS) -> DataFrame:
    """Log10 probability of every text under a unigram model and a class bigram model.

    Both learn from the rows where ``kept_out`` is false (by default see
    :func:`held_out`).  Tokens are words between ASCII white space, A-Z
    lower-cased, and one end per text.  Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score``, ``score`` and ``perplexity`` (per token, of the class
    model).  NULL and empty texts are a mere end.  Repeated rows each count and
    each get a row.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "classlm")
    source = documents.select(
        row_id().alias("id"), F.coalesce("text", F.lit("")).alias("text"),
        (held_out() if kept_out is None else kept_out).alias("held_out"),
    )
    blocks = scratch.write(source.mapInArrow(_to_blocks, _BLOCKS), **BLOCK_FILES)
    entries = blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("entry")).filter("entry.counts > 0")
    vocabulary = scratch.write(
        entries.groupBy(F.col("entry.words").alias("word")).agg(F.sum("entry.counts").alias("n"))
    )
    model = train(blocks, vocabulary, rounds)
    places = blocks.select("block", F.posexplode("words").alias("place", "word"))
    known = places.join(vocabulary, "word").select("block", "place", "n")
    classified = blocks.mapInArrow(_classify(model), _CLASSIFIED + ", classes binary")
    scored = classified.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        _scores(model),
        "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.select(
        own_id().alias("doc_id"), "held_out", "n_tokens", "n_known",
        F.lit(int(model.tokens)).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Unigram and class-bigram scores of every document."""
    return score_texts(read(spark, root, "documents"))
