"""Remove every long byte string that occurs more than once, with a family of suffix indexes.

An index of a batch of documents is a sparse suffix array: the suffixes that
start at sampled positions, in an order that puts equal long prefixes side by
side.  The sample is the smallest hashed 8-byte string of each stretch of text,
so two equal strings are sampled at the same places.  A full suffix array would
hold several bytes for each byte of text; this holds one row per fifty.

The family is kept in levels, as in a log-structured store.  A new batch is
sorted and merge-joined with each level, which finds the long matches between
old and new texts.  Then it becomes the lowest level, and levels of equal size
are merged, so a suffix is rewritten only about log(batches) times.

:mod:`quarry.llm.repeats` extends the matches to their exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.packed import SMALL_CHUNK_BYTES, RunHash, Units, byte_units, chunks, leftmost_minima
from quarry.llm.repeats import Repeats, covered, repeated_spans, with_spans
from quarry.llm.tables import Scratch, numbered, own_id, read, texts

GRAM = 8
BATCHES = 4


def sampled_suffixes(units: Units, starts: np.ndarray, length: int) -> np.ndarray:
    """For each window, the position of the smallest 8-byte string in its first quarter."""
    n = len(units.values)
    order = np.full(n, np.iinfo(np.uint64).max)
    at = np.arange(max(0, n - GRAM + 1))
    order[: len(at)] = RunHash(units.values)(at, at + GRAM)
    return leftmost_minima(order, length // 4)[starts]


class SuffixIndexes:
    """Suffix indexes in levels; level k holds 2**k batches.  Tables have ``key`` (a suffix's
    first bytes, three quarters of a window, hashed) and ``places``, how many positions start so."""

    def __init__(self, scratch: Scratch):
        self.scratch = scratch
        self.levels: dict[int, DataFrame] = {}
        self.matches: list[DataFrame] = []

    def add(self, suffixes: DataFrame) -> None:
        """Index a batch (column ``key``) and record its matches with itself and with all levels."""
        batch = self._sorted(suffixes.withColumn("places", F.lit(1).cast("long")))
        found = batch.filter("places > 1").select("key")
        for level in self.levels.values():
            found = found.unionByName(batch.join(level.select("key"), "key").select("key"))
        self.matches.append(self.scratch.write(found))
        size = 0
        while size in self.levels:
            old = self.levels.pop(size)
            merged = self._sorted(old.unionByName(batch))
            self.scratch.drop(old, batch)
            batch, size = merged, size + 1
        self.levels[size] = batch

    def _sorted(self, suffixes: DataFrame) -> DataFrame:
        counted = suffixes.groupBy("key").agg(F.sum("places").alias("places"))
        return self.scratch.write(counted.sortWithinPartitions("key"))

    def repeated(self) -> DataFrame:
        """The distinct keys of all matches so far."""
        found = self.matches[0]
        for more in self.matches[1:]:
            found = found.unionByName(more)
        return found.distinct()

    def close(self) -> None:
        """Delete the indexes."""
        self.scratch.drop(*self.levels.values(), *self.matches)
        self.levels, self.matches = {}, []


def _running(flags: np.ndarray) -> np.ndarray:
    """How many of the flags before each position are set."""
    return np.concatenate(([0], np.cumsum(flags)))


def _kept_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text"), SMALL_CHUNK_BYTES):
            gone = covered(batch.column("spans"), chunk, chunk.offsets)
            before = np.concatenate(([False], gone[:-1]))  # is the byte before gone, in the same text?
            before[chunk.offsets[chunk.offsets < len(gone)]] = False
            ends = _running(~gone)[chunk.offsets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(chunk.first, len(chunk)),
                    pa.array(np.diff(chunk.offsets)),
                    pa.array(np.diff(_running(gone)[chunk.offsets])),
                    pa.array(np.diff(_running(gone & ~before)[chunk.offsets])),
                    pa.BinaryArray.from_buffers(
                        pa.binary(),
                        len(chunk),
                        [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(chunk.data[~gone])],
                    ),
                ],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def remove_repeated_strings(documents: DataFrame, window: int = 400, batches: int = BATCHES) -> DataFrame:
    """Drop every byte inside a string of ``window`` bytes that also starts anywhere else.

    All copies go, the first one too; a place in the same text counts, and
    copies may overlap.  Strings are judged on the input texts and never span
    two of them.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (runs of removed bytes) and ``kept``, the bytes left over (binary, since a
    cut may fall inside a character).  NULL is an empty text.  Repeated rows
    count as copies of each other.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "suffixes")
    indexes = SuffixIndexes(scratch)

    def repeated_keys(suffixes: DataFrame) -> DataFrame:
        for i in range(batches):
            indexes.add(suffixes.filter(F.pmod(F.xxhash64("row"), F.lit(batches)) == i).select("key"))
        found = scratch.write(indexes.repeated().withColumn("first_place", F.lit(0).cast("long")))
        indexes.close()
        return found

    spec = Repeats(window, window - window // 4 + 1, byte_units, sampled_suffixes, "elsewhere", SMALL_CHUNK_BYTES)
    source = numbered(texts(documents), scratch)
    spans = repeated_spans(source, spec, scratch, repeated_keys)
    kept = with_spans(source, spans).mapInArrow(
        _kept_bytes, "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return kept.select(own_id().alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def string_digests(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice, as digests."""
    kept = remove_repeated_strings(read(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
