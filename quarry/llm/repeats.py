"""Find the parts of texts covered by long runs of units that occur elsewhere too.

A *window* is a run of ``length`` consecutive units (words, lines or bytes) of
one text.  The result is exact: every unit inside a window that also starts at
another accepted place is found, however the repeats overlap.

Comparing a hash per window would shuffle a row per unit.  Instead, each window
is given an *anchor*: a unit inside it that only the window's own content
decides, so that equal windows have anchors at the same offset.  Neighbouring
windows mostly share one, so there are few anchors.

1. One row per anchor: the hash of ``key_length`` units from the anchor on
   (inside all of its windows), and the hash of its first window.
2. Only anchors whose key occurs elsewhere can have repeated windows.
3. If the first windows of two anchors in a row are repeated, they cover all
   between, and nothing more need be compared.  That settles the inside of
   long repeats.
4. At the edges of repeats, every window of the anchor is hashed and compared,
   in all texts that hold the anchor's key; of many copies, one is enough.

Rows per step follow the number of units, whatever the size of a group of
copies: groups are reduced to their first place and joined, never paired.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.packed import CHUNK_BYTES, Chunk, RunHash, Units, chunks, window_starts
from quarry.llm.tables import Scratch, texts

_ANCHORS = "row long, id long, start int, n int, key long, first long"
_WINDOWS = "row long, id long, start int, hash long"
#: An array of these comes with each text: units from ``start`` up to ``stop``.
SPANS = "array<struct<start:int,stop:int>>"


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat.

    ``anchors(units, starts, length)`` gives the anchor of every window start,
    or -1 where the content decides none; such windows are compared directly.
    An anchor must leave ``key_length`` units of the window from itself on,
    else the window is compared directly too.

    ``where`` is the place at which a window must also start to count:
    ``"earlier text"`` (a smaller id), ``"earlier"`` (a smaller id, or before
    it in the same text) or ``"elsewhere"`` (any other place).
    """

    length: int
    key_length: int
    units: Callable[[Chunk], Units]
    anchors: Callable[[Units, np.ndarray, int], np.ndarray]
    where: str
    chunk_bytes: int = CHUNK_BYTES


def _local(units: Units, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each unit position, and the position within it."""
    text = np.searchsorted(units.bounds, at, side="right") - 1
    return text, at - units.bounds[text]


def _anchor_rows(spec: Repeats):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("row", "id"))
            for chunk in chunks(batch.column("text"), spec.chunk_bytes):
                units = spec.units(chunk)
                starts = window_starts(units.bounds, spec.length)
                if not len(starts):
                    continue
                anchors = spec.anchors(units, starts, spec.length)
                direct = (anchors < 0) | (anchors + spec.key_length > starts + spec.length)
                new = direct.copy()
                new[0] = True
                new[1:] |= (anchors[1:] != anchors[:-1]) | direct[:-1] | (starts[1:] != starts[:-1] + 1)
                new = np.flatnonzero(new)
                first, hashes = starts[new], RunHash(units.values)
                window = hashes(first, first + spec.length)
                at = np.where(direct[new], 0, anchors[new])
                key = np.where(direct[new], window, hashes(at, at + spec.key_length))
                text, start = _local(units, first)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(rows[chunk.first + text]),
                        pa.array(ids[chunk.first + text]),
                        pa.array(start.astype(np.int32)),
                        pa.array(np.diff(np.append(new, len(starts))).astype(np.int32)),
                        pa.array(key.view(np.int64)),
                        pa.array(window.view(np.int64)),
                    ],
                    ["row", "id", "start", "n", "key", "first"],
                )

    return run


def _window_rows(spec: Repeats):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("row", "id"))
            ranges = batch.column("ranges")
            sizes = np.diff(ranges.offsets.to_numpy())
            flat = ranges.flatten()
            begin, count = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            text_of = np.repeat(np.arange(len(batch)), sizes)
            for chunk in chunks(batch.column("text"), spec.chunk_bytes):
                units = spec.units(chunk)
                lo, hi = np.searchsorted(text_of, [chunk.first, chunk.first + len(chunk)])
                base = units.bounds[text_of[lo:hi] - chunk.first] + begin[lo:hi]
                n = count[lo:hi]
                at = np.repeat(base - (np.cumsum(n) - n), n) + np.arange(n.sum())
                text, start = _local(units, at)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(rows[chunk.first + text]),
                        pa.array(ids[chunk.first + text]),
                        pa.array(start.astype(np.int32)),
                        pa.array(RunHash(units.values)(at, at + spec.length).view(np.int64)),
                    ],
                    ["row", "id", "start", "hash"],
                )

    return run


def _place(where: str) -> Column:
    return F.struct("id", "start") if where == "earlier" else F.col("id")


def _repeated(rows: DataFrame, key: str, where: str) -> DataFrame:
    """The values of ``key`` at more than one accepted place, with the first place."""
    groups = rows.groupBy(key).agg(
        F.min(_place(where)).alias("first_place"), F.max(F.col("id")).alias("last_id"), F.count("*").alias("places")
    )
    several = F.col("first_place") < F.col("last_id") if where == "earlier text" else F.col("places") > 1
    return groups.filter(several).select(key, "first_place")


def _is_repeat(where: str) -> Column:
    return F.lit(True) if where == "elsewhere" else F.col("first_place") < _place(where)


def repeated_spans(
    documents: DataFrame,
    spec: Repeats,
    scratch: Scratch,
    repeated_keys: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Columns ``row`` and ``spans`` (see :data:`SPANS`) of the texts that have repeats.

    ``documents`` has ``id`` and ``text`` (see :func:`quarry.llm.tables.texts`) and
    ``row`` (see :func:`quarry.llm.tables.numbered`).  Ids only order the texts.
    ``repeated_keys`` may replace the search for anchor keys at several places;
    it gets the anchor table and returns ``key`` and ``first_place`` as a table written to ``scratch``.
    """
    where, length = spec.where, spec.length
    anchors = scratch.write(documents.mapInArrow(_anchor_rows(spec), _ANCHORS))
    # Written tables, so that a join with a key that very many rows have can be split.
    keys = repeated_keys(anchors) if repeated_keys else scratch.write(_repeated(anchors, "key", where))
    shared = scratch.write(
        anchors.join(keys, "key").withColumn("open", _is_repeat(where)).drop("first_place")
    )
    scratch.drop(anchors, keys)

    firsts = scratch.write(_repeated(shared, "first", where))
    following = Window.partitionBy("row").orderBy("start")
    adjacent = F.coalesce(F.lead("start").over(following) == F.col("start") + F.col("n"), F.lit(False))
    settled = (
        shared.join(firsts, "first", "left")
        .withColumn("hit", F.col("first_place").isNotNull() & F.coalesce(_is_repeat(where), F.lit(False)))
        .withColumn("next", F.when(adjacent, F.lead("first").over(following)))
        .withColumn("joined", F.col("hit") & adjacent & F.coalesce(F.lead("hit").over(following), F.lit(False)))
        .withColumn("unsure", F.col("open") & ~F.col("joined") & ((F.col("n") > 1) | ~F.col("hit")))
        .select("row", "id", "start", "n", "key", "first", "next", "hit", "joined", "unsure")
    )
    settled = scratch.write(settled)
    scratch.drop(shared, firsts)

    unsure = scratch.write(settled.filter("unsure").select("key").distinct())
    # The first windows of an anchor and the next one fix all between, so one of many copies can stand for them.
    alike = F.when(F.col("next").isNull(), F.struct("row", "start"))
    answers = (
        settled.filter("not unsure")
        .join(unsure, "key", "left_semi")
        .groupBy("first", "next", "n", alike.alias("alike"))
        .agg(F.min(F.struct("id", "start", "row")).alias("copy"))
        .select("copy.row", "copy.start", "n")
    )
    ranges = settled.filter("unsure").select("row", "start", "n").unionByName(answers)
    ranges = ranges.groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))
    windows = scratch.write(
        documents.join(ranges, "row").select("row", "id", "text", "ranges").mapInArrow(_window_rows(spec), _WINDOWS)
    )
    hashes = scratch.write(_repeated(windows, "hash", where))
    edges = windows.join(hashes, "hash").filter(_is_repeat(where))

    end = F.col("start") + length
    spans = settled.filter("hit").select(
        "row", "start", F.when(F.col("joined"), end + F.col("n")).otherwise(end).alias("stop")
    )
    spans = spans.unionByName(edges.select("row", "start", end.alias("stop")))
    result = scratch.write(
        spans.groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    scratch.drop(settled, unsure, windows, hashes)
    return result


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Every row of ``documents`` (with ``row``) and its ``spans``, NULL where it has no repeats."""
    return documents.join(spans, "row", "left")


def covered(spans: pa.Array, chunk: Chunk, bounds: np.ndarray) -> np.ndarray:
    """For every unit of a chunk, whether one of its text's spans covers it."""
    spans = spans.slice(chunk.first, len(chunk)).fill_null([])
    sizes = np.diff(spans.offsets.to_numpy())
    flat = spans.flatten()
    start, stop = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
    base = np.repeat(bounds[:-1], sizes)
    limit = np.repeat(bounds[1:], sizes)
    depth = np.bincount(np.minimum(base + start, limit), minlength=bounds[-1] + 1).astype(np.int64)
    depth -= np.bincount(np.minimum(base + stop, limit), minlength=bounds[-1] + 1)
    return np.cumsum(depth)[:-1] > 0
