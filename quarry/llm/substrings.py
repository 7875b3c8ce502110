"""Remove word passages that repeat one of an earlier document, found by recompression.

Recompression rewrites a word sequence in rounds.  Each round names every run
of one symbol, then every pair of a left-hand and a right-hand symbol, where a
hash of the symbol decides its side.  Names are hashes of what they stand for,
so they are the same in every document and on every executor, without a shared
dictionary.  Whether two neighbours merge depends on those two alone, so the
inside of a repeated passage is rewritten alike wherever it stands; only
symbols near its edges can differ.  :func:`symbols` keeps, for each border
between symbols, the words that decided it.

Among the symbols that a window's own words decide, the one with the smallest
name anchors it.  :mod:`quarry.llm.repeats` joins equal anchors across all
documents, verifies the passages around them and returns every repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.packed import Chunk, Units, chunks, leftmost_minima, mix, word_units
from quarry.llm.repeats import Repeats, covered, repeated_spans, with_spans
from quarry.llm.tables import Scratch, numbered, own_id, read, texts

ROUNDS = 2
#: An anchor is the smallest name among so many symbols in a row.
BLOCK = 10
_PAIR, _RUN = np.uint64(0x9FB21C651E98DF25), np.uint64(0xC2B2AE3D27D4EB4F)


def _merged(names, start, low, high, edge, join, rename):
    """Drop the borders in ``join``; each border's context grows by a symbol on both sides."""
    keep = np.flatnonzero(~join)
    low = np.where(edge, start - 1, np.concatenate((low[:1] - 1, low[:-1])))[keep]
    high = np.where(edge, start + 1, np.concatenate((high[1:], high[-1:] + 1)))[keep]
    return rename(names, keep[:-1], np.diff(keep)), start[keep], low, high, edge[keep]


def _name_run(names, first, size):
    return np.where(size > 1, mix(names[first] * _RUN + size.astype(np.uint64)), names[first])


def _name_pair(names, first, size):
    second = np.minimum(first + 1, len(names) - 1)
    return np.where(size > 1, mix(mix(names[first] * _PAIR) + names[second]), names[first])


def symbols(units: Units, rounds: int = ROUNDS):
    """Names of the symbols after ``rounds`` rounds, and for each border its place and the
    range of words, ``low`` to ``high``, that decided it.  Borders of texts are never dropped."""
    names = units.values
    start = np.arange(len(names) + 1)
    low, high = start, start
    edge = np.zeros(len(start), bool)
    edge[units.bounds] = True
    state = names, start, low, high, edge
    for level in range(rounds):
        names, edge = state[0], state[4]
        join = np.zeros(len(edge), bool)
        join[1:-1] = (names[1:] == names[:-1]) & ~edge[1:-1]
        state = _merged(*state, join, _name_run)
        names, edge = state[0], state[4]
        right = (mix(names + np.uint64(level + 1)) >> np.uint64(40)) & np.uint64(1) == 1
        join = np.zeros(len(edge), bool)
        join[1:-1] = ~right[:-1] & right[1:] & ~edge[1:-1]
        state = _merged(*state, join, _name_pair)
    return state[:4]


def symbol_anchors(units: Units, starts: np.ndarray, length: int) -> np.ndarray:
    """The start of the smallest-named symbol among the first ``BLOCK`` that each window decides."""
    names, start, low, high = symbols(units)
    first = np.searchsorted(low, starts)
    last = first + BLOCK
    known = last < len(start)
    known &= high[np.minimum(last, len(start) - 1)] <= starts + length
    smallest = leftmost_minima(mix(names), BLOCK)
    return np.where(known, start[smallest[np.minimum(first, len(names) - 1)]], -1)


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            units = word_units(chunk)
            gone = covered(batch.column("spans"), chunk, units.bounds)
            kept, sizes = join_units(chunk, units, ~gone)
            removed = np.concatenate(([0], np.cumsum(gone)))[units.bounds]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(chunk.first, len(chunk)),
                    pa.array(np.diff(units.bounds)),
                    pa.array(np.diff(removed)),
                    pa.StringArray.from_buffers(
                        len(chunk), pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(kept)
                    ),
                ],
                ["id", "n_words", "n_removed", "kept"],
            )


def join_units(chunk: Chunk, units: Units, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of every text joined by single spaces: bytes and their offsets."""
    text = np.repeat(np.arange(len(chunk)), np.diff(units.bounds))[keep]
    starts, ends = units.starts[keep], units.ends[keep]
    size = len(chunk.data) + 1
    mask = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)) > 0
    more = np.zeros(len(text), bool)  # another kept word of the same text follows
    more[:-1] = text[1:] == text[:-1]
    gaps = ends[more]
    data = np.append(chunk.data, np.uint8(0))
    data[gaps] = 0x20
    mask[gaps] = True
    sizes = np.concatenate(([0], np.cumsum(mask)))[chunk.offsets]
    return data[mask], sizes


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Drop every word inside a run of ``window`` words that also starts in a document with a smaller id.

    Runs are judged on the input texts.  Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the words left over joined by single spaces.
    Words are separated by ASCII white space and compared byte for byte.  A
    NULL or empty text has no words; a text shorter than the window loses none.
    A NULL id counts as the largest.  Rows that share an id are not
    earlier than each other.  Other columns are ignored.
    """
    spec = Repeats(window, max(1, window * 2 // 5), word_units, symbol_anchors, "earlier text")
    scratch = Scratch(documents.sparkSession, "passages")
    source = numbered(texts(documents), scratch)
    spans = repeated_spans(source, spec, scratch)
    kept = with_spans(source, spans).mapInArrow(_kept_words, "id long, n_words long, n_removed long, kept string")
    return kept.select(own_id().alias("doc_id"), "n_words", "n_removed", "kept")


def passage_digests(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds, as digests."""
    kept = remove_repeated_passages(read(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
