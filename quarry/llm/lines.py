"""Remove runs of lines that repeat earlier ones, by winnowing line hashes.

Of every ``min_lines`` lines in a row, the one with the smallest hash is a
fingerprint.  Two equal runs of that length select the same line, so joining
equal fingerprints meets every repeated run.  Around each meeting the runs are
extended to both sides as far as the texts agree, and the later one is deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.packed import Units, chunks, leftmost_minima, line_units
from quarry.llm.repeats import Repeats, covered, repeated_spans, with_spans
from quarry.llm.tables import Scratch, read, records

MIN_LINES = 1


def fingerprints(units: Units, starts: np.ndarray, length: int) -> np.ndarray:
    """The line with the smallest hash of each window of ``length`` lines."""
    return leftmost_minima(units.values, length)[starts]


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts_of = batch.column("text")
        for chunk in chunks(texts_of):
            units = line_units(chunk)
            gone = covered(batch.column("spans"), chunk, units.bounds)
            removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[units.bounds])
            kept = texts_of.slice(chunk.first, len(chunk)).to_pylist()
            for i in np.flatnonzero(removed):
                data = chunk.data[chunk.offsets[i] : chunk.offsets[i + 1]].tobytes()
                drop = set((units.starts[units.bounds[i] : units.bounds[i + 1]] - chunk.offsets[i])[
                    gone[units.bounds[i] : units.bounds[i + 1]]
                ].tolist())
                left, at = [], 0
                for line in data.split(b"\n"):
                    if at not in drop:
                        left.append(line)
                    at += len(line) + 1
                kept[i] = b"\n".join(left).decode()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("record").slice(chunk.first, len(chunk)),
                    pa.array(kept, pa.string()),
                    pa.array(np.diff(units.bounds)),
                    pa.array(removed),
                ],
                ["record", "text", "n_lines", "n_removed"],
            )


def remove_repeated_lines(documents: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Delete every line inside a run of ``min_lines`` lines that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or higher up in the
    same one; the first run always stays.  Runs are judged on the input texts.
    Blank lines are skipped when runs are compared, and kept.  Returns every row
    with its columns, ``text`` without the deleted lines, plus ``n_lines`` and
    ``n_removed`` (a column of the input with such a name is replaced).  NULL
    texts stay NULL; a text whose lines all repeat earlier ones becomes ''.  A
    NULL id counts as the largest.
    """
    spec = Repeats(min_lines, 1, line_units, fingerprints, "earlier")
    scratch = Scratch(documents.sparkSession, "lines")
    rows = records(documents, scratch).withColumn("text", F.col("record.text"))
    spans = repeated_spans(rows.select("row", "id", "text"), spec, scratch)
    kind = rows.schema["record"].dataType.simpleString()
    kept = (
        with_spans(rows, spans)
        .select("record", "text", "spans")
        .mapInArrow(_without_repeats, f"record {kind}, text string, n_lines long, n_removed long")
    )
    new = ("text", "n_lines", "n_removed")
    own = [c if c == "text" else F.col("record").getField(c).alias(c) for c in documents.columns if c not in new[1:]]
    return kept.select(*own, *new[1:])


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that stand in an earlier place too."""
    return remove_repeated_lines(read(spark, root, "documents"))
