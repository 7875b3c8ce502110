"""Group near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles.  Texts are linked when their fingerprints differ in few bits.

Ordinary bit sampling misses some close pairs.  Here every bit gets a code word
and every table keeps the bits whose code word has odd overlap with the table's
number.  With radius r, code words have r + 1 bits, so any r differing bits
leave at least one of the 2**(r + 1) - 1 tables in which none of them is kept:
each close pair meets in some table.

Fingerprints that meet others are linked without comparing pairs: two of them
differ in at most two bits exactly if some value is within one bit of both, and
at most 65 fingerprints are within one bit of a value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.packed import Chunk, chunks, word_units
from quarry.llm.substrings import join_units
from quarry.llm.tables import Scratch, own_id, read, records, texts

BITS = 64
SHINGLE = 3
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any ``radius`` bits are all outside at least one of them."""
    words = (1 << (radius + 1)) - 1
    return [
        sum(1 << bit for bit in range(BITS) if ((bit % words + 1) & table).bit_count() % 2)
        for table in range(1, words + 1)
    ]


def chunk_fingerprints(chunk: Chunk, shingle: int) -> np.ndarray:
    """The fingerprint of every text of a chunk, as unsigned 64-bit numbers."""
    chunk = Chunk(chunk.first, _LOWER[chunk.data], chunk.offsets)
    units = word_units(chunk)
    data, offsets = join_units(chunk, units, np.ones(len(units.starts), bool))
    words = word_units(Chunk(0, data, offsets))
    sizes = np.diff(words.bounds)
    text = np.repeat(np.arange(len(chunk)), sizes)
    place = np.arange(len(text)) - words.bounds[text]
    first = np.flatnonzero(place <= np.maximum(sizes[text] - shingle, 0))
    last = np.minimum(first + shingle, words.bounds[text[first] + 1]) - 1
    view, digest = memoryview(data), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(view[a:b], 42) for a, b in zip(words.starts[first].tolist(), words.ends[last].tolist())),
        np.uint64,
        len(first),
    )
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    result = np.zeros(len(chunk), np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        begin = np.searchsorted(text[first], full)
        votes = np.add.reduceat(bits, begin, axis=0, dtype=np.int32)
        shingles = np.diff(np.append(begin, len(first)))
        result[full] = np.packbits(2 * votes > shingles[:, None], axis=1).view(">u8").ravel()
    return result


def fingerprints(source: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Columns ``row``, ``id`` and ``fingerprint`` (a long with the 64 bits) of a table with ``row``, ``id`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                values = pa.array(chunk_fingerprints(chunk, shingle).view(np.int64))
                rows, ids = (batch.column(x).slice(chunk.first, len(chunk)) for x in ("row", "id"))
                yield pa.RecordBatch.from_arrays([rows, ids, values], ["row", "id", "fingerprint"])

    return source.select("row", "id", "text").mapInArrow(run, "row long, id long, fingerprint long")


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _close_links(nodes: DataFrame, masks: list[int]) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``nodes`` whose fingerprints differ in at most two bits."""
    tables = F.array(
        *(
            F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(_signed(mask)).alias("kept"))
            for i, mask in enumerate(masks)
        )
    )
    entries = nodes.select("*", F.explode(tables).alias("entry")).select("fingerprint", "node", "entry.*")
    met = entries.groupBy("table", "kept").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    candidates = entries.join(met, ["table", "kept"]).select("fingerprint", "node").distinct()
    near = F.array(F.col("fingerprint"), *(F.col("fingerprint").bitwiseXOR(_signed(1 << i)) for i in range(BITS)))
    around = candidates.select("node", F.explode(near).alias("value"))
    groups = around.groupBy("value").agg(F.collect_set("node").alias("members")).filter("size(members) > 1")
    return groups.select(F.explode("members").alias("a"), F.array_min("members").alias("b")).filter("a > b")


def _groups(marks: DataFrame, scratch: Scratch) -> DataFrame:
    """Per ``fingerprint`` of ``marks`` its ``node`` and that of its ``component``.

    A node is the ``id`` and ``row`` of the first text with a fingerprint, so
    different texts without an id stay apart; the smallest stands for a component.
    """
    first = F.struct(F.min("id").alias("id"), F.min_by("row", "id").alias("row"))
    nodes = scratch.write(marks.groupBy("fingerprint").agg(first.alias("node")))
    groups = components(_close_links(nodes, covering_masks(2)), scratch)
    return nodes.join(groups, "node", "left").select(
        "fingerprint", "node", F.coalesce("component", "node").alias("component")
    )


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Columns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Texts link when their fingerprints differ in two bits or fewer;
    ``component_id`` is the smallest ``doc_id`` reachable over links.  A-Z are
    lower-cased and words split at ASCII white space; a text of fewer words
    than a shingle is one shingle; one without words (NULL too) has the
    fingerprint zero and links like any other.  Repeated rows each get a row.
    A NULL id counts as the largest and is NULL in the result.
    """
    scratch = Scratch(documents.sparkSession, "simhash")
    source = texts(documents).withColumn("row", F.monotonically_increasing_id())
    marks = scratch.write(fingerprints(source, shingle))
    return marks.join(_groups(marks, scratch), "fingerprint").select(
        own_id().alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        own_id("component.id").alias("component_id"),
    )


def one_of_each(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``documents`` with one document of every group of near duplicates, that with the smallest id."""
    scratch = Scratch(documents.sparkSession, "simhash")
    rows = records(documents, scratch)
    source = rows.select("row", "id", F.coalesce("record.text", F.lit("")).alias("text"))
    marks = scratch.write(fingerprints(source, shingle))
    kept = _groups(marks, scratch).filter("component = node").select("node.row")
    return rows.join(kept, "row", "left_semi").select("record.*")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, root, "documents"))
