"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. *Signatures.*  Every text becomes the set of its distinct shingles.  A band
   is the smallest shingle under each of a few hash orders; texts that are
   similar enough share one of the :data:`BANDS` bands but for about one pair in fifty million.
   The smallest shingle of each of :data:`BINS` hash ranges is a further sample.
   Folded into a bitmap in which each of them flips a bit, it is an *odd
   sketch*: the bits that differ between two sketches count the samples
   that differ, most precisely for very similar texts.
2. *Centres.*  Equal sets are one node.  In every band value that several nodes
   share, all are compared with one of them, the one that shares most.  That
   takes as many comparisons as there are nodes, and links large groups of
   copies of one text.
3. *The rest.*  Where nodes of different groups still share a band value, all
   pairs of such groups are compared, block by block inside the tasks.  Only
   links leave a task, fewer than it has nodes.

Sketches only rule out pairs.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.packed import Chunk, RunHash, chunks, mix, word_units
from quarry.llm.tables import Scratch, numbered, own_id, read, texts

SHINGLE = 3
#: Texts link if ``100 * common shingles >= PERCENT * all shingles``.
PERCENT = 85
BANDS, BAND_SIZE = 24, 4
BINS = 512
SKETCH_WORDS = 16  # of 64 bits
#: A block has at most about so many nodes and so many shingles.
BLOCK, BLOCK_SHINGLES = 1000, 1_000_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_ORDERS = np.random.default_rng(11).integers(0, 1 << 63, (BANDS, BAND_SIZE), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNATURES = (
    "row long, id long, n_shingles long, total long, mixed long, samples int, bands array<long>, sketch array<long>"
)


def shingle_sets(chunk: Chunk, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text in ascending order, and the bounds of each text's."""
    words = word_units(Chunk(chunk.first, _LOWER[chunk.data], chunk.offsets))
    sizes = np.diff(words.bounds)
    text = np.repeat(np.arange(len(chunk)), sizes)
    place = np.arange(len(text)) - words.bounds[text]
    first = np.flatnonzero(place <= np.maximum(sizes[text] - shingle, 0))
    text = text[first]
    hashes = RunHash(words.values)(first, np.minimum(first + shingle, words.bounds[text + 1]))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(chunk) + 1))


def odd_sketches(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many samples each set has, and the bitmap in which every sample flips a bit."""
    n = len(bounds) - 1
    text = np.repeat(np.arange(n), np.diff(bounds))
    bins = hashes >> np.uint64(64 - BINS.bit_length() + 1)
    least = np.ones(len(hashes), bool)
    least[1:] = (bins[1:] != bins[:-1]) | (text[1:] != text[:-1])
    text = text[least]
    bits = SKETCH_WORDS * 64
    flipped = text * bits + (mix(hashes[least] + np.uint64(1)) % np.uint64(bits)).astype(np.int64)
    flipped, times = np.unique(flipped, return_counts=True)
    flipped = flipped[times % 2 == 1]
    sketch = np.zeros(n * SKETCH_WORDS, np.uint64)
    np.bitwise_or.at(sketch, flipped // 64, np.uint64(1) << (flipped % 64).astype(np.uint64))
    return np.bincount(text, minlength=n), sketch.reshape(n, SKETCH_WORDS)


def band_values(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each band of every set, equal if the smallest shingles under all its orders are."""
    full = np.flatnonzero(np.diff(bounds))
    values = np.zeros((len(bounds) - 1, BANDS), np.uint64)
    for band, orders in enumerate(_ORDERS if len(full) else ()):
        value = np.zeros(len(full), np.uint64)
        for order in orders:
            value = mix(value + np.minimum.reduceat(hashes * order, bounds[full])) * order
        values[full, band] = value
    return values


def _lists(values: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64).ravel()))


def _signatures(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                hashes, bounds = shingle_sets(chunk, shingle)
                totals = [np.concatenate(([np.uint64(0)], np.cumsum(h, dtype=np.uint64))) for h in (hashes, mix(hashes))]
                samples, sketch = odd_sketches(hashes, bounds)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(x).slice(chunk.first, len(chunk)) for x in ("row", "id")),
                        pa.array(np.diff(bounds)),
                        *(pa.array((t[bounds[1:]] - t[bounds[:-1]]).view(np.int64)) for t in totals),
                        pa.array(samples.astype(np.int32)),
                        _lists(band_values(hashes, bounds)),
                        _lists(sketch),
                    ],
                    ["row", "id", "n_shingles", "total", "mixed", "samples", "bands", "sketch"],
                )

    return run


def _sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                hashes, bounds = shingle_sets(chunk, shingle)
                sets = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(chunk.first, len(chunk)), sets], ["node", "set"])

    return run


def most_odd_bits(samples, sqrt=np.sqrt):
    """The most bits in which the sketches of linked sets differ, given how many samples both have together.

    Linked sets differ in at most 15 % of the bins, each with one sample on either
    side.  Six standard deviations on top leave no linked pair out in practice.
    """
    share = 1 - PERCENT / 100
    return samples * share + 12 * sqrt(samples * (share / 2)) + 2


def _may_link(a: str, b: str) -> Column:
    odd = sum(
        (F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0)
    )
    return odd <= most_odd_bits(F.col(f"{a}.samples") + F.col(f"{b}.samples"), F.sqrt)


def _linked(common, n_a, n_b):
    return 100 * common >= PERCENT * (n_a + n_b - common)


def _common_counts(sets: list[np.ndarray], step: int = 4096) -> np.ndarray:
    """How many members each pair of sets has in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, member, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[member] > 1
    owner, member = owner[shared], (np.cumsum(times > 1) - 1)[member[shared]]
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(member[-1]) + 1 if len(member) else 0, step):
        here = slice(*np.searchsorted(member, [low, low + step]))
        holds = np.zeros((len(sets), step), np.float32)
        holds[owner[here], member[here] - low] = 1
        common += holds @ holds.T
    return common


def links_between_groups(table: pa.Table) -> pa.Table:
    """Links ``a``, ``b`` that join the groups of a block of nodes as all their similar pairs would."""
    nodes, groups, sizes, samples = (table.column(x).to_numpy() for x in ("node", "component", "n_shingles", "samples"))
    sketch = np.array(table.column("sketch").to_pylist(), np.int64).reshape(len(nodes), SKETCH_WORDS)
    odd = sum(np.bitwise_count(word[:, None] ^ word[None, :]).astype(np.int32) for word in sketch.T)
    possible = (odd <= most_odd_bits(samples[:, None] + samples[None, :])) & (groups[:, None] != groups[None, :])
    left = np.flatnonzero(possible.any(1))
    found = []
    if len(left):
        column = table.column("set").combine_chunks()
        common = _common_counts([column[int(i)].values.to_numpy() for i in left])
        n = sizes[left]
        similar = possible[np.ix_(left, left)] & _linked(common, n[:, None], n[None, :])
        _, group = np.unique(groups[left], return_inverse=True)
        for a, b in zip(*np.nonzero(np.triu(similar))):
            if group[a] != group[b]:
                found.append((nodes[left[a]], nodes[left[b]]))
                group[group == group[b]] = group[a]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _centre_links(meetings: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Links of every node with the centres of the band values that it shares."""
    central = meetings.groupBy("node").agg(F.sum("nodes").alias("shared"))
    best = F.max(F.struct("shared", (-F.col("node")).alias("first")))
    centres = (
        meetings.join(central, "node").groupBy("band", "value").agg((-best.getField("first")).alias("centre"))
    )
    pairs = meetings.join(scratch.write(centres), ["band", "value"]).filter("node != centre").select("node", "centre")
    pairs = scratch.write(pairs.distinct())
    one = sets.select("node", F.struct("samples", "sketch", "n_shingles", "set").alias("one"))
    other = sets.select(F.col("node").alias("centre"), F.struct("samples", "sketch", "n_shingles", "set").alias("other"))
    common = F.size(F.array_intersect("one.set", "other.set"))
    linked = _linked(common, F.col("one.n_shingles"), F.col("other.n_shingles"))
    links = pairs.join(one, "node").join(other, "centre").filter(_may_link("one", "other")).filter(linked)
    return scratch.write(links.select(F.col("node").alias("a"), F.col("centre").alias("b")))


def _rest_links(meetings: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between nodes that share a band value, but not yet a group.

    The nodes of a band value lie in blocks: some of its largest group, which
    need no comparison among themselves, and some of the others.
    """
    grouped = meetings.join(groups.withColumnRenamed("component", "found"), "node", "left").select(
        "band", "value", "node", "weight", F.coalesce("found", "node").alias("component")
    )
    sizes = grouped.groupBy("band", "value", "component").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
    largest = F.max(F.struct("n", "component", "weight")).alias("main")
    open_values = (
        sizes.groupBy("band", "value")
        .agg(largest, F.sum("n").alias("n"), F.sum("weight").alias("weight"))
        .filter("n > main.n and n > 2")  # two nodes have been compared: one was the centre
        .select(
            "band", "value", F.col("main.component").alias("main"),
            F.ceil((F.col("weight") - F.col("main.weight")) / BLOCK).cast("int").alias("others"),
            F.ceil(F.col("main.weight") / BLOCK).cast("int").alias("mains"),
        )
    )
    spread = F.xxhash64("node")
    block = F.when(F.col("component") == F.col("main"), F.col("others") + F.pmod(spread, F.col("mains")))
    block = block.otherwise(F.pmod(spread, F.col("others"))).cast("int")
    every = F.sequence(F.lit(0), F.col("others") + F.col("mains") - 1)
    # Blocks i < j meet if i is not of the largest group.
    meets = F.filter(every, lambda x: (x != F.col("block")) & (F.least(x, F.col("block")) < F.col("others")))
    placed = grouped.join(open_values, ["band", "value"]).withColumn("block", block)
    placed = placed.select("band", "value", "node", "component", "block", F.explode(meets).alias("with"))
    return (
        placed.select(
            "band", "value", "node", "component", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j")
        )
        .join(sets, "node")
        .groupBy("band", "value", "i", "j")
        .applyInArrow(links_between_groups, "a long, b long")
    )


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Columns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Texts link when their sets of distinct shingles have a Jaccard similarity of
    :data:`PERCENT` % or more; ``component_id`` is the smallest ``doc_id``
    reachable over links, and ``kept`` tells whether that is the row's own.
    A-Z are lower-cased and words split at ASCII white space; a text of fewer
    words than a shingle is one shingle; one without words (NULL too) has
    an empty set and links with nothing.  Repeated rows each get a row.  A
    NULL id counts as the largest and is NULL in the result.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "minhash")
    source = numbered(texts(documents), scratch)
    marks = scratch.write(source.mapInArrow(_signatures(shingle), _SIGNATURES))
    same_set = ["n_shingles", "total", "mixed"]
    first = F.min_by(F.struct("samples", "bands", "sketch"), "row").alias("m")
    nodes = scratch.write(
        marks.filter("n_shingles > 0").groupBy(same_set).agg(F.min("row").alias("node"), F.min("id").alias("least_id"), first)
    )
    weight = 1 + F.col("n_shingles") / BLOCK_SHINGLES * BLOCK
    entries = nodes.select("node", weight.alias("weight"), F.posexplode("m.bands").alias("band", "value"))
    shared = entries.groupBy("band", "value").agg(F.count("*").alias("nodes")).filter("nodes > 1")
    meetings = scratch.write(entries.join(shared, ["band", "value"]))
    met = meetings.select("node").distinct()
    sets = source.join(met.withColumnRenamed("node", "row"), "row", "left_semi").select("row", "text")
    described = nodes.select("node", "n_shingles", "m.samples", "m.sketch")
    sets = scratch.write(sets.mapInArrow(_sets(shingle), "node long, set array<long>").join(described, "node"))
    links = _centre_links(meetings, sets, scratch)
    rest = scratch.write(_rest_links(meetings, sets, components(links, scratch)))
    groups = components(links.unionByName(rest), scratch)
    scratch.drop(source, sets, meetings)

    grouped = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    of_set = grouped.join(smallest, "component").select(*same_set, "component_id")
    found = marks.join(of_set, same_set, "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return found.select(
        own_id().alias("doc_id"),
        "n_shingles",
        own_id("component_id").alias("component_id"),
        (F.col("id") == F.col("component_id")).alias("kept"),
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return near_duplicates(read(spark, root, "documents"))
