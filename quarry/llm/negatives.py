"""Mine hard negatives with cover trees: for an anchor and a positive, the best-scoring rows of other labels
whose score lies in a window below the positive's.

Scores are inner products, which are no distance.  One more component makes
all candidates equally long; then the angle between an anchor and a candidate
fixes their score, and angles obey the triangle inequality.

A cover tree splits its candidates level by level.  Every node has a centre and
a covering radius, the largest angle between the centre and any candidate below
it, so the centre's score bounds all scores below from both sides.  A search
descends only into nodes whose bounds meet its window.  It reads the leaves in
the order of their upper bounds, computes exact scores there, and ends as soon
as no other leaf can improve its result.

The candidates are dealt over trees of bounded size, one task each.  Anchors
travel to the trees, never candidates to each other.  One forest per label finds
the positives; one of all rows finds the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.nearest import whole_numbers
from quarry.llm.tables import Scratch

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative's score is at least and at most so many hundredths of the positive's.
LOW, HIGH = 30, 90
#: Squared lengths stay below this, so that doubles hold every score exactly.
LONGEST = float(1 << 52)
LEAF = 256
CHILDREN = 16
TREE = 131_072
QUERIES = 512
_POSITIVES = "array<struct<id:long,score:long>>"
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


@dataclass
class Node:
    centre: int  # a candidate
    members: np.ndarray
    angles: np.ndarray  # between the centre and each member

    def __post_init__(self):
        self.radius = float(self.angles.max())
        self.children: list[Node] = []


class CoverTree:
    """The candidates of one tree: ``ids``, ``labels`` and ``vectors`` in whole numbers, one row each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        squares = (self.vectors**2).sum(1)
        self.length = float(np.sqrt(squares.max())) or 1.0
        rest = np.sqrt(np.maximum(self.length**2 - squares, 0))
        self.points = np.column_stack([self.vectors, rest]) / self.length
        every = np.arange(len(ids))
        self.root = Node(0, every, self._angles(every, 0))
        open_nodes = [self.root]
        while open_nodes:
            node = open_nodes.pop()
            node.children = self._cover(node)
            open_nodes += node.children

    def _angles(self, members: np.ndarray, centre: int) -> np.ndarray:
        return np.arccos(np.clip(self.points[members] @ self.points[centre], -1, 1))

    def _cover(self, node: Node) -> list[Node]:
        """Cover a node's members by centres far from each other, until half its radius suffices."""
        if len(node.members) <= LEAF or node.radius == 0:
            return []
        centres, owner, nearest = [node.centre], np.zeros(len(node.members), np.int64), node.angles
        while len(centres) < CHILDREN and nearest.max() > node.radius / 2:
            centres.append(int(node.members[nearest.argmax()]))
            closer = self._angles(node.members, centres[-1])
            owner[closer < nearest] = len(centres) - 1
            nearest = np.minimum(nearest, closer)
        used = np.unique(owner)
        if len(used) == 1:  # copies that rounding keeps apart from their centre
            return []
        return [Node(centres[i], node.members[owner == i], nearest[owner == i]) for i in used]

    def search(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, allowed, k: int):
        """The ``k`` best scores from ``low`` to ``high`` of each row of ``vectors``: row, candidate and score.

        ``allowed(rows, members)`` tells which pairs count.  Ties go to the smaller id.
        """
        lengths = np.sqrt((vectors**2).sum(1))
        reach = lengths * self.length

        def bounds(node: Node, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            cosine = vectors[rows] @ self.vectors[node.centre] / np.maximum(reach[rows], 1e-300)
            angle, slack = np.arccos(np.clip(cosine, -1, 1)), node.radius + 1e-6  # more than rounding adds
            return (
                np.cos(np.minimum(angle + slack, np.pi)) * reach[rows] - 1,
                np.cos(np.maximum(angle - slack, 0)) * reach[rows] + 1,
            )

        leaves: list[Node] = []
        upper: list[np.ndarray] = []
        level = [(self.root, np.arange(len(vectors)))]
        while level:
            below = []
            for node, rows in level:
                least, most = bounds(node, rows)
                meets = (most >= low[rows]) & (least <= high[rows])
                rows, most = rows[meets], most[meets]
                if len(rows) and node.children:
                    below += [(child, rows) for child in node.children]
                elif len(rows):
                    leaves.append(node)
                    upper.append(np.full(len(vectors), -np.inf))
                    upper[-1][rows] = np.minimum(most, high[rows])
            level = below

        floor = low.astype(np.float64)
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        promise = np.array(upper).reshape(len(leaves), len(vectors))
        while len(leaves):
            promise[promise < floor] = -np.inf
            leaf = int(promise.max(1).argmax())
            rows = np.flatnonzero(promise[leaf] > -np.inf)
            if not len(rows):
                break
            promise[leaf] = -np.inf
            members = leaves[leaf].members
            scores = vectors[rows] @ self.vectors[members].T
            counts = (scores >= floor[rows, None]) & (scores <= high[rows, None]) & allowed(rows, members)
            scores[~counts] = -np.inf
            if len(members) > k:
                scores[scores < np.partition(scores, -k, axis=1)[:, -k, None]] = -np.inf
            row, member = np.nonzero(scores > -np.inf)
            best = first_k(*(np.concatenate(x) for x in zip(best, (rows[row], members[member], scores[row, member]))), k)
            full, number = np.unique(best[0], return_counts=True)
            full = full[number == k]
            floor[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        return best


def first_k(rows: np.ndarray, members: np.ndarray, scores: np.ndarray, k: int):
    """The first ``k`` entries of each row, higher scores first, then smaller members."""
    order = np.lexsort((members, -scores, rows))
    rows, members, scores = rows[order], members[order], scores[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[kept], members[kept], scores[kept]


def _matrix(column: pa.ListArray) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _positives(tree: CoverTree, anchors: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """The ``k`` best rows of a tree, all of the anchors' own label."""
    ids = anchors.column("vec_id").to_numpy()
    wide = np.full(len(ids), np.inf)

    def others(rows: np.ndarray, members: np.ndarray) -> np.ndarray:
        return ids[rows, None] != tree.ids[members]

    rows, members, scores = tree.search(_matrix(anchors.column("whole")), -wide, wide, others, k)
    nothing = pa.nulls(len(rows), pa.int64())
    return _found(ids[rows], nothing, nothing, tree.ids[members], scores)


def _negatives(tree: CoverTree, anchors: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """The ``k`` best rows of other labels in the window of each positive."""
    positives = anchors.column("positives")
    anchor = np.repeat(np.arange(len(anchors)), np.diff(positives.offsets.to_numpy()))
    positive_ids, given = (positives.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    labels = anchors.column("label").to_numpy(zero_copy_only=False)[anchor]
    low, high = -(-LOW * given // 100), HIGH * given // 100

    def others(rows: np.ndarray, members: np.ndarray) -> np.ndarray:
        return labels[rows, None] != tree.labels[members]

    rows, members, scores = tree.search(_matrix(anchors.column("whole"))[anchor], low, high, others, k)
    ids = anchors.column("vec_id").to_numpy()[anchor]
    return _found(ids[rows], pa.array(positive_ids[rows]), pa.array(given[rows]), tree.ids[members], scores)


def _found(anchors, positives, positive_scores, ids, scores) -> pa.RecordBatch:
    columns = [pa.array(anchors), positives, positive_scores, pa.array(ids), pa.array(scores.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def _search_trees(find, k: int):
    """Read the rows of one tree after another: first its candidates, then the anchors that search it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, tree = None, [], None
        for batch in batches:
            forest, place, query = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("forest", "tree", "query"))
            cuts = (forest[1:] != forest[:-1]) | (place[1:] != place[:-1]) | (query[1:] != query[:-1])
            cuts = np.flatnonzero(cuts) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(start, stop - start)
                if (forest[start], place[start]) != number:
                    number, parts, tree = (forest[start], place[start]), [], None
                if not query[start]:
                    parts.append(part)
                    continue
                if tree is None and parts:
                    ids, labels = (
                        np.concatenate([p.column(x).to_numpy(zero_copy_only=False) for p in parts]) for x in ("vec_id", "label")
                    )
                    tree, parts = CoverTree(ids, labels, np.concatenate([_matrix(p.column("whole")) for p in parts])), []
                for at in range(0, len(part) if tree else 0, QUERIES):
                    yield find(tree, part.slice(at, QUERIES), k)

    return run


def _search(candidates: DataFrame, anchors: DataFrame, find, k: int) -> DataFrame:
    """Search each ``tree`` of ``candidates`` with its rows of ``anchors``; the ``k`` best per anchor and positive."""
    columns = ["forest", "tree", "query", "vec_id", "label", "whole", "positives"]
    rows = candidates.select("*", F.lit(False).alias("query"), F.lit(None).cast(_POSITIVES).alias("positives")).select(columns)
    rows = rows.unionByName(anchors.withColumn("query", F.lit(True)).select(columns))
    rows = rows.repartition("forest", "tree").sortWithinPartitions("forest", "tree", "query")
    found = rows.mapInArrow(_search_trees(find, k), _FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _trees(total: Column) -> Column:
    """How many trees hold ``total`` candidates: more trees and larger ones as they grow, none beyond ``TREE``."""
    return F.greatest(F.ceil(F.sqrt(total) / 32), F.ceil(total / TREE))


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES
) -> DataFrame:
    """Per anchor and positive, the first ``negatives`` rows of another label in the positive's window.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Anchors are the rows for which
    ``is_anchor`` holds; an anchor's positives are its best ``positives`` other
    rows of the same label.  A negative's score is at least :data:`LOW` and at most
    :data:`HIGH` hundredths of the positive's, so a positive with a negative score has
    none.  Scores are inner products of the vectors in whole numbers,
    floor(:data:`SCALE` * x); ties go to the smaller ``vec_id``.

    Rows take no part if ``vec_id`` or ``label`` is NULL, or if the vector is NULL, empty,
    longer than 2**26 in whole numbers, or holds a NULL, infinite or NaN component.
    Of rows that share a ``vec_id``, the one with the smallest label and vector does.
    Vectors of different sizes are never compared.  Other columns are ignored.
    """
    scratch = Scratch(embeddings.sparkSession, "negatives")
    whole = F.transform(whole_numbers(F.col("embedding"), SCALE), lambda x: x.cast("double"))
    short = F.aggregate("whole", F.lit(0.0), lambda total, x: total + x * x) < LONGEST
    rows = (
        embeddings.select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), whole.alias("whole")
        )
        .filter((F.size("whole") > 0) & F.col("vec_id").isNotNull() & F.col("label").isNotNull() & short)
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "whole")).alias("row"))
        .select("vec_id", "row.*", F.size("row.whole").alias("width"))
    )
    rows = scratch.write(rows)
    labels = rows.groupBy("width", "label").agg(_trees(F.count("*")).alias("trees"))
    labels = scratch.write(labels.withColumn("forest", F.monotonically_increasing_id()))
    tree = F.pmod(F.xxhash64("vec_id"), "trees").alias("tree")
    all_trees = F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)).alias("tree")

    # A label's forest also serves as its number, which is quicker to compare.
    own = rows.join(labels.withColumnRenamed("label", "name"), (rows.width == labels.width) & (rows.label == F.col("name")))
    own = own.select("forest", "trees", rows.width, "vec_id", F.col("forest").alias("label"), "whole")
    anchors = scratch.write(own.filter(is_anchor))
    asking = anchors.withColumn("positives", F.lit(None).cast(_POSITIVES)).select("*", all_trees)
    best = _search(own.select("*", tree), asking, _positives, positives)
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives")
    )

    sizes = scratch.write(rows.groupBy("width").agg(_trees(F.count("*")).alias("trees")))
    mixed = own.drop("trees", "forest").join(sizes, "width").withColumn("forest", F.col("width"))
    asking = anchors.drop("trees", "forest").join(best, "vec_id").join(sizes, "width").withColumn("forest", F.col("width"))
    found = _search(mixed.select("*", tree), asking.select("*", all_trees), _negatives, negatives)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
