"""Exact top-k search by inner product with a vector-approximation file.

The file holds every vector with each component cut down to a cell of equal
width, one byte instead of eight.  A cell bounds its component, so a scan of
the cells bounds every inner product from both sides.

1. Scan the cells and take the k vectors with the best bounds for each query;
   their exact scores give a score that the kth result reaches at least.
2. Scan again and read the exact vectors of all whose upper bound reaches it.
   No other vector can be among the first k, so their best k are the answer.

Queries and cells lie in blocks.  Every block of queries meets every block of
cells in one matrix product; no pair of rows leaves a task unless it may count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.tables import Scratch, read

SCALE = 1024
CELL_BITS = 7
QUERY_BLOCK = 256
CELL_BLOCK = 2048


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component; NULL for a vector that is NULL or has a NULL or non-finite one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _blocks(vectors: DataFrame, size: int, total: int) -> DataFrame:
    """Rows of about ``size`` vectors: ``block``, ``ids`` and ``parts`` (their arrays)."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, total // size))).cast("int")
    grouped = vectors.groupBy(block.alias("block"), F.size("part").alias("width"))
    return grouped.agg(F.collect_list(F.struct("vec_id", "part")).alias("rows")).select(
        "block", "width", F.col("rows.vec_id").alias("ids"), F.col("rows.part").alias("parts")
    )


def _matrix(column: pa.ListArray, row: int, width: int) -> np.ndarray:
    return column[row].values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _scan(shift: int, k: int, floors: bool):
    """Bound every product of a block pair.  Without ``floors``, keep the k best of each query;
    with them, keep all whose upper bound reaches the query's floor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                width = batch.column("width")[row].as_py()
                queries = _matrix(batch.column("query_parts"), row, width)
                cells = _matrix(batch.column("parts"), row, width)
                query_ids = batch.column("query_ids")[row].values.to_numpy()
                ids = batch.column("ids")[row].values.to_numpy()
                low = queries @ (cells * (1 << shift)).T  # the score at the cells' lower corners
                others = query_ids[:, None] != ids[None, :]
                if floors:
                    slack = np.maximum(queries, 0).sum(1) * ((1 << shift) - 1)
                    floor = batch.column("floors")[row].values.to_numpy(zero_copy_only=False)
                    # Doubles round products beyond 2**53; the margin keeps the bound a bound.
                    reach = low + slack[:, None] + np.abs(low) * 1e-12
                    at, which = np.nonzero((reach >= floor[:, None]) & others)
                else:
                    low[~others] = -np.inf
                    best = np.argpartition(-low, min(k, len(ids)) - 1, axis=1)[:, :k]
                    at, which = np.repeat(np.arange(len(queries)), best.shape[1]), best.ravel()
                    at, which = at[low[at, which] > -np.inf], which[low[at, which] > -np.inf]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[at]), pa.array(ids[which]), pa.array(low[at, which])],
                    ["query_id", "vec_id", "low"],
                )

    return run


def _best(scored: DataFrame, k: int, score: str) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc(score), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _exact(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``query_id``, ``vec_id`` and their exact inner product."""
    other = vectors.select(F.col("vec_id").alias("query_id"), F.col("whole").alias("query"))
    products = F.zip_with("query", "whole", lambda a, b: a * b)
    score = F.aggregate(products, F.lit(0).cast("long"), lambda total, x: total + x)
    return pairs.join(vectors, "vec_id").join(other, "query_id").select("query_id", "vec_id", score.alias("score"))


def top_k(embeddings: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` best-scoring other rows of every query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the inner product of the vectors in whole numbers, see
    :func:`whole_numbers`.  Ties go to the smaller ``vec_id``.  A query with
    fewer candidates gets all of them.  Vectors that are NULL, empty or hold NULL,
    infinite or NaN components, rows without a ``vec_id``, and pairs of
    different lengths take no part; of rows with the same ``vec_id`` and
    vector, one does.  Other columns are ignored.
    """
    scratch = Scratch(embeddings.sparkSession, "nearest")
    vectors = scratch.write(
        embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding")).alias("whole"))
        .filter((F.size("whole") > 0) & F.col("vec_id").isNotNull())
        .distinct()
    )
    largest = F.array_max(F.transform("whole", lambda x: F.abs(x)))
    total, queries, reach = vectors.agg(F.count("*"), F.count_if(is_query), F.max(largest)).first()
    shift = max(0, int(reach or 0).bit_length() - CELL_BITS)
    cells = F.transform("whole", lambda x: F.shiftright(x, shift).cast("short"))
    cell_blocks = scratch.write(_blocks(vectors.select("vec_id", cells.alias("part")), CELL_BLOCK, total))
    query_blocks = _blocks(vectors.filter(is_query).select("vec_id", F.col("whole").alias("part")), QUERY_BLOCK, queries)
    query_blocks = query_blocks.select(
        F.col("block").alias("query_block"), "width", F.col("ids").alias("query_ids"), F.col("parts").alias("query_parts")
    )
    every = F.sequence(F.lit(0), F.lit(max(1, queries // QUERY_BLOCK) - 1))
    meetings = cell_blocks.withColumn("query_block", F.explode(every)).repartition("block", "query_block")
    columns = ["width", "query_ids", "query_parts", "ids", "parts"]
    result = "query_id long, vec_id long, low double"

    likely = meetings.join(query_blocks, ["query_block", "width"]).select(columns).mapInArrow(_scan(shift, k, False), result)
    first = _exact(_best(likely, k, "low").select("query_id", "vec_id"), vectors)
    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("floor"))
    floors = scratch.write(floors)
    floored = (
        query_blocks.select("query_block", "width", F.explode(F.arrays_zip("query_ids", "query_parts")).alias("q"))
        .select("query_block", "width", F.col("q.query_ids").alias("query_id"), F.col("q.query_parts").alias("part"))
        .join(floors, "query_id", "left")
        .groupBy("query_block", "width")
        .agg(F.collect_list(F.struct("query_id", "part", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))).alias("q"))
        .select(
            "query_block", "width", F.col("q.query_id").alias("query_ids"),
            F.col("q.part").alias("query_parts"), F.col("q.floor").alias("floors"),
        )
    )
    possible = meetings.join(floored, ["query_block", "width"]).select(*columns, "floors")
    possible = possible.mapInArrow(_scan(shift, k, True), result)
    answer = _best(_exact(possible.select("query_id", "vec_id"), vectors), k, "score")
    return answer.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_k(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
