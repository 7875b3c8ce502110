"""Exact quantiles of any number of values, per key, without a large task.

Spark's exact ``percentile`` merges a counter per distinct value in one task.
Here rows are first counted per (key, value).  That histogram is sorted by a
range-partitioned shuffle, so the values of one key may span many tasks, and
running counts tell which ranks each value holds.  The quantile ``p`` of n
values lies at rank ``p * (n - 1)``, interpolated linearly between neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint


def running_counts(hist: DataFrame, keys: Sequence[str], value: str, rows: str = "_rows") -> DataFrame:
    """``hist`` with the ranks that each value holds within its key.

    ``hist`` has one row per (keys, value) and its count ``rows``; keys are not
    NULL.  Value i holds the ranks ``_from`` up to but without ``_upto`` of the
    ``_n`` values of its key.  A NULL value stays and holds no rank.  The result
    rests on a checkpoint, so using it twice doesn't read the source twice.
    """
    weight = F.when(F.col(value).isNotNull(), F.col(rows)).otherwise(0)
    placed = checkpoint(hist.orderBy(*keys, value).withColumn("_part", F.spark_partition_id()))
    # One row per key and partition: a key that fills many partitions has that many.
    parts = placed.groupBy(*keys, "_part").agg(F.sum(weight).alias("_sum"))
    of_key = Window.partitionBy(*keys)
    earlier = of_key.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        *keys, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"), F.sum("_sum").over(of_key).alias("_n")
    )
    inside = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = placed.withColumn("_inside", F.sum(weight).over(inside)).join(offsets, [*keys, "_part"])
    upto = F.col("_before") + F.col("_inside")
    return counted.select(*hist.columns, "_n", (upto - weight).alias("_from"), upto.alias("_upto"))


def quantiles(counted: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Columns ``q0``, ``q1``, ... per key of :func:`running_counts`; NULL for a key without values."""
    ranks = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]

    def at(rank):
        return F.max(F.when((F.col("_from") <= rank) & (rank < F.col("_upto")), F.col(value).cast("double")))

    ends = [end for i, r in enumerate(ranks) for end in (at(F.floor(r)).alias(f"_a{i}"), at(F.ceil(r)).alias(f"_b{i}"))]
    found = counted.groupBy(*keys).agg(F.max("_n").alias("_n"), *ends)
    between = [
        (F.col(f"_a{i}") + (r - F.floor(r)) * (F.col(f"_b{i}") - F.col(f"_a{i}"))).alias(f"q{i}") for i, r in enumerate(ranks)
    ]
    return found.select(*keys, *between)


def quantiles_by(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles of ``value`` per key of plain rows; rows with a NULL key are left out."""
    present = df.dropna(subset=list(keys)) if keys else df
    hist = present.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    return quantiles(running_counts(hist, keys, value), keys, value, probs)
