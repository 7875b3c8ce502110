"""Numbering rows by a total order without funnelling them through one task.

``row_number()`` over a window with no partition moves every row to a single
task.  :func:`with_position` instead sorts with a range-partitioned shuffle,
counts the rows of each sorted partition, and adds each partition's offset to
the row's index inside its partition.  The only data that crosses to a join
is one row per partition, which the shuffle-partition count bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``; the order should be total.

    The sorted, tagged rows are checkpointed so the counts and the rows come
    from the same materialised partitions.
    """
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    tagged = checkpoint(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    index_in_part = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + index_in_part + F.lit(1)).cast("long")
    )
    return out.drop("_part", "_mono", "_offset")


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], totals: dict[str, Column | str]
) -> DataFrame:
    """Add the columns ``totals``: each the sum of its value over all rows of the same key up to this one.

    ``order`` is total within a key and keys are not NULL.  The rows are range-partitioned, so
    one key may span many tasks, and summed per partition; each partition then starts
    from the totals of those before it.
    """
    ranges = checkpoint(df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()))
    parts = ranges.groupBy(*keys, "_part").agg(*(F.sum(value).alias(f"_{name}") for name, value in totals.items()))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        *keys, "_part", *(F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in totals)
    )
    within = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = ranges.withColumns({name: F.sum(value).over(within) for name, value in totals.items()})
    running = [(F.col(f"_{name}") + F.col(name)).alias(name) for name in totals]
    return inside.join(starts, [*keys, "_part"]).select(*df.columns, *running)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    Spark plans ``row_number() <= k`` as a per-partition group limit before the
    shuffle, so a large group sends at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long")).where(F.col(name) <= k)
