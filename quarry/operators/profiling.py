"""Table profiling: column counts, summary statistics, duplicates, box plots.

Quantiles here are exact and linearly interpolated at position ``p * (n - 1)``
of the sorted values, the convention of pandas ``describe``.  Rows are first
reduced to a histogram of (key, value, count), which the map-side partial
aggregation shrinks before any shuffle; see :mod:`quarry.operators.quantiles`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.stats import (
    DEFAULT_EXCLUDED_SHOPS,
    DEFAULT_EXCLUDED_USERS,
    QUARTILES,
    fences,
    kept_after_exclusions,
)
from quarry.operators.quantiles import quantiles, quantiles_by, running_counts

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def column_profile(df: DataFrame) -> DataFrame:
    """Each column's position, name, SQL type and non-NULL count, with the row count."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
    rows = [
        F.struct(
            F.lit(i + 1).cast("long").alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
            F.col("_rows").alias("n_rows"),
        )
        for i, c in enumerate(cols)
    ]
    return agg.select(F.inline(F.array(*rows)))


def describe(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column.

    One aggregation computes the moments of every column; ``inline`` then makes
    one row per column.  Quartiles are exact by default, from one sorted
    histogram of (column, value).  ``accuracy`` instead takes
    ``percentile_approx`` with relative rank error ``1 / accuracy``, which needs
    no sort and no second pass.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    aggs, rows = [], []
    for i, c in enumerate(columns):
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).cast("double").alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).cast("double").alias(f"min{i}"),
            F.max(x).cast("double").alias(f"max{i}"),
        ]
        fields = [F.lit(c).alias("column_name"), *(F.col(f"{f}{i}").alias(f) for f in ("n", "mean", "std", "min", "max"))]
        if accuracy is not None:
            aggs.append(F.percentile_approx(x, list(QUARTILES), accuracy).cast("array<double>").alias(f"q{i}"))
            fields += [F.col(f"q{i}")[j].alias(f"q{j}") for j in range(3)]
        rows.append(F.struct(*fields))
    stats = df.agg(*aggs).select(F.inline(F.array(*rows)))
    if accuracy is None:
        values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns))
        stats = stats.join(
            quantiles_by(df.select(F.inline(values)), ["column_name"], "value", QUARTILES), "column_name", "left"
        )
    quartiles = [F.col(f"q{j}").alias(name) for j, name in enumerate(("q25", "q50", "q75"))]
    return stats.select("column_name", "n", "mean", "std", "min", *quartiles, "max")


def replicate(df: DataFrame, copies: Column, chunk: int = 4096) -> DataFrame:
    """Repeat each row ``copies`` times.

    A row asking for many copies is first split into chunk rows of at most
    ``chunk`` copies, which are spread over partitions before being expanded,
    so one hot row does not make one task write all its copies.
    """
    n = copies.cast("long")
    chunks = df.withColumn("_copies", n).where(F.col("_copies") > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / chunk).cast("long")))
    )
    sized = chunks.withColumn(
        "_size", F.least(F.lit(chunk).cast("long"), F.col("_copies") - F.col("_chunk") * chunk).cast("int")
    )
    spread = sized.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    out = spread.withColumn("_one", F.explode(F.array_repeat(F.lit(1), F.col("_size"))))
    return out.drop("_copies", "_chunk", "_size", "_one")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every repeat of a whole row: a row occurring n times gives n - 1 rows.

    Grouping on all columns treats NULL as equal to NULL; the partial
    aggregation collapses copies before the shuffle.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return replicate(counted, F.col("_n") - 1).select(*cols)


def value_histogram(df: DataFrame, keys: Sequence[Column], value: str) -> DataFrame:
    """Row count per (keys, value), NULL values kept, aliased keys preserved."""
    return df.groupBy(*keys, F.col(value)).agg(F.count(F.lit(1)).alias("_rows"))


def box_stats_from_histogram(hist: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Quartiles, Tukey fences, whiskers and outlier count per key of a histogram.

    The sorted histogram gives the quartiles; joined with them, it also gives
    the whiskers and the outlier count.
    """
    x, rows = F.col(value), F.col("_rows")
    counted = running_counts(hist, keys, value)
    lo, hi = fences(F.col("q0"), F.col("q2"))
    limits = quantiles(counted, keys, value, QUARTILES).select(
        *keys, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"),
        lo.alias("lower_fence"), hi.alias("upper_fence"),
    )
    marked = counted.join(limits, list(keys))
    outside = (x < F.col("lower_fence")) | (x > F.col("upper_fence"))
    stats = marked.groupBy(*keys, "q1", "median", "q3", "lower_fence", "upper_fence").agg(
        F.min(F.when(x >= F.col("lower_fence"), x)).alias("_lw"),
        F.max(F.when(x <= F.col("upper_fence"), x)).alias("_uw"),
        F.coalesce(F.sum(F.when(outside, rows)), F.lit(0)).alias("n_outliers"),
    )
    return stats.select(
        *keys,
        "q1",
        "median",
        "q3",
        "lower_fence",
        "upper_fence",
        F.least(F.col("_lw").cast("double"), F.col("q1")).alias("lower_whisker"),
        F.greatest(F.col("_uw").cast("double"), F.col("q3")).alias("upper_whisker"),
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )


def box_stats_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """Box-plot numbers of ``value`` per non-NULL ``key``."""
    hist = value_histogram(df.where(F.col(key).isNotNull()), [F.col(key)], value)
    return box_stats_from_histogram(hist, [key], value)


def _segment_rows(kept: Column) -> Column:
    return F.explode(F.when(kept, F.array(F.lit("raw"), F.lit("cleaned"))).otherwise(F.array(F.lit("raw"))))


def by_segment(hist: DataFrame, value: str) -> DataFrame:
    """Row count per (segment, value) of a histogram that marks the rows of ``cleaned`` with ``_kept``."""
    both = hist.select(_segment_rows(F.col("_kept")).alias("segment"), value, "_rows")
    return both.groupBy("segment", value).agg(F.sum("_rows").alias("_rows"))


def segment_histogram(df: DataFrame, value: str, users: Iterable, shops: Iterable) -> DataFrame:
    """Row count per value of the segments ``raw`` and ``cleaned`` (rows left after the exclusions)."""
    return by_segment(value_histogram(df, [kept_after_exclusions(users, shops).alias("_kept")], value), value)


def box_stats_segments(
    df: DataFrame,
    value: str = "order_amount",
    users: Iterable = DEFAULT_EXCLUDED_USERS,
    shops: Iterable = DEFAULT_EXCLUDED_SHOPS,
) -> DataFrame:
    """Box-plot numbers of ``value`` for the raw rows and the rows left after the exclusions."""
    stats = box_stats_from_histogram(segment_histogram(df, value, users, shops), ["segment"], value)
    spark = df.sparkSession
    names = spark.createDataFrame([(s,) for s in ("raw", "cleaned")], "segment string")
    out = names.join(stats, "segment", "left")
    return out.withColumn("n_outliers", F.coalesce(F.col("n_outliers"), F.lit(0).cast("long")))


def box_outliers_segments(
    df: DataFrame,
    value: str = "order_amount",
    users: Iterable = DEFAULT_EXCLUDED_USERS,
    shops: Iterable = DEFAULT_EXCLUDED_SHOPS,
) -> DataFrame:
    """Rows beyond the fences of the raw segment and of the cleaned segment.

    The four fences come from one scalar subquery over a histogram; the rows
    are then scanned once and each outlier is emitted once per segment it
    falls outside of.
    """
    keep = kept_after_exclusions(users, shops)
    x = F.col(value)
    counted = running_counts(segment_histogram(df, value, users, shops), ["segment"], value)
    lo, hi = fences(F.col("q0"), F.col("q1"))

    def of(segment: str, bound: Column) -> Column:
        return F.max(F.when(F.col("segment") == segment, bound))

    bounds = (
        quantiles(counted, ["segment"], value, (0.25, 0.75))
        .agg(
            F.struct(
                of("raw", lo).alias("rlo"), of("raw", hi).alias("rhi"),
                of("cleaned", lo).alias("clo"), of("cleaned", hi).alias("chi"),
            )
        )
        .scalar()
    )
    b = F.col("_b")
    raw_out = (x < b.getField("rlo")) | (x > b.getField("rhi"))
    clean_out = keep & ((x < b.getField("clo")) | (x > b.getField("chi")))
    tagged = df.where(x.isNotNull()).withColumn("_b", bounds).withColumn(
        "segment",
        F.explode(F.array_compact(F.array(F.when(raw_out, F.lit("raw")), F.when(clean_out, F.lit("cleaned"))))),
    )
    return tagged.select("segment", *df.columns)


def box_outliers_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows whose ``value`` lies outside the fences of their own ``key`` group."""
    present = df.where(F.col(key).isNotNull())
    lo, hi = fences(F.col("q0"), F.col("q1"))
    limits = quantiles_by(present, [key], value, (0.25, 0.75)).select(key, lo.alias("lower_fence"), hi.alias("upper_fence"))
    x = F.col(value)
    return (
        present.join(limits, key)
        .where((x < F.col("lower_fence")) | (x > F.col("upper_fence")))
        .select(*df.columns, "lower_fence", "upper_fence")
    )
