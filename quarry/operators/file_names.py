"""Matching file names that differ by a few characters."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.dependencies import landing_names, missing_file_edges, pending_scripts
from quarry.session import checkpoint

MAX_DISTANCE = 2


@F.pandas_udf(T.StringType())
def _folded(names: pd.Series) -> pd.Series:
    """Composed Unicode form, then lower case."""
    return names.str.normalize("NFC").str.lower()


def _shortened(name: Column, seed: Column) -> Column:
    """Hashes, with ``seed``, of all that is left of ``name`` without none, one or two of its characters."""
    length = F.char_length(name)

    def without(text: Column, at: Column) -> Column:
        # Position 0 lies before the first character, so nothing is cut.
        return F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, length))

    def second_cuts(at: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), at), lambda other: F.xxhash64(seed, without(without(name, at), other)))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), length), second_cuts)))


def file_name_repairs(catalog: DataFrame, landing: DataFrame) -> DataFrame:
    """(missing_name, file_name, distance): the landing files nearest to each name that a pending script misses.

    Only files with the same digits in the same order count, so another day's file is
    never suggested.  ``distance`` is the number of characters to insert, delete or
    replace, at most two, after case and composed accents are made equal.  All files
    at a name's smallest distance are returned; names without any are left out.

    Two names within that distance become equal if each loses up to two characters.
    So the names are joined on what is left of them, and only files that share
    the digits of a missing name take part; no name is compared with all others.
    """
    digits = F.regexp_replace("name", "[^0-9]", "")

    def prepared(names: DataFrame) -> DataFrame:
        return names.select("name", digits.alias("digits"), _folded("name").alias("folded"))

    missing = missing_file_edges(pending_scripts(catalog), landing).select(F.col("file_name").alias("name")).distinct()
    missing = checkpoint(prepared(missing))
    files = prepared(landing_names(landing).select(F.col("file_name").alias("name")))
    files = files.join(missing.select("digits").distinct(), "digits", "left_semi")

    def keyed(names: DataFrame, prefix: str) -> DataFrame:
        named = [F.col(name).alias(f"{prefix}_{name}") for name in ("name", "folded")]
        return names.select(*named, F.explode(_shortened(F.col("folded"), F.col("digits"))).alias("key"))

    pairs = keyed(missing, "missing").join(keyed(files, "file"), "key").drop("key").distinct()
    distance = F.levenshtein("missing_folded", "file_folded", MAX_DISTANCE).cast("long")
    near = pairs.select(F.col("missing_name"), F.col("file_name"), distance.alias("distance"))
    near = checkpoint(near.where("distance >= 0"))
    nearest = near.groupBy("missing_name").agg(F.min("distance").alias("distance"))
    return near.join(nearest, ["missing_name", "distance"], "left_semi").select("missing_name", "file_name", "distance")
