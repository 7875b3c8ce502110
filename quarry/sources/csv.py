"""Headed CSV order exports: typed scans and a quarantining ingest.

CSV text keeps its spaces: leading and trailing white space is never
trimmed, an empty field is NULL, and timestamps are ISO text.  A line break
inside quotes belongs to its record, so a file is read by one task from
start to end; exports of many files are read in parallel.
"""

from __future__ import annotations

import csv
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import materialize, work_path
from quarry.sources.tables import SHOP_ORDERS_SCHEMA

# Reader options shared by every CSV scan of order exports.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "multiLine": "true",
}

# What stands before a quote inside a quoted field: a backslash, as Spark writes it.  Many other programs double the quote.
ESCAPE = "\\"

# Columns that an order record can't do without.
REQUIRED_COLUMNS = ("order_id", "shop_id", "user_id", "order_amount")


def read_order_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = SHOP_ORDERS_SCHEMA, escape: str = ESCAPE
) -> DataFrame:
    """Read headed order CSV files with a declared schema, or with inferred types when ``schema`` is None."""
    reader = spark.read.options(**CSV_OPTIONS, escape=escape)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of an export, grouped by the column names of their first line.

    One row per file comes to the driver, as with every listing of files.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    headers = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    found = headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    return {tuple(next(csv.reader([r.header.lstrip("\ufeff")]))): r.files for r in found}


def _literal_path(url: str) -> str:
    """A file's URL as a path for a reader, which would take some characters for wildcards."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(url))


def order_records(
    spark: SparkSession, path: str, schema: T.StructType = SHOP_ORDERS_SCHEMA, escape: str = ESCAPE
) -> DataFrame:
    """Every data record of headed CSV files: typed columns, ``raw_record``, ``source_file`` and ``reason``.

    Columns are matched by the names in each file's header, in any order;
    columns that the schema lacks are ignored, and those that a file lacks are
    NULL.  ``reason`` says why a record is unusable: a required column is empty, a
    field can't be read as its declared type, or there are too many fields.
    """
    parts = []
    headers = _files_by_header(spark, path)
    for header, files in headers.items():
        # Spark keeps the raw text of records that are shorter than the schema, so two columns more than any has.
        columns = [f"_{i}" for i in range(len(header))] + ["_more", "_most"]
        text = ", ".join(f"{name} STRING" for name in [*columns, "_raw"])
        reader = spark.read.options(**CSV_OPTIONS, escape=escape, columnNameOfCorruptRecord="_raw").schema(text)
        records = reader.csv(path if len(headers) == 1 else [_literal_path(file) for file in files])
        reason = F.when(F.col("_more").isNotNull(), F.lit("too many fields"))
        typed = []
        for field in schema.fields:
            value = F.col(f"_{header.index(field.name)}") if field.name in header else F.lit(None).cast("string")
            typed.append(value.try_cast(field.dataType).alias(field.name))
            if field.name in REQUIRED_COLUMNS:
                reason = reason.when(value.isNull(), F.lit(f"{field.name} is empty"))
            unreadable = value.isNotNull() & value.try_cast(field.dataType).isNull()
            reason = reason.when(unreadable, F.lit(f"{field.name} is not of type {field.dataType.simpleString()}"))
        raw = F.coalesce("_raw", F.to_csv(F.struct(*columns)))
        parts.append(
            records.select(*typed, raw.alias("raw_record"), F.col("_metadata.file_path").alias("source_file"), reason.alias("reason"))
        )
    if not parts:
        text = T.StructType([*schema.fields, *(T.StructField(x, T.StringType()) for x in ("raw_record", "source_file", "reason"))])
        return spark.createDataFrame([], text)
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every


def ingest_order_exports(
    spark: SparkSession,
    path: str,
    clean_path: str,
    quarantine_path: str,
    schema: T.StructType = SHOP_ORDERS_SCHEMA,
    escape: str = ESCAPE,
) -> tuple[DataFrame, DataFrame]:
    """Split CSV order exports into a clean order table and a quarantine table.

    Writes usable records (typed, text unchanged) to ``clean_path`` and
    unusable ones (raw text, source file, reason) to ``quarantine_path``; see
    :func:`order_records`.  The text is parsed once, into a table that both are
    taken from.  Returns the clean table and a one-row report of the usable and
    quarantined counts.
    """
    records = materialize(order_records(spark, path, schema, escape), work_path(spark, "order-records"))
    clean = records.where("reason IS NULL").select(*[f.name for f in schema.fields])
    clean.write.mode("errorifexists").parquet(clean_path)
    unusable = records.where("reason IS NOT NULL").select("raw_record", "source_file", "reason")
    unusable.write.mode("errorifexists").parquet(quarantine_path)
    usable = F.count_if(F.col("reason").isNull()).alias("n_usable")
    report = records.agg(usable, F.count("reason").alias("n_quarantined"))
    return spark.read.parquet(clean_path), materialize(report, work_path(spark, "order-report"))
