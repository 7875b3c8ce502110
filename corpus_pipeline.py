"""Prepare a document corpus for language-model training, in stages.

Each stage takes the documents that the last one kept and returns those it
keeps, with the same columns; the last one returns their encoding.
``run`` writes every stage as a table in the shared folder of the session, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import contamination, lines, pieces, simhash, toxicity
from quarry.llm.tables import read
from quarry.session import materialize, work_path


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on ``labels`` finds toxic."""
    return toxicity.without_toxic(docs, read(spark, sf_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier place has too; ``n_chars`` follows the new text."""
    kept = lines.remove_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return simhash.one_of_each(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share ten words in a row with an item of ``benchmark``."""
    return contamination.without_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document left, and the text they decode to."""
    return pieces.encode_and_decode(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns ``doc_id``, ``ids`` and ``decoded``."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), work_path(spark, "pipeline"))
    return docs
