"""Find benchmark passages in training documents with a positional inverted index.

A passage is cut into windows of consecutive words.  Looking up a window means
intersecting the position lists of its words, each shifted by the word's offset.
The list of the rarest word is the shortest, and every other word must stand
beside one of its entries.  So the index stores, for words that are the rarest
of some window, each document and position together with the words around it:
the other lists are intersected there, and lists of common words are never moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import Scratch, numbered, own_id, read, records, texts, word_pieces
from quarry.llm.wordlists import words

WINDOW = 10
#: A window is near if this share of its different words stands around its rarest one.
NEAR = 0.8


def item_windows(items: DataFrame, length: int = WINDOW) -> DataFrame:
    """Distinct ``window`` (array of words) with the ``items`` that hold it."""
    parts = items.select(F.col("item_id").cast("string").alias("item"), words("text").alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    windows = parts.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items"))


def rarest_terms(windows: DataFrame, frequencies: DataFrame) -> DataFrame:
    """``windows`` with their rarest ``term`` and its ``offset``.

    ``frequencies`` has the count ``n`` of each ``term`` in the documents.
    Words that no document has are passed over: their windows can't occur whole,
    but may have near matches.
    """
    terms = windows.select("window", "items", F.posexplode("window").alias("offset", "term"))
    rarest = terms.join(frequencies, "term").groupBy("window").agg(
        F.min(F.struct("n", "offset", "term")).alias("rarest"), F.first("items").alias("items")
    )
    return rarest.select("window", "items", "rarest.term", "rarest.offset")


def build_index(documents: DataFrame, terms: DataFrame, reach: int = WINDOW) -> DataFrame:
    """Postings of the given ``term`` rows: ``term``, ``row``, ``at`` and the words ``around``.

    ``documents`` has ``row`` and ``words``.  ``around`` holds the word itself and
    up to ``reach - 1`` words on both sides; ``before`` says how many come first.
    """
    entries = word_pieces(documents, reach).select("*", F.posexplode("part").alias("place", "term"))
    entries = entries.withColumn("at", F.col("first") + F.col("place")).filter("at >= start and at < stop")
    before = F.least("at", F.lit(reach - 1))
    around = F.slice("part", F.col("place") - before + 1, before + reach)
    return entries.join(terms, "term").select("term", "row", "at", before.alias("before"), around.alias("around"))


def find_windows(index: DataFrame, windows: DataFrame) -> DataFrame:
    """Occurrences of ``windows`` (see :func:`rarest_terms`): ``row``, ``start``, ``size``, ``items``, ``exact``."""
    first = F.col("before") - F.col("offset")
    size = F.size("window")
    exact = (first >= 0) & (F.slice("around", F.greatest(first, F.lit(0)) + 1, size) == F.col("window"))
    near = F.size(F.array_intersect("around", "window")) >= NEAR * F.size(F.array_distinct("window"))
    met = index.join(windows, "term").withColumn("exact", exact)
    return met.filter(F.col("exact") | near).select(
        "row", (F.col("at") - F.col("offset")).alias("start"), size.alias("size"), "items", "exact"
    )


def _matched(source: DataFrame, benchmark: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """Per ``row`` of ``source`` (with ``words``) that meets an item: ``n_hit``, ``items`` and ``near`` items."""
    windows = scratch.write(item_windows(benchmark, length))
    terms = scratch.write(windows.select(F.explode("window").alias("term")).distinct())
    frequencies = source.select(F.explode("words").alias("term")).join(terms, "term").groupBy("term")
    lookups = scratch.write(rarest_terms(windows, frequencies.agg(F.count("*").alias("n"))))
    rarest = scratch.write(lookups.select("term").distinct())
    index = scratch.write(build_index(source, rarest, length))
    matches = find_windows(index, lookups)
    hit = F.when(F.col("exact"), F.sequence("start", F.col("start") + F.col("size") - 1))
    found = matches.groupBy("row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(hit)))).cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("exact"), F.col("items")))))).alias("items"),
        F.array_distinct(F.flatten(F.collect_set(F.when(~F.col("exact"), F.col("items"))))).alias("near"),
    )
    found = scratch.write(found)
    scratch.drop(windows, terms, lookups, rarest, index)
    return found


def contamination(documents: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """How much of every document also stands in a benchmark item.

    A word is hit if it lies in a run of ``length`` words that an item has too;
    a shorter item counts as a whole.  Returns ``doc_id``, ``n_words``,
    ``n_hit``, ``n_items`` (items with such runs), ``items`` (their ids as
    sorted strings), ``contaminated`` (any word hit) and ``n_near`` (items of
    which only most words of a run stand together).  NULL and empty texts have
    no words and match nothing.  An item without an id hits words but isn't
    listed.
    """
    scratch = Scratch(documents.sparkSession, "contamination")
    source = numbered(texts(documents).select("id", words("text").alias("words")), scratch)
    found = _matched(source, benchmark, length, scratch)
    none = F.array().cast("array<string>")
    rows = source.select("row", "id", F.size("words").cast("long").alias("n_words")).join(found, "row", "left")
    return rows.select(
        own_id().alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", none).alias("items"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        F.size(F.array_except(F.coalesce("near", none), F.coalesce("items", none))).cast("long").alias("n_near"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """``documents`` without those that share a run of ``length`` words with a benchmark item."""
    scratch = Scratch(documents.sparkSession, "contamination")
    rows = records(documents, scratch)
    source = rows.select("row", words("record.text").alias("words"))
    hit = _matched(source, benchmark, length, scratch).filter("n_hit > 0")
    return rows.join(hit, "row", "left_anti").select("record.*")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words and items that every document shares with the table ``benchmark``, the items as a digest."""
    found = contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated", "n_near")
