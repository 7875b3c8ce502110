"""Group the spelling variants of a vocabulary: words that are one letter apart.

Every word is a path in a trie of prefixes and, read backwards, in a trie of
suffixes.  A word with one letter skipped is a pair of nodes: the prefix before
the letter and the suffix after it.  So is a place between two letters of a
whole word.  Two words are one letter apart exactly if two such pairs meet:

- skip meets skip: one letter is replaced;
- skip meets whole: one letter is inserted or deleted.

The number of a node is a hash of the letters on its path, so nodes need no
exchange to get the same number everywhere.  A pair of numbers has 128 bits, so
different pairs don't meet by chance.  Words that meet at a pair differ in one
letter, so their number is bounded by the alphabet, not by the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.packed import RunHash, mix
from quarry.llm.tables import Scratch

MIN_LENGTH = 7
MIN_COUNT = 2
#: A word is a form of a near word that is so many times as frequent.
FREQUENT = 10

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PAIRS = "prefix long, suffix long, id long, n long, whole boolean, last boolean"


def letter_runs(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """``doc_id`` and ``word`` for each maximal run of Latin letters of at least ``min_length``, A-Z lower-cased.

    A NULL or empty text has none.
    """
    runs = F.explode(F.split("text", r"[^A-Za-zÀ-ÿ]+")).alias("word")
    lower = F.translate("word", _CAPITALS, _CAPITALS.lower()).alias("word")
    return documents.select("doc_id", runs).filter(F.length("word") >= max(min_length, 1)).select("doc_id", lower)


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of trie nodes of each word: one for each letter skipped and for each place between letters."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        stops = np.cumsum(sizes)
        path = RunHash(mix((letters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)))
        for whole in (False, True):
            places = sizes + whole
            word = np.repeat(np.arange(len(words)), places)
            start, stop = (stops - sizes)[word], stops[word]
            at = start + np.arange(len(word)) - np.repeat(np.cumsum(places) - places, places)
            after = at if whole else at + 1
            # Skipping any letter of "ll" gives the same rest, so only the last one stands for an inserted letter.
            last = np.ones(len(at), bool)
            if not whole:
                inner = np.flatnonzero(after < stop)
                last[inner] = letters[at[inner]] != letters[after[inner]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(path(start, at).view(np.int64)),
                    pa.array(path(after, stop).view(np.int64)),
                    batch.column("id").take(pa.array(word)),
                    batch.column("n").take(pa.array(word)),
                    pa.array(np.full(len(at), whole)),
                    pa.array(last),
                ],
                ["prefix", "suffix", "id", "n", "whole", "last"],
            )


def _meet(a: Column, b: Column) -> Column:
    """Whether two entries of one pair of nodes are different words one letter apart."""
    return (a.id != b.id) & F.when(a.whole, b.last & ~b.whole).when(b.whole, a.last).otherwise(True)


def _near_words(words: DataFrame) -> DataFrame:
    """Per ``id`` with near words: their number and the most frequent one, as ``best.id`` and ``-best.less``."""
    entry = F.struct("id", "n", "whole", "last")
    met = (
        words.select("word", "id", "n")
        .mapInArrow(_node_pairs, _PAIRS)
        .groupBy("prefix", "suffix")
        .agg(F.collect_list(entry).alias("entries"))
        .filter(F.size("entries") > 1)
    )

    def neighbours(a: Column) -> Column:
        others = F.filter("entries", lambda b: _meet(a, b))
        return F.struct(
            a.id.alias("id"), F.transform(others, lambda b: F.struct((-b.n).alias("less"), b.id.alias("id"))).alias("near")
        )

    found = met.select(F.explode(F.transform("entries", neighbours)).alias("e")).filter(F.size("e.near") > 0)
    return found.groupBy("e.id").agg(
        F.sum(F.size("e.near")).alias("n_near"), F.min(F.array_min("e.near")).alias("best")
    )


def _last_forms(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Per ``id`` the last of its forms, ``root``; ``forms`` has ``id`` and ``form``.

    A form is several times as frequent as its word, so chains are short and
    never circular.  Each round doubles the steps taken.
    """
    steps = scratch.write(forms.select("id", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not steps.filter("moved").isEmpty():
        onward = steps.select(F.col("id").alias("root"), F.col("root").alias("next"))
        further = steps.join(onward, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        before, steps = steps, scratch.write(further)
        scratch.drop(before)
    return steps.select("id", "root")


def spelling_variants(runs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Every frequent enough word of ``runs`` (column ``word``) with the word that it may be a misspelling of.

    Words have ``min_length`` code points and ``min_count`` occurrences ``n`` or
    more.  Two are near if exactly one code point is inserted, deleted or
    replaced.  ``form`` is the near word with the largest ``n`` (of equals, the
    first in code-point order) if that is :data:`FREQUENT` times the word's
    own, else NULL; ``form_n`` is its count and ``n_near`` the number of near
    words.  ``root`` follows the forms to the last one and is the word itself
    if it has none.  NULL words are left out and other columns ignored; an
    empty table gives an empty one.  Work grows with a word's length, not its square.
    """
    scratch = Scratch(runs.sparkSession, "spelling")
    counted = runs.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    # Ids ascend with the words, so the smaller id is the first word in code-point order.
    words = scratch.write(
        counted.filter(F.col("n") >= min_count).orderBy("word").withColumn("id", F.monotonically_increasing_id())
    )
    form = F.when(-F.col("best.less") >= FREQUENT * F.col("n"), F.col("best"))
    near = words.join(_near_words(words), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form.alias("best")
    )
    near = scratch.write(near)
    roots = _last_forms(near.filter("best is not null").select("id", F.col("best.id").alias("form")), scratch)
    form_words = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    root_words = words.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    linked = (
        near.filter("best is not null")
        .select("id", F.col("best.id").alias("form_id"), (-F.col("best.less")).alias("form_n"))
        .join(form_words, "form_id")
        .join(roots, "id")
        .join(root_words, "root")
        .select("id", "form", "root_word", "form_n")
    )
    return near.join(linked, "id", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"
    )
