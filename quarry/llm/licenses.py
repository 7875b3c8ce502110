"""Find license texts in documents by diagonal voting.

Every run of three words of a document is joined with the places where license
templates have the same run.  A copy of a template gives many such meetings
with one difference between the two places, a *diagonal*.  An inserted or
missing word moves the rest of the copy to a neighbouring diagonal, so
diagonals close to each other are merged.  What is left is verified by the
share of the template's words that stand there in order, since one changed
word breaks three runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.tables import Scratch, numbered, own_id, read, texts, word_pieces
from quarry.llm.wordlists import words

#: Phrases that name a license wherever their words stand in a row.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
#: License notices, of which a document may hold a changed copy.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in "
                 "compliance with the license"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike license"),
    ("all-rights-reserved", "all rights reserved"),
)
GRAM = 3
#: Diagonals at most so far apart belong to one copy.
DRIFT = 3
#: A copy must have more than this share of the words of a notice, in order.
COVERAGE = 0.75


def _template_grams(spark: SparkSession, phrases: Sequence, notices: Sequence) -> DataFrame:
    rows = []
    for exact, templates in ((True, phrases), (False, notices)):
        for label, text in templates:
            parts = text.split()
            grams = len(parts) - GRAM + 1
            for place in range(grams):
                rows.append((len(rows) - place, label, exact, grams, place, parts[place : place + GRAM], parts))
    grams = spark.createDataFrame(
        rows, "template int, label string, exact boolean, grams int, place int, gram array<string>, template_words array<string>"
    )
    return grams.withColumn("hash", F.xxhash64(*(F.col("gram")[i] for i in range(GRAM))))


def _in_order(pairs: Column) -> Column:
    """The length of the longest series of ``place`` and ``-at`` pairs in which both places grow."""
    at = F.transform(F.array_sort(pairs), lambda pair: -pair["back"])
    # The smallest end of a series of each length.
    ends = F.aggregate(
        at,
        F.array().cast("array<int>"),
        lambda ends, x: F.concat(
            F.filter(ends, lambda end: end < x),
            F.array(x),
            F.slice(F.filter(ends, lambda end: end >= x), F.lit(2), F.size(ends) + 1),
        ),
    )
    return F.size(ends)


def license_scan(documents: DataFrame, phrases: Sequence = PHRASES, notices: Sequence = NOTICES) -> DataFrame:
    """License phrases and notices in every document.

    ``phrases`` and ``notices`` are pairs of a label and at least three
    lower-case words.  A phrase counts where its words stand in a row; a notice
    where a span of the text has most of its words in order.  Returns ``doc_id``,
    ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (smallest and largest of them, words counted from 0),
    ``base_labels``, ``labels`` (of phrases and notices) and ``score`` (the
    largest share of a phrase or notice found, in runs of three words).  NULL and empty texts have no
    words and no labels.
    """
    scratch = Scratch(documents.sparkSession, "licenses")
    source = numbered(texts(documents).select("id", words("text").alias("words")), scratch)
    hashes = F.transform(
        F.sequence(F.lit(1), F.size("part") - GRAM + 1),
        lambda i: F.xxhash64(*(F.element_at("part", i + j) for j in range(GRAM))),
    )
    longest = max((len(text.split()) for _, text in (*phrases, *notices)), default=GRAM)
    pieces = word_pieces(source, longest).filter(F.size("part") >= GRAM)
    grams = pieces.select("*", F.posexplode(hashes).alias("offset", "hash"))
    grams = grams.withColumn("at", F.col("first") + F.col("offset")).filter("at >= start and at < stop")
    # The templates are a fixed list, so every task can hold them.
    templates = F.broadcast(_template_grams(documents.sparkSession, phrases, notices))
    met = grams.join(templates, "hash").filter(F.slice("part", F.col("offset") + 1, F.lit(GRAM)) == F.col("gram"))

    met = met.withColumn("diagonal", F.col("at") - F.col("place"))
    length = F.size("template_words")
    same = F.filter(
        F.sequence(F.lit(0), length - 1),
        lambda i: F.get("part", F.col("diagonal") - F.col("first") + i) == F.get("template_words", i),
    )
    pairs = F.transform(same, lambda i: F.struct(i.alias("place"), (-F.col("diagonal") - i).alias("back")))
    kind = ["row", "template", "label", "exact", "grams"]
    votes = (
        met.select(*kind, "diagonal", "place", length.alias("length"), pairs.alias("pairs"))
        .groupBy(*kind, "length", "diagonal")
        .agg(F.collect_set("place").alias("places"), F.first("pairs").alias("pairs"))
    )
    by_diagonal = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_diagonal)
    spans = (
        votes.withColumn("new", F.when(F.col("exact") | apart.isNull() | (apart > DRIFT), 1).otherwise(0))
        .withColumn("copy", F.sum("new").over(by_diagonal))
        .groupBy(*kind, "length", "copy")
        .agg(
            F.min("diagonal").alias("start"),
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
            F.flatten(F.collect_list("pairs")).alias("pairs"),
        )
        .withColumn("share", F.col("found") / F.col("grams"))
        .filter(F.when(F.col("exact"), F.col("share") == 1).otherwise(_in_order(F.col("pairs")) > COVERAGE * F.col("length")))
    )
    found = spans.groupBy("row").agg(
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).cast("long").alias("last_word"),
        F.collect_set(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"),
        F.max("share").alias("score"),
    )
    return source.select("row", "id", F.size("words").cast("long").alias("n_words")).join(found, "row", "left").select(
        own_id().alias("doc_id"),
        "n_words",
        F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
        "first_word",
        "last_word",
        *(F.coalesce(F.array_join(F.sort_array(c), ","), F.lit("")).alias(c) for c in ("base_labels", "labels")),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices found in every document."""
    return license_scan(read(spark, root, "documents"))
