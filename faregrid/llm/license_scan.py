"""Find licence notices in documents by diagonal voting, with DataFrame operations only.

The word pairs of every document are hashed and joined to the positions they have
in the licence templates. A match votes for a diagonal: its place in the document
minus its place in the template. A notice that was edited slightly spreads over
neighbouring diagonals, so these are merged before a span is verified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregrid.sources.tables import ensure_checkpoint_dir

#: Characters between words; words are runs of ASCII letters and digits and of all non-ASCII characters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence wherever they stand whole.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

#: Sentences of common licence notices; one counts if most of it is there.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
]


def _template_pairs(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """One row for each word pair of each template."""
    rows = []
    for number, (label, text) in enumerate([*phrases, *notices]):
        words = text.split()
        for at, (first, second) in enumerate(zip(words, words[1:])):
            rows.append((number, label, number < len(phrases), len(words) - 1, at, first, second))
    return spark.createDataFrame(rows, "template int, label string, whole boolean, pairs int, at int, first string, second string")


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
    max_drift: int = 2, min_coverage: float = 0.75,
) -> DataFrame:
    """Scan every document for licence phrases and notices.

    Returns doc_id, n_words, n_base (places of whole phrases), first_word and last_word
    (first and last start of one, null without any), base_labels (labels of the phrases),
    labels (also those of notices found to ``min_coverage``), both distinct, sorted and
    comma-joined, and score (best coverage of any template, 1 for a whole phrase).
    Words are compared in lower case. Null and empty texts have no words. An id stands for one
    document: repeated rows of an id are reported each, with the matches found in any of them.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    templates = _template_pairs(spark, phrases, notices).withColumn("pair", F.xxhash64("first", "second"))
    known = [row[0] for row in templates.select("pair").distinct().collect()]

    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), BETWEEN_WORDS), "")
    word = F.col("words").__getitem__
    starts = F.when(F.size("words") > 1, F.sequence(F.lit(0), F.size("words") - 2))
    scanned = (
        docs.select(F.col(id_col).alias("doc_id"), words.alias("words"))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.transform(
                F.filter(starts, lambda i: F.xxhash64(word(i), word(i + 1)).isin(known)),
                lambda i: F.struct(i.alias("start"), word(i).alias("first"), word(i + 1).alias("second")),
            ).alias("hits"),
        )
        .checkpoint()
    )
    votes = (
        scanned.select("doc_id", F.inline("hits"))
        .withColumn("pair", F.xxhash64("first", "second"))
        .join(F.broadcast(templates), ["pair", "first", "second"])
        .withColumn("diagonal", F.col("start") - F.col("at"))
        .groupBy("doc_id", "template", "label", "whole", "pairs", "diagonal")
        .agg(F.collect_set("at").alias("found"))
    )
    in_order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > max_drift, F.lit(True)) | F.col("whole")
    spans = (
        votes.withColumn("new", apart.cast("int"))
        .withColumn("span", F.sum("new").over(in_order))
        .groupBy("doc_id", "template", "label", "whole", "pairs", "span")
        .agg((F.size(F.array_distinct(F.flatten(F.collect_list("found")))) / F.first("pairs")).alias("coverage"), F.min("diagonal").cast("long").alias("start"))
    )
    whole = F.col("whole") & (F.col("coverage") == 1.0)
    joined = lambda found: F.array_join(F.array_sort(F.collect_set(F.when(found, F.col("label")))), ",")
    found = spans.groupBy(F.col("doc_id").alias("_id")).agg(
        F.count(F.when(whole, 1)).alias("n_base"),
        F.min(F.when(whole, F.col("start"))).alias("first_word"),
        F.max(F.when(whole, F.col("start"))).alias("last_word"),
        joined(whole).alias("base_labels"),
        joined(whole | (~F.col("whole") & (F.col("coverage") >= min_coverage))).alias("labels"),
        F.max("coverage").alias("score"),
    )
    return scanned.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")],
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
