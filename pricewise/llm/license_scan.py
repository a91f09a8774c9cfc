"""Recognition of licence notices in texts by diagonal voting.

Every pair of neighbouring words is joined to the places where the templates have it.  A match of word ``i`` of a text
with word ``j`` of a template votes for the diagonal ``i - j``, the place where the template would begin.  A full vote is
a literal copy; votes of neighbouring diagonals count together, which finds notices with words added or left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases whose literal occurrence names a licence.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Usual notices by licence, each of at most 60 words.
NOTICES = [
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("apache", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("apache", "distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "released under the mit license"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by", "licensed under cc by 4 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]
#: Diagonals at most this far apart count together; a notice is found from this share of its word pairs.
REACH = 3
MIN_SHARE = 0.7


def license_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, in lower case; none for null."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), lambda w: w != "")


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: list[tuple[str, str]]) -> DataFrame:
    """A row for each word pair of each template; at most 61 for one template."""
    rows = []
    for number, (label, text, literal) in enumerate(
            [(label, text, True) for text, label in phrases.items()] + [(label, text, False) for label, text in notices]):
        parts = text.split()
        if not 2 <= len(parts) <= 62:
            raise ValueError(f"a template needs 2 to 62 words: {text!r}")
        rows += [(number, label, literal, len(parts) - 1, j, parts[j], parts[j + 1]) for j in range(len(parts) - 1)]
    return spark.createDataFrame(rows, "template int, label string, literal boolean, pairs int, j int, w0 string, w1 string")


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  min_share: float = MIN_SHARE) -> DataFrame:
    """Spans of licence text: ``doc_id, row_key, label, literal, start, share``.

    ``start`` is the word where the template begins (a notice cut off at its front can begin before word 0) and ``share``
    the part of its word pairs that was found.  ``row_key`` tells apart rows of one ``doc_id`` with different texts; equal
    rows give one set of spans.  Null and empty texts have none.
    """
    words = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), license_words(F.col("text")).alias("words"))
    pairs = (words.select("doc_id", "row_key", "words", F.posexplode("words").alias("i", "w0"))
             .select("doc_id", "row_key", "i", "w0", F.get("words", F.col("i") + 1).alias("w1")))
    templates = template_pairs(docs.sparkSession, phrases, notices)
    key = ["doc_id", "row_key", "template", "label", "literal", "pairs"]
    votes = (pairs.join(F.broadcast(templates), ["w0", "w1"])  # the templates are the short lists above
             .groupBy(*key, (F.col("i") - F.col("j")).alias("start"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("j"))).alias("found")))
    literal = votes.where("literal and bit_count(found) = pairs").withColumn("share", F.lit(1.0))
    near = Window.partitionBy(*key).orderBy("start").rangeBetween(-REACH, REACH)
    merged = (votes.where("not literal")
              .withColumn("share", F.bit_count(F.bit_or("found").over(near)) / F.col("pairs")).where(F.col("share") >= min_share))
    return literal.unionByName(merged).select("doc_id", "row_key", "label", "literal", "start", "share")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its word count, places of licence phrases, and licences named by phrases and by notices."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = find_licenses(docs).groupBy(F.col("doc_id").alias("id"), "row_key").agg(
        F.count_if("literal").alias("n_base"),
        F.min(F.when(F.col("literal"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("literal"), F.col("start"))).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(F.col("literal"), F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"), F.max("share").alias("score"))
    counted = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
                          F.size(license_words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found, "row_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
