"""Finding licence statements in texts.

All runs of three words are joined by hash to their places in licence templates. A
match votes for a diagonal: the place where the template would begin in the text. A
template without gaps gathers its votes on one diagonal. Words that were added or left out
move the rest to a neighbouring one, so neighbours are merged before the votes are
judged. A span counts each place of the template once, and must hold the words that tell
the licence from others with nearly the same notice. Everything here is a Spark expression or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.tables import row_key

#: Short statements that must stand word for word, and their licences.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Sentences from licence notices, found even if some words differ.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at http www"
    " apache org licenses license 2 0": "apache-2",
    "licensed under the creative commons attribution noncommercial": "cc-by-nc",
    "licensed under the creative commons attribution non commercial": "cc-by-nc",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met": "bsd",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the"
    " free software foundation": "gpl",
    "licensed under the gnu general public license version": "gpl",
}

#: What a notice must say to count for its licence: others differ from it in these words only.
TELLING = {"apache-2": "apache", "cc-by-nc": "commercial", "gpl": "gnu general public"}

RUN = 3  # words
SHIFT = 8  # words that a text may add or leave out between two matches of a notice

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Lower-cased runs of letters, digits and non-ASCII characters; null has none."""
    # The Kelvin sign is the one non-ASCII letter that lower() turns into an ASCII one.
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u00e5")))
    return F.filter(F.split(lower, NOT_WORDS), lambda w: w != "")


def _runs(words: Column) -> Column:
    """The hash of each word with the two after it, and its place."""
    hashes = F.transform(words, lambda w, i: F.struct(i.alias("at"), F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash")))
    return F.slice(hashes, F.lit(1), F.greatest(F.lit(0), F.size(words) - (RUN - 1)))


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    rows = [(t, label, exact) for exact, texts in ((True, phrases), (False, notices)) for t, label in texts.items()]
    words = spark.createDataFrame(rows, "template string, label string, exact boolean").withColumn("words", _words(F.col("template")))
    telling = F.coalesce(*(F.when(~F.col("exact") & (F.col("label") == label), F.lit(said)) for label, said in TELLING.items()))
    words = words.withColumn("telling", telling)
    runs = words.select("*", (F.size("words") - (RUN - 1)).alias("runs"), F.inline(_runs(F.col("words"))))
    # A template that doesn't have the telling words itself asks for none.
    asked = F.coalesce(F.array_join("words", " ").contains(F.col("telling")), F.lit(False))
    tells = ~asked | F.array_join(F.slice("words", F.col("at") + 1, RUN), " ").contains(F.col("telling"))
    return runs.select("template", "label", "exact", "runs", "at", "hash", tells.alias("tells"))


def find_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, coverage: float = 0.6
) -> DataFrame:
    """Licence labels of every whole text, and where its exact phrases stand.

    ``phrases`` and ``notices`` map texts of three words or more to labels. A phrase
    counts at each place where its words stand one after the other; a notice counts
    if ``coverage`` of its word runs are found in order, with those that ``TELLING`` has for its label. Returns doc_id, n_words, n_base (places
    of phrases), first_word and last_word (smallest and largest start of one, from 0),
    base_labels and labels (sorted arrays, the latter with the notices' labels) and score, the best
    coverage. Null and empty texts have no words. Rows that repeat a doc_id are
    documents of their own.
    """
    texts = docs.select("doc_id", row_key("doc_id", "text").alias("key"), _words(F.col("text")).alias("words"))
    templates = _templates(docs.sparkSession, phrases, notices)
    votes = (
        texts.select("key", F.inline(_runs(F.col("words"))))
        .join(F.broadcast(templates.withColumnRenamed("at", "template_at")), "hash")  # a few hundred rows
        .groupBy("key", "template", "label", "exact", "runs", (F.col("at") - F.col("template_at")).alias("diagonal"))
        .agg(F.collect_set("template_at").alias("places"), F.bool_or("tells").alias("tells"))
    )
    order = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -SHIFT - 1).over(order) > SHIFT)
    spans = (
        votes.withColumn("span", F.sum(apart.cast("int")).over(order))
        .groupBy("key", "template", "label", "exact", "runs", "span")
        .agg(
            F.min("diagonal").alias("start"),
            (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.col("runs")).alias("covered"),
            F.bool_or("tells").alias("tells"),
        )
        .where("tells")
        .where(F.when(F.col("exact"), F.col("covered") == 1).otherwise(F.col("covered") >= coverage))
    )
    exact = F.col("exact")
    found = spans.groupBy("key").agg(
        F.count(F.when(exact, 1)).alias("n_base"),
        F.min(F.when(exact, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("start"))).cast("long").alias("last_word"),
        F.array_sort(F.collect_set(F.when(exact, F.col("label")))).alias("base_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.max("covered").alias("score"),
    )
    none = F.array().cast("array<string>")
    return texts.select("doc_id", "key", F.size("words").cast("long").alias("n_words")).join(found, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", none).alias("base_labels"),
        F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
