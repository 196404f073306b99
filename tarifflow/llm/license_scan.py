"""Finds licence notices by diagonal voting.

Every pair of neighbouring words of a text is hashed and joined with the same
pairs of the templates. A pair at word ``p`` of the text and word ``q`` of the
template votes for the diagonal ``p - q``, so a notice that stands in the text
word for word puts all its votes on one diagonal. Diagonals next to each other
are merged, since an added or missing word moves the rest of a notice to the
next one. A merged span counts when enough of the template voted for it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarifflow.llm.arrays import WordScanner, mix64, text_chunks, word_bytes
from tarifflow.sources.tables import read_table

#: Phrases of which every exact place is reported, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices that are also found with some words changed, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "this work is licensed under the gnu general public license": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the gnu affero general public license": "agpl",
    "licensed under the mozilla public license": "mpl",
    "licensed under the bsd 3 clause license": "bsd",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
}
#: Share of a notice's word pairs that a span must hold.
COVERED = 0.85
#: Words that may be added or missing between two parts of one notice.
SLACK = 3

#: ASCII letters and digits and all other characters make words; punctuation and blanks end them.
_SCANNER = WordScanner(word_bytes(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])))


def _pairs(texts: pa.Array):
    """For each row the number of its words and the hashes of its neighbouring pairs."""
    for chunk in text_chunks(texts):
        words, rows = _SCANNER.scan(chunk)
        pairs = mix64(words[:-1] * np.uint64(3) + words[1:]).view(np.int64)
        for a, b in zip(rows[:-1], rows[1:]):
            yield b - a, pairs[a:max(a, b - 1)]


def word_pairs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``pairs``, the hash of each word and the next; a null text has no words."""
    def scan(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                counts, pairs = zip(*_pairs(part.column("text")))
                offsets = np.concatenate(([0], np.cumsum([len(p) for p in pairs]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(offsets, np.concatenate(pairs))],
                                                 ["doc_id", "n_words", "pairs"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, n_words long, pairs array<long>")


def find_notices(pairs: DataFrame, templates: dict[str, str]) -> DataFrame:
    """Spans of the templates in the output of :func:`word_pairs`.

    Columns: ``doc_id``, ``template``, ``label``, ``first_word``, ``exact``
    (all words in a row) and ``covered``, the share of the template's pairs
    found. ``templates`` maps a notice in lower-case words to its label; its
    size, not the documents', is that of the broadcast table.
    """
    rows = [(hash, k, at, len(own), text, label) for k, (text, label) in enumerate(templates.items())
            for _, own in _pairs(pa.array([text])) for at, hash in enumerate(own.tolist())]
    known = pairs.sparkSession.createDataFrame(rows, "pair long, id int, at int, size int, template string, label string")
    votes = pairs.select("doc_id", F.posexplode("pairs").alias("place", "pair")).join(F.broadcast(known), "pair")
    diagonals = (votes.groupBy("doc_id", "id", "template", "label", "size", (F.col("place") - F.col("at")).alias("diagonal"))
                 .agg(F.count("*").alias("votes"), F.min("at").alias("low")))
    by_place = Window.partitionBy("doc_id", "id").orderBy("diagonal")
    # A whole notice never belongs to the one before or after it.
    apart = (F.col("votes") == F.col("size")) | (F.lag("votes").over(by_place) == F.col("size")) | (F.col("diagonal") - F.lag("diagonal").over(by_place) > SLACK)
    spans = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("apart").over(by_place)).groupBy("doc_id", "id", "template", "label", "size", "span")
             .agg(F.min(F.col("diagonal") + F.col("low")).cast("long").alias("first_word"), F.max("votes").alias("most"), F.sum("votes").alias("votes")))
    covered = F.least(F.lit(1.0), F.col("votes") / F.col("size"))
    return (spans.withColumn("covered", covered).where(F.col("covered") >= COVERED)
            .select("doc_id", "template", "label", "first_word", (F.col("most") == F.col("size")).alias("exact"), "covered"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are of exact
    phrases, ``labels`` also of notices; ``score`` is the share of the best
    match, 0 without any.
    """
    pairs = word_pairs(read_table(spark, root, "documents"))
    found = find_notices(pairs, PHRASES | NOTICES)
    base = F.col("exact") & F.col("template").isin(*PHRASES)
    kept = found.where(base | ~F.col("template").isin(*PHRASES))
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    hits = kept.groupBy("doc_id").agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"), joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined("label").alias("labels"), F.max("covered").alias("score"))
    return (pairs.select("doc_id", "n_words").join(hits, "doc_id", "left")
            .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}))
