"""Raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it kept. ``run`` writes every stage's
result under the shared checkpoint folder and continues from there, so a stage
that fails doesn't cost the earlier ones their work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm import decontamination, language_id, line_dedup, ngram_join, packing
from tarifflow.sources.snapshot import stage
from tarifflow.sources.tables import read_table


#: Near copies share at least so many hundredths of their runs of so many words.
NEAR_COPY = {"shingle": 5, "percent": 80}


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; those without any letter go."""
    known = language_id.predict(docs, *language_id.train(docs)).where(F.col("lang_pred") != language_id.UNKNOWN)
    return docs.join(known.select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those of which nothing is left go."""
    left = line_dedup.remove_repeated_chunks(docs).where("removed_chunks = 0 OR trim(text) != ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    first = ngram_join.link_documents(docs, **NEAR_COPY).where("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    found = decontamination.find_items(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document in pieces, with each piece's place in a training sequence."""
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = stage(pieces, "pieces")
    places = packing.place(pieces.select("doc_id", "start", "length"))
    return pieces.join(places.drop("length"), ["doc_id", "start"])


STAGES = [
    ("language", keep_known_languages),
    ("passages", drop_repeated_passages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
