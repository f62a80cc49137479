"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and works on what its predecessor kept.  All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import jaccard_join, language, line_dedup, mixing, packing
from churnscope.session import output_root


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in no language (without a letter) and write the predicted one to ``lang``."""
    found = language.label_documents(docs, language.fit_profiles(docs))
    return found.where(F.col("lang") != language.UNKNOWN)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that earlier documents have; drop documents of which nothing is left."""
    cut = line_dedup.cut_repeated_passages(docs)
    kept = cut.where((F.col("cut_words") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop("cut_words")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    return jaccard_join.first_of_each_group(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the languages meet their target shares."""
    return mixing.resample(docs, mixing.fit_domains(docs, "lang"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("repeated lines", cut_repeated_lines),
    ("near copies", drop_near_copies),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    root = output_root(spark)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{root}/stage-{i}")
        docs = spark.read.parquet(f"{root}/stage-{i}")
    return docs
