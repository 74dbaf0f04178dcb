"""From raw documents to packed training sequences.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is stored and read again as the
next one's `docs`. All but the last keep the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetstar.llm import exact_dedup, ngram_join, packing, repeated_spans, toxicity
from fleetstar.llm.queries import tokenizer_file
from fleetstar.llm.texts import read_text_table
from fleetstar.session import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the severity model doesn't reject; it learns from those that are labelled."""
    model = toxicity.fit_severity(docs, read_text_table(spark, source_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return ngram_join.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, less the passages that an earlier one already holds."""
    return repeated_spans.remove_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The pieces of the training sequences, with their token ids."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to `documents`, each stored under the shared folder of the session."""
    folder = new_run_folder(spark, "corpus")
    docs = read_text_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
