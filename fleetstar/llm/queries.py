"""The text jobs as functions of (spark, source_dir), each over its whole table.

`source_dir` holds `documents.parquet`, `labels.parquet` and `pages.parquet`. The folder of
tokenizer files is an argument that defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.llm import (
    alignment,
    bpe,
    exact_dedup,
    fingerprints,
    infill,
    ngram_join,
    ngram_model,
    packing,
    quality,
    repeated_spans,
    reputation,
    secret_scan,
    toxicity,
)
from fleetstar.llm.texts import id_remainder, read_text_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def toxicity_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected toxicity grade of every document, and whether it is rejected."""
    docs, labels = (read_text_table(spark, source_dir, t) for t in ("documents", "labels"))
    return toxicity.score_toxicity(docs, toxicity.fit_severity(docs, labels))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited form and with the next document."""
    return fingerprints.fingerprint_neighbours(read_text_table(spark, source_dir, "documents"))


def bpe_round_trip(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    docs = read_text_table(spark, source_dir, "documents")
    return bpe.token_digests(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the copy that stays, and how many there are."""
    return exact_dedup.find_copies(read_text_table(spark, source_dir, "documents"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labelled ones."""
    docs, labels = (read_text_table(spark, source_dir, t) for t in ("documents", "labels"))
    weights = quality.fit_quality(docs, labels.where(id_remainder(4) != 2))
    scored = quality.score_quality(docs, weights)
    return scored.select("doc_id", (id_remainder(4) == 2).alias("held_out"), "score", "predicted")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by its host's reputation.

    A page shows the document numbered in its path. It counts as bad where that
    document is labelled toxic or of low quality.
    """
    pages, labels = (read_text_table(spark, source_dir, t) for t in ("pages", "labels"))
    host, path = reputation.split_url()
    shown = F.regexp_extract(path, r"^/[a-z]+/(\d{1,18})", 1).try_cast("long")
    bad = F.greatest(F.col("toxic"), 1 - F.col("quality"))
    outcomes = pages.select(host.alias("host"), shown.alias("doc_id")).join(
        labels.select("doc_id", bad.alias("bad")), "doc_id"
    )
    return reputation.filter_urls(pages, outcomes)


def without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document, less the passages that an earlier place already holds."""
    return repeated_spans.remove_repeats(read_text_table(spark, source_dir, "documents"))


def language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """log10 probability of every document, learnt from six sevenths of them."""
    docs = read_text_table(spark, source_dir, "documents")
    scored = ngram_model.score_texts(docs, docs.where(id_remainder(7) != 2))
    return scored.withColumn("held_out", id_remainder(7) == 2)


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    docs = read_text_table(spark, source_dir, "documents")
    pieces = packing.pack(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document its number of shingles and the smallest id of its group of near copies."""
    rule = ngram_join.Rule(words=3, like=9, of=10)
    return ngram_join.link_documents(read_text_table(spark, source_dir, "documents"), rule)


def secrets_found(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds keys or passwords, and how many of each known form."""
    found = secret_scan.find_secrets(read_text_table(spark, source_dir, "documents"))
    kinds = F.transform("known", lambda s: s["kind"])
    rest = {kind: F.size(F.array_remove(kinds, kind)) for kind in secret_scan.FORMS}
    counts = [(F.size("known") - left).cast("long").alias(f"n_{kind}") for kind, left in rest.items()]
    known = secret_scan.written_spans(F.col("known"))
    every = secret_scan.written_spans(F.concat("known", "random"))
    return found.select("doc_id", *counts, F.sha2(known, 256).alias("base_sha256"), every.alias("spans"))


def cut_for_infilling(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document is cut at line ends and reordered, with digests of the result and of the text restored from it."""
    return infill.fill_in_middle_digests(read_text_table(spark, source_dir, "documents"))


def aligned_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece model overlap in every document."""
    files = (tokenizer_file(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align_documents(read_text_table(spark, source_dir, "documents"), *files)
