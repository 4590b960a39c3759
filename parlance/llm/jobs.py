"""Corpus jobs: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as
``<name>.parquet``. Every job covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.llm import (
    chosen_path,
    katz,
    line_templates,
    mixing,
    positional_index,
    quality_model,
    quality_rules,
    simhash,
    substrings,
    token_alignment,
    toxicity,
    warc,
)
from parlance.store import job_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and the verdict of the quality rules.

    ``base_failed`` marks documents that are too short or mostly repeat themselves.
    """
    judged = quality_rules.judge(_table(spark, data_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("kept")).alias("kept"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across the corpus."""
    cleaned = line_templates.drop_recurring_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("row.doc_id", F.col("kept_text").alias("text"), "n_lines", "n_dropped")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id it is linked to."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in windows of benchmark passages, and of which passages."""
    found = positional_index.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("spans", lambda s: s["item"].cast("string"))))
    items = F.filter(items, lambda i: i.isNotNull())
    counted = found.select(
        F.col("id").alias("doc_id"), "n_words", positional_index.hit_words(F.col("spans")).alias("n_hit"), items.alias("items")
    )
    return counted.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        positional_index.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources at smoothed weights."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", F.length("text").alias("chars"))
    return mixing.mix(docs, size=F.col("chars")).select("row.doc_id", "row.source", "slot", "block", "epoch")


def _held_out(folds: int, held: int) -> Column:
    """True for the documents whose labels or texts a model must not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a string-kernel machine that learns from two thirds of the labels."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~_held_out(3, 1))
    machine = toxicity.fit(*toxicity.sample(docs, labels, "toxic"))
    scored = docs.select("doc_id", _held_out(3, 1).alias("held_out"), toxicity.score(F.col("text"), machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a quadratic discriminant that learns from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~_held_out(5, 0) & F.col("quality").isNotNull())
    # The statistics are a few numbers per document: computed once, then joined and scored.
    path = f"{job_folder(spark, 'quality_scores')}/statistics"
    quality_model.described(docs, "text", F.col("doc_id")).write.parquet(path)
    described = spark.read.parquet(path)
    classes = quality_model.fit(described.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))
    scored = described.select("doc_id", _held_out(5, 0).alias("held_out"), quality_model.score(classes).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back as captures, repeated payloads stored once."""
    folder = job_folder(spark, "archived_pages")
    warc.write_archives(_table(spark, data_dir, "pages"), f"{folder}/warc", "2024-01-01T00:00:00Z")
    # Of the payloads, only those of the metadata records are wanted here: they name the page.
    payload = F.when(F.col("type") == "metadata", F.col("payload"))
    warc.read_archives(spark, f"{folder}/warc").withColumn("payload", payload).write.parquet(f"{folder}/records")
    found = warc.captures(spark.read.parquet(f"{folder}/records"))
    page_id = F.regexp_extract(F.get("metadata", F.lit(0))["payload"].cast("string"), r"page-id: (-?\d+)", 1)
    declared = F.substring_index("response.declared_digest", ":", -1)
    damaged = (F.col("response.type") == "response") & (F.col("response.payload_digest") != declared)
    pages = found.select(
        page_id.try_cast("long").alias("page_id"),
        F.col("response.type").alias("record_type"),
        F.when(damaged, F.raise_error(F.lit("a payload differs from its digest"))).otherwise(declared).alias("payload_digest"),
        F.col("response.payload_bytes").alias("payload_bytes"),
    ).checkpoint()
    stored = (
        pages.where((F.col("record_type") == "response") & (F.col("payload_bytes") >= warc.REVISIT_BYTES))
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("stored_id"), F.max("payload_bytes").alias("stored_bytes"))
    )
    revisit = F.col("record_type") == "revisit"
    return pages.join(stored, "payload_digest", "left").select(
        "page_id",
        F.when(revisit, F.col("stored_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.when(revisit, F.col("stored_id")).alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat passages of documents with smaller ids, and a digest of the rest."""
    cut = substrings.remove_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a Katz model of six sevenths of them, and under word frequencies."""
    scored, model = katz.score_documents(_table(spark, data_dir, "documents"), ~_held_out(7, 2))
    scored = scored.withColumnRenamed("id", "doc_id")
    tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scored.select("doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known", tokens, "base_score", "score")


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model overlap in every document.

    ``tokenizers`` is the folder of both vocabularies; by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = token_alignment.align(
        _table(spark, data_dir, "documents"),
        f"{folder}/byte_bpe_50k.json",
        f"{folder}/piece_bpe_32k.model",
        job_folder(spark, "aligned_tokens"),
    )
    figures = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return found.select(F.col("id").alias("doc_id"), *figures)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates that share 85 percent of their three-word shingles; ``kept`` marks one of each group."""
    groups = chosen_path.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
