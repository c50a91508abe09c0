"""Ready-made corpus queries over the tables of a data folder, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from crashscope.llm import (
    jaccard, line_rules, metric_join, mixing, packing, passage_quality, personal_data, secret_scan, sharding, token_files, vector_search, whitening,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def span_list(spans: Column, kinds: tuple[str, ...]) -> Column:
    """The spans of some kinds as text: kind:begin:end, joined by commas."""
    listed = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(listed, lambda s: F.concat_ws(":", s["kind"], s["begin"].cast("string"), s["end"].cast("string"))), ",")


def span_report(found: DataFrame, base: tuple[str, ...], every: tuple[str, ...]) -> DataFrame:
    """Per document: spans counted by base kind, a digest of the base spans, and all spans as text."""
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in base]
    counts = [(F.size("spans") - others).cast("long").alias(f"n_{kind}") for kind, others in zip(base, counts)]
    digest = F.sha2(span_list(F.col("spans"), base), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, span_list(F.col("spans"), every).alias("spans"))


def line_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold enough content lines, with the counts behind the length and repetition rules."""
    return line_rules.apply_line_rules(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")).drop("content_lines")


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and slot for every document, with near equal bytes in each of 16 shards."""
    placed = sharding.shard_by_bytes(table(spark, data_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by fixed form and by the names that literals are assigned to."""
    return span_report(secret_scan.scan_secrets(table(spark, data_dir, "documents")), tuple(secret_scan.FORMS), secret_scan.KINDS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that a third of the ids is held out from."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out")
    labels = table(spark, data_dir, "labels").where(~held_out)
    scored = passage_quality.score_quality(table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents to compressed token files and reports each document's ids as read back."""
    files = token_files.write_token_files(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return span_report(personal_data.find_personal_data(table(spark, data_dir, "documents")), personal_data.BASE_KINDS, personal_data.KINDS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of up to 4096 tokens, one row a piece."""
    packed = packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_length", "step_id"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows with the highest inner product for every fiftieth embedding."""
    return vector_search.top_inner_products(table(spark, data_dir, "embeddings"), "vec_id % 50 = 0", k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.8 or more between their sets of five-word shingles."""
    return jaccard.similar_groups(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources to target weights takes."""
    return mixing.fair_queue(table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "queued")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates along the four main directions of variance, scaled to variance 1."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with one label that a cosine of 0.93 or more links."""
    return metric_join.link_similar_vectors(table(spark, data_dir, "embeddings"))
