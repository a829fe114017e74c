"""The corpus operators, each applied to its whole table in a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, decontamination, language, near_duplicates, near_vectors, secret_scan, sharding, token_counts
from quarry.sources.files import read_table


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that lie in verbatim benchmark passages, and the items concerned."""
    docs, benchmark = (read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    return decontamination.benchmark_matches(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of the token ids of each document and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode(read_table(spark, sf_dir, "documents"), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, digest and places of the secrets in each document."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in secret_scan.BASE_KINDS
    ]
    return secret_scan.find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of each document, by sets of three-word shingles."""
    found = near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"), width=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A place for each document in sixteen shards, and its shard if a seventeenth came."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    rows = read_table(spark, sf_dir, "documents").select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    tree = sharding.even_tree(regions=2, racks=2, shards=4)
    placed = sharding.place(rows, "doc_id", tree, sharding.with_new_region(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, sf_dir, "documents")
    model = language.fit_language_model(docs.where(~held_out))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of each embedding, by a cosine of at least 0.95."""
    return near_vectors.near_vectors(read_table(spark, sf_dir, "embeddings"), threshold=0.95)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of each document, and whether it is longer than a context of 1024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(read_table(spark, sf_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
