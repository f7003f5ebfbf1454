"""Jobs of ``(spark, data_dir)`` that apply the corpus operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.llm import byte_bpe, chunks, decontaminate, divergence, language, pseudo_likelihood, repeats, set_join, shards, simhash, token_counts, topk

SHARDS = 40


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ranks_path() -> str:
    """The rank file of the multilingual vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the bytes decoded from them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.round_trip(docs, ranks_path()).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without byte strings of 400 that occur elsewhere too."""
    cut = repeats.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["size"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    return topk.top_products(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "vec_id % 100 = 0")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a masked model trained on all of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudo_likelihood.score_documents(docs, pseudo_likelihood.train_network(docs)).drop("text")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary of 32,000 pieces."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = token_counts.zipf_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(docs, vocabulary).drop("text")


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parts of every document that occur earlier, found as content-defined chunks."""
    rows = chunks.repeated_chunks(_table(spark, data_dir, "documents").select("doc_id", "text"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, part: n + part["size"])
    return rows.select("doc_id", "n_bytes", "n_chunks", size.alias("n_removed"), "removed")


def held_out() -> Column:
    """A fifth of the documents, by a checksum of their id, that language profiles never see."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from the documents not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    profiles = language.learn_profiles(docs.where(~F.col("held_out")))
    return language.identify(docs.drop("lang"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and in which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle; shards hold equally many rows."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shards.assign_shards(rows, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicates."""
    groups = simhash.simhash_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word shingles; the smallest id of each group is kept."""
    groups = set_join.set_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that mark each source."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))
