"""A training corpus from raw documents, in five stages.

Each stage takes what the one before kept and returns a table of documents again; the last returns tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tracemill.llm import byte_bpe, decontaminate, language, repeats, simhash
from tracemill.llm.queries import ranks_path
from tracemill.session import Scratch


#: Bytes of the shortest passage that may stand in one document only: some 30 words.
PASSAGE_BYTES = 200


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is recognised."""
    return language.drop_unrecognised(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def passages_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each passage that several documents share in one of them."""
    return repeats.cut_repeats(docs, PASSAGE_BYTES)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), ranks_path())
    return encoded.select("doc_id", "lang", "source", "token_ids", "restored")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", passages_once),
    ("benchmark_passages", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again as the next input."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
