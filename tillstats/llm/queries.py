"""Queries that run each operator with its default parameters on a directory of Parquet tables.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``conversations``. Each query returns a report
with one row per document, conversation or packed piece, with the operator's output text replaced by a digest.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillstats.llm import decontamination, licenses, packing, quality, toxicity
from tillstats.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tillstats.llm.repeated_bytes import remove_repeated_bytes
from tillstats.llm.repeated_lines import find_repeated_lines
from tillstats.llm.repeated_words import remove_repeated_words

TOKENIZER_FILE = "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level tokenizer under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. A 20% split, marked ``held_out``, is excluded from training."""
    documents = table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(
        documents, table(spark, data_dir, "labels").where(~is_held_out)
    )
    return model.score(documents).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlapping word count, matching benchmark items and contamination flag."""
    contamination = decontamination.find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document. The ``base`` columns cover key phrase matches only."""
    return licenses.scan_licenses(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places) AS first_word",
        "array_max(places) AS last_word",
        "array_join(phrase_labels, ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the base and learned quality rules."""
    documents = table(spark, data_dir, "documents")
    return quality.assess_quality(
        documents, quality.fit_rules(documents, table(spark, data_dir, "labels"))
    )


def repeated_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document when only the first occurrence of each 100-byte substring is kept."""
    return remove_repeated_bytes(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_word_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed per document when each 13-gram is kept only in the first document containing it."""
    return remove_repeated_words(table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_words, 256) AS kept_sha256"
    )


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the runs of lines that occur earlier in the corpus, plus their positions."""
    return find_repeated_lines(table(spark, data_dir, "documents"))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and an 85% similarity threshold."""
    return near_duplicate_groups(
        table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack the documents into 1,024-token sequences and report the position of each piece."""
    documents = table(spark, data_dir, "documents")
    return packing.explode_pieces(
        packing.pack_documents(
            documents, tokenizer_path or get_default_tokenizer_path()
        )
    ).drop("token_ids")
