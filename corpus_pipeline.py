"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns. The first stage filters
out null and empty texts, and the second deduplicates rows by id. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, nvl

from tillstats.llm import (
    decontamination,
    near_duplicates,
    packing,
    quality,
    repeated_lines,
)
from tillstats.llm.frames import store_outcome
from tillstats.llm.queries import get_default_tokenizer_path, table


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if ``docs`` has that column."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", nvl(length("text").cast(docs.schema["n_chars"].dataType), "n_chars")
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from labelled documents."""
    return quality.drop_rejected(
        docs, quality.fit_rules(docs, table(spark, sf_dir, "labels"))
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left empty."""
    return _refresh_char_counts(repeated_lines.drop_repeated_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and remove the overlapping text from the rest."""
    return _refresh_char_counts(
        decontamination.decontaminate(docs, table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return one row per piece, with its position and tokens."""
    return packing.explode_pieces(
        packing.pack_documents(docs, get_default_tokenizer_path())
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized as Parquet in shared storage and released once the next output is written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return store_outcome(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
