"""DataFrame helpers shared by the operators."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    lit,
    max_by,
    rank,
    struct,
    to_json,
    when,
)

from tillstats.operators.sampling import sample_rows
from tillstats.storage.scratch import (
    Sized,
    materialize,
    materialize_sized,
    scratch_scope,
)

log = logging.getLogger(__name__)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
CANDIDATE_SPANS_SCHEMA = "doc_id bigint, start bigint, end bigint, witness binary"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "nvl(string(text), '') AS text"
    )


def select_texts_with_ids(documents: DataFrame) -> DataFrame:
    """Apply :func:`select_texts` and drop rows with a null id, which cannot be ordered within the corpus."""
    return select_texts(documents).where("doc_id IS NOT NULL")


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Rows with a null id are all kept.

    The initial duplicate check reads only the id column.
    """
    with_ids = documents.where("doc_id IS NOT NULL")
    row = struct("*")
    if with_ids.select("doc_id").groupBy("doc_id").count().where("count > 1").isEmpty():
        return documents
    log.warning("Some documents share a doc_id; one row of each is used")
    deduplicated = with_ids.groupBy("doc_id").agg(
        max_by(row, struct("text", to_json(row))).alias("row")
    )
    return deduplicated.select("row.*").union(documents.where("doc_id IS NULL"))


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``frame``."""
    existing_names = {column.lower() for column in frame.columns}
    while name in existing_names:
        name += "_"
    return name


def join_findings(documents: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left join ``findings`` on ``doc_id`` as a nullable struct column; return the DataFrame and the column name."""
    finding_col = unique_column_name(documents, "finding")
    # Avoid a broadcast join: findings grow with the corpus, and their compressed files understate their size.
    finding_structs = findings.select(
        struct(*findings.columns).alias(finding_col)
    ).hint("merge")
    return (
        documents.join(
            finding_structs, col("doc_id") == col(finding_col)["doc_id"], "left"
        ),
        finding_col,
    )


def group_spans_by_document(spans: DataFrame, *fields: str) -> DataFrame:
    """Collect ``start``, ``end`` and any extra ``fields`` into one ``spans`` array per ``doc_id``."""
    return spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end", *fields)).alias("spans")
    )


def verify_candidate_spans(candidates: DataFrame, *order_by: str) -> DataFrame:
    """Filter candidate spans from index shards to those that duplicate content occurring earlier by ``order_by``.

    A null ``witness`` means the shard has already seen the earlier occurrence. If other occurrences may be in
    other shards, a shard reports only its first one, with a ``witness`` identifying the content. Few rows
    therefore share a witness, which avoids skew even for very common content.
    """
    is_confirmed = col("witness").isNull()
    witness_window = Window.partitionBy(
        "witness", when(is_confirmed, F.hash("doc_id", "start"))
    ).orderBy(*order_by)
    return (
        candidates.withColumn("rank", rank().over(witness_window))
        .where(is_confirmed | (col("rank") > 1))
        .drop("witness", "rank")
    )


def total_length(spans: Column) -> Column:
    """Sum the lengths of an array of spans."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled documents, returning ``doc_id``, ``text`` and a boolean ``label``.

    Sampling uses a hash of the id, so it is independent of partitioning. Null labels are ignored, and a document
    with multiple labels takes the maximum. Rows are deduplicated by id, so the limit holds even when the input
    contains duplicate ids.
    """
    doc_labels = (
        labels.where(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg((F.max(label_col).cast("int") > 0).alias("label"))
    )
    matched_labels = store_with_size(
        doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = sample_rows(
        matched_labels.frame, "doc_id", max_rows, total=matched_labels.rows
    ).select("doc_id", "label")
    return deduplicate_by_id(
        select_texts(documents).join(broadcast(sampled_labels), "doc_id")
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def store(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the shared scratch directory and clean up its shuffle files."""
    with _shuffle_cleanup_enabled(frame.sparkSession):
        return materialize(frame)


def store_with_size(frame: DataFrame) -> Sized:
    """Materialize ``frame`` like :func:`store`, measuring its size during the write."""
    with _shuffle_cleanup_enabled(frame.sparkSession):
        return materialize_sized(frame)


def store_outcome(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the DataFrame returned by ``build`` and clean up its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(store, build())
