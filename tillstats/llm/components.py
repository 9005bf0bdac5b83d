"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never increases, and joins salt high-degree nodes to handle skew. Each task also contracts its
edges locally, which eliminates most iterations.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least

from tillstats.llm.arrays.forests import to_star_edges
from tillstats.llm.frames import store, store_with_size
from tillstats.operators.joins import join_lookup
from tillstats.settings import get_rows_per_task
from tillstats.storage.scratch import Sized

EDGES_SCHEMA = "doc_id bigint, component_id bigint"

_BATCHES_PER_CONTRACTION = 100


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(batch_group).columns
        )
        yield pa.record_batch(
            list(to_star_edges(*endpoints)), ["doc_id", "component_id"]
        )


def _summarize_neighbourhoods(edges: DataFrame) -> Sized:
    """Compute each node's ``degree``, ``in_star`` flag and the ``lowest`` id among itself and its neighbours."""
    adjacency = edges.selectExpr(
        "stack(2, doc_id, component_id, component_id, doc_id) AS (node, neighbour)"
    )
    return store_with_size(
        adjacency.groupBy("node").agg(
            least(F.min("neighbour"), "node").alias("lowest"),
            count("*").alias("degree"),
            expr("min(neighbour) > node OR min(neighbour) = max(neighbour)").alias(
                "in_star"
            ),
        )
    )


def connected_components(input_edges: Sized) -> DataFrame:
    """Map each ``doc_id`` to the smallest id in its component (``component_id``), omitting that smallest id's own row.

    ``input_edges`` is a materialized table with two id columns. Edges may be in any order and contain duplicates.
    """
    num_partitions = (
        input_edges.rows // get_rows_per_task(input_edges.frame.sparkSession) + 1
    )
    edges = input_edges.frame.coalesce(num_partitions)
    is_large_star = True
    while True:
        edges = store(edges.mapInArrow(_contract_edges, EDGES_SCHEMA))
        node_stats = _summarize_neighbourhoods(edges)
        if node_stats.frame.where("NOT in_star").isEmpty():
            return node_stats.frame.where("lowest < node").selectExpr(
                "node AS doc_id", "lowest AS component_id"
            )
        keyed_edges = edges.withColumn(
            "node", col("component_id" if is_large_star else "doc_id")
        )
        source_expr = (
            "doc_id"
            if is_large_star
            else "if(component_id = lowest, doc_id, component_id)"
        )
        edges = join_lookup(keyed_edges, node_stats, ["node"], "degree").selectExpr(
            source_expr, "lowest"
        )
        is_large_star = not is_large_star
