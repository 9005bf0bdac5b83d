"""Near-duplicate detection with one-permutation MinHash, LSH banding and star-shaped candidate groups.

1. Compute a signature for each text. Documents with identical shingle sets are represented by the smallest id.
2. Connect the members of each LSH bucket to the bucket's smallest id, the *hub*. This produces one edge per member
   rather than one per pair. All documents connected to a hub form its *star*.
3. Compare each star's members on their full shingle sets and keep a spanning forest of the matches. Large stars
   are partitioned into slices, with the hub replicated to each slice.
4. In a sliced star, compare members outside the largest component against all slices, unless they have too many
   unique shingles to reach the similarity threshold. This ensures that slicing loses no matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, nvl, size, when

from tillstats.llm.arrays.minhash import ShingleSets, band_keys, densify, link_members
from tillstats.llm.arrays.ranges import lengths_to_bounds
from tillstats.llm.arrays.spans import list_parent_indices
from tillstats.llm.arrays.texts import list_array, iter_text_slices, struct_array
from tillstats.llm.components import EDGES_SCHEMA, connected_components
from tillstats.llm.frames import (
    deduplicate_by_id,
    store,
    store_outcome,
    store_with_size,
    select_texts,
)
from tillstats.operators.aggregation import summarize
from tillstats.operators.joins import join_lookup

BANDS = 32
MAX_FALSE_NEGATIVE_RATE = 1e-5

_FINGERPRINT_COLUMNS = ["sum_a", "sum_b"]
_MAX_ROWS_PER_BAND = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose word shingles have a Jaccard similarity of at least ``percent``.

    ``slice_members`` and ``slice_shingles`` are approximate limits on the documents and shingles in each slice
    of a star. They control task size and never affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    slice_members: int = 128
    slice_shingles: int = 1_000_000

    @property
    def rows_per_band(self) -> int:
        """The largest band size that stays within ``MAX_FALSE_NEGATIVE_RATE`` for a pair at the threshold."""
        false_negative_rates = (
            (1 - (self.percent / 100) ** rows) ** BANDS
            for rows in range(1, _MAX_ROWS_PER_BAND + 1)
        )
        return max(
            sum(rate <= MAX_FALSE_NEGATIVE_RATE for rate in false_negative_rates), 1
        )


def _compute_signature(text: Column, similarity: SimilarityConfig) -> Column:
    def compute_batch_signatures(column: pa.Array) -> pa.Array:
        shingle_sets = (
            ShingleSets.of(texts, similarity.shingle_words)
            for _, texts in iter_text_slices(column)
        )
        parts = [
            (
                sets.sizes,
                sets.fingerprints(),
                sets.bin_minima(BANDS * similarity.rows_per_band),
            )
            for sets in shingle_sets
        ]
        sizes, fingerprints, minima = map(np.concatenate, zip(*parts))
        keys = band_keys(densify(minima), BANDS).view(np.int64)
        sum_a, sum_b = fingerprints.view(np.int64).T.copy()
        buckets = list_array(keys.ravel(), np.arange(len(keys) + 1) * BANDS)
        return struct_array(n_shingles=sizes, sum_a=sum_a, sum_b=sum_b, buckets=buckets)

    return arrow_udf(
        compute_batch_signatures,
        "n_shingles bigint, sum_a bigint, sum_b bigint, buckets array<bigint>",
    )(text)


def _compute_shingles(text: Column, similarity: SimilarityConfig) -> Column:
    def compute_batch_shingles(column: pa.Array) -> pa.Array:
        shingle_sets = (
            ShingleSets.of(texts, similarity.shingle_words)
            for _, texts in iter_text_slices(column)
        )
        return pa.concat_arrays(
            [
                list_array(sets.values.view(np.int64), sets.bounds)
                for sets in shingle_sets
            ]
        )

    return arrow_udf(compute_batch_shingles, "array<bigint>")(text)


def _build_star_edges(distinct_signatures: DataFrame) -> DataFrame:
    """Return ``hub``, ``doc_id``, ``n_shingles`` and a bitmask of shared ``bands`` per member, including the hub."""
    bucket_entries = distinct_signatures.selectExpr(
        "first_id AS doc_id", "n_shingles", "posexplode(buckets) AS (band, bucket)"
    )
    hubs = store_with_size(
        summarize(
            bucket_entries, ["bucket"], hub="min(doc_id)", members="count(*)"
        ).where("members > 1")
    )
    edges = join_lookup(bucket_entries, hubs, ["bucket"], "members", ["doc_id"]).where(
        "hub IS NOT NULL"
    )
    return summarize(
        edges, ["hub", "doc_id", "n_shingles"], bands="bit_or(shiftleft(1L, band))"
    )


def _slices_needed(
    similarity: SimilarityConfig, member_count_expr: str, shingle_count_expr: str
) -> str:
    return f"ceil(greatest(({member_count_expr}) / {similarity.slice_members}, ({shingle_count_expr}) / {similarity.slice_shingles}))"


def _find_component_links(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges between components (``label``) that have matching members in the same ``hub`` and ``tile``."""

    def find_tile_edges(members: pa.Table) -> pa.Table:
        members = members.sort_by("doc_id")
        shingles = members["shingles"].combine_chunks()
        old_labels = members["label"].to_numpy()
        sets = ShingleSets(
            shingles.flatten().to_numpy(),
            lengths_to_bounds(shingles.value_lengths().to_numpy()),
        )
        new_labels = link_members(
            sets, members["bands"].to_numpy(), old_labels, similarity.percent
        )
        return pa.table(
            {
                "doc_id": old_labels[old_labels != new_labels],
                "component_id": new_labels[old_labels != new_labels],
            }
        )

    tile_members = tiles.select("hub", "tile", "doc_id", "label", "bands", "shingles")
    return tile_members.groupBy("hub", "tile").applyInArrow(
        find_tile_edges, EDGES_SCHEMA
    )


def _min_max_members_per_shingle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the minimum and maximum ``doc_id`` per hub and shingle within each batch."""
    for batch in batches:
        parent_indices = list_parent_indices(batch["shingles"])
        exploded = (
            batch.select(["hub", "doc_id"])
            .take(parent_indices)
            .append_column("shingle", batch["shingles"].flatten())
        )
        grouped = pa.table(exploded).group_by(["hub", "shingle"], use_threads=False)
        yield from grouped.aggregate(
            [("doc_id", "min"), ("doc_id", "max")]
        ).to_batches()


def _filter_candidate_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members whose Jaccard upper bound, based on the star's ``smallest`` member, meets the threshold."""
    batch_id_ranges = members.select("hub", "doc_id", "shingles").mapInArrow(
        _min_max_members_per_shingle,
        "hub bigint, shingle bigint, doc_id_min bigint, doc_id_max bigint",
    )
    id_ranges = summarize(
        batch_id_ranges,
        ["hub", "shingle"],
        doc_id="min(doc_id_min)",
        last="max(doc_id_max)",
    )
    unique_counts = summarize(
        id_ranges.where("doc_id = last"), ["hub", "doc_id"], private="count(*)"
    )
    max_overlap = expr("size(shingles) - nvl(private, 0)")
    min_union = size("shingles") + col("smallest") - max_overlap
    return members.join(unique_counts, ["hub", "doc_id"], "left").where(
        100 * max_overlap >= similarity.percent * min_union
    )


def _build_cross_slice_tiles(
    members: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles pairing each block of members outside a star's largest component with every block of the star."""
    labelled = _filter_candidate_members(members, similarity).join(
        components, "doc_id", "left"
    )
    labelled = store(
        labelled.selectExpr(
            "hub", "doc_id", "bands", "shingles", "nvl(component_id, doc_id) AS label"
        )
    )
    component_sizes = summarize(
        labelled, ["hub", "label"], n="count(*)", total="sum(size(shingles))"
    )
    stars = summarize(
        component_sizes,
        ["hub"],
        main="max(struct(n, total, label))",
        n="sum(n)",
        total="sum(total)",
    )
    stars = stars.where("n > main.n").selectExpr(
        "hub",
        "n",
        "main.label AS main",
        f"{_slices_needed(similarity, 'n', 'total')} AS blocks",
        f"{_slices_needed(similarity, 'n - main.n', 'total - main.total')} AS stray_blocks",
    )
    member_tiles_expr = "transform(sequence(0, stray_blocks - 1), row -> row * blocks + pmod(xxhash64(doc_id), blocks))"
    unmatched_tiles_expr = "transform(sequence(0, blocks - 1), column -> pmod(xxhash64(doc_id), stray_blocks) * blocks + column)"
    unresolved = join_lookup(
        labelled, store_with_size(stars), ["hub"], "n", ["doc_id"]
    ).where("main IS NOT NULL")
    tiles_expr = f"if(label = main, {member_tiles_expr}, array_union({member_tiles_expr}, {unmatched_tiles_expr}))"
    return unresolved.selectExpr("*", f"explode({tiles_expr}) AS tile")


def _find_components(
    texts: DataFrame, distinct_signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the connected components among documents with distinct shingle sets."""
    edges = store(_build_star_edges(distinct_signatures))
    slice_count_expr = _slices_needed(similarity, "count(*)", "sum(n_shingles)")
    stars = summarize(
        edges,
        ["hub"],
        members="count(*)",
        smallest="min(n_shingles)",
        slices=slice_count_expr,
    )
    sliced_stars = store_with_size(stars.where("slices > 1"))
    memberships = summarize(
        join_lookup(edges, sliced_stars, ["hub"], "members", ["doc_id"]),
        ["doc_id"],
        stars="collect_list(struct(hub, bands, smallest, nvl(slices, 1) AS slices))",
    )
    candidates = texts.join(memberships, "doc_id")
    candidates = store(
        candidates.select(
            "doc_id",
            "stars",
            _compute_shingles(col("text"), similarity).alias("shingles"),
        )
    )
    members = candidates.selectExpr("doc_id", "shingles", "inline(stars)")

    slice_ids_expr = "if(doc_id = hub, sequence(0, slices - 1), array(pmod(xxhash64(hub, doc_id), slices)))"
    tiles = members.selectExpr(
        "*", "doc_id AS label", f"explode({slice_ids_expr}) AS tile"
    )
    components = connected_components(
        store_with_size(_find_component_links(tiles, similarity))
    )
    if not sliced_stars.rows:
        return components
    cross_slice_edges = store_with_size(
        _find_component_links(
            _build_cross_slice_tiles(
                members.where("slices > 1"), components, similarity
            ),
            similarity,
        )
    )
    return (
        connected_components(store_with_size(components.union(cross_slice_edges.frame)))
        if cross_slice_edges.rows
        else components
    )


def _assign_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = select_texts(documents)
    signatures = store(
        texts.select(
            "doc_id", _compute_signature(col("text"), similarity).alias("s")
        ).select("doc_id", "s.*")
    )
    is_matchable = expr("doc_id IS NOT NULL AND n_shingles > 0")
    aggregations = {
        "first_id": "min(doc_id)",
        "n_shingles": "min(n_shingles)",
        "buckets": "any_value(buckets)",
    }
    distinct_signatures = store(
        summarize(
            signatures.where(is_matchable),
            _FINGERPRINT_COLUMNS,
            copies="count(*)",
            **aggregations,
        )
    )
    components = _find_components(
        texts, distinct_signatures, similarity
    ).withColumnRenamed("doc_id", "first_id")

    groups = distinct_signatures.join(components, "first_id", "left").where(
        "copies > 1 OR component_id IS NOT NULL"
    )
    groups = store_with_size(
        groups.selectExpr(
            *_FINGERPRINT_COLUMNS, "copies", "nvl(component_id, first_id) AS class_id"
        )
    )
    component_id = nvl(when(is_matchable, col("class_id")), "doc_id")
    return join_lookup(
        signatures.drop("buckets"), groups, _FINGERPRINT_COLUMNS, "copies", ["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` per document.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Texts without words and rows with a null
    id never match anything and are kept. Rows are deduplicated by id first.
    """
    return store_outcome(
        documents.sparkSession,
        lambda: _assign_duplicate_groups(
            deduplicate_by_id(select_texts(documents)), similarity
        ),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the input row that :func:`near_duplicate_groups` keeps for each group, unchanged."""
    documents = deduplicate_by_id(documents)
    duplicates = store_outcome(
        documents.sparkSession,
        lambda: _assign_duplicate_groups(documents, similarity).where("NOT kept"),
    )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )
