"""Sequence packing: split documents into training sequences, in id order, using dynamic programming.

Splitting has no penalty at a document boundary, a small one at a sentence boundary, and a large one inside a long
sentence. The split points minimise padding plus penalties. The best predecessor of each candidate split is the
head of a monotonic queue, so the algorithm runs in linear time.

Id ranges are packed in parallel, each as a stream of bounded blocks; leftover tokens carry over to the next
block. The ranges depend only on the ids, so packing is deterministic across runs.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, nvl, pmod, xxhash64

from tillstats.llm.arrays.ranges import (
    lengths_to_bounds,
    coverage_mask,
    expand_ranges,
    owners_at,
)
from tillstats.llm.arrays.texts import binary_array, list_array, struct_array
from tillstats.llm.arrays.tokenizing import Encoder, Vocabulary
from tillstats.llm.frames import select_texts

DOCUMENTS_PER_SHARD = 8192
MAX_SHARDS = 100_000

_SAMPLES_PER_SHARD = 64
_BLOCK_BYTES = 1 << 20
_SEQUENCE_SCHEMA = """
    sequence_id bigint, length bigint, padding bigint, token_ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>
"""


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity, special token ids, and split penalties measured in padding tokens.

    A sentence can be split every ``truncation_step`` tokens.
    """

    capacity: int = 1024
    end_id: int = 0
    pad_id: int = 0
    sentence_penalty: int = 4
    truncation_penalty: int = 40
    truncation_step: int = 16


def choose_split_points(
    positions: list[int], penalties: list[int], capacity: int, to_end: bool = True
) -> list[int]:
    """Choose the split points among ascending ``positions`` that minimise padding plus ``penalties``.

    The result starts at 0. It ends at the last position if ``to_end``, or else at the best one within ``capacity`` of it.
    """
    # Each entry is a split: (cost + position, position, previous split). The padding between two splits is the
    # capacity minus their distance, so the first element is independent of the next split's position.
    queue = deque([(0, 0, None)])
    for position, penalty in zip(positions, penalties):
        while queue[0][1] < position - capacity:
            queue.popleft()
        predecessor = queue[0]
        adjusted_cost = predecessor[0] + capacity + penalty
        while queue[-1][0] >= adjusted_cost:
            queue.pop()
        queue.append((adjusted_cost, position, predecessor))
    split = queue[-1] if to_end else min(queue, key=lambda entry: entry[0] - entry[1])
    split_points = []
    while split:
        split_points.append(split[1])
        split = split[2]
    return split_points[::-1]


class _ShardPacker:
    """Buffers a shard's unpacked tokens. The first document's start offset is negative if it is partly packed."""

    def __init__(self, shard: int, vocabulary: Vocabulary, config: PackingConfig):
        self._vocabulary = vocabulary
        self._layout = config
        self._next_id = shard << 32
        self._ids = np.zeros(0, np.uint32)
        self._doc_ids = pa.array([], pa.int64())
        self._bounds = np.zeros(1, np.int64)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        """Append documents to the buffer, each followed by the end-of-document token."""
        self._ids = np.append(
            self._ids,
            np.insert(token_ids, np.cumsum(token_counts), self._layout.end_id),
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._bounds = np.append(
            self._bounds, self._bounds[-1] + np.cumsum(token_counts + 1)
        )

    def _possible_cuts(self) -> tuple[list[int], list[int]]:
        config = self._layout
        penalties = np.full(len(self._ids) + 1, -1, np.int32)
        penalties[self._vocabulary.sentence_ends(self._ids)] = config.sentence_penalty
        penalties[np.maximum(self._bounds, 0)] = 0
        boundaries = np.flatnonzero(penalties >= 0)
        step = min(config.truncation_step, config.capacity)
        truncation_counts = (np.diff(boundaries) - 1) // step
        penalties[
            np.repeat(boundaries[:-1], truncation_counts)
            + step * expand_ranges(1, truncation_counts)
        ] = config.truncation_penalty
        positions = np.flatnonzero(penalties >= 0)[1:]
        return positions.tolist(), penalties[positions].tolist()

    def _sequences(self, split_points: np.ndarray) -> pa.RecordBatch:
        lengths = np.diff(split_points)
        doc_bounds = self._bounds
        padded_bounds = lengths_to_bounds(
            np.where(np.bitwise_count(lengths) == 1, lengths, self._layout.capacity)
        )
        tokens = np.full(padded_bounds[-1], self._layout.pad_id, "<u4")
        tokens[
            coverage_mask(padded_bounds[:-1], padded_bounds[:-1] + lengths, len(tokens))
        ] = self._ids[: split_points[-1]]

        piece_bounds = np.union1d(
            split_points, np.clip(doc_bounds, 0, split_points[-1])
        )
        piece_starts = piece_bounds[:-1]
        doc_indices = owners_at(doc_bounds, piece_starts)
        pieces = struct_array(
            doc_id=self._doc_ids.take(doc_indices),
            start=piece_starts - doc_bounds[doc_indices],
            length=np.diff(piece_bounds),
            doc_tokens=np.diff(doc_bounds)[doc_indices],
            offset=piece_starts - split_points[owners_at(split_points, piece_starts)],
        )
        return pa.record_batch(
            {
                "sequence_id": self._next_id + np.arange(len(lengths)),
                "length": lengths,
                "padding": np.diff(padded_bounds) - lengths,
                "token_ids": binary_array(tokens, padded_bounds * tokens.itemsize),
                "pieces": list_array(
                    pieces, np.searchsorted(piece_bounds, split_points)
                ),
            }
        )

    def take(self, to_end: bool) -> pa.RecordBatch:
        """Remove and return the completed sequences, or flush the whole buffer if ``to_end``."""
        split_points = np.array(
            choose_split_points(*self._possible_cuts(), self._layout.capacity, to_end)
        )
        sequences = self._sequences(split_points)
        n_packed_docs = owners_at(self._bounds, split_points[-1])
        self._ids, self._doc_ids = (
            self._ids[split_points[-1] :],
            self._doc_ids[n_packed_docs:],
        )
        self._bounds = self._bounds[n_packed_docs:] - split_points[-1]
        self._next_id += len(sequences)
        return sequences


def _partition_by_shard(texts: DataFrame, documents_per_shard: int) -> DataFrame:
    """Range-partition by id into one sorted partition per ``shard``. Only ids are read to find the boundaries."""
    shard_size = max(documents_per_shard, math.ceil(texts.count() / MAX_SHARDS))
    samples_per_shard = min(_SAMPLES_PER_SHARD, shard_size)
    sample = texts.where("doc_id IS NOT NULL").where(
        pmod(xxhash64("doc_id"), lit(shard_size // samples_per_shard)) == 0
    )
    sampled_ids = (
        sample.select(col("doc_id").cast("double"))
        .distinct()
        .toArrow()["doc_id"]
        .to_numpy()
    )
    boundaries = np.sort(sampled_ids)[samples_per_shard::samples_per_shard].tolist()
    sharded = texts.withColumn("shard", lit(0))
    if boundaries:
        bucketizer = Bucketizer(
            splits=[-math.inf, *boundaries, math.inf],
            inputCol="position",
            outputCol="shard",
        )
        sharded = bucketizer.transform(
            texts.withColumn(
                "position", nvl(col("doc_id").cast("double"), lit(-math.inf))
            )
        )
    sharded = sharded.select(col("shard").cast("int"), "doc_id", "text")
    return sharded.repartitionById(len(boundaries) + 1, "shard").sortWithinPartitions(
        "doc_id", "text"
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Return an ascending ``sequence_id``, ``length``, ``padding``, ``token_ids`` and ``pieces`` per packed sequence.

    ``tokenizer_path`` is a ``tokenizers`` JSON file and is read only on the driver. ``token_ids`` are little-endian
    unsigned 32-bit integers, padded to the capacity unless the length is a power of two. Each piece holds ``length``
    of its document's ``doc_tokens`` tokens, beginning at ``start`` in the document and ``offset`` in the sequence.

    Every row is packed. A null or empty text produces only the end-of-document token, rows with a null id come
    first, and rows with the same id are ordered by text.
    """
    vocabulary = Vocabulary.of(Path(tokenizer_path).read_text(encoding="utf-8"))

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = Encoder(vocabulary), None
        for batch in batches:
            packer = packer or _ShardPacker(
                batch["shard"][0].as_py(), vocabulary, config
            )
            for rows, token_ids, token_counts in encoder.encode(
                batch["text"], _BLOCK_BYTES
            ):
                yield packer.take(to_end=False)
                packer.add(batch["doc_id"][rows], token_ids, token_counts)
        if packer:
            yield packer.take(to_end=True)

    valid_texts = select_texts(documents).withColumn("text", make_valid_utf8("text"))
    return _partition_by_shard(valid_texts, documents_per_shard).mapInArrow(
        pack_shard, _SEQUENCE_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per piece, with its ``token_ids`` and their CRC-32."""
    piece_tokens_expr = "substring(token_ids, 4 * offset + 1, 4 * length)"
    return sequences.selectExpr(
        "sequence_id", "token_ids", "inline(pieces)"
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        f"crc32({piece_tokens_expr}) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        f"{piece_tokens_expr} AS token_ids",
    )
