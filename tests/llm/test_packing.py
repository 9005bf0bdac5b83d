"""Tests for tokenization, split point selection and sequence packing."""

import os
import random
import zlib
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import made_up
from tillstats.llm import queries
from tillstats.llm.arrays.tokenizing import Encoder, Vocabulary
from tillstats.llm.packing import PackingConfig, choose_split_points, pack_documents

FRAGMENTS = [
    *" \n\t\xa0\x85\u2003\x1caé×文🙂'7.,",
    "  ",
    "\n\n",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.get_default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(
        Vocabulary.of(
            Path(queries.get_default_tokenizer_path()).read_text(encoding="utf-8")
        )
    )


def _ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=1000)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    batches = encoder.encode(pa.array(texts), max_bytes=60)
    actual = [
        token_ids.tolist()
        for _, ids, counts in batches
        for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ]
    assert actual == [_ids(tokenizer, text) for text in texts]


@given(
    st.lists(st.tuples(st.integers(1, 10), st.sampled_from([0, 2, 15])), max_size=30)
)
def test_split_points_minimize_cost(segments):
    penalties = dict(
        zip(
            np.cumsum([length for length, _ in segments]).tolist(),
            (penalty for _, penalty in segments),
        )
    )
    min_cost = {0: 0}
    for pos, penalty in penalties.items():
        min_cost[pos] = penalty + min(
            cost + 10 - (pos - prev)
            for prev, cost in min_cost.items()
            if pos - prev <= 10
        )
    splits = choose_split_points(list(penalties), list(penalties.values()), capacity=10)
    assert (splits[0], splits[-1]) == (0, max(min_cost))
    assert all(0 < end - start <= 10 for start, end in pairwise(splits))
    assert (
        sum(10 - (end - start) + penalties[end] for start, end in pairwise(splits))
        == min_cost[max(min_cost)]
    )


def _unpack_sequences(sequences, capacity: int) -> dict:
    """Validate the packed sequences and return each document's token IDs in sequence order."""
    tokens, token_counts = defaultdict(list), {}
    for sequence in sequences.orderBy("sequence_id").toArrow().to_pylist():
        ids, length, offset = (
            np.frombuffer(sequence["token_ids"], "<u4").tolist(),
            sequence["length"],
            0,
        )
        assert 0 < length <= capacity
        assert (
            len(ids)
            == length + sequence["padding"]
            == (length if length.bit_count() == 1 else capacity)
        )
        for piece in sequence["pieces"]:
            assert (piece["offset"], piece["start"]) == (
                offset,
                len(tokens[piece["doc_id"]]),
            )
            tokens[piece["doc_id"]] += ids[offset : offset + piece["length"]]
            token_counts[piece["doc_id"]], offset = (
                piece["doc_tokens"],
                offset + piece["length"],
            )
        assert offset == length and not any(ids[length:])
    assert token_counts == {doc_id: len(ids) for doc_id, ids in tokens.items()}
    return tokens


@pytest.mark.parametrize("capacity", [1024, 12])
def test_every_token_is_packed_once_and_in_order(
    documents, tokenizer, any_layout, capacity
):
    corpus = made_up.repetitive_corpus()
    sequences = pack_documents(
        documents(corpus),
        queries.get_default_tokenizer_path(),
        PackingConfig(capacity),
        documents_per_shard=40,
    )
    expected = [
        (doc_id, [*_ids(tokenizer, corpus[doc_id]), 0]) for doc_id in sorted(corpus)
    ]
    assert list(_unpack_sequences(sequences, capacity).items()) == expected


def test_other_tokenizer_types_fall_back_to_full_text_encoding(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    corpus = dict(enumerate(made_up.EDGE_CASE_TEXTS))
    tokenizer = Tokenizer.from_file(path)
    expected = {doc_id: [*_ids(tokenizer, text), 0] for doc_id, text in corpus.items()}
    assert _unpack_sequences(pack_documents(documents(corpus), path), 1024) == expected


def test_split_points_prefer_sentence_boundaries(documents, tokenizer):
    text = "The cat sat on the mat and looked at the door. It stayed shut. " * 400
    sequences = pack_documents(
        documents({1: text}), queries.get_default_tokenizer_path(), PackingConfig(128)
    ).collect()
    last_token_ids = {
        int(np.frombuffer(row.token_ids, "<u4")[row.length - 1]) for row in sequences
    }
    assert last_token_ids == {tokenizer.token_to_id("."), 0}


def test_packing_is_independent_of_input_partitioning(documents):
    corpus = list(made_up.repetitive_corpus().items())
    input_dfs = documents(corpus), documents(
        random.Random(0).sample(corpus, len(corpus))
    ).repartition(5)
    first, second = (
        pack_documents(df, queries.get_default_tokenizer_path(), documents_per_shard=40)
        for df in input_dfs
    )
    assert sorted(first.collect()) == sorted(second.collect())


def test_query_returns_all_pieces_with_low_padding_overhead(spark, data_dir, tokenizer):
    texts = made_up.read_table_as_dict(data_dir, "documents")
    token_ids = {
        doc_id: np.array([*_ids(tokenizer, text), 0], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, token_ids.values()))
    assert total_tokens >= 0.98 * 1024 * len({piece.sequence_id for piece in pieces})
