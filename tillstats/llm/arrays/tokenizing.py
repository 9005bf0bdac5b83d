"""Token ids of many texts, with each distinct word encoded only once where the tokenizer allows it."""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillstats.llm.arrays.ranges import lengths_to_bounds, expand_ranges
from tillstats.llm.arrays.texts import (
    Texts,
    binary_array,
    make_byte_class,
    iter_text_slices,
)

_WORDS_PER_TEXT = 256
_TEXTS_PER_CALL = 128

_PUNCTUATION = ".,;:!?"
_IS_MARK = make_byte_class(_PUNCTUATION.encode())
_IS_BREAK = make_byte_class(b" \n")
_IS_LETTER = make_byte_class(value for value in range(0x80) if chr(value).isalpha())
_IS_PRINTABLE = make_byte_class(range(0x21, 0x7F))
_IS_LEAD = make_byte_class(range(0xC3, 0xE0))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's definition, and what packing needs to know about each of its ids."""

    definition: str
    splits_at_spaces: bool
    widths: np.ndarray
    ends_line: np.ndarray
    ends_sentence: np.ndarray

    @classmethod
    def of(cls, definition: str) -> "Vocabulary":
        """From the JSON text of a tokenizer of the ``tokenizers`` library."""
        tokenizer = Tokenizer.from_str(definition)
        settings = json.loads(definition)
        ids = range(max(tokenizer.get_vocab().values()) + 1)
        spellings = [tokenizer.decode([number]) for number in ids]
        splitter = settings["pre_tokenizer"] or {}
        added = settings["added_tokens"]
        # Byte-level BPE then loses no byte and never joins a word to the space or the mark after it.
        splits_at_spaces = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not (splitter["add_prefix_space"] or settings["normalizer"])
            and not any(
                settings["model"].get(affix)
                for affix in ("continuing_subword_prefix", "end_of_word_suffix")
            )
            and not any(
                set(token["content"]) & set(f" \n{_PUNCTUATION}") for token in added
            )
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added
            )
        )
        return cls(
            definition,
            splits_at_spaces,
            widths=np.array(
                [len(tokenizer.id_to_token(number) or "") for number in ids], np.int32
            ),
            ends_line=np.array([spelling.endswith("\n") for spelling in spellings]),
            ends_sentence=np.array(
                [spelling.endswith(tuple(".!?。")) for spelling in spellings]
            ),
        )

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """The places in a run of ids after a line break, or after a sentence mark that none follows."""
        ends_line = self.ends_line[ids]
        return (
            np.flatnonzero(
                ends_line | self.ends_sentence[ids] & ~np.roll(ends_line, -1)
            )
            + 1
        )


def _non_space_end_mask(texts: Texts) -> np.ndarray:
    """The last bytes of characters that are surely no white space: printable ASCII, and U+00C0 to U+07FF."""
    return texts.mask(_IS_PRINTABLE) | np.roll(texts.mask(_IS_LEAD), 1)


def _pretokenize(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The texts cut at places that no token spans and no token looks across, and where each text's words begin."""
    breaks = texts.mask(_IS_BREAK) & np.roll(_non_space_end_mask(texts), 1)
    marks = texts.mask(_IS_MARK) & np.roll(texts.mask(_IS_LETTER), 1)
    lines = texts.mask(_IS_PRINTABLE) & np.roll(breaks & (texts.data == ord("\n")), 1)
    separators = texts.bounds[1:] - 1
    bounds = lengths_to_bounds(texts.sizes)
    opens = np.append(np.delete(breaks | marks | lines, separators), True)
    opens[bounds] = True
    cuts = np.flatnonzero(opens)
    return binary_array(
        np.delete(texts.data, separators), cuts
    ).dictionary_encode(), np.searchsorted(cuts, bounds)


class Encoder:
    """Gives the ids that the tokenizer gives for whole texts, without special tokens added."""

    def __init__(self, vocabulary: Vocabulary):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _ids(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, np.uint32)], []
        for some in batched(texts, _TEXTS_PER_CALL):
            lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    some, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(lists), np.uint32))
            counts += map(len, lists)
        return np.concatenate(ids), np.array(counts, np.int64)

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words, where each word's begin, and how many it has.

        Words that keep their tokens when strung together are encoded so, and told apart by their widths.
        """
        texts = Texts.of(words)
        inner = (texts.data[texts.bounds[:-1]] == ord(" ")) & _non_space_end_mask(
            texts
        )[texts.bounds[1:] - 2]
        order = np.argsort(~inner, kind="stable")
        raw = words.take(order).buffers()[2].to_pybytes()
        bounds = lengths_to_bounds(texts.sizes[order])
        cuts = np.append(bounds[: inner.sum() : _WORDS_PER_TEXT], bounds[inner.sum() :])
        ids, _ = self._ids(
            raw[start:end].decode() for start, end in pairwise(cuts.tolist())
        )
        firsts = np.searchsorted(
            lengths_to_bounds(self._vocabulary.widths[ids]), bounds
        )
        place = np.argsort(order)
        return ids, firsts[place], np.diff(firsts)[place]

    def encode(
        self, column: pa.Array, max_bytes: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For about ``max_bytes`` of non-null texts at a time: their rows, all their ids, and how many each has."""
        if not self._vocabulary.splits_at_spaces:
            yield from (
                (rows, *self._ids(column[rows].to_pylist()))
                for rows, _ in iter_text_slices(column, max_bytes)
            )
            return
        parts = [
            (rows, *_pretokenize(texts))
            for rows, texts in iter_text_slices(column, max_bytes)
        ]
        distinct = pa.concat_arrays(
            [words.dictionary for _, words, _ in parts]
        ).dictionary_encode()
        numbers = np.split(
            distinct.indices.to_numpy(),
            np.cumsum([len(words.dictionary) for _, words, _ in parts]),
        )
        # Arrow would keep what its hash tables took, although only NumPy allocates from here on.
        pa.default_memory_pool().release_unused()
        table, firsts, sizes = self._look_up(distinct.dictionary)
        for (rows, words, bounds), own in zip(parts, numbers):
            kinds = own[words.indices.to_numpy()]
            yield rows, table[expand_ranges(firsts[kinds], sizes[kinds])], np.diff(
                lengths_to_bounds(sizes[kinds])[bounds]
            )
