"""Word-level generalised suffix automaton (Blumer et al., 1987), with matching vectorised across text segments."""

from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tillstats.llm.arrays.hashing import common_prefix_lengths
from tillstats.llm.arrays.ranges import expand_ranges
from tillstats.llm.arrays.texts import Tokens

_ROOT = 0
_LANE_WORDS = 64


class _SuffixAutomatonBuilder:
    """Online builder that tracks each state's transitions, suffix link and longest substring length."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _add(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.moves) - 1

    def _solid(self, state: int, word_id: int) -> int:
        """Return the transition's target, cloning it if needed so it is exactly one word longer than ``state``."""
        target = self.moves[state][word_id]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state][word_id] == target:
            self.moves[state][word_id] = clone
            state = self.link[state]
        return clone

    def extend(self, state: int, word_id: int) -> int:
        """Append ``word_id`` to the item prefix ending in ``state`` and return the state of the extended prefix."""
        if word_id in self.moves[state]:
            return self._solid(state, word_id)
        new_state = self._add({}, _ROOT, self.length[state] + 1)
        while state >= 0 and word_id not in self.moves[state]:
            self.moves[state][word_id] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._solid(state, word_id)
        return new_state

    def window_states(self, sequence: list[int], window: int) -> set[int]:
        """Return the n-gram states of an added sequence. A sequence shorter than ``window`` counts as one n-gram."""
        states = set()
        state = _ROOT
        ngram_size = min(window, len(sequence))
        for prefix_length, word_id in enumerate(sequence, 1):
            state = self.moves[state][word_id]
            while self.length[self.link[state]] >= ngram_size:
                state = self.link[state]
            if prefix_length >= ngram_size:
                states.add(state)
        return states


@dataclass(frozen=True)
class Automaton:
    """Suffix automaton that matches any contiguous word sequence in a set of items.

    Each state represents at most one indexed n-gram (window). ``window_size`` is its length in words, or 0 if there
    is none, and ``items_of`` lists the items that contain it. ``next_window`` is the nearest state along the
    suffix links that represents an indexed n-gram, or the root.
    """

    window: int
    vocabulary: pd.Index
    spellings: Tokens
    moves: pd.Index
    targets: np.ndarray
    link: np.ndarray
    length: np.ndarray
    window_size: np.ndarray
    next_window: np.ndarray
    items_of: pa.ListArray
    shortest: int

    @classmethod
    def of(cls, items: Tokens, window: int) -> "Automaton":
        """Build an automaton from tokenised items, assigning item IDs from 0."""
        word_ids, vocabulary = pd.factorize(items.hashes())
        first_idx = np.unique(word_ids, return_index=True)[1]
        sequences = [
            word_ids[start:end].tolist() for start, end in pairwise(items.bounds)
        ]
        builder = _SuffixAutomatonBuilder()
        items_by_state = defaultdict(list)
        for sequence in sequences:
            state = _ROOT
            for word_id in sequence:
                state = builder.extend(state, word_id)
        for item_id, sequence in enumerate(sequences):
            for state in builder.window_states(sequence, window):
                items_by_state[state].append(item_id)

        link = np.maximum(builder.link, _ROOT)
        length = np.array(builder.length)
        window_size = np.zeros_like(length)
        next_window = np.zeros_like(length)
        window_size[list(items_by_state)] = np.minimum(
            length[list(items_by_state)], window
        )
        for state in np.argsort(length).tolist():
            next_window[state] = (
                link[state] if window_size[link[state]] else next_window[link[state]]
            )
        keys = [
            state * len(vocabulary) + word_id
            for state, edges in enumerate(builder.moves)
            for word_id in edges
        ]
        return cls(
            window=window,
            vocabulary=pd.Index(vocabulary),
            spellings=Tokens(
                items.raw,
                items.starts[first_idx],
                items.ends[first_idx],
                np.array([0, len(first_idx)]),
            ),
            moves=pd.Index(keys, dtype=np.int64),
            targets=np.array(
                [target for edges in builder.moves for target in edges.values()],
                np.int64,
            ),
            link=link,
            length=length,
            window_size=window_size,
            next_window=next_window,
            items_of=pa.array(
                [items_by_state.get(state, ()) for state in range(len(link))],
                pa.list_(pa.int64()),
            ),
            shortest=int(window_size[window_size > 0].min(initial=window)),
        )

    def _stretches(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the runs of in-vocabulary words long enough to match. Unknown words reset matching to the root."""
        in_vocab = word_ids >= 0
        continues_run = np.zeros(len(in_vocab) + 1, bool)
        continues_run[1:-1] = in_vocab[1:] & in_vocab[:-1]
        continues_run[bounds] = False
        starts = np.flatnonzero(in_vocab & ~continues_run[:-1])
        ends = np.flatnonzero(in_vocab & ~continues_run[1:]) + 1
        is_long_enough = ends - starts >= self.shortest
        return starts[is_long_enough], ends[is_long_enough]

    def _numbers(self, words: Tokens) -> np.ndarray:
        """Return each word's vocabulary ID, or -1 if it is unknown.

        Words that could be part of a match are compared byte for byte to rule out hash collisions.
        """
        word_ids = self.vocabulary.get_indexer(words.hashes())
        starts, ends = self._stretches(word_ids, words.bounds)
        idx = expand_ranges(starts, ends - starts)
        vocab_starts = self.spellings.starts[word_ids[idx]]
        word_lens = words.ends[idx] - words.starts[idx]
        vocab_lens = self.spellings.ends[word_ids[idx]] - vocab_starts
        vocab_bytes = np.frombuffer(self.spellings.raw, np.uint8)[
            expand_ranges(vocab_starts, vocab_lens)
        ].tobytes()
        offsets = len(words.raw) + np.cumsum(vocab_lens) - vocab_lens
        lcp = common_prefix_lengths(
            words.raw + vocab_bytes,
            words.starts[idx],
            offsets,
            np.minimum(word_lens, vocab_lens),
        )
        word_ids[idx[lcp < np.maximum(word_lens, vocab_lens)]] = -1
        return word_ids

    def _stream(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and the longest match length after each word.

        Runs are split into lanes that advance in lockstep. Each lane first replays the preceding ``window`` words,
        so match lengths are exact up to ``window``, and longer matches are reported as at least ``window``.
        """
        starts, ends = self._stretches(word_ids, bounds)
        lane_counts = -((starts - ends) // _LANE_WORDS)
        starts = np.repeat(starts, lane_counts)
        ends = np.repeat(ends, lane_counts)
        lane_start = starts + _LANE_WORDS * expand_ranges(0, lane_counts)
        pos, lane_end = np.maximum(lane_start - self.window, starts), np.minimum(
            lane_start + _LANE_WORDS, ends
        )
        state, match_len = np.zeros_like(pos), np.zeros_like(pos)
        states = np.zeros_like(word_ids)
        match_lens = np.zeros_like(word_ids)
        while len(pos):
            transition_idx = self.moves.get_indexer(
                state * len(self.vocabulary) + word_ids[pos]
            )
            found = transition_idx >= 0
            state = np.where(found, self.targets[transition_idx], self.link[state])
            match_len = np.where(found, match_len + 1, self.length[state])
            should_record = found & (pos >= lane_start)
            states[pos[should_record]], match_lens[pos[should_record]] = (
                state[should_record],
                match_len[should_record],
            )
            active = pos + found < lane_end
            pos, lane_start, lane_end, state, match_len = (
                arr[active]
                for arr in (pos + found, lane_start, lane_end, state, match_len)
            )
        return states, match_lens

    def occurrences(self, words: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and state of every indexed n-gram occurrence in ``words``."""
        states, match_lens = self._stream(self._numbers(words), words.bounds)
        last_word_idx = np.flatnonzero(match_lens >= self.shortest)
        state = states[last_word_idx]
        ngram_size = self.window_size[states[last_word_idx]]
        state = np.where(
            (ngram_size > 0) & (match_lens[last_word_idx] >= ngram_size),
            state,
            self.next_window[state],
        )
        ends = [last_word_idx[:0]]
        match_states = [state[:0]]
        while len(state):
            last_word_idx = last_word_idx[state != _ROOT]
            state = state[state != _ROOT]
            ends.append(last_word_idx + 1)
            match_states.append(state)
            state = self.next_window[state]
        ends = np.concatenate(ends)
        match_states = np.concatenate(match_states)
        return ends - self.window_size[match_states], ends, match_states
