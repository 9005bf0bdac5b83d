"""Brute-force reference implementations of the corpus operators, independent of the library code."""

import hashlib
import re
from collections import Counter
from itertools import combinations


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def sliding_windows(items, size: int) -> list:
    items = tuple(items) if isinstance(items, list) else items
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def positions_to_spans(positions: set[int]) -> list[dict]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def quality_counts(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = Counter(sliding_windows(words, 8))
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(sliding_windows(words, 8))
            if counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def contamination(corpus: dict, items: list[tuple], ngram_size: int = 13) -> dict:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = normalized_words(text)
        for ngram in (
            sliding_windows(words, min(ngram_size, len(words))) if words else []
        ):
            item_ids_by_ngram.setdefault(ngram, set()).add(
                "" if item_id is None else str(item_id)
            )
    results = {}
    ngram_lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in corpus.items():
        words = normalized_words(text)
        hits = set()
        item_ids = set()
        for length in ngram_lengths:
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in item_ids_by_ngram:
                    hits.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        results[doc_id] = (
            len(words),
            len(hits),
            sorted(item_ids),
            bool(hits) and 20 * len(hits) >= len(words),
        )
    return results


def repeated_bytes(corpus: dict, size: int = 100) -> dict:
    seen, results = set(), {}
    for doc_id in sorted(corpus):
        data, removed = (corpus[doc_id] or "").encode(), set()
        for start, window in enumerate(sliding_windows(data, size)):
            if window in seen:
                removed.update(range(start, start + size))
            seen.add(window)
        deduplicated = bytes(
            value for pos, value in enumerate(data) if pos not in removed
        )
        results[doc_id] = (
            len(data),
            len(removed),
            positions_to_spans(removed),
            deduplicated,
        )
    return results


def repeated_words(corpus: dict, size: int = 13) -> dict:
    seen, results = set(), {}
    for doc_id in sorted(corpus):
        words = split_on_whitespace(corpus[doc_id])
        removed = {
            start + n
            for start, ngram in enumerate(sliding_windows(words, size))
            if ngram in seen
            for n in range(size)
        }
        seen.update(sliding_windows(words, size))
        deduplicated = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results[doc_id] = (
            len(words),
            len(removed),
            positions_to_spans(removed),
            deduplicated,
        )
    return results


def common_lines(corpus: dict, min_documents: int) -> set:
    doc_frequency = Counter()
    boundary_counts = Counter()
    body_counts = Counter()
    for text in corpus.values():
        lines = [
            content
            for line in (text or "").split("\n")
            if (content := line.strip(" \t\v\f\r"))
        ]
        doc_frequency.update(set(lines))
        boundary_counts.update(lines[:2] + lines[2:][-2:])
        body_counts.update(lines[2:-2])
    frequent_lines = (
        line for line, count in doc_frequency.items() if count >= min_documents
    )
    return {
        line
        for line in frequent_lines
        if re.search(r"\s", line) or boundary_counts[line] > body_counts[line]
    }


def repeated_lines(
    corpus: dict, min_lines: int = 8, min_chars: int = 40, min_documents: int = 10
) -> dict:
    """Remove repeated runs of lines, using the longest match in a trie of all earlier suffixes."""
    trie = {}
    results = {}
    boilerplate = common_lines(corpus, min_documents)
    for doc_id in sorted(corpus):
        lines, removed = (corpus[doc_id] or "").split("\n"), set()
        non_blank = [
            (line_no, content)
            for line_no, line in enumerate(lines)
            if (content := line.strip(" \t\v\f\r"))
        ]
        for start in range(len(non_blank)):
            node, run = trie, []
            for line_no, content in non_blank[start:]:
                if content in node:
                    run.append((line_no, content))
                node = node.setdefault(content, {})
            contents = [content for _, content in run]
            if run and (
                len(run) >= min_lines
                or sum(map(len, contents)) >= min_chars
                or boilerplate.intersection(contents)
            ):
                removed.update(range(run[0][0], run[-1][0] + 1))
        deduplicated = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id] = (
            len(lines),
            len(removed),
            positions_to_spans(removed),
            deduplicated,
        )
    return results


def components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def near_duplicates(corpus: dict, size: int, threshold_pct: int) -> dict:
    words_by_id = {
        doc_id: split_on_whitespace(lower(text)) for doc_id, text in corpus.items()
    }
    shingles = {
        doc_id: set(sliding_windows(words, min(size, len(words))) if words else [])
        for doc_id, words in words_by_id.items()
    }

    def is_similar(left: set, right: set) -> bool:
        if not left or 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)

    labels = components(
        shingles,
        [
            pair
            for pair in combinations(shingles, 2)
            if is_similar(shingles[pair[0]], shingles[pair[1]])
        ],
    )
    return {
        doc_id: (len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    }


def template_matches(corpus: dict, templates, threshold_pct: int) -> set:
    template_bigrams = [
        set(sliding_windows(normalized_words(text), 2)) for _, text in templates
    ]
    matches = set()
    for doc_id, text in corpus.items():
        for block_id, content in enumerate(
            re.split(r"(?<=[.!?])\n|(?<=[.!?]\r)\n|\n[ \t\r]*\n", text or "")
        ):
            block_bigrams = set(sliding_windows(normalized_words(content), 2))
            matches |= {
                (
                    doc_id,
                    block_id,
                    template_id,
                    len(bigrams & block_bigrams) / len(bigrams),
                )
                for template_id, bigrams in enumerate(template_bigrams)
                if bigrams
                and 100 * len(bigrams & block_bigrams) >= threshold_pct * len(bigrams)
            }
    return matches


def key_phrases(text: str | None) -> tuple:
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    words = normalized_words(text)
    matches = [
        (start, label)
        for phrase, label in phrases.items()
        for start, ngram in enumerate(sliding_windows(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    ]
    return (
        len(words),
        sorted(start for start, _ in matches),
        sorted({label for _, label in matches}),
    )
