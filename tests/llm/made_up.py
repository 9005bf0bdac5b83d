"""Synthetic test texts with injected duplicates and edge cases."""

import random

import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "one  Two",
    "\n\n\n",
    "nul\x00byte \x00\x00\x00\x00\x00\x00 " * 30,
    "Ünï cödé — 文字 🙂 no break K İ " * 12,
    "a" * 700,
    "ab " * 300,
    "line\r\n" * 40,
]


def words(rng: random.Random, count: int, kinds: int = 5000) -> list[str]:
    """Generate random words, some capitalised, accented or long, from a vocabulary of size ``kinds``."""
    templates = ("w{}", "Word{}", "é{}", "averyverylongword{}", "{}.")
    return [
        templates[word_id % len(templates)].format(word_id)
        for word_id in rng.choices(range(kinds), k=count)
    ]


def random_text(rng: random.Random, count: int, kinds: int = 5000) -> str:
    """Generate a text of random words separated by varied whitespace."""
    return "".join(
        word + rng.choice([" "] * 12 + ["\n", "  ", "\t"])
        for word in words(rng, count, kinds)
    ).rstrip()


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for pos in rng.sample(range(len(tokens)), n_edits):
        tokens[pos] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def assign_random_ids(rng: random.Random, texts: list) -> dict:
    """Key the texts by shuffled, non-contiguous ids, including negative and very large values."""
    ids = [
        *rng.sample(range(-50, 10 * len(texts)), len(texts) - 2),
        2**62 + 1,
        -(2**62),
    ]
    rng.shuffle(ids)
    return dict(zip(ids, texts))


def repetitive_corpus(seed: int = 0) -> dict:
    """Build a corpus with exact and near duplicates.

    It also has a passage shared by a third of the texts, texts with a tiny vocabulary, and each edge case twice.
    """
    rng = random.Random(seed)
    base = random_text(rng, 120)
    passage = random_text(rng, 30)
    texts = (
        [base] * 4
        + [replace_random_words(rng, base, rng.randint(1, 6)) for _ in range(10)]
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        f"{random_text(rng, rng.randint(0, 20))} {passage[rng.randrange(40):]} {random_text(rng, 9)}"
        for _ in range(30)
    ]
    texts += [" ".join(words(rng, 90, kinds=2)) for _ in range(6)] + [
        random_text(rng, 60) for _ in range(10)
    ]
    texts += [
        f"{passage} and {passage}",
        (random_text(rng, 25) + " ") * 3,
        passage[:100],
        passage[:99],
    ]
    return assign_random_ids(rng, texts)


def read_table_as_dict(
    data_dir: str, table: str, key: str = "doc_id", value: str = "text"
) -> dict:
    """Read a test table as a dict mapping the ``key`` column to the ``value`` column."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(rows[key].to_pylist(), rows[value].to_pylist()))


def collect_by_id(df, *columns: str, key: str = "doc_id") -> dict:
    """Collect ``columns`` into a dict keyed by the ``key`` column, which must be unique."""
    rows = df.select(key, *columns).toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {
        row[key]: (
            tuple(row[name] for name in columns)
            if len(columns) > 1
            else row[columns[0]]
        )
        for row in rows
    }
