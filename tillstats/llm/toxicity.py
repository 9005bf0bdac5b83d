"""Toxicity classification using gradient-boosted trees over dense text features, with isotonic calibration.

The features are the match rates of several lexicons, the proximity of matched words to a second-person pronoun,
and the rates of uppercase letters, punctuation and obfuscated spellings. One lexicon is fixed. The others are
learned from the labels, so the model works for any language with labelled data. Scores depend only on the text,
and scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from tillstats.llm.arrays.boosting import Classifier, fit_classifier
from tillstats.llm.arrays.hashing import LOW_BYTE_MASKS, uint64_windows
from tillstats.llm.arrays.ranges import count_between, run_start_mask
from tillstats.llm.arrays.texts import (
    ALPHANUMERIC,
    UPPERCASE,
    Texts,
    Tokens,
    make_byte_class,
    list_array,
    iter_text_slices,
)
from tillstats.llm.frames import sample_labelled_documents, store, select_texts
from tillstats.storage.scratch import scratch_scope

# Common English insults and profanity.
ABUSIVE_WORDS = (
    "asshole bastard bitch cretin disgusting dumb fool fuck fucking hate idiot idiots imbecile jerk loser moron "
    "pathetic scum shit stupid trash ugly worthless"
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dich dir dein deine euch tu toi te vous votre tú usted ustedes vosotros"

# Leetspeak characters and the letters they stand for.
_LOOKALIKES, _MEANT = b"013457@$!", b"oieastasi"
_LOOKALIKE_TRANSLATION = np.frombuffer(bytes.maketrans(_LOOKALIKES, _MEANT), np.uint8)
_OBFUSCATION_CHARS = make_byte_class(_LOOKALIKES + b"*#")
_LETTERS = make_byte_class(range(ord("a"), ord("z") + 1))
_PUNCTUATION = (
    make_byte_class(b"!"),
    make_byte_class(b"?"),
    make_byte_class(b".,;:"),
    make_byte_class(b"#$%&*@"),
)

_STEM_BYTES = (4, 5, 6, 7)
_PROXIMITY_WORDS = 4
# Thresholds for the learned lexicons, least strict first. Each pair is the minimum fraction of a term's documents
# that are toxic, and the minimum log-likelihood ratio of its counts against the overall toxic rate.
_LEXICON_THRESHOLDS = ((0.5, 4.0), (0.7, 8.0), (0.9, 12.0), (0.97, 24.0))


def _deobfuscate_words(texts: Texts) -> tuple[Tokens, np.ndarray]:
    """Return lowercase words with lookalikes between letters normalized, and a mask of the obfuscated bytes."""
    lowered = texts.lower()
    is_letter = lowered.mask(_LETTERS)
    data = lowered.data.copy()
    # The accented capitals from U+00C0 to U+00DE differ from their lowercase forms in one bit of the second byte.
    data[(np.roll(data, 1) == 0xC3) & (data <= 0x9E)] |= 0x20
    is_substituted = (
        lowered.mask(_OBFUSCATION_CHARS)
        & np.roll(is_letter, 1)
        & np.roll(is_letter, -1)
    )
    is_elongated = is_letter & (data == np.roll(data, 1)) & (data == np.roll(data, 2))
    data[is_substituted] = _LOOKALIKE_TRANSLATION[data[is_substituted]]
    return (
        Texts(data.tobytes(), texts.bounds).words(ALPHANUMERIC),
        is_substituted | is_elongated,
    )


def _extract_terms(words: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary id, and the hash and stems (0 if too short) of each vocabulary entry."""
    vocab_ids, hashes = pd.factorize(words.hashes())
    example_idx = np.empty(len(hashes), np.int64)
    example_idx[vocab_ids] = np.arange(len(words))
    prefixes = uint64_windows(words.raw)[words.starts[example_idx]]
    lengths = words.lengths[example_idx]
    stems = [
        np.where(lengths >= size, prefixes & LOW_BYTE_MASKS[size], 0)
        for size in _STEM_BYTES
    ]
    return vocab_ids, np.column_stack([hashes, *stems]).view(np.int64)


def _hash_words(text: str) -> np.ndarray:
    return Texts.of(pa.array([text])).words(ALPHANUMERIC).hashes().view(np.int64)


@dataclass(frozen=True)
class Lexicon:
    """Words and stems associated with toxicity, with their toxic and clean training document counts."""

    terms: pd.Index
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float

    def strength(
        self, vocab_ids: np.ndarray, terms: np.ndarray, train_labels: np.ndarray | None
    ) -> np.ndarray:
        """Return the number of learned lexicons that contain each word.

        During training, ``train_labels`` holds the label of each word's document. That document is excluded from
        the counts (leave-one-out) to avoid target leakage, so the trees see lexicons as noisy as on unseen texts.
        """
        term_idx = self.terms.get_indexer(terms.ravel()).reshape(terms.shape)
        matched_idx = np.flatnonzero((term_idx >= 0).any(1)[vocab_ids])
        term_idx = term_idx[vocab_ids[matched_idx]]
        toxic = self.toxic[term_idx]
        clean = self.clean[term_idx]
        if train_labels is not None:
            toxic = toxic - train_labels[matched_idx, None]
            clean = np.maximum(clean - ~train_labels[matched_idx, None], 0)
        share = toxic / (toxic + clean)
        llr = toxic * np.log(share / self.toxic_share)
        llr += clean * np.log(
            np.where(clean > 0, 1 - share, 1) / (1 - self.toxic_share)
        )
        n_lexicons = sum(
            (term_idx >= 0) & (share >= min_share) & (llr >= min_llr)
            for min_share, min_llr in _LEXICON_THRESHOLDS
        )
        strength = np.zeros(len(vocab_ids), np.int64)
        strength[matched_idx] = (n_lexicons * (share > self.toxic_share)).max(1)
        return strength


def _extract_features(
    texts: Texts, lexicon: Lexicon, train_labels: np.ndarray | None = None
) -> np.ndarray:
    """Return a dense feature matrix with one row per text."""
    words, is_obfuscated = _deobfuscate_words(texts)
    vocab_ids, terms = _extract_terms(words)
    text_idx = words.owners()
    strength = lexicon.strength(
        vocab_ids, terms, None if train_labels is None else train_labels[text_idx]
    )
    is_abusive, is_pronoun = (
        np.isin(terms[:, 0], _hash_words(word_list))[vocab_ids]
        for word_list in (ABUSIVE_WORDS, SECOND_PERSON)
    )
    is_hostile = is_abusive | (strength > 1)

    # Leave a large gap between texts' positions, so the nearest pronoun is in the same text if there is one.
    positions = np.arange(len(words)) + (text_idx << 32)
    pronoun_pos = np.concatenate([[-np.inf], positions[is_pronoun], [np.inf]])
    next_idx = np.searchsorted(pronoun_pos, positions[is_hostile])
    distance = np.minimum(
        pronoun_pos[next_idx] - positions[is_hostile],
        positions[is_hostile] - pronoun_pos[next_idx - 1],
    )
    proximity = np.zeros(len(texts))
    np.maximum.at(
        proximity,
        text_idx[is_hostile],
        np.where(distance < 2**31, 1 / (1 + distance), 0),
    )
    targeted_hits = np.bincount(
        text_idx[is_hostile], distance <= _PROXIMITY_WORDS, len(texts)
    )

    hits = [
        words.count(is_hostile),
        words.count(is_abusive),
        *(words.count(strength > n) for n in range(len(_LEXICON_THRESHOLDS))),
    ]
    char_counts = [texts.count(byte_class) for byte_class in (UPPERCASE, *_PUNCTUATION)]
    rates = np.array(
        [*hits, targeted_hits, *char_counts, count_between(is_obfuscated, texts.bounds)]
    ) / np.maximum(words.per_text, 1)
    return np.column_stack([*rates, *hits, proximity, words.per_text])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents containing each term, per slice of labelled texts."""
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"], 1 << 21):
            words, _ = _deobfuscate_words(texts)
            vocab_ids, terms = _extract_terms(words)
            term_ids, distinct_terms = pd.factorize(terms.ravel())
            pairs = np.sort(
                (
                    term_ids.reshape(terms.shape)[vocab_ids] << 32
                    | words.owners()[:, None]
                ).ravel()
            )
            pairs = pairs[run_start_mask(pairs)]
            is_toxic = batch["label"][row_slice].to_numpy(zero_copy_only=False)[
                pairs & 0xFFFFFFFF
            ]
            toxic, clean = (
                np.bincount(pairs[mask] >> 32, minlength=len(distinct_terms))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"term": distinct_terms, "toxic": toxic, "clean": clean}
            )


def _build_lexicon(sample: DataFrame, max_terms: int) -> Lexicon:
    toxic_share = sample.selectExpr("(count_if(label) + 1) / (count(*) + 2)").first()[0]
    counts = sample.mapInArrow(
        _count_terms, "term bigint, toxic bigint, clean bigint"
    ).where("term != 0")
    totals = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    # Keep terms that could qualify for the least strict lexicon once one clean document is left out.
    candidates = totals.where("toxic >= 2 AND toxic >= clean - 1")
    table = candidates.orderBy(expr("clean - toxic"), "term").limit(max_terms).toArrow()
    terms, toxic, clean = (column.to_numpy() for column in table.columns)
    return Lexicon(pd.Index(terms), toxic, clean, toxic_share)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model, consisting of the learned lexicons and a calibrated tree classifier."""

    lexicon: Lexicon
    classifier: Classifier

    def probability(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic. A null text is scored as empty, with all features zero."""

        def score_texts(column: pa.Array) -> pa.Array:
            feature_matrix = np.concatenate(
                [
                    _extract_features(texts, self.lexicon)
                    for _, texts in iter_text_slices(column)
                ]
            )
            return pa.array(self.classifier.predict(feature_matrix))

        return arrow_udf(score_texts, "double")(text.cast("string"))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= 0.5, else 0) per row, even for duplicate or null ids."""
        scored = select_texts(documents).select(
            "doc_id", self.probability(col("text")).alias("score")
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    max_terms: int = 100_000,
    trees: int = 40,
    depth: int = 3,
) -> ToxicityModel:
    """Train a toxicity model from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Uses at most ``max_training_rows`` labelled documents and keeps at most ``max_terms`` terms. If either class has
    fewer than two examples, every text's score is the fraction of toxic labels, or 0 if there are no labels.
    """
    with scratch_scope(documents.sparkSession):
        sample = store(
            sample_labelled_documents(documents, labels, "toxic", max_training_rows)
        )
        lexicon = _build_lexicon(sample, max_terms)

        def featurize(column: pa.Array, label: pa.Array) -> pa.Array:
            train_labels = label.to_numpy(zero_copy_only=False)
            matrix = np.concatenate(
                [
                    _extract_features(texts, lexicon, train_labels[row_slice])
                    for row_slice, texts in iter_text_slices(column)
                ]
            )
            return list_array(
                matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
            )

        features = arrow_udf(featurize, "array<double>")("text", "label")
        table = (
            sample.select("doc_id", "label", features.alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
    feature_matrix = np.array(list(table["features"].to_numpy()))
    return ToxicityModel(
        lexicon, fit_classifier(feature_matrix, table["label"].to_numpy(), trees, depth)
    )
