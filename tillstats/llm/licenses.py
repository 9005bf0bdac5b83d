"""License detection by an exact set-similarity join of text blocks and license notices, using only Spark SQL.

A *block* is a paragraph, ending at a blank line or at a line break after a complete sentence. Its *tokens*
are its word bigrams. A block matches a template if it contains at least ``threshold_percent`` of the
template's tokens.

The join follows PPJoin (Xiao et al., 2008). Tokens are sorted by ascending corpus frequency. A candidate must
share a token with the template's prefix (prefix filter) and have enough tokens both in total (length filter)
and after the shared token (positional filter). Remaining candidates are verified in full, so the result is
exact. Only tokens that occur in a template are shuffled, and broadcast size is bounded by the templates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    expr,
    flatten,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    transform,
    when,
)

from tillstats.llm.frames import select_texts_with_ids, store, select_texts

# Phrases that identify a license anywhere in a text, mapped to their labels.
KEY_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# License labels paired with their standard notice text.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("bsd", "under the BSD License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl", "GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("reserved", "All rights reserved"),
    ("reserved", "Alle Rechte vorbehalten"),
    ("reserved", "Todos los derechos reservados"),
    ("reserved", "Tous droits réservés"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
THRESHOLD_PERCENT = 80
# Above this total template length, skip broadcast hints and let Spark plan the joins from size statistics.
MAX_BROADCAST_CHARS = 1_000_000

_WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|[ \t\r]*+\n)"
# The only non-ASCII characters whose lowercase form contains an ASCII letter.
_ASCII_LOOKALIKES = "\N{KELVIN SIGN}\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"

Templates = Sequence[tuple[str, str]]


def _extract_words(text: Column) -> Column:
    for character in _ASCII_LOOKALIKES:
        text = replace(text, lit(character), lit("\N{REPLACEMENT CHARACTER}"))
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _explode_bigrams(frame: DataFrame, *keys: str) -> DataFrame:
    """Explode ``text`` into one row per bigram (``word``, ``next_word``)."""
    tokenized = frame.select(*keys, _extract_words(col("text")).alias("words"))
    # Use an outer explode: an inner one makes Spark extract the words again for its non-empty check.
    exploded = tokenized.select(
        *keys, "words", posexplode_outer("words").alias("place", "word")
    )
    return exploded.select(
        *keys, "word", expr("get(words, place + 1) AS next_word")
    ).where("next_word IS NOT NULL")


def _build_template_table(spark: SparkSession, templates: Templates) -> DataFrame:
    template_array = array(
        *(array(lit(label), lit(text)) for label, text in templates)
    ).cast("array<array<string>>")
    indexed = spark.range(0, 1, numPartitions=1).select(
        posexplode(template_array).alias("template", "entry")
    )
    return indexed.selectExpr("template", "entry[0] AS label", "entry[1] AS text")


def find_matching_blocks(
    documents: DataFrame,
    templates: Templates = TEMPLATES,
    threshold_percent: int = THRESHOLD_PERCENT,
) -> DataFrame:
    """Return one row per match: ``doc_id``, zero-based ``block`` and ``template``, ``label`` and ``containment``.

    Null or empty texts, rows with a null id and templates with fewer than two words never match.
    """
    if not 0 < threshold_percent <= 100:
        raise ValueError(
            f"threshold_percent must be above 0 and at most 100, not {threshold_percent}"
        )
    can_broadcast = sum(len(text) for _, text in templates) <= MAX_BROADCAST_CHARS

    def maybe_broadcast(frame: DataFrame) -> DataFrame:
        return broadcast(frame) if can_broadcast else frame

    template_bigrams = _explode_bigrams(
        _build_template_table(documents.sparkSession, templates), "template", "label"
    )
    bigram_cols = ["word", "next_word"]
    blocks = select_texts_with_ids(documents).select(
        "doc_id", posexplode(split("text", _BLOCK_END_PATTERN)).alias("block", "text")
    )
    shared_bigrams = _explode_bigrams(blocks, "doc_id", "block").join(
        maybe_broadcast(template_bigrams.select(*bigram_cols)), bigram_cols, "left_semi"
    )
    postings = store(shared_bigrams.distinct())
    frequencies = maybe_broadcast(
        store(postings.groupBy(*bigram_cols).agg(count("*").alias("frequency")))
    )

    sorted_tokens = expr(
        "sort_array(collect_set(struct(nvl(frequency, 0) AS frequency, word, next_word)))"
    )
    template_tokens = (
        template_bigrams.join(frequencies, bigram_cols, "left")
        .groupBy("template", "label")
        .agg(sorted_tokens.alias("wanted"))
    )
    template_tokens = template_tokens.withColumn(
        "needed", ceil(size("wanted") * threshold_percent / 100).cast("int")
    )
    prefixes = template_tokens.selectExpr(
        "*",
        "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (wanted_at, token)",
    )
    block_tokens = (
        postings.join(frequencies, bigram_cols)
        .groupBy("doc_id", "block")
        .agg(sorted_tokens.alias("offered"))
    )
    probes = block_tokens.selectExpr("*", "posexplode(offered) AS (offered_at, token)")

    length_filter = expr("size(offered) >= needed")
    positional_filter = expr(
        "least(size(offered) - offered_at, size(wanted) - wanted_at) >= needed"
    )
    candidates = probes.join(maybe_broadcast(prefixes), "token").where(
        length_filter & positional_filter
    )
    # A block-template pair appears once per shared prefix token; deduplicate by keeping only the first.
    verified = candidates.withColumn("common", array_intersect("wanted", "offered"))
    verified = verified.where("size(common) >= needed AND token = array_min(common)")
    return verified.selectExpr(
        "doc_id",
        "block",
        "template",
        "label",
        "size(common) / size(wanted) AS containment",
    )


def _find_phrase_positions(words: Column, phrase: str) -> Column:
    """Return the word indices at which ``phrase`` starts."""
    phrase_words = phrase.split()
    starts = transform(
        words,
        lambda word, i: when(
            (word == phrase_words[0])
            & (F.slice(words, i + 1, len(phrase_words)) == lit(phrase_words)),
            i,
        ),
    )
    return when(
        array_contains(words, phrase_words[0]), array_compact(starts)
    ).otherwise(array())


def find_key_phrases(
    documents: DataFrame, phrases: Mapping[str, str] = KEY_PHRASES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, sorted phrase start word indices (``places``) and ``phrase_labels``."""
    tokenized = select_texts(documents).select(
        "doc_id", _extract_words(col("text")).alias("words")
    )
    phrase_positions = array(
        *(_find_phrase_positions(col("words"), phrase) for phrase in phrases)
    ).cast("array<array<bigint>>")
    with_positions = tokenized.select(
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        phrase_positions.alias("each"),
    )
    labels = array(
        *(
            when(size(col("each")[i]) > 0, label)
            for i, label in enumerate(phrases.values())
        )
    )
    return with_positions.select(
        "doc_id",
        "n_words",
        sort_array(flatten("each")).alias("places"),
        sort_array(array_distinct(array_compact(labels.cast("array<string>")))).alias(
            "phrase_labels"
        ),
    )


def scan_licenses(
    documents: DataFrame,
    templates: Templates = TEMPLATES,
    threshold_percent: int = THRESHOLD_PERCENT,
    phrases: Mapping[str, str] = KEY_PHRASES,
) -> DataFrame:
    """Return each row's :func:`find_key_phrases` columns, sorted phrase and template ``labels``, and a ``score``.

    The score is 1 for an exact key phrase match, and otherwise the highest containment of a matching template.
    Rows with no match, such as null or empty texts, score 0 and have no labels. Duplicate rows get the same result.
    """
    matches = find_matching_blocks(documents, templates, threshold_percent).groupBy(
        "doc_id"
    )
    matches = matches.agg(
        collect_set("label").alias("matched"), F.max("containment").alias("containment")
    )
    return (
        find_key_phrases(documents, phrases)
        .join(matches, "doc_id", "left")
        .selectExpr(
            "* EXCEPT (matched, containment)",
            "sort_array(array_union(phrase_labels, nvl(matched, array()))) AS labels",
            "if(size(places) > 0, 1d, nvl(containment, 0d)) AS score",
        )
    )
