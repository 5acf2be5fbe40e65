"""License detection using the Dice coefficient over word bigrams and only built-in Spark functions.

A license notice is a small part of a document, so each paragraph, line and sentence is compared
separately against whole templates and against each paragraph of multi-paragraph templates. Sets of
sizes a and b share at most min(a, b) bigrams, so a size filter prunes most templates for a passage
before any bigrams are compared.
"""

import json
import math
import re
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    flatten,
    floor,
    from_json,
    inline,
    least,
    lit,
    log,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from innledger.llm.license_texts import TEMPLATES

MIN_DICE = 0.8

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_BLANK_LINES_PATTERN = r"\n[^\p{L}\p{N}]*\n"
_SENTENCE_END_PATTERN = r"[.!?]\s+"
_COPYRIGHT_SENTENCE_PATTERN = r"(?m)copyright *(?:\(c\)|©|\d{4}).*?(?:\. |$)"
_SPELLING_VARIANTS = {"licence": "license", "https:": "http:"}
_BAND_RATIO = 1.1


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Detect licenses in ``docs`` (doc_id, text), returning doc_id, license, dice and licenses.

    ``templates`` contains (name, text) pairs. ``licenses`` lists every license scoring at least
    ``min_dice``, and ``license`` is the top match by Dice score, then shared bigram count, then
    name. Case, punctuation and copyright statements are ignored, and a passage only contributes to
    its best-matching templates. Null, empty or unlicensed text yields nulls and an empty list. Rows
    with the same doc_id (including null) are scanned as one document. Empty input returns no rows.
    """
    if not 0 < min_dice <= 1:
        raise ValueError(f"min_dice must be above 0 and at most 1, not {min_dice}")
    parts = _build_template_parts(docs.sparkSession, templates, min_dice)
    total_size = col("size") + col("part_size")
    can_match = 2 * least("size", "part_size") / total_size >= min_dice
    overlap = when(
        can_match, F.size(array_intersect("bigrams", "part_bigrams"))
    ).otherwise(0)
    passages = _extract_candidate_passages(
        docs, _select_prefilter_bigrams(parts, min_dice)
    )
    candidates = passages.join(broadcast(parts), "band").withColumn("shared", overlap)
    matches = candidates.withColumn("dice", 2 * col("shared") / total_size)
    matches = matches.filter(coalesce("dice", lit(0)) >= min_dice)

    rank = F.rank().over(
        Window.partitionBy("document", "passage").orderBy(desc("dice"))
    )
    best_matches = matches.withColumn("place", rank).filter("place = 1")
    template_keys = ["document", "license", "template", "template_size"]
    per_part = best_matches.groupBy(*template_keys, "part").agg(
        F.max(struct("dice", "shared", "size")).alias("best")
    )
    per_template = per_part.groupBy(*template_keys).agg(
        F.sum("best.shared").alias("shared"),
        (2 * F.sum("best.shared") / (F.sum("best.size") + col("template_size"))).alias(
            "dice"
        ),
    )
    grouped_matches = per_template.filter(col("dice") >= min_dice).groupBy("document")
    per_document = grouped_matches.agg(
        min_by("license", struct(-col("dice"), -col("shared"), "license")).alias(
            "license"
        ),
        F.max("dice").alias("dice"),
        sort_array(collect_set("license")).alias("licenses"),
    )
    doc_keys = docs.select(struct("doc_id").alias("document")).distinct()
    return doc_keys.join(per_document, "document", "left").select(
        "document.doc_id",
        "license",
        "dice",
        coalesce("licenses", array()).alias("licenses"),
    )


def _select_prefilter_bigrams(parts: DataFrame, min_dice: float) -> list[int]:
    """Select bigrams such that any passage matching a template contains at least one of them.

    If a match can miss at most k of a template's bigrams, any k + 1 of them are sufficient (prefix
    filtering). The longest are chosen because they tend to be the rarest.
    """
    selected = set()
    for words, bigrams in (
        parts.select("part_words", "part_bigrams").distinct().collect()
    ):
        lengths = (
            len(first + second) for first, second in dict.fromkeys(pairwise(words))
        )
        min_overlap = max(
            1, math.ceil(round(len(bigrams) * min_dice / (2 - min_dice), 9))
        )
        selected.update(
            bigram for _, bigram in sorted(zip(lengths, bigrams))[min_overlap - 1 :]
        )
    return sorted(selected)


def _extract_candidate_passages(docs: DataFrame, prefilter: list[int]) -> DataFrame:
    """Return bigram sets for lines and paragraphs passing the prefilter, and their sentences."""
    predicate = (
        f"bigram IN ({', '.join(map(str, prefilter))})" if prefilter else "false"
    )
    sentences = transform(split("text", _SENTENCE_END_PATTERN), _words)
    bigram_sets = transform(
        F.filter(sentences, lambda words: F.size(words) > 1), _hash_bigrams
    )
    return (
        _split_into_blocks(docs)
        .filter(f"exists(bigrams, bigram -> {predicate})")
        .select(
            "document",
            explode(array_append(bigram_sets, col("bigrams"))).alias("bigrams"),
        )
        .withColumns({"size": F.size("bigrams"), "passage": xxhash64("bigrams")})
        .withColumn("band", _size_band(col("size")))
    )


def _split_into_blocks(docs: DataFrame) -> DataFrame:
    """Return the text and bigrams of every line and every multi-line paragraph."""

    def make_block(text: Column, words: Column) -> Column:
        return struct(text.alias("text"), words.alias("words"))

    def with_lines(paragraph: Column) -> Column:
        lines = transform(
            split(paragraph, "\n"), lambda line: make_block(line, _words(line))
        )
        return struct(paragraph.alias("paragraph"), lines.alias("lines"))

    def with_bigrams(block: Column) -> Column:
        return struct(
            block.text.alias("text"), _hash_bigrams(block.words).alias("bigrams")
        )

    paragraphs = transform(
        split(_normalize_text(col("text")), _BLANK_LINES_PATTERN), with_lines
    )
    lines = col("lines")
    paragraph_block = make_block(col("paragraph"), flatten("lines.words"))
    blocks = when(F.size(lines) > 1, array_append(lines, paragraph_block)).otherwise(
        lines
    )
    bigram_blocks = transform(
        F.filter(blocks, lambda block: F.size(block.words) > 1), with_bigrams
    )
    # Emit words and bigrams from a generator so Spark evaluates them once, not once per reference.
    exploded = docs.select(struct("doc_id").alias("document"), inline(paragraphs))
    return exploded.select("document", inline(bigram_blocks))


def _build_template_parts(
    spark: SparkSession, templates: Iterable[tuple[str, str]], min_dice: float
) -> DataFrame:
    """Expand templates into full-text and paragraph parts, one row per compatible size band."""
    variants = []
    for name, text in templates:
        paragraphs = re.split(r"\n\s*\n", text)
        for texts in [[text], paragraphs] if len(paragraphs) > 1 else [[text]]:
            variants.append(
                {"template": len(variants), "license": name, "texts": texts}
            )
    schema = "array<struct<template: int, license: string, texts: array<string>>>"
    variants_df = spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(variants)), schema))
    )

    words = transform("texts", lambda text: _words(_normalize_text(text)))
    parts = variants_df.withColumn(
        "words", F.filter(words, lambda words: F.size(words) > 1)
    ).select(
        "template",
        "license",
        F.size(flatten(transform("words", _hash_bigrams))).alias("template_size"),
        posexplode("words").alias("part", "part_words"),
    )
    parts = parts.withColumn("part_bigrams", _hash_bigrams(col("part_words")))
    size = F.size("part_bigrams")
    min_ratio = min_dice / (2 - min_dice)
    bands = sequence(
        _size_band(floor(size * min_ratio)), _size_band(ceil(size / min_ratio))
    )
    return parts.select("*", size.alias("part_size"), explode(bands).alias("band"))


def _normalize_text(text: Column) -> Column:
    text = regexp_replace(lower(text), _COPYRIGHT_SENTENCE_PATTERN, "")
    for variant, canonical in _SPELLING_VARIANTS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _hash_bigrams(words: Column) -> Column:
    """Return the distinct word bigrams as 64-bit hashes."""
    num_bigrams = F.size(words) - 1
    left_words = F.slice(words, 1, num_bigrams)
    right_words = F.slice(words, 2, num_bigrams)
    return array_distinct(
        zip_with(left_words, right_words, lambda a, b: xxhash64(a, b))
    )


def _size_band(size: Column) -> Column:
    """Bucket sizes on a log scale so the size bounds can be applied as an equi-join."""
    return floor(log(_BAND_RATIO, size + 1))
