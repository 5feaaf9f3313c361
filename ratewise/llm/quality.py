"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

All logic is a per-row expression of built-in functions, so it needs no shuffle or Python UDF.
"""

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.llm.columns import (
    WORD_PATTERN,
    let,
    sanitize_text,
    with_struct_fields,
    words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"[.!?…][\"'”’»)\]]*(?:\s|$)|[。！？؟।]|:\s*$"
REPEATED_PUNCTUATION_PATTERN = r"[!?]{2,}"

# Matches a pipe, bullet or arrow. The last three characters match only when surrounded by spaces.
MENU_SEPARATOR_PATTERN = r"[|·•›→»>/](?:(?<![»>/])|(?<= .) )"

# Link and button labels, matched only when they appear on a line of their own.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "cookie policy",
    "copyright (c)",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

# Prefixes of other words common in such notices. Counted only in lines that contain a boilerplate phrase.
NOTICE_STEMS = (
    "accept all",
    "advertis",
    "analytic",
    "brows",
    "click",
    "consent",
    "cookie",
    "copyright",
    "disclaim",
    "distribut",
    "liab",
    "licen",
    "opt out",
    "our partners",
    "our site",
    "permission",
    "personali",
    "preferences",
    "privacy",
    "reproduc",
    "settings",
    "third part",
    "this file",
    "this site",
    "trademark",
    "warrant",
    "website",
    "you accept",
    "you agree",
    "your experience",
)

LINE_REJECT_REASONS = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds. Line rates are in occurrences per character.

    A line of any length is boilerplate if it contains a boilerplate phrase and the combined rate of phrases
    and ``notice_stems`` exceeds ``max_notice_rate``. Lower rates are treated as incidental mentions.
    """

    max_symbol_rate: float = 0.1
    max_exclamation_rate: float = 0.04
    max_separator_rate: float = 0.03
    max_notice_rate: float = 0.008
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    notice_stems: tuple[str, ...] = NOTICE_STEMS
    max_lost_share: float = 0.5
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return "|".join(re.escape(phrase.lower()) for phrase in phrases) or "(?!)"


def get_line_reject_reason(line: Column, rules: QualityRules) -> Column:
    """Return the first of ``LINE_REJECT_REASONS`` that applies to the line, or null if none does."""

    def exceeds_rate(pattern: str, max_rate: float) -> Column:
        return F.regexp_count(line, F.lit(pattern)) > F.greatest(
            F.length(line) * max_rate, F.lit(1)
        )

    def classify(lowercased: Column) -> Column:
        is_link = lowercased.rlike(
            rf"^\P{{L}}*+(?:{_build_phrase_pattern(rules.navigation_phrases)})\P{{L}}*$"
        )
        phrase_matches = [
            lowercased.contains(phrase.lower()) for phrase in rules.boilerplate_phrases
        ]
        notice_pattern = F.lit(
            rf"{_build_phrase_pattern(rules.boilerplate_phrases)}|\b(?:{_build_phrase_pattern(rules.notice_stems)})"
        )
        exceeds_notice_rate = (
            F.regexp_count(lowercased, notice_pattern)
            > F.length(line) * rules.max_notice_rate
        )
        is_noisy = exceeds_rate(SYMBOL_PATTERN, rules.max_symbol_rate) | exceeds_rate(
            REPEATED_PUNCTUATION_PATTERN, rules.max_exclamation_rate
        )
        return (
            F.when(
                exceeds_rate(MENU_SEPARATOR_PATTERN, rules.max_separator_rate)
                | is_link,
                "navigation",
            )
            .when(
                reduce(or_, phrase_matches, F.lit(False)) & exceeds_notice_rate,
                "boilerplate",
            )
            .when(~line.rlike(SENTENCE_END_PATTERN) | is_noisy, "punctuation")
        )

    return let(F.lower(line), classify)


def count_repeated_ngram_words(tokens: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams of length ``ngram_size`` that occur at least twice."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_same_ngram(left: Column, right: Column) -> Column:
            left_words, right_words = (
                F.slice(tokens, ngram.start + 1, ngram_size) for ngram in (left, right)
            )
            return (left.digest == right.digest) & (left_words == right_words)

        def has_duplicate(ngram: Column, i: Column) -> Column:
            return is_same_ngram(ngram, F.get(sorted_ngrams, i - 1)) | is_same_ngram(
                ngram, F.get(sorted_ngrams, i + 1)
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(ngram_size)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(digests: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                digests,
                lambda digest, i: F.struct(*alias_columns(digest=digest, start=i)),
            )
        )
        all_distinct = F.size(F.array_distinct(digests)) == F.size(digests)
        return F.when(all_distinct, 0).otherwise(
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )

    starts = F.sequence(F.lit(0), F.size(tokens) - ngram_size)
    digests = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(F.get(tokens, start + offset) for offset in range(ngram_size))
        ),
    )
    return F.when(
        F.size(tokens) > ngram_size, let(digests, count_repeated_words)
    ).otherwise(0)


def _total_chars(strings: Column) -> Column:
    return F.length(F.concat_ws("", strings))


def _to_count_columns(**counts: Column) -> list[Column]:
    return [value.cast("bigint").alias(name) for name, value in counts.items()]


def _compute_quality_metrics(text: Column, rules: QualityRules) -> Column:
    def build_metrics(
        tokens: Column, lines: Column, classified_lines: Column
    ) -> Column:
        def filter_by_reason(reason: str | None) -> Column:
            return F.filter(
                classified_lines, lambda entry: entry.fault.eqNullSafe(reason)
            ).line

        return F.struct(
            *_to_count_columns(
                n_words=F.size(tokens),
                word_chars=_total_chars(tokens),
                n_symbols=F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
                n_dup_lines=F.size(lines) - F.size(classified_lines),
                n_repeat_words=count_repeated_ngram_words(tokens, rules.repeat_window),
                n_lines=F.size(lines),
                **{
                    f"n_{reason}_lines": F.size(filter_by_reason(reason))
                    for reason in LINE_REJECT_REASONS
                },
            ),
            F.coalesce(
                1
                - F.try_divide(
                    _total_chars(filter_by_reason(None)), _total_chars(lines)
                ),
                F.lit(0.0),
            ).alias("lost_share"),
            F.concat_ws("\n", filter_by_reason(None)).alias("clean_text"),
        )

    def evaluate_lines(tokens: Column, lines: Column) -> Column:
        classified_lines = F.transform(
            F.array_distinct(lines),
            lambda line: F.struct(
                *alias_columns(line=line, fault=get_line_reject_reason(line, rules))
            ),
        )
        return let(
            classified_lines,
            lambda classified: build_metrics(tokens, lines, classified),
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        words(text),
        lambda tokens: let(
            non_blank_lines, lambda lines: evaluate_lines(tokens, lines)
        ),
    )


def clean_lines(
    documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and the underlying quality metrics.

    ``clean_text`` omits lines flagged by ``get_line_reject_reason``, duplicates of earlier lines and blank lines.
    ``lost_share`` is the fraction of characters removed, ignoring blank lines. A document is kept unless that
    exceeds ``max_lost_share`` or ``base_failed`` is true (too few words, or too many in repeated n-grams).

    Each row is evaluated independently on its full text, so duplicate rows get the same result and empty input
    gives empty output. Null and empty texts have zero counts and are rejected. A value exactly at a threshold
    passes. Other columns pass through, including nulls, unless an output column has the same name.
    """
    with_metrics = with_struct_fields(
        documents,
        let(
            sanitize_text(text),
            lambda sanitized: _compute_quality_metrics(sanitized, rules),
        ),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    passes_filters = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": passes_filters}
    )
