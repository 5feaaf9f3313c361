"""Tests for line-level quality filtering, using reference metrics and handwritten examples."""

import random
import re
from collections import Counter

import pandas as pd

from ratewise.llm import jobs
from ratewise.llm.quality import clean_lines
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_formatted_plan

PROSE = (
    "The committee met on Tuesday and agreed to repair the old bridge before winter."
)
BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_reference_on_edge_case_rows(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "b\n", "\n", "#é ", " \r"]
    random_texts = [
        "".join(rng.choices(fragments, [9, 9, 3, 1, 1, 1], k=n)) for n in range(150)
    ]
    documents = [*EDGE_CASE_DOCUMENTS, *enumerate(random_texts), (200, "one " * 50_000)]
    rows = assert_columns_preserved(
        clean_lines(
            with_conflicting_columns(table(spark, documents), "KEPT", "n_words")
        )
    )
    assert len(rows) == len(documents)
    for row in rows:
        assert tuple(row[name] for name in BASE_COLUMNS) == reference_base_metrics(
            row.text
        )
        assert not (row.kept and row.base_failed)


def test_removes_each_type_of_low_quality_line(spark):
    navigation = [
        "Home | News | Sport | About us.",
        "Home > News > Sport.",
        "Read more »",
    ]
    boilerplate = ["© 2020 Made-up Press.", "This site uses cookies."]
    punctuation = [
        "no sentence ends here",
        "buy$$$ now### cheap***.",
        "WOW!! LOOK!! HERE!!",
    ]
    mention = f"{'A long passage goes on. ' * 9}It cites a privacy policy."
    valid_lines = [
        PROSE,
        "It costs $5 & takes a day.",
        "«Oui», «non», and/or 1/2.",
        "彼は橋を直した。",
        mention,
    ]
    text = "\n".join([*navigation, *valid_lines, "", *boilerplate, *punctuation, PROSE])
    row = clean_lines(table(spark, [(1, text)])).first()
    assert row.clean_text == "\n".join(valid_lines)
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
        row.n_dup_lines,
    ) == (3, 2, 3, 1)


def test_distinguishes_boilerplate_from_keyword_mentions_at_any_line_length(spark):
    # The banner and the licence text are both synthetic.
    banner = (
        "We use cookies to personalise content and ads, to provide social media features and to analyse our traffic. "
        "We also share information about your use of our site with our social media, advertising and analytics "
        "partners, who may combine it with other information that you have provided to them or that they have "
        "collected from your use of their services, in this country or in any other, now or at some later time. "
    )
    licence = (
        "This file is licensed under the Made-up Licence and is handed out in the hope that somebody will find it of "
        "use, but without any warranty; you may not pass it on except as the licence allows and with this very line. "
    )
    mention = f"{PROSE} It then spent the rest of a long evening quarrelling about the privacy policy of the library. "
    documents = list(
        enumerate(
            line * repeats
            for line in (banner, licence, mention)
            for repeats in (1, 300)
        )
    )
    assert len(banner) > 400 and len(licence) > 200 > len(mention)
    rows = clean_lines(table(spark, documents)).sort("doc_id").collect()
    assert [row.n_boilerplate_lines for row in rows] == [1, 1, 1, 1, 0, 0]


def test_rejects_document_only_when_more_than_half_is_removed(spark):
    documents = [
        (extra_chars, f"{PROSE}\n{'x' * (len(PROSE) + extra_chars)}")
        for extra_chars in (0, 1)
    ]
    assert dict(
        clean_lines(table(spark, documents)).select("doc_id", "kept").collect()
    ) == {0: True, 1: False}
    assert clean_lines(table(spark, [])).collect() == []


def test_job_keeps_high_quality_documents_without_python_udfs_or_shuffle(
    spark, data_dir
):
    quality_df = jobs.judge_quality(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange", get_formatted_plan(quality_df))
    labelled = (
        quality_df.toPandas()
        .merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
        .query("not base_failed")
    )
    assert labelled.query("quality == 1").kept.mean() >= 0.99
    assert labelled.query("quality == 0").kept.mean() <= 0.05
