"""Test the trie traversal against brute-force pairwise comparison, using synthetic words and misspellings."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from os.path import commonprefix
from unittest import mock

import pandas as pd

from ratewise.llm import jobs, spelling
from ratewise.llm.spelling import (
    VariantRules,
    group_variants,
    extract_words,
    find_single_edit_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    split_lowercase_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, checked_writes


def extract_letter_runs(text):
    return re.findall("[a-zÀ-ÿ]+", " ".join(split_lowercase_words(text)))


def is_one_edit_apart(left, right):
    prefix_len = len(commonprefix([left, right]))
    return left != right and any(
        left[prefix_len + a :] == right[prefix_len + b :]
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def reference_variants(occurrences, rules=VariantRules()):
    candidate_counts = Counter(
        word for word in occurrences if len(word or "") >= rules.min_length
    )
    counts = {word: n for word, n in candidate_counts.items() if n >= rules.min_count}
    buckets = defaultdict(set)
    neighbours = defaultdict(set)
    for word in counts:
        for i in range(len(word) + 1):
            buckets[hash(word[:i] + word[i + 1 :])].add(word)
    for left, right in (
        pair
        for words in buckets.values()
        for pair in combinations(words, 2)
        if is_one_edit_apart(*pair)
    ):
        neighbours[left].add(right)
        neighbours[right].add(left)
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
    }
    canonical_forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= rules.dominance * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in canonical_forms:
            root = canonical_forms[root]
        yield word, canonical_forms.get(word), root, n, len(
            neighbours[word]
        ), counts.get(canonical_forms.get(word))


def test_single_edit_pairs_match_brute_force(large_scale):
    rng = random.Random(1)
    words = {
        "".join(rng.choices("aé🎬", [5, 2, 1], k=rng.randint(2, 9)))
        for _ in range(1_500)
    }
    counts = {word: n for n, word in enumerate(sorted(words))}
    sorted_words = sorted(words, key=lambda word: (-len(word), word))
    expected = [
        (a, counts[a], b, counts[b])
        for a, b in combinations(sorted_words, 2)
        if is_one_edit_apart(a, b)
    ]
    with checked_writes(large_scale):
        assert_rows_equal(
            find_single_edit_pairs(
                table(large_scale, counts.items(), "word string, n bigint")
            ),
            expected,
        )


def test_traversal_depth_is_bounded_by_branch_points_for_long_words(spark):
    word = "".join(random.Random(2).choices("abcé", k=200_000))
    variants = [
        word[1:],
        word[:-1],
        word[:150_000] + word[150_001:],
        word[:70] + "z" + word[71:],
        "zz" + word,
    ]
    vocabulary_df = table(
        spark,
        [(entry, n) for n, entry in enumerate([word, *variants])],
        "word string, n bigint",
    )
    with mock.patch.object(
        spelling, "_advanced", wraps=spelling._advanced
    ) as advance_spy:
        pairs_df = find_single_edit_pairs(vocabulary_df)
    assert_rows_equal(
        pairs_df.selectExpr("least(n, other_n)", "greatest(n, other_n)"),
        [(0, 1), (0, 2), (0, 3), (0, 4)],
    )
    assert advance_spy.call_count <= 3


def test_canonical_forms_break_ties_by_code_point_and_resolve_to_root(spark):
    counts = {
        "colours": 2_000,
        "colourz": 200,
        "kolourz": 20,
        "kolourzz": 2,
        "coloursé": 201,
        "solitary": 5,
    }
    counts |= {
        "banding": 30,
        "bending": 30,
        "bÉnding": 30,
        "bonding": 3,
        "binding": 4,
        "bunding": 1,
        "colour": 9_000,
    }
    occurrences = [*Counter(counts).elements(), None, None, "", ""]
    expected = list(reference_variants(occurrences))
    assert {
        ("kolourzz", "kolourz", "colours", 2, 1, 20),
        ("bonding", "banding", "banding", 3, 4, 30),
    } <= set(expected)
    assert {
        ("binding", None, "binding", 4, 4, None),
        ("solitary", None, "solitary", 5, 0, None),
    } <= set(expected)
    assert_rows_equal(
        group_variants(
            with_conflicting_columns(
                table(spark, zip(occurrences), "word string"), "n", "form"
            )
        ),
        expected,
    )


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    documents = [*EDGE_CASE_DOCUMENTS, (1, "ÉCOLE d'Été2×ÿ Āb")]
    documents_df = with_conflicting_columns(table(spark, documents), "word")
    for min_length in (1, 3):
        expected = [
            (doc_id, run)
            for doc_id, text in documents
            for run in extract_letter_runs(text)
            if len(run) >= min_length
        ]
        assert_rows_equal(extract_words(documents_df, min_length), expected)
    assert extract_letter_runs(documents[-1][1]) == ["École", "d", "Été", "×ÿ", "b"]


def test_empty_input_returns_no_words(spark):
    assert group_variants(extract_words(table(spark, []))).collect() == []


def test_job_matches_reference(spark, data_dir):
    occurrences = [
        run
        for text in pd.read_parquet(f"{data_dir}/documents.parquet").text
        for run in extract_letter_runs(text)
    ]
    assert_rows_equal(
        jobs.group_spellings(spark, data_dir), reference_variants(occurrences)
    )
