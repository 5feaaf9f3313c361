"""Tests for lattice marginals against brute-force segmentation, and word scores against reference counts."""

import math
import random
import struct
import zlib
from collections import Counter
from functools import cache
from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewise.llm import jobs
from ratewise.llm.kernels.lattice import Lattice
from ratewise.llm.language_model import (
    END_OF_TEXT_PRIOR,
    SubwordModel,
    WordCounts,
    read_vocabulary,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    split_lowercase_words,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b" a",
    b"ab",
    b"aba",
    b"bb",
    b" abab",
    "é".encode(),
    "aé".encode(),
]


@pytest.fixture(scope="module")
def prior(tokenizer_dir):
    return SubwordModel.of(read_vocabulary(str(tokenizer_dir / jobs.SUBWORD_FILE)))


def enumerate_segmentations(suffix):
    if not suffix:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if suffix.startswith(piece):
            yield from (
                [piece_id, *tail]
                for tail in enumerate_segmentations(suffix[len(piece) :])
            )


def reference_word_scores(train_documents, documents):
    counts = Counter(
        token
        for _, text in train_documents
        for token in [*split_lowercase_words(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    for doc_id, text in documents:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        yield doc_id, len(token_counts), sum(n > 0 for n in token_counts), math.fsum(
            math.log10((n + 1) / denominator) for n in token_counts
        )


@settings(deadline=None, database=None, max_examples=100)
@given(
    words=st.lists(st.text("abé", min_size=1, max_size=7), max_size=5),
    longest=st.integers(0, 14),
)
def test_lattice_marginals_and_expected_counts_match_brute_force(words, longest):
    log_weights = np.random.default_rng(longest).uniform(-9, 0, len(PIECES))
    expected_counts = np.zeros(len(PIECES))
    marginals = []
    for count, word in enumerate(words, start=1):
        paths = [
            (path, np.exp(log_weights[path].sum()))
            for path in enumerate_segmentations(f" {word}".encode())
        ]
        marginals.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(expected_counts, path, count * weight / marginals[-1])
    lattice = Lattice(PIECES)
    word_array = pa.array(words, pa.string())
    with mock.patch("ratewise.llm.kernels.lattice.LONGEST_IN_STEP", longest):
        assert lattice.log_marginals(word_array, log_weights) == pytest.approx(
            np.log(marginals)
        )
        assert lattice.expected_counts(
            word_array, np.arange(1, len(words) + 1), log_weights
        ) == pytest.approx(expected_counts)


@pytest.mark.parametrize("max_frequent", [0, 80])
def test_word_scores_match_reference_on_edge_case_rows(large_scale, max_frequent):
    rng = random.Random(1)
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *((n, f"the the {prose(rng, 30)}") for n in range(60)),
    ]
    counts = WordCounts.of(
        table(large_scale, documents[::2]), max_frequent=max_frequent
    )
    assert counts.table.where(f"n >= {counts.frequent_from}").count() <= max_frequent
    documents_df = with_conflicting_columns(
        table(large_scale, documents), "row", "rare", "n_tokens"
    )
    scored_df = counts.score(documents_df, ["doc_id", "row", "rare", "n_tokens"])
    assert_rows_equal(
        scored_df,
        [
            (doc_id, "mine", "mine", *rest)
            for doc_id, *rest in reference_word_scores(documents[::2], documents)
        ],
    )


def write_unigram_model(path, probabilities):
    """Write a SentencePiece protobuf file with the unknown piece (type 2) and the given normal pieces (type 1)."""
    entries = [
        (b"<unk>", 0.0, 2),
        *((piece.encode(), math.log(p), 1) for piece, p in probabilities.items()),
    ]
    encoded = [
        b"\x0a%c%b\x15%b\x18%c"
        % (len(text), text, struct.pack("<f", log_prob), piece_type)
        for text, log_prob, piece_type in entries
    ]
    path.write_bytes(b"".join(b"\x0a%c%b" % (len(entry), entry) for entry in encoded))
    return str(path)


def test_segmentations_are_weighted_by_unigram_model_scores(spark, tmp_path):
    piece_probs = {
        "▁": 0.3,
        "a": 0.2,
        "b": 0.15,
        "▁a": 0.12,
        "ab": 0.1,
        "▁ab": 0.08,
        "a▁b": 0.05,
        "z": 1e-12,
    }
    vocabulary = read_vocabulary(
        write_unigram_model(tmp_path / "unigram.model", piece_probs)
    )
    assert b"a b" not in vocabulary and vocabulary[b"q"] == vocabulary[b"z"]
    # The remaining pieces hold 0.95 of the file's probability mass and are renormalized to 1 - END_OF_TEXT_PRIOR.
    scale = (1 - END_OF_TEXT_PRIOR) / 0.95
    paths = ("▁", "a", "b"), ("▁a", "b"), ("▁", "ab"), ("▁ab",)
    word_prob = sum(
        math.prod(piece_probs[piece] * scale for piece in path) for path in paths
    )
    [score] = (
        table(spark, [(1, "ab AB")])
        .select(SubwordModel.of(vocabulary).log10_probability())
        .first()
    )
    assert score == pytest.approx(math.log10(word_prob**2 * END_OF_TEXT_PRIOR))


def test_document_scores_match_recursive_reference_on_full_vocabulary(
    spark, tokenizer_dir, prior, data_dir
):
    vocabulary = read_vocabulary(str(tokenizer_dir / jobs.SUBWORD_FILE))

    @cache
    def marginal_probability(suffix):
        prefixes = (
            suffix[:n] for n in range(1, len(suffix) + 1) if suffix[:n] in vocabulary
        )
        return (
            sum(
                vocabulary[prefix]
                * (1 - END_OF_TEXT_PRIOR)
                * marginal_probability(suffix[len(prefix) :])
                for prefix in prefixes
            )
            or 1
        )

    def reference_score(text):
        return sum(
            math.log10(marginal_probability(f" {word}".encode()))
            for word in split_lowercase_words(text)
        ) + math.log10(END_OF_TEXT_PRIOR)

    documents = list(
        enumerate(pd.read_parquet(f"{data_dir}/documents.parquet").text[:100])
    )
    scores_df = table(spark, documents).select("doc_id", prior.log10_probability())
    assert_rows_equal(
        scores_df, [(doc_id, reference_score(text)) for doc_id, text in documents]
    )


def test_edge_case_texts_have_finite_log_probability(spark, prior):
    scores = dict(
        table(spark, EDGE_CASE_DOCUMENTS)
        .select("text", prior.log10_probability())
        .collect()
    )
    assert all(-math.inf < score < 0 for score in scores.values())
    assert scores[None] == scores[""] == max(scores.values())
    assert scores["The same row twice."] == scores["the SAME row twice."]


def test_empty_training_set_leaves_prior_unchanged(spark, prior):
    counts = WordCounts.of(table(spark, []))
    assert prior.adapted_to(counts, passes=1).log_weights == pytest.approx(
        prior.log_weights
    )
    assert_rows_equal(
        counts.score(table(spark, [(1, "two words")]), ["doc_id"]), [(1, 3, 0, 0.0)]
    )
    assert counts.score(table(spark, []), ["doc_id"]).collect() == []


def test_job_outperforms_prior_on_held_out_documents(spark, data_dir, prior):
    documents = pd.read_parquet(f"{data_dir}/documents.parquet")
    scored = (
        jobs.score_likelihood(spark, data_dir)
        .toPandas()
        .merge(documents)
        .sort_values("doc_id")
    )
    rows = list(zip(scored.doc_id, scored.text))
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scored.doc_id
    ]
    expected = list(
        reference_word_scores(
            [row for row, held_out in zip(rows, scored.held_out) if not held_out], rows
        )
    )
    assert scored[
        ["doc_id", "n_tokens", "n_known", "base_score"]
    ].to_numpy() == pytest.approx(np.array(expected))
    assert set(scored.train_tokens) == {scored.n_tokens[~scored.held_out].sum()}

    held_out = scored[scored.held_out]
    prior_scores = (
        table(spark, list(zip(held_out.doc_id, held_out.text)))
        .select(prior.log10_probability())
        .collect()
    )
    assert held_out.score.sum() > 0.7 * sum(score for (score,) in prior_scores)
