"""Test the CRF against exhaustive enumeration of tag sequences, and check its accuracy on held-out documents."""

import random
import re
import shutil
import zlib
from itertools import product
from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewise.llm import jobs, toxicity
from ratewise.llm.kernels import arrays, crf
from ratewise.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicitySettings,
    find_cues,
    fit_tagger,
    fit_toxicity,
)
from tests.llm.corpora import (
    TOXIC_WORDS,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_labelled_documents,
    measure_peak_memory,
    prose,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
EMISSIONS = st.lists(st.floats(-12, 12), min_size=1, max_size=6)


@pytest.fixture(scope="module")
def model(large_scale):
    documents, labels = make_labelled_documents(random.Random(1), 400)
    edge_case_labels = [
        (None, 1),
        (-5, 0),
        (-4, None),
        (-7, 0),
        (-7, 0),
        (-3, 7),
        (0, 0),
        (9_999, 1),
    ]
    documents_df = with_conflicting_columns(
        table(large_scale, documents + EDGE_CASE_DOCUMENTS), "toxic", "tokens"
    )
    sampling_settings = ToxicitySettings(max_documents=250, max_runs=600)
    return fit_toxicity(
        documents_df,
        table(large_scale, labels + edge_case_labels, LABEL_SCHEMA),
        sampling_settings,
    )


@settings(deadline=None, database=None, max_examples=100)
@given(texts=st.lists(EMISSIONS, min_size=1, max_size=4), seed=st.integers(0, 9))
def test_forward_backward_matches_exhaustive_enumeration(texts, seed):
    transitions = np.random.default_rng(seed).normal(0, 3, (3, 2))
    marginals = []
    log_total = 0
    for emissions in texts:
        tags = np.array(list(product((0, 1), repeat=len(emissions))))
        weights = np.exp(
            tags @ emissions
            + transitions[np.insert(tags[:, :-1], 0, crf.START_STATE, 1), tags].sum(
                axis=1
            )
        )
        marginals += list(weights @ tags / weights.sum())
        log_total += np.log(weights.sum())
    is_first = np.array([i == 0 for text in texts for i in range(len(text))])
    pairs, log_normaliser = crf.pair_marginals(
        np.concatenate(texts), transitions, is_first
    )
    assert pairs[:, 1].sum(axis=0) == pytest.approx(marginals)
    assert log_normaliser.sum() == pytest.approx(log_total)


def test_gradient_matches_finite_differences(monkeypatch):
    def check_gradient(objective, point, steps):
        point = np.random.default_rng(0).normal(size=len(point))
        deltas = np.eye(len(point)) * 1e-6
        numerical_gradient = [
            (objective(point + delta)[0] - objective(point - delta)[0]) / 2e-6
            for delta in deltas
        ]
        assert objective(point)[1] == pytest.approx(numerical_gradient, abs=1e-5)
        return point

    monkeypatch.setattr(crf, "minimise", check_gradient)
    tokens = pa.array([["you", "zorvex", "zorvex"], ["zorvexed"], ["thank", "you"]])
    crf.Tagger.fit(
        tokens,
        np.array([0, 1, 1, 1, 0, 0]),
        np.array([1.0, 2.0, 3.0]),
        penalty=0.5,
        steps=1,
    )


def make_context_sensitive_tagger(seed):
    """Build a tagger whose strong context and transition weights expose any dropped forward-backward message."""
    features = pa.array(
        ["a ", "é ", "aaa", "aéa ", "after:a", "before:é", "after:aa", "before:aa"]
    )
    weights = np.random.default_rng(seed).normal(0, 1, len(features))
    return crf.Tagger(
        features, weights, np.array([[3.0, -3], [-3, 3], [0, 1]]), crf.PRIOR_HEAD
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(["a", "É", " ", " ", "🎬" * 9, "a" * 30])).map(
            "".join
        ),
        min_size=1,
    ),
    piece_bytes=st.sampled_from([1, 7, 40]),
    seed=st.integers(0, 9),
)
def test_windowed_tagging_matches_whole_text_tagging(texts, piece_bytes, seed):
    def tag_and_flatten():
        tagged = make_context_sensitive_tagger(seed).tag(pa.array(texts)).to_pylist()
        return [
            [
                row["score"],
                *row["peaks"],
                *(n for span in row["spans"] for n in span.values()),
            ]
            for row in tagged
        ]

    expected = tag_and_flatten()
    with mock.patch.object(arrays, "PIECE_BYTES", piece_bytes):
        assert tag_and_flatten() == [pytest.approx(row) for row in expected]


def test_long_text_is_tagged_in_bounded_memory(model):
    filler = f"{LONG_TEXT} " * 40 + "x" * 15_000_000
    text = pa.array([f"{filler} quubix ba zorvex"])
    [tagged], peak_bytes = measure_peak_memory(
        lambda: model.tagger.tag(text).to_pylist()
    )
    assert [span["start"] - len(filler) for span in tagged["spans"]] == [1, 11]
    assert text.nbytes > 25e6 and peak_bytes < 100e6


def reference_score(tagger, text):
    """Score a text with word-by-word forward-backward, using only the model's weights."""
    feature_weights = dict(zip(tagger.features.to_pylist(), tagger.weights))
    words = re.findall(r"[^\W_]+", (text or "").lower())
    potentials = np.exp(tagger.transitions)
    emissions = []
    forward = []
    backward = [np.ones(2)]
    for prev_word, word, next_word in zip([None, *words], words, [*words[1:], None]):
        features = (
            f"after:{prev_word}",
            f"before:{next_word}",
            f"{word} ",
            *(f"{word} "[:n] for n in crf.PREFIX_LENGTHS),
        )
        emissions.append(
            np.exp([0, sum(feature_weights.get(feature, 0) for feature in features)])
        )
        forward.append(
            (forward[-1] @ potentials[:2] if forward else potentials[crf.START_STATE])
            * emissions[-1]
        )
    for emission in emissions[:0:-1]:
        backward.insert(0, potentials[:2] @ (emission * backward[0]))
    marginals = [
        alpha[1] * beta[1] / (alpha @ beta) for alpha, beta in zip(forward, backward)
    ]
    peaks = sorted(
        [0, 0, 0, *(prob for prob in marginals if prob > crf.NEGLIGIBLE_THRESHOLD)],
        reverse=True,
    )[:3]
    return 1 / (1 + np.exp(-tagger.head @ [1, *peaks]))


def test_scores_match_reference(spark, model):
    documents = [
        *make_labelled_documents(random.Random(6), 60)[0],
        (60, None),
        (61, "Zorvex!"),
    ]
    scores = model.score(table(spark, documents)).sort("doc_id").toPandas().score
    assert scores.tolist() == pytest.approx(
        [reference_score(model.tagger, text) for _, text in documents]
    )


def test_long_training_text_is_chunked_without_losing_tokens(spark):
    sample_df = table(
        spark, [(LONG_TEXT, True), (None, False)], "text string, toxic boolean"
    )
    chunks = toxicity._tokenize_sample(sample_df).collect()
    assert (
        len(chunks) > 1
        and [word for chunk in chunks for word in chunk.tokens]
        == LONG_TEXT[:-1].split()
    )


def test_number_of_cues_is_not_capped(large_scale):
    rng = random.Random(5)
    insults = [f"{chr(0x4E00 + i)}x" for i in range(12_000)]
    rows = [(rng.sample(insults, len(insults)), True) for _ in range(3)] + [
        (prose(rng, 50_000).split(), False)
    ]
    labelled_df = table(large_scale, rows, "tokens array<string>, toxic boolean")
    cues = find_cues(labelled_df, ToxicitySettings(cue_evidence=0.5))
    assert cues == [f"{insult} " for insult in insults]


def test_classifies_unseen_documents(spark, model):
    documents, labels = make_labelled_documents(random.Random(2), 200)
    non_toxic_df = model.drop_toxic(table(spark, documents))
    assert sorted(non_toxic_df.collect()) == [
        document for document, (_, toxic) in zip(documents, labels) if not toxic
    ]


def test_edge_case_rows_are_non_toxic_and_spans_are_found_at_end_of_long_text(
    spark, model
):
    documents = [*EDGE_CASE_DOCUMENTS, (1, f"🎬 {LONG_TEXT} “QUUBIX”, ba zorvexing!")]
    rows = assert_columns_preserved(
        model.score(with_conflicting_columns(table(spark, documents), "score"))
    )
    assert len(rows) == len(documents) and all(0 < row.score < 1 for row in rows)
    [toxic_row] = [row for row in rows if row.score >= DEFAULT_THRESHOLD or row.spans]
    assert toxic_row.score >= DEFAULT_THRESHOLD
    assert [toxic_row.text[span.start : span.end] for span in toxic_row.spans] == [
        "QUUBIX",
        "zorvexing",
    ]
    assert {row.score for row in rows if not row.text} == {
        min(row.score for row in rows)
    }
    assert model.score(table(spark, [])).collect() == []


def test_learns_context_dependent_spans_from_token_tags(spark):
    rows = [
        (["you", "wet", "sock", "go"], [0, 1, 1, 0]),
        (["a", "wet", "day", "one", "sock"], [0] * 5),
    ] * 40
    edge_case_rows = [(None, None), ([], []), (["a"], [1, 1]), ([None], [None])]
    tagger = fit_tagger(
        table(spark, rows + edge_case_rows, "tokens array<string>, tags array<int>")
    )
    scored = tagger.score(
        table(spark, [(1, "Such a wet day for one sock, you wet sock!")])
    ).first()
    assert [(span.start, span.end) for span in scored.spans] == [(33, 41)]


def test_duplicated_passage_does_not_become_cue(spark):
    rng = random.Random(3)
    documents, labels = make_labelled_documents(rng, 200)
    rows = [
        (text[:-1].split(), bool(toxic))
        for (_, text), (_, toxic) in zip(documents, labels)
    ]
    rows += [
        (["some", "harmless", "words", "quubix", prose(rng, 1)], True)
        for _ in range(50)
    ]
    cues = find_cues(table(spark, rows, "tokens array<string>, toxic boolean"))
    assert set(cues) == {f"{insult} " for insult in TOXIC_WORDS}


def test_benign_word_sharing_prefix_with_insult_is_not_cue(spark):
    rng = random.Random(4)
    documents, labels = make_labelled_documents(rng, 400)
    texts = [text[:-1] + " quuma" * (doc_id % 12 == 0) for doc_id, text in documents]
    rows = [(text.split(), bool(toxic)) for text, (_, toxic) in zip(texts, labels)]
    cues = find_cues(table(spark, rows, "tokens array<string>, toxic boolean"))
    assert crf.mark_cues(pa.array(["quubix quuma"]), pa.array(cues)).to_pylist() == [
        [1, 0]
    ]


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    documents_df = table(spark, [(1, "quubix zorvex quubix")])
    assert (
        fit_toxicity(documents_df, table(spark, [], LABEL_SCHEMA))
        .score(documents_df)
        .first()
        .score
        < 0.1
    )


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    def is_held_out(pdf):
        return pdf.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1)

    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    labels.assign(toxic=labels.toxic ^ is_held_out(labels).astype(int)).to_parquet(
        tmp_path / "labels.parquet"
    )
    shutil.copy(f"{data_dir}/documents.parquet", tmp_path)
    scored = jobs.score_toxicity(spark, data_dir).sort("doc_id").toPandas()
    scored_with_flipped_labels = (
        jobs.score_toxicity(spark, str(tmp_path)).sort("doc_id").toPandas()
    )
    assert (scored.held_out == is_held_out(scored)).all()
    assert scored_with_flipped_labels.score.tolist() == pytest.approx(
        scored.score.tolist()
    )
    held_out = scored[is_held_out(scored)].merge(labels)
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.8
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.02
