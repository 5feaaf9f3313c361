"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import pyarrow as pa
import pytest

from ratewise.llm import jaccard, jobs, jobs_sql
from ratewise.llm.components import connected_components
from ratewise.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from ratewise.llm.kernels import shingles
from ratewise.operators.joins import join_in_tiles
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    split_lowercase_words,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, checked_writes


def make_shingles(text, n):
    words = split_lowercase_words(text)
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words
    )


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    pairs = combinations(set(shingle_sets), 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(a & b) >= threshold_percent * (len(a) + len(b) - len(a & b))
    ]


def brute_force_clusters(documents, settings):
    shingle_sets = [make_shingles(text, settings.n) for _, text in documents]
    cluster_by_set = {shingle_set: {shingle_set} for shingle_set in shingle_sets}
    for a, b in brute_force_similar_pairs(shingle_sets, settings.percent):
        cluster_by_set |= dict.fromkeys(
            merged := cluster_by_set[a] | cluster_by_set[b], merged
        )
    for (doc_id, _), doc_set in zip(documents, shingle_sets):
        ids = (
            [
                other_id
                for (other_id, _), other_set in zip(documents, shingle_sets)
                if other_set in cluster_by_set[doc_set]
            ]
            if doc_set
            else [doc_id]
        )
        yield doc_id, len(doc_set), min(
            (n for n in ids if n is not None), default=None
        ), len(ids)


def mutate_text(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = rng.choice(
            [[], ["ba"], [prose(rng, 1)]]
        )
    return " ".join(words or ["ba"])


def make_near_duplicates(rng):
    """Generate documents by mutating earlier texts, producing star and chain clusters and pairs just below the threshold."""
    texts = [prose(rng, n_words) for n_words in (1, 2, 8, 20, 40, 60, 100, 150)]
    while len(texts) < 300:
        texts.append(mutate_text(rng, rng.choice(texts), 1))
    rng.shuffle(texts)
    return list(enumerate(texts[:220]))


@pytest.mark.parametrize(
    "settings, broadcast_texts",
    [
        (JoinSettings(3, 90), 1_000),
        (JoinSettings(1, 60, fragments=3, grams_per_part=900, hot_frequency=10), 0),
    ],
)
def test_similarity_groups_match_brute_force(large_scale, settings, broadcast_texts):
    documents = [
        *make_near_duplicates(random.Random(1)),
        *EDGE_CASE_DOCUMENTS,
        (500, LONG_TEXT + " And more."),
    ]
    with checked_writes(large_scale), mock.patch.object(
        jaccard, "MAX_BROADCAST_TEXTS", broadcast_texts
    ):
        groups_df = find_similarity_groups(
            with_conflicting_columns(table(large_scale, documents)), settings
        )
    assert_rows_equal(groups_df, brute_force_clusters(documents, settings))


def test_similar_pairs_have_exact_overlaps_and_inclusive_threshold(spark):
    documents = [
        *make_near_duplicates(random.Random(2)),
        (300, "a b c d e f g h"),
        (301, "a b c d e f g h i"),
    ]
    min_ids = {make_shingles(text, 5): doc_id for doc_id, text in reversed(documents)}
    expected = [
        (*sorted((min_ids[a], min_ids[b])), len(a & b), len(a | b))
        for a, b in brute_force_similar_pairs(min_ids, 80)
    ]
    assert (300, 301, 4, 5) in expected
    assert_rows_equal(find_similar_pairs(table(spark, documents)), expected)


def test_similar_pairs_use_smallest_ids_for_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (5, "The same row twice. Or?"),
        (6, "No id at all. None."),
    ]
    documents_df = with_conflicting_columns(table(spark, rows))
    assert_rows_equal(
        find_similar_pairs(documents_df, JoinSettings(1, 80)),
        [(-7, 5, 4, 5), (6, None, 4, 5)],
    )
    assert find_similar_pairs(documents_df.limit(0)).collect() == []


def test_deduplicates_large_cluster_with_few_comparisons_per_document(spark):
    rng = random.Random(3)
    candidate_counts = []
    original_links_among = jaccard._Index.links_among
    base_text = prose(rng, 200)
    cluster = [(n, mutate_text(rng, base_text, n % 3)) for n in range(1_500)]

    def spy_links_among(index, candidates_df):
        candidate_counts.append(candidates_df.distinct().count())
        return original_links_among(index, candidates_df)

    documents_df = with_conflicting_columns(table(spark, cluster + EDGE_CASE_DOCUMENTS))
    with mock.patch.object(jaccard._Index, "links_among", spy_links_among):
        deduplicated_df = drop_near_duplicates(documents_df)
    assert sum(candidate_counts) < 4 * len(cluster)
    assert deduplicated_df.columns == documents_df.columns
    expected = {cluster[0], *EDGE_CASE_DOCUMENTS[:-1]}
    assert sorted(
        (row[:2] for row in assert_columns_preserved(deduplicated_df)), key=repr
    ) == sorted(expected, key=repr)


def make_templated_documents(n_documents):
    """Fill a template with eight slots of six values each, so every text has a few matches but none represents the rest."""
    rng = random.Random(6)
    template = prose(rng, 200).split()

    def fill_template():
        return " ".join(
            f"{word}{rng.randrange(6)}" if i % 25 == 9 else word
            for i, word in enumerate(template)
        )

    return [(doc_id, fill_template()) for doc_id in range(n_documents)]


def test_join_cost_scales_linearly_on_templated_documents(spark):
    def measure_join_cost(documents):
        join_counts = []
        candidate_counts = []
        original_links_among = jaccard._Index.links_among

        def spy_join_in_tiles(*args):
            join_counts.append((joined_df := join_in_tiles(*args)).count())
            return joined_df

        def spy_links_among(index, candidates_df):
            candidate_counts.append(candidates_df.distinct().count())
            return original_links_among(index, candidates_df)

        with (
            mock.patch.object(jaccard, "join_in_tiles", spy_join_in_tiles),
            mock.patch.object(jaccard._Index, "links_among", spy_links_among),
        ):
            groups_df = find_similarity_groups(
                table(spark, documents), JoinSettings(3, 90)
            )
        return (
            sum(join_counts) / len(documents),
            sum(candidate_counts) / len(documents),
            groups_df,
        )

    small_corpus = make_templated_documents(1_000)
    large_corpus = make_templated_documents(8_000)
    assert_rows_equal(
        measure_join_cost(small_corpus)[2],
        brute_force_clusters(small_corpus, JoinSettings(3, 90)),
    )
    join_rows_per_doc, candidates_per_doc, groups_df = measure_join_cost(large_corpus)
    assert join_rows_per_doc < 50 and candidates_per_doc < 8
    assert_rows_equal(
        groups_df.select("component_id", "n_members").distinct(),
        [(0, len(large_corpus))],
    )


def test_prefilter_prunes_unrelated_texts_and_keeps_near_duplicates(spark):
    rng, prefiltered_counts = random.Random(7), []
    texts = [prose(rng, 150) for _ in range(300)]
    documents = list(
        enumerate(
            [*texts, *texts[:50], *(f"{text} {prose(rng, 30)}" for text in texts[:10])]
        )
    )

    def count_and_abort(*args):
        prefiltered_counts.append(original_prefilter(*args).count())
        raise InterruptedError

    original_prefilter = jaccard._sieved
    with mock.patch.object(jaccard, "_sieved", count_and_abort), pytest.raises(
        InterruptedError
    ):
        find_similarity_groups(table(spark, documents))
    assert prefiltered_counts == [20]


def make_single_row_batches(texts):
    return (
        pa.record_batch({"doc_id": [0], "text_hash": [0], "text": [text]})
        for text in texts
    )


def test_detects_hot_shingle_that_occurs_once_per_batch():
    rng = random.Random(5)
    phrase = "one common phrase"
    gram_counts = Counter()
    total_grams = 0
    for stats_batch in shingles.take_census(
        make_single_row_batches(f"{phrase} {prose(rng, 400)}" for _ in range(1_500)), 3
    ):
        [stats] = stats_batch.to_pylist()
        gram_counts.update({entry["gram"]: entry["n"] for entry in stats["uses"]})
        total_grams += stats["members"][0]["size"]
    hot_grams = [
        gram for gram, n in gram_counts.items() if n >= JoinSettings().hot_frequency
    ]
    assert hot_grams == shingles.shingle_sets(pa.array([phrase]), 3)[1].tolist()
    assert gram_counts.total() <= total_grams


@pytest.mark.parametrize("remembered, n_sent", [(10, 5), (0, 150)])
def test_partition_grams_skips_duplicates_while_cached(remembered, n_sent):
    empty_hot_grams = pa.table(
        {name: pa.array([], pa.int64()) for name in ("gram", "n")}
    )
    with mock.patch.object(shingles, "MAX_REMEMBERED_SETS", remembered):
        batches = list(
            shingles.partition_grams(
                make_single_row_batches(["a b c", "d e", ""] * 30),
                1,
                empty_hot_grams,
                4,
            )
        )
    assert (
        sum(len(grams) for batch in batches for grams in batch["grams"].to_pylist())
        == 8 * n_sent
    )


def test_empty_input_returns_no_groups(spark):
    assert find_similarity_groups(table(spark, [])).collect() == []


def test_connected_components_contracts_graph_too_large_for_one_task(spark):
    nodes = random.Random(4).sample(range(-500, 500), 120)
    chains = [nodes[:100], nodes[100:]]
    edges_df = table(
        spark,
        [edge for chain in chains for edge in zip(chain, chain[1:])],
        "a bigint, b bigint",
    )
    labels = dict(connected_components(edges_df, edges_per_task=20).collect())
    assert [len({labels[node] for node in group}) for group in (*chains, nodes)] == [
        1,
        1,
        2,
    ]


def test_job_matches_reference_sql(spark, data_dir):
    groups_df = jobs.group_similar_documents(spark, data_dir)
    assert_matches_sql(groups_df, jobs_sql.SIMILARITY_GROUPS, data_dir, ["documents"])
