"""Test SimHash clustering against a reference hash and brute-force pairwise comparison."""

import random
from itertools import combinations, product
from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewise.llm import jobs, simhash
from ratewise.llm.kernels import fingerprints
from ratewise.llm.simhash import (
    SimHashSettings,
    cluster_fingerprints,
    segment_counts,
    cluster_by_simhash,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    split_lowercase_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, checked_writes

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"
COLUMNS = ("doc_id", "fingerprint", "component_id", "n_members")


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def plain_simhash(text, n=3):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    columns = zip(*(f"{value:064b}" for value in hashes))
    return signed(
        int(
            "0"
            + "".join("01"[2 * column.count("1") > len(hashes)] for column in columns),
            2,
        )
    )


def brute_force_clusters(rows, radius=3):
    bits = np.array([fingerprint for _, fingerprint in rows], np.int64).view(np.uint64)
    labels = np.arange(len(rows))
    for i in range(len(rows)):
        labels[np.isin(labels, labels[np.bitwise_count(bits ^ bits[i]) <= radius])] = (
            labels[i]
        )
    for row, label in zip(rows, labels):
        ids = [rows[member][0] for member in np.flatnonzero(labels == label)]
        yield *row, min(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        ), len(ids)


def make_adversarial_fingerprints(rng):
    """Generate chains, near misses, a dense hypercube, and distinct fingerprints with equal segment counts."""
    values = [rng.getrandbits(64) for _ in range(300)] + [0, 2**64 - 1, 2**63]
    while len(values) < 1_500:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    values += [
        values[0] ^ sum(flips)
        for flips in product(*((0, 1 << bit) for bit in range(0, 64, 8)))
    ]
    values += [
        sum(rng.choice((1, 2)) << shift for shift in range(0, 24, 2))
        for _ in range(300)
    ]
    return list(enumerate(map(signed, values)))


@settings(deadline=None, database=None, max_examples=200)
@given(
    texts=st.lists(st.text("aBÉ🎬 \n\x0b\x1c ", max_size=30), min_size=1),
    n=st.integers(1, 4),
)
def test_fingerprints_match_reference_across_batch_boundaries(texts, n):
    with mock.patch.object(fingerprints, "SHINGLES_AT_ONCE", 5):
        assert fingerprints.simhashes(pa.array(texts), n, 42).to_pylist() == [
            plain_simhash(text, n) for text in texts
        ]


@pytest.mark.parametrize("segment_bits", [1, 2, 4, 8, 16])
def test_point_hamming_distance_equals_manhattan_distance_of_segment_counts(
    spark, segment_bits
):
    def count_bits(value):
        bits = f"{value % 2**64:064b}"
        return np.array(
            [bits.count("1", i, i + segment_bits) for i in range(0, 64, segment_bits)]
        )

    rng = random.Random(1)
    pairs = [
        (signed(rng.getrandbits(64)), signed(rng.getrandbits(64))) for _ in range(50)
    ] + [(0, -1)]
    points_df = table(spark, pairs, "a bigint, b bigint").select(
        "*", *(segment_counts(name, segment_bits) for name in "ab")
    )
    for a, b, point_a, point_b in points_df.collect():
        assert (
            ((point_a ^ point_b) % 2**64).bit_count()
            == abs(count_bits(a) - count_bits(b)).sum()
            <= ((a ^ b) % 2**64).bit_count()
        )


@pytest.mark.parametrize(
    "join_settings",
    [
        SimHashSettings(),
        SimHashSettings(points_per_task=150, points_per_cell=8),
        SimHashSettings(
            radius=2, segment_bits=8, points_per_task=200, points_per_cell=4
        ),
        SimHashSettings(radius=0, segment_bits=4, points_per_cell=2),
    ],
)
def test_clusters_match_brute_force(large_scale, join_settings):
    rows = make_adversarial_fingerprints(random.Random(2))
    with checked_writes(large_scale):
        clusters_df = cluster_fingerprints(
            table(large_scale, rows, FINGERPRINT_SCHEMA), join_settings
        )
    assert_rows_equal(
        clusters_df.select(*COLUMNS), brute_force_clusters(rows, join_settings.radius)
    )


def test_oversized_cells_are_split_to_fit_task_limit(spark):
    distinct_df = (
        table(
            spark, make_adversarial_fingerprints(random.Random(3)), FINGERPRINT_SCHEMA
        )
        .select("fingerprint")
        .distinct()
    )
    points_df = distinct_df.withColumn("point", segment_counts("fingerprint", 2))
    entries_df = simhash._assign_grid_cells(
        points_df, SimHashSettings(points_per_task=100)
    )
    assert entries_df.groupBy("cell").count().agg({"count": "max"}).first()[0] <= 100


def test_dense_cluster_needs_few_comparisons_and_one_edge_per_member():
    bits = np.array(
        [
            signed(sum(1 << bit for bit in flipped))
            for flipped in combinations(range(64), 3)
        ]
    )
    entries = pa.table({"cell": 0 * bits, "fingerprint": bits, "point": bits})
    original_compare = fingerprints._RangeJoin._compare
    with mock.patch.object(
        fingerprints._RangeJoin, "_compare", autospec=True, side_effect=original_compare
    ) as compare_spy:
        edges = fingerprints.link_within_cells(entries, 1, 3, 64)
    assert len(edges) == len(bits) - 1 > 40_000 and set(edges["b"].to_pylist()) == {
        bits.min()
    }
    assert sum(
        call.args[-1].sum() for call in compare_spy.call_args_list
    ) < 1_000 * len(bits)


def test_clusters_edge_case_documents(spark):
    documents = [*EDGE_CASE_DOCUMENTS, (7, LONG_TEXT + " And more.")]
    clusters_df = cluster_by_simhash(
        with_conflicting_columns(table(spark, documents), "fingerprint", "cell")
    )
    expected = list(
        brute_force_clusters(
            [(doc_id, plain_simhash(text)) for doc_id, text in documents]
        )
    )
    assert (None, 0, -5, 4) in expected and expected[-1][2] == -1
    assert_rows_equal(clusters_df.select(*COLUMNS), expected)
    assert cluster_by_simhash(table(spark, [])).collect() == []


def test_job_matches_brute_force(spark, data_dir):
    documents = pd.read_parquet(f"{data_dir}/documents.parquet")
    clusters = brute_force_clusters(
        list(zip(documents.doc_id, map(plain_simhash, documents.text)))
    )
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", *cluster)
        for doc_id, fingerprint, *cluster in clusters
    ]
    assert_rows_equal(jobs.group_by_fingerprint(spark, data_dir), expected)
