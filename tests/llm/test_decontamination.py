"""The q-gram filter loses nothing that a full alignment finds."""

import random
import re
from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Broadcast

from ratewise.llm import blocks, jobs
from ratewise.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from ratewise.llm.kernels import arrays, qgrams
from ratewise.llm.kernels.passages import cut_items, index_items
from ratewise.llm.kernels.qgrams import PassageIndex
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    measure_peak_memory,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import get_formatted_plan

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = (
    "Which of the five made-up rivers flows through the valley of Zembrava in spring"
)


def build_passage_index(items, rule=LeakRule(), piece_chars=10**6):
    given_items = pa.record_batch(
        {"item_id": range(len(items) + 1), "text": [*items, "never quoted"]}
    )
    return PassageIndex(
        rule,
        **index_items(
            pa.Table.from_batches(cut_items([given_items], rule, piece_chars)), rule
        ),
    )


def min_edit_distance(passage, text):
    letters = np.array(list(text), str)
    steps = np.arange(len(text) + 1)
    row = 0 * steps
    for done, wanted in enumerate(passage, start=1):
        row = np.append(done, np.minimum(row[:-1] + (letters != wanted), row[1:] + 1))
        row = np.minimum.accumulate(row - steps) + steps
    return row.min()


def reference_leaks(text, items, rule):
    text, *items = (
        " ".join(re.findall(r"\w+", string.lower())) for string in (text, *items)
    )
    found = {}
    for number, item in enumerate(items):
        if (length := min(len(item), rule.passage_chars)) >= rule.exact_below:
            starts = [*range(0, len(item) - length, rule.stride), len(item) - length]
            edits = min(
                min_edit_distance(item[start : start + length], text)
                for start in starts
            )
            found |= {number: edits} if edits <= rule.max_edits(length) else {}
        elif item and f" {item} " in f" {text} ":
            found[number] = 0
    return found


def apply_random_edits(chance, text, alphabet):
    for _ in range(chance.randrange(6 + len(text) // 12)):
        at = chance.randrange(len(text) + 1)
        text = (
            text[:at]
            + chance.choice(["", *alphabet])
            + text[at + chance.randrange(2) :]
        )
    return text


@settings(deadline=None, database=None, max_examples=300)
@given(
    seed=st.integers(),
    alphabet=st.sampled_from(
        ["ab", "abcdefgÉ, ", ("of the ", "of the ", "the ", "ing ", "a", "b", "c")]
    ),
    rule=st.sampled_from(
        [
            LeakRule(),
            LeakRule(least_hits=1),
            LeakRule(16, 3, 20, 6, 3, 1, 1),
            LeakRule(9, 1, 0, 6, 4, 3, 1),
        ]
    ),
)
def test_the_search_equals_a_full_alignment_however_the_work_is_cut(
    seed, alphabet, rule
):
    chance = random.Random(seed)

    def noise(most):
        return "".join(chance.choices(alphabet, k=most))[: chance.randrange(most)]

    items = [noise(2 * rule.passage_chars) for _ in range(4)]
    texts = [
        noise(chance.choice((6, 300)))
        + apply_random_edits(chance, item, "".join(alphabet))
        + noise(6)
        for item in items
    ]
    index = build_passage_index(items, rule)
    found = index.search(pa.array(texts)).to_pylist()
    for text, leaks in zip(texts, found):
        best = {
            leak["item_id"]: leak["edits"]
            for leak in sorted(leaks or [], key=lambda leak: -leak["edits"])
        }
        assert best == reference_leaks(text, items, rule)
    with (
        mock.patch.multiple(qgrams, HITS_AT_ONCE=50, REGIONS_AT_ONCE=200),
        mock.patch.object(arrays, "PIECE_BYTES", 61),
    ):
        assert index.search(pa.array(texts[::-1])).to_pylist() == found[::-1]


def test_short_items_are_found_whole_between_word_boundaries():
    items = [
        "Who wrote War and Peace?",
        "日本の首都はどこですか。人口は？",
        "2+2=?",
        "?!",
    ]
    texts = [
        "So: WHO wrote war and peace",
        "Who wrote War and Peaceful Days?",
        "問題は日本の首都はどこですか。人口は何人",
        "12+2",
        "2 + 2",
    ]
    found = (
        build_passage_index(items)
        .search(pa.array([*texts, "Who wrote", "War and Peace?!"]))
        .to_pylist()
    )
    quotes = [
        [(leak["item_id"], text[leak["start"] : leak["end"]]) for leak in leaks or []]
        for text, leaks in zip(texts, found)
    ]
    assert quotes == [
        [(0, "WHO wrote war and peace")],
        [],
        [(1, items[1][:-1])],
        [],
        [(2, "2 + 2")],
    ]
    assert found[-2:] == [None, None]


def test_frequent_grams_and_recurring_passages_cause_few_hits():
    def hits(items, text, rule=LeakRule()):
        index = build_passage_index(items, rule)
        with mock.patch.object(index, "_clusters", wraps=index._clusters) as counted:
            leaks = index.search(pa.array([text]))
        return sum(len(call.args[0]) for call in counted.call_args_list), len(
            leaks.flatten()
        )

    chance = random.Random(2)
    sayings = [f"{prose(chance, 8)} most of {prose(chance, 8)}" for _ in range(2_000)]
    assert (
        hits(sayings, "x most of x " * 50)[0] * 20
        < hits(sayings, "x most of x " * 50, LeakRule(least_hits=9))[0]
    )
    n_hits, n_leaks = hits([f"{QUESTION}, {QUESTION}"] * 2_000, QUESTION)
    assert n_hits < 100 and n_leaks == 2_000
    n_hits, n_leaks = hits(["0 " * 5_000], "0 " * 8_000)
    assert n_hits < 20 * 16_000 and n_leaks == 1


@settings(deadline=None, database=None)
@given(length=st.integers(1, 400), piece_chars=st.integers(1, 90))
def test_the_pieces_of_a_long_item_have_exactly_its_passages(length, piece_chars):
    def passages(index):
        return {
            tuple(index.alphabet[index.letters[at : at + n] - 1])
            for at, n in zip(index.start, index.length)
        }

    assert passages(
        build_passage_index([LONG_TEXT[:length]], piece_chars=piece_chars)
    ) == passages(build_passage_index([LONG_TEXT[:length]]))


def test_a_very_long_text_is_searched_in_bounded_memory():
    filler = f"{LONG_TEXT} " * 100
    index = build_passage_index([QUESTION])
    text = pa.array([filler + QUESTION])
    leaks, peak = measure_peak_memory(lambda: index.search(text).to_pylist())
    assert leaks == [
        [
            {
                "item_id": 0,
                "start": len(filler),
                "end": len(filler + QUESTION),
                "edits": 0,
            }
        ]
    ]
    assert text.nbytes > 30e6 and peak < 100e6


@pytest.mark.parametrize("block_chars", [150, 10_000])
def test_leaks_are_located_among_odd_rows_in_one_block_or_several(spark, block_chars):
    disguised = QUESTION.upper().replace(" ", "!!\n").replace("RIVERS", "RIVER")
    other = prose(random.Random(1), 20)
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, QUESTION),
        (2, other),
        (3, None),
        (4, ""),
        (5, "same ro"),
    ]
    planted = [
        (1, f"🎬 {disguised}?"),
        (2, f"{LONG_TEXT} {other}"),
        (3, QUESTION[:40]),
        (4, QUESTION[40:]),
    ]
    documents = table(spark, EDGE_CASE_DOCUMENTS + planted)
    benchmark = table(spark, items, BENCHMARK_SCHEMA)
    with (
        mock.patch.object(blocks, "materialize", wraps=blocks.materialize) as stored,
        mock.patch.object(
            Broadcast, "destroy", autospec=True, side_effect=Broadcast.destroy
        ) as released,
    ):
        judged = find_leaks(
            with_conflicting_columns(documents, "leaks"),
            benchmark,
            block_chars=block_chars,
        )
    assert not any(
        "string" in call.args[0].schema.simpleString() for call in stored.call_args_list
    )
    assert released.call_count == stored.call_count - 1 and (
        released.call_count > 1
    ) == (block_chars == 150)
    rows = assert_columns_preserved(judged)
    assert len(rows) == len(EDGE_CASE_DOCUMENTS + planted)
    found = {
        row.doc_id: [
            (leak.item_id, row.text[leak.start : leak.end]) for leak in row.leaks
        ]
        for row in rows
        if row.contaminated
    }
    assert found == {1: [(None, disguised), (1, disguised)], 2: [(2, other[:-1])]}


def test_either_table_may_be_empty(spark):
    documents = table(spark, [(1, QUESTION)])
    benchmark = table(spark, [(1, QUESTION)], BENCHMARK_SCHEMA)
    assert (
        drop_contaminated(documents, benchmark.limit(0)).collect()
        == documents.collect()
    )
    assert drop_contaminated(documents, benchmark).collect() == []
    assert find_leaks(documents.limit(0), benchmark).collect() == []


def test_a_rule_that_could_lose_matches_is_refused():
    with pytest.raises(ValueError, match="lower q"):
        LeakRule(q=12)


def test_the_job_flags_the_documents_that_quote_an_item_without_a_shuffle(
    spark, data_dir
):
    result = jobs.find_benchmark_leaks(spark, data_dir)
    assert "Exchange" not in get_formatted_plan(result)
    items = pd.read_parquet(f"{data_dir}/benchmark.parquet").text.str.lower()
    judged = result.toPandas().merge(pd.read_parquet(f"{data_dir}/documents.parquet"))
    quotes = judged.text.str.lower().map(
        lambda text: any(item in text for item in items)
    )
    assert quotes.any() and judged.contaminated[quotes].all()
    assert judged.contaminated[~quotes].mean() <= 0.002
