"""Tests for conversation repair against brute-force and DP reference implementations. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewise.llm import jobs
from ratewise.llm.conversations import EditCosts, RepairSettings, repair_conversations
from ratewise.llm.kernels import edit_lattice
from tests.llm.corpora import LONG_TEXT, table, with_conflicting_columns, split_words
from tests.support import assert_rows_equal, checked_writes, get_formatted_plan

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLE_SEQUENCE_PATTERN = re.compile("(s?(ua)+)?")
ROLES = ("user", "assistant")


def enumerate_row_edits(role, fault, costs):
    """Return ``(cost, edit code, resulting role)`` for each allowed edit of a row."""
    truncation_cost = costs.truncated * (fault == "t")
    non_delete_edits = [
        (truncation_cost, "K", role),
        *((truncation_cost + costs.rerole, "R", new_role) for new_role in ROLES),
    ]
    return [(costs.delete, "D", None), *(non_delete_edits if fault in "t-" else [])]


def brute_force_min_cost_repair(rows, costs):
    insertions = [
        (costs.insert * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for role_initial, fault in rows:
        choices += [
            [
                (cost, edit_code, (role or "")[:1])
                for cost, edit_code, role in enumerate_row_edits(
                    role_initial, fault, costs
                )
            ]
        ]
        choices += [insertions]
    edit_scripts = (tuple(zip(*script)) for script in product(*choices))
    return min(
        (sum(edit_costs), "".join(audit))
        for edit_costs, audit, roles in edit_scripts
        if ROLE_SEQUENCE_PATTERN.fullmatch("".join(roles))
    )


def backward_dp_min_cost_repair(rows, faults, costs):
    """Return the optimal ``(cost, audit, lines)`` by tracking the cheapest suffix for each previous role."""
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}

    def relax_insertions(best):
        for _, prev_role, role in product(range(2), transitions, ROLES):
            if role[0] in transitions[prev_role] and role[0] in best:
                cost, audit, lines = best[role[0]]
                candidate = cost + costs.insert, "I" + audit, [f"{role}:", *lines]
                best[prev_role] = min(best.get(prev_role, candidate), candidate)
        return best

    def iter_candidates(best, prev_role, role, text, fault):
        for edit_cost, edit_code, new_role in enumerate_row_edits(role, fault, costs):
            if new_role is None or new_role and new_role[0] in transitions[prev_role]:
                cost, audit, lines = best[
                    prev_role if new_role is None else new_role[0]
                ]
                yield cost + edit_cost, edit_code + audit, [f"{new_role}:{text}"] * (
                    new_role is not None
                ) + lines

    best = relax_insertions({"": (0, "", []), "a": (0, "", [])})
    for (_, role, text), fault in reversed(list(zip(rows, faults))):
        best = relax_insertions(
            {
                prev_role: min(iter_candidates(best, prev_role, role, text, fault))
                for prev_role in transitions
            }
        )
    return best[""]


def reference_reports(turns, costs=EditCosts(), expected=()):
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected})
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, rows in conversations.items():
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        faults, seen = "", set()
        for _, role, text in rows:
            last_char = "".join(split_words(text))[-1:]
            faults += (
                "b"
                if not last_char
                else "d" if (role, text) in seen else "-" if last_char in ".!?" else "t"
            )
            seen.add((role, text))
        turn_numbers = {turn for turn, _, _ in rows} - {None}
        n_missing_turns = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid_transitions = sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
        )
        cost, audit, lines = backward_dp_min_cost_repair(rows, faults, costs)
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        yield conv_id, n_missing_turns if n_missing_turns < 2**63 else None, *map(
            faults.count, "bdt"
        ), n_invalid_transitions, cost, audit, digest


def make_random_turns(rng, conv_id, n_rows):
    roles = ["user", "assistant"] * 5 + [
        "system",
        "system",
        "tool",
        "User",
        "agent",
        "é🎬",
        "",
        None,
    ]
    texts = [
        "Yes.",
        "Yes.",
        "No? \n",
        "cut off",
        "",
        " \t",
        None,
        "Fin ",
        *(f"Point {n}!" for n in range(40)),
    ]
    turn_numbers = [None, *range(-2, n_rows + 2)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(roles), rng.choice(texts))
        for _ in range(n_rows)
    ]


def make_edge_case_turns():
    rng = random.Random(1)
    turns = [
        row
        for conv_id in [None, *range(150)]
        for row in make_random_turns(rng, conv_id, rng.randint(1, 9))
    ]
    turns += (
        make_random_turns(rng, None, 30)
        + make_random_turns(rng, 200, 300)
        + [(201, 5, "user", "Again.")] * 40
    )
    turns += [
        (202, -(2**63), "user", LONG_TEXT),
        (202, 2**63 - 1, "assistant", LONG_TEXT),
        (203, None, None, None),
    ]
    return turns + [(204, -(2**63), "user", "Hi."), (204, 2**63 - 1, "user", "Hi.")]


@settings(deadline=None, database=None, max_examples=150)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from("suax"), st.sampled_from("---tbd")),
        min_size=1,
        max_size=3,
    ),
    costs=st.sampled_from(
        [
            EditCosts(),
            EditCosts(1, 1, 1, 0),
            EditCosts(0, 2, 1, 1),
            EditCosts(5, 0, 2, 1),
        ]
    ),
)
def test_repair_matches_brute_force(rows, costs):
    inputs = ["".join(map("".join, rows))], [edit_lattice.START], [edit_lattice.ENDED]
    [actual] = edit_lattice.repair_blocks(*map(pa.array, inputs), costs).to_pylist()
    assert (actual["cost"], actual["audit"]) == brute_force_min_cost_repair(rows, costs)


@pytest.mark.parametrize(
    "repair_settings",
    [
        RepairSettings(),
        RepairSettings(block_rows=7),
        RepairSettings(EditCosts(1, 1, 1, 0), 40, block_bytes=25),
    ],
)
def test_reports_and_turns_match_reference_for_any_block_size(
    large_scale, repair_settings
):
    turns = make_edge_case_turns()
    turns_df = with_conflicting_columns(
        table(large_scale, turns, TURN_SCHEMA), "block", "shape", "cost"
    )
    with checked_writes(large_scale):
        repair = repair_conversations(turns_df, repair_settings)
    expected = list(reference_reports(turns, repair_settings.costs, expected=[999]))
    assert_rows_equal(
        repair.report(table(large_scale, [(999,), (999,), (1,)], "conv_id bigint")),
        expected,
    )

    lines = defaultdict(dict)
    for row in repair.turns().collect():
        lines[row.conv_id][row.turn] = f"{row.role}:{row.text}"
    for conv_id, *_, digest in expected:
        transcript = "\n".join(
            lines[conv_id][turn] for turn in range(len(lines[conv_id]))
        )
        assert hashlib.sha256(transcript.encode()).hexdigest() == digest
    for blocks_df in filter(None, (repair.whole, repair.split)):
        assert (
            blocks_df.selectExpr("max(size(rows))").first()[0]
            <= repair_settings.block_rows
        )


def test_repaired_turns_include_edit_code_and_source_turn(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hello."),
        (1, 3, "user", "Hi"),
        (1, 4, "user", "Go."),
    ]
    expected = [
        (1, 0, "system", "Be brief.", "K", 0),
        (1, 1, "user", "", "I", None),
        (1, 2, "assistant", "Hello.", "K", 2),
        (1, 3, "user", "Hi", "K", 3),
        (1, 4, "assistant", "Go.", "R", 4),
    ]
    assert_rows_equal(
        repair_conversations(table(spark, turns, TURN_SCHEMA)).turns(), expected
    )


def test_empty_input_returns_no_rows(spark):
    repair = repair_conversations(table(spark, [], TURN_SCHEMA))
    assert repair.report().collect() == repair.turns().collect() == []


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)


def test_job_produces_valid_role_sequences_with_one_shuffle(spark, data_dir):
    repaired_df = jobs.repair_chats(spark, data_dir)
    role_sequences = defaultdict(str)
    assert len(re.findall(r"\) Exchange", get_formatted_plan(repaired_df))) == 1
    for row in sorted(repaired_df.collect()):
        role_sequences[row.conv_id] += row.role[0]
    assert role_sequences and all(
        map(ROLE_SEQUENCE_PATTERN.fullmatch, role_sequences.values())
    )
