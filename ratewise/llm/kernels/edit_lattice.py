"""Find the minimum-cost edits that repair a conversation, using bidirectional Dijkstra.

A lattice node is a pair of layer depth and state of the grammar ``(s?(ua)+)?``. A layer represents
either one row, or a block of rows with one transition per reachable pair of entry and exit states.
"""

import hashlib
import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, product
from typing import NamedTuple

import pyarrow as pa

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, ENDED = range(5)

# Indexed by state: the expected next role and the state it leads to.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
STATE_AFTER_EXPECTED_ROLE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
VALID_ROLE_PAIRS = ("su", "ua", "au")

# Each row is encoded as two characters: its role's initial, followed by one of these fault codes.
FAULT_CODES = {"blank": "b", "duplicate": "d", "truncated": "t"}
NO_FAULT = "-"

TRANSITIONS_TYPE = pa.list_(
    pa.struct(
        {
            "source": pa.int32(),
            "target": pa.int32(),
            "cost": pa.int64(),
            "label": pa.string(),
        }
    )
)
TURNS_TYPE = pa.list_(
    pa.struct({"row": pa.int32(), "edit": pa.string(), "role": pa.string()})
)
REPAIR_TYPE = pa.struct({"cost": pa.int64(), "audit": pa.string(), "turns": TURNS_TYPE})
METRIC_NAMES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a row is free; ``truncated`` is an extra penalty for not deleting a truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError(
                "No cost may be negative, and inserting must cost something."
            )


class Transition(NamedTuple):
    source: int
    target: int
    cost: int
    label: str
    advance: int = 1


class Layer:
    """Outgoing and incoming adjacency lists of ``(advance, other state, cost, label)``, indexed by state."""

    def __init__(self, transitions: Sequence[Transition]):
        self.leaving, self.reaching = ([[] for _ in range(ENDED + 1)] for _ in range(2))
        for source, target, cost, label, advance in transitions:
            self.leaving[source].append((advance, target, cost, label))
            self.reaching[target].append((advance, source, cost, label))


class _Search:
    """One direction of the bidirectional search. Node depth is counted from the end where it starts."""

    def __init__(self, layers: Sequence[Layer], state: int, forward: bool):
        self.layers, self.forward = layers, forward
        # Zero-cost transitions always advance, so this heap order finds every tied path to a node before settling it.
        self.heap = [(0, 0, state, "")]
        self.settled: dict[tuple[int, int], tuple[int, str]] = {}

    def radius(self) -> float:
        while self.heap and self.heap[0][1:3] in self.settled:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else math.inf

    def _moves(self, depth: int, state: int) -> list[tuple[int, int, int, str]]:
        has_next = depth < len(self.layers)
        if self.forward:
            return self.layers[depth].leaving[state] if has_next else []
        same_depth_edges = (
            [edge for edge in self.layers[-depth].reaching[state] if not edge[0]]
            if depth
            else []
        )
        return (
            same_depth_edges
            + [edge for edge in self.layers[-depth - 1].reaching[state] if edge[0]]
            if has_next
            else same_depth_edges
        )

    def settle_next(self, other: "_Search") -> Iterator[tuple[int, str]]:
        """Settle the nearest frontier node and yield the complete paths that connect it to the ``other`` search."""
        cost, depth, state, audit = heapq.heappop(self.heap)
        self.settled[depth, state] = cost, audit
        for advance, next_state, edge_cost, label in self._moves(depth, state):
            next_audit = audit + label if self.forward else label + audit
            if (depth + advance, next_state) not in self.settled:
                heapq.heappush(
                    self.heap,
                    (cost + edge_cost, depth + advance, next_state, next_audit),
                )
            if other_path := other.settled.get(
                (len(self.layers) - depth - advance, next_state)
            ):
                yield cost + edge_cost + other_path[0], (
                    next_audit + other_path[1]
                    if self.forward
                    else other_path[1] + next_audit
                )


def find_min_cost_path(
    layers: Sequence[Layer], source: int, target: int
) -> tuple[float, str]:
    """Return the minimum ``(cost, audit)`` through all layers. The cost is infinite if no path exists.

    Both searches continue until the sum of their radii exceeds the best cost, so all tied paths are considered.
    """
    forward = _Search(layers, source, True)
    reverse = _Search(layers, target, False)
    best = math.inf, ""
    while (lower_bound := forward.radius() + reverse.radius()) <= best[
        0
    ] and lower_bound < math.inf:
        best = min([best, *forward.settle_next(reverse), *reverse.settle_next(forward)])
    return best


def _insertion_transitions(costs: EditCosts) -> list[Transition]:
    return [
        Transition(state, next_state, costs.insert, "I", 0)
        for state, next_state in enumerate(STATE_AFTER_EXPECTED_ROLE)
    ]


def _build_row_layer(role_initial: str, fault: str, costs: EditCosts) -> Layer:
    transitions = _insertion_transitions(costs) + [
        Transition(state, state, costs.delete, "D") for state in range(ENDED)
    ]
    if fault in (NO_FAULT, FAULT_CODES["truncated"]):
        penalty = 0 if fault == NO_FAULT else costs.truncated
        for state, (role, next_state) in enumerate(
            zip(EXPECTED_ROLE, STATE_AFTER_EXPECTED_ROLE)
        ):
            role_matches = role[0] == role_initial
            transitions.append(
                Transition(state, next_state, penalty, "K")
                if role_matches
                else Transition(state, next_state, penalty + costs.rerole, "R")
            )
        if role_initial == "s":
            transitions.append(Transition(START, AFTER_SYSTEM, penalty, "K"))
    return Layer(transitions)


def _find_row_path(
    shape: str, source: int, target: int, costs: EditCosts
) -> tuple[float, str]:
    rows = list(zip(shape[::2], shape[1::2]))
    layer_by_row = {row: _build_row_layer(*row, costs) for row in set(rows)}
    final_layer = Layer(
        [
            *_insertion_transitions(costs),
            Transition(START, ENDED, 0, ""),
            Transition(AFTER_ASSISTANT, ENDED, 0, ""),
        ]
    )
    return find_min_cost_path(
        [layer_by_row[row] for row in rows] + [final_layer] * (target == ENDED),
        source,
        target,
    )


def _repair_block(shape: str, source: int, target: int, costs: EditCosts) -> tuple:
    cost, audit = _find_row_path(shape, source, target, costs)
    turns, row, state = [], 0, source
    for edit in audit:
        if edit != "D":
            turns.append(
                (
                    None if edit == "I" else row,
                    edit,
                    None if edit == "K" else EXPECTED_ROLE[state],
                )
            )
            state = (
                AFTER_SYSTEM
                if edit == "K" and shape[2 * row] == "s"
                else STATE_AFTER_EXPECTED_ROLE[state]
            )
        row += edit != "I"
    return cost, audit, turns


def repair_blocks(
    shapes: pa.Array, sources: pa.Array, targets: pa.Array, costs: EditCosts
) -> pa.Array:
    """Return each block's minimum-cost edits, with the original ``row`` and any new ``role`` of each output turn."""
    index_by_key: dict[tuple, int] = {}
    keys = zip(shapes.to_pylist(), sources.to_pylist(), targets.to_pylist())
    indices = [index_by_key.setdefault(key, len(index_by_key)) for key in keys]
    return pa.array(
        [_repair_block(*key, costs) for key in index_by_key], REPAIR_TYPE
    ).take(pa.array(indices, pa.int64()))


def _summarize_transitions(find_path) -> list[tuple]:
    """Return one transition per reachable ``(source, target)`` pair, labelled with a letter that ranks its audit.

    No audit of a block is a prefix of an alternative that a path could take, so the letters preserve the sort order.
    """
    paths = [
        (*find_path(*endpoints), *endpoints)
        for endpoints in product(range(ENDED), range(ENDED + 1))
    ]
    ranked = sorted(
        (audit, source, target, cost)
        for cost, audit, source, target in paths
        if cost < math.inf
    )
    return [
        (*transition, chr(ord("a") + rank))
        for rank, (_, *transition) in enumerate(ranked)
    ]


def _build_block_layers(blocks: list[list[dict]]) -> list[Layer]:
    return [
        Layer([Transition(**transition) for transition in transitions])
        for transitions in blocks
    ]


def compute_row_transitions(shapes: pa.Array, costs: EditCosts) -> pa.Array:
    return pa.array(
        [
            _summarize_transitions(
                lambda *endpoints: _find_row_path(shape, *endpoints, costs)
            )
            for shape in shapes.to_pylist()
        ],
        TRANSITIONS_TYPE,
    )


def moves_through_blocks(runs: pa.Array) -> pa.Array:
    lattices = (_build_block_layers(run.as_py()) for run in runs)
    return pa.array(
        [
            _summarize_transitions(
                lambda *endpoints: find_min_cost_path(layers, *endpoints)
            )
            for layers in lattices
        ],
        TRANSITIONS_TYPE,
    )


def chosen_moves(runs: pa.Array, sources: pa.Array, targets: pa.Array) -> pa.Array:
    """For each run of blocks, return the transition that its minimum-cost path takes through each block."""

    def select_transitions(
        blocks: list[list[dict]], source: int, target: int
    ) -> list[dict]:
        labels = find_min_cost_path(_build_block_layers(blocks), source, target)[1]
        return [
            transition
            for transitions, label in zip(blocks, labels)
            for transition in transitions
            if transition["label"] == label
        ]

    return pa.array(
        [
            select_transitions(*(value.as_py() for value in row))
            for row in zip(runs, sources, targets)
        ],
        TRANSITIONS_TYPE,
    )


def join_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted blocks, one at a time, into a report per conversation.

    Turn gaps and illegal role pairs at block boundaries are included in the totals.
    """
    schema = pa.schema(
        {name: pa.int64() for name in ("conv_id", *METRIC_NAMES)}
        | {"audit": "str", "repaired_sha256": "str"}
    )
    blocks = chain.from_iterable(
        batch.slice(i, 1).to_pylist() for batch in batches for i in range(len(batch))
    )
    for conv_id, conv_blocks in groupby(blocks, lambda block: block["conv_id"]):
        totals, audits, digest = dict.fromkeys(METRIC_NAMES, 0), [], hashlib.sha256()
        separator = b""
        last_turn = None
        last_role_initial = None
        for block in conv_blocks:
            totals = {name: total + int(block[name]) for name, total in totals.items()}
            if last_role_initial is not None:
                totals["illegal"] += (
                    last_role_initial + block["shape"][0] not in VALID_ROLE_PAIRS
                )
            if last_turn is not None:
                totals["gaps"] += max(block["first_turn"] - last_turn - 1, 0)
            if block["transcript"]:
                digest.update(separator + block["transcript"].encode())
                separator = b"\n"
            audits.append(block["audit"])
            last_turn = block["last_turn"]
            last_role_initial = block["shape"][-2]
        totals["gaps"] = totals["gaps"] if totals["gaps"] < 1 << 63 else None
        report = {
            "conv_id": conv_id,
            **totals,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([report], schema)
