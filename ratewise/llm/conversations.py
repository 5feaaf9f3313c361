"""Repair conversation structure: an optional system turn followed by alternating user and assistant turns.

Each conversation gets a minimum-cost edit sequence: Keep, Rerole or Delete a row, or Insert an empty turn.
Texts are shuffled once and stay in the JVM; the search only receives a two-character encoding of each row.

Long conversations are split into size-bounded blocks. Each block is first reduced to the costs of its state
transitions, and groups of blocks are reduced the same way, level by level. This determines the entry and
exit state of every block, so the blocks can then be repaired in parallel like short conversations.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.llm.columns import let, sanitize_text, with_struct_fields
from ratewise.llm.kernels import edit_lattice
from ratewise.llm.kernels.edit_lattice import (
    METRIC_NAMES,
    ENDED,
    FAULT_CODES,
    VALID_ROLE_PAIRS,
    NO_FAULT,
    START,
    EditCosts,
)
from ratewise.operators.joins import LookupTable, lookup_all
from ratewise.operators.ranking import with_row_number
from ratewise.runtime import materialize

TRANSITIONS_TYPE = (
    "array<struct<source: int, target: int, cost: bigint, label: string>>"
)
REPAIR_TYPE = "cost bigint, audit string, turns array<struct<row: int, edit: string, role: string>>"
WHITESPACE = " \t\n\x0b\x0c\r"
SENTENCE_TERMINATORS = (".", "!", "?")


@dataclass(frozen=True)
class RepairSettings:
    """Repair configuration. ``costs`` determines the result; the block limits only affect how work is partitioned."""

    costs: EditCosts = EditCosts()
    block_rows: int = 1024
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if self.block_rows < 2 or self.block_bytes < 1:
            raise ValueError("A block must have room for two rows and for some text.")


def _full_path_states() -> list[Column]:
    return alias_columns(source=F.lit(START), target=F.lit(ENDED))


def _encode_turn(role: Column, text: Column, is_duplicate: Column) -> Column:
    """Encode a row as two characters: its role initial and the code of its first fault."""
    last_char = F.right(F.rtrim(text, F.lit(WHITESPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", FAULT_CODES["blank"])
        .when(is_duplicate, FAULT_CODES["duplicate"])
        .when(~last_char.isin(*SENTENCE_TERMINATORS), FAULT_CODES["truncated"])
    )
    return F.concat(F.rpad(role, 1, " "), fault.otherwise(NO_FAULT))


def _collect_sorted(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns)))


def _build_single_blocks(rows: DataFrame) -> DataFrame:
    """Aggregate each short conversation into a single block."""

    def encode_turns(messages: Column) -> Column:
        return F.transform(
            messages,
            lambda row, i: _encode_turn(
                row.role, row.text, F.array_position(messages, row) <= i
            ),
        )

    blocks = rows.groupBy("conv_id").agg(
        *alias_columns(rows=_collect_sorted("turn", "role", "text"))
    )
    shape = F.concat_ws(
        "", let(F.transform("rows", lambda row: row.dropFields("turn")), encode_turns)
    )
    return blocks.select(
        "*", *alias_columns(block="0L", shape=shape), *_full_path_states()
    )


def _resolve_boundary_states(blocks: DataFrame, span: int, fan_in: int) -> DataFrame:
    """``(block, source, target)`` on the cheapest paths through ``(conv_id, block, moves)``.

    A block is named by the position of its first row. Those within one ``span`` of positions make a run.
    """
    grouped = blocks.groupBy("conv_id", F.expr(f"block DIV {span}").alias("run"))
    runs = materialize(
        grouped.agg(
            *alias_columns(
                block="min(block)", members=_collect_sorted("block", "moves")
            )
        )
    )
    if runs.groupBy("conv_id").count().filter("count > 1").isEmpty():
        runs = runs.select("*", *_full_path_states())
    else:
        transitions = F.arrow_udf(edit_lattice.moves_through_blocks, TRANSITIONS_TYPE)(
            "members.moves"
        )
        runs = runs.join(
            _resolve_boundary_states(
                runs.withColumn("moves", transitions), span * fan_in, fan_in
            ),
            "block",
        )
    best_path = F.arrow_udf(edit_lattice.chosen_moves, TRANSITIONS_TYPE)(
        "members.moves", "source", "target"
    )
    per_block = runs.select("members.block", best_path.alias("move")).select(
        F.inline(F.arrays_zip("block", "move"))
    )
    return materialize(per_block.select("block", "move.source", "move.target"))


def _split_into_blocks(rows: DataFrame, settings: RepairSettings) -> DataFrame:
    """Split long conversations into blocks, each with the entry and exit states its repair must use."""
    numbered = with_row_number(rows, ["conv_id", "turn", "role", "text"], "position")
    hashed = numbered.withColumn(
        "said", F.unhex(F.sha2(F.concat(F.sha2("role", 256), "text"), 256))
    )
    occurrences = hashed.groupBy("conv_id", "said").agg(
        *alias_columns(first="min(position)", last="max(position)")
    )
    flagged = lookup_all(
        hashed,
        [
            LookupTable(
                materialize(occurrences.filter("first < last")),
                ("conv_id", "said"),
                match_nulls=True,
            )
        ],
    )

    partition_keys = "conv_id", F.expr(f"position DIV {settings.block_rows}")
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy(*partition_keys).orderBy("position")
    )
    turn_code = _encode_turn(
        F.col("role"), F.col("text"), F.col("position") > F.col("first")
    )
    bucketed = flagged.select(
        "*",
        *alias_columns(
            letters=turn_code, piece=F.floor(cumulative_bytes / settings.block_bytes)
        ),
    )
    shape = F.concat_ws("", _collect_sorted("position", "letters").letters)
    aggregations = alias_columns(
        block="min(position)", rows=_collect_sorted("turn", "role", "text"), shape=shape
    )
    blocks = materialize(
        bucketed.groupBy(*partition_keys, "piece")
        .agg(*aggregations)
        .select("conv_id", "block", "rows", "shape")
    )

    costs = settings.costs
    transitions = F.arrow_udf(
        lambda shapes: edit_lattice.compute_row_transitions(shapes, costs),
        TRANSITIONS_TYPE,
    )("shape")
    block_transitions = blocks.select("conv_id", "block", transitions.alias("moves"))
    return blocks.join(
        _resolve_boundary_states(
            block_transitions, settings.block_rows, settings.block_rows
        ),
        "block",
    )


def _repair_blocks(blocks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each block's ``cost``, ``audit`` and repaired ``turns``."""

    def build_turn(turn: Column) -> Column:
        original = F.get("rows", turn.row)
        role = F.coalesce(turn.role, original.role)
        text = F.coalesce(original.text, F.lit(""))
        return F.struct(
            *alias_columns(role=role, text=text, edit=turn.edit, old_turn=original.turn)
        )

    repair_udf = F.arrow_udf(
        lambda *columns: edit_lattice.repair_blocks(*columns, costs), REPAIR_TYPE
    )
    return with_struct_fields(
        blocks, repair_udf("shape", "source", "target")
    ).withColumn("turns", F.transform("turns", build_turn))


def _compute_block_metrics(blocks: DataFrame) -> DataFrame:
    """Compute each repaired block's contribution to its conversation's report."""
    shape_chars = F.split("shape", "")
    turn_numbers = F.array_distinct(F.array_compact("rows.turn"))
    initials, faults = (
        F.filter(shape_chars, lambda _, i: i % 2 == offset) for offset in (0, 1)
    )
    role_pairs = let(
        initials,
        lambda roles: F.transform(
            roles, lambda role, i: F.concat(F.get(roles, i - 1), role)
        ),
    )
    first_turn = F.array_min("rows.turn")
    last_turn = F.array_max("rows.turn")
    violations = {
        name: F.filter(faults, lambda fault: fault == code)
        for name, code in FAULT_CODES.items()
    }
    violations["illegal"] = F.filter(
        role_pairs, lambda pair: ~pair.isin(*VALID_ROLE_PAIRS)
    )
    return blocks.select(
        *("conv_id", "block", "shape", "cost", "audit"),
        *alias_columns(
            **{
                name: F.size(matches).cast("bigint")
                for name, matches in violations.items()
            }
        ),
        *alias_columns(
            gaps=F.coalesce(
                last_turn.cast("decimal(20)") - first_turn + 1 - F.size(turn_numbers),
                F.lit(0),
            )
        ),
        *alias_columns(first_turn=first_turn, last_turn=last_turn),
        *alias_columns(
            transcript="concat_ws('\\n', transform(turns, turn -> concat(turn.role, ':', turn.text)))"
        ),
    )


@dataclass(frozen=True)
class RepairResult:
    """Repaired blocks: ``whole`` holds single-block conversations and ``split`` holds multi-block ones, if any."""

    whole: DataFrame
    split: DataFrame | None

    def turns(self) -> DataFrame:
        """Return the repaired ``(conv_id, turn, role, text, edit, old_turn)``, numbered from 0 per conversation."""
        blocks = self.whole.selectExpr("conv_id", "turns", "0L AS before")
        if self.split is not None:
            turn_offset = F.sum("n").over(
                Window.partitionBy("conv_id").orderBy("block")
            ) - F.col("n")
            turn_counts = self.split.selectExpr("conv_id", "block", "size(turns) AS n")
            with_offsets = self.split.join(
                turn_counts.select("block", turn_offset.alias("before")), "block"
            )
            blocks = blocks.union(with_offsets.select(blocks.columns))
        turns = blocks.select("conv_id", "before", F.posexplode("turns"))
        return turns.selectExpr("conv_id", "before + pos AS turn", "col.*")

    def report(self, expected_ids: DataFrame | None = None) -> DataFrame:
        """Return the fault counts, edit ``cost``, ``audit`` and repaired transcript digest for each ``conv_id``.

        ``gaps`` counts missing turn numbers within the conversation's range and is null on 64-bit overflow.
        ``blank``, ``duplicate`` and ``truncated`` count rows by their first fault, and ``illegal`` counts
        adjacent rows with an invalid role transition. ``repaired_sha256`` hashes the ``role:text`` lines.
        Hashing is sequential, so the blocks of a long conversation are streamed in order through one task.
        A ``conv_id`` in ``expected_ids`` with no rows gets zeros, an empty audit and the empty string's digest.
        """
        digest = F.sha2("transcript", 256).alias("repaired_sha256")
        metric_cols = (
            F.col(name).try_cast("bigint").alias(name) for name in METRIC_NAMES
        )
        report = _compute_block_metrics(self.whole).select(
            "conv_id", *metric_cols, "audit", digest
        )
        if self.split is not None:
            sorted_metrics = (
                _compute_block_metrics(self.split)
                .repartition("conv_id")
                .sortWithinPartitions("conv_id", "block")
            )
            report = report.union(
                sorted_metrics.mapInArrow(
                    edit_lattice.join_reports, report.schema.toNullable()
                )
            )
        if expected_ids is None:
            return report
        distinct_ids = expected_ids.selectExpr(
            "bigint(conv_id) AS expected_id"
        ).distinct()
        joined = report.join(
            distinct_ids, F.expr("conv_id <=> expected_id"), "full"
        ).fillna(0, METRIC_NAMES[1:])
        return joined.selectExpr(
            "coalesce(conv_id, expected_id) AS conv_id",
            "if(audit IS NULL, 0, gaps) AS gaps",
            *METRIC_NAMES[1:],
            "coalesce(audit, '') AS audit",
            "coalesce(repaired_sha256, sha2('', 256)) AS repaired_sha256",
        )


def repair_conversations(
    turns: DataFrame, settings: RepairSettings = RepairSettings()
) -> RepairResult:
    """Apply minimum-cost edits to ``(conv_id, turn, role, text)`` so that role initials match ``(s?(ua)+)?``.

    In order of precedence, a row is blank if its text is only whitespace, a duplicate if its role and text
    appeared earlier, or truncated if its text has no sentence terminator at the end. Blank and duplicate rows
    are always deleted. Cost ties are broken by the ASCII order of the audit string (the edit initials).

    Rows are ordered by ``turn`` (nulls first), then role and text. A null role or text is treated as empty, and
    rows with a null ``conv_id`` form one conversation. Repeated rows count as duplicates. Long texts and
    conversations are processed in full, and empty input produces empty output. Other columns are ignored.
    """
    id_cols = alias_columns(conv_id="bigint(conv_id)", turn="bigint(turn)")
    rows = turns.select(
        *id_cols, *alias_columns(role=sanitize_text("role"), text=sanitize_text())
    )
    is_long = F.expr(
        f"count(*) > {settings.block_rows} OR sum(octet_length(text)) > {settings.block_bytes}"
    )
    long_ids = materialize(
        rows.groupBy("conv_id")
        .agg(is_long.alias("is_long"))
        .filter("is_long")
        .select("conv_id")
    )
    if long_ids.isEmpty():
        return RepairResult(
            _repair_blocks(_build_single_blocks(rows), settings.costs), None
        )
    lookup_tables = [LookupTable(long_ids, ("conv_id",), match_nulls=True)]
    single_blocks = _build_single_blocks(lookup_all(rows, lookup_tables, "left_anti"))
    split_blocks = _split_into_blocks(
        lookup_all(rows, lookup_tables, "left_semi"), settings
    )
    return RepairResult(
        _repair_blocks(single_blocks, settings.costs),
        materialize(_repair_blocks(split_blocks, settings.costs)),
    )
