"""Group spelling variants by searching distributed tries for all words at once.

The frontier is a table of states ``(word, position, node, edits)``. It is joined with a table of trie
edges one level at a time. A state that reaches a terminal node with one edit yields a word at edit distance 1.

Four optimizations keep the frontier close to the vocabulary size and limit the number of levels:

- Each word length has its own tries, so a state determines whether its edit is a substitution or a deletion.
  An insertion is equivalent to a deletion from the other word.
- A single edit leaves half of a word unchanged. Words are therefore indexed forwards and backwards, and
  each traversal starts at the node for the first half, skipping the levels with the highest fan-out.
- A letter is only substituted with a greater one, so each pair is found from one side only.
- Edges are path-compressed up to the next branch, so long words need no more levels than short ones.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.llm.columns import sanitize_text
from ratewise.operators.joins import LookupTable, lookup, lookup_all
from ratewise.runtime import (
    materialize,
    releasing_shuffles,
    materialize_with_cleanup,
    union_all,
)

LETTERS = r"A-Za-zÀ-ÿ"

# A node is keyed by its trie (direction and word length) and its prefix within that trie.
TRIE_NODE_COLUMNS = ("backwards", "depth", "prefix")


@dataclass(frozen=True)
class VariantRules:
    """Thresholds for grouping spelling variants.

    A word needs at least ``min_length`` code points and ``min_count`` occurrences. Its canonical form
    must be at least ``dominance`` times as frequent.
    """

    min_length: int = 7
    min_count: int = 2
    dominance: int = 10

    def __post_init__(self):
        if self.min_length < 2 or self.dominance < 2:
            raise ValueError(
                "Words need two code points, and a form must be at least twice as common as its variant."
            )


def extract_words(
    documents: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_length`` ``letters``, with A-Z lowercased.

    Texts are not truncated, and null or empty texts produce no rows. Other columns are ignored.
    """
    matches = F.regexp_extract_all(
        sanitize_text(), F.lit(f"[{letters}]{{{min_length},}}+"), 0
    )
    word = F.col("word")
    lowercased = F.when(
        word.rlike("[A-Z]"),
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase),
    )
    return documents.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", lowercased.otherwise(word)
    )


def _common_prefix_length(one: Column, other: Column) -> Column:
    """Return the common prefix length of two distinct strings in code points, using binary search."""
    bits = F.sequence(F.log2(F.length(one)).cast("int"), F.lit(0), F.lit(-1))

    def extend_prefix(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.left(one, candidate) == F.left(other, candidate), candidate
        ).otherwise(acc)

    return F.aggregate(bits, F.lit(0), extend_prefix)


def _restore_word_direction(word: str) -> Column:
    return F.when(F.col("backwards"), F.reverse(word)).otherwise(F.col(word))


def _build_initial_frontier(vocabulary: DataFrame) -> DataFrame:
    """Start each word, in both directions, halfway down the tries for its length and its length minus one."""
    tries = F.expr(
        "inline(array((false, 0), (false, 1), (true, 0), (true, 1))) AS (backwards, shorter)"
    )
    states = vocabulary.select("*", tries).select(
        "n",
        "backwards",
        *alias_columns(
            word=_restore_word_direction("word"),
            depth="length(word) - shorter",
            edits="0",
        ),
    )
    midpoint_states = states.withColumn(
        "position", F.expr("int((depth + int(backwards)) DIV 2)")
    )
    return midpoint_states.withColumn("prefix", F.left("word", "position"))


def _get_child_edges(frontier: DataFrame) -> DataFrame:
    """Return the ``label`` of each outgoing edge at this level, with the count of the word it completes, if any.

    Every word traverses its own trie without edits, so those states are exactly the words under each node.
    """
    exact_states = frontier.filter("edits = 0 AND depth = length(word)").selectExpr(
        "*", "substr(word, position + 1) AS rest"
    )
    aggregations = alias_columns(low="min(rest)", high="max(rest)", other_n="max(n)")
    suffix_ranges = exact_states.groupBy(
        *TRIE_NODE_COLUMNS, F.left("rest", F.lit(1))
    ).agg(*aggregations)
    low, high = F.col("low"), F.col("high")
    label = F.when(low == high, low).otherwise(
        F.left(low, _common_prefix_length(low, high))
    )
    return suffix_ranges.select(*TRIE_NODE_COLUMNS, "other_n", label.alias("label"))


def _advanced(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each state along the edges whose label it matches exactly or with its one allowed edit."""
    label = F.col("label")
    suffix = F.expr("substr(word, position + 1)")
    length_diff = F.expr("length(word) - depth")

    def matches_after_edit(index: Column) -> Column:
        return F.substr(suffix, index + 2).startswith(
            F.substr(label, index + 2 - length_diff)
        )

    first_char_differs = F.left(suffix, F.lit(1)) != F.left(label, F.lit(1))
    is_fuzzy_match = F.when(first_char_differs, matches_after_edit(F.lit(0))).otherwise(
        matches_after_edit(_common_prefix_length(label, suffix))
    )
    can_edit = (F.col("edits") == 0) & ((length_diff == 1) | (label > suffix))
    matched = lookup_all(
        frontier, [LookupTable(edges, TRIE_NODE_COLUMNS)], "inner"
    ).filter(suffix.startswith(label) | can_edit & is_fuzzy_match)
    edit_cost = (~suffix.startswith(label)).cast("int")
    next_state_columns = alias_columns(
        position=F.col("position") + F.length(label) + edit_cost * length_diff,
        prefix=F.concat("prefix", label),
        edits=F.col("edits") + edit_cost,
        is_terminal=F.length("prefix") + F.length(label) == F.col("depth"),
    )
    return matched.select(
        "word", "n", "other_n", "backwards", "depth", *next_state_columns
    ).filter("word != prefix")


def find_single_edit_pairs(vocabulary: DataFrame) -> DataFrame:
    """Return one ``(word, n, other, other_n)`` row per pair of ``(word, n)`` entries at edit distance 1.

    An edit inserts, deletes or substitutes one code point. Words must be distinct and have at least two code points.
    """
    frontier = _build_initial_frontier(vocabulary)
    terminals = []
    while not terminals or not frontier.isEmpty():
        states = materialize(
            _advanced(frontier, materialize(_get_child_edges(frontier)))
        )
        # A terminal state with no edits has one trailing letter left, which counts as its deletion.
        terminals.append(states.filter("is_terminal"))
        frontier = states.filter("NOT is_terminal").drop("other_n", "is_terminal")
    pair_columns = alias_columns(
        word=_restore_word_direction("word"),
        n="n",
        other=_restore_word_direction("prefix"),
        other_n="other_n",
    )
    return union_all(terminals).select(*pair_columns).distinct()


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve materialized ``(word, form)`` links to ``(word, root)`` by pointer jumping."""
    roots = forms.toDF("word", "root")
    while True:
        joined = materialize(lookup(roots, roots.toDF("root", "further"), "root"))
        roots = joined.selectExpr("word", "coalesce(further, root) AS root")
        if joined.filter("further IS NOT NULL").isEmpty():
            return roots


def group_variants(
    occurrences: DataFrame, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` per word, given one row per occurrence of a ``word``.

    ``n_near`` is the number of words at edit distance 1. The most frequent of them is the canonical ``form``
    if it is at least ``dominance`` times as frequent as the word; otherwise ``form`` and ``form_n`` are null.
    ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Ties go to the first word in code point order. Null and empty words are dropped as too short, long words
    are not truncated, and duplicate rows are all counted. Empty input gives empty output. Other columns are ignored.
    """

    def build_groups() -> DataFrame:
        counts = occurrences.groupBy(sanitize_text("word").alias("word")).agg(
            *alias_columns(n="count(*)")
        )
        frequent_words = materialize(counts.filter(F.col("n") >= rules.min_count))
        vocabulary = frequent_words.filter(F.length("word") >= rules.min_length)
        symmetric_pairs_expr = (
            "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
        )
        top_neighbour = F.min(
            F.struct(*alias_columns(rank="-other_n", form="other", form_n="other_n"))
        )
        neighbour_stats = (
            find_single_edit_pairs(vocabulary)
            .selectExpr(symmetric_pairs_expr)
            .groupBy("word")
            .agg(*alias_columns(n_near="count(*)", best=top_neighbour))
        )
        dominant = F.when(
            F.col("best.form_n") >= rules.dominance * F.col("n"), F.col("best")
        )
        form_columns = alias_columns(
            form=dominant.form, n_near="coalesce(n_near, 0)", form_n=dominant.form_n
        )
        words = materialize(
            vocabulary.join(neighbour_stats, "word", "left").select(
                "word", "n", *form_columns
            )
        )
        with_roots = words.join(
            _resolve_roots(words.filter("form IS NOT NULL").select("word", "form")),
            "word",
            "left",
        )
        return with_roots.selectExpr(
            "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
        )

    with releasing_shuffles(occurrences.sparkSession):
        return materialize_with_cleanup(occurrences.sparkSession, build_groups)
