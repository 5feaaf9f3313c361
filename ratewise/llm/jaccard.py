"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

1. Sort all n-grams into a global order, rarest first. Identical sets are deduplicated into one node, and
   sets with too many unique n-grams are pruned, since they cannot match. A prefilter on a fraction of the
   hash space finds most such sets, so the rest of their n-grams are never shuffled.
2. Split the global order into fragments of equal total frequency, and each set into one segment per fragment.
3. Generate candidate pairs by prefix filtering: similar sets must share an n-gram near the start of the
   order. Count each candidate's overlap per fragment, then sum the counts per pair.

A large cluster of near-duplicates has far more edges than members, and grouping needs only enough edges to
connect it. Each set is first compared with a few representative sets. If many unconnected sets still share
rare n-grams, contraction rounds follow, comparing each set with its neighbours in a few MinHash sort
orders. The final pass is exact: it checks every set against all sets it is not yet connected to.

N-grams are compared by 56-bit hashes, and sets by their size and a 64-bit fingerprint.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.llm.columns import sanitize_text, with_struct_fields
from ratewise.llm.components import connected_components
from ratewise.llm.kernels import shingles
from ratewise.operators.joins import LookupTable, join_in_tiles, lookup, lookup_all
from ratewise.runtime import (
    materialize,
    materialize_unless_small,
    releasing_shuffles,
    get_shuffle_partitions,
    materialize_with_cleanup,
)

SHINGLE_STATS_SCHEMA = (
    "members array<struct<doc_id: bigint, text_hash: bigint, fingerprint: bigint, size: bigint, n_sieved: bigint>>, "
    "uses array<struct<gram: bigint, n: bigint>>"
)
PAYLOAD_SCHEMA = "part int, runs binary, grams binary"
SET_SCHEMA = "fingerprint bigint, size bigint, grams array<bigint>, signature array<bigint>, commonness double"
SET_KEY = ("fingerprint", "size")
CELL_KEY = ("gram", "other_label", "other_size")
SIGNATURE_COLUMNS = [f"bits{word}" for word in range(shingles.SIGNATURE_WORDS)]

# Aggregates for the signature bits set in all, and in any, of a group of sets.
SIGNATURE_BOUND_AGGREGATES = {"all": "bit_and", "any": "bit_or"}

# Caps the broadcast of hot n-grams at 64 MB.
MAX_HOT_GRAMS = 1 << 22

# Broadcast up to this many text hashes (about 64 MB as a table) to avoid shuffling the texts.
MAX_BROADCAST_TEXTS = 1 << 21

# The prefilter's fraction of the hash space is the maximum fraction of unique n-grams in a set plus this margin.
PREFILTER_MARGIN = 0.2

# Sets whose sizes differ by this factor get different representatives.
SIZE_CLASS_RATIO = 1.05

# Contraction starts if the exact pass would join more than MANY_MEETINGS rows per prefix entry. It continues until
# this fan-out drops to FEW_MEETINGS, as long as each round reduces it by at least the fraction LEAST_SAVING.
MANY_MEETINGS = 8
FEW_MEETINGS = 1.5
LEAST_SAVING = 0.2

# Per contraction round: the number of sort orders, MinHash values per sort key, and preceding sets to compare with.
ORDERS, HASHES_PER_ORDER, PREDECESSORS = 4, 24, 2
SETS_PER_RANGE = 4096


@dataclass(frozen=True)
class JoinSettings:
    """Join configuration. Two sets of word ``n``-grams match if their Jaccard similarity is at least ``percent``.

    The other settings affect only performance, never the result: ``fragments`` is the number of vertical
    partitions, ``grams_per_part`` is the number of n-gram occurrences a task ranks at a time, and
    ``hot_frequency`` is the approximate number of sets an n-gram must appear in to count as hot.
    """

    n: int = 5
    percent: int = 80
    fragments: int = 8
    grams_per_part: int = 2_500_000
    hot_frequency: int = 500

    def __post_init__(self):
        if self.n < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be from 1 to 100 percent."
            )

    @property
    def sieved_share(self) -> float:
        return min(1 - self.percent / 100 + PREFILTER_MARGIN, 1)


@dataclass(frozen=True)
class _Exchange:
    """Shuffles payloads into ``parts`` logical partitions of bounded size; each task processes several in sequence."""

    parts: int
    tasks: int

    @classmethod
    def of(
        cls, sets: DataFrame, gram_count_col: str, settings: JoinSettings
    ) -> "_Exchange":
        total_grams = sets.agg(F.sum(gram_count_col)).first()[0] or 1
        num_cores = sets.sparkSession.sparkContext.defaultParallelism
        num_parts = max(math.ceil(total_grams / settings.grams_per_part), num_cores)
        return cls(
            num_parts,
            min(num_parts, max(get_shuffle_partitions(sets.sparkSession), num_cores)),
        )

    def deal(
        self, texts: DataFrame, n: int, hot: Broadcast, share: float = 1
    ) -> DataFrame:
        num_parts = self.parts

        def partition_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return shingles.partition_grams(batches, n, hot.value, num_parts, share)

        return texts.select("text").mapInArrow(partition_batches, PAYLOAD_SCHEMA)

    def per_part(
        self, payloads: DataFrame, kernel: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            payloads.repartitionById(self.tasks, "part")
            .groupBy("part")
            .applyInArrow(kernel, schema)
        )


def _sieved(
    texts: DataFrame, members: DataFrame, hot: Broadcast, settings: JoinSettings
) -> DataFrame:
    """Return one ``text_hash`` and the ``size`` of each set with few enough unique n-grams to pass the prefilter."""
    exchange = _Exchange.of(members, "n_sieved", settings)
    payloads = exchange.deal(texts, settings.n, hot, settings.sieved_share)
    shared_counts = exchange.per_part(
        payloads,
        shingles.count_shared,
        "fingerprint bigint, size bigint, n_shared bigint",
    )
    aggregates = alias_columns(
        text_hash="min(text_hash)", n_lone="max(n_sieved) - coalesce(sum(n_shared), 0)"
    )
    sets = (
        members.unionByName(shared_counts, allowMissingColumns=True)
        .groupBy(*SET_KEY)
        .agg(*aggregates)
    )
    candidate_sets = sets.filter(
        f"size > 0 AND 100 * (size - n_lone) >= {settings.percent} * size"
    )
    return materialize(candidate_sets.select("text_hash", "size"))


def _build_ordered_sets(
    texts: DataFrame, shingle_stats: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return one ``node`` per distinct set that may have a match, with its shared ``grams`` in the global order."""
    members = shingle_stats.select(F.inline("members"))
    hot_threshold = max(
        settings.hot_frequency,
        (members.agg(F.sum("size")).first()[0] or 1) / MAX_HOT_GRAMS,
    )
    gram_counts = (
        shingle_stats.select(F.inline("uses"))
        .groupBy("gram")
        .agg(*alias_columns(n="sum(n)"))
    )
    hot = texts.sparkSession.sparkContext.broadcast(
        gram_counts.filter(F.col("n") >= hot_threshold).toArrow()
    )

    candidate_sets = _sieved(texts, members, hot, settings)
    if candidate_sets.count() <= MAX_BROADCAST_TEXTS:
        candidate_texts = texts.join(
            F.broadcast(candidate_sets), "text_hash", "left_semi"
        )
    else:
        candidate_texts = materialize(
            lookup(texts, candidate_sets, "text_hash", "left_semi")
        )
    exchange = _Exchange.of(candidate_sets, "size", settings)
    payloads = exchange.deal(candidate_texts, settings.n, hot)
    num_parts = exchange.parts
    percent = settings.percent
    ranked = exchange.per_part(
        payloads, lambda table: shingles.rank_grams(table, num_parts), PAYLOAD_SCHEMA
    )
    sets = exchange.per_part(
        ranked, lambda table: shingles.assemble_sets(table, percent), SET_SCHEMA
    )
    return materialize(sets.withColumn("node", F.monotonically_increasing_id()))


def _split_into_segments(sets: DataFrame, fragments: int) -> DataFrame:
    """Split sets into ``(node, size, fragment, grams)`` rows, at quantiles of one pseudo-random n-gram per set."""
    sampled_gram = F.expr("grams[pmod(fingerprint, size(grams))]")
    quantiles = F.approx_percentile(
        sampled_gram, [i / fragments for i in range(fragments)]
    )
    pivots = (sets.agg(quantiles).first()[0] or [])[1:]
    segment_ends = [
        F.size(F.filter("grams", lambda gram: gram < pivot)) for pivot in pivots
    ]
    with_boundaries = with_struct_fields(
        sets, F.struct(F.array(F.lit(0), *segment_ends, F.size("grams")).alias("cuts"))
    )
    segments = F.expr(
        "transform(slice(cuts, 2, size(cuts)), (cut, i) -> slice(grams, cuts[i] + 1, cut - cuts[i]))"
    )
    return with_boundaries.select(
        "node", "size", F.posexplode(segments).alias("fragment", "grams")
    ).filter("size(grams) > 0")


def _prefix(percent: int) -> Column:
    return F.expr(f"slice(grams, 1, size(grams) - (size * {percent} + 99) DIV 100 + 1)")


def _compute_filter_bounds(sets: DataFrame, percent: int, *columns: str) -> DataFrame:
    """Compute the bounds ``_is_candidate_pair`` needs for a set whose first common n-gram is at position ``at``.

    ``reach`` is the size of the largest set it can match with the n-grams remaining from that position.
    ``lone`` counts the n-grams unique to the set, which come first in the global order.
    """
    max_match_size = f"bigint(n_shared - at) * {100 + percent} DIV {percent} - size"
    signature_exprs = {
        name: f"signature[{word}]" for word, name in enumerate(SIGNATURE_COLUMNS)
    }
    return sets.select(
        *columns,
        "node",
        "size",
        *alias_columns(reach=max_match_size, lone="size - n_shared", **signature_exprs),
    )


def _explode_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per prefix n-gram, i.e. each n-gram that could be the first its set shares with a match."""
    with_counts = sets.withColumn("n_shared", F.size("grams"))
    entries = with_counts.select(
        "*", F.posexplode(_prefix(percent)).alias("at", "gram")
    )
    return _compute_filter_bounds(entries, percent, "gram", "commonness")


def _as_other_bounds(*columns: str) -> list[Column]:
    """Alias the columns of a prefix row as the ``other`` side of ``_is_candidate_pair``."""
    signature_aliases = {
        f"{kind}_{name}": name
        for name in SIGNATURE_COLUMNS
        for kind in SIGNATURE_BOUND_AGGREGATES
    }
    return alias_columns(
        **{f"other_{name}": name for name in ("size", "reach", "lone", *columns)},
        **signature_aliases,
    )


def _is_candidate_pair(percent: int) -> Column:
    """Return false if, with this as the first common n-gram, a set cannot match any set within the other side's bounds."""
    differing_bits = " + ".join(
        f"bit_count({name} & ~any_{name} | ~{name} & all_{name})"
        for name in SIGNATURE_COLUMNS
    )
    within_distance = f"(lone + other_lone + {differing_bits}) * {100 + percent} <= (size + other_size) * {100 - percent}"
    return F.expr(f"other_size <= reach AND size <= other_reach AND {within_distance}")


def _with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup(rows, labels, "node").withColumn("label", F.coalesce("label", "node"))


@dataclass(frozen=True)
class _Contest:
    """Inputs of the exact pass: prefix ``entries`` with their current component label, and the ``cells`` they join to.

    A cell aggregates the sets of one label and size that can be the smaller side of a pair for one n-gram. Entries
    are checked against the cell's bounds first, to avoid comparing with every member of a connected component.
    """

    entries: DataFrame
    cells: DataFrame
    percent: int

    @staticmethod
    def _smaller(entries: DataFrame) -> DataFrame:
        return entries.filter("reach >= size").select(
            "gram", *_as_other_bounds("node", "label")
        )

    @classmethod
    def of(
        cls, prefixes: DataFrame, labels: DataFrame | None, percent: int
    ) -> "_Contest":
        if labels is None:
            entries = prefixes.withColumn("label", F.col("node"))
        else:
            entries = materialize(_with_labels(prefixes, labels))
        signature_aggs = {
            f"{kind}_{name}": f"{agg}({kind}_{name})"
            for name in SIGNATURE_COLUMNS
            for kind, agg in SIGNATURE_BOUND_AGGREGATES.items()
        }
        bounds = alias_columns(
            other_reach="max(other_reach)",
            other_lone="min(other_lone)",
            **signature_aggs,
        )
        return cls(
            entries,
            materialize(cls._smaller(entries).groupBy(*CELL_KEY).agg(*bounds)),
            percent,
        )

    def _cells_per_gram(self) -> DataFrame:
        return self.cells.groupBy("gram").agg(*alias_columns(n_cells="count(*)"))

    def meetings_per_entry(self) -> float:
        """Return the join fan-out of the exact pass: the average number of joined rows per entry."""
        gram_counts = (
            self.entries.groupBy("gram")
            .count()
            .join(self._cells_per_gram(), "gram", "left")
        )
        return (
            gram_counts.selectExpr("sum(double(count) * n_cells) / sum(count)").first()[
                0
            ]
            or 0
        )

    def crowded_nodes(self) -> DataFrame:
        high_fanout_grams = materialize(
            self._cells_per_gram().filter(F.col("n_cells") > FEW_MEETINGS)
        )
        return (
            lookup(self.entries, high_fanout_grams, "gram", "left_semi")
            .select("node")
            .distinct()
        )

    def pairs_across(self) -> DataFrame:
        """Return candidate pairs ``(a, b)`` covering every match across labels; ``b`` is never the larger set."""
        is_ordered_pair = F.expr(
            "label != other_label AND (size > other_size OR size = other_size AND label > other_label)"
        )
        cell_matches = join_in_tiles(self.entries, self.cells, ["gram"]).filter(
            is_ordered_pair & _is_candidate_pair(self.percent)
        )
        probes = materialize(cell_matches.select(*self.entries.columns, *CELL_KEY[1:]))
        candidates = join_in_tiles(
            probes, self._smaller(self.entries), CELL_KEY
        ).filter(_is_candidate_pair(self.percent))
        return candidates.select(*alias_columns(a="node", b="other_node"))


@dataclass(frozen=True)
class _Index:
    """The materialized tables for one similarity join. ``members`` maps each input row to its set."""

    members: DataFrame
    sets: DataFrame
    segments: DataFrame
    prefixes: DataFrame
    percent: int

    @classmethod
    def of(cls, documents: DataFrame, settings: JoinSettings) -> "_Index":
        texts = documents.select(
            *alias_columns(
                doc_id="bigint(doc_id)",
                text_hash="xxhash64(text)",
                text=sanitize_text(),
            )
        )
        compute_stats = partial(
            shingles.take_census, n=settings.n, share=settings.sieved_share
        )
        shingle_stats = materialize(
            texts.mapInArrow(compute_stats, SHINGLE_STATS_SCHEMA)
        )
        sets = _build_ordered_sets(texts, shingle_stats, settings)
        segments = materialize(_split_into_segments(sets, settings.fragments))
        prefixes = materialize(_explode_prefixes(sets, settings.percent))
        members = shingle_stats.select(F.inline("members"))
        return cls(members, sets, segments, prefixes, settings.percent)

    def pairs_with_typical_sets(self) -> DataFrame:
        """Return candidate pairs ``(a, b)`` where ``b`` is the representative of its size class for some n-gram."""
        size_class = F.floor(F.log(SIZE_CLASS_RATIO, F.col("size")))
        representative = F.max_by(
            F.struct(*_as_other_bounds("node")), F.struct("commonness", "node")
        )
        representatives = (
            self.prefixes.filter("reach >= size")
            .groupBy("gram", size_class)
            .agg(representative.alias("bounds"))
        )
        joined = lookup(
            self.prefixes, representatives.select("gram", "bounds.*"), "gram", "inner"
        )
        candidates = joined.filter(_is_candidate_pair(self.percent)).filter(
            "node != other_node"
        )
        return candidates.select(*alias_columns(a="node", b="other_node"))

    def pairs_of_neighbours(
        self, nodes: DataFrame, labels: DataFrame, seed: int
    ) -> DataFrame:
        """Return a few candidate pairs ``(a, b)`` for each of the ``nodes``: its sorted neighbours with a different label.

        Each sort order compares the smallest prefix hashes lexicographically, so neighbours share many rare n-grams.
        """
        labelled = _with_labels(self.sets.join(nodes, "node"), labels)
        replicated = labelled.withColumn(
            "order", F.explode(F.sequence(F.lit(1), F.lit(ORDERS)))
        )
        hashes = F.sort_array(
            F.transform(
                _prefix(self.percent), lambda gram: F.hash(F.lit(seed), "order", gram)
            )
        )
        keyed = replicated.select(
            "*",
            *alias_columns(
                key=F.slice(hashes, 1, HASHES_PER_ORDER), n_shared="size(grams)", at="0"
            ),
        )
        ordered = materialize(
            _compute_filter_bounds(keyed, self.percent, "label", "key")
        ).orderBy("key", "node")
        window = Window.partitionBy(F.expr(f"place DIV {SETS_PER_RANGE}")).orderBy(
            "place"
        )
        predecessors = (
            F.lag(F.struct(*_as_other_bounds("node", "label")), i + 1).over(window)
            for i in range(PREDECESSORS)
        )
        indexed = materialize(
            ordered.drop("key").withColumn("place", F.monotonically_increasing_id())
        )
        pairs = indexed.withColumn("before", F.array(*predecessors)).select(
            "*", F.inline("before")
        )
        return (
            pairs.filter(_is_candidate_pair(self.percent))
            .filter("label != other_label")
            .select(*alias_columns(a="node", b="other_node"))
        )

    def links_among(self, candidates: DataFrame) -> DataFrame:
        """Return ``(a, b, n_common, n_either)`` for candidates whose overlap, summed over fragments, meets the threshold."""
        pairs = materialize(candidates.distinct())
        segment_lookups = [
            LookupTable(
                self.segments.toDF(x, f"size_{x}", f"fragment_{x}", f"grams_{x}"), (x,)
            )
            for x in "ab"
        ]
        segment_pairs = lookup_all(pairs, segment_lookups, "inner").filter(
            "fragment_a = fragment_b"
        )
        overlap = F.sum(F.size(F.array_intersect("grams_a", "grams_b")))
        aggregates = alias_columns(
            n_common=overlap, n_either=F.expr("max(size_a + size_b)") - overlap
        )
        pair_counts = segment_pairs.groupBy("a", "b").agg(*aggregates)
        return materialize(
            pair_counts.filter(f"100 * n_common >= {self.percent} * n_either")
        )

    def grouped_members(self, labels: DataFrame) -> DataFrame:
        """Return ``members`` with each group's size and its ``first`` row, ordered by id and then by text hash."""
        first_row = F.min(
            F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "text_hash")
        )
        set_stats = (
            self.members.filter("size > 0")
            .groupBy(*SET_KEY)
            .agg(*alias_columns(first=first_row, n_members="count(*)"))
        )
        set_labels = self.sets.join(labels, "node").select(*SET_KEY, "label")
        labelled = materialize(set_stats.join(set_labels, list(SET_KEY), "left"))
        matched = labelled.filter("label IS NOT NULL")
        groups = matched.groupBy("label").agg(
            *alias_columns(first="min(first)", n_members="sum(n_members)")
        )
        merged = lookup(matched.select(*SET_KEY, "label"), groups, "label").unionByName(
            labelled.filter("label IS NULL")
        )
        return lookup_all(self.members, [LookupTable(merged.drop("label"), SET_KEY)])


def _assign_components(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    def build() -> DataFrame:
        index = _Index.of(documents, settings)
        labels, fanout = (
            connected_components(index.links_among(index.pairs_with_typical_sets())),
            math.inf,
        )

        def merge_components(candidates: DataFrame) -> DataFrame:
            edges = index.links_among(candidates)
            return (
                labels
                if edges.isEmpty()
                else connected_components(edges.select("a", "b").union(labels))
            )

        for seed in count():
            prefix_join = _Contest.of(index.prefixes, labels, settings.percent)
            previous_fanout = fanout
            fanout = prefix_join.meetings_per_entry()
            if (
                not (FEW_MEETINGS if seed else MANY_MEETINGS)
                < fanout
                <= (1 - LEAST_SAVING) * previous_fanout
            ):
                return index.grouped_members(
                    merge_components(prefix_join.pairs_across())
                )
            labels = merge_components(
                index.pairs_of_neighbours(prefix_join.crowded_nodes(), labels, seed)
            )

    with releasing_shuffles(documents.sparkSession):
        return materialize_with_cleanup(documents.sparkSession, build)


def find_similarity_groups(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_members)`` for every ``(doc_id, text)`` row.

    A text's shingle set holds its distinct word ``n``-grams, after ASCII lowercasing; a text with fewer than
    ``n`` words is a single shingle. ``component_id`` is the smallest id in the row's connected component,
    and ``n_members`` is the component's row count.

    A null, empty or blank text has an empty set and forms its own group. Long texts are not truncated. The
    threshold is inclusive. Ids need not be unique: each row is assigned the group of its own text, and
    ``component_id`` is null only if all ids in the group are null. Empty input gives empty output. Other
    columns are not read.
    """
    return _assign_components(documents, settings).select(
        "doc_id",
        *alias_columns(
            n_shingles="size",
            component_id="coalesce(first.doc_id, doc_id)",
            n_members="coalesce(n_members, 1)",
        ),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, from each group in ``find_similarity_groups``.

    Null ids sort last, the text hash breaks ties, and rows with the same id and text are deduplicated.
    Apart from those exact duplicates, records are not shuffled as long as the keys to drop can be broadcast.
    """
    id_columns = alias_columns(
        id="coalesce(bigint(doc_id), 0)", is_unnamed="doc_id IS NULL"
    )
    join_keys = "id", "is_unnamed", "text_hash"
    keep_expr = (
        "max(size = 0 OR doc_id <=> first.doc_id AND text_hash = first.text_hash)"
    )
    key_stats = (
        _assign_components(documents, settings)
        .groupBy(*id_columns, "text_hash")
        .agg(*alias_columns(stays=keep_expr, n="count(*)"))
    )
    duplicate_keys = materialize(key_stats.filter("NOT stays OR n > 1"))
    records = documents.select(
        *id_columns, *alias_columns(text_hash="xxhash64(text)", record=F.struct("*"))
    )
    deduplicated = lookup_all(
        records,
        [LookupTable(duplicate_keys.select(*join_keys), join_keys)],
        "left_anti",
    )
    repeated_keys = duplicate_keys.filter("stays")
    if not repeated_keys.isEmpty():
        exact_duplicates = lookup_all(
            records, [LookupTable(materialize(repeated_keys), join_keys)], "left_semi"
        )
        row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy("id"))
        deduplicated = deduplicated.union(
            exact_duplicates.withColumn("copy", row_number)
            .filter("copy = 1")
            .drop("copy")
        )
    return deduplicated.select("record.*")


def find_similar_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``(doc_id, other_id, n_common, n_either)`` for every matching pair of distinct sets.

    Unlike ``find_similarity_groups``, the output is quadratic in the size of a near-duplicate cluster. Sets are
    defined the same way: a text without words has no matches, and the threshold is inclusive. Duplicate rows
    form one set, identified by its smallest id. That id is null, and comes second in the pair, only if all the
    set's ids are null. Empty input gives empty output.
    """

    def build() -> DataFrame:
        index = _Index.of(documents, settings)
        min_ids = index.members.groupBy(*SET_KEY).agg(
            *alias_columns(doc_id="min(doc_id)")
        )
        node_doc_ids = materialize_unless_small(
            index.sets.join(min_ids, list(SET_KEY)).select("node", "doc_id")
        )
        id_lookups = [
            LookupTable(node_doc_ids.toDF(side, f"id_{side}"), (side,)) for side in "ab"
        ]
        candidates = _Contest.of(index.prefixes, None, settings.percent).pairs_across()
        matches = lookup_all(index.links_among(candidates), id_lookups)
        sorted_ids = F.array_sort(F.array("id_a", "id_b"))
        return matches.select(
            *alias_columns(doc_id=sorted_ids[0], other_id=sorted_ids[1]),
            "n_common",
            "n_either",
        )

    with releasing_shuffles(documents.sparkSession):
        return materialize_with_cleanup(documents.sparkSession, build)
