"""Mix data sources to target weights using capped water-filling.

Each source meets its target with full epochs plus a seeded sample for the fractional epoch. Sampling is
a threshold on each document's hash, so a mix plan has one row per source and is applied with a lookup join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.llm.columns import sanitize_text, word_count
from ratewise.operators.joins import LookupTable, lookup_all
from ratewise.operators.ranking import with_row_number
from ratewise.runtime import materialize

# Hash bits resolved in each pass of the threshold search. This bounds the rows in each source's window partition.
THRESHOLD_STEPS = (12, 20)
SAMPLE_HASH_BITS = sum(THRESHOLD_STEPS)


def _sample_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - SAMPLE_HASH_BITS
    )


def _join_on_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return lookup_all(df, [LookupTable(lookup_df, ("source",), match_nulls=True)])


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. ``sources`` has columns ``(source, source_size, weight, target, epochs, threshold)``."""

    documents: DataFrame
    sizes: DataFrame
    sources: DataFrame
    seed: int

    def _with_copies(self, df: DataFrame) -> DataFrame:
        return _join_on_source(df, self.sources).withColumn(
            "copies", F.expr("int(epochs) + int(draw < threshold)")
        )

    def decisions(self) -> DataFrame:
        """Return each document's word count (``size``), number of ``copies`` and total words sampled (``taken``)."""
        columns = (
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "source",
            "copies",
        )
        return self._with_copies(self.sizes).selectExpr(*columns)

    def rows(self) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy of a document and all original columns."""
        packed = self.documents.select(
            "source",
            *alias_columns(draw=_sample_hash(self.seed), document=F.struct("*"))
        )
        replicated = self._with_copies(packed).select(
            "document", F.explode(F.array_repeat(F.lit(0), "copies"))
        )
        return replicated.select("document.*")


def cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` by cycling ``pattern`` over the sources in code point order, nulls last."""
    ranked = with_row_number(
        documents.select("source").distinct(), [F.asc_nulls_last("source")], "position"
    )
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    return ranked.select(
        "source", weights[(F.col("position") - 1) % len(pattern)].alias("weight")
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``(source_size, weight)`` by allocating ``budget`` times the total size by weight.

    Each pass clamps the sources that exceed ``max_epochs`` and redistributes the excess to the others, until
    none exceeds it. If all sources are clamped, the targets sum to less than the budget.
    """
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_clamped = F.col("weight") * level > cap
        total_size, clamped_size, unclamped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_clamped, cap).otherwise(0)),
            F.sum(F.when(~is_clamped, F.col("weight"))),
        ).first()
        next_level = (
            (budget * total_size - clamped_size) / unclamped_weight
            if unclamped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(F.col("weight") * level, cap))
        level = next_level


def _with_thresholds(sources: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add the number of full ``epochs`` and the hash ``threshold`` whose sample best matches the remaining word count."""
    sources = sources.withColumn(
        "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    search_state = sources.selectExpr(
        "source", "0L AS prefix", "target - epochs * source_size AS wanted"
    )
    remaining_bits = SAMPLE_HASH_BITS
    for step_bits in THRESHOLD_STEPS:
        candidates = _join_on_source(sizes, search_state).filter(
            F.shiftright("draw", remaining_bits) == F.col("prefix")
        )
        remaining_bits -= step_bits
        buckets = candidates.groupBy(
            "source", "wanted", F.shiftright("draw", remaining_bits).alias("prefix")
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("source").orderBy("prefix")
        ) - F.col("words")
        bucket_totals = buckets.agg(*alias_columns(words="sum(size)")).withColumn(
            "wanted", F.col("wanted") - preceding_words
        )
        search_state = materialize(
            bucket_totals.filter("0 < wanted AND wanted <= words")
        )
    thresholds = search_state.selectExpr(
        "source", "prefix + int(2 * wanted >= words) AS threshold"
    )
    return _join_on_source(sources, thresholds).fillna({"threshold": 0})


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``(doc_id, text, source)`` rows that matches the given ``(source, weight)`` by word count.

    The mix contains ``budget`` times the corpus word count. Each source misses its target by at most half
    the size of the document at its threshold. A given seed yields the same mix for any partitioning or row order.

    Null is a valid source. A source with a missing, null, NaN or negative weight is not sampled, and
    duplicate weight rows are summed. A null or empty text has size 0, and long texts are not truncated.
    Rows with the same id and text, including null ids, are all counted and sampled together. On an exact
    tie at the threshold, the document is included. Empty input gives an empty mix. Other columns may have any name.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("The budget and the number of epochs cannot be negative.")
    sizes = materialize(
        documents.select(
            "doc_id",
            "source",
            *alias_columns(size=word_count(sanitize_text()), draw=_sample_hash(seed))
        )
    )
    sizes_and_weights = sizes.select("source", "size").unionByName(
        weights.select("source", "weight").filter("weight > 0 AND NOT isnan(weight)"),
        allowMissingColumns=True,
    )
    totals = sizes_and_weights.groupBy("source").agg(
        *alias_columns(
            source_size="sum(size)", weight="coalesce(double(sum(weight)), 0)"
        )
    )
    targets = water_fill(
        materialize(totals.filter("source_size IS NOT NULL")), budget, max_epochs
    )
    return MixPlan(
        documents, sizes, materialize(_with_thresholds(targets, sizes)), seed
    )
