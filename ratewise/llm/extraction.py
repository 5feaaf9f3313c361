"""Extract the main text of web pages with gradient-boosted trees over DOM nodes, without shuffling the pages.

Features include the node type, depth, subtree densities, comparisons with siblings, and learned weights
for the hashed tokens of its class, id and role. The model predicts the probability that a node contains
main text given that its parent does. Decoding is top-down, so a node is kept only if all of its ancestors
are kept.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.numeric import hashed_uniform
from ratewise.llm.columns import apply_text_kernel, sanitize_text, with_struct_fields
from ratewise.llm.kernels import layouts, main_text
from ratewise.llm.sampling import take_lowest_draws
from ratewise.runtime import materialize

EXAMPLES_TYPE = "array<struct<features: array<float>, keys: array<int>, kept: boolean>>"
TEXT_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class ExtractorSettings:
    """Training hyperparameters. The model is fitted on a seeded sample of at most ``max_nodes`` labelled nodes."""

    trees: int = 100
    depth: int = 6
    learning_rate: float = 0.25
    max_nodes: int = 200_000
    seed: int = 0


@dataclass(frozen=True)
class Extractor:
    model: main_text.NodeModel

    def extract(self, pages: DataFrame, html_col: str = "html") -> DataFrame:
        """Add each page's main ``text``, one line per block, and its length in code points as ``n_chars``.

        Character references are decoded and whitespace within a block is collapsed to a single space. Null or
        empty HTML and pages without an article produce empty text. Malformed markup is parsed on a best-effort
        basis, with no length or depth limit. Nodes with a probability of exactly 0.5 are dropped. Duplicate rows
        get identical results, and empty input produces empty output. Other columns pass through, including
        nulls, unless an output column replaces them.
        """
        text = apply_text_kernel(
            self.model.extract, "string", html_col, TEXT_BATCH_BYTES
        )
        return with_struct_fields(pages, F.struct(text.alias("text"))).withColumn(
            "n_chars", F.length("text").cast("bigint")
        )


def generate_weak_labels(
    pages: DataFrame,
    sample_size: int = 2000,
    num_synthetic: int = 6000,
    html_col: str = "html",
) -> DataFrame:
    """Generate weakly labelled ``(html, text)`` training data for use when no labelled pages are available.

    Samples at most ``sample_size`` pages and keeps those whose markup identifies the main text. Adds
    ``num_synthetic`` pages with generated layouts so that the model also handles pages without such markup.
    """
    spark = pages.sparkSession
    keyed_pages = pages.select(
        *alias_columns(html=sanitize_text(html_col), draw=hashed_uniform(html_col))
    )
    draws = materialize(keyed_pages.select("draw").distinct())
    sampled_draws = take_lowest_draws(draws, sample_size, draws.count())
    sample = materialize(
        keyed_pages.join(F.broadcast(sampled_draws), "draw").select("html").distinct()
    )
    labelled_pages = sample.withColumn(
        "text",
        apply_text_kernel(main_text.declared_texts, "string", "html", TEXT_BATCH_BYTES),
    )
    seeds = spark.range(
        num_synthetic, numPartitions=spark.sparkContext.defaultParallelism
    )
    return labelled_pages.filter("text != ''").union(
        seeds.mapInArrow(layouts.compose_pages, "html string, text string")
    )


def fit_extractor(
    labelled_pages: DataFrame, settings: ExtractorSettings = ExtractorSettings()
) -> Extractor:
    """Train an extractor on ``(html, text)`` pages, where ``text`` lists the blocks to keep, one per line.

    Pages are deduplicated, and those with null text are excluded. Null HTML is treated as empty, and long
    pages are parsed in full. Raises ``ValueError`` if no page with any text remains, e.g. for empty input.
    """
    examples = F.arrow_udf(main_text.examples, EXAMPLES_TYPE)(
        sanitize_text("html"), sanitize_text("text")
    )
    valid_pages = labelled_pages.select("html", "text").filter("text IS NOT NULL")
    # Repartition explicitly, or Spark would coalesce this small but compute-heavy input into a single task.
    distinct_pages = valid_pages.repartition(
        labelled_pages.sparkSession.sparkContext.defaultParallelism, "html"
    ).distinct()
    nodes = distinct_pages.select(
        *alias_columns(page="xxhash64(html, text)"), F.posexplode(examples)
    )
    draw = hashed_uniform(F.lit(settings.seed), "page", "pos")
    candidates = materialize(nodes.select("page", "col.*", draw.alias("draw")))
    sample = take_lowest_draws(
        candidates, settings.max_nodes, candidates.count()
    ).toArrow()
    if not len(sample):
        raise ValueError("There is no labelled page with any text to learn from.")
    return Extractor(
        main_text.NodeModel.fit(
            sample, settings.trees, settings.depth, settings.learning_rate
        )
    )
