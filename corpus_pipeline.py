"""Pipeline that turns raw documents into balanced training shards.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is
the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last
preserves the columns of ``docs``, regardless of their names. Empty input produces empty output.
"""

from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratewise.llm import decontamination, jaccard, jobs, sharding
from ratewise.runtime import releasing_shuffles, session_settings, union_all
from ratewise.sources.folders import list_files
from ratewise.sources.output import Output

INPUT_TABLES = ("documents", "labels", "benchmark")
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "8m"


def _limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    return session_settings(
        spark, {BATCH_SETTING: spark.conf.get(BATCH_SETTING, None) or BATCH_SIZE}
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic content anywhere in their text, using a model trained on the ``labels`` table.

    Null and empty texts are kept, null ids have no effect, and duplicate rows are all kept or all dropped.
    """
    with _limit_arrow_batch_size(spark):
        return jobs.fit_default_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar documents, keeping the smallest id in each connected component.

    Documents are linked at 80% Jaccard similarity over the five-word shingles of their full text.
    Null ids sort last. Texts with no words form their own components, and duplicate rows are kept once.
    """
    with _limit_arrow_batch_size(spark):
        return jaccard.drop_near_duplicates(docs, jaccard.JoinSettings(n=5, percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or lightly edited benchmark passage anywhere in their text.

    Null and empty texts are kept, null ids have no effect, and duplicate rows are all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that every source approximates its target.

    A null source is its own group, a null text has zero words, and duplicate rows are sampled equally often.
    Long texts are counted in full and never truncated. Ties are broken by a seeded hash.
    """
    return jobs.plan_default_mix(docs).rows()


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns, balancing shards by size in bytes.

    Every row gets a unique slot, including duplicates and rows with a null id or text.
    Long texts are never split, even if they overflow a shard. Identical texts are adjacent, ordered by id.
    """
    return sharding.assign_shards(docs, jobs.NUM_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, writing each result to Parquet as input to the next stage.

    A rerun with the same ``output_dir`` resumes after the last completed stage. If the name, size or
    modification time of any input file has changed, it raises an error instead of returning stale results.
    """
    output = Output(spark, output_dir, resume=True)
    if output_dir:
        output.claim(
            "inputs",
            union_all(
                list_files(spark, jobs.table_path(sf_dir, name))
                for name in INPUT_TABLES
            ),
        )
    docs = jobs.read_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark), _limit_arrow_batch_size(spark):
        for name, stage in STAGES:
            docs = output.stage_table(name, partial(stage, spark, docs, sf_dir))
    return docs
