"""End-to-end pipeline tests on a corpus with injected bad records. Each stage must remove only the ones it targets."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from ratewise.sources.output import Output
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_labelled_documents,
    prose,
    table,
    with_conflicting_columns,
    insert_toxic_words,
)

SCHEMA = "doc_id bigint, text string, source string"
TOXIC = 1_000
COPY = 1_002
NEAR_COPY = 1_003
LEAK = 1_004


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(1)
    input_dir = tmp_path_factory.mktemp("corpus")
    documents, labels = make_labelled_documents(rng, 300)
    base_text = prose(rng, 200)
    benchmark_text = prose(rng, 25)
    toxic_text = insert_toxic_words(rng, prose(rng, 50))
    contaminated_text = f"{prose(rng, 40)} {benchmark_text}"
    documents += [
        *enumerate(
            [toxic_text, base_text, base_text, f"{base_text} So.", contaminated_text],
            TOXIC,
        ),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows = [(*row, rng.choice(["a", "a", "b", None])) for row in documents]
    tables = {
        "documents": with_conflicting_columns(
            table(spark, rows, SCHEMA), "score", "leaks", "component_id", "shard"
        ),
        "labels": table(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": table(
            spark, [(1, benchmark_text), (None, None)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir), tables["documents"]


def test_pipeline_applies_each_stage_and_resumes_only_with_unchanged_input(
    spark, planted, tmp_path
):
    (input_dir, documents_df), output = planted, Output(spark, str(tmp_path))
    sharded_rows = assert_columns_preserved(
        corpus_pipeline.run(spark, input_dir, output.folder)
    )
    stage_dfs = [
        documents_df,
        *(output.read(name) for name, _ in corpus_pipeline.STAGES[:-1]),
    ]
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING, None) is None
    assert all(df.columns == documents_df.columns for df in stage_dfs)

    input_ids, non_toxic_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert input_ids - non_toxic_ids == Counter([*range(0, 300, 5), TOXIC])
    assert non_toxic_ids - deduplicated_ids == Counter([COPY, NEAR_COPY, -7, 2**63 - 1])
    assert deduplicated_ids - decontaminated_ids == Counter([LEAK])
    assert mixed_ids.keys() < decontaminated_ids.keys() and max(mixed_ids.values()) > 1
    assert Counter(row.doc_id for row in sharded_rows) == mixed_ids
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)

    output_paths = set(tmp_path.rglob("*"))
    assert corpus_pipeline.run(spark, input_dir, output.folder).count() == len(
        sharded_rows
    )
    assert set(tmp_path.rglob("*")) == output_paths

    new_item_df = table(
        spark, [(2, "An item that was added later.")], "item_id bigint, text string"
    )
    new_item_df.write.parquet(f"{input_dir}/benchmark.parquet", mode="append")
    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.run(spark, input_dir, output.folder)


def test_every_stage_handles_empty_input(spark, planted):
    input_dir, documents_df = planted
    original_conf = spark.conf.getAll
    assert not any(
        stage(spark, documents_df.limit(0), input_dir).collect()
        for _, stage in corpus_pipeline.STAGES
    )
    assert spark.conf.getAll == original_conf
