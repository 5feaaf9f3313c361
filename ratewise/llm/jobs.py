"""Jobs that run the corpus operators with production settings, each on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.llm import (
    conversations,
    decontamination,
    extraction,
    jaccard,
    language_model,
    mixing,
    quality,
    sharding,
    simhash,
    spelling,
    token_files,
    toxicity,
    url_filter,
)
from ratewise.runtime import create_literal_df, materialize, new_shared_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SUBWORD_FILE = "piece_bpe_32k.model"

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
NUM_SHARDS = 16


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _vocabulary_path(name: str, tokenizer_dir: str | None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR, to name the folder that holds {name}."
        )
    return os.path.join(directory, name)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def encode_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    token_dir = output_dir or new_shared_path(spark, "tokens")
    tokenizer_path = _vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), token_dir, tokenizer_path, end_id=0
    )
    tokenized = token_files.read_token_files(spark, token_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality filter after line-level cleaning, with the underlying counts."""
    cleaned = quality.clean_lines(read_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reject_columns = (f"n_{reason}_lines" for reason in quality.LINE_REJECT_REASONS)
    return cleaned.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "n_lines",
        *reject_columns,
        "lost_share",
    )


def score_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under subword and whole-word models trained on 6/7 of the corpus."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *alias_columns(held_out=_in_fold(2, 7))
    )
    word_counts = language_model.WordCounts.of(documents.filter("NOT held_out"))
    vocabulary = language_model.read_vocabulary(
        _vocabulary_path(SUBWORD_FILE, tokenizer_dir)
    )
    model = language_model.SubwordModel.of(vocabulary).adapted_to(word_counts)
    scored = word_counts.score(
        documents.withColumn("score", model.log10_probability()),
        ["doc_id", "held_out", "score"],
    )
    train_tokens = F.lit(word_counts.n_tokens).cast("bigint").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(documents, benchmark).select(
        "doc_id", "contaminated", "leaks"
    )


def fit_default_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels of two thirds of the documents."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, 3))
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and locate the toxic spans; ``held_out`` labels are excluded from training."""
    scored = fit_default_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        *alias_columns(held_out=_in_fold(1, 3), score="score", predicted=predicted),
        "spans",
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule in ``URL_RULES``; unmatched pages are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    classified = url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def plan_default_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a data mix the size of the corpus, cycling through ``SOURCE_WEIGHTS`` over the sources in order."""
    return mixing.plan_mix(
        documents,
        mixing.cyclic_weights(documents, SOURCE_WEIGHTS),
        max_epochs=MAX_EPOCHS,
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the default mix takes from each document, along with the target for its source."""
    return plan_default_mix(read_table(spark, data_dir, "documents")).decisions()


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 90% on three-word shingles."""
    return jaccard.find_similarity_groups(
        read_table(spark, data_dir, "documents"), jaccard.JoinSettings(n=3, percent=90)
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads, notices, comments and markup."""
    pages = read_table(spark, data_dir, "pages")
    extractor = extraction.fit_extractor(extraction.generate_weak_labels(pages))
    return extractor.extract(pages).select("page_id", "url", "text", "n_chars")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of ``NUM_SHARDS`` shards of near-equal size, keeping identical texts adjacent.

    ``law`` names the balanced quantity (bytes). ``grown_shard`` is null because adding a shard moves every boundary.
    """
    metadata_columns = alias_columns(
        size=sharding.stored_size(),
        text_crc32="crc32(coalesce(text, ''))",
        key="xxhash64(text)",
    )
    metadata = materialize(
        read_table(spark, data_dir, "documents").select("doc_id", *metadata_columns)
    )
    assigned = sharding.assign_shards(
        metadata, NUM_SHARDS, key=F.col("key"), size=F.col("size")
    )
    shard_exprs = "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    return assigned.selectExpr("doc_id", "size", "text_crc32", *shard_exprs)


def repair_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation with minimum-cost edits so that user and assistant turns alternate."""
    return conversations.repair_conversations(
        read_table(spark, data_dir, "conversations")
    ).turns()


def group_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by SimHash fingerprints within a Hamming distance of three."""
    clusters = simhash.cluster_by_simhash(read_table(spark, data_dir, "documents"))
    hex_fingerprint = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return clusters.selectExpr("doc_id", hex_fingerprint, "component_id", "n_members")


def group_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word in the documents to a much more frequent spelling at edit distance one, if there is one."""
    documents = read_table(spark, data_dir, "documents")
    rules = spelling.VariantRules()
    return spelling.group_variants(
        spelling.extract_words(documents, rules.min_length), rules
    )
