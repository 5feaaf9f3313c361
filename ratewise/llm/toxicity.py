"""Detect toxic spans and score documents with a linear-chain conditional random field (CRF).

The CRF is trained on word-level tags. When only document-level labels are available, the tags are derived
first: a word in a toxic document is tagged toxic if it or its prefix is a cue, meaning it is far more
frequent in toxic documents than in clean ones. Scoring reads only the text and requires no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.numeric import hashed_uniform
from ratewise.llm.columns import (
    let,
    apply_text_kernel,
    sanitize_text,
    with_struct_fields,
)
from ratewise.llm.kernels import crf
from ratewise.llm.sampling import take_lowest_draws
from ratewise.operators.joins import lookup
from ratewise.runtime import materialize, scratch_scope, union_all

TAGGED_TYPE = "score double, peaks array<double>, spans array<struct<start: bigint, end: bigint, probability: double>>"
BATCH_BYTES = 1 << 20
DEFAULT_THRESHOLD = 0.7
TRAINING_CHUNK_CHARS = 1 << 17


@dataclass(frozen=True)
class ToxicitySettings:
    """Sampling limits and training hyperparameters.

    Training uses a seeded sample of at most ``max_documents`` untruncated documents per label. These are
    split into runs of ``run_words`` words, and the CRF is fitted on at most ``max_runs`` runs with a cue or
    toxic tag and at most as many without. A cue must be more than ``cue_ratio`` times as frequent in toxic
    documents, with a log-likelihood ratio of at least ``cue_evidence``. All qualifying cues are used; the
    sample size bounds their number.
    """

    max_documents: int = 8000
    run_words: int = 12
    max_runs: int = 15_000
    cue_ratio: float = 4.0
    cue_evidence: float = 6.0
    penalty: float = 1.0
    steps: int = 60
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    tagger: crf.Tagger

    def tagged(self, text: Column | str = "text") -> Column:
        return apply_text_kernel(self.tagger.tag, TAGGED_TYPE, text, BATCH_BYTES)

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``score`` from 0 to 1 and the toxic ``spans`` as ``[start, end)`` code point offsets.

        The score is based on the three highest word marginals in the text, so a long text neither dilutes
        a toxic span nor accumulates weak signals. Text is tagged in bounded windows, with the same result as
        a single chain. Null or empty texts get the minimum score and no spans. Identical texts get identical
        scores, and empty input gives empty output. Other columns pass through, including nulls, unless an
        output column has the same name.
        """
        return with_struct_fields(
            documents, let(self.tagged(text), lambda result: result.dropFields("peaks"))
        )

    def drop_toxic(
        self,
        documents: DataFrame,
        threshold: float = DEFAULT_THRESHOLD,
        text: str = "text",
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        return documents.filter(self.tagged(text).score < threshold)


def _get_column_array(table: pa.Table, name: str) -> pa.Array:
    return table[name].combine_chunks()


def fit_tagger(
    sequences: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the CRF on ``tokens`` (arrays of lowercase words) and ``tags`` (arrays of 0 and 1).

    An optional ``cues`` array flags additional words whose runs are sampled in the same stratum as toxic ones.
    Rows with null arrays or mismatched lengths are dropped, and null tags count as 0. Empty input gives
    a model that flags nothing as toxic.
    """
    flag_column = "cues" if "cues" in sequences.columns else "tags"
    run_length = F.lit(settings.run_words)
    run_columns = {
        "tokens": F.transform(
            F.slice("tokens", "start", run_length),
            lambda token: F.coalesce(token, F.lit("")),
        ),
        "tags": F.transform(
            F.slice("tags", "start", run_length),
            lambda tag: tag.eqNullSafe(1).cast("int"),
        ),
        "marked": F.exists(
            F.slice(flag_column, "start", run_length), lambda flag: flag.eqNullSafe(1)
        ),
    }
    valid_sequences = sequences.filter("size(tokens) = size(tags) AND size(tokens) > 0")
    run_starts = F.explode(F.sequence(F.lit(1), F.size("tokens"), run_length))
    run_counts = (
        valid_sequences.withColumn("start", run_starts)
        .select(*alias_columns(**run_columns))
        .groupBy(*run_columns)
        .count()
    )
    runs = materialize(
        run_counts.withColumn(
            "draw", hashed_uniform(F.lit(settings.seed), "tokens", "tags")
        )
    )

    stratum_sizes = {True: 0, False: 0} | dict(runs.groupBy("marked").count().collect())
    sample = union_all(
        take_lowest_draws(
            runs.filter(F.col("marked") == is_marked), settings.max_runs, n_runs
        ).withColumn("weight", F.col("count") * max(n_runs / settings.max_runs, 1.0))
        for is_marked, n_runs in stratum_sizes.items()
    ).toArrow()
    tags = _get_column_array(sample, "tags").flatten().to_numpy()
    weights = sample["weight"].to_numpy()
    return ToxicityModel(
        crf.Tagger.fit(
            _get_column_array(sample, "tokens"),
            tags,
            weights,
            settings.penalty,
            settings.steps,
        )
    )


def find_cues(
    labelled: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> list[str]:
    """Return the space-terminated words and the prefixes that predict ``toxic`` in rows of ``tokens``.

    Occurrences are deduplicated by their neighbouring words, so copied passages do not create cues. A prefix
    must also be predictive on words not covered by a longer cue, to avoid tagging harmless words that share it.
    """
    occurrences = labelled.selectExpr(
        "toxic",
        "xxhash64(tokens) AS document",
        "transform(tokens, (word, at) -> named_struct("
        "'word', word, 'neighbours', hash(get(tokens, at - 1), get(tokens, at + 1)))) AS uses",
    ).select("toxic", "document", F.inline("uses"))
    contexts = occurrences.groupBy("word", "neighbours", "toxic").agg(
        *alias_columns(document="min(if(toxic, document, NULL))")
    )
    label_counts = alias_columns(
        n_toxic="count_if(toxic)", n_clean="count_if(NOT toxic)"
    )
    word_stats = materialize(
        contexts.groupBy("word").agg(
            *label_counts, *alias_columns(one="min(document)", other="max(document)")
        )
    )
    total_toxic, total_clean = word_stats.agg(
        F.sum("n_toxic"), F.sum("n_clean")
    ).first()
    if not total_toxic or not total_clean:
        return []

    spellings = F.array_distinct(
        apply_text_kernel(crf.spelling_lists, "array<string>", "word", BATCH_BYTES)
    )
    aggregations = alias_columns(
        n_toxic="sum(n_toxic)",
        n_clean="sum(n_clean)",
        in_several="min(one) < max(other)",
    )
    word_cues = materialize(word_stats.withColumn("cue", spellings)).withColumn(
        "cue", F.explode("cue")
    )
    candidates = word_cues.groupBy("cue").agg(*aggregations)
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    toxic_rate = n_toxic / (n_toxic + n_clean)
    threshold = (
        settings.cue_ratio
        * total_toxic
        / (settings.cue_ratio * total_toxic + total_clean)
    )
    log_likelihood_ratio = n_toxic * F.log(toxic_rate / threshold) + F.coalesce(
        n_clean * F.log((1 - toxic_rate) / (1 - threshold)), F.lit(0)
    )
    significant_cues = candidates.filter(
        F.col("in_several")
        & (toxic_rate > threshold)
        & (log_likelihood_ratio >= settings.cue_evidence)
    )
    matched_words = lookup(
        word_cues, materialize(significant_cues.select("cue")), "cue", "left_semi"
    )
    longest_cue_per_word = matched_words.groupBy(*word_stats.columns).agg(
        *alias_columns(cue="max(cue)")
    )
    selected_cues = (
        longest_cue_per_word.groupBy("cue")
        .agg(*aggregations)
        .filter(toxic_rate > threshold)
    )
    return sorted(row.cue for row in selected_cues.collect())


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Return a stratified ``(text, toxic)`` sample. Sampling is done on keys, so only sampled texts are shuffled."""
    valid_labels = labels.select("doc_id", *alias_columns(toxic="int(toxic)")).filter(
        "toxic IN (0, 1)"
    )
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(*alias_columns(toxic="max(toxic) = 1"))
    )
    keyed = documents.select(
        "doc_id", "text", *alias_columns(text_hash="xxhash64(text)")
    )
    labelled = lookup(materialize(keyed.drop("text")), doc_labels, "doc_id", "inner")
    deduplicated = materialize(
        labelled.groupBy("text_hash").agg(*alias_columns(toxic="max(toxic)"))
    )
    stratum_sizes = {True: 0, False: 0} | dict(
        deduplicated.groupBy("toxic").count().collect()
    )
    candidates = deduplicated.withColumn(
        "draw", hashed_uniform(F.lit(settings.seed), "text_hash")
    )
    sampled_keys = union_all(
        take_lowest_draws(
            candidates.filter(F.col("toxic") == is_toxic), settings.max_documents, n
        )
        for is_toxic, n in stratum_sizes.items()
    )
    return materialize(
        keyed.join(F.broadcast(sampled_keys), "text_hash")
        .select("text", "toxic")
        .distinct()
    )


def _tokenize_sample(sample: DataFrame) -> DataFrame:
    """Return ``(text, toxic, tokens)``, splitting long texts into chunks at nearby whitespace where possible."""
    chunks = F.regexp_extract_all(
        sanitize_text(), F.lit(rf"(?s).{{1,{TRAINING_CHUNK_CHARS}}}+\S{{0,1000}}+"), 0
    )
    chunked = sample.select(F.explode(chunks).alias("text"), "toxic")
    return materialize(
        chunked.withColumn(
            "tokens",
            apply_text_kernel(crf.token_lists, "array<string>", "text", BATCH_BYTES),
        )
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a model on the ``documents`` ``(doc_id, text)`` that have ``labels`` ``(doc_id, toxic)``.

    Null ids, labels other than 0 and 1, and labels without a matching document are ignored. Identical texts
    are deduplicated, and conflicting labels resolve to toxic. Unless both classes are present, the model
    flags nothing as toxic. Other columns are ignored.
    """
    with scratch_scope(documents.sparkSession):
        sample = _sample_labelled_documents(documents, labels, settings)
        chunks = _tokenize_sample(sample)
        mark_cues = partial(
            crf.mark_cues, cues=pa.array(find_cues(chunks, settings), pa.string())
        )
        with_cues = with_struct_fields(
            chunks,
            F.struct(
                apply_text_kernel(mark_cues, "array<int>", "text", BATCH_BYTES).alias(
                    "cues"
                )
            ),
        )
        model = fit_tagger(
            with_cues.withColumn(
                "tags", F.expr("transform(cues, cue -> cue * int(toxic))")
            ),
            settings,
        )
        scored = sample.select(
            *alias_columns(peaks=model.tagged().peaks, toxic="double(toxic)")
        ).toArrow()
    peaks = _get_column_array(scored, "peaks").flatten().to_numpy()
    targets = scored["toxic"].to_numpy()
    return ToxicityModel(
        model.tagger.calibrated(peaks, targets, settings.penalty, settings.steps)
    )
