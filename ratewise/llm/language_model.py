"""Document probabilities under a unigram subword model, marginalized over all segmentations.

Texts are split into words, with A to Z lowercased. The model samples pieces independently from an
existing vocabulary until it samples the end-of-text token. The vocabulary is fixed. Its scores
initialize the weights, and expectation maximization (EM) fits them to the word counts of a corpus.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ratewise.functions import alias_columns
from ratewise.llm.columns import apply_text_kernel, sanitize_text, unpack_record
from ratewise.llm.kernels import word_counts
from ratewise.llm.kernels.lattice import Lattice
from ratewise.operators.joins import lookup
from ratewise.runtime import materialize

END_OF_TEXT = ""
WORD_START = "▁"
WORD_LOOKUP_TYPE = "n_words bigint, log_counts double, rare array<string>"

# Together, these limits cap the broadcast table of frequent words at about 23 MB.
MAX_FREQUENT_WORDS = 1 << 19
FREQUENT_WORD_BYTES = 32

# Prior probability that a text ends after any given piece.
END_OF_TEXT_PRIOR = 1e-3


@dataclass(frozen=True)
class WordCounts:
    """Corpus word counts. ``table`` has columns ``(word, n)`` and counts ``END_OF_TEXT`` once per text.

    ``frequent_from`` is the minimum count of a frequent word, chosen to cap the number of such words.
    """

    table: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    frequent_from: int

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        text: str = "text",
        max_frequent: int = MAX_FREQUENT_WORDS,
    ) -> "WordCounts":
        """Count the words in all rows, including duplicates. A null text adds only the end-of-text token."""
        texts = documents.select(sanitize_text(text).alias("text"))
        partial_counts = texts.mapInArrow(
            word_counts.count_words, "word string, n bigint"
        )
        table = materialize(
            partial_counts.groupBy("word").agg(*alias_columns(n="sum(n)"))
        )
        end_of_text_count = F.sum(
            F.when(F.col("word") == END_OF_TEXT, F.col("n")).otherwise(0)
        )
        aggregations = alias_columns(
            least="min(n)", words="count(*)", tokens="sum(n)", texts=end_of_text_count
        )
        buckets = sorted(
            table.groupBy(F.floor(4 * F.log2("n"))).agg(*aggregations).collect(),
            reverse=True,
        )
        n_texts, n_tokens, n_distinct = (
            sum(bucket[name] for bucket in buckets)
            for name in ("texts", "tokens", "words")
        )
        cutoffs = [
            bucket.least
            for bucket, n in zip(
                buckets, accumulate(bucket.words for bucket in buckets)
            )
            if n <= max_frequent
        ]
        return cls(
            table, n_texts, n_tokens, n_distinct, min(cutoffs, default=n_tokens + 1)
        )

    def score(
        self, documents: DataFrame, keep_columns: list[str], text: str = "text"
    ) -> DataFrame:
        """Return ``keep_columns`` plus ``n_tokens``, ``n_known`` and ``base_score`` for every row.

        ``base_score`` is the word-level log10 probability with add-one smoothing, a baseline for subword
        scores. Frequent words (the hot keys) use a broadcast lookup; all other words use a join.
        Rows need no id and may be duplicated. A null or empty text counts as one end-of-text token, and long
        texts are not truncated. Empty input gives empty output. Other columns are ignored, regardless of name.
        """
        is_frequent = (F.col("n") >= self.frequent_from) & (
            F.octet_length("word") <= FREQUENT_WORD_BYTES
        )
        frequent_words = documents.sparkSession.sparkContext.broadcast(
            self.table.filter(is_frequent).toArrow()
        )

        def lookup_batch(texts: pa.Array) -> pa.Array:
            return word_counts.lookup_frequent_words(texts, frequent_words.value)

        lookup_result = apply_text_kernel(
            lookup_batch, WORD_LOOKUP_TYPE, text, word_counts.TEXT_BATCH_BYTES
        )
        indexed = documents.select(
            *alias_columns(
                record=F.struct(*keep_columns),
                found=lookup_result,
                row=F.monotonically_increasing_id(),
            )
        )
        rows = materialize(indexed).select("record", "row", "found.*")
        matched_words = lookup(
            rows.select("row", F.explode("rare").alias("word")),
            self.table,
            "word",
            "inner",
        )
        rare_stats = matched_words.groupBy("row").agg(
            *alias_columns(n_rare_known="count(*)", rare_log_counts="sum(log10(n + 1))")
        )
        joined = (
            rows.withColumn("rare", F.size("rare"))
            .join(rare_stats, "row", "left")
            .fillna(0, rare_stats.columns)
        )

        n_tokens = F.col("n_words") + 1
        log_counts = (
            F.col("log_counts")
            + F.col("rare_log_counts")
            + math.log10(self.n_texts + 1)
        )
        return unpack_record(
            joined,
            "record",
            n_tokens=n_tokens,
            n_known=F.expr("n_words - rare + n_rare_known") + int(self.n_texts > 0),
            base_score=log_counts
            - n_tokens * math.log10(self.n_tokens + self.n_distinct + 1),
        )


def read_vocabulary(model_file: str) -> dict[bytes, float]:
    """Load probabilities for the SentencePiece pieces that can occur within a word, plus all single bytes.

    Unigram models store log probabilities as scores. BPE models store ranks, which are converted using Zipf's law.
    """
    processor = SentencePieceProcessor(model_file=model_file)
    special_token_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_token_checks)
    ]
    scores = np.array(processor.get_score(piece_ids))
    scores_are_ranks = np.array_equal(scores, np.rint(scores))
    weights = (
        1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
        if scores_are_ranks
        else np.exp(scores)
    )
    pieces = {bytes([byte]): weights.min() for byte in range(256)}
    for piece, weight in zip(processor.id_to_piece(piece_ids), weights):
        if WORD_START not in piece[1:]:
            pieces[piece.replace(WORD_START, " ").encode()] = weight
    total = sum(pieces.values())
    return {piece: weight / total for piece, weight in pieces.items()}


@dataclass(frozen=True)
class SubwordModel:
    """Unigram model with a natural log probability for each ``lattice`` piece, followed by one for end-of-text."""

    lattice: Lattice
    log_weights: np.ndarray

    @classmethod
    def of(cls, vocabulary: dict[bytes, float]) -> "SubwordModel":
        """Initialize a model from the vocabulary's probabilities."""
        weights = np.append(
            np.array(list(vocabulary.values())) * (1 - END_OF_TEXT_PRIOR),
            END_OF_TEXT_PRIOR,
        )
        return cls(Lattice(list(vocabulary)), np.log(weights))

    def adapted_to(
        self, counts: WordCounts, passes: int = 3, prior_pieces: float = 10_000
    ) -> "SubwordModel":
        """Fit the weights to all distinct words by EM, with the current weights as ``prior_pieces`` pseudocounts.

        Each pass scans the word counts once and collects one value per piece. An empty corpus changes nothing.
        """
        log_weights = self.log_weights
        for _ in range(passes):
            count_pieces = partial(self.lattice.count_pieces, log_weights=log_weights)
            partial_counts = counts.table.filter(
                F.col("word") != END_OF_TEXT
            ).mapInArrow(count_pieces, "piece bigint, n double")
            piece_ids, piece_counts = (
                column.to_numpy()
                for column in partial_counts.groupBy("piece").sum("n").toArrow().columns
            )
            expected_counts = prior_pieces * np.exp(self.log_weights)
            expected_counts[piece_ids] += piece_counts
            expected_counts[-1] += counts.n_texts
            log_weights = np.log(expected_counts / expected_counts.sum())
        return SubwordModel(self.lattice, log_weights)

    def log10_probability(self, text: Column | str = "text") -> Column:
        """Return the log10 probability of the full text and end-of-text token, marginalized over all segmentations.

        The result is finite for any characters and any length, and needs no shuffle. A null, empty or blank
        text gets the end-of-text probability. Identical texts score the same, regardless of other columns.
        """
        log_marginals = partial(
            self.lattice.text_log_marginals, log_weights=self.log_weights
        )
        words_log_prob = apply_text_kernel(
            log_marginals, "double", text, word_counts.TEXT_BATCH_BYTES
        )
        return (words_log_prob + float(self.log_weights[-1])) / math.log(10)
