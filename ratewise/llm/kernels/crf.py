"""A linear-chain conditional random field that tags each word as clean (0) or toxic (1)."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratewise.llm.kernels.arrays import (
    SPACE,
    Folded,
    Words,
    to_binary_array,
    to_bytes_and_offsets,
    dispatch_by_length,
    make_list_array,
    offsets_to_parent_indices,
    make_struct_array,
)
from ratewise.llm.kernels.optimise import minimise, sigmoid

PREFIX_LENGTHS = (3, 4, 5, 6, 7)

# Initial transition log potentials. Rows are the previous state (clean, toxic, start); columns are the tag.
PRIOR_TRANSITIONS = np.array([[0.0, -6.0], [0.0, -6.0], [0.0, -6.0]])
START_STATE = 2

# Initial logistic regression head for document scores: an intercept, then weights for the top marginals.
PRIOR_HEAD = np.array([-4.0, 6.0, 3.0, 3.0])

MAX_LOG_POTENTIAL = 50
NEGLIGIBLE_THRESHOLD = 1e-3
UNIFORM_MESSAGE = np.full(2, 0.5)


def tokenize(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Split texts into lowercase alphanumeric tokens and return them with their start and end code point offsets."""
    return _extract_words(*Folded.of(texts.to_pylist()))


def _extract_words(
    code_points: np.ndarray, source_positions: np.ndarray, offsets: np.ndarray
) -> tuple[Words, np.ndarray, np.ndarray]:
    word_offsets = np.append(0, np.flatnonzero(code_points == SPACE) + 1)
    encoded = to_binary_array(code_points, word_offsets).dictionary_encode()
    vocabulary = pa.array(
        to_bytes_and_offsets(encoded.dictionary)[0]
        .tobytes()
        .decode("utf-32-le")
        .split(" ")[:-1],
        pa.string(),
    )
    words = Words(
        vocabulary, encoded.indices.to_numpy(), np.searchsorted(word_offsets, offsets)
    )
    return (
        words,
        source_positions[word_offsets[:-1]],
        source_positions[word_offsets[1:] - 1],
    )


def token_lists(texts: pa.Array) -> pa.Array:
    words = tokenize(texts)[0]
    return make_list_array(words.distinct.take(words.indices), words.offsets)


def spelling_features(words: pa.Array) -> list[pa.Array]:
    """Return each word and its prefixes, which generalise to inflected forms. A trailing space marks the word's end."""
    terminated = pc.binary_join_element_wise(words, "", " ")
    return [
        terminated,
        *(pc.utf8_slice_codeunits(terminated, 0, length) for length in PREFIX_LENGTHS),
    ]


def spelling_lists(words: pa.Array) -> pa.Array:
    features = spelling_features(words)
    word_major_order = (
        np.arange(len(features) * len(words)).reshape(len(features), -1).T.ravel()
    )
    return make_list_array(
        pa.concat_arrays(features).take(word_major_order),
        np.arange(len(words) + 1) * len(features),
    )


def mark_cues(texts: pa.Array, cues: pa.Array) -> pa.Array:
    """Flag each token of each text with 1 if any of its spelling features is in ``cues``, else 0."""
    words = tokenize(texts)[0]
    is_cue = np.any(
        [
            pc.is_in(feature, cues).to_numpy(False)
            for feature in spelling_features(words.distinct)
        ],
        axis=0,
    )
    return make_list_array(is_cue.astype(np.int32)[words.indices], words.offsets)


def _context_features(words: pa.Array) -> pa.Array:
    """Return the features each word contributes to the next word, the previous word and itself, grouped by type."""
    neighbour_features = [
        pc.binary_join_element_wise(side, words, ":") for side in ("after", "before")
    ]
    return pa.concat_arrays([*neighbour_features, *spelling_features(words)])


def _multiply_adjacent_pairs(
    potentials: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the even- and odd-indexed 2 x 2 potentials of a chain, and the normalised product of each pair."""
    padded = (
        np.concatenate([potentials, np.eye(2)[..., None]], axis=-1)
        if potentials.shape[-1] % 2
        else potentials
    )
    even, odd = padded[..., 0::2], padded[..., 1::2]
    products = np.einsum("ijn,jkn->ikn", even, odd)
    return even, odd, products / products.sum(axis=(0, 1))


def _chain_product(potentials: np.ndarray) -> np.ndarray:
    while potentials.shape[-1] > 1:
        potentials = _multiply_adjacent_pairs(potentials)[2]
    return potentials


def _forward_backward(
    potentials: np.ndarray, before=UNIFORM_MESSAGE, after=UNIFORM_MESSAGE
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the normalised forward and backward messages into each potential, given the boundary messages.

    Adjacent potentials are multiplied pairwise and the half-length chain is solved recursively, so a
    text of n words takes O(log n) vectorised steps rather than one per word.
    """
    n = potentials.shape[-1]
    if n <= 1:
        return before[:, None][:, :n], after[:, None][:, :n]
    even, odd, products = _multiply_adjacent_pairs(potentials)
    forward, backward = np.empty((2, 2, n + n % 2))
    forward[:, 0::2], backward[:, 1::2] = _forward_backward(products, before, after)
    odd_forward = np.einsum("in,ijn->jn", forward[:, 0::2], even)
    even_backward = np.einsum("ijn,jn->in", odd, backward[:, 1::2])
    forward[:, 1::2], backward[:, 0::2] = odd_forward / odd_forward.sum(
        axis=0
    ), even_backward / even_backward.sum(axis=0)
    return forward[:, :n], backward[:, :n]


def _first_word_mask(offsets: np.ndarray) -> np.ndarray:
    is_first = np.zeros(offsets[-1] + 1, bool)
    is_first[offsets] = True
    return is_first[:-1]


def _build_potentials(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Build a 2 x 2 potential per word. A text's first word ignores the previous tag, so texts can share one chain."""
    factors = np.exp(transitions.clip(-MAX_LOG_POTENTIAL, MAX_LOG_POTENTIAL))[..., None]
    potentials = np.where(is_first, factors[START_STATE], factors[:START_STATE])
    potentials[:, 1] *= np.exp(emissions.clip(-MAX_LOG_POTENTIAL, MAX_LOG_POTENTIAL))
    return potentials


def pair_marginals(
    emissions: np.ndarray,
    transitions: np.ndarray,
    is_first: np.ndarray,
    before=UNIFORM_MESSAGE,
    after=UNIFORM_MESSAGE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``P(previous tag, tag)`` for each word, and the word's contribution to its text's log normaliser."""
    potentials = _build_potentials(emissions, transitions, is_first)
    forward, backward = _forward_backward(potentials, before, after)
    potentials *= forward[:, None]
    log_normaliser = np.log(potentials.sum(axis=(0, 1)))
    potentials *= backward
    return potentials / potentials.sum(axis=(0, 1)), log_normaliser


@dataclass(frozen=True)
class Tagger:
    """A CRF model: toxic-tag log odds per feature, tag ``transitions``, and a logistic ``head`` that scores documents."""

    features: pa.Array
    weights: np.ndarray
    transitions: np.ndarray
    head: np.ndarray

    def _feature_ids(self, words: Words) -> np.ndarray:
        ids = pc.index_in(_context_features(words.distinct), self.features).fill_null(
            len(self.features)
        )
        return ids.to_numpy().reshape(3 + len(PREFIX_LENGTHS), -1)

    def _emissions(
        self, words: Words, ids: np.ndarray, is_first: np.ndarray
    ) -> np.ndarray:
        next_word_weights, previous_word_weights, *spelling_weights = np.append(
            self.weights, 0
        )[ids]
        emissions = sum(spelling_weights)[words.indices]
        emissions[1:] += next_word_weights[words.indices[:-1]] * ~is_first[1:]
        emissions[:-1] += previous_word_weights[words.indices[1:]] * ~is_first[1:]
        return emissions

    def marginals(self, words: Words) -> np.ndarray:
        """Return the probability that each word is toxic, conditioned on its whole text."""
        is_first = _first_word_mask(words.offsets)
        emissions = self._emissions(words, self._feature_ids(words), is_first)
        return pair_marginals(emissions, self.transitions, is_first)[0][:, 1].sum(
            axis=0
        )

    def _stretches(self, text: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(emissions, is_first, starts, ends)`` per chunk of a long text, using windows that overlap by two words."""
        max_feature_length = max(
            pc.max(pc.utf8_length(self.features)).as_py() or 0, *PREFIX_LENGTHS
        )
        window = Folded.of([])
        overlap = slice(0)
        n_context = 0
        for chunk, is_last in Folded.pieces(text):
            window = window.continued(overlap, chunk)
            word_offsets = np.append(0, np.flatnonzero(window.codes == SPACE) + 1)
            emit_slice = slice(n_context, len(word_offsets) - 2 + is_last)
            overlap_start = 0
            if emit_slice.start < emit_slice.stop:
                words, starts, ends = _extract_words(
                    window.codes, window.origins, word_offsets[[0, -1]]
                )
                is_first = _first_word_mask(words.offsets)
                emissions = self._emissions(words, self._feature_ids(words), is_first)
                yield emissions[emit_slice], is_first[emit_slice], starts[
                    emit_slice
                ], ends[emit_slice]
                overlap_start = word_offsets[emit_slice.stop - 1]
                n_context = 1
            # Truncate the trailing partial word: characters beyond the longest feature cannot affect a match.
            overlap = slice(overlap_start, word_offsets[-1] + max_feature_length + 1)

    def _tag_long(self, text: pa.Array) -> pa.Array:
        """Tag a long text in two passes: reduce each chunk to one potential, then tag it given its boundary messages."""
        chains = (
            _build_potentials(emissions, self.transitions, is_first)
            for emissions, is_first, *_ in self._stretches(text)
        )
        forward, backward = _forward_backward(
            np.concatenate([np.empty((2, 2, 0)), *map(_chain_product, chains)], axis=-1)
        )
        positions = [np.empty((4, 0), np.int64)]
        marginals = [np.empty(0)]
        n_words = 0
        for (emissions, is_first, starts, ends), *messages in zip(
            self._stretches(text), forward.T, backward.T
        ):
            chunk_marginals = (
                pair_marginals(emissions, self.transitions, is_first, *messages)[0][
                    :, 1
                ]
                .sum(axis=0)
                .round(9)
            )
            candidates = np.union1d(
                np.flatnonzero(chunk_marginals >= 0.5),
                np.argsort(chunk_marginals)[-len(self.head) :],
            )
            positions.append(
                np.stack(
                    [
                        0 * candidates,
                        n_words + candidates,
                        starts[candidates],
                        ends[candidates],
                    ]
                )
            )
            marginals.append(chunk_marginals[candidates])
            n_words += len(chunk_marginals)
        return self._verdicts(
            1, np.concatenate(marginals), *np.concatenate(positions, axis=1)
        )

    def _tag_short(self, texts: pa.Array) -> pa.Array:
        words, starts, ends = tokenize(texts)
        positions = (
            offsets_to_parent_indices(words.offsets),
            np.arange(len(starts)),
            starts,
            ends,
        )
        return self._verdicts(len(texts), self.marginals(words).round(9), *positions)

    def _verdicts(
        self, n_texts: int, marginals: np.ndarray, text_index, word_index, starts, ends
    ) -> pa.Array:
        candidates = np.flatnonzero(marginals > NEGLIGIBLE_THRESHOLD)
        candidates = candidates[
            np.lexsort([-marginals[candidates], text_index[candidates]])
        ]
        rank = np.arange(len(candidates)) - np.searchsorted(
            text_index[candidates], text_index[candidates]
        )
        peaks = np.zeros((n_texts, len(self.head)))
        peaks[text_index[candidates], np.minimum(rank, len(self.head) - 1)] = marginals[
            candidates
        ]
        peaks = peaks[:, :-1]

        toxic = np.flatnonzero(marginals >= 0.5)
        run_starts = np.flatnonzero(
            np.diff(word_index[toxic] + text_index[toxic], prepend=-2) > 1
        )
        spans = make_struct_array(
            start=starts[toxic[run_starts]],
            end=np.maximum.reduceat(ends[toxic], run_starts),
            probability=np.maximum.reduceat(marginals[toxic], run_starts),
        )
        return make_struct_array(
            score=sigmoid(self.head[0] + (peaks * self.head[1:]).sum(axis=1)),
            peaks=make_list_array(
                peaks.ravel(), np.arange(n_texts + 1) * peaks.shape[1]
            ),
            spans=make_list_array(
                spans,
                np.searchsorted(text_index[toxic[run_starts]], np.arange(n_texts + 1)),
            ),
        )

    def tag(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``score``, the top marginals it is based on (``peaks``), and its predicted toxic ``spans``."""
        return dispatch_by_length(texts, self._tag_short, self._tag_long)

    @classmethod
    def fit(
        cls,
        tokens: pa.ListArray,
        tags: np.ndarray,
        weight: np.ndarray,
        penalty: float,
        steps: int,
    ) -> "Tagger":
        """Fit by maximising the L2-regularised log-likelihood of ``tags``, with one sample ``weight`` per sequence."""
        words = Words.of_lists(tokens)
        is_first, weight = (
            _first_word_mask(words.offsets),
            weight[offsets_to_parent_indices(words.offsets)],
        )
        candidates = _context_features(words.distinct).dictionary_encode()
        frequencies = np.resize(np.bincount(words.indices), len(candidates))
        features = candidates.dictionary.filter(
            np.bincount(candidates.indices.to_numpy(), frequencies) > 1
        )
        initial_tagger = cls(
            features, np.zeros(len(features)), PRIOR_TRANSITIONS, PRIOR_HEAD
        )
        ids = initial_tagger._feature_ids(words)
        observed_counts = np.bincount(
            np.where(is_first, START_STATE, np.roll(tags, 1)) * 2 + tags, weight, 6
        ).reshape(3, 2)

        def build_tagger(params: np.ndarray) -> "Tagger":
            return replace(
                initial_tagger,
                weights=params[6:],
                transitions=PRIOR_TRANSITIONS + params[:6].reshape(3, 2),
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            tagger = build_tagger(params)
            emissions = tagger._emissions(words, ids, is_first)
            if (
                max(emissions.max(initial=0), np.abs(tagger.transitions).max())
                > MAX_LOG_POTENTIAL
            ):
                return np.inf, params
            pair_probs, log_normaliser = pair_marginals(
                emissions, tagger.transitions, is_first
            )
            loss = (
                weight @ (log_normaliser - emissions * tags)
                - (observed_counts * tagger.transitions).sum()
            )
            expected_counts = np.vstack(
                [
                    pair_probs @ (weight * ~is_first),
                    pair_probs.sum(axis=0) @ (weight * is_first),
                ]
            )
            error = weight * (pair_probs[:, 1].sum(axis=0) - tags)
            context_errors = [
                np.roll(error * ~is_first, -1),
                np.roll(error, 1) * ~is_first,
                error,
            ]
            word_gradients = np.stack(
                [np.bincount(words.indices, errors) for errors in context_errors]
            )
            feature_gradients = np.bincount(
                ids.ravel(),
                word_gradients.take(range(len(ids)), 0, mode="clip").ravel(),
            )
            gradient = np.append(
                expected_counts - observed_counts, feature_gradients[: len(features)]
            )
            return loss + penalty * params @ params / 2, gradient + penalty * params

        return build_tagger(minimise(objective, np.zeros(6 + len(features)), steps))

    def calibrated(
        self, peaks: np.ndarray, labels: np.ndarray, penalty: float, steps: int
    ) -> "Tagger":
        """Return a copy with the head refitted to document ``labels`` by logistic regression."""
        inputs = np.column_stack(
            [np.ones(len(labels)), peaks.reshape(len(labels), len(self.head) - 1)]
        )

        def objective(delta: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = inputs @ (self.head + delta)
            loss = (
                np.logaddexp(0, log_odds).sum()
                - log_odds @ labels
                + penalty * delta @ delta / 2
            )
            return loss, (sigmoid(log_odds) - labels) @ inputs + penalty * delta

        return replace(
            self, head=self.head + minimise(objective, np.zeros(len(self.head)), steps)
        )
