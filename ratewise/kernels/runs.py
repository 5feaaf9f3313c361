"""Compute one block's prediction errors for models that use different row subsets; see ``operators.experiments``."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ratewise.kernels.packing import coalesce_batches

# `roles` is a bitmask with two bits per run: whether the row is used for training, and whether it is scored.
FITTED, SCORED, BITS_PER_RUN = 1, 2, 2
MAX_RUNS = 63 // BITS_PER_RUN

GROUP_SUMS = ("n_fit", "total_fit", "n", "n_cold", "total", "sse")


def _factorize(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each row's index into them."""
    encoded = column.dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


class RunEvaluator(NamedTuple):
    """Evaluate multiple runs in one pass, given each run's mean rating in ``means``.

    Input rows have ``user_id``, ``genres``, ``rating``, ``roles`` and ``b_i<run>``, which is NaN for unseen items.
    """

    means: Sequence[float]
    penalty: float
    known_only: bool

    def _errors(
        self, rows: pa.RecordBatch, run: int, role: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return indices of rows with ``role``, their residuals after mean and item effect, and an unseen-item mask."""
        indices = np.flatnonzero(
            rows["roles"].to_numpy() & (role << BITS_PER_RUN * run) != 0
        )
        rating, effect = (
            rows[name].to_numpy()[indices] for name in ("rating", f"b_i{run}")
        )
        unseen = np.isnan(effect)
        return indices, rating - self.means[run] - np.where(unseen, 0, effect), unseen

    def user_sums(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial ``(user_id, run, n, total)`` aggregates of the residuals used to fit user effects."""
        for rows in batches:
            ids, user = _factorize(rows["user_id"])
            for run in range(len(self.means)):
                train_idx, residuals, _ = self._errors(rows, run, FITTED)
                sums = (
                    np.bincount(user[train_idx], weights, len(ids)).astype(np.float64)
                    for weights in (None, residuals)
                )
                yield pa.record_batch(
                    [ids, np.full(len(ids), run, np.int32), *sums],
                    ["user_id", "run", "n", "total"],
                )

    def group_sums(
        self,
        batches: Iterable[pa.RecordBatch],
        hot: Mapping[tuple[int, int], Sequence[float]],
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial ``GROUP_SUMS`` per ``genres`` and ``run``.

        ``hot`` holds the ``user_sums`` of users whose rows span multiple batches.
        """
        for sums in coalesce_batches(
            sums for rows in batches for sums in self._group_sums(rows, hot)
        ):
            grouped = pa.table(sums).group_by(["genres", "run"], use_threads=False)
            grouped = grouped.aggregate([(name, "sum") for name in GROUP_SUMS])
            yield from grouped.rename_columns(
                [name.removesuffix("_sum") for name in grouped.column_names]
            ).to_batches()

    def _group_sums(
        self, rows: pa.RecordBatch, hot: Mapping
    ) -> Iterator[pa.RecordBatch]:
        (ids, user), (genres, genre) = _factorize(rows["user_id"]), _factorize(
            rows["genres"]
        )
        hot_users = np.flatnonzero(
            np.isin(ids, np.array([key for key, _ in hot], np.int64))
        )
        for run in range(len(self.means)):
            train_idx, residuals, _ = self._errors(rows, run, FITTED)
            n, total = (
                np.bincount(user[train_idx], weights, len(ids)).astype(np.float64)
                for weights in (None, residuals)
            )
            for idx in hot_users:
                n[idx], total[idx] = hot[ids[idx], run]
            effects = total / (np.maximum(n, 1) + self.penalty)
            test_idx, errors, is_cold = self._errors(rows, run, SCORED)
            is_cold |= n[user[test_idx]] == 0
            if self.known_only:
                test_idx, errors, is_cold = (
                    test_idx[~is_cold],
                    errors[~is_cold],
                    is_cold[~is_cold],
                )
            errors -= effects[user[test_idx]]
            sums = [
                np.bincount(genre[train_idx], weights, len(genres))
                for weights in (None, residuals - effects[user[train_idx]])
            ]
            sums += [
                np.bincount(genre[test_idx], weights, len(genres))
                for weights in (None, is_cold, errors, errors * errors)
            ]
            keys = {"genres": genres, "run": np.full(len(genres), run, np.int32)}
            yield pa.record_batch(
                keys | dict(zip(GROUP_SUMS, np.array(sums, np.float64)))
            )
