"""Compute one partition's prediction errors for every fold and grid point; see ``operators.sweep``."""

from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Number of rows processed at a time, and number of per-genres sums buffered before flushing.
ROWS_PER_CHUNK = 1 << 14
SUMS_PER_BATCH = 1 << 23


class _Rows(NamedTuple):
    """Mean-centered ratings ``e0``, with each item's rating count ``n`` and residual sum ``s``."""

    e0: np.ndarray
    n: np.ndarray
    s: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, chosen: np.ndarray, fold: int, mu: float) -> "_Rows":
        rating, n, total = (
            rows[name].to_numpy()[chosen]
            for name in ("rating", f"n{fold}", f"total{fold}")
        )
        return cls(rating - mu, n.astype(np.float64), total - n * mu)

    def e1(self, penalty: float) -> np.ndarray:
        return self.e0 - self.s / (self.n + penalty)


def _chunk_by_user(
    batches: Iterable[pa.RecordBatch], hot: Container[int]
) -> Iterator[pa.Table]:
    """Split rows sorted by user into chunks on user boundaries. Only ``hot`` users may span chunks."""
    buffered, n_rows = [], 0
    slices = (
        rows[start : start + ROWS_PER_CHUNK]
        for rows in batches
        for start in range(0, len(rows), ROWS_PER_CHUNK)
    )
    for batch in slices:
        user_ids = batch["user_id"].to_numpy(zero_copy_only=False)
        n_rows = n_rows + len(batch)
        split_idx = (
            len(batch)
            if user_ids[-1] in hot
            else int(np.searchsorted(user_ids, user_ids[-1]))
        )
        if n_rows >= ROWS_PER_CHUNK and split_idx:
            yield pa.Table.from_batches([*buffered, batch[:split_idx]]).combine_chunks()
            buffered, batch, n_rows = [], batch[split_idx:], len(batch) - split_idx
        buffered.append(batch)
    if n_rows:
        yield pa.Table.from_batches(buffered).combine_chunks()


def _to_padded_list_array(matrix: np.ndarray, n_rows: int) -> pa.Array:
    """Convert ``matrix`` to an array with one list per row, padded with nulls to ``n_rows``."""
    lists = pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
    return pa.concat_arrays([lists, pa.nulls(n_rows - len(lists), lists.type)])


class _FoldSums:
    """Accumulator for one fold: per-genres ``counts`` and ``totals`` of ``e2``, for test rows then training rows."""

    def __init__(self, n_points: int):
        self.squares = np.zeros((3, n_points))
        self.counts = np.zeros((2, 0), np.int64)
        self.totals = np.zeros((2, n_points, 0))

    def make_room(self, n_genres: int) -> None:
        if n_genres > self.counts.shape[1]:
            padding = (0, n_genres * 5 // 4 - self.counts.shape[1])
            self.counts = np.pad(self.counts, ((0, 0), padding))
            self.totals = np.pad(self.totals, ((0, 0), (0, 0), padding))

    def as_rows(
        self, fold: int, genres: Sequence[str | float | None]
    ) -> pa.RecordBatch:
        size = len(genres)
        return pa.record_batch(
            {
                "fold": np.full(size, fold, np.int32),
                "genres": pa.array(genres).cast(pa.string()),
            }
            | dict(zip(("n", "train_n"), self.counts[:, :size]))
            | {
                name: _to_padded_list_array(sums.T[:size], size)
                for name, sums in zip(("total", "train_total"), self.totals)
            }
            | {
                f"sse{depth}": _to_padded_list_array(sums[None], size)
                for depth, sums in enumerate(self.squares)
            }
        )


class PenaltyGridSearch(NamedTuple):
    """Cross-validated grid search over item and user regularization penalties.

    ``means`` holds the mean of each fold that has training rows, and ``points`` holds the (item, user) penalties.
    Input rows have ``user_id``, ``genres``, ``rating``, ``own_fold``, and the item's ``n<fold>`` and ``total<fold>``.
    """

    means: Mapping[int, float]
    points: Sequence[tuple[float, float]]
    depth: int

    def user_sums(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial ``(user_id, fold, sums)`` over training rows: the count, then the ``e1`` sum per grid point."""
        for rows in batches:
            for fold, mu in self.means.items():
                train_idx = np.flatnonzero(rows["own_fold"].to_numpy() != fold)
                users = rows["user_id"].take(train_idx).dictionary_encode()
                user, train = users.indices.to_numpy().astype(np.intp), _Rows.of(
                    rows, train_idx, fold, mu
                )
                sums = [
                    np.bincount(user),
                    *(np.bincount(user, train.e1(lam)) for lam, _ in self.points),
                ]
                sums_array = _to_padded_list_array(
                    np.array(sums, np.float64).T, len(users.dictionary)
                )
                folds = np.full(len(sums_array), fold, np.int32)
                yield pa.record_batch(
                    {"user_id": users.dictionary, "fold": folds, "sums": sums_array}
                )

    def error_sums(
        self,
        batches: Iterable[pa.RecordBatch],
        hot: Mapping[int, Mapping[int, Sequence[float]]],
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial error sums per fold and genres, as lists indexed by grid point.

        The first row of each fold holds the sums of squared errors across all genres. For depth 2 and above,
        the input must be sorted by user. ``hot`` holds the ``user_sums`` of users that span partitions.
        """
        chunks = (
            _chunk_by_user(batches, hot)
            if self.depth > 1
            else (pa.table(batch) for batch in batches)
        )
        genre_index, sums = {}, {}
        for rows in chunks:
            users, genres = (
                rows[name].combine_chunks().dictionary_encode("encode")
                for name in ("user_id", "genres")
            )
            codes = [
                genre_index.setdefault(name, len(genre_index))
                for name in genres.dictionary.to_pylist()
            ]
            user = users.indices.to_numpy().astype(np.intp)
            genre = np.array(codes, np.intp)[genres.indices.to_numpy()]
            chunk_hot_sums = {
                idx: hot[key]
                for idx, key in enumerate(users.dictionary.to_pylist())
                if key in hot
            }
            for fold in self.means:
                sums.setdefault(fold, _FoldSums(len(self.points))).make_room(
                    len(genre_index)
                )
                fold_hot_sums = {
                    idx: by_fold[fold]
                    for idx, by_fold in chunk_hot_sums.items()
                    if fold in by_fold
                }
                self._add(sums[fold], rows, fold, user, genre, fold_hot_sums)
            if (
                sum(fold_sums.totals.size for fold_sums in sums.values())
                >= SUMS_PER_BATCH
            ):
                yield from (
                    fold_sums.as_rows(fold, list(genre_index))
                    for fold, fold_sums in sums.items()
                )
                genre_index, sums = {}, {}
        yield from (
            fold_sums.as_rows(fold, list(genre_index))
            for fold, fold_sums in sums.items()
        )

    def _add(
        self,
        sums: _FoldSums,
        rows: pa.Table,
        fold: int,
        user: np.ndarray,
        genre: np.ndarray,
        hot: dict,
    ) -> None:
        is_test = rows["own_fold"].to_numpy() == fold
        n_genres = sums.counts.shape[1]
        hot_users = np.array(list(hot), np.intp)
        hot_sums = np.reshape(list(hot.values()), (-1, len(self.points) + 1))
        n_rated = np.bincount(user, ~is_test)
        n_rated[hot_users] = hot_sums[:, 0]
        scored = (
            is_test
            & (rows[f"n{fold}"].to_numpy() > 0)
            & ((n_rated[user] > 0) | (self.depth == 1))
        )
        test, train = (
            _Rows.of(rows, mask, fold, self.means[fold]) for mask in (scored, ~is_test)
        )
        test_user = user[scored]
        train_user = user[~is_test]
        test_genre = genre[scored]
        train_genre = genre[~is_test]
        sums.counts += [
            np.bincount(codes, minlength=n_genres)
            for codes in (test_genre, train_genre)
        ]
        sums.squares[0] += np.square(test.e0).sum()
        n_rated = np.maximum(n_rated, 1)
        for point, (lam_item, lam_user) in enumerate(self.points):
            errors = test.e1(lam_item)
            sums.squares[1, point] += np.square(errors).sum()
            if self.depth == 1:
                continue
            train_residuals = train.e1(lam_item)
            effects = np.bincount(train_user, train_residuals, len(n_rated)).astype(
                np.float64, copy=False
            )
            effects[hot_users] = hot_sums[:, point + 1]
            effects /= n_rated + lam_user
            errors -= effects[test_user]
            sums.squares[2, point] += np.square(errors).sum()
            if self.depth == 3:
                sums.totals[0, point] += np.bincount(test_genre, errors, n_genres)
                sums.totals[1, point] += np.bincount(
                    train_genre, train_residuals - effects[train_user], n_genres
                )
