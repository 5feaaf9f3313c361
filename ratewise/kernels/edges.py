"""Message-passing kernels that operate on one edge block; see ``operators.propagation``.

Each block indexes its source vertices by partition, then by id. Sender and receiver both know this
ordering, so messages carry only values and no ids.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from ratewise.kernels.packing import pack, unpack

# Number of edges processed at a time.
EDGES_PER_CHUNK = 1 << 16

EDGE_COLUMNS = {"source": np.int64, "target": np.int64, "n": np.int64, "s": np.float64}
CHUNK_COLUMNS = {
    "targets": np.int64,
    "sizes": np.int32,
    "sources": np.int32,
    "n": np.int64,
    "s": np.float64,
}
ROUTE_TYPE = pa.struct({"part": pa.int32(), "n_ids": pa.int64(), "gaps": pa.binary()})
CONVERGENCE_METRICS = ("energy", "squares", "largest")

# Parameters of an id hash that both NumPy and SQL can compute without overflow.
MODULUS, MULTIPLIER = (1 << 31) - 1, 1_327_217_885

# Takes the edges' `n`, `s` and source values (one row per value column), and yields the arrays to sum.
TermsFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], Iterator[np.ndarray]]


def _group_indices_by_value(values: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(values.astype(np.min_scalar_type(values.max())), kind="stable")
    return np.split(order, np.flatnonzero(np.diff(values[order])) + 1)


def _unique_ids(ids: np.ndarray) -> np.ndarray:
    ids = np.sort(ids)
    return ids[np.r_[True, ids[1:] != ids[:-1]]]


def pack_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Group edges by ``piece`` into rows of ``piece``, ``n_edges`` and the packed ``EDGE_COLUMNS``."""
    piece_ids = edges["piece"].to_numpy()
    columns = {name: edges[name].to_numpy() for name in EDGE_COLUMNS}
    packed_rows = [
        {"piece": piece_ids[rows[0]], "n_edges": len(rows)}
        | {
            name: pack(columns[name][rows], dtype)
            for name, dtype in EDGE_COLUMNS.items()
        }
        for rows in _group_indices_by_value(piece_ids)
    ]
    return pa.RecordBatch.from_pylist(packed_rows)


def build_edge_chunks(packed_edges: pa.Table, n_partitions: int) -> pa.Table:
    """Split a block's edges into chunks on target boundaries, unpacking one ``piece`` at a time.

    The first chunk holds the block's routing table in ``routes``.
    """
    pieces = _group_indices_by_value(packed_edges["piece"].to_numpy())
    n_edges = packed_edges["n_edges"].to_numpy()

    def unpack_column(name: str, piece: np.ndarray) -> np.ndarray:
        return unpack(
            (packed_edges[name][row] for row in piece.tolist()),
            n_edges[piece],
            EDGE_COLUMNS[name],
        )

    ids = _unique_ids(
        np.concatenate(
            [_unique_ids(unpack_column("source", piece)) for piece in pieces]
        )
    )
    partition_ids = (ids % MODULUS * MULTIPLIER % MODULUS % n_partitions).astype(
        np.int32
    )
    partitions = _group_indices_by_value(partition_ids)
    local_idx = np.empty(len(ids), np.int32)
    local_idx[np.concatenate(partitions)] = np.arange(len(ids))
    routes = [
        {
            "part": partition_ids[rows[0]],
            "n_ids": len(rows),
            "gaps": pack(np.diff(ids[rows], prepend=0), np.int64),
        }
        for rows in partitions
    ]

    block = np.int32(packed_edges["block"][0].as_py())
    chunks = []
    for piece in pieces:
        source, target, n, s = (unpack_column(name, piece) for name in EDGE_COLUMNS)
        source_ids, source = np.unique(source, return_inverse=True)
        source = local_idx[np.searchsorted(ids, source_ids)][source]
        order = np.argsort(target)
        sorted_targets = target[order]
        for rows in np.split(
            order,
            np.unique(
                np.searchsorted(sorted_targets, sorted_targets[::EDGES_PER_CHUNK])
            )[1:],
        ):
            columns = (
                *np.unique(target[rows], return_counts=True),
                source[rows],
                n[rows],
                s[rows],
            )
            chunks.append(
                {"block": block, "n_targets": len(columns[0])}
                | {
                    name: pack(values, dtype)
                    for (name, dtype), values in zip(CHUNK_COLUMNS.items(), columns)
                }
            )
    routes_array = pa.array([routes, *[[]] * (len(chunks) - 1)], pa.list_(ROUTE_TYPE))
    return pa.Table.from_pylist(chunks).add_column(2, "routes", routes_array)


def _unpack_chunks(chunks: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the unpacked ``CHUNK_COLUMNS`` of each chunk."""
    for row, n_targets in enumerate(chunks["n_targets"].to_pylist()):
        packed = [([chunks[name][row]], dtype) for name, dtype in CHUNK_COLUMNS.items()]
        targets, sizes = (
            unpack(blobs, [n_targets], dtype) for blobs, dtype in packed[:2]
        )
        yield targets, sizes, *(
            unpack(blobs, [sizes.sum()], dtype) for blobs, dtype in packed[2:]
        )


def _decode_routes(routes: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    for block, n_ids, deltas in zip(
        routes["block"].to_pylist(), routes["n_ids"].to_pylist(), routes["gaps"]
    ):
        yield block, np.cumsum(unpack([deltas], [n_ids], np.int64))


def address(routes: pa.Table, rows: pa.Table) -> pa.Table:
    """Build one ``(block, part, n_ids, values)`` message per route from a partition's ``(part, id, *values)`` rows."""
    _, ids, *columns = (column.to_numpy() for column in rows.columns)
    order = np.argsort(ids)
    ids = ids[order]
    values = np.column_stack(columns).astype(np.float64, copy=False)[order]
    payloads = []
    is_last_occurrence = np.r_[ids[1:] != ids[:-1], True]
    for _, route_ids in _decode_routes(routes):
        positions = np.searchsorted(ids, route_ids)
        if (
            positions[-1] == len(ids)
            or not (is_last_occurrence[positions] & (ids[positions] == route_ids)).all()
        ):
            raise ValueError("Every source needs exactly one row of values.")
        payloads.append(values.take(positions, axis=0).tobytes())
    messages = routes.select(["block", "part", "n_ids"]).append_column(
        "values", pa.array(payloads, pa.binary())
    )
    return pa.Table.from_batches(messages.to_batches(max_chunksize=1), messages.schema)


def _unpack_source_values(messages: pa.Table) -> np.ndarray:
    """Decode messages into a matrix with one row per source vertex in the block."""
    order = np.argsort(messages["part"].to_numpy()).tolist()
    values = np.concatenate(
        [np.frombuffer(messages["values"][row].as_buffer()) for row in order]
    )
    return values.reshape(messages["n_ids"].to_numpy().sum(), -1)


def join_source_values(
    chunks: pa.Table,
    messages: pa.Table,
    column_names: list[str],
    target_ids: list[int] | None,
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's edges as ``(target, n, s, *source values)`` rows, filtered to ``target_ids`` if given."""
    values = _unpack_source_values(messages)
    for targets, sizes, sources, n, s in _unpack_chunks(chunks):
        rows = (
            slice(None)
            if target_ids is None
            else np.repeat(np.isin(targets, target_ids), sizes)
        )
        source_values = values.take(sources[rows], axis=0).T.copy()
        if source_values.size:
            yield pa.record_batch(
                [np.repeat(targets, sizes)[rows], n[rows], s[rows], *source_values],
                column_names,
            )


def sum_per_target(
    chunks: pa.Table, messages: pa.Table, terms: TermsFunction, key: str
) -> Iterator[pa.RecordBatch]:
    """Aggregate each chunk by target, yielding its id as ``key``, its edge count ``n`` and the ``sums`` of terms."""
    values = _unpack_source_values(messages)
    for targets, sizes, sources, n, s in _unpack_chunks(chunks):
        source_values, starts = (
            values.take(sources, axis=0).T.copy(),
            np.cumsum(sizes) - sizes,
        )
        sums = np.column_stack(
            [
                np.add.reduceat(term, starts)
                for term in terms(n.astype(np.float64), s, source_values)
            ]
        )
        sums_array = pa.ListArray.from_arrays(
            np.arange(len(sums) + 1, dtype=np.int32) * sums.shape[1], sums.ravel()
        )
        yield pa.record_batch(
            {key: targets, "n": sizes.astype(np.int64), "sums": sums_array}
        )


def compute_effect_replies(
    chunks: pa.Table,
    messages: pa.Table,
    penalty: float,
    share: float,
    hot: dict[int, tuple[float, float, float]],
) -> pa.Table:
    """Compute one ``(part, block, values, *CONVERGENCE_METRICS)`` reply per message; see ``BlockEdges.round_trip``.

    ``hot`` holds the precomputed ``weighted_sums`` of hot targets, whose edges span multiple chunks.
    """
    values = _unpack_source_values(messages).ravel()
    hot_ids = np.array(list(hot), np.int64)
    source_sums = np.zeros(len(values))
    metrics = np.zeros((len(CONVERGENCE_METRICS), len(messages)))
    for targets, sizes, sources, n, s in _unpack_chunks(chunks):
        starts = np.cumsum(sizes) - sizes
        sums = np.array(
            [np.add.reduceat(term, starts) for term in (n, s, n * values[sources])]
        )
        local_n = sums[0].copy()
        for row in np.flatnonzero(np.isin(targets, hot_ids)):
            sums[:, row] = hot[targets[row]]
        residual = share * sums[1] - sums[2]
        effect = residual / (sums[0] + penalty)
        local_residual = residual * local_n / sums[0]
        np.add.at(source_sums, sources, n * np.repeat(effect, sizes))
        metrics[:2, 0] += (local_residual * effect).sum(), (
            local_residual * residual
        ).sum()
        metrics[2, 0] = max(metrics[2, 0], np.abs(effect).max())
    routes = messages.select(["part", "block", "n_ids"]).sort_by("part")
    replies = [
        segment.tobytes()
        for segment in np.split(source_sums, np.cumsum(routes["n_ids"].to_numpy())[:-1])
    ]
    columns = {"part": routes["part"], "block": routes["block"], "values": replies}
    return pa.table(columns | dict(zip(CONVERGENCE_METRICS, metrics)))


def aggregate_replies(routes: pa.Table, replies: pa.Table, key: str) -> pa.Table:
    """Sum the replies from all blocks into one ``(key, returned)`` row per source vertex in a partition.

    The first row also holds the aggregated ``CONVERGENCE_METRICS``.
    """
    ids_by_block = dict(_decode_routes(routes))
    ids = _unique_ids(np.concatenate(list(ids_by_block.values())))
    source_sums = np.zeros(len(ids))
    metrics = np.zeros((len(CONVERGENCE_METRICS), len(ids)))
    for block, values in zip(replies["block"].to_pylist(), replies["values"]):
        source_sums[np.searchsorted(ids, ids_by_block[block])] += np.frombuffer(
            values.as_buffer()
        )
    energy, sum_squares, max_abs_effect = (
        replies[name].to_numpy() for name in CONVERGENCE_METRICS
    )
    metrics[:, 0] = energy.sum(), sum_squares.sum(), max_abs_effect.max()
    return pa.table(
        {key: ids, "returned": source_sums, **dict(zip(CONVERGENCE_METRICS, metrics))}
    )
