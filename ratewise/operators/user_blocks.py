"""Partition ratings by user and attach item features without a row-level join or sort.

Ratings are shuffled in the packed edge format of ``propagation``. Each item's features are sent once
to every block that needs them and are matched to the ratings inside the task.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.ratings import USER_ITEM_KEY
from ratewise.operators.effects import GENRES, MIN_ROWS_FOR_BLOCKS
from ratewise.operators.joins import lookup_all
from ratewise.operators.propagation import BatchMap, BlockEdges, cached_blocks
from ratewise.runtime import materialize


@dataclass(frozen=True)
class UserBlocks:
    """Ratings packed as ``edges``, whose integer attribute is the ``label`` column, with item features in ``items``."""

    edges: BlockEdges
    items: DataFrame
    label: str

    def map_rows(self, run: BatchMap, schema: str, only_hot: bool = False) -> DataFrame:
        """Apply ``run`` with ``mapInArrow`` to batches of ``user_id``, the label, ``rating`` and the item features.

        Item features are doubles, with NaN for null. Each batch is sorted by user, and only the hot
        users in ``edges`` can span multiple batches.
        """
        column_names = [
            "user_id",
            self.label,
            "rating",
            *self.items.drop("item_id").columns,
        ]

        def rename_and_run(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return run(
                pa.record_batch(batch.columns, column_names) for batch in batches
            )

        return self.edges.map_edges(self.items, rename_and_run, schema, only_hot)


def can_use_user_blocks(rows: DataFrame, n_rows: int) -> bool:
    """Return whether the input is large enough, has non-null ratings and bigint IDs, and has no ``genres`` column."""
    if n_rows < MIN_ROWS_FOR_BLOCKS or "genres" in rows.columns:
        return False
    rows_with_nulls = rows.filter(
        "user_id IS NULL OR item_id IS NULL OR rating IS NULL"
    )
    return (
        all(dtype == "bigint" for _, dtype in rows.select(*USER_ITEM_KEY).dtypes)
        and not rows_with_nulls.count()
    )


@contextmanager
def cached_user_blocks(
    rows: DataFrame, label: str, items: DataFrame, n_rows: int | None = None
) -> Iterator[UserBlocks]:
    """Cache ratings and their integer ``label`` column as user blocks for the duration of the context.

    ``items`` must be materialized and have one row per rated item. Its columns must be numeric,
    except for ``genres``, which is dictionary-encoded.
    """
    genre_codes = materialize(
        items.select("genres")
        .distinct()
        .withColumn("_code", F.monotonically_increasing_id())
    )
    feature_exprs = [
        f"double({name}) AS {name}" for name in items.drop("item_id", "genres").columns
    ]
    encoded_items = lookup_all(items, [GENRES.side(genre_codes)]).selectExpr(
        "item_id", "double(_code) AS genres", *feature_exprs
    )
    edges = rows.selectExpr(*USER_ITEM_KEY, f"{label} AS n", "double(rating) AS s")
    with cached_blocks(
        edges, "item_id", "user_id", items.count(), 1 + len(feature_exprs), n_rows
    ) as blocks:
        yield UserBlocks(blocks, encoded_items, label)
