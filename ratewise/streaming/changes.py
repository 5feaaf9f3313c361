"""Capture each key's old and new version per micro-batch, using Spark's state store and built-in aggregates.

A streaming ``max`` yields the new version but discards the old one. The state therefore holds several ``max``
slots, and each batch updates a unique, fixed-size subset of them. Every earlier batch has thus written to at
least one slot that the current batch does not update, and the maximum over those slots is the old version.

Unlike a stateful Python function per key, this runs in the JVM and pre-aggregates hot keys before the shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.streaming.runner import batch_id_expr

# C(32, 8) slot combinations support over ten million batches.
SLOTS, SLOTS_PER_BATCH = 32, 8


def _batch_slot_bitmask() -> Column:
    """Return the current batch's slot combination as a bitmask that increases with the batch ID."""

    def unrank_combination(rank: int) -> int:
        if rank >= math.comb(SLOTS, SLOTS_PER_BATCH):
            raise OverflowError(
                "This stream has used up its batch numbers; start it again in a new output folder."
            )
        bitmask = 0
        for slot in reversed(range(SLOTS)):
            combinations_without_slot = math.comb(
                slot, SLOTS_PER_BATCH - bitmask.bit_count()
            )
            if rank >= combinations_without_slot:
                bitmask = bitmask | 1 << slot
                rank = rank - combinations_without_slot
        return bitmask

    return batch_id_expr(unrank_combination)


def capture_version_changes(
    stream_df: DataFrame, keys: Sequence[str], version: Column
) -> DataFrame:
    """Emit ``old`` and ``new`` for each key whose maximum ``version`` changes in a ``run_available_batches`` batch.

    ``old`` is null for a new key. Each batch reads and writes state only for the keys it contains.
    """
    slot_flags = {
        f"slot{bit}": F.getbit("chosen", F.lit(bit)) == 1 for bit in range(SLOTS)
    }
    events_df = stream_df.select(
        *keys, *alias_columns(version=version, chosen=_batch_slot_bitmask())
    )
    slot_aggs = {
        name: F.max(F.when(is_selected, F.col("version")))
        for name, is_selected in slot_flags.items()
    }
    state_df = events_df.groupBy(*keys).agg(
        *alias_columns(chosen="max(chosen)", **slot_aggs)
    )
    old_version = F.greatest(
        *(F.when(~is_selected, F.col(name)) for name, is_selected in slot_flags.items())
    )
    return state_df.select(
        *keys, *alias_columns(old=old_version, new=F.greatest(*slot_flags))
    ).filter("NOT old <=> new")
