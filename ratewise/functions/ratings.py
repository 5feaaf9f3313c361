"""Rating validation rules and the seeded hash used to assign splits and folds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.0
MAX_RATING = 5.0

USER_ITEM_KEY = ("user_id", "item_id")
RATING_COLUMNS = (*USER_ITEM_KEY, "rating", "ts")
FACT_COLUMNS = (*RATING_COLUMNS, "title", "genres")

REJECT_REASONS = ("missing_user", "missing_item", "missing_rating", "off_scale")

_HAS_IDS = "user_id IS NOT NULL AND item_id IS NOT NULL"


def is_usable() -> Column:
    """Check that a row has both ids and an in-range rating. Never null; supports Parquet predicate pushdown."""
    rating_in_range = (
        f"rating IS NOT NULL AND rating >= {MIN_RATING}D AND rating <= {MAX_RATING}D"
    )
    return F.expr(f"{_HAS_IDS} AND {rating_in_range}")


def is_delete_event() -> Column:
    """Check whether a feed event deletes a rating: both ids are set and the rating is null (not NaN)."""
    return F.expr(f"{_HAS_IDS} AND rating IS NULL")


def rating_is_missing() -> Column:
    return F.isnull("rating") | F.isnan("rating")


def reject_reason() -> Column:
    """Return the first of ``REJECT_REASONS`` that applies to the row, or null if the row is valid."""
    conditions = (
        F.isnull("user_id"),
        F.isnull("item_id"),
        rating_is_missing(),
        ~is_usable(),
    )
    return F.coalesce(
        *(
            F.when(condition, reason)
            for reason, condition in zip(REJECT_REASONS, conditions)
        )
    )


def pair_hash(seed: int) -> Column:
    """Return the hex MD5 of ``<seed>:<user_id>:<item_id>``, a random key independent of row order and partitioning."""
    return F.md5(F.concat_ws(":", F.lit(seed), *USER_ITEM_KEY))


def hash_prefix(seed: int, digits: int) -> Column:
    """Return the first ``digits`` hex digits of ``pair_hash`` as an integer."""
    return F.conv(F.substring(pair_hash(seed), 1, digits), 16, 10).cast("bigint")


def assign_fold(seed: int, n_folds: int) -> Column:
    """Assign a fold from 0 to ``n_folds - 1``. All ratings for a user-item pair get the same fold."""
    return hash_prefix(seed, digits=8) % n_folds
