"""Fit item and user effects by gradient descent on the regularized squared error.

Each step moves a user's effect a fixed fraction of the way to its optimum, which is linear in the item
effects. User effects at any step can therefore be derived from each item's ``trail``, an exponential
moving average of its earlier effects, so only item state has to be stored between steps.
"""

from pyspark.sql import DataFrame

from ratewise.operators.effects import DEFAULT_PENALTY
from ratewise.operators.rating_matrix import ratings_by_user
from ratewise.runtime import IterationCheckpointer, materialize, union_all


def fit_gradient_descent(
    train: DataFrame,
    steps: int = 20,
    learning_rate: float = 0.5,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Return ``(kind, key_id, n, effect)`` for items and users after ``steps`` simultaneous updates from zero.

    Each update is ``learning_rate`` times the negative gradient divided by the curvature, ``n + penalty``,
    so the same learning rate works for keys with one rating and keys with millions.
    """
    checkpointer = IterationCheckpointer(train.sparkSession)
    effect_update = f"{1 - learning_rate}D * effect + {learning_rate}D * ((s - returned) / (n + {penalty}D)) AS effect"
    ema_update = f"{1 - learning_rate}D * trail + {learning_rate}D * effect AS trail"

    def get_user_effect_args(
        completed_steps: int, items: DataFrame
    ) -> tuple[DataFrame, float, float]:
        return (
            items.selectExpr("item_id", "trail AS offset"),
            penalty,
            1 - (1 - learning_rate) ** completed_steps,
        )

    with ratings_by_user(train) as ratings:
        items = ratings.items.selectExpr("*", "0D AS effect", "0D AS trail")
        for step in range(steps):
            sums = ratings.through_users(*get_user_effect_args(step, items))
            items = checkpointer.store(
                items.join(sums, "item_id").selectExpr(
                    "item_id", "n", "s", ema_update, effect_update
                )
            )
        users = materialize(
            ratings.user_effects(*get_user_effect_args(steps, items)).withColumnRenamed(
                "b_u", "effect"
            )
        )
    return union_all(
        table.selectExpr(f"'{kind}' AS kind", f"{kind}_id AS key_id", "n", "effect")
        for kind, table in (("item", items), ("user", users))
    )
