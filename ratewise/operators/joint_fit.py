"""Iterative solvers for the penalized least-squares problem that the one-pass fit approximates.

The objective is the sum of squared training errors plus ``penalty`` times the sum of all squared
effects, with the mean held fixed. It is evaluated without scanning the ratings: each user and item
adds a term (``part``), computed from its own aggregates, to the total sum of squares about the mean.

In the item tables below, ``t`` is the item's residual sum after subtracting the mean and the user effects.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.numeric import FLOAT_TOLERANCE
from ratewise.functions.statistics import rmse
from ratewise.operators.effects import DEFAULT_PENALTY, GENRES, ITEM, USER
from ratewise.operators.joins import lookup_all
from ratewise.operators.propagation import Edges
from ratewise.operators.rating_matrix import (
    RatingMatrix,
    RatingsByUser,
    ratings_by_user,
)
from ratewise.runtime import (
    IterationCheckpointer,
    can_broadcast,
    materialize,
    materialize_unless_small,
    union_all,
)

# Above this coefficient, user effects represented in item space lose precision to catastrophic cancellation.
LARGEST_SHARE = 1e4


class NotConvergedError(RuntimeError):
    """Raised when an iterative fit does not converge within the maximum number of passes."""


@dataclass(frozen=True)
class JointFit:
    """Joint fit result with ``effects`` as ``(kind, label, n, effect)``. ``max_excess`` bounds the optimality gap."""

    effects: DataFrame
    passes: int
    objective: float
    max_excess: float


def _init_item_state(item_totals: DataFrame, movies: DataFrame) -> DataFrame:
    enriched = item_totals.join(movies, "item_id", "left")
    return materialize(enriched.selectExpr("item_id", "genres", "n", "s AS t"))


def _with_genres_effect(items: DataFrame, effect: str) -> DataFrame:
    """Add ``b_g``, the ``effect`` aggregate per genre combination, and ``n_g``, that combination's rating count."""
    genre_effects = items.groupBy("genres").agg(
        *alias_columns(b_g=effect, n_g="sum(n)")
    )
    return lookup_all(items, [GENRES.side(materialize_unless_small(genre_effects))])


def _user_effect_sql(offset_col: str, penalty: float) -> str:
    """Return SQL for a user's optimal effect. ``offset_col`` is the sum of item and genre effects over their ratings."""
    return f"(s - {offset_col}) / (n + {penalty}D)"


def _solve_user_effects(to_users: Edges, items: DataFrame, penalty: float) -> DataFrame:
    offsets = items.selectExpr("item_id", "b_i + b_g AS offset")
    return to_users.weighted_sums(offsets).select(
        "user_id", "n", "s", *alias_columns(b_u=_user_effect_sql("offset", penalty))
    )


def _update_item_residuals(
    to_items: Edges, users: DataFrame, items: DataFrame, t: str = "s - b_u"
) -> DataFrame:
    residuals = to_items.weighted_sums(users.select("user_id", "b_u")).select(
        "item_id", *alias_columns(t=t)
    )
    return materialize(residuals.join(items.drop("t"), "item_id"))


def _user_objective_sql(effect: str, penalty: float) -> str:
    return f"{effect} * ((n + {penalty}D) * {effect} - 2 * s)"


def _item_objective_sql(penalty: float) -> str:
    """Return SQL for an item's objective term. The penalty on a genre effect is split across its items."""
    return f"(b_i + b_g) * (n * (b_i + b_g) - 2 * t) + {penalty}D * (b_i * b_i + b_g * b_g * n / n_g)"


def _backfit_items(
    items: DataFrame, ratings: RatingsByUser, passes: int, penalty: float
) -> DataFrame:
    """Return each item's final ``item_effect<k>`` and ``part<k>`` per pass, and the ``offset<k>`` used to fit users."""
    items, results = items.selectExpr("*", "t AS s", "0D AS b_g"), [
        items.select("item_id")
    ]
    for k in range(passes):
        items = items.withColumn("b_i", F.expr(f"(t - n * b_g) / (n + {penalty}D)"))
        items = items.selectExpr(
            "item_id", "genres", "n", "s", "b_i", "b_i + b_g AS offset"
        )
        user_effect_sums = ratings.through_users(
            items.select("item_id", "offset"), penalty
        )
        items = materialize(items.join(user_effect_sums, "item_id")).withColumn(
            "t", F.expr("s - returned")
        )
        items = _with_genres_effect(items, f"sum(t - n * b_i) / (sum(n) + {penalty}D)")
        pass_columns = {
            f"offset{k}": "offset",
            f"item_effect{k}": "b_i + b_g",
            f"part{k}": _item_objective_sql(penalty),
        }
        results.append(items.select("item_id", *alias_columns(**pass_columns)))
    return materialize(reduce(lambda left, right: left.join(right, "item_id"), results))


def _backfit_users(
    items: DataFrame, to_users: Edges, passes: int, penalty: float
) -> DataFrame:
    """Recompute each user's ``user_effect<k>`` and ``part<k>`` for all passes at once, to avoid storing them per pass."""
    offsets = items.select("item_id", *(f"offset{k}" for k in range(passes)))
    effect_exprs = {
        f"user_effect{k}": _user_effect_sql(f"offset{k}", penalty)
        for k in range(passes)
    }
    objective_exprs = {
        f"part{k}": _user_objective_sql(f"user_effect{k}", penalty)
        for k in range(passes)
    }
    users = materialize(
        to_users.weighted_sums(offsets).select(
            "user_id", "n", "s", *alias_columns(**effect_exprs)
        )
    )
    return users.select("*", *alias_columns(**objective_exprs))


def backfit(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    passes: int = 10,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Backfit item, user and genre effects. Return ``(pass_no, objective, rmse)``, excluding cold-start test rows."""
    with ratings_by_user(train, numbers_per_key=passes) as ratings:
        items = _backfit_items(
            _init_item_state(ratings.items, movies), ratings, passes, penalty
        )
        users = _backfit_users(items, ratings.to_users, passes, penalty)
    objective_exprs = [
        F.expr(f"{ratings.total_squares}D + coalesce(sum(part{k}), 0)")
        for k in range(passes)
    ]
    rmse_exprs = [
        rmse(F.expr(f"{ratings.mu}D + item_effect{k} + user_effect{k}"))
        for k in range(passes)
    ]
    objective_terms = items.unionByName(users, allowMissingColumns=True)
    known_test = lookup_all(test, [ITEM.side(items), USER.side(users)], "inner")
    return (
        objective_terms.agg(
            F.posexplode(F.array(*objective_exprs)).alias("k", "objective")
        )
        .join(
            known_test.agg(F.posexplode(F.array(*rmse_exprs)).alias("k", "rmse")), "k"
        )
        .selectExpr("k + 1 AS pass_no", "objective", "rmse")
    )


def _solve_item_effects(items: DataFrame, penalty: float) -> DataFrame:
    """Add the jointly optimal ``b_i`` and ``b_g`` for ``t``. One genre combination per item allows a closed form."""
    with_genre_effect = _with_genres_effect(
        items, f"sum(t / (n + {penalty}D)) / (1 + sum(n / (n + {penalty}D)))"
    )
    return with_genre_effect.withColumn(
        "b_i", F.expr(f"(t - n * b_g) / (n + {penalty}D)")
    )


def _with_hessian_product(
    users: DataFrame, items: DataFrame, to_users: Edges, to_items: Edges, penalty: float
) -> DataFrame:
    """Add ``response``, the preconditioned Hessian-vector product for ``direction`` with the item effects re-solved."""
    residual_deltas = _update_item_residuals(
        to_items, users.selectExpr("user_id", "direction AS b_u"), items, t="-b_u"
    )
    offsets = _solve_item_effects(residual_deltas, penalty).selectExpr(
        "item_id", "b_i + b_g AS offset"
    )
    offset_sums = to_users.weighted_sums(offsets).selectExpr(
        "user_id", "offset AS returned"
    )
    return users.join(offset_sums, "user_id").selectExpr(
        *users.columns, "direction + returned / scale AS response"
    )


def _totals(table: DataFrame, *aggregates: str) -> Row:
    return table.selectExpr(
        *(f"coalesce({aggregate}, 0)" for aggregate in aggregates)
    ).first()


def _union_effects(items: DataFrame, users: DataFrame) -> DataFrame:
    genre_effects = items.groupBy("genres").agg(
        *alias_columns(n="sum(n)", b_g="min(b_g)")
    )
    return union_all(
        df.select(
            *alias_columns(
                kind=F.lit(kind),
                label=f"string({term.keys[0]})",
                n="n",
                effect=term.name,
            )
        )
        for kind, term, df in (
            ("item", ITEM, items),
            ("user", USER, users),
            ("genres", GENRES, genre_effects),
        )
    )


def _build_convergence_error(max_excess: float, passes: int) -> NotConvergedError:
    return NotConvergedError(
        f"The objective may still be {max_excess:g} too high after {passes} passes."
    )


def _solve_in_item_space(
    ratings: RatingsByUser,
    movies: DataFrame,
    penalty: float,
    has_converged: Callable[..., bool],
    max_passes: int,
) -> JointFit | None:
    """Run the ``solve_jointly`` iterations without a per-user table. Return None if that would lose precision.

    Each user vector has the form of ``RatingsByUser.user_effects`` and is stored as a scalar coefficient
    (``share``) and a column of item offsets. An item's ``pull`` is the sum of ``direction`` over its ratings.
    """
    items = _solve_item_effects(_init_item_state(ratings.items, movies), penalty)
    objective = (
        ratings.total_squares
        + _totals(items, f"sum({_item_objective_sql(penalty)})")[0]
    )
    static_cols = ("item_id", "genres", "n")
    checkpointer = IterationCheckpointer(items.sparkSession)
    items = items.select(
        *static_cols,
        "t",
        *alias_columns(move="b_i + b_g", direction="0D", pull="0D", solution="0D"),
    )
    residual_coef = 1.0
    direction_coef = 0.0
    solution_coef = 0.0
    direction_norm_sq = 0.0
    prev_residual_norm_sq = math.inf
    for passes in range(1, max_passes + 1):
        user_effect_sums = ratings.to_users.round_trip(
            items.select("item_id", "move"), penalty, residual_coef
        )
        items = checkpointer.store(items.join(user_effect_sums, "item_id"))
        residual_norm_sq, max_excess, max_update = _totals(
            items, "sum(energy)", f"sum(squares) / {penalty}D", "max(largest)"
        )
        if has_converged(objective, max_excess, max_update):
            users = ratings.user_effects(
                items.selectExpr("item_id", "solution AS offset"),
                penalty,
                solution_coef,
            )
            effects = _union_effects(
                _solve_item_effects(items, penalty), materialize(users)
            )
            return JointFit(effects, passes, objective, max_excess)
        beta = residual_norm_sq / prev_residual_norm_sq
        # The residual is orthogonal to the previous search direction, so their squared norms add.
        direction_coef = residual_coef + beta * direction_coef
        direction_norm_sq = residual_norm_sq + beta * beta * direction_norm_sq
        direction_updates = alias_columns(
            direction=f"move + {beta}D * direction",
            t=f"-(returned + {beta}D * pull)",
            before="t",
        )
        item_deltas = _solve_item_effects(
            items.select(*static_cols, "move", "solution", *direction_updates), penalty
        )
        step_size = residual_norm_sq / (
            direction_norm_sq - _totals(item_deltas, "sum(t * (b_i + b_g))")[0]
        )
        step_updates = alias_columns(
            t=f"before + {step_size}D * t",
            move=f"move - {step_size}D * (direction - b_i - b_g)",
            solution=f"solution + {step_size}D * direction",
        )
        items = item_deltas.select(
            *static_cols, "direction", *alias_columns(pull="-t"), *step_updates
        )
        residual_coef = residual_coef - step_size * direction_coef
        solution_coef = solution_coef + step_size * direction_coef
        objective = objective - step_size * residual_norm_sq
        prev_residual_norm_sq = residual_norm_sq
        if abs(residual_coef) > LARGEST_SHARE:
            return None
    raise _build_convergence_error(max_excess, max_passes)


def solve_jointly(
    train: DataFrame,
    movies: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    objective_tolerance: float = 2e-4,
    effect_tolerance: float = 0.005,
    max_passes: int = 200,
) -> JointFit:
    """Minimize the objective over all three effects jointly. The penalty must be positive.

    The item and genre effects are solved in closed form, leaving only the user effects unknown. These
    are found by preconditioned conjugate gradients, where the preconditioned residual ``move`` is the
    update that would take a user to their own optimal effect. Applying those updates directly would
    take thousands of passes when one user and one item share most of their ratings.

    The penalty makes the objective strongly convex, so the residuals bound the optimality gap. The fit
    stops when the relative gap and every individual update are within tolerance.
    """

    def has_converged(objective: float, max_excess: float, max_update: float) -> bool:
        return (
            max_excess <= objective_tolerance * abs(objective) + FLOAT_TOLERANCE
            and max_update <= effect_tolerance
        )

    if not can_broadcast(train):
        with ratings_by_user(train) as ratings:
            if fit := _solve_in_item_space(
                ratings, movies, penalty, has_converged, max_passes
            ):
                return fit
    matrix = RatingMatrix.of(train)
    items = _init_item_state(matrix.totals("item_id"), movies)
    initial_item_effects = _solve_item_effects(items, penalty)
    objective = (
        matrix.total_squares
        + _totals(initial_item_effects, f"sum({_item_objective_sql(penalty)})")[0]
    )
    with matrix.both_ways() as (to_users, to_items):
        users = materialize(
            _solve_user_effects(to_users, initial_item_effects, penalty)
        ).selectExpr(
            "user_id",
            "n",
            f"n + {penalty}D AS scale",
            "b_u AS move",
            "0D AS b_u",
            "0D AS direction",
        )
        prev_residual_norm_sq, checkpointer = math.inf, IterationCheckpointer(
            train.sparkSession
        )
        for passes in range(1, max_passes + 1):
            residual_norm_sq, max_excess, max_update = _totals(
                users,
                "sum(scale * move * move)",
                f"sum(pow(scale * move, 2)) / {penalty}D",
                "max(abs(move))",
            )
            if has_converged(objective, max_excess, max_update):
                item_effects = _solve_item_effects(
                    _update_item_residuals(to_items, users, items), penalty
                )
                return JointFit(
                    _union_effects(item_effects, users), passes, objective, max_excess
                )
            users = users.withColumn(
                "direction",
                F.expr(
                    f"move + {residual_norm_sq / prev_residual_norm_sq}D * direction"
                ),
            )
            users = checkpointer.store(
                _with_hessian_product(users, items, to_users, to_items, penalty)
            )
            step_size = (
                residual_norm_sq
                / _totals(users, "sum(scale * direction * response)")[0]
            )
            step_updates = {
                "b_u": F.expr(f"b_u + {step_size}D * direction"),
                "move": F.expr(f"move - {step_size}D * response"),
            }
            users = users.withColumns(step_updates).drop("response")
            objective, prev_residual_norm_sq = (
                objective - step_size * residual_norm_sq,
                residual_norm_sq,
            )
    raise _build_convergence_error(max_excess, max_passes)
