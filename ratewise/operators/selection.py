"""Model selection: tune the penalty on the test split, then refit and evaluate once on validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.numeric import double_literal
from ratewise.functions.statistics import rmse
from ratewise.operators.effects import (
    STANDARD_TERMS,
    EffectModel,
    fit_effects,
    fit_mean,
)
from ratewise.operators.splitting import Splits
from ratewise.operators.sweep import (
    PENALTY_GRID,
    compute_holdout_curves,
    is_best,
    shared_penalties,
)
from ratewise.runtime import union_all

# Model names indexed by depth (the number of effects, 0 to 3).
MODEL_NAMES = ("mean", "item", "item_user", "item_user_genre")
FULL_DEPTH = len(STANDARD_TERMS)


def model_name(prefix: str = "") -> Column:
    """Return a ``method`` column that maps ``depth`` to its model name."""
    return F.lit([prefix + name for name in MODEL_NAMES])[F.col("depth")].alias(
        "method"
    )


def sweep_all_models(splits: Splits, movies: DataFrame | None = None) -> DataFrame:
    """Compute the test errors of all models in a single sweep, both unregularized and over the penalty grid."""
    return compute_holdout_curves(
        splits.marked_dev, movies, [*shared_penalties([0.0]), *PENALTY_GRID]
    )


def get_tuning_curves(errors: DataFrame) -> DataFrame:
    """Return ``(depth, method, lam, n_scored, rmse, is_best)`` for the regularized models in ``sweep_all_models``."""
    regularized = errors.filter("depth > 0 AND lam_item > 0")
    return regularized.select(
        "depth",
        model_name("reg_"),
        *alias_columns(lam="lam_item"),
        "n_scored",
        "rmse",
        is_best(),
    )


def refit_at_best_penalty(
    dev: DataFrame, errors: DataFrame, movies: DataFrame | None = None
) -> EffectModel:
    """Fit the full model on ``dev`` at the best penalty, or a mean-only model if there were no test rows to tune on."""
    best = get_tuning_curves(errors).filter(f"is_best AND depth = {FULL_DEPTH}").first()
    return fit_effects(dev, movies, penalty=best.lam) if best else fit_mean(dev)


def evaluate_on_validation(
    model: EffectModel, validation: DataFrame, movies: DataFrame | None = None
) -> DataFrame:
    """Return one row of ``(lam, mu, n_fit, n_scored, rmse)``. ``rmse`` is null if the model was not tuned."""
    metrics = alias_columns(
        lam=double_literal(model.penalty),
        mu=double_literal(model.mu),
        n_fit=f"{model.n_fit}L",
        n_scored="count(*)",
        rmse=double_literal(None) if model.penalty is None else rmse(),
    )
    return model.transform(validation, movies).agg(*metrics)


def leaderboard(errors: DataFrame, validation_metrics: DataFrame) -> DataFrame:
    """Return ``(step, method, lam, n_scored, rmse)`` for the unregularized, tuned and final models."""
    unregularized = errors.filter("lam_item = 0").select(
        *alias_columns(
            step="depth + 1", method=model_name(), lam="if(depth > 0, lam_item, NULL)"
        ),
        "n_scored",
        "rmse",
    )
    tuned = (
        get_tuning_curves(errors)
        .groupBy(*alias_columns(step=f"{len(MODEL_NAMES)} + depth"), "method")
        .agg(
            *alias_columns(
                lam="min(lam) FILTER (WHERE is_best)",
                n_scored="min(n_scored)",
                rmse="min(rmse)",
            )
        )
    )
    last_step = len(MODEL_NAMES) + FULL_DEPTH + 1
    final = validation_metrics.selectExpr(
        f"{last_step} AS step", "'final' AS method", "lam", "n_scored", "rmse"
    )
    return union_all([unregularized, tuned, final])
