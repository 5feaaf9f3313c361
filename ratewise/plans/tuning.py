"""Model tuning: sensitivity of the RMSE to the regularization penalty, the split, and the choice and order of effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.dates import epoch_week
from ratewise.functions.text import release_year
from ratewise.operators import evaluation, experiments
from ratewise.operators.diagnostics import estimate_variance_components
from ratewise.operators.effects import GENRES, ITEM, USER, Term, fit_effects
from ratewise.operators.joins import filter_known_rows
from ratewise.operators.selection import model_name
from ratewise.operators.splitting import mark_latest_item
from ratewise.operators.sweep import Penalties, cross_validate, is_best, penalty_curves
from ratewise.runtime import union_all
from ratewise.sources.catalog import Catalog

NAMED_TERMS = {"item": ITEM, "user": USER, "genres": GENRES}
EXTRA_TERMS = {
    "release_year": Term("b_y", ("release_year",)),
    "week": Term("b_w", ("week",)),
}

SEPARATE_PENALTIES = [
    Penalties(item, user, 0) for item in range(1, 11) for user in range(1, 11)
]


def _select_curve(curves: DataFrame, depth: int) -> DataFrame:
    return curves.filter(F.col("depth") == depth).select(
        F.expr("lam_item AS lam"), "rmse", is_best()
    )


def sweep_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the item-only model against the known probes: ``rmse`` per ``lam`` from 1.0 to 10.0, and ``is_best``."""
    catalog = Catalog(spark, data_dir)
    ratings = catalog.usable_ratings()
    return _select_curve(
        penalty_curves(
            ratings, filter_known_rows(catalog.usable_probes(), ratings), depth=1
        ),
        depth=1,
    )


def sweep_item_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the item and user model against the known probes, with one ``lam`` for both, as in ``sweep_item``."""
    catalog = Catalog(spark, data_dir)
    return _select_curve(
        penalty_curves(catalog.usable_ratings(), catalog.usable_probes(), depth=2),
        depth=2,
    )


def sweep_item_user_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the full model against the known probes, with one ``lam`` for all effects, as in ``sweep_item``."""
    catalog = Catalog(spark, data_dir)
    return _select_curve(
        penalty_curves(
            catalog.usable_ratings(), catalog.usable_probes(), catalog.movies()
        ),
        depth=3,
    )


def sweep_separate_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search ``lam_item`` and ``lam_user`` from 1 to 10, for comparison with a single shared penalty.

    ``rmse`` is that of the item and user model on the known probes, and ``is_best`` marks the lowest.
    """
    catalog = Catalog(spark, data_dir)
    curves = penalty_curves(
        catalog.usable_ratings(),
        catalog.usable_probes(),
        grid=SEPARATE_PENALTIES,
        depth=2,
    )
    return (
        curves.filter("depth = 2")
        .select("*", is_best())
        .selectExpr(
            "int(lam_item) AS lam_item", "int(lam_user) AS lam_user", "rmse", "is_best"
        )
    )


def kfold_penalty_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the full model's penalty with five-fold cross-validation.

    One row per ``lam`` with the mean and standard deviation of the RMSE across folds. All ratings of a
    user-movie pair share a fold, and cold-start rows are not scored.
    """
    catalog = Catalog(spark, data_dir)
    curve = cross_validate(catalog.usable_ratings(), catalog.movies()).filter(
        "depth = 3"
    )
    return curve.select(
        F.expr("lam_item AS lam"),
        "n_scored",
        "mean_rmse",
        "sd_rmse",
        is_best("mean_rmse"),
    )


def repeated_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the RMSE varies across random train/test splits.

    One row per ``seed`` from 1 to 5, with the standard model's RMSE on that seed's 80/20 split.
    """
    catalog = Catalog(spark, data_dir)
    return experiments.evaluate_repeated_holdout(
        catalog.usable_ratings(), catalog.movies(), seeds=range(1, 6)
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest, scoring each ``rating_year`` with a model fitted on all earlier years.

    All of the year's ratings are scored, including the ``n_cold`` rows with an unseen user or movie.
    Ratings with a null or out-of-range timestamp are ignored.
    """
    catalog = Catalog(spark, data_dir)
    return experiments.backtest_by_year(catalog.usable_ratings(), catalog.movies())


def effect_order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ``rmse`` on the known probes across all six orderings of the effects in the one-pass fit."""
    catalog = Catalog(spark, data_dir)
    return experiments.compare_term_orders(
        catalog.usable_ratings(), catalog.usable_probes(), catalog.movies(), NAMED_TERMS
    )


def extra_effects_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate release-year and rating-week effects added on top of the three standard effects.

    One row per ``step``, with the effect ``added``, its number of keys, and the ``rmse`` on the known
    probes using all effects up to that step.
    """
    catalog = Catalog(spark, data_dir)
    movies = catalog.movies().withColumn("release_year", release_year())
    ratings, probes = (
        df.withColumn("week", epoch_week(F.col("ts")))
        for df in (catalog.usable_ratings(), catalog.usable_probes())
    )
    terms = NAMED_TERMS | EXTRA_TERMS
    model = fit_effects(ratings, movies, list(terms.values()))
    key_counts = union_all(
        model.effects[term].selectExpr(
            f"{depth} AS depth", f"'{name}' AS added", "count(*) AS n_keys"
        )
        for depth, (name, term) in enumerate(terms.items(), start=1)
    )
    errors_by_depth = evaluation.compute_errors_by_depth(
        model, model.transform_known(probes, movies)
    )
    return key_counts.join(errors_by_depth, "depth").selectExpr(
        "depth AS step", "added", "n_keys", "rmse"
    )


def penalty_from_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each effect's penalty from variance components in one pass, as a cheaper alternative to a sweep.

    One row per ``effect``, with the variance within and between its keys and their ratio ``lam``.
    """
    catalog = Catalog(spark, data_dir)
    ratings = catalog.usable_ratings()
    return estimate_variance_components(fit_effects(ratings, catalog.movies()), ratings)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the learning curve by fitting on 20%, 40%, 60%, 80% and 100% of the ratings.

    One row per ``share``. Each fit scores all usable probes; ``n_cold`` counts those missing a user or
    item effect.
    """
    catalog = Catalog(spark, data_dir)
    return experiments.compute_learning_curve(
        catalog.usable_ratings(), catalog.usable_probes(), catalog.movies()
    )


def latest_rating_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the RMSE improvement from each effect, holding out every user's most recently rated movie.

    One row per ``method``, as in ``baseline_model_ladder`` but with a penalty of 5. Users with a single movie are
    used only for training. Other users' later ratings stay in training; ``yearly_backtest`` avoids this temporal leakage.
    """
    catalog = Catalog(spark, data_dir)
    flagged_ratings = mark_latest_item(catalog.usable_ratings())
    model = fit_effects(flagged_ratings.filter("NOT held"), catalog.movies())
    errors_by_depth = evaluation.compute_errors_by_depth(
        model, model.transform_known(flagged_ratings.filter("held"), catalog.movies())
    )
    return errors_by_depth.select(model_name(), "n_scored", "rmse", "improvement_pct")
