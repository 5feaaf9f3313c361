"""Scoring and error analysis of the standard model on the probe ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.numeric import rounded_sort_key, snap_to_zero
from ratewise.functions.statistics import prediction_error, rmse
from ratewise.operators import evaluation
from ratewise.operators.effects import (
    STANDARD_TERMS,
    EffectModel,
    fit_effects,
    fit_mean,
    is_known,
)
from ratewise.operators.joins import filter_known_rows
from ratewise.operators.ranking import top_k_rows
from ratewise.operators.sketches import compute_percentiles
from ratewise.runtime import run_concurrently
from ratewise.sources.catalog import Catalog
from ratewise.sources.output import Output

EFFECT_COLUMNS = [term.name for term in STANDARD_TERMS]
NUM_LARGEST_ERRORS = 100


def _score_known_probes(catalog: Catalog) -> DataFrame:
    model = fit_effects(catalog.usable_ratings(), catalog.movies())
    return model.transform_known(catalog.usable_probes(), catalog.movies())


def mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline RMSE on the known probes by always predicting the global mean ``mu``."""
    catalog = Catalog(spark, data_dir)
    model = fit_mean(catalog.usable_ratings())
    return model.transform(
        filter_known_rows(catalog.usable_probes(), catalog.usable_ratings())
    ).agg(
        *evaluation.fit_summary_columns(model), F.count("*").alias("n_scored"), rmse()
    )


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every probe, returning the effects ``b_i``, ``b_u``, ``b_g`` and their sum with the mean, ``pred``.

    If an effect's key is missing from the training data, both that effect and ``pred`` are null.
    """
    catalog = Catalog(spark, data_dir)
    model = fit_effects(catalog.usable_ratings(), catalog.movies())
    scored = model.transform(catalog.table("probe_ratings"), catalog.movies())
    return scored.select("probe_id", *map(snap_to_zero, EFFECT_COLUMNS), "pred")


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the model, then reload it and score every probe as a serving job would.

    An unseen user, movie or genre combination contributes 0 to ``pred``, and ``n_effects`` counts the
    effects that were found. Writes ``model`` and ``predictions``.
    """
    catalog = Catalog(spark, data_dir)
    output = Output(spark, output_dir)
    with output.versions("model").new() as model_dir:
        fit_effects(catalog.usable_ratings(), catalog.movies()).save(spark, model_dir)
    scored = EffectModel.load(spark, model_dir).transform(
        catalog.table("probe_ratings"), catalog.movies(), fallback=True
    )
    n_effects = sum(F.isnotnull(name).cast("int") for name in EFFECT_COLUMNS)
    return output.publish(
        "predictions", scored.select("probe_id", "pred", n_effects.alias("n_effects"))
    )


def rmse_with_unscored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the RMSE and the number of probes without a prediction.

    One row per ``scope`` (all, known). If ``n_unscored`` is above 0, ``rmse`` is null, because computing
    it on the scored rows alone would be optimistic.
    """
    catalog = Catalog(spark, data_dir)
    model = fit_effects(catalog.usable_ratings(), catalog.movies())
    scored = model.transform(catalog.usable_probes(), catalog.movies())
    return evaluation.compute_errors_by_scope(
        scored, {"all": F.lit(True), "known": is_known()}
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each effect significantly reduces the error, using a paired comparison.

    One row per effect ``added``, with the ``mean_gain`` in squared error on the known probes.
    ``is_clear`` is true if the gain exceeds twice its standard error ``se``.
    """
    catalog = Catalog(spark, data_dir)
    model = fit_effects(catalog.usable_ratings(), catalog.movies())
    gains = evaluation.compute_paired_gains(
        model, model.transform_known(catalog.usable_probes(), catalog.movies())
    )
    return gains.selectExpr(
        "elt(depth, 'item', 'user', 'genres') AS added",
        "n",
        "mean_gain",
        "se",
        "is_clear",
    )


def rmse_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unregularized (``rmse_plain``) and regularized (``rmse_reg``) error on the known probes.

    Rows are grouped by ``item_band`` and ``user_band``, the orders of magnitude of their rating counts.
    """
    catalog = Catalog(spark, data_dir)
    ratings = catalog.usable_ratings()
    movies = catalog.movies()
    unregularized, regularized = run_concurrently(
        spark,
        lambda: fit_effects(ratings, movies, penalty=0),
        lambda: fit_effects(ratings, movies),
    )
    return evaluation.compute_errors_by_support(
        {"rmse_plain": unregularized, "rmse_reg": regularized},
        catalog.usable_probes(),
        movies,
    )


def rmse_by_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias, mean absolute error and ``rmse`` per genre combination on the known probes."""
    return evaluation.compute_errors_by_group(
        _score_known_probes(Catalog(spark, data_dir)), "genres"
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration by comparing the mean prediction with the mean rating per half-star ``band``.

    Covers the known probes. Predictions are not clipped, so a band may lie outside 0 to 5.
    """
    return evaluation.compute_calibration(_score_known_probes(Catalog(spark, data_dir)))


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 known probes with the largest absolute error, with movie titles for manual inspection."""
    catalog = Catalog(spark, data_dir)
    sort_keys = [rounded_sort_key(F.abs(prediction_error())).desc(), "probe_id"]
    top_errors = top_k_rows(_score_known_probes(catalog), sort_keys, NUM_LARGEST_ERRORS)
    enriched = top_errors.join(
        catalog.movies().select("item_id", "title"), "item_id", "left"
    )
    return enriched.select(
        "rank", "probe_id", "user_id", "item_id", "title", "rating", "pred"
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six approximate percentiles of the absolute error on the known probes."""
    scored = _score_known_probes(Catalog(spark, data_dir))
    return compute_percentiles(scored, F.abs(prediction_error())).withColumnRenamed(
        "value", "abs_error"
    )


def bootstrap_rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for the RMSE on the known probes.

    One row with ``rmse``, its ``se`` and the 95% interval from ``lo`` to ``hi`` over 200 resamples of
    users.
    """
    return evaluation.bootstrap_rmse(_score_known_probes(Catalog(spark, data_dir)))
