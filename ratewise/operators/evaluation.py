"""Evaluation metrics for fitted effect models."""

import math
from collections.abc import Mapping
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.numeric import (
    rounded_sort_key,
    double_literal,
    hashed_uniform,
    power_of_ten_bucket,
)
from ratewise.functions.statistics import (
    improvement_pct,
    prediction_error,
    rmse,
    standard_error,
)
from ratewise.operators.effects import ITEM, USER, EffectModel, Term
from ratewise.operators.joins import LookupTable, lookup_all
from ratewise.runtime import materialize, repartition_small_input

# CDF of Poisson(1), truncated where it becomes indistinguishable from 1 in double precision.
POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(17))
)


def fit_summary_columns(model: EffectModel) -> list[Column]:
    """Return the model's ``n_fit`` and ``mu`` as literal columns."""
    return alias_columns(n_fit=f"{model.n_fit}L", mu=double_literal(model.mu))


def compute_errors_by_scope(
    scored: DataFrame, scopes: Mapping[str, Column]
) -> DataFrame:
    """Return ``(scope, n, n_unscored, rmse)`` per scope. Scopes may overlap; any unscored row makes ``rmse`` null."""

    def build_metrics(name: str, in_scope: Column) -> Column:
        n_unscored = F.count_if(in_scope & F.isnull("pred"))
        error = F.when(
            n_unscored == 0, F.sqrt(F.avg(F.when(in_scope, prediction_error() ** 2)))
        )
        return F.struct(
            *alias_columns(
                scope=F.lit(name),
                n=F.count_if(in_scope),
                n_unscored=n_unscored,
                rmse=error,
            )
        )

    return scored.agg(
        F.inline(
            F.array(
                *(build_metrics(name, in_scope) for name, in_scope in scopes.items())
            )
        )
    )


def compute_errors_by_group(scored: DataFrame, group_col: str) -> DataFrame:
    """Return each group's bias and error magnitude as ``(<group_col>, n, mean_error, mae, rmse)``."""
    error = prediction_error()
    metrics = alias_columns(
        n="count(*)", mean_error=F.avg(error), mae=F.avg(F.abs(error)), rmse=rmse()
    )
    return scored.groupBy(group_col).agg(*metrics)


def compute_calibration(scored: DataFrame, band_width: float = 0.5) -> DataFrame:
    """Return ``(band, n, mean_pred, mean_rating, rmse)``, flooring predictions to multiples of ``band_width``."""
    band = F.floor(rounded_sort_key("pred") / band_width) * band_width
    metrics = alias_columns(
        n="count(*)", mean_pred="avg(pred)", mean_rating="avg(rating)", rmse=rmse()
    )
    return scored.groupBy(band.alias("band")).agg(*metrics)


def compute_errors_by_depth(model: EffectModel, scored: DataFrame) -> DataFrame:
    """Return ``(depth, n_scored, rmse, improvement_pct)`` as effects are added one by one, in a single pass."""
    errors = [
        rmse(model.prediction(depth, fallback=True))
        for depth in range(len(model.effects) + 1)
    ]
    summary = scored.agg(*alias_columns(n_scored="count(*)", errors=F.array(*errors)))
    by_depth = summary.selectExpr("*", "posexplode(errors) AS (depth, rmse)")
    improvement = improvement_pct(F.get("errors", F.col("depth") - 1), F.col("rmse"))
    return by_depth.select(
        "depth", "n_scored", "rmse", improvement.alias("improvement_pct")
    )


def compute_paired_gains(model: EffectModel, scored: DataFrame) -> DataFrame:
    """Return each effect's mean reduction in squared error as ``(n, depth, mean_gain, se, is_clear)``.

    Pairing the errors by row cancels the noise that both models share.
    """
    squared_errors = [
        prediction_error(model.prediction(depth)) ** 2
        for depth in range(len(model.effects) + 1)
    ]
    gains = [
        F.struct(
            *alias_columns(
                depth=F.lit(depth),
                mean_gain=F.avg(before - after),
                se=standard_error(before - after),
            )
        )
        for depth, (before, after) in enumerate(pairwise(squared_errors), start=1)
    ]
    summary = scored.agg(*alias_columns(n="count(*)", gains=F.array(*gains)))
    return summary.selectExpr("n", "inline(gains)").selectExpr(
        "*", "mean_gain > 2 * se AS is_clear"
    )


def compute_errors_by_support(
    models: Mapping[str, EffectModel], rows: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute each model's RMSE on known users and items, by order of magnitude of their rating counts.

    All models must have been fitted on the same ratings. Item-level effects are summed per item first,
    so the rows are shuffled once by user and once by item, regardless of the number of models.
    """
    first_name = next(iter(models))
    band_cols = {(first_name, ITEM): "item_band", (first_name, USER): "user_band"}
    terms = [(name, term) for name, model in models.items() for term in model.effects]
    item_terms = [(name, term) for name, term in terms if term.is_of_movie(rows)]
    row_terms = [pair for pair in terms if pair not in item_terms]

    def build_lookup(name: str, term: Term) -> LookupTable:
        band = (
            [power_of_ten_bucket("n").alias(band_cols[name, term])]
            if (name, term) in band_cols
            else []
        )
        effect = F.col(term.name).alias(f"{name}_{term.name}")
        return term.side(models[name].effects[term].select(*term.keys, effect, *band))

    def build_lookups(model_terms: list[tuple[str, Term]]) -> list[LookupTable]:
        return sorted(
            (build_lookup(*pair) for pair in model_terms),
            key=lambda x: (x.keys != ITEM.keys, x.keys),
        )

    def sum_effects(name: str, model_terms: list[tuple[str, Term]]) -> Column:
        return sum(
            F.coalesce(f"{name}_{term.name}", F.lit(0.0))
            for model_name, term in model_terms
            if model_name == name
        )

    item_lookups = build_lookups(
        [pair for pair in item_terms if pair != (first_name, ITEM)]
    )
    if movie_cols := sorted(
        {key for _, term in item_terms for key in term.keys} - {"item_id"}
    ):
        item_lookups.insert(0, ITEM.side(movies.select("item_id", *movie_cols)))
    items = lookup_all(build_lookup(first_name, ITEM).table, item_lookups)
    offsets = (sum_effects(name, item_terms).alias(f"{name}_offset") for name in models)
    items = materialize(items.select("item_id", "item_band", *offsets))

    row_lookups = build_lookups(row_terms)
    if missing_cols := sorted(
        {key for _, term in row_terms for key in term.keys} - set(rows.columns)
    ):
        row_lookups.insert(0, ITEM.side(movies.select("item_id", *missing_cols)))
    offsets = (
        (F.lit(model.mu) + sum_effects(name, row_terms)).alias(name)
        for name, model in models.items()
    )
    known_user_rows = lookup_all(rows, row_lookups).filter("user_band IS NOT NULL")
    projected = known_user_rows.select("item_id", "rating", "user_band", *offsets)
    errors = alias_columns(
        n="count(*)",
        **{name: rmse(F.col(name) + F.col(f"{name}_offset")) for name in models},
    )
    return (
        lookup_all(projected, [ITEM.side(items)], "inner", like=rows)
        .groupBy("item_band", "user_band")
        .agg(*errors)
    )


def _sample_poisson(uniform_col: str) -> Column:
    when_clauses = " ".join(
        f"WHEN {uniform_col} < {cdf}D THEN {count}"
        for count, cdf in enumerate(POISSON_CDF)
    )
    return F.expr(f"CASE {when_clauses} ELSE {len(POISSON_CDF)} END")


def bootstrap_rmse(
    scored: DataFrame, n_resamples: int = 200, seed: int = 1
) -> DataFrame:
    """Return one row with ``n, rmse``, its standard error ``se`` and a 95% confidence interval ``lo, hi``.

    Resampling is done by user, because one user's errors are not independent. Sampling with
    replacement uses a Poisson bootstrap: each user gets a hash-derived Poisson(1) weight in each
    resample, which is deterministic and needs no coordination between tasks.
    """
    users = materialize(
        scored.groupBy("user_id").agg(
            *alias_columns(n="count(*)", sse=F.sum(prediction_error() ** 2))
        )
    )
    resampled = (
        repartition_small_input(users)
        .selectExpr("*", f"explode(sequence(1, {n_resamples})) AS resample")
        .withColumn("uniform", hashed_uniform(F.lit(seed), "user_id", "resample"))
        .withColumn("copies", _sample_poisson("uniform"))
        .groupBy("resample")
        .agg(
            *alias_columns(
                resampled="sqrt(try_divide(sum(copies * sse), sum(copies * n)))"
            )
        )
    )
    totals = users.selectExpr("sum(n) AS n", "sum(sse) AS sse")
    return totals.unionByName(resampled, allowMissingColumns=True).selectExpr(
        "coalesce(sum(n), 0) AS n",
        "sqrt(sum(sse) / sum(n)) AS rmse",
        "stddev_samp(resampled) AS se",
        "percentile(resampled, 0.025) AS lo",
        "percentile(resampled, 0.975) AS hi",
    )
