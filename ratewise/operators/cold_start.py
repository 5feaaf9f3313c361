"""Predict effects for unrated (cold-start) movies using only genres and release year."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.text import parse_genres, release_year
from ratewise.operators.effects import GENRES, Term, fit_effects
from ratewise.operators.joins import lookup
from ratewise.runtime import materialize

LABEL = Term("b_label", ("label",))
DECADE = Term("b_decade", ("decade",))
GENRES_IN_YEAR = Term("b_genres_in_year", ("genres", "release_year"))

# Penalties are in units of movie weight. The finest groups contain few movies, so they are regularized most.
COARSE_PENALTY = 15.0
FINE_PENALTY = 60.0


def _with_label_effects(movies: DataFrame) -> DataFrame:
    """Add ``b_labels``, the mean effect of a movie's known genres, which generalizes to unseen combinations."""
    label = F.explode(parse_genres()).alias("label")
    model = fit_effects(
        movies.filter("n > 0").select("*", label),
        terms=[LABEL],
        penalty=COARSE_PENALTY,
        weight="weight",
    )
    label_effects = model.transform(
        movies.select("genres").distinct().select("genres", label)
    )
    mean_effects = materialize(
        label_effects.groupBy("genres").agg(*alias_columns(b_labels="avg(b_label)"))
    )
    return lookup(movies, mean_effects, "genres").fillna(0, "b_labels")


def predict_effects_from_metadata(
    item_effects: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return ``(item_id, n, b_pred)`` for every movie, fitted on rated movies' count ``n`` and residual sum ``s``.

    Regularized effects are fitted from coarse to fine: individual genre, decade, genre combination, and
    genre combination by year. Each movie is weighted by the square root of its rating count, so reliable
    means count for more without letting one popular movie dominate its genre.
    """
    features = materialize(
        movies.join(item_effects, "item_id", "left")
        .select(
            "item_id",
            "genres",
            *alias_columns(
                release_year=release_year(), rating="s / n", n="coalesce(n, 0)"
            )
        )
        .selectExpr("*", "release_year DIV 10 AS decade", "sqrt(n) AS weight")
    )
    enriched = _with_label_effects(features)
    train = enriched.filter("n > 0").withColumn("rating", F.expr("rating - b_labels"))
    coarse_model = fit_effects(
        train, terms=[DECADE, GENRES], penalty=COARSE_PENALTY, weight="weight"
    )
    model = replace(coarse_model, penalty=FINE_PENALTY).extend(
        train, GENRES_IN_YEAR, weight="weight"
    )
    return model.transform(enriched, fallback=True).selectExpr(
        "item_id", "n", "b_labels + coalesce(pred, 0) AS b_pred"
    )
