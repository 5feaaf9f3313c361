"""Additive effect models: ``rating ~ mu + item effect + user effect + genres effect + ...``.

Effects are fitted sequentially, once each. A key's effect is the sum of its residuals (ratings minus
the mean and the earlier effects), divided by its row count plus a regularization penalty. The penalty
shrinks effects estimated from few ratings towards zero.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.functions.numeric import double_literal
from ratewise.functions.ratings import USER_ITEM_KEY
from ratewise.operators.joins import LookupTable, lookup_all
from ratewise.operators.propagation import BYTES_PER_VALUE, cached_blocks
from ratewise.runtime import (
    get_broadcast_threshold,
    can_broadcast,
    create_literal_df,
    map_concurrently,
    materialize,
)

DEFAULT_PENALTY = 5.0
CHECKED_RATING = "coalesce(nanvl(rating, NULL), raise_error('Cannot fit a model to missing ratings.'))"

# Below this row count, joining the ratings is faster than packing them into blocks.
MIN_ROWS_FOR_BLOCKS = 1_000_000

PARAMETER_SCHEMA = (
    "mu double, n_fit bigint, penalty double,"
    " terms array<struct<name: string, keys: array<string>, penalized: boolean>>"
)


@dataclass(frozen=True)
class Term:
    """An effect called ``name``, with one value per combination of ``keys``. Null is a valid key value."""

    name: str
    keys: tuple[str, ...]
    penalized: bool = True

    def side(self, table: DataFrame) -> LookupTable:
        return LookupTable(
            table, self.keys, match_nulls=not set(self.keys) <= set(USER_ITEM_KEY)
        )

    def is_of_movie(self, rows: DataFrame) -> bool:
        """Return whether the term is item-level: each key is ``item_id`` or must be joined from the movies table."""
        return all(key == "item_id" or key not in rows.columns for key in self.keys)


ITEM = Term("b_i", ("item_id",))
USER = Term("b_u", ("user_id",))
GENRES = Term("b_g", ("genres",))
STANDARD_TERMS = (ITEM, USER, GENRES)


def is_known() -> Column:
    """Return whether a scored row's item and user were both seen in training."""
    return F.expr(f"{ITEM.name} IS NOT NULL AND {USER.name} IS NOT NULL")


def build_per_group_terms(
    group_col: str, terms: Sequence[Term] = STANDARD_TERMS
) -> list[Term]:
    """Build terms that fit an independent model, with its own mean, per ``group_col`` value in shared passes."""
    mean_term = Term(f"b_{group_col}", (group_col,), penalized=False)
    return [mean_term, *(replace(term, keys=(group_col, *term.keys)) for term in terms)]


@dataclass(frozen=True)
class EffectModel:
    """A fitted model. Each effect table has the term's keys, ``n``, the residual sum ``s`` and the effect.

    Methods that take ``movies`` join it on ``item_id`` to get any key columns missing from the input rows.
    """

    mu: float | None
    n_fit: int
    penalty: float | None
    effects: Mapping[Term, DataFrame] = field(default_factory=dict)

    def prediction(self, depth: int | None = None, fallback: bool = False) -> Column:
        """Return the mean plus the first ``depth`` effects. An unseen key gives null, or adds 0 with ``fallback``."""
        names = [term.name for term in self.effects][:depth]
        effects = [f"coalesce({name}, 0)" if fallback else name for name in names]
        return F.expr(" + ".join([double_literal(self.mu), *effects]))

    def transform(
        self,
        rows: DataFrame,
        movies: DataFrame | None = None,
        fallback: bool = False,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Add a column per effect, null for an unseen key, and the unclipped prediction ``pred``.

        If ``rows`` is a streaming DataFrame, ``like`` is a batch DataFrame with the same hot keys.
        """
        scored = lookup_all(rows, self._sides(rows, movies), like=like)
        return scored.withColumn("pred", self.prediction(fallback=fallback))

    def transform_known(
        self, rows: DataFrame, movies: DataFrame | None = None
    ) -> DataFrame:
        """Apply ``transform`` and keep only the rows whose user and item were both seen in training."""
        return self.transform(rows, movies, fallback=True).filter(is_known())

    def extend(
        self,
        train: DataFrame,
        term: Term,
        movies: DataFrame | None = None,
        weight: str | None = None,
    ) -> "EffectModel":
        """Return a copy of this model with one more effect, fitted to its residuals on ``train``."""
        return self.with_effect(term, self._key_totals(train, term, movies, weight))

    def _sides(
        self, rows: DataFrame, movies: DataFrame | None, extra_keys: Sequence[str] = ()
    ) -> list[LookupTable]:
        """Return the lookup tables that add all effects and the ``extra_keys`` columns to ``rows``."""
        keys = {*extra_keys, *(key for term in self.effects for key in term.keys)}
        lookups = [
            term.side(table.select(*term.keys, term.name))
            for term, table in self.effects.items()
        ]
        if missing := sorted(keys - set(rows.columns)):
            if movies is None:
                raise ValueError(
                    f"The rows lack {missing}, and there is no movie list to take them from."
                )
            lookups.insert(0, ITEM.side(movies.select("item_id", *missing)))
        return lookups

    def _key_totals(
        self, train: DataFrame, term: Term, movies: DataFrame | None, weight: str | None
    ) -> DataFrame:
        """Compute each key's row count and its sum of ratings minus the effects fitted so far.

        If the term is item-level and the lookups would shuffle, the ratings are pre-aggregated by item.
        """
        item_effects = {
            fitted: table
            for fitted, table in self.effects.items()
            if fitted.is_of_movie(train)
        }
        row_effects = {
            fitted: table
            for fitted, table in self.effects.items()
            if fitted not in item_effects
        }
        item_model = replace(self, effects=item_effects)
        row_model = replace(self, effects=row_effects)
        rows = train.withColumns(
            {"rating": F.expr(CHECKED_RATING), "_times": F.expr(weight or "1")}
        )
        agg_exprs = alias_columns(n="sum(_times)", total="sum(_times * rating)")
        required_keys = [
            key for pending_term in (*row_effects, term) for key in pending_term.keys
        ]
        if term.is_of_movie(train) and all(
            key in train.columns for row_term in row_effects for key in row_term.keys
        ):
            if not all(
                can_broadcast(lookup.table)
                for lookup in item_model._sides(train, movies, required_keys)
            ):
                item_totals = materialize(
                    row_model._less_effects(rows).groupBy("item_id").agg(*agg_exprs)
                )
                rows = item_totals.selectExpr(
                    "item_id",
                    "n AS _times",
                    "coalesce(try_divide(total, n), 0) AS rating",
                )
                row_model, required_keys = replace(self, effects={}), term.keys
        residuals = row_model._less_effects(
            item_model._less_effects(rows, movies, required_keys)
        )
        return materialize(residuals.groupBy(*term.keys).agg(*agg_exprs))

    def _less_effects(
        self, rows: DataFrame, movies: DataFrame | None = None, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Subtract all effects from the ``rating`` of the training ``rows`` and add any missing ``keys`` columns."""
        # The effect tables already hold key counts for these rows, so hot key detection needs no extra scan.
        counts = {term.keys: table for term, table in self.effects.items()}
        lookups = [
            replace(lookup, counts=counts.get(lookup.keys))
            for lookup in self._sides(rows, movies, keys)
        ]
        residual_sql = " - ".join(["rating", *(term.name for term in self.effects)])
        return lookup_all(rows, lookups).withColumn("rating", F.expr(residual_sql))

    def with_effect(self, term: Term, totals: DataFrame) -> "EffectModel":
        """Return a copy with one more effect, given each key's ``n`` and ``total`` of ratings minus earlier effects."""
        residual_sum = f"total - n * {double_literal(self.mu)}"
        effect = f"({residual_sum}) / (n + {self.penalty if term.penalized else 0}D)"
        table = totals.selectExpr(
            *term.keys, "n", f"{residual_sum} AS s", f"{effect} AS {term.name}"
        )
        return replace(self, effects={**self.effects, term: table})

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the parameters and one table per effect into a new folder."""
        parameters = (
            self.mu,
            self.n_fit,
            self.penalty,
            [vars(term) for term in self.effects],
        )
        tables = {term.name: table for term, table in self.effects.items()}
        tables["parameters"] = create_literal_df(spark, [parameters], PARAMETER_SCHEMA)
        map_concurrently(
            spark, lambda name: tables[name].write.parquet(f"{folder}/{name}"), tables
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "EffectModel":
        parameters = (
            spark.read.schema(PARAMETER_SCHEMA).parquet(f"{folder}/parameters").first()
        )
        terms = [
            Term(name, tuple(keys), penalized)
            for name, keys, penalized in parameters.terms
        ]
        effects = {term: spark.read.parquet(f"{folder}/{term.name}") for term in terms}
        return cls(parameters.mu, parameters.n_fit, parameters.penalty, effects)


def fit_mean(train: DataFrame) -> EffectModel:
    """Fit a baseline model with no effects, which predicts the mean rating."""
    mu, n_fit = train.agg(F.avg("rating"), F.count("*")).first()
    return EffectModel(mu, n_fit, penalty=None)


def _should_fit_in_blocks(train: DataFrame, n_items: int) -> bool:
    """Return whether all ids are non-null bigints and there are too many users or items to broadcast."""
    if can_broadcast(train) or any(
        dtype != "bigint" for _, dtype in train.select(*USER_ITEM_KEY).dtypes
    ):
        return False
    has_null_id = "user_id IS NULL OR item_id IS NULL"
    max_keys = get_broadcast_threshold(train.sparkSession) / (2 * BYTES_PER_VALUE)
    if n_items > max_keys:
        # No need to count users here, and Parquet statistics let this filter skip row groups without nulls.
        return not train.filter(has_null_id).count()
    n_null_ids, n_users = train.selectExpr(
        f"count_if({has_null_id})", "approx_count_distinct(user_id)"
    ).first()
    return not n_null_ids and n_users > max_keys


def _extend_in_blocks(
    item_model: EffectModel,
    n_items: int,
    train: DataFrame,
    item_terms: Sequence[Term],
    movies: DataFrame | None,
) -> EffectModel:
    """Add the user effect and then the item-level terms, shuffling the ratings only once, as packed blocks."""
    items = item_model.effects[ITEM]
    mu = double_literal(item_model.mu)
    rows = train.selectExpr(*USER_ITEM_KEY, "1L AS n", "rating AS s")
    with cached_blocks(
        rows, "item_id", "user_id", n_items, n_rows=item_model.n_fit
    ) as edges:
        users = edges.weighted_sums(items.select("item_id", "b_i")).selectExpr(
            "user_id", "n", "s - b_i AS total"
        )
        model = item_model.with_effect(USER, materialize(users))
        if not item_terms:
            return model
        sums = edges.round_trip(
            items.selectExpr("item_id", f"{mu} + b_i AS offset"), item_model.penalty
        )
        item_means, keys = items.join(sums, "item_id"), {
            key for term in item_terms for key in term.keys
        }
        movie_cols = [] if movies is None else sorted(keys - {"item_id"})
        if movie_cols:
            item_means = item_means.join(
                movies.select("item_id", *movie_cols), "item_id", "left"
            )
        residual_sql = f"{mu} + (s - returned) / n - b_i AS rating"
        item_means = materialize(
            item_means.selectExpr(
                *keys & {"item_id"}, *movie_cols, "n AS times", residual_sql
            )
        )
    residual_model = replace(item_model, effects={})
    for term in item_terms:
        residual_model = residual_model.extend(item_means, term, weight="times")
    return replace(model, effects={**model.effects, **residual_model.effects})


def fit_effects(
    train: DataFrame,
    movies: DataFrame | None = None,
    terms: Sequence[Term] = STANDARD_TERMS,
    penalty: float = DEFAULT_PENALTY,
    weight: str | None = None,
) -> EffectModel:
    """Fit ``terms`` to valid ratings with one aggregation each; the first also yields the mean.

    ``weight`` optionally names a column of frequency weights.
    """
    first_term, *remaining = terms
    empty_model = EffectModel(mu=None, n_fit=0, penalty=float(penalty))
    totals = empty_model._key_totals(train, first_term, movies, weight)
    mu, n_fit = totals.selectExpr("sum(total) / sum(n)", "coalesce(sum(n), 0)").first()
    model = replace(empty_model, mu=mu, n_fit=n_fit).with_effect(first_term, totals)
    if (
        (first_term, *remaining[:1]) == (ITEM, USER)
        and not weight
        and n_fit >= MIN_ROWS_FOR_BLOCKS
    ):
        n_items = totals.count()
        if _should_fit_in_blocks(train, n_items):
            item_terms = list(
                takewhile(lambda term: term.is_of_movie(train), remaining[1:])
            )
            model = _extend_in_blocks(model, n_items, train, item_terms, movies)
            remaining = remaining[1 + len(item_terms) :]
    for term in remaining:
        model = model.extend(train, term, movies, weight)
    return model
