"""DuckDB reference queries for the plans in ``tuning``."""

from itertools import permutations

from ratewise.plans.common_sql import (
    IS_USABLE,
    KNOWN,
    MODEL,
    PENALTY_GRID,
    USABLE,
    stratified_draw_sql,
    fitted,
    is_best,
    rmse,
    scored,
    score_per_run_sql,
)

_FOLD = "('0x' || md5('9:' || user_id || ':' || item_id)[:8])::BIGINT % 5"

# SQL expression for each effect's grouping key.
_CATEGORIES = {
    "item": "item_id",
    "user": "user_id",
    "genres": "genres",
    "release_year": r"nullif(regexp_extract(title, '\(([0-9]{4})\) *\z', 1), '')",
    "week": "(ts::HUGEINT - (ts % 604800 + 604800) % 604800) // 604800",
}


def _build_penalty_curve_sql(prediction_expr: str) -> str:
    return f"""
WITH {KNOWN}, {fitted("grid", "usable", PENALTY_GRID)}, {scored("grid", "known")},
curve AS (SELECT lam, {rmse(prediction_expr)} AS rmse FROM grid_mean LEFT JOIN grid_scored AS s USING (lam) GROUP BY lam)
SELECT *, {is_best()} FROM curve"""


ITEM_PENALTY_CURVE = _build_penalty_curve_sql("s.mu + b_i")

ITEM_USER_PENALTY_CURVE = _build_penalty_curve_sql("s.mu + b_i + b_u")

ITEM_USER_GENRE_PENALTY_CURVE = _build_penalty_curve_sql("pred")

TWO_WAY_PENALTY_GRID = f"""
WITH {KNOWN}, {fitted("grid", "usable", "SELECT k::INTEGER AS lam FROM range(1, 11) AS whole(k)")},
points AS (SELECT a.lam, b.lam AS lam_user, a.mu FROM grid_mean AS a, grid_mean AS b),
errors AS (
    SELECT lam, lam_user, {rmse("mu + b_i + b_u * (n_u + lam) / (n_u + lam_user)")} AS rmse
    FROM known JOIN grid_items USING (item_id) JOIN grid_users USING (lam, user_id) JOIN points USING (lam)
    GROUP BY lam, lam_user)
SELECT lam AS lam_item, lam_user, rmse, {is_best(ties="lam, lam_user")}
FROM points LEFT JOIN errors USING (lam, lam_user)"""


def _build_fold_errors_sql(fold: int) -> str:
    return f"""(
WITH others AS (SELECT * FROM folded WHERE fold != {fold}),
own AS (
    SELECT * FROM folded
    WHERE fold = {fold} AND user_id IN (SELECT user_id FROM others) AND item_id IN (SELECT item_id FROM others)),
{fitted("grid", "others", PENALTY_GRID)}, {scored("grid", "own")}
SELECT lam, count(rating) AS n, {rmse()} AS rmse FROM grid_mean LEFT JOIN grid_scored USING (lam) GROUP BY lam)"""


CROSS_VALIDATED_CURVE = f"""
WITH {USABLE},
folded AS (SELECT *, {_FOLD} AS fold FROM usable),
curve AS (
    SELECT lam, sum(n)::BIGINT AS n_scored, avg(rmse) AS mean_rmse, stddev_samp(rmse) AS sd_rmse
    FROM ({" UNION ALL ".join(map(_build_fold_errors_sql, range(5)))}) GROUP BY lam)
SELECT *, {is_best("mean_rmse")} FROM curve"""


def _build_holdout_error_sql(seed: int) -> str:
    return f"""(
WITH {stratified_draw_sql("draw", "usable", seed, 5)},
train AS (SELECT * FROM draw WHERE NOT held), test AS (SELECT * FROM draw WHERE warm),
{fitted("model", "train")}, {scored("model", "test")}
SELECT {seed} AS seed, (SELECT count(*) FROM train) AS n_fit, count(*) AS n_scored, {rmse()} AS rmse
FROM model_scored)"""


ERRORS_BY_SEED = f"WITH {USABLE} SELECT * FROM ({' UNION ALL '.join(map(_build_holdout_error_sql, range(1, 6)))})"

ERRORS_BY_YEAR = f"""
WITH {USABLE},
dated AS (
    SELECT *, year(make_timestamp(CASE WHEN ts BETWEEN 1 AND 4102444799 THEN ts END * 1000000))::INTEGER AS run
    FROM usable),
history AS (
    SELECT dated.* REPLACE (later.run AS run)
    FROM dated JOIN (SELECT DISTINCT run FROM dated) AS later ON dated.run < later.run),
{score_per_run_sql("history", "dated")}
SELECT run AS rating_year, n_fit, count(*) AS n_scored,
    count(*) FILTER (b_i IS NULL OR b_u IS NULL) AS n_cold, {rmse()} AS rmse
FROM run_scored GROUP BY run, n_fit"""


def _build_residuals_sql(effects: tuple[str, ...]) -> str:
    """Build a subquery of training rows and known probes with the residual ``error`` after fitting ``effects`` in order."""
    if not effects:
        return """(
SELECT *, rating - (SELECT avg(rating) FROM usable) AS error
FROM (SELECT *, true AS trains FROM usable UNION ALL BY NAME SELECT *, false AS trains FROM known))"""
    return f"""(
SELECT * REPLACE (
    error - coalesce(sum(error) FILTER (trains) OVER same, 0) / (count(*) FILTER (trains) OVER same + 5) AS error)
FROM {_build_residuals_sql(effects[:-1])} WINDOW same AS (PARTITION BY {_CATEGORIES[effects[-1]]}))"""


_KNOWN_RMSE = "sqrt(avg(error ** 2) FILTER (NOT trains)) AS rmse"

ERRORS_BY_EFFECT_ORDER = f"WITH {KNOWN} " + " UNION ALL ".join(
    f"SELECT '{','.join(order)}' AS key_order, {_KNOWN_RMSE} FROM {_build_residuals_sql(order)}"
    for order in permutations(("item", "user", "genres"))
)

ERRORS_WITH_EXTRA_EFFECTS = f"WITH {KNOWN} " + " UNION ALL ".join(
    f"""
SELECT {step} AS step, '{name}' AS added, count(DISTINCT [{key_expr}]) FILTER (trains) AS n_keys, {_KNOWN_RMSE}
FROM {_build_residuals_sql(tuple(_CATEGORIES)[:step])}"""
    for step, (name, key_expr) in enumerate(_CATEGORIES.items(), start=1)
)


def _build_variance_components_sql(effect: str, key: str, residual_expr: str) -> str:
    return f"""
SELECT '{effect}' AS effect, count(*) AS n_keys,
    CASE WHEN n_keys > 1 THEN sum(variance * (n - 1)) / nullif(sum(n - 1), 0) END AS within_variance,
    CASE WHEN within_variance IS NOT NULL THEN greatest(var_samp(mean) - within_variance * avg(1 / n), 0) END
        AS between_variance,
    within_variance / nullif(between_variance, 0) AS lam
FROM (SELECT count(*) AS n, avg({residual_expr}) AS mean, var_samp({residual_expr}) AS variance FROM model_scored GROUP BY {key})
"""


VARIANCE_COMPONENTS = f"""
WITH {MODEL}, {scored("model", "usable")}
{_build_variance_components_sql("b_i", "item_id", "rating")}
UNION ALL {_build_variance_components_sql("b_u", "user_id", "rating - b_i")}
UNION ALL {_build_variance_components_sql("b_g", "genres", "rating - b_i - b_u")}"""

ERRORS_BY_TRAINING_FRACTION = f"""
WITH {KNOWN},
fifths AS (SELECT k::INTEGER AS run FROM range(1, 6) AS counted(k)),
shares AS (SELECT * FROM usable JOIN fifths ON {_FOLD} < run),
{score_per_run_sql("shares", f"(SELECT * FROM probes, fifths WHERE {IS_USABLE})")}
SELECT run / 5 AS share, n_fit, count(*) AS n_scored,
    count(*) FILTER (b_i IS NULL OR b_u IS NULL) AS n_cold, {rmse()} AS rmse
FROM run_scored GROUP BY run, n_fit"""

ERRORS_ON_LATEST_RATINGS = f"""
WITH {USABLE},
marked AS (
    SELECT *, count(DISTINCT item_id) OVER (PARTITION BY user_id) > 1
        AND count(dated) OVER (PARTITION BY user_id) > 0
        AND item_id = first(item_id) OVER (PARTITION BY user_id ORDER BY dated DESC NULLS LAST, item_id DESC) AS held
    FROM (SELECT *, CASE WHEN ts BETWEEN 1 AND 4102444799 THEN ts END AS dated FROM usable)),
train AS (SELECT * FROM marked WHERE NOT held),
test AS (SELECT * FROM marked WHERE held AND item_id IN (SELECT item_id FROM train)),
{fitted("model", "train")}, {scored("model", "test")},
ladder AS (
    SELECT unnest([1, 2, 3, 4]) AS step, unnest(['mean', 'item', 'item_user', 'item_user_genre']) AS method,
        count(*) AS n_scored, unnest([{rmse("mu")}, {rmse("mu + b_i")}, {rmse("mu + b_i + b_u")}, {rmse()}]) AS rmse
    FROM model_scored)
SELECT method, n_scored, rmse,
    round_even(100 - 100 * rmse / nullif(lag(rmse) OVER (ORDER BY step), 0), 2) AS improvement_pct
FROM ladder"""
