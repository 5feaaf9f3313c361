"""DuckDB SQL reference queries for the ``analysis`` jobs."""

from ratewise.plans.common_sql import (
    PENALTY_GRID,
    SPLITS,
    fitted,
    is_best,
    penalty,
    rmse,
    scored,
    snap_to_zero_sql,
)

_METHODS = "methods(depth, method) AS (VALUES (0, 'mean'), (1, 'item'), (2, 'item_user'), (3, 'item_user_genre'))"


def _errors(name: str, penalties: str) -> str:
    """Build the CTEs for ``<name>_errors``, the test RMSE of every method at each penalty."""
    return f"""{fitted(name, "train", penalties)}, {scored(name, "test")},
{name}_totals AS (
    SELECT lam, count(rating) AS n_scored,
        [{rmse("s.mu")}, {rmse("s.mu + b_i")}, {rmse("s.mu + b_i + b_u")}, {rmse()}] AS errors
    FROM {name}_mean LEFT JOIN {name}_scored AS s USING (lam) GROUP BY lam),
{name}_errors AS (SELECT depth, method, lam, n_scored, errors[depth + 1] AS rmse FROM {name}_totals, methods)"""


_BEST_PENALTY = "SELECT min(lam) AS lam FROM curves WHERE is_best AND depth = 3"

_ANALYSIS = f"""{SPLITS}, {_METHODS}, {_errors("plain", penalty(0))}, {_errors("tuned", PENALTY_GRID)},
curves AS (SELECT *, {is_best(within="PARTITION BY depth")} FROM tuned_errors WHERE depth > 0),
{fitted("final", "dev", _BEST_PENALTY)}, {scored("final", "validation")},
validated AS (
    SELECT lam, mu, (SELECT count(*) FROM dev) AS n_fit, n_scored, rmse
    FROM final_mean, (SELECT count(*) AS n_scored, {rmse()} AS rmse FROM final_scored))"""

UNPENALIZED_ERRORS = f"""
WITH {_ANALYSIS}
SELECT depth + 1 AS step, method, n_scored, rmse,
    round_even(100 - 100 * rmse / nullif(lag(rmse) OVER (ORDER BY depth), 0), 2) AS improvement_pct
FROM plain_errors"""

EXTREME_ITEMS = f"""
WITH {_ANALYSIS}, sides(side, direction) AS (VALUES ('best', -1), ('worst', 1))
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY direction * round(b_i, 9), item_id))::INTEGER AS rank,
    item_id, title, {snap_to_zero_sql("b_i")}, n_i AS n
FROM sides, plain_items LEFT JOIN movies USING (item_id) QUALIFY rank <= 10"""

PENALTY_CURVES = f"WITH {_ANALYSIS} SELECT 'reg_' || method AS method, lam, rmse, is_best FROM curves"

VALIDATION_SCORE = (
    f"WITH {_ANALYSIS} SELECT *, rmse <= 0.86490 AS meets_target FROM validated"
)

LEADERBOARD = f"""
WITH {_ANALYSIS}
SELECT depth + 1 AS step, method, CASE WHEN depth > 0 THEN lam END AS lam, n_scored, rmse FROM plain_errors
UNION ALL
SELECT depth + 4, 'reg_' || method, min(lam) FILTER (is_best), min(n_scored), min(rmse)
FROM curves GROUP BY depth, method
UNION ALL
SELECT 8, 'final', lam, n_scored, rmse FROM validated"""
