"""DuckDB reference queries for the ``effects`` jobs."""

from ratewise.plans.common_sql import MODEL, fitted, penalty, scored, snap_to_zero_sql

_BOTH_MODELS = f"{MODEL}, {fitted('plain', 'usable', penalty(0))}"

ITEM_EFFECTS = f"WITH {_BOTH_MODELS} SELECT item_id, n_i AS n, {snap_to_zero_sql('b_i')} FROM plain_items"

USER_EFFECTS = f"WITH {_BOTH_MODELS} SELECT user_id, n_u AS n, {snap_to_zero_sql('b_u')} FROM plain_users"

GENRE_EFFECTS = f"WITH {_BOTH_MODELS} SELECT genres, n_g AS n, {snap_to_zero_sql('b_g')} FROM plain_genres"

PENALIZED_ITEM_EFFECTS = f"""
WITH {MODEL}
SELECT item_id, n, b_i * (n + 5) AS s, b_i FROM (SELECT item_id, n_i AS n, {snap_to_zero_sql("b_i")} FROM model_items)"""

PENALIZED_USER_EFFECTS = (
    f"WITH {MODEL} SELECT user_id, n_u AS n, {snap_to_zero_sql('b_u')} FROM model_users"
)

PENALIZED_GENRE_EFFECTS = (
    f"WITH {MODEL} SELECT genres, n_g AS n, {snap_to_zero_sql('b_g')} FROM model_genres"
)

ITEM_RANKS = f"""
WITH {_BOTH_MODELS},
both_effects AS (
    SELECT item_id, p.n_i AS n, p.b_i, m.b_i AS reg_b_i FROM plain_items AS p JOIN model_items AS m USING (item_id))
SELECT item_id, title, n, {snap_to_zero_sql("b_i")}, {snap_to_zero_sql("reg_b_i")},
    row_number() OVER (ORDER BY round(b_i, 9) DESC, item_id) AS rank,
    row_number() OVER (ORDER BY round(reg_b_i, 9) DESC, item_id) AS reg_rank
FROM both_effects LEFT JOIN movies USING (item_id)"""

BEST_ITEMS_PER_GENRES = f"""
WITH {MODEL}
SELECT genres, (row_number() OVER (PARTITION BY genres ORDER BY round(b_i, 9) DESC, item_id))::INTEGER AS rank,
    item_id, title, n_i AS n, {snap_to_zero_sql("b_i")}
FROM model_items LEFT JOIN movies USING (item_id) QUALIFY rank <= 10"""

ITEM_REPORT = f"""
WITH {_BOTH_MODELS}
SELECT item_id, title, genres, n_i AS n, {snap_to_zero_sql("b_i")} FROM plain_items LEFT JOIN movies USING (item_id)"""

ITEM_TRENDS = f"""
WITH {MODEL}, {scored("model", "usable")},
points AS (
    SELECT item_id, title, rating - b_u AS y, ts / 31557600 AS x FROM model_scored WHERE ts BETWEEN 1 AND 4102444799),
lines AS (
    SELECT item_id, count(*) AS n, regr_slope(y, x) AS stars_per_year, regr_intercept(y, x) AS intercept
    FROM points GROUP BY item_id HAVING n > 2 AND min(x) < max(x))
SELECT item_id, n, stars_per_year,
    sqrt(sum((y - intercept - stars_per_year * x) ** 2) / (n - 2) / (n * var_pop(x))) AS se,
    abs(stars_per_year) > 1e-9 + se * coalesce([12.706, 4.303, 3.182, 2.776, 2.571][n - 2],
        1.95996 + 2.37227 / (n - 2) + 2.8225 / (n - 2) ** 2 + 2.55585 / (n - 2) ** 3) AS is_clear, title
FROM points JOIN lines USING (item_id) GROUP BY item_id, n, stars_per_year, title"""
