"""Common table expressions shared by the jobs' DuckDB reference queries.

They favour a direct implementation over speed, so that they share no optimizations with the Spark code.
"""

IS_USABLE = "user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 0 AND 5"

FACTS = "facts AS (SELECT user_id, item_id, rating, ts, title, genres FROM ratings LEFT JOIN movies USING (item_id))"

USABLE = f"{FACTS}, usable AS (SELECT * FROM facts WHERE {IS_USABLE})"

IS_KNOWN = "user_id IN (SELECT user_id FROM usable) AND item_id IN (SELECT item_id FROM usable)"

KNOWN = f"""{USABLE},
probes AS (SELECT * FROM probe_ratings LEFT JOIN movies USING (item_id)),
known AS (SELECT * FROM probes WHERE {IS_USABLE} AND {IS_KNOWN})"""

PENALTY_GRID = "SELECT k / 10 AS lam FROM range(10, 101) AS tenths(k)"

MEAN_AND_SE = (
    "count(*) AS n, avg(rating) AS avg, stddev_samp(rating) / sqrt(count(*)) AS se"
)


def penalty(value: float) -> str:
    return f"SELECT {value}::DOUBLE AS lam"


def snap_to_zero_sql(column: str) -> str:
    return f"CASE WHEN abs({column}) <= 1e-9 THEN 0 ELSE {column} END AS {column}"


def rmse(prediction: str = "pred") -> str:
    return f"sqrt(avg((rating - ({prediction})) ** 2))"


def is_best(score: str = "rmse", ties: str = "lam", within: str = "") -> str:
    is_top_ranked = (
        f"row_number() OVER ({within} ORDER BY {score} NULLS LAST, {ties}) = 1"
    )
    return f"{score} IS NOT NULL AND {is_top_ranked} AS is_best"


def fitted(name: str, table: str, penalties: str = penalty(5)) -> str:
    """Build the CTEs that fit one model per ``lam``.

    Defines ``<name>_mean``, ``<name>_items``, ``<name>_users`` and ``<name>_genres``.
    """
    return f"""
{name}_mean AS (SELECT lam, (SELECT avg(rating) FROM {table}) AS mu FROM ({penalties})),
{name}_items AS (
    SELECT lam, item_id, count(*) AS n_i, sum(rating - mu) / (count(*) + lam) AS b_i
    FROM {table}, {name}_mean GROUP BY lam, item_id),
{name}_users AS (
    SELECT lam, user_id, count(*) AS n_u, sum(rating - mu - b_i) / (count(*) + lam) AS b_u
    FROM {table} JOIN {name}_items USING (item_id) JOIN {name}_mean USING (lam) GROUP BY lam, user_id),
{name}_genres AS (
    SELECT lam, genres, count(*) AS n_g, sum(rating - mu - b_i - b_u) / (count(*) + lam) AS b_g
    FROM {table} JOIN {name}_items USING (item_id) JOIN {name}_users USING (lam, user_id)
    JOIN {name}_mean USING (lam) GROUP BY lam, genres)"""


def scored(name: str, table: str) -> str:
    """Build the ``<name>_scored`` CTE, which adds each ``fitted`` model's effects and prediction to ``table``."""
    return f"""
{name}_scored AS (
    SELECT r.*, m.lam, mu, n_i, b_i, n_u, b_u, b_g, mu + b_i + b_u + b_g AS pred
    FROM {table} AS r JOIN {name}_mean AS m ON true
    LEFT JOIN {name}_items AS i ON i.lam = m.lam AND i.item_id = r.item_id
    LEFT JOIN {name}_users AS u ON u.lam = m.lam AND u.user_id = r.user_id
    LEFT JOIN {name}_genres AS g ON g.lam = m.lam AND g.genres IS NOT DISTINCT FROM r.genres)"""


def score_per_run_sql(train: str, test: str) -> str:
    """Build the CTEs that fit one model per ``run`` and score that run's test rows as ``run_scored``."""
    return f"""
run_mean AS (SELECT run, count(*) AS n_fit, avg(rating) AS mu FROM {train} GROUP BY run),
run_items AS (
    SELECT run, item_id, sum(rating - mu) / (count(*) + 5) AS b_i
    FROM {train} JOIN run_mean USING (run) GROUP BY run, item_id),
run_users AS (
    SELECT run, user_id, sum(rating - mu - b_i) / (count(*) + 5) AS b_u
    FROM {train} JOIN run_mean USING (run) JOIN run_items USING (run, item_id) GROUP BY run, user_id),
run_genres AS (
    SELECT run AS genres_run, genres AS category, sum(rating - mu - b_i - b_u) / (count(*) + 5) AS b_g
    FROM {train} JOIN run_mean USING (run) JOIN run_items USING (run, item_id)
    JOIN run_users USING (run, user_id) GROUP BY run, genres),
run_scored AS (
    SELECT *, mu + coalesce(b_i, 0) + coalesce(b_u, 0) + coalesce(b_g, 0) AS pred
    FROM {test} JOIN run_mean USING (run)
    LEFT JOIN run_items USING (run, item_id) LEFT JOIN run_users USING (run, user_id)
    LEFT JOIN run_genres ON genres_run = run AND category IS NOT DISTINCT FROM genres)"""


def stratified_draw_sql(name: str, table: str, seed: int, divisor: int) -> str:
    """Build the ``<name>`` CTE, which adds ``stratum`` and the ``held`` and ``warm`` holdout flags to ``table``."""
    return f"""
{name}_breaks AS (
    SELECT min(rating) AS lowest, list_distinct(quantile_cont(rating, [0.25, 0.5, 0.75])) AS quartiles
    FROM {table}),
{name}_strata AS (
    SELECT r.*, len([q FOR q IN quartiles IF lowest < q AND q < rating])::INTEGER AS stratum
    FROM {table} AS r, {name}_breaks),
{name}_held AS MATERIALIZED (
    SELECT *, row_number() OVER (
            PARTITION BY stratum ORDER BY md5('{seed}:' || user_id || ':' || item_id), rating, ts NULLS LAST
        ) <= ceil(count(*) OVER (PARTITION BY stratum) / {divisor}) AS held
    FROM {name}_strata),
{name} AS MATERIALIZED (
    SELECT *, held
        AND user_id IN (SELECT user_id FROM {name}_held WHERE NOT held)
        AND item_id IN (SELECT item_id FROM {name}_held WHERE NOT held) AS warm
    FROM {name}_held)"""


SPLITS_OF_USABLE = f"""{stratified_draw_sql("first_draw", "usable", 1, 10)},
dev AS (SELECT * EXCLUDE (stratum, held, warm) FROM first_draw WHERE NOT warm),
validation AS (SELECT * EXCLUDE (stratum, held, warm) FROM first_draw WHERE warm),
{stratified_draw_sql("second_draw", "dev", 9, 5)},
train AS (SELECT * EXCLUDE (stratum, held, warm) FROM second_draw WHERE NOT held),
test AS (SELECT * EXCLUDE (stratum, held, warm) FROM second_draw WHERE warm)"""

SPLITS = f"{USABLE}, {SPLITS_OF_USABLE}"

MODEL = f"{KNOWN}, {fitted('model', 'usable')}"

SCORED_KNOWN = f"{MODEL}, {scored('model', 'known')}"
