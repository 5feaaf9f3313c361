"""DuckDB reference queries for the ``history`` jobs."""

from ratewise.plans.common_sql import IS_USABLE

PRIOR_ROWS_WINDOW = "ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

POINT_IN_TIME_EFFECTS = f"""
WITH with_items AS (
    SELECT *, coalesce(avg(rating) OVER ({PRIOR_ROWS_WINDOW}), 2.5) AS mu, count(*) OVER of_item AS n_item,
        coalesce(sum(rating) OVER of_item, 0) AS item_sum
    FROM ratings WHERE {IS_USABLE} AND ts BETWEEN 1 AND 4102444799
    WINDOW of_item AS (PARTITION BY item_id {PRIOR_ROWS_WINDOW})),
with_users AS (
    SELECT *, count(*) OVER of_user AS n_user, coalesce(sum(rating - mu - b_i) OVER of_user, 0) AS user_sum
    FROM (SELECT *, (item_sum - n_item * mu) / (n_item + 5) AS b_i FROM with_items)
    WINDOW of_user AS (PARTITION BY user_id {PRIOR_ROWS_WINDOW}))
SELECT user_id, item_id, rating, ts, n_item, n_user, mu, b_i, user_sum / (n_user + 5) AS b_u, mu + b_i + b_u AS pred
FROM with_users"""

RATING_CORE = f"""
WITH RECURSIVE peeled AS (
    SELECT DISTINCT user_id, item_id, false AS is_final, 0::BIGINT AS n_items, 0::BIGINT AS n_users
    FROM ratings WHERE {IS_USABLE}
    UNION ALL
    SELECT * FROM (
        SELECT user_id, item_id, min(least(n_items, n_users)) OVER () >= 10 AS is_final, n_items, n_users
        FROM (
            SELECT user_id, item_id, count(*) OVER (PARTITION BY user_id) AS n_items,
                count(*) OVER (PARTITION BY item_id) AS n_users
            FROM peeled WHERE NOT is_final))
    WHERE least(n_items, n_users) >= 10)
SELECT user_id, item_id, rating, ts, n_items, n_users
FROM ratings JOIN peeled USING (user_id, item_id) WHERE is_final AND {IS_USABLE}"""
