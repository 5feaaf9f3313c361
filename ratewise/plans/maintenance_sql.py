"""DuckDB reference queries for the ``maintenance`` jobs."""

from ratewise.plans.common_sql import IS_USABLE, KNOWN, rmse, score_per_run_sql

IS_RATING_OR_TOMBSTONE = "user_id IS NOT NULL AND item_id IS NOT NULL AND coalesce(rating BETWEEN 0 AND 5, true)"

RECEIVED_UTC = "make_timestamp(epoch_us(received_at))"

CURRENT_RATINGS = f"""
WITH candidates AS (
    SELECT *, 'stored' AS source FROM ratings WHERE {IS_USABLE}
    UNION ALL BY NAME
    SELECT *, 'feed' AS source FROM rating_feed WHERE {IS_RATING_OR_TOMBSTONE}),
winners AS (
    SELECT user_id, item_id, rating, ts, source FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, source, event_id DESC, rating DESC) = 1)
SELECT * FROM winners WHERE rating IS NOT NULL"""


def _latest_edit_sql(column: str) -> str:
    return f"""(
    SELECT item_id, {column} AS new_{column} FROM movie_edits WHERE {column} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1)"""


EDITED_MOVIES = f"""
SELECT item_id, coalesce(new_title, m.title) AS title, coalesce(new_genres, m.genres) AS genres,
    CASE WHEN m.item_id IS NULL THEN 'inserted'
         WHEN coalesce(new_title, m.title) IS DISTINCT FROM m.title THEN 'updated'
         WHEN coalesce(new_genres, m.genres) IS DISTINCT FROM m.genres THEN 'updated'
         ELSE 'unchanged' END AS status
FROM (SELECT item_id FROM movies UNION SELECT item_id FROM movie_edits WHERE item_id IS NOT NULL)
LEFT JOIN movies AS m USING (item_id)
LEFT JOIN {_latest_edit_sql("title")} USING (item_id)
LEFT JOIN {_latest_edit_sql("genres")} USING (item_id)"""

MONTHLY_MODELS = f"""
WITH {KNOWN},
deliveries AS (
    SELECT DISTINCT *, date_trunc('month', {RECEIVED_UTC})::DATE AS arrived
    FROM rating_feed LEFT JOIN movies USING (item_id)),
months AS (SELECT DISTINCT arrived AS run FROM deliveries),
history AS (
    SELECT * FROM usable, months
    UNION ALL BY NAME
    SELECT * FROM deliveries JOIN months ON arrived <= run WHERE {IS_USABLE}),
{score_per_run_sql("history", "(SELECT * FROM known, months)")}
SELECT run AS refresh_month, count(rating) AS n_fit, count(DISTINCT user_id) AS n_users,
    count(DISTINCT item_id) AS n_items, avg(rating) AS mu, min(rmse) AS rmse
FROM months LEFT JOIN history USING (run)
LEFT JOIN (SELECT run, {rmse()} AS rmse FROM run_scored GROUP BY run) USING (run)
GROUP BY run"""
