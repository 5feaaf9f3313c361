"""DuckDB reference queries for the expected results of the streaming jobs after all input is processed."""

from ratewise.plans.common_sql import (
    IS_KNOWN,
    IS_USABLE,
    MEAN_AND_SE,
    MODEL,
    USABLE,
    rmse,
    scored,
    snap_to_zero_sql,
)
from ratewise.plans.ingest_sql import parse_ratings_sql
from ratewise.plans.maintenance_sql import IS_RATING_OR_TOMBSTONE, RECEIVED_UTC

_LIVE_EVENTS_CTE = f"""
live AS (
    SELECT DISTINCT *, floor(epoch(received_at))::HUGEINT - ts AS delay
    FROM rating_feed LEFT JOIN movies USING (item_id) WHERE {IS_USABLE})"""

TOTALS_PER_FILE = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (NOT well_shaped) AS n_rejected,
    count(*) FILTER ({IS_USABLE}) AS n_usable, n_lines - n_rejected - n_usable AS n_unusable,
    avg(rating) FILTER ({IS_USABLE}) AS avg
FROM ({parse_ratings_sql("rating_lines")}) GROUP BY file_name"""

ENRICHED_EVENTS = f"""
WITH {USABLE}, {_LIVE_EVENTS_CTE}
SELECT event_id, user_id, item_id, rating, ts, title, genres, delay > 86400 AS is_late, NOT ({IS_KNOWN}) AS is_cold
FROM live"""

CURRENT_ITEM_EFFECTS = f"""
WITH winners AS (
    SELECT item_id, rating FROM rating_feed WHERE {IS_RATING_OR_TOMBSTONE}
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, event_id DESC) = 1),
effects AS (
    SELECT item_id, count(*) AS n, sum(rating - (SELECT avg(rating) FROM winners)) / (n + 5) AS b_i
    FROM winners WHERE rating IS NOT NULL GROUP BY item_id)
SELECT item_id, n, {snap_to_zero_sql("b_i")} FROM effects"""

FOLDED_IN_USER_EFFECTS = f"""
WITH {MODEL}, {_LIVE_EVENTS_CTE},
effects AS (
    SELECT user_id, count(*) - count(event_id) AS n_stored, count(event_id) AS n_new,
        sum(rating - (SELECT mu FROM model_mean) - coalesce(b_i, 0)) / (count(*) + 5) AS b_u
    FROM (SELECT * FROM usable UNION ALL BY NAME SELECT * FROM live) LEFT JOIN model_items USING (item_id)
    GROUP BY user_id HAVING n_new > 0)
SELECT user_id, n_stored, n_new, {snap_to_zero_sql("b_u")} FROM effects"""

DAILY_ERRORS = f"""
WITH {MODEL}, {_LIVE_EVENTS_CTE}, {scored("model", "live")}
SELECT {RECEIVED_UTC}::DATE AS received_day, count(pred) AS n_scored, count(*) - count(pred) AS n_unscored,
    {rmse()} AS rmse, rmse <= 0.86490 AS meets_target
FROM model_scored GROUP BY received_day"""

WEEKLY_GENRE_MEANS = f"""
WITH {_LIVE_EVENTS_CTE}, on_time AS MATERIALIZED (SELECT * FROM live WHERE delay BETWEEN -86400 AND 604800)
SELECT date_trunc('week', make_timestamp(ts * 1000000))::DATE AS week_start, genres, {MEAN_AND_SE}
FROM on_time GROUP BY week_start, genres"""
