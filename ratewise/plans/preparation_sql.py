"""DuckDB reference queries for the ``preparation`` jobs."""

from ratewise.plans.common_sql import (
    FACTS,
    IS_USABLE,
    KNOWN,
    SPLITS,
    USABLE,
    stratified_draw_sql,
)

LABELLED_SPLITS = f"""
WITH {SPLITS}
SELECT *, 'validation' AS split FROM validation
UNION ALL
SELECT * EXCLUDE (stratum, held, warm), CASE WHEN NOT held THEN 'train' WHEN warm THEN 'test' ELSE 'dropped' END
FROM second_draw"""

QUALITY_CHECKS = f"""
WITH {USABLE},
checked AS (
    SELECT CASE WHEN user_id IS NULL THEN 'missing_user'
                WHEN item_id IS NULL THEN 'missing_item'
                WHEN rating IS NULL OR isnan(rating) THEN 'missing_rating'
                WHEN rating < 0 OR rating > 5 THEN 'off_scale'
                ELSE 'usable' END AS outcome
    FROM ratings)
SELECT check_name, count(outcome) AS n_rows
FROM (SELECT unnest(['missing_user', 'missing_item', 'missing_rating', 'off_scale', 'usable']) AS check_name)
LEFT JOIN checked ON outcome = check_name GROUP BY check_name
UNION ALL SELECT 'unlisted_item', count(*) FROM usable WHERE item_id NOT IN (SELECT item_id FROM movies)
UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT (user_id, item_id, rating, ts)) FROM usable
UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, item_id)) FROM usable"""

ENRICHED_RATINGS = f"WITH {FACTS} SELECT * FROM facts"

KNOWN_PROBES = f"WITH {KNOWN} SELECT probe_id, user_id, item_id, rating, ts FROM known"

COLD_PROBES = f"""
WITH {KNOWN}
SELECT *, CASE WHEN user_id IN (SELECT user_id FROM usable) THEN 'item'
               WHEN item_id IN (SELECT item_id FROM usable) THEN 'user' ELSE 'both' END AS cold
FROM probes WHERE {IS_USABLE} AND probe_id NOT IN (SELECT probe_id FROM known)"""

STRATIFIED_SAMPLE = f"""
WITH {USABLE}, {stratified_draw_sql("draw", "usable", 1, 10)}
SELECT user_id, item_id, rating, ts, stratum, held FROM draw"""

HOLDOUT_COLD_TO_TRAIN = f"""
WITH {USABLE}, {stratified_draw_sql("draw", "usable", 1, 10)}
SELECT user_id, item_id, rating, ts, title, genres,
    CASE WHEN warm THEN 'validation' ELSE 'dev' END AS split, held AND NOT warm AS given_back
FROM draw"""

HOLDOUT_DROPPING_COLD = f"""
WITH {USABLE}, {stratified_draw_sql("draw", "usable", 9, 5)}
SELECT user_id, item_id, rating, ts, CASE WHEN warm THEN 'test' ELSE 'train' END AS split
FROM draw WHERE warm OR NOT held"""

SPLIT_AUDIT = f"""
WITH parts AS MATERIALIZED ({LABELLED_SPLITS})
SELECT split, count(*) AS n, count(DISTINCT (user_id, item_id)) AS n_pairs,
    avg(rating) AS avg, stddev_samp(rating) / sqrt(count(*)) AS se,
    count(*) FILTER (EXISTS (
        SELECT 1 FROM parts AS fitted_on
        WHERE (fitted_on.user_id, fitted_on.item_id) = (p.user_id, p.item_id)
        AND (p.split = 'test' AND fitted_on.split = 'train' OR p.split = 'validation' AND fitted_on.split != p.split)
    )) AS n_leaked
FROM parts AS p GROUP BY split"""
