"""Brute-force DuckDB reference queries for the plans in ``recommendations``, suitable for small tables only."""

from ratewise.plans.common_sql import IS_USABLE, MODEL, SCORED_KNOWN, fitted, scored

_CANDIDATES = f"""{MODEL},
candidates AS (
    SELECT user_id, i.item_id, mu + b_i + b_u + b_g AS pred,
        row_number() OVER (PARTITION BY user_id ORDER BY round(b_i + b_g, 9) DESC, i.item_id) AS effects,
        row_number() OVER (PARTITION BY user_id ORDER BY n_i DESC, i.item_id) AS popularity
    FROM model_mean, model_users AS u, model_items AS i
    LEFT JOIN movies AS m ON m.item_id = i.item_id
    JOIN model_genres AS g ON g.genres IS NOT DISTINCT FROM m.genres
    WHERE NOT EXISTS (SELECT 1 FROM usable AS r WHERE r.user_id = u.user_id AND r.item_id = i.item_id))"""

TOP_UNSEEN = f"""
WITH {_CANDIDATES}
SELECT user_id, effects::INTEGER AS rank, item_id, pred FROM candidates WHERE effects <= 10"""

EXPOSURE = f"""
WITH {_CANDIDATES}
SELECT item_id, title, n_i AS n_ratings, count(*) AS n_lists, avg(effects) AS mean_rank
FROM candidates JOIN model_items USING (item_id) LEFT JOIN movies USING (item_id)
WHERE effects <= 10 GROUP BY item_id, title, n_i"""

_LIKED_PAIRS = "(SELECT DISTINCT user_id, item_id FROM known WHERE rating >= 4)"

HIT_RATES = f"WITH {_CANDIDATES} " + " UNION ALL ".join(
    f"""
SELECT '{ranker}' AS ranker, count(*) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
    avg((hits > 0)::INTEGER) AS hit_rate, avg(hits / liked) AS recall
FROM (
    SELECT count(*) AS liked, count(*) FILTER ({ranker} <= 10) AS hits
    FROM {_LIKED_PAIRS} JOIN candidates USING (user_id, item_id) GROUP BY user_id)"""
    for ranker in ("effects", "popularity")
)

_CO_RATED = f"""
latest AS (
    SELECT user_id, item_id, rating FROM ratings WHERE {IS_USABLE}
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1),
co_rated AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_users, avg(a.rating - b.rating) AS deviation,
        CASE WHEN min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
             THEN corr(a.rating, b.rating) END AS similarity
    FROM latest AS a JOIN latest AS b ON a.user_id = b.user_id AND a.item_id != b.item_id
    GROUP BY item_a, item_b HAVING n_users >= 2)"""

SLOPE_ONE_DEVIATIONS = f"WITH {_CO_RATED} SELECT * EXCLUDE (similarity) FROM co_rated WHERE item_a < item_b"

SLOPE_ONE_PREDICTIONS = f"""
WITH {_CO_RATED}
SELECT probe_id, count(n_users) AS n_items, sum((deviation + l.rating) * n_users) / sum(n_users) AS pred
FROM probe_ratings AS p LEFT JOIN latest AS l USING (user_id)
LEFT JOIN co_rated ON item_a = p.item_id AND item_b = l.item_id
GROUP BY probe_id"""

ITEM_NEIGHBOURS = f"""
WITH {_CO_RATED}
SELECT item_a AS item_id,
    (row_number() OVER (PARTITION BY item_a ORDER BY round(similarity, 9) DESC, n_users DESC, item_b))::INTEGER AS rank,
    item_b AS neighbour_id, n_users, similarity
FROM co_rated WHERE n_users >= 10 AND round(similarity, 9) > 0 QUALIFY rank <= 10"""

NEIGHBOUR_PREDICTIONS = f"""
WITH {SCORED_KNOWN}, {_CO_RATED}, {fitted("own", "usable")},
{scored("own", "(SELECT * FROM latest LEFT JOIN movies USING (item_id))")},
evidence AS (
    SELECT o.user_id, s.item_id, similarity, o.rating - o.pred AS error
    FROM ({ITEM_NEIGHBOURS}) AS s JOIN own_scored AS o ON o.item_id = neighbour_id)
SELECT probe_id, rating, m.pred AS baseline, count(error) AS n_neighbours,
    m.pred + coalesce(sum(similarity * error) / (sum(similarity) + 1), 0) AS pred
FROM model_scored AS m LEFT JOIN evidence USING (user_id, item_id) GROUP BY probe_id, rating, m.pred"""
