"""DuckDB reference queries for the exact (non-approximate) plans in ``scoring``."""

from ratewise.plans.common_sql import (
    IS_USABLE,
    MODEL,
    SCORED_KNOWN,
    fitted,
    penalty,
    rmse,
    scored,
    snap_to_zero_sql,
)

_SCORED_PROBES = f"{MODEL}, {scored('model', 'probes')}"

MEAN_MODEL_ERROR = f"""
WITH {SCORED_KNOWN}
SELECT (SELECT count(*) FROM usable) AS n_fit, (SELECT mu FROM model_mean) AS mu,
    count(*) AS n_scored, {rmse("s.mu")} AS rmse
FROM model_scored AS s"""

PREDICTIONS = f"""
WITH {_SCORED_PROBES}
SELECT probe_id, {snap_to_zero_sql("b_i")}, {snap_to_zero_sql("b_u")}, {snap_to_zero_sql("b_g")}, pred FROM model_scored"""

PREDICTIONS_WITH_FALLBACK = f"""
WITH {_SCORED_PROBES}
SELECT probe_id, mu + coalesce(b_i, 0) + coalesce(b_u, 0) + coalesce(b_g, 0) AS pred,
    list_count([b_i, b_u, b_g])::INTEGER AS n_effects
FROM model_scored"""

_STRICT_ERROR = f"""
count(*) AS n, count(*) - count(pred) AS n_unscored, CASE WHEN n_unscored = 0 THEN {rmse()} END AS rmse"""

_EFFECT_STEPS = (
    ("item", "mu", "b_i"),
    ("user", "mu + b_i", "b_u"),
    ("genres", "mu + b_i + b_u", "b_g"),
)

ERRORS_BY_SCOPE = f"""
WITH {_SCORED_PROBES}
SELECT 'all' AS scope, {_STRICT_ERROR} FROM model_scored WHERE {IS_USABLE}
UNION ALL
SELECT 'known', {_STRICT_ERROR} FROM model_scored WHERE probe_id IN (SELECT probe_id FROM known)"""

PAIRED_GAINS = f"WITH {SCORED_KNOWN} " + " UNION ALL ".join(
    f"""
SELECT '{name}' AS added, count(*) AS n, avg(gain) AS mean_gain,
    stddev_samp(gain) / sqrt(count(*)) AS se, mean_gain > 2 * se AS is_clear
FROM (SELECT (rating - ({baseline})) ** 2 - (rating - ({baseline} + {effect})) ** 2 AS gain FROM model_scored)"""
    for name, baseline, effect in _EFFECT_STEPS
)

ERRORS_BY_SUPPORT = f"""
WITH {SCORED_KNOWN}, {fitted("plain", "usable", penalty(0))}, {scored("plain", "known")}
SELECT (10 ** floor(log10(n_i + 0.5)))::BIGINT AS item_band, (10 ** floor(log10(n_u + 0.5)))::BIGINT AS user_band,
    count(*) AS n, {rmse("plain_pred")} AS rmse_plain, {rmse()} AS rmse_reg
FROM model_scored JOIN (SELECT probe_id, pred AS plain_pred FROM plain_scored) USING (probe_id)
GROUP BY item_band, user_band"""

ERRORS_BY_GENRES = f"""
WITH {SCORED_KNOWN}
SELECT genres, count(*) AS n, avg(rating - pred) AS mean_error, avg(abs(rating - pred)) AS mae, {rmse()} AS rmse
FROM model_scored GROUP BY genres"""

CALIBRATION = f"""
WITH {SCORED_KNOWN}
SELECT floor(round(pred, 9) * 2) / 2 AS band, count(*) AS n,
    avg(pred) AS mean_pred, avg(rating) AS mean_rating, {rmse()} AS rmse
FROM model_scored GROUP BY band"""

LARGEST_ERRORS = f"""
WITH {SCORED_KNOWN}
SELECT (row_number() OVER (ORDER BY round(abs(rating - pred), 9) DESC, probe_id))::INTEGER AS rank,
    probe_id, user_id, item_id, title, rating, pred
FROM model_scored QUALIFY rank <= 100"""
