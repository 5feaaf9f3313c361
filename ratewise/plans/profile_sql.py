"""DuckDB reference queries for the exact (non-approximate) plans in ``profile``."""

from ratewise.plans.common_sql import FACTS, MEAN_AND_SE, SPLITS, USABLE

_COLUMNS = ("user_id", "item_id", "rating", "ts", "title", "genres")


def _count_distinct_sql(column: str, table: str) -> str:
    return f"(SELECT count(*) FROM (SELECT DISTINCT {column} FROM {table}))"


def _missing_values_sql(table: str) -> str:
    conditions = {name: f"{name} IS NULL" for name in _COLUMNS} | {
        "rating": "rating IS NULL OR isnan(rating)"
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, count(*) FILTER ({condition}) AS n_missing, count(*) AS n_rows FROM {table}"
        for name, condition in conditions.items()
    )


def _histogram_sql(key: str, table: str) -> str:
    return f"""
SELECT bin, lo, hi, count(c) AS n_keys
FROM (SELECT k::INTEGER AS bin, (k - 0.5) * 1000 / 99 AS lo, (k + 0.5) * 1000 / 99 AS hi FROM range(100) AS bins(k))
LEFT JOIN (SELECT count(*) AS c FROM {table} GROUP BY {key} HAVING c <= 1000) ON lo < c AND c <= hi
GROUP BY bin, lo, hi"""


def _supported_means_sql(table: str) -> str:
    return f"""
SELECT genres, {MEAN_AND_SE} FROM {table}
GROUP BY genres HAVING n >= least(50000, (SELECT count(*) FROM {table}) / 100)"""


DEVELOPMENT_PROFILE = f"""
WITH {SPLITS}
SELECT 'genres' AS section, genres AS label, n, avg, se FROM ({_supported_means_sql("dev")})
UNION ALL SELECT 'distinct', 'user_id', {_count_distinct_sql("user_id", "dev")}, NULL, NULL
UNION ALL SELECT 'distinct', 'item_id', {_count_distinct_sql("item_id", "dev")}, NULL, NULL
UNION ALL SELECT 'distinct', 'genres', {_count_distinct_sql("genres", "dev")}, NULL, NULL
UNION ALL SELECT 'missing', column_name, n_missing, NULL, NULL FROM ({_missing_values_sql("dev")})
UNION ALL SELECT 'item_activity', bin::VARCHAR, n_keys, NULL, NULL FROM ({_histogram_sql("item_id", "dev")})
UNION ALL SELECT 'user_activity', bin::VARCHAR, n_keys, NULL, NULL FROM ({_histogram_sql("user_id", "dev")})"""

FIRST_RATINGS = f"""
WITH {USABLE}
SELECT (row_number() OVER (ORDER BY user_id, item_id, rating, ts NULLS LAST))::INTEGER AS row_no, *
FROM usable QUALIFY row_no <= 6"""

CARDINALITIES = f"""
WITH {FACTS}
SELECT count(*) AS n_rows, {_count_distinct_sql("user_id", "facts")} AS n_users,
    {_count_distinct_sql("item_id", "facts")} AS n_items, {_count_distinct_sql("genres", "facts")} AS n_genres
FROM facts"""

MISSING_VALUES = f"WITH {FACTS} {_missing_values_sql('facts')}"

ITEM_ACTIVITY = (
    f"WITH {USABLE} SELECT item_id, count(*) AS n FROM usable GROUP BY item_id"
)

USER_ACTIVITY = (
    f"WITH {USABLE} SELECT user_id, count(*) AS n FROM usable GROUP BY user_id"
)

ITEM_HISTOGRAM = f"WITH {USABLE} {_histogram_sql('item_id', 'usable')}"

USER_HISTOGRAM = f"WITH {USABLE} {_histogram_sql('user_id', 'usable')}"

GENRE_MEANS = f"WITH {USABLE} SELECT genres, {MEAN_AND_SE} FROM usable GROUP BY genres"

GENRE_ERROR_BARS = f"""
WITH {USABLE}
SELECT *, avg - 2 * se AS lo, avg + 2 * se AS hi,
    (row_number() OVER (ORDER BY round(avg, 9), genres NULLS LAST))::INTEGER AS rank
FROM ({_supported_means_sql("usable")})"""

LABEL_MEANS = f"""
WITH {USABLE},
labels_of_movies AS (SELECT DISTINCT item_id, trim(unnest(string_split(genres, '|')), ' ') AS label FROM movies)
SELECT label, count(DISTINCT item_id) AS n_items, {MEAN_AND_SE}
FROM usable JOIN labels_of_movies USING (item_id) WHERE label != '' GROUP BY label"""
