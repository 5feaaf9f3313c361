"""DuckDB reference queries for the text-parsing ``ingest`` jobs."""


def _parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *-?[0-9]+ *') THEN try_cast(trim({expr}) AS BIGINT) END"


def _parse_decimal_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *-?[0-9]+([.][0-9]+)? *') THEN try_cast(trim({expr}) AS DOUBLE) END"


def parse_ratings_sql(lines_table: str) -> str:
    return f"""
SELECT * EXCLUDE (parts, f), f IS NOT NULL AS well_shaped,
    {_parse_integer_sql("f[1]")} AS user_id,
    {_parse_integer_sql("f[2]")} AS item_id,
    {_parse_decimal_sql("f[3]")} AS rating,
    {_parse_integer_sql("f[4]")} AS ts
FROM (SELECT *, string_split(line, '::') AS parts, CASE WHEN len(parts) = 4 THEN parts END AS f FROM {lines_table})"""


def _parse_movies_sql(lines_table: str) -> str:
    return f"""
SELECT line_id, {_parse_integer_sql("f[1]")} AS item_id,
    coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
FROM (SELECT line_id, string_split(line, '::') AS f FROM {lines_table})"""


def _physical_lines_sql(table: str) -> str:
    split_lines_expr = r"unnest(regexp_split_to_array(line, '\r\n|\r|\n'))"
    return f"(SELECT line_id, {split_lines_expr} AS line FROM {table})"


PARSED_RATING_LINES = f"""
SELECT line_id, user_id, item_id, rating, ts,
    CASE WHEN NOT well_shaped THEN 'bad_shape'
         WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL THEN 'bad_field'
         ELSE 'ok' END AS status
FROM ({parse_ratings_sql("rating_lines")})"""

PARSED_MOVIE_LINES = _parse_movies_sql("movie_lines")

TAB_SEPARATED_LINES = """
SELECT line_id, file_name, replace(line, '::', chr(9)) AS tsv_line,
    (len(string_split(line, '::')) - 1)::INTEGER AS n_replaced
FROM rating_lines"""

FACTS_FROM_LINES = f"""
WITH listed AS (
    SELECT * FROM ({_parse_movies_sql(_physical_lines_sql("movie_lines"))})
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY title DESC, genres DESC) = 1)
SELECT user_id, item_id, rating, ts, title, genres
FROM ({parse_ratings_sql(_physical_lines_sql("rating_lines"))}) LEFT JOIN listed USING (item_id)
WHERE well_shaped"""
