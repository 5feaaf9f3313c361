"""DuckDB SQL reference queries for the ``jobs`` whose results do not depend on a model or random seed."""

import string


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


URL_VERDICTS = f"""
WITH rules (rule_host, rule_path, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
parsed AS (
    SELECT page_id, {_ascii_lower("parts.host")} AS host, parts.path
    FROM (SELECT *, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts FROM pages))
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

SIMILARITY_GROUPS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_ascii_lower("text")}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i + 1:i + 3], ' ') FOR i IN range(greatest(len(words) - 2, 1))]) AS shingle
    FROM worded WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized AS a JOIN sized AS b USING (shingle)
    WHERE 100 * least(a.size, b.size) >= 90 * greatest(a.size, b.size)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id)
SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(other_id) AS component_id, count(*) AS n_members
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id"""
