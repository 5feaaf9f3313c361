"""Classify URLs against allowlist and blocklist rules by longest match."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import alias_columns
from ratewise.llm.blocks import BlockSearch
from ratewise.llm.columns import unique_column_name, sanitize_text
from ratewise.llm.kernels import trie

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
VERDICTS = ("allow", "block")
MATCH_TYPE = "struct<length: int, blocks: boolean, rule: string>"

# Roughly 200,000 rules, or a trie of about 200 MB.
RULE_CHARS_PER_TRIE = 4_000_000


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    url: str = "url",
    rule_chars_per_trie: int = RULE_CHARS_PER_TRIE,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` and ``verdict`` (null and ``default`` if no rule matches).

    ``rules`` has columns ``(host, path, verdict)``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The host is everything between ``://`` and the path, including the
    port, with A-Z lowercased. The longest rule wins; ties go to block rules, then to the last rule in code
    point order. Rules are broadcast as a trie, or as several in sequence if they exceed ``rule_chars_per_trie``.

    A URL that is null, empty or missing ``://`` gets an empty host and path and matches no rule. Rules
    without a host or verdict are ignored, and a rule without a path matches every path. URLs are not
    truncated, duplicate rows get the same result, and either input may be empty. Other columns pass
    through, including nulls, unless an output column has the same name.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be allow or block, not {default!r}.")

    normalized_rules = rules.select(
        *alias_columns(
            host=_ascii_lower(sanitize_text("host")), path=sanitize_text("path")
        ),
        "verdict",
    )
    complete_rules = normalized_rules.filter("host != '' AND verdict IS NOT NULL")
    if invalid_rule := complete_rules.filter(~F.col("verdict").isin(*VERDICTS)).first():
        raise ValueError(
            f"The rule {invalid_rule.host}{invalid_rule.path} must say allow or block, not {invalid_rule.verdict!r}."
        )
    rules_with_size = complete_rules.selectExpr(
        "host",
        "path",
        "verdict = 'block' AS blocks",
        "length(host) + length(path) AS size",
    )

    host, path = (
        F.regexp_extract(sanitize_text(url), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    match_column = unique_column_name(pages, "match")
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})
    search = BlockSearch(trie.build, trie.matcher, MATCH_TYPE, F.array_max)
    match = F.col(match_column)
    matched = search.apply(
        parsed,
        match_column,
        [F.col("host"), F.col("path")],
        rules_with_size,
        rule_chars_per_trie,
    )
    verdict = (
        F.when(match.blocks, "block").when(~match.blocks, "allow").otherwise(default)
    )
    return matched.withColumns({"rule": match.rule, "verdict": verdict}).drop(
        match_column
    )
