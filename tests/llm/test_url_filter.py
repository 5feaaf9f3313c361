"""Test trie-based URL matching against a brute-force scan of all rules."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewise.llm import jobs, jobs_sql
from ratewise.llm.kernels import trie
from ratewise.llm.url_filter import classify_urls
from tests.llm.corpora import assert_columns_preserved, table, with_conflicting_columns
from tests.support import assert_matches_sql, get_formatted_plan

RULE_SCHEMA = "host string, path string, verdict string"
HOSTS = st.text("ab.", min_size=1, max_size=4)
PATHS = st.text("ab/", max_size=4)


@settings(deadline=None, database=None, max_examples=500)
@given(
    rules=st.lists(st.tuples(HOSTS, PATHS, st.booleans()), max_size=25),
    host=HOSTS,
    path=PATHS,
)
def test_trie_finds_longest_matching_rule(rules, host, path):
    matching_rules = [
        (len(domain + prefix), blocks, domain + prefix)
        for domain, prefix, blocks in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    entries = pa.table(
        {
            name: [rule[i] for rule in rules]
            for i, name in enumerate(("host", "path", "blocks"))
        }
    )
    [actual] = trie.matcher(trie.build(entries))(
        pa.array([host]), pa.array([path])
    ).to_pylist()
    assert (actual and tuple(actual.values())) == max(matching_rules, default=None)


@pytest.mark.parametrize("chars_per_trie", [30, 1_000])
def test_edge_case_urls_get_same_verdict_with_single_or_sharded_trie(
    spark, chars_per_trie
):
    edge_case_rules = [
        ("ORG", None, "allow"),
        ("org", "", "block"),
        (None, "/", "block"),
        ("com", "/x", None),
    ]
    long_host = "a." * 20_000 + "net"
    long_path = "/fr/" + "x/" * 20_000
    expected = {
        "https://WWW.Example.com/en/a?x=/": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/#top": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/x": ("example.com", "/EN/x", "com/", "allow"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "http://É.net:80/es/\n": ("É.net:80", "/es/\n", None, "allow"),
        "ftp://a.org": ("a.org", "", "org", "block"),
        f"http://{long_host}{long_path}": (long_host, long_path, "net/fr/", "block"),
        **dict.fromkeys([None, "", "a.net/es/"], ("", "", None, "allow")),
    }
    duplicated_df = table(
        spark, [(None, url) for url in expected] * 2, "page_id int, url string"
    )
    pages_df = with_conflicting_columns(duplicated_df, "host", "rule")
    rules_df = table(spark, [*jobs.URL_RULES, *edge_case_rules], RULE_SCHEMA)
    rows = assert_columns_preserved(
        classify_urls(pages_df, rules_df, rule_chars_per_trie=chars_per_trie)
    )
    assert len(rows) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    pages_df = table(spark, [("http://a.com/",)], "url string")
    rules_df = table(spark, [("com", "/", "maybe")], RULE_SCHEMA)
    assert (
        classify_urls(pages_df, rules_df.limit(0), default="block").first().verdict
        == "block"
    )
    assert classify_urls(pages_df.limit(0), rules_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages_df, rules_df)


def test_job_matches_reference_sql_without_shuffle(spark, data_dir):
    verdicts_df = jobs.filter_urls(spark, data_dir)
    assert "Exchange" not in get_formatted_plan(verdicts_df)
    assert_matches_sql(verdicts_df, jobs_sql.URL_VERDICTS, data_dir, ["pages"])
