"""Tests for the Bloom filter cascade and the URL rules built on it."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql.functions import col, concat, lit

from partcast.llm import queries
from partcast.llm.bloom_cascade import build_cascade
from partcast.llm.url_filter import apply_url_rules
from tests.building import table
from tests.comparing import assert_matches_sql

RULES_SCHEMA = "verdict string, host string, path string"


def test_cascade_of_undersized_filters_is_exact_on_its_universe(spark):
    universe = spark.range(3000).withColumn("key", col("id").cast("string"))
    is_member = col("id") % 10 == 0
    cascade = build_cascade(universe.filter(is_member), universe, bits_per_key=4)
    assert len(cascade.levels) > 3
    assert universe.filter(cascade.contains(col("key")) != is_member).isEmpty()
    with pytest.raises(ValueError, match="max_bytes"):
        build_cascade(universe, universe, max_bytes=100)


def test_cascade_stays_small_for_few_keys_in_large_universe(spark):
    universe = spark.range(300_000).withColumn("key", col("id").cast("string"))
    cascade = build_cascade(universe.filter("id < 6"), universe, max_bytes=100)
    assert universe.filter(cascade.contains(col("key"))).count() == 6


@pytest.mark.parametrize("n_keys", [1000, 3])
def test_applies_longest_matching_rule_with_blocklist_fallback(spark, capsys, n_keys):
    expected = {
        "https://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "x://bad.org/fr/a://b.net/": ("bad.org", "/fr/a://b.net/", "org/fr/", "allow"),
        "http://É.bad.org/de/\n": ("É.bad.org", "/de/\n", None, "block"),
        "http://very.bad.org/fr/": ("very.bad.org", "/fr/", "org/fr/", "allow"),
        "http://tie.io/": ("tie.io", "/", "tie.io/", "block"),
        f"://{'a.' * 20_000}net/": ("a." * 20_000 + "net", "/", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = [(url, "x", "x") for url in expected] * 2
    pages = table(spark, urls, "url string, rule string, key string")
    edge_case_rules = [
        ("allow", "tie.io", "/"),
        ("block", "TIE.io", "/"),
        ("block", None, "/"),
    ]
    rules = table(spark, [*queries.URL_RULES, *edge_case_rules], RULES_SCHEMA)
    blocklist = table(spark, [("bad.org",), ("very.bad.org",), (None,)], "host string")
    verdicts = apply_url_rules(pages, rules, blocklist, keys_per_cascade=n_keys)
    rows = verdicts.select("url", "host", "path", "rule", "verdict").collect()
    assert rows == [(url, *fields) for url, fields in expected.items()] * 2
    verdicts.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_handles_empty_rules_or_pages(spark):
    pages = table(spark, [("http://a.net/",)], "url string")
    assert (
        apply_url_rules(pages, table(spark, [], RULES_SCHEMA)).first().verdict
        == "allow"
    )
    assert (
        apply_url_rules(
            pages.limit(0), table(spark, queries.URL_RULES, RULES_SCHEMA)
        ).collect()
        == []
    )


def test_url_verdicts_match_duckdb(spark, medium_dir):
    sql = queries.duckdb_sql("url_verdicts")
    assert_matches_sql(queries.url_verdicts(spark, medium_dir), sql, medium_dir)


def test_url_verdicts_match_reference(spark, small_dir):
    def reference_verdict(page):
        host, path = re.search("://([^/?#]*)([^?#]*)", page.url).groups()
        host = host.encode().lower().decode()
        matches = [
            (len(rule_host + prefix), rule_host + prefix, verdict)
            for verdict, rule_host, prefix in queries.URL_RULES
            if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
        ]
        blocked_words = set(re.split("[^a-z]+", host)) & set(queries.BLOCKED_HOST_WORDS)
        _, *decision = max(
            matches, default=(0, None, "block" if blocked_words else "allow")
        )
        return page.page_id, host, path, *decision

    pages = queries.read_table(spark, small_dir, "pages").collect()
    assert sorted(queries.url_verdicts(spark, small_dir).collect()) == sorted(
        map(reference_verdict, pages)
    )


def test_builds_one_cascade_for_many_pages_on_few_blocked_hosts(spark):
    hosts = spark.range(3000).select(concat(col("id") % 3, lit(".org")).alias("host"))
    pages = hosts.select(concat(lit("http://"), "host").alias("url"))
    with mock.patch(
        "partcast.llm.url_filter.build_cascade", wraps=build_cascade
    ) as mock_build:
        verdicts = apply_url_rules(
            pages, table(spark, [], RULES_SCHEMA), hosts, keys_per_cascade=10
        )
    assert (
        mock_build.call_count == 1
        and verdicts.filter("verdict = 'block'").count() == 3000
    )
