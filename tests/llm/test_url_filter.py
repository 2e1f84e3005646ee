"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import re
from itertools import product

import pytest

from cellcohort.llm import jobs, url_filter
from cellcohort.llm.bloom import BlockedBloomFilter
from cellcohort.llm.tables import read_table
from cellcohort.llm.url_filter import ALLOW, BLOCK, SiteRule
from cellcohort.operators import joins
from cellcohort.runtime import create_small_dataframe
from tests.llm.corpus import read_shared_rows, write_corpus
from tests.support import assert_same_rows, tuples


def reference_url_verdict(url: str | None) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in jobs.SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda match: len(match[0]), default=(None, ALLOW)),
    )


def make_url_df(spark, urls):
    return create_small_dataframe(spark, [(url,) for url in urls], "url string")


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    hosts = [
        "net",
        ".net",
        "A.Example.NET",
        "notexample.net",
        "example.net:80",
        "net.",
        "planet",
    ]
    hosts += ["u@example.com", "a.b.example.com", "É.org", "", "x\n.org"]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/x",
        "/de/a/b?x=/en/",
        "//fr/",
        "/fr/#f",
        "?q://x.net/",
    ]
    malformed_urls = [None, "", "example.net/en/", "://", "a?b://x.org/fr/"]
    rows = list(
        enumerate(
            [*malformed_urls, *(f"https://{h}{p}" for h, p in product(hosts, paths))]
        )
    )
    rows += [rows[6], (None, rows[6][1]), *read_shared_rows("pages", "page_id", "url")]
    actual = jobs.filter_urls(spark, write_corpus(tmp_path, "pages", rows))
    assert_same_rows(
        actual.drop("listed_url"), [(n, *reference_url_verdict(url)) for n, url in rows]
    )


def test_blocklist_matches_normalized_urls_unless_site_rule_overrides(spark, tmp_path):
    verdicts = {
        "HTTPS://user@WWW.Bad.Example.:443//a/./b/?y=2&utm_source=x&x=1#top": BLOCK,
        "http://bad.example/a/b?x=1": ALLOW,
        "http://bad.example/A/b?x=1&y=2": ALLOW,
        "http://sub.bad.example/a/b?x=1&y=2": ALLOW,
        "http://bad.example:8080/a/b?x=1&y=2": ALLOW,
        "http://listed.org/fr/page": ALLOW,
    }
    blocklist = make_url_df(
        spark,
        ["http://bad.example/a/b?x=1&y=2", "http://listed.org/fr/page", None, "x"],
    )
    actual = jobs.filter_urls(
        spark, write_corpus(tmp_path, "pages", enumerate(verdicts)), blocklist
    )
    assert [row.verdict for row in sorted(actual.collect())] == list(verdicts.values())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    numbers = spark.range(0, 40_000, 1, 2).selectExpr("id", "string(id) AS key")
    bloom_filter = BlockedBloomFilter(numbers.filter("id < 10000"), "key")
    candidates = numbers.filter(bloom_filter.might_contain("key"))
    true_positives, false_positives = candidates.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000 and 0 < false_positives < 300


def test_bloom_filter_matches_array_if_any_element_matches(spark):
    bloom_filter = BlockedBloomFilter(make_url_df(spark, ["a", "b"]), "url")
    cases = [
        (["x", "b"], True),
        (None, False),
        ([], False),
        (["x", "y"], False),
        (["a"], True),
    ]
    cases_df = create_small_dataframe(
        spark, cases, "keys array<string>, expected boolean"
    )
    actual = tuples(cases_df.select(bloom_filter.might_contain_any("keys"), "expected"))
    assert actual == [(expected, expected) for _, expected in cases]


def test_bloom_filter_misses_are_not_shuffled(spark, many_tasks):
    pages = spark.range(0, 300, 1, 1).selectExpr(
        "id", "'http://x.example/' || id AS url"
    )
    classified = url_filter.classify_urls(
        pages, url_filter.build_page_entries(pages.filter("id = 7"))
    )
    actual = tuples(classified.selectExpr("verdict", "spark_partition_id()"))
    partition_ids = [
        partition_id for verdict, partition_id in actual if verdict == ALLOW
    ]
    assert (len(actual), len(partition_ids), len(set(partition_ids))) == (300, 299, 1)


def test_join_removes_false_positives_from_saturated_bloom_filter(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    pages = spark.range(3000).selectExpr("id", "'http://x.example/' || id AS url")
    entries = url_filter.build_page_entries(pages.filter("id % 3 = 0"))
    classified = url_filter.classify_urls(pages, entries, max_filter_bytes=64)
    assert_same_rows(
        classified.select("id", "verdict"), enumerate([BLOCK, ALLOW, ALLOW] * 1000)
    )


def test_block_rule_wins_ties_and_extra_columns_are_preserved(spark, tmp_path):
    rules = [SiteRule(ALLOW, "a.b", "/"), SiteRule(BLOCK, "b", "/c/")]
    rules += [SiteRule(verdict, "Z", "/") for verdict in (BLOCK, ALLOW)]
    data_dir = write_corpus(tmp_path, "pages", [(1, "x://a.b/c/"), (2, "x://z/")])
    pages = read_table(spark, data_dir, "pages")
    classified = url_filter.classify_urls(
        pages, url_filter.build_site_entries(spark, rules)
    )
    assert_same_rows(
        classified.select("rule", "verdict", "key", "`a.b c`"),
        [("b/c/", BLOCK, "extra", "extra"), ("z/", BLOCK, "extra", "extra")],
    )
    with pytest.raises(ValueError, match="between slashes"):
        url_filter.build_site_entries(spark, [SiteRule(BLOCK, "b", "/c")])


def test_empty_input_returns_no_rows_and_empty_blocklist_allows_all(
    spark, empty_corpus
):
    assert jobs.filter_urls(spark, empty_corpus).collect() == []
    empty_entries = url_filter.build_page_entries(make_url_df(spark, []))
    classified = url_filter.classify_urls(make_url_df(spark, ["x://a/"]), empty_entries)
    assert tuples(classified.select("verdict")) == [(ALLOW,)]
