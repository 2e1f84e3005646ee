"""Classify URLs against an allowlist or blocklist that may be far too large to broadcast.

Each URL is expanded into a few canonical join keys. A blocked Bloom filter built from the list
discards nearly all keys before the shuffle, and an exact hash join removes the false positives
from the remaining candidates. Rows without a candidate key are never shuffled, regardless of
their width.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, struct

from cellcohort.llm import bloom
from cellcohort.llm.tables import stored
from cellcohort.llm.text import ascii_lower
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import fits_broadcast, join_skewed
from cellcohort.runtime import create_small_dataframe

ALLOW, BLOCK = "allow", "block"
# Tracking query parameters, which do not affect page content.
TRACKING_PARAMETER_PATTERN = "^(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|$)"


class SiteRule(NamedTuple):
    """A verdict for a host and its subdomains, under a path prefix such as ``/`` or ``/en/``."""

    verdict: str
    host: str
    path: str


def build_site_entries(spark: SparkSession, rules: Sequence[SiteRule]) -> DataFrame:
    """Validate site rules and build filter entries that match by host and path prefix."""
    for rule in rules:
        if (
            rule.verdict not in (ALLOW, BLOCK)
            or not rule.path[:1] == rule.path[-1:] == "/"
        ):
            raise ValueError(
                f"{rule} needs a known verdict and a path between slashes."
            )
    df = create_small_dataframe(
        spark, rules, "verdict string, host string, path string"
    )
    return df.selectExpr(
        f"{ascii_lower('host')} || path AS rule", "false AS is_page", "verdict"
    )


def build_page_entries(
    df: DataFrame, url: str = "url", verdict: str = BLOCK
) -> DataFrame:
    """Build filter entries that match pages by canonical URL. URLs without a host are skipped."""
    urls = df.select(F.col(url).alias("url")).filter(f"{extract_host('url')} <> ''")
    entries = urls.selectExpr(f"{canonicalize_url('url')} AS rule", "true AS is_page")
    return entries.withColumn("verdict", lit(verdict))


def classify_urls(
    pages: DataFrame,
    entries: DataFrame,
    url: str = "url",
    default: str = ALLOW,
    max_filter_bytes: int = bloom.MAX_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed_url`` and ``verdict`` to every row.

    ``entries`` is any union of ``build_site_entries`` and ``build_page_entries`` results. ``rule``
    is the longest matching site rule and determines the verdict, falling back to the page entry
    and then to ``default``. Among equally long or duplicate entries, blocking takes precedence.

    A URL that is null or lacks ``://`` gets an empty host and path and the default verdict.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with the
    same names as the added ones are replaced.
    """
    keyed = entries.selectExpr("*", "if(is_page, 'page ', 'site ') || rule AS key")
    rules = stored(
        aggregate(keyed, ["key", "rule", "is_page"], "max(verdict) AS verdict")
    )
    n_entries, max_labels, max_depth = rules.selectExpr(
        "count(*)",
        "max(size(split(substring_index(rule, '/', 1), '[.]'))) FILTER (WHERE NOT is_page)",
        "max(size(split(rule, '/')) - 1) FILTER (WHERE NOT is_page)",
    ).first()
    bloom_filter = bloom.BlockedBloomFilter(rules, "key", max_bytes=max_filter_bytes)

    df = pages.select(struct("*").alias("row"), F.col(url).alias("url")).selectExpr(
        "*", f"{extract_host('url')} AS host", f"{extract_path('url')} AS path"
    )
    # explode() keeps the nested lambdas out of the Bloom probe's input, where Spark fails on them.
    keys_expr = f"explode(array(if(host = '', array(), {_keys(max_labels, max_depth)}))) AS keys"
    df = df.selectExpr("*", keys_expr)
    keys = df.selectExpr("url", "explode(keys) AS key")
    build_side = (
        broadcast(rules) if fits_broadcast(n_entries) else rules.hint("shuffle_hash")
    )
    matches = aggregate(
        keys.filter(bloom_filter.might_contain("key")).join(build_side, "key"),
        ["url"],
        "max(struct(length(rule), verdict, rule)) FILTER (WHERE NOT is_page) AS site",
        "max(struct(verdict, rule)) FILTER (WHERE is_page) AS page",
    )
    result_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("site.rule"),
        "listed_url": F.col("page.rule"),
        "verdict": coalesce("site.verdict", "page.verdict", lit(default)),
    }
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in result_cols
    ]
    is_candidate = bloom_filter.might_contain_any("keys")
    candidates = join_skewed(df.filter(is_candidate), matches, ["url"], "left")
    classified = candidates.unionByName(
        df.filter(~is_candidate), allowMissingColumns=True
    )
    return classified.select(
        *passthrough_cols, *(col.alias(name) for name, col in result_cols.items())
    )


def extract_host(url: str) -> str:
    """Return SQL for the lowercased host: from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(f"regexp_extract(nvl({url}, ''), '://([^/?#]*)')")


def extract_path(url: str) -> str:
    """Return SQL for the path: everything after the host up to ``?`` or ``#``."""
    return f"regexp_extract(nvl({url}, ''), '://[^/?#]*([^?#]*)')"


def canonicalize_url(url: str) -> str:
    """Return SQL for the canonical form of a URL.

    Removes the scheme, user info, ``www.``, default port, fragment, tracking parameters, duplicate
    and trailing slashes and ``.`` segments, and sorts the remaining query parameters.
    """
    host = (
        f"regexp_replace({extract_host(url)}, r'^(.*@)?(www\\.)?|\\.?(:80|:443)?$', '')"
    )
    path = f"regexp_replace({extract_path(url)}, r'/\\.?(?=/|$)', '')"
    raw_params = f"split(regexp_extract(nvl({url}, ''), '://[^?#]*[?]([^#]*)'), '&')"
    params = f"filter({raw_params}, p -> p <> '' AND p NOT RLIKE '{TRACKING_PARAMETER_PATTERN}')"
    return f"concat_ws('?', {host} || {path}, nullif(array_join(sort_array({params}), '&'), ''))"


def _keys(max_labels: int | None, max_depth: int | None) -> str:
    """Return SQL for a URL's join keys: its page key and each domain and path prefix pair."""
    page_key = f"array('page ' || {canonicalize_url('url')})"
    if max_labels is None:
        return page_key
    domains = (
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    prefixes = f"transform(sequence(1, {max_depth}), n -> substring_index(path, '/', n) || '/')"
    folders = f"filter({prefixes}, prefix -> startswith(path, prefix))"
    site_keys = f"transform({domains}, domain -> transform({folders}, f -> 'site ' || domain || f))"
    return f"array_union({page_key}, flatten({site_keys}))"
