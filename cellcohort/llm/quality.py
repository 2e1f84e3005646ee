"""Quality filtering: remove lines that fail a rule, then filter documents by the fraction removed.

The rules are Spark SQL expressions over each text's lines, following C4 (Raffel et al., 2020) and
RefinedWeb (Penedo et al., 2023). Rows are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    regexp_count,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from cellcohort.llm.text import sanitize_text
from cellcohort.llm.workers import make_elementwise_udf

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
LINE_RULES = ("navigation", "boilerplate", "punctuation")

SENTENCE_END_PATTERN = r"""[.!?…]["'’”»)\]]*(?:\s|$)|[。！？؟।]"""
SYMBOL_RUN_PATTERN = r"[#*$%&|<>!?~^=]{2,}"
MENU_SEPARATOR_PATTERN = r"[|>»›·•](?<=\s.)(?=\s|$)"
# Whole lines that are links or buttons.
MENU_LABELS = (
    "home",
    "menu",
    "next( page)?",
    "previous( page)?",
    "back to top",
    "skip to (main )?content",
    "read more",
    "(log|sign) ?(in|out|up)",
    "share( this)?",
    "contact us",
)
# Phrases that mark a short line as site boilerplate rather than content.
BOILERPLATE_NOTICES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)
MAX_NOTICE_BYTES = 200

COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line and document quality filters.

    A line fails **navigation** if it is a menu label, or has at least two menu separators that make
    up at least ``max_separator_share`` of its words. It fails **boilerplate** if it is a short site
    notice or duplicates an earlier line. It fails **punctuation** if it has no sentence terminator,
    or more than ``max_clutter_share`` symbol runs such as ``!!`` or ``###`` per word. Blank lines
    are kept.

    A document fails the base checks if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them are in repeated trigrams. Otherwise it is kept unless the failed
    lines account for more than ``max_lost_share`` of its characters.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4
    max_separator_share: float = 0.2
    max_clutter_share: float = 0.3


def assess_text(text: Column | str, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct with each text's ``clean_text``, ``kept`` flag and quality metrics.

    The metrics describe the text before cleaning: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``lost_share`` and, for each line rule,
    the number of lines that failed that rule first, such as ``n_navigation_lines``.

    A null text is treated as empty: it has no words, has nothing removed and fails the base checks.
    Texts are never truncated, and identical texts get identical results.
    """
    sanitized = sanitize_text(text)
    fields = ", ".join(f"{name}: bigint" for name in COUNT_FIELDS)
    stats = make_elementwise_udf(
        _compute_text_stats, f"struct<{fields}, is_repeat: array<boolean>>"
    )(sanitized)
    return _bind(stats, lambda counts: _apply_rules(sanitized, counts, rules))


def clean_documents(
    docs: DataFrame, text: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_text``, with failed lines removed from ``text``.

    All other columns pass through, regardless of name. Empty input gives empty output.
    """
    assessments = array(assess_text(text, rules))
    kept_texts = F.filter(assessments, lambda assessment: assessment["kept"])[
        "clean_text"
    ]
    return docs.withColumn(text, explode(kept_texts))


def _bind(value: Column, func) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _apply_rules(text: Column, counts: Column, rules: QualityRules) -> Column:
    def label_line(line: Column, is_repeat: Column) -> Column:
        return struct(
            line.alias("line"), _first_failed_rule(line, is_repeat, rules).alias("rule")
        )

    lines = zip_with(split(text, "\n"), counts["is_repeat"], label_line)
    return _bind(lines, lambda bound_lines: _build_verdict(bound_lines, counts, rules))


def _first_failed_rule(line: Column, is_repeat: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes all of them."""
    n_words = regexp_count(line, lit(r"\S+"))
    n_separators = regexp_count(line, lit(MENU_SEPARATOR_PATTERN))
    n_symbol_runs = regexp_count(line, lit(SYMBOL_RUN_PATTERN))
    is_short = octet_length(line) <= MAX_NOTICE_BYTES
    is_label = is_short & line.rlike(rf"(?iU)^\W*({'|'.join(MENU_LABELS)})\W*$")
    is_menu = (n_separators >= 2) & (
        n_separators >= n_words * rules.max_separator_share
    )
    is_notice = is_short & line.rlike(f"(?i){'|'.join(BOILERPLATE_NOTICES)}")
    is_symbol_heavy = line.rlike(SYMBOL_RUN_PATTERN) & (
        n_symbol_runs > n_words * rules.max_clutter_share
    )
    return (
        when(~line.rlike(r"\S"), lit(None))
        .when(is_label | is_menu, "navigation")
        .when(is_repeat | is_notice, "boilerplate")
        .when(~line.rlike(SENTENCE_END_PATTERN) | is_symbol_heavy, "punctuation")
    )


def _build_verdict(lines: Column, counts: Column, rules: QualityRules) -> Column:
    def count_chars(subset: Column) -> Column:
        return aggregate(
            subset["line"], lit(0), lambda total, line: total + length(line)
        )

    def count_failures(rule: str) -> Column:
        return size(F.filter(lines, lambda line: line["rule"] == rule)).cast("bigint")

    passed = F.filter(lines, lambda line: line["rule"].isNull())
    failed = F.filter(lines, lambda line: line["rule"].isNotNull())
    lost_share = count_chars(failed) / greatest(count_chars(lines), lit(1))
    base_failed = (counts["n_words"] < rules.min_words) | (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )
    return struct(
        *(counts[name].alias(name) for name in COUNT_FIELDS),
        base_failed.alias("base_failed"),
        (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
        lost_share.alias("lost_share"),
        *(count_failures(rule).alias(f"n_{rule}_lines") for rule in LINE_RULES),
        array_join(passed["line"], "\n").alias("clean_text"),
    )


def _compute_text_stats(text: str) -> tuple:
    """Return the ``COUNT_FIELDS`` values and a per-line flag for non-blank duplicate lines."""
    data = text.encode()
    words = data.split()
    word_chars = len(text) - (len(data) - sum(map(len, words)))
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))

    ngrams = list(
        zip(*(words[offset:] for offset in range(REPEAT_WINDOW)), strict=False)
    )
    repeated_positions = set()
    if len(set(ngrams)) < len(ngrams):
        ngram_counts = Counter(ngrams)
        for start, ngram in enumerate(ngrams):
            if ngram_counts[ngram] > 1:
                repeated_positions.update(range(start, start + REPEAT_WINDOW))

    first_seen: dict[bytes, int] = {}
    is_repeat = [
        first_seen.setdefault(line, index) < index and bool(line.strip())
        for index, line in enumerate(data.split(b"\n"))
    ]
    return (
        len(words),
        word_chars,
        n_symbols,
        sum(is_repeat),
        len(repeated_positions),
        is_repeat,
    )
