"""Find licence names and notices by diagonal voting, as in sequence alignment (Pearson, 1988).

Every word k-gram of a document is joined by hash to the k-grams of the templates. A hit votes for
a diagonal: its document position minus its template position. An exact copy of a template puts all
its votes on one diagonal and an inserted or deleted word shifts the rest to a neighbouring one, so
each peak is merged with its neighbours and their span is verified. Everything runs in Spark SQL,
only hits are shuffled, and each vote group is bounded by template length, not document length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from cellcohort.functions.quoting import identifier
from cellcohort.llm.license_templates import TEMPLATES, LicenseTemplate
from cellcohort.llm.text import ascii_lower, sanitize_text
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import fits_broadcast
from cellcohort.runtime import create_small_dataframe

WORD_PATTERN = r"[A-Za-z0-9\x{80}-\x{10FFFF}]+"
GRAM_WORDS = 2
MIN_SIMILARITY = 0.8
MAX_NAME_WORDS = 4


def extract_words(text_expr: str) -> str:
    """Build SQL to extract words: runs of digits, letters and non-ASCII, with A-Z lower-cased."""
    return f"regexp_extract_all({ascii_lower(text_expr)}, r'{WORD_PATTERN}', 0)"


def count_words(text_expr: str) -> str:
    """Build SQL to count the words that ``extract_words`` would extract.

    Lower-casing is skipped because it is slow and does not affect the count.
    """
    return f"bigint(regexp_count({text_expr}, r'{WORD_PATTERN}'))"


def find_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text_col: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = GRAM_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per match, with its ``key``, ``label``, ``template``, span and ``similarity``.

    ``template`` is an index into ``templates``. The span runs from ``first_word`` to ``last_word``,
    both zero-based. Similarity is the number of words that match in order, divided by the length of
    the template or the span, whichever is longer. Every run of ``gram_words`` words counts. A
    template of up to four words is treated as a name and allows no insertions, since "CC BY-NC 4.0"
    is not "CC BY 4.0"; by default it must match exactly. Templates shorter than ``gram_words``
    never match.

    Null texts, empty texts and empty tables produce no matches. Texts are never truncated, and
    matches may overlap. Rows are deduplicated by key and text, null keys are treated like any other
    key, and other columns are ignored.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1.")
    df = docs.select(col(key).alias("id"), sanitize_text(text_col).alias("text"))
    df = df.selectExpr(
        "id", "xxhash64(text) AS text_hash", f"{extract_words('text')} AS words"
    )
    template_grams = _build_template_grams(docs.sparkSession, templates, gram_words)
    hits = _explode_grams(df, gram_words).join(template_grams, "gram_hash")

    group_cols = ["id", "text_hash", "template", "label", "length"]
    diagonals = aggregate(
        hits,
        [*group_cols, "position - place AS diagonal"],
        "collect_set(struct(position, place, gram = expected AS is_equal)) AS votes",
    )

    merged = _merge_around_peaks(diagonals, group_cols, gram_words, min_similarity)
    spans = merged.selectExpr("*", f"inline(array({_best_verified_chain(gram_words)}))")
    return spans.selectExpr(
        f"id AS {identifier(key)}",
        "label",
        "template",
        "bigint(first) AS first_word",
        "bigint(last) AS last_word",
        "similarity",
    ).filter(f"similarity >= {min_similarity}")


def _explode_grams(df: DataFrame, gram_words: int) -> DataFrame:
    """Explode ``words`` into one row per ``position``, with its ``gram`` and ``gram_hash``."""
    n_grams = f"greatest(size(words) - {gram_words - 1}, 0)"
    slices = ", ".join(
        f"slice(words, {offset + 1}, {n_grams})" for offset in range(gram_words)
    )
    # Use an outer explode: a plain one would tokenize each text again to check that it has words.
    grams = f"posexplode_outer(arrays_zip({slices})) AS (position, gram)"
    return (
        df.selectExpr("*", grams)
        .drop("words")
        .selectExpr("*", "xxhash64(gram) AS gram_hash")
    )


def _build_template_grams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> DataFrame:
    rows = [(index, *template) for index, template in enumerate(templates)]
    df = create_small_dataframe(
        spark, rows, "template int, label string, text string"
    ).selectExpr(
        "template",
        "label",
        f"{extract_words('text')} AS words",
        "size(words) AS length",
    )
    grams = _explode_grams(df.filter(f"length >= {gram_words}"), gram_words)
    grams = grams.withColumnsRenamed({"position": "place", "gram": "expected"})
    max_words = sum(len(template.text) for template in templates) // 2
    return broadcast(grams) if fits_broadcast(max_words) else grams


def _merge_around_peaks(
    diagonals: DataFrame,
    group_cols: Sequence[str],
    gram_words: int,
    min_similarity: float,
) -> DataFrame:
    """Find diagonals with a locally maximal vote count and merge in collinear nearby ``votes``.

    The search radius is the maximum number of words a match may insert. A vote is collinear if it
    lies on the same side of each of the peak's votes in both the document and the template. A peak
    is pruned only if all nearby votes together cover too few words to reach ``min_similarity``.
    """
    # Window range bounds must be constant, so scale distances by the radius instead. The extra 0.5
    # keeps values off the frame boundary.
    max_insertions = f"floor(length * (1 - {min_similarity}) / {min_similarity})"
    radius = f"if(length > {MAX_NAME_WORDS}, {max_insertions}, 0) + 0.5D"
    window = (
        f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY diagonal / ({radius}) "
        "RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)"
    )
    max_similarity = f"size(flatten(nearby)) * {gram_words} / length"
    peaks = diagonals.selectExpr(
        "*",
        f"max_by(diagonal, struct(size(votes), -diagonal)) {window} AS peak",
        f"collect_list(votes) {window} AS nearby",
    ).filter(f"diagonal = peak AND {max_similarity} >= {min_similarity}")
    is_collinear = "forall(votes, own -> sign(vote.position - own.position) = sign(vote.place - own.place))"
    merged_votes = (
        f"sort_array(filter(flatten(nearby), vote -> {is_collinear})) AS votes"
    )
    return peaks.selectExpr(*group_cols, merged_votes)


def _best_verified_chain(gram_words: int) -> str:
    """Build SQL for the highest-similarity chain of votes whose words match exactly and in order.

    Dynamic programming keeps the best chain from the start of each run to every later vote. Greedy
    chaining would let a spurious vote block a longer run, or widen the span by more than it adds.
    """
    run_starts = """filter(votes, vote -> vote.is_equal AND NOT exists(votes, other ->
        other.is_equal AND other.position = vote.position - 1 AND other.place = vote.place - 1))"""
    matched = f"""array_max(transform(
        filter(chains, chain -> chain.position < vote.position AND chain.place < vote.place),
        chain -> chain.matched
            + least({gram_words}, vote.position - chain.position, vote.place - chain.place)))"""
    return f"""array_max(transform({run_starts}, head -> aggregate(
        filter(votes, vote ->
            vote.is_equal AND vote.position > head.position AND vote.place > head.place),
        array(struct(head.position AS position, head.place AS place, {gram_words} AS matched)),
        (chains, vote) -> chains
            || array(struct(vote.position AS position, vote.place AS place, {matched} AS matched)),
        chains -> array_max(transform(chains, chain -> struct(
            chain.matched / greatest(length, chain.position + {gram_words} - head.position)
                AS similarity,
            head.position AS first,
            chain.position + {gram_words - 1} AS last))))))"""
