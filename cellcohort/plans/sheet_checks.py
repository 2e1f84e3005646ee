"""Pre-load data quality checks for a sheet, with results that a lab can act on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from cellcohort.functions.fields import all_present, number_or_null, text_or_null
from cellcohort.model import SHEET_FIELDS, SUBJECT_ATTRIBUTES
from cellcohort.operators.components import connected_components
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import fits_broadcast, join_skewed
from cellcohort.operators.sieve import split_by_bloom_filter
from cellcohort.plans.loading import find_field_violations
from cellcohort.runtime import checkpoint
from cellcohort.sources.sheets import read_sheet

DUPLICATE_STATS_COLUMNS = ("sample", "n_rows", "first_row_id", "last_row_id")


def sheet_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every missing, malformed, out-of-domain or negative field, with its raw value."""
    return find_field_violations(read_sheet(spark, data_dir))


def _find_duplicate_sample_rows(sheet: DataFrame) -> DataFrame:
    """Return duplicate-sample rows with ``DUPLICATE_STATS_COLUMNS``, without shuffling the rest."""
    sample_stats = aggregate(
        sheet,
        ["sample"],
        "count(*) AS n_rows",
        "min(row_id) AS first_row_id",
        "max(row_id) AS last_row_id",
    )
    duplicates = checkpoint(sample_stats.filter("n_rows > 1"))
    if fits_broadcast(duplicates.count()):
        return join_skewed(sheet, broadcast(duplicates), ["sample"])
    return join_skewed(
        split_by_bloom_filter(sheet, duplicates.select("sample")).candidates,
        duplicates,
        ["sample"],
    )


def repeated_sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sample ids, distinguishing exact duplicates from conflicting rows.

    ``n_versions`` is 1 when all of a sample's rows have the same values, and ``n_subjects`` is
    above 1 when the sample is assigned to multiple subjects.
    """
    sheet = read_sheet(spark, data_dir).filter(all_present("sample"))
    field_exprs = (
        f"{text_or_null(field)} AS {field}"
        for field in SHEET_FIELDS
        if field != "sample"
    )
    duplicate_rows = _find_duplicate_sample_rows(sheet).selectExpr(
        *DUPLICATE_STATS_COLUMNS, *field_exprs
    )
    return aggregate(
        duplicate_rows.distinct(),
        DUPLICATE_STATS_COLUMNS,
        "count(*) AS n_versions",
        "count(DISTINCT subject) AS n_subjects",
    ).selectExpr(
        "sample", "n_rows", "n_versions", "n_subjects", "first_row_id", "last_row_id"
    )


def subject_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attribute conflicts that deduplicating to each subject's first row would hide."""
    sheet = read_sheet(spark, data_dir).filter(all_present("subject"))
    versions = aggregate(
        sheet,
        ["subject", *SUBJECT_ATTRIBUTES],
        "count(*) AS n",
        "min(row_id) AS row_id",
    )
    # Most subjects have a single set of attribute values and do not need to be unpivoted.
    candidates = aggregate(
        versions, ["subject"], "sum(n) AS n_rows", "min(row_id) < max(row_id) AS varies"
    ).filter("varies")

    exprs = {attribute: text_or_null(attribute) for attribute in SUBJECT_ATTRIBUTES}
    exprs["age"] = f"coalesce(string({number_or_null('age')}), {exprs['age']})"
    stack_args = ", ".join(
        f"'{attribute}', {expr}" for attribute, expr in exprs.items()
    )
    unpivoted = join_skewed(versions, candidates, ["subject"]).selectExpr(
        "subject",
        "n_rows",
        "n",
        "row_id",
        f"stack({len(exprs)}, {stack_args}) AS (attribute, value)",
    )
    keys = ["subject", "attribute", "n_rows"]
    value_counts = aggregate(
        unpivoted, [*keys, "value"], "sum(n) AS n", "min(row_id) AS row_id"
    )
    return (
        aggregate(
            value_counts,
            keys,
            "min_by(value, row_id) AS kept_value",
            "count(*) AS n_values",
            "n_rows - min_by(n, row_id) AS n_disagreeing",
        )
        .filter("n_values > 1")
        .selectExpr(
            "subject", "attribute", "kept_value", "n_values", "n_rows", "n_disagreeing"
        )
    )


def linked_subject_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subject ids that are linked by shared sample ids, directly or transitively.

    Such groups indicate re-enrolled or mislabelled subjects. Each subject of a shared sample gets
    an edge only to that sample's minimum subject id, which avoids generating all pairs.
    """
    sheet = read_sheet(spark, data_dir).filter(all_present("subject", "sample"))
    sample_subjects = checkpoint(
        _find_duplicate_sample_rows(sheet).selectExpr("sample", "subject").distinct()
    )
    min_subjects = aggregate(sample_subjects, ["sample"], "min(subject) AS anchor")
    edges = join_skewed(sample_subjects, min_subjects, ["sample"])
    components = connected_components(edges, "subject", "anchor").toDF(
        "subject", "group_id"
    )
    sizes = aggregate(components, ["group_id"], "count(*) AS group_size")
    return join_skewed(components, sizes, ["group_id"]).selectExpr(
        "subject", "group_id", "group_size"
    )
