"""Load a large sheet into the four study tables, and export a study back to a sheet."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from cellcohort.functions.fields import (
    all_valid,
    first_failed_rule,
    first_validation_error,
    field_name_value_pairs,
    numeric_columns,
    sheet_fields,
    text_or_null,
    cast_validated_fields,
)
from cellcohort.functions.quoting import identifier
from cellcohort.model import (
    CELL_COUNTS,
    UNFILTERED_COHORT,
    POPULATIONS,
    PROJECTS,
    QUARANTINED_ROWS,
    SAMPLES,
    SHEET_FIELDS,
    SUBJECT_ATTRIBUTES,
    SUBJECTS,
    TIME_FIELD,
    Table,
)
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import fits_broadcast
from cellcohort.operators.parcels import join_large_table
from cellcohort.operators.reshape import (
    OTHER_COUNTS_COLUMN,
    normalise_sheet_rows,
    build_sorted_counts,
)
from cellcohort.operators.sieve import split_by_bloom_filter
from cellcohort.plans.cohorts import get_cohort_samples
from cellcohort.runtime import (
    checkpoint,
    is_small_scan,
    spread,
    staged,
    staged_in_portions,
)
from cellcohort.sources.reports import csv_writer
from cellcohort.sources.sheets import EXPORTED_SHEET, read_sheet
from cellcohort.sources.store import Store
from cellcohort.sources.versions import VersionedFolder

Tables = dict[Table, DataFrame]

VALIDATION_RULES = "array('not_null', 'integer', 'domain', 'non_negative')"
IS_ACCEPTED = "is_valid AND nvl(row_id = {}, true) AS is_accepted"
SAMPLES_PER_TASK = 1_000_000
COUNTS_PER_TASK = 5_000_000


def validate_rows(sheet: DataFrame, fields: Sequence[str] = SHEET_FIELDS) -> DataFrame:
    """Validate and cast each row, returning ``row_id``, ``is_valid``, ``spelling`` and the fields.

    ``spelling`` preserves the raw text of the cast fields where casting would lose it.
    """
    numeric_sql = ", ".join(numeric_columns(fields))
    # A number with no decimal point, sign or leading zero round-trips through the cast unchanged.
    has_canonical_prefix = " AND ".join(
        f"({column} >= '1' OR {column} = '0')" for column in numeric_columns(fields)
    )
    is_canonical = f"is_valid AND {has_canonical_prefix} AND NOT contains(concat({numeric_sql}), '.')"
    raw_text_expr = f"struct(response, if({is_canonical}, NULL, array({numeric_sql})) AS numbers) AS spelling"
    return sheet.selectExpr("*", f"{all_valid(fields)} AS is_valid").selectExpr(
        "row_id", "is_valid", raw_text_expr, *cast_validated_fields(fields)
    )


@contextmanager
def triaged(
    sheet: DataFrame, fields: Sequence[str] = SHEET_FIELDS
) -> Iterator[DataFrame]:
    """Yield the validated sheet with ``is_accepted`` set on each sample's first valid row.

    The sheet is read once and staged. If few samples have duplicates, their IDs are broadcast.
    Otherwise a Bloom filter selects candidate rows, and only those are shuffled, flagged and
    restaged. A sheet in a few small files needs a shuffle anyway to use all cores, so its rows
    are flagged as part of that shuffle.
    """
    if is_small_scan(sheet):
        first_row_expr = "min(if(is_valid, row_id, NULL)) OVER (PARTITION BY sample)"
        rows = validate_rows(spread(sheet, "sample"), fields)
        yield checkpoint(rows.selectExpr("*", IS_ACCEPTED.format(first_row_expr)))
        return
    with staged_in_portions(validate_rows(sheet, fields), SAMPLES_PER_TASK) as rows:
        sample_stats = aggregate(
            rows.filter("is_valid"),
            ["sample"],
            "min(row_id) AS first_row",
            "count(*) AS n",
        )
        # Alias the join key so Spark treats it as a new column, avoiding an ambiguous self-join.
        duplicates = checkpoint(
            sample_stats.filter("n > 1").selectExpr("sample AS sample", "first_row")
        )
        if fits_broadcast(duplicates.count()):
            yield _add_accepted_flag(rows, broadcast(duplicates))
            return
        candidate_rows, unique_rows = split_by_bloom_filter(
            rows, duplicates.select("sample")
        )
        with staged(_add_accepted_flag(candidate_rows, duplicates)) as flagged_rows:
            yield unique_rows.selectExpr("*", "is_valid AS is_accepted").unionByName(
                flagged_rows
            )


def _add_accepted_flag(rows: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add ``is_accepted``, given the ``first_row`` of each sample with multiple valid rows."""
    joined = rows.join(duplicates, "sample", "left")
    return joined.selectExpr("* EXCEPT (first_row)", IS_ACCEPTED.format("first_row"))


def get_accepted_rows(
    rows: DataFrame, fields: Sequence[str] = SHEET_FIELDS
) -> DataFrame:
    """Return the accepted rows with typed fields."""
    return rows.filter("is_accepted").selectExpr("row_id", *map(identifier, fields))


def get_rejected_rows(
    rows: DataFrame, fields: Sequence[str] = SHEET_FIELDS
) -> DataFrame:
    """Return the rejected rows with their raw values and a rejection ``reason``."""
    raw_value_exprs = {identifier("response"): "spelling.response"} | {
        column: f"nvl2(spelling.numbers, spelling.numbers[{i}], string({column}))"
        for i, column in enumerate(numeric_columns(fields))
    }
    field_exprs = (
        f"{raw_value_exprs.get(column, column)} AS {column}"
        for column in map(identifier, fields)
    )
    reason_expr = (
        f"if(is_valid, 'sample:repeated', {first_validation_error(fields)}) AS reason"
    )
    raw_rows = rows.filter("NOT is_accepted").selectExpr(
        "row_id", "is_valid", *field_exprs
    )
    return raw_rows.selectExpr("row_id", reason_expr, *map(identifier, fields))


def build_sheet_tables(
    rows: DataFrame, populations: Sequence[str]
) -> tuple[Tables, Tables]:
    """Split the output of ``triaged`` into the four study tables and a quarantine table.

    The cell counts are presorted for the store.
    """
    fields = sheet_fields(populations)
    fields_ddl = ", ".join(f"{identifier(field)} string" for field in fields)
    quarantine = Table(
        QUARANTINED_ROWS.name, f"row_id bigint, reason string, {fields_ddl}"
    )
    accepted_rows = get_accepted_rows(rows, fields)
    tables = normalise_sheet_rows(accepted_rows, populations=populations)
    tables[CELL_COUNTS] = build_sorted_counts(accepted_rows, populations)
    return tables, {quarantine: get_rejected_rows(rows, fields)}


def find_field_violations(
    sheet: DataFrame, fields: Sequence[str] = SHEET_FIELDS
) -> DataFrame:
    """Return ``row_id``, ``column_name``, ``rule`` and ``value`` for every invalid field."""
    rule_expr = first_failed_rule("column_name", "value")
    return (
        sheet.filter(f"NOT {all_valid(fields)}")
        .selectExpr("row_id", f"inline({field_name_value_pairs(fields)})")
        .selectExpr("row_id", "column_name", f"{rule_expr} AS rule", "value")
        .filter("rule IS NOT NULL")
    )


def load_sheet(
    sheet: DataFrame,
    store: Store,
    tag: str = "load",
    populations: Sequence[str] = POPULATIONS,
) -> None:
    """Overwrite the four study tables and the quarantine table with the contents of a sheet."""
    with triaged(sheet, sheet_fields(populations)) as rows:
        tables, quarantine = build_sheet_tables(rows, populations)
        outputs = tables | quarantine | store.panel_change(populations)
        store.commit(replace=outputs, tag=tag, presorted=[CELL_COUNTS])


def load_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Load a wide sheet into project, subject, sample and cell-count tables.

    Samples are deduplicated to their first valid row, and a subject's attributes come from their
    first accepted row. Invalid and duplicate rows go to ``quarantined_rows`` with a reason instead
    of failing the load. The sheet must have a column for each of the ``populations``. Returns the
    written tables joined, one row per sample and population.
    """
    store = Store(spark, output_dir)
    sheet = read_sheet(spark, data_dir, sheet_fields(populations))
    load_sheet(sheet, store, populations=populations)
    subjects = store.read(SUBJECTS).join(
        store.read(PROJECTS), "project_id", "left_semi"
    )
    samples = store.read(SAMPLES)
    counts = store.read(CELL_COUNTS)
    if store.is_small(SAMPLES, SUBJECTS):
        # Broadcast explicitly: counts compress so well that the planner would mistake the table
        # with the most rows for the smallest.
        joined = counts.join(
            broadcast(samples.join(subjects, "subject_id")), "sample_id"
        )
    else:
        enriched_samples = join_large_table(
            samples, subjects, "subject_id", SAMPLES_PER_TASK
        )
        rows_per_task = min(COUNTS_PER_TASK, len(populations) * SAMPLES_PER_TASK)
        joined = join_large_table(counts, enriched_samples, "sample_id", rows_per_task)
    return joined.selectExpr(
        *CELL_COUNTS.columns, *SAMPLES.columns[1:], *SUBJECTS.columns[1:]
    )


def validate_before_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the four study tables only if the whole sheet satisfies every constraint.

    Returns the number of violations per table, rule and column. A non-empty result means that
    nothing was written.
    """
    sheet = read_sheet(spark, data_dir)
    violations = checkpoint(count_constraint_violations(sheet))
    if violations.isEmpty():
        tables = normalise_sheet_rows(
            sheet.selectExpr("row_id", *cast_validated_fields())
        )
        store = Store(spark, output_dir)
        store.commit(replace=tables | store.panel_change(POPULATIONS), tag="load")
    return violations


def count_constraint_violations(sheet: DataFrame) -> DataFrame:
    """Count the constraint violations that normalising the sheet without cleaning would cause.

    Only the first row per subject or sample is loaded into its table, but every row produces
    cell counts.
    """
    key_violation_expr = f"""'cell_count', if(id IS NULL, 'not_null', 'primary_key'), 'sample',
        {len(POPULATIONS)} * if(id IS NULL, n_rows, n_rows - 1)"""
    violations = (
        find_field_violations(sheet, POPULATIONS)
        .selectExpr(
            "'cell_count' AS table_name", "rule", "'count' AS column_name", "1L AS n"
        )
        .union(_count_first_row_violations(sheet, "subject", SUBJECT_ATTRIBUTES))
        .union(
            _count_first_row_violations(
                sheet,
                "sample",
                ("subject", "sample_type", TIME_FIELD),
                key_violation_expr,
            )
        )
    )
    return aggregate(
        violations.filter("rule IS NOT NULL AND n > 0"),
        ["table_name", "rule", "column_name"],
        "sum(n) AS n_violations",
    )


def _count_first_row_violations(
    sheet: DataFrame, key: str, fields: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Return the table, failed rule, column and count for each field in the first row per ``key``.

    Rules are encoded as integers so Spark can use a hash aggregate instead of a sort aggregate.
    """
    fields = (key, *fields)
    rule_codes = {
        f: f"array_position({VALIDATION_RULES}, {first_failed_rule(repr(f), f)})"
        for f in fields
    }
    first_rows = aggregate(
        sheet,
        [f"{text_or_null(key)} AS id"],
        "count(*) AS n_rows",
        *(
            f"min_by(int({code}), row_id) AS {field}"
            for field, code in rule_codes.items()
        ),
    )
    violation_exprs = [
        *(
            f"'{key}', get({VALIDATION_RULES}, {field} - 1), '{field}', 1L"
            for field in fields
        ),
        *extra_exprs,
    ]
    return first_rows.selectExpr(
        f"stack({len(violation_exprs)}, {', '.join(violation_exprs)})"
    )


def export_wide_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stored study as a CSV sheet that ``load_study`` and other tools can read.

    There is one row per sample that has counts. Missing population counts are left empty.
    The file is named ``exported_sheet.csv``, so it never overwrites a source sheet.
    """
    store = Store(spark, data_dir)
    extra_populations = [
        name for name in store.populations() if name not in POPULATIONS
    ]
    count_exprs = (
        f"{OTHER_COUNTS_COLUMN}[{i}].count AS {identifier(name)}"
        for i, name in enumerate(extra_populations)
    )
    sheet = checkpoint(
        get_cohort_samples(store, UNFILTERED_COHORT).selectExpr(
            *SHEET_FIELDS, *count_exprs
        )
    )
    VersionedFolder(spark, output_dir).commit({EXPORTED_SHEET: csv_writer(sheet)})
    return sheet
