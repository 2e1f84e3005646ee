"""SQL expressions for parsing and validating sheet fields and count feed readings.

The JVM does not JIT-compile methods larger than 8 KB, and the code generated to validate fifteen
fields separately exceeds that limit. Every row is therefore checked with the compact ``all_valid``
predicate, and only invalid rows are checked field by field to identify the failed rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from cellcohort.functions.quoting import identifier, quoted_list
from cellcohort.model import (
    DESCRIPTIVE_FIELDS,
    ALLOWED_VALUES,
    MISSING_TOKENS,
    OPTIONAL_FIELDS,
    POPULATIONS,
    SHEET_FIELDS,
    TEXT_FIELDS,
)

# Spreadsheets export integers as "57.0". A count may have a minus sign only if it is zero.
INTEGER_PATTERN = r"-?[0-9]{1,12}(?:\.0+)?"
COUNT_PATTERN = r"(?:[0-9]{1,12}|-0{1,12})(?:\.0+)?"


def sheet_fields(populations: Sequence[str]) -> tuple[str, ...]:
    """Return the field names of a sheet with the given population count columns."""
    fields = (*DESCRIPTIVE_FIELDS, *populations)
    if not populations or len({field.lower() for field in ("row_id", *fields)}) <= len(
        fields
    ):
        raise ValueError(
            f"A sheet needs populations whose names are its own, not {populations}."
        )
    return fields


def _is_in(expr: str, values: Iterable[str]) -> str:
    return f"array_contains(array({quoted_list(values)}), {expr})"


def _matches(expr: str, pattern: str) -> str:
    # Unlike $, \z does not match before a trailing newline.
    return rf"({expr} RLIKE r'\A{pattern}\z')"


def all_present(*fields: str) -> str:
    """Return a SQL predicate that is true when none of the fields is missing."""
    return " AND ".join(f"NOT {_is_in(field, MISSING_TOKENS)}" for field in fields)


def text_or_null(field: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    return f"if({_is_in(field, MISSING_TOKENS)}, NULL, {field})"


def cast_validated_number(field: str) -> str:
    """Return SQL that casts an already validated integer field to bigint."""
    return f"try_cast(substring_index({field}, '.', 1) AS bigint)"


def number_or_null(field: str) -> str:
    """Return SQL that casts a field to bigint, or null if it is not a valid integer."""
    return (
        f"if({_matches(field, INTEGER_PATTERN)}, {cast_validated_number(field)}, NULL)"
    )


def cast_fields() -> list[str]:
    """Return SQL casts for the sheet fields. Missing values and invalid integers become null."""
    return [
        f"{text_or_null(field) if field in TEXT_FIELDS else number_or_null(field)} AS {field}"
        for field in SHEET_FIELDS
    ]


def numeric_columns(fields: Sequence[str] = SHEET_FIELDS) -> list[str]:
    """Return the numeric field names as quoted SQL identifiers."""
    return [identifier(field) for field in fields if field not in TEXT_FIELDS]


def cast_validated_fields(fields: Sequence[str] = SHEET_FIELDS) -> list[str]:
    """Return the equivalent of ``cast_fields`` for validated rows, without revalidating them."""
    casts = {
        column: cast_validated_number(column) for column in numeric_columns(fields)
    }
    casts |= {identifier(field): text_or_null(field) for field in OPTIONAL_FIELDS}
    return [
        f"{casts.get(column, column)} AS {column}" for column in map(identifier, fields)
    ]


def all_valid(fields: Sequence[str] = SHEET_FIELDS) -> str:
    """Return a non-null SQL predicate that validates all fields, with one regex for the numbers."""
    numeric_fields = [field for field in fields if field not in TEXT_FIELDS]
    checks = []
    for field in fields:
        if field in OPTIONAL_FIELDS:
            checks.append(
                _is_in(f"nvl({field}, '')", ALLOWED_VALUES[field] + MISSING_TOKENS)
            )
        elif field in ALLOWED_VALUES:
            checks.append(_is_in(field, ALLOWED_VALUES[field]))
        elif field not in numeric_fields:
            checks.append(all_present(field))
    if numeric_fields:
        pattern = " ".join(
            INTEGER_PATTERN if f in DESCRIPTIVE_FIELDS else COUNT_PATTERN
            for f in numeric_fields
        )
        concat_args = ", ' ', ".join(map(identifier, numeric_fields))
        checks.append(_matches(f"concat({concat_args})", pattern))
    return f"(({' AND '.join(checks)}) IS TRUE)"


def first_failed_rule(field_name: str, value: str) -> str:
    """Return SQL for the first rule of ``field_name`` that ``value`` fails, or null if valid."""
    domain_violation = " OR ".join(
        f"{field_name} = '{field}' AND NOT {_is_in(value, allowed)}"
        for field, allowed in ALLOWED_VALUES.items()
    )
    return f"""CASE
        WHEN {text_or_null(value)} IS NULL
            THEN if({_is_in(field_name, OPTIONAL_FIELDS)}, NULL, 'not_null')
        WHEN NOT ({_is_in(field_name, TEXT_FIELDS)} OR {_matches(value, INTEGER_PATTERN)}) THEN 'integer'
        WHEN {domain_violation} THEN 'domain'
        WHEN NOT {_is_in(field_name, DESCRIPTIVE_FIELDS)} AND {cast_validated_number(value)} < 0
            THEN 'non_negative'
    END"""


def field_name_value_pairs(fields: Sequence[str] = SHEET_FIELDS) -> str:
    """Return SQL for an array of ``(column_name, value)`` structs, one per field."""
    values = ", ".join(map(identifier, fields))
    pairs = f"arrays_zip(array({quoted_list(fields)}), array({values}))"
    return f"cast({pairs} AS array<struct<column_name: string, value: string>>)"


def first_validation_error(fields: Sequence[str] = SHEET_FIELDS) -> str:
    """Return SQL for a sheet row's first error, such as ``age:integer``, or null if valid."""
    error_expr = (
        f"concat(f.column_name, ':', {first_failed_rule('f.column_name', 'f.value')})"
    )
    return f"get(array_compact(transform({field_name_value_pairs(fields)}, f -> {error_expr})), 0)"


def reading_validation_error(populations: Sequence[str] = POPULATIONS) -> str:
    """Return SQL for a count feed row's rejection reason, or null if valid."""
    return f"""CASE
        WHEN sample_id IS NULL THEN 'missing_sample'
        WHEN measured_at IS NULL THEN 'missing_time'
        WHEN population IS NULL THEN 'missing_population'
        WHEN NOT {_is_in('population', populations)} THEN 'unknown_population'
        WHEN count IS NULL THEN 'missing_count'
        WHEN count < 0 THEN 'negative_count'
    END"""
