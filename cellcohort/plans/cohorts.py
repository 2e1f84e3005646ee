"""Shared joins that build a cohort's samples from the four stored tables.

DataFrames use the sheet's ID column names (``project``, ``subject``, ``sample``) and have one row
per sample, so counts are aggregated before the shuffle. A join side is broadcast only if it is
small enough; otherwise Spark splits partitions skewed by subjects with many samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cellcohort.functions.populations import (
    HAS_ALL_POPULATIONS,
    SHARE,
    for_each_population,
)
from cellcohort.model import (
    BLOOD_SAMPLE_TYPE,
    CELL_COUNTS,
    CONTROL_DONOR,
    UNFILTERED_COHORT,
    IS_ASSESSED,
    IS_BASELINE,
    PROJECTS,
    SAMPLES,
    SUBJECT_ATTRIBUTES,
    SUBJECTS,
    TIME_FIELD,
    Cohort,
    Table,
)
from cellcohort.operators.grouping import first_per_key
from cellcohort.operators.joins import has_few_rows
from cellcohort.operators.reshape import (
    STORE_TO_SHEET_COLUMNS,
    pivot_counts,
    unpivot_percentages,
)
from cellcohort.operators.sieve import split_by_bloom_filter
from cellcohort.sources.store import Store

HAS_POSITIVE_TOTAL = "total_count > 0"
HAS_FULL_PROFILE = f"{HAS_POSITIVE_TOTAL} AND {HAS_ALL_POPULATIONS}"


def read_with_sheet_names(store: Store, table: Table) -> DataFrame:
    """Read a stored table and rename its ID columns to match the sheet."""
    return store.read(table).toDF(
        *(STORE_TO_SHEET_COLUMNS.get(column, column) for column in table.columns)
    )


def filter_by_labels(df: DataFrame, **labels: object) -> DataFrame:
    """Filter to rows whose columns equal the given labels. Labels set to ``None`` are ignored."""
    for column, label in labels.items():
        if label is not None:
            df = df.filter(df[column] == label)
    return df


def get_enrolled_subjects(
    store: Store, cohort: Cohort = UNFILTERED_COHORT
) -> DataFrame:
    """Return subjects that match the cohort's condition and treatment and whose project exists."""
    subjects = filter_by_labels(
        read_with_sheet_names(store, SUBJECTS),
        condition=cohort.condition,
        treatment=cohort.treatment,
    )
    return subjects.join(read_with_sheet_names(store, PROJECTS), "project", "left_semi")


def get_sample_counts(store: Store) -> DataFrame:
    """Pivot ``cell_counts`` to one row per sample, including those missing from ``samples``."""
    return pivot_counts(store.read(CELL_COUNTS))


def get_samples_with_counts(store: Store) -> DataFrame:
    """Return samples with a positive total and their counts, even if their subject is missing."""
    return (
        read_with_sheet_names(store, SAMPLES)
        .join(get_sample_counts(store), "sample")
        .filter(HAS_POSITIVE_TOTAL)
    )


def get_cohort_samples(
    store: Store, cohort: Cohort, day: int | None = None
) -> DataFrame:
    """Return the cohort's samples, denormalised to the sheet's columns.

    Samples without a subject, project or counts are excluded. Large studies are pre-filtered to
    the cohort before the shuffle, using a broadcast semi-join if the cohort's ID set is small
    enough and a Bloom filter otherwise.
    """
    samples = filter_by_labels(
        read_with_sheet_names(store, SAMPLES),
        sample_type=cohort.sample_type,
        **{TIME_FIELD: day},
    )
    subjects = get_enrolled_subjects(store, cohort)
    counts = store.read(CELL_COUNTS)
    is_selective = cohort.condition is not None or cohort.treatment is not None
    if is_selective and not store.is_small(CELL_COUNTS):
        samples = split_by_bloom_filter(samples, subjects.select("subject")).candidates
        sample_ids = samples.selectExpr("sample AS sample_id")
        if has_few_rows(sample_ids):
            counts = counts.join(broadcast(sample_ids), "sample_id", "left_semi")
        else:
            counts = split_by_bloom_filter(counts, sample_ids).candidates
    cohort_samples = samples.join(subjects, "subject")
    return cohort_samples.join(pivot_counts(counts, store.populations()), "sample")


def filter_comparable_samples(samples: DataFrame) -> DataFrame:
    """Filter to samples with a known response and a positive total count."""
    return samples.filter(f"{IS_ASSESSED} AND {HAS_POSITIVE_TOTAL}")


def get_comparable_percentages(store: Store, cohort: Cohort) -> DataFrame:
    """Return one ``percentage`` row per population for each comparable sample in the cohort."""
    return unpivot_percentages(
        filter_comparable_samples(get_cohort_samples(store, cohort))
    )


def counts_to_percentages(samples: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and convert each population's count to a percentage."""
    return samples.selectExpr(
        *passthrough_cols, *for_each_population(SHARE + " AS {p}")
    )


def get_baseline_profiles(store: Store, cohort: Cohort) -> DataFrame:
    """Return each subject's attributes and percentages for their first complete baseline sample."""
    samples = get_cohort_samples(store, cohort).filter(
        f"{IS_BASELINE} AND {HAS_FULL_PROFILE}"
    )
    percentages = counts_to_percentages(
        samples, "subject", "sample", *SUBJECT_ATTRIBUTES
    )
    return first_per_key(percentages, ["subject"], "sample")


def get_patient_blood_samples(
    store: Store, control_donor: str = CONTROL_DONOR
) -> DataFrame:
    """Return blood samples with a complete profile, excluding the control donor's."""
    samples = filter_by_labels(
        get_samples_with_counts(store), sample_type=BLOOD_SAMPLE_TYPE
    ).filter(HAS_FULL_PROFILE)
    return samples.filter(samples["subject"] != control_donor)
