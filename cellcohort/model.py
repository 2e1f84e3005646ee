"""The study data model: lab sheet fields, table schemas and cohort definitions."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Cell populations and lab sheet fields, in source column order.
POPULATIONS = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")
TIME_FIELD = "time_from_treatment_start"
DESCRIPTIVE_FIELDS = (
    "project",
    "subject",
    "condition",
    "age",
    "sex",
    "treatment",
    "response",
    "sample",
    "sample_type",
    TIME_FIELD,
)
SHEET_FIELDS = (*DESCRIPTIVE_FIELDS, *POPULATIONS)
NUMERIC_FIELDS = ("age", TIME_FIELD, *POPULATIONS)
TEXT_FIELDS = tuple(field for field in SHEET_FIELDS if field not in NUMERIC_FIELDS)
SUBJECT_ATTRIBUTES = ("project", "condition", "age", "sex", "treatment", "response")

# Missing-value markers used by labs, and allowed values for categorical fields.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null", "None")
ARMS = ("yes", "no")
ALLOWED_VALUES = {"sex": ("M", "F"), "response": ARMS}
OPTIONAL_FIELDS = ("response",)

CONTROL_DONOR = "PT-CONTROL"
BLOOD_SAMPLE_TYPE = "PBMC"

IS_BASELINE = f"{TIME_FIELD} = 0"
IS_ASSESSED = "response IN ('yes', 'no')"
IS_RESPONDER = "response = 'yes'"
HAS_PLAUSIBLE_AGE = "age BETWEEN 1 AND 120"


@dataclass(frozen=True)
class Cohort:
    """Filters that select the samples to analyze. Values match exactly; ``None`` matches any."""

    condition: str | None = "melanoma"
    treatment: str | None = "miraclib"
    sample_type: str | None = BLOOD_SAMPLE_TYPE


DEFAULT_COHORT = Cohort()
UNFILTERED_COHORT = Cohort(condition=None, treatment=None, sample_type=None)


@dataclass(frozen=True)
class Subgroup:
    """The subjects of a cohort whose mean baseline count is reported."""

    sex: str = "M"
    response: str = "yes"


MALE_RESPONDERS = Subgroup()
FALSE_DISCOVERY_RATE = 0.05
BASELINE_DAY = 0


@dataclass(frozen=True)
class AnalysisPlan:
    """The full configuration of a report. Defaults correspond to the primary analysis."""

    name: str = "primary"
    cohort: Cohort = DEFAULT_COHORT
    alpha: float = FALSE_DISCOVERY_RATE
    baseline_day: int = BASELINE_DAY
    subgroup: Subgroup = MALE_RESPONDERS

    @classmethod
    def from_dict(cls, settings: dict) -> AnalysisPlan:
        """Build a plan from nested settings in the format of a report's ``plan.json``."""
        cohort = settings.get("cohort", {})
        subgroup = settings.get("subgroup", {})
        return cls(
            **settings | {"cohort": Cohort(**cohort), "subgroup": Subgroup(**subgroup)}
        )


PRIMARY_PLAN = AnalysisPlan()


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema string and primary key.

    A table without a key is append-only. ``also_found_by`` lists additional columns used for point
    lookups, which are written with Parquet Bloom filters.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    also_found_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return re.findall(r"((?:`[^`]*`)+|\w+) [^,]+", self.schema)


SHEET_TEXT_SCHEMA = ", ".join(f"{field} string" for field in SHEET_FIELDS)

PROJECTS = Table("projects", "project_id string", ("project_id",))
SUBJECTS = Table(
    "subjects",
    "subject_id string, project_id string, condition string, age bigint, sex string,"
    " treatment string, response string",
    ("subject_id",),
)
SAMPLES = Table(
    "samples",
    f"sample_id string, subject_id string, sample_type string, {TIME_FIELD} bigint",
    ("sample_id",),
)
CELL_COUNTS = Table(
    "cell_counts",
    "sample_id string, population string, count bigint",
    ("sample_id", "population"),
)
STUDY_TABLES = (PROJECTS, SUBJECTS, SAMPLES, CELL_COUNTS)
# Single-row table, present only when a study's populations differ from the default five.
PANEL = Table("panel", "populations array<string>")

SHEET_ROWS = Table(
    "sheet_rows", f"row_id bigint, received_at timestamp_ntz, {SHEET_TEXT_SCHEMA}"
)
SHEET_FILES = Table("sheet_files", "file_id bigint, file_name string, content string")
QUARANTINED_ROWS = Table(
    "quarantined_rows", f"row_id bigint, reason string, {SHEET_TEXT_SCHEMA}"
)
COUNT_READINGS = Table(
    "count_readings",
    "reading_id bigint, sample_id string, population string, count bigint,"
    " measured_at timestamp_ntz, received_at timestamp_ntz",
)
ASSAY_BATCHES = Table(
    "assay_batches", "batch_id bigint, site string, run_at timestamp_ntz", ("batch_id",)
)
SAMPLE_BATCHES = Table(
    "sample_batches", "sample_id string, batch_id bigint", ("sample_id",)
)
VISIT_WINDOWS = Table(
    "visit_windows",
    "project_id string, visit_name string, target_day bigint, first_day bigint, last_day bigint",
    ("project_id", "visit_name"),
)
