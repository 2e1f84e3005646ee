"""Two synthetic test studies: one covering edge cases and one simulated with known effects."""

from __future__ import annotations

import csv
import io
from datetime import timedelta
from random import Random

import numpy as np

from cellcohort import model
from cellcohort.model import (
    CONTROL_DONOR,
    MISSING_TOKENS,
    POPULATIONS,
    SHEET_FIELDS,
    Table,
)
from tests.support import HEADER, NOON, VALID_RECORD, make_count_rows, make_sheet_row

# Synthetic, deliberately malformed field values.
EDGE_CASE_TEXTS = [
    *(
        None,
        *MISSING_TOKENS,
        "na",
        " ",
        "m",
        "Yes",
        "yes ",
        "melanoma ",
        'a "b",\nc',
        "\\",
    ),
    *("57.0", "57.", "12.5", "1,204", "<10", "+5", "1e3", " 7", "7\n", "1 2", "007"),
    *("-1", "-0", "-0.00", "9" * 12, "9" * 13, "\N{FULLWIDTH DIGIT ONE}"),
]
EDGE_CASE_COUNTS = [
    (0, 0, 0, 0, 0),
    (1, 31, 32, 32, 32),
    (1, 31, 32, 32, 32),
    (2, 62, 64, 64, 64),
    (None, 5, 5, None, 0),
    (7, None, None, None, None),
    (None,) * 5,
    (0, 3_000_000_000, 900, 800, 700),
]


def make_edge_case_study() -> dict[Table, list[tuple]]:
    """Build a small study with ties, missing values, orphan rows, duplicates and a skewed subject key."""
    rng = Random(5)
    subjects = [
        (
            f"u{i:02d}",
            rng.choice(["p1", "p1", "p2", "p3", "p4", "gone"]),
            rng.choice(
                ["melanoma"] * 9 + ["healthy", "healthy", "Melanoma", "ΓΔ", "γδ "]
            ),
            rng.choice([0, -1, 999, 1, 64, 65, 120, 40, 41]),
            rng.choice("MF"),
            rng.choice(
                ["miraclib"] * 9 + ["placebo", "", "miraclib\N{NO-BREAK SPACE}"]
            ),
            rng.choice(["yes", "yes", "no", "no", None]),
        )
        for i in range(1, 50)
    ]
    subjects.append(("u00", "p1", "melanoma", 50, "M", "miraclib", "yes"))
    subjects.append((CONTROL_DONOR, "p1", "healthy", 38, "F", "untreated", None))

    samples = []
    counts = make_count_rows("s-gone", EDGE_CASE_COUNTS[1])
    for i in range(400):
        subject_id = rng.choice(
            ["u00", CONTROL_DONOR] + [f"u{rng.randrange(52):02d}"] * 4
        )
        sample_type = rng.choice(["PBMC"] * 12 + ["pbmc", "tumor"])
        samples.append(
            (
                f"s{i:03d}",
                subject_id,
                sample_type,
                rng.choice([-7, 0, 0, 0, 5, 7, 9, 14, 30]),
            )
        )
        typical_counts = [rng.randrange(2000) for _ in POPULATIONS]
        counts += make_count_rows(
            f"s{i:03d}", rng.choice(EDGE_CASE_COUNTS + [typical_counts] * 16)
        )

    sheet_rows = []
    for row_id in rng.sample(range(1, 1000), 400):
        fields = {
            "project": rng.choice(["p1", "p2", "new"]),
            "subject": f"u{rng.randrange(120):02d}",
            "sample": f"s{rng.randrange(250, 800):03d}",
            "age": rng.choice(["57", "57.0", "58"]),
            "sex": rng.choice("MMMF"),
            "response": rng.choice(["yes", "no", "NA", None]),
            model.TIME_FIELD: rng.choice(["0", "-0", "0.0", "7"]),
            "b_cell": str(rng.randrange(30)),
        }
        for field in rng.sample(SHEET_FIELDS, rng.choice([0, 0, 1, 2])):
            fields[field] = rng.choice(EDGE_CASE_TEXTS)
        sheet_rows.append(make_sheet_row(row_id, **fields))
    sheet_rows += [(row[0] + 1000, *row[1:]) for row in sheet_rows[:20]]

    readings = [
        (
            i,
            rng.choice([None, "s-gone"] + [f"s{rng.randrange(25):03d}"] * 20),
            rng.choice([None, "B_cell", *POPULATIONS * 6]),
            rng.choice(
                [None, -1, 0, 0, 6, 31, 32, 32, 500, rng.randrange(2000), 3 * 10**9]
            ),
            rng.choice([None] + [NOON + timedelta(hours=rng.randrange(3) * 6)] * 20),
            NOON
            + timedelta(hours=rng.choice([1, 7, 60]), microseconds=rng.randrange(2)),
        )
        for i in range(500)
    ]
    return {
        model.PROJECTS: [("p1",), ("p2",), ("p3",), ("p4",), ("unused",)],
        model.SUBJECTS: subjects,
        model.SAMPLES: samples,
        model.CELL_COUNTS: counts,
        model.SHEET_ROWS: sheet_rows,
        model.SHEET_FILES: [
            (i, "lab.csv", text)
            for i, text in enumerate(_make_csv_uploads(sheet_rows, rng))
        ],
        model.COUNT_READINGS: readings + readings[:60],
        model.ASSAY_BATCHES: [
            (
                i,
                "ab"[i % 9 == 0] if i else None,
                NOON + timedelta(i % 7) if i != 1 else None,
            )
            for i in range(45)
        ],
        model.SAMPLE_BATCHES: [
            (f"s{i:03d}", rng.randrange(47)) for i in range(10, 410)
        ],
        model.VISIT_WINDOWS: [
            (project, name, target_day, first_day, last_day)
            for project in ("p1", "p2", "gone")
            for name, target_day, first_day, last_day in [
                ("0", 0, -7, 0),
                ("a", 7, 0, 9),
                ("b", 11, 9, 14),
            ]
        ],
    }


def _make_csv_uploads(sheet_rows: list[tuple], rng: Random) -> list[str | None]:
    second_record = VALID_RECORD.replace("s1", "s2")
    uploads = [
        *(None, "", "\n\r\n", "\N{BYTE ORDER MARK}", HEADER),
        f"\N{BYTE ORDER MARK}\r\n{HEADER}\r\n\r\n{VALID_RECORD},surplus",
        f"{HEADER},age,,x,x\n{VALID_RECORD},-\n",
        f"{HEADER.replace('sex', 'gender').replace('age', 'Age')}\n{VALID_RECORD}\n",
        f"{HEADER}\n{VALID_RECORD}\n{VALID_RECORD}\n",
        f"{HEADER}\n{VALID_RECORD}\n{second_record.replace(',M,', ',m,')}\n",
        f"{HEADER}\n{second_record.replace(',M,', ',m,')}\n{VALID_RECORD}\n",
        f'{HEADER}\np1,u1\n""\n \n',
    ]
    for start in range(0, 120, 2):
        field_names = rng.sample([*SHEET_FIELDS, "notes"], len(SHEET_FIELDS) + 1)
        buffer = io.StringIO(rng.choice(["", "\N{BYTE ORDER MARK}"]))
        buffer.seek(0, io.SEEK_END)
        writer = csv.DictWriter(
            buffer,
            field_names,
            restval='said "rerun",\r\n\nthen \\"',
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator=rng.choice(["\n", "\r\n"]),
        )
        writer.writeheader()
        for row in sheet_rows[start : start + 2]:
            writer.writerow(dict(zip(SHEET_FIELDS, row[2:], strict=True)))
        uploads.append(buffer.getvalue())
    return uploads


def make_simulated_study() -> dict[Table, list[tuple]]:
    """Simulate a trial where response probability rises with B-cell proportion, plus a few edge cases."""
    rng = np.random.default_rng(11)
    subjects = [(CONTROL_DONOR, "p0", "healthy", 38, "F", "untreated", None)]
    samples = [("control", CONTROL_DONOR, "PBMC", 0)]
    counts = make_count_rows("control", EDGE_CASE_COUNTS[1])
    for i in range(620):
        mean_proportions = rng.dirichlet([6, 14, 20, 8, 12])
        is_responder = rng.random() < 1 / (
            1 + np.exp(-30 * (mean_proportions[0] - 0.1))
        )
        subjects.append(
            (
                f"u{i:03d}",
                f"p{int(rng.integers(13))}",
                "melanoma" if i % 50 else "Melanoma",
                int(rng.integers(30, 80)) if i % 41 else 999,
                "MF"[i % 2],
                "miraclib" if i % 5 else "placebo",
                ("yes" if is_responder else "no") if i % 9 else None,
            )
        )
        for visit, day in enumerate([-7, 0, 0, 7, 14]):
            if rng.random() < (0.95 if visit == 1 else 0.5):
                sample_id = f"s{i:03d}-{visit}"
                total_cells = rng.integers(50, 5000)
                proportions = rng.dirichlet(mean_proportions * 300)
                cell_counts = rng.multinomial(total_cells, proportions)
                is_edge_case = rng.random() < 0.02
                samples.append(
                    (sample_id, f"u{i:03d}", "PBMC" if i % 97 else "tumor", day)
                )
                counts += make_count_rows(
                    sample_id,
                    (
                        EDGE_CASE_COUNTS[i % len(EDGE_CASE_COUNTS)]
                        if is_edge_case
                        else cell_counts
                    ),
                )
    return {
        model.PROJECTS: [(f"p{i}",) for i in range(12)],
        model.SUBJECTS: subjects,
        model.SAMPLES: samples,
        model.CELL_COUNTS: counts,
        model.VISIT_WINDOWS: [
            (f"p{i}", f"day {day}", day, day - 2, day + 2)
            for i in range(11)
            for day in (0, 7, 14)
        ],
    }
