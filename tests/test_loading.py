from __future__ import annotations

import csv
import io

import pytest

from cellcohort import MissingTableError, Store, model, runtime
from cellcohort.operators import joins
from cellcohort.plans import loading, loading_sql, store_checks, updates, uploads
from cellcohort.plans.frequencies import FREQUENCIES, sample_frequencies
from cellcohort.runtime import create_small_dataframe
from cellcohort.sources.sheets import MissingColumnsError, read_sheet
from cellcohort.sources.uploads import parse_upload_records
from tests.studies import make_edge_case_study
from tests.support import (
    HEADER,
    NOON,
    VALID_RECORD,
    assert_same_rows,
    make_count_rows,
    append_parquet_file,
    query,
    make_sheet_row,
    tuples,
    write_tables,
)


def snapshot_tables(spark, store_dir, tables=model.STUDY_TABLES) -> list[list[tuple]]:
    return [
        sorted(tuples(Store(spark, store_dir).read(table)), key=repr)
        for table in tables
    ]


@pytest.mark.parametrize(
    ("small_bytes", "broadcast_limit"), [(0, 0), (0, 100), (1 << 20, 100)]
)
def test_load_keeps_first_valid_rows_and_quarantines_rejects_with_reason(
    spark, tmp_path, monkeypatch, small_bytes, broadcast_limit
):
    monkeypatch.setattr(runtime, "SMALL_INPUT_BYTES", small_bytes)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    rows = [
        make_sheet_row(5, sample="s2", age="51", project="p2"),
        make_sheet_row(4, b_cell="99"),
        make_sheet_row(3, response="NA", b_cell="11.0"),
        make_sheet_row(2, nk_cell="-1", age="1.5"),
        make_sheet_row(6, sex="m"),
        make_sheet_row(7, sample=None),
    ]
    loading.load_study(
        spark, append_parquet_file(tmp_path, model.SHEET_ROWS, rows), tmp_path / "out"
    )
    projects, subjects, samples, counts = snapshot_tables(spark, tmp_path / "out")
    assert projects == [("p1",), ("p2",)]
    assert subjects == [("u1", "p1", "melanoma", 50, "M", "miraclib", None)]
    assert samples == [("s1", "u1", "PBMC", 0), ("s2", "u1", "PBMC", 0)]
    assert len(counts) == 10 and ("s1", "b_cell", 11) in counts
    quarantine_df = Store(spark, tmp_path / "out").read(model.QUARANTINED_ROWS)
    assert sorted(tuples(quarantine_df.select("row_id", "reason", "age"))) == [
        (2, "age:integer", "1.5"),
        (4, "sample:repeated", "50"),
        (6, "sex:domain", "50"),
        (7, "sample:not_null", "50"),
    ]


def test_load_works_with_aqe_and_auto_broadcast_disabled(spark, awkward, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    loaded_df = loading.load_study(spark, awkward)
    assert_same_rows(loaded_df, query(loading_sql.LOADED_STUDY_SQL, awkward))


def test_read_sheet_maps_csv_columns_by_name_and_assigns_row_ids(spark, tmp_path):
    names, values = (
        ",".join(reversed(line.split(","))) for line in (HEADER, VALID_RECORD)
    )
    text = (
        f'\N{BYTE ORDER MARK}{names},Age,notes\r\n{values},x,"a ""b"",\r\nc\\"\r\n\r\n'
    )
    text += values.replace("s1", '" s,2"') + "\r\n"
    (tmp_path / "sheet.csv").write_text(text, encoding="utf-8", newline="")
    expected = [make_sheet_row(1), make_sheet_row(2, sample=" s,2")]
    assert_same_rows(
        read_sheet(spark, tmp_path / "sheet.csv"), [(r[0], *r[2:]) for r in expected]
    )


@pytest.mark.parametrize("note", ["one line", "two\nlines"])
def test_read_sheet_parses_quoted_header_after_bom(spark, tmp_path, note):
    with (tmp_path / "sheet.csv").open(
        "w", encoding="utf-8-sig", newline=""
    ) as csv_file:
        records = [[*model.SHEET_FIELDS, "notes"], [*VALID_RECORD.split(","), note]]
        csv.writer(csv_file, quoting=csv.QUOTE_ALL).writerows(records)
    assert tuples(read_sheet(spark, tmp_path)) == [(1, *VALID_RECORD.split(","))]


def test_read_sheet_preserves_row_order_across_file_splits(
    spark, tmp_path, settings, many_tasks
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 4000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    for filename, row_ids in {"a.csv": range(1, 31), "b.csv": range(31, 301)}.items():
        records = (VALID_RECORD.replace("s1", f"s{row_id}") for row_id in row_ids)
        (tmp_path / filename).write_text("\n".join([HEADER, *records]))
    sheet_df = read_sheet(spark, tmp_path)
    assert_same_rows(
        sheet_df.select("row_id", "sample"), [(i, f"s{i}") for i in range(1, 301)]
    )


def test_read_sheet_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{VALID_RECORD}\n")
    swapped_header = HEADER.replace("nk_cell,monocyte", "monocyte,nk_cell")
    (tmp_path / "b.csv").write_text(f"{swapped_header}\n{VALID_RECORD}\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_sheet(spark, tmp_path)


def test_load_reports_sorted_missing_columns_and_writes_no_output(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        HEADER.replace("sex", "gender").replace("age", "Age")
    )
    with pytest.raises(MissingColumnsError, match=r"\['age', 'sex'\]"):
        loading.load_study(spark, tmp_path / "sheet.csv", tmp_path / "out")
    create_small_dataframe(spark, [(1,)], "row_id bigint").write.parquet(
        str(tmp_path / "bare.parquet")
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        loading.load_study(spark, tmp_path / "bare.parquet", tmp_path / "out")
    assert exc_info.value.columns == sorted(model.SHEET_FIELDS)
    with pytest.raises(MissingTableError):
        loading.load_study(spark, tmp_path / "absent.csv", tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_strict_reload_overwrites_tables_only_when_validation_passes(spark, tmp_path):
    def reload(dir_name: str, *rows: tuple) -> list[tuple]:
        data_dir = append_parquet_file(tmp_path / dir_name, model.SHEET_ROWS, rows)
        return tuples(loading.validate_before_reload(spark, data_dir, tmp_path / "out"))

    # Only a subject's first row populates the subject table, so later subject fields are ignored.
    assert (
        reload(
            "first", make_sheet_row(1), make_sheet_row(2, sample="s2", sex="m", age="?")
        )
        == []
    )
    snapshot = snapshot_tables(spark, tmp_path / "out")
    assert [len(rows) for rows in snapshot] == [1, 1, 2, 10]
    assert reload("bad", make_sheet_row(1), make_sheet_row(2)) == [
        ("cell_count", "primary_key", "sample", 5)
    ]
    assert snapshot_tables(spark, tmp_path / "out") == snapshot
    assert reload("next", make_sheet_row(1, sample="s9")) == []
    assert snapshot_tables(spark, tmp_path / "out", [model.SAMPLES]) == [
        [("s9", "u1", "PBMC", 0)]
    ]


def test_externally_written_tables_are_checked_against_all_constraints(spark, tmp_path):
    tables = {
        model.PROJECTS: [("p",), ("p",), ("p",)],
        model.SUBJECTS: [
            ("u", "p", None, 50, "X", "t", None),
            ("v", "q", "c", 50, "F", "t", "?"),
        ],
        model.SAMPLES: [("s", "u", "PBMC", None)],
        model.CELL_COUNTS: [("s", "b_cell", -1), ("s", "b_cell", 0), ("t", "treg", 1)],
    }
    report_df = store_checks.stored_constraint_report(
        spark, write_tables(tmp_path, tables)
    )
    assert_same_rows(
        report_df.filter("n_violations > 0"),
        [
            ("projects", "primary_key", "project_id", 2),
            ("subjects", "not_null", "condition", 1),
            ("subjects", "domain", "sex", 1),
            ("subjects", "domain", "response", 1),
            ("subjects", "foreign_key", "project_id", 1),
            ("samples", "not_null", model.TIME_FIELD, 1),
            ("cell_counts", "non_negative", "count", 1),
            ("cell_counts", "domain", "population", 1),
            ("cell_counts", "primary_key", "sample_id,population", 1),
            ("cell_counts", "foreign_key", "sample_id", 1),
        ],
    )


def test_study_round_trips_through_export_and_load(spark, awkward, tmp_path):
    loading.load_study(spark, awkward, tmp_path / "study")
    loading.export_wide_sheet(spark, tmp_path / "study", tmp_path / "export")
    reloaded_df = loading.load_study(spark, tmp_path / "export")
    assert_same_rows(reloaded_df, query(loading_sql.LOADED_STUDY_SQL, awkward))


def test_export_to_study_dir_does_not_replace_source_sheet(spark, tmp_path):
    data_dir = write_tables(tmp_path, make_edge_case_study())
    diff_before = tuples(updates.reload_diff(spark, data_dir))
    loading.export_wide_sheet(spark, data_dir, data_dir)
    assert diff_before
    assert_same_rows(updates.reload_diff(spark, data_dir), diff_before)


def test_quarantined_rows_preserve_raw_values(spark, awkward, tmp_path):
    loading.load_study(spark, awkward, tmp_path)
    quarantined_rows = tuples(Store(spark, tmp_path).read(model.QUARANTINED_ROWS))
    raw_by_row_id = {
        row[0]: row[2:] for row in make_edge_case_study()[model.SHEET_ROWS]
    }
    assert {"57", "57.0"} <= {
        row[5] for row in quarantined_rows if row[1] == "sample:repeated"
    }
    assert all(row[2:] == raw_by_row_id[row[0]] for row in quarantined_rows)


def test_upload_parsing_matches_stdlib_csv_reader(spark):
    long_note_csv = (
        f'{HEADER},notes\n{VALID_RECORD},"' + 'a ""b"",\n' * 9000 + f'"\n{VALID_RECORD}'
    )
    files = [
        *make_edge_case_study()[model.SHEET_FILES],
        (-1, "long.csv", long_note_csv),
    ]
    expected = []
    for file_id, _, content in files:
        lines = io.StringIO(
            (content or "").removeprefix("\N{BYTE ORDER MARK}"), newline=""
        )
        header, *records = [record for record in csv.reader(lines) if record] or [[]]
        if set(model.SHEET_FIELDS) <= set(header):
            for row_number, record in enumerate(records, 1):
                padded = record + [None] * len(header)
                fields = (padded[header.index(name)] for name in model.SHEET_FIELDS)
                expected.append((file_id, row_number, *fields))
    assert_same_rows(
        parse_upload_records(
            create_small_dataframe(spark, files, model.SHEET_FILES.schema)
        ),
        expected,
    )


def test_uploads_load_atomically_per_file_and_reload_overwrites_tables(spark, tmp_path):
    contents = {
        "a good one.csv": f"{HEADER}\n{VALID_RECORD}\n{VALID_RECORD.replace('s1', 's2')}",
        "b.csv": f"{HEADER}\n{VALID_RECORD}\n{VALID_RECORD.replace('s1', 's2')}.5",
        "c.CSV": "",
        "ignored.txt": "text",
    }
    (tmp_path / "in").mkdir()
    for filename, content in contents.items():
        (tmp_path / "in" / filename).write_text(content)
    assert sorted(
        tuples(uploads.load_study_files(spark, tmp_path / "in", tmp_path / "out"))
    ) == [
        (1, "loaded", 1, 1, 2, 200),
        (2, "invalid", None, None, None, None),
        (3, "missing_columns", None, None, None, None),
    ]
    tables = snapshot_tables(spark, tmp_path / "out", uploads.FILE_TABLES.values())
    assert [[row[0] for row in rows] for rows in tables] == [
        [1],
        [1],
        [1] * 2,
        [1] * 10,
    ]

    (tmp_path / "in" / "a good one.csv").write_text(HEADER)
    uploads.load_study_files(spark, tmp_path / "in", tmp_path / "out")
    assert snapshot_tables(spark, tmp_path / "out", uploads.FILE_TABLES.values()) == [
        [],
        [],
        [],
        [],
    ]


def test_merge_inserts_projects_preserves_subjects_and_is_idempotent(
    spark, awkward, tmp_path
):
    updates.merge_sheet_into_store(spark, awkward, tmp_path)
    merged = snapshot_tables(spark, tmp_path)
    original = snapshot_tables(spark, awkward)
    assert {("new",), *original[0]} <= set(merged[0]) and len(set(merged[0])) == len(
        merged[0]
    )
    assert set(original[1]) < set(merged[1])
    processed = snapshot_tables(
        spark, tmp_path, [model.QUARANTINED_ROWS, updates.MERGED_SAMPLES]
    )
    assert sum(map(len, processed)) == len(make_edge_case_study()[model.SHEET_ROWS])

    rerun_df = updates.merge_sheet_into_store(spark, awkward, tmp_path)
    assert set(tuples(rerun_df.select("action"))) == {("kept",), ("replaced",)}
    assert snapshot_tables(spark, tmp_path) == merged


def test_count_upsert_is_idempotent_and_refresh_matches_full_recompute(
    spark, awkward, tmp_path
):
    updates.upsert_count_readings(spark, awkward, tmp_path)
    rerun_df = updates.upsert_count_readings(spark, awkward, tmp_path)
    assert set(tuples(rerun_df.select("action"))) == {("unchanged",)}
    quarantine_df = Store(spark, tmp_path).read(updates.QUARANTINED_READINGS)
    assert {row.reason for row in quarantine_df.collect()} == {
        *("missing_sample", "missing_time", "missing_population", "missing_count"),
        *("unknown_sample", "unknown_population", "negative_count"),
    }

    updates.refresh_frequencies(spark, awkward, tmp_path)
    assert_same_rows(
        Store(spark, tmp_path).read(FREQUENCIES), sample_frequencies(spark, tmp_path)
    )


def test_frequency_refresh_reflects_all_changes_and_is_idempotent(spark, tmp_path):
    tables = {
        model.SAMPLES: [(sample, "u1", "PBMC", 0) for sample in ("s1", "s2", "s3")],
        model.CELL_COUNTS: [
            row for s in ("s1", "s2", "s3") for row in make_count_rows(s, [1] * 5)
        ],
        model.COUNT_READINGS: [(1, "s1", "b_cell", 4, NOON, NOON)],
        model.SHEET_ROWS: [
            make_sheet_row(1, sample="s2"),
            make_sheet_row(2, sample="s4"),
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    expected_counts = {"s1": [4, 1, 1, 1, 1], "s2": [1] * 5, "s3": [1] * 5}

    def refresh_and_verify() -> list[tuple]:
        refreshed_rows = tuples(updates.refresh_frequencies(spark, data_dir, data_dir))
        expected = [
            (
                sample,
                sum(sample_counts),
                population,
                count,
                100 * count / sum(sample_counts),
            )
            for sample, sample_counts in expected_counts.items()
            for _, population, count in make_count_rows(sample, sample_counts)
        ]
        assert_same_rows(Store(spark, data_dir).read(FREQUENCIES), expected)
        return sorted(refreshed_rows)

    first_result = refresh_and_verify()
    assert len(first_result) == 5 and first_result[0] == (
        "s1",
        "b_cell",
        4,
        8,
        50.0,
        20.0,
    )
    assert refresh_and_verify() == first_result

    updates.merge_sheet_into_store(spark, data_dir, data_dir)
    append_parquet_file(
        tmp_path, model.COUNT_READINGS, [(2, "s1", "b_cell", 1, NOON, NOON)]
    )
    expected_counts |= {"s1": [1] * 5} | dict.fromkeys(
        ["s2", "s4"], [10, 20, 30, 15, 25]
    )
    assert refresh_and_verify() == []
    assert len(list(tmp_path.glob("v*/frequencies.parquet"))) == 1

    loading.load_study(spark, data_dir, data_dir)
    del expected_counts["s1"], expected_counts["s3"]
    assert refresh_and_verify() == []
