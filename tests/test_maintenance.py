from __future__ import annotations

from collections import defaultdict
from datetime import UTC, timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from cellcohort import Store, cli, model
from cellcohort.plans import frequencies, history, loading, maintenance, store_checks
from tests.studies import make_edge_case_study
from tests.support import (
    HEADER,
    NOON,
    VALID_RECORD,
    assert_same_rows,
    make_count_rows,
    tuples,
    write_tables,
)


def make_small_study() -> dict[model.Table, list[tuple]]:
    project_by_subject = {"u1": "p1", "u2": "p1", "u3": "p2", "u4": "gone"}
    subject_by_sample = {"s1": "u1", "s2": "u1", "s3": "u2", "s4": "u3"}
    return {
        model.PROJECTS: [("p1",), ("p2",)],
        model.SUBJECTS: [
            (*ids, "melanoma", 50, "M", "miraclib", "yes")
            for ids in project_by_subject.items()
        ],
        model.SAMPLES: [(*ids, "PBMC", 0) for ids in subject_by_sample.items()],
        model.CELL_COUNTS: [(sample, "b_cell", 30) for sample in subject_by_sample],
    }


def test_arrange_store_preserves_rows_and_range_partitions(
    spark, awkward, tmp_path, many_tasks
):
    maintenance.arrange_store(spark, awkward, tmp_path)
    for table in model.STUDY_TABLES:
        assert_same_rows(
            Store(spark, tmp_path).read(table), make_edge_case_study()[table]
        )
    part_files = sorted(tmp_path.glob("v*/cell_counts.parquet/part-*"))
    file_populations = [
        pq.read_table(path)["population"].to_pylist() for path in part_files
    ]
    assert len(file_populations) == 4 and all(
        max(a) <= min(b) for a, b in pairwise(file_populations)
    )


def test_cascading_delete_reports_cause_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(tmp_path, make_small_study())
    ids_to_remove = {
        "projects": ["p2"],
        "subjects": ["u2", "o'unknown"],
        "samples": ["s2"],
    }
    keys_by_cause = {
        (None, None): ["p1", "u1", "s1", "s1:b_cell"],
        ("samples", "s2"): ["s2", "s2:b_cell"],
        ("subjects", "u2"): ["u2", "s3", "s3:b_cell"],
        ("projects", "p2"): ["p2", "u3", "s4", "s4:b_cell"],
        ("projects", "gone"): ["u4"],
    }
    expected = [
        (key, "removed" if cause[0] else "kept", *cause)
        for cause, keys in keys_by_cause.items()
        for key in keys
    ]
    for _ in range(2):
        result_df = maintenance.cascade_removals(
            spark, data_dir, data_dir, **ids_to_remove
        )
        assert_same_rows(result_df.drop("table_name"), expected)
    assert store_checks.orphan_rows(spark, data_dir).isEmpty()


def test_extending_panel_updates_counts_constraints_and_frequencies(spark, tmp_path):
    later = NOON + timedelta(hours=1)
    readings = [
        *((1, "s1", "treg", 10, later, NOON), (2, "s1", "treg", 99, NOON, later)),
        *((3, "s1", "Treg", 5, NOON, NOON), (4, "s1", "b_cell", 5, NOON, NOON)),
        *((5, "s2", "treg", -1, NOON, NOON), (6, "unknown", "treg", 5, NOON, NOON)),
    ]
    data_dir = write_tables(
        tmp_path / "in", make_small_study() | {model.COUNT_READINGS: readings}
    )
    expected = [
        ("s1", "b_cell", 30, 40, 75.0, False),
        ("s1", "treg", 10, 40, 25.0, True),
    ]
    expected += [
        (sample, "b_cell", 30, 30, 100.0, False) for sample in ("s2", "s3", "s4")
    ]
    for _ in range(2):
        assert_same_rows(
            maintenance.extend_population_panel(spark, data_dir, tmp_path), expected
        )

    freq_df = frequencies.cohort_frequencies(spark, tmp_path).filter("sample = 's1'")
    assert_same_rows(
        freq_df.select("population", "percentage"), [("b_cell", 75.0), ("treg", 25.0)]
    )
    violations_df = store_checks.stored_constraint_report(spark, tmp_path).filter(
        "n_violations > 0"
    )
    assert [row.rule for row in violations_df.collect()] == ["foreign_key"]
    with pytest.raises(ValueError, match="'treg', which the panel lacks"):
        maintenance.extend_population_panel(
            spark, tmp_path, populations=model.POPULATIONS
        )


def test_load_analyse_and_export_support_six_population_panel(spark, tmp_path):
    panel = [*model.POPULATIONS, "CD25+ T's, v1.0"]
    s2_record, s3_record = (
        VALID_RECORD.replace("s1", sample) for sample in ("s2", "s3")
    )
    lines = [
        f'{HEADER},"{panel[-1]}"',
        f"{VALID_RECORD},100",
        f"{s2_record},-1",
        f"{s3_record},0.0",
    ]
    (tmp_path / "sheet.csv").write_text("\n".join(lines))
    options = ["--output-dir", str(tmp_path), "--populations", *panel]
    cli.main(["load_and_analyse", str(tmp_path / "sheet.csv"), *options])

    freq_by_sample = frequencies.sample_frequencies(spark, tmp_path).groupBy("sample")
    assert_same_rows(
        freq_by_sample.agg({"percentage": "sum"}), [("s1", 100.0), ("s3", 100.0)]
    )
    quarantine_df = Store(spark, tmp_path).read(model.QUARANTINED_ROWS)
    assert tuples(quarantine_df.select("reason")) == [(f"{panel[-1]}:non_negative",)]
    export_df = loading.export_wide_sheet(spark, tmp_path)
    assert export_df.columns[-6:] == panel and {
        row[-1] for row in export_df.collect()
    } == {0, 100}


def test_frequencies_include_stored_population_outside_panel(spark, tmp_path):
    counts = [*make_count_rows("s", [1] * 5), ("s", "treg", 5)]
    data_dir = write_tables(tmp_path, {model.CELL_COUNTS: counts})
    freq_df = frequencies.sample_frequencies(spark, data_dir)
    assert ("s", 10, "treg", 5, 50.0) in tuples(freq_df)


def test_count_history_matches_event_replay_in_non_utc_session(
    spark, awkward, tmp_path, settings
):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    tables = make_edge_case_study()
    known_samples = {row[0] for row in tables[model.SAMPLES]}
    readings_by_arrival = defaultdict(list)
    for reading_id, sample, population, count, measured_at, received_at in tables[
        model.COUNT_READINGS
    ]:
        is_valid_count = (
            population in model.POPULATIONS and count is not None and count >= 0
        )
        if sample in known_samples and measured_at and is_valid_count:
            timestamp = received_at.replace(tzinfo=UTC)
            readings_by_arrival[timestamp, sample, population].append(
                (measured_at, reading_id, count)
            )
    initial_versions = {
        row[:2]: [(row[2], None, None)] for row in tables[model.CELL_COUNTS]
    }
    versions_by_key = defaultdict(list, initial_versions)
    latest = {}
    for (timestamp, *key), readings in sorted(readings_by_arrival.items()):
        _, reading_id, count = latest[*key] = max(
            *readings, latest.get((*key,), readings[0])
        )
        if [count] != [previous[0] for previous in versions_by_key[*key][-1:]]:
            versions_by_key[*key].append((count, reading_id, timestamp))
    expected = [
        (*key, version, *record, next_record[-1])
        for key, versions in versions_by_key.items()
        for version, (record, next_record) in enumerate(
            pairwise([*versions, (None,)]), 1
        )
    ]
    assert max(row[2] for row in expected) > 2
    assert sorted(tuples(history.count_history(spark, awkward, tmp_path))) == sorted(
        expected
    )

    timestamp = NOON.replace(tzinfo=UTC) + timedelta(hours=7)
    expected_as_of = [
        (sample, population, count)
        for sample, population, _, count, _, start, end in expected
        if (start is None or start <= timestamp) and (end is None or timestamp < end)
    ]
    assert_same_rows(
        history.counts_as_of(spark, tmp_path, moment="2026-01-05 19:00"), expected_as_of
    )
