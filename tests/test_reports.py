from __future__ import annotations

import json
from pathlib import Path

import pytest

from cellcohort import Cohort, MissingTableError, cli, model
from cellcohort.plans import baseline, catalog, dashboard, loading, report
from cellcohort.plans.baseline_sql import BASELINE_SAMPLES_SQL, BASELINE_SUMMARY_SQL
from cellcohort.plans.frequencies_sql import (
    COHORT_FREQUENCIES_SQL,
    SAMPLE_FREQUENCIES_SQL,
)
from cellcohort.sources.versions import VersionedFolder
from tests.support import HEADER, assert_same_rows, query, read_csv_parts, tuples

# A synthetic study small enough to verify by hand.
NINE_SAMPLE_CSV = f"""{HEADER}
prj1,u1,melanoma,50,M,miraclib,yes,s01,PBMC,0,100,250,300,150,200
prj1,u1,melanoma,51,M,miraclib,no,s02,PBMC,0,120,240,310,140,190
prj1,u2,melanoma,60,F,miraclib,no,s03,PBMC,0,130,260,270,160,180
prj1,u2,melanoma,60,F,miraclib,no,s04,PBMC,7,140,230,250,170,210
prj3,u3,melanoma,45,M,miraclib,yes,s05,PBMC,0,180,490,640,260,430
prj3,u4,melanoma,70,F,miraclib,,s06,PBMC,0,1,31,32,32,32
prj2,u5,melanoma,55,M,miraclib,yes,s07,TISSUE,0,10,20,30,20,20
prj2,u6,control,40,F,untreated,,s08,PBMC,0,0,0,0,0,0
prj2,u7,melanoma,65,M,comparator,no,s09,PBMC,0,1,1,1,0,0
"""


def read_json_report(outputs: VersionedFolder) -> dict:
    (part_file,) = Path(outputs.find(baseline.SUMMARY_FILE)).glob("part-*")
    return json.loads(part_file.read_text())


def test_report_writes_complete_sorted_outputs(spark, awkward, tmp_path, many_tasks):
    report.analysis_report(spark, awkward, tmp_path)
    outputs = VersionedFolder(spark, tmp_path)
    output_specs = {
        "sample_frequencies": (SAMPLE_FREQUENCIES_SQL, '"sample", population'),
        "cohort_frequencies": (
            COHORT_FREQUENCIES_SQL,
            'population, response, "sample"',
        ),
        "baseline_samples": (BASELINE_SAMPLES_SQL, 'project, subject, "sample"'),
    }
    queries = {
        name: f"FROM ({sql}) ORDER BY {sort_keys}"
        for name, (sql, sort_keys) in output_specs.items()
    }
    for section, (label_col, count_col) in baseline.BREAKDOWNS.items():
        queries[
            section
        ] = f"""SELECT label AS {label_col}, n AS {count_col} FROM ({BASELINE_SUMMARY_SQL})
            WHERE section = '{section}' ORDER BY label"""
        assert (
            read_json_report(outputs)[section]
            == query(queries[section], awkward).to_pylist()
        )

    for name, sql in queries.items():
        csv_records = read_csv_parts(outputs.find(f"{name}.csv"))
        for record, expected in zip(
            csv_records, query(sql, awkward).to_pylist(), strict=True
        ):
            actual = [
                (c, type(expected[c])(text) if text else None)
                for c, text in record.items()
            ]
            assert actual == list(expected.items())
    significance = read_csv_parts(outputs.find("population_significance.csv"))
    assert len(significance) == 5 and significance == sorted(
        significance, key=lambda row: float(row["p_value"])
    )
    assert len(read_csv_parts(outputs.find("response_boxes.csv"))) == 10


def test_interrupted_run_resumes_after_load_and_rerun_replaces_outputs(
    spark, tmp_path, monkeypatch
):
    sheet_path = tmp_path / "sheet.csv"
    output_dir = tmp_path / "out"
    sheet_path.write_text(NINE_SAMPLE_CSV)

    def raise_interrupted(*_) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(report, "write_report", raise_interrupted)
        report.load_and_analyse(spark, sheet_path, output_dir)
    assert_same_rows(
        report.load_and_analyse(spark, sheet_path, output_dir),
        [
            ("b_cell", 3, 2, 0.0, 0.2),
            ("cd4_t_cell", 3, 2, 6.0, 0.2),
            ("nk_cell", 3, 2, 0.0, 0.2),
            ("monocyte", 3, 2, 4.0, 0.8),
            ("cd8_t_cell", 3, 2, 3.0, 1.0),
        ],
    )
    assert len(list(output_dir.glob("v*/samples.parquet"))) == 1
    assert read_json_report(VersionedFolder(spark, output_dir)) == {
        "subset_filter": vars(Cohort()) | {model.TIME_FIELD: 0},
        "samples_per_project": [
            {"project": "prj1", "n_samples": 3},
            {"project": "prj3", "n_samples": 2},
        ],
        "subjects_by_response": [
            {"response": "no", "n_subjects": 1},
            {"response": "yes", "n_subjects": 2},
        ],
        "subjects_by_sex": [
            {"sex": "F", "n_subjects": 2},
            {"sex": "M", "n_subjects": 2},
        ],
        baseline.PRIMARY_MEAN_KEY: 133.33,
    }

    sheet_path.write_text(NINE_SAMPLE_CSV.replace("yes", "no"))
    single_arm_df = report.load_and_analyse(spark, sheet_path, output_dir)
    assert {row[1:] for row in tuples(single_arm_df)} == {(0, 5, None, None)}
    assert (
        read_json_report(VersionedFolder(spark, output_dir))[baseline.PRIMARY_MEAN_KEY]
        is None
    )


def test_each_analysis_plan_writes_separate_report_with_its_labels(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(NINE_SAMPLE_CSV)
    loading.load_study(spark, tmp_path / "sheet.csv", tmp_path)
    plan_config = {"name": "lenient", "alpha": 0.4, "baseline_day": 7}
    plan_config["subgroup"] = {"sex": "F", "response": "no"}
    plans = [model.PRIMARY_PLAN, model.AnalysisPlan.from_dict(plan_config)]
    findings_df = report.run_analysis_plans(
        spark, tmp_path, tmp_path / "out", plans=plans
    )
    assert_same_rows(
        findings_df.filter("population IN ('b_cell', 'monocyte')"),
        [
            ("primary", "b_cell", 0.2 * 5 / 3, False, 3, 400 / 3),
            ("primary", "monocyte", 1.0, False, 3, 820 / 3),
            ("lenient", "b_cell", 0.2 * 5 / 3, True, 1, 140.0),
            ("lenient", "monocyte", 1.0, False, 1, 210.0),
        ],
    )
    outputs = VersionedFolder(spark, tmp_path / "out" / "lenient")
    summary = read_json_report(outputs)
    assert (
        baseline.PRIMARY_MEAN_KEY not in summary
        and summary[baseline.SUBGROUP_MEAN_KEY] == 140
    )
    assert summary["subset_filter"][model.TIME_FIELD] == 7
    assert summary["subgroup"] == plan_config["subgroup"]
    assert ("metric", "avg_b_cell", "140.00") in tuples(
        dashboard.build_summary_panel(outputs)
    )
    significance = read_csv_parts(outputs.find("population_significance.csv"))
    assert [row["significant_at_0_4_fdr"] for row in significance].count("true") == 3
    (plan_file,) = Path(outputs.find("plan.json")).glob("part-*")
    assert model.AnalysisPlan.from_dict(json.loads(plan_file.read_text())) == plans[1]
    with pytest.raises(ValueError, match="can name folders"):
        report.run_analysis_plans(
            spark, tmp_path, plans=[model.AnalysisPlan("../elsewhere")]
        )


def test_empty_cohort_produces_placeholder_summary_and_csv_headers(
    spark, awkward, tmp_path
):
    findings_df = report.analysis_report(
        spark, awkward, tmp_path, cohort=Cohort("o'clock {x}", None)
    )
    assert tuples(findings_df) == [("None", "N/A")]
    outputs = VersionedFolder(spark, tmp_path)
    (part_file,) = Path(outputs.find("subjects_by_sex.csv")).glob("part-*")
    assert part_file.read_text() == "sex,n_subjects\n"
    assert read_json_report(outputs)["subset_filter"]["treatment"] is None
    assert baseline.PRIMARY_MEAN_KEY not in read_json_report(outputs)
    assert tuples(dashboard.build_summary_panel(outputs)) == [
        ("metric", "avg_b_cell", "N/A")
    ]


def test_dashboard_panels_are_empty_without_saved_results(spark, tmp_path):
    outputs = VersionedFolder(spark, tmp_path / "nowhere")
    assert tuples(dashboard.build_significance_panel(outputs)) == []
    assert tuples(dashboard.build_summary_panel(outputs)) == []


def test_dashboard_reads_externally_written_files(spark, tmp_path):
    summary = {
        "subjects_by_sex": [{"sex": "F", "n_subjects": 1200}],
        baseline.PRIMARY_MEAN_KEY: 12345.5,
    }
    (tmp_path / baseline.SUMMARY_FILE).write_text(json.dumps(summary, indent=2))
    (tmp_path / "population_significance.csv").write_text(
        "population,n_responders,n_nonresponders,responders_median_pct,nonresponders_median_pct,"
        "mannwhitney_u,p_value,p_value_fdr_bh,significant_at_0_05_fdr\n"
        "b_cell,0,9,,1,,,,False\n"
        "monocyte,9,9,2,1,70,0.01,0.01,True\n"
        "nk_cell,9,9,2,1,80,1e-4,2e-4,True\n"
    )
    outputs = VersionedFolder(spark, tmp_path)
    assert tuples(dashboard.build_summary_panel(outputs)) == [
        ("subjects_by_sex", "F", "1200"),
        ("metric", "avg_b_cell", "12345.50"),
    ]
    assert tuples(dashboard.build_significance_panel(outputs)) == [
        ("nk_cell", 1, 1e-4, True, "nk_cell, monocyte"),
        ("monocyte", 2, 0.01, True, "nk_cell, monocyte"),
        ("b_cell", 3, None, False, "nk_cell, monocyte"),
    ]


def test_sample_view_accepts_any_sample_id_or_all(spark, awkward):
    def collect_view(sample_id: str) -> list[tuple]:
        return tuples(dashboard.dashboard_sample_view(spark, awkward, sample=sample_id))

    assert ("s-gone", 128, "b_cell", 1, 0.78125) in collect_view("s-gone")
    assert collect_view("' OR true --") == []
    assert len(collect_view("All")) == query("FROM cell_counts", awkward).num_rows


def test_population_filter_preserves_values(spark, awkward):
    def collect_points(*populations: str) -> list[tuple]:
        return tuples(
            dashboard.dashboard_box_points(spark, awkward, populations=populations)
        )

    all_points = tuples(dashboard.dashboard_box_points(spark, awkward))
    assert {row[3] for row in all_points} == set(model.POPULATIONS)
    assert_same_rows(
        collect_points("nk_cell"), [row for row in all_points if "nk_cell" in row]
    )
    assert collect_points() == []


def test_catalog_exposes_tables_to_custom_sql(spark, awkward):
    sql = """WITH sizes AS (SELECT project_id, count(*) AS n FROM subjects GROUP BY project_id)
        SELECT project_id, n FROM sizes JOIN projects USING (project_id)"""
    assert_same_rows(
        catalog.sql_cohort_catalog(spark, awkward, query=sql), query(sql, awkward)
    )


@pytest.mark.parametrize(
    "job",
    [
        report.analysis_report,
        dashboard.dashboard_sample_view,
        catalog.sql_cohort_catalog,
    ],
)
def test_jobs_raise_clear_error_when_tables_are_missing(spark, tmp_path, job):
    with pytest.raises(MissingTableError, match="Load it there first"):
        job(spark, tmp_path)


def test_cli_runs_job_with_options_and_saves_result(spark, awkward, tmp_path, capsys):
    options = [
        "--condition",
        "healthy",
        "--treatment",
        "*",
        "--output-dir",
        str(tmp_path),
    ]
    cli.main(["cohort_attrition", awkward, *options])
    assert "sample_type" in capsys.readouterr().out
    saved_df = spark.read.parquet(
        VersionedFolder(spark, tmp_path).find("cohort_attrition.parquet")
    )
    expected_df = catalog.cohort_attrition(
        spark, awkward, cohort=Cohort("healthy", None)
    )
    assert_same_rows(saved_df, expected_df)


def test_cli_lists_all_jobs_in_help_and_reports_missing_input(spark, tmp_path, capsys):
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in cli.discover_jobs())
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["sample_frequencies", str(tmp_path)])
    assert exc_info.value.code == 1
    assert "no table 'cell_counts'" in capsys.readouterr().err
