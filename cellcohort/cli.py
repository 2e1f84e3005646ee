"""Run a job from the command line: ``python -m cellcohort JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import get_type_hints

from pyspark.sql import DataFrame

from cellcohort.model import AnalysisPlan, Cohort, Subgroup
from cellcohort.plans import (
    baseline,
    batches,
    boxes,
    catalog,
    comparison,
    dashboard,
    effects,
    frequencies,
    history,
    loading,
    longitudinal,
    maintenance,
    markers,
    prediction,
    profiles,
    report,
    sheet_checks,
    store_checks,
    treatments,
    updates,
    uploads,
    visits,
)
from cellcohort.runtime import create_session
from cellcohort.sources.csv_ranges import MalformedSheetError
from cellcohort.sources.sheets import MissingColumnsError
from cellcohort.sources.store import MissingTableError
from cellcohort.sources.versions import VersionedFolder
from cellcohort.streaming import readings, sheets
from cellcohort.streaming.feeds import Pace

Job = Callable[..., DataFrame]

JOB_MODULES = (
    report,
    loading,
    uploads,
    sheet_checks,
    store_checks,
    updates,
    maintenance,
    history,
    frequencies,
    comparison,
    boxes,
    baseline,
    dashboard,
    catalog,
    longitudinal,
    visits,
    markers,
    effects,
    batches,
    profiles,
    prediction,
    treatments,
    sheets,
    readings,
)
WILDCARD_LABEL = "*"


def discover_jobs() -> dict[str, Job]:
    """Return the job functions by name, identified by leading ``spark, data_dir`` parameters."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog=__package__, description=__doc__.replace("``", "")
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder or file to read")
        subparser.add_argument(
            "--output-dir", help="where to publish the job's tables or its result"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add command-line options for the job's keyword-only parameters."""
    type_hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = "--" + name.replace("_", "-")
        param_type = type_hints[name]
        default = parameter.default
        if param_type is Cohort:
            for field, value in asdict(default).items():
                subparser.add_argument(
                    "--" + field.replace("_", "-"),
                    type=lambda text: None if text == WILDCARD_LABEL else text,
                    default=value,
                    help=f"default: {value}; '{WILDCARD_LABEL}' accepts any",
                )
        elif param_type is Pace:
            subparser.add_argument(
                "--interval", help="keep running, for example every '5 minutes'"
            )
            subparser.add_argument("--max-files-per-batch", type=int)
        elif param_type is Subgroup:
            for field, value in asdict(default).items():
                subparser.add_argument(
                    f"--{field}", default=value, help="of the subgroup"
                )
        elif name == "plans":
            subparser.add_argument(
                flag, nargs="+", type=_plan, default=default, metavar="JSON"
            )
        elif param_type in (Sequence[str], Sequence[str] | None):
            subparser.add_argument(flag, nargs="*", default=default)
        elif default is parameter.empty:
            subparser.add_argument(flag, type=param_type, required=True)
        elif param_type in (int, float, str, str | None):
            converter = param_type if param_type in (int, float) else str
            subparser.add_argument(flag, type=converter, default=default)


def _plan(text: str) -> AnalysisPlan:
    return AnalysisPlan.from_dict(json.loads(text))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print the first rows of its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    rows_to_show = options.pop("show")
    job = discover_jobs()[job_name]
    parameters = inspect.signature(job).parameters
    for parameter, config_cls in {
        "cohort": Cohort,
        "subgroup": Subgroup,
        "pace": Pace,
    }.items():
        if parameter in parameters:
            options[parameter] = config_cls(
                **{field: options.pop(field) for field in asdict(config_cls())}
            )
    # If the job does not write its own output, save its result as a table named after the job.
    result_dir = None if "output_dir" in parameters else options.pop("output_dir")

    spark = create_session()
    try:
        result_df = job(spark, **options)
    except (MissingTableError, MissingColumnsError, MalformedSheetError) as error:
        parser.exit(1, f"{job_name}: {error}\n")
    if result_dir:
        output_folder = VersionedFolder(spark, result_dir)
        output_folder.commit({f"{job_name}.parquet": result_df.write.parquet})
        result_df = spark.read.parquet(output_folder.find(f"{job_name}.parquet"))
    if rows_to_show:
        result_df.show(rows_to_show, truncate=False)
