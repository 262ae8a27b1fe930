"""Check, plan and reconcile changes to manufacturing master data.

Every job writes its tables to folders under --output and prints its summary.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from routeworks.operators.changes.donors import Likeness
from routeworks.operators.changes.steps import PHASES, Selection
from routeworks.plans import (
    changes,
    checks,
    intake,
    listings,
    predictions,
    release,
    runs,
    streams,
    tool_plans,
    workflows,
)
from routeworks.plans.reports import checkpoint_if_overwritten, publish
from routeworks.rules import ACTIONS, DEFAULT_PLANT
from routeworks.session import build_session
from routeworks.sources import files
from routeworks.sources.master import MasterData, conform_to_schema, empty_table
from routeworks.sources.sheets import read_factors, read_files, read_sheet
from routeworks.sources.sinks import FORMATS, Report

log = logging.getLogger("routeworks")

JOBS: tuple[Callable[..., Report], ...] = (
    intake.land_master_data,
    intake.land_from_catalog,
    intake.bucket_master_data,
    intake.partition_master_data,
    intake.ingest_requests,
    intake.validate_requests,
    intake.extract_master_data,
    intake.extract_mes_data,
    checks.check_routing_condition,
    checks.check_alt_bom_count,
    checks.preflight_requests,
    checks.check_delete_status,
    checks.check_operation_values,
    checks.find_work_centers_by_tool,
    checks.check_tool_plan_exists,
    checks.check_version_count,
    checks.lookup_versions_by_group,
    checks.lookup_versions_by_attributes,
    checks.lookup_versions_fallback,
    checks.check_version_exists,
    checks.check_summary,
    tool_plans.add_tool_plans,
    tool_plans.delete_tool_plans,
    tool_plans.update_tool_plan_priorities,
    tool_plans.apply_tool_plan_upload,
    workflows.add_workflows,
    workflows.compare_workflows,
    workflows.workflow_edit_script,
    workflows.inactivate_workflows,
    changes.plan_changes,
    changes.build_change_sets,
    changes.apply_routing_changes,
    changes.apply_version_changes,
    changes.change_capacities,
    changes.change_resources,
    changes.suggest_donor_routings,
    runs.run_change_requests,
    runs.resume_from_sheet,
    runs.reconcile_edited_sheet,
    runs.merge_run_results,
    runs.verify_run_results,
    runs.roll_back_run,
    release.release_changes_to_mes,
    listings.routings_at_operation,
    listings.plant_operations,
    listings.routing_delete_flags,
    listings.routing_catalog,
    listings.operation_values,
    listings.efficiency_factors,
    listings.orders_by_workflow,
    listings.workflow_steps,
    listings.tool_plan_listing,
    listings.tool_plan_current,
    listings.spec_misalignment,
    listings.version_coverage,
    listings.orphan_versions,
    listings.erp_mes_reconciliation,
    listings.cycle_time_drift,
    listings.standard_value_exceptions,
    listings.base_quantity_outliers,
    listings.work_center_dependence,
    listings.suggest_resource_names,
    listings.tool_plan_rate_history,
    listings.routing_copy_lineage,
    listings.discontinued_component_impact,
    listings.tool_families,
    predictions.predict_capacity,
    predictions.predict_step_failure,
    predictions.suggest_component_operation,
    streams.stream_request_intake,
    streams.stream_tool_plan_changes,
    streams.stream_hourly_outcomes,
    streams.stream_request_turnaround,
    streams.maintain_routing_catalog,
)


def likeness(text: str) -> Likeness:
    """Parse '4,2,1,2' into the tool, machine and sorting work center weights and the minimum score."""
    return Likeness(*map(int, text.split(",")))


# Options whose parsed values are passed directly to the job.
SCALAR_OPTIONS = {
    "dry_run": {
        "action": "store_true",
        "help": "write the plan, but no change sets and no log",
    },
    "run_date": {
        "type": date.fromisoformat,
        "help": "first day of new versions (default: today)",
    },
    "first_log_id": {
        "type": int,
        "help": "first log line to take back (default: the whole log)",
    },
    "operation": {"help": "operation number (default: %(default)s)"},
    "sequence": {
        "type": int,
        "help": "sequence number of the production step (default: %(default)s)",
    },
    "factor": {
        "type": float,
        "help": "how many times off the median stands out (default: %(default)s)",
    },
    "replica": {
        "required": True,
        "help": "catalog namespace that holds the raw tables",
    },
    "namespace": {"required": True, "help": "catalog namespace to store the tables in"},
    "buckets": {
        "type": int,
        "help": "about one per 500 MB of operations (default: %(default)s)",
    },
    "partitions": {
        "type": int,
        "help": "for a new stored table, about one per 500 MB (default: %(default)s)",
    },
    "lanes": {
        "type": int,
        "help": "for a new stream, tasks per request (default: %(default)s)",
    },
    "likeness": {
        "type": likeness,
        "help": "weights of tool, machine and sorter, and least score (default: 4,2,1,2)",
    },
    "most": {"type": int, "help": "suggestions per request (default: %(default)s)"},
    "header_folder": {
        "required": True,
        "help": "folder where routing header changes arrive",
    },
    "operation_folder": {
        "required": True,
        "help": "folder where routing operation changes arrive",
    },
    "request_folder": {"required": True, "help": "folder where request files arrive"},
    "log_folder": {"required": True, "help": "folder where run log files arrive"},
    "change_folder": {
        "required": True,
        "help": "folder where captured tool plan changes arrive",
    },
    "interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit code is 0 on success, 1 if the job fails and 2 for invalid arguments."""
    args = build_parser().parse_args(argv)
    try:
        summary = run(build_session(f"routeworks {args.command}"), args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    for metric, value in summary.items():
        print(f"{metric}: {value}")
    print(f"written to {args.output}")
    return 0


def run(spark: SparkSession, args: argparse.Namespace) -> dict[str, float]:
    """Load the selected job's inputs, run it and publish its report."""
    job_params = inspect.signature(args.job).parameters
    inputs = vars(args) | {"spark": spark}
    if "sheet" in job_params:
        # Jobs that read a run log or keep state tables in the output directory identify requests by row id.
        is_stateful = "run_log" in job_params or "output" in job_params
        sheet = read_sheet(
            spark,
            args.input,
            file_format=args.input_format,
            allow_repeats=not is_stateful,
        )
        inputs["sheet"] = checkpoint_if_overwritten(sheet, args.input, args.output)
    if "earlier_sheet" in job_params:
        inputs["earlier_sheet"] = checkpoint_if_overwritten(
            read_sheet(spark, args.earlier), args.earlier, args.output
        )
    if "master" in job_params:
        inputs["master"] = _load_master_data(spark, args)
    if "run_log" in job_params:
        inputs["run_log"] = _load_log(spark, args)
    if inputs.get("factors"):
        inputs["factors"] = read_factors(spark, args.factors)
    if "selection" in job_params:
        inputs["selection"] = Selection(
            args.rows, args.only, tuple(args.phase or PHASES)
        )
    report = args.job(**{name: inputs[name] for name in job_params})
    return publish(report, args.output, args.file_format)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="routeworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def row_ranges(text: str) -> tuple[tuple[int, int], ...]:
    """Parse row ranges, e.g. '5-7,10' into ((5, 7), (10, 10))."""
    bounds = ([int(bound) for bound in part.split("-", 1)] for part in text.split(","))
    return tuple((min(pair), max(pair)) for pair in bounds)


def _add_options(parser: argparse.ArgumentParser, job: Callable[..., Report]) -> None:
    job_params = inspect.signature(job).parameters
    if "sheet" in job_params:
        parser.add_argument(
            "-i",
            "--input",
            required=True,
            help="request sheet: a file or a folder of files",
        )
        parser.add_argument(
            "--input-format", choices=FORMATS, help="default: by file suffix"
        )
    if "earlier_sheet" in job_params:
        parser.add_argument(
            "--earlier",
            required=True,
            help="the sheet as it was when the log was written",
        )
    if "feeds" in job_params:
        parser.add_argument(
            "-i",
            "--input",
            dest="feeds",
            required=True,
            help="folder that holds the replica's feeds",
        )
    parser.add_argument(
        "-o", "--output", required=True, help="folder for the job's tables"
    )
    parser.add_argument(
        "--format", dest="file_format", choices=FORMATS, default="parquet"
    )
    if "master" in job_params:
        source = parser.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--data", help="folder that holds the master tables as <table>.parquet"
        )
        source.add_argument(
            "--catalog", help="catalog namespace that holds the master tables"
        )
        parser.add_argument(
            "--plant", default=DEFAULT_PLANT, help="default: %(default)s"
        )
    if "run_log" in job_params:
        parser.add_argument(
            "--log",
            required="master" not in job_params,
            help="log of this sheet's earlier runs",
        )
    if "factors" in job_params:
        parser.add_argument(
            "--factors",
            help="efficiency sheet to use instead of the one in the master data",
        )
    if "selection" in job_params:
        parser.add_argument(
            "--rows", type=row_ranges, default=(), help="row ids, such as 5-12,20"
        )
        parser.add_argument(
            "--only",
            type=str.title,
            choices=ACTIONS,
            help="only requests with this action",
        )
        parser.add_argument(
            "--phase",
            action="append",
            choices=PHASES,
            help="only this phase; repeatable",
        )
    for name, option in SCALAR_OPTIONS.items():
        if name in job_params:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=job_params[name].default,
                **option,
            )


def _load_master_data(spark: SparkSession, args: argparse.Namespace) -> MasterData:
    if args.catalog:
        return MasterData.from_catalog(spark, args.catalog, args.plant)
    if files.is_within(spark, args.data, args.output):
        raise ValueError(
            "--data must not lie within --output, where the job replaces tables"
        )
    return MasterData.from_folder(spark, args.data, args.plant)


def _load_log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load --log, or an empty table if omitted. A log is tied to one sheet's row ids, so it is never inferred."""
    if not args.log:
        return empty_table(spark, "run_log")
    return checkpoint_if_overwritten(
        conform_to_schema(read_files(spark, args.log), "run_log"), args.log, args.output
    )
