"""Streaming jobs that ingest Parquet files from input folders and maintain a table under `<output>`.

Without an `interval`, a job processes the available files and stops; the next run resumes from its checkpoint.
"""

from pyspark.sql import SparkSession

from routeworks.plans.reports import SUMMARY, count_by
from routeworks.sources.master import MasterData
from routeworks.sources.sinks import Report
from routeworks.sources.stored import PARTITIONS
from routeworks.streaming import catalog, intake, run_monitor, tool_plans
from routeworks.streaming.arrivals import read_file_stream, read_change_stream


def stream_request_intake(
    spark: SparkSession,
    master: MasterData,
    request_folder: str,
    output: str,
    interval: str | None = None,
) -> Report:
    """Validate incoming requests and check them against the master data."""
    requests = read_file_stream(spark, request_folder, "change_requests")
    checked_requests = intake.check_arriving_requests(
        requests, master, output, interval
    )
    return {
        SUMMARY: count_by(checked_requests, "if(error IS NULL, 'valid', 'invalid')")
    }


def stream_tool_plan_changes(
    spark: SparkSession, change_folder: str, output: str, interval: str | None = None
) -> Report:
    """Maintain the current tool plan details from a change data capture (CDC) stream."""
    changes = read_file_stream(spark, change_folder, "tool_plan_matrix")
    return {
        SUMMARY: count_by(
            tool_plans.track_current_details(changes, output, interval),
            "'current details'",
        )
    }


def stream_hourly_outcomes(
    spark: SparkSession, log_folder: str, output: str, interval: str | None = None
) -> Report:
    """Count completed, skipped and failed attempts per hour and step."""
    hourly_outcomes = run_monitor.track_hourly_outcomes(
        read_file_stream(spark, log_folder, "run_log"), output, interval
    )
    return {
        SUMMARY: count_by(
            hourly_outcomes,
            "if(failed > 0, 'step hours with failures', 'step hours without failures')",
        )
    }


def stream_request_turnaround(
    spark: SparkSession,
    request_folder: str,
    log_folder: str,
    output: str,
    interval: str | None = None,
    lanes: int = run_monitor.NUM_SALT_BUCKETS,
) -> Report:
    """Track each request's wait time before processing and flag waits longer than a day."""
    requests = read_file_stream(spark, request_folder, "change_requests")
    run_log = read_file_stream(spark, log_folder, "run_log")
    turnaround = run_monitor.track_turnaround(
        requests, run_log, output, interval, lanes
    )
    return {SUMMARY: count_by(turnaround, "if(overdue, 'overdue', 'picked up')")}


def maintain_routing_catalog(
    spark: SparkSession,
    master: MasterData,
    header_folder: str,
    operation_folder: str,
    output: str,
    interval: str | None = None,
    partitions: int = PARTITIONS,
) -> Report:
    """Incrementally update the routing catalog in `<output>/catalog` from header and operation changes.

    Each change record is a full row with a `change_no`. The master data is used only to look up work centers.
    """
    headers = read_change_stream(spark, header_folder, "routing_header")
    operations = read_change_stream(spark, operation_folder, "routing_operation")
    stored_catalog = catalog.maintain_catalog(
        headers, operations, master, output, interval, partitions
    )
    return {
        SUMMARY: count_by(
            stored_catalog, "if(withdrawn, 'withdrawn', 'in the catalog')"
        )
    }
