"""Queries that process a table's files as a stream and return the persisted output."""

from pyspark.sql import DataFrame, SparkSession

from routeworks.queries.inputs import load_master_data, read_table_stream
from routeworks.sources.scratch import new_scratch_path
from routeworks.streaming import intake, run_monitor, tool_plans


def stream_request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingested request with its validation error, or with its routing condition and BOM count."""
    requests = read_table_stream(spark, data_dir, "change_requests")
    return intake.check_arriving_requests(
        requests, load_master_data(spark, data_dir), new_scratch_path(spark, "stream")
    )


def stream_tool_plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current tool plan details after applying all CDC records."""
    changes = read_table_stream(spark, data_dir, "tool_plan_matrix")
    return tool_plans.track_current_details(changes, new_scratch_path(spark, "stream"))


def stream_hourly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed, skipped and failed attempts per hour and step."""
    run_log = read_table_stream(spark, data_dir, "run_log")
    return run_monitor.track_hourly_outcomes(run_log, new_scratch_path(spark, "stream"))


def stream_request_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's wait time before processing and flag waits longer than a day."""
    requests = read_table_stream(spark, data_dir, "change_requests")
    run_log = read_table_stream(spark, data_dir, "run_log")
    return run_monitor.track_turnaround(
        requests, run_log, new_scratch_path(spark, "stream")
    )
