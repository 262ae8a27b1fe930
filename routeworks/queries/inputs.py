"""Helpers for loading input tables from a data folder and reading back job output."""

from pyspark.sql import DataFrame, SparkSession

from routeworks.plans.reports import publish
from routeworks.session import apply_defaults
from routeworks.sources.master import MasterData, read_table, table_path
from routeworks.sources.sheets import read_sheet
from routeworks.sources.sinks import Report
from routeworks.streaming.arrivals import read_file_stream


def load_master_data(spark: SparkSession, data_dir: str) -> MasterData:
    return MasterData.from_folder(apply_defaults(spark), data_dir, verify=False)


def load_request_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sheet(
        apply_defaults(spark), table_path(data_dir, "change_requests"), verify_ids=False
    )


def load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, MasterData]:
    return load_request_sheet(spark, data_dir), load_master_data(spark, data_dir)


def load_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(apply_defaults(spark), data_dir, "run_log")


def read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a stream. Using a glob allows the path to be either a single file or a folder."""
    return read_file_stream(
        apply_defaults(spark), table_path(data_dir, "{" + table + "}"), table
    )


def write_report_and_read_table(
    report: Report, output_dir: str, table: str
) -> DataFrame:
    """Write all tables in a job's report and read back the specified table."""
    publish(report, output_dir)
    return (
        report[table]
        .sparkSession.read.schema(report[table].schema)
        .parquet(f"{output_dir}/{table}")
    )
