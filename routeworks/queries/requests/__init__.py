"""Queries that prepare a request sheet for processing."""

from pyspark.sql import DataFrame, SparkSession

from routeworks.operators import requests
from routeworks.operators.changes import steps
from routeworks.plans import intake
from routeworks.queries.inputs import load_inputs, load_request_sheet
from routeworks.sources.scratch import materialize, new_scratch_path


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's typed values, or its first validation error with all values set to null."""
    value_columns = (
        "action",
        "dept",
        "material",
        "resource",
        "tool",
        "sorting",
        "alt_bom",
        "capacity",
        "tool_cavity",
    )
    validated = requests.validate_requests(load_request_sheet(spark, data_dir))
    return validated.selectExpr(
        "row_id",
        "error",
        *(f"if(error IS NULL, {name}, NULL) AS {name}" for name in value_columns),
    )


def request_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps of valid requests in execution order. Steps for discontinued materials are skipped."""
    sheet, master = load_inputs(spark, data_dir)
    validated = requests.validate_requests(sheet)
    validated = materialize(
        validated.select(
            "row_id", "error", "action", "dept", "material", "assign_components"
        )
    )
    return steps.build_request_steps(
        steps.with_steps(validated.filter("error IS NULL")), master
    )


def extract_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ERP rows for the requested materials and return row counts per material."""
    return intake.extract_master_data(
        *load_inputs(spark, data_dir), new_scratch_path(spark, "extract")
    )["row_counts"]


def extract_mes_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the MES rows for the requested materials and return row counts per material."""
    return intake.extract_mes_data(
        *load_inputs(spark, data_dir), new_scratch_path(spark, "extract")
    )["mes_row_counts"]
