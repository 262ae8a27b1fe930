"""Queries over the tool plan matrix and the requests that change it.

The job that builds the upload writes the triage results as tables of rejected requests.
"""

from pyspark.sql import DataFrame, SparkSession

from routeworks.functions.relational import union_all
from routeworks.operators.mes import tool_plans
from routeworks.operators.mes.tool_plans import DETAIL_COLUMNS, DETAIL_KEY
from routeworks.queries.inputs import load_inputs, load_master_data
from routeworks.sources.master import MasterData
from routeworks.sources.scratch import materialize, new_scratch_path

_DETAIL_COLUMNS = ("matrix_id", "matrix_name", "detail_id")


def tool_plan_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-deleted details of all non-deleted matrices, including superseded records."""
    return tool_plans.tool_plan_listing(load_master_data(spark, data_dir)).select(
        *_DETAIL_COLUMNS,
        "resource",
        "tool_plan",
        "spec",
        "ideal_cycle_time",
        "prod_version",
        "priority",
        "route_name"
    )


def tool_plan_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current details of each matrix."""
    current_details = tool_plans.tool_plan_current(load_master_data(spark, data_dir))
    return current_details.select(
        *_DETAIL_COLUMNS, *DETAIL_KEY, "ideal_cycle_time", "prod_version"
    )


def inherit_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specs that new machine and sorting rows would inherit in each matrix."""
    return tool_plans.inherit_specs(
        tool_plans.captured_specs(load_master_data(spark, data_dir))
    )
