"""Queries over the MES workflows and the requests that extend them."""

from pyspark.sql import DataFrame, SparkSession

from routeworks.operators.mes import workflow_edits, workflows
from routeworks.operators.requests import IS_ACCEPTED
from routeworks.queries.inputs import (
    load_inputs,
    load_master_data,
    write_report_and_read_table,
)
from routeworks.sources.scratch import materialize, new_scratch_path


def workflow_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered steps of each current workflow, with the next step and the ERP route."""
    return workflows.workflow_steps(load_master_data(spark, data_dir))


def workflow_duplicate_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find steps with duplicate sequence numbers within a current workflow."""
    master = load_master_data(spark, data_dir)
    current_workflows = workflows.with_step_lists(
        workflows.current_workflows(master), master
    )
    return workflows.find_duplicate_sequences(
        workflows.explode_ordered_steps(current_workflows)
    )


def spec_misalignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tool plan details whose spec does not match the production step of a workflow on their route."""
    key_columns = ("matrix_id", "detail_id", "workflow_id", "step_name")
    return workflows.find_spec_mismatches(load_master_data(spark, data_dir)).select(
        *key_columns,
        "matrix_name",
        "resource",
        "tool_plan",
        "spec",
        "route_name",
        "workflow_name"
    )
