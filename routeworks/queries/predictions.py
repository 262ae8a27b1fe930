"""Queries that train and save a model, then score all rows with the saved model."""

from pyspark.sql import DataFrame, SparkSession

from routeworks.models import capacity, component_operation, step_failure
from routeworks.queries.inputs import load_run_log, load_master_data, load_request_sheet
from routeworks.sources.scratch import new_scratch_path


def predict_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the hourly capacity of each production operation."""
    return capacity.predict_capacity(
        load_master_data(spark, data_dir), new_scratch_path(spark, "model")
    )


def predict_step_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk that each logged request step fails on its first attempt."""
    sheet = load_request_sheet(spark, data_dir)
    run_log = load_run_log(spark, data_dir)
    return step_failure.predict_step_failure(
        sheet, run_log, new_scratch_path(spark, "model")
    )


def suggest_component_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the operation for each BOM component from its description."""
    master = load_master_data(spark, data_dir)
    return component_operation.suggest_component_operation(
        master, new_scratch_path(spark, "model")
    )
