"""Jobs that train a model, save it to `<output>/model`, generate predictions and report evaluation metrics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from routeworks.models import capacity, component_operation, step_failure
from routeworks.plans.reports import SUMMARY
from routeworks.sources.master import MasterData
from routeworks.sources.scratch import materialize
from routeworks.sources.sinks import Report


def predict_capacity(master: MasterData, output: str) -> Report:
    """Predict the hourly capacity of each production operation from its machine and cavity count."""
    return _build_prediction_report(
        capacity.predict_capacity(master, f"{output}/model"), capacity.quality
    )


def predict_step_failure(sheet: DataFrame, run_log: DataFrame, output: str) -> Report:
    """Predict the probability that each request step fails on its first attempt."""
    return _build_prediction_report(
        step_failure.predict_step_failure(sheet, run_log, f"{output}/model"),
        step_failure.quality,
    )


def suggest_component_operation(master: MasterData, output: str) -> Report:
    """Suggest an operation for each BOM component based on its description."""
    predictions = component_operation.suggest_component_operation(
        master, f"{output}/model"
    )
    return _build_prediction_report(predictions, component_operation.quality)


def _build_prediction_report(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> Report:
    predictions = materialize(predictions)
    metrics = evaluate(predictions.filter("held_out"))
    return {
        "predictions": predictions,
        SUMMARY: metrics.unpivot([], None, "measure", "value"),
    }
