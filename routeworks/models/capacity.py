"""Predict the hourly capacity of a production operation.

The model is log capacity = machine intercept + slope * log cavity, since a tool with more cavities
cycles more slowly. Intercepts (`level`) are medians, so they are robust to quantities mistyped by a factor
of a thousand. A machine with few examples falls back to the intercept of its series or of the plant.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routeworks.functions.erp import (
    IS_PRODUCTION_OPERATION,
    NOT_SOFT_DELETED,
    NOT_DELETED,
)
from routeworks.functions.relational import aggregate, null_safe_join
from routeworks.operators.erp.routings import (
    ROUTING_ID,
    get_operations_with_work_center,
)
from routeworks.sources.master import MasterData
from routeworks.sources.scratch import materialize
from routeworks.sources.sinks import write_table

# With fewer examples than this, one mistyped quantity could be the median.
MIN_EXAMPLES = 3

_OPERATION_KEY = [*ROUTING_ID, "plnkn", "bmsch"]


def predict_capacity(master: MasterData, model_path: str) -> DataFrame:
    examples = materialize(build_capacity_examples(master))
    write_table(fit(examples.filter("NOT held_out")), model_path)
    scored = score(examples, examples.sparkSession.read.parquet(model_path))
    return scored.select(*_OPERATION_KEY, "held_out", "predicted")


def build_capacity_examples(master: MasterData) -> DataFrame:
    """Build features for the production operations of all plants. Work center 'IJ60-11' belongs to series IJ60."""
    operations = get_operations_with_work_center(
        master, NOT_SOFT_DELETED, NOT_DELETED, IS_PRODUCTION_OPERATION, "bmsch > 0"
    )
    return operations.selectExpr(
        *_OPERATION_KEY,
        "plnkn % 5 = 0 AS held_out",
        "substring_index(work_center, '-', 1) AS series",
        "coalesce(string(arbid), '') AS machine",
        "ln(greatest(umrez, 1)) AS log_cavity",
    ).distinct()


def fit(examples: DataFrame) -> DataFrame:
    """Fit the model as a table of (series, machine, level, slope). A null series or machine is a wildcard."""
    slope = f"{_fit_cavity_slope(examples)}D"
    intercepts = examples.rollup("series", "machine").agg(
        expr(
            f"approx_percentile(ln(bmsch) - {slope} * log_cavity, 0.5, 1000) AS level"
        ),
        expr("count(*) AS examples"),
    )
    return intercepts.filter(
        f"examples >= {MIN_EXAMPLES} OR series IS NULL"
    ).selectExpr("*", f"{slope} AS slope")


def score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add a `predicted` column, clamped to be finite and positive for any feature values."""
    global_intercept, slope = model.filter("series IS NULL").select(
        "level", "slope"
    ).first() or (0.0, 0.0)
    machine_intercepts = model.filter("machine IS NOT NULL").selectExpr(
        "series", "machine", "level AS machine_level"
    )
    series_intercepts = model.filter(
        "series IS NOT NULL AND machine IS NULL"
    ).selectExpr("series", "level AS series_level")
    log_capacity_expr = f"coalesce(machine_level, series_level, {global_intercept}D) + {slope}D * log_cavity"
    return null_safe_join(
        null_safe_join(examples, machine_intercepts, ["series", "machine"]),
        series_intercepts,
        ["series"],
    ).selectExpr(
        *examples.columns,
        f"exp(least(greatest({log_capacity_expr}, -700), 700)) AS predicted",
    )


def quality(held_out: DataFrame) -> DataFrame:
    return held_out.selectExpr(
        "double(count(*)) AS held_out_rows",
        "approx_percentile(abs(ln(predicted) - ln(bmsch)), 0.5) AS median_log_error",
    )


def _fit_cavity_slope(examples: DataFrame) -> float:
    """Fit the within-machine regression slope on the median log quantity per machine and cavity count."""
    medians = aggregate(
        examples,
        ["machine", "log_cavity"],
        "approx_percentile(ln(bmsch), 0.5, 100) AS typical",
        "count(*) AS n",
    )
    machine_stats = aggregate(
        medians,
        ["machine"],
        "sum(n * log_cavity * typical) - sum(n * log_cavity) * sum(n * typical) / sum(n) AS covariation",
        "sum(n * log_cavity * log_cavity) - pow(sum(n * log_cavity), 2) / sum(n) AS variation",
    )
    # The + 1 is a ridge penalty that shrinks the slope towards zero when cavity counts barely vary.
    return machine_stats.selectExpr(
        "coalesce(sum(covariation) / (sum(variation) + 1), 0D)"
    ).first()[0]
