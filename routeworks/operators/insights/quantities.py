"""Data profiling of the manually entered numeric fields of operations."""

from pyspark.sql import DataFrame

from routeworks.functions.erp import (
    IS_PRODUCTION_OPERATION,
    NOT_SOFT_DELETED,
    NOT_DELETED,
)
from routeworks.functions.ordering import add_running_total
from routeworks.functions.relational import aggregate, null_safe_join, union_all
from routeworks.functions.text import all_of, trimmed
from routeworks.operators.checks.operations import STANDARD_FIELDS, approx_equal
from routeworks.operators.erp.routings import ROUTING_ID, operation_values
from routeworks.rules import STANDARD_UNIT, STANDARD_VALUE
from routeworks.sources.master import MasterData

OUTLIER_FACTOR = 100.0

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

_QUANTITY_COLUMNS = [*ROUTING_ID, "plnkn", "arbid", "bmsch"]


def count_standard_value_exceptions(master: MasterData) -> DataFrame:
    """Count production operations that deviate from the standard values, by resource, by control key and overall."""
    wrong_unit = " OR ".join(
        f"upper({trimmed(unit)}) <> '{STANDARD_UNIT}'" for _, _, unit in STANDARD_FIELDS
    )
    conditions = {
        "operations": "true",
        **{
            f"{label.lower()}_off": f"{value} IS NULL OR NOT {approx_equal(value, STANDARD_VALUE)}"
            for label, value, _ in STANDARD_FIELDS
        },
        "unit_off": wrong_unit,
        "factor_off": "usr04 NOT BETWEEN 0 AND 1 OR usr05 NOT BETWEEN 0 AND 1",
    }
    production_ops = (
        operation_values(master)
        .filter(IS_PRODUCTION_OPERATION)
        .selectExpr("*", f"{trimmed('steus')} AS control_key")
    )
    levels = {
        "resource": ["control_key", "resource"],
        "control_key": ["control_key"],
        "plant": [],
    }
    resource_counts = aggregate(
        production_ops,
        levels["resource"],
        *(f"count_if({condition}) AS {name}" for name, condition in conditions.items()),
    )
    # Unlike `rollup`, this returns a plant-level row of zeros even when there are no operations.
    total_exprs = [f"coalesce(sum({name}), 0) AS {name}" for name in conditions]
    level_counts = union_all(
        *(
            aggregate(resource_counts, keys, f"'{level}' AS level", *total_exprs)
            for level, keys in levels.items()
        )
    )
    return level_counts.select("level", "control_key", "resource", *conditions)


def find_base_quantity_outliers(
    master: MasterData, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Find operations whose base quantity is more than `factor` times above or below their work center's median."""
    quantities = _base_quantities(master)
    classified = null_safe_join(
        quantities, _median_quantities(quantities), ["arbid"], "inner"
    ).selectExpr(
        "*",
        f"""CASE
            WHEN bmsch > {float(factor)}D * median_qty THEN 'High'
            WHEN {float(factor)}D * bmsch < median_qty THEN 'Low'
        END AS direction""",
    )
    return classified.filter("direction IS NOT NULL").distinct()


def approx_capacity_percentiles(master: MasterData) -> DataFrame:
    """Estimate the p05, p50 and p95 base quantity per work center using fixed-size, mergeable sketches."""
    percentiles = aggregate(
        _base_quantities(master).filter("bmsch > 0").distinct(),
        ["arbid"],
        "count(*) AS operations",
        f"approx_percentile(bmsch, array(0.05, 0.5, 0.95), {PERCENTILE_ACCURACY}) AS cuts",
    )
    return percentiles.selectExpr(
        "arbid", "operations", "cuts[0] AS p05", "cuts[1] AS p50", "cuts[2] AS p95"
    )


def _base_quantities(master: MasterData) -> DataFrame:
    operations = master.table("routing_operation")
    return operations.filter(
        all_of(NOT_SOFT_DELETED, NOT_DELETED, "arbid IS NOT NULL", "bmsch IS NOT NULL")
    ).select(*_QUANTITY_COLUMNS)


def _median_quantities(quantities: DataFrame) -> DataFrame:
    """Compute exact medians from cumulative counts; `median()` would collect a work center's values in one task."""
    value_counts = aggregate(
        quantities.filter("bmsch > 0").distinct(),
        ["arbid", "bmsch"],
        "count(*) AS copies",
    )
    ranked = add_running_total(
        value_counts, ["arbid"], ["bmsch"], "copies", "last_rank", total="ranks"
    )
    middle_values = ranked.filter(
        "last_rank >= (ranks + 1) DIV 2 AND last_rank - copies <= ranks DIV 2"
    )
    return aggregate(
        middle_values, ["arbid"], "(min(bmsch) + max(bmsch)) / 2 AS median_qty"
    )
