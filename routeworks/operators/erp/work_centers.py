"""Work centers and their manually maintained efficiency sheet."""

from pyspark.sql import DataFrame

from routeworks.functions.erp import NOT_SOFT_DELETED, contains_trial_marker
from routeworks.functions.relational import first_per_group, last_per_group
from routeworks.functions.text import cleaned, number, trimmed
from routeworks.rules import SORTING_MARKER
from routeworks.sources.master import MasterData

_FACTOR_COLUMNS = ("efficiency", "utilization")


def work_centers(master: MasterData, only: DataFrame | None = None) -> DataFrame:
    """Return one row per `arbid`, optionally filtered to the `work_center` names in `only`.

    The table also contains other capacity objects, for which `is_machine` is false.
    """
    centers = master.table("work_center").selectExpr(
        "objid AS arbid",
        f"{trimmed('arbpl')} AS work_center",
        "description AS machine_name",
        "objty = 'A' AS is_machine",
        f"{NOT_SOFT_DELETED} AS center_live",
        f"startswith(upper(work_center), '{SORTING_MARKER}') AS sorts",
        f"{contains_trial_marker('work_center')} AS runs_trials",
    )
    return centers if only is None else centers.join(only, "work_center", "left_semi")


def machine_names(master: MasterData) -> DataFrame:
    """Return each work center's long name, using the lowest ID when several IDs share a `work_center`."""
    return first_per_group(
        work_centers(master), ["work_center"], ["arbid"], "machine_name"
    ).drop("arbid")


def efficiency_factors(
    master: MasterData, factors: DataFrame | None = None
) -> DataFrame:
    """Return efficiency and utilization from each work center's last row. Unparseable values become null.

    Pass the output of `read_factors` as `factors` to override the sheet stored in the work center table.
    """
    if factors is None:
        stored_factors = master.table("work_center").filter("factor_row IS NOT NULL")
        factors = stored_factors.selectExpr(
            "arbpl AS work_center",
            "struct(factor_row, objid) AS factor_row",
            *_FACTOR_COLUMNS,
        )
    normalized = factors.selectExpr(
        f"{cleaned('work_center')} AS work_center", "factor_row", *_FACTOR_COLUMNS
    )
    latest_factors = last_per_group(
        normalized.filter("work_center <> ''"),
        ["work_center"],
        ["factor_row"],
        *_FACTOR_COLUMNS,
    )
    return latest_factors.selectExpr(
        "work_center", *(f"{number(factor)} AS {factor}" for factor in _FACTOR_COLUMNS)
    )
