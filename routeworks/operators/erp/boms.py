"""Alternative bills of materials."""

from pyspark.sql import DataFrame

from routeworks.functions.erp import NOT_SOFT_DELETED, alt_bom_number
from routeworks.functions.relational import aggregate
from routeworks.rules import ACTIVE_BOM_STATUS, PRODUCTION_BOM_USAGE
from routeworks.sources.master import MasterData


def active_boms(master: MasterData) -> DataFrame:
    """Return the plant's active production BOM rows. `alt_bom` is null for non-numeric alternatives."""
    is_active = f"{NOT_SOFT_DELETED} AND stlan = '{PRODUCTION_BOM_USAGE}' AND stlst = '{ACTIVE_BOM_STATUS}'"
    return (
        master.at_plant("material_bom")
        .filter(is_active)
        .selectExpr("*", f"{alt_bom_number('stlal')} AS alt_bom")
    )


def alt_bom_counts(master: MasterData) -> DataFrame:
    """Count the distinct active alternative BOMs per material, including non-numeric alternatives."""
    return aggregate(
        active_boms(master), ["material"], "count(DISTINCT stlal) AS alt_bom_count"
    )


def alt_bom_numbers(master: MasterData) -> DataFrame:
    """Return one row per material and active alternative BOM number."""
    return (
        active_boms(master)
        .select("material", "alt_bom")
        .distinct()
        .filter("alt_bom IS NOT NULL")
    )


def alt_bom_lists(master: MasterData) -> DataFrame:
    """Collect each material's active alternative BOM numbers into the ascending array `active_boms`.

    Alternative IDs have two characters, so the array has at most 100 elements.
    """
    bom_lists = aggregate(
        active_boms(master),
        ["material"],
        "sort_array(collect_set(alt_bom)) AS active_boms",
    )
    return bom_lists.filter("size(active_boms) > 0")


def explode_bom_components(boms: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode `components` to one row each, with a 1-based `list_position` and the `passthrough_cols`."""
    exploded = boms.selectExpr(
        *passthrough_cols, "posexplode(components) AS (index, component)"
    )
    return exploded.selectExpr(
        *passthrough_cols, "index + 1 AS list_position", "component.*"
    )
