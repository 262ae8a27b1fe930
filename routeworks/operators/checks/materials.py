"""Checks that depend only on a request's material."""

from pyspark.sql import DataFrame

from routeworks.functions.relational import add_exists_flag
from routeworks.functions.text import cleaned
from routeworks.operators.erp.boms import alt_bom_counts
from routeworks.operators.erp.extracts import Extract
from routeworks.operators.erp.materials import lookup_by_material
from routeworks.operators.erp.versions import version_counts
from routeworks.operators.mes.tool_plans import materials_with_details
from routeworks.operators.requests import parse_request_columns
from routeworks.sources.master import MasterData


def with_material_counts(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Add counts per material, defaulting to 0 where the material is blank or unknown."""
    return lookup_by_material(df, counts).fillna(
        0, [name for name in counts.columns if name != "material"]
    )


def check_alt_bom_count(sheet: DataFrame, master: MasterData) -> DataFrame:
    requests = parse_request_columns(sheet)
    return with_material_counts(
        requests, alt_bom_counts(Extract.for_requests(master, requests))
    )


def check_version_count(sheet: DataFrame, master: MasterData) -> DataFrame:
    requests = parse_request_columns(sheet)
    return with_material_counts(
        requests, version_counts(Extract.for_requests(master, requests))
    )


def check_tool_plan_exists(sheet: DataFrame, master: MasterData) -> DataFrame:
    """Check whether the MES has any current or historical tool plan detail for the material."""
    requests = parse_request_columns(sheet)
    # A matrix is matched on its trimmed name here, but is stored under its cleaned name.
    tool_plan_materials = materials_with_details(
        master.near(requests, material=cleaned("material"))
    )
    flagged = add_exists_flag(requests, tool_plan_materials, ["material"], "found")
    return flagged.selectExpr(
        "row_id", "material", "if(found, 'Found', 'Not Found') AS tpm_exist"
    )
