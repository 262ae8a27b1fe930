"""Materials and their status at the plant."""

from pyspark.sql import DataFrame

from routeworks.functions.erp import IS_ROUTING, LINK_NOT_DELETED, NOT_SOFT_DELETED
from routeworks.functions.relational import null_safe_join
from routeworks.functions.text import all_of, is_blank, trimmed
from routeworks.rules import DISCONTINUED_STATUS
from routeworks.sources.master import MasterData


def lookup_by_material(
    df: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on `material` using `null_safe_join`. Blank materials never match."""
    return null_safe_join(df, lookup_df.filter("material <> ''"), ["material"], how)


def materials_at_plant(master: MasterData) -> DataFrame:
    """Return the materials linked to any routing at the plant, including deleted or flagged routings."""
    links = master.at_plant("routing_header").filter(
        all_of(NOT_SOFT_DELETED, LINK_NOT_DELETED, IS_ROUTING, "material <> ''")
    )
    return links.select("material").distinct()


def material_status(master: MasterData) -> DataFrame:
    """Return the plant status of each material row that is not soft-deleted; '' means no restriction."""
    materials = master.at_plant("material_plant").filter(NOT_SOFT_DELETED)
    return materials.selectExpr(
        "material",
        f"{trimmed('mmsta')} AS status",
        f"NOT {is_blank('lvorm')} AS marked_for_deletion",
    )


def discontinued_materials(master: MasterData) -> DataFrame:
    """Return discontinued materials, for which the ERP rejects changes. The result may contain duplicates."""
    return (
        material_status(master)
        .filter(f"status = '{DISCONTINUED_STATUS}'")
        .select("material")
    )


def filter_usable_materials(df: DataFrame, master: MasterData) -> DataFrame:
    """Keep rows whose material has a `material_status` row that is neither discontinued nor marked for deletion."""
    usable_materials = material_status(master).filter(
        f"status <> '{DISCONTINUED_STATUS}' AND NOT marked_for_deletion"
    )
    return df.join(usable_materials.filter("material <> ''"), "material", "left_semi")
