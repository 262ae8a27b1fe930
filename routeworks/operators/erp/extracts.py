"""ERP tables filtered to the materials in a request sheet."""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame

from routeworks.functions.relational import aggregate, union_all
from routeworks.operators.erp.routings import ROUTING_ID
from routeworks.operators.requests import distinct_lookup_keys, parse_request_columns
from routeworks.sources.master import MasterData
from routeworks.sources.scratch import stage

# Maps each table that has a material column to the name of its row count column.
MATERIAL_TABLES = {
    "material_plant": "plant_rows",
    "routing_header": "header_rows",
    "material_bom": "bom_rows",
    "production_version": "version_rows",
}
EXTRACTED_TABLES = (*MATERIAL_TABLES, "routing_operation", "work_center")
ROW_COUNT_COLUMNS = (
    "plant_rows",
    "header_rows",
    "operation_rows",
    "bom_rows",
    "version_rows",
)


def requested_materials(sheet: DataFrame) -> DataFrame:
    return distinct_lookup_keys(parse_request_columns(sheet), ["material"])


class Extract(MasterData):
    """Master data with its ERP tables filtered to the plant and a set of materials. Rows are not modified.

    `materials` should be read from files or a staged table so that Spark has size statistics. With few keys, Spark
    filters during the scan. With many, it partitions the table as the downstream aggregation would anyway.
    """

    # The table that links materials to their operations, and its join key.
    links, link_key = "routing_header", ROUTING_ID

    def __init__(self, master: MasterData, materials: DataFrame, shared: bool = False):
        super().__init__(self._scan, master.plant, master)
        self._materials = materials.select("material")
        self._shared = shared

    @classmethod
    def for_requests(cls, master: MasterData, requests: DataFrame) -> Self:
        """Return an extract for the cleaned requests' materials.

        An extract `shared` by a sheet's checks already covers all of its materials and is reused.
        """
        if isinstance(master, cls) and master._shared:
            return master
        return cls(master, distinct_lookup_keys(requests, ["material"]))

    def at_plant(self, name: str) -> DataFrame:
        return self._links if name == self.links else self._of_materials(name)

    @cached_property
    def _links(self) -> DataFrame:
        """The filtered link table, staged because it also supplies the keys for filtering operations."""
        return stage(self._of_materials(self.links))

    def _of_materials(self, name: str) -> DataFrame:
        return self.whole.keyed(name, self._materials, ["material"])

    def _scan(self, name: str) -> DataFrame:
        """Read a table of the extract. Operations are not duplicated when materials share a routing."""
        if name in MATERIAL_TABLES:
            return self.at_plant(name).drop("material")
        if name == "routing_operation":
            return self.whole.keyed(name, self._links, self.link_key)
        return self.whole.table(name)


class VersionExtract(Extract):
    """An extract that selects operations by the routing groups referenced in the materials' production versions.

    A group is included even if no routing header links it to the material.
    """

    links, link_key = "production_version", ["plnty", "plnnr"]


def count_material_rows(master: MasterData, materials: DataFrame) -> DataFrame:
    """Count the rows in each ERP table for each of the given materials."""
    operation_counts = aggregate(
        master.table("routing_operation"), ROUTING_ID, "count(*) AS operation_rows"
    )
    links = master.at_plant("routing_header").select("material", *ROUTING_ID).distinct()
    return sum_counts_by_material(
        materials,
        ROW_COUNT_COLUMNS,
        links.join(operation_counts, ROUTING_ID).select("material", "operation_rows"),
        *(
            master.at_plant(table).selectExpr("material", f"1L AS {count_col}")
            for table, count_col in MATERIAL_TABLES.items()
        ),
    )


def sum_counts_by_material(
    materials: DataFrame, count_cols: Sequence[str], *partial_counts: DataFrame
) -> DataFrame:
    """Sum `count_cols` for each of the `materials`, across DataFrames that each have a subset of those columns."""
    unioned = union_all(
        materials.selectExpr("material", "true AS requested"), *partial_counts
    )
    sum_exprs = (f"coalesce(sum({name}), 0) AS {name}" for name in count_cols)
    totals = aggregate(
        unioned, ["material"], *sum_exprs, "bool_or(requested) AS requested"
    )
    return totals.filter("requested").drop("requested")
