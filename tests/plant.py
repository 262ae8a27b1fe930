"""Builder for small synthetic plant datasets. Tests override only the values they depend on."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import cache, cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routeworks.sources.master import MasterData, read_table
from routeworks.sources.schemas import SCHEMAS

MATERIAL = "700"
START = datetime(2025, 3, 1, tzinfo=UTC)
ZERO_ID = "0" * 16


@cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def write_rows(table: str, rows: list[dict], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table)), path)


def make_operation(vornr: str | None, center: str, **overrides) -> dict:
    return {"vornr": vornr, "center": center, **overrides}


def make_production_operation(center: str = "M1", **overrides) -> dict:
    return make_operation("0020", center, **overrides)


def make_final_operation(vornr: str = "0040", **overrides) -> dict:
    return make_operation(vornr, "PACK", **{"steus": "PP94", **overrides})


class PlantBuilder:
    """Accumulates rows per table and writes them to a Parquet data directory on first read."""

    def __init__(self, spark: SparkSession, path: Path):
        self.spark, self.path = spark, path
        self.rows: dict[str, list[dict]] = defaultdict(list)

    @cached_property
    def folder(self) -> str:
        for table in SCHEMAS:
            write_rows(table, self.rows[table], self.path / f"{table}.parquet")
        return str(self.path)

    @property
    def master(self) -> MasterData:
        return MasterData.from_folder(self.spark, self.folder, verify=False)

    @property
    def sheet(self) -> DataFrame:
        return read_table(self.spark, self.folder, "change_requests")

    @property
    def run_log(self) -> DataFrame:
        return read_table(self.spark, self.folder, "run_log")

    def ask(self, query) -> DataFrame:
        return query(self.spark, self.folder)

    def request(self, **overrides) -> None:
        """Append a change request, defaulting to a valid Add for the assembly department."""
        rows = self.rows["change_requests"]
        defaults = {
            "action": "Add",
            "dept": "AS",
            "material": MATERIAL,
            "resource": "M1",
            "capacity": "1000",
        }
        rows.append(
            {"row_id": len(rows) + 1, "submitted_at": START, **defaults, **overrides}
        )

    def log(self, row_id: int, step: str, status: str | None, **overrides) -> None:
        rows = self.rows["run_log"]
        defaults = {"log_id": len(rows) + 1, "logged_at": START, "material": MATERIAL}
        rows.append(
            {**defaults, "row_id": row_id, "step": step, "status": status, **overrides}
        )

    def center(self, name: str | None, **overrides) -> int:
        """Get or create a work center and return its ID. Passing overrides always creates a new row."""
        rows = self.rows["work_center"]
        existing_ids = [row["objid"] for row in rows if row["arbpl"] == name]
        if existing_ids and not overrides:
            return existing_ids[0]
        defaults = {
            "objty": "A",
            "description": f"Machine {name}",
            "dw_soft_delete_flag": 0,
        }
        rows.append({"objid": len(rows) + 1, "arbpl": name, **defaults, **overrides})
        return len(rows)

    def status(self, mmsta: str = " ", **overrides) -> None:
        self._erp("material_plant", {"mmsta": mmsta, "lvorm": " ", **overrides})

    def routing(
        self,
        counter: str,
        description: str | None,
        *operations: dict,
        group: str = "G",
        **overrides,
    ) -> None:
        key = {
            "plnty": overrides.get("plnty", "N"),
            "plnnr": group,
            "plnal": counter.zfill(2),
        }
        status_flags = {"statu": "4", "delkz": " ", "loekz": " ", "link_loekz": " "}
        self._erp(
            "routing_header", {**key, "ktext": description, **status_flags, **overrides}
        )
        standard_values = {f"vgw0{n}": 1.0 for n in "123"} | {
            f"vge0{n}": "H" for n in "123"
        }
        defaults = {
            "steus": "PP20",
            "bmsch": 1000.0,
            "umrez": 1.0,
            "umren": 1.0,
            "loekz": " ",
            "dw_soft_delete_flag": 0,
        }
        rows = self.rows["routing_operation"]
        for operation in operations:
            node = {"plnkn": len(rows) + 1, "arbid": self.center(operation["center"])}
            rows.append({**key, **node, **standard_values, **defaults, **operation})

    def bom(
        self, alternative: str, components: Iterable[tuple] = (), **overrides
    ) -> None:
        """Add a BOM alternative. Each component is a (material, description, operation number) tuple."""
        items = [
            {
                "item": 10 * position,
                "idnrk": material.zfill(18),
                "description": description,
                "vornr": vornr,
            }
            for position, (material, description, vornr) in enumerate(
                components, start=1
            )
        ]
        defaults = {
            "stlnr": "B",
            "stlal": alternative.zfill(2),
            "stlan": "1",
            "stlst": "01",
            "components": items,
        }
        self._erp("material_bom", {**defaults, **overrides})

    def version(self, verid: str, counter: str, alternative: str, **overrides) -> None:
        routing_key = {"plnty": "N", "plnnr": "G", "alnal": counter.zfill(2)}
        self._erp(
            "production_version",
            {"verid": verid, **routing_key, "stlal": alternative.zfill(2), **overrides},
        )

    def detail(
        self,
        resource: str | None,
        tool: str | None,
        material: str = MATERIAL,
        **overrides,
    ) -> None:
        rows = self.rows["tool_plan_matrix"]
        matrix = {
            "matrix_id": f"m{material}",
            "matrix_name": material,
            "matrix_is_deleted": 0,
        }
        cdc_fields = {
            "detail_id": f"d{len(rows):04d}",
            "hvr_change_time": START,
            "hvr_is_deleted": 0,
        }
        defaults = {
            "spec": "Production",
            "ideal_cycle_time": 1.0,
            "priority": 1,
            "route_name": material,
        }
        rows.append(
            {
                **matrix,
                **cdc_fields,
                **defaults,
                "resource": resource,
                "tool_plan": tool,
                **overrides,
            }
        )

    def workflow(
        self,
        name: str,
        *step_names: str,
        revision: str = "A",
        current: bool = True,
        **overrides,
    ) -> None:
        rows = self.rows["workflow_revision"]
        workflow_id = f"w{len(rows):04d}"
        steps = [
            {"step_sequence": position, "step_name": step}
            for position, step in enumerate(step_names, start=1)
        ]
        identifiers = {
            "workflow_id": workflow_id,
            "workflow_name": name,
            "rev_of_rcd_id": workflow_id if current else None,
        }
        rows.append({**identifiers, "revision": revision, "steps": steps, **overrides})

    def _erp(self, table: str, values: dict) -> None:
        matnr = values.pop("material", MATERIAL).zfill(18)
        self.rows[table].append(
            {"matnr": matnr, "werks": "1901", "dw_soft_delete_flag": 0, **values}
        )
