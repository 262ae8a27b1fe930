"""Tests for landing raw replica tables and extracting the master data for a request sheet."""

from functools import partial

import pytest

from routeworks import MasterData
from routeworks.operators.checks.operations import audit_operations
from routeworks.operators.checks.routings import check_routing_condition
from routeworks.operators.checks.summary import check_summary
from routeworks.operators.erp.routings import routing_catalog
from routeworks.plans import intake
from routeworks.queries import sql
from routeworks.sources.schemas import MASTER_TABLES
from tests import messy_plant
from tests.plant import START, ZERO_ID, make_production_operation
from tests.results import get_physical_plan, collect_sorted

MATNR = "700".zfill(18)
TASK_LIST_KEY = {"mandt": "1", "plnty": "N", "plnnr": "G"}
LIVE = {"dw_soft_delete_flag": 0}
SOFT_DELETED = {"dw_soft_delete_flag": 1}
HEADER = {**TASK_LIST_KEY, "statu": "4", "delkz": " ", "loekz": " "}
VALUES = {
    **{f"vgw0{n}": 1.0 for n in "123"},
    **{f"{field}0{n}": "H" for n in "123" for field in ("vge", "lar")},
    **dict.fromkeys(["bmsch", "umrez", "umren", "usr04", "usr05"], 1.0),
    **dict.fromkeys(["ltxa1", "steus", "meinh"], "x"),
}
STEP = {
    "step_sequence": 1,
    "step_name": "Start",
    "x_location": 4,
    "y_location": 5,
    "is_last_step": 0,
}
TEXTS = {"description": "d", "notes": "n"}

RAW_TABLES = {
    "marc": [{"MATNR": MATNR, "WERKS": "1901", "MMSTA": " ", "LVORM": " ", **LIVE}],
    "mapl": [
        {
            "matnr": MATNR,
            "werks": "1901",
            **TASK_LIST_KEY,
            "plnal": n,
            "loekz": " ",
            **LIVE,
        }
        for n in ("01", "02")
    ],
    "plko": [
        {**HEADER, "plnal": "01", "ktext": "before", **SOFT_DELETED},
        {**HEADER, "plnal": "01", "ktext": "now", **LIVE},
        {**HEADER, "plnal": "02", "ktext": "gone", **SOFT_DELETED},
    ],
    "plas": [{**TASK_LIST_KEY, "plnal": "01", "plnkn": 1, "loekz": "X", **LIVE}] * 2,
    "plpo": [
        {
            **TASK_LIST_KEY,
            "plnkn": 1,
            "vornr": "0020",
            "arbid": 1,
            "loekz": " ",
            **VALUES,
            **LIVE,
        }
    ],
    "plfh": [{"plnnr": "G", "plnkn": 1, "objty": "FH", "objid": 9, "loekz": " "}],
    "crvm_a": [{"objty": "FH", "objid": 9, "matnr": "T1"}],
    "crhd": [
        {"objid": 1, "objty": "A", "arbpl": "M1", "description": "Machine M1", **LIVE}
    ],
    "work_center_factors": [
        {
            "factor_row": row,
            "work_center": " M1",
            "efficiency": f"0.{row}",
            "utilization": "1",
        }
        for row in (2, 3)
    ],
    "mast": [
        {
            "matnr": MATNR,
            "werks": "1901",
            "stlan": "1",
            "stlnr": "B",
            "stlal": "01",
            **LIVE,
        }
    ],
    "stko": [{"stlnr": "B", "stlal": "01", "stlst": "01", **LIVE}],
    "bom_component": [
        {
            "stlnr": "B",
            "stlal": "01",
            "item": "0010",
            "idnrk": MATNR,
            "description": "Box",
            "vornr": "",
        }
    ],
    "mkal": [
        {
            "matnr": MATNR,
            "werks": "1901",
            "verid": "0001",
            "text1": "t",
            "mksp": " ",
            "alnal": "01",
            "stlal": "01",
        }
        | TASK_LIST_KEY
        | LIVE
    ],
    "tpm_header": [
        {"matrix_id": f"m{name}", "name": name, **TEXTS, "hvr_is_deleted": 0}
        for name in ("700", "701")
    ],
    "tpm_detail": [
        {
            "matrix_id": "m700",
            "detail_id": "d0000",
            "hvr_change_time": START,
            "hvr_is_deleted": 0,
        }
        | {"ideal_cycle_time": 1.0, "prod_version": "1", "priority": 1}
        | dict.fromkeys(
            ["spec_id", "resource_id", "tool_plan_id", "erp_route_base_id"], "a"
        )
    ],
    "spec": [{"spec_id": "a", "name": "Production", "hvr_is_deleted": 0}],
    "resource": [{"resource_id": "a", "name": "M1", "hvr_is_deleted": 0}],
    "tool_plan": [{"tool_plan_id": "a", "name": "T1", "hvr_is_deleted": 1}],
    "erp_route_base": [
        {
            "erp_route_base_id": "a",
            "name": "700",
            "rev_of_rcd_id": "r",
            "hvr_is_deleted": 0,
        }
    ],
    "erp_route": [
        {"erp_route_id": "r", "erp_route_base_id": "a", "revision": "A", "status": 1}
    ],
    "workflow_base": [
        {"workflow_base_id": "b", "name": "700", "rev_of_rcd_id": "w0000"}
    ],
    "workflow": [
        {
            "workflow_id": "w0000",
            "workflow_base_id": "b",
            "revision": "A",
            "description": "d",
        }
        | {"erp_route_id": "r", "erp_route_base_id": "a"}
    ],
    "workflow_step": [{"workflow_id": "w0000", "route_step_id": "s", **STEP}],
    "route_step": [{"route_step_id": "s", "name": "0020"}],
    "mfg_order": [
        {"mfg_order_id": "o", "mfg_order_name": "O1", "workflow_id": "w0000"}
    ],
}


def test_landing_builds_master_tables_from_raw_tables(plant, tmp_path):
    for name, rows in RAW_TABLES.items():
        plant.spark.createDataFrame(rows).createOrReplaceGlobalTempView(name)
    report = intake.land_from_catalog(
        plant.spark, "global_temp", str(tmp_path / "landed")
    )

    plant.status()
    plant.center("M1", factor_row=3, efficiency="0.3", utilization="1")
    plant.routing(
        "1",
        "now",
        make_production_operation(
            loekz="X", tools=[{"matnr": "T1", "loekz": " "}], **VALUES
        ),
    )
    plant.routing("2", "gone", **SOFT_DELETED)
    plant.bom("1", [("700", "Box", "")])
    plant.version("0001", "1", "1", text1="t", mksp=" ")
    plant.detail("M1", None, prod_version="1", **TEXTS)
    plant.rows["tool_plan_matrix"].append(
        {"matrix_id": "m701", "matrix_name": "701", "matrix_is_deleted": 0, **TEXTS}
    )
    plant.workflow(
        "700", steps=[{**STEP, "route_step": "0020"}], **RAW_TABLES["workflow"][0]
    )
    plant.rows["erp_route"] = [
        RAW_TABLES["erp_route"][0] | {"route_name": "700", "rev_of_rcd_id": "r"}
    ]
    plant.rows["mfg_order"] = RAW_TABLES["mfg_order"]
    landed = MasterData.from_folder(plant.spark, str(tmp_path / "landed" / "data"))
    for name in MASTER_TABLES:
        assert collect_sorted(landed.table(name)) == collect_sorted(
            plant.master.table(name)
        ), name
    assert dict(collect_sorted(report["summary"]))["routing_header"] == 2


@pytest.mark.usefixtures("as_on_a_cluster")
def test_bucketed_operations_are_grouped_without_a_shuffle(plant):
    messy_plant.populate_plant(plant, seed=6)
    intake.bucket_master_data(plant.master, "default", buckets=4)
    # Only the work center table is small enough to be broadcast.
    plant.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    for query in (routing_catalog, partial(audit_operations, plant.sheet)):
        bucketed_df, unbucketed_df = map(
            query, (MasterData.from_catalog(plant.spark, "default"), plant.master)
        )
        routing_shuffle = "Exchange hashpartitioning(plnty"
        assert (
            get_physical_plan(bucketed_df).count(routing_shuffle)
            == get_physical_plan(unbucketed_df).count(routing_shuffle) - 1
        )
        assert "PartitionFilters: [isnotnull(werks" in get_physical_plan(bucketed_df)
        assert collect_sorted(bucketed_df) == collect_sorted(unbucketed_df)


@pytest.fixture
def partly_requested(plant):
    """A messy plant dataset whose request sheet covers about half of its materials."""
    messy_plant.populate_plant(plant, seed=5)
    plant.rows["change_requests"] = [
        row for row in plant.rows["change_requests"] if "70" in (row["material"] or "")
    ]
    return plant


def test_erp_check_results_match_on_extract_and_full_data(partly_requested, tmp_path):
    plant = partly_requested
    intake.extract_master_data(plant.sheet, plant.master, str(tmp_path))
    extract = MasterData.from_folder(plant.spark, str(tmp_path / "extract"))
    for check in (check_routing_condition, audit_operations):
        assert collect_sorted(check(plant.sheet, extract)) == collect_sorted(
            check(plant.sheet, plant.master)
        )


def test_shared_route_is_counted_per_material_and_stored_once(plant, tmp_path):
    plant.rows["erp_route"] = [
        {"erp_route_id": route_id, "erp_route_base_id": route_id[0]}
        for route_id in ("a1", "a2", "b1")
    ]
    plant.workflow("700", erp_route_id=ZERO_ID, erp_route_base_id="a")
    plant.workflow("700-2", erp_route_id="a1", current=False)
    plant.workflow("701-2", erp_route_id="a1", erp_route_base_id="b")
    plant.workflow("7000", erp_route_id="b1")
    plant.rows["mfg_order"] = [
        {"workflow_id": workflow_id}
        for workflow_id in ("w0001", "w0001", "w0003", None)
    ]
    plant.detail("M1", "T1", matrix_name="700.0 ", matrix_is_deleted=1)
    plant.detail("M1", "T1", material="7000")
    for material in ("700", "0700", "701", "999", " "):
        plant.request(material=material)
    counts_df = intake.extract_mes_data(plant.sheet, plant.master, str(tmp_path))[
        "mes_row_counts"
    ]
    assert collect_sorted(counts_df) == [
        ("700", 1, 2, 2, 2),
        ("701", 0, 1, 1, 0),
        ("999", 0, 0, 0, 0),
    ]
    routes_df = plant.spark.read.parquet(
        str(tmp_path / "extract" / "erp_route.parquet")
    )
    assert (
        collect_sorted(routes_df) == collect_sorted(plant.master.table("erp_route"))[:2]
    )


def test_sheet_without_materials_overwrites_extracts_with_empty_tables(plant, tmp_path):
    plant.routing("1", "any", make_production_operation())
    plant.request()
    for sheet, expected_count in (
        (plant.sheet, 1),
        (plant.sheet.replace("700", " "), 0),
    ):
        intake.extract_master_data(sheet, plant.master, str(tmp_path))
        extract = MasterData.from_folder(plant.spark, str(tmp_path / "extract"))
        assert [
            extract.table(name).count()
            for name in ("routing_header", "routing_operation")
        ] == [expected_count, expected_count]
