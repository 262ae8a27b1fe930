"""End-to-end partition pruning tests: jobs read only the master data partitions their request sheet needs."""

from collections import Counter
from functools import partial
from pathlib import Path

import pytest

from routeworks import MasterData
from routeworks.operators.erp.extracts import requested_materials
from routeworks.operators.mes.extracts import extract_mes_tables
from routeworks.operators.mes.workflows import workflow_steps
from routeworks.plans import checks, intake, listings
from routeworks.sources.scratch import run_concurrently
from routeworks.sources.sinks import Report
from tests import messy_plant
from tests.plant import (
    ZERO_ID,
    PlantBuilder,
    make_final_operation,
    make_production_operation,
)
from tests.results import collect_sorted

BUCKETS = 16


def add_materials(plant: PlantBuilder, *materials: str) -> PlantBuilder:
    """Add two routings per material. The first's workflow references its base route; the second's pins a revision."""
    for material in materials:
        plant.status(material=material)
        plant.bom("1", material=material)
        plant.version("0001", "1", "1", plnnr=f"G{material}", material=material)
        for counter, name in (("1", material), ("2", f"{material}-2")):
            machine = f"M{counter}"
            route = {"erp_route_id": f"r{name}", "erp_route_base_id": f"b{name}"}
            steps = make_production_operation(machine), make_final_operation()
            plant.routing(
                counter,
                f"{machine} - {material}",
                *steps,
                group=f"G{material}",
                material=material,
            )
            plant.detail(
                machine, "T1", material, route_name=name, notes=f"notes of {material}"
            )
            plant.workflow(
                name,
                "Start",
                machine,
                **route | ({"erp_route_id": ZERO_ID} if counter == "1" else {}),
            )
            plant.rows["erp_route"].append(
                route | {"route_name": name, "rev_of_rcd_id": f"r{name}", "status": 1}
            )
            order = {
                "mfg_order_id": f"o{name}",
                "workflow_id": plant.rows["workflow_revision"][-1]["workflow_id"],
            }
            plant.rows["mfg_order"].append(order)
    return plant


def add_requested_materials(plant: PlantBuilder) -> PlantBuilder:
    common_fields = {
        "tool_cavity": "1",
        "efficiency": "1",
        "utilization": "1",
        "priority": "3",
    }
    for material in ("700", "A-7"):
        plant.request(material=material, resource="M3", **common_fields)
        plant.request(
            material=material,
            resource="M2",
            action="Delete",
            group_counter="2",
            **common_fields,
        )
    return add_materials(plant, "700", "A-7")


def write_partitioned_data(plant: PlantBuilder, folder: Path) -> Path:
    intake.partition_master_data(plant.master, str(folder), BUCKETS)
    return folder / "data"


def collect_report_rows(report: Report) -> dict[str, Counter]:
    tables = run_concurrently(
        next(iter(report.values())).sparkSession,
        *(df.collect for df in report.values()),
    )
    return {
        name: Counter(map(str, rows)) for name, rows in zip(report, tables, strict=True)
    }


def assert_same_reports(job, plant: PlantBuilder, other_master: MasterData) -> None:
    def run_job(master: MasterData) -> dict[str, Counter]:
        return collect_report_rows(job(plant.sheet, master))

    expected, actual = run_concurrently(
        plant.spark, partial(run_job, plant.master), partial(run_job, other_master)
    )
    assert actual == expected and next(iter(actual.values()))


def mes_extract(sheet, master: MasterData) -> Report:
    return extract_mes_tables(master, requested_materials(sheet))


@pytest.fixture(scope="module")
def alone(spark, tmp_path_factory) -> PlantBuilder:
    return add_requested_materials(
        PlantBuilder(spark, tmp_path_factory.mktemp("alone"))
    )


@pytest.fixture(scope="module")
def amid_unreadable(spark, alone, tmp_path_factory) -> MasterData:
    """Master data for the requested materials and many others, with unrelated partitions corrupted so reads fail."""
    large_plant = add_materials(
        add_requested_materials(
            PlantBuilder(spark, tmp_path_factory.mktemp("crowded"))
        ),
        *map(str, range(1000, 1200)),
    )
    # The name 700-2 is ambiguous: it could also be the first workflow of material 700-2.
    ambiguous_plant = add_materials(
        add_requested_materials(
            PlantBuilder(spark, tmp_path_factory.mktemp("namesakes"))
        ),
        "700-2",
        "A",
        "A-7-2",
    )
    large_dir, requested_dir, ambiguous_dir = (
        write_partitioned_data(plant, tmp_path_factory.mktemp("out"))
        for plant in (large_plant, alone, ambiguous_plant)
    )
    for file in large_dir.glob("*/bucket_of_*/*.parquet"):
        partition_path = file.parent.relative_to(large_dir)
        if not (
            (
                ambiguous_dir
                if partition_path.match("routing_header.*/*")
                else requested_dir
            )
            / partition_path
        ).exists():
            # Corrupted on purpose for the test.
            file.write_bytes(b"not Parquet")
    return MasterData.from_folder(spark, str(large_dir), verify=False)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_partitions_are_pruned_even_when_keys_exceed_broadcast_threshold(
    alone, amid_unreadable
):
    assert_same_reports(listings.orders_by_workflow, alone, amid_unreadable)


def test_full_scan_fails_on_corrupted_partitions(amid_unreadable):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        amid_unreadable.table("mfg_order").collect()


def test_partition_pruning_handles_irregular_names_and_references(plant, tmp_path):
    messy_plant.populate_plant(plant, seed=3)
    plant.detail("M1", "T1", " 900.0 ")
    plant.request(material="900.0.0")
    master = MasterData.from_folder(
        plant.spark, str(write_partitioned_data(plant, tmp_path))
    )
    for job in (
        mes_extract,
        checks.check_tool_plan_exists,
        lambda _, master_data: {"steps": workflow_steps(master_data)},
    ):
        assert_same_reports(job, plant, master)


def test_table_with_two_partition_keys_is_counted_and_read_once(alone, tmp_path):
    report = intake.partition_master_data(alone.master, str(tmp_path), 1)
    assert dict(collect_sorted(report["summary"]))["erp_route"] == 4
    master = MasterData.from_folder(alone.spark, str(tmp_path / "data"))
    ids_df = alone.spark.sql("SELECT 'any' AS id")
    for view in (
        master,
        master.near(ids_df, erp_route_id="id"),
        master.near(ids_df, erp_route_base_id="id"),
    ):
        assert collect_sorted(view.table("erp_route")) == collect_sorted(
            alone.master.table("erp_route")
        )
