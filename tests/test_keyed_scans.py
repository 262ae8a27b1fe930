"""A small request sheet scans and shuffles only a fraction of the master data, with identical results."""

from collections import Counter

import pytest

from routeworks import MasterData
from routeworks.operators.checks import operations, routings
from routeworks.operators.checks.summary import check_summary
from routeworks.operators.erp.extracts import MATERIAL_TABLES, Extract
from routeworks.operators.requests import parse_request_columns
from routeworks.plans import intake
from routeworks.sources.schemas import MASTER_TABLES
from tests import messy_plant
from tests.plant import PlantBuilder, make_final_operation, make_production_operation
from tests.results import assert_same_rows, collect_sorted


def collect_with_metrics(df) -> tuple[list, Counter]:
    """Return a DataFrame's sorted rows and Spark's metrics for rows shuffled and rows scanned per table."""
    result, metrics = sorted(df.collect()), Counter()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "Exchange":
            metrics["shuffled"] += node.metrics().apply("shuffleRecordsWritten").value()
        elif name.startswith("Scan parquet"):
            table = (
                node.relation()
                .location()
                .rootPaths()
                .head()
                .getName()
                .removesuffix(".parquet")
            )
            metrics[table] += node.metrics().apply("numOutputRows").value()
        elif name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return result, metrics


def add_materials(plant: PlantBuilder, materials: range, **overrides) -> PlantBuilder:
    for material in map(str, materials):
        group = f"{overrides.get('werks', 'G')}{material}"
        plant.status(material=material, **overrides)
        plant.routing(
            "1",
            f"M1 - {material}",
            make_production_operation(),
            make_final_operation(),
            group=group,
            material=material,
            **overrides,
        )
        plant.bom("1", material=material, **overrides)
        plant.version("0001", "1", "1", plnnr=group, material=material, **overrides)
    return plant


def add_ten_requests(plant: PlantBuilder) -> PlantBuilder:
    for material in range(700, 710):
        plant.request(material=str(material))
    return add_materials(plant, range(700, 710))


def build_partitioned_master(
    plant: PlantBuilder, tmp_path, num_buckets: int, **options
) -> MasterData:
    intake.partition_master_data(plant.master, str(tmp_path / "out"), num_buckets)
    return MasterData.from_folder(
        plant.spark, str(tmp_path / "out" / "data"), **options
    )


def test_ten_materials_scan_small_fraction_of_partitioned_tables(plant, tmp_path):
    add_materials(add_ten_requests(plant), range(1000, 4000))
    master = build_partitioned_master(plant, tmp_path, 100, verify=False)
    audit_rows, metrics = collect_with_metrics(
        operations.audit_operations(plant.sheet, master)
    )
    assert [row.check_0020 for row in audit_rows] == ["Match"] * 10
    assert (
        20 <= metrics["routing_operation"] < 0.12 * len(plant.rows["routing_operation"])
    )
    materials_df = parse_request_columns(plant.sheet).select("material")
    for name in MATERIAL_TABLES:
        rows, metrics = collect_with_metrics(
            master.keyed(name, materials_df, ["material"])
        )
        assert len(rows) == 10 <= metrics[name] < 0.12 * len(plant.rows[name])


@pytest.mark.usefixtures("as_on_a_cluster")
def test_partitioning_preserves_rows_and_check_results(plant, tmp_path):
    master = build_partitioned_master(
        messy_plant.populate_plant(plant, seed=3), tmp_path, 7
    )
    for name in MASTER_TABLES:
        assert Counter(map(str, master.table(name).collect())) == Counter(
            map(str, plant.master.table(name).collect())
        )
    subset_df = plant.sheet.filter("material RLIKE '70[13]'")
    _, metrics = collect_with_metrics(
        Extract.for_requests(master, parse_request_columns(subset_df))
        .table("routing_operation")
        .select("plnkn")
    )
    assert 0 < metrics["routing_operation"] < len(plant.rows["routing_operation"])
    assert_same_rows(
        check_summary(subset_df, master).toArrow(),
        check_summary(subset_df, plant.master).toArrow(),
    )


@pytest.fixture(scope="module")
def small_and_large(spark, tmp_path_factory) -> tuple[PlantBuilder, PlantBuilder]:
    """Two datasets with the same ten requests, scaling up unrelated materials and plants per requested material."""
    plants = []
    for scale_factor in (1, 3):
        plant = add_materials(
            add_ten_requests(PlantBuilder(spark, tmp_path_factory.mktemp("plant"))),
            range(1000, 1000 + 6000 * scale_factor),
        )
        for plant_index in range(20 * scale_factor):
            add_materials(plant, range(700, 710), werks=f"P{plant_index}")
        plants.append(plant)
    return tuple(plants)
