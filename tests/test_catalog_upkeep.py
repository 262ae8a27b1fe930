"""Tests that the incrementally maintained routing catalog matches a full rebuild."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from routeworks.plans import streams
from routeworks.queries import sql
from routeworks.streaming.catalog import get_catalog_table
from tests.plant import arrow_schema, make_final_operation, make_production_operation
from tests.results import get_physical_plan, collect_sorted

KEYS = {
    "routing_header": ("matnr", "werks", "plnty", "plnnr", "plnal"),
    "routing_operation": ("plnty", "plnnr", "plnal", "plnkn"),
}


def write_change_batch(folder, batch_id: int, changes: dict[str, list[dict]]) -> None:
    for table in KEYS:
        (folder / table).mkdir(exist_ok=True)
        schema = arrow_schema(table).append(pa.field("change_no", pa.int64()))
        pq.write_table(
            pa.Table.from_pylist(changes.get(table, []), schema),
            folder / table / f"{batch_id}.parquet",
        )


def run_catalog_maintenance(plant, folder):
    streams.maintain_routing_catalog(
        plant.spark,
        plant.master,
        *(str(folder / table) for table in KEYS),
        str(folder / "out"),
        partitions=8,
    )
    return get_catalog_table(plant.spark, str(folder / "out"))


def test_late_headers_and_deletions_update_only_affected_group(plant, tmp_path):
    plant.routing("1", "first", make_production_operation(), make_final_operation())
    plant.routing(
        "2", "second", make_production_operation("MTRIAL"), make_final_operation()
    )
    plant.routing("1", "elsewhere", make_production_operation(), group="H")
    (header_g1, header_g2, header_h1), operations = (
        [row | {"change_no": 0} for row in plant.rows[table]] for table in KEYS
    )

    write_change_batch(
        tmp_path,
        0,
        {"routing_header": [header_g1, header_h1], "routing_operation": operations},
    )
    unchanged_row = (
        "700",
        "H",
        "1",
        False,
        "elsewhere",
        "4",
        False,
        False,
        1,
        "0020:M1",
        1,
    )
    assert collect_sorted(run_catalog_maintenance(plant, tmp_path).read()) == [
        (
            "700",
            "G",
            "1",
            False,
            "first",
            "4",
            False,
            False,
            2,
            "0020:M1, 0040:PACK",
            1,
        ),
        unchanged_row,
    ]

    unlinked_header = header_g1 | {"link_loekz": "X", "change_no": 1}
    deleted_operation = operations[2] | {"loekz": "X", "change_no": 1}
    write_change_batch(
        tmp_path,
        1,
        {
            "routing_header": [unlinked_header, header_g1, header_g2],
            "routing_operation": [deleted_operation, operations[2]],
        },
    )
    catalog = run_catalog_maintenance(plant, tmp_path)
    assert collect_sorted(catalog.read()) == [
        ("700", "G", "1", True, *[None] * 7),
        ("700", "G", "2", False, "second", "4", False, False, 1, "0040:PACK", 1),
        unchanged_row,
    ]
    assert collect_sorted(catalog.read_batches([1]), "routing_group") == [
        ("G",),
        ("G",),
    ]
    assert [
        len(list(tmp_path.glob(f"out/latest/routing_operation/{merge_id}-*/part=*")))
        for merge_id in (1, 2)
    ] == [2, 1]


def test_batch_shuffles_and_aggregates_operations_once(plant, tmp_path, monkeypatch):
    plant.routing("1", "first", make_production_operation(), make_final_operation())
    write_change_batch(
        tmp_path,
        0,
        {
            table: [row | {"change_no": 0} for row in plant.rows[table]]
            for table in KEYS
        },
    )
    plans_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans_by_path[path] = get_physical_plan(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    run_catalog_maintenance(plant, tmp_path)
    (merge_plan,) = (
        plan
        for path, plan in plans_by_path.items()
        if "/latest/routing_operation/1-" in path
    )
    (catalog_plan,) = (
        plan for path, plan in plans_by_path.items() if "/catalog/batch=0" in path
    )
    assert merge_plan.count("Exchange") == 1
    assert (
        sum(
            "FileScan" in line and "plnkn#" in line
            for line in catalog_plan.splitlines()
        )
        == 1
    )


def get_change_number(change: dict) -> int:
    return change["change_no"]
