"""Tests that a rerun on an edited sheet either emits each request exactly once or rejects the sheet."""

from collections import Counter
from itertools import count

import pytest

from routeworks import cli, read_sheet
from routeworks.operators.requests import validate_requests
from tests.plant import make_production_operation
from tests.results import collect_in_sheet_order, collect_sorted
from tests.test_cli import write_sheet

HEADER = [
    "Action",
    "Dept",
    "Material",
    "Resource",
    "Tool",
    "Capacity",
    "Group",
    "Counter",
]


def add(
    resource: str,
    tool: str = "",
    material: str = "700",
    capacity: int = 9,
    routing_key: tuple = ("", ""),
) -> list:
    return ["Add", "PLT", material, resource, tool, capacity, *routing_key]


@pytest.fixture
def sheets(plant, tmp_path):
    """Provide a factory that round-trips a sheet through CSV. Material 700 has a routing to copy; 701 has none."""
    plant.routing("1", "M1", make_production_operation())
    sheet_counter = count()

    def make_sheet(*rows: list, row_ids: list | None = None):
        csv_rows = [HEADER, *rows]
        csv_rows = (
            csv_rows
            if row_ids is None
            else [
                [row_id, *row]
                for row_id, row in zip(["row_id", *row_ids], csv_rows, strict=True)
            ]
        )
        return read_sheet(
            plant.spark,
            write_sheet(tmp_path / f"sheet{next(sheet_counter)}", *csv_rows),
        )

    return make_sheet


def collect_routing_inserts(plant, output_dir) -> list[tuple]:
    inserts_df = plant.spark.read.parquet(
        str(output_dir / "changes" / "run=*" / "2_routing_inserts")
    )
    return collect_sorted(inserts_df, "group_counter", "row_id", "description")


def test_reconciliation_remaps_log_so_rerun_executes_only_incomplete_steps(
    plant, tmp_path, capsys
):
    plant.routing("1", "M1", make_production_operation())
    plant.log(2, "CreateRouting", "Done", routing_group="G", group_counter="2")
    plant.log(2, "CreateProductionVersion", "Done", message="0007 (B1)")
    plant.log(3, "CreateRouting", "done", routing_group="G", group_counter="3")
    plant.log(3, "CreateProductionVersion", "Failed")
    plant.log(4, "CreateRouting", "Skipped")
    plant.log(99, "CreateRouting", " ")
    original_path = write_sheet(
        tmp_path / "earlier", HEADER, add("M2"), add("M3"), add("M4")
    )
    edited_path = write_sheet(
        tmp_path / "edited", HEADER, add("M5"), add("M3"), add(""), add("M2")
    )
    output_dir = tmp_path / "out"
    log_path = f"{plant.folder}/run_log.parquet"
    assert (
        cli.main(
            [
                "reconcile-edited-sheet",
                "--earlier",
                original_path,
                "-i",
                edited_path,
                "--log",
                log_path,
                "-o",
                str(output_dir),
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.startswith(
        "Continued: 2\nInvalid: 1\nNew: 1\nRemoved: 1\n"
    )

    def collect_output(table: str, *columns: str) -> list[tuple]:
        return collect_sorted(
            plant.spark.read.parquet(str(output_dir / table)), *columns
        )

    assert collect_output("reconciliation") == [
        (None, 4, "Removed", None),
        (2, None, "New", "CreateRouting, CreateProductionVersion"),
        (3, 3, "Continued", "CreateProductionVersion"),
        (4, None, "Invalid", None),
        (5, 2, "Continued", ""),
    ]
    assert collect_output("run_log", "log_id", "row_id") == [
        (1, 5),
        (2, 5),
        (3, 3),
        (4, 3),
    ]
    assert collect_output("lines_set_aside", "log_id", "row_id", "reason") == [
        (5, 4, "request removed"),
        (6, 99, "no valid request in the earlier sheet"),
    ]
    assert collect_output("removed", "row_id", "resource") == [(4, "M4")]

    args = [
        "-i",
        str(output_dir),
        "--log",
        str(output_dir / "run_log"),
        "--data",
        plant.folder,
        "-o",
        str(output_dir),
    ]
    assert cli.main(["run-change-requests", *args]) == 0
    assert collect_routing_inserts(plant, output_dir) == [("4", 2, "M5 - 700")]
    versions = collect_in_sheet_order(
        read_sheet(plant.spark, str(output_dir)), "result_version"
    )
    assert versions == ["Done: 0008 (B1)", "Done: 0009 (B1)", None, "Done: 0007 (B1)"]
