"""Tests for landing replica feeds and reconciling raw row counts."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from routeworks import cli
from routeworks.plans import intake
from routeworks.queries import landing
from routeworks.sources.replicas import FEED_BY_TABLE, RAW_COLUMNS
from routeworks.sources.schemas import FEEDS
from tests import messy_plant
from tests.plant import arrow_schema
from tests.results import get_physical_plan, collect_sorted

LIVE = {"dw_soft_delete_flag": 0}


def add_raw_rows_twice(plant, table: str, *rows: dict) -> None:
    plant.rows[FEED_BY_TABLE[f"raw_{table}"]] += [
        {"source_table": f"raw_{table}", **row} for row in rows
    ] * 2


def brute_force_landing(
    raw_tables: dict[str, list[dict]],
) -> tuple[dict[str, set], Counter]:
    """Reproduce the landing with nested-loop joins. Return the raw rows used and the output row counts."""
    used_rows = defaultdict(set)
    output_counts = Counter()

    def find_matches(table: str, row: dict, *join_keys: str, **filters) -> list[dict]:
        criteria = {column: row[column] for column in join_keys} | filters
        matches = [
            candidate
            for candidate in raw_tables[f"raw_{table}"]
            if criteria.items() <= candidate.items()
        ]
        return [] if None in criteria.values() else matches

    def mark_used(table: str, *rows: dict) -> tuple[dict, ...]:
        used_rows[f"raw_{table}"].update(tuple(row.values()) for row in rows)
        return rows

    def land_table(
        master_table: str, left_table: str, right_table: str, *join_keys: str
    ) -> tuple[dict, ...]:
        rows = mark_used(
            left_table,
            *(
                row
                for row in raw_tables[f"raw_{left_table}"]
                if mark_used(right_table, *find_matches(right_table, row, *join_keys))
            ),
        )
        output_counts[master_table] = len(rows)
        return rows

    land_table(
        "routing_header",
        "material_routing",
        "routing_header",
        "plnty",
        "plnnr",
        "plnal",
    )
    land_table("erp_route", "erp_route", "erp_route_base", "erp_route_base_id")
    for entry in land_table(
        "routing_operation",
        "routing_sequence",
        "routing_operation",
        "plnnr",
        "plnty",
        "plnkn",
    ):
        for tool in find_matches("operation_tool", entry, "plnnr", "plnkn"):
            if mark_used(
                "tool_material", *find_matches("tool_material", tool, "objty", "objid")
            ):
                mark_used("operation_tool", tool)
    for link in land_table(
        "material_bom", "material_bom", "bom_header", "stlnr", "stlal"
    ):
        mark_used(
            "bom_component", *find_matches("bom_component", link, "stlnr", "stlal")
        )
    for revision in land_table(
        "workflow_revision", "workflow", "workflow_base", "workflow_base_id"
    ):
        for step in mark_used(
            "workflow_step", *find_matches("workflow_step", revision, "workflow_id")
        ):
            mark_used("route_step", *find_matches("route_step", step, "route_step_id"))
    for matrix in mark_used("tpm_header", *raw_tables["raw_tpm_header"]):
        details = mark_used(
            "tpm_detail", *find_matches("tpm_detail", matrix, "matrix_id")
        )
        output_counts["tool_plan_matrix"] += max(len(details), 1)
        for detail in details:
            for lookup_table in ("tool_plan", "spec", "resource", "erp_route_base"):
                mark_used(
                    lookup_table,
                    *find_matches(
                        lookup_table, detail, f"{lookup_table}_id", hvr_is_deleted=0
                    ),
                )
    return used_rows, output_counts


@pytest.mark.parametrize("source", ["sample", "messy"])
def test_every_raw_row_is_used_or_reported_as_unused(
    plant, data_root, tmp_path, source
):
    folder = (
        str(data_root / "sf0.001")
        if source == "sample"
        else messy_plant.populate_plant(plant, seed=12).folder
    )
    feed_rows = defaultdict(Counter)
    for feed in FEEDS:
        for row in pq.read_table(f"{folder}/{feed}.parquet").to_pylist():
            feed_rows[row["source_table"]][
                tuple(map(row.get, RAW_COLUMNS.get(row["source_table"], ())))
            ] += 1
    raw_tables = {
        name: [dict(zip(columns, row)) for row in feed_rows[name]]
        for name, columns in RAW_COLUMNS.items()
    }
    used_rows, output_counts = brute_force_landing(raw_tables)

    counts_df = intake.land_master_data(plant.spark, folder, str(tmp_path / "out"))[
        "row_counts"
    ]
    expected = [
        (name, feed_rows[name].total(), len(rows), len(rows) - len(used_rows[name]))
        for name, rows in raw_tables.items()
    ]
    assert collect_sorted(counts_df) == sorted(
        expected + [(name, count, count, 0) for name, count in output_counts.items()]
    )
    for name in ("raw_operation_tool", "raw_erp_route_base", "raw_route_step"):
        unused_df = plant.spark.read.parquet(
            str(tmp_path / "out" / "unused" / f"{name}.parquet")
        )
        assert (
            set(collect_sorted(unused_df)) == feed_rows[name].keys() - used_rows[name]
        )
    for name in output_counts:
        written_df = plant.spark.read.parquet(
            str(tmp_path / "out" / "data" / f"{name}.parquet")
        )
        assert (
            written_df.dtypes
            == plant.spark.read.parquet(f"{folder}/{name}.parquet").dtypes
        )


def test_empty_feeds_overwrite_previous_output(plant, tmp_path):
    plant.spark.range(1).write.parquet(
        str(tmp_path / "out" / "data" / "erp_route.parquet")
    )
    counts_df = intake.land_master_data(
        plant.spark, plant.folder, str(tmp_path / "out")
    )["row_counts"]
    assert collect_sorted(counts_df.drop("table_name")) == [(0, 0, 0)] * 26


def test_reports_missing_feeds_and_columns(plant, tmp_path, capsys):
    command = ["land-master-data", "-o", str(tmp_path / "out"), "-i"]
    assert cli.main([*command, str(tmp_path)]) == 1
    assert (
        "missing required feeds: feed_erp, feed_names, feed_mes_headers, feed_mes_details"
        in capsys.readouterr().err
    )
    pq.write_table(
        arrow_schema("feed_names").empty_table().drop_columns("spec"),
        f"{plant.folder}/feed_names.parquet",
    )
    assert cli.main([*command, plant.folder]) == 1
    assert "feed_names is missing required columns: spec" in capsys.readouterr().err


def test_shared_operation_lands_once_per_routing_with_matched_tools_sorted_by_item(
    plant,
):
    node_key = {"plnnr": "G", "plnkn": 1}
    operation_key = {**node_key, "plnty": "N"}
    add_raw_rows_twice(
        plant,
        "routing_sequence",
        {**operation_key, "plnal": "01", "loekz": "X", **LIVE},
        {**operation_key, "plnal": "02"},
    )
    add_raw_rows_twice(
        plant,
        "routing_sequence",
        {**operation_key, "plnal": "01", "plnkn": 2, **LIVE},
        {"plnnr": "G", "plnal": "01"},
    )
    add_raw_rows_twice(
        plant,
        "routing_operation",
        {**operation_key, **LIVE},
        {**operation_key, "plnkn": 2, **LIVE},
        {"plnnr": "G"},
    )
    tools = [
        {**node_key, "item": item, "objty": "FH", "objid": objid}
        for item, objid in [(20, 1), (None, 2), (10, 3)]
    ]
    add_raw_rows_twice(plant, "operation_tool", *tools)
    add_raw_rows_twice(
        plant,
        "tool_material",
        *({"objty": "FH", "objid": objid, "matnr": f"T{objid}"} for objid in (1, 2)),
    )
    columns = (
        "plnal",
        "plnkn",
        "tool_position",
        "tool_matnr",
        "loekz",
        "dw_soft_delete_flag",
    )
    assert collect_sorted(plant.ask(landing.land_routing_operations), *columns) == [
        ("01", 1, 1, "T2", "X", 0),
        ("01", 1, 2, "T1", "X", 0),
        ("01", 2, 0, None, None, 0),
        ("02", 1, 1, "T2", None, 1),
        ("02", 1, 2, "T1", None, 1),
    ]


def test_keeps_details_with_deleted_lookups_and_one_row_per_empty_matrix(plant):
    add_raw_rows_twice(
        plant,
        "tpm_header",
        {"matrix_id": "a"},
        {"matrix_id": "empty"},
        {"matrix_name": "no id"},
    )
    detail = {
        "matrix_id": "a",
        "detail_id": "1",
        "spec_id": 1,
        "resource_id": 1,
        "tool_plan_id": 9,
    }
    add_raw_rows_twice(
        plant,
        "tpm_detail",
        detail,
        {"matrix_id": "gone", "detail_id": "2"},
        {"detail_id": "3"},
    )
    add_raw_rows_twice(
        plant, "spec", {"spec_id": 1, "spec": "Production", "hvr_is_deleted": 0}
    )
    add_raw_rows_twice(
        plant, "resource", {"resource_id": 1, "resource": "M1", "hvr_is_deleted": 1}
    )
    landed_df = plant.ask(landing.land_tool_plan_matrix)
    assert collect_sorted(
        landed_df, "matrix_id", "detail_id", "spec", "resource", "tool_plan"
    ) == [
        (None, None, None, None, None),
        ("a", "1", "Production", None, None),
        ("empty", None, None, None, None),
    ]


def test_components_are_sorted_by_item_nulls_first(plant):
    bom_key = {"stlnr": "B", "stlal": "01"}
    add_raw_rows_twice(
        plant,
        "material_bom",
        {"matnr": "700", "werks": "1901", "stlan": "1", **bom_key, **LIVE},
    )
    add_raw_rows_twice(plant, "bom_header", {**bom_key, "stlst": "01", **LIVE})
    items = [(100, "A"), (None, "D"), (20, "B"), (3, "C")]
    add_raw_rows_twice(
        plant,
        "bom_component",
        *({**bom_key, "item": item, "idnrk": name} for item, name in items),
    )
    assert collect_sorted(
        read_landed_table(plant, "material_bom"), "components.item", "components.idnrk"
    ) == [([None, 3, 20, 100], ["D", "C", "B", "A"])]


def test_steps_are_sorted_by_sequence_nulls_first_then_step_id(plant):
    add_raw_rows_twice(
        plant, "workflow_base", {"workflow_base_id": 1, "workflow_name": "700"}
    )
    add_raw_rows_twice(
        plant, "workflow", {"workflow_id": "w", "workflow_base_id": 1, "revision": "A"}
    )
    steps = [(1, 10, "A"), (10, 2, "B"), (9, 2, "C"), (20, None, "D")]
    fields = ("step_id", "step_sequence", "step_name")
    add_raw_rows_twice(
        plant,
        "workflow_step",
        *({"workflow_id": "w", **dict(zip(fields, step))} for step in steps),
    )
    assert collect_sorted(
        read_landed_table(plant, "workflow_revision"),
        "steps.step_sequence",
        "steps.step_name",
    ) == [([None, 2, 2, 10], ["D", "C", "B", "A"])]


def test_raw_tables_are_not_broadcast_even_when_small(plant, tmp_path, monkeypatch):
    messy_plant.populate_plant(plant, seed=1)
    plans, original_save = [], DataFrameWriter.save

    def record_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", record_and_write)
    intake.land_master_data(plant.spark, plant.folder, str(tmp_path / "out"))
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def read_landed_table(plant, table: str):
    intake.land_master_data(plant.spark, plant.folder, str(plant.path.parent / "out"))
    return plant.spark.read.parquet(
        str(plant.path.parent / "out" / "data" / f"{table}.parquet")
    )
