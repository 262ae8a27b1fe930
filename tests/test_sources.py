"""Tests for reading sheets and master tables, and for writing tables."""

import csv
from decimal import Decimal
from types import SimpleNamespace

import pytest

from routeworks import MasterData, read_sheet
from routeworks.operators.requests import normalize_requests
from routeworks.sources import scratch
from routeworks.sources.schemas import MissingColumnsError
from routeworks.sources.sheets import canonicalize_headers
from routeworks.sources.sinks import FORMATS, write_table
from tests.plant import make_production_operation
from tests.results import collect_in_sheet_order, collect_sorted

# Synthetic remarks covering edge cases that commonly break text formats.
REMARKS = [
    'say "hi"',
    '""',
    "a,b",
    "ends with \\",
    '\\"',
    "one\ntwo",
    "one\r\ntwo",
    "cr\ronly",
    " padded\t",
    "# no comment",
    "Ø 日本 😀",
    "x" * 70_000,
    None,
]


def write_csv(path, *rows):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(rows)
    return str(path)


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_cell_values(spark, tmp_path, file_format):
    rows = [(row_id, "007", remark) for row_id, remark in enumerate(REMARKS)] + [
        (99, None, None)
    ]
    sheet_df = spark.createDataFrame(
        rows, "row_id bigint, material string, remark string"
    )
    write_table(sheet_df.repartition(3), str(tmp_path / "sheet"), file_format)
    assert (
        collect_sorted(read_sheet(spark, str(tmp_path / "sheet")), *sheet_df.columns)
        == rows
    )


def test_spreadsheet_export_gets_canonical_columns_and_row_numbers(spark, tmp_path):
    header = [
        " Material ",
        "Sorting/ Lubricant",
        "group",
        "group counter",
        "Owner. (dept)",
    ]
    write_csv(tmp_path / "in" / "b.csv", header, ["3", "", "", "", "c"])
    write_csv(
        tmp_path / "in" / "a.csv",
        header,
        ["001.0", "none", "G", "02", "a"],
        ["2", "YMHI", "G", "00", "b"],
    )
    sheet_df = normalize_requests(read_sheet(spark, str(tmp_path / "in")))
    assert collect_sorted(
        sheet_df,
        "row_id",
        "material",
        "sorting",
        "routing_key",
        "tool",
        "`Owner. (dept)`",
    ) == [
        (2, "1", "", "G/2", "", "a"),
        (3, "2", "YMHI", "", "", "b"),
        (4, "3", "", "", "", "c"),
    ]
    assert collect_in_sheet_order(sheet_df, "matnr")[0] == "0" * 17 + "1"


def test_numeric_workbook_cells_are_read_as_plain_strings(spark, tmp_path):
    rows = [(1, 7000000001.0, 0.95), (2, None, float("nan"))]
    spark.createDataFrame(rows, ["row_id", "Material", "Efficiency"]).write.parquet(
        str(tmp_path / "sheet")
    )
    assert collect_sorted(read_sheet(spark, str(tmp_path / "sheet"))) == [
        (1, "7000000001", "0.95"),
        (2, None, "NaN"),
    ]


def test_preserves_row_ids_and_assigns_missing_ids_after_max(spark, tmp_path):
    path = write_csv(
        tmp_path / "sheet.csv",
        ["material", "Row ID"],
        ["a", None],
        ["b", "7.0"],
        ["c", " "],
        ["d", 3],
    )
    assert collect_sorted(read_sheet(spark, path)) == [
        (3, "d"),
        (7, "b"),
        (8, "a"),
        (9, "c"),
    ]


def test_duplicate_row_id_is_rejected_or_kept_by_first_occurrence(spark, tmp_path):
    path = write_csv(
        tmp_path / "sheet.csv",
        ["row_id", "material"],
        [7, "a"],
        [7, "b"],
        [None, "c"],
        [2, "d"],
    )
    with pytest.raises(ValueError, match="row_id 7 more than once"):
        read_sheet(spark, path)
    assert collect_sorted(
        read_sheet(spark, path, allow_repeats=True),
        "row_id",
        "source_row_id",
        "material",
    ) == [
        (2, 2, "d"),
        (7, 7, "a"),
        (8, 7, "b"),
        (9, None, "c"),
    ]


def test_non_integer_row_id_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="'7a', which is not a whole number"):
        read_sheet(
            spark,
            write_csv(tmp_path / "sheet.csv", ["row_id", "material"], ["7a", "a"]),
        )


def test_extra_csv_fields_fail_read_despite_column_pruning(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        "row_id,Material,Resource,Capacity\n2,700,M1,1,200\n"
    )
    with pytest.raises(Exception, match="MALFORMED"):
        read_sheet(spark, str(tmp_path / "sheet.csv"), verify_ids=False).select(
            "material"
        ).collect()


def test_preferred_alias_takes_precedence_and_headers_stay_unique():
    headers = [
        "Sorting/ Lubricant Capacity",
        "Sorting Capacity",
        "Tool Cavity",
        "Tool",
        "TOOL",
        "",
    ]
    assert canonicalize_headers(headers) == [
        "Sorting/ Lubricant Capacity",
        "sorting_capacity",
        "tool_cavity",
        "tool",
        "TOOL_5",
        "column",
    ]


def test_reads_blank_and_duplicate_headers(spark, tmp_path):
    path = write_csv(
        tmp_path / "sheet.csv", ["Material", "", "Material"], ["1", "x", "2"]
    )
    assert collect_sorted(read_sheet(spark, path)) == [(2, "1", "x", "2")]


def test_missing_columns_are_reported_in_sorted_order(spark, tmp_path):
    path = write_csv(tmp_path / "sheet.csv", ["Tool"], ["T1"])
    with pytest.raises(MissingColumnsError, match="material, resource"):
        read_sheet(spark, path, required=["resource", "tool", "material"])


def test_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    write_csv(tmp_path / "in" / "a.csv", ["Material", "Resource"], ["1", "M1"])
    write_csv(tmp_path / "in" / "b.csv", ["Resource", "Material"], ["M2", "2"])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_sheet(spark, str(tmp_path / "in")).collect()


def test_master_table_with_missing_column_is_rejected(plant, tmp_path):
    plant.master.table("work_center").drop("efficiency").write.parquet(
        str(tmp_path / "work_center.parquet")
    )
    with pytest.raises(MissingColumnsError, match="work_center .* efficiency"):
        MasterData.from_folder(plant.spark, str(tmp_path)).table("work_center")


def test_catalog_tables_are_cast_to_declared_schema(plant):
    plant.routing("1", "M1", make_production_operation(bmsch=12.5))
    decimal_df = plant.master.table("routing_operation").selectExpr(
        "* EXCEPT (bmsch)", "bmsch::decimal(13, 3) AS BMSCH"
    )
    decimal_df.createOrReplaceGlobalTempView("routing_operation")
    assert decimal_df.first().BMSCH == Decimal("12.5")
    conformed_df = MasterData.from_catalog(plant.spark, "global_temp").table(
        "routing_operation"
    )
    assert conformed_df.dtypes == plant.master.table("routing_operation").dtypes
    assert conformed_df.first().bmsch == 12.5


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)
