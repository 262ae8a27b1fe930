"""Tests for each check job's output columns and summary counts on a small request sheet."""

import pytest

from routeworks import cli
from tests.plant import PlantBuilder, make_final_operation, make_production_operation
from tests.results import collect_sorted

SHEET = """\
Material,Resource,Tool,Capacity,Tool Cavity,Efficiency,Alt Bom,group,group counter,Owner
700.0,M1,T1,1000,8,0.9,1,G,01,a
700,M2,T2,999,8,0.5,2,G,2,b
700,M3,,1000,,,,,,c
999,M1,T1,1000,,,,,,d
"""
NO_ROUTING_MESSAGE = "No routing found"
BLANK_KEY_MESSAGE = "No routing (group / group counter blank)"
CONDITIONS = {
    "skip 1: Routing already exists": 2,
    "skip 2: Material not at plant": 1,
    "skip 3: Inactive": 1,
}
WITHOUT_BOM = {"rows without an active alt BOM": 1}

# Job name -> (output columns, expected rows prefixed with `Owner`, summary counts).
EXPECTED = {
    "check-routing-condition": (
        ["skip", "group_counter", "description"],
        [
            ("a", 1, "1", "M1 - T1"),
            ("b", 1, "2", "M2 - T1 T2"),
            ("c", 3, "3", "M3"),
            ("d", 2, "", ""),
        ],
        CONDITIONS,
    ),
    "check-alt-bom-count": (
        ["material", "alt_bom_count"],
        [("a", "700.0", 2), ("b", "700", 2), ("c", "700", 2), ("d", "999", 0)],
        WITHOUT_BOM,
    ),
    "preflight-requests": (
        ["skip", "alt_bom_count"],
        [("a", 1, 2), ("b", 1, 2), ("c", 3, 2), ("d", 2, 0)],
        CONDITIONS | WITHOUT_BOM,
    ),
    "check-delete-status": (
        ["group_counter", "is_deleted", "material_status"],
        [
            ("a", "1", False, "S1"),
            ("b", "2", False, "S1"),
            ("c", "3", True, "S1"),
            ("d", None, False, ""),
        ],
        {"active": 2, "flagged": 1, "not found": 1},
    ),
    "check-operation-values": (
        [
            "group_counter",
            "found_counter",
            "check_0020",
            "check_final",
            "std_value_check",
            "check_header",
            "eff_check",
        ],
        [
            ("a", "01", "1", *["Match"] * 5),
            (
                "b",
                "2",
                "2",
                "Mismatch",
                "No final step PP94",
                "Setup 0.000",
                "Header 4, Tool Cavity 8",
                "Mismatch",
            ),
            ("c", None, "", *[NO_ROUTING_MESSAGE] * 5),
            ("d", None, "", *[NO_ROUTING_MESSAGE] * 5),
        ],
        {
            "capacity all match": 1,
            "capacity mismatch": 1,
            "no routing found": 2,
            "routing without final step": 1,
            "standard values off": 1,
            "header quantity not the cavity": 1,
            "efficiency or utilization mismatch": 1,
        },
    ),
    "find-work-centers-by-tool": (
        ["resource", "tool_cavity", "match_status"],
        [
            ("a", "M1, M2", "8, 4", "Multiple (2)"),
            ("b", "M2", "4", "Found"),
            ("c", "M1, M2", "8, 4", "Multiple (2)"),
            ("d", "", "", NO_ROUTING_MESSAGE),
        ],
        {"Found": 1, "Multiple": 2, NO_ROUTING_MESSAGE: 1},
    ),
    "check-tool-plan-exists": (
        ["tpm_exist"],
        [("a", "Found"), ("b", "Found"), ("c", "Found"), ("d", "Not Found")],
        {"Found": 3, "Not Found": 1},
    ),
    "check-version-count": (
        ["version_count"],
        [("a", 3), ("b", 3), ("c", 3), ("d", 0)],
        {"materials with versions": 1, "materials without versions": 1},
    ),
    "lookup-versions-by-group": (
        ["verid", "version_text"],
        [
            ("a", "0001", "one"),
            ("a", "0002", "two"),
            ("b", "0003", "three"),
            ("c", None, None),
            ("d", None, None),
        ],
        {"matched": 2, "not found": 2},
    ),
    "lookup-versions-by-attributes": (
        ["versions", "version_texts", "match_count"],
        [
            ("a", "0001, 0002", "one | two", 2),
            ("b", "0003", "three", 1),
            ("c", None, None, 0),
            ("d", None, None, 0),
        ],
        {"unique": 1, "multiple": 1, "not found": 2},
    ),
    "lookup-versions-fallback": (
        ["versions", "match_method"],
        [
            ("a", "0001, 0002", "group"),
            ("b", "0003", "group"),
            ("c", None, "not found"),
            ("d", None, "not found"),
        ],
        {"group": 2, "not found": 2},
    ),
    "check-version-exists": (
        ["pv_check", "pv_found"],
        [
            ("a", "Exists", "0001 (B1)"),
            ("b", "Missing", ""),
            ("c", BLANK_KEY_MESSAGE, ""),
            ("d", BLANK_KEY_MESSAGE, ""),
        ],
        {"Exists": 1, "Missing": 1, BLANK_KEY_MESSAGE: 2},
    ),
}


@pytest.fixture(scope="module")
def run_job(spark, tmp_path_factory):
    """Provide a function that runs a job on the sheet and returns its summary counts and a named output table."""
    folder = tmp_path_factory.mktemp("checks")
    (folder / "sheet.csv").write_text(SHEET)
    plant = PlantBuilder(spark, folder / "data")
    plant.status("S1")
    plant.routing(
        "1",
        "M1 - T1",
        make_production_operation(umrez=8.0, usr04=0.9, tools=[{"matnr": "T1"}]),
        make_final_operation(bmsch=8000.0),
    )
    plant.routing(
        "2",
        "M2 - T1 T2",
        make_production_operation(
            "M2", umrez=4.0, usr04=0.9, vgw01=0.0, tools=[{"matnr": "T2"}]
        ),
    )
    plant.routing("3", "M3", make_production_operation("M3"), delkz="X")
    plant.bom("1")
    plant.bom("2")
    plant.version("0001", "1", "1", text1="one")
    plant.version("0002", "1", "2", text1="two")
    plant.version("0003", "2", "1", text1="three")
    plant.detail("M1", "T1")

    def run(job: str, table: str):
        args = [
            job,
            "-i",
            str(folder / "sheet.csv"),
            "--data",
            plant.folder,
            "-o",
            str(folder / job),
        ]
        return cli.run(spark, cli.build_parser().parse_args(args)), spark.read.parquet(
            str(folder / job / table)
        )

    return run


@pytest.mark.parametrize("job", EXPECTED)
def test_job_produces_expected_sheet_and_counts(run_job, job):
    columns, expected_rows, expected_counts = EXPECTED[job]
    summary, sheet_df = run_job(job, "sheet")
    assert collect_sorted(sheet_df, "Owner", *columns) == expected_rows
    assert summary == expected_counts


def test_expanded_sheet_has_one_row_per_work_center_and_keeps_unmatched_requests(
    run_job,
):
    _, expanded_df = run_job("find-work-centers-by-tool", "expanded")
    assert collect_sorted(
        expanded_df, "Owner", "resource", "tool_cavity", "match_status"
    ) == [
        ("a", "M1", "8", "Found"),
        ("a", "M2", "4", "Found"),
        ("b", "M2", "4", "Found"),
        ("c", "M1", "8", "Found"),
        ("c", "M2", "4", "Found"),
        ("d", "", "", NO_ROUTING_MESSAGE),
    ]


def test_summary_counts_requests_by_check_and_verdict(run_job):
    counts_by_check = {}
    for check_name, verdict, request_count in run_job("check-summary", "verdicts")[
        1
    ].collect():
        counts_by_check.setdefault(check_name, {})[verdict] = request_count
    assert counts_by_check == {
        "routing_condition": {
            "Routing already exists": 2,
            "Inactive": 1,
            "Material not at plant": 1,
        },
        "work_centers": {"Found": 1, "Multiple": 2, NO_ROUTING_MESSAGE: 1},
        "tool_plan": {"Found": 3, "Not Found": 1},
        "version_lookup": {"group": 2, "not found": 2},
        "version_exists": {"Exists": 1, "Missing": 1, BLANK_KEY_MESSAGE: 2},
        "check_0020": {"Match": 1, "Mismatch": 1, NO_ROUTING_MESSAGE: 2},
        "check_sorting": {"": 2, NO_ROUTING_MESSAGE: 2},
        "check_final": {"Match": 1, "No final step PP94": 1, NO_ROUTING_MESSAGE: 2},
        "eff_check": {"Match": 1, "Mismatch": 1, NO_ROUTING_MESSAGE: 2},
        "util_check": {NO_ROUTING_MESSAGE: 4},
        "std_value_check": {"Match": 1, "Problem": 1, NO_ROUTING_MESSAGE: 2},
        "check_header": {"Match": 1, "Problem": 1, NO_ROUTING_MESSAGE: 2},
    }
