"""Change planning tests with manually computed expected results."""

import pytest

from routeworks.operators.changes.steps import Selection
from routeworks.plans import changes as jobs
from routeworks.queries import changes, requests
from tests.plant import make_final_operation, make_operation, make_production_operation
from tests.results import collect_in_sheet_order, collect_sorted

MOULDING = {"dept": "MD", "tool": "T1", "tool_cavity": "8", "capacity": "900"}
SORTING = {"sorting": "YMHI-1", "sorting_capacity": "5000"}


def test_invalid_request_reports_first_error_and_nulls_other_fields(plant):
    error_cases = {
        "Action 'Move' unknown (use Add, Delete, Assign Components)": {
            "action": " Move",
            "dept": "QA",
        },
        "Dept '' unknown (use MD, AS, PLT, STP)": {"dept": None, "material": None},
        "Material or Resource missing": {"material": "000", "capacity": None},
        "Sorting/ Lubricant Capacity missing": {
            "sorting": "YMHI",
            "sorting_capacity": "5,000",
            "capacity": None,
        },
        "Capacity missing": {"capacity": "NaN", "alt_bom": "x"},
        "Alt Bom 'B0' is not a number or ALL BOM": {
            "action": "Assign Components",
            "capacity": None,
            "alt_bom": "B0",
        },
    }
    for fields in error_cases.values():
        plant.request(**fields)
    actual = [row[1:] for row in collect_sorted(plant.ask(requests.validate_requests))]
    assert actual == [(error, *[None] * 9) for error in error_cases]


def test_valid_request_keeps_only_fields_relevant_to_its_action(plant):
    plant.request(
        action="create",
        dept="md",
        material=" 0700.0",
        tool="none",
        tool_cavity="8.9",
        alt_bom="b02",
    )
    plant.request(tool="T1", tool_cavity="0.9", capacity=" 1e3", **SORTING)
    plant.request(action="DELETE", sorting="YMHI", alt_bom="x", tool_cavity="8")
    plant.request(action="assign components", sorting="YMHI", alt_bom="all bom")
    assert collect_sorted(plant.ask(requests.validate_requests)) == [
        (1, None, "Add", "MD", "700", "M1", "", "", "2", 1000, 8),
        (2, None, "Add", "AS", "700", "M1", "T1", "YMHI-1", "1", 1000, None),
        (3, None, "Delete", "AS", "700", "M1", "", "", None, None, None),
        (
            4,
            None,
            "Assign Components",
            "AS",
            "700",
            "M1",
            "",
            "YMHI",
            "ALL BOM",
            None,
            None,
        ),
    ]


def test_assigns_layouts_and_flags_missing_fields_and_long_descriptions(plant):
    plant.request(tool="T1")
    plant.request(dept="PLT")
    plant.request(**MOULDING, **SORTING)
    plant.request(dept="STP", resource="M" * 40, **SORTING)
    plant.request(dept="MD", tool="T1", tool_cavity="0")
    plant.request(resource="M" * 34)
    plant.request(resource="M" * 35)
    plant.request(action="Delete")
    assert collect_in_sheet_order(
        plant.ask(changes.assign_layouts), "layout", "description", "problem"
    ) == [
        ("AS", "M1 - 700", None),
        ("PLT", "M1 - 700", None),
        ("MD_SORTING", "M1 - T1 - YMHI-1", None),
        ("STP", "M" * 40 + " - 700", "missing Tool, Tool Cavity for layout STP"),
        ("MD", "M1 - 700 - T1", "missing Tool Cavity for layout MD"),
        ("AS", "M" * 34 + " - 700", None),
        (
            "AS",
            "M" * 35 + " - 700",
            f"Routing description longer than 40: '{'M' * 35} - 700'",
        ),
    ]


def test_reports_all_reasons_for_missing_copy_source(plant):
    plant.routing("1", "inactive", make_production_operation(), statu="1")
    plant.request(**MOULDING, **SORTING)
    plant.request(resource="Trial-2")
    plant.request(copy_from_group="G", copy_from_gc="02")
    plant.request(copy_from_group="G", copy_from_gc="1")
    assert collect_in_sheet_order(plant.ask(changes.select_copy_source), "problem") == [
        "no normal (not TRIAL) routing of this material to copy from with a YMHI sorting step (status 4, not flagged)",
        "no trial routing of this material to copy from without a YMHI sorting step (status 4, not flagged)",
        "COPY_FROM G/2 not found",
        "COPY_FROM G/1 must be a normal (not TRIAL) routing, status 4, not flagged",
    ]


def test_reports_all_six_warning_types(plant):
    plant.routing("1", "only sorts", make_operation("0030", "YMHI"))
    plant.routing(
        "1",
        "sound",
        make_production_operation("M2"),
        make_final_operation(),
        group="H",
        material="701",
    )
    plant.status("E3", material="702")
    plant.bom("1")
    plant.bom("3")
    plant.request(alt_bom="2", **SORTING)
    plant.request(material="701", resource="M2")
    plant.request(material="701", alt_bom="ALL BOM")
    plant.request(material="702")
    assert collect_sorted(plant.ask(changes.plan_warnings)) == [
        (
            1,
            1,
            "copy source G/1: name and operations disagree about YMHI ('only sorts'); the operations were used",
        ),
        (1, 2, "copy source G/1 has no production operation 0020"),
        (1, 3, "copy source G/1 has a YMHI sorting operation, layout AS expects none"),
        (1, 4, "copy source G/1 has no final step (PP94)"),
        (1, 5, "layout AS not verified on ERP yet"),
        (1, 6, "alt BOM 2 is not an active alt BOM ([1, 3])"),
        (2, 6, "alt BOM 1 is not an active alt BOM (none)"),
        (3, 5, "layout AS not verified on ERP yet"),
    ]


def test_reports_all_component_allocation_skip_reasons(plant):
    plant.routing(
        "1", "active", make_production_operation("M1"), make_final_operation()
    )
    plant.routing("2", "flagged", make_production_operation("M2"), delkz="X")
    plant.routing(
        "1", "without a BOM", make_production_operation("M1"), group="H", material="701"
    )
    plant.status("E3", material="702")
    plant.bom("1")
    plant.bom("3")
    assign_action = {"action": "Assign Components"}
    cases = [
        ({"alt_bom": "ALL BOM", **assign_action}, ("G/1", None, "B1, B3")),
        ({"resource": "M2", "alt_bom": "3"}, ("G/2", None, "B3")),
        ({"resource": "M3"}, (None, None, "B1")),
        (
            {"material": "702"},
            (None, "material status E3 (not active in this plant)", ""),
        ),
        ({"resource": "M3", **assign_action}, (None, "routing not found", "")),
        ({"resource": "M2", **assign_action}, (None, "routing inactive G/2", "")),
        (
            {"resource": "M3", "dept": "STP"},
            (None, "no routing to allocate components to", ""),
        ),
        ({"material": "701", "alt_bom": "ALL BOM"}, ("H/1", "no active alt BOM", "")),
        ({"material": "701"}, ("H/1", "alt BOM 1 not active (active: none)", "")),
        ({"alt_bom": "2"}, ("G/1", "alt BOM 2 not active (active: 1, 3)", "")),
    ]
    for fields, _ in cases:
        plant.request(**fields)
    plant.request(dept="PLT")
    plant.request(assign_components="No")
    actual = collect_in_sheet_order(
        plant.ask(changes.component_alt_boms), "target_key", "skip_reason", "alt_boms"
    )
    assert actual == [expected for _, expected in cases]


def test_alt_bom_integer_overflow_does_not_default_to_one(plant):
    oversized_alt_bom = "9" * 20
    plant.routing(
        "1", "source", make_production_operation("M2"), make_final_operation()
    )
    plant.request(alt_bom=oversized_alt_bom)
    plant.request(alt_bom="ALL BOM")
    plant.request(alt_bom="2")
    assert collect_in_sheet_order(plant.ask(changes.routing_creations), "alt_bom") == [
        None,
        1,
        2,
    ]
    assert collect_in_sheet_order(
        plant.ask(changes.missing_versions), "new_alt_boms"
    ) == [f"B{oversized_alt_bom}", "", "B2"]
    assert collect_in_sheet_order(
        plant.ask(changes.version_inserts), "version_text", "verid", "error"
    ) == [
        (f"M1 - 700 B{oversized_alt_bom}", None, "alt BOM number too large"),
        ("M1 - 700 B2", "0001", None),
    ]


def test_detects_all_three_request_conflict_types(plant):
    plant.routing("1", "M1", make_production_operation(), make_final_operation())
    for fields in [{"resource": "M2"}] * 3 + [{}] + [{"action": "Delete"}] * 2:
        plant.request(**fields)
    assert collect_sorted(
        plant.ask(changes.request_collisions), "kind", "row_id", "others", "first_other"
    ) == [
        ("Same new routing", 1, 2, 2),
        ("Same new routing", 2, 2, 1),
        ("Same new routing", 3, 2, 1),
        *[("Source inactivated", row_id, 2, 5) for row_id in (1, 2, 3)],
        ("Target inactivated", 4, 2, 5),
    ]


def test_multiple_active_matches_are_reported_as_ambiguous(plant):
    plant.routing("12", "TRIAL - T1", make_production_operation())
    plant.routing("13", "T1", make_production_operation())
    plant.routing("14", "T1", make_production_operation(), delkz="X")
    plant.routing("18", "M1 - T1", make_production_operation("M2"))
    plant.routing("19", "T2", make_production_operation())
    plant.request(tool="T1")
    plant.request(action="Delete", sorting="YMHI")
    plant.request(resource="other", routing_group="G", group_counter="14")
    assert collect_in_sheet_order(
        plant.ask(changes.match_routings), "match_count", "best_key", "problem"
    ) == [
        (2, "G/13", None),
        (3, "G/19", "2 routings match (G/19, G/13), fill group / group counter"),
        (1, "G/14", None),
    ]


def test_copy_source_is_filtered_by_routing_type_and_ranked_by_fit_then_resource(plant):
    plant.routing("11", "old", make_production_operation("M7"), make_final_operation())
    plant.routing(
        "12",
        "sorted here",
        make_production_operation(),
        make_operation("0030", "YMHI-1"),
        make_final_operation(),
    )
    plant.routing(
        "13",
        "sorted elsewhere",
        make_production_operation(),
        make_operation("0030", "YMHI"),
        make_final_operation(),
    )
    plant.routing("15", "plain", make_production_operation(), make_final_operation())
    plant.routing("16", "TRIAL", make_production_operation(), make_final_operation())
    plant.routing("17", "no final step", make_production_operation("M8"))
    plant.request(**MOULDING, **SORTING)
    plant.request(resource="M8")
    plant.request(resource="M7")
    plant.request(resource="Trial-2")
    plant.request(copy_from_group="G", copy_from_gc="17")
    plant.request(copy_from_group="G", copy_from_gc="13")
    assert collect_in_sheet_order(
        plant.ask(changes.select_copy_source), "source_key", "fits", "problem"
    ) == [
        ("G/12", True, None),
        ("G/15", True, None),
        ("G/11", True, None),
        ("G/16", True, None),
        ("G/17", False, None),
        (None, None, "COPY_FROM G/13 must be a routing without a YMHI sorting step"),
    ]


def test_moulding_with_sorting_fills_four_slots(plant):
    plant.routing(
        "1",
        "old",
        make_production_operation(),
        make_operation("0030", "YMHI"),
        make_final_operation(),
    )
    plant.request(**MOULDING, **SORTING, efficiency="0.9")
    columns = (
        "slot",
        "work_center",
        "base_qty",
        "cavity",
        "efficiency",
        "setup",
        "op_text",
    )
    assert collect_sorted(plant.ask(changes.operation_changes), *columns) == [
        (2, "M1", 900, 8, 0.9, 1, "Machine M1"),
        (3, "T1", 900, 8, 0.9, None, None),
        (4, "YMHI-1", 5000, None, None, None, None),
        (5, None, 7200, None, None, None, None),
    ]


def test_version_numbers_increment_across_requests_up_to_limit(plant):
    for material, existing_versions in {
        "700": ["0001", "0005", "5001"],
        "701": ["4998"],
    }.items():
        plant.routing(
            "1",
            f"M1 - {material} - " + "x" * 28,
            make_production_operation(),
            group=f"G{material}",
            material=material,
        )
        for alt_bom in "123":
            plant.bom(alt_bom, material=material)
        for verid in existing_versions:
            plant.version(verid, "1", "1", plnnr=f"G{material}", material=material)
        plant.request(material=material, alt_bom="ALL BOM")
        plant.request(material=material, resource="M2")
    inserts_df = plant.ask(changes.version_inserts)
    assert collect_in_sheet_order(inserts_df, "alt_bom", "verid", "error") == [
        (2, "0006", None),
        (3, "0007", None),
        (1, "0008", None),
        (2, "4999", None),
        (3, "5000", None),
        (1, None, "no free version number"),
    ]
    assert (
        collect_in_sheet_order(inserts_df, "version_text")[0]
        == "M1 - " + "x" * 28 + " B2"
    )


@pytest.fixture
def busy_plant(plant):
    """A plant with four requests: an Add for a new routing, an Add for an existing one, a Delete and an unknown action."""
    plant.routing(
        "1", "M1 - 700", make_production_operation("M1"), make_final_operation()
    )
    plant.routing(
        "2", "M2 - 700", make_production_operation("M2"), make_final_operation()
    )
    plant.routing("7", "gone", dw_soft_delete_flag=1)
    plant.bom("1")
    plant.version("0001", "1", "1")
    plant.version("0002", "2", "1")
    plant.request(resource="M3")
    plant.request(resource="M1")
    plant.request(resource="M2", action="Delete")
    plant.request(action="Move")
    return plant


def test_plan_has_one_row_per_request(busy_plant):
    report = jobs.plan_changes(busy_plant.sheet, busy_plant.master)
    assert collect_in_sheet_order(
        report["plan"],
        "copy_from",
        "target_routing",
        "skips",
        "existing_versions",
        "errors",
    ) == [
        ("G/2", "", "", "", ""),
        (
            "",
            "G/1",
            "CreateRouting: routing already exists G/1; CreateProductionVersion: versions exist: 0001 (B1)",
            "0001 (B1)",
            "",
        ),
        ("", "G/2", "", "0002 (B1)", ""),
        (
            "",
            "",
            "",
            "",
            "input: Action 'Move' unknown (use Add, Delete, Assign Components)",
        ),
    ]
    assert collect_in_sheet_order(report["sheet"], "result_input")[3].startswith(
        "Failed: Action 'Move'"
    )
    assert collect_sorted(report["steps"], "run_order", "row_id")[:3] == [
        (1, 3),
        (2, 1),
        (3, 2),
    ]
    assert collect_sorted(report["collisions"]) == [(1, "Source inactivated", 1, 3)]


def test_store_routing_changes_is_idempotent(busy_plant, tmp_path):
    path = str(tmp_path / "stored")
    first_run_df, second_run_df = (
        jobs.store_routing_changes(busy_plant.sheet, busy_plant.master, path)
        for _ in range(2)
    )
    assert collect_sorted(first_run_df, "group_counter", "status", "change") == [
        ("1", "4", "Unchanged"),
        ("2", "1", "Inactivated"),
        ("8", "4", "Created"),
    ]
    assert collect_sorted(second_run_df) == collect_sorted(first_run_df)


def test_store_version_changes_is_idempotent_with_reused_version_number(
    busy_plant, tmp_path
):
    busy_plant.request(resource="M4")
    path = str(tmp_path / "stored")
    first_run_df, second_run_df = (
        jobs.store_version_changes(busy_plant.sheet, busy_plant.master, path)
        for _ in range(2)
    )
    assert collect_sorted(first_run_df, "verid", "row_id") == [
        ("0001", None),
        ("0002", 1),
        ("0003", 5),
    ]
    assert collect_sorted(second_run_df) == collect_sorted(first_run_df)


@pytest.mark.parametrize(
    "wrong", [{"action": "Move"}, {"phases": ("painting",)}, {"phases": ()}]
)
def test_selection_rejects_invalid_arguments(wrong):
    with pytest.raises(ValueError):
        Selection(**wrong)
