"""Tests for the request checks, using hand-computed expected results."""

import re

import pytest

from routeworks import MasterData
from routeworks.operators.checks.routings import (
    check_routing_condition,
    prepare_condition_requests,
)
from routeworks.operators.erp.routings import routing_resources
from routeworks.operators.erp.search import join_on_description
from routeworks.queries import checks, sql
from tests.plant import make_final_operation, make_operation, make_production_operation
from tests.results import collect_in_sheet_order, get_physical_plan, collect_sorted


def test_routing_condition_returns_skip_code_and_best_match(plant):
    plant.routing("2", "M1 - 700 - T1", make_production_operation("M1"))
    plant.routing("15", "M2 - 700", make_production_operation("M2"), delkz="X")
    plant.routing("9", "M3 - 700", make_production_operation("M3"))
    plant.routing("10", "M3 - 700", make_production_operation("M3"))
    plant.routing("13", "M3 - 700", make_production_operation("M3"), delkz="X")
    plant.request(material=" 000700.0", tool="T1")
    plant.request(tool="T2")
    plant.request(tool="T.")
    plant.request(resource="m1")
    plant.request(material="999")
    plant.request(material=None)
    plant.request(resource="M2")
    plant.request(resource="M3")
    assert collect_in_sheet_order(
        plant.ask(checks.check_routing_condition), "skip", "group_counter"
    ) == [
        (1, "2"),
        *[(0, "")] * 3,
        *[(2, "")] * 2,
        (3, "15"),
        (1, "10"),
    ]


def test_routing_condition_uses_configured_plant(plant):
    plant.routing("1", "M1", make_production_operation(), werks="3615")
    plant.request()
    other_plant_master = MasterData.from_folder(plant.spark, plant.folder, plant="3615")
    assert collect_in_sheet_order(
        check_routing_condition(plant.sheet, plant.master), "skip"
    ) == [2]
    assert collect_in_sheet_order(
        check_routing_condition(plant.sheet, other_plant_master), "skip"
    ) == [1]


def test_alt_bom_count_is_distinct_and_zero_for_blank_material(plant):
    for material, alternative, bom_number in [
        ("700", "1", "A"),
        ("700", "1", "B"),
        ("700", "3", "A"),
        ("0", "1", "A"),
    ]:
        plant.bom(alternative, material=material, stlnr=bom_number)
    plant.bom("4", stlst="02")
    for material in ("700", "999", ""):
        plant.request(material=material)
    assert collect_in_sheet_order(
        plant.ask(checks.check_alt_bom_count), "alt_bom_count"
    ) == [2, 0, 0]


def test_capacity_audit(plant):
    plant.status()
    plant.routing(
        "1",
        "plain",
        make_production_operation("M1"),
        make_final_operation("0030", bmsch=8000.0),
    )
    sorting_operation = make_operation("0030", "YMHI-1", bmsch=1e5)
    plant.routing(
        "2",
        "sorted",
        make_production_operation("M2", bmsch=923.0),
        sorting_operation,
        make_final_operation(bmsch=7384.0),
    )
    plant.routing(
        "3",
        "trial",
        make_production_operation("M3"),
        make_final_operation(steus="ZP04"),
    )
    plant.routing("4", "open ended", make_production_operation("M4"))
    plant.request(tool_cavity="8")
    plant.request(
        resource="M2", capacity="923", tool_cavity="8", sorting_capacity="100000"
    )
    plant.request(resource="M2", capacity="923.002", sorting_capacity="90000")
    plant.request(resource="M3", sorting_capacity="5")
    plant.request(resource="M4", capacity="1,000")
    plant.request(resource="M5")
    assert collect_in_sheet_order(
        plant.ask(checks.audit_capacity), "check_0020", "check_sorting", "check_final"
    ) == [
        ("Match", "", "Match"),
        ("Match", "Match", "Match"),
        ("Mismatch", "Mismatch", "Missing capacity"),
        (
            "Match",
            "Sorting capacity given, no YMHI operation",
            "No final step PP94 (ZP04 = trial routing)",
        ),
        ("Missing capacity", "", "No final step PP94"),
        ("No routing found",) * 3,
    ]


def test_reports_standard_value_cavity_and_factor_mismatches(plant):
    plant.status()
    plant.routing(
        "1",
        "off",
        make_production_operation(
            vgw01=0.0, vge02=" ", vge03="min", umrez=8.0, usr04=0.99, usr05=0.9
        ),
    )
    plant.request(tool_cavity="16", efficiency="0.80")
    result = plant.ask(checks.check_operation_values).first()
    assert result.std_value_check == "Setup 0.000; Machine unit blank; Labor unit MIN"
    assert result.check_header == "Header 8, Tool Cavity 16"
    assert (result.eff_check, result.util_check) == ("Mismatch", "No Excel utilization")


def test_audit_selects_explicit_routing_or_lexicographically_lowest_counter(plant):
    plant.status()
    plant.routing("9", "M1 - T1", make_production_operation())
    plant.routing("10", "M1 - T1", make_production_operation())
    plant.request(tool="T1")
    plant.request(resource="other", routing_group="G", group_counter="09")
    plant.request(routing_group="G", group_counter="11")
    assert collect_in_sheet_order(
        plant.ask(checks.audit_routing_match), "match_method", "group_counter"
    ) == [
        ("Resource+Tool", "10"),
        ("Group+Counter", "9"),
        ("Group+Counter", ""),
    ]


def test_finds_work_centers_by_tool(plant):
    plant.routing("1", "M2 - T(1", make_production_operation("M2", umrez=8.9))
    plant.routing(
        "2",
        "M1 - T(1",
        make_production_operation("M1", umrez=None),
        make_production_operation("T(1"),
    )
    plant.routing("3", "M3 - T2", make_production_operation("M3", umrez=4.0))
    for tool in ("T(1", "T2", "T3"):
        plant.request(tool=tool)
    assert collect_in_sheet_order(
        plant.ask(checks.find_work_centers_by_tool),
        "work_centers",
        "cavities",
        "match_status",
    ) == [
        ("M1, M2", ", 8", "Multiple (2)"),
        ("M3", "4", "Found"),
        ("", "", "No routing found"),
    ]


def test_delete_status_returns_one_row_per_matching_routing_and_material_status(plant):
    plant.status()
    plant.status()
    plant.status("E3 ", dw_soft_delete_flag=1)
    plant.routing(
        "1", "deleted, but linked", make_production_operation(loekz="X"), loekz="X"
    )
    plant.routing("2", "flagged", make_production_operation(), delkz="X")
    plant.routing("3", "unlinked", make_production_operation(), link_loekz="X")
    plant.routing("4", "only prepares there", make_operation("0010", "M1"))
    plant.routing(
        "1",
        "no status at the plant",
        make_production_operation(),
        group="H",
        material="701",
    )
    for overrides in ({}, {"resource": "m1"}, {"material": "701"}):
        plant.request(**overrides)
    assert collect_sorted(plant.ask(checks.check_delete_status)) == [
        (1, "G", "1", False, ""),
        (1, "G", "1", False, "E3"),
        (1, "G", "2", True, ""),
        (1, "G", "2", True, "E3"),
        (2, None, None, False, ""),
        (3, None, None, False, ""),
    ]


def test_tool_plan_check_includes_deleted_plans_and_excludes_plans_without_details(
    plant,
):
    plant.detail("M1", "T1", matrix_name=" 700", matrix_is_deleted=1, hvr_is_deleted=1)
    plant.detail("M2", "T1")
    plant.detail(None, None, material="701", detail_id=None)
    plant.detail("M1", "T1", material="")
    for material in ("0700.0", "701", "999", None):
        plant.request(material=material)
    assert collect_in_sheet_order(
        plant.ask(checks.check_tool_plan_exists), "material", "tpm_exist"
    ) == [
        ("700", "Found"),
        ("701", "Not Found"),
        ("999", "Not Found"),
        ("", "Not Found"),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_description_search_uses_skew_join_for_material_with_many_same_prefix_tools(
    plant,
):
    for counter in range(40):
        plant.routing(
            str(counter),
            f"M1 - TOOLING-{100 * counter:06d}",
            make_production_operation(),
        )
    for i in range(4000):
        plant.request(tool=f"TOOLING-{i:06d}")
        plant.request(material=str(1000 + i % 50))
    requests_df = prepare_condition_requests(plant.sheet.repartition(8))
    routings_df = routing_resources(plant.master).withColumnRenamed(
        "work_center", "resource"
    )
    matches_df = join_on_description(
        requests_df, routings_df, ["material", "resource"], ["tool"]
    ).select("tool", "group_counter")
    assert sorted(matches_df.collect()) == [
        (f"TOOLING-{100 * counter:06d}", str(counter)) for counter in range(40)
    ]
    assert re.search(
        r"Join\(skew=true\).*Contains\(description", get_physical_plan(matches_df)
    )
