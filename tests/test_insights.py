"""Tests for plant-wide analytics, using hand-computed expected results."""

from routeworks.queries import insights
from tests.plant import make_operation, make_production_operation
from tests.results import collect_in_sheet_order, collect_sorted


def make_tools(*names: str, loekz: str = " ") -> list[dict]:
    return [{"matnr": name, "loekz": loekz} for name in names]


def test_version_coverage_joins_released_routings_to_existing_bom_alternatives(plant):
    plant.routing("1", "released")
    plant.routing("2", "released too")
    plant.routing("3", "flagged", delkz="X")
    plant.routing("4", "Trial run")
    plant.routing("5", "inactive", statu="1")
    plant.routing("1", "without a BOM", material="701", group="H")
    plant.bom("1")
    plant.bom("3")
    plant.version("0002", "1", "1", mksp="1")
    plant.version("0001", "1", "1")
    plant.version("0003", "1", "3", mksp="1")
    plant.version("0004", "2", "2")
    assert collect_sorted(plant.ask(insights.version_coverage)) == [
        ("700", "G", "1", 1, "0001, 0002", "Exists"),
        ("700", "G", "1", 3, "0003", "Locked"),
        ("700", "G", "2", 1, "", "Missing"),
        ("700", "G", "2", 3, "", "Missing"),
    ]


def test_orphan_versions_reference_missing_or_flagged_routing_or_inactive_bom(plant):
    plant.routing("1", "active")
    plant.routing("2", "flagged", delkz="X")
    plant.routing("3", "of another material", material="701")
    plant.bom("1")
    plant.bom("2", stlst="02")
    for verid, counter, alternative in [
        ("0001", "1", "1"),
        ("0002", "1", "2"),
        ("0003", "2", "1"),
        ("0004", "3", "1"),
    ]:
        plant.version(verid, counter, alternative)
    assert collect_sorted(
        plant.ask(insights.orphan_versions), "verid", "routing_state", "bom_active"
    ) == [
        ("0002", "Active", False),
        ("0003", "Flagged", True),
        ("0004", "Missing", True),
    ]


def test_erp_mes_reconciliation_covers_all_six_statuses(plant):
    for counter in "1234":
        plant.routing(counter, "active")
    plant.routing("1", "the same name in another group", group="H")
    for counter in "56":
        plant.routing(counter, "flagged", delkz="X")
    for route_name in ("700", "700-3", "700-5"):
        plant.workflow(route_name)
    plant.workflow("700-4", current=False)
    for route_name in ("700", "700", "700-2", "700-9"):
        plant.detail("M1", "T1", route_name=route_name)
    assert collect_sorted(plant.ask(insights.erp_mes_reconciliation)) == [
        ("700", 2, 0, True, 1, "Aligned"),
        ("700-2", 1, 0, False, 1, "No workflow"),
        ("700-3", 1, 0, True, 0, "No tool plan"),
        ("700-4", 1, 0, False, 0, "Not in MES"),
        ("700-5", 0, 1, True, 0, "Stale in MES"),
        ("700-6", 0, 1, False, 0, "Retired"),
        ("700-9", 0, 0, False, 1, "Stale in MES"),
    ]


def test_cycle_time_drift_allows_tolerance_of_one_around_routing_range(plant):
    plant.routing(
        "2",
        "lowest group",
        make_production_operation(bmsch=100.0, umrez=8.0, usr04=0.5, usr05=0.0),
    )
    plant.routing("2", "higher group", make_production_operation(bmsch=1.0), group="H")
    for tool_id, rate in enumerate([398.0, 399.0, 801.0, 802.0, None]):
        plant.detail("M1", str(tool_id), route_name="700-2", ideal_cycle_time=rate)
    plant.detail("M2", "another machine", route_name="700-2")
    drift_df = plant.ask(insights.cycle_time_drift)
    assert set(
        collect_sorted(drift_df, "routing_key", "full_rate", "derated_rate")
    ) == {("G/2", 800, 400)}
    assert collect_sorted(drift_df, "mes_rate", "verdict") == [
        (None, "Unknown"),
        (398, "Too low"),
        (399, "Plausible"),
        (801, "Plausible"),
        (802, "Too high"),
    ]


def test_standard_value_exceptions_roll_up_by_resource_control_key_and_plant(plant):
    plant.status()
    plant.routing("1", "sound", make_production_operation(vgw01=1.0005, vge01=" h"))
    plant.routing(
        "2", "setup and unit", make_production_operation(vgw01=None, vge03="MIN")
    )
    plant.routing(
        "3",
        "machine and factor",
        make_production_operation("M2", vgw02=2.0, usr04=85.0),
    )
    plant.routing(
        "4",
        "labor",
        make_production_operation("M2", steus=" PP21", vgw03=0.0),
        make_operation("0030", "YMHI", vgw01=9.0),
    )
    assert collect_sorted(plant.ask(insights.standard_value_exceptions)) == [
        ("control_key", "PP20", None, 3, 1, 1, 0, 1, 1),
        ("control_key", "PP21", None, 1, 0, 0, 1, 0, 0),
        ("plant", None, None, 4, 1, 1, 1, 1, 1),
        ("resource", "PP20", "M1", 2, 1, 0, 0, 1, 0),
        ("resource", "PP20", "M2", 1, 0, 1, 0, 0, 1),
        ("resource", "PP21", "M2", 1, 0, 0, 1, 0, 0),
    ]


def test_outliers_deviate_over_100x_from_median_of_positive_quantities(plant):
    quantities = [-1.0, 0.0, 1.4, 1.5, 100.0, 200.0, 15_000.0, 15_001.0, None]
    plant.routing(
        "1",
        "any",
        *(make_production_operation(bmsch=quantity) for quantity in quantities),
    )
    plant.routing(
        "2",
        "left out",
        make_production_operation("M2", bmsch=0.0),
        make_production_operation(bmsch=1e9, loekz="X"),
    )
    plant.rows["routing_operation"] += plant.rows["routing_operation"][7:8] * 5
    assert collect_sorted(
        plant.ask(insights.base_quantity_outliers), "bmsch", "median_qty", "direction"
    ) == [
        (-1, 150, "Low"),
        (0, 150, "Low"),
        (1.4, 150, "Low"),
        (15_001, 150, "High"),
    ]


def test_only_usable_routings_on_other_work_centers_count_as_alternatives(plant):
    plant.routing("1", "one", make_production_operation("M1"))
    plant.routing("2", "two on the same machine", make_production_operation("M1"))
    plant.routing("3", "trial", make_production_operation("M2"))
    plant.routing("4", "flagged", make_production_operation("M2"), delkz="X")
    plant.routing("1", "shared with 700", material="701")
    plant.routing(
        "1", "its own", make_production_operation("M2"), group="H", material="701"
    )
    assert collect_sorted(plant.ask(insights.work_center_dependence)) == [
        ("M1", 3, 2, 1),
        ("M2", 1, 1, 0),
    ]


def test_suggests_closest_resource_name_by_edit_distance(plant):
    for name in ("PRESS-1", " PRESS-2", "OVEN"):
        plant.center(name)
    plant.center("LATHE", dw_soft_delete_flag=1)
    for resource in ("PRESS-1", " ", "oven", "PRESS-3", "PRSS2", "LATHE"):
        plant.request(resource=resource)
    assert collect_in_sheet_order(
        plant.ask(insights.suggest_resource_names),
        "resource",
        "suggestion",
        "distance",
        "equally_near",
    ) == [
        ("oven", "OVEN", 0, 1),
        ("PRESS-3", "PRESS-1", 1, 2),
        ("PRSS2", "PRESS-2", 2, 1),
        ("LATHE", None, None, 0),
    ]


def test_lineage_follows_first_logged_copy_within_each_material(plant):
    for message in (
        "G/2 copied from G/1",
        "G/3 copied from G/2.",
        "G/3 copied from G/9",
        "G/7 copied from G/7",
    ):
        plant.log(1, "CreateRouting", "done", message=message)
    plant.log(2, "CreateRouting", "Done", message="G/4 copied from G/3", material="701")
    plant.log(3, "CreateRouting", "Failed", message="G/1 copied from G/0")
    assert collect_sorted(plant.ask(insights.routing_copy_lineage)) == [
        ("700", "G/2", "G/1", "G/1", 1),
        ("700", "G/3", "G/2", "G/1", 2),
        ("700", "G/7", "G/7", None, None),
        ("701", "G/4", "G/3", "G/3", 1),
    ]


def test_impact_reports_nearest_discontinued_component_without_traversing_blanks(plant):
    for material in ("8", "9"):
        plant.status("E3", material=material)
    components_by_material = {
        "1": ["2"],
        "2": ["9", "8"],
        "8": ["2"],
        "3": [""],
        "0": ["9"],
    }
    for material, components in components_by_material.items():
        plant.bom(
            "1", [(component, "any", "") for component in components], material=material
        )
    plant.bom("1", [("9", "in an inactive BOM", "")], material="4", stlst="02")
    assert collect_sorted(plant.ask(insights.discontinued_component_impact)) == [
        ("1", 2, "8", False),
        ("2", 1, "8", False),
        ("8", 2, "8", True),
    ]


def test_tool_families_link_materials_transitively_by_production_tools_of_active_routings(
    plant,
):
    operation_by_material = {
        "11": make_production_operation(tools=make_tools("A", "00b")),
        "12": make_production_operation(tools=make_tools("B", "C")),
        "2": make_production_operation(tools=make_tools(" c")),
        "30": make_production_operation(
            tools=make_tools("D") + make_tools("A", loekz="X")
        ),
        "40": make_operation("0030", "M1", tools=make_tools("A")),
    }
    for material, operation in operation_by_material.items():
        plant.routing("1", "any", operation, group=material, material=material)
    plant.routing(
        "2",
        "flagged",
        make_production_operation(tools=make_tools("A")),
        group="30",
        material="30",
        delkz="X",
    )
    assert collect_sorted(plant.ask(insights.tool_families)) == [
        ("11", "11", 3, 3),
        ("12", "11", 3, 3),
        ("2", "11", 3, 3),
        ("30", "30", 1, 1),
    ]
