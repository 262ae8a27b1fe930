"""Generate random plant data from small pools of edge-case values, so that rare cases often occur together."""

from datetime import timedelta
from random import Random

from routeworks.operators.changes.steps import STEPS_BY_PHASE
from routeworks.sources.schemas import FEEDS, column_types
from tests.plant import START, ZERO_ID, PlantBuilder

MATERIALS = [
    *(str(number) for number in range(701, 721)),
    "7(2+1",
    "123456789012345678",
]
MACHINES = [
    "M1",
    "M1",
    "M2",
    "M2",
    "m2",
    "MTRIAL",
    "C_RE",
    "A-VERY-LONG-MACHINE-NAME-NUMBER-1",
]
SORTERS = ["YMHI", "YMHI-1", "Ymhi-9", "QYMHI"]
TOOLS = ["T1", "T1", "T1.2", "t(1", "M1"]
COUNTERS = ["00", "01", "02", "09", "10", "A1"]
NUMBERS = [
    "1000",
    "1000",
    "2.5",
    "3.5",
    "8",
    "8.0",
    ".5",
    "1e3",
    "-2",
    "0",
    "0.4",
    "1234567.5",
    "1,200",
    "NaN",
    "1e15",
]
QUANTITIES = [1000.0, 1000.0, 1000.0, 8000.0, 1000.0005, 2.5, 0.0, 1e6, -1.0, None]
SPECS = [
    "Production",
    " production ",
    "Sorting",
    "Production Sort",
    "LUBRICATION",
    "Production.0",
    "",
    None,
]
STEPS = [step for steps in STEPS_BY_PHASE.values() for step in steps]

# Number of leading key columns in raw tables with a composite key. Other tables are keyed by their first column.
RAW_KEY_WIDTHS = {
    "raw_material_routing": 5,
    "raw_routing_header": 3,
    "raw_routing_sequence": 4,
    "raw_routing_operation": 3,
    "raw_operation_tool": 3,
    "raw_material_bom": 5,
    "raw_bom_header": 2,
    "raw_bom_component": 3,
    "raw_tool_material": 2,
}
RAW_VALUES = {
    "string": ["a", "A", "", "a "],
    "bigint": [1, 2, 3, 4],
    "int": [0, 0, 1],
    "double": [0.5, 2.0],
    "timestamp": [START],
}


class RandomValueGenerator(Random):
    def mostly(self, default, *alternatives):
        return default if self.random() < 0.88 else self.choice(alternatives)

    def typed(self, pool: list[str], blank_probability: float = 0.04) -> str | None:
        """Simulate manual data entry: return a pool value, occasionally blank or with formatting noise."""
        if self.random() < blank_probability:
            return self.choice([None, "", " "])
        return self.mostly("{}", " {}\n", "\t{}\xa0", "{}.0", "\u3000{} ").format(
            self.choice(pool)
        )

    def erp_row(self, material: str) -> dict:
        return {
            "material": material,
            "werks": self.mostly("1901", "3615", "1901"),
            "dw_soft_delete_flag": self.bit(),
        }

    def bit(self) -> int:
        return self.mostly(0, 0, 1)

    def mark(self) -> str:
        return self.mostly(" ", "", "X")

    def route(self, material: str) -> str:
        return material + self.choice(["", "", "-2", "-9", "-10", "-02"])


def populate_plant(plant: PlantBuilder, seed: int) -> PlantBuilder:
    dice = RandomValueGenerator(seed)
    for name in [*MACHINES, *SORTERS, " M1 ", "T1", "", None]:
        factors = {
            factor: dice.typed(["0.9", "0.85", "0", "85%"], 0.2)
            for factor in ("efficiency", "utilization")
        }
        plant.center(name, factor_row=dice.choice([None, 1, 2]), **factors)
    plant.center("M1", objty="H")
    plant.center("YMHI", dw_soft_delete_flag=1)
    for material in MATERIALS[4::8]:
        plant.status(" E3", material=material)
    for material in MATERIALS:
        for _ in range(dice.mostly(1, 0, 2, 3)):
            plant.status(
                dice.mostly(" ", "E3", "S1"),
                lvorm=dice.mark(),
                **dice.erp_row(material),
            )
        for add_rows in (
            _add_routings,
            _add_boms,
            _add_versions,
            _add_tool_plans,
            _add_workflows,
        ):
            add_rows(plant, dice, material)
    for _ in range(2500):
        _add_request(
            plant, dice, dice.choice([*MATERIALS, *MATERIALS[:1] * 10, "999", "0"])
        )
    _duplicate_and_shuffle_rows(plant, dice)
    _add_feed_rows(plant, dice)
    _add_resource_changes(plant, dice)
    return plant


def _add_resource_changes(plant: PlantBuilder, dice: RandomValueGenerator) -> None:
    """Some of the requests once more, now asking for another machine."""
    rows = plant.rows["change_requests"]
    for row in dice.choices(rows, k=600):
        overrides = {
            "action": dice.typed(["Change Resource", "change resource"]),
            "resource": dice.choice(["M1", "M7", "M7"]),
        }
        rows.append(row | overrides | {"row_id": len(rows) + 1})


def _get_routing_groups(material: str) -> list[str]:
    index = MATERIALS.index(material) if material in MATERIALS else 0
    return [f"G{index}", f"G{index}", f"H{index}"]


def _add_routings(
    plant: PlantBuilder, dice: RandomValueGenerator, material: str
) -> None:
    keys = sorted(
        {
            (dice.choice(_get_routing_groups(material)), dice.choice(COUNTERS))
            for _ in range(dice.randrange(10))
        }
    )
    for group, counter in keys:
        machine = dice.choice(MACHINES)
        description_parts = [
            machine,
            material,
            dice.choice(TOOLS),
            dice.choice([*SORTERS, "", "x" * 30]),
        ]
        description = dice.mostly(
            dice.mostly(" - ", "-", "\xa0- ").join(description_parts)[:40],
            None,
            "Trial",
        )
        operations = [
            _make_operation(plant, dice, vornr, center, steus)
            for vornr, center, steus, probability in (
                ("0010", dice.choice(SORTERS + MACHINES), "PP10", 0.3),
                ("0020", machine, "PP20", 0.9),
                ("0030", dice.choice(SORTERS), "PP60", 0.4),
                ("0040", "PACK", "PP94", 0.85),
            )
            if dice.random() < probability
        ]
        deletion_flags = {
            "delkz": dice.choice("X    "),
            "loekz": dice.mark(),
            "link_loekz": dice.mark(),
        }
        type_and_status = {
            "plnty": dice.mostly("N", "Q", "N"),
            "statu": dice.mostly("4", "1", " 4", None),
        }
        plant.routing(
            counter,
            description,
            *operations,
            group=group,
            **deletion_flags,
            **type_and_status,
            **dice.erp_row(material),
        )
        other_material = dice.choice(MATERIALS)
        if dice.random() < 0.1 and other_material != material:
            plant.routing(
                counter,
                description,
                group=group,
                **deletion_flags,
                **type_and_status,
                **dice.erp_row(other_material),
            )


def _make_operation(
    plant: PlantBuilder, dice: RandomValueGenerator, vornr: str, center: str, steus: str
) -> dict:
    tools = [
        {
            "matnr": dice.choice([*TOOLS, "00T1", None]),
            "loekz": dice.choice([" ", "X", None]),
        }
        for _ in "ab"
    ]
    return {
        "center": center,
        "arbid": dice.mostly(
            plant.center(center),
            None,
            999,
            dice.randrange(1, 19),
            dice.randrange(13, 19),
        ),
        "vornr": dice.mostly(vornr, "0020", "0030", " ", None),
        "steus": dice.mostly(steus, "PP94", "ZP04", None),
        "bmsch": dice.choice(QUANTITIES),
        "umrez": dice.choice([1.0, 8.0, 2.5, 0.0, None]),
        "tools": dice.mostly(tools, None, [], [None]),
        "loekz": dice.mark(),
        "dw_soft_delete_flag": dice.bit(),
        **{name: dice.choice([0.5, 0.0, 2.5, None]) for name in ("usr04", "usr05")},
        **{f"vgw0{n}": dice.mostly(1.0, 0.0, 0.0625, 1.0004, None) for n in "123"},
        **{f"vge0{n}": dice.mostly("H", " h", "min", "", None) for n in "123"},
    }


def _add_boms(plant: PlantBuilder, dice: RandomValueGenerator, material: str) -> None:
    descriptions = [
        "Resin",
        "CARTON",
        "Gearbox",
        "Contact Lubricant",
        "Étiquette",
        None,
    ]
    keys = sorted(
        {
            (
                dice.choice("AB"),
                dice.mostly(dice.choice(["01", "02"]), "10", "Z1", "  "),
            )
            for _ in range(3)
        }
    )
    for stlnr, stlal in keys[: dice.mostly(3, 0)]:
        components = [
            (
                dice.choice([dice.choice(MATERIALS), "600", "601", ""]),
                dice.choice(descriptions),
                dice.choice(["", None, "0020"]),
            )
            for _ in range(dice.randrange(4))
        ]
        plant.bom(
            stlal,
            components,
            stlnr=stlnr,
            stlst=dice.mostly("01", "02", None),
            **dice.erp_row(material),
        )


def _add_versions(
    plant: PlantBuilder, dice: RandomValueGenerator, material: str
) -> None:
    for _ in range(dice.randrange(12)):
        plant.version(
            dice.mostly(f"000{dice.randrange(9)}", "4998", "4999", "5000", "R001"),
            "1",
            "1",
            plnty=dice.mostly("N", "Q", None),
            plnnr=dice.mostly(dice.choice(_get_routing_groups(material)), None),
            alnal=dice.mostly(dice.choice(COUNTERS), "2", None),
            stlal=dice.mostly(dice.choice(["01", "02"]), " ", "Z1", None),
            text1=dice.choice(["one", " two ", "", None]),
            mksp=dice.choice([" ", None, "1"]),
            **dice.erp_row(material),
        )


def _add_tool_plans(
    plant: PlantBuilder, dice: RandomValueGenerator, material: str
) -> None:
    name = dice.mostly(material, f"{material} ")
    matrix = {
        "material": material,
        "matrix_name": name,
        "matrix_is_deleted": dice.bit(),
    }
    n_details = dice.choice([0, 2, 10, 10, 40])
    if not n_details:
        null_columns = (
            "detail_id",
            "hvr_change_time",
            "hvr_is_deleted",
            "spec",
            "ideal_cycle_time",
            "priority",
            "route_name",
        )
        plant.detail(None, None, **matrix, **dict.fromkeys(null_columns))
    for _ in range(n_details):
        plant.detail(
            dice.typed(MACHINES + SORTERS[:2]),
            dice.typed(TOOLS, 0.3),
            spec=dice.choice(SPECS),
            priority=dice.choice([2, 8, None]),
            ideal_cycle_time=dice.choice(QUANTITIES),
            route_name=dice.mostly(dice.route(material), None),
            hvr_change_time=dice.mostly(
                START + timedelta(days=dice.randrange(3)), None
            ),
            hvr_is_deleted=dice.mostly(0, 1, None),
            **matrix,
        )


def _add_workflows(
    plant: PlantBuilder, dice: RandomValueGenerator, material: str
) -> None:
    routes = plant.rows["erp_route"]
    for _ in range(dice.randrange(12)):
        name = dice.route(material)
        route_id = f"r{len(routes):04d}"
        route = {
            "erp_route_id": route_id,
            "erp_route_base_id": f"b{name}",
            "route_name": name,
            "revision": "A",
        }
        routes.append(
            {
                **route,
                "rev_of_rcd_id": dice.choice([route_id, None]),
                "status": dice.choice([1, 2, None]),
            }
        )
        step_names = [*SPECS, "End Spec "]
        steps = [
            {
                "step_sequence": dice.choice([1, 2, 3, 3, None]),
                "step_name": dice.choice(step_names),
                "x_location": x,
            }
            for x in range(dice.randrange(5))
        ]
        plant.workflow(
            name,
            revision=dice.mostly(dice.choice("ABC"), " b", "1.0", ""),
            current=dice.random() < 0.6,
            steps=dice.mostly(steps, None),
            description=dice.typed(["old"]),
            erp_route_id=dice.choice([route_id, ZERO_ID, None]),
            erp_route_base_id=dice.mostly(f"b{name}", None),
        )
        workflow_id = dice.mostly(
            plant.rows["workflow_revision"][-1]["workflow_id"], None, "gone"
        )
        plant.rows["mfg_order"].append(
            {
                "mfg_order_id": route_id,
                "mfg_order_name": name,
                "workflow_id": workflow_id,
            }
        )


def _add_request(
    plant: PlantBuilder, dice: RandomValueGenerator, material: str
) -> None:
    # Downsample requests for half of the materials so that their requests do not all conflict.
    if material in MATERIALS[1::2] and dice.random() < 0.9:
        return
    numeric_columns = (
        "sorting_capacity",
        "capacity",
        "tool_cavity",
        "efficiency",
        "utilization",
        "priority",
    )
    counters = [*COUNTERS, "1", "2", "9", "3"]
    plant.request(
        action=dice.typed(
            [
                "Add",
                "add",
                "Create",
                "ADD",
                "Delete",
                "DELETE",
                "assign components",
                "Move",
            ],
            0.01,
        ),
        dept=dice.typed(
            ["MD", "md", "AS", "PLT", "STP", dice.mostly("AS", "QA")], 0.01
        ),
        material=dice.typed([material, material, f"00{material}"], 0.01),
        resource=dice.typed([*MACHINES, "M3", "YMH1", "YMHI"]),
        tool=dice.typed([*TOOLS, "0", "none"], 0.3),
        work_center_text=dice.typed(["M", "x"], 0.85),
        sorting=dice.typed([*SORTERS, "0"], 0.7),
        lubricant=dice.typed(TOOLS, 0.85),
        capacity_pcs=dice.typed(NUMBERS, 0.8),
        ideal_cycle_time=dice.typed(NUMBERS, 0.8),
        alt_bom=dice.typed(
            ["1", "02", "b2", "B10", "ALL BOM", "all bom", dice.choice(["0", "x"])], 0.2
        ),
        assign_components=dice.typed(["No", "0", "yes"], 0.8),
        routing_group=dice.typed(_get_routing_groups(material), 0.6),
        group_counter=dice.typed(counters, 0.1),
        copy_from_group=dice.typed(_get_routing_groups(material), 0.8),
        copy_from_gc=dice.typed(counters),
        **{name: dice.typed(NUMBERS) for name in numeric_columns},
    )
    for _ in range(dice.randrange(5)):
        group = dice.choice(_get_routing_groups(material))
        plant.log(
            len(plant.rows["change_requests"]) + dice.mostly(0, 10_000),
            dice.choice(STEPS),
            dice.choice(["Done", "done ", "SKIPPED", "Failed", "redo", "", None]),
            material=material,
            logged_at=START + timedelta(hours=dice.choice([-1, 0, 1.5, 24, 25])),
            message=dice.mostly(
                f"{group}/{dice.randrange(30)} copied from {group}/{dice.randrange(30)}.",
                " ",
                None,
            ),
            routing_group=dice.typed([group], 0.4),
            group_counter=dice.typed(counters),
        )


def _duplicate_and_shuffle_rows(
    plant: PlantBuilder, dice: RandomValueGenerator
) -> None:
    """Simulate duplicate and out-of-order row delivery from replicas."""
    unique_tables = {
        "change_requests",
        "work_center",
        "workflow_revision",
        "erp_route",
        "mfg_order",
    }
    for table, rows in plant.rows.items():
        if table not in unique_tables:
            rows.extend(dice.sample(rows, len(rows) // 8))
        dice.shuffle(rows)


def _add_feed_rows(plant: PlantBuilder, dice: RandomValueGenerator) -> None:
    """Add raw feed rows with a mix of matching, orphaned and null foreign keys."""
    for feed, tables in FEEDS.items():
        for name, schema in tables.items():
            types, key_width = column_types(schema), RAW_KEY_WIDTHS.get(name, 1)
            random_rows = (
                {
                    column: dice.mostly(dice.choice(RAW_VALUES[data_type]), None)
                    for column, data_type in types.items()
                }
                for _ in range(5 * key_width**2)
            )
            rows = list(
                {tuple(row.values())[:key_width]: row for row in random_rows}.values()
            )
            plant.rows[feed] += [
                {"source_table": name, **row} for row in rows + rows[::3]
            ]
        plant.rows[feed].append(plant.rows[feed][0] | {"source_table": "raw_unknown"})
