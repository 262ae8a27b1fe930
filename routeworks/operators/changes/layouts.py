"""Operation layouts, which define the description and operation values of a new routing."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from routeworks.functions.text import format_message, is_in
from routeworks.rules import ADD, STANDARD_VALUE, TEXT_LIMIT


class Slot(NamedTuple):
    """An operation in a layout. Values are SQL expressions over request columns; null keeps the copied value."""

    slot: int
    role: str
    work_center: str = "string(NULL)"
    base_qty: str = "capacity"
    sets_factors: bool = False
    sets_setup: bool = False
    sets_text: bool = False


class Layout(NamedTuple):
    description: tuple[str, ...]
    slots: tuple[Slot, ...]


_PIECES_PER_HOUR = "capacity * tool_cavity"
_BENCH_SLOTS = (Slot(1, "production", "resource"), Slot(2, "final"))
_STAMPING_SLOT = Slot(2, "production", "resource", sets_factors=True)
_MOULDING_SLOT = Slot(
    2, "production", "resource", sets_factors=True, sets_setup=True, sets_text=True
)
_TOOL_SLOT = Slot(3, "tool", "tool", sets_factors=True, sets_text=True)
_SORTING_SLOT = Slot(4, "sorting", "sorting", "sorting_capacity")

LAYOUTS = {
    "AS": Layout(("resource", "material"), _BENCH_SLOTS),
    "PLT": Layout(("resource", "material", "tool"), _BENCH_SLOTS),
    "STP": Layout(
        ("resource", "material", "tool"),
        (_STAMPING_SLOT, _TOOL_SLOT, Slot(4, "final", base_qty=_PIECES_PER_HOUR)),
    ),
    "MD": Layout(
        ("resource", "material", "tool"),
        (_MOULDING_SLOT, _TOOL_SLOT, Slot(4, "final", base_qty=_PIECES_PER_HOUR)),
    ),
    "MD_SORTING": Layout(
        ("resource", "tool", "sorting"),
        (
            _MOULDING_SLOT,
            _TOOL_SLOT,
            _SORTING_SLOT,
            Slot(5, "final", base_qty=_PIECES_PER_HOUR),
        ),
    ),
}


def assign_layouts(requests: DataFrame) -> DataFrame:
    """Derive the `layout`, routing `description` and any `layout_problem` for each Add request."""
    description_cases = " ".join(
        f"WHEN '{name}' THEN concat_ws(' - ', array_remove(array({', '.join(layout.description)}), ''))"
        for name, layout in LAYOUTS.items()
    )
    needs_tool = is_in(
        "layout",
        (name for name, layout in LAYOUTS.items() if _TOOL_SLOT in layout.slots),
    )
    missing_fields = "concat_ws(', ', if(tool = '', 'Tool', NULL), if(tool_cavity IS NULL, 'Tool Cavity', NULL))"
    too_long_message = format_message(
        "Routing description longer than {limit}: '{description}'",
        limit=str(TEXT_LIMIT),
    )
    return requests.selectExpr(
        "*",
        f"CASE WHEN action = '{ADD}' THEN if(dept = 'MD' AND sorting <> '', 'MD_SORTING', dept) END AS layout",
        f"CASE layout {description_cases} END AS description",
        f"""CASE
            WHEN {needs_tool} AND {missing_fields} <> ''
                THEN {format_message("missing {lacking} for layout {layout}", lacking=missing_fields)}
            WHEN length(description) > {TEXT_LIMIT} THEN {too_long_message}
        END AS layout_problem""",
    )


def explode_layout_slots(requests: DataFrame) -> DataFrame:
    """Return one row per request and layout slot, with the operation values the request sets."""
    slot_cases = " ".join(
        f"WHEN '{name}' THEN array({', '.join(map(_slot_to_struct, layout.slots))})"
        for name, layout in LAYOUTS.items()
    )
    return requests.selectExpr("*", f"inline(CASE layout {slot_cases} END)").selectExpr(
        "row_id",
        "slot",
        "role",
        "work_center",
        "base_qty",
        "CASE WHEN sets_factors THEN tool_cavity END AS cavity",
        "CASE WHEN sets_factors THEN efficiency END AS efficiency",
        "CASE WHEN sets_factors THEN utilization END AS utilization",
        f"CASE WHEN sets_setup THEN double({STANDARD_VALUE}) END AS setup",
        "sets_text",
    )


def _slot_to_struct(slot: Slot) -> str:
    fields = slot._asdict() | {"role": f"'{slot.role}'"}
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )
