"""Components phase: allocate BOM components to routing operations."""

from pyspark.sql import DataFrame

from routeworks.functions.relational import aggregate, null_safe_join
from routeworks.functions.text import (
    contains_any,
    is_blank,
    join_array,
    format_message,
    is_in,
)
from routeworks.operators.erp.boms import active_boms, explode_bom_components
from routeworks.rules import (
    ADD,
    ALL_BOMS,
    ASSIGN,
    PACKING_OPERATION,
    PRODUCTION_OPERATION,
)
from routeworks.sources.master import MasterData

# Keywords that identify packaging components, and the sorting work centers that apply lubricant.
PACKAGING_WORDS = ("carton", "sheet", "bag", "silica", "bubble", "box")
LUBRICATING_CENTERS = ("YMHI", "YMHI-1")

NO_ACTIVE_BOM = "no active alt BOM"

# True if the requested alt BOM is not active. Requires the columns from `with_wanted_boms`.
WANTS_INACTIVE_BOM = f"alt_bom <> '{ALL_BOMS}' AND NOT coalesce(arrays_overlap(active_boms, wanted_boms), false)"

# True if the requested alt BOM number overflows bigint, in which case it is cast to null.
WANTS_OVERSIZED_BOM = (
    f"coalesce(alt_bom <> '{ALL_BOMS}' AND try_cast(alt_bom AS bigint) IS NULL, false)"
)
OVERSIZED_BOM = "alt BOM number too large"


def bom_label(number_expr: str) -> str:
    """Return SQL that formats an alt BOM number, e.g. 'B3'. Oversized numbers fall back to the requested value."""
    return f"concat('B', coalesce(string({number_expr}), alt_bom))"


def bom_labels(numbers_expr: str) -> str:
    """Return SQL that formats an array of a request's alt BOM numbers, e.g. 'B1, B3'."""
    return join_array(f"transform({numbers_expr}, number -> {bom_label('number')})")


def with_wanted_boms(requests: DataFrame) -> DataFrame:
    """Add `wanted_boms`, which is null rather than empty. Requires the columns from `with_material_attributes`."""
    return requests.selectExpr(
        "*",
        f"""CASE
            WHEN alt_bom = '{ALL_BOMS}' THEN active_boms
            WHEN alt_bom IS NOT NULL THEN array(try_cast(alt_bom AS bigint))
        END AS wanted_boms""",
    )


def decide_components(requests: DataFrame) -> DataFrame:
    """Add `components_skip` and `component_boms`. Requires columns from `decide_creations` and `with_wanted_boms`."""
    inactive_bom_message = format_message(
        "alt BOM {alt_bom} not active (active: {active})",
        active=f"if(active_boms IS NULL, 'none', {join_array('active_boms')})",
    )
    return requests.selectExpr(
        "*",
        f"""CASE
            WHEN NOT components_open THEN NULL
            WHEN blocked IS NOT NULL THEN blocked
            WHEN action = '{ASSIGN}' AND target_key IS NULL
                THEN coalesce(match_problem, 'routing inactive ' || best.routing_key)
            WHEN action = '{ADD}' AND target_key IS NULL AND NOT creates
                THEN 'no routing to allocate components to'
            WHEN wanted_boms IS NULL THEN '{NO_ACTIVE_BOM}'
            WHEN {WANTS_INACTIVE_BOM} THEN {inactive_bom_message}
        END AS components_skip""",
        "CASE WHEN components_open AND components_skip IS NULL THEN wanted_boms END AS component_boms",
    )


def component_alt_boms(decisions: DataFrame) -> DataFrame:
    """Return one row per allocation step with its routing and alt BOMs, or its skip reason."""
    return decisions.filter("components_open").selectExpr(
        "row_id",
        "target_key",
        "components_skip AS skip_reason",
        f"{bom_labels('component_boms')} AS alt_boms",
    )


def plan_component_allocations(decisions: DataFrame, master: MasterData) -> DataFrame:
    """Assign an operation to every unassigned component in each request's alt BOMs.

    Packaging is allocated to the packing operation, as is lubricant if that operation applies it. `reason`
    records which rule matched, and is empty for components allocated to the production operation.
    """
    numbered_boms = active_boms(master).filter("alt_bom IS NOT NULL")
    boms = aggregate(
        numbered_boms,
        ["material", "alt_bom"],
        "min_by(components, struct(stlnr, stlal)) AS components",
    )
    unassigned = (
        explode_bom_components(boms, "material", "alt_bom")
        .filter(is_blank("vornr"))
        .selectExpr(
            "*",
            f"{contains_any('lower(description)', PACKAGING_WORDS)} AS packaging",
            "contains(lower(description), 'lubricant') AS lubricant",
        )
    )
    return null_safe_join(
        _explode_component_boms(decisions), unassigned, ["material", "alt_bom"], "inner"
    ).selectExpr(
        "row_id",
        "alt_bom",
        "list_position",
        "item",
        "description",
        f"if(packaging OR (lubricant AND lubricates), '{PACKING_OPERATION}', '{PRODUCTION_OPERATION}') AS operation",
        f"""CASE
            WHEN packaging THEN 'packaging'
            WHEN lubricant AND lubricates THEN 'lubricant, op {PACKING_OPERATION} = ' || target_sorting
            ELSE ''
        END AS reason""",
    )


def summarize_allocations(decisions: DataFrame, allocations: DataFrame) -> DataFrame:
    """Count components by operation for each request and alt BOM, formatted as e.g. 'B1 0030: 2, 0020: 1'."""
    operations = {
        "to_packing": PACKING_OPERATION,
        "to_production": PRODUCTION_OPERATION,
    }
    counts = aggregate(
        _explode_component_boms(decisions).join(
            allocations, ["row_id", "alt_bom"], "left"
        ),
        ["row_id", "alt_bom"],
        *(
            f"count_if(operation = '{operation}') AS {name}"
            for name, operation in operations.items()
        ),
    )
    count_labels = ", ".join(
        f"'{operation}: ' || nullif({name}, 0)"
        for name, operation in operations.items()
    )
    summary_expr = (
        f"coalesce(nullif(concat_ws(', ', {count_labels}), ''), 'nothing unassigned')"
    )
    return counts.selectExpr("*", f"concat('B', alt_bom, ' ', {summary_expr}) AS tally")


def _explode_component_boms(decisions: DataFrame) -> DataFrame:
    applies_lubricant = is_in("upper(target_sorting)", LUBRICATING_CENTERS)
    return decisions.selectExpr(
        "row_id",
        "material",
        "target_sorting",
        f"{applies_lubricant} AS lubricates",
        "explode(component_boms) AS alt_bom",
    )
