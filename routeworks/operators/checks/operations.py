"""Audit a routing's operation values against the corresponding request."""

from pyspark.sql import DataFrame

from routeworks.functions.erp import IS_PRODUCTION_OPERATION, counter, routing_key
from routeworks.functions.relational import aggregate, first_per_group, null_safe_join
from routeworks.functions.text import (
    format_message,
    six_digits,
    three_decimals,
    trimmed,
)
from routeworks.operators.checks.routings import NO_ROUTING
from routeworks.operators.erp.extracts import Extract
from routeworks.operators.erp.routings import (
    ROUTING_ID,
    auditable_routings,
    audited_operations,
)
from routeworks.operators.erp.search import find_routings
from routeworks.operators.requests import distinct_lookup_keys, parse_request_columns
from routeworks.rules import (
    FINAL_CONTROL_KEY,
    SORTING_MARKER,
    STANDARD_UNIT,
    STANDARD_VALUE,
    TOLERANCE,
    TRIAL_CONTROL_KEY,
)
from routeworks.sources.master import MasterData
from routeworks.sources.scratch import stage

MATCH = "Match"
MISMATCH = "Mismatch"
NO_FINAL_STEP = f"No final step {FINAL_CONTROL_KEY}"

# The standard values of an operation: label, value column and unit column.
STANDARD_FIELDS = (
    ("Setup", "vgw01", "vge01"),
    ("Machine", "vgw02", "vge02"),
    ("Labor", "vgw03", "vge03"),
)


def approx_equal(actual: str, expected: str | int) -> str:
    return f"abs({actual} - ({expected})) < {TOLERANCE}"


def audit_operations(sheet: DataFrame, master: MasterData) -> DataFrame:
    """Return one row per request with the matched routing, its operation values and a verdict for each."""
    return _match_routings(sheet, master).selectExpr(
        "row_id",
        """CASE
            WHEN request_key IS NOT NULL THEN 'Group+Counter'
            WHEN tool <> '' THEN 'Resource+Tool'
            ELSE 'Resource'
        END AS match_method""",
        *(
            f"coalesce({name}, '') AS {name}"
            for name in ("routing_group", "group_counter", "description")
        ),
        *_capacity_audit_exprs(),
        *_standard_value_audit_exprs(),
        *_cavity_audit_exprs(),
        *_factor_audit_exprs(),
    )


def _build_audit_profiles(master: MasterData) -> DataFrame:
    """Return one row per auditable routing with the first operation of each role.

    Roles are defined more loosely than in the catalog: any resource containing the sorting marker counts
    as sorting, even at the production operation, and the first final operation is used, not the last.
    """
    sort_struct = f"struct({trimmed('vornr')} AS number, plnkn, bmsch)"
    standard_values = ", ".join(
        f"{value}, {unit}" for _, value, unit in STANDARD_FIELDS
    )
    operations_by_role = aggregate(
        audited_operations(master),
        ROUTING_ID,
        "array_remove(collect_set(resource), '') AS work_centers",
        f"""min(struct(plnkn, bmsch, umrez, umren, usr04, usr05, {standard_values}))
            FILTER (WHERE {IS_PRODUCTION_OPERATION}) AS production""",
        f"min({sort_struct}) FILTER (WHERE contains(resource, '{SORTING_MARKER}')) AS sorting",
        f"min({sort_struct}) FILTER (WHERE steus = '{FINAL_CONTROL_KEY}') AS final",
        f"bool_or(steus <=> '{TRIAL_CONTROL_KEY}') AS has_trial_step",
    )
    profiles = auditable_routings(master).join(operations_by_role, ROUTING_ID)
    return profiles.selectExpr(
        "*", f"{routing_key('routing_group', 'group_counter')} AS routing_key"
    )


def _match_routings(sheet: DataFrame, master: MasterData) -> DataFrame:
    """Join each request to a routing profile, by its key if given, otherwise by the lowest matching counter."""
    requests = parse_request_columns(
        sheet,
        required=["resource", "capacity"],
        text=["resource", "tool", "routing_group", "group_counter"],
        numbers=[
            "capacity",
            "sorting_capacity",
            "tool_cavity",
            "efficiency",
            "utilization",
        ],
    ).selectExpr(
        "* EXCEPT (routing_group, group_counter)",
        f"""CASE WHEN routing_group <> '' AND group_counter <> ''
            THEN {routing_key("routing_group", counter("group_counter"))} END AS request_key""",
    )
    requests = stage(requests)
    key_columns = ["material", "request_key", "resource", "tool"]
    profiles = _build_audit_profiles(Extract.for_requests(master, requests))
    matches = find_routings(
        distinct_lookup_keys(requests, key_columns), profiles, ["tool"]
    )
    profile_columns = [
        "description",
        "production",
        "sorting",
        "final",
        "has_trial_step",
    ]
    best_matches = first_per_group(
        matches, key_columns, ["group_counter", "routing_group"], *profile_columns
    )
    return null_safe_join(requests, best_matches, key_columns)


def _verdict_expr(actual: str, expected: str, missing_message: str) -> str:
    return f"""CASE
        WHEN {actual} IS NULL THEN '{NO_ROUTING}'
        WHEN {expected} IS NULL THEN '{missing_message}'
        WHEN {approx_equal(actual, expected)} THEN '{MATCH}'
        ELSE '{MISMATCH}'
    END"""


def _capacity_audit_exprs() -> list[str]:
    """Build the base quantity checks, in shots per hour at production and pieces per hour at the final operation."""
    missing_message = "Missing capacity"
    return [
        "production.bmsch AS qty_0020",
        "sorting.number AS sorting_operation",
        "sorting.bmsch AS qty_sorting",
        "final.number AS final_operation",
        "final.bmsch AS qty_final",
        f"{_verdict_expr('production.bmsch', 'capacity', missing_message)} AS check_0020",
        f"""CASE
            WHEN routing_group IS NULL OR sorting IS NOT NULL
                THEN {_verdict_expr("sorting.bmsch", "sorting_capacity", missing_message)}
            WHEN sorting_capacity IS NOT NULL THEN 'Sorting capacity given, no {SORTING_MARKER} operation'
            ELSE ''
        END AS check_sorting""",
        f"""CASE
            WHEN routing_group IS NULL OR final IS NOT NULL
                THEN {_verdict_expr("final.bmsch", "capacity * tool_cavity", missing_message)}
            WHEN has_trial_step THEN '{NO_FINAL_STEP} ({TRIAL_CONTROL_KEY} = trial routing)'
            ELSE '{NO_FINAL_STEP}'
        END AS check_final""",
    ]


def _standard_value_problem(label: str, value: str, unit: str) -> str:
    value = f"production.{value}"
    unit = f"upper({trimmed(f'production.{unit}')})"
    return f"""'{label} ' || CASE
        WHEN {value} IS NULL THEN 'blank'
        WHEN NOT {approx_equal(value, STANDARD_VALUE)} THEN {three_decimals(value)}
        WHEN {unit} <> '{STANDARD_UNIT}' THEN 'unit ' || if({unit} = '', 'blank', {unit})
    END"""


def _standard_value_audit_exprs() -> list[str]:
    problems_expr = f"concat_ws('; ', {', '.join(_standard_value_problem(*field) for field in STANDARD_FIELDS)})"
    return [
        *(
            f"production.{value} AS {label.lower()}"
            for label, value, _ in STANDARD_FIELDS
        ),
        f"if(production IS NULL, '{NO_ROUTING}', coalesce(nullif({problems_expr}, ''), '{MATCH}')) AS std_value_check",
    ]


def _cavity_audit_exprs() -> list[str]:
    """Build the check that the unit conversion's header quantity equals the cavity count.

    The operation quantity is reported but not validated.
    """
    mismatch_message = format_message(
        "Header {header}, Tool Cavity {cavity}",
        header=f"coalesce({six_digits('production.umrez')}, 'blank')",
        cavity=six_digits("tool_cavity"),
    )
    return [
        "production.umrez AS header_qty",
        "production.umren AS operation_qty",
        f"""CASE
            WHEN production IS NULL THEN '{NO_ROUTING}'
            WHEN tool_cavity IS NULL THEN 'No Excel tool cavity'
            WHEN {approx_equal("production.umrez", "tool_cavity")} THEN '{MATCH}'
            ELSE {mismatch_message}
        END AS check_header""",
    ]


def _factor_audit_exprs() -> list[str]:
    return [
        "production.usr04 AS rtg_efficiency",
        "production.usr05 AS rtg_utilization",
        f"{_verdict_expr('production.usr04', 'efficiency', 'No Excel efficiency')} AS eff_check",
        f"{_verdict_expr('production.usr05', 'utilization', 'No Excel utilization')} AS util_check",
    ]
