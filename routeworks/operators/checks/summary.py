"""Summary of all check results for a request sheet."""

from pyspark.sql import DataFrame

from routeworks.functions.relational import aggregate, union_all
from routeworks.operators.checks.materials import check_tool_plan_exists
from routeworks.operators.checks.operations import MATCH, audit_operations
from routeworks.operators.checks.routings import (
    NO_ROUTING,
    check_routing_condition,
    find_machines,
    list_machines,
)
from routeworks.operators.checks.versions import (
    check_version_exists,
    lookup_versions_fallback,
)
from routeworks.operators.erp.extracts import (
    Extract,
    VersionExtract,
    requested_materials,
)
from routeworks.sources.master import MasterData
from routeworks.sources.schemas import require_columns
from routeworks.sources.scratch import stage

_REQUIRED_COLUMNS = (
    "material",
    "resource",
    "tool",
    "capacity",
    "routing_group",
    "group_counter",
)


def count_verdicts(findings: DataFrame, **verdicts: str) -> DataFrame:
    """Count the rows per value of each named expression, returning (check_name, verdict, requests)."""
    stack_args = ", ".join(
        f"'{name}', string({verdict_expr})" for name, verdict_expr in verdicts.items()
    )
    unpivoted = findings.selectExpr(
        f"stack({len(verdicts)}, {stack_args}) AS (check_name, verdict)"
    )
    return aggregate(unpivoted, ["check_name", "verdict"], "count(*) AS requests")


def collapse_problem_verdicts(verdict_col: str) -> str:
    """Build a SQL expression that maps every verdict except `MATCH` and `NO_ROUTING` to 'Problem'."""
    return f"if({verdict_col} IN ('{MATCH}', '{NO_ROUTING}'), {verdict_col}, 'Problem')"


def check_summary(sheet: DataFrame, master: MasterData) -> DataFrame:
    """Count requests by check and verdict. Each check's counts sum to the sheet's row count."""
    require_columns(sheet, _REQUIRED_COLUMNS, "The request sheet")
    categorical_cols = (
        "check_0020",
        "check_sorting",
        "check_final",
        "eff_check",
        "util_check",
    )
    free_text_cols = ("std_value_check", "check_header")
    audit_exprs = {name: name for name in categorical_cols} | {
        name: collapse_problem_verdicts(name) for name in free_text_cols
    }
    materials = stage(requested_materials(sheet))
    routing_extract, version_extract = (
        extract_cls(master, materials, shared=True)
        for extract_cls in (Extract, VersionExtract)
    )
    machines = list_machines(find_machines(sheet, routing_extract))
    return union_all(
        count_verdicts(
            check_routing_condition(sheet, routing_extract),
            routing_condition="skip_reason",
        ),
        count_verdicts(machines, work_centers="substring_index(match_status, ' (', 1)"),
        count_verdicts(check_tool_plan_exists(sheet, master), tool_plan="tpm_exist"),
        count_verdicts(
            lookup_versions_fallback(sheet, version_extract),
            version_lookup="match_method",
        ),
        count_verdicts(
            check_version_exists(sheet, version_extract), version_exists="pv_check"
        ),
        count_verdicts(audit_operations(sheet, routing_extract), **audit_exprs),
    )
