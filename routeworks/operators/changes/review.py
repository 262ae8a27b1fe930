"""Reports for manual review before a run: the plan, its warnings, and conflicting requests."""

from pyspark.sql import DataFrame

from routeworks.functions.relational import aggregate, null_safe_join, union_all
from routeworks.functions.text import join_array, format_message
from routeworks.operators.changes.components import WANTS_INACTIVE_BOM, bom_labels
from routeworks.operators.changes.steps import PHASES
from routeworks.rules import ADD, SORTING_MARKER

# Maps each warning template to its SQL condition. The order determines `warning_no`.
_WARNINGS = {
    "copy source {key}: name and operations disagree about YMHI ('{name}'); the operations were used": (
        f"creates AND contains(upper(source.description), '{SORTING_MARKER}') <> source.sorts"
    ),
    "copy source {key} has no production operation 0020": "creates AND NOT source.produces",
    "copy source {key} has a YMHI sorting operation, layout {layout} expects none": (
        "creates AND source.sorts AND layout <> 'MD_SORTING'"
    ),
    "copy source {key} has no final step (PP94)": "creates AND NOT source.finishes",
    "layout {layout} not verified on ERP yet": "creates",
    "alt BOM {alt_bom} is not an active alt BOM ({active})": (
        f"version_open AND blocked IS NULL AND {WANTS_INACTIVE_BOM}"
    ),
}


def _warnings_array_expr() -> str:
    """Return SQL for an array with one element per warning, null where the warning does not apply."""
    fields = {
        "key": "source.routing_key",
        "name": "source.description",
        "active": f"if(active_boms IS NULL, 'none', '[' || {join_array('active_boms')} || ']')",
    }
    warning_exprs = (
        f"CASE WHEN {condition} THEN {format_message(template, **fields)} END"
        for template, condition in _WARNINGS.items()
    )
    return f"array({', '.join(warning_exprs)})"


def build_plan_warnings(decisions: DataFrame) -> DataFrame:
    """Return one row per request and warning. Warnings never block a step."""
    warnings = decisions.selectExpr(
        "row_id", f"posexplode({_warnings_array_expr()}) AS (index, warning)"
    )
    return warnings.filter("warning IS NOT NULL").selectExpr(
        "row_id", "index + 1 AS warning_no", "warning"
    )


def build_plan_table(
    decisions: DataFrame, invalid: DataFrame, phases: tuple[str, ...] = PHASES
) -> DataFrame:
    """Return one row of text columns per request, including invalid ones. Values that do not apply are ''."""
    selected_phases = [phase for phase in PHASES if phase in phases]
    step_columns = ", ".join(f"{phase}_step" for phase in selected_phases)
    skip_exprs = ", ".join(
        f"{phase}_step || ': ' || {phase}_skip" for phase in selected_phases
    )
    planned = decisions.selectExpr(
        "row_id",
        "action",
        "dept",
        "material",
        "resource",
        "tool",
        f"concat_ws(', ', {step_columns}) AS steps",
        "CASE WHEN routing_open AND blocked IS NULL AND target_key IS NULL THEN layout END AS layout",
        "CASE WHEN creates THEN source.routing_key END AS copy_from",
        "coalesce(target_key, request_key) AS target_routing",
        f"concat_ws('; ', {skip_exprs}) AS skips",
        f"concat_ws('; ', {_warnings_array_expr()}) AS warnings",
        "'' AS errors",
        f"{bom_labels('component_boms')} AS component_boms",
        f"{bom_labels('version_boms')} AS version_boms",
        "existing_versions",
    )
    return union_all(
        planned, invalid.selectExpr("row_id", "'input: ' || error AS errors")
    ).fillna("")


def find_request_conflicts(decisions: DataFrame) -> DataFrame:
    """Find Adds that conflict with other requests in the sheet, which planning against one snapshot cannot detect.

    Each row holds the number of conflicting requests and the first one's row id, which avoids a pairwise join.
    """
    return _find_duplicate_creations(decisions).unionByName(
        _find_inactivation_conflicts(decisions)
    )


def _find_duplicate_creations(decisions: DataFrame) -> DataFrame:
    key_columns = ["material", "description"]
    creations = decisions.filter("creates").select("row_id", *key_columns)
    duplicate_counts = aggregate(
        creations, key_columns, "count(*) - 1 AS others", "min(row_id) AS first_other"
    )
    duplicates = null_safe_join(
        creations, duplicate_counts, key_columns, "inner"
    ).filter("row_id > first_other")
    first_occurrences = aggregate(
        duplicates, ["first_other", "others"], "min(row_id) AS second"
    ).selectExpr("first_other AS row_id", "others", "second AS first_other")
    return union_all(duplicates, first_occurrences).selectExpr(
        "row_id", "'Same new routing' AS kind", "others", "first_other"
    )


def _find_inactivation_conflicts(decisions: DataFrame) -> DataFrame:
    key_columns = ["material", "target_key"]
    deletes = aggregate(
        decisions.filter("inactivates"),
        key_columns,
        "count(*) AS others",
        "min(row_id) AS first_other",
    )
    dependencies = decisions.filter(f"action = '{ADD}'").selectExpr(
        "row_id",
        "if(creates, 'Source inactivated', 'Target inactivated') AS kind",
        "material",
        "if(creates, source.routing_key, target_key) AS target_key",
    )
    return null_safe_join(dependencies, deletes, key_columns, "inner").drop(
        *key_columns
    )
