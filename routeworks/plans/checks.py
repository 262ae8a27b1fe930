"""Jobs that check a request sheet. Each outputs the sheet annotated with its findings, plus summary counts."""

from pyspark.sql import DataFrame

from routeworks.functions.relational import union_all
from routeworks.operators.checks import (
    materials,
    operations,
    routings,
    summary,
    versions,
)
from routeworks.operators.checks.operations import MATCH, MISMATCH, NO_FINAL_STEP
from routeworks.operators.checks.routings import NO_ROUTING
from routeworks.operators.requests import annotate_sheet
from routeworks.plans.reports import SUMMARY, count_by, count_where
from routeworks.sources.master import MasterData
from routeworks.sources.scratch import materialize
from routeworks.sources.sheets import SHEET_TABLE
from routeworks.sources.sinks import Report

_SKIP_CODE = "concat('skip ', skip, ': ', skip_reason)"
_NO_BOM = {"rows without an active alt BOM": "alt_bom_count = 0"}
_AUDIT_COUNTS = {
    "capacity all match": f"check_0020 = '{MATCH}' AND check_final = '{MATCH}' AND check_sorting IN ('{MATCH}', '')",
    "capacity mismatch": f"'{MISMATCH}' IN (check_0020, check_sorting, check_final)",
    "no routing found": f"check_0020 = '{NO_ROUTING}' AND check_final = '{NO_ROUTING}'",
    "routing without final step": f"startswith(check_final, '{NO_FINAL_STEP}')",
    "standard values off": f"std_value_check NOT IN ('{MATCH}', '{NO_ROUTING}')",
    "header quantity not the cavity": f"check_header NOT IN ('{MATCH}', '{NO_ROUTING}')",
    "efficiency or utilization mismatch": f"'{MISMATCH}' IN (eff_check, util_check)",
}


def check_routing_condition(sheet: DataFrame, master: MasterData) -> Report:
    """Check whether each requested routing exists, is inactive or is safe to add."""
    findings = materialize(routings.check_routing_condition(sheet, master))
    return _build_check_report(sheet, findings, count_by(findings, _SKIP_CODE))


def check_alt_bom_count(sheet: DataFrame, master: MasterData) -> Report:
    """Count the active alternative BOMs for each request's material."""
    findings = materialize(materials.check_alt_bom_count(sheet, master))
    return _build_check_report(sheet, findings, count_where(findings, _NO_BOM))


def preflight_requests(sheet: DataFrame, master: MasterData) -> Report:
    """Run the routing condition check and the alternative BOM count in a single job."""
    findings = materialize(routings.run_preflight_checks(sheet, master))
    return _build_check_report(
        sheet,
        findings,
        union_all(count_by(findings, _SKIP_CODE), count_where(findings, _NO_BOM)),
    )


def check_delete_status(sheet: DataFrame, master: MasterData) -> Report:
    """List the routings on each request's resource with their deletion flag and material status."""
    findings = materialize(routings.check_delete_status(sheet, master))
    status_expr = "CASE WHEN routing_group IS NULL THEN 'not found' WHEN is_deleted THEN 'flagged' ELSE 'active' END"
    return _build_check_report(sheet, findings, count_by(findings, status_expr))


def check_operation_values(sheet: DataFrame, master: MasterData) -> Report:
    """Audit capacities, standard values, cavity, efficiency and utilization against the sheet."""
    findings = materialize(operations.audit_operations(sheet, master))
    # The sheet's routing key is an input to the match, so the matched routing must not overwrite it.
    renames = {
        "routing_group": "found_group",
        "group_counter": "found_counter",
        "description": "found_description",
    }
    return _build_check_report(
        sheet,
        findings.withColumnsRenamed(renames),
        count_where(findings, _AUDIT_COUNTS),
    )


def find_work_centers_by_tool(sheet: DataFrame, master: MasterData) -> Report:
    """Populate the machines and cavity counts for each request's material and tool."""
    matches = materialize(routings.find_machines(sheet, master))
    machine_lists = routings.list_machines(matches).withColumnsRenamed(
        {"work_centers": "resource", "cavities": "tool_cavity"}
    )
    counts = count_by(machine_lists, "substring_index(match_status, ' (', 1)")
    return {
        **_build_check_report(sheet, machine_lists, counts),
        "expanded": annotate_sheet(sheet, routings.expand_machines(matches)),
    }


def check_tool_plan_exists(sheet: DataFrame, master: MasterData) -> Report:
    """Check whether the MES has tool plan details for each request's material."""
    findings = materialize(materials.check_tool_plan_exists(sheet, master))
    return _build_check_report(sheet, findings, count_by(findings, "tpm_exist"))


def check_version_count(sheet: DataFrame, master: MasterData) -> Report:
    """Count the production versions for each request's material."""
    findings = materialize(materials.check_version_count(sheet, master))
    version_counts = (
        findings.filter("material <> ''").select("material", "version_count").distinct()
    )
    conditions = {
        "materials with versions": "version_count > 0",
        "materials without versions": "version_count = 0",
    }
    return _build_check_report(sheet, findings, count_where(version_counts, conditions))


def lookup_versions_by_group(sheet: DataFrame, master: MasterData) -> Report:
    """List the production versions for each request's routing key."""
    findings = materialize(versions.lookup_versions_by_group(sheet, master))
    requests = findings.select("row_id", "matched").distinct()
    return _build_check_report(
        sheet,
        findings,
        count_where(requests, {"matched": "matched", "not found": "NOT matched"}),
    )


def lookup_versions_by_attributes(sheet: DataFrame, master: MasterData) -> Report:
    """Find the production versions that use each request's resource, tool and lubricant."""
    findings = materialize(versions.lookup_versions_by_attributes(sheet, master))
    conditions = {
        "unique": "match_count = 1",
        "multiple": "match_count > 1",
        "not found": "match_count = 0",
    }
    return _build_check_report(sheet, findings, count_where(findings, conditions))


def lookup_versions_fallback(sheet: DataFrame, master: MasterData) -> Report:
    """Find production versions by routing key, falling back to resource, tool and lubricant."""
    findings = materialize(versions.lookup_versions_fallback(sheet, master))
    return _build_check_report(sheet, findings, count_by(findings, "match_method"))


def check_version_exists(sheet: DataFrame, master: MasterData) -> Report:
    """Check whether a production version exists for each request's routing and alternative BOM."""
    findings = materialize(versions.check_version_exists(sheet, master))
    return _build_check_report(sheet, findings, count_by(findings, "pv_check"))


def check_summary(sheet: DataFrame, master: MasterData) -> Report:
    """Aggregate the result counts of all checks into one table."""
    return {"verdicts": summary.check_summary(sheet, master)}


def _build_check_report(
    sheet: DataFrame, findings: DataFrame, counts: DataFrame
) -> Report:
    """Return the annotated sheet and summary, keeping the sheet's raw material instead of the cleaned one."""
    return {
        SHEET_TABLE: annotate_sheet(sheet, findings.drop("material")).orderBy("row_id"),
        SUMMARY: counts,
    }
