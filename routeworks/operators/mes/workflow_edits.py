"""Diff workflows against their sources and plan workflow inactivations."""

from pyspark.sql import DataFrame

from routeworks.functions.alignment import (
    CHANGED,
    ONLY_NEW,
    ONLY_OLD,
    SAME,
    edit_script_sql,
    element_position_sql,
)
from routeworks.functions.erp import extract_key_counter, route_name
from routeworks.functions.relational import aggregate, add_exists_flag, null_safe_join
from routeworks.functions.text import cleaned, format_message
from routeworks.operators.erp.routings import catalog_routings
from routeworks.operators.mes.workflow_clones import MATCHED
from routeworks.operators.mes.workflows import (
    SORTED_STEPS_EXPR,
    current_workflows,
    prune_to_workflows,
    with_step_lists,
)
from routeworks.sources.master import MasterData
from routeworks.sources.scratch import stage

INACTIVATE = "Inactivate"

_STATUS_BY_EDIT_CODE = {
    SAME: MATCHED,
    CHANGED: "Renamed",
    ONLY_OLD: "Only in source",
    ONLY_NEW: "Only in target",
}


def compute_step_edits(targets: DataFrame, master: MasterData) -> DataFrame:
    """For each existing target, compute the minimal edit script from the steps of its `source_workflow` to its own.

    Steps are aligned by name and order, so an insertion is one edit regardless of how the other steps were
    renumbered. Workflows are clones of a few templates, so each distinct pair of lists is aligned only once.
    """
    unpivoted = targets.filter("source_workflow IS NOT NULL").selectExpr(
        "target",
        "source_workflow",
        "stack(2, true, target, false, source_workflow) AS (is_target, workflow_name)",
    )
    current = current_workflows(prune_to_workflows(master, unpivoted)).select(
        "workflow_name", "workflow_id"
    )
    step_lists = with_step_lists(
        stage(null_safe_join(unpivoted, current, ["workflow_name"], "inner")), master
    ).selectExpr(
        "*",
        f"coalesce(transform({SORTED_STEPS_EXPR}.step_name, name -> {cleaned('name')}), array()) AS names",
    )
    pairs = aggregate(
        step_lists,
        ["target", "source_workflow"],
        "max(names) FILTER (WHERE NOT is_target) AS old",
        "max(names) FILTER (WHERE is_target) AS new",
    )
    pairs = stage(
        pairs.filter(
            "size(old) + size(new) > 0 AND old IS NOT NULL AND new IS NOT NULL"
        )
    )
    edit_scripts = (
        pairs.select("old", "new")
        .distinct()
        .selectExpr("*", f"inline(array({edit_script_sql('old', 'new')}))")
    )
    edits = null_safe_join(pairs, edit_scripts, ["old", "new"]).selectExpr(
        "*", "explode(sequence(1, length(script))) AS entry_no"
    )
    status_cases = " ".join(
        f"WHEN '{code}' THEN '{status}'"
        for code, status in _STATUS_BY_EDIT_CODE.items()
    )
    return edits.selectExpr(
        "target",
        "entry_no",
        "source_workflow",
        f"CASE substr(script, entry_no, 1) {status_cases} END AS status",
        f"{element_position_sql('script', 'entry_no', ONLY_OLD)} AS target_position",
        f"{element_position_sql('script', 'entry_no', ONLY_NEW)} AS source_position",
        "new[target_position - 1] AS target_step",
        "old[source_position - 1] AS source_step",
        "distance",
    )


def decide_workflow_inactivations(
    inactivations: DataFrame, master: MasterData
) -> DataFrame:
    """Return the first `row_id` and the `outcome` of each workflow whose routing `plan_routing_inactivations` targets.

    A workflow name includes the material and counter but not the group, so another routing that stays active
    may share the workflow. In that case it is not inactivated, and its `reason` identifies that routing.
    """
    join_keys = ["material", "routing_key"]
    target_routings = stage(
        inactivations.filter("target_key IS NOT NULL").selectExpr(
            "row_id",
            "material",
            "target_key AS routing_key",
            f"{route_name('material', extract_key_counter('target_key'))} AS workflow_name",
        )
    )
    target_workflows = aggregate(
        target_routings, ["workflow_name"], "min(row_id) AS row_id"
    )
    # Materials can contain hyphens, so every hyphen-delimited prefix of the name is a candidate material.
    prefix_lengths = target_routings.selectExpr(
        "workflow_name",
        "explode(sequence(1, size(split(workflow_name, '-')))) AS parts",
    )
    pruned = master.near(
        prefix_lengths, material="substring_index(workflow_name, '-', parts)"
    )
    active_routings = catalog_routings(pruned).filter("NOT flagged")
    active_routings = active_routings.selectExpr(
        *join_keys, f"{route_name('material', 'group_counter')} AS workflow_name"
    )
    remaining_routings = active_routings.join(
        target_workflows, "workflow_name", "left_semi"
    ).join(target_routings.select(*join_keys).distinct(), join_keys, "anti")
    dependents = aggregate(
        remaining_routings,
        ["workflow_name"],
        f"min({format_message('{routing_key} of {material}')}) AS needed_by",
    )
    with_found_flag = add_exists_flag(
        target_workflows,
        current_workflows(master, target_workflows),
        ["workflow_name"],
        "found",
    )
    return with_found_flag.join(dependents, "workflow_name", "left").selectExpr(
        "workflow_name",
        "row_id",
        f"if(found, if(needed_by IS NULL, '{INACTIVATE}', 'Still needed'), 'Not found') AS outcome",
        f"if(found, {format_message('active routing {needed_by} uses it')}, 'no current revision in the MES') AS reason",
    )
