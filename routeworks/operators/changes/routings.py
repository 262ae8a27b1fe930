"""Routing phase: create routings by copying a source routing, and inactivate existing ones."""

from pyspark.sql import DataFrame

from routeworks.functions.erp import (
    counter,
    extract_key_counter,
    extract_key_group,
    contains_trial_marker,
)
from routeworks.functions.ordering import add_group_row_numbers
from routeworks.functions.relational import aggregate, null_safe_join
from routeworks.functions.text import parse_digits, format_message, trimmed
from routeworks.operators.changes.layouts import explode_layout_slots
from routeworks.operators.changes.steps import DONE, SKIPPED
from routeworks.operators.erp.routings import catalog_operations
from routeworks.operators.erp.work_centers import machine_names
from routeworks.rules import (
    ADD,
    ASSIGN,
    DELETE,
    INACTIVE_STATUS,
    RELEASED_STATUS,
    STANDARD_UNIT,
    STANDARD_VALUE,
    TEXT_LIMIT,
)
from routeworks.sources.master import MasterData
from routeworks.sources.scratch import stage

# Output columns of `decide_creations` that describe the outcome of the routing phase.
OUTCOME_COLUMNS = (
    "row_id",
    "action",
    "material",
    "description",
    "source",
    "target_key",
    "creates",
    "inactivates",
)


def decide_targets(requests: DataFrame) -> DataFrame:
    """Add `target_key`, the existing routing that a request applies to, and its derived columns.

    Requires the columns from `with_steps`, `with_material_attributes`, `match_routings` and
    `assign_layouts`. If the routing step is not open, the target is the request's own key. A routing
    created by an earlier run is treated as existing even if it has not been replicated yet.
    """
    created_earlier = f"routing_status IN ('{DONE}', '{SKIPPED}') AND length(description) <= {TEXT_LIMIT}"
    return requests.selectExpr(
        "*",
        f"""CASE
            WHEN blocked IS NOT NULL THEN NULL
            WHEN action = '{ASSIGN}' THEN if(match_problem IS NULL AND NOT best.flagged, best.routing_key, NULL)
            WHEN routing_open THEN if(action = '{ADD}' OR match_problem IS NULL, best.routing_key, NULL)
            WHEN action = '{DELETE}' OR best IS NOT NULL OR ({created_earlier}) THEN request_key
        END AS target_key""",
        "coalesce(if(target_key IS NULL, NULL, best.description), description) AS target_description",
        f"target_key IS NOT NULL AND coalesce(best.trial, {contains_trial_marker('description')}) AS target_is_trial",
        "coalesce(if(target_key IS NULL, NULL, best.sorting_center), sorting) AS target_sorting",
        f"""CASE WHEN action = '{DELETE}' AND routing_open THEN coalesce(
            blocked, match_problem, CASE WHEN best.flagged THEN 'already inactive ' || best.routing_key END
        ) END AS inactivation_skip""",
        f"action = '{DELETE}' AND routing_open AND inactivation_skip IS NULL AS inactivates",
    )


def decide_creations(requests: DataFrame) -> DataFrame:
    """Add `routing_skip` and `creates`. Requires the columns from `decide_targets` and `with_copy_source`."""
    inactive_message = format_message(
        "routing inactive {target_key}, untick the deletion flag"
    )
    exists_message = format_message("routing already exists {target_key}")
    is_open_add = f"action = '{ADD}' AND routing_open"
    return requests.selectExpr(
        "*",
        f"""CASE
            WHEN {is_open_add} THEN coalesce(blocked, if(best.flagged, {inactive_message}, {exists_message}), layout_problem, source_problem)
            ELSE inactivation_skip
        END AS routing_skip""",
        f"{is_open_add} AND routing_skip IS NULL AS creates",
    )


def plan_routing_creations(decisions: DataFrame) -> DataFrame:
    """Return one row per Add with the header to insert into the source routing's group, or a skip reason."""
    header_exprs = {
        "source_key": "source.routing_key",
        "routing_group": "source.routing_group",
        "description": "description",
        "status": f"'{RELEASED_STATUS}'",
        "alt_bom": "if(wanted_boms IS NULL, 1, wanted_boms[0])",
    }
    return decisions.filter(f"action = '{ADD}'").selectExpr(
        "row_id",
        "material",
        "routing_skip AS skip_reason",
        "target_key AS existing_key",
        *(
            f"CASE WHEN creates THEN {expr} END AS {name}"
            for name, expr in header_exprs.items()
        ),
    )


def plan_routing_inactivations(decisions: DataFrame) -> DataFrame:
    """Return one row per Delete with the header update that sets the deletion flag, or a skip reason."""
    return decisions.filter(f"action = '{DELETE}'").selectExpr(
        "row_id",
        "material",
        "target_key",
        "inactivation_skip AS skip_reason",
        "CASE WHEN inactivates THEN 'X' END AS delkz",
        f"CASE WHEN inactivates THEN '{INACTIVE_STATUS}' END AS statu",
    )


def plan_operation_changes(decisions: DataFrame, master: MasterData) -> DataFrame:
    """Return the values to set for each slot of each new routing. Null keeps the copied value."""
    slots = null_safe_join(
        explode_layout_slots(decisions.filter("creates")),
        machine_names(master),
        ["work_center"],
    )
    return slots.selectExpr(
        "* EXCEPT (sets_text, machine_name)",
        "CASE WHEN sets_text THEN machine_name END AS op_text",
    )


def plan_setup_defaults(decisions: DataFrame, master: MasterData) -> DataFrame:
    """Return a default setup time for each copied operation that has none, since the ERP requires one."""
    copy_sources = decisions.filter("creates").selectExpr(
        "row_id",
        "source.routing_key AS source_key",
        "source.routing_group AS plnnr",
        "source.plnal",
    )
    missing_setup = catalog_operations(master).filter("vgw01 IS NULL OR vgw01 = 0")
    missing_setup = missing_setup.select(
        "plnnr", "plnal", "plnkn", "vornr", "vgw01", "vge01"
    ).distinct()
    return copy_sources.join(missing_setup, ["plnnr", "plnal"]).selectExpr(
        "row_id",
        "plnkn",
        "source_key",
        "vornr",
        "vgw01 AS old_setup",
        f"double({STANDARD_VALUE}) AS setup",
        f"coalesce(nullif({trimmed('vge01')}, ''), '{STANDARD_UNIT}') AS setup_unit",
    )


def select_new_routings(decisions: DataFrame) -> DataFrame:
    return decisions.filter("creates").select(
        "row_id", "material", "source.routing_group", "description"
    )


def assign_counters(
    routings: DataFrame, master: MasterData, taken: DataFrame
) -> DataFrame:
    """Assign counters to new routings in sheet order, starting after each group's maximum.

    Headers of every plant and state are included, since the ERP never reuses a counter. `taken` lists
    additional (routing_group, group_counter) pairs that may not be replicated yet. Only the groups of
    the new routings are read; the routings are staged so that Spark can filter the scan to a few groups.
    """
    routings = stage(routings)
    headers = master.whole.near(routings, plnnr="routing_group").table("routing_header")
    stored_counters = headers.selectExpr(
        "plnnr AS routing_group", "plnal AS group_counter"
    )
    used_counters = stored_counters.unionByName(
        taken.select("routing_group", "group_counter")
    )
    used_counters = used_counters.join(
        routings.select("routing_group").distinct(), "routing_group", "left_semi"
    )
    max_counters = aggregate(
        used_counters,
        ["routing_group"],
        f"max({parse_digits(counter('group_counter'))}) AS highest",
    )
    numbered = add_group_row_numbers(routings, ["routing_group"], ["row_id"], "offset")
    return null_safe_join(numbered, max_counters, ["routing_group"]).selectExpr(
        "* EXCEPT (highest, offset)",
        "string(coalesce(highest, 0) + offset) AS group_counter",
    )


def to_stored_routings(catalog: DataFrame) -> DataFrame:
    """Convert catalog rows to the schema that `merge_routing_changes` maintains."""
    return catalog.selectExpr(
        "material",
        "routing_group",
        "group_counter AS old_counter",
        "bigint(NULL) AS row_id",
        "group_counter",
        "description",
        "status",
        "flagged",
        "'Unchanged' AS change",
    )


def merge_routing_changes(
    stored: DataFrame, decisions: DataFrame, master: MasterData
) -> DataFrame:
    """Merge routing changes into a stored catalog, without duplicating a routing already created for a request."""
    key_columns = ["material", "routing_group", "group_counter"]
    deletes = decisions.filter("inactivates").selectExpr(
        "row_id",
        "material",
        f"{extract_key_group('target_key')} AS routing_group",
        f"{extract_key_counter('target_key')} AS group_counter",
    )
    updated = null_safe_join(
        stored,
        aggregate(deletes, key_columns, "min(row_id) AS deleted_by"),
        key_columns,
    ).selectExpr(
        "material",
        "routing_group",
        "old_counter",
        "coalesce(deleted_by, row_id) AS row_id",
        "group_counter",
        "description",
        f"if(deleted_by IS NULL, status, '{INACTIVE_STATUS}') AS status",
        "flagged OR deleted_by IS NOT NULL AS flagged",
        "if(deleted_by IS NULL, change, 'Inactivated') AS change",
    )
    pending_inserts = select_new_routings(decisions).join(
        stored.filter("old_counter IS NULL"),
        ["row_id", "material", "description"],
        "left_anti",
    )
    created = assign_counters(pending_inserts, master, taken=stored).selectExpr(
        "*", f"'{RELEASED_STATUS}' AS status", "false AS flagged", "'Created' AS change"
    )
    return updated.unionByName(created, allowMissingColumns=True)
