"""Roll back steps logged as Done without breaking later changes that depend on them.

An entity is a routing or one of its production versions. Its first logged step implies its original state, and
its last logged step gives its state after the runs. An entity is reverted only if those states differ and the
replica still matches the state after the runs.
"""

from pyspark.sql import DataFrame

from routeworks.functions.erp import IS_ROUTING, alt_bom_number, routing_key
from routeworks.functions.relational import aggregate, null_safe_join, union_all
from routeworks.functions.text import is_in, trimmed
from routeworks.operators.changes.history import get_done_steps
from routeworks.operators.changes.steps import (
    CREATE_ROUTING,
    CREATE_VERSION,
    DELETE_VERSION,
    INACTIVATE_ROUTING,
    STEPS_BY_PHASE,
)
from routeworks.operators.erp.extracts import Extract
from routeworks.operators.erp.routings import catalog_routings
from routeworks.operators.erp.versions import live_versions
from routeworks.rules import INACTIVE_STATUS, RELEASED_STATUS
from routeworks.sources.master import MasterData
from routeworks.sources.scratch import materialize, stage

REACTIVATE_ROUTING = "ReactivateRouting"
RESTORE_VERSION = "RestoreProductionVersion"
UNDO_STEPS = {
    CREATE_ROUTING: INACTIVATE_ROUTING,
    INACTIVATE_ROUTING: REACTIVATE_ROUTING,
    CREATE_VERSION: DELETE_VERSION,
    DELETE_VERSION: RESTORE_VERSION,
}

_ROUTING_KEY_COLUMNS = ["material", "routing_key"]
_VERSION_KEY_COLUMNS = ["material", "verid"]
# An entity with a null `verid` is the routing itself.
_ENTITY_KEY_COLUMNS = [*_ROUTING_KEY_COLUMNS, "verid", "alt_bom"]

# Matches a version label in a log message, e.g. '0004 (B1)' or '0004 (B1, locked)'.
_VERSION_LABEL_PATTERN = r"r'([0-9A-Za-z]+) \(B([0-9]{1,18})(, locked)?\)'"


def plan_rollback(
    run_log: DataFrame, master: MasterData, first_log_id: int = 0
) -> DataFrame:
    """Return the `undo` step or `skip_reason` for each Done step and affected entity, from `first_log_id` onward.

    A routing stays active if it is used by a version that is not rolled back. A version is restored only if its
    routing is active after the rollback and its version number is available by then.
    """
    changes = stage(
        _parse_logged_changes(
            get_done_steps(run_log).filter(f"log_id >= {first_log_id}")
        )
    )
    entities = materialize(
        _get_entity_states(changes.filter("unclear IS NULL"), master)
    )
    entities = null_safe_join(
        entities, _get_routing_end_states(entities), _ROUTING_KEY_COLUMNS
    )
    version_id_usage = aggregate(
        entities.filter("verid IS NOT NULL"),
        _VERSION_KEY_COLUMNS,
        "count_if(present AND NOT to_remove) > 0 AS number_in_use",
        "min(struct(first_line, alt_bom)) FILTER (WHERE to_restore AND ends_active) AS first_claim",
    )
    decisions = null_safe_join(
        null_safe_join(changes, entities, _ENTITY_KEY_COLUMNS),
        version_id_usage,
        _VERSION_KEY_COLUMNS,
    ).selectExpr(
        "*",
        """CASE
            WHEN unclear IS NOT NULL THEN unclear
            WHEN log_id > first_line THEN 'settled with line ' || first_line
            WHEN cancels_out THEN 'already undone by line ' || last_line
            WHEN verid IS NULL AND present IS NULL THEN 'routing not in the replica'
            WHEN NOT (to_remove OR to_restore) THEN 'the replica does not show the step'
            WHEN verid IS NULL AND to_remove AND has_other_versions THEN 'other versions use the routing'
            WHEN verid IS NULL OR to_remove THEN NULL
            WHEN NOT ends_active THEN 'routing will not be active'
            WHEN number_in_use OR struct(first_line, alt_bom) > first_claim THEN 'version number in use'
        END AS skip_reason""",
    )
    undo_cases = " ".join(
        f"WHEN '{step}' THEN '{inverse}'" for step, inverse in UNDO_STEPS.items()
    )
    output_columns = ("log_id", "row_id", "step", *_ENTITY_KEY_COLUMNS, "locked")
    return decisions.selectExpr(
        *output_columns,
        f"if(skip_reason IS NULL, CASE step {undo_cases} END, NULL) AS undo",
        "skip_reason",
    )


def build_rollback_change_sets(plan: DataFrame) -> dict[str, DataFrame]:
    """Split the output of `plan_rollback` into change sets, numbered in the order they must be applied.

    Reactivated routings are set to the released status.
    """
    is_inactivation = f"undo = '{INACTIVATE_ROUTING}'"
    return {
        "1_version_deletes": plan.filter(f"undo = '{DELETE_VERSION}'").select(
            "row_id", *_ENTITY_KEY_COLUMNS
        ),
        "2_routing_updates": plan.filter(
            is_in("undo", (INACTIVATE_ROUTING, REACTIVATE_ROUTING))
        ).selectExpr(
            "row_id",
            *_ROUTING_KEY_COLUMNS,
            f"if({is_inactivation}, 'X', '') AS delkz",
            f"if({is_inactivation}, '{INACTIVE_STATUS}', '{RELEASED_STATUS}') AS statu",
        ),
        "3_version_restores": plan.filter(f"undo = '{RESTORE_VERSION}'").select(
            "row_id", *_ENTITY_KEY_COLUMNS, "locked"
        ),
    }


def _parse_logged_changes(done_steps: DataFrame) -> DataFrame:
    """Return one row per step and entity. `adds` flags creations; `unclear` says why a change cannot be identified."""
    labels_expr = f"regexp_extract_all(if({is_in('step', STEPS_BY_PHASE['version'])}, message, NULL), {_VERSION_LABEL_PATTERN}, 0)"
    parsed_steps = done_steps.selectExpr(
        "*", f"explode_outer({labels_expr}) AS label"
    ).selectExpr(
        "*",
        f"regexp_extract(label, {_VERSION_LABEL_PATTERN}, 1) AS verid",
        f"bigint(regexp_extract(label, {_VERSION_LABEL_PATTERN}, 2)) AS alt_bom",
    )
    changes = aggregate(
        parsed_steps,
        ["log_id", "row_id", "step", *_ENTITY_KEY_COLUMNS],
        "bool_or(label LIKE '%, locked)') AS locked",
    )
    return changes.selectExpr(
        "*",
        f"{is_in('step', (CREATE_ROUTING, CREATE_VERSION))} AS adds",
        f"""CASE
            WHEN verid IS NULL AND NOT {is_in("step", STEPS_BY_PHASE["routing"])} THEN 'the log names no changed rows'
            WHEN routing_key IS NULL OR material = '' THEN 'the log names no routing'
        END AS unclear""",
    )


def _get_entity_states(changes: DataFrame, master: MasterData) -> DataFrame:
    """Return the state of every entity that belongs to a changed material.

    `present` is false for a routing flagged for deletion and null for an entity missing from the replica.
    """
    replica = Extract(master, changes.select("material").distinct())
    key_expr = routing_key(
        trimmed("plnnr"), "if(group_counter = '', '0', group_counter)"
    )
    entity_records = union_all(
        changes.select(*_ENTITY_KEY_COLUMNS, "log_id", "adds"),
        catalog_routings(replica).selectExpr(
            *_ROUTING_KEY_COLUMNS, "NOT flagged AS present"
        ),
        live_versions(replica).selectExpr(
            "material",
            f"if({IS_ROUTING}, {key_expr}, NULL) AS routing_key",
            f"{trimmed('verid')} AS verid",
            f"{alt_bom_number('stlal')} AS alt_bom",
            "true AS present",
        ),
    )
    return aggregate(
        entity_records,
        _ENTITY_KEY_COLUMNS,
        "min(log_id) AS first_line",
        "max(log_id) AS last_line",
        "min_by(adds, log_id) AS first_adds",
        "max_by(adds, log_id) AS last_adds",
        "bool_or(present) AS present",
    ).selectExpr(
        "* EXCEPT (first_adds, last_adds)",
        "first_adds <> last_adds AS cancels_out",
        "(first_adds AND last_adds AND present) IS TRUE AS to_remove",
        "(first_adds OR last_adds) IS FALSE AND present IS NOT TRUE AS to_restore",
    )


def _get_routing_end_states(entities: DataFrame) -> DataFrame:
    """Return whether each routing keeps versions (`has_other_versions`) and is active (`ends_active`) after rollback."""
    return aggregate(
        entities,
        _ROUTING_KEY_COLUMNS,
        "count_if(verid IS NOT NULL AND present AND NOT to_remove) > 0 AS has_other_versions",
        "max(struct(present, to_remove, to_restore)) FILTER (WHERE verid IS NULL) AS own",
    ).selectExpr(
        "* EXCEPT (own)",
        """CASE own.present
            WHEN true THEN has_other_versions OR NOT own.to_remove
            WHEN false THEN own.to_restore
            ELSE false
        END AS ends_active""",
    )
