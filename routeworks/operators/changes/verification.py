"""Reconcile the steps logged as Done against the ERP replica."""

from pyspark.sql import DataFrame

from routeworks.functions.relational import aggregate, null_safe_join, union_all
from routeworks.operators.changes.history import get_done_steps
from routeworks.operators.changes.steps import (
    ALLOCATE_COMPONENTS,
    CREATE_ROUTING,
    CREATE_VERSION,
    DELETE_VERSION,
    INACTIVATE_ROUTING,
)
from routeworks.operators.erp.routings import catalog_routings
from routeworks.operators.erp.versions import versions_by_routing
from routeworks.sources.master import MasterData
from routeworks.sources.scratch import materialize

NO_KEY, NOT_CONFIRMED = "No key", "Not confirmed"

_ROUTING_KEY_COLUMNS = ["material", "routing_key"]

# Maps each step to its inverse step and the condition that the replica should satisfy afterwards.
_STEP_POSTCONDITIONS = {
    CREATE_ROUTING: (INACTIVATE_ROUTING, "active"),
    INACTIVATE_ROUTING: (CREATE_ROUTING, "NOT active"),
    CREATE_VERSION: (DELETE_VERSION, "versioned"),
    DELETE_VERSION: (CREATE_VERSION, "NOT versioned"),
}


def verify_steps(run_log: DataFrame, master: MasterData) -> DataFrame:
    """Add a `verdict` to the routing and version steps from `get_done_steps`. Steps later reverted are 'Overtaken'."""
    done_steps = materialize(
        get_done_steps(run_log.filter(f"step <> '{ALLOCATE_COMPONENTS}'"))
    )
    routing_records = union_all(
        done_steps.select(*_ROUTING_KEY_COLUMNS, "step", "log_id"),
        catalog_routings(master)
        .filter("NOT flagged")
        .selectExpr(*_ROUTING_KEY_COLUMNS, "true AS active"),
        versions_by_routing(master).selectExpr(
            *_ROUTING_KEY_COLUMNS, "true AS versioned"
        ),
    )
    undo_map_entries = ", ".join(
        f"'{step}', max(log_id) FILTER (WHERE step = '{inverse_step}')"
        for step, (inverse_step, _) in _STEP_POSTCONDITIONS.items()
    )
    flag_exprs = (f"count({name}) > 0 AS {name}" for name in ("active", "versioned"))
    routing_states = aggregate(
        routing_records,
        _ROUTING_KEY_COLUMNS,
        *flag_exprs,
        f"map({undo_map_entries}) AS undone",
    )
    postcondition_cases = " ".join(
        f"WHEN '{step}' THEN {postcondition}"
        for step, (_, postcondition) in _STEP_POSTCONDITIONS.items()
    )
    return null_safe_join(done_steps, routing_states, _ROUTING_KEY_COLUMNS).selectExpr(
        *done_steps.columns,
        f"""CASE
            WHEN routing_key IS NULL OR material = '' THEN '{NO_KEY}'
            WHEN try_element_at(undone, step) > log_id THEN 'Overtaken'
            WHEN CASE step {postcondition_cases} END THEN 'Confirmed'
            ELSE '{NOT_CONFIRMED}'
        END AS verdict""",
    )
