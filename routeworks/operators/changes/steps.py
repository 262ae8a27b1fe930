"""Request steps, their execution order, and their state after earlier runs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from routeworks.functions.ordering import add_row_numbers
from routeworks.functions.relational import (
    aggregate,
    add_exists_flag,
    null_safe_join,
    union_all,
)
from routeworks.functions.text import quoted
from routeworks.operators.erp.boms import active_boms
from routeworks.operators.erp.materials import discontinued_materials
from routeworks.rules import ACTIONS, ADD, ASSIGN, DELETE, DISCONTINUED_STATUS
from routeworks.sources.master import MasterData

CREATE_ROUTING = "CreateRouting"
INACTIVATE_ROUTING = "InactivateRouting"
ALLOCATE_COMPONENTS = "AllocateComponents"
CREATE_VERSION = "CreateProductionVersion"
DELETE_VERSION = "DeleteProductionVersion"

# A run finishes one phase for all requests before it starts the next.
PHASES = ("routing", "components", "version")
STEPS_BY_PHASE = {
    "routing": (CREATE_ROUTING, INACTIVATE_ROUTING),
    "components": (ALLOCATE_COMPONENTS,),
    "version": (CREATE_VERSION, DELETE_VERSION),
}

# Statuses of a step attempt, and the resulting states of the step in the next run.
DONE = "Done"
SKIPPED = "Skipped"
FAILED = "Failed"
FINISHED = "Finished"
NOT_RUN = "Not run"
PENDING = "Pending"

# The step to run for a request in each phase, if any. Plating gets a new BOM instead of an allocation.
_STEP_EXPR_BY_PHASE = {
    "routing": f"CASE action WHEN '{ADD}' THEN '{CREATE_ROUTING}' WHEN '{DELETE}' THEN '{INACTIVATE_ROUTING}' END",
    "components": f"""CASE WHEN action = '{ASSIGN}' OR (assign_components AND dept <> 'PLT')
        THEN '{ALLOCATE_COMPONENTS}' END""",
    "version": f"CASE action WHEN '{ADD}' THEN '{CREATE_VERSION}' WHEN '{DELETE}' THEN '{DELETE_VERSION}' END",
}

# Skip reason that applies to every step of a request.
_BLOCKED_REASON_EXPR = f"CASE WHEN discontinued THEN 'material status {DISCONTINUED_STATUS} (not active in this plant)' END"


@dataclass(frozen=True)
class Selection:
    """The subset of a sheet that a run processes. `rows` holds inclusive row ID ranges; empty selects all."""

    rows: tuple[tuple[int, int], ...] = ()
    action: str | None = None
    phases: tuple[str, ...] = PHASES

    def __post_init__(self):
        if self.action not in (None, *ACTIONS):
            raise ValueError(
                f"Unknown action {self.action!r}; use one of {', '.join(ACTIONS)}"
            )
        if not self.phases or not set(self.phases) <= set(PHASES):
            raise ValueError(f"Phases must be among {', '.join(PHASES)}")

    def apply(self, requests: DataFrame) -> DataFrame:
        """Filter validated requests. Invalid rows are reported regardless of the selected action."""
        if self.rows:
            requests = requests.filter(
                " OR ".join(
                    f"row_id BETWEEN {low:d} AND {high:d}" for low, high in self.rows
                )
            )
        if self.action:
            requests = requests.filter(
                f"action = {quoted(self.action)} OR error IS NOT NULL"
            )
        return requests


SELECT_ALL = Selection()


def with_steps(requests: DataFrame, phases: tuple[str, ...] = PHASES) -> DataFrame:
    """Add `<phase>_step`, `<phase>_status` (from earlier runs) and `<phase>_open` for each phase.

    A step is open if its phase is selected and no earlier run has finished it. Statuses are read from
    the `last_statuses` map column, if present.
    """
    has_history = "last_statuses" in requests.columns
    columns = []
    for phase, step in _STEP_EXPR_BY_PHASE.items():
        status = (
            f"try_element_at(last_statuses, {step})" if has_history else "string(NULL)"
        )
        is_unfinished = f"{step} IS NOT NULL AND coalesce({status} = '{FAILED}', true)"
        is_open = is_unfinished if phase in phases else "false"
        columns += [
            f"{step} AS {phase}_step",
            f"{status} AS {phase}_status",
            f"{is_open} AS {phase}_open",
        ]
    return requests.selectExpr("*", *columns).drop("last_statuses", "cell_statuses")


def with_material_attributes(requests: DataFrame, master: MasterData) -> DataFrame:
    """Add the material's `active_boms` (null rather than empty) and its `blocked` reason, if any."""
    material_records = union_all(
        discontinued_materials(master).selectExpr("material", "true AS discontinued"),
        active_boms(master).select("material", "alt_bom"),
    )
    attributes = aggregate(
        material_records,
        ["material"],
        "bool_or(discontinued) AS discontinued",
        "sort_array(collect_set(alt_bom)) AS boms",
    ).selectExpr(
        "material",
        f"{_BLOCKED_REASON_EXPR} AS blocked",
        "CASE WHEN size(boms) > 0 THEN boms END AS active_boms",
    )
    return null_safe_join(requests, attributes, ["material"])


def with_states(decisions: DataFrame) -> DataFrame:
    """Add `<phase>_state` for each phase. A step is not run if an upstream step failed and is not being retried."""
    state_exprs, upstream_failed = [], "false"
    for phase in PHASES:
        state_exprs.append(f"""CASE
                WHEN {phase}_status IN ('{DONE}', '{SKIPPED}') THEN '{FINISHED}'
                WHEN NOT {phase}_open THEN NULL
                WHEN {phase}_skip IS NOT NULL THEN '{SKIPPED}'
                WHEN {upstream_failed} THEN '{NOT_RUN}'
                ELSE '{PENDING}'
            END AS {phase}_state""")
        upstream_failed += f" OR ({phase}_status = '{FAILED}' AND NOT {phase}_open)"
    return decisions.selectExpr("*", *state_exprs)


def explode_steps(
    requests: DataFrame,
    phases: tuple[str, ...],
    *passthrough_columns: str,
    **column_suffixes: str,
) -> DataFrame:
    """Unpivot to one row per request and step, with `passthrough_columns` and a 1-based `phase` number.

    Each keyword argument maps an output column to the suffix of its `<phase>_...` source columns.
    """
    fields = {"step": "step"} | column_suffixes
    stack_rows = [
        f"{phase_number}, "
        + ", ".join(f"{phase}_{suffix}" for suffix in fields.values())
        for phase_number, phase in enumerate(PHASES, start=1)
        if phase in phases
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (phase, {', '.join(fields)})"
    return requests.selectExpr("row_id", *passthrough_columns, stack_expr).filter(
        "step IS NOT NULL"
    )


def with_run_order(steps: DataFrame, output_column: str, start: int = 1) -> DataFrame:
    """Number steps by phase and row. Deletes come first within a phase to free their version numbers."""
    with_sort_key = steps.selectExpr("*", f"action <> '{DELETE}' AS after_deletes")
    return add_row_numbers(
        with_sort_key, ["phase", "after_deletes", "row_id"], output_column, start
    ).drop("after_deletes")


def build_request_steps(
    requests: DataFrame, master: MasterData, phases: tuple[str, ...] = PHASES
) -> DataFrame:
    """Return one row per step with its `run_order`. Expects valid requests with the columns from `with_steps`."""
    flagged = add_exists_flag(
        requests, discontinued_materials(master), ["material"], "discontinued"
    )
    steps = explode_steps(
        flagged, phases, "action", f"{_BLOCKED_REASON_EXPR} AS skip_reason"
    )
    return with_run_order(steps, "run_order").select(
        "row_id", "step", "phase", "skip_reason", "run_order"
    )
