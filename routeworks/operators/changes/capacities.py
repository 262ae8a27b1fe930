"""Update the base quantities of existing routings from the requested capacities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from routeworks.functions.relational import null_safe_join
from routeworks.functions.text import format_message
from routeworks.operators.checks.operations import approx_equal
from routeworks.operators.erp.routings import ROUTING_ID
from routeworks.operators.requests import IS_ACCEPTED, resolve_duplicate_requests
from routeworks.rules import ADD, ROUTING_LIST_TYPE
from routeworks.sources.scratch import materialize

# Catalog columns that describe the production and final operations.
CATALOG_COLUMNS = (
    "production_node",
    "production_qty",
    "cavity",
    "final_node",
    "final_qty",
)

CONFLICT, UPDATE = "Conflict", "Update"

_OPERATION_KEY = [*ROUTING_ID, "plnkn"]


def compute_quantity_outcomes(add_requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute old and new production and final operation quantities for each Add with exactly one active match.

    The production quantity is the requested shots per hour. The final quantity is that value times the routing's
    own cavity count. Requests that disagree on an operation are all marked as conflicts, regardless of material.
    """
    join_keys = ["material", "routing_key", "seniority"]
    matched = add_requests.filter("blocked IS NULL AND active_count = 1").select(
        "row_id", "capacity", "material", "best.routing_key", "best.seniority"
    )
    proposed_updates = null_safe_join(matched, catalog, join_keys, "inner").selectExpr(
        "row_id",
        "routing_key",
        f"'{ROUTING_LIST_TYPE}' AS plnty",
        "routing_group AS plnnr",
        "plnal",
        """stack(2,
            'production', production_node, production_qty, capacity,
            'final', final_node, final_qty, capacity * coalesce(nullif(cavity, 0), 1)
        ) AS (role, plnkn, old_qty, new_qty)""",
        "string(NULL) AS outcome",
    )
    resolved = resolve_duplicate_requests(
        materialize(proposed_updates.filter("plnkn IS NOT NULL")),
        ["routing_key", "plnkn"],
        "new_qty",
        CONFLICT,
    )
    outcome_expr = f"if({IS_ACCEPTED}, if({approx_equal('old_qty', 'new_qty')}, 'Unchanged', '{UPDATE}'), outcome)"
    return resolved.withColumn("outcome", expr(outcome_expr))


def build_quantity_updates(outcomes: DataFrame) -> DataFrame:
    """Build the change set, with one row per operation whose base quantity changes."""
    return outcomes.filter(f"outcome = '{UPDATE}'").select(
        "row_id", *_OPERATION_KEY, "role", "old_qty", "new_qty"
    )


def left_out(
    add_requests: DataFrame, invalid_requests: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return the Add requests that match no operation, each with a `reason`."""
    inactive_message = format_message("routing inactive {key}", key="best.routing_key")
    no_operation_message = format_message(
        "routing {key} has no production or final operation", key="best.routing_key"
    )
    unmatched = add_requests.join(outcomes, "row_id", "left_anti").selectExpr(
        "row_id",
        f"coalesce(blocked, match_problem, if(best.flagged, {inactive_message}, {no_operation_message})) AS reason",
    )
    return unmatched.union(
        invalid_requests.filter(f"action = '{ADD}'").select("row_id", "error")
    )


def merge_quantities(operations: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply base quantity updates to the `routing_operation` rows. The merge is idempotent."""
    merged = operations.join(
        updates.select(*_OPERATION_KEY, "new_qty"), _OPERATION_KEY, "left"
    )
    return merged.withColumn("bmsch", coalesce("new_qty", "bmsch")).select(
        *operations.columns
    )
