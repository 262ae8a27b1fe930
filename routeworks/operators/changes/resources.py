"""Moving a material to another machine, as the Add of a new routing and the Delete of its old one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from routeworks.functions.erp import extract_key_counter, extract_key_group
from routeworks.functions.relational import aggregate, null_safe_join
from routeworks.functions.text import cleaned, format_message
from routeworks.operators.changes.components import bom_labels
from routeworks.operators.erp.search import join_on_description
from routeworks.operators.erp.versions import versions_by_routing
from routeworks.operators.requests import (
    DUPLICATE,
    IS_ACCEPTED,
    distinct_lookup_keys,
    resolve_duplicate_requests,
    validate_requests,
)
from routeworks.rules import ADD, DELETE
from routeworks.sources.master import MasterData
from routeworks.sources.schemas import RESULT_CELLS, require_columns
from routeworks.sources.scratch import materialize
from routeworks.sources.sheets import add_missing_columns

CHANGE_RESOURCE = "Change Resource"
REPLACE = "Replace"
IS_REPLACED = f"outcome = '{REPLACE}'"

_LOOKUP_KEY = ["material", "named_key", "tool"]

# Row ids of a request's Add and Delete. The Add comes first because it may copy the routing being deleted.
_ADD_ROW = "2 * row_id - 1"
_DELETE_ROW = "2 * row_id"


def validate_resource_changes(sheet: DataFrame) -> DataFrame:
    """The Change Resource requests, validated as Adds without a key. Their own `named_key` means the old routing."""
    require_columns(
        sheet, ["action", "dept", "material", "resource"], "The request sheet"
    )
    resource_changes = sheet.filter(
        f"upper({cleaned('action')}) = '{CHANGE_RESOURCE.upper()}'"
    )
    adds = validate_requests(resource_changes.withColumn("action", lit(ADD)))
    return adds.withColumnRenamed("request_key", "named_key").selectExpr(
        "*", "string(NULL) AS request_key"
    )


def decide_replacements(
    adds: DataFrame, catalog: DataFrame, master: MasterData
) -> DataFrame:
    """Enrich each planned Add with the routing it replaces, that routing's `old_versions` count, and the `outcome`.

    A routing is replaced only if the match is unambiguous, its replacement can be created, and all requests
    for that routing agree on the replacement.
    """
    classified = null_safe_join(
        adds, _find_routings_to_replace(adds, catalog), _LOOKUP_KEY
    ).selectExpr(
        "*",
        """CASE
            WHEN candidates IS NULL THEN 'Not found'
            WHEN candidates > 1 THEN 'Ambiguous'
            WHEN old_resource = resource THEN 'Unchanged'
            WHEN NOT creates THEN 'Blocked'
        END AS outcome""",
    )
    key_columns = ["material", "old_key"]
    resolved = resolve_duplicate_requests(
        materialize(classified), key_columns, "description", "Conflict"
    )
    versions = versions_by_routing(master).withColumnRenamed("routing_key", "old_key")
    with_version_counts = null_safe_join(
        resolved,
        aggregate(versions, key_columns, "count(*) AS old_versions"),
        key_columns,
    )
    return with_version_counts.withColumn(
        "outcome", F.expr(f"if({IS_ACCEPTED}, '{REPLACE}', outcome)")
    )


def replacement_outcomes(decisions: DataFrame, invalid: DataFrame) -> DataFrame:
    """Return one row per request with its planned replacement, or the `reason` its routing is not replaced."""
    plan_exprs = {
        "source_key": "source.routing_key",
        "description": "description",
        "new_alt_boms": bom_labels("version_boms"),
        "deleted_versions": "coalesce(old_versions, 0)",
    }
    valid = decisions.selectExpr(
        "row_id",
        "outcome",
        "old_key",
        "old_resource",
        "CASE WHEN outcome = 'Blocked' THEN routing_skip END AS skip_reason",
        *(
            f"CASE WHEN {IS_REPLACED} THEN {expr} END AS {name}"
            for name, expr in plan_exprs.items()
        ),
        f"""CASE outcome
            WHEN 'Not found' THEN 'no active routing with this key or tool'
            WHEN 'Ambiguous' THEN {format_message("{candidates} routings match, fill group / group counter")}
            WHEN 'Unchanged' THEN {format_message("{old_key} already runs on {resource}")}
            WHEN 'Blocked' THEN routing_skip
            WHEN 'Conflict' THEN {format_message("other requests want another successor for {old_key}")}
            WHEN '{DUPLICATE}' THEN {format_message("a later request replaces {old_key}")}
        END AS reason""",
    )
    rejected = invalid.selectExpr("row_id", "'Invalid' AS outcome", "error AS reason")
    return valid.unionByName(rejected, allowMissingColumns=True)


def to_request_pairs(sheet: DataFrame, decisions: DataFrame) -> DataFrame:
    """Build a request sheet with an Add and a Delete per replacement, linked to the original by `source_row_id`."""
    old_routings = decisions.filter(IS_REPLACED).selectExpr(
        "row_id", "struct(old_key, old_resource) AS source_row_id"
    )
    requests = (
        add_missing_columns(sheet)
        .drop("source_row_id", *RESULT_CELLS)
        .join(old_routings, "row_id")
    )
    add_exprs = {
        "row_id": _ADD_ROW,
        "action": f"'{ADD}'",
        "routing_group": "string(NULL)",
        "group_counter": "string(NULL)",
    }
    delete_exprs = {
        "row_id": _DELETE_ROW,
        "action": f"'{DELETE}'",
        "resource": "coalesce(nullif(source_row_id.old_resource, ''), resource)",
        "routing_group": extract_key_group("source_row_id.old_key"),
        "group_counter": extract_key_counter("source_row_id.old_key"),
    }
    adds, deletes = (
        _with_expr_columns(requests, exprs | {"source_row_id": "row_id"})
        for exprs in (add_exprs, delete_exprs)
    )
    return adds.union(deletes)


def to_decision_pairs(decisions: DataFrame) -> DataFrame:
    """Build the decisions for the rows from `to_request_pairs`, updating only the columns that change sets read."""
    replacements = decisions.filter(IS_REPLACED)
    delete_exprs = {
        "row_id": _DELETE_ROW,
        "action": f"'{DELETE}'",
        "target_key": "old_key",
        "creates": "false",
        "inactivates": "true",
        "component_boms": "NULL",
        "version_boms": "NULL",
    }
    return _with_expr_columns(replacements, {"row_id": _ADD_ROW}).union(
        _with_expr_columns(replacements, delete_exprs)
    )


def _with_expr_columns(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def _find_routings_to_replace(adds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the `candidates` per distinct lookup key, including the routing key and machine for unique matches."""
    lookup_keys = distinct_lookup_keys(adds, _LOOKUP_KEY)
    candidates = catalog.filter("NOT flagged").selectExpr(
        "*", "explode(array(routing_key, NULL)) AS named_key"
    )
    return aggregate(
        join_on_description(
            lookup_keys,
            candidates,
            ["material", "named_key"],
            ["if(named_key IS NULL, tool, '')"],
        ),
        _LOOKUP_KEY,
        "count(*) AS candidates",
        "CASE WHEN count(*) = 1 THEN max(routing_key) END AS old_key",
        "CASE WHEN count(*) = 1 THEN max(production_center) END AS old_resource",
    )
