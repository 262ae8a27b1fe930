"""Version phase: add and delete production versions."""

from pyspark.sql import DataFrame

from routeworks.functions.ordering import add_group_row_numbers
from routeworks.functions.relational import aggregate, null_safe_join, union_all
from routeworks.functions.text import parse_digits, join_array, format_message, trimmed
from routeworks.operators.changes.components import (
    NO_ACTIVE_BOM,
    OVERSIZED_BOM,
    bom_label,
    bom_labels,
)
from routeworks.operators.erp.versions import live_versions, versions_by_routing
from routeworks.rules import ADD, DELETE, TEXT_LIMIT
from routeworks.sources.master import MasterData

# Version numbers at or above this limit are reserved for special uses and excluded from the current maximum.
VERSION_LIMIT = 5000

# Output columns of `decide_versions` that `plan_version_deletes` and `plan_version_inserts` read.
OUTCOME_COLUMNS = (
    "row_id",
    "action",
    "material",
    "blocked",
    "inactivation_skip",
    "request_key",
    "target_key",
    "target_description",
    "alt_bom",
    "version_boms",
)

_ROUTING_KEY_COLUMNS = ["material", "routing_key"]

# A Delete removes the versions for its requested key even if that routing no longer exists.
_VERSION_ROUTING_KEY_EXPR = (
    f"if(action = '{DELETE}', coalesce(target_key, request_key), target_key)"
)

# Applied to 'material NUL description', so that one compiled pattern can be reused for every material.
_MATERIAL_AFTER_HYPHEN = r"(?Us)^([^\x00]*)\x00(?:(.*?)\s*-\s*\1)?"


def version_text(bom_number: str) -> str:
    """Return SQL for '<routing description> B<bom_number>', removing the first ' - <material>' if too long."""
    short_description = trimmed(
        f"regexp_replace(concat(material, char(0), target_description), r'{_MATERIAL_AFTER_HYPHEN}', '$2')"
    )
    full_text = f"concat(target_description, ' ', {bom_label(bom_number)})"
    return f"if(length({full_text}) > {TEXT_LIMIT}, concat({short_description}, ' ', {bom_label(bom_number)}), {full_text})"


def decide_versions(requests: DataFrame, master: MasterData) -> DataFrame:
    """Add the target's `existing_versions`, `version_skip`, and the `version_boms` that need a version.

    Requires the columns from `decide_creations` and `with_wanted_boms`. An inactive alternative BOM
    still gets a version; the plan only warns about it.
    """
    existing_versions = aggregate(
        versions_by_routing(master),
        _ROUTING_KEY_COLUMNS,
        f"{join_array('sort_array(collect_list(label))')} AS existing_versions",
        "collect_set(alt_bom) AS covered_boms",
    )
    texts_expr = f"transform(missing_boms, number -> {version_text('number')})"
    too_long_message = format_message(
        "Production version text longer than {limit}: '{overlong_text}'",
        limit=str(TEXT_LIMIT),
    )
    joined = null_safe_join(
        requests.selectExpr("*", f"{_VERSION_ROUTING_KEY_EXPR} AS routing_key"),
        existing_versions,
        _ROUTING_KEY_COLUMNS,
    )
    return joined.selectExpr(
        "*",
        "array_except(wanted_boms, coalesce(covered_boms, array())) AS missing_boms",
        f"get(filter({texts_expr}, text -> length(text) > {TEXT_LIMIT}), 0) AS overlong_text",
        f"""CASE
            WHEN NOT version_open THEN NULL
            WHEN action = '{DELETE}' THEN {_deletion_skip_reason("existing_versions IS NOT NULL")}
            WHEN blocked IS NOT NULL THEN blocked
            WHEN wanted_boms IS NULL THEN '{NO_ACTIVE_BOM}'
            WHEN creates THEN NULL
            WHEN target_key IS NULL THEN 'no routing to attach the version to'
            WHEN target_is_trial THEN {format_message("trial routing {target_key}, no production version")}
            WHEN size(missing_boms) = 0 THEN 'versions exist: ' || existing_versions
            ELSE {too_long_message}
        END AS version_skip""",
        "CASE WHEN version_open AND version_skip IS NULL THEN missing_boms END AS version_boms",
    ).drop("routing_key", "covered_boms", "missing_boms", "overlong_text")


def find_missing_versions(decisions: DataFrame) -> DataFrame:
    """Return one row per Add with the alternative BOMs that need a new version, or a skip reason."""
    return decisions.filter(f"action = '{ADD}'").selectExpr(
        "row_id",
        "version_skip AS skip_reason",
        f"{bom_labels('version_boms')} AS new_alt_boms",
    )


def plan_version_deletes(decisions: DataFrame, master: MasterData) -> DataFrame:
    """Return one row per Delete and version to remove. A Delete that removes none gets one row with a skip reason."""
    deletes = decisions.filter(f"action = '{DELETE}'").selectExpr(
        "row_id",
        "material",
        "blocked",
        "inactivation_skip",
        f"{_VERSION_ROUTING_KEY_EXPR} AS routing_key",
    )
    versions = versions_by_routing(master).selectExpr(
        *_ROUTING_KEY_COLUMNS,
        "string(NULL) AS blocked",
        "verid",
        "alt_bom",
        "version_text",
    )
    return null_safe_join(
        deletes, versions, [*_ROUTING_KEY_COLUMNS, "blocked"]
    ).selectExpr(
        "row_id",
        "material",
        "routing_key AS target_key",
        "verid",
        "alt_bom",
        "version_text",
        f"{_deletion_skip_reason('verid IS NOT NULL')} AS skip_reason",
    )


def plan_version_inserts(
    decisions: DataFrame,
    deletes: DataFrame,
    master: MasterData,
    reserved: DataFrame | None = None,
) -> DataFrame:
    """Return the versions to insert, each with either a `verid` or an `error`.

    IDs are assigned per material in sheet order, starting after the highest ID remaining after `deletes`.
    `reserved` holds inserts from earlier runs, which may not be replicated yet. Their IDs count as
    used, and a retried step reuses its own IDs, so retries cannot create duplicates.
    """
    new_versions = decisions.selectExpr(
        "*", "explode(version_boms) AS number"
    ).selectExpr(
        "row_id",
        "number AS alt_bom",
        "material",
        "target_key",
        f"{version_text('number')} AS version_text",
    )
    used_ids = _exclude_deleted_versions(
        live_versions(master).selectExpr("material", f"{trimmed('verid')} AS verid"),
        deletes,
    )
    if reserved is None:
        return _assign_version_ids(new_versions, used_ids)
    join_keys = ["row_id", "alt_bom", "material"]
    reserved_ids = aggregate(reserved, join_keys, "max(verid) AS verid")
    newly_assigned = _assign_version_ids(
        new_versions.join(reserved_ids, join_keys, "left_anti"),
        union_all(used_ids, reserved.select("material", "verid")),
    )
    return union_all(newly_assigned, new_versions.join(reserved_ids, join_keys))


def to_stored_versions(versions: DataFrame) -> DataFrame:
    """Convert `versions_by_routing` rows to the schema that `merge_version_changes` maintains."""
    return versions.selectExpr(
        "material",
        "verid",
        "routing_key",
        "alt_bom",
        "version_text",
        "locked",
        "bigint(NULL) AS row_id",
    )


def merge_version_changes(
    stored: DataFrame, deletes: DataFrame, inserts: DataFrame
) -> DataFrame:
    """Merge changes into the stored versions. Deletes are applied first, so an insert may reuse an ID."""
    valid_inserts = inserts.filter("error IS NULL").selectExpr(
        "material",
        "verid",
        "target_key AS routing_key",
        "alt_bom",
        "version_text",
        "false AS locked",
        "row_id",
    )
    upsert_keys = ["material", "verid", "row_id"]
    unchanged = null_safe_join(
        _exclude_deleted_versions(stored, deletes),
        valid_inserts.select(*upsert_keys),
        upsert_keys,
        "left_anti",
    )
    return union_all(unchanged, valid_inserts)


def _assign_version_ids(new_versions: DataFrame, used_ids: DataFrame) -> DataFrame:
    """Add `verid` or `error` to the new versions, given the (material, verid) pairs in use."""
    id_stats = aggregate(
        used_ids.selectExpr("material", f"{parse_digits('verid')} AS number"),
        ["material"],
        f"max(number) FILTER (WHERE number < {VERSION_LIMIT}) AS highest",
        f"bool_or(number = {VERSION_LIMIT}) AS limit_taken",
    )
    validated = new_versions.selectExpr(
        "*",
        f"""CASE
            WHEN length(version_text) > {TEXT_LIMIT} THEN 'text too long'
            WHEN alt_bom IS NULL THEN '{OVERSIZED_BOM}'
        END AS fault""",
    )
    numbered = add_group_row_numbers(
        validated, ["material", "fault"], ["row_id", "alt_bom"], "offset"
    )
    limit_checked = null_safe_join(numbered, id_stats, ["material"]).selectExpr(
        "*",
        "coalesce(highest, 0) + offset AS number",
        f"""CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN number > {VERSION_LIMIT} OR (number = {VERSION_LIMIT} AND limit_taken) THEN 'no free version number'
        END AS error""",
    )
    return limit_checked.selectExpr(
        *new_versions.columns,
        "if(error IS NULL, lpad(number, 4, '0'), NULL) AS verid",
        "error",
    )


def _exclude_deleted_versions(versions: DataFrame, deletes: DataFrame) -> DataFrame:
    deleted_keys = (
        deletes.filter("verid IS NOT NULL").select("material", "verid").distinct()
    )
    return null_safe_join(versions, deleted_keys, ["material", "verid"], "left_anti")


def _deletion_skip_reason(has_versions: str) -> str:
    no_routing_message = format_message(
        "no routing ({reason})",
        reason="coalesce(inactivation_skip, 'routing not found')",
    )
    return f"""CASE
        WHEN blocked IS NOT NULL THEN blocked
        WHEN routing_key IS NULL THEN {no_routing_message}
        WHEN NOT {has_versions} THEN 'no production version on ' || routing_key
    END"""
