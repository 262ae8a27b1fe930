"""Reconstruct the results of previous runs from the run log and the request sheet's result cells."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from routeworks.functions.relational import aggregate, last_per_group
from routeworks.functions.text import cleaned, is_blank, is_in, trimmed
from routeworks.operators.changes.steps import (
    CREATE_VERSION,
    DONE,
    FAILED,
    SKIPPED,
    STEPS_BY_PHASE,
)
from routeworks.operators.requests import (
    MATERIAL_EXPR,
    REQUEST_KEY_EXPR,
    parse_routing_key,
    validate_requests,
)
from routeworks.sources.schemas import RESULT_CELLS
from routeworks.sources.sheets import add_missing_columns

KEY_COLUMNS = ("routing_group", "group_counter")


def _normalize_status(status_expr: str) -> str:
    """Return SQL that maps text to Done, Skipped or Failed, ignoring case and padding. Other text maps to null."""
    cases = " ".join(
        f"WHEN '{status.lower()}' THEN '{status}'" for status in (DONE, SKIPPED, FAILED)
    )
    return f"CASE lower({trimmed(status_expr)}) {cases} END"


def parse_cell_status(cell: str) -> str:
    """Return SQL that extracts the status from a result cell such as 'Done: G/2 inactive'.

    Blank cells yield null, and unrecognized text is treated as Failed.
    """
    status_expr = _normalize_status(f"substring_index({cell}, ':', 1)")
    return (
        f"CASE WHEN NOT {is_blank(cell)} THEN coalesce({status_expr}, '{FAILED}') END"
    )


def parse_cell_message(cell: str) -> str:
    """Return SQL that extracts the message after a result cell's status, or the whole cell if it has no status."""
    return f"""CASE
        WHEN {_normalize_status(f"substring_index({cell}, ':', 1)")} IS NULL THEN nullif({trimmed(cell)}, '')
        ELSE {trimmed(f"get(split({cell}, ':', 2), 1)")}
    END"""


def parse_log_outcomes(run_log: DataFrame) -> DataFrame:
    """Drop log lines with a blank `status` and normalize the rest. Unrecognized values are treated as Failed."""
    status_expr = f"coalesce({_normalize_status('status')}, '{FAILED}')"
    return run_log.filter(f"NOT {is_blank('status')}").selectExpr(
        "* EXCEPT (status)", f"{status_expr} AS status"
    )


def get_finished_row_ids(run_log: DataFrame) -> DataFrame:
    """Return the distinct row ids of requests with at least one Done or Skipped log line."""
    return (
        parse_log_outcomes(run_log)
        .filter(f"status <> '{FAILED}'")
        .select("row_id")
        .distinct()
    )


def get_done_steps(run_log: DataFrame) -> DataFrame:
    """Return the latest log line per request and step, with its `routing_key`, if its status is Done."""
    value_columns = ("status", "message", "material", *KEY_COLUMNS)
    latest = last_per_group(
        parse_log_outcomes(run_log), ["row_id", "step"], ["log_id"], *value_columns
    )
    return latest.filter(f"status = '{DONE}'").selectExpr(
        "row_id",
        "step",
        "log_id",
        f"{MATERIAL_EXPR} AS material",
        f"{REQUEST_KEY_EXPR} AS routing_key",
        "message",
    )


def build_request_history(run_log: DataFrame) -> DataFrame:
    """Return each request's latest result per phase, its `last_statuses` by step, and its `logged_key`.

    Statuses are tracked per step so that an earlier creation does not mark a later deletion as finished.
    """
    log_lines = parse_log_outcomes(run_log).selectExpr(
        "*",
        f"concat_ws(': ', status, nullif({trimmed('message')}, '')) AS result",
        f"struct({cleaned('routing_group')} AS routing_group, {cleaned('group_counter')} AS group_counter) AS key",
    )
    status_entries = ", ".join(
        f"'{step}', max_by(status, log_id) FILTER (WHERE step = '{step}')"
        for steps in STEPS_BY_PHASE.values()
        for step in steps
    )
    return aggregate(
        log_lines,
        ["row_id"],
        *(
            f"max_by(result, log_id) FILTER (WHERE {is_in('step', steps)}) AS result_{phase}"
            for phase, steps in STEPS_BY_PHASE.items()
        ),
        f"map({status_entries}) AS last_statuses",
        "max_by(key, log_id) FILTER (WHERE key.routing_group <> '' AND key.group_counter <> '') AS logged_key",
    )


def validate_with_cell_statuses(sheet: DataFrame) -> DataFrame:
    """Run `validate_requests`, adding per-phase `cell_statuses` parsed from the sheet's result cells."""
    status_fields = ", ".join(
        f"{parse_cell_status(f'result_{phase}')} AS {phase}" for phase in STEPS_BY_PHASE
    )
    parsed_sheet = add_missing_columns(sheet, RESULT_CELLS).withColumn(
        "cell_statuses", expr(f"struct({status_fields})")
    )
    return validate_requests(parsed_sheet, "cell_statuses")


def with_history(requests: DataFrame, run_log: DataFrame) -> DataFrame:
    """Add `last_statuses` to the output of `validate_with_cell_statuses`.

    The most recently logged routing key overrides `request_key`. Result cells do not record which action wrote
    them, so they are only a fallback for phases with no logged result.
    """
    status_entries = ", ".join(
        f"'{step}', if(result_{phase} IS NULL, cell_statuses.{phase}, last_statuses['{step}'])"
        for phase, steps in STEPS_BY_PHASE.items()
        for step in steps
    )
    logged_key = parse_routing_key(
        "logged_key.routing_group", "logged_key.group_counter"
    )
    base_requests = requests.drop("last_statuses")
    return base_requests.join(
        build_request_history(run_log), "row_id", "left"
    ).selectExpr(
        *(name for name in base_requests.columns if name != "request_key"),
        f"map({status_entries}) AS last_statuses",
        f"if(logged_key IS NULL, request_key, {logged_key}) AS request_key",
    )


def get_latest_results(sheet: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return each request's result cells, key cells and `attempts` from the log, falling back to the sheet's cells."""
    cell_columns = (*RESULT_CELLS, *KEY_COLUMNS)
    sheet_values = add_missing_columns(sheet, cell_columns).select(
        "row_id", struct(*cell_columns).alias("own")
    )
    # Aggregate separately: a distinct count alongside the other aggregates would shuffle all their strings twice.
    attempts = aggregate(
        parse_log_outcomes(run_log), ["row_id"], "count(DISTINCT log_id) AS attempts"
    )
    return (
        sheet_values.join(build_request_history(run_log), "row_id", "left")
        .join(attempts, "row_id", "left")
        .selectExpr(
            "row_id",
            *(f"coalesce({name}, own.{name}) AS {name}" for name in RESULT_CELLS),
            *(
                f"coalesce(logged_key.{name}, own.{name}) AS {name}"
                for name in KEY_COLUMNS
            ),
            "coalesce(attempts, 0) AS attempts",
        )
    )


def merge_run_results(sheet: DataFrame, run_log: DataFrame) -> DataFrame:
    """Run `get_latest_results` after cleaning the sheet's key cells the same way as the log's."""
    cleaned_keys = {name: expr(cleaned(name)) for name in KEY_COLUMNS}
    return get_latest_results(
        add_missing_columns(sheet).withColumns(cleaned_keys), run_log
    )


def get_step_messages(results: DataFrame) -> DataFrame:
    """Unpivot to one row per request and possible step, with the `last_message` from its phase's result cell."""
    stack_args = [
        f"'{step}', result_{phase}"
        for phase, steps in STEPS_BY_PHASE.items()
        for step in steps
    ]
    cells = results.selectExpr(
        "row_id", f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (step, cell)"
    )
    return cells.selectExpr(
        "row_id", "step", f"{parse_cell_message('cell')} AS last_message"
    )


def get_reserved_counters(sheet: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return the routing keys used by previous runs, which may not have reached the replica yet."""
    done_rows = add_missing_columns(sheet, (*RESULT_CELLS, *KEY_COLUMNS)).filter(
        f"{parse_cell_status('result_routing')} = '{DONE}'"
    )
    keys = run_log.select(*KEY_COLUMNS).union(done_rows.select(*KEY_COLUMNS))
    return keys.selectExpr(*(f"{cleaned(name)} AS {name}" for name in KEY_COLUMNS))


def parse_versions_from_cells(sheet: DataFrame) -> DataFrame:
    """Parse the created production versions from result cells such as 'Done: 0002 (B1), 0003 (B3)'."""
    version_pattern = r"(?<=Done: |, )([0-9]{4}) \(B([0-9]+)\)"
    creation_rows = sheet.filter("result_version RLIKE '^Done: [0-9]'")
    version_ids, alt_boms = (
        f"regexp_extract_all(result_version, r'{version_pattern}', {group})"
        for group in (1, 2)
    )
    versions = creation_rows.selectExpr(
        "row_id",
        "material",
        f"inline(arrays_zip({version_ids}, {alt_boms})) AS (verid, bom)",
    )
    return versions.selectExpr(
        "row_id",
        "try_cast(bom AS bigint) AS alt_bom",
        f"{MATERIAL_EXPR} AS material",
        "verid",
    )


def parse_versions_from_log(run_log: DataFrame) -> DataFrame:
    """Parse the created production versions from run log messages."""
    log_lines = parse_log_outcomes(run_log.filter(f"step = '{CREATE_VERSION}'"))
    return parse_versions_from_cells(
        log_lines.selectExpr(
            "row_id", "material", "status || ': ' || message AS result_version"
        )
    )


def get_latest_step_statuses(run_log: DataFrame) -> DataFrame:
    """Return the latest non-blank status per request and step."""
    return aggregate(
        parse_log_outcomes(run_log),
        ["row_id", "step"],
        "max_by(status, log_id) AS status",
    )


def get_new_log_lines(incoming_lines: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Deduplicate the incoming log lines and drop those whose `log_id` is already stored."""
    return incoming_lines.distinct().join(
        stored_lines.select("log_id"), "log_id", "left_anti"
    )
