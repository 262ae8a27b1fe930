"""Parse, validate and deduplicate request sheet rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from routeworks.functions.erp import routing_key
from routeworks.functions.relational import aggregate, null_safe_join
from routeworks.functions.text import (
    cleaned,
    cleaned_tool,
    format_message,
    number,
    is_in,
    quoted,
    strip_leading_zeros,
    zero_pad,
)
from routeworks.rules import ADD, ALL_BOMS, ASSIGN, DELETE, DEPARTMENTS, MATERIAL_WIDTH
from routeworks.sources.schemas import require_columns
from routeworks.sources.sheets import add_missing_columns

# Non-error outcomes assigned by `resolve_duplicate_requests`.
ACCEPTED = "Accepted"
DUPLICATE = "Duplicate"
IS_ACCEPTED = f"outcome = '{ACCEPTED}'"
IS_REJECTED = f"outcome NOT IN ('{ACCEPTED}', '{DUPLICATE}')"

# Values of the assign_components column that are parsed as false.
FALSE_VALUES = ("no", "n", "0", "false")


def parse_routing_key(group_col: str, counter_col: str) -> str:
    """Return a SQL expression for the routing key, null if either column is blank or the counter is 0."""
    counter = strip_leading_zeros(cleaned(counter_col))
    return routing_key(f"nullif({cleaned(group_col)}, '')", f"nullif({counter}, '')")


def parse_alt_bom(text: str) -> str:
    """Return SQL that parses a cleaned alt_bom to 'ALL BOM', a plain number ('2' for '02' or 'B2') or null."""
    digits = rf"nullif(regexp_extract({text}, r'^[Bb]?0*+([0-9]+)\z'), '')"
    return f"if(upper({text}) = '{ALL_BOMS}', '{ALL_BOMS}', {digits})"


MATERIAL_EXPR = strip_leading_zeros(cleaned("material"))
REQUEST_KEY_EXPR = parse_routing_key("routing_group", "group_counter")


def parse_request_columns(
    sheet: DataFrame,
    *,
    required: Sequence[str] = (),
    text: Sequence[str] = (),
    tools: Sequence[str] = (),
    numbers: Sequence[str] = (),
    **derived: str,
) -> DataFrame:
    """Select `row_id`, the material and the given columns, parsing each according to its type.

    `text` columns are cleaned, `tools` also have placeholders removed, `numbers` are cast to double and `derived`
    maps extra column names to SQL expressions. Missing columns are treated as empty unless `required`.
    """
    require_columns(sheet, ["row_id", "material", *required], "The request sheet")
    parsers = ((cleaned, text), (cleaned_tool, tools), (number, numbers))
    columns = (
        {"material": MATERIAL_EXPR}
        | {col: parse(col) for parse, cols in parsers for col in cols}
        | derived
    )
    return add_missing_columns(sheet).selectExpr(
        "row_id", *(f"{sql} AS {name}" for name, sql in columns.items())
    )


def distinct_lookup_keys(requests: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `key_cols`, excluding blank materials.

    Looking up each key once and joining the result back avoids a join explosion between duplicate
    requests and the routings or versions of their material.
    """
    return requests.select(*key_cols).distinct().filter("material <> ''")


def requested_resources(requests: DataFrame) -> DataFrame:
    """Return the distinct resources of the cleaned requests as `work_center`."""
    return requests.selectExpr("resource AS work_center").distinct()


def normalize_requests(sheet: DataFrame) -> DataFrame:
    """Normalize the sheet's keys and add the zero-padded ERP material `matnr` and the formatted `routing_key`."""
    require_columns(sheet, ["material"], "The request sheet")
    column_exprs = {
        "material": MATERIAL_EXPR,
        "matnr": f"if({MATERIAL_EXPR} = '', '', {zero_pad(MATERIAL_EXPR, MATERIAL_WIDTH)})",
        "resource": cleaned("resource"),
        "tool": cleaned_tool("tool"),
        "sorting": cleaned_tool("sorting"),
        "routing_key": f"coalesce({REQUEST_KEY_EXPR}, '')",
        "remark": "coalesce(remark, '')",
    }
    return add_missing_columns(sheet).withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    )


def validate_requests(sheet: DataFrame, *kept: str) -> DataFrame:
    """Parse each request into typed columns and record its first validation failure in `error`.

    The parsed values of an invalid row are undefined. Values that do not apply to the action are null,
    except that `sorting` is '' for a Delete. The sheet columns named in `kept` are passed through.
    """
    parsed_df = parse_request_columns(
        sheet,
        required=["action", "dept", "resource"],
        text=["resource"],
        tools=["tool", "sorting"],
        numbers=[
            "capacity",
            "sorting_capacity",
            "tool_cavity",
            "efficiency",
            "utilization",
        ],
        action_cell=cleaned("action"),
        dept_cell=cleaned("dept"),
        alt_bom_cell=cleaned("alt_bom"),
        assign_components=f"NOT {is_in(f'lower({cleaned("assign_components")})', FALSE_VALUES)}",
        request_key=REQUEST_KEY_EXPR,
        copy_key=parse_routing_key("copy_from_group", "copy_from_gc"),
        **{name: name for name in kept},
    ).selectExpr(
        "*",
        f"""CASE
            WHEN upper(action_cell) IN ('ADD', 'CREATE') THEN '{ADD}'
            WHEN upper(action_cell) = 'DELETE' THEN '{DELETE}'
            WHEN upper(action_cell) = 'ASSIGN COMPONENTS' THEN '{ASSIGN}'
        END AS action""",
        "upper(dept_cell) AS dept",
        f"if(alt_bom_cell = '', '1', {parse_alt_bom('alt_bom_cell')}) AS alt_bom",
    )
    action_error = format_message(
        "Action '{action_cell}' unknown (use Add, Delete, Assign Components)"
    )
    dept_error = format_message("Dept '{dept_cell}' unknown (use MD, AS, PLT, STP)")
    alt_bom_error = format_message(
        "Alt Bom '{alt_bom_cell}' is not a number or ALL BOM"
    )
    add_only_cols = (
        "capacity",
        "sorting_capacity",
        "efficiency",
        "utilization",
        "assign_components",
        "copy_key",
    )
    return parsed_df.selectExpr(
        "row_id",
        *kept,
        f"""CASE
            WHEN action IS NULL THEN {action_error}
            WHEN NOT {is_in("dept", DEPARTMENTS)} THEN {dept_error}
            WHEN material = '' OR resource = '' THEN 'Material or Resource missing'
            WHEN action = '{ADD}' AND sorting <> '' AND sorting_capacity IS NULL
                THEN 'Sorting/ Lubricant Capacity missing'
            WHEN action = '{ADD}' AND capacity IS NULL THEN 'Capacity missing'
            WHEN action <> '{DELETE}' AND alt_bom IS NULL THEN {alt_bom_error}
        END AS error""",
        "action",
        "dept",
        "material",
        "resource",
        "tool",
        "request_key",
        f"if(action = '{DELETE}', '', sorting) AS sorting",
        f"CASE WHEN action <> '{DELETE}' THEN alt_bom END AS alt_bom",
        f"CASE WHEN action = '{ADD}' AND abs(tool_cavity) >= 1 THEN bigint(tool_cavity) END AS tool_cavity",
        *(
            f"CASE WHEN action = '{ADD}' THEN {name} END AS {name}"
            for name in add_only_cols
        ),
    )


def resolve_duplicate_requests(
    requests: DataFrame, key_cols: Sequence[str], value_expr: str, conflict_outcome: str
) -> DataFrame:
    """Fill in null `outcome` values by checking for duplicates and conflicts on `key_cols`.

    Requests that share a key but differ on `value_expr` all get `conflict_outcome`.
    Otherwise the highest `row_id` is accepted and the others are marked as duplicates.
    """
    key_stats_df = aggregate(
        requests.filter("outcome IS NULL"),
        key_cols,
        f"min({value_expr}) <> max({value_expr}) AS disputed",
        "max(row_id) AS last_row",
    )
    outcome_expr = f"""CASE
        WHEN outcome IS NOT NULL THEN outcome
        WHEN disputed THEN {quoted(conflict_outcome)}
        WHEN row_id = last_row THEN '{ACCEPTED}'
        ELSE '{DUPLICATE}'
    END"""
    return (
        null_safe_join(requests, key_stats_df, key_cols)
        .withColumn("outcome", expr(outcome_expr))
        .drop("disputed", "last_row")
    )


def annotate_sheet(
    sheet: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `results` to the sheet on `row_id`, replacing same-named columns and preserving column order."""
    column_names = {name.lower(): name for name in [*sheet.columns, *results.columns]}
    result_cols = [name for name in results.columns if name != "row_id"]
    joined_df = sheet.drop(*result_cols).join(results, "row_id", how)
    return joined_df.select(
        *("`" + name.replace("`", "``") + "`" for name in column_names.values())
    )


def get_quarantined_rows(sheet: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the sheet rows rejected by `validate_requests`, with their raw values and `error`.

    Validation depends only on a row's own values, so valid rows are filtered out before the join to reduce the shuffle.
    """
    validated_df = validate_requests(
        sheet.withColumn("as_typed", struct("*")), "as_typed"
    )
    rejected_df = validated_df.filter("error IS NOT NULL").select("as_typed.*")
    return annotate_sheet(
        rejected_df,
        requests.filter("error IS NOT NULL").select("row_id", "error"),
        "inner",
    )
