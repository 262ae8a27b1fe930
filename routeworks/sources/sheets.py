"""Load request sheets and the efficiency sheet from CSV, JSON Lines or Parquet files."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType, StructField, StructType

from routeworks.functions.ordering import add_row_numbers
from routeworks.functions.relational import aggregate, null_safe_join
from routeworks.functions.text import cleaned, is_blank
from routeworks.sources import files
from routeworks.sources.schemas import REQUEST_CELLS, RESULT_CELLS, require_columns
from routeworks.sources.scratch import materialize
from routeworks.sources.sinks import CSV_DIALECT, get_report_paths

# Name of the job output table that holds the annotated sheet.
SHEET_TABLE = "sheet"

# Row 1 is the header, so starting at 2 makes generated row ids match spreadsheet row numbers.
FIRST_ROW = 2

# Spreadsheet headers that differ from the column name by more than case and punctuation, in priority order.
HEADER_ALIASES = {
    "work_center_text": ("WorkCenter",),
    "sorting": ("Sorting/ Lubricant",),
    "sorting_capacity": ("Sorting/ Lubricant Capacity",),
    "capacity_pcs": ("Capacity(Pcs/hr)",),
    "routing_group": ("group",),
    "group_counter": ("counter",),
    "result_components": ("RESULT_COMPALLOC",),
    "result_version": ("RESULT_MM02",),
}

FACTOR_COLUMNS = ("work_center", "efficiency", "utilization")

_BY_POSITION = "by_position"
_TEXT_COLUMNS = dict.fromkeys((*REQUEST_CELLS, *RESULT_CELLS), "string")
_COLUMN_TYPES = {"row_id": "bigint", "submitted_at": "timestamp"} | _TEXT_COLUMNS
_FORMAT_BY_SUFFIX = {
    "csv": "csv",
    "json": "json",
    "jsonl": "json",
    "parquet": "parquet",
}


def read_sheet(
    spark: SparkSession,
    path: str,
    required: Iterable[str] = (),
    file_format: str | None = None,
    verify_ids: bool = True,
    allow_repeats: bool = False,
) -> DataFrame:
    """Read a sheet from a file or a folder of files, with request and result columns as strings.

    Known headers get their canonical names and unknown columns pass through. If `path` is a job's output
    folder, the sheet written by that job is read.

    Logs reference rows by `row_id`, so existing ids are preserved. Missing ids continue from the maximum,
    ordered by file name and line. Invalid ids raise an error, as do duplicates unless `allow_repeats` is set
    (a check may output several rows per request). In that case later duplicates get new ids and keep the
    original in `source_row_id`. Disabling `verify_ids` skips id validation and saves a pass over the data.
    """
    raw_df = read_files(spark, path, file_format)
    column_names = canonicalize_headers(raw_df.columns)
    sheet = raw_df.toDF(*column_names)
    require_columns(sheet, required, "The request sheet")
    if "row_id" not in column_names:
        sheet = add_row_numbers(
            _with_file_position(sheet), ["position"], "row_id", FIRST_ROW
        ).select("row_id", "cells.*")
    elif verify_ids:
        sheet = _fill_missing_row_ids(sheet, allow_repeats)
    ordered_dtypes = sorted(sheet.dtypes, key=lambda column: column[0] != "row_id")
    sheet = sheet.selectExpr(
        *(_cast_expr(name, source_type) for name, source_type in ordered_dtypes)
    )
    return (
        sheet
        if "row_id" in column_names
        else sheet.withMetadata("row_id", {_BY_POSITION: True})
    )


def is_numbered_by_position(sheet: DataFrame) -> bool:
    """Return whether row ids were generated from file position, in which case an edit can renumber later rows."""
    return any(
        field.name == "row_id" and _BY_POSITION in field.metadata
        for field in sheet.schema
    )


def read_factors(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained efficiency sheet's `FACTOR_COLUMNS` as raw strings, numbered by `factor_row`."""
    raw_df = read_files(spark, path)
    column_by_header = {_normalize_header(column): column for column in FACTOR_COLUMNS}
    df = raw_df.toDF(
        *(
            column_by_header.pop(_normalize_header(header), f"other_{index}")
            for index, header in enumerate(raw_df.columns)
        )
    )
    require_columns(df, FACTOR_COLUMNS, "The efficiency sheet")
    df = df.selectExpr(*(f"string({column}) AS {column}" for column in FACTOR_COLUMNS))
    return add_row_numbers(
        _with_file_position(df), ["position"], "factor_row", FIRST_ROW
    ).select("factor_row", "cells.*")


def read_files(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read CSV, JSON Lines or Parquet, detected by file extension by default. Types are never inferred for text formats."""
    if not file_format:
        path, file_format = _find_files(spark, path)
    if file_format == "csv":
        return _read_csv(spark, path)
    if file_format == "json":
        return spark.read.options(primitivesAsString=True, mode="FAILFAST").json(path)
    return spark.read.parquet(path)


def add_missing_columns(
    sheet: DataFrame, columns: Sequence[str] = REQUEST_CELLS
) -> DataFrame:
    """Add any missing optional columns as null strings."""
    existing_columns = {name.lower() for name in sheet.columns}
    null_exprs = [
        f"string(NULL) AS {column}"
        for column in columns
        if column not in existing_columns
    ]
    return sheet.selectExpr("*", *null_exprs) if null_exprs else sheet


def canonicalize_headers(headers: Sequence[str]) -> list[str]:
    """Return a unique column name for each header. If several match one column, use the highest-priority alias."""
    index_by_header = {}
    for index, header in enumerate(headers):
        index_by_header.setdefault(_normalize_header(header), index)
    name_by_index = {}
    for column in _COLUMN_TYPES:
        aliases = map(_normalize_header, (column, *HEADER_ALIASES.get(column, ())))
        index = next(
            (index_by_header[alias] for alias in aliases if alias in index_by_header),
            None,
        )
        if index is not None:
            name_by_index[index] = column
    for index, header in enumerate(headers):
        if index not in name_by_index:
            name = header.strip() or "column"
            while name.lower() in map(str.lower, name_by_index.values()):
                name = f"{name}_{index + 1}"
            name_by_index[index] = name
    return [name_by_index[index] for index in range(len(headers))]


def _normalize_header(header: str) -> str:
    return re.sub(r"[\W_]", "", header.lower())


def _cast_expr(name: str, source_type: str) -> str:
    """Build a column's SQL cast. Invalid row ids fail because results reference them; invalid timestamps become null."""
    if name not in _COLUMN_TYPES:
        return "`" + name.replace("`", "``") + "`"
    if name in REQUEST_CELLS and source_type in ("float", "double"):
        # A converted workbook stores material numbers as floats, which a plain cast would format as 7.0E9.
        return f"if({name} = try_cast({name} AS bigint), string(try_cast({name} AS bigint)), string({name})) AS {name}"
    cast_function = "try_cast" if name == "submitted_at" else "cast"
    return f"{cast_function}({name} AS {_COLUMN_TYPES[name]}) AS {name}"


def _detect_format(file_name: str) -> str | None:
    """Detect the format from the file extension, ignoring any compression suffix."""
    suffixes = reversed(file_name.lower().split(".")[1:][-2:])
    return next(
        (
            _FORMAT_BY_SUFFIX[suffix]
            for suffix in suffixes
            if suffix in _FORMAT_BY_SUFFIX
        ),
        None,
    )


def _find_files(spark: SparkSession, path: str) -> tuple[str, str]:
    if file_format := _detect_format(path.rstrip("/").rpartition("/")[2]):
        return path, file_format
    names = [
        name for name in files.entries(spark, path) if not name.startswith(("_", "."))
    ]
    formats = set(filter(None, map(_detect_format, names)))
    if len(formats) == 1:
        return path, formats.pop()
    table_paths = (
        {}
        if formats
        else {name: f"{path}/{name}" for name in names} | get_report_paths(spark, path)
    )
    if SHEET_TABLE in table_paths:
        return _find_files(spark, table_paths[SHEET_TABLE])
    raise ValueError(f"Expected either CSV, JSON or Parquet files at {path}")


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    headers = (
        spark.read.options(**CSV_DIALECT | {"header": False}).csv(path).first() or ()
    )
    schema = StructType([StructField(header or "", StringType()) for header in headers])
    # Fail on mismatched headers to avoid misaligned columns. Spark cannot validate unnamed columns.
    validate_headers = all(headers) and len(
        {header.lower() for header in headers}
    ) == len(headers)
    if not validate_headers:
        schema = StructType(
            [
                StructField(name, StringType())
                for name in canonicalize_headers(schema.names)
            ]
        )
    # Also fail on rows with the wrong number of fields, e.g. from an unquoted 1,200.
    return (
        spark.read.options(
            **CSV_DIALECT, enforceSchema=not validate_headers, mode="FAILFAST"
        )
        .schema(schema)
        .csv(path)
    )


def _fill_missing_row_ids(sheet: DataFrame, allow_repeats: bool) -> DataFrame:
    parsed_id = f"coalesce(try_cast(row_id AS bigint), try_cast({cleaned('string(row_id)')} AS bigint))"
    invalid_id = f"CASE WHEN given IS NULL AND NOT {is_blank('string(row_id)')} THEN string(row_id) END"
    ids_df = sheet.select("row_id").selectExpr(
        f"{parsed_id} AS given", f"{invalid_id} AS unreadable"
    )
    id_counts = aggregate(
        ids_df, ["given"], "count(*) AS lines", "min(unreadable) AS unreadable"
    )
    max_id, has_missing_ids, duplicate_id, invalid_id = id_counts.selectExpr(
        "max(given)",
        "bool_or(given IS NULL)",
        "min(given) FILTER (WHERE lines > 1)",
        "min(unreadable)",
    ).first()
    if invalid_id is not None:
        raise ValueError(
            f"The request sheet has the row_id {invalid_id!r}, which is not a whole number"
        )
    if duplicate_id is not None and not allow_repeats:
        raise ValueError(
            f"The request sheet has row_id {duplicate_id} more than once; leave the id of a new row blank"
        )
    sheet = sheet.withColumn("row_id", expr(parsed_id))
    if duplicate_id is not None:
        sheet = sheet.withColumn("source_row_id", col("row_id"))
    elif not has_missing_ids:
        return sheet

    df = materialize(_with_file_position(sheet).selectExpr("*", "cells.row_id"))
    first_occurrences = aggregate(
        df.filter("row_id IS NOT NULL"), ["row_id"], "min(position) AS owner"
    )
    df = null_safe_join(df, first_occurrences, ["row_id"])
    next_id = FIRST_ROW if max_id is None else max_id + 1
    renumbered_df = add_row_numbers(
        df.filter("NOT position <=> owner"), ["position"], "row_id", next_id
    )
    df = df.filter("position = owner").unionByName(renumbered_df)
    return df.select(
        col("cells").withField("row_id", col("row_id")).alias("cells")
    ).select("cells.*")


def _with_file_position(df: DataFrame) -> DataFrame:
    """Wrap each row of a file scan in a `cells` struct and add a `position` that sorts by file name, then line."""
    position_fields = "input_file_name() AS file, input_file_block_start() AS block, monotonically_increasing_id() AS line"
    return df.selectExpr("struct(*) AS cells", f"struct({position_fields}) AS position")
