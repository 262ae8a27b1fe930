"""Repair the turn structure of conversations by rank-convergence parallel Viterbi (Maleki et al., 2014).

Rows are numbered globally and split into fixed-size chunks, so a long conversation is spread across many tasks.

1. Each chunk computes its backward costs from a speculative closing vector.
2. Fix-up passes give each chunk its successor's opening vector. The chunk recomputes its costs until they differ
   from the previous ones only by a constant, which usually takes a few rows and leaves its opening vector unchanged.
3. Once the boundary costs agree, each chunk maps every entry state to an exit state. Composing these maps gives each
   chunk's actual entry state, from which it traces its edits.

A chunk containing only duplicates or a single role never converges and just propagates changes. To avoid one pass
per chunk in a long run of these, later passes speculate from products of the chunks' transfer matrices.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, count, groupby
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from routeworks.functions.ordering import Materializer, add_row_numbers
from routeworks.functions.relational import aggregate, null_safe_join, union_all
from routeworks.llm.documents import interim_steps, save_step
from routeworks.llm.role_lattice import (
    DELETE,
    END,
    ZERO_COSTS,
    INSERT,
    KEEP,
    REROLE,
    ROLE_NAMES,
    START,
    STATES,
    UNUSABLE,
    Lattice,
    EditCosts,
)

CHUNK_ROWS = 256
FAULT_TYPES = ("blank", "duplicate", "truncated")

_CHUNK_KEYS = ["conv_id", "chunk"]
_NUM_STATES = len(STATES)
_VECTOR_TYPE = "array<double>"
_ZERO_COSTS_SQL = f"array_repeat(0D, {_NUM_STATES})"
# Maximum number of matrices multiplied in one window partition.
_FAN_IN = 16

_LAST_CHAR_SQL = r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM text), 1)"
_CONTENT_HASH_SQL = (
    "unhex(sha2(concat(to_json(struct(conv_id, role)), text), 256)) AS content"
)


@dataclass(frozen=True)
class RepairResult:
    """`findings` has per-conversation counts of `gaps` in the turn numbers, each of the `FAULT_TYPES`, and
    `illegal` role transitions (anything other than system-user, user-assistant and assistant-user).

    `edits` has one row per input or inserted turn, with `place` as the sort key within a conversation. Each row holds
    the `edit` and its `cost`, the original `turn` and its `fault`, and the repaired `role` and `text`.
    """

    findings: DataFrame
    edits: DataFrame

    @property
    def turns(self) -> DataFrame:
        """The repaired conversations."""
        return self.edits.where(f"edit <> '{DELETE}'").select(
            "conv_id", "place", "role", "text"
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), chunk_rows: int = CHUNK_ROWS
) -> RepairResult:
    """Detect faults in (conv_id, turn, role, text) rows and find the minimum-cost edits that make roles alternate.

    A row's fault is the first that applies: blank, duplicate (same role and text as an earlier row) or truncated
    (does not end in `.`, `!` or `?`). Blank and duplicate rows are always deleted. Roles are identified by their
    first letter. Ties between equal-cost repairs go to the lexicographically smallest edit sequence.

    Rows are ordered by turn (nulls first), then role and text. A null role or text is treated as empty, and a null
    `conv_id` is treated as a regular ID. Repeated rows count as duplicates. Texts are compared in full, regardless
    of length. Other columns are ignored, and empty input produces empty results.
    """
    rows = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "ifnull(role, '') AS role",
        "ifnull(text, '') AS text",
    )
    lattice = Lattice(costs)
    with interim_steps(turns.sparkSession) as save:
        chunks = save_step(_build_chunks(rows, chunk_rows, save))
        boundaries = save_step(
            _resolve_chunk_boundaries(
                chunks.where("chunk + after > 0").select(
                    *_CHUNK_KEYS, "after", "symbols"
                ),
                lattice,
                save,
            )
        )
    return RepairResult(
        _aggregate_findings(chunks),
        _join_texts(
            _backtrack_edits(null_safe_join(chunks, boundaries, _CHUNK_KEYS), lattice),
            rows,
        ),
    )


def audit_conversations(repair: RepairResult, expected: DataFrame) -> DataFrame:
    """Return the findings, `cost`, edit sequence (`audit`) and `repaired_sha256` for each `conv_id` in `expected`.

    The digest covers the repaired `role:text` lines. SHA-256 is sequential, so each conversation streams through
    a single task, which buffers only the audit string. A conversation with no rows gets zero counts and the
    digest of an empty string.
    """
    spark_schema = StructType(
        [
            repair.edits.schema["conv_id"],
            *StructType.fromDDL("cost long, audit string, sha string"),
        ]
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edits = (edit for batch in batches for edit in zip(*batch.to_pydict().values()))
        for records in batched(
            (
                (conv_id, *_summarize_edits(group))
                for conv_id, group in groupby(edits, itemgetter(0))
            ),
            4096,
        ):
            yield pa.record_batch(list(map(list, zip(*records))), arrow_schema)

    sorted_edits = repair.edits.repartition("conv_id").sortWithinPartitions(
        "conv_id", "place"
    )
    summaries = sorted_edits.select(
        "conv_id", "edit", "cost", "role", "text"
    ).mapInArrow(summarize_partition, spark_schema)
    joined = null_safe_join(
        null_safe_join(
            expected.select("conv_id").distinct(), repair.findings, ["conv_id"]
        ),
        summaries,
        ["conv_id"],
    )
    return joined.selectExpr(
        "conv_id",
        *(
            f"if(audit IS NULL, 0, {name}) AS {name}"
            for name in ("gaps", *FAULT_TYPES, "illegal", "cost")
        ),
        "coalesce(audit, '') AS audit",
        "coalesce(sha, sha2('', 256)) AS repaired_sha256",
    )


def _summarize_edits(edits: Iterator[tuple]) -> tuple[int, str, str]:
    total_cost = 0
    audit = bytearray()
    hasher = hashlib.sha256()
    separator = ""
    for _, edit, cost, role, text in edits:
        total_cost += cost
        audit += edit.encode()
        if edit != DELETE:
            hasher.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
    return total_cost, audit.decode(), hasher.hexdigest()


def _build_chunks(rows: DataFrame, chunk_rows: int, save: Materializer) -> DataFrame:
    """Split conversations into chunks, returning one row per chunk.

    Each has a zero-based `chunk` index, its `rows` without text, their `symbols`, and the number of chunks `after` it.
    """

    def hash_text_and_save(sorted_rows: DataFrame) -> DataFrame:
        return save(
            sorted_rows.selectExpr(
                "* EXCEPT (text, origin)",
                f"{_LAST_CHAR_SQL} AS ending",
                _CONTENT_HASH_SQL,
            )
        )

    # Salt with the input partition ID to spread copies of a heavily duplicated row across range partitions.
    salted = rows.withColumn("origin", spark_partition_id())
    numbered = add_row_numbers(
        salted, salted.columns, "line", 0, hash_text_and_save
    ).selectExpr("*", f"line div {chunk_rows} AS cut")
    classified = null_safe_join(
        numbered,
        aggregate(numbered, ["content"], "min(line) AS first_line"),
        ["content"],
    ).selectExpr(
        "*",
        """CASE
            WHEN ending = '' THEN 'blank'
            WHEN line > first_line THEN 'duplicate'
            WHEN ending NOT IN ('.', '!', '?') THEN 'truncated'
        END AS fault""",
    )
    chunks = aggregate(
        classified,
        ["conv_id", "cut"],
        "sort_array(collect_list((line, turn, role, fault, content))) AS rows",
    )
    chunk_ranges = aggregate(
        numbered, ["conv_id"], "min(cut) AS first_cut", "max(cut) AS last_cut"
    )
    previous_roles = numbered.where(f"(line + 1) % {chunk_rows} = 0").selectExpr(
        "conv_id", "cut + 1 AS cut", "role AS role_before"
    )
    role_code_sql = "if(left(row.role, 1) IN ('s', 'u', 'a'), left(row.role, 1), 'x')"
    symbol_sql = f"if(row.fault IS NULL, {role_code_sql}, if(row.fault = 'truncated', upper({role_code_sql}), '{UNUSABLE}'))"
    return null_safe_join(
        null_safe_join(chunks, previous_roles, ["conv_id", "cut"]),
        chunk_ranges,
        ["conv_id"],
    ).selectExpr(
        "conv_id",
        "cut - first_cut AS chunk",
        "last_cut - cut AS after",
        f"array_join(transform(rows, row -> {symbol_sql}), '') || if(cut = last_cut, '{END}', '') AS symbols",
        "role_before",
        "rows",
    )


def _aggregate_findings(chunks: DataFrame) -> DataFrame:
    role_pair_sql = (
        "left(coalesce(get(rows, place - 1).role, role_before), 1) || left(row.role, 1)"
    )
    flagged_rows_sql = f"transform(rows, (row, place) -> (row.turn, row.fault, {role_pair_sql} NOT IN ('su', 'ua', 'au') AS illegal))"
    turn_type = "decimal(20)"
    return aggregate(
        chunks.selectExpr("conv_id", f"inline({flagged_rows_sql})"),
        ["conv_id"],
        f"try_cast(ifnull(max(turn)::{turn_type} - min(turn)::{turn_type} + 1 - count(DISTINCT turn), 0) AS long) AS gaps",
        *(f"count_if(fault = '{fault}') AS {fault}" for fault in FAULT_TYPES),
        "count_if(illegal) AS illegal",
    )


def _resolve_chunk_boundaries(
    chunks: DataFrame, lattice: Lattice, save: Materializer
) -> DataFrame:
    """Compute the final `closing` vector and `entry` state for each chunk of a multi-chunk conversation."""
    max_chunks = chunks.selectExpr("ifnull(max(after), 0) + 1").first()[0]
    reconciled = _reconcile_boundary_costs(chunks, lattice, max_chunks, save)

    def build_transition_matrix(symbols: str, closing: tuple) -> list[float]:
        exit_states = [
            lattice.trace(symbols, closing, entry_state)[1] for entry_state in STATES
        ]
        return [
            0.0 if state == exit_state else inf
            for exit_state in exit_states
            for state in STATES
        ]

    transitions = reconciled.where("after > 0").select(
        "conv_id",
        col("chunk").alias("link"),
        _apply_chunk_udf(
            build_transition_matrix, _VECTOR_TYPE, "symbols", "closing"
        ).alias("matrix"),
    )
    entry_states = _compute_prefix_products(transitions, max_chunks, save).selectExpr(
        "conv_id",
        "link + 1 AS chunk",
        f"int(array_position(slice(matrix, {START * _NUM_STATES + 1}, {_NUM_STATES}), 0D)) - 1 AS entry",
    )
    return null_safe_join(
        reconciled.select(*_CHUNK_KEYS, "closing"), entry_states, _CHUNK_KEYS
    )


def _reconcile_boundary_costs(
    chunks: DataFrame, lattice: Lattice, longest: int, save: Materializer
) -> DataFrame:
    """Run fix-up passes until each chunk's `closing` vector equals its successor's `opening` vector (`due`)."""
    opening_costs = _apply_chunk_udf(
        lambda symbols: lattice.sweep(symbols, ZERO_COSTS)[0], _VECTOR_TYPE, "symbols"
    )
    chunks = chunks.withColumns(
        {"closing": expr(_ZERO_COSTS_SQL), "opening": opening_costs}
    )
    for iteration in count():
        chunks = save(chunks)
        successors = chunks.selectExpr(
            "conv_id", "chunk - 1 AS chunk", "opening AS due"
        )
        stale = null_safe_join(chunks, successors, _CHUNK_KEYS).where("closing <> due")
        if stale.isEmpty():
            break
        unconverged = null_safe_join(
            chunks, stale.select("conv_id").distinct(), ["conv_id"], "left_semi"
        )
        target_costs = (
            _look_ahead(unconverged, lattice, longest, save)
            if iteration
            else successors
        )
        with_targets = null_safe_join(chunks, target_costs, _CHUNK_KEYS).withColumn(
            "due", coalesce("due", "closing")
        )
        updated_opening = _apply_chunk_udf(
            lattice.fix_up, _VECTOR_TYPE, "symbols", "due", "closing", "opening"
        )
        chunks = with_targets.withColumns(
            {"opening": updated_opening, "closing": col("due")}
        ).drop("due")
    return chunks


def _look_ahead(
    chunks: DataFrame, lattice: Lattice, longest: int, save: Materializer
) -> DataFrame:
    """Compute each chunk's target closing vector (`due`) from the transfer matrices of all subsequent chunks."""
    transfer_matrix = _apply_chunk_udf(
        lattice.transfers, _VECTOR_TYPE, "symbols"
    ).alias("matrix")
    matrices = chunks.select(
        "conv_id", "chunk", col("after").alias("link"), transfer_matrix
    )
    cost_exprs = [
        f"least({', '.join(f'matrix[{exit_state * _NUM_STATES + entry_state}]' for exit_state in STATES)})"
        for entry_state in STATES
    ]
    target_sql = ", ".join(
        f"{cost_expr} - array_min(matrix)" for cost_expr in cost_exprs
    )
    return _compute_prefix_products(matrices, longest, save).selectExpr(
        "conv_id", "chunk - 1 AS chunk", f"array({target_sql}) AS due"
    )


def _compute_prefix_products(
    matrices: DataFrame, longest: int, save: Materializer
) -> DataFrame:
    """Replace each `matrix` with the inclusive min-plus prefix product within its conversation, ordered by `link`.

    Each window partition holds at most `_FAN_IN` matrices. Their products are the input to the next recursion level.
    """
    prefix_sql = f"collect_list(matrix) OVER (PARTITION BY conv_id, link div {_FAN_IN} ORDER BY link)"
    product_sql = f"aggregate(slice(matrix, 2, {_FAN_IN}), matrix[0], (product, next) -> {_min_plus_product_sql('product', 'next')})"
    local_products = matrices.withColumn("matrix", expr(prefix_sql)).withColumn(
        "matrix", expr(product_sql)
    )
    if longest <= _FAN_IN:
        return local_products
    local_products = save(
        local_products.withColumn("section", expr(f"link div {_FAN_IN}"))
    )
    section_products = local_products.where(f"(link + 1) % {_FAN_IN} = 0").selectExpr(
        "conv_id", "section AS link", "matrix"
    )
    section_prefixes = _compute_prefix_products(
        section_products, longest // _FAN_IN, save
    )
    section_prefixes = section_prefixes.selectExpr(
        "conv_id", "link + 1 AS section", "matrix AS earlier"
    )
    global_product = expr(
        f"if(earlier IS NULL, matrix, {_min_plus_product_sql('earlier', 'matrix')})"
    )
    return (
        null_safe_join(local_products, section_prefixes, ["conv_id", "section"])
        .withColumn("matrix", global_product)
        .select(*matrices.columns)
    )


def _min_plus_product_sql(left: str, right: str) -> str:
    path_costs_sql = ", ".join(
        f"{left}[cell - cell % {_NUM_STATES} + {k}] + {right}[{k * _NUM_STATES} + cell % {_NUM_STATES}]"
        for k in STATES
    )
    return f"transform(sequence(0, {_NUM_STATES * _NUM_STATES - 1}), cell -> least({path_costs_sql}))"


def _backtrack_edits(chunks: DataFrame, lattice: Lattice) -> DataFrame:
    """Return one row per edit. A null `entry` or `closing` means the chunk starts or ends its conversation."""

    def trace_moves(
        symbols: str, closing: tuple | None, entry_state: int | None
    ) -> list[tuple]:
        path, _ = lattice.trace(symbols, closing or ZERO_COSTS, entry_state or START)
        return [
            (row_index, move.edit, move.cost, ROLE_NAMES.get(move.target))
            for row_index, move in path
        ]

    return_type = "array<struct<row: int, edit: string, cost: long, due: string>>"
    paths = chunks.withColumn(
        "moves",
        _apply_chunk_udf(trace_moves, return_type, "symbols", "closing", "entry"),
    )
    moves_with_rows_sql = f"transform(moves, move -> (move AS move, if(move.edit = '{INSERT}', NULL, rows[move.row]) AS row))"
    return paths.selectExpr(
        *_CHUNK_KEYS, f"posexplode({moves_with_rows_sql}) AS (step, taken)"
    ).selectExpr(
        "conv_id",
        "struct(chunk, step) AS place",
        "taken.move.edit",
        "taken.move.cost",
        "taken.row.turn",
        "taken.row.fault",
        f"CASE edit WHEN '{KEEP}' THEN taken.row.role WHEN '{DELETE}' THEN NULL ELSE taken.move.due END AS role",
        # Retained rows have unique content hashes. Inserts and deletes get per-chunk join keys to avoid skew.
        f"if(edit IN ('{KEEP}', '{REROLE}'), taken.row.content, binary(to_json((conv_id, chunk)))) AS content",
    )


def _join_texts(edits: DataFrame, rows: DataFrame) -> DataFrame:
    texts = aggregate(
        rows.selectExpr(_CONTENT_HASH_SQL, "text"), ["content"], "min(text) AS text"
    )
    edits_with_text = edits.join(texts, "content", "left").drop("content")
    return edits_with_text.withColumn("text", expr(f"if(edit = '{INSERT}', '', text)"))


def _apply_chunk_udf(func: Callable, kind: str, *columns: str) -> Column:
    """Apply a lattice function to each chunk as an Arrow UDF with return type `kind`. Vectors are passed as tuples."""
    arrow_type = to_arrow_type(DataType.fromDDL(kind))

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        values = (
            [
                tuple(value) if isinstance(value, list) else value
                for value in array.to_pylist()
            ]
            for array in arrays
        )
        return pa.array(list(map(func, *values)), arrow_type)

    return arrow_udf(apply_to_batch, kind)(*columns)
