"""Compute the shortest edit script between two arrays with dynamic programming in Spark higher-order functions."""

# Edit operation codes, one per script entry. Ties in edit distance go to the lexicographically smallest script.
SAME, CHANGED, ONLY_OLD, ONLY_NEW = "1234"


def edit_script_sql(old: str, new: str) -> str:
    """Build SQL for a struct of the edit `distance` between two array columns and the corresponding `script`.

    Cell (i, j) holds the optimal script for the last i old and last j new elements. Each cell depends only on the
    previous two anti-diagonals, so one `transform` fills a diagonal and only two are retained. Storing the script
    in each cell breaks ties by direct comparison and avoids backtracking through the full table.
    """

    def prepend_edit(cell: str, op_code: str, cost: str = "1") -> str:
        return f"named_struct('distance', {cell}.distance + {cost}, 'script', concat({op_code}, {cell}.script))"

    is_equal = f"{old}[size({old}) - i] <=> {new}[size({new}) - (taken - i)]"
    substitution = prepend_edit(
        "known.earlier[i - 1]",
        f"if({is_equal}, '{SAME}', '{CHANGED}')",
        f"if({is_equal}, 0, 1)",
    )
    cell = f"""CASE WHEN taken - i <= size({new}) THEN least(
        CASE WHEN i > 0 AND i < taken THEN {substitution} END,
        CASE WHEN i > 0 THEN {prepend_edit("known.last[i - 1]", f"'{ONLY_OLD}'")} END,
        CASE WHEN i < taken THEN {prepend_edit("known.last[i]", f"'{ONLY_NEW}'")} END
    ) END"""
    initial_diagonal = "array(named_struct('distance', 0, 'script', ''))"
    return f"""aggregate(
        array_remove(sequence(0, size({old}) + size({new})), 0),
        named_struct('earlier', {initial_diagonal}, 'last', {initial_diagonal}),
        (known, taken) -> named_struct(
            'earlier', known.last, 'last', transform(sequence(0, least(taken, size({old}))), i -> {cell})),
        known -> known.last[size({old})])"""


def element_position_sql(script: str, entry_no: str, gap_code: str) -> str:
    """Build SQL for the 1-based array position of a script entry's element, or null if its code is `gap_code`."""
    prefix = f"left({script}, {entry_no})"
    return f"CASE WHEN NOT endswith({prefix}, '{gap_code}') THEN length(replace({prefix}, '{gap_code}')) END"
