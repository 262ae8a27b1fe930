"""SQL expressions for parsing manually entered cells and formatting values for display.

Every function takes Spark SQL expressions and returns one, for use in `selectExpr`, `where` and
`expr`. Escape user-supplied values with `quoted` first.
"""

from collections.abc import Iterable
from string import Formatter

# Values that spreadsheet exports write to empty tool or sorting cells.
PLACEHOLDERS = ("0", "0.0", "NULL", "NONE", "NAN")

# Limit the magnitude of parsed numbers so that a double represents every integer input exactly.
MAX_NUMERIC_VALUE = "1e15"

# (?U) makes \s match all Unicode whitespace, including the no-break space.
_TRIM_PATTERN = r"(?Us)^\s*+(.*\S)"
_CLEAN_PATTERN = r"(?Us)^\s*+(.*(?=\.0\s*\z)|.*\S)"
_DECIMAL_PATTERN = (
    r"(?U)^\s*+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\s*\z"
)


def quoted(value: str) -> str:
    """Escape and quote a Python string as a SQL literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def is_in(value: str, choices: Iterable[str]) -> str:
    return f"{value} IN ({', '.join(map(quoted, choices))})"


def contains_any(text: str, substrings: Iterable[str]) -> str:
    return (
        "("
        + " OR ".join(
            f"contains({text}, {quoted(substring)})" for substring in substrings
        )
        + ")"
    )


def all_of(*conditions: str) -> str:
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def trimmed(cell: str) -> str:
    """Strip leading and trailing whitespace; null becomes ''."""
    return f"coalesce(regexp_extract({cell}, r'{_TRIM_PATTERN}'), '')"


def is_blank(cell: str) -> str:
    """Check for null, empty or whitespace-only text. Common cases short-circuit before the regex."""
    return rf"({cell} IS NULL OR {cell} IN ('', ' ') OR {cell} NOT RLIKE r'(?U)\S')"


def cleaned(cell: str) -> str:
    """Trim the cell and strip the '.0' suffix that spreadsheets append to numeric identifiers."""
    return f"coalesce(regexp_extract({cell}, r'{_CLEAN_PATTERN}'), '')"


def cleaned_tool(cell: str) -> str:
    """Clean the cell and replace placeholder values with ''."""
    return f"if({is_in(f'upper({cleaned(cell)})', PLACEHOLDERS)}, '', {cleaned(cell)})"


def number(cell: str) -> str:
    """Parse the cell as a double, or return null if it is not a plain decimal (e.g. '1,200', '85%', 'NaN')."""
    value = f"CASE WHEN {cell} RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast({trimmed(cell)} AS double) END"
    # Unlike `abs`, this repeats the value in the condition, so subexpression elimination parses the cell only once.
    return (
        f"CASE WHEN greatest({value}, -{value}) < {MAX_NUMERIC_VALUE} THEN {value} END"
    )


def parse_digits(text: str) -> str:
    """Parse a string of ASCII digits as a bigint, or return null for any other input."""
    return rf"CASE WHEN {text} RLIKE r'^[0-9]+\z' THEN try_cast({text} AS bigint) END"


def strip_leading_zeros(text: str) -> str:
    return f"trim(LEADING '0' FROM {text})"


def zero_pad(text: str, width: int) -> str:
    """Left-pad with zeros. Unlike plain `lpad`, this never truncates longer strings."""
    return f"lpad({text}, greatest(length({text}), {width}), '0')"


def format_message(template: str, **values: str) -> str:
    """Fill each `{name}` field of a template with the given expression, defaulting to the column of that name.

    The result is null if any field is null.
    """
    parts = []
    for text, field, _, _ in Formatter().parse(template):
        if text:
            parts.append(quoted(text))
        if field:
            parts.append(f"string({values.get(field, field)})")
    return f"concat({', '.join(parts)})"


def join_array(values: str, separator: str = ", ") -> str:
    """Join array elements into a string, preserving their order; a null array becomes ''."""
    return f"concat_ws({quoted(separator)}, cast({values} AS array<string>))"


def concat_distinct(value: str, separator: str = ", ") -> str:
    """Aggregate a group's distinct values into a delimited string, in ascending order."""
    return join_array(f"sort_array(collect_set({value}))", separator)


def three_decimals(value: str) -> str:
    """Format to three decimals. Unlike `format_string`, `format_number` rounds the binary value half to even."""
    return f"format_number({value}, '0.000')"


def six_digits(value: str) -> str:
    """Format with at most six significant digits and no trailing zeros, like printf's %g."""
    scientific = f"format_number({value}, '0.#####E00')"
    exponent = f"int(substring_index({scientific}, 'E', -1))"
    return f"""CASE
        WHEN {value} = rint({value}) AND abs({value}) BETWEEN 1 AND 999999 THEN string(bigint({value}))
        WHEN {exponent} < -4 THEN lower({scientific})
        WHEN {exponent} > 5 THEN replace({scientific}, 'E', 'e+')
        ELSE format_number(double({scientific}), '0.#########')
    END"""
