"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements are written for clarity rather than scale and share no code with the Spark operators,
so tests can compare the two implementations. A SQL file may select from any other by name.
"""

import re
from functools import cache
from pathlib import Path

_WHITE_SPACE = r"[\s\x0b\x{85}\pZ]"

# Macros available to the SQL files; `@` is the placeholder for the column.
_SQL_MACROS = {
    "as_number": (
        r"CASE WHEN regexp_full_match(trimmed(@), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
        " AND abs(try_cast(trimmed(@) AS DOUBLE)) < 1e15 THEN try_cast(trimmed(@) AS DOUBLE) END"
    ),
    "as_alternative": "CASE WHEN regexp_full_match(trimmed(@), '[0-9]*') THEN ('0' || trimmed(@))::BIGINT END",
    "as_counter": "regexp_replace(trimmed(@), '^0+(.)', '\\1')",
    "cleaned": r"regexp_replace(trimmed(@), '\.0$', '')",
    "trimmed": f"regexp_replace(coalesce(@, ''), '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')",
}


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def names() -> set[str]:
    return set(_read_sql_files())


def load_statement(name: str) -> str:
    return compose_query(_read_sql_files()[name])


def compose_query(query: str) -> str:
    """Build a self-contained statement by prepending the query's dependencies as CTEs and expanding macros."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_read_sql_files()[name]})"
        for name in _resolve_dependencies(query)
    )
    statement = f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query
    for name, template in _SQL_MACROS.items():
        statement = re.sub(
            rf"\b{name}\(([\w.]+)\)",
            template.replace("\\", r"\\").replace("@", r"\1"),
            statement,
        )
    return statement


@cache
def _resolve_dependencies(query: str) -> tuple[str, ...]:
    """Return the names of the SQL files a query transitively depends on, in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query)
        if name in _read_sql_files()
    ]
    return tuple(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_read_sql_files()[name]), name)
        )
    )
