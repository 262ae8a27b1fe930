"""Deduplicate runs of consecutive lines across the corpus, using only built-in Spark functions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from routeworks.functions.relational import aggregate, null_safe_join
from routeworks.llm.documents import (
    DOC_KEY_COLUMNS,
    enrich_documents,
    select_keyed_text,
    let_sql,
)

# Use two independent hashes, since a single 64-bit hash would collide across the windows of a large corpus.
_WINDOW_HASH_COLUMNS = ["hash_high", "hash_low"]
_POSITION_STRUCT = "struct(doc_id, text_hash, first_line)"


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove every line covered by a duplicate of an earlier window of `window_size` consecutive lines.

    Lines are split on line feeds and compared exactly. Blank lines do not count towards a window, but are removed
    if they fall inside a removed one. Occurrences are ordered by document and then by line position, so
    duplicates within a document are removed too. Overlapping windows merge into one range of removed lines.

    Returns every row with its remaining `text`, its original `n_lines` and `n_removed_lines`. A text
    with all lines removed becomes empty. Null texts and texts shorter than a window are unchanged.
    See `documents` for duplicate rows, null ids and extra columns.
    """
    if window_size < 1:
        raise ValueError("A window has at least one line")
    lines_sql = r"split(document.text, '\n')"
    retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), fact.covered), place -> lines[place])"
    deduplicated_text_sql = let_sql(
        "lines", lines_sql, rf"array_join({retained_lines_sql}, '\n')"
    )
    return enrich_documents(
        docs,
        find_duplicate_lines(docs, window_size),
        text=f"IF(fact.covered IS NULL, document.text, {deduplicated_text_sql})",
        n_lines=f"IF(document.text <> '', size({lines_sql}), 0)",
        n_removed_lines="coalesce(array_size(fact.covered), 0)",
    )


def find_duplicate_lines(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the zero-based positions of the lines to remove, as `covered`, per document with a duplicate window.

    Only hashes and positions are shuffled. Partial aggregation reduces a very frequent window to one row per task
    before its first occurrence is selected, and adaptive query execution handles the skew in the join back.
    """
    windows = _hash_line_windows(select_keyed_text(docs), window_size)
    window_stats = aggregate(
        windows,
        _WINDOW_HASH_COLUMNS,
        f"min({_POSITION_STRUCT}) AS first_place",
        "count(*) AS occurrences",
    )
    duplicates = null_safe_join(
        windows, window_stats.filter("occurrences > 1"), _WINDOW_HASH_COLUMNS, "inner"
    ).filter(f"{_POSITION_STRUCT} > first_place")
    covered_lines_sql = "array_distinct(flatten(collect_set(sequence(first_line, last_line)))) AS covered"
    return aggregate(duplicates, DOC_KEY_COLUMNS, covered_lines_sql)


def _hash_line_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return one row per sliding window of `window_size` non-blank lines, with its hash and first and last line."""
    line_hashes_sql = r"""
        array_compact(transform(split(text, '\n'), (line, place) -> IF(
            line RLIKE '\\S', named_struct('place', place, 'high', xxhash64(line), 'low', xxhash64(1, line)), NULL)))
    """
    high_args, low_args = (
        ", ".join(f"lines[top + {offset}].{field}" for offset in range(window_size))
        for field in ("high", "low")
    )
    windows_sql = f"""
        transform(slice(lines, 1, greatest(size(lines) - {window_size - 1}, 0)), (line, top) -> named_struct(
            'hash_high', xxhash64({high_args}), 'hash_low', xxhash64({low_args}),
            'first_line', line.place, 'last_line', lines[top + {window_size - 1}].place))
    """
    return texts.select(
        *DOC_KEY_COLUMNS, inline(expr(let_sql("lines", line_hashes_sql, windows_sql)))
    )
