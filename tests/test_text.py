"""Tests comparing the SQL text expressions with plain Python equivalents."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routeworks.functions import erp, text
from tests.results import collect_in_sheet_order

WHITE_SPACE = "\t\n\v\f\r \x85\xa0        　"
CELLS = st.lists(
    st.none() | st.text("\t\n \xa0　0019..eE+-xé😀", max_size=7),
    min_size=150,
    max_size=200,
)

# Each example runs a Spark job, so use a few examples with many cells each.
HYPOTHESIS_SETTINGS = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=["large_base_example", "too_slow"],
)


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"row_id int, cell {data_type}")
    return collect_in_sheet_order(
        df.selectExpr("row_id", f"{expression('cell')} AS result"), "result"
    )


def as_number(cell):
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cell
    )
    return float(cell) if is_decimal and abs(float(cell)) < 1e15 else None


@HYPOTHESIS_SETTINGS
@given(CELLS)
def test_cell_parsing_matches_python(spark, cells):
    stripped = [(cell or "").strip(WHITE_SPACE) for cell in cells]
    assert evaluate(spark, text.trimmed, cells) == stripped
    assert evaluate(spark, text.is_blank, cells) == [not cell for cell in stripped]
    assert evaluate(spark, text.cleaned, cells) == [
        cell.removesuffix(".0") for cell in stripped
    ]
    assert evaluate(spark, text.number, cells) == [as_number(cell) for cell in stripped]


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            text.trimmed,
            {
                WHITE_SPACE + "a\nb" + WHITE_SPACE: "a\nb",
                "x" * 50_000 + " ": "x" * 50_000,
            },
        ),
        (
            text.cleaned,
            {"12.0.0": "12.0", " .0 ": "", "1.00": "1.00", "a.0b": "a.0b", None: ""},
        ),
        (
            text.cleaned_tool,
            {"0.0": "", " none": "", "NaN": "", "00": "00", "T1.0": "T1"},
        ),
        (
            text.number,
            {
                "1,200": None,
                "85%": None,
                "inf": None,
                "1d": None,
                "1e15": None,
                "٣": None,
                "+1.e2": 100,
            },
        ),
        (erp.counter, {"07": "7", "00": "0", " 10 ": "10", "A1": "A1", None: ""}),
        (erp.alt_bom_number, {"02": 2, " ": 0, None: 0, "Z1": None}),
        (lambda cell: text.zero_pad(cell, 4), {"12": "0012", "123456": "123456"}),
    ],
)
def test_expressions_handle_edge_cases(spark, expression, cases):
    assert evaluate(spark, expression, cases) == list(cases.values())


def test_number_formatting_matches_printf(spark):
    values = [
        0.0,
        8.0,
        -16.0,
        2.5,
        0.0625,
        1.0005,
        0.00012345678,
        1.5e-7,
        100000.5,
        999999.5,
        1234567.0,
        1e14,
    ]
    assert evaluate(spark, text.six_digits, values, "double") == [
        f"{value:g}" for value in values
    ]
    assert evaluate(spark, text.three_decimals, values, "double") == [
        f"{value:.3f}" for value in values
    ]


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "' OR '1' = '1", "${java.version}", "two\nlines"]
)
def test_quoted_escapes_values_as_sql_literals(spark, value):
    assert spark.range(1).selectExpr(text.quoted(value)).first()[0] == value
