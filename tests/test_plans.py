"""Physical plan tests for the most expensive queries when nothing can be broadcast, including materialized steps."""

import re
from dataclasses import dataclass, field

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from routeworks import queries
from routeworks.operators.changes.steps import Selection
from routeworks.plans.changes import ChangePlan
from tests.plant import make_production_operation
from tests.results import collect_sorted


@dataclass
class QueryPlans:
    texts: list[str] = field(default_factory=list)

    def add(self, df: DataFrame) -> DataFrame:
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        self.texts.append(explain(df._jdf.queryExecution(), "formatted"))
        return df

    def shuffled_columns(self) -> list[str]:
        return re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning",
            "".join(self.texts),
        )

    def scanned_columns(self, table: str) -> list[str]:
        return re.findall(
            rf"Output \[\d+\]: (.*)\nBatched.*\nLocation: .*/{table}\.parquet\]",
            "".join(self.texts),
        )


@pytest.fixture
def plans(monkeypatch) -> QueryPlans:
    """Capture the query plan of every DataFrame that is checkpointed or staged to Parquet."""
    captured_plans = QueryPlans()
    original_checkpoint = DataFrame.checkpoint
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        captured_plans.add(writer._df)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: original_checkpoint(captured_plans.add(df))
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return captured_plans


def test_selection_is_pushed_down_to_scan_and_filters_catalog(plant, plans):
    for material in ("700", "701", "702"):
        plant.routing(
            "1", "any", make_production_operation(), group=material, material=material
        )
        plant.request(
            material=material, action="Delete" if material == "701" else "Add"
        )
    plan = ChangePlan(
        plant.sheet, plant.master, Selection(rows=((2, 3),), action="Add")
    )
    assert (
        collect_sorted(plan.requests, "material")
        == collect_sorted(plan.catalog, "material")
        == [("702",)]
    )
    assert "".join(plans.texts).count("GreaterThanOrEqual(row_id,2)") == len(
        plans.scanned_columns("change_requests")
    )
