"""Tests that wide rows are shuffled only when the result requires them."""

import pytest
from pyspark.sql import DataFrame

from routeworks.operators.changes import history
from routeworks.operators.checks.summary import check_summary
from routeworks.operators.erp.routings import routing_catalog
from routeworks.operators.requests import get_quarantined_rows, validate_requests
from routeworks.plans.changes import ChangePlan
from routeworks.sources.scratch import materialize, stage
from tests.plant import make_final_operation, make_production_operation
from tests.results import get_physical_plan, collect_sorted

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def count_shuffled_rows(df: DataFrame, column: str) -> list[int]:
    """Execute the DataFrame and return the row count of each shuffle that includes `column`."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return counts


def test_work_center_join_does_not_shuffle_operations(plant):
    plant.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    plant.routing("1", "any", make_production_operation(), make_final_operation())
    plant.request()
    work_centers_df = stage(plant.sheet.selectExpr("resource AS work_center"))
    assert "hashpartitioning(arbid" not in get_physical_plan(
        routing_catalog(plant.master, work_centers_df)
    )


def test_quarantine_shuffles_only_rejected_rows(plant):
    for action in ("Delete", "Delete", "Unheard of"):
        plant.request(action=action)
    rejected_df = get_quarantined_rows(
        plant.sheet, materialize(validate_requests(plant.sheet))
    )
    assert count_shuffled_rows(rejected_df, "resource") == [1]
    assert collect_sorted(rejected_df.drop("error")) == collect_sorted(
        plant.sheet.filter("action = 'Unheard of'")
    )


def test_counting_attempts_does_not_reshuffle_log_messages(plant):
    plant.request()
    plan = get_physical_plan(history.get_latest_results(plant.sheet, plant.run_log))
    assert "partial_max_by" in plan
    assert "merge_max_by" not in plan


def test_summary_checks_share_header_and_version_extracts(plant, monkeypatch):
    plant.routing("1", "any", make_production_operation(), make_final_operation())
    plant.request()
    master, extracted_tables = plant.master, []
    original_keyed = master.keyed
    monkeypatch.setattr(
        master,
        "keyed",
        lambda name, *keys: extracted_tables.append(name)
        or original_keyed(name, *keys),
    )
    check_summary(plant.sheet, master)
    assert [
        extracted_tables.count(name)
        for name in ("routing_header", "production_version")
    ] == [1, 1]
