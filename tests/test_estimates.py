"""Tests that compare approximate aggregates with exact results and evaluate models on holdout data."""

import math
from bisect import bisect_left, bisect_right
from statistics import median

import pytest

from routeworks.queries import insights, predictions, sql
from tests import messy_plant
from tests.plant import PlantBuilder, make_production_operation
from tests.results import run_sql, collect_sorted


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def messy(spark, tmp_path_factory):
    return messy_plant.populate_plant(
        PlantBuilder(spark, tmp_path_factory.mktemp("messy")), seed=3
    ).folder


@pytest.fixture(params=["sample", "messy"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_material_counts_are_within_tolerance(spark, folder):
    count_rows = run_sql(
        sql.load_statement("materials_per_work_center"), folder
    ).to_pylist()
    exact_counts = {
        (row["werks"], row["work_center"]): row["materials"] for row in count_rows
    }
    estimates = collect_sorted(insights.approx_materials_per_work_center(spark, folder))
    assert len(estimates) == len(exact_counts)
    for werks, work_center, estimate in estimates:
        assert estimate == pytest.approx(
            exact_counts[werks, work_center], rel=0.05, abs=2
        )


def test_approx_percentiles_are_within_rank_tolerance(spark, folder):
    query = "SELECT arbid, list(bmsch ORDER BY bmsch) AS ranked FROM base_quantities WHERE bmsch > 0 GROUP BY arbid"
    sorted_quantities = {
        row["arbid"]: row["ranked"]
        for row in run_sql(sql.compose_query(query), folder).to_pylist()
    }
    estimates = collect_sorted(insights.approx_capacity_percentiles(spark, folder))
    assert len(estimates) == len(sorted_quantities)
    for arbid, count, *percentiles in estimates:
        assert count == len(sorted_quantities[arbid])
        for quantile, value in zip((0.05, 0.5, 0.95), percentiles, strict=True):
            ranks = range(
                bisect_left(sorted_quantities[arbid], value) + 1,
                bisect_right(sorted_quantities[arbid], value) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_capacity_model_median_log_error_is_within_tolerance(spark, sample):
    holdout_rows = (
        predictions.predict_capacity(spark, sample).filter("held_out").collect()
    )
    assert len(holdout_rows) >= 500
    assert (
        median(abs(math.log(row.predicted / row.bmsch)) for row in holdout_rows) <= 0.2
    )


def test_capacity_model_ignores_outliers_and_holdout_labels(plant):
    for node_id in range(1, 21):
        quantity = 5.0 if node_id % 5 == 0 else {3: 4e5, 7: 0.4}.get(node_id, 400.0)
        plant.routing(
            str(node_id),
            "any",
            make_production_operation(
                "M-1" if node_id < 20 else "unseen", bmsch=quantity, umrez=None
            ),
        )
    assert [
        row.predicted for row in plant.ask(predictions.predict_capacity).collect()
    ] == pytest.approx([400] * 20)


@pytest.mark.parametrize(
    ("scale", "rows", "least_area"), [("sf0.01", 500, 0.65), ("sf0.1", 5000, 0.70)]
)
def test_step_failure_model_meets_minimum_auc(
    spark, data_root, scale, rows, least_area
):
    holdout_rows = (
        predictions.predict_step_failure(spark, str(data_root / scale))
        .filter("held_out")
        .collect()
    )
    positive_scores, negative_scores = (
        [row.risk for row in holdout_rows if row.failed == label]
        for label in (True, False)
    )
    auc = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    ) / (len(positive_scores) * len(negative_scores))
    assert len(holdout_rows) >= rows
    assert auc >= least_area


def test_component_operation_model_meets_minimum_accuracy(spark, sample):
    holdout_rows = (
        predictions.suggest_component_operation(spark, sample)
        .filter("held_out")
        .collect()
    )
    assert len(holdout_rows) >= 200
    assert sum(row.suggested == row.assigned for row in holdout_rows) >= 0.92 * len(
        holdout_rows
    )


def test_models_return_valid_predictions_on_messy_data(spark, messy):
    assert all(
        0 < row.predicted < math.inf
        for row in predictions.predict_capacity(spark, messy).collect()
    )
    assert all(
        0 <= row.risk <= 1
        for row in predictions.predict_step_failure(spark, messy).collect()
    )
    assert {
        row.suggested
        for row in predictions.suggest_component_operation(spark, messy).collect()
    } == {"0020"}


def test_models_fall_back_to_defaults_without_training_data(plant):
    plant.routing("1", "any", make_production_operation(plnkn=5))
    plant.request(row_id=5)
    plant.log(5, "CreateRouting", "Failed")
    plant.bom("1", [("1", None, None), ("2", "Carton", "0030")])
    assert collect_sorted(
        plant.ask(predictions.predict_capacity), "held_out", "predicted"
    ) == [(True, 1.0)]
    assert collect_sorted(
        plant.ask(predictions.predict_step_failure), "held_out", "risk"
    ) == [(True, 0.5)]
    assert (
        collect_sorted(plant.ask(predictions.suggest_component_operation), "suggested")
        == [("0020",)] * 2
    )
