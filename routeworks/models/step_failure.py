"""Predict the probability that a request step fails on its first attempt, using logistic regression on request fields."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from routeworks.functions.relational import aggregate, union_all
from routeworks.functions.text import cleaned, cleaned_tool
from routeworks.operators.changes.history import parse_log_outcomes
from routeworks.operators.changes.steps import FAILED
from routeworks.operators.requests import REQUEST_KEY_EXPR, parse_request_columns
from routeworks.rules import ALL_BOMS
from routeworks.sources.scratch import materialize

# All features are low-cardinality, so the training data aggregates to a small table of weighted combinations.
REQUEST_FEATURES = {
    "dept": f"upper({cleaned('dept')})",
    "machine_kind": f"regexp_extract(upper({cleaned('resource')}), '^[A-Z]{{0,2}}', 0)",
    "all_boms": f"upper({cleaned('alt_bom')}) = '{ALL_BOMS}'",
    "has_sorting": f"{cleaned_tool('sorting')} <> ''",
    "has_tool": f"{cleaned_tool('tool')} <> ''",
    "has_key": f"{REQUEST_KEY_EXPR} IS NOT NULL",
}
FEATURES = ["step", *REQUEST_FEATURES]


def predict_step_failure(
    sheet: DataFrame, run_log: DataFrame, model_path: str
) -> DataFrame:
    examples = materialize(build_first_attempt_examples(sheet, run_log))
    fit(examples.filter("NOT held_out")).write().overwrite().save(model_path)
    return score(examples, PipelineModel.load(model_path)).select(
        "row_id", "step", "failed", "held_out", "risk"
    )


def build_first_attempt_examples(sheet: DataFrame, run_log: DataFrame) -> DataFrame:
    """Join each logged step's first-attempt failure label to its request features. The holdout split is by request."""
    first_attempts = aggregate(
        parse_log_outcomes(run_log),
        ["row_id", "step"],
        f"min_by(status = '{FAILED}', log_id) AS failed",
    )
    return first_attempts.join(
        parse_request_columns(sheet, held_out="row_id % 5 = 0", **REQUEST_FEATURES),
        "row_id",
    )


def fit(examples: DataFrame) -> PipelineModel:
    weighted = aggregate(examples, [*FEATURES, "failed"], "count(*) AS weight")
    # Add one example with null features per class so the fit is well defined even if the log lacks one or both classes.
    prior = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "id = 1 AS failed", "1L AS weight"
    )
    stages = [
        FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=2**12),
        LogisticRegression(
            weightCol="weight",
            regParam=1e-4,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        ),
    ]
    training = union_all(weighted, prior).selectExpr("*", "double(failed) AS label")
    return Pipeline(stages=stages).fit(materialize(training))


def score(steps: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a `risk` column with the failure probability predicted from the `FEATURES` columns."""
    return model.transform(steps).select(
        *steps.columns, vector_to_array("probability")[1].alias("risk")
    )


def quality(held_out: DataFrame) -> DataFrame:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    auc = evaluator.evaluate(held_out.selectExpr("risk", "double(failed) AS label"))
    return held_out.selectExpr(
        "double(count(*)) AS held_out_rows", f"{auc}D AS area_under_roc"
    )
