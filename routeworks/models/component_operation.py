"""Predict which operation a BOM component belongs to from the words in its description.

Unlike the keyword rule in the components phase, the model combines the weights of all words, so it can
classify a steel sheet as raw material and a foam sheet as packaging.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame

from routeworks.functions.relational import aggregate
from routeworks.functions.text import trimmed
from routeworks.operators.erp.boms import active_boms, explode_bom_components
from routeworks.rules import PRODUCTION_OPERATION
from routeworks.sources.master import MasterData
from routeworks.sources.scratch import materialize

_BOM_KEY = ["matnr", "stlnr", "stlal"]

# Extract alphabetic tokens only. Sizes and part numbers do not indicate where a component is used.
_WORDS_EXPR = (
    r"regexp_extract_all(lower(coalesce(description, '')), r'\p{L}+', 0) AS words"
)


def suggest_component_operation(master: MasterData, model_path: str) -> DataFrame:
    examples = materialize(build_component_examples(master))
    fit(
        examples.filter("assigned IS NOT NULL AND NOT held_out")
    ).write().overwrite().save(model_path)
    return score(examples, PipelineModel.load(model_path)).drop("description")


def build_component_examples(master: MasterData) -> DataFrame:
    """Return every component of the active BOMs with its `assigned` operation, if any."""
    boms = active_boms(master).select(*_BOM_KEY, "components").distinct()
    return explode_bom_components(boms, *_BOM_KEY).selectExpr(
        *_BOM_KEY,
        "list_position",
        "description",
        f"nullif({trimmed('vornr')}, '') AS assigned",
        "assigned IS NOT NULL AND right(matnr, 1) IN ('0', '5') AS held_out",
    )


def fit(examples: DataFrame) -> PipelineModel:
    """Train on deduplicated (words, operation) pairs, weighted by frequency."""
    tokenized = examples.selectExpr(_WORDS_EXPR, "assigned")
    training = materialize(
        aggregate(tokenized, ["words", "assigned"], "count(*) AS weight")
    )
    if training.isEmpty():
        training = examples.sparkSession.range(1).selectExpr(
            "array('') AS words",
            f"'{PRODUCTION_OPERATION}' AS assigned",
            "1L AS weight",
        )
    label_indexer = StringIndexer(
        inputCol="assigned", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training)
    stages = [
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=2**14, binary=True
        ),
        LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=20, tol=1e-4),
        IndexToString(
            inputCol="prediction", outputCol="suggested", labels=label_indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(training))


def score(components: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a `suggested` column with the operation predicted from `description`."""
    return model.transform(components.selectExpr("*", _WORDS_EXPR)).select(
        *components.columns, "suggested"
    )


def quality(held_out: DataFrame) -> DataFrame:
    return held_out.selectExpr(
        "double(count(*)) AS held_out_rows",
        "avg(double(suggested = assigned)) AS accuracy",
    )
