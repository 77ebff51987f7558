"""Training, persistence, scoring and evaluation of a binary classifier."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from reachbook.operators.columns import union_by_name
from reachbook.workspace import materialize, write_table

# Categorical values are hashed, so no vocabulary is collected and the model size is fixed.
FEATURE_SLOTS = 1 << 14
# L2 penalty, divided by the row count: it shrinks rare categories' weights and weakens with more data.
REG_STRENGTH_ROWS = 10.0


def train_and_score(
    examples: DataFrame,
    key_col: str,
    label_col: str,
    feature_cols: Sequence[str],
    output: str,
) -> DataFrame:
    """Train on the examples that are not ``held_out``, then score all with the saved model.

    Writes ``model``, ``scores`` and the holdout metrics (``quality``) under ``output``.
    """
    examples = materialize(
        examples.select(key_col, "held_out", label_col, *feature_cols), "examples"
    )
    train(examples.filter("NOT held_out"), label_col, feature_cols).save(
        f"{output}/model"
    )
    scored = score(examples, f"{output}/model").select(
        key_col, "held_out", label_col, "score"
    )
    scored = write_table(scored, f"{output}/scores")
    write_table(
        evaluate_scores(scored.filter("held_out"), label_col), f"{output}/quality"
    )
    return scored


def train(
    examples: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> PipelineModel:
    """Fit a logistic regression for a boolean label on numeric and string features."""
    # Add one featureless example per class so fitting works even if a class, or all data, is missing.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    train_df = union_by_name(
        [examples.withColumn("label", col(label_col).cast("double")), prior]
    )
    hasher = FeatureHasher(
        inputCols=[*feature_cols], outputCol="features", numFeatures=FEATURE_SLOTS
    )
    regression = LogisticRegression(
        regParam=REG_STRENGTH_ROWS / train_df.count(),
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add a ``score`` column with the saved model's positive-class probability."""
    predictions = PipelineModel.load(model_path).transform(examples)
    positive_probability = vector_to_array(col("probability"))[1]
    return predictions.select(*examples.columns, positive_probability.alias("score"))


def evaluate_scores(scored: DataFrame, label_col: str) -> DataFrame:
    """Return a single row of ranking and calibration metrics.

    The area under the ROC curve is null unless both classes are present.
    """
    labelled = scored.withColumn("label", col(label_col).cast("double"))
    summary = labelled.agg(
        count("*").alias("examples"),
        avg("label").alias("positive_share"),
        avg("score").alias("mean_score"),
    )
    auc = None
    if 0 < (summary.first().positive_share or 0) < 1:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
    return summary.withColumn("area_under_roc", lit(auc).cast("double"))
