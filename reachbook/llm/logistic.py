"""Logistic regression on sets of numbered features, and samples to fit it to."""

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    col,
    count,
    count_if,
    from_json,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from reachbook.workspace import materialize

_EXAMPLES_PER_TASK = 20_000


class LinearModel(NamedTuple):
    """The log-odds of label 1 are the ``intercept`` plus the ``weights`` of a row's features."""

    weights: np.ndarray
    intercept: float


def bounded_sample(rows: DataFrame, at_most: int) -> DataFrame:
    """The rows with the smallest hashes. About twice as many reach the task that picks them."""
    draw = pmod(xxhash64(*rows.columns), 1 << 62)
    likely = rows.filter(draw / (1 << 62) <= 2 * at_most / max(rows.count(), 1))
    return likely.orderBy(draw).limit(at_most)


def fit_logistic(examples: DataFrame, n_features: int, penalty: float) -> LinearModel:
    """Fit to rows with a ``label`` of 0 or 1 and their ``features``, numbered below ``n_features``.

    The L2 ``penalty`` is in rows, so it fades as examples are added. Unless there are features and
    both labels, the model is only the smoothed share of label 1; without examples, that is 5%.
    """
    rows = materialize(
        examples.select(col("label").cast("double"), "features"), "examples"
    )
    total, positive = rows.agg(count("*"), count_if(col("label") == 1)).first()
    if not n_features or positive in (0, total):
        odds = (positive + 0.05) / (total - positive + 0.95)
        return LinearModel(np.zeros(n_features), float(np.log(odds)))

    # SQL can build a sparse vector only from its JSON form.
    present = sort_array(array_distinct("features"))
    sparse = struct(
        lit(0).alias("type"),
        lit(n_features).alias("size"),
        present.alias("indices"),
        array_repeat(lit(1.0), size(present)).alias("values"),
    )
    vector = from_json(
        to_json(struct(sparse.alias("v"))), StructType().add("v", VectorUDT())
    )
    vectors = rows.coalesce(-(-total // _EXAMPLES_PER_TASK)).withColumn(
        "features", vector["v"]
    )
    regression = LogisticRegression(
        regParam=penalty / total, standardization=False, maxIter=40
    )
    fitted = regression.fit(vectors)
    return LinearModel(fitted.coefficients.toArray(), fitted.intercept)
