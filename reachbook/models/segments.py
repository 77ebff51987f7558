"""K-means segmentation of phones by contact volume and engagement."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count_if, expr, lit, log1p

from reachbook.functions.outcomes import flag_click, is_reached, is_success
from reachbook.operators.columns import union_by_name, drop_null_rows
from reachbook.workspace import materialize, write_table

COUNT_COLUMNS = ("calls", "reached_calls", "texts", "clicks", "successes")


def contact_segments(
    calls: DataFrame,
    texts: DataFrame,
    payments: DataFrame,
    output: str,
    num_segments: int = 5,
) -> DataFrame:
    """Return each phone's activity counts and k-means ``segment``, fitted on log-scaled counts.

    Writes ``model`` and a ``centres`` table, on the same log scale, under ``output``.
    """
    activity = materialize(activity_counts(calls, texts, payments), "activity")
    if activity.isEmpty():
        return activity.withColumn("segment", lit(0))
    features = array_to_vector(array(*map(log1p, COUNT_COLUMNS))).alias("features")
    # Many phones have identical counts, so cluster the distinct points, weighted by frequency.
    weighted_points = activity.groupBy(*COUNT_COLUMNS).count().select(features, "count")
    # Only the row solver handles fewer points than clusters.
    model = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        solver="row",
        maxIter=100,
        seed=1,
    ).fit(weighted_points)
    model.save(f"{output}/model")
    centres = [
        (segment, *centre.tolist())
        for segment, centre in enumerate(model.clusterCenters())
    ]
    centres_df = calls.sparkSession.createDataFrame(
        centres, ["segment", *COUNT_COLUMNS]
    )
    write_table(centres_df, f"{output}/centres")
    return model.transform(activity.select("*", features)).drop("features")


def activity_counts(
    calls: DataFrame, texts: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` for each phone that appears in any of the three channels."""
    events = union_by_name(
        [
            calls.select(
                "phone_number",
                expr("true AS calls"),
                is_reached().alias("reached_calls"),
            ),
            texts.selectExpr("phone_number", "true AS texts"),
            payments.select(
                "phone_number",
                (flag_click() == 1).alias("clicks"),
                is_success().alias("successes"),
            ),
        ]
    )
    return (
        drop_null_rows(events, "phone_number")
        .groupBy("phone_number")
        .agg(*(count_if(column).alias(column) for column in COUNT_COLUMNS))
    )
