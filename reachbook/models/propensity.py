"""Payment propensity model for reached phones, using only call and SMS features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    log1p,
    max_by,
    struct,
    substring,
    when,
    zeroifnull,
)

from reachbook.functions.outcomes import is_reached, is_success
from reachbook.models.scoring import train_and_score
from reachbook.operators.columns import drop_null_rows
from reachbook.plans.contacts import call_recency_order
from reachbook.schemas import DELIVERED

_CATEGORICAL_FEATURES = ("response_value", "language", "tag1", "tag3", "tag4")
_NUMERIC_FEATURES = (
    "calls",
    "reached_calls",
    "keypresses",
    "mean_listen",
    "longest_listen",
    "texts",
    "delivered",
)


def payment_propensity(
    calls: DataFrame, texts: DataFrame, payments: DataFrame, output: str
) -> DataFrame:
    """Score each reached phone's payment propensity. Numbers ending in 0 or 1 are held out."""
    payers = (
        payments.filter(is_success())
        .selectExpr("phone_number", "true AS paid")
        .distinct()
    )
    examples = (
        phone_features(calls, texts)
        .join(payers, "phone_number", "left")
        .withColumns(
            {
                "paid": isnotnull("paid"),
                "held_out": substring("phone_number", -1, 1).isin("0", "1"),
            }
        )
    )
    return train_and_score(
        examples,
        "phone_number",
        "paid",
        [*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES],
        output,
    )


def phone_features(calls: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each reached phone's log-scaled activity and latest answered call's attributes."""
    duration = col("duration")
    listen_duration = when(is_reached() & (duration >= 0), duration)
    answered_recency = when(is_reached(), struct(*call_recency_order()))
    call_stats = (
        drop_null_rows(calls, "phone_number")
        .groupBy("phone_number")
        .agg(
            count("*").alias("calls"),
            count_if(is_reached()).alias("reached_calls"),
            count("response_value").alias("keypresses"),
            avg(listen_duration).alias("mean_listen"),
            F.max(listen_duration).alias("longest_listen"),
            *(
                max_by(feature, answered_recency).alias(feature)
                for feature in _CATEGORICAL_FEATURES
            ),
        )
    )
    text_stats = texts.groupBy("phone_number").agg(
        count("*").alias("texts"),
        count_if(col("delivery_status") == DELIVERED).alias("delivered"),
    )
    return (
        call_stats.filter("reached_calls > 0")
        .join(text_stats, "phone_number", "left")
        .withColumns(
            {feature: log1p(zeroifnull(feature)) for feature in _NUMERIC_FEATURES}
        )
    )
