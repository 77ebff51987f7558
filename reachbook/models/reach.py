"""Call answer probability model, using only features known before the call is placed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    hour,
    lit,
    log1p,
    to_date,
    weekday,
    zeroifnull,
)

from reachbook.functions.outcomes import is_reached
from reachbook.models.scoring import train_and_score
from reachbook.operators.columns import drop_null_rows
from reachbook.operators.joins import salted_lookup_join
from reachbook.operators.running import with_running_aggregates

HOLDOUT_START_DATE = date(2024, 6, 1)

_CATEGORICAL_FEATURES = ("language", "tag1", "tag2", "tag3", "tag4")
_DERIVED_FEATURES = ("hour", "weekday", "earlier_answers", "earlier_misses")


def call_reach_model(
    calls: DataFrame, output: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Score each timestamped call's answer probability, evaluating on an out-of-time holdout."""
    is_held_out = to_date("sent_on") >= lit(holdout_start.isoformat()).cast("date")
    examples = call_features(calls).withColumns(
        {"reached": is_reached(), "held_out": is_held_out}
    )
    return train_and_score(
        examples,
        "row_no",
        "reached",
        [*_CATEGORICAL_FEATURES, *_DERIVED_FEATURES],
        output,
    )


def call_features(calls: DataFrame) -> DataFrame:
    """Add each timestamped call's hour, weekday and its phone's strictly earlier outcome counts."""
    keys = ["phone_number", "sent_on"]
    calls = drop_null_rows(calls, "sent_on")
    outcome_counts = (
        drop_null_rows(calls, "phone_number")
        .groupBy(*keys)
        .agg(
            count_if(is_reached()).alias("answers"),
            count_if(~is_reached()).alias("misses"),
        )
    )
    totals = {
        f"earlier_{column}": (F.sum, col(column)) for column in ("answers", "misses")
    }
    history = with_running_aggregates(
        outcome_counts,
        ["phone_number"],
        ["sent_on"],
        totals,
        to_date("sent_on"),
        include_current=False,
    )
    return salted_lookup_join(
        calls, history.select(*keys, *totals), keys, "left"
    ).withColumns(
        {
            "hour": hour("sent_on").cast("string"),
            "weekday": weekday("sent_on").cast("string"),
            **{column: log1p(zeroifnull(column)) for column in totals},
        }
    )
