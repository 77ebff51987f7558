"""Helpers for collecting execution metrics from Spark's listener events."""

from contextlib import contextmanager
from typing import NamedTuple

_MAX_METADATA_LENGTH_KEY = "spark.sql.maxMetadataStringLength"


class OperatorMetrics(NamedTuple):
    """A physical plan operator and its recorded counts. ``query`` is the SQL execution ID."""

    query: int
    name: str
    description: str
    counts: dict[str, int]


@contextmanager
def steps_run(spark, name_prefix=""):
    """Yield a list that is populated on exit with operator metrics for the block's queries.

    If ``name_prefix`` is given, only operators whose names start with it are included.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    operators = []

    def iter_scala_seq(sequence):
        return map(sequence.apply, range(sequence.size()))

    def run_marker_query():
        spark.range(0).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    first_execution_id = run_marker_query() + 1
    spark.conf.set(_MAX_METADATA_LENGTH_KEY, 10_000)
    try:
        yield operators
    finally:
        spark.conf.unset(_MAX_METADATA_LENGTH_KEY)
    for execution_id in range(first_execution_id, run_marker_query()):
        metric_pairs = iter_scala_seq(
            status_store.executionMetrics(execution_id).toVector()
        )
        metric_values = {pair._1(): pair._2() for pair in metric_pairs}
        for node in iter_scala_seq(status_store.planGraph(execution_id).allNodes()):
            if not node.name().startswith(name_prefix):
                continue
            counts = {
                metric.name(): int(
                    metric_values[metric.accumulatorId()].replace(",", "")
                )
                for metric in iter_scala_seq(node.metrics())
                if metric.metricType() == "sum"
                and metric.accumulatorId() in metric_values
            }
            operators.append(
                OperatorMetrics(execution_id, node.name().strip(), node.desc(), counts)
            )


@contextmanager
def rows_scanned(spark, path_substring):
    """Yield a list that is populated on exit with the row count of each scan in the block.

    Only scans of paths containing ``path_substring`` are included.
    """
    row_counts = []
    with steps_run(spark, "Scan") as scans:
        yield row_counts
    row_counts += [
        scan.counts["number of output rows"]
        for scan in scans
        if path_substring in scan.description and "number of output rows" in scan.counts
    ]
