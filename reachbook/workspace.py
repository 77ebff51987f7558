"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder. A cluster must name its own, since a
    temporary folder would exist on one machine only.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reachbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, grouped by Spark application for easier cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/reachbook-{app_id}/{label}-{uuid4().hex}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fail if ``path`` already exists."""
    df.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to the shared directory.

    Downstream steps benefit from column pruning and are planned using the table's actual size.
    """
    return write_table(
        df, new_scratch_path(df.sparkSession, label), partition_by, compression
    )
