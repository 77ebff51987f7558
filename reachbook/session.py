"""SparkSession setup with tuning defaults for these jobs. The settings do not affect results."""

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when all partitions of one side are this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Links and import pairs never expire, so streaming state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "reachbook") -> SparkSession:
    """Get or create a session. Settings passed to ``spark-submit`` override the defaults."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    submit_conf = spark.sparkContext.getConf()
    for setting, value in DEFAULT_SETTINGS.items():
        if not submit_conf.contains(setting):
            spark.conf.set(setting, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for work whose cost is not proportional to input size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
