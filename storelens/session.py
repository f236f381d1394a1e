"""Session settings that suit storelens jobs.

``configure`` applies them to a builder; every setting can be overridden by
the caller. Adaptive execution re-plans joins and partition counts from
actual sizes at run time (it converts a join to a broadcast only when the
measured side is below the threshold), coalesces small shuffle partitions
and splits skewed ones.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins become broadcasts only when the measured side is under this size.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


# Streaming state kept in RocksDB on local disk (checkpointed to the stream's
# checkpoint folder) instead of executor memory; for large keyed state.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None, **overrides: str) -> SparkSession.Builder:
    """Apply the storelens settings to a session builder.

    ``shuffle_partitions`` is the starting partition count for shuffles;
    adaptive execution coalesces it to the advisory size, so choose it for
    the largest shuffle (the order version choice): about the landed order
    data size divided by 128 MB.
    """
    for key, value in {**SETTINGS, **ROCKSDB_STATE, **overrides}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder


def landed_bytes(spark: SparkSession, landing_dir: str, tables: tuple[str, ...] = ("shop_orders",)) -> int:
    """Bytes on storage of the landed tables (0 for absent ones), from the
    file system's content summary; no data is read."""
    from storelens.sources.landing import landed_path

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for table in tables:
        found = landed_path(spark, landing_dir, table)
        if found is None:
            continue
        path = jvm.org.apache.hadoop.fs.Path(found[0])
        total += int(path.getFileSystem(conf).getContentSummary(path).getLength())
    return total


def shuffle_partitions_for(
    spark: SparkSession,
    landing_dir: str,
    tables: tuple[str, ...] = ("shop_orders",),
    target_bytes: int = 128 * 1024 * 1024,
    expansion: float = 3.0,
    minimum: int = 8,
) -> int:
    """A shuffle partition count for the version choice over ``tables``.

    Compressed Parquet grows when decoded and shuffled, so the stored size is
    multiplied by ``expansion`` before dividing by ``target_bytes`` per
    partition. Adaptive execution coalesces the result downward, so erring
    high costs little while erring low spills; apply it with
    ``spark.conf.set("spark.sql.shuffle.partitions", n)`` before large jobs.
    """
    size = landed_bytes(spark, landing_dir, tables) * expansion
    return max(minimum, int(-(-size // target_bytes)))
