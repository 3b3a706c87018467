"""Materialize intermediate tables for multi-pass operators."""

from pyspark.sql import DataFrame

from tillhouse.session import materialize_as_table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage with shuffle file cleanup enabled.

    Shuffle files would otherwise fill the executors' disks until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_as_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
