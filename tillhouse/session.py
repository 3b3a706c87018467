"""Spark session setup and execution helpers shared by all jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries keep state for every order or response seen, which is too much for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Response bodies compress about 15x, so even small files and shuffles are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A refresh has more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The codegen cache is per class loader, and no job adds classes that need an isolated loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the plan description after every stage, which is slow for wide tables.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. The tuning does not affect their results."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def force_skew_join_optimization(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily force skew join optimization, even when it adds a shuffle.

    By default Spark leaves a hot key in one task if the next step uses the same key. An explicit
    session setting takes precedence.
    """
    return _default_settings(
        spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
    )


def use_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily target 4 MB partitions, unless sizes are explicitly set on the session.

    A megabyte of compressed bodies takes about half a second to parse. Spark's defaults produce one
    long task per core and often an extra straggler that leaves the other cores idle.
    """
    size_keys = (
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.files.maxPartitionBytes",
    )
    return _default_settings(spark, dict.fromkeys(size_keys, "4m"))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if configured_dir is None and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="tillhouse-")
        )
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Use instead of ``materialize`` for iterative state.

    A checkpoint inherits the size estimate of its plan, which multiplies with every join until it
    stalls the planner. Parquet files report their actual size.
    """
    path = new_scratch_folder(rows.sparkSession, "state")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, measure: str, keep: Callable[[DataFrame], DataFrame] = materialize
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and compute a SQL count or sum over them in the same pass."""
    observation = Observation()
    materialized = keep(rows.observe(observation, F.expr(f"{measure} AS measure")))
    return materialized, observation.get["measure"] or 0


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table and broadcast it if its measured size is within the limit."""
    string_sizes = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    row_bytes = " + ".join([f"{16 * len(rows.columns) + 16}L", *string_sizes])
    materialized, size_bytes = materialize_measured(rows, f"sum({row_bytes})")
    return (
        F.broadcast(materialized) if size_bytes <= MAX_BROADCAST_BYTES else materialized
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order.

    If a job fails, its exception is raised only after the other jobs finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
