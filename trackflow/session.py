"""SparkSession setup and session-level library configuration."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Use RocksDB because per-track or per-gauge streaming state is too large for the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# TIMESTAMP_MICROS columns have min/max statistics, so Parquet predicate pushdown can skip old rows.
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}
# Queries planned with this setting delete their shuffle files as soon as they finish.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Send rows with array columns to Python in small Arrow batches so buffers are reused instead of reallocated.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}

SESSION_SETTINGS = {
    **ROCKSDB_STATE_SETTINGS,
    **PARQUET_TIMESTAMP_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maximum measured size of a lookup table to broadcast.
BROADCAST_BYTES = "spark.trackflow.broadcastBytes"
# Groups with at most this many rows are never split across tasks.
GROUP_ROWS = "spark.trackflow.groupRows"
# Maximum number of vectors per side that a nearest-neighbour search task compares at a time.
TILE_ROWS = "spark.trackflow.tileRows"
# Approximate bytes of weights fetched per wave of shards within an epoch; may be higher on large clusters.
WAVE_BYTES = "spark.trackflow.waveBytes"

_LIMIT_DEFAULTS = {
    BROADCAST_BYTES: 32 << 20,
    GROUP_ROWS: 25_000,
    TILE_ROWS: 8192,
    WAVE_BYTES: 1 << 30,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("trackflow").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_size_limit(spark: SparkSession, key: str) -> int:
    """Return a trackflow size limit from the session config, or its default."""
    return int(spark.conf.get(key, str(_LIMIT_DEFAULTS[key])))


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count for a large stage: the shuffle partition count, with at least one task per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield a function that waits for the previous action, then runs ``action(*args)`` on a background thread.

    Exiting the context blocks until all actions have finished.
    """
    pending_futures = []

    def wait_for_pending() -> None:
        if pending_futures:
            pending_futures.pop().result()

    def submit(action: Callable[..., Any], *args: Any) -> None:
        wait_for_pending()
        pending_futures.append(
            pool.submit(inheritable_thread_target(spark)(action), *args)
        )

    with ThreadPoolExecutor(1) as pool:
        yield submit
    wait_for_pending()
