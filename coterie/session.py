"""Spark session configuration and session-level utilities."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# These settings do not affect results; they improve performance and cleanup in long-running jobs.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Iterative jobs repeat the same plans. These settings let them reuse generated code that is already JIT-compiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maximum size of a broadcast table. Defaults to 1/32 of the smallest heap, up to the cap below.
BROADCAST_BYTES_SETTING = "spark.coterie.broadcastBytes"
BROADCASTS_PER_HEAP = 32
MAX_DEFAULT_BROADCAST_BYTES = 320_000_000

# Minimum row count at which a skewed key is worth splitting.
HOT_KEY_ROWS_SETTING = "spark.coterie.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000

# Target number of narrow rows per sort or aggregation task. Larger tables get more partitions than the session default.
TASK_ROWS_SETTING = "spark.coterie.taskRows"
DEFAULT_TASK_ROWS = 1_000_000


def build_session(
    app_name: str = "coterie", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings and any ``overrides``."""
    config = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_partition_coalescing_enabled(spark: SparkSession) -> bool:
    config_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    return all(spark.conf.get(key).lower() == "true" for key in config_keys)


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def count_full_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the number of full partitions for ``n_rows`` rows at the target rows per task."""
    return n_rows // get_rows_per_task(spark)


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes, or 0 if Spark's automatic broadcast joins are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    default_bytes = min(
        _get_min_heap_bytes(spark.sparkContext) // BROADCASTS_PER_HEAP,
        MAX_DEFAULT_BROADCAST_BYTES,
    )
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(default_bytes)))


@lru_cache(maxsize=1)
def _get_min_heap_bytes(context: SparkContext) -> int:
    config_keys = ["spark.driver.memory"]
    if not context._jsc.isLocal():
        config_keys.append("spark.executor.memory")
    return min(context._jsc.getConf().getSizeAsBytes(key, "1g") for key in config_keys)


@contextmanager
def timed(phase: str) -> Iterator[None]:
    """Log the elapsed time of a job phase."""
    start_time = time.perf_counter()
    yield
    log.info("%s took %.1f seconds", phase, time.perf_counter() - start_time)


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``job`` concurrently on a few independent items, overlapping short stages to use idle executors."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
