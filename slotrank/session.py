"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARALLEL_JOBS = 12

# JVM classes that PySpark looks up whenever it starts an RDD job.
_JOB_CLASSES = (
    "PythonRDD",
    "PythonUtils",
    "SimplePythonFunction",
    "org.apache.spark.storage.StorageLevel",
)

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PARQUET_CODEC_SETTING = "spark.sql.parquet.compression.codec"

RECOMMENDED_SETTINGS = {
    # Each training pass sends multi-megabyte blocks to the workers, which should reuse already allocated memory.
    "spark.buffer.size": str(2**20),
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(2**25),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(2**26),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The feature job generates several hundred classes, and recompiling them costs more than running them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_spark(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("slotrank").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def cache_jvm_classes(sc: SparkContext) -> None:
    """Cache the ``_JOB_CLASSES`` lookups. Repeated classpath searches take a tenth of a short job's runtime."""
    for name in _JOB_CLASSES:
        setattr(sc._jvm, name, getattr(sc._jvm, name))


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings for the duration of the block, without overriding any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete a query's shuffle files as soon as it finishes instead of waiting for garbage collection."""
    return session_defaults(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def zstd_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Compress Parquet output with Zstandard, for steps that need more disk space than the action log."""
    return session_defaults(spark, {PARQUET_CODEC_SETTING: "zstd"})


@contextmanager
def job_pool(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(job, *args)``, which runs jobs concurrently in the caller's context and job group."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        yield lambda job, *args: pool.submit(
            copy_context().run, inheritable_thread_target(spark)(job), *args
        )
