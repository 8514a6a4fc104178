"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A daily run compiles more stages than the default codegen cache holds, and they recur each day.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.ui.enabled": "false",
}

# Maps (session, setting) to the original value, followed by the overrides that are still active.
_overrides: dict[tuple[SparkSession, str], list[str | int]] = {}
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("fraudmart").config(
        map=_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, setting: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark SQL setting, restoring the original value afterwards.

    Overrides in different threads may exit in any order.
    """
    with _overrides_lock:
        previous = spark.conf.get(setting)
        spark.conf.set(setting, value)
        values = _overrides.setdefault((spark, setting), [previous])
        values.append(value)
    try:
        yield
    finally:
        with _overrides_lock:
            del values[values.index(value, 1)]
            if len(values) == 1:
                del _overrides[spark, setting]
            spark.conf.set(setting, values[-1])


def run_in_parallel(spark: SparkSession, *jobs: Callable) -> list:
    """Run independent jobs concurrently and return their results in submission order.

    Run sequentially, jobs on small tables would leave most of the cluster idle. Waits for all jobs
    to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
