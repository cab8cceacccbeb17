"""Spark session setup and concurrent job submission."""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# None of these settings affects results: every job also runs in an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join, which avoids sorting, when every partition of one side is at most this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load or micro-batch needs more generated classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("loanloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> Iterator[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Blocks until all actions finish. Results are yielded in the order of ``items``. An action's exception
    is raised only when iteration reaches it, so the caller can still consume the preceding results.
    """
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return (future.result() for future in futures)


def run_concurrently_by_name(
    spark: SparkSession, action: Callable[[str], Result], names: Collection[str]
) -> dict[str, Result]:
    """Run ``action`` concurrently for each name and return the results keyed by name."""
    return dict(zip(names, run_concurrently(spark, action, names), strict=True))
