"""Spark session configuration and concurrency helpers."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from threading import Event
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SQL_DEFAULTS = {
    # Whole-stage codegen output for a 94-column row is too large for the JIT compiler and runs at half the speed.
    "spark.sql.codegen.maxFields": "48",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Messages can arrive arbitrarily late, so streaming state never expires and should be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# How long a task's output can block before an input is prefetched. The timeout quadruples with each buffered input.
_STALL_SECONDS = 3.0


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_DEFAULTS`` without overriding settings already configured on the session."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_session(name: str = "slotcast") -> SparkSession:
    """Get or create a session. The master, memory and shared directory are configured through ``spark-submit``."""
    builder = (
        SparkSession.builder.appName(name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
    )
    return apply_defaults(builder.getOrCreate())


def parallelism(spark: SparkSession) -> int:
    """Return the target task count: at least the shuffle partition count, since executors may still be starting."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    at_once: int | None = None,
) -> list[Result]:
    """Run independent Spark actions concurrently, at most ``at_once`` at a time, and return their results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def with_prefetch(
    step: Callable[[Iterator], Iterable],
) -> Callable[[Iterable], Iterator]:
    """Wrap a task function with large inputs and outputs to prevent a socket deadlock.

    Input and output share one socket. If the OS drops a packet while both buffers are full, both directions can stall
    until the worker reads, but the worker is blocked on a write. To recover, a background thread prefetches another
    input whenever an output blocks for too long.
    """
    stall_timeout = _STALL_SECONDS

    def wrapper(inputs: Iterable) -> Iterator:
        input_iter, buffer = iter(inputs), deque()

        def fetch_next() -> bool:
            buffer.extend(fetched := list(islice(input_iter, 1)))
            return bool(fetched)

        def iter_inputs() -> Iterator:
            while buffer or fetch_next():
                yield buffer.popleft()

        def prefetch_on_stall(consumed: Event) -> None:
            while not consumed.wait(stall_timeout * 4 ** len(buffer)) and fetch_next():
                pass

        with ThreadPoolExecutor(1) as pool:
            for output in step(iter_inputs()):
                prefetch_future = pool.submit(prefetch_on_stall, consumed := Event())
                try:
                    yield output
                finally:
                    consumed.set()
                prefetch_future.result()

    return wrapper
