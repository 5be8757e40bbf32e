"""SparkSession setup and helpers for jobs that share a session with their caller."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

_SETTINGS_LOCK = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the web UI disabled. Unspecified settings come from spark-submit or spark-defaults.conf."""
    builder = SparkSession.builder.appName("triagelake").config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, default in {
        "spark.sql.session.timeZone": "UTC",
        **single_machine_defaults(spark),
    }.items():
        spark.conf.set(key, spark.conf.get(key, default))
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running with a local master."""
    return spark.conf.get("spark.master").startswith("local")


def single_machine_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local defaults (empty on a cluster): one shuffle partition per core, and small splits to use all cores."""
    if not is_single_machine(spark):
        return {}
    num_cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.shuffle.partitions": str(num_cores),
        "spark.sql.files.openCostInBytes": "256k",
    }


@contextmanager
def session_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    defaults: Mapping[str, str] | None = None,
) -> Iterator[None]:
    """Apply settings and restore the originals on exit. ``defaults`` apply only to keys the session has not set."""
    with _SETTINGS_LOCK:
        original_settings = {
            key: spark.conf.get(key, None) for key in {**(defaults or {}), **settings}
        }
        missing_defaults = {
            key: value
            for key, value in (defaults or {}).items()
            if original_settings[key] is None
        }
        try:
            for key, value in {**missing_defaults, **settings}.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small tables do not leave the cluster underutilised.

    Waits for all jobs to finish, then returns their results or raises the first failure in item order.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame of report or log rows from literals, so evaluating it needs no Python worker."""
    row_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    literals = array(
        *(struct(*map(lit, row)).cast(f"struct<{row_schema}>") for row in rows)
    )
    return spark.range(1, numPartitions=1).select(
        inline(literals.cast(f"array<struct<{row_schema}>>"))
    )
