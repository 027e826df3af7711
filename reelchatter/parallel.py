"""Parallelism helpers that improve cluster utilization for small inputs and steps."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_TASK_BYTES = 2**13
_COSTLY_TASK_BYTES = 8 * 2**20
_MAX_TASKS = 50_000
_UNKNOWN_BYTES = 2**63 - 1


def input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` from plan statistics, without running a job.

    An unknown size is reported as a very large value.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def num_tasks_for_small_input(df: DataFrame) -> int | None:
    """Return the task count for expensive work on ``df``, or None if Spark's default is enough.

    Spark sizes tasks by input bytes, which leaves cores idle if there are fewer splits than cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = input_bytes(df)
    if size >= cores * _MIN_SPLIT_BYTES:
        return None
    return max(1, min(cores, size // _MIN_TASK_BYTES))


def num_tasks_for_cpu_bound_work(df: DataFrame) -> int | None:
    """Return the task count for CPU-bound work on ``df``, or None if its size is unknown.

    Spark defaults to a few long tasks, so most cores sit idle waiting for stragglers. This count
    gives short tasks that divide evenly across the cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = input_bytes(df)
    if size >= _UNKNOWN_BYTES:
        return None
    tasks_per_core = ceil(min(size / _COSTLY_TASK_BYTES, _MAX_TASKS) / cores)
    return num_tasks_for_small_input(df) or tasks_per_core * cores


def repartition_if_small(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input, round-robin or by ``key``. Large inputs are not shuffled."""
    num_tasks = num_tasks_for_small_input(df)
    return df if num_tasks in (None, 1) else df.repartition(num_tasks, *key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Submit the Spark jobs of independent steps concurrently, and return the steps' results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
