"""Intermediate tables in the folder all machines share.

A staged result is computed once, survives the loss of an executor, and tells
the planner its real size, so a small one is broadcast and a large one is not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame

from shoplake.session import new_run_dir

T = TypeVar("T")
# Jobs submitted side by side, so that one job's last tasks don't leave the cluster idle.
JOBS_AT_ONCE = 6


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def side_by_side(steps: Iterable[Callable[[], T]]) -> list[T]:
    """Results of independent steps, each of which submits Spark jobs of its own, in order."""
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        return [running.result() for running in [pool.submit(step) for step in steps]]
