"""Helpers shared by multiple jobs."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_log = logging.getLogger("tripwright")


def log_report(report: T) -> T:
    """Log a job's report and return it."""
    _log.info("%s", report)
    return report


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Concurrently run steps that write to different tables and return their results in order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


class IdRange(NamedTuple):
    """The minimum and maximum of a numeric id column in a batch of incoming rows."""

    column: str
    low: int
    high: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "IdRange":
        """Compute the range of ``column``. The range is empty if ``df`` has no rows."""
        return cls(
            column,
            *df.selectExpr(
                f"coalesce(min({column}), 1)", f"coalesce(max({column}), 0)"
            ).first(),
        )

    def not_stored_in(self, df: DataFrame, *tables: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose id does not exist in any of ``tables``."""
        return df.join(self.ids_in(*tables), self.column, "left_anti")

    def ids_in(self, *tables: DataFrame) -> DataFrame:
        """Return the ids in ``tables`` that fall within this range.

        Ids increase in arrival order, so the range filter lets Parquet min/max statistics skip nearly all of a long
        history.
        """
        ids = reduce(DataFrame.union, (table.select(self.column) for table in tables))
        return ids.filter(
            f"{self.column} >= {self.low}L AND {self.column} <= {self.high}L"
        )
