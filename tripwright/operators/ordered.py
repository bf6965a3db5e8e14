"""Skew-safe running aggregates, row numbers and previous values within ordered groups.

A window function sorts each group in one task, which is a bottleneck for a hot key (such as a shared account) or
a whole table. This module range-partitions large groups into slices. Each slice gets its own window, and a small
table with one row per slice supplies the aggregate of the preceding slices. Split points are chosen by sampling
and do not affect the results.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tripwright.functions.arrays import bucket_number
from tripwright.functions.times import JSON_TIME_FORMAT

# Approximate row limit for the sample, and therefore for the broadcast table of slices.
MAX_SPLIT_POINTS = 50_000
SPLIT_POINTS_PER_PARTITION = 24
MIN_SLICE_ROWS, MAX_SLICE_ROWS = 20, 1_000_000
# A group with this many sampled rows fills about a third of a shuffle partition or more.
LARGE_GROUP_MIN_SAMPLES = 8

_JSON_OPTIONS = {"timestampNTZFormat": JSON_TIME_FORMAT}


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys``, in ascending ``order``. Create with :meth:`of`; get the result from :attr:`rows`."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ) -> "OrderedGroups":
        """Split the large groups of ``df`` into slices. If ``keys`` is empty, all rows form one group.

        The ``order_by`` columns should be unique within a group, since tied rows share a slice. ``df`` is scanned
        several times, so it should be a plain read or materialized. An approximate ``row_count`` saves one scan.
        """
        row_count = df.count() if row_count is None else row_count
        if row_count < MIN_SLICE_ROWS * LARGE_GROUP_MIN_SAMPLES:
            # Use a single slice for small inputs, such as a micro-batch from a low-volume stream.
            single_slice = df.repartition(1).selectExpr(
                "*", "false AS _large", "spark_partition_id() AS _slice"
            )
            return cls(single_slice, tuple(keys), tuple(order_by))

        group_hash = f"xxhash64({', '.join(keys)})" if keys else "0L"
        with_sort_key = df.selectExpr(
            "*", f"struct({group_hash} AS _group, {', '.join(order_by)}) AS _place"
        )
        large_groups, split_points = _sample_split_points(with_sort_key, row_count)
        is_large = (
            f"{group_hash} IN ({', '.join(f'{value}L' for value in large_groups)})"
            if split_points
            else "false"
        )
        boundaries = F.from_json(
            F.lit(f"[{','.join(split_points)}]"),
            ArrayType(with_sort_key.schema["_place"].dataType),
            _JSON_OPTIONS,
        )
        marked = with_sort_key.withColumns(
            {"_cuts": F.sort_array(boundaries), "_large": F.expr(is_large)}
        )
        sliced = marked.withColumn(
            "_slice",
            F.when(
                F.expr("_large"), bucket_number("_place", "_cuts", len(split_points))
            ),
        )
        return cls(sliced.drop("_place", "_cuts"), tuple(keys), tuple(order_by))

    @property
    def rows(self) -> DataFrame:
        """The input rows with the columns added so far."""
        return self.sliced.drop("_large", "_slice")

    def numbered(self, output_col: str) -> "OrderedGroups":
        """Add a 1-based row number within each group."""
        return self.running_sum(**{output_col: "1L"})

    def running_sum(self, **exprs: str) -> "OrderedGroups":
        """Add the running sum of each non-null expression within the group, including the current row."""
        return self._accumulate(
            exprs,
            of_slice="sum({term})",
            of_earlier_slices="sum({name})",
            of_row="sum({term}) OVER ({window} AND CURRENT ROW) + coalesce({carried}, 0)",
        )

    def running_max(self, **exprs: str) -> "OrderedGroups":
        """Add the running maximum of each expression within the group, including the current row."""
        return self._accumulate(
            exprs,
            of_slice="max({term})",
            of_earlier_slices="max({name})",
            of_row="greatest(max({term}) OVER ({window} AND CURRENT ROW), {carried})",
        )

    def previous(self, **exprs: str) -> "OrderedGroups":
        """Add the last non-null value of each expression among the preceding rows of the group."""
        return self._accumulate(
            exprs,
            of_slice="max_by({term}, struct({order})) FILTER (WHERE ({term}) IS NOT NULL)",
            of_earlier_slices="last({name}, true)",
            of_row="coalesce(last({term}, true) OVER ({window} AND 1 PRECEDING), {carried})",
        )

    def _accumulate(
        self,
        exprs: Mapping[str, str],
        of_slice: str,
        of_earlier_slices: str,
        of_row: str,
    ) -> "OrderedGroups":
        """Add a running aggregate column per expression, defined by three SQL templates.

        ``of_slice`` aggregates one slice, ``of_earlier_slices`` combines the aggregates of the preceding slices,
        and ``of_row`` computes each row's result.
        """
        order_by = ", ".join(self.order)
        slice_keys = (*self.keys, "_slice")
        slice_aggs = [
            F.expr(f"{of_slice.format(term=expr, order=order_by)} AS {name}")
            for name, expr in exprs.items()
        ]
        # This window has one row per slice. The always-true partition key avoids Spark's unpartitioned window warning.
        prefix_window = f"OVER ({_window_sql([*self.keys, '_slice >= 0'], ['_slice'])} AND 1 PRECEDING)"
        prefix_aggs = (
            self.sliced.filter("_large")
            .groupBy(*slice_keys)
            .agg(*slice_aggs)
            .selectExpr(
                *(f"{key} AS _of_{key}" for key in slice_keys),
                *(
                    f"{of_earlier_slices.format(name=name)} {prefix_window} AS _carried_{name}"
                    for name in exprs
                ),
            )
        )
        join_condition = F.expr(
            " AND ".join(f"{key} <=> _of_{key}" for key in slice_keys)
        )
        window = _window_sql(slice_keys, self.order)
        result_exprs = [
            f"{of_row.format(term=expr, window=window, carried=f'_carried_{name}')} AS {name}"
            for name, expr in exprs.items()
        ]
        joined = self.sliced.join(F.broadcast(prefix_aggs), join_condition, "left")
        return replace(
            self,
            sliced=joined.selectExpr("*", *result_exprs).drop(*prefix_aggs.columns),
        )


def _window_sql(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING"


def _sample_split_points(df: DataFrame, row_count: int) -> tuple[list[int], list[str]]:
    """Sample ``df`` and return the hashes of the large groups and their JSON-encoded split points."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(
        MAX_SPLIT_POINTS,
        max(SPLIT_POINTS_PER_PARTITION * num_partitions, row_count // MAX_SLICE_ROWS),
    )
    sample = df.select("_place").sample(
        min(sample_size / row_count, 1 / MIN_SLICE_ROWS), seed=0
    )
    sampled_rows = sample.select(
        "_place._group", F.to_json("_place", _JSON_OPTIONS)
    ).collect()
    sample_counts = Counter(group for group, _ in sampled_rows)
    large_groups = {
        group
        for group, count in sample_counts.items()
        if count >= LARGE_GROUP_MIN_SAMPLES
    }
    return sorted(large_groups), [
        sort_key for group, sort_key in sampled_rows if group in large_groups
    ]
