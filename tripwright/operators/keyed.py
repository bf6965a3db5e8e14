"""Joins and per-key selections that stay parallel under heavy key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The Bloom filter has at most 2 ** _SIEVE_INDEX_BITS 64-bit words. Each key sets _BITS_PER_KEY bits in one word.
_SIEVE_INDEX_BITS, _BITS_PER_KEY = 20, 3


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    only_if: str = "true",
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream step relies on the join's partitioning. A plain join adjacent to an aggregation on the same key meets
    neither condition. Null-safe join keys hash differently from grouping keys, so this join always meets both.
    """
    renamed = lookup.withColumnsRenamed({key: f"_{key}" for key in keys})
    join_condition = F.expr(
        " AND ".join([*(f"{key} <=> _{key}" for key in keys), f"({only_if})"])
    )
    return df.join(renamed, join_condition, how).drop(*(f"_{key}" for key in keys))


def split_by_possible_match(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``lookup`` and definite non-matches.

    Only the first result needs a join. The split uses a Bloom filter of bounded size, which can be broadcast however
    large ``lookup`` is; more keys only raise the false positive rate. Matching is null-safe.
    """
    key_hash = f"xxhash64({key})"
    word_index = f"shiftrightunsigned({key_hash}, {64 - _SIEVE_INDEX_BITS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * bit}) & 63))"
        for bit in range(_BITS_PER_KEY)
    )
    keys = lookup.select(F.col(key).try_cast(df.schema[key].dataType).alias(key))
    bloom_filter = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    joined = df.join(F.broadcast(bloom_filter), F.expr(f"{word_index} = _word"), "left")
    may_match = F.expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0")
    return joined.filter(may_match).drop(*bloom_filter.columns), joined.filter(
        ~may_match
    ).drop(*bloom_filter.columns)


def sparse_anti_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Anti join a wide ``df`` with few matches in ``lookup``, shuffling only the key of non-matching rows."""
    matched_keys = df.select(key).join(lookup.select(key), key, "left_semi")
    candidates, unmatched = split_by_possible_match(df, matched_keys, key)
    return unmatched.unionByName(candidates.join(matched_keys, key, "left_anti"))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``output_col``.

    For small ``n`` Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per key.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{row_number} AS {output_col}").filter(
        f"{output_col} <= {n:d}"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def insert_if_absent(
    target: DataFrame, incoming: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows to append for first-write-wins semantics: the first incoming row per key not in ``target``."""
    return first_per_key(incoming, [key], order_by).join(
        target.select(key), key, "left_anti"
    )
