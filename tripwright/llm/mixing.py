"""Mixing sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

A source whose target exceeds its size is first repeated for as many full epochs as fit. For the remainder, each
document draws an exponential key divided by its quality, and documents are selected in key order until the target is
met. Keys are derived from a hash of the document, so sampling is deterministic across reruns and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.functions.arrays import pushdown_barrier
from tripwright.llm.tasks import materialise, materialise_with_metrics
from tripwright.operators.keyed import first_per_key, skew_safe_join
from tripwright.operators.ordered import OrderedGroups

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_QUALITY = 1e-6


def measure_documents(documents: DataFrame, quality: Column | None = None) -> DataFrame:
    """Materialise each row's ``doc_id``, ``source``, ``size`` in words, ``quality`` and ``row_key``.

    ``quality`` is any positive weight, such as a classifier score. Null, NaN and values below ``MIN_QUALITY`` are
    replaced with ``MIN_QUALITY``. It defaults to lexical diversity: the distinct word count divided by the
    ``size ** 0.8`` expected for prose, capped at 1. Null text has size 0.
    """
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0)
    quality_cols = [] if quality is None else [quality.cast("double").alias("given")]
    rows = documents.select(
        "doc_id",
        "source",
        _row_key().alias("row_key"),
        *quality_cols,
        pushdown_barrier(words=words),
    )
    diversity_expr = (
        "least(size(array_distinct(words)) / pow(greatest(size(words), 1), 0.8), 1)"
    )
    quality_expr = f"greatest(nanvl({'given' if quality_cols else diversity_expr}, 0), {MIN_QUALITY}) AS quality"
    return materialise(
        rows.selectExpr(
            "doc_id", "source", "bigint(size(words)) AS size", quality_expr, "row_key"
        )
    )


def assign_cyclic_weights(doc_stats: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = doc_stats.select(
        "source", F.isnull("source").alias("is_unnamed")
    ).distinct()
    sources, metrics = materialise_with_metrics(sources, rows="count(*)")
    numbered = (
        OrderedGroups.of(sources, [], ["is_unnamed", "source"], metrics["rows"])
        .numbered("position")
        .rows
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return numbered.select(
        "source",
        weights[((F.col("position") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    doc_stats: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row from :func:`measure_documents` appears in the mix.

    The word ``budget``, which defaults to the corpus size, is allocated to sources in proportion to their ``weight``.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. A null
    source is treated like any other, and a source without a positive weight gets no allocation.

    Adds ``source_size``, the source's ``target``, the row's ``copies`` and the resulting word count ``taken``.
    Documents are never truncated, so a source misses its target by at most half a document. Duplicate rows are
    counted and planned individually.
    """
    sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources, metrics = materialise_with_metrics(
        skew_safe_join(sizes, weights, ["source"]), size="sum(source_size)"
    )
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.coalesce("weight", F.lit(0.0))
    scale = _solve_words_per_weight(
        sources, capacity, weight, metrics["size"] if budget is None else budget
    )
    targets = sources.select(
        "source", "source_size", F.least(capacity, weight * scale).alias("target")
    )

    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_key"), 12) + 0.5
    ) / 2.0**52
    keyed = doc_stats.withColumn("draw", -F.log(uniform) / F.col("quality"))
    running_totals = (
        OrderedGroups.of(keyed, ["source"], ["draw", "row_key"])
        .running_sum(reached="size")
        .rows
    )
    epochs_expr = "coalesce(floor(try_divide(target, source_size)), 0)"
    copies_expr = f"{epochs_expr} + int(reached - size / 2 < target - {epochs_expr} * source_size)"
    return skew_safe_join(running_totals, targets, ["source"], "inner").selectExpr(
        *doc_stats.columns,
        "source_size",
        "target",
        f"{copies_expr} AS copies",
        "copies * size AS taken",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document as many times as ``plan`` specifies, preserving all columns.

    Rows with the same id, source and text are treated as interchangeable.
    """
    copy_counts = materialise(
        plan.filter("copies > 0")
        .groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
    )
    rows = documents.select(
        _row_key().alias("row_key"), F.struct("*").alias("row")
    ).join(copy_counts, "row_key")
    repeated = first_per_key(rows, ["row_key"], ["row_key"]).select(
        "row", F.expr("explode(sequence(1, copies))")
    )
    return repeated.select("row.*")


def _row_key() -> Column:
    return F.md5(
        F.to_json(F.struct("doc_id", "source", F.xxhash64("text"), F.isnull("text")))
    )


def _solve_words_per_weight(
    sources: DataFrame, capacity: Column, weight: Column, budget: float
) -> float:
    """Use water-filling to find the words per unit of weight that exhaust the budget, subject to source capacities."""
    scale = 0.0
    while True:
        is_full = capacity <= weight * scale
        allocated, free_weight = sources.select(
            F.sum(F.when(is_full, capacity)), F.sum(F.when(~is_full, weight))
        ).first()
        next_scale = (budget - (allocated or 0)) / free_weight if free_weight else scale
        if next_scale <= scale:
            return scale
        scale = next_scale
