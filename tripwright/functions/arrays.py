"""Array-based column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_number(value: str, edges: str, max_edges: int) -> Column:
    """Count the ascending ``edges`` at or below ``value`` using binary search. Also supports structs."""
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(max(max_edges, 1).bit_length()))
    )
    step_sql = (
        f"IF(get({edges}, _passed + _step - 1) <= {value}, _passed + _step, _passed)"
    )
    return F.expr(f"aggregate(array({steps}), 0, (_passed, _step) -> {step_sql})")


def pushdown_barrier(**columns: Column) -> Column:
    """Wrap the named columns in a ``select`` expression that blocks predicate pushdown.

    Spark would otherwise inline an expensive expression into every predicate that references its column.
    """
    return F.inline_outer(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
