"""Tests for materializing intermediate results in shared scratch space."""

from pathlib import Path
from urllib.parse import urlparse

from tripwright.sources.scratch import IterationState, materialize


def test_iteration_keeps_only_latest_state_and_preserves_input(spark):
    initial_df = materialize(spark.range(4))
    iteration, state_df, files = IterationState(), initial_df, []
    for step in range(1, 4):
        state_df, total = iteration.advance(
            state_df.selectExpr("id + 1 AS id"), "sum(id)"
        )
        files.append(Path(urlparse(state_df.inputFiles()[0]).path))
        assert total == 6 + 4 * step
    assert [file.parent.exists() for file in files] == [False, False, True]
    assert sorted(row.id for row in state_df.collect()) == [3, 4, 5, 6]
    assert initial_df.count() == 4
