"""Replay stored rows through a streaming job to backfill its tables or to test it."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripwright.sources.files import HadoopFileSystem
from tripwright.sources.scratch import create_scratch_dir
from tripwright.streaming.runner import UNTIL_DRAINED, read_stream

NUM_REPLAY_BATCHES = 3
ROWS_PER_STATE_PARTITION = 1_000_000


class _ReplayBatches:
    """Batch directories that are staged in scratch space and moved into ``inbox`` one at a time."""

    def __init__(
        self, rows: DataFrame, number: str, columns: list[str], file_format: str
    ):
        scratch_dir = create_scratch_dir(rows.sparkSession, "replay")
        self._files = HadoopFileSystem(rows.sparkSession, scratch_dir)
        self._waiting = f"{scratch_dir}/waiting"
        self.inbox = f"{scratch_dir}/inbox"
        batched_df = rows.selectExpr(
            *columns, f"format_string('%05d', {number}) AS delivery"
        )
        batched_df.write.partitionBy("delivery").format(file_format).save(self._waiting)
        self._files.make_folder(self.inbox)

    def deliver(self) -> Iterator[str]:
        """Move one staged batch at a time into the inbox, yielding its partition directory name."""
        for dir_name in self._files.names(self._waiting):
            if dir_name.startswith("delivery="):
                self._files.move(
                    f"{self._waiting}/{dir_name}",
                    f"{self.inbox}/{dir_name.removeprefix('delivery=')}",
                )
                yield dir_name


class LineReplay(_ReplayBatches):
    """Replay every ``raw_line`` unchanged as text files, split into batches that span equal ``line_id`` ranges."""

    def __init__(self, lines: DataFrame, num_batches: int):
        min_id, max_id = lines.selectExpr(
            "coalesce(min(line_id), 0)", "coalesce(max(line_id), 0)"
        ).first()
        batch_number_sql = (
            f"{num_batches} * (line_id - {min_id}BD) DIV {max_id - min_id + 1}BD"
        )
        super().__init__(lines, batch_number_sql, ["raw_line"], "text")


class Replay(_ReplayBatches):
    """Replay ``rows`` unchanged, split into similarly sized batches by quantiles of the numeric column ``arrival``.

    Rows with the same ``arrival`` value stay together, so a source batch is never split. Each replay batch is a
    directory whose file count depends on its size.
    """

    def __init__(
        self, rows: DataFrame, arrival: str, num_batches: int = NUM_REPLAY_BATCHES
    ):
        probabilities = ", ".join(
            f"{(i + 1) / num_batches}D" for i in range(num_batches)
        )
        quantiles_sql = f"percentile_approx({arrival}, array({probabilities}), 100)"
        upper_bounds, self._row_count = rows.selectExpr(
            quantiles_sql, "count(*)"
        ).first()
        batch_number_sql = " + ".join(
            f"CAST({arrival} > {bound}L AS INT)" for bound in upper_bounds or [0]
        )
        super().__init__(rows, batch_number_sql, rows.columns, "parquet")
        self.stream = read_stream(rows.sparkSession, self.inbox, rows.schema)

    @property
    def state_partitions(self) -> int:
        """Number of state partitions for this row count. Each adds overhead to every micro-batch, even when empty."""
        spark = self.stream.sparkSession
        target_partitions = max(
            spark.sparkContext.defaultParallelism,
            self._row_count // ROWS_PER_STATE_PARTITION,
        )
        return min(
            target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def through(self, start_query: Callable[..., StreamingQuery]) -> None:
        """Run ``start_query(stream, trigger=...)`` to completion for each batch, restarting the query in between."""
        for _ in self.deliver():
            start_query(self.stream, trigger=UNTIL_DRAINED).awaitTermination()
