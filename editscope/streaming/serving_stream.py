"""The serving layer's put log applied as a stream.

Each micro-batch of puts is reduced to the cells it writes and stored under
its batch id; nothing else of the table is read or written.  The cell table is
the merge of all batches: the last write per cell by ``seq`` wins and rows
keep their smallest ``first_seq``, so neither the order of batches nor a
replayed one changes it.  Now and then the merged table is stored as a
snapshot, from which later reads start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from editscope.config import run_dir
from editscope.operators import serving
from editscope.sources import tables
from editscope.streaming.feed_streams import parquet_stream
from editscope.streaming.sinks import UpdateLog


class CellLog(UpdateLog):
    """Cells written per batch; the current table is their upsert."""

    def __init__(self, path: str, snapshot_every: int | None = 50):
        super().__init__(
            path, ["row_key", "column_name"], StructType.fromDDL(serving.CELLS_SCHEMA), snapshot_every
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        return serving.upsert_cells(None, rows.drop("batch_id"))


class ServingStream:
    """Upsert a stream of puts into a cell table under ``base``."""

    def __init__(self, base: str, snapshot_every: int | None = 50):
        self.table = CellLog(f"{base}/cells", snapshot_every)
        self.checkpoint = f"{base}/checkpoint"

    def start(self, puts: DataFrame, available_now: bool = True) -> StreamingQuery:
        self.table.create(puts.sparkSession)

        def upsert(batch: DataFrame, batch_id: int) -> None:
            self.table.write_batch(serving.upsert_cells(None, serving.puts_as_cells(batch)), batch_id)

        writer = (
            puts.select("seq", "row_key", "family", "qualifier", "value")
            .writeStream.foreachBatch(upsert)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
        return writer.start()

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored cells after the newest batch."""
        return self.table.current(spark)


def serving_upsert_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the put log as a stream and return the final stored cells."""
    job = ServingStream(run_dir(spark, "serving_upsert_stream"))
    puts = parquet_stream(spark, tables.table_path(source_dir, tables.CELL_PUTS))
    job.start(puts).awaitTermination()
    return job.read(spark)
