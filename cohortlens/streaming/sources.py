"""Streaming readers of the sales tables and the run loop shared by every stream job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortlens.sources.tables import SCHEMAS, table_path
from cohortlens.streaming.tables import is_folder


@dataclass(frozen=True)
class StreamSource:
    """A folder that receives Parquet files of one table.

    ``pattern`` selects the table's files inside the folder (for example
    ``order_lines*.parquet``); files are picked up oldest first, at most
    ``max_files_per_trigger`` per micro-batch when set.
    """

    folder: str
    table: str
    pattern: str | None = None
    max_files_per_trigger: int | None = None

    @classmethod
    def table_export(cls, spark: SparkSession, tables_dir: str, table: str) -> StreamSource:
        """The export ``<tables_dir>/<table>.parquet``, one file or a folder of files, read as a stream."""
        path = table_path(tables_dir, table)
        if is_folder(spark, path):
            return cls(path, table)
        return cls(tables_dir, table, f"{table}.parquet")


def read_stream(spark: SparkSession, source: StreamSource) -> DataFrame:
    """Open ``source`` as a stream with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[source.table])
    if source.pattern:
        reader = reader.option("pathGlobFilter", source.pattern)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    return reader.parquet(source.folder)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is saved in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to their own folder; re-running the batch replaces them."""
    df.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table_path: str, like: DataFrame | None = None) -> DataFrame:
    """All rows written by ``write_batch`` to ``table_path`` (without the batch id)."""
    reader = spark.read
    df = reader.parquet(table_path)
    df = df.drop("batch_id")
    if like is not None:
        df = df.select(*[F.col(c).cast(t) for c, t in like.dtypes])
    return df
