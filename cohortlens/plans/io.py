"""Small helpers the jobs share for writing and reading back their tables."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import new_output_dir

log = logging.getLogger("cohortlens")


def output_location(spark: SparkSession, job: str, output_dir: str | None) -> str:
    """Where a job writes: the caller's folder, or a fresh one in the shared folder."""
    return output_dir.rstrip("/") if output_dir else new_output_dir(spark, job)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, replace: bool = False) -> None:
    """Write ``df`` as Parquet at ``path``.

    The file commit protocol publishes the files only when every task has
    succeeded, so a failed or killed run leaves no partial table behind.
    With ``replace`` a table already at ``path`` is replaced; without it the
    write refuses to touch existing data, which is the default for folders a
    caller names.
    """
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def build_table(df: DataFrame, path: str) -> DataFrame:
    """The table at ``path``, built from ``df`` unless it is there already.

    It is written beside ``path`` and renamed once it is whole.  A stopped run therefore leaves no part
    of it in place, and a rerun gives the same table.  Nothing that exists is replaced: to build from
    changed input, name another folder.
    """
    spark = df.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        log.info("%s is kept as it is", path)
    else:
        unfinished = f"{path}-{uuid.uuid4().hex}"
        write_table(df, unfinished)
        if not files.rename(spark._jvm.org.apache.hadoop.fs.Path(unfinished), target):
            raise FileExistsError(f"{path} appeared while its table was written to {unfinished}")
    return read_back(spark, path, like=df)


def stored(df: DataFrame, job: str) -> DataFrame:
    """The rows, written to a fresh folder of ``job`` and read again, so that later steps do not repeat theirs."""
    path = new_output_dir(df.sparkSession, job)
    write_table(df, path)
    return read_back(df.sparkSession, path, like=df)


def read_back(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a written table, with the schema of the frame that produced it when given."""
    reader = spark.read
    if like is not None:
        reader = reader.schema(like.schema)
    return reader.parquet(path)


def report(job: str, **counts: int) -> dict[str, int]:
    """Log a job's row counts and hand them back to the caller."""
    log.info("%s: %s", job, ", ".join(f"{k}={v}" for k, v in counts.items()))
    return counts
