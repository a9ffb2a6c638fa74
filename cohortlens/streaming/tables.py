"""Keyed result tables that streams update in place, bucket by bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import ensure_checkpoint_dir

KEY_BUCKETS = 64


def _bucket(key: str):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(KEY_BUCKETS)).cast("int")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the file system that holds it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(hpath) and files.getFileStatus(hpath).isDirectory()


def is_committed(spark: SparkSession, path: str) -> bool:
    """True once a write to ``path`` has committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def upsert_by_key(spark: SparkSession, path: str, updates: DataFrame, key: str) -> None:
    """Replace the rows of ``updates``' keys in the table at ``path`` (NULL is a key of its own).

    Only the hash buckets holding updated keys are read and rewritten
    (dynamic partition overwrite); ``updates`` must hold at most one row per
    key, carrying the key's complete new values.
    """
    fresh = updates.withColumn("bucket", _bucket(key))
    if not is_committed(spark, path):
        fresh.write.mode("overwrite").partitionBy("bucket").parquet(path)
        return
    touched = fresh.select("bucket").distinct()  # at most KEY_BUCKETS rows
    current = spark.read.parquet(path).join(F.broadcast(touched), "bucket")
    kept = current.join(fresh.select(F.col(key).alias("_k")), F.col(key).eqNullSafe(F.col("_k")), "left_anti")
    ensure_checkpoint_dir(spark)
    merged = kept.unionByName(fresh.select(*kept.columns)).checkpoint()
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The table written by ``upsert_by_key``, without its bucket column."""
    return spark.read.parquet(path).drop("bucket")
