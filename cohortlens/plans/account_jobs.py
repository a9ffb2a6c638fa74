"""Account table maintenance: a bucketed account table merged with the change feed.

The table lives in a folder partitioned by ``bucket`` (a hash of customer_id).
A merge reads only the buckets its changes touch, decides per account which
version wins, and overwrites just those buckets (dynamic partition overwrite),
so applying a small feed never rewrites the whole table.  Deleted accounts are
kept as tombstones carrying the version that deleted them, so an older change
that arrives later can never bring them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import accounts as acc
from cohortlens.plans.io import build_table, output_location, write_table
from cohortlens.session import ensure_checkpoint_dir
from cohortlens.sources import read_table

BUCKETS = 64

TABLE_COLUMNS = [*acc.ACCOUNT_COLUMNS, "version_at", "version_id", "deleted", "bucket"]


def bucket_of(col: str = "customer_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def create_account_table(accounts: DataFrame, path: str) -> None:
    """Write the master as the starting account table (no change applied yet)."""
    table = accounts.select(
        *acc.ACCOUNT_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("version_at"),
        F.lit(None).cast("long").alias("version_id"),
        F.lit(False).alias("deleted"),
        bucket_of().alias("bucket"),
    )
    write_table(table, path, partition_by=["bucket"])


def merge_account_changes(spark: SparkSession, path: str, changes: DataFrame) -> None:
    """Merge a batch of changes into the account table at ``path``.

    Redelivered change_ids count once; per account the version with the
    latest (changed_at, change_id) wins, whether it is already in the table or
    in this batch.  The merge is idempotent and order-independent.
    """
    winners = acc.winning_changes(changes).withColumn("bucket", bucket_of())
    touched = winners.select("bucket").distinct()  # at most BUCKETS rows
    current = spark.read.parquet(path).join(F.broadcast(touched), "bucket")
    merged = current.alias("t").join(winners.alias("c"), ["customer_id", "bucket"], "full_outer")
    table_version = F.struct(F.col("t.version_at"), F.col("t.version_id"))
    change_version = F.struct(F.col("c.changed_at"), F.col("c.change_id"))
    take_change = F.col("c.change_id").isNotNull() & (
        F.col("t.customer_id").isNull() | F.col("t.version_id").isNull() | (change_version > table_version)
    )
    out = merged.select(
        "customer_id",
        *[F.when(take_change, F.col(f"c.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in acc.IMAGE_FIELDS],
        F.when(take_change, F.col("c.changed_at")).otherwise(F.col("t.updated_at")).alias("updated_at"),
        F.when(take_change, F.col("c.changed_at")).otherwise(F.col("t.version_at")).alias("version_at"),
        F.when(take_change, F.col("c.change_id")).otherwise(F.col("t.version_id")).alias("version_id"),
        F.when(take_change, F.col("c.op") == "delete").otherwise(F.col("t.deleted")).alias("deleted"),
        "bucket",
    )
    ensure_checkpoint_dir(spark)
    # Cut the lineage to the files about to be replaced before overwriting them.
    out = out.checkpoint()
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def current_accounts(spark: SparkSession, path: str) -> DataFrame:
    """The live accounts in the table (tombstones left out)."""
    return spark.read.parquet(path).where(~F.col("deleted")).select(*acc.ACCOUNT_COLUMNS)


def account_upsert(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Create the account table from the master, merge the whole change feed, return the live accounts."""
    path = output_location(spark, "account_upsert", output_dir)
    create_account_table(read_table(spark, tables_dir, "accounts"), path)
    merge_account_changes(spark, path, read_table(spark, tables_dir, "account_updates"))
    return current_accounts(spark, path)


def account_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every account version with its validity interval and return the stored history."""
    history = acc.account_history(
        read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "account_updates")
    )
    path = output_location(spark, "account_history", output_dir)
    return build_table(history, path)


def account_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.account_identity_groups(
        read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "order_lines")
    )
