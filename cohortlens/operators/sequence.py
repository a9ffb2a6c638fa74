"""Skew-proof numbering of rows within groups, in a given order.

``row_number() OVER (PARTITION BY customer ORDER BY ...)`` sends every row of a
customer to one task; if one customer holds a third of all rows, that task
holds a third of the data.  This operator computes the same numbering without
any per-group task:

1. Range-partition the rows on (group, order keys).  Range bounds come from a
   sample of the full sort key, so a hot group is cut across many partitions.
2. Sort within partitions and scan each partition's Arrow batches in order,
   giving every row its rank within the group's run in that partition, the
   first order value of that run and the order value of the row before it.
3. Only the group that a partition starts with can continue from earlier
   partitions.  A second scan of the same sorted partitions emits one
   summary row per partition (so at most the number of shuffle partitions,
   a bound fixed by configuration, not by the data), which gives each such
   run its offset, its group's first value and the value just before it.
   That table is broadcast and applied to the rows.

Both consumers of the range exchange read the same shuffle output, and the
bounds are fixed once per job, so recomputing a lost task gives the same ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType, StructField, StructType

_G_NULL, _G, _PID = "_seq_group_null", "_seq_group", "_seq_pid"
_RANK, _FIRST, _PREV = "_seq_local_rank", "_seq_run_first", "_seq_prev_local"


def _scan_partition(order_value: str, track: str):
    """Build the per-partition scan for ``mapInArrow``, which leaves the rows' other columns as they are.

    ``order_value`` is the column whose first value per run is reported (the
    group's earliest value, since runs are sorted); ``track`` is the column
    whose previous-row value is reported.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = None  # (group_null, group, rank, run_first, last_tracked); the values as arrays of one row
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            gn = batch.column(_G_NULL).to_numpy(zero_copy_only=False)
            g = batch.column(_G).to_numpy()
            values, tracked = batch.column(order_value), batch.column(track)
            idx = np.arange(n)
            change = np.empty(n, dtype=bool)
            change[1:] = (gn[1:] != gn[:-1]) | (g[1:] != g[:-1])
            change[0] = carry is None or gn[0] != carry[0] or g[0] != carry[1]
            run_start = np.maximum.accumulate(np.where(change, idx, -1))
            continued = run_start < 0
            base = carry[2] if carry is not None else 0
            rank = np.where(continued, base + idx + 1, idx - run_start + 1)

            # With the carried value in front, row i of the batch is at i + 1 and the row before it at i.
            run_first, last_tracked = carry[3:] if carry is not None else (values[:1], tracked[:1])
            first = pa.concat_arrays([run_first, values]).take(pa.array(run_start + 1))
            prev = pa.concat_arrays([last_tracked, tracked]).take(pa.array(idx, mask=change))
            carry = (gn[-1], g[-1], rank[-1], first[-1:], tracked[-1:])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rank, pa.int64()), first, prev], [*batch.schema.names, _RANK, _FIRST, _PREV]
            )

    return scan


_SUMMARY_SCHEMA = StructType(
    [
        StructField("pid", IntegerType()),
        StructField("head_null", BooleanType()),
        StructField("head_group", LongType()),
        StructField("tail_null", BooleanType()),
        StructField("tail_group", LongType()),
        StructField("tail_count", LongType()),
        StructField("tail_first", DateType()),
        StructField("tail_last", DateType()),
    ]
)


def _summarize_partition(order_value: str, track: str):
    """Build the per-partition summary for ``mapInPandas``: one row per non-empty partition.

    The row holds the group the partition starts with, and the group it ends
    with together with that run's length, its first ``order_value`` and the
    last ``track`` value.  Rows are sorted by group, so the rows of a batch's
    last group are a suffix of the batch.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = head = tail = None  # tail: [group_null, group, count, first, last]
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            gn = pdf[_G_NULL].to_numpy(dtype=bool)
            g = pdf[_G].to_numpy(dtype=np.int64)
            if pid is None:
                pid = int(pdf[_PID].iloc[0])
                head = (bool(gn[0]), int(g[0]))
            last = (bool(gn[-1]), int(g[-1]))
            start = n - int(((gn == last[0]) & (g == last[1])).sum())
            if start == 0 and tail is not None and (tail[0], tail[1]) == last:
                tail[2] += n
            else:
                tail = [last[0], last[1], n - start, pdf[order_value].iloc[start], None]
            tail[4] = pdf[track].iloc[-1]
        if pid is not None:
            yield pd.DataFrame(
                {
                    "pid": [pid],
                    "head_null": [head[0]],
                    "head_group": [head[1]],
                    "tail_null": [tail[0]],
                    "tail_group": [tail[1]],
                    "tail_count": [tail[2]],
                    "tail_first": [tail[3]],
                    "tail_last": [tail[4]],
                }
            )

    return summarize


def sequence_within_groups(
    df: DataFrame,
    group: str,
    order: list[tuple[str, bool]],
    first_of: str,
    previous_of: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows within ``group`` by ``order`` without a per-group task.

    ``order`` lists (column, nulls_last) pairs, ascending.  Adds three columns:

    * ``seq_rank`` - 1..n within the group, every row distinct;
    * ``seq_first`` - the value of ``first_of`` on the group's first row;
    * ``seq_previous`` - the value of ``previous_of`` on the row just before
      (NULL on the group's first row).

    ``first_of`` and ``previous_of`` must be date columns.  A NULL ``group``
    value is a group of its own.  The result is sorted by ``group``, NULL last,
    and ``order``, across partitions too, so callers need not sort it again.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn(_G_NULL, F.col(group).isNull()).withColumn(_G, F.coalesce(F.col(group), F.lit(0)).cast("long"))
    sort_cols = [F.col(_G_NULL), F.col(_G)]
    for name, nulls_last in order:
        sort_cols.append(F.asc_nulls_last(name) if nulls_last else F.asc_nulls_first(name))
    ranged = keyed.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols).withColumn(
        _PID, F.spark_partition_id()
    )
    out_schema = StructType(
        ranged.schema.fields
        + [StructField(_RANK, LongType()), StructField(_FIRST, DateType()), StructField(_PREV, DateType())]
    )
    scanned = ranged.mapInArrow(_scan_partition(first_of, previous_of), out_schema)

    # One row per partition, from the same ranged rows (so the range exchange
    # is shared): the group it starts with, and the group it ends with
    # together with that run's length, first value and last tracked value.
    flat = ranged.mapInPandas(_summarize_partition(first_of, previous_of), _SUMMARY_SCHEMA)
    by_tail = Window.partitionBy("tail_null", "tail_group").orderBy("pid")
    running = by_tail.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = flat.select(
        "pid",
        "head_null",
        "head_group",
        "tail_null",
        "tail_group",
        F.sum("tail_count").over(running).alias("run_count"),
        F.first("tail_first").over(running).alias("run_first"),
        "tail_last",
    )
    # A partition continues the run its predecessor ends with when it starts
    # with that run's group.  The summary has at most one row per shuffle
    # partition, so one window over all of it stays small, and the summary
    # is read once.
    before = Window.orderBy("pid")
    offsets = (
        runs.select(
            F.col("pid").alias("o_pid"),
            F.col("head_null").alias("o_null"),
            F.col("head_group").alias("o_group"),
            F.lag("tail_null").over(before).alias("c_null"),
            F.lag("tail_group").over(before).alias("c_group"),
            F.lag("run_count").over(before).alias("carried_count"),
            F.lag("run_first").over(before).alias("carried_first"),
            F.lag("tail_last").over(before).alias("carried_last"),
        )
        .where((F.col("o_null") == F.col("c_null")) & (F.col("o_group") == F.col("c_group")))
        .drop("c_null", "c_group")
    )
    # ``offsets`` holds at most one row per shuffle partition: safe to broadcast.
    joined = scanned.join(F.broadcast(offsets), F.col(_PID) == F.col("o_pid"), "left")
    cont = F.coalesce((F.col(_G_NULL) == F.col("o_null")) & (F.col(_G) == F.col("o_group")), F.lit(False))
    result = (
        joined.withColumn("seq_rank", F.col(_RANK) + F.when(cont, F.col("carried_count")).otherwise(F.lit(0)))
        .withColumn("seq_first", F.when(cont, F.col("carried_first")).otherwise(F.col(_FIRST)))
        .withColumn(
            "seq_previous", F.when(cont & (F.col(_RANK) == 1), F.col("carried_last")).otherwise(F.col(_PREV))
        )
    )
    return result.drop(_G_NULL, _G, _PID, _RANK, _FIRST, _PREV, "o_pid", "o_null", "o_group", "carried_count",
                       "carried_first", "carried_last")
