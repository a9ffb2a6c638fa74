"""Run a function over the texts of a DataFrame, one Arrow batch at a time, and store steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from cohortlens.plans.io import read_back, write_table
from cohortlens.session import new_output_dir

# A handler gets one list per selected column and returns one list per output column.
Handler = Callable[..., Sequence[Sequence]]

PART_BYTES = 1 << 23  # of a batch that Python or a handler gets at once
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_arrow(
    df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``mapInArrow``, with batches of about ``PART_BYTES`` instead of 10,000 rows of any length.

    An executor holds several copies of each batch on its way to Python.  The limit is a setting of the
    session, because Spark reads it when the rows are asked for; one that the session already has stays.
    """
    settings = df.sparkSession.conf
    if settings.get(BATCH_BYTES, None) is None:
        settings.set(BATCH_BYTES, str(PART_BYTES))
    return df.mapInArrow(run, schema)


def map_batches(
    df: DataFrame,
    columns: list[Column],
    schema: str,
    start: Callable[[], Handler],
    carry: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply a handler to batches of ``columns``; ``start`` makes the handler once per task.

    Strings arrive as UTF-8 ``bytes``, so a text is never decoded unless the handler needs it.
    Only the named columns travel to Python: further columns of ``df``, whatever their names,
    play no part.  ``carry`` maps names to columns of ``df`` that follow the handler's, row by row and
    unchanged; the handler must then return one row for each that it gets.
    """
    carry = carry or {}
    made_types = StructType.fromDDL(schema)
    out = to_arrow_schema(made_types)
    names = [*out.names, *carry]
    types = StructType([*made_types, *(StructField(name, df.schema[c].dataType) for name, c in carry.items())])
    columns = [*columns, *map(F.col, carry.values())]
    carried = len(columns) - len(carry)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handler = start()
        for batch in batches:
            rows = max(1, batch.num_rows * PART_BYTES // max(PART_BYTES, batch.nbytes))
            for part in (batch.slice(k, rows) for k in range(0, batch.num_rows, rows)):
                given = [c.cast(pa.binary()) if pa.types.is_string(c.type) else c for c in part.columns[:carried]]
                made = handler(*(c.to_pylist() for c in given))
                results = [pa.array(values, type=field.type) for values, field in zip(made, out)]
                yield pa.RecordBatch.from_arrays([*results, *part.columns[carried:]], names=names)

    return map_arrow(df.select(*(c.alias(f"c{i}") for i, c in enumerate(columns))), run, types)


_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def own_steps(spark: SparkSession) -> Iterator[None]:
    """Remove all tables that ``stored`` makes inside, once their results have been written elsewhere."""
    before = _steps.set([])
    try:
        yield
    finally:
        for path in _steps.get():
            _remove(spark, path)
        _steps.reset(before)


def stored(df: DataFrame, replaces: DataFrame | None = None) -> DataFrame:
    """The rows, written to the shared folder and read again: later steps start from there.

    ``replaces`` is a frame that this function returned before and that nothing reads any more: its
    files are removed once the new ones are there.  Spark removes the shuffle files of a finished step
    when the driver's memory is next tidied, so this is asked for here; otherwise those of many steps
    pile up on the executors' disks.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, "corpus_steps")
    write_table(df, path)
    if _steps.get() is not None:
        _steps.get().append(path)
    if replaces is not None:
        _remove(spark, replaces.stored_at)
    rows = read_back(spark, path, df)
    rows.stored_at = path
    spark._jvm.System.gc()
    return rows


def numbered(docs: DataFrame) -> DataFrame:
    """The rows with ``row_id``: a number of its own for each, in the order of ``doc_id``, nulls last.

    Ids that are unique and not null serve as these numbers.  Otherwise the numbered rows are stored,
    so that all later steps read the same numbers.
    """
    if docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").isEmpty():
        return docs.withColumn("row_id", F.col("doc_id").cast("long"))
    place = F.monotonically_increasing_id()
    ordered = docs.withColumn("row_id", place).orderBy(F.asc_nulls_last("doc_id"), "row_id")
    return stored(ordered.withColumn("row_id", place))


def word_hashes(text: bytes | None) -> np.ndarray:
    """64-bit hashes of the words between ASCII white space, in order; a null text has none."""
    words = (text or b"").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive items; empty if there are fewer."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return mix(total)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
