"""Find stretches of words that repeat with a period, and cut each to its first period.

A run is a stretch of at least four periods (and six words) that cannot be made longer.  For every
octave of periods, from ``size`` up to twice that, a text is cut into overlapping tiles around
centres ``size`` words apart, so that a run of such a period holds one that is at least a period away
from its start and two from its end.  Tiles are solved on their own: Z-functions from the centre tell for every period how far the
words repeat on both sides.  A run longer than its tiles comes out in fragments, which are put
together by text and period.

Most tiles hold no run and are never made: the two least periods of words at a centre would have to
stand a period earlier too, which hashes of the blocks tell for all centres of an octave at once.  Neighbouring
tiles travel together, a few at a time, as they share most of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.batches import map_batches, mix, numbered, stored

PERIODS = 4  # that a run has at least
WORDS = 6
BEFORE, AFTER = 3, 5  # a tile reaches this many times the octave's least period around its centre
TOGETHER = 16  # neighbouring tiles in a row
BATCH_WORDS = 1 << 20

TILES = "row_id long, doc_id long, text string, size int, first int, centres array<int>, words array<int>"
RUNS = "array<struct<start: long, length: long, period: long>>"


def word_numbers(text: bytes | None) -> np.ndarray:
    """The words between ASCII white space as numbers; equal words have equal ones."""
    words = (text or b"").split()
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))


def tile_centres(words: np.ndarray) -> Iterator[tuple[int, list[int]]]:
    """Least period and centres of neighbouring tiles that may hold a run."""
    size, blocks = 1, mix(words.astype(np.uint64))
    while PERIODS * size <= len(words):
        blocks = mix(blocks[:-size] * np.uint64(0x9E3779B97F4A7C15) + blocks[size:])  # of twice the size
        centres = blocks[2 * size :: size]
        earlier = blocks[1 : 1 + size * len(centres)].reshape(-1, size)
        places = size * (np.flatnonzero((earlier == centres[:, None]).any(axis=1)) + 2)
        for near in np.split(places, np.flatnonzero(np.diff(places) > size) + 1) if len(places) else ():
            for k in range(0, len(near), TOGETHER):
                yield size, near[k : k + TOGETHER].tolist()
        size *= 2


def z_function(x: list[int]) -> list[int]:
    """For every place, how many items from there on equal the first ones; 0 at the first place."""
    found, left, right = [0] * len(x), 0, 0
    for i in range(1, len(x)):
        same = min(found[i - left], right - i) if i < right else 0
        while i + same < len(x) and x[same] == x[i + same]:
            same += 1
        found[i] = same
        if i + same > right:
            left, right = i, i + same
    return found


def tile_runs(words: list[int], centre: int, size: int) -> Iterator[tuple[int, int, int, bool]]:
    """Period, start and end of stretches that repeat around the centre, with periods of one octave.

    The last value tells whether the period is the stretch's smallest.
    """
    after = words[centre:]
    onward = z_function([*after, -1, *words[centre - 2 * size + 1 :]])
    back = z_function(words[centre - 1 :: -1])
    least = 1  # smallest period of the first ``period`` words from the centre
    for period in range(size, min(2 * size, len(after) + 1)):
        while least + onward[least] < period:
            least += 1
        same = onward[len(after) + 2 * size - period]
        if same >= 2 * period:
            yield period, centre - period - back[period], centre + same, least == period or period % least > 0


def _tiles(docs: DataFrame) -> DataFrame:
    """Texts that may hold a run, and the tiles of each as rows of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            for row, doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
                words = word_numbers(text.as_py())
                whole = True
                for size, centres in tile_centres(words):
                    if whole:
                        rows.append((row, doc, text.as_py(), None, None, None, None))
                        held += len(words)
                        whole = False
                    first = max(0, centres[0] - BEFORE * size)
                    rows.append((row, None, None, size, first, centres, words[first : centres[-1] + AFTER * size]))
                    held += len(rows[-1][-1])
                    if held >= BATCH_WORDS:
                        yield batch_of(rows)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())]
        names = [part.split()[0] for part in TILES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return docs.select("row_id", "doc_id", "text").mapInArrow(run, TILES)


def extended(words: np.ndarray, period: int, start: int, stop: int) -> tuple[int, int]:
    """How far a stretch that repeats with a period goes on, on both sides."""
    before = np.flatnonzero(words[:start] != words[period : period + start])
    after = np.flatnonzero(words[stop:] != words[stop - period : len(words) - period])
    return int(before[-1]) + 1 if len(before) else 0, stop + int(after[0]) if len(after) else len(words)


def row_runs(words: np.ndarray, centres: list[int], size: int) -> Iterator[tuple[int, int, int]]:
    """Period, start and end of the runs that neighbouring tiles of one octave show.

    Two runs of different periods share fewer words than both periods together, so a centre deep within a
    run, of a smaller period too, has no other, and its tile is passed over.
    """
    known: list[tuple[int, int]] = []
    for centre in centres:
        if any(start <= centre - 2 * size and stop >= centre + 4 * size for start, stop in known):
            continue
        begin = max(0, centre - BEFORE * size)
        tile = words[begin : centre + AFTER * size].tolist()
        for period, start, stop, smallest in tile_runs(tile, centre - begin, size):
            known.append(extended(words, period, begin + start, begin + stop))
            if smallest:
                yield period, *known[-1]


def _fragments(tiles: DataFrame) -> DataFrame:
    """``row_id, period, start, stop`` of what each row of tiles shows of a run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            rows, sizes, firsts = (batch.column(i).to_pylist() for i in range(3))
            for i, (row, size, first) in enumerate(zip(rows, sizes, firsts)):
                centres, words = (batch.column(c)[i].values.to_numpy() for c in (3, 4))
                runs = row_runs(words, (centres - first).tolist(), size)
                found += {(row, period, first + start, first + stop) for period, start, stop in runs}
            columns = zip(*found) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row_id", "period", "start", "stop"])

    return tiles.select("row_id", "size", "first", "centres", "words").mapInArrow(run, "row_id long, period long, start long, stop long")


def _runs(fragments: DataFrame) -> DataFrame:
    """``row_id, runs``: fragments of one period that share a period of words are one run."""
    by_period = Window.partitionBy("row_id", "period").orderBy("start", "stop")
    before = F.max("stop").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    apart = (before.isNull() | (F.col("start") + F.col("period") > before)).cast("int")
    whole = (
        fragments.withColumn("apart", apart)
        .withColumn("part", F.sum("apart").over(by_period))
        .groupBy("row_id", "period", "part")
        .agg(F.min("start").alias("start"), (F.max("stop") - F.min("start")).alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(WORDS), PERIODS * F.col("period")))
    )
    return whole.groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, row_id, runs, kept``.

    ``runs`` has the first word, length and period of every run, by first word and period.  ``kept`` is
    the text's words, joined by single blanks, without those that a run holds after its first period.
    Null and empty texts have no words and no runs, and ``kept`` is empty.  Rows that repeat an id or
    have none are documents of their own, told apart by ``row_id``.  A text is cut into tiles in one
    task, however long it is; its tiles are spread over all tasks.  An empty table gives an empty result.
    """
    docs = numbered(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")))
    tiles = stored(_tiles(docs))
    found = _runs(_fragments(tiles.where("size is not null").repartition("row_id", "size", "first")))

    def plain():
        def handle(rows, ids, texts):
            kept = [
                (row, doc, b" ".join((text or b"").split()))
                for row, doc, text in zip(rows, ids, texts)
                if next(tile_centres(word_numbers(text)), None) is None
            ]
            return list(zip(*kept)) or [[]] * 3

        return handle

    def cut():
        def shorten(text, runs):
            words = text.split()
            keep = np.ones(len(words), bool)
            for run in runs or ():
                keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
            return b" ".join(words[i] for i in np.flatnonzero(keep))

        return lambda rows, ids, texts, runs: (rows, ids, list(map(shorten, texts, runs)), runs)

    row, doc, text = F.col("row_id"), F.col("doc_id"), F.col("text")
    without = map_batches(docs, [row, doc, text], "row_id long, doc_id long, kept string", plain)
    repeating = tiles.where("size is null").join(found, "row_id", "left")
    shortened = map_batches(
        repeating, [row, doc, text, F.col("runs")], f"row_id long, doc_id long, kept string, runs {RUNS}", cut
    )
    rows = shortened.unionByName(without.withColumn("runs", F.lit(None).cast(RUNS)))
    return rows.select("doc_id", "row_id", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"), "kept")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its runs, the one with most periods, and digests of the runs and the kept words."""
    # Lengths and periods are multiplied crosswise, so equal shares stay equal; the first of them wins.
    most = F.expr(
        "aggregate(runs, runs[0], (best, run) ->"
        " if(run.length * best.period > best.length * run.period, run, best))"
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return (
        periodic_runs(docs)
        .withColumn("most", F.when(F.size("runs") > 0, most))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "most.start",
            "most.length",
            "most.period",
            F.expr("1000 * most.length div most.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("kept", 256).alias("collapsed_sha256"),
        )
    )
