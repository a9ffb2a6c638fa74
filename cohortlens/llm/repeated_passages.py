"""Remove passages that occur earlier in the corpus.

Seed and extend: every window of ``length`` words picks its smallest short run of words as anchor,
so equal windows pick equal anchors.  Only anchors that occur more than once are extended, both
ways, to all windows that picked them; grouping these windows finds the first place of each.  Every
later one belongs to a maximal repeat, whose words are removed.  No pairs of places are formed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import map_arrow, map_batches, numbered, run_hashes, stored, word_hashes

LENGTH = 20  # words of a passage
SEED = 5  # words of an anchor
FREQUENT = 10_000  # an anchor is frequent if it holds more than one in this many of all places


def anchors(words: np.ndarray, length: int = LENGTH, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all short runs, and for each window the place of the run it picks."""
    runs = run_hashes(words, seed)
    if len(words) < length:
        return runs, np.empty(0, np.int64)
    choices = np.lib.stride_tricks.sliding_window_view(runs, length - seed + 1)
    return runs, np.arange(len(choices)) + choices.argmin(axis=1)


def _seeds(docs: DataFrame, length: int, seed: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, places, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                runs, picked = anchors(word_hashes(text), length, seed)
                picked = np.unique(picked)
                found.append(runs[picked])
                places.append(picked)
                owners.append(np.full(len(picked), row_id, np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(found).view(np.int64)),
                    pa.array(np.concatenate(owners)),
                    pa.array(np.concatenate(places).astype(np.int32)),
                ],
                names=["seed", "row_id", "at"],
            )

    return map_arrow(docs, run, "seed long, row_id long, at int")


def _windows(words: np.ndarray, marks: list[int] | None, length: int, seed: int) -> np.ndarray:
    """Starts of the windows that picked one of the marked anchors."""
    if not marks:
        return np.empty(0, np.int64)
    return np.flatnonzero(np.isin(anchors(words, length, seed)[1], np.asarray(marks)))


def _extend(marked: DataFrame, length: int, seed: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owners, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for row_id, text, marks in zip(
                batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()
            ):
                if marks:
                    words = word_hashes(text)
                    starts = _windows(words, marks, length, seed)
                    found.append(run_hashes(words, length)[starts])
                    owners.append(np.full(len(starts), row_id, np.int64))
                    places.append(starts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(found).view(np.int64)),
                    pa.array(np.concatenate(owners)),
                    pa.array(np.concatenate(places).astype(np.int32)),
                ],
                names=["passage", "row_id", "start"],
            )

    return map_arrow(marked, run, "passage long, row_id long, start int")


def _repeated(seeds: DataFrame) -> DataFrame:
    """The places of anchors that occur more than once.

    The few frequent anchors, fewer than ``FREQUENT``, are looked up where their places lie, so no
    task gets all places of one anchor.
    """
    counts = stored(seeds.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1"))
    often = F.col("n") > seeds.count() / FREQUENT
    frequent = F.broadcast(counts.where(often).select("seed"))
    rare = seeds.join(frequent, "seed", "left_anti").join(counts.where(~often).select("seed"), "seed")
    return seeds.join(frequent, "seed").unionByName(rare)


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = LENGTH,
    seed: int = SEED,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept`` (its kept words, joined by a blank), ``row_id``.

    A word goes if a window of ``length`` words that covers it also starts earlier: in a document
    with a smaller id, or before in the same one.  Rows that repeat an id count as documents of their
    own, one after the other, and those without id come last.  Null and empty texts have no words; an
    empty table gives an empty result.

    ``carry`` names columns of ``docs`` that each row brings along unchanged, ``text_col`` among them if
    wanted.  Joining them to the result instead would shuffle all texts once more.
    """
    carried = {c: "text" if c == text_col else f"carried{i}" for i, c in enumerate(carry)}
    others = [F.col(c).alias(inner) for c, inner in carried.items() if c != text_col]
    texts = numbered(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *others))
    seeds = stored(_seeds(texts.select("row_id", "text"), length, seed))
    marks = _repeated(seeds).groupBy("row_id").agg(F.collect_list("at").alias("marks"))
    # Both readers of this table take all columns, so that texts are shuffled once.
    marked = texts.join(marks, "row_id", "left").select(
        "row_id", "text", "marks", "doc_id", *(c for c in carried.values() if c != "text")
    )
    firsts = (
        _extend(marked, length, seed)
        .groupBy("passage")
        .agg(F.min(F.struct("row_id", "start")).alias("first"))
        .groupBy(F.col("first.row_id").alias("row_id"))
        .agg(F.collect_list("first.start").alias("firsts"))
    )

    def start():
        def clean(text: bytes | None, marks: list[int] | None, firsts: list[int] | None) -> tuple[int, int, str]:
            words = (text or b"").split()
            gone = np.zeros(len(words) + 1, np.int64)
            if marks:
                starts = np.setdiff1d(_windows(word_hashes(text), marks, length, seed), firsts or [])
                gone[starts] += 1
                gone[starts + length] -= 1
            kept = np.cumsum(gone)[:-1] == 0
            left = words if kept.all() else [words[i] for i in np.flatnonzero(kept)]
            return len(words), len(words) - len(left), b" ".join(left).decode("utf-8", "replace")

        def handle(ids, texts, marks, firsts, row_ids):
            rows = [clean(*row) for row in zip(texts, marks, firsts)]
            return [ids, *(zip(*rows) if rows else [[]] * 3), row_ids]

        return handle

    return map_batches(
        marked.join(firsts, "row_id", "left"),
        [F.col("doc_id"), F.col("text"), F.col("marks"), F.col("firsts"), F.col("row_id")],
        "doc_id long, n_words long, n_removed long, kept string, row_id long",
        start,
        carried,
    )
