"""Score texts for toxicity after undoing disguised spellings.

A disguised word is what a noisy channel made of a plain one: letters became digits or symbols,
were repeated, or were set apart.  Its possible readings form a lattice; the Viterbi algorithm
finds the likeliest under a model of three letters in a row, counted over the whole corpus.  The
restored words are then looked up in a lexicon of telling words and word beginnings, learned from
labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import map_arrow, map_batches

# Letters that a digit or symbol may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
LOOKALIKE_COST, DROP_COST = 1.0, 2.0  # in nats; dropping is for a repeated letter

DISGUISED = re.compile(r"[^\W\d_][0-9@$!|+*._-]+[^\W\d_]|^[0-9@$!|+]+[^\W\d_]|([^\W\d_])\1\1")
SPACED = re.compile(r"(?<!\S)(?:[^\W_][ .*_-]){3,}[^\W_](?!\w)")
EDGES = re.compile(r"^[^\w@$!|+]+|[^\w$@]+$")

TRAIN_ROWS = 10_000  # labelled documents that the lexicon is learned from, at most
CERTAINTY = 2.5  # standard errors that a word's toxic share must lie above one half
MIN_SHARE = 0.9  # toxic share of the texts with a telling word
CACHE = 400_000  # words whose scores a task remembers

LETTERS = 28  # none, a to z, any other letter
CODES = np.zeros(256, np.int64)
CODES[ord("a") : ord("z") + 1] = CODES[ord("A") : ord("Z") + 1] = np.arange(1, 27)
CODES[0xC0:] = 27
SLICE = 1 << 20


def letter_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-likelihood of a letter after the two before it, counted over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**3, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                for at in range(0, len(text or b""), SLICE):
                    raw = np.frombuffer(b"  " + text[at : at + SLICE] + b" ", np.uint8)
                    codes = CODES[raw[(raw & 0xC0) != 0x80]]
                    total += np.bincount((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["letters", "n"])

    counts = np.full(LETTERS**3, 0.1)
    found = map_arrow(docs.select(text_col), run, "letters long, n long")
    for row in found.groupBy("letters").agg(F.sum("n").alias("n")).collect():
        counts[row.letters] += row.n  # at most LETTERS ** 3 rows
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def _code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27


def restore(word: str, model: list) -> str:
    """The likeliest plain spelling of a lower-case word."""
    paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    for char in word:
        if not char.isalpha() and char not in LOOKALIKES:
            continue  # it only sets letters apart
        readings = [(char, 0.0)] if char.isalpha() else [(c, LOOKALIKE_COST) for c in LOOKALIKES[char]]
        following: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, plain) in paths.items():
            for letter, cost in readings:
                c = _code(letter)
                steps = [((b, c), score - cost + model[a][b][c], plain + letter)]
                if plain.endswith(letter):
                    steps.append(((a, b), score - cost - DROP_COST, plain))
                for state, value, spelled in steps:
                    if state not in following or value > following[state][0]:
                        following[state] = value, spelled
        paths = following
    return max((score + model[a][b][0], plain) for (a, b), (score, plain) in paths.items())[1]


class Reader:
    """Restored words of texts."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()

    def raw_words(self, text: str) -> set[str]:
        """Distinct lower-case words as written, words with spaced letters among them."""
        text = text.lower()
        return {*text.split(), *(m[0].replace(" ", ".") for m in SPACED.finditer(text))}

    def features(self, word: str) -> tuple[str, ...]:
        """The restored word and its beginnings, or nothing if it has few letters."""
        word = EDGES.sub("", word)
        if DISGUISED.search(word):
            word = restore(word, self.model)
        return (word, f"{word[:4]}-", f"{word[:5]}-") if len(word) > 3 else ()


class Lexicon(NamedTuple):
    """Telling words with the toxic share they are sure to have; ``base`` is for texts without any."""

    weights: dict[str, float]
    base: float


def learn_lexicon(docs: DataFrame, labels: DataFrame, model: np.ndarray, rows: int = TRAIN_ROWS) -> Lexicon:
    """Learn from up to ``rows`` labelled documents (``doc_id, toxic``), chosen by a hash of the id."""
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                counts = (Counter(), Counter())
                for text, toxic in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    counts[toxic > 0].update({f for w in reader.raw_words(text or "") for f in reader.features(w)} | {""})
                words = list(counts[0] | counts[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)],
                    names=["word", "clean", "toxic"],
                )

    share, n, z2 = F.col("toxic") / F.col("n"), F.col("n"), CERTAINTY**2
    sure = (share + z2 / (2 * n) - CERTAINTY * F.sqrt(share * (1 - share) / n + z2 / (4 * n * n))) / (1 + z2 / n)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    found = (
        map_arrow(labelled, run, "word string, clean long, toxic long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(F.col("clean") + F.col("toxic")).alias("n"))
        .select("word", share.alias("share"), sure.alias("sure"))
        .where((F.col("sure") > 0.5) & (F.col("share") >= MIN_SHARE) | (F.col("word") == ""))
        .collect()
    )
    weights = {row.word: row.sure for row in found if row.word}
    return Lexicon(weights, min(0.49, next((row.share for row in found if not row.word), 0.0) / 2))


def toxicity_scores(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, id_col: str = "doc_id") -> DataFrame:
    """One row per document: its ``id_col`` and ``score``, the toxic share of texts with its most telling word.

    Null and empty texts, and all texts if there are no labels, get the base score, below one half.
    Repeated rows are scored one by one; an empty table gives an empty result.
    """
    model = letter_model(docs)
    lexicon = learn_lexicon(docs, labels, model, rows)

    def start():
        reader, known = Reader(model), {}

        def weigh(word: str) -> float:
            if len(known) >= CACHE:
                known.clear()
            known[word] = weight = max((lexicon.weights.get(f, 0.0) for f in reader.features(word)), default=0.0)
            return weight

        def score(text: bytes | None) -> float:
            words = reader.raw_words((text or b"").decode("utf-8", "replace"))
            return max((known[w] if w in known else weigh(w) for w in words), default=0.0) or lexicon.base

        return lambda ids, texts: (ids, [score(t) for t in texts])

    return map_batches(docs, [F.col(id_col).cast("long"), F.col("text")], f"{id_col} long, score double", start)
