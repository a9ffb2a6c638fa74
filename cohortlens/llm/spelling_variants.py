"""Group spelling variants: words that differ from a much more frequent word by one letter.

Two words are near if one inserted, deleted or replaced letter turns one into the other.  Near words
are found by asymmetric chunks: the longer word is cut into disjoint chunks, the other gives the
letters that stand where such chunks can be.  One edit touches one chunk, so the letters before it
stand at the same place from the start and those after it at the same place from the end, which is
one place further at most.  Of the two halves of a word one is untouched, and of the touched half,
cut in two again, another one: words meet in lists of three equal quarters, and are then verified.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import map_batches, stored

# Lower-cased words: a to z and the letters from U+00C0 to U+00FF, which UTF-8 writes as C3 80 to C3 BF.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")

CHUNKS = 4
MIN_LENGTH = 7
MIN_COUNT = 2
TIMES = 10  # a form is at least this many times as frequent as its variant


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` of all texts; A to Z are lower-cased, other letters stay as they are."""

    def start():
        def handle(texts):
            counts = Counter()
            for text in texts:
                counts.update(LETTERS.findall((text or b"").lower()))
            return list(counts), list(counts.values())

        return handle

    return map_batches(docs, [F.col(text_col)], "word string, n long", start).groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every pair of near words once, for distinct words of ``CHUNKS`` letters or more."""
    entries = (
        words.select("word", "n", F.length("word").alias("size"))
        .withColumn("longer", F.explode(F.array("size", F.col("size") + 1)))  # length of the word that is cut
        .withColumn("chunk", F.explode(F.lit(list(range(CHUNKS)))))
        .withColumn("before", F.expr(f"longer * chunk div {CHUNKS}"))
        .withColumn("after", F.expr(f"longer - longer * (chunk + 1) div {CHUNKS}"))
        .withColumn("place", F.expr("xxhash64(longer, chunk, left(word, before), right(word, after))"))
    )
    cut = entries.where("longer = size").select("place", "word", "n", "size", "chunk", "before")
    other = entries.select("place", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("size").alias("near_size"))
    # Where an edit may count for two chunks, as in a doubled letter, the earlier one has the pair.
    earlier = "chunk > 0 and right(word, size - before) = right(near, size - before)"
    return (
        cut.join(other, "place")
        .where(f"(near_size < size or near > word) and not ({earlier}) and levenshtein(word, near, 1) = 1")
        .select("word", "n", "near", "near_n")
    )


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word leads, from form to form.

    Every step looks twice as far ahead; each form is ``TIMES`` times as frequent, so few are needed.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        if further.where("further is not null").isEmpty():
            return roots
        roots = further.drop("further")


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per word of ``MIN_LENGTH`` letters that occurs ``MIN_COUNT`` times or more in all texts.

    ``n`` is its count and ``n_near`` the number of near words.  ``form`` is the most frequent of these
    (of equals the first in code-point order) if it occurs ``TIMES`` times as often as the word, else
    null; ``form_n`` is its count, and ``root`` where forms lead in the end, or the word itself.  Null
    and empty texts have no words; repeated rows count each time; an empty table gives an empty result.
    """
    words = stored(word_counts(docs, text_col).where((F.length("word") >= MIN_LENGTH) & (F.col("n") >= MIN_COUNT)))
    sides = F.array(
        F.struct("word", F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")).alias("near")),
        F.struct(F.col("near").alias("word"), F.struct((-F.col("n")).alias("less"), F.col("word").alias("form")).alias("near")),
    )
    nearest = (
        near_words(words).select(F.inline(sides))
        .groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    )
    often = -F.col("near.less") >= TIMES * F.col("n")
    found = stored(
        words.join(nearest, "word", "left").select(
            "word", F.when(often, F.col("near.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(often, -F.col("near.less")).alias("form_n"),
        )
    )
    roots = _last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
