"""Judge texts by how well they compress, beside a few counts.

Repetitive text compresses far better than prose, and random characters hardly at all.  The ratio
of compressed to plain size is taken over the whole text and over fixed chunks of it; one chunk of
filler or noise rejects a text, however much prose surrounds it.  Short texts compress worse by nature:
each band of lengths has its own limits.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import map_batches


class Band(NamedTuple):
    """Limits of the compression ratio for texts of up to ``size`` bytes.

    ``highest_wide`` holds for scripts of several bytes a character, which compress less than others.
    """

    size: float
    lowest: float
    highest: float
    highest_wide: float


# Texts under 256 bytes are judged by their counts alone: the ratio says little about them.  The
# upper limits lie near the highest ratios of real prose and documentation in many languages; from
# 1536 bytes on, words of random letters and digits exceed them.
WHOLE_BANDS = (
    Band(256, 0.0, 9.0, 9.0),
    Band(384, 0.15, 0.90, 9.0),
    Band(512, 0.15, 0.84, 1.00),
    Band(768, 0.15, 0.80, 0.95),
    Band(1024, 0.15, 0.74, 0.90),
    Band(1536, 0.10, 0.70, 0.86),
    Band(2048, 0.10, 0.65, 0.80),
    Band(4096, 0.10, 0.63, 0.75),
    Band(float("inf"), 0.06, 0.57, 0.65),
)
CHUNK_BYTES = 4096
CHUNK_BANDS = (Band(CHUNK_BYTES, 0.05, 0.57, 0.65),)

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated 3-word windows."""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated, upto = 0, 0
    if len(seen) < len(windows):
        for at, window in enumerate(windows):
            if seen[window] > 1:
                repeated += at + 3 - max(at, upto)
                upto = at + 3
    characters = len(joined.decode("utf-8", "replace"))
    return len(words), characters, sum(map(text.count, (bytes([s]) for s in SYMBOLS))), len(lines) - len(set(lines)), repeated


def chunks(text: bytes) -> list[bytes]:
    """The chunks of a text that is longer than one; the last ends with the text."""
    last = len(text) - CHUNK_BYTES
    return [text[i : i + CHUNK_BYTES] for i in (*range(0, last, CHUNK_BYTES), last)] if last > 0 else []


def within(bands: tuple[Band, ...], text: bytes, ratio: float) -> bool:
    """Whether the compression ratio of a text lies inside the band of its length."""
    band = next(b for b in bands if len(text) <= b.size)
    wide = 3 * len(text.decode("utf-8", "replace")) < 2 * len(text)
    return band.lowest <= ratio <= (band.highest_wide if wide else band.highest)


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its counts, compression ratios and whether to keep it.

    A null or empty text has no words and is not kept.  Repeated rows are judged one by one, and
    an empty table gives an empty result.
    """

    def start():
        compressor = zstandard.ZstdCompressor(level=3)
        ratio = lambda text: len(compressor.compress(text)) / len(text) if text else 1.0

        def judge(text: bytes):
            n_words, characters, symbols, dup_lines, repeated = counts(text)
            failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * n_words
            whole, parts = ratio(text), [(part, ratio(part)) for part in chunks(text)]
            kept = not failed and within(WHOLE_BANDS, text, whole) and all(within(CHUNK_BANDS, *part) for part in parts)
            lowest, highest = (pick((r for _, r in parts), default=None) for pick in (min, max))
            return n_words, characters, symbols, dup_lines, repeated, failed, kept, whole, lowest, highest

        def handle(ids, texts):
            rows = [judge(t or b"") for t in texts]
            return [ids, *(zip(*rows) if rows else [[]] * 10)]

        return handle

    return map_batches(
        docs,
        [F.col(id_col).cast("long"), F.col(text_col)],
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, ratio double, lowest_chunk_ratio double, highest_chunk_ratio double",
        start,
    )
