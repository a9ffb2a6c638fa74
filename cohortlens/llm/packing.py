"""Pack documents, in order, into training sequences of a fixed number of tokens.

Documents are laid end to end.  Sequences are cut at the ends of documents or sentences, or else at
regular places within sentences, so that padding and penalties for cut documents are smallest
together.  The best cuts follow by dynamic programming: the best cut before a place is the smallest
of a sliding window, which a monotone queue keeps at hand, so the work is linear.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.batches import map_arrow

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"

SENTENCE_CUT = 4  # penalties in tokens of padding
INNER_CUT = 12
STEP = 16  # tokens between the places where a sentence may be cut
BUFFER = 1 << 19  # tokens that are packed at once, and the documents that reach beyond


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """Byte-pair encoding of a file of base64 tokens and ranks; the end-of-text string is special."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def best_cuts(places: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """Cuts (the last place included) with least padding and penalties; gaps are at most ``size``."""
    cost, before = [0.0], [-1]
    points = [0, *places.tolist()]
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])  # cost plus place, rising; index
    for i, (at, penalty) in enumerate(zip(points[1:], penalties.tolist()), 1):
        while points[queue[0][1]] < at - size:
            queue.popleft()
        least, origin = queue[0]
        total = least + size - at + penalty
        cost.append(total)
        before.append(origin)
        key = total + at
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, i))
    cuts, i = [], len(points) - 1
    while i > 0:
        cuts.append(points[i])
        i = before[i]
    return cuts[::-1]


def candidate_cuts(ids: np.ndarray, ends: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence may end, and their penalties; ``stops`` tells which ids end a sentence."""
    penalty = np.full(len(ids) + 1, -1, np.int64)
    penalty[STEP::STEP] = INNER_CUT
    penalty[np.flatnonzero(stops[ids]) + 1] = SENTENCE_CUT
    penalty[ends] = 0
    penalty[0] = -1
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places]


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    size: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document, with the sequence that holds it and its place there.

    Every document is its tokens and then ``end_id``; each id lies in exactly one piece.  A null or
    empty text is just ``end_id``.  Repeated rows are packed one by one; an empty table gives an
    empty result.  ``ids`` is null unless ``with_ids``.  ``ranks_file`` must lie at the same path on
    every executor, and beside it the same vocabulary as a ``.json`` file, which encodes texts with about
    a million blanks or more in a row.  Each task packs its own rows, so no data moves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(os.fspath(ranks_file))
        stops = np.zeros(encoding.n_vocab + 1, bool)
        for token in range(encoding.n_vocab - 1):
            stops[token] = encoding.decode_single_token_bytes(token).strip(b" ")[-1:] in (b".", b"!", b"?", b"\n")
        sequence = TaskContext.get().partitionId() << 40

        def pack(held: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
            nonlocal sequence
            ids = np.concatenate([tokens for _, tokens in held])
            ends = np.cumsum([len(tokens) for _, tokens in held])
            rows: list[tuple] = []
            doc, begin = 0, 0
            for cut in best_cuts(*candidate_cuts(ids, ends, stops), size):
                at = begin
                while at < cut:
                    upto = min(cut, int(ends[doc]))
                    length = len(held[doc][1])
                    piece = ids[at:upto]
                    rows.append(
                        (held[doc][0], at - int(ends[doc]) + length, upto - at, zlib.crc32(piece.tobytes()), length,
                         sequence, at - begin, piece if with_ids else None)
                    )
                    at = upto
                    doc += at == ends[doc]
                sequence += 1
                begin = cut
            *numbers, pieces = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in numbers), pa.array(pieces, pa.list_(pa.int32()))], names=NAMES
            )

        def encode(text: str) -> list[int]:
            try:
                return encoding.encode(text, allowed_special="all")
            except ValueError:  # blanks in a row beyond what its pattern can hold; the same vocabulary, only slower
                slow = Tokenizer.from_file(f"{os.path.splitext(ranks_file)[0]}.json")
                return slow.encode(text, add_special_tokens=False).ids

        held, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array([*encode(text or ""), end_id], "<u4")
                held.append((doc_id, ids))
                tokens += len(ids)
                if tokens >= BUFFER:
                    yield pack(held)
                    held, tokens = [], 0
        if held:
            yield pack(held)

    return map_arrow(docs.select(F.col(id_col).cast("long"), F.col(text_col)), run, SCHEMA)


NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
SCHEMA = ", ".join(f"{name} long" for name in NAMES[:-1]) + ", ids array<int>"
