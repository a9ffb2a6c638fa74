"""Fingerprint document versions with invertible Bloom lookup sketches.

A text is a set of paragraph digests.  Its sketch adds every digest into three of its cells.
Subtracting two sketches cancels the digests that both versions share, and peeling (taking digests out
of cells that hold just one) recovers the others from each side.  If too many differ for that, each
sketch is peeled alone: it has room for all its digests, which is tried when it is made.  So every digest
counts in a comparison, whatever the length of the texts.  A few digests need no sketch and stand in the
fingerprint as they are.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import map_batches, mix

FEW = 32  # digests that need no sketch
CELL = np.dtype([("count", "i1"), ("key", "<u8"), ("check", "<u2")])

# A paragraph is a line.  It is parted after words whose hash is a multiple of this number, so an edit
# changes the parts that it touches and no others.
PART = 8
SLICE = 1 << 20  # bytes that are read at once; a part of a longer text ends with them
FACTOR = 0x9E3779B97F4A7C15


def digests(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Distinct 64-bit digests of the parts of each text's paragraphs."""
    pieces = [(i, text[at : at + SLICE]) for i, text in enumerate(texts) for at in range(0, len(text), SLICE)]
    upto = np.cumsum([len(piece) for _, piece in pieces])
    owners, found = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for group in np.split(np.arange(len(pieces)), np.flatnonzero(np.diff(upto // SLICE)) + 1):
        if not len(group):
            continue
        letters = np.frombuffer(b"".join(pieces[i][1] for i in group), np.uint8)
        begins = np.concatenate([[0], upto[group] - upto[group[0]] + len(pieces[group[0]][1])])[:-1]
        first = np.zeros(len(letters), bool)
        first[1:] = (letters[:-1] == ord(" ")) | (letters[:-1] == ord("\n"))
        first[begins] = True
        words = np.flatnonzero(first)
        hashes = mix(_sums(letters, words))
        first = np.zeros(len(words), bool)
        first[1:] = (hashes[:-1] % np.uint64(PART) == 0) | (letters[words[1:] - 1] == ord("\n"))
        first[np.searchsorted(words, begins)] = True
        parts = np.flatnonzero(first)
        found.append(mix(_sums(hashes, parts)))
        owners.append(np.array([pieces[i][0] for i in group])[np.searchsorted(begins, words[parts], side="right") - 1])
    owner, keys = np.concatenate(owners), np.concatenate(found)
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return np.split(keys[new], np.searchsorted(owner[new], np.arange(1, len(texts)))) if len(texts) else []


def _sums(items: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each run of items that begins at one of ``starts``; it depends on their order."""
    sizes = np.diff(starts, append=len(items))
    powers = np.cumprod(np.full(sizes.max(), FACTOR, np.uint64))
    return np.add.reduceat(items * powers[np.arange(len(items)) - np.repeat(starts, sizes)], starts)


class Sketches:
    """Sketches of several sets, side by side, each in three rows of cells.

    Sums wrap around, which subtraction undoes.
    """

    def __init__(self, widths: np.ndarray):
        self.widths, self.starts = widths, np.cumsum(widths) - widths
        self.owners = np.repeat(np.arange(len(widths)), widths)
        self.counts, self.keys, self.checks = (np.zeros((3, len(self.owners)), CELL[name]) for name in CELL.names)

    @classmethod
    def read(cls, cells: Sequence[np.ndarray]) -> Sketches:
        made, together = cls(np.array([c.shape[1] for c in cells])), np.concatenate(cells, axis=1)
        made.counts, made.keys, made.checks = (together[name].copy() for name in CELL.names)
        return made

    def cells(self) -> list[np.ndarray]:
        """The cells of each set."""
        made = np.empty(self.counts.shape, CELL)
        made["count"], made["key"], made["check"] = self.counts, self.keys, self.checks
        return np.split(made, self.starts[1:], axis=1)

    def place(self, row: int, owners: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The cell of each key in a row."""
        return self.starts[owners] + (mix(keys + np.uint64(row + 1)) % self.widths[owners].astype(np.uint64)).astype(np.int64)

    def add(self, owners: np.ndarray, keys: np.ndarray, signs: np.ndarray) -> None:
        """Add keys with sign 1, take them out with sign -1."""
        signed, checked = keys * signs.astype(np.uint64), (mix(~keys) * signs.astype(np.uint64)).astype(np.uint16)
        for row in range(3):
            at = self.place(row, owners, keys)
            np.add.at(self.counts[row], at, signs.astype(np.int8))
            np.add.at(self.keys[row], at, signed)
            np.add.at(self.checks[row], at, checked)

    def subtract(self, other: Sketches) -> None:
        """Take out the keys of other sketches, of the same widths."""
        self.counts -= other.counts
        self.keys -= other.keys
        self.checks -= other.checks

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Owner, digest and sign of what is recovered, and per set whether this is all.

        In one row a digest has one cell only, so the rows take turns.  A cell of several digests may look
        like one of a single digest, which would then be taken out and put back for ever; so a set that
        yields more digests than it has cells is given up.
        """
        taken = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
        times = np.zeros(len(self.widths), np.int64)
        row, idle = 0, 0
        while idle < 3:
            look = np.flatnonzero(np.abs(self.counts[row]) == 1)
            owners, signs = self.owners[look], self.counts[row][look].astype(np.int64)
            keys = self.keys[row][look] * signs.astype(np.uint64)
            single = self.checks[row][look] == (mix(~keys) * signs.astype(np.uint64)).astype(np.uint16)
            single &= times[owners] <= 3 * self.widths[owners]
            owners, keys, signs, look = owners[single], keys[single], signs[single], look[single]
            own = self.place(row, owners, keys) == look
            owners, keys, signs = owners[own], keys[own], signs[own]
            if len(keys):
                self.add(owners, keys, -signs)
                times += np.bincount(owners, minlength=len(times))
                taken.append((owners, keys, signs))
            row, idle = (row + 1) % 3, 0 if len(keys) else idle + 1
        left = ((self.counts != 0) | (self.keys != 0) | (self.checks != 0)).any(axis=0)
        return *map(np.concatenate, zip(*taken)), np.bincount(self.owners[left], minlength=len(times)) == 0


def width(size: int) -> int:
    """Cells in a row of a sketch that most sets of a size can be peeled from; sets of like size share it."""
    least = size // 2 + 4
    power = 1 << (least - 1).bit_length()
    return power * 3 // 4 if power * 3 // 4 >= least else power


def fingerprints(sets: Sequence[np.ndarray]) -> list[str]:
    """The number of digests of each set, and its sketch or few digests, as text."""
    made = [keys.astype("<u8").tobytes() if len(keys) <= FEW else b"" for keys in sets]
    sizes = np.array([len(keys) for keys in sets], np.int64)
    large = np.flatnonzero(sizes > FEW)
    widths = np.array([width(int(size)) for size in sizes[large]], np.int64)
    while len(large):
        sketches = Sketches(widths)
        keys = np.concatenate([sets[i] for i in large])
        sketches.add(np.repeat(np.arange(len(large)), sizes[large]), keys, np.ones(len(keys), np.int64))
        cells = sketches.cells()
        owners, _, _, whole = sketches.peel()
        whole &= np.bincount(owners, minlength=len(large)) == sizes[large]
        for place in np.flatnonzero(whole):
            made[large[place]] = cells[place].tobytes()
        large, widths = large[~whole], 2 * widths[~whole]
    return [f"{size}:{b64encode(raw).decode()}" for size, raw in zip(sizes, made)]


def _read(text: str) -> tuple[int, np.ndarray]:
    """A fingerprint's number of digests, and its cells or few digests."""
    size, raw = text.split(":")
    few = int(size) <= FEW
    return int(size), np.frombuffer(b64decode(raw), "<u8") if few else np.frombuffer(b64decode(raw), CELL).reshape(3, -1)


def likeness(left: Sequence[str], right: Sequence[str]) -> list[float]:
    """Shared share of all digests of each pair of fingerprints, 0 to 1; two empty texts are alike."""
    sides = [[_read(text) for text in side] for side in (left, right)]
    sizes = np.array([[size for size, _ in side] for side in sides], np.int64)
    unequal = np.array([a != b for a, b in zip(left, right)], bool)
    found = []  # pair, digest and sign of digests; those of both sides cancel out
    like = [i for i in np.flatnonzero(unequal & (sizes > FEW).all(axis=0)) if sides[0][i][1].shape == sides[1][i][1].shape]
    if like:
        ours, theirs = (Sketches.read([side[i][1] for i in like]) for side in sides)
        ours.subtract(theirs)
        owners, keys, signs, whole = ours.peel()
        solved, like = whole[owners], np.array(like)
        found.append((like[owners[solved]], keys[solved], signs[solved]))
        unequal[like[whole]] = False
    for side, size, sign in zip(sides, sizes, (1, -1)):
        few, large = np.flatnonzero(unequal & (size <= FEW)), np.flatnonzero(unequal & (size > FEW))
        if len(few):
            found.append((np.repeat(few, size[few]), np.concatenate([side[i][1] for i in few]), np.full(size[few].sum(), sign)))
        if len(large):
            owners, keys, signs, _ = Sketches.read([side[i][1] for i in large]).peel()
            found.append((large[owners], keys, sign * signs))
    apart, total = _apart(found, len(left)), sizes.sum(axis=0)
    return np.where(total > 0, (total - apart) / np.maximum(1, total + apart), 1.0).tolist()


def _apart(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], pairs: int) -> np.ndarray:
    """How many digests of each pair do not cancel out."""
    if not sum(len(keys) for _, keys, _ in found):
        return np.zeros(pairs, np.int64)
    owners, keys, signs = map(np.concatenate, zip(*found))
    order = np.lexsort((keys, owners))
    owners, keys = owners[order], keys[order]
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])))
    return np.bincount(owners[first[np.add.reduceat(signs[order], first) != 0]], minlength=pairs)


def compare_versions(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edited_col: str = "edited", other_col: str = "other"
) -> DataFrame:
    """One row per document: its characters, the digest of its edited version, fingerprints of both, likenesses.

    ``near_edited`` compares the text's fingerprint with that of its edited version, ``near_other`` with
    that of another text.  Texts of any length are read whole, and fingerprints grow with them.
    Null texts count as empty; equal texts have equal fingerprints; repeated rows are compared one
    by one; an empty table gives an empty result.
    """

    def start():
        def handle(ids, sizes, hashes, *texts):
            own, edited, other = (fingerprints(digests([t or b"" for t in column])) for column in texts)
            return ids, sizes, hashes, own, edited, likeness(own, edited), likeness(own, other)

        return handle

    return map_batches(
        docs,
        [
            F.col(id_col).cast("long"),
            F.length(F.coalesce(text_col, F.lit(""))).cast("long"),
            F.sha2(F.coalesce(edited_col, F.lit("")), 256),
            *(F.col(c) for c in (text_col, edited_col, other_col)),
        ],
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_other double",
        start,
    )
