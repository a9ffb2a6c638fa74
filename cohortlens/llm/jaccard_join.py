"""Join documents whose sets of word shingles are similar, and group them by these links.

Every set is listed under a prefix of its shingles, rarest first, which is long enough that two
similar sets share a list.  Set relations then spare most comparisons:

* equal sets are one class and are compared once;
* the places of a shared shingle in two sets bound what they can still have in common: the smaller
  set must hold it early, so late entries skip each other, and lists of late entries are dropped;
* a set's bitmap tells for each part of the hashes whether it holds an odd number of them; bits that
  differ between two sets stand for shingles that only one has, which rules out most other pairs;
* in each list, sets are first compared with one representative, and a set that links to it takes
  over its group: members of one group need no comparison with each other.  Where many sets stay apart,
  each then meets several others of its list, drawn anew in each turn.

Comparisons with representatives are repeated with others until they have cost as much as comparing
all open pairs, or link nothing more; then all these pairs are compared, so no link is lost.  Lists are
cut into blocks by the size of their sets, and only blocks of like size meet; the sets that are already
in the representative's group only meet those outside it.

Pairs that are left are ruled out by sketches of about one bit a shingle before any text is read.
Texts then travel for a few pairs a document first, which joins most groups; the other pairs of a group
need no comparison any more, and only those between groups follow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.batches import map_arrow, map_batches, mix, numbered, run_hashes, stored, word_hashes

SHINGLE = 5
PERCENT = 75
FREQUENT = 500_000  # shingles whose counts order the sets
LEAST_COUNT = 4
BATCH_SHINGLES = 1 << 19  # that a task sorts at once before they travel
BATCH_TEXTS = 1 << 10
PART_BYTES = 1 << 23  # of texts whose shingles are counted in one task
BITMAP = 8  # 64-bit numbers in the bitmap of a set
SALTS = 16  # parts of the pairs that share a document
FEW = 4  # pairs of a document whose texts are read first
SEVERAL = 16  # sets of a list, about, that the others meet in each turn after the first
FULL_COST = 100  # so many pairs of listed sets cost as much to compare as a listed set in one more turn


def shingles(text: bytes | None, words: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of runs of lower-case words; a shorter text is one run."""
    hashes = word_hashes((text or b"").lower())
    return np.unique(run_hashes(hashes, min(words, len(hashes)))) if len(hashes) else np.empty(0, np.uint64)


def packed_shingles(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Shingles of the texts and their counts, packed by ranges of hashes, for some ``BATCH_SHINGLES`` at a time."""
    held, size = [], 0

    def packed() -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(held), return_counts=True)
        cuts = np.searchsorted(found, np.array([-(-(k << 32) // parts) << 32 for k in range(1, parts)], np.uint64))
        split = lambda x: pa.array([part.tobytes() for part in np.split(x, cuts)], pa.binary())
        columns = [pa.array(range(parts), pa.int64()), split(found), split(n.astype(np.uint32))]
        return pa.RecordBatch.from_arrays(columns, names=["part", "found", "n"])

    for batch in batches:
        for k in range(0, batch.num_rows, BATCH_TEXTS):
            for text in batch.column(0).slice(k, BATCH_TEXTS).cast(pa.binary()).to_pylist():
                held.append(shingles(text))
                size += len(held[-1])
                if size >= BATCH_SHINGLES:
                    yield packed()
                    held, size = [], 0
    if size:
        yield packed()


def _frequent(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most frequent shingles, ``FREQUENT`` at most, and counts; they only order sets.

    All shingles are counted.  They travel packed, by ranges of their hashes, whose number grows with the
    texts; a shingle of many texts is summed up before.
    """
    bytes_in = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + bytes_in // PART_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packs = [[c.to_pylist() for c in batch.columns[1:]] for batch in batches]
        if packs:
            read = lambda column, kind: np.concatenate([np.frombuffer(x, kind) for pack in packs for x in pack[column]])
            found, n = read(0, np.uint64), read(1, np.uint32)
            del packs
            order = np.argsort(found, kind="stable")
            found, first = np.unique(found[order], return_index=True)
            n = np.add.reduceat(n[order].astype(np.int64), first) if len(found) else n.astype(np.int64)
            often = n >= LEAST_COUNT
            columns = [pa.array(found[often].view(np.int64)), pa.array(n[often])]
            yield pa.RecordBatch.from_arrays(columns, names=["shingle", "n"])

    packs = map_arrow(docs.select("text"), lambda batches: packed_shingles(batches, parts), "part long, found binary, n binary")
    counts = stored(map_arrow(packs.repartitionById(parts, F.col("part").cast("int")), count, "shingle long, n long"))
    by_count = Window.partitionBy().orderBy(F.desc("n"))  # one row per count that occurs
    held = counts.groupBy("n").agg(F.count("*").alias("shingles")).withColumn("held", F.sum("shingles").over(by_count))
    least = held.where(F.col("held") <= FREQUENT).agg(F.min("n")).first()[0] or math.inf
    rows = counts.where(F.col("n") >= least).toArrow()
    found, n = rows["shingle"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(found)
    return found[order], n[order]


def _sets(docs: DataFrame, frequent: np.ndarray, counts: np.ndarray) -> DataFrame:
    """``row_id, doc_id, n, content, bits, sketch, prefix``: size, hash, bitmap and sketch of each set, and the shingles that list it."""

    def start():
        known, times = np.append(frequent, np.uint64(2**64 - 1)), np.append(counts, 0)

        def odd(found: np.ndarray, size: int) -> np.ndarray:
            """For each part of the hashes, a bit that tells whether the set holds an odd number of them."""
            parts = np.bincount((found % np.uint64(size)).astype(np.int64), minlength=size) & 1
            return np.packbits(parts.astype(bool))

        def describe(text: bytes | None) -> tuple[int, int, np.ndarray, bytes, np.ndarray]:
            found = shingles(text)
            at = np.searchsorted(frequent, found)
            ordered = found[np.argsort(np.where(known[at] == found, times[at], 0), kind="stable")]
            content = int(mix(found).sum(dtype=np.uint64).view(np.int64)) if len(found) else 0
            prefix = ordered[: len(found) - -(-PERCENT * len(found) // 100) + 1]
            sketch = odd(found, max(64, 1 << len(found).bit_length())).tobytes()
            return len(found), content, odd(found, 64 * BITMAP).view(np.int64), sketch, prefix.view(np.int64)

        return lambda rows, ids, texts: (rows, ids, *(zip(*map(describe, texts)) if texts else [[]] * 5))

    columns = [F.col("row_id"), F.col("doc_id"), F.col("text")]
    made = "row_id long, doc_id long, n long, content long, bits array<long>, sketch binary, prefix array<long>"
    return map_batches(docs, columns, made, start)


def _with_both(pairs: DataFrame, a_rows: DataFrame, b_rows: DataFrame) -> DataFrame:
    """The pairs ``a, b`` with what each side's rows hold; a document of many pairs is copied, not gathered.

    ``pairs`` is a stored table: if it is small, Spark sees its size and leaves the rows where they are.
    """
    salt = lambda side: F.pmod(F.xxhash64(side), F.lit(SALTS))
    salted = pairs.withColumn("of_a", salt("b")).withColumn("of_b", salt("a"))
    of = lambda rows, side: salted.select(side, f"of_{side}").distinct().join(rows.withColumnRenamed("row_id", side), side)
    return salted.join(of(a_rows, "a"), ["a", "of_a"]).join(of(b_rows, "b"), ["b", "of_b"])


def _alike(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose sketches leave open that their sets are similar."""

    def start():
        def differing(left: bytes, right: bytes) -> int:
            a, b = sorted((np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)), key=len)
            return int(np.bitwise_count(np.bitwise_xor.reduce(b.reshape(-1, len(a))) ^ a).sum())

        def handle(a, b, n, sizes, left, right):
            most = [(100 - PERCENT) * (i + j) for i, j in zip(n, sizes)]
            near = [(100 + PERCENT) * differing(*pair) <= m for m, *pair in zip(most, left, right)]
            return [x for x, near_by in zip(a, near) if near_by], [x for x, near_by in zip(b, near) if near_by]

        return handle

    of = lambda side: sketches.select("row_id", F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))
    both = _with_both(pairs, of("a"), of("b"))
    return map_batches(both, [F.col(c) for c in ("a", "b", "n_a", "n_b", "sketch_a", "sketch_b")], "a long, b long", start)


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar."""

    def start():
        def similar(left: bytes, right: bytes) -> bool:
            a, b = shingles(left), shingles(right)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * shared >= PERCENT * (len(a) + len(b) - shared)

        return lambda a, b, left, right: (a, b, [similar(*pair) for pair in zip(left, right)])

    both = _with_both(pairs, texts.withColumnRenamed("text", "left"), texts.withColumnRenamed("text", "right"))
    columns = [F.col(c) for c in ("a", "b", "left", "right")]
    return map_batches(both, columns, "a long, b long, similar boolean", start).where("similar").select("a", "b")


def _regroup(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the groups ``row_id, bits, grp`` that links connect; the smallest id names a group."""
    name = lambda side: groups.select(F.col("row_id").alias(side), F.col("grp").alias(f"{side}_grp"))
    edges = stored(
        links.join(name("a"), "a").join(name("b"), "b")
        .select(F.greatest("a_grp", "b_grp").alias("u"), F.least("a_grp", "b_grp").alias("v"))
        .where("u <> v").distinct()
    )
    roots = connect(edges)
    return stored(
        groups.join(roots, F.col("grp") == F.col("node"), "left")
        .select("row_id", "bits", F.coalesce("root", "grp").alias("grp")),
        replaces=groups,
    )


def connect(edges: DataFrame) -> DataFrame:
    """``node, root`` of the connected nodes of edges ``u > v``; the root is the smallest node.

    Alternates large-star and small-star steps, which need few rounds even for long chains, until
    every node has one edge to a root.
    """
    while True:
        ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up")).unionByName(
            edges.select(F.col("v").alias("node"), F.lit(0).alias("up"))
        )
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least")).where("up > 1 or up > least").isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = stored(small.where("u <> v").distinct())


def _may_link(a: str, b: str) -> Column:
    """Whether two sets that hold a shingle at the places ``at``, and none before, can be similar."""
    differing = " + ".join(f"bit_count({a}bits[{i}] ^ {b}bits[{i}])" for i in range(BITMAP))
    return F.expr(
        f"{100 + PERCENT} * least({a}n - {a}at, {b}n - {b}at) >= {PERCENT} * ({a}n + {b}n)"
        f" and 100 * least({a}n, {b}n) >= {PERCENT} * greatest({a}n, {b}n)"
        f" and {100 + PERCENT} * ({differing}) <= {100 - PERCENT} * ({a}n + {b}n)"
    )


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id`` (smallest id reachable by links).

    Documents link if their sets of 5-word shingles have a Jaccard similarity of 0.75 or more.
    Texts without words, null ones too, link with nothing.  Rows that repeat an id or have none are
    documents of their own: ``row_id`` tells them apart, and ``component_row`` is the first row of
    the group, whose id is null only if no row of the group has one.  An empty table gives an empty
    result.
    """
    docs = numbered(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")))
    sets = stored(_sets(docs, *_frequent(docs)))
    classes = sets.where("n > 0").groupBy("content", "n").agg(F.min("row_id").alias("first"))
    first = stored(
        sets.select("row_id", "doc_id", "n", "content").join(classes, ["content", "n"], "left")
        .select("row_id", "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "row_id").alias("first"))
    )
    early = F.expr(f"{100 + PERCENT} * (n - at) >= {2 * PERCENT} * n").alias("early")
    entries = (
        sets.join(first.where("row_id = first").select("row_id"), "row_id")
        .select("row_id", "n", F.posexplode("prefix").alias("at", "shingle"))
    )
    shared = (
        entries.select("shingle", "row_id", early).groupBy("shingle")
        .agg(F.count("*").alias("sets"), F.max("early").alias("early"), F.bit_xor(F.xxhash64("row_id")).alias("list"))
        .where("sets > 1 and early").select("shingle", "list")
    )
    # Lists of the same sets, such as those of a common passage, are one.
    lists = stored(
        entries.join(shared, "shingle").groupBy("list", "row_id")
        .agg(F.min("n").alias("n"), F.min("at").alias("at")).select("*", early)
    )
    listed = lists.select("row_id").distinct()
    texts, sketches = docs.drop("doc_id"), sets.select("row_id", "n", "sketch")
    groups = stored(sets.join(listed, "row_id").select("row_id", "bits", F.col("row_id").alias("grp")))

    spent, turn, merged, finish, listed = 0, 0, True, False, None
    while not finish:
        open_lists = lists.join(groups, "row_id")
        head = F.struct("row_id", "n", "at", "grp", "bits")
        chance = F.xxhash64("row_id", "list", F.lit(turn))
        # Sets that have joined a group come first, so that the head tends to lie in the largest one.
        rank = F.when(F.col("early"), F.struct(F.col("grp") == F.col("row_id"), chance))
        several = open_lists.groupBy("list").agg(
            F.min("grp").alias("low"), F.max("grp").alias("high"), F.count("*").alias("sets"),
            F.min_by(head, rank).alias("head"),
        ).where("low <> high")
        open_lists = listed = stored(open_lists.join(several, "list").drop("low", "high"), replaces=listed)
        each, full = open_lists.agg(
            F.count("*"), F.coalesce(F.sum(F.when(F.col("grp") != F.col("head.grp"), F.col("sets"))), F.lit(0))
        ).first()
        spent += FULL_COST * each
        finish = turn > 0 and (not merged or full <= spent)
        apart = open_lists.where("grp <> head.grp")
        b_side = [F.col(c).alias(f"b_{c}") for c in ("row_id", "n", "at", "grp", "bits")]
        if finish:
            # Of two sets in different groups, one at least is not in that of the representative.
            # Similar sets lie in the same band of sizes or in neighbouring ones.
            band = F.floor(F.log("n") / (1.001 * math.log(100 / PERCENT)))
            other = open_lists.select("list", band.alias("band"), *b_side)
            met = (
                apart.withColumn("band", F.explode(F.array(band - 1, band, band + 1))).join(other, ["list", "band"])
                .where("grp <> b_grp and (b_grp = head.grp or row_id < b_row_id)")
            )
        elif turn:
            other = open_lists.where(F.pmod(chance, "sets") < SEVERAL).select("list", *b_side)
            met = open_lists.join(other, "list").where("grp <> b_grp")
        else:
            met = apart.select("*", *(F.col(f"head.{c}").alias(f"b_{c}") for c in ("row_id", "n", "at", "grp", "bits")))
        pairs = met.where(_may_link("", "b_")).select(
            F.least("row_id", "b_row_id").alias("a"), F.greatest("row_id", "b_row_id").alias("b")
        )
        near = stored(_alike(stored(pairs.distinct()), sketches))
        merged = False
        for few in (True, False) if finish else (True,):
            grp = lambda side: groups.select(F.col("row_id").alias(side), F.col("grp").alias(f"{side}_grp"))
            open_pairs = near.join(grp("a"), "a").join(grp("b"), "b").where("a_grp <> b_grp").select("a", "b")
            part = F.pmod(F.xxhash64("a"), F.lit(FEW)).alias("part")
            chosen = open_pairs.groupBy("b", part).agg(F.min_by("a", F.xxhash64("a", "b")).alias("a")).drop("part")
            chosen = stored(chosen if few else open_pairs)
            links = stored(_links(chosen, texts))
            if not links.isEmpty():
                groups, merged = _regroup(groups, links), True
        turn += 1
    found = first.join(groups.withColumnRenamed("row_id", "first"), "first", "left").select(
        "doc_id", "n_shingles", "row_id", F.coalesce("grp", "first").alias("component_row")
    )
    names = first.select(F.col("row_id").alias("component_row"), F.col("doc_id").alias("component_id"))
    return found.join(names, "component_row").select("doc_id", "n_shingles", "component_id", "row_id", "component_row")
