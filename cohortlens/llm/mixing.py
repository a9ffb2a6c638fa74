"""Mix documents of overlapping sources to target weights.

Documents are aggregated by the set of sources they belong to.  A min-cost flow routes the words of
each such pattern to the quotas of its sources; the second and later copies of a document cost
more and more, so repetition is spread evenly and used only where a quota needs it.  The flow tells
how much of each pattern to take, and a seeded order of documents tells which.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import ensure_checkpoint_dir

BUCKETS = 1024  # parts of the seeded order; documents are ordered one by one in a single part per pattern


def share_out(sizes: Sequence[float], weights: Sequence[float], total: float, repeats: int = 2) -> list[float]:
    """Split ``total`` by weight; no share exceeds ``repeats`` times its size, the excess is split again."""
    shares, free = [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        rest = total - sum(s for i, s in enumerate(shares) if i not in free)
        weight = sum(weights[i] for i in free)
        for i in free:
            shares[i] = rest * weights[i] / weight
        full = {i for i in free if shares[i] > repeats * sizes[i]}
        for i in full:
            shares[i] = float(repeats * sizes[i])
        if not full:
            break
        free -= full
    return shares


def route(amounts: list[int], members: list[list[int]], quotas: list[int], repeats: int = 2) -> list[int]:
    """How much of each pattern a min-cost flow takes; copy number ``k`` of a word costs ``k``."""
    n, m = len(amounts), len(quotas)
    source, sink = n + m, n + m + 1
    arcs: list[list[int]] = []  # from, to, room left, cost; the arc at i ^ 1 is the way back

    def arc(a: int, b: int, room: int, cost: int) -> None:
        arcs.extend(([a, b, room, cost], [b, a, 0, -cost]))

    for p, amount in enumerate(amounts):
        for copy in range(repeats):
            arc(source, p, amount, copy)
    for p, own in enumerate(members):
        for s in own:
            arc(p, n + s, repeats * amounts[p], 0)
    for s, quota in enumerate(quotas):
        arc(n + s, sink, quota, 0)
    while True:
        cost, by = {source: 0}, {}
        changed = True
        while changed:
            changed = False
            for i, (a, b, room, price) in enumerate(arcs):
                if room > 0 and a in cost and cost[a] + price < cost.get(b, 1 << 60):
                    cost[b], by[b], changed = cost[a] + price, i, True
        if sink not in cost:
            break
        path, at = [], sink
        while at != source:
            path.append(by[at])
            at = arcs[by[at]][0]
        room = min(arcs[i][2] for i in path)
        for i in path:
            arcs[i][2] -= room
            arcs[i ^ 1][2] += room
    return [sum(arcs[2 * (repeats * p + copy) + 1][2] for copy in range(repeats)) for p in range(n)]


def mix_sources(sizes: DataFrame, targets: dict[str | None, float], repeats: int = 2, seed: int = 17) -> DataFrame:
    """Add ``taken``, the words that the mix takes of each document, to ``doc_id, sources, size``.

    ``sources`` is an array; a document may belong to several.  Every document of a pattern is taken
    a whole number of times, some once more than others, and one in part, so that sums are exact.
    The driver holds one row per distinct set of sources.  Documents without size or of no target
    source get 0; an empty table gives an empty result.  Reruns choose the same documents.
    """
    spark = sizes.sparkSession
    sizes = sizes.withColumn("order", F.xxhash64(F.lit(seed), "doc_id")).withColumn("bucket", F.pmod("order", F.lit(BUCKETS)))
    parts = sizes.groupBy("sources", "bucket").agg(F.sum("size").alias("part"))
    patterns = parts.groupBy("sources").agg(F.sum("part").alias("amount")).orderBy("sources").collect()
    names = list(targets)
    members = [[i for i, name in enumerate(names) if name in (p.sources or [])] for p in patterns]
    flows = route([p.amount for p in patterns], members, [round(targets[name]) for name in names], repeats)
    plan = spark.createDataFrame(
        [(p.sources, f // max(1, p.amount), f % max(1, p.amount)) for p, f in zip(patterns, flows)],
        "sources array<string>, copies long, rest long",
    )
    before = F.sum("part").over(Window.partitionBy("sources").orderBy("bucket")) - F.col("part")
    border = (
        parts.withColumn("before", before)
        .join(F.broadcast(plan), "sources")
        .where("before <= rest and rest < before + part")
        .select("sources", "copies", F.col("bucket").alias("border"), (F.col("rest") - F.col("before")).alias("left"))
    )
    joined = sizes.join(F.broadcast(border), "sources", "left")
    inside = joined.where("bucket = border")
    running = F.sum("size").over(Window.partitionBy("sources").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    partly = F.greatest(F.lit(0), F.least("size", F.col("left") - running + F.col("size")))
    columns = [c for c in sizes.columns if c not in ("order", "bucket")]
    taken = lambda more: F.coalesce(F.col("copies") * F.col("size") + more, F.lit(0)).cast("long").alias("taken")
    return joined.where("bucket <> border or border is null").select(
        *columns, taken(F.when(F.col("bucket") < F.col("border"), F.col("size")).otherwise(0))
    ).unionByName(inside.select(*columns, taken(partly)))


def weighted_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """``source, source_size, target``: weights repeat over the sources in order, nulls last."""
    rows = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()  # one row per source
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    amounts = [r["size"] for r in rows]
    targets = share_out(amounts, [weights[i % len(weights)] for i in range(len(rows))], share * sum(amounts), repeats)
    return sizes.sparkSession.createDataFrame(
        [(r.source, a, t) for r, a, t in zip(rows, amounts, targets)], "source string, source_size long, target double"
    )


def mix_by_source(docs: DataFrame, repeats: int = 2) -> DataFrame:
    """Mix documents of one source each: ``doc_id, size, source_size, target, taken``.

    The size of a document is its number of words; a null text has none.  A null source is a source.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", words.alias("size")).checkpoint()  # texts are read once
    targets = weighted_targets(sizes, repeats=repeats)
    quotas = {r.source: r.target for r in targets.collect()}
    mixed = mix_sources(sizes.withColumn("sources", F.array("source")), quotas, repeats)
    return (
        mixed.withColumnRenamed("source", "own")
        .join(F.broadcast(targets), F.col("own").eqNullSafe(F.col("source")))
        .select("doc_id", "size", "source_size", "target", "taken")
    )
