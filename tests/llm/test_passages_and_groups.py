"""Repeated passages and similar groups against plain versions over small, made-up texts."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import jaccard_join
from cohortlens.llm.batches import stored
from cohortlens.llm.jaccard_join import connect, similar_groups
from cohortlens.llm.repeated_passages import remove_repeats

SCHEMA = "doc_id long, text string, marks string, seed long"  # the last two clash with inner names


def made_up(seed: int) -> list[tuple]:
    """Texts with copies, near copies in chains, shared passages, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Été", " x", "A"]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    passage, chain, texts = text(45), text(60), []
    for _ in range(25):
        own = text(rng.randrange(0, 80))
        at = rng.randrange(0, len(own) + 1)
        texts.append(own[:at] + passage[rng.randrange(0, 20) : rng.randrange(25, 45)] + own[at:])
    for _ in range(25):
        chain = list(chain)
        chain[rng.randrange(len(chain))] = rng.choice(words)
        texts.append(list(chain))
    texts += [texts[3], texts[3], ["a", "b"], ["A", "b"], ["a"], ["z"] * 70]
    rng.shuffle(texts)
    rows = [" ".join(t) if i % 3 else "\n ".join(t) for i, t in enumerate(texts)] + [None, "", " \t\n"]
    return [(7 * i - 20, t, "x", 1) for i, t in enumerate(rows)]


def split(text):
    return (text or "").replace("\t", " ").replace("\n", " ").split(" ")


@pytest.mark.parametrize("seed", [1, 2])
def test_words_of_later_windows_go(spark, seed):
    rows = made_up(seed)
    seen, expected = set(), {}
    for doc_id, text, *_ in rows:
        words = [w for w in split(text) if w]
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        expected[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected
    assert len(found) == len(rows) and any(r.n_removed for r in found)


@pytest.mark.parametrize("seed", [3, 4])
def test_groups_are_all_documents_reachable_by_links(spark, seed):
    rows = made_up(seed)
    sets = {}
    for doc_id, text, *_ in rows:
        words = [w.replace("A", "a") for w in split(text) if w]
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and group[a] < group[b] and 100 * len(x & y) >= 75 * len(x | y):
                    group[b], changed = group[a], True
    found = similar_groups(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(s), group[d]) for d, s in sets.items()}
    assert len(set(group.values())) < len(group) - 10


def test_long_chain_is_one_group(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(100)] + [(300, 200)], "u long, v long")
    assert {(r.node, r.root) for r in connect(edges).collect()} == {(i, 0) for i in range(1, 101)} | {(300, 200)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeats(empty).count() == similar_groups(empty).count() == 0


def test_repeated_rows_and_null_ids(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(30)) for c in "abc")
    rows = [(5, one), (5, one), (None, two), (None, two), (None, three), (7, two), (5, three), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    groups = similar_groups(docs).collect()
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in groups)
    assert found == [(0, 0, 0), (0, 26, 5), (0, 26, 7), (0, 26, 7), (5, 26, 5), (5, 26, 5), (5, 26, 5), (7, 26, 7)]
    assert len({r.row_id for r in groups}) == 8 and len({r.component_row for r in groups}) == 4
    cleaned = remove_repeats(docs).collect()
    assert sorted((r.doc_id, r.kept) for r in cleaned if r.kept) == [(5, one), (5, three), (7, two)]
    assert len(cleaned) == 8 and sum(r.n_removed for r in cleaned) == 120


def test_shingles_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    tasks = []

    def watched(df, **options):
        tasks.append(df.select(F.spark_partition_id()).distinct().count())
        return stored(df, **options)

    monkeypatch.setattr(jaccard_join, "stored", watched)
    monkeypatch.setattr(jaccard_join, "PART_BYTES", 2000)
    text = " ".join(f"w{i}" for i in range(1000))
    docs = spark.createDataFrame([(text,)] * 5 + [(None,)], "text string")
    found, n = jaccard_join._frequent(docs)
    assert tasks == [1 + 5 * len(text) // 2000]
    assert (found == jaccard_join.shingles(text.encode())).all() and set(n) == {5}


def test_sets_that_stay_apart_meet_several_others(spark, monkeypatch):
    # Texts made up for the test: copies of one text with words exchanged, many about as similar as the limit.
    draw = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(300):
        words = list(base)
        for at in draw.sample(range(150), draw.choice([1, 2, 3, 4, 5, 6])):
            words[at] = f"x{i}_{at}"
        texts.append(" ".join(words))
    met, alike = [], jaccard_join._alike
    monkeypatch.setattr(jaccard_join, "FULL_COST", 10)  # as if there were ten times as many
    monkeypatch.setattr(jaccard_join, "_alike", lambda pairs, sketches: met.append(pairs.count()) or alike(pairs, sketches))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(docs).collect()}

    sets = [set(jaccard_join.shingles(text.encode()).tolist()) for text in texts]
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        shared = len(sets[a] & sets[b])
        if root[a] != root[b] and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    assert found == dict(enumerate(root))
    assert met[1] > 3 * len(texts)  # pairs of the second turn


def test_shingles_travel_in_packs_of_limited_size():
    texts = [" ".join(f"w{i}_{k}" for k in range(1004)) for i in range(1200)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    packs = list(jaccard_join.packed_shingles(iter([batch]), 3))
    sizes = [sum(len(x) // 8 for x in pack["found"].to_pylist()) for pack in packs]
    assert sum(sizes) == 1_200_000 and max(sizes) <= (1 << 19) + 1000
    for pack in packs:
        for part, found in zip(pack["part"].to_pylist(), pack["found"].to_pylist()):
            assert all((x >> 32) * 3 >> 32 == part for x in np.frombuffer(found, np.uint64)[::5000].tolist())
