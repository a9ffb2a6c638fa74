"""Restored spellings, held-out toxicity, and mixes that meet their targets."""

import random

from cohortlens.llm import mixing, toxicity

# Made up for the test: harmless words stand in for insults, some in disguise.
BAD = ["grumbler", "nitwit", "rascal", "gr0mbl3r", "n!tw1t", "r a s c a l", "nitwiiiit"]


def texts(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    syllables = ["ras", "cal", "nit", "wit", "gru", "mb", "ler", "on", "the", "er", "an", "to"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) + rng.choice("aeo") for _ in range(40)]
        toxic = int(rng.random() < 0.4)
        rows.append((i, " ".join(words + rng.sample(BAD[:3] if i % 2 else BAD, 3 * toxic)), toxic))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = texts(400, 1)
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    extra = spark.createDataFrame([(900, None), (901, "")], "doc_id long, text string")
    docs = table.select("doc_id", "text").unionByName(extra)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, table.select("doc_id", "toxic").where("doc_id < 300")).collect()}
    right = sum((scores[i] >= 0.5) == bool(y) for i, _, y in rows[300:])
    assert right >= 92 and len(scores) == 402 and scores[900] == scores[901] < 0.5


def test_disguised_words_are_restored(spark):
    plain = spark.createDataFrame([("nitwit rascal grumbler stupid " * 5,)], "text string")
    reader = toxicity.Reader(toxicity.letter_model(plain))
    for written, meant in {"n1tw!t": "nitwit", "r.a.s.c.a.l": "rascal", "stuuuupid": "stupid", "rascal,": "rascal"}.items():
        assert reader.features(written)[0] == meant
    assert "r.a.s.c.a.l" in reader.raw_words("you R a s c a l") or "r.a.s.c.a.l" in reader.raw_words("R a s c a l!")


def test_no_labels_and_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [r.score < 0.5 for r in toxicity.toxicity_scores(docs, labels).collect()] == [True]
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0


def test_sources_meet_their_targets(spark):
    rng = random.Random(2)
    rows = [(i, "word " * rng.randrange(0, 60), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(300)] + [(999, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_by_source(docs).collect()
    source, sums, targets = {i: s for i, _, s in rows}, {}, {}
    for r in found:
        assert 0 <= r.taken <= 2 * r.size and r.size == len((rows[r.doc_id][1] if r.doc_id < 999 else "").split())
        sums[source[r.doc_id]] = sums.get(source[r.doc_id], 0) + r.taken
        targets[source[r.doc_id]] = r.target
    assert len(found) == 301 and all(abs(sums[s] - t) <= 1 for s, t in targets.items())
    assert abs(sum(targets.values()) - 1.5 * sum(r.size for r in found)) < 1
    assert sorted(found) == sorted(mixing.mix_by_source(docs.repartition(7)).collect())
    assert mixing.mix_by_source(docs.limit(0)).count() == 0


def test_flow_prefers_first_copies():
    # Pattern 1 may serve both sources; source 0 alone would need second copies of pattern 0.
    assert mixing.route([10, 10], [[0], [0, 1]], [15, 5]) == [10, 10]
    assert mixing.route([10, 10], [[0], [1]], [15, 5]) == [15, 5]
