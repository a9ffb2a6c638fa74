"""Stages of the corpus pipeline over small, made-up documents."""

import random
import re

import corpus_pipeline
from cohortlens.llm.mixing import mix_by_source

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(str(rng.randrange(100, 1000)) for _ in range(n))


def test_repeated_rows_and_null_ids_are_documents_of_their_own(spark, tmp_path):
    # Made up for the test: a harmless word stands in for an insult.
    labelled = [(i, words(i) + " nitwit" * (i % 2), "en", "a", 1) for i in range(100, 200)]
    spark.createDataFrame([(i, i % 2) for i, *_ in labelled], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = [words(1), words(2), words(3), words(4)]
    odd = [(1, kept[0]), (1, kept[0]), (None, kept[1]), (None, kept[1]), (None, kept[2]), (2, kept[3]), (2, words(5) + " nitwit"), (None, words(6) + " nitwit")]
    docs = spark.createDataFrame([*labelled, *((i, t, "en", "a", 1) for i, t in odd)], SCHEMA).repartition(3)
    expected = sorted(kept + [t for i, t, *_ in labelled if i % 2 == 0])
    for at, (name, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        texts = [r.text for r in docs.collect()]
        if at in (1, 2):
            assert sorted(texts) == expected
    assert len(expected) < len(texts) <= 2 * len(expected)


def test_texts_are_shuffled_once_to_cut_passages(spark, tmp_path):
    texts = [f"{words(1)}\n {words(2)}", f"{words(3)}  {words(2)}\n{words(4)}", f" {words(5)}\n\n{words(6)} ", None]
    rows = [(i, 10 - i, t, "en", None if i else "a", None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, f"row_id long, {SCHEMA}").write.parquet(f"{tmp_path}/docs")
    cut = corpus_pipeline.cut_repeated_passages(spark, spark.read.parquet(f"{tmp_path}/docs"), str(tmp_path))
    found = {r.row_id: tuple(r) for r in cut.collect()}
    texts[1] = f"{words(3)} {words(4)}"
    assert found == {i: (*row[:2], t, *row[3:5], t and len(t)) for i, (row, t) in enumerate(zip(rows, texts))}
    # Readers of the same columns share one shuffle.
    plan = re.sub(r"#\d+L?", "", cut._jdf.queryExecution().sparkPlan().toString())
    assert len({c for c in re.findall(r"FileScan parquet \[(.*?)\]", plan) if "text" in c.split(",")}) == 1


def test_mixed_documents_stay_whole(spark, tmp_path):
    texts = {i: words(i, n).replace(" 1", "\n1") for i, n in enumerate([900, 1000, 30, 40, 50, 700])}
    rows = [(i, t, "en", "aabbbc"[i], len(t)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes = {r.doc_id: (r.size, r.taken) for r in mix_by_source(docs).collect()}
    assert any(taken % size for size, taken in sizes.values())
    mixed = corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).collect()
    assert all(r.text == texts[r.doc_id] for r in mixed)
    for i, (size, taken) in sizes.items():
        assert abs(sum(r.doc_id == i for r in mixed) * size - taken) <= size / 2
