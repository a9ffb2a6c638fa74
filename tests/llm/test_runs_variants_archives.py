"""Periodic runs, spelling variants and web archives against plain versions over small, made-up rows."""

import hashlib
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import periodic_runs, spelling_variants, web_archives

SCHEMA = "doc_id long, text string, runs string, row_id string, words long"  # the last three clash with inner names


def plain_runs(words):
    """Every run by trying all periods; a stretch belongs to its smallest period."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        at = 0
        while at < n:
            end = at + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - at >= max(6, 4 * period):
                found.setdefault((at, min(end, n) - at), period)
            at = max(at + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def repeating_texts(seed):
    rng = random.Random(seed)
    texts = [None, "", " \t", "a", "a " * 5, "a " * 6, "a " * 200, "a b " * 50 + "a a a a a a a", "a\nb\r\fc " * 4]
    for _ in range(60):
        words = [rng.choice("abcdefgh") for _ in range(rng.randrange(90))]
        for _ in range(rng.randrange(4)):
            at, part = rng.randrange(len(words) + 1), [rng.choice("abc") for _ in range(rng.randrange(1, 40))]
            words[at:at] = (part * 9)[: rng.randrange(1, 9 * len(part))]
        texts.append(" ".join(words))
    return texts + [texts[-1]]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_runs_are_those_of_trying_every_period(spark, seed):
    texts = repeating_texts(seed)
    rows = [(i, t, "x", "y", 1) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == runs, text
        assert found[i].kept == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_run_report_of_repeated_rows_and_missing_ids(spark):
    text = "z " + "a b " * 4 + "c c c c c c c c"
    rows = [(5, text, "", "", 0), (5, text, "", "", 0), (None, text, "", "", 0), (None, None, "", "", 0)]
    *same, empty = sorted(periodic_runs.run_report(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: -r.n_runs)
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for row in same:
        assert row[1:6] == (2, 9, 8, 1, 8000)
        assert row.runs_sha256 == digest("1,8,2\n9,8,1\n") and row.collapsed_sha256 == digest("z a b c")
    assert sorted(r.doc_id or 0 for r in same) == [0, 5, 5]
    assert empty[1:6] == (0, None, None, None, None) and empty.runs_sha256 == empty.collapsed_sha256 == digest("")


def test_long_text_with_a_long_run(spark):
    rng = random.Random(4)
    part = [f"word{rng.randrange(10**6)}" for _ in range(20_000)]
    words = [f"other{rng.randrange(10**6)}" for _ in range(50_001)]
    words[7:7] = part * 5
    (row,) = periodic_runs.periodic_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).collect()
    assert [tuple(r) for r in row.runs] == [(7, 100_000, 20_000)]
    assert row.kept == " ".join(words[:20_007] + words[100_007:])


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_are_those_of_comparing_all_words(spark, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choice("aabé") for _ in range(rng.randrange(5, 11))) for _ in range(250)]
    chain = ["mmmmmmmm " * 2, "mmmmmmmn " * 30, "mmmmmmnn " * 400]
    texts = [None, "", "12 ß—", "ÉCOLIERS Écoliers", *chain] + [", ".join([w.upper().replace("É", "é")] * rng.choice([1, 2, 3, 30, 400])) for w in words]
    counts = Counter()
    for text in texts:
        for kind, run in itertools.groupby(text or "", lambda c: "a" <= c.lower() <= "z" or "À" <= c <= "ÿ"):
            if kind:
                counts["".join(c.lower() if c < "\x80" else c for c in run)] += 1
    kept = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    around = {w: sorted((v for v in kept if near(w, v)), key=lambda v: (-kept[v], v)) for w in kept}
    form = {w: vs[0] if vs and kept[vs[0]] >= 10 * kept[w] else None for w, vs in around.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    rows = [(t, "x", 1) for t in texts]
    found = spelling_variants.spelling_variants(spark.createDataFrame(rows, "text string, word string, n long").repartition(3))
    expected = {(w, form[w], root(w), n, len(around[w]), kept.get(form[w])) for w, n in kept.items()}
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert any(form.values()) and any(form[w] and root(w) != form[w] for w in form)


def test_no_texts_have_no_words_and_no_runs(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert spelling_variants.spelling_variants(none).isEmpty()
    assert periodic_runs.run_report(none).isEmpty()


PAGES = "page_id long, url string, html string, offset string, digest string"  # the last two clash with inner names


def test_archives_give_every_page_back(spark, tmp_path):
    page, other = "<p>é\r\n\r\nWARC/1.1</p>" * 60, "<b>x</b>" * 200
    given = [
        (3, "http://a.example/ü\r\nWARC-Type: x", page), (9, "http://b.example/", page), (4, None, page),
        (None, "http://c.example/", page), (7, "http://d.example/", other), (1, "http://e.example/", None),
        (2, "http://f.example/", ""), (5, "http://g.example/", "short"), (6, "http://h.example/", "short"),
        (8, "http://i.example/", "twice"), (8, "http://i.example/", "twice"),
    ]
    rows = [(*r, "x", "y") for r in given]
    folder = str(tmp_path / "store")
    index = web_archives.write_archives(spark.createDataFrame(rows, PAGES).repartition(3), folder)
    found = web_archives.read_records(index, folder).collect()
    key = lambda r: tuple(map(str, r))
    expected = []
    for page_id, _, html in given:
        payload = (html or "").encode()
        revisit = html == page and page_id != 9
        expected.append(
            (page_id, "revisit" if revisit else "response", 9 if revisit else None, hashlib.sha1(payload).hexdigest(),
             len(payload), None if revisit else payload)
        )
    got = [(r.page_id, r.record_type, r.refers_to, r.digest, r.payload_bytes, r.payload and bytes(r.payload)) for r in found]
    empty = lambda r: (*r[:5], r[5] or None)
    assert sorted(map(empty, got), key=key) == sorted(map(empty, expected), key=key)
    assert {r.url for r in found if r.page_id == 3} == {"http://a.example/%C3%BC%0D%0AWARC-Type:%20x"}
    # Only the chosen records are read.
    chosen = web_archives.read_records(index.where(F.col("url").contains("d.example")), folder).collect()
    assert [(r.page_id, bytes(r.payload).decode()) for r in chosen] == [(7, other)]
    nothing = web_archives.write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "empty"))
    assert web_archives.read_records(nothing, str(tmp_path / "empty")).isEmpty()


def test_one_read_covers_neighbours():
    far = web_archives.MAX_GAP + 10
    places = [("a", 0, 10), ("a", 10, 5), ("a", 40, 5), ("a", 45 + far, 5), ("b", 50 + far, 5), ("b", 60 + far, web_archives.MAX_READ)]
    assert [len(group) for group in web_archives.coalesced(places)] == [3, 1, 1, 1]
