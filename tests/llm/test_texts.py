"""Operators that read one text at a time, against plain versions over small, made-up texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import chat_format, fingerprints, license_scan, packing, quality_bands, token_counts
from cohortlens.llm.batches import PART_BYTES, map_arrow

TEXTS = [
    None,
    "",
    " ",
    "Released under the MIT License. Apache license, cc-by GNU General Public License",
    "one two three. Four five!\n\nsix  seven ünï 日本語 ▁ x<|endoftext|>y " * 40,
    "don't stop 12345 #*$ \t\r\n end   ",
    "a" * 3000,
    "It goes on and on, sentence by sentence. " * 900,
]
SCHEMA = "doc_id long, text string, ids string, length long"  # the last two clash with results


@pytest.fixture
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate([*TEXTS, TEXTS[4]])]
    return spark.createDataFrame(rows, SCHEMA).repartition(2)


def test_pieces_hold_every_id_once(docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    by_doc, by_sequence = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(by_doc.setdefault(p.doc_id, [])) and p.length == len(p.ids) > 0
        assert p.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in p.ids))
        by_doc[p.doc_id] += p.ids
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    texts = [*TEXTS, TEXTS[4]]
    assert by_doc == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(by_sequence) <= sum(map(len, by_doc.values())) / 1024 * 1.03 + 2


def test_cuts_are_the_cheapest():
    import itertools

    import numpy as np

    places, penalties, size = np.array([2, 3, 5, 8, 9, 12, 14]), np.array([4, 0, 1, 3, 0, 2, 0]), 6
    cost = lambda cuts: sum(size - (b - a) + dict(zip(places, penalties))[b] for a, b in zip((0, *cuts), cuts))
    ways = [(*c, 14) for k in range(7) for c in itertools.combinations(places[:-1].tolist(), k)]
    fits = [c for c in ways if all(b - a <= size for a, b in zip((0, *c), c))]
    assert cost(packing.best_cuts(places, penalties, size)) == min(map(cost, fits))


def test_token_counts_equal_the_library(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, model).collect()}
    assert found == {i: len(library.encode(t or "")) for i, t in enumerate([*TEXTS, TEXTS[4]])}


def test_licence_phrases_and_notices(docs):
    found = {r.doc_id: r for r in license_scan.license_report(docs).collect()}
    row = found[3]
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (13, 4, 3, 9, "apache,cc-by,gpl,mit")
    assert found[0].n_words == 0 and found[0].first_word is None and found[0].labels == ""


def test_notice_with_changed_words_is_covered(spark):
    text = "Permission is hereby granted, at no charge, to any person obtaining a copy of this software and " \
           "associated documentation files to deal in the Software without restriction"
    (row,) = license_scan.license_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (row.n_base, row.labels) == (0, "mit") and 0.8 <= row.score < 1


def test_relatives_of_the_gpl_have_their_own_labels(spark):
    notice = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General " \
             "Public License as published by the Free Software Foundation"
    short = "This work is licensed under the GNU {}General Public License, version {}."
    texts = {
        notice.format("program", ""): "gpl", notice.format("library", ""): "gpl",
        notice.format("program", "Affero "): "agpl", notice.format("library", "Lesser "): "lgpl",
        notice.format("program", "Lesser "): "lgpl", notice.format("library", "Library "): "lgpl",
        short.format("", 2): "gpl-2.0", short.format("Affero ", 3): "agpl-3.0", short.format("Lesser ", "2.1"): "lgpl-2.1",
    }
    found = license_scan.license_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    labels = {r.doc_id: [s.label for s in r.spans if not s.phrase] for r in found}
    assert [labels[i] for i in range(len(texts))] == [[label] for label in texts.values()]


def test_compression_and_counts(spark):
    import random

    rng = random.Random(5)
    prose = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(400))
    rows = [(1, prose), (2, "spam and eggs " * 200), (3, "a b c a b c\nx\nx"), (4, None)]
    found = {r.doc_id: r for r in quality_bands.quality_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].kept for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert (found[3].n_words, found[3].word_chars, found[3].n_dup_lines, found[3].n_repeat_words) == (8, 8, 1, 6)


def test_noise_within_long_prose_is_found(spark):
    import base64
    import random
    import string

    # Made up for the test: prose of invented words, and noise in its place, behind it or within it.
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(n // 6))[:n]
    coded = " ".join("".join(rng.choices(string.ascii_lowercase + string.digits, k=rng.randint(2, 9))) for _ in range(2000))
    printable = "".join(rng.choices(string.printable[:94], k=9000))
    texts = [
        prose(30000), prose(5000), coded, coded[:3000], prose(6000) + " " + printable, prose(40000) + " " + printable[:3000],
        prose(20000) + base64.b64encode(rng.randbytes(4500)).decode() + prose(20000), prose(20000) + " so it goes" * 900,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.kept for r in quality_bands.quality_report(rows).collect()}
    assert [found[i] for i in range(len(texts))] == [True, True, *[False] * 6]


def test_likeness_follows_the_shared_parts(spark):
    lines = [f"line {i} of a made up text" for i in range(200)]
    rows = [(1, "\n".join(lines), "\n".join(lines[:150] + ["new"] * 50), "else", 7)] * 2 + [(2, None, None, "", 8)]
    made = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string, fingerprint int")
    first, again, second = sorted(fingerprints.compare_versions(made).collect(), key=lambda r: r.doc_id)
    assert first == again and 0.5 < first.near_edited < 0.9 and first.near_other < 0.05
    assert [first.near_edited] == fingerprints.likeness([first.fingerprint], [first.edited_fingerprint])
    assert second.fingerprint == second.edited_fingerprint and second.near_edited == second.near_other == 1
    assert fingerprints.compare_versions(made.limit(0)).isEmpty()


@pytest.mark.parametrize("place", [0, 1, 700, 1999, 2000])
def test_one_new_word_changes_little(place):
    words = [f"w{i * i % 1009}" for i in range(2000)]
    versions = [" ".join(w).encode() for w in (words, words[:place] + ["new"] + words[place:])]
    own, edited = fingerprints.fingerprints(fingerprints.digests(versions))
    assert fingerprints.likeness([own], [edited])[0] > 0.9


def test_likeness_is_near_the_shared_share_of_digests():
    draw = np.random.default_rng(3)
    pool = draw.integers(1, 2**63, 40_000).astype(np.uint64)
    sets = [(pool[:n], pool[int(n * part) : int(n * part) + m]) for n in (0, 1, 9, 60, 3000) for m in (0, 5, 70, 3000) for part in (0, 0.1, 0.6)]
    prints = [fingerprints.fingerprints(side) for side in zip(*sets)]
    for (a, b), found in zip(sets, fingerprints.likeness(*prints)):
        either = len(np.union1d(a, b))
        assert found == pytest.approx(len(np.intersect1d(a, b)) / either if either else 1, abs=0.2)


def test_likeness_counts_every_digest():
    draw = np.random.default_rng(4)
    pool = draw.integers(1, 2**63, 9000).astype(np.uint64)
    sets = [(np.sort(pool[:n]), np.sort(pool[n - shared : n - shared + m])) for n, m, shared in [
        (100, 100, 10), (33, 40, 0), (3000, 3000, 1), (3000, 20, 20), (5000, 4900, 2500), (70, 0, 0), (45, 45, 44),
    ]]
    found = fingerprints.likeness(*(fingerprints.fingerprints(side) for side in zip(*sets)))
    assert found == pytest.approx([len(np.intersect1d(a, b)) / len(np.union1d(a, b)) for a, b in sets], abs=1e-12)


def test_comparing_fingerprints_ends():
    # Among these made-up digests are two sets whose difference has a cell that looks like a single digest.
    draw = np.random.default_rng(63)
    sets = [np.unique(draw.integers(1, 2**63, 33).astype(np.uint64)) for _ in range(4000)]
    left, right = fingerprints.fingerprints([sets[265], sets[2265]])
    assert fingerprints.likeness([left], [right])[0] < 0.2


def test_digests_do_not_depend_on_the_batch():
    texts = [b"", b"one two\nthree", b"\n", b" ", b"x" * 3_000_000, "ünï 日本語 ".encode() * 90_000, b"one two\nthree"]
    together = fingerprints.digests(texts)
    assert all((found == fingerprints.digests([text])[0]).all() for found, text in zip(together, texts))
    assert len(together[0]) == 0 and (together[1] == together[-1]).all()


def test_events_fold_into_final_messages(spark):
    # Made-up chat turns, some with control strings.
    odd = "\\### a: </turn>\n \\\\l \\h"
    events = [
        (1, 0, "message", None, "user", odd), (1, 0, "message", None, "user", odd),
        (1, 1, "delta", "m", "assistant", "wrong"), (1, 2, "regenerate", "m", "assistant", None),
        (1, 3, "delta", "m", "assistant", "ri"), (1, 4, "delta", "m", "assistant", "ght" + odd),
        (2, 0, "delta", "n", "assistant", "draft"), (2, 5, "edit", "n", "assistant", "final"), (2, 3, "message", None, None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, kind string, message string, role string, text string")
    folded = {r.conv_id: [(m.role, m.text) for m in r.messages] for r in chat_format.fold_events(log).collect()}
    assert folded == {1: [("user", odd)] * 2 + [("assistant", "right" + odd)], 2: [("assistant", "final"), ("", "")]}
    import hashlib

    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in chat_format.read_back(chat_format.format_log(log)).collect():
        said = "".join(t for r, t in folded[row.conv_id] if r == "assistant")
        assert row.n_turns == len(folded[row.conv_id]) and row.loss_chars == len(said)
        assert row.turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in folded[row.conv_id]))
        assert row.loss_sha256 == digest(said)


def test_packing_survives_two_million_blanks(spark):
    # A made-up text with more blanks in a row than the fast encoder's pattern can hold.
    text = "a" + " " * 2_000_000 + "b"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    found = packing.pack_documents(docs, f"{vocabulary}.tiktoken").orderBy("start").collect()
    expected = Tokenizer.from_file(f"{vocabulary}.json").encode(text, add_special_tokens=False).ids
    assert [i for r in found for i in r.ids] == [*expected, 0]


@pytest.mark.parametrize("notice, label", [
    ("Creative Commons Attribution 4.0 International License", "cc-by-4.0"),
    ("Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc-4.0"),
    ("Creative Commons Attribution-NoDerivatives 4.0 International License", "cc-by-nd-4.0"),
    ("Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa-4.0"),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 3.0 International License", "cc-by-nc-sa-3.0"),
    *((f"GNU General Public License, version {n}", f"gpl-{n}.0") for n in (1, 2, 3)),
    ("GNU Affero General Public License, version 3", "agpl-3.0"),
    ("GNU Lesser General Public License, version 2.1", "lgpl-2.1"),
    ("GNU General Public License, version 9", None),  # unknown: only the phrase tells
])
def test_each_licence_gets_its_own_label(notice, label):
    article = "a" if notice.startswith("Creative") else "the"
    words = license_scan.WORDS.findall(f"This work is licensed under {article} {notice}.".lower().encode())
    spans = license_scan.LicenseAutomaton(license_scan.PHRASES, license_scan.TEMPLATES).scan(words)
    assert {s.label for s in spans if not s.phrase} == ({label} - {None})


def test_phrase_places_are_those_of_a_plain_search():
    values, parts = random.Random(4), ["gnu", "general", "public", "license", "apache", "cc", "by", "mit", "x"]
    automaton = license_scan.LicenseAutomaton(license_scan.PHRASES, license_scan.TEMPLATES)
    for _ in range(300):
        text = values.choices(parts, k=40)
        expected = sorted(
            (at, label) for phrase, label in license_scan.PHRASES.items() for at in range(40)
            if text[at : at + len(phrase.split())] == phrase.split()
        )
        found = automaton.scan([w.encode() for w in text])
        assert sorted((s.first, s.label) for s in found if s.phrase) == expected


def test_python_gets_batches_of_limited_bytes(spark):
    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "size"])

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), F.lit(2000)).alias("text"))
    found = map_arrow(texts, measure, "n long, size long").collect()
    assert sum(r.n for r in found) == 3000
    assert max(r["size"] for r in found) < 1.1 * PART_BYTES
