"""Find licence notices in texts with a suffix automaton of licence wording.

The automaton holds every run of words of every template.  A text is streamed through it once:
after each word it knows the longest run ending there that occurs in some template (the matching
statistics).  Phrases are read off directly.  Longer matches are chained, in template order and
with small gaps, into the span of text that a template covers, so a notice with words changed or
left out is still found.
"""

from __future__ import annotations

import re
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import map_batches

# Phrases that name a licence wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

def _gnu() -> list[tuple[str, str]]:
    """Notices of the GNU licences, which differ in a naming word and the version."""
    found = []
    for label, name, versions in (
        ("gpl", "", ("1", "2", "3")), ("agpl", "affero ", ("3",)), ("lgpl", "lesser ", ("2 1", "3")), ("lgpl", "library ", ("2",)),
    ):
        licence = f"gnu {name}general public license"
        for thing in ("program", "library"):
            notice = f"this {thing} is free software you can redistribute it and or modify it under the terms of the {licence} " \
                     "as published by the free software foundation"
            found.append((label, notice))
            found += [(f"{label}-{v.replace(' ', '.') if ' ' in v else v + '.0'}", f"{notice} either version {v} of the license") for v in versions]
        found.append((label, f"licensed under the {licence}"))
        found += [(f"{label}-{v.replace(' ', '.') if ' ' in v else v + '.0'}", f"licensed under the {licence} version {v}") for v in versions]
    return found


def _creative_commons() -> list[tuple[str, str]]:
    """Notices of the attribution licences with all their conditions."""
    conditions = {"": "", "-sa": " sharealike", "-nd": " noderivatives", "-nc": " noncommercial",
                  "-nc-sa": " noncommercial sharealike", "-nc-nd": " noncommercial noderivatives"}
    return [
        (f"cc-by{short}-{version}.0", wording)
        for short, long in conditions.items() for version in "1234" for wording in (
            f"licensed under cc by{short.replace('-', ' ')} {version} 0",
            f"licensed under a creative commons attribution{long} {version} 0 international license",
        )
    ]


# Wording of common notices; a text that covers most of one gets its label.
TEMPLATES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in "
     "compliance with the license you may obtain a copy of the license at"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
     "associated documentation files to deal in the software without restriction"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
     "that the following conditions are met"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
     "hereby granted"),
    *_gnu(),
    *_creative_commons(),
)

# Words that tell licences apart: a notice and its template must have the same ones.
TELLING = frozenset(
    "affero lesser library noncommercial nc noderivatives nd sharealike sa 0 1 2 3 4 5 6 7 8 9".split()
)

# Lower-cased words: digits, a to z and everything beyond ASCII.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")

MIN_MATCH = 3  # words in a row that a match needs to count towards a template
MAX_GAP = 6  # words of text, or of the template, that may lie between chained matches
MIN_COVER = 0.8  # share of a template's words that a span must cover


class Span(NamedTuple):
    label: str
    first: int
    last: int
    covered: float
    phrase: bool


class LicenseAutomaton:
    """Generalised suffix automaton over the words of phrases and templates."""

    def __init__(self, phrases: dict[str, str], templates: tuple[tuple[str, str], ...]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # template -> where in it a state's words end first
        self.vocabulary: dict[bytes, int] = {}
        self.labels = [label for label, _ in templates]
        texts = [t.encode().split() for _, t in templates]
        self.sizes = [len(t) for t in texts]
        self.telling = [{at for at, word in enumerate(t) if word.decode() in TELLING} for t in texts]
        for k, words in enumerate([*texts, *(p.encode().split() for p in phrases)]):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, self.vocabulary.setdefault(word, len(self.vocabulary)))
                if k < len(texts):
                    self.ends[last].setdefault(k, at)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            above = self.ends[self.link[state]]
            for k, at in self.ends[state].items():
                above[k] = min(at, above.get(k, at))
        self.phrases = self._phrase_states(phrases)

    def _extend(self, last: int, word: int) -> int:
        """Add one word after state ``last``; states that other templates made are used again."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._state(self.length[last] + 1, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at < 0:
            self.link[state] = 0
        else:
            target = self.next[at][word]
            whole = self.length[target] == self.length[at] + 1
            self.link[state] = target if whole else self._split(at, word, target)
        return state

    def _split(self, at: int, word: int, target: int) -> int:
        """Part the shorter runs of ``target`` from its longer ones."""
        copy = self._state(self.length[at] + 1, dict(self.next[target]))
        self.ends[copy] = dict(self.ends[target])
        self.link[copy], self.link[target] = self.link[target], copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _state(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(0)
        self.ends.append({})
        return len(self.next) - 1

    def _phrase_states(self, phrases: dict[str, str]) -> list[list[tuple[int, str]]]:
        """For each state, the phrases that end whatever run of words it stands for."""
        own = defaultdict(list)
        for phrase, label in phrases.items():
            state, words = 0, phrase.encode().split()
            for word in words:
                state = self.next[state][self.vocabulary[word]]
            own[state].append((len(words), label))
        found: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            found[state] = found[self.link[state]] + own[state]
        return found

    def scan(self, words: list[bytes]) -> list[Span]:
        """Phrase places and template spans of a text's words, in order of their first word."""
        spans: list[Span] = []
        matches: list[tuple[int, int, int]] = []  # first word, length, state
        state = length = 0
        for at, known in enumerate(map(self.vocabulary.get, words)):
            if known is None:
                if length >= MIN_MATCH:
                    matches.append((at - length, length, state))
                state = length = 0
                continue
            if known not in self.next[state]:
                if length >= MIN_MATCH:
                    matches.append((at - length, length, state))
                while state and known not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
            if known in self.next[state]:
                state = self.next[state][known]
                length += 1
            for size, label in self.phrases[state]:
                if size <= length:
                    spans.append(Span(label, at - size + 1, at, 1.0, True))
        if length >= MIN_MATCH:
            matches.append((len(words) - length, length, state))
        spans += self._chains(matches, words)
        return sorted(spans, key=lambda s: (s.first, s.last, s.label))

    def _chains(self, matches: list[tuple[int, int, int]], words: list[bytes]) -> list[Span]:
        """Join matches that follow each other in a template as well as in the text.

        Where spans of several templates overlap, the one that explains most words counts.
        """
        found: list[tuple[int, Span]] = []
        by_template = defaultdict(list)
        for first, length, state in matches:
            for k, end in self.ends[state].items():
                by_template[k].append((first, end - length + 1, length))
        for k, parts in by_template.items():
            chain: list[int] = []  # first word, last word, place in the template, words covered
            told: set[int] = set()
            for first, place, length in [*parts, (1 << 60, 0, 0)]:
                here = {at for at in self.telling[k] if place <= at < place + length}
                if chain:
                    overlap = max(0, chain[1] + 1 - first, chain[2] - place)
                    near = first - chain[1] - 1 <= MAX_GAP and -length < place - chain[2] <= MAX_GAP
                    if near and overlap < length and not any(w.decode("latin-1") in TELLING for w in words[chain[1] + 1 : first]):
                        chain = [chain[0], first + length - 1, place + length, chain[3] + length - overlap]
                        told |= here
                        continue
                    covered = chain[3] / self.sizes[k]
                    if covered >= MIN_COVER and told == self.telling[k]:
                        found.append((chain[3], Span(self.labels[k], chain[0], chain[1], min(1.0, covered), False)))
                chain, told = [first, first + length - 1, place + length, length], here
        spans: list[Span] = []
        for _, span in sorted(found, key=lambda f: (-f[0], -f[1].covered, f[1])):
            if all(span.last < other.first or other.last < span.first for other in spans):
                spans.append(span)
        return spans


def license_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] | None = None,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
) -> DataFrame:
    """One row per document: its number of words and every licence span found in it.

    A span has its label, first and last word (from 0), the share of the template it covers and
    whether it is a phrase.  Null and empty texts have no words and no spans; repeated rows are
    scanned one by one; an empty table gives an empty result.
    """
    wording = PHRASES if phrases is None else phrases

    def start():
        automaton = LicenseAutomaton(wording, templates)

        def handle(ids, texts):
            words = [WORDS.findall((t or b"").lower()) for t in texts]
            return ids, [len(w) for w in words], [[s._asdict() for s in automaton.scan(w)] for w in words]

        return handle

    return map_batches(
        docs,
        [F.col(id_col).cast("long"), F.col(text_col)],
        "doc_id long, n_words long, "
        "spans array<struct<label: string, first: long, last: long, covered: double, phrase: boolean>>",
        start,
    )


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: phrase places, where they begin, the labels found and how sure they are."""
    base = F.filter("spans", lambda s: s.phrase)
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")
    return license_spans(docs).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s.first)).alias("first_word"),
        F.array_max(F.transform(base, lambda s: s.first)).alias("last_word"),
        names(base).alias("base_labels"),
        names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s.covered)), F.lit(0.0)).alias("score"),
        "spans",
    )
