"""Count the tokens of texts with a transducer compiled from a byte-pair vocabulary.

Two tokens can stand side by side in an encoding exactly if merging just the two leaves them
apart.  So the last token of every prefix of a text follows from the last tokens of shorter
prefixes, and a machine can read a text from left to right.  Its state holds the places where a
later token may still begin, with the token that ends there.  Each transition carries how many
tokens it adds to the encoding so far (or takes back, when a longer token replaces shorter ones).
States are made when a text first reaches them, and there are far fewer of them than words.

In such a vocabulary a blank only ever begins a token, and tokens hold letters or other characters
but not both.  Where a word ends, the machine is therefore in one known state, whatever came
before.  The effect of a stretch of text is thus a small map: its first word, the tokens in
between, and its last word.  Maps of neighbouring stretches compose in any grouping; long texts
are read in chunks whose maps a scan joins.
"""

from __future__ import annotations

import os
import re
from functools import reduce
from typing import NamedTuple

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import map_batches

BLANK = "▁"
CHUNK_CHARS = 1 << 20

# What one task remembers at most; a full memory is emptied and filled anew.
MAX_STATES = 250_000
MAX_WORDS = 300_000
MAX_PAIRS = 500_000


class ChunkMap(NamedTuple):
    """Effect of a stretch of text: its outer words may go on beyond it, those between may not."""

    first: str
    tokens: int
    last: str | None  # None if there is one word at most


class TokenCounter:
    """Transducer for the plain texts of one sentencepiece byte-pair model."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.rank = {  # merges run from the highest score down
            model.id_to_piece(i): -model.get_score(i)
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))
        }
        if any(BLANK in piece.lstrip(BLANK) for piece in self.rank):
            raise ValueError("this vocabulary has tokens with a blank after other characters")
        self.split = self._words().findall
        self.beginnings = {piece[:k] for piece in self.rank for k in range(1, len(piece))}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, int] = {}
        self._forget_states()

    def _words(self) -> re.Pattern[str]:
        """Letters, or other characters, with the blanks before them: parts that no token joins."""
        letter = re.compile(r"[^\W\d_]")
        bodies = [piece.lstrip(BLANK) for piece in self.rank]
        mixed = [b for b in bodies if 0 < sum(map(bool, map(letter.match, b))) < len(b)]
        odd = "".join({c for b in mixed for c in b if not c.isalpha()})  # such as superscript digits
        if any(c.isalpha() for b in mixed for c in b):
            return re.compile(" *[^ ]+| +")
        odd = re.escape(odd)
        return re.compile(rf" *[^\W\d_{odd}]+| *(?:[^\w ]|[\d_{odd}])+| +")

    def _forget_states(self) -> None:
        # A state lists (characters since a place, token that ends there, tokens up to there less those up to now).
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.transitions: list[dict[str, tuple[int, int]]] = []
        self._number((("", "", 0),))

    def _number(self, state: tuple) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
            self.transitions.append({})
        return number

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two tokens stay as they are when only they are merged."""
        known = self.pairs.get((left, right))
        if known is None:
            parts = list(left + right)
            while len(parts) > 1:
                ranks = [self.rank.get(a + b, float("inf")) for a, b in zip(parts, parts[1:])]
                best = min(ranks)
                if best == float("inf"):
                    break
                at = ranks.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if len(self.pairs) >= MAX_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = parts == [left, right]
        return known

    def _compile(self, number: int, char: str) -> tuple[int, int]:
        """Make the transition from a state on a character."""
        if char not in self.rank:  # it is spelled in bytes, which merge with nothing
            made = 0, len(char.encode("utf-8", "replace"))
        else:
            token, before = char, 0
            for since, ended, tokens in self.states[number]:
                if since + char in self.rank and (not ended or self._stay_apart(ended, since + char)):
                    token, before = since + char, tokens
                    break
            added = before + 1
            places = [(s + char, e, n - added) for s, e, n in self.states[number] if s + char in self.beginnings]
            made = self._number((*places, ("", token, 0))), added
        self.transitions[number][char] = made
        return made

    def word_tokens(self, word: str) -> int:
        """Tokens of one word together with the blanks before it; frequent words are remembered."""
        if len(self.states) >= MAX_STATES:
            self._forget_states()
        state = count = 0
        for char in word.replace(" ", BLANK):
            state, added = self.transitions[state].get(char) or self._compile(state, char)
            count += added
        if len(self.words) >= MAX_WORDS:
            self.words.clear()
        if len(word) <= 64:
            self.words[word] = count
        return count

    def _map(self, words: list[str], tokens: int = 0) -> ChunkMap:
        if len(words) < 2:
            return ChunkMap("".join(words), tokens, None)
        known = self.words.get
        for word in words[1:-1]:
            tokens += known(word) or self.word_tokens(word)
        return ChunkMap(words[0], tokens, words[-1])

    def read(self, chunk: str) -> ChunkMap:
        """The map of a stretch of text."""
        return self._map(self.split(chunk))

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring stretches; the grouping of several does not matter."""
        before, inner = ([], left.first) if left.last is None else ([left.first], left.last)
        after = [] if right.last is None else [right.last]
        return self._map(before + self.split(inner + right.first) + after, left.tokens + right.tokens)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        """Tokens of a whole text, without any that mark its begin or end."""
        if not text:
            return 0
        text = " " + text.replace(BLANK, " ")  # the model puts a blank before every text
        whole = reduce(self.compose, (self.read(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)))
        return whole.tokens + self.word_tokens(whole.first) + (self.word_tokens(whole.last) if whole.last else 0)


def token_counts(
    docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: bytes, tokens, and whether it has more than ``limit`` tokens.

    ``model_file`` must lie at the same path on every executor.  Null and empty texts have no
    tokens; repeated rows are counted one by one; an empty table gives an empty result.
    """

    def start():
        counter = TokenCounter(os.fspath(model_file))

        def handle(ids, texts):
            tokens = [counter.count((t or b"").decode("utf-8", "replace")) for t in texts]
            return ids, [len(t or b"") for t in texts], tokens, [n > limit for n in tokens]

        return handle

    return map_batches(
        docs,
        [F.col(id_col).cast("long"), F.col(text_col)],
        "doc_id long, n_bytes long, n_tokens long, over_limit boolean",
        start,
    )
