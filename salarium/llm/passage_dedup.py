"""Removing passages that an earlier document holds too, by suffix automata.

An automaton of reference text recognises every string of words in it.
Text streams through it word by word, and the automaton's state tells how
many of the last words stand together in the reference.  Where that number
reaches the window, the passage is a repeat.

The reference of a whole corpus has no bounded size, so it is not sent to
every task as one: it is dealt into shards by anchors, each shard has its
automaton where its text arrives, and only passages that may match come to it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.repeats import Context, remove_repeats
from salarium.llm.tables import read_table

#: Words of a passage, and of the runs by which passages find each other.
PASSAGE_WORDS, ANCHOR_WORDS = 50, 10


class SuffixAutomaton:
    """Automaton of all substrings of the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, symbols: list[int]) -> None:
        """Make the substrings of one more sequence known."""
        last = 0
        for symbol in symbols:
            last = self._extend(last, symbol)

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, target: int, symbol: int) -> int:
        """State of the strings of ``target`` that extend ``state`` by one symbol and no more."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, symbol: int) -> int:
        known = self.next[last].get(symbol)
        if known is not None:
            return self._split(last, known, symbol)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, self.next[last][symbol], symbol)
        return new

    def matching_lengths(self, symbols: list[int]) -> list[int]:
        """For each place, how many symbols up to there stand together in the reference."""
        state, length, out = 0, 0, []
        for symbol in symbols:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
            out.append(length)
        return out


def word_codes(text: str) -> np.ndarray:
    """A number for each word, by which passages find each other; words are separated by ASCII white space."""
    words = text.encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(zlib.crc32, words), dtype=np.uint32, count=len(words))


def word_cutter(text: str) -> Callable[[int, int], bytes]:
    words = text.encode("utf-8", "surrogatepass").split()
    return lambda start, end: b" ".join(words[start:end])


def earlier_passages(group: list[Context], window: int = PASSAGE_WORDS) -> list[tuple[int, int, int]]:
    """Windows of the contexts that stand in a document with a smaller id.

    Contexts come in the order of their documents.  Each distinct one streams
    through the automaton of the documents before it and then joins it.
    """
    out, automaton = [], SuffixAutomaton()
    known: dict[bytes, tuple[int, list[tuple[int, int]]]] = {}  # first document, repeated windows
    waiting: list[list[int]] = []  # sequences of the current document
    numbers: dict[bytes, int] = {}  # of the words in these contexts
    several = len({c.symbols for c in group}) > 1
    current = None
    for context in group:
        if context.doc_id != current:
            for symbols in waiting:
                automaton.add(symbols)
            current, waiting = context.doc_id, []
        if context.symbols in known and known[context.symbols][0] != current:
            out.append((current, context.first, context.last))
            continue
        if context.symbols not in known:
            repeated = []
            if several:
                symbols = [numbers.setdefault(word, len(numbers)) for word in context.symbols.split(b" ")]
                lengths = automaton.matching_lengths(symbols)
                repeated = [i + 1 - window for i, n in enumerate(lengths) if n >= window]
                waiting.append(symbols)
            known[context.symbols] = (current, repeated)
        out += [(current, context.first + i, context.first + i) for i in known[context.symbols][1]]
    return out


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every text without passages that an earlier document has.

    ``docs`` has doc_id and text; other columns are ignored, rows without an
    id are left out, and a null text has no words.  Repeated rows have the
    same id, so neither is earlier.  Returns doc_id, n_words, n_removed and
    text (kept words, one space between).
    """

    def remove(text: str, runs: list[tuple[int, int]]) -> tuple:
        words = text.encode("utf-8", "surrogatepass").split()
        kept, done = [], 0
        for start, end in runs:
            kept += words[done:start]
            done = end
        kept += words[done:]
        return len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")

    return remove_repeats(
        docs, word_codes, word_cutter, PASSAGE_WORDS, ANCHOR_WORDS, earlier_passages, "n_words long, n_removed long, text string", remove
    )


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every row of ``documents``, as a digest."""
    return drop_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
