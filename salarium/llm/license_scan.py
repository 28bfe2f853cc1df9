"""Finding licence notices with templates that have optional and free parts.

A template is the text of a notice with two kinds of markup:
``[[words]]`` may be missing, and ``{{n}}`` stands for up to n words of any
kind (a name, a year).  Case and punctuation don't count.  Each template is compiled into an automaton over
words; a text carries the notice if its words lead from the automaton's
start to its end, so the mandatory wording must match exactly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from salarium.llm.tables import map_rows, read_table

#: Phrases that label a text wherever their words stand consecutively.
LICENSE_PHRASES = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
)

# The wording of the licences themselves.  The two BSD licences differ in one condition.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice [[(including the next paragraph)]] shall be included in all copies
or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
[[1]] Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
[[2]] Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NAMES = """
[[3]] Neither the name of {{12}} nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT [[HOLDER]] [[OWNER]] OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_GPL_NOTICE = """
free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published
by the Free Software Foundation, [[either]] version {version} of the License
"""

#: (label, template): whole licences, and the notices by which a work names its licence.
LICENSE_TEMPLATES = (
    ("apache-2.0", "licensed under the Apache License, [[Version]] 2.0"),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER),
    ("cc-by-4.0", "[[this work is]] licensed under [[a]] CC BY 4.0"),
    ("cc-by-nc-4.0", "[[this work is]] licensed under [[a]] CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "[[this work is]] licensed under [[a]] CC BY-SA 4.0"),
    ("copyright-notice", "copyright [[c]] {{12}} all rights reserved"),
    ("gpl-2.0", "licensed under the [[terms of the]] GNU General Public License, [[version]] 2"),
    ("gpl-2.0", _GPL_NOTICE.replace("{version}", "2")),
    ("gpl-3.0", "licensed under the [[terms of the]] GNU General Public License, [[version]] 3"),
    ("gpl-3.0", _GPL_NOTICE.replace("{version}", "3")),
    ("mit", "released under the MIT License"),
    ("mit", "licensed under the MIT License"),
    ("mit", _MIT),
)

# ASCII letters in lower case and digits stay, other ASCII characters become
# spaces, bytes of characters beyond ASCII stay as they are.
_WORD_BYTES = bytes(
    c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower()
)


def license_words(text: str | None) -> bytes:
    """The text's words, lower-cased and separated by spaces (UTF-8)."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES)


class TokenAutomaton:
    """A template as states and the words that lead from one to the next."""

    def __init__(self, template: str) -> None:
        self.steps: list[tuple[bytes | None, int]] = []  # word (None: any word) and the next state
        self.skips: dict[int, int] = {}  # state to the state behind an optional part
        runs: list[list[bytes]] = [[]]
        for part in re.findall(r"\[\[.*?\]\]|\{\{\d+\}\}|[^\s\[\]{}]+", template):
            here = len(self.steps)
            if part.startswith("{{"):
                for _ in range(int(part[2:-2])):
                    self.skips[len(self.steps)] = len(self.steps) + 1
                    self.steps.append((None, len(self.steps) + 1))
                runs.append([])
            elif part.startswith("[["):
                words = license_words(part[2:-2]).split()
                self.skips[here] = here + len(words)
                self.steps += [(w, here + i + 1) for i, w in enumerate(words)]
                runs.append([])
            else:
                words = license_words(part).split()
                self.steps += [(w, here + i + 1) for i, w in enumerate(words)]
                runs[-1] += words
        self.end = len(self.steps)
        #: The longest mandatory run: a text without these words can't match.
        self.needed = max(runs, key=len)
        self.first = {self.steps[s][0] for s in self._closed({0}) if s < self.end}

    def _closed(self, states: set[int]) -> set[int]:
        found = set()
        for state in states:
            found.add(state)
            while state in self.skips:
                state = self.skips[state]
                found.add(state)
        return found

    def accepts_at(self, words: Sequence[bytes], start: int) -> bool:
        """Whether the template matches the words from ``start`` on."""
        states = self._closed({0})
        for word in words[start : start + self.end]:
            if self.end in states:
                return True
            states = self._closed({self.steps[s][1] for s in states if s < self.end and self.steps[s][0] in (None, word)})
            if not states:
                return False
        return self.end in states

    def found_in(self, words: Sequence[bytes]) -> bool:
        """Whether the template matches somewhere in the words."""
        return any(
            (None in self.first or word in self.first) and self.accepts_at(words, i) for i, word in enumerate(words)
        )


@lru_cache(maxsize=8)
def _compiled(templates: tuple[tuple[str, str], ...]) -> list[tuple[str, TokenAutomaton]]:
    return [(label, TokenAutomaton(template)) for label, template in templates]


def scan_text(
    text: str | None,
    phrases: tuple[tuple[str, str], ...] = LICENSE_PHRASES,
    templates: tuple[tuple[str, str], ...] = LICENSE_TEMPLATES,
) -> tuple[int, list[int], list[str], list[str]]:
    """(words, word positions of phrases, phrase labels, template labels)."""
    flat = license_words(text)
    words = flat.split()
    wanted = [(p.encode(), label) for p, label in phrases if all(w in flat for w in p.encode().split())]
    notices = [(label, a) for label, a in _compiled(templates) if all(w in flat for w in a.needed)]
    if not wanted and not notices:
        return len(words), [], [], []
    joined = b" " + b" ".join(words) + b" "
    places: list[int] = []
    labels = set()
    for phrase, label in wanted:
        word, last = 0, 0
        at = joined.find(b" " + phrase + b" ")
        while at >= 0:
            word += joined.count(b" ", last, at)
            last = at
            places.append(word)
            labels.add(label)
            at = joined.find(b" " + phrase + b" ", at + 1)
    matched = {
        label for label, a in notices if b" " + b" ".join(a.needed) + b" " in joined and a.found_in(words)
    }
    return len(words), places, sorted(labels), sorted(matched)


def scan_licenses(
    docs: DataFrame,
    phrases: tuple[tuple[str, str], ...] = LICENSE_PHRASES,
    templates: tuple[tuple[str, str], ...] = LICENSE_TEMPLATES,
) -> DataFrame:
    """Licence phrases and notices of every text.

    ``docs`` has doc_id and text; other columns are ignored, repeated rows
    are scanned each, and a null text counts as empty.  Returns doc_id,
    n_words, n_base (places of phrases), first_word and last_word (their
    smallest and largest start, null without any), base_labels, labels (those
    of templates too) and score: 1 if a whole notice matches, 0.5 if only a
    phrase occurs, else 0.
    """

    def rows(batch: dict) -> list:
        out: list[list] = [[] for _ in range(8)]
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            n, places, base, matched = scan_text(text, phrases, templates)
            row = (
                doc_id, n, len(places), min(places, default=None), max(places, default=None),
                ",".join(base), ",".join(sorted({*base, *matched})), 1.0 if matched else 0.5 if base else 0.0,
            )
            for column, value in zip(out, row, strict=True):
                column.append(value)
        return out

    return map_rows(
        docs.select("doc_id", "text"),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
        rows,
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every row of ``documents``."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
