"""Finding personal data: fixed patterns, and a sequence model for the rest.

Email and IP addresses, payment cards and phone numbers in their usual
spelling are found by patterns.  Other spellings (a phone number without its
plus sign, say) and secrets such as access tokens are found by a linear-chain conditional random field over
the shapes of words.  It is trained from a small labelled table and decoded
by the Viterbi algorithm, many chains at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.tables import map_rows, read_table, with_text_results

KINDS = ("email", "ip", "card", "phone")

#: What the model looks for: secrets have no usual spelling.
MODEL_KINDS = (*KINDS, "secret")

#: Made-up lines in which personal data is marked as [kind:text].
LABELLED_LINES = (
    "call me at [phone:(030) 555-0134] today",
    "phone [phone:(212) 555-0188] or visit us",
    "reach the office on [phone:(415) 555 0101] after nine",
    "ring [phone:(020) 7946 0991] now",
    "her number is [phone:030-555-0134] at work",
    "fax [phone:212-555-0188] please",
    "tel [phone:415-555-0101] ext",
    "dial [phone:555-201-0134] for help",
    "his number [phone:0049 (30) 555-0134] works",
    "from abroad [phone:001 (212) 555-0188] only",
    "mobile [phone:+49 (151) 555-0134] and home",
    "text [phone:+1 (212) 555-0188] any time",
    "call [phone:(212) 555-0188] v2.0 is out",
    "call [phone:(030) 555-0134] 3 times",
    "ring [phone:(415) 555-0101] 24/7",
    "write to [email:ann.lee@example.com] soon",
    "mail [email:bob7@mail2.example.org] or call",
    "ask [email:info@example] for it",
    "the account [email:max@intranet] is closed",
    "server [ip:192.0.2.17] is down",
    "from [ip:198.51.100.4] at night",
    "paid with [card:4111 1111 1111 1111] online",
    "card [card:5500 0000 0000 0004] expired",
    "charge [card:4111-1111-1111-1111] again",
    "version 2.0 was released in 2004 with 17 changes",
    "licensed under version 3. of the text",
    "on 2021-03-04 at 10:45 the 3rd meeting of 2021 began",
    "chapter 12 page 345 line 6789 of 10000",
    "order 1234567 and order 123456789012 were sent",
    "the ids 2390409500648960 and 4971 are unknown",
    "items 12 13 14 15 16 cost 1,200.50 each",
    "in 1999-2004 about 3.5% of 1,000,000 people",
    "room 4-12 and rooms 100-200 are free",
    "see section 4.2.1 and figure 3-1 below",
    "between 10 and 20 degrees (2019) or (12)",
    "see issue #4521 and build 20240105.3 for more",
    "isbn 978-3-16-148410-0 and doi 10.1000/182",
    "a score of 3-2 (1-1) after 90 minutes",
    "write @home or 5@3 as a joke",
    'token = [secret:"3f9a1c07b2e84d5560fa9be1c7d24a8810c3e6f5"] in the log',
    "key: [secret:9b1deb4d3b7d4bad9bdd2b0d7b3dcb6d] was sent",
    "set the password to [secret:x7Kq29vLm4Tz81Wp5Rc3] please",
    "secret=[secret:'A83F09C1D7E25B64A83F09C1D7E25B64'] leaked",
    "request 550e8400-e29b-41d4-a716-446655440000 failed twice",
    "see https://example.com/a1b2c3d4e5f6a7b8c9d0 for more",
)

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where its run of digits starts, so the look-behind
# changes no result and keeps long runs of digits cheap.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]\S*")
_CHANGE, _PLAIN = re.compile(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"), re.compile(r"[A-Za-z0-9]+")
_AROUND = ".,;:!?\"'<>[]{}|*#&%$"

Span = tuple[int, int]


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> dict[str, list[Span]]:
    """Spans (start, end in code points) of each kind in its usual spelling."""
    spans: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if "@" in text:
        spans["email"] = _emails(text)
    spans["ip"] = [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m.groups())]
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans["card"].append(m.span())
    if "+" in text:
        spans["phone"] = [m.span() for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def word_shape(word: str) -> str:
    """Letters as a, digits as 9 and the rest as it is; runs keep their length up to four.

    Long words in which letters and digits change places often, as if drawn
    at random, have one shape, apart from the other characters inside.
    """
    core = word.strip(_AROUND)
    if len(core) >= 16 and len(_CHANGE.findall(core)) >= 6:
        return "mixed" + "".join(sorted(set(_PLAIN.sub("", core))))
    shape = re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "9", word))
    return re.sub(r"(.)\1{4,}", r"\1\1\1\1+", shape)


class ShapeTagger:
    """Linear-chain conditional random field over word shapes.

    Only words with a digit or an ``@`` can carry a label; every other word
    is outside by definition.  So a chain is a run of such words, and a text
    falls into short chains that can be decoded on their own.
    """

    def __init__(self, lines: Sequence[str], steps: int = 300, rate: float = 0.5, decay: float = 0.002) -> None:
        self.labels = ("", *MODEL_KINDS)
        self.features: dict[str, int] = {}
        chains = [c for line in lines for c in self._labelled_chains(line)]
        coded = [([self._codes(shapes, i, grow=True) for i in range(len(shapes))], tags) for shapes, tags in chains]
        n = len(self.labels)
        self.weights, self.moves = np.zeros((len(self.features) + 1, n)), np.zeros((n, n))
        for _ in range(steps):
            weights, moves = -decay * self.weights, -decay * self.moves
            for codes, tags in coded:
                self._add_gradient(codes, tags, weights, moves, 1 / len(coded))
            self.weights += rate * len(coded) ** 0.5 * weights
            self.moves += rate * len(coded) ** 0.5 * moves
        self.weights[-1] = 0

    def _labelled_chains(self, line: str) -> list[tuple[list[str], list[int]]]:
        chains, shapes, tags = [], [], []
        for part in re.finditer(r"\[(\w+):([^\]]*)\]|(\S+)", line):
            for word in (part[2] or part[3]).split():
                if re.search(r"[0-9@]", word):
                    shapes.append(word_shape(word))
                    tags.append(self.labels.index(part[1] or ""))
                elif shapes:
                    chains.append((shapes, tags))
                    shapes, tags = [], []
        return [*chains, (shapes, tags)] if shapes else chains

    def _codes(self, shapes: Sequence[str], i: int, grow: bool = False) -> list[int]:
        """Numbers of the features of word ``i``: shapes of the word and its neighbours."""
        before = shapes[i - 1] if i else "^"
        after = shapes[i + 1] if i + 1 < len(shapes) else "$"
        names = (f"is {shapes[i]}", f"is {shapes[i]} after {before}", f"is {shapes[i]} before {after}", "any")
        if grow:
            return [self.features.setdefault(name, len(self.features)) for name in names]
        return [self.features.get(name, -1) for name in names]

    def _add_gradient(self, codes: list[list[int]], tags: list[int], weights: np.ndarray, moves: np.ndarray, share: float) -> None:
        scores = np.array([self.weights[c].sum(axis=0) for c in codes])
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, len(codes)):
            ahead[t] += np.logaddexp.reduce(ahead[t - 1][:, None] + self.moves, axis=0)
        for t in range(len(codes) - 2, -1, -1):
            back[t] = np.logaddexp.reduce(self.moves + (scores[t + 1] + back[t + 1])[None, :], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        for t, c in enumerate(codes):
            error = -np.exp(ahead[t] + back[t] - total)
            error[tags[t]] += 1
            np.add.at(weights, c, share * error)
            if t:
                pair = np.exp(ahead[t - 1][:, None] + self.moves + (scores[t] + back[t])[None, :] - total)
                moves -= share * pair
                moves[tags[t - 1], tags[t]] += share

    def decode(self, chains: Sequence[tuple[str, ...]]) -> list[list[int]]:
        """Best labels of each chain of shapes (Viterbi, all chains at once)."""
        lengths = np.array([len(c) for c in chains])
        out: list[list[int]] = [[] for _ in chains]
        for longest in sorted(set(np.maximum(8, 2 ** np.ceil(np.log2(lengths)).astype(int)).tolist())):
            rows = np.flatnonzero((lengths <= longest) & (lengths > (longest // 2 if longest > 8 else 0)))
            for part in np.array_split(rows, max(1, len(rows) * longest // 200_000)):
                self._decode_padded(chains, part, longest, out)
        return out

    def _decode_padded(self, chains: Sequence[tuple[str, ...]], rows: np.ndarray, longest: int, out: list[list[int]]) -> None:
        n = len(self.labels)
        scores = np.zeros((len(rows), longest, n))
        for k, row in enumerate(rows):
            shapes = chains[row]
            scores[k, : len(shapes)] = [self.weights[self._codes(shapes, i)].sum(axis=0) for i in range(len(shapes))]
            scores[k, len(shapes) :, 1:] = -1e9  # behind its end a chain stays outside
        best = scores[:, 0]
        came = np.zeros((len(rows), longest, n), dtype=np.int8)
        for t in range(1, longest):
            options = best[:, :, None] + self.moves[None]
            came[:, t] = options.argmax(axis=1)
            best = options.max(axis=1) + scores[:, t]
        tag = best.argmax(axis=1)
        path = np.zeros((len(rows), longest), dtype=np.int8)
        for t in range(longest - 1, -1, -1):
            path[:, t] = tag
            tag = came[np.arange(len(rows)), t, tag]
        for k, row in enumerate(rows):
            out[row] = path[k, : len(chains[row])].tolist()


@lru_cache(maxsize=4)
def trained_tagger(lines: tuple[str, ...]) -> ShapeTagger:
    return ShapeTagger(lines)


def _chains(text: str) -> list[list[Span]]:
    """Runs of neighbouring words that hold a digit or an ``@``."""
    chains: list[list[Span]] = []
    end = 0
    for m in _HINT.finditer(text):
        start = m.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        if chains and text[end:start].isspace():
            chains[-1].append((start, m.end()))
        else:
            chains.append([(start, m.end())])
        end = m.end()
    return chains


def _merged(text: str, chain: list[Span], tags: list[int]) -> list[tuple[str, int, int]]:
    """Labelled spans of a chain: neighbours of one kind are one span, without punctuation around."""
    found: list[list] = []
    previous = 0
    for (start, end), tag in zip(chain, tags, strict=True):
        if tag and tag == previous:
            found[-1][2] = end
        elif tag:
            found.append([MODEL_KINDS[tag - 1], start, end])
        previous = tag
    out = []
    for kind, start, end in found:
        word = text[start:end]
        start += len(word) - len(word.lstrip(_AROUND))
        end -= len(word) - len(word.rstrip(_AROUND))
        out.append((kind, start, end))
    return [s for s in out if s[1] < s[2]]


def find_spans(texts: Sequence[str], tagger: ShapeTagger) -> list[tuple[dict[str, list[Span]], dict[str, list[Span]]]]:
    """For each text the spans found by patterns, and those with the model's added.

    The model adds a span only where no pattern has found anything.
    """
    chains = [_chains(t) for t in texts]
    shapes = [[tuple(word_shape(t[a:b]) for a, b in chain) for chain in cs] for t, cs in zip(texts, chains, strict=True)]
    distinct = list({s for row in shapes for s in row})
    tags = dict(zip(distinct, tagger.decode(distinct), strict=True)) if distinct else {}
    out = []
    for text, own, own_shapes in zip(texts, chains, shapes, strict=True):
        base = pattern_spans(text)
        taken = sorted(s for spans in base.values() for s in spans)
        every = {kind: list(base.get(kind, [])) for kind in MODEL_KINDS}
        for chain, shape in zip(own, own_shapes, strict=True):
            if any(tags[shape]):
                for kind, start, end in _merged(text, chain, tags[shape]):
                    if not any(a < end and start < b for a, b in taken):
                        every[kind].append((start, end))
        out.append((base, {kind: sorted(spans) for kind, spans in every.items()}))
    return out


def span_text(spans: dict[str, list[Span]]) -> str:
    """Spans as ``kind:start:end``, by kind and start, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind in spans for start, end in spans[kind])


def find_personal_data(docs: DataFrame, labelled: Sequence[str] = LABELLED_LINES) -> DataFrame:
    """Personal data in every text.

    ``docs`` has doc_id and text; other columns are ignored, repeated rows
    are searched each, and a null text counts as empty.  ``labelled`` is the
    model's training table.  Returns doc_id; n_email, n_ip, n_card, n_phone
    and base_spans (of patterns alone); spans (the model's too).  Positions
    count code points, the end is exclusive.
    """
    tagger = trained_tagger(tuple(labelled))

    def rows(batch: dict) -> list:
        found = find_spans([t or "" for t in batch["text"]], tagger)
        counts = [[len(base[kind]) for base, _ in found] for kind in KINDS]
        return [batch["doc_id"], *counts, [span_text(b) for b, _ in found], [span_text(s) for _, s in found]]

    return map_rows(
        docs.select("doc_id", "text"),
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string",
        rows,
    )


def redact(docs: DataFrame, labelled: Sequence[str] = LABELLED_LINES) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by ``[EMAIL]``, ``[PHONE]`` and so on.

    All other columns stay; null and clean texts stay as they are.
    """
    tagger = trained_tagger(tuple(labelled))

    def clean(text: str | None, spans: dict[str, list[Span]]) -> str | None:
        done, parts = 0, []
        for start, end, kind in sorted((a, b, kind) for kind, own in spans.items() for a, b in own):
            if start >= done:
                parts += [text[done:start], f"[{kind.upper()}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    def results(texts: list) -> list:
        found = find_spans([t or "" for t in texts], tagger)
        return [[clean(t, spans) for t, (_, spans) in zip(texts, found, strict=True)]]

    return with_text_results(docs, "text string", results)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every row of ``documents``, with a digest of the pattern spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone",
        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans",
    )
