"""Removing long byte strings that occur earlier in the corpus, by suffix arrays.

Equal strings stand next to each other in a suffix array, so all copies of a
string are found together, and all but the earliest are removed.  The array
is built by grouping suffixes that begin with the same Lyndon word.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.repeats import Context, remove_repeats
from salarium.llm.tables import read_table

#: Bytes of a repeated string, and of the runs by which strings find each other.
STRING_BYTES, ANCHOR_BYTES = 100, 24


def suffix_array(symbols: list[int]) -> list[int]:
    """Starts of all suffixes in lexicographic order, in linear grouping steps.

    First suffixes are grouped by their longest Lyndon prefix.  Groups are
    taken from the highest down: each member points to the nearest suffix
    before it in a lower group, and suffixes that are pointed at leave their
    group for one right behind it, further back the more pointers they get.
    Then the suffixes come out in order: each one emitted puts those that
    lead to it on the next free places of their groups.
    """
    n = len(symbols)
    members: dict[int, set[int]] = {}  # by the group's first place in the order
    group, start_of = [0] * n, {}
    by_symbol: dict[int, list[int]] = {}
    for i, symbol in enumerate(symbols):
        by_symbol.setdefault(symbol, []).append(i)
    place = 0
    for symbol in sorted(by_symbol):
        own = by_symbol[symbol]
        members[place] = set(own)
        for i in own:
            group[i] = place
        start_of[place + len(own)] = place
        place += len(own)

    before = [-1] * n  # nearest earlier suffix in a lower group
    end = n
    while end:
        start = start_of[end]
        pointers: dict[int, int] = {}
        for i in sorted(members[start]):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointers[j] = pointers.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, count in pointers.items():
            moved.setdefault((-count, group[j]), []).append(j)
        for (_, old), leaving in sorted(moved.items()):
            rest = members[old]
            if len(leaving) < len(rest):
                old_end = old + len(rest)
                new = old_end - len(leaving)
                rest.difference_update(leaving)
                members[new] = set(leaving)
                start_of[old_end], start_of[new] = new, old
                for j in leaving:
                    group[j] = new
        end = start

    order, placed, free = [-1] * n, [False] * n, dict.fromkeys(members, 0)
    for i in range(-1, n):
        j = (order[i] if i >= 0 else n) - 1
        while j >= 0 and not placed[j]:
            order[group[j] + free[group[j]]] = j
            free[group[j]] += 1
            placed[j] = True
            j = before[j]
    return order


def common_prefixes(symbols: list[int], order: list[int]) -> list[int]:
    """Length of what each suffix shares with the one before it in the order."""
    n = len(symbols)
    rank, out, length = [0] * n, [0] * n, 0
    for place, i in enumerate(order):
        rank[i] = place
    for i in range(n):
        if rank[i]:
            j = order[rank[i] - 1]
            while i + length < n and j + length < n and symbols[i + length] == symbols[j + length]:
                length += 1
            out[rank[i]] = length
            length = max(0, length - 1)
        else:
            length = 0
    return out


def _shared_length(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def _longest_shared(parts: list[bytes]) -> list[int]:
    """For each string the longest beginning that another one has too."""
    order = sorted(range(len(parts)), key=parts.__getitem__)
    out = [0] * len(parts)
    for a, b in zip(order, order[1:], strict=False):
        shared = _shared_length(parts[a], parts[b])
        out[a], out[b] = max(out[a], shared), max(out[b], shared)
    return out


def earlier_strings(group: list[Context], window: int = STRING_BYTES) -> list[tuple[int, int, int]]:
    """Windows of the contexts that stand earlier in the corpus.

    Contexts come in the order of documents and places.  A repeated context
    is a repeat as a whole.  Distinct ones are cut to what they can share
    around their anchor and put into one suffix array.
    """
    out: list[tuple[int, int, int]] = []
    distinct: dict[bytes, Context] = {}
    for context in group:
        known = distinct.setdefault(context.symbols, context)
        if (known.doc_id, known.first) != (context.doc_id, context.first):
            out.append((context.doc_id, context.first, context.last))
    firsts = list(distinct.values())
    if len(firsts) < 2:
        return out
    behind = _longest_shared([c.symbols[c.at :] for c in firsts])
    ahead = _longest_shared([c.symbols[: c.at][::-1] for c in firsts])
    text: list[int] = []
    owners: list[tuple[int, int] | None] = []  # document and place of each window that starts here
    for context, left, right in zip(firsts, ahead, behind, strict=True):
        if left + right >= window:
            low = context.at - left
            text += context.symbols[low : context.at + right]
            text.append(-1)
            owners += [(context.doc_id, context.first + low + i) for i in range(left + right - window + 1)]
            owners += [None] * window
    if not text:
        return out
    order = suffix_array(text)
    same: list[tuple[int, int]] = []
    for i, shared in zip([*order, -1], [*common_prefixes(text, order), 0], strict=True):
        if shared < window:
            out += [(doc_id, first, first) for doc_id, first in sorted(set(same))[1:]]
            same = []
        if i >= 0 and owners[i]:
            same.append(owners[i])
    return out


def text_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)


def byte_cutter(text: str) -> Callable[[int, int], bytes]:
    data = text.encode("utf-8", "surrogatepass")
    return lambda start, end: data[start:end]


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """Every text's bytes without strings that occur earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same one.
    ``docs`` has doc_id and text; other columns are ignored, rows without an
    id are left out, and a null text is empty.  Repeated rows are one document:
    none is earlier, and each keeps what a single one would.  Returns doc_id,
    n_bytes, n_removed, n_spans (runs removed) and kept (UTF-8, possibly cut
    inside a character).
    """

    def remove(text: str, runs: list[tuple[int, int]]) -> tuple:
        data = text.encode("utf-8", "surrogatepass")
        edges = [0, *(x for run in runs for x in run), len(data)]
        kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
        return len(data), len(data) - len(kept), len(runs), kept

    return remove_repeats(
        docs, text_bytes, byte_cutter, STRING_BYTES, ANCHOR_BYTES, earlier_strings,
        "n_bytes long, n_removed long, n_spans long, kept binary", remove,
    )


def document_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every row of ``documents``, as a digest."""
    return drop_repeated_strings(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
