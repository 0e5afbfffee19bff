"""Finds passages that repeat back to back, such as a line pasted ten times in a row.

A *run* is a stretch of words in which every word equals the one ``period`` places
before it. Two suffixes of a text that start ``d`` words apart and share their first
``lcp`` words make such a stretch of ``lcp + d`` words wherever ``d`` is at most ``lcp``. So the
suffixes are united into classes by descending common prefix, as Kruskal's method joins
a tree by edge weight, and every two positions that become neighbours in a class are
looked at once. Neighbours give the smallest period: a shorter one would have put
another position between them.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
from pyspark.sql import DataFrame

from tessera.llm.annotate import with_text_columns
from tessera.llm.byte_words import SPACED, mix, words_of


class PositionSet:
    """Ascending positions, kept in pieces so that adding one stays cheap in a large set."""

    __slots__ = ("pieces", "firsts", "size")
    MOST = 1000

    def __init__(self, position: int):
        self.pieces, self.firsts, self.size = [[position]], [position], 1

    def __iter__(self):
        return (p for piece in self.pieces for p in piece)

    def add(self, position: int) -> tuple[int | None, int | None]:
        """Adds a new position; returns its neighbours."""
        i = max(bisect_right(self.firsts, position) - 1, 0)
        piece = self.pieces[i]
        j = bisect_right(piece, position)
        before = piece[j - 1] if j else None
        after = piece[j] if j < len(piece) else self.firsts[i + 1] if i + 1 < len(self.firsts) else None
        piece.insert(j, position)
        self.firsts[i] = piece[0]
        self.size += 1
        if len(piece) > self.MOST:
            self.pieces.insert(i + 1, piece[self.MOST // 2 :])
            self.firsts.insert(i + 1, piece[self.MOST // 2])
            del piece[self.MOST // 2 :]
        return before, after


def common_prefixes(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of suffixes next to each other in sorted order, and how many symbols they share (``least`` or more).

    Each text in ``symbols`` must end with a symbol of its own. Suffixes are sorted by
    their first 1, 2, 4, ... symbols; only those still tied are sorted again.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    new = np.append(True, symbols[order][1:] != symbols[order][:-1])
    rank = np.empty(n, dtype=np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks, tied = [rank], order[~(new & np.append(new[1:], True))]
    while tied.size:
        old = rank[tied].astype(np.int64)
        key = old * n + rank[tied + (1 << (len(ranks) - 1))]
        again = np.argsort(key, kind="stable")
        tied, old, key, places = tied[again], old[again], key[again], np.arange(len(tied))
        first_of = lambda a: np.maximum.accumulate(np.where(np.append(True, a[1:] != a[:-1]), places, 0))
        group, part = first_of(old), first_of(key)
        order[old + places - group] = tied
        rank = rank.copy()
        rank[tied] = old + part - group
        ranks.append(rank)
        new = part == places
        tied = tied[~(new & np.append(new[1:], True))]
    # equal ranks of 2^k symbols give the common prefix bit by bit
    coarse = ranks[min(least.bit_length(), len(ranks)) - 1][order]
    close = np.flatnonzero(coarse[1:] == coarse[:-1])
    left, right = order[close], order[close + 1]
    shared = np.zeros(len(close), dtype=np.int64)
    for k in reversed(range(len(ranks))):
        shared += (ranks[k][left + shared] == ranks[k][right + shared]).astype(np.int64) << k
    enough = shared >= least
    return left[enough], right[enough], shared[enough]


def find_runs(symbols: np.ndarray, least_repeats: int, least_words: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all maximal runs that are long enough, in no order; texts end as in ``common_prefixes``."""
    least = min(max(least_words - d, (least_repeats - 1) * d) for d in range(1, least_words + 1))
    left, right, shared = common_prefixes(symbols, least)
    runs: list[tuple[int, int, int]] = []
    if not left.size:
        return runs
    parent: dict[int, int] = {}
    sets: dict[int, PositionSet] = {}

    def root(p: int) -> int:
        if p not in parent:
            parent[p] = p
            sets[p] = PositionSet(p)
        while parent[p] != p:
            parent[p] = p = parent[parent[p]]
        return p

    def seed(i: int, j: int, lcp: int) -> None:
        # only the first position of a run has another word before it than one period on
        if (least_repeats - 1) * (j - i) <= lcp and lcp + j - i >= least_words and symbols[i - 1] != symbols[j - 1]:
            runs.append((i, lcp + j - i, j - i))

    down = np.argsort(-shared, kind="stable")
    for a, b, lcp in zip(left[down].tolist(), right[down].tolist(), shared[down].tolist()):
        a, b = root(a), root(b)
        if sets[a].size < sets[b].size:
            a, b = b, a
        parent[b] = a
        large, small = sets[a], list(sets.pop(b))
        for previous, p, following in zip([None, *small], small, [*small[1:], None]):
            before, after = large.add(p)
            if before is not None and before != previous:
                seed(before, p, lcp)
            if after is not None and (following is None or after < following):
                seed(p, after, lcp)
    return runs


def collapse_runs(docs: DataFrame, text_column: str = "text", least_repeats: int = 4, least_words: int = 6) -> DataFrame:
    """``docs`` with ``runs``, their (start, length, period) in words, and ``collapsed``, the text without the repeats.

    Words are separated by white space and compared exactly. A run holds its period at least
    ``least_repeats`` times (2 or more) and ``least_words`` words, and can't be extended. Runs
    ascend by start, then period, and may overlap. ``collapsed`` keeps the first period of
    each run, drops words that any run repeats, and joins the rest by single spaces.

    Whole texts are read, without a shuffle; memory follows the longest text. A null, empty or
    blank text has no runs and an empty ``collapsed``; repeated rows each get their own; input
    columns named like the added ones are replaced.
    """
    def compute(texts: list[bytes]) -> list[list]:
        words = words_of(texts, SPACED, lower=False)
        first, n_texts = words.first, len(texts)
        own = np.repeat(np.arange(n_texts), np.diff(first))
        ends = mix(np.arange(1, n_texts + 1, dtype=np.uint64))
        symbols = np.empty(len(own) + n_texts, dtype=np.uint64)
        symbols[np.arange(len(own)) + own] = words.hashes() ^ ends[own]  # equal words of different texts differ
        symbols[first[1:] + np.arange(n_texts)] = mix(ends)
        starts = first + np.arange(n_texts + 1)
        found: list[list[dict]] = [[] for _ in texts]
        for start, length, period in sorted(find_runs(symbols, least_repeats, least_words), key=lambda r: (r[0], r[2])):
            i = bisect_right(starts, start) - 1
            found[i].append({"start": start - int(starts[i]), "length": length, "period": period})
        return [found, [_without_repeats(t, runs) for t, runs in zip(texts, found)]]

    return with_text_columns(docs, text_column, "runs array<struct<start: long, length: long, period: long>>, collapsed string", compute)


def _without_repeats(text: bytes, runs: list[dict]) -> str:
    words, kept, at = text.split(), [], 0
    for start, end in sorted((r["start"] + r["period"], r["start"] + r["length"]) for r in runs):
        kept += words[at:start]
        at = max(at, end)
    return b" ".join([*kept, *words[at:]]).decode("utf-8", "replace")
