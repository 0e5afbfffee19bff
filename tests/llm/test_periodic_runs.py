"""Periodic runs against a search over all periods, on small random texts."""

from __future__ import annotations

import random

from tessera.llm.periodic_runs import PositionSet, collapse_runs
from tessera.llm.queries import run_digests


def _all_runs(words: list[str], repeats: int, least: int) -> list[tuple[int, int, int]]:
    out = []
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smallest = not any(all(words[k] == words[k + d] for k in range(start, start + length - d)) for d in range(1, period))
            if end > start and length >= max(least, repeats * period) and smallest:
                out.append((start, length, period))
            start = end + 1 if end == start else end
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_match_all_periods(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("ab A é".split(" ")[: rng.choice([1, 2, 4])]) for _ in range(rng.randrange(50))) for _ in range(800)]
    texts += [None, "", " \n\t", "one", "line of text\n" * 5_000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    for repeats, least in ((4, 6), (2, 2), (3, 10)):
        for r in collapse_runs(docs, least_repeats=repeats, least_words=least).collect():
            words = (texts[r.doc_id] or "").split()
            if len(words) > 1000:
                assert [tuple(x) for x in r.runs] == [(0, 15_000, 3)] and r.collapsed == "line of text"
                continue
            want = _all_runs(words, repeats, least)
            repeated = {k for start, length, period in want for k in range(start + period, start + length)}
            assert [tuple(x) for x in r.runs] == want, words
            assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in repeated)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_longest_run_by_repeats(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 6 + "d"), (2, "x"), (2, "x")], "doc_id long, text string")
    rows = run_digests(docs).orderBy("doc_id").collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows] == [(2, 8, 6, 1, 6000), (0, None, None, None, None), (0, None, None, None, None)]


def test_position_sets_split_and_keep_order():
    rng = random.Random(5)
    places = rng.sample(range(100_000), 5000)
    held, known = PositionSet(places[0]), {places[0]}
    for p in places[1:]:
        if len(known) % 97 == 0:
            assert held.add(p) == (max((k for k in known if k < p), default=None), min((k for k in known if k > p), default=None))
        else:
            held.add(p)
        known.add(p)
    assert list(held) == sorted(places) and len(held.pieces) > 3
