"""Partners of items are counted in blocks and agree with counting every pair."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tessera.operators import partners
from tessera.operators.partners import closest_partners
from tessera.plans import ratings


def _expected(held, k, by_similarity=False, unlinked=False):
    holders = {}
    for basket, item in held:
        holders.setdefault(item, set()).add(basket)
    out = set()
    for a, mine in holders.items():
        found = []
        for b, other in holders.items():
            n = len(mine & other)
            if a != b and n and not (unlinked and a in other):
                share = n / len(mine | other)
                found.append((-share if by_similarity else 0, -n, b, share))
        out |= {(a, b, -n, share, i) for i, (_, n, b, share) in enumerate(sorted(found)[:k], 1)}
    return out


@pytest.mark.parametrize("at_once", [1_000_000, 40])
def test_closest_partners_agree_with_counting_every_pair(spark, monkeypatch, at_once):
    rng = random.Random(3)
    # one basket holds nearly all items, one item is in nearly all baskets
    held = {(10**12, i) for i in range(90)} | {(b, 7) for b in range(50)} | {(rng.randrange(50), int(120 * rng.random() ** 3)) for _ in range(400)}
    baskets = spark.createDataFrame(sorted(held), "basket long, item long")
    links = {(a, b) for x, y in ((rng.randrange(60), int(60 * rng.random() ** 2)) for _ in range(150)) if x != y for a, b in ((x, y), (y, x))}
    linked = spark.createDataFrame(sorted(links), "basket long, item long")
    monkeypatch.setattr(partners, "COUNTED_AT_ONCE", at_once)
    columns = ["src", "dst", "shared", "similarity", "rank"]
    for blocks in (None, 3):
        for by_similarity in (False, True):
            found = closest_partners(baskets, 4, by_similarity, blocks=blocks).select(columns).collect()
            assert len(found) == len(set(found)) and {tuple(r) for r in found} == _expected(held, 4, by_similarity)
        assert {tuple(r) for r in closest_partners(linked, 4, unlinked=True, blocks=blocks).select(columns).collect()} == _expected(links, 4, unlinked=True)


def test_only_the_best_partners_leave_a_task():
    baskets = pa.RecordBatch.from_pydict({"basket": [b for b in range(3) for _ in range(300)], "item": [*range(300)] * 3})
    block = next(partners._packed([baskets], 1)).to_pydict()
    cell = pa.table({"cell": [0, 0], "first": [True, False], "baskets": block["baskets"] * 2, "items": block["items"] * 2})
    # 300 items that share every basket make 89,700 pairs
    assert partners._best_of_cell(cell, 1, 5, True, False).num_rows == 300 * 5


def test_pairs_of_liked_items_are_not_listed(spark, tmp_path, monkeypatch):
    # made-up raters: all like items 1 to 40, so each two items are a pair
    lines = [line for item in range(1, 41) for line in (f"{item}:", *(f"{2**62 + user},5" for user in range(3)))]
    spark.createDataFrame([("a.txt", n, line) for n, line in enumerate(lines, 1)], "file_name string, line_no long, line string").write.parquet(
        str(tmp_path / "rating_lines.parquet"))
    ranked = []
    strongest = partners.strongest_partners
    monkeypatch.setattr(partners, "strongest_partners", lambda found, *rest: ranked.append(found.count()) or strongest(found, *rest))
    rows = ratings.items_liked_together(spark, str(tmp_path), k=2).collect()
    assert ranked == [40 * 2]
    assert {tuple(r) for r in rows} == {
        (i, rank, other, 3, 1.0) for i in range(1, 41) for rank, other in enumerate([j for j in (1, 2, 3) if j != i][:2], 1)}
