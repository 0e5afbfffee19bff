"""Items that share the most baskets, found without a row for every pair.

The pairs of items in common baskets grow much faster than the baskets do, so none is
shuffled. The items are dealt into blocks, and every two blocks meet in one task, which
counts the shared baskets of one item after the other and hands on only its best
partners. A task holds two blocks, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import strongest_partners

#: Rows of one block; beyond a few blocks, more are made only to stay below this.
ROWS_PER_BLOCK = 4_000_000

#: Shared baskets that a task counts at once.
COUNTED_AT_ONCE = 1_000_000

_FOUND = "src long, dst long, shared long, similarity double"


def closest_partners(
    baskets: DataFrame, k: int, by_similarity: bool = False, unlinked: bool = False, blocks: int | None = None
) -> DataFrame:
    """For every item, the k others that share most baskets with it: src, dst, shared, similarity, rank.

    ``baskets`` holds each (basket, item) once, as whole numbers; the items count from 0.
    ``similarity`` is the share of baskets with both among those with either. It ranks the
    partners if ``by_similarity`` is set, else ``shared`` does; ties go to the larger
    ``shared``, then to the smaller item. With ``unlinked``, baskets are items too, each
    holding those it is linked to, and linked items are no partners.
    """
    if blocks is None:
        rows = baskets.count()
        blocks = max(min(6, 1 + rows // 50_000), -(-rows // ROWS_PER_BLOCK))
    packed = baskets.select(F.col("basket").cast("long"), F.col("item").cast("long")).mapInArrow(
        lambda batches: _packed(batches, blocks), "block long, baskets binary, items binary")
    every = F.sequence(F.lit(0), F.lit(blocks - 1))
    sides = F.concat(
        F.transform(every, lambda other: F.struct((F.col("block") * blocks + other).cast("int").alias("cell"), F.lit(True).alias("first"))),
        F.transform(every, lambda other: F.struct((other * blocks + F.col("block")).cast("int").alias("cell"), F.lit(False).alias("first"))))
    cells = packed.select(F.explode(sides).alias("to"), "baskets", "items").select("to.cell", "to.first", "baskets", "items")
    # each cell is a partition of its own
    found = cells.repartitionById(blocks * blocks, "cell").mapInArrow(
        lambda batches: _best_of_partition(batches, blocks, max(k, 1), by_similarity, unlinked), _FOUND)
    order = [F.desc("similarity")] if by_similarity else []
    return strongest_partners(found, [*order, F.desc("shared"), F.col("dst")], k)


def _packed(batches: Iterable[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """The rows of each batch by block of their item, as two arrays of 64-bit numbers."""
    for batch in batches:
        basket, item = (column.to_numpy() for column in batch.columns)
        for block in np.unique(item % blocks):
            own = item % blocks == block
            yield pa.RecordBatch.from_pydict({"block": [int(block)], "baskets": [basket[own].tobytes()], "items": [item[own].tobytes()]})


def _best_of_partition(batches: Iterable[pa.RecordBatch], *how) -> Iterator[pa.RecordBatch]:
    held = list(batches)
    if held:
        yield from _best_of_cell(pa.Table.from_batches(held), *how).to_batches()


def _best_of_cell(cell: pa.Table, blocks: int, k: int, by_similarity: bool, unlinked: bool) -> pa.Table:
    """The k best partners in the second block for every item of the first."""
    block, other_block = divmod(cell["cell"][0].as_py(), blocks)
    (basket, item), (other_basket, other) = (
        [np.frombuffer(b"".join(side[c].to_pylist()), np.int64) for c in ("baskets", "items")]
        for side in (cell.filter(cell["first"]), cell.filter(pc.invert(cell["first"]))))
    found = [np.empty((3, 0), np.int64)]
    similarities = [np.empty(0)]
    if len(item) and len(other):
        # items are numbered within their block, and each side is sorted by what it is read by
        item, other = item // blocks, other // blocks
        held_by, other_held_by = np.bincount(item), np.bincount(other)
        width = len(other_held_by)
        by_basket = np.argsort(other_basket, kind="stable")
        other = other[by_basket]
        known, start, size = np.unique(other_basket[by_basket], return_index=True, return_counts=True)
        by_item = np.argsort(item, kind="stable")
        item, basket = item[by_item], basket[by_item]

        def sizes(of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = np.minimum(np.searchsorted(known, of), len(known) - 1)
            return at, np.where(known[at] == of, size[at], 0)

        def places(row: np.ndarray, of: np.ndarray) -> np.ndarray:
            """``row * width + other`` for all that the second block has in the basket of each row."""
            at, n = sizes(of)
            return np.repeat(row * width, n) + other[np.arange(n.sum()) + np.repeat(start[at] - np.cumsum(n) + n, n)]

        first_row = np.searchsorted(item, np.arange(len(held_by) + 1))
        to_count = np.concatenate([[0], np.cumsum(sizes(basket)[1])])[first_row]
        low = 0
        while low < len(held_by):
            high = max(low + 1, int(np.searchsorted(to_count, to_count[low] + COUNTED_AT_ONCE, "right")) - 1)
            rows = slice(first_row[low], first_row[high])
            place = places(item[rows] - low, basket[rows])
            items = np.arange(low, high)
            barred = [(items - low) * width + items] if block == other_block else []
            if unlinked:
                barred.append(places(items - low, items * blocks + block))
            place, shared = _counted(place, (high - low) * width, np.concatenate(barred) if barred else place[:0])
            row, partner = np.divmod(place, width)
            similarity = shared / (held_by[row + low] + other_held_by[partner] - shared)
            best = _best_of_rows(row, partner, shared, similarity if by_similarity else shared, k)
            found.append(np.stack([(row[best] + low) * blocks + block, partner[best] * blocks + other_block, shared[best]]))
            similarities.append(similarity[best])
            low = high
    src, dst, shared = np.concatenate(found, axis=1)
    return pa.table({"src": src, "dst": dst, "shared": shared, "similarity": np.concatenate(similarities)})


def _counted(place: np.ndarray, places: int, barred: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of ``place`` but the barred ones, ascending, and how often each occurs."""
    if places <= 8 * len(place):
        counts = np.bincount(place, minlength=places)
        counts[barred] = 0
        place = np.flatnonzero(counts)
        return place, counts[place]
    place, counts = np.unique(place, return_counts=True)
    kept = ~np.isin(place, barred)
    return place[kept], counts[kept]


def _best_of_rows(row: np.ndarray, partner: np.ndarray, shared: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Where the k first entries of every row stand, by score, shared and partner; ``row`` is ascending."""
    if not len(row):
        return np.empty(0, np.int64)
    start = np.flatnonzero(np.diff(row, prepend=-1))
    size = np.diff(start, append=len(row))
    # of k separate pieces of a row, each has an entry as good as the worst of their maxima: those below can't be among the first k
    pieces = start[:, None] + size[:, None] * np.arange(k) // k
    least = np.where(size < k, 0, np.maximum.reduceat(score, pieces.ravel()).reshape(-1, k).min(axis=1))
    kept = np.flatnonzero(score >= np.repeat(least, size))
    kept = kept[np.lexsort((partner[kept], -shared[kept], -score[kept], row[kept]))]
    start = np.flatnonzero(np.diff(row[kept], prepend=-1))
    nth = np.arange(len(kept)) - np.repeat(start, np.diff(start, append=len(kept)))
    return kept[nth < k]
