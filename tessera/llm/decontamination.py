"""Benchmark passages in training documents, found by winnowing.

Both sides are cut into runs of ``gram`` words. Of the runs inside each window of
``window`` words only the one with the smallest hash is kept as the window's
fingerprint, so any shared passage of at least ``window`` words shares a
fingerprint. Fingerprints of documents are looked up among those of the
benchmark, and each hit is extended to the whole window and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.annotate import with_text_columns
from tessera.llm.byte_words import LETTERS, mix, words_of
from tessera.session import WorkTables

_FILTER_BITS = 20


def _runs(hashes: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the ``width`` words from each position in ``at``."""
    out = np.full(len(at), width, dtype=np.uint64)
    for k in range(width):
        out = mix(out + hashes[at + k])
    return out


def _fingerprints(hashes: np.ndarray, width: int, gram: int) -> np.ndarray:
    """Per window of ``width`` words the smallest hash of its runs of ``gram`` words."""
    size = min(gram, width)
    grams = _runs(hashes, np.arange(len(hashes) - size + 1), size)
    low = grams[: len(hashes) - width + 1].copy()
    for k in range(1, width - size + 1):
        np.minimum(low, grams[k : k + len(low)], out=low)
    return low


@dataclass
class _Width:
    """The benchmark's windows of one width: distinct hashes, and the items that hold each."""

    seen: np.ndarray  #: whether any fingerprint has these lowest bits
    fingerprints: np.ndarray
    windows: np.ndarray
    first: np.ndarray
    items: np.ndarray


def _index(texts: list[bytes], window: int, gram: int) -> dict[int, _Width]:
    """An item with fewer words than ``window`` is one window of its own width."""
    words = words_of(texts, LETTERS)
    hashes, found = words.hashes(), {}
    for item, (start, end) in enumerate(zip(words.first[:-1], words.first[1:])):
        if width := min(window, int(end - start)):
            own = hashes[start:end]
            found.setdefault(width, []).append(
                (_fingerprints(own, width, gram), _runs(own, np.arange(len(own) - width + 1), width), item))
    index = {}
    for width, parts in found.items():
        marks = np.unique(np.concatenate([p[0] for p in parts]))
        held = np.unique(np.array([(w, p[2]) for p in parts for w in p[1]], dtype=np.uint64), axis=0)
        windows, first = np.unique(held[:, 0], return_index=True)
        seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        seen[marks & np.uint64((1 << _FILTER_BITS) - 1)] = True
        index[width] = _Width(seen, marks, windows, np.append(first, len(held)), held[:, 1].astype(np.int64))
    return index


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """The place of each value in ``ordered``, or -1."""
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at, -1)


def _matches(texts: list[bytes], index: dict[int, _Width], gram: int, names: list[str | None]) -> tuple[list, list, list]:
    """Per text: its number of words, the items found, and the word ranges they cover."""
    words = words_of(texts, LETTERS)
    hashes = words.hashes()
    n = len(hashes)
    steps = np.zeros(n + 1, dtype=np.int64)
    found: dict[int, set[int]] = {}
    for width, own in index.items():
        if n < width:
            continue
        low = _fingerprints(hashes, width, gram)
        at = np.flatnonzero(own.seen[low & np.uint64((1 << _FILTER_BITS) - 1)])
        at = at[_among(low[at], own.fingerprints) >= 0]
        text = np.searchsorted(words.first, at, side="right") - 1
        inside = at + width <= words.first[text + 1]  # a window never spans two texts
        at, text = at[inside], text[inside]
        place = _among(_runs(hashes, at, width), own.windows)
        at, text, place = at[place >= 0], text[place >= 0], place[place >= 0]
        np.add.at(steps, at, 1)
        np.add.at(steps, at + width, -1)
        for t, p in np.unique(np.stack([text, place], axis=1), axis=0):
            found.setdefault(int(t), set()).update(own.items[own.first[p] : own.first[p + 1]].tolist())
    hit = np.zeros(n + 2, dtype=np.int8)
    hit[1:-1] = np.cumsum(steps[:-1]) > 0
    counts, items, spans = np.diff(words.first).tolist(), [], []
    for t in range(len(texts)):
        items.append(sorted({names[i] for i in found.get(t, ())} - {None}))
        if t not in found:
            spans.append([])
            continue
        start, end = words.first[t], words.first[t + 1]
        own = np.concatenate([[0], hit[start + 1 : end + 1], [0]])
        edges = np.diff(own)
        spans.append([{"start": int(a), "end": int(b)} for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))])
    return counts, items, spans


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, most_bytes: int) -> Iterator[tuple[list, list]]:
    names, texts, size = [], [], 0
    for name, text in benchmark.select(F.col(id_column).cast("string"), F.col(text_column)).toLocalIterator():
        value = (text or "").encode()
        if texts and size + len(value) > most_bytes:
            yield names, texts
            names, texts, size = [], [], 0
        names.append(name)
        texts.append(value)
        size += len(value)
    yield names, texts


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5, text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text", block_bytes: int = 16 << 20) -> DataFrame:
    """``documents`` with ``n_words``, the ``items`` found, and the ``passages`` they cover as word ranges.

    Words are runs of letters and digits, A-Z lower-cased. An item is found where
    ``window`` of its consecutive words occur in a row; one with fewer words where
    all of them do. Overlapping ranges are merged; ``end`` is exclusive.

    The benchmark's fingerprints go to every task, so they are built in blocks of
    ``block_bytes`` of its texts: one pass over the documents serves a benchmark up
    to that size, and a larger one takes a pass per block.

    Null and empty texts have no words and hold nothing; an item without words is
    found nowhere. An item without an id marks its passages but is not listed; items
    that share an id are listed once. Repeated rows each get their result, and
    columns named like the added ones are replaced.
    """
    added = "n_words long, items array<string>, passages array<struct<start: int, end: int>>"

    def searched(df: DataFrame, names: list, texts: list[bytes]) -> DataFrame:
        shared = df.sparkSession.sparkContext.broadcast((_index(texts, window, gram), names))
        return with_text_columns(df, text_column, added, lambda own: _matches(own, shared.value[0], gram, shared.value[1]))

    blocks = _blocks(benchmark, item_column, item_text_column, block_bytes)
    first = next(blocks)
    second = next(blocks, None)
    if second is None:
        return searched(documents, *first)
    # several passes: rows get a number, and what the passes found is put together by it
    work = WorkTables(documents.sparkSession, "benchmark-passages")
    numbered = work.keep(documents.withColumn("__row", F.monotonically_increasing_id()), "documents", result=True)
    texts = numbered.select("__row", text_column)
    parts = None
    for block in (b for group in ([first, second], blocks) for b in group):
        found = work.keep(searched(texts, *block).filter(F.size("passages") > 0).select("__row", "items", "passages"),
                          f"found-{0 if parts is None else len(parts)}", result=True)
        parts = [*(parts or []), found]
    union = parts[0]
    for part in parts[1:]:
        union = union.union(part)

    def joined(spans, span):
        last = F.element_at(spans, -1)
        apart = (F.size(spans) == 0) | (F.get(spans, F.size(spans) - 1)["end"] < span["start"])
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(apart, F.concat(spans, F.array(span))).otherwise(
            F.concat(F.slice(spans, F.lit(1), F.greatest(F.size(spans) - 1, F.lit(0))), F.array(grown)))

    none = F.array().cast("array<struct<start: int, end: int>>")
    merged = union.groupBy("__row").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.aggregate(F.array_sort(F.flatten(F.collect_list("passages"))), none, joined).alias("passages"))
    counted = with_text_columns(numbered, text_column, "n_words long", lambda own: [np.diff(words_of(own, LETTERS).first)])
    return (counted.drop("items", "passages").join(merged, "__row", "left").drop("__row")
            .withColumns({"items": F.coalesce("items", F.array().cast("array<string>")), "passages": F.coalesce("passages", none)}))
