"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Every document is posted under coordinate-value pairs of its signature. Two
documents whose shingle sets have the wanted similarity agree in most
coordinates, so a pair is a candidate when it collides in at least
``least_matches`` of them. Three things keep the postings short:

- *copies*: documents with equal shingle sets are joined as one class;
- *prefixes*: a pair with ``t`` of ``m`` common values shares one among the
  ``m - t + 1`` rarest values of both, so only those are posted, and values
  that occur once are not posted at all;
- *skips*: members of a posting list are first held against its most typical one, whose
  values are the most frequent. Once these links have merged a list into one
  component, it is skipped. In the other lists only members outside the list's
  largest component are held against the rest, so a group of n near copies costs
  about n comparisons, not n * n.

Those outside are packed into blocks, and the rest of their lists meets whole blocks:
first by short marks of the signatures, then, as candidates, by the full shingle sets.
So no row stands for a pair, and there is no cap on partners.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.byte_words import SPACED, Words, mix, text_blocks, words_of
from tessera.operators.graph import connected_components
from tessera.session import WorkTables

#: Signature length and the collisions that make a candidate. A pair at similarity
#: 0.8 has fewer than 16 of 32 with a probability under 1 in 10,000.
COORDINATES = 32
LEAST_MATCHES = 16

#: Shingles of the documents that are compared with others together (8 bytes each).
BLOCK = 1 << 17

#: 64-bit words of the bitmap that tells which texts to read again: at most so many rows are
#: broadcast, at any size of the input. A full bitmap lets all texts through.
BITMAP_WORDS = 1 << 18

_MULTIPLIERS = mix(np.arange(1001, 1001 + 256, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole sequence as the only shingle; one
    without words has none.
    """
    hashes = words.hashes()
    for start, end in zip(words.first[:-1], words.first[1:]):
        own = hashes[start:end]
        width = min(size, len(own))
        if width == 0:
            yield own
            continue
        runs = np.full(len(own) - width + 1, width, dtype=np.uint64)
        for k in range(width):
            runs = mix(runs + own[k : len(own) - width + 1 + k])
        yield np.unique(runs)


def sketch(documents: DataFrame, id_column: str, text_column: str, shingle_words: int, coordinates: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature, marks) per document; the last three are null without words.

    The marks hold one byte per coordinate: equal values have equal marks, others rarely do.
    """
    multipliers = _MULTIPLIERS[:coordinates, None]

    def run(batches):
        for batch in batches:
            for row, texts in text_blocks(batch.column(1)):
                n, keys, signatures, marks = [], [], [], []
                for own in shingle_sets(words_of(texts, SPACED), shingle_words):
                    n.append(len(own))
                    keys.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                    # in pieces, so that a long text doesn't take its own size for every coordinate
                    values = np.min([(own[i : i + 4096] * multipliers).min(axis=1) for i in range(0, len(own), 4096)], axis=0) if len(own) else None
                    signatures.append(None if values is None else values.view(np.int64))
                    marks.append(None if values is None else np.resize(mix(values).astype(np.uint8), -(-coordinates // 8) * 8).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(n, pa.int64()), pa.array(keys, pa.binary()),
                     pa.array(signatures, pa.list_(pa.int64())), pa.array(marks, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_key", "signature", "marks"],
                )

    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, signature array<long>, marks array<long>")


def _named(documents: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Each document that ``ids`` (id) names, once, and a few others.

    A bitmap of hashed ids picks them where they are read, so other texts are not shuffled.
    """
    spot = F.pmod(F.xxhash64(F.col("id").cast("long")), F.lit(64 * BITMAP_WORDS))
    bit = "shiftleft(1L, cast(spot % 64 as int))"
    word = F.shiftright("spot", 6).alias("word")
    bitmap = ids.select(spot.alias("spot")).groupBy(word).agg(F.expr(f"bit_or({bit})").alias("bits"))
    spotted = documents.withColumn("id", F.col(id_column)).withColumn("spot", spot).withColumn("word", word)
    return (spotted.join(F.broadcast(bitmap), "word").filter(F.expr(f"bits & {bit} != 0"))
            .select(documents.columns).dropDuplicates([id_column]))


def _shingles_of(documents: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """(id, values) with the full sets."""

    def run(batches):
        for batch in batches:
            for row, texts in text_blocks(batch.column(1)):
                sets = [s.view(np.int64) for s in shingle_sets(words_of(texts, SPACED), shingle_words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(sets, pa.list_(pa.int64()))], names=["id", "values"])

    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, "id long, values array<long>")


def _postings(classes: DataFrame, work: WorkTables, least_matches: int, coordinates: int) -> DataFrame:
    """(key, id, typical): each class under the rarest of its coordinate-value pairs; ``typical`` grows with their frequency."""
    pairs = classes.select("id", F.posexplode("signature").alias("at", "value")).select(
        "id", F.xxhash64("at", "value").alias("key"))
    shared = work.keep(pairs.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "shared-values")
    held = pairs.join(shared, "key").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("n", "key"))).alias("held"), F.sum("n").alias("typical"))
    # values that occur once come first in the order by frequency and take up the start of the prefix
    length = F.lit(coordinates - least_matches + 1) - (F.lit(coordinates) - F.size("held"))
    prefixes = held.filter(length > 0).select("id", "typical", F.slice("held", F.lit(1), length).alias("prefix"))
    return work.keep(prefixes.select("id", "typical", F.explode("prefix.key").alias("key")), "postings")


def _cut(total: str, most: int) -> Column:
    """Number of pieces of about ``most`` values."""
    return F.ceil(F.col(total) / most)


class _Marks:
    """Component, set size and marks of some documents, to find whether another may be similar."""

    def __init__(self, ids: list[int], values: list[np.ndarray], percent: int, least_matches: int, coordinates: int):
        self.ids, self.percent, self.least, self.coordinates = np.array(ids), percent, least_matches, coordinates
        self.components, self.sizes = np.array([v[:2] for v in values]).T
        self.marks = np.array([v[2:].view(np.uint8)[:coordinates] for v in values])

    def links(self, own: np.ndarray) -> np.ndarray:
        """One id of another component that may be similar, if there is any."""
        # sets can't be similar when one is too small for it, whatever they share
        close = 100 * np.minimum(self.sizes, own[1]) >= self.percent * np.maximum(self.sizes, own[1])
        open_ = np.flatnonzero(close & (self.components != own[0]))
        matches = (self.marks[open_] == own[2:].view(np.uint8)[: self.coordinates]).sum(axis=1)
        return self.ids[open_[matches >= self.least][:1]]


class _Shingles:
    """The shingle sets of some documents, held against one other set at a time."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], percent: int):
        self.ids, self.percent = np.array(ids), percent
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.shingles, self.at = np.unique(np.concatenate(sets), return_inverse=True)
        self.joined = np.arange(len(ids))  # equal numbers: already connected by links given out

    def links(self, own: np.ndarray) -> np.ndarray:
        """Ids to link a set with: one of each connected group that holds a similar document."""
        at = np.minimum(np.searchsorted(self.shingles, own), len(self.shingles) - 1)
        found = np.zeros(len(self.shingles), dtype=np.int64)
        found[at[self.shingles[at] == own]] = 1
        both = np.add.reduceat(found[self.at], self.starts)
        near = np.flatnonzero(100 * both >= self.percent * (self.sizes + len(own) - both))
        groups, first = np.unique(self.joined[near], return_index=True)
        if len(groups) > 1:
            self.joined[np.isin(self.joined, groups)] = groups[0]
        return self.ids[near[first]]


def _rows(blocks: DataFrame, others: DataFrame, work: WorkTables, slot: str) -> DataFrame:
    """(id, block, part, other): ``blocks`` (block, id) and the ``others`` (block, id, n) to hold against them.

    A block with many others, by their number of values ``n``, is repeated in several parts.
    """
    parts = work.keep(others.groupBy("block").agg(F.sum("n").alias("n")).select("block", _cut("n", 8 * BLOCK).alias("parts")), f"{slot}-parts")
    held = blocks.join(parts, "block").select(
        "id", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(False).alias("other"))
    tried = others.join(parts, "block").select("id", "block", F.pmod(F.xxhash64("id"), "parts").alias("part"), F.lit(True).alias("other"))
    return work.keep(held.union(tried), f"{slot}-rows")


def _links(rows: DataFrame, values: DataFrame, kind: type, *settings: int) -> DataFrame:
    """(block, a, b): what ``kind`` finds in each block (a) for the others (b), by their ``values`` (id, values)."""

    def run(batches):
        key, ids, held, block = None, [], [], None
        for batch in batches:
            links = []
            keys = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for own_key, other, id_, own in zip(keys, batch.column(2).to_pylist(), batch.column(3).to_pylist(), batch.column(4)):
                if own_key != key:
                    key, ids, held, block = own_key, [], [], None
                own = own.values.to_numpy()
                if not other:
                    ids.append(id_)
                    held.append(own)
                    continue
                block = block or kind(ids, held, *settings)
                links += [(key[0], a, id_) for a in block.links(own).tolist() if a != id_]
            yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in range(3)], names=["block", "a", "b"])

    dealt = (rows.join(values, "id").select("block", "part", "other", "id", "values")
             .repartition("block", "part").sortWithinPartitions("block", "part", "other"))
    return dealt.mapInArrow(run, "block long, a long, b long")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                    similarity: float = 0.8, coordinates: int = COORDINATES, least_matches: int = LEAST_MATCHES) -> DataFrame:
    """Labels each document with its group of near copies: (doc_id, n_shingles, component_id, kept).

    Documents are linked when their sets of word shingles have at least the given
    Jaccard similarity (in whole percent); ``component_id`` is the smallest id that
    links reach, and ``kept`` marks the one document per group that has it.

    Words are runs without white space, A-Z lower-cased. Null and empty texts have
    no shingles and are linked with nothing. A row without an id is labelled with
    its copies' group but never stands for one; alone, it is kept with a null
    label. Rows that repeat an id must repeat its text; each gets the same label.
    An empty table gives an empty result; other columns are ignored.
    """
    percent = round(similarity * 100)
    with WorkTables(documents.sparkSession, "near-duplicates") as work:
        sketches = work.keep(sketch(documents, id_column, text_column, shingle_words, coordinates), "sketches")
        stands = sketches.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("id"))
        stands = work.keep(stands.filter("id is not null"), "classes")
        classes = work.keep(
            sketches.join(stands, (sketches["doc_id"] == stands["id"]), "left_semi").dropDuplicates(["doc_id"])
            .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "signature", "marks"), "signatures")
        sizes = classes.select("id", "n")
        posted = _postings(classes, work, least_matches, coordinates)

        def confirmed(blocks: DataFrame, others: DataFrame, components: DataFrame, slot: str) -> DataFrame:
            """Links (a, b) between the documents of each block (block, id) and the ``others`` (block, id) of other components.

            Of all links only those that connect something new are given.
            """
            marks = components.join(classes, "id").select("id", F.concat(F.array("component", "n"), "marks").alias("values"))
            rows = _rows(blocks, others.withColumn("n", F.lit(coordinates)), work, f"{slot}-marks")
            alike = work.keep(_links(rows, marks, _Marks, percent, least_matches, coordinates)
                              .select("block", F.col("b").alias("id")).join(sizes, "id"), f"{slot}-alike")
            rows = _rows(blocks, alike, work, slot)
            texts = _named(documents.select(id_column, text_column), rows, id_column)
            sets = work.keep(_shingles_of(texts, id_column, text_column, shingle_words), f"{slot}-sets")
            return work.keep(_links(rows, sets, _Shingles, percent).select("a", "b"), f"{slot}-links")

        heads = work.keep(posted.groupBy("key").agg(F.max_by("id", F.struct("typical", -F.col("id"))).alias("block"), F.count("*").alias("n"))
                          .filter("n > 1").select("key", "block"), "heads")
        to_heads = work.keep(posted.join(heads, "key").filter("id != block").select("block", "id").distinct(), "to-heads")
        links = confirmed(heads.select("block", F.col("block").alias("id")).distinct(), to_heads,
                          classes.select("id", F.col("id").alias("component")), "first")
        groups = work.keep(connected_components(classes, links), "groups")

        # lists that are one component by now are skipped; elsewhere the outsiders meet everyone else
        members = posted.join(groups, "id").select("key", "id", "component")
        parts = members.groupBy("key", "component").agg(F.count("*").alias("n"))
        mixed = work.keep(parts.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
                          .filter("parts > 1").select("key", "main"), "mixed")
        members = work.keep(members.join(mixed, "key"), "members")
        strays = members.filter("component != main").select("main", "id").distinct().join(sizes, "id")
        totals = work.keep(strays.groupBy("main").agg(F.sum("n").alias("total")), "totals")
        blocks = work.keep(strays.join(totals, "main").select(
            "main", "id", F.xxhash64("main", F.pmod(F.xxhash64("id"), _cut("total", BLOCK))).alias("block")), "blocks")
        met = work.keep(members.filter("component != main").join(blocks, ["main", "id"]).select("key", "block").distinct(), "met")
        everyone = work.keep(members.join(met, "key").select("block", "id").distinct(), "everyone")
        more = confirmed(blocks.select("block", "id"), everyone, groups, "second")
        if not more.isEmpty():
            groups = work.keep(connected_components(classes, links.union(more)), "all-groups")

        labels = stands.join(groups, "id").select("set_key", "component")
        labelled = sketches.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left")
        component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component"))
        return work.keep(labelled.select("doc_id", "n_shingles", component.alias("component_id"),
                                         F.col("doc_id").eqNullSafe(component).alias("kept")), "labels", result=True)
