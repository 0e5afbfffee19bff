"""Token ids in binary files: frequency-ranked, byte-aligned, with separate control bytes.

A file holds consecutive documents of an order, such as that of their ids. Its tokens are replaced by their rank in
the file's own frequency order, so common tokens take one byte. Ranks are stored with
1 to 4 bytes each; the lengths stand in control bytes of their own, four to a byte, so
a reader finds every number by table lookup and running sums, without a loop.

Layout, little-endian: ``MAGIC``, the counts of distinct ids, documents and tokens
(uint64 each), the ids by rank (uint32), the documents' ids (int64) and token counts
(uint64), the control bytes, the data bytes.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.byte_words import text_blocks

MAGIC = b"TOKIDS01"

#: Bytes of the four numbers that each control byte stands for.
_LENGTHS = np.array([[1 + (c >> shift & 3) for shift in (0, 2, 4, 6)] for c in range(256)], dtype=np.uint8)


def encode_numbers(values: np.ndarray) -> tuple[bytes, bytes]:
    """uint32 ``values`` as control bytes and data bytes."""
    values = values.astype("<u4")
    codes = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(codes) // 4) * 4, dtype=np.uint8)
    padded[: len(codes)] = codes
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= codes[:, None]
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_numbers(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers of ``encode_numbers``."""
    lengths = _LENGTHS[control].reshape(-1)[:n].astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    out = np.zeros(n, dtype=np.uint32)
    for k in range(4):
        at = lengths > k
        out[at] |= data[starts[at] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def write_shard(ids: list[int], counts: list[int], tokens: np.ndarray) -> bytes:
    """One file's bytes."""
    seen = np.bincount(tokens) if len(tokens) else np.zeros(0, dtype=np.int64)
    order = np.argsort(-seen, kind="stable")[: np.count_nonzero(seen)]
    rank = np.zeros(len(seen), dtype=np.uint32)
    rank[order] = np.arange(len(order))
    control, data = encode_numbers(rank[tokens])
    return b"".join([MAGIC, np.array([len(order), len(ids), len(tokens)], "<u8").tobytes(), order.astype("<u4").tobytes(),
                     np.array(ids, "<i8").tobytes(), np.array(counts, "<u8").tobytes(), control, data])


def read_shard(blob: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """(document id, token ids) of each document in a file."""
    if blob[:8] != MAGIC:
        raise ValueError("not a token file")
    kinds, documents, n = np.frombuffer(blob, "<u8", 3, 8).tolist()
    at = 32
    table = np.frombuffer(blob, "<u4", kinds, at)
    ids = np.frombuffer(blob, "<i8", documents, at := at + 4 * kinds)
    counts = np.frombuffer(blob, "<u8", documents, at := at + 8 * documents)
    control = np.frombuffer(blob, np.uint8, -(-n // 4), at := at + 8 * documents)
    data = np.frombuffer(blob, np.uint8, -1, at + len(control)) if n else np.zeros(0, np.uint8)
    ends, byte_at, done = np.cumsum(counts.astype(np.int64)), 0, 0
    # decoded in runs of whole control bytes, so memory follows the run, not the file
    held, first = [np.zeros(0, np.uint32)], 0
    for document, end in zip(ids.tolist(), ends.tolist()):
        while done < end:
            run = control[done // 4 : done // 4 + (1 << 18)]
            size = min(4 * len(run), n - done)
            width = int(_LENGTHS[run].reshape(-1)[:size].sum())
            held.append(table[decode_numbers(run, data[byte_at : byte_at + width], size)])
            done, byte_at = done + size, byte_at + width
        if len(held) > 1:
            held = [np.concatenate(held)]
        yield document, held[0][: end - first]
        held, first = [held[0][end - first :]], end


@lru_cache(maxsize=1)
def _encoder(path: str, most_words: int = 1_000_000) -> Callable[[list[str]], list[np.ndarray]]:
    """Encodes texts with the tokenizer at ``path``, remembering what up to ``most_words`` words became.

    Byte-pair tokenizers of this kind never join across a single space between two
    other characters, so a text can be encoded word by word; texts with other runs of
    white space are encoded whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    known: dict[str, bytes] = {}  # by word, the ids that it has after a space
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    after_space = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # ids that start with a space, written as U+0120
    after_space[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def ids_of(texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids_of_words(words: list[str]) -> list[bytes]:
        """Encodes the words as one text, which is cut where ids start with a space."""
        ids = ids_of(["".join(" " + w for w in words)])[0]
        starts = np.flatnonzero(after_space[np.frombuffer(ids, "<u4")]) * 4
        if len(starts) != len(words):
            return ids_of([" " + w for w in words])
        bounds = [*starts.tolist(), len(ids)]
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def encode(texts: list[str]) -> list[np.ndarray]:
        parts = [text.split(" ") for text in texts]
        if len(known) > most_words:
            known.clear()
        new = set().union(*parts).difference(known)
        # white space beside a space: such a text can't be cut at its spaces
        odd = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
        if odd:
            parts = [own if odd.isdisjoint(own) else [text] for text, own in zip(texts, parts)]
        new = list(new - odd)
        known.update(zip(new, ids_of_words(new)))
        heads = ids_of([own[0] for own in parts])
        return [np.frombuffer(b"".join([head, *map(known.__getitem__, own[1:])]), "<u4") for head, own in zip(heads, parts)]

    return encode


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text",
                      order: Sequence[Column] | None = None, files: int | None = None, file_tokens: int = 1 << 25) -> DataFrame:
    """Writes all documents' token ids under ``folder``; returns (path, task, part, n_documents, n_tokens) per file.

    Documents are ordered within and across files by the columns ``order``, by default by id;
    each ends with ``end_id``. ``folder`` must be one that all executors share. A task closes a
    file at about ``file_tokens`` and starts another, so memory doesn't grow with the
    table. A file appears under its name only when complete, so a task that is run again
    leaves no half file behind.

    Null and empty texts give only ``end_id``. Rows without an id come first, under the
    smallest 64-bit number. Rows that repeat an id stand side by side, by a hash of their
    text. An empty table writes no file; other columns are ignored.
    """
    rows = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("id"), F.col(text_column).cast("string").alias("text"),
                            *[c.alias(f"by{i}") for i, c in enumerate(order or ())])
    by = [f"by{i}" for i in range(len(order))] if order else ["id", "by"]
    rows = rows if order else rows.withColumn("by", F.xxhash64("text"))
    rows = (rows.repartitionByRange(files, *by) if files else rows.repartitionByRange(*by)).sortWithinPartitions(*by)

    def run(batches):
        encode, end = _encoder(tokenizer_file), np.array([end_id], np.uint32 if end_id > 65535 else np.uint16)
        task, part, ids, counts, parts = TaskContext.get().partitionId(), 0, [], [], []

        def closed() -> pa.RecordBatch:
            store, base = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
            store.create_dir(base, recursive=True)
            name = f"{task:06d}-{part:04d}-{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(f"{base}/{name}.part") as out:
                out.write(write_shard(ids, counts, np.concatenate(parts)))
            store.move(f"{base}/{name}.part", f"{base}/{name}")
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "task": [task], "part": [part], "n_documents": [len(ids)], "n_tokens": [sum(counts)]})

        held = 0
        for batch in batches:
            for row, texts in text_blocks(batch.column(1), min(4 << 20, 4 * file_tokens)):
                ids += batch.column(0).slice(row, len(texts)).to_pylist()
                for own in encode([t.decode() for t in texts]):
                    counts.append(len(own) + 1)
                    parts += [own.astype(np.uint16) if own.size == 0 or own.max() < 65536 else own, end]
                    held += len(own) + 1
                if held >= file_tokens:
                    yield closed()
                    part, ids, counts, parts, held = part + 1, [], [], [], 0
        if ids:
            yield closed()

    return rows.select("id", "text").mapInArrow(run, "path string, task long, part long, n_documents long, n_tokens long")


def read_token_files(spark: SparkSession, written: DataFrame, schema: str, compute: Callable[[int, np.ndarray], tuple]) -> DataFrame:
    """Reads the files that ``written`` lists: ``start`` (tokens before the document) and ``compute(id, tokens)``.

    ``schema`` names and types what ``compute`` returns. Only the list of files, one row
    each, is put in order on the driver.
    """
    files, before = [], 0
    for row in sorted(written.collect(), key=lambda r: (r["task"], r["part"])):
        files.append((row["path"], before))
        before += row["n_tokens"]
    listed = spark.createDataFrame(files, "path string, before long").repartition(max(1, len(files)), "path")

    def run(frames):
        for frame in frames:
            for path, start in zip(frame["path"], frame["before"]):
                store, own = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
                with store.open_input_stream(own) as f:
                    blob = f.read()
                rows = []
                for id_, tokens in read_shard(blob):
                    rows.append((start, *compute(id_, tokens)))
                    start += len(tokens)
                yield pd.DataFrame(rows, columns=names)

    names = [f.name for f in T.StructType.fromDDL(f"start long, {schema}")]
    return listed.mapInPandas(run, f"start long, {schema}")
