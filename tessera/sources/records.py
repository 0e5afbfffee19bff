"""Delimited text files whose quoted fields may hold separators, quotes and line breaks, read by many tasks.

A line break ends a record only outside quotes, so a task that starts in the middle of a
file must know whether it starts inside a quoted field. One pass counts the quotes of
every split; added up along the file, they give that answer. A second pass parses the
records that lie within a split. The few that cross from one split into another are put
together from their lines.

Quotes inside a quoted field are doubled, as usual in such files. Text comes back exactly
as it was written; an empty field gives null, and blank lines are skipped.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_OUT = "file long, file_name string, fields array<string>"
_ROWS = 4096


def _lines(spark: SparkSession, paths) -> DataFrame:
    """Lines with their file, split and order.

    Every pass must cut the files alike, but Spark cuts small inputs by the cores it has at
    that time. So the scan belongs to a session of its own, where the size of a split is fixed.
    """
    session = spark.newSession()
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        session.conf.set(name, spark.conf.get(name))
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session.read.option("lineSep", "\n").text(paths).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("pos"), F.col("value").alias("line"))


def _parse(lines: Iterator[str], sep: str) -> Iterator[list[str]]:
    """Records of consecutive lines, without a last one that is still open."""
    csv.field_size_limit((1 << 31) - 1)
    quotes = 0

    def counted():
        nonlocal quotes
        for line in lines:
            quotes += line.count('"')
            yield line + "\n"

    held = None
    for record in csv.reader(counted(), delimiter=sep):
        if held:
            yield held
        held = record
    if held and quotes % 2 == 0:
        yield held


def _batch(rows: list[tuple[int, str, list[str]]]) -> pa.RecordBatch:
    files, names, fields = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(files, pa.int64()), pa.array(names, pa.string()),
                                       pa.array([[v or None for v in f] for f in fields], pa.list_(pa.string()))], names=["file", "file_name", "fields"])


def _preamble(lines: DataFrame, skip: int) -> dict[tuple[int, int], int]:
    """How many lines to leave out, by (file, split), so that each file loses its first ``skip``."""
    if not skip:
        return {}
    along = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    sizes = lines.groupBy("file", "split").agg(F.count("*").alias("n"))
    left = F.lit(skip) - F.coalesce(F.sum("n").over(along), F.lit(0))
    return {(r["file"], r["split"]): r["n_out"] for r in sizes.withColumn("n_out", F.least(left, "n")).filter("n_out > 0").collect()}


def read_records(spark: SparkSession, paths, sep: str = ",", skip_lines: int = 0) -> DataFrame:
    """Every record of the files: ``file`` (a number for its path), ``file_name`` and ``fields``.

    ``skip_lines`` leaves out the first lines of every file, whatever they hold. The driver
    gets one number for each split that starts inside a quoted field or in a preamble. The
    files must stay as they are while the result is in use.
    """
    lines = _lines(spark, paths)
    skipped = _preamble(lines, skip_lines)
    if skipped:
        small = lines.sparkSession.createDataFrame([(f, s, n) for (f, s), n in skipped.items()], "file long, split long, n_out long")
        lows = lines.groupBy("file", "split").agg(F.min("pos").alias("low"))
        kept = lines.join(lows.join(small, ["file", "split"]), ["file", "split"], "left").filter("low is null or pos >= low + n_out").drop("low", "n_out")
    else:
        kept = lines

    odd = F.regexp_count("line", F.lit('"')) % 2 == 1
    along = Window.partitionBy("file").orderBy("split")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    splits = kept.groupBy("file", "split").agg(F.count_if(odd).alias("turns"), F.min(F.when(odd, F.col("pos"))).alias("first_turn"), F.max(F.when(odd, F.col("pos"))).alias("last_turn"))
    splits = splits.withColumn("inside", F.coalesce(F.sum("turns").over(before), F.lit(0)) % 2 == 1).withColumn("left_open", F.sum("turns").over(along) % 2 == 1)
    # a record that crosses splits is named after the split in which it starts
    splits = splits.withColumn("record", F.last(F.when(F.col("left_open") & (F.col("turns") > 0), F.col("split")), ignorenulls=True).over(before))
    open_splits = splits.filter("inside or left_open").select("file", "split", "inside", "left_open", "first_turn", "last_turn", "record").collect()
    inside = {(r["file"], r["split"]) for r in open_splits if r["inside"]}

    def whole(batches):
        rows = []
        cells = (zip(*[c.to_pylist() for c in b.columns]) for b in batches)
        for (file, name, split), group in groupby(chain.from_iterable(cells), key=lambda r: r[:3]):
            texts = (line for *_, line in group)
            for _ in range(skipped.get((file, split), 0)):
                next(texts)
            if (file, split) in inside:
                next((t for t in texts if t.count('"') % 2), None)
            for record in _parse(texts, sep):
                rows.append((file, name, record))
                if len(rows) == _ROWS:
                    yield _batch(rows)
                    rows = []
        if rows:
            yield _batch(rows)

    found = lines.select("file", "file_name", "split", "line").mapInArrow(whole, _OUT)
    if open_splits:
        places = lines.sparkSession.createDataFrame(open_splits, "file long, split long, inside boolean, left_open boolean, first_turn long, last_turn long, record long")
        head = F.col("inside") & (F.col("first_turn").isNull() | (F.col("pos") <= F.col("first_turn")))
        tail = F.col("left_open") & (F.col("pos") >= F.col("last_turn"))
        loose = kept.join(places, ["file", "split"]).withColumn("record", F.when(head, F.col("record")).when(tail, F.col("split"))).filter("record is not null")
        crossing = loose.groupBy("file", "file_name", "record").agg(F.array_sort(F.collect_list(F.struct("split", "pos", "line"))).alias("parts"))

        def joined(batches):
            for batch in batches:
                rows = [(file, name, r) for file, name, text in zip(*[c.to_pylist() for c in batch.columns]) for r in _parse(iter(text.split("\n")), sep)]
                if rows:
                    yield _batch(rows)

        found = found.union(crossing.select("file", "file_name", F.array_join("parts.line", "\n").alias("text")).mapInArrow(joined, _OUT))
    return spark.createDataFrame([], _OUT).union(found)  # the result belongs to the caller's session


def header_names(spark: SparkSession, paths, sep: str = ",") -> DataFrame:
    """(file, names) by each file's first line; the names hold no separators or line breaks."""
    first = _lines(spark, paths).filter("split = 0").groupBy("file").agg(F.min_by("line", "pos").alias("line"))
    names = F.transform(F.split("line", rf"\Q{sep}\E"), lambda n: F.regexp_replace(n, r'^"|"?\r?$', ""))
    return spark.createDataFrame([], "file long, names array<string>").union(first.select("file", names))
