"""Prepares the training corpus: each stage works on the documents that the one before it kept.

``STAGES`` lists (name, function); a function takes (spark, docs, sf_dir) and returns
a DataFrame. Between stages the documents are written as Parquet and read again.
The first stage numbers the rows (``__row_id``), as a ``doc_id`` can be null or repeated.

Every stage takes an empty table, texts of any length and null in any column: a document
without text is neither toxic, contaminated nor a copy, and has no words for the mix to take.
Of equal documents one stays. All columns pass through unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import benchmark_passages
from tessera.llm.mixing import mix_sources, take_mix
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.queries import tokenized
from tessera.llm.toxicity import fit_toxicity, score_toxicity
from tessera.session import WorkTables
from tessera.sources.tables import read_table


ROW = "__row_id"


def _renamed(docs: DataFrame) -> DataFrame:
    """Id, text, and all other columns under numbers, so that none can clash with what an operator adds."""
    return docs.select([F.col(f"`{c}`").alias(c if c in ("doc_id", "text") else f"__column_{i}") for i, c in enumerate(docs.columns)])


def _restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select([F.col(c if c in ("doc_id", "text") else f"__column_{i}").alias(c) for i, c in enumerate(columns)])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity under 0.7, by a model of the labelled ones, now with row numbers."""
    docs = docs.drop(ROW)
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(labels, "doc_id"), hash_column="text_hash")
    clean = score_toxicity(_renamed(docs), model).filter("toxicity < 0.7")
    return _restored(clean, docs.columns).withColumn(ROW, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, by five-word shingles."""
    dropped = near_duplicates(docs, id_column=ROW).filter("not kept").select(F.col("doc_id").alias(ROW))
    return docs.join(dropped, ROW, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage of 10 words.

    Items with fewer words are often common words or phrases, so they count only where
    they cover more than half of a document.
    """
    n_words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0))
    items = read_table(spark, sf_dir, "benchmark").withColumn("n_words", n_words)
    found = benchmark_passages(_renamed(docs), items.filter("n_words >= 10"), window=10)
    clean = found.filter(F.size("passages") == 0).drop("passages", "items", "n_words")
    short = items.filter("n_words between 1 and 9")
    if short.isEmpty():
        return _restored(clean, docs.columns)
    covered = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return _restored(benchmark_passages(clean, short, window=10).filter(2 * covered <= F.col("n_words")), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs, mix_sources(docs, id_column=ROW), id_column=ROW)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix, in its order, and where each document stands in them."""
    return tokenized(docs, order=[F.monotonically_increasing_id()])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; returns what the last one gives."""
    docs = read_table(spark, sf_dir, "documents")
    with WorkTables(spark, "corpus") as work:
        for i, (_, stage) in enumerate(STAGES):
            docs = work.keep(stage(spark, docs, sf_dir), f"stage-{i}", result=i == len(STAGES) - 1)
    return docs
