"""The package's operators applied to whole tables; each function takes (spark, data_dir)."""

from __future__ import annotations

import os
import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.chat_examples import chat_examples, read_examples
from tessera.llm.decontamination import benchmark_passages
from tessera.llm.mixing import mix_sources
from tessera.llm.manifest import document_leaf, fold_proof, merkle_manifest, proof_digest
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.periodic_runs import collapse_runs
from tessera.llm.personal_data import find_personal_data
from tessera.llm.quality_rules import apply_quality_rules
from tessera.llm.quality_votes import fit_quality, score_quality
from tessera.llm.token_files import read_token_files, write_token_files
from tessera.llm.toxicity import fit_toxicity, score_toxicity
from tessera.llm.url_filter import filter_urls, fit_url_model
from tessera.llm.warc_bundles import read_bundles, write_bundles
from tessera.session import work_dir
from tessera.sources.tables import read_table


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words stand in benchmark passages of 10 words, and a digest of the items found."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_passages(documents, read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def _labelled(spark: SparkSession, data_dir: str, folds: int, held_out: int) -> tuple[DataFrame, DataFrame]:
    """All documents with ``held_out``, and those that labels may be learnt from."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == held_out
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", fold.alias("held_out"))
    return documents, documents.filter("not held_out").withColumn("text_hash", F.xxhash64("text")).join(read_table(spark, data_dir, "labels"), "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score per document, learnt from four fifths of the labels."""
    documents, labelled = _labelled(spark, data_dir, 5, 0)
    scored = score_quality(documents, fit_quality(labelled, hash_column="text_hash"))
    return scored.select("doc_id", "held_out", F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC bundles under the checkpoint area and lists the records read back."""
    index = write_bundles(read_table(spark, data_dir, "pages"), work_dir(spark, "warc"))
    return read_bundles(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures behind the quality rules, and the verdict, per document."""
    judged = apply_quality_rules(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the trained replies, read back from the formatted examples."""
    back = read_examples(chat_examples(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    replies = F.array_join("replies", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length(replies).cast("long").alias("loss_chars"), F.sha2(replies, 256).alias("loss_sha256"), "formatted_chars")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score per document, learnt from two thirds of the labels."""
    documents, labelled = _labelled(spark, data_dir, 3, 1)
    scored = score_toxicity(documents, fit_toxicity(labelled, hash_column="text_hash"))
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies by the similarity of two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"), shingle_words=2)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block per page, by its address."""
    pages = read_table(spark, data_dir, "pages")
    model = fit_url_model(pages, text_column="html")
    return filter_urls(pages.select("page_id", "url"), model).select("page_id", "host", "path", "rule", "verdict")


def tokenized(documents: DataFrame, order: Sequence[Column] | None = None) -> DataFrame:
    """Writes token files of ``documents`` under the checkpoint area; (doc_id, start, n_tokens, ids_crc32) read back."""
    spark = documents.sparkSession
    written = write_token_files(documents, work_dir(spark, "tokens"), tokenizer_path(), order=order).persist()
    return read_token_files(spark, written, "doc_id long, n_tokens long, ids_crc32 long",
                            lambda id_, ids: (id_, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens stand in the token files, with a checksum."""
    return tokenized(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights 5, 2, 1 takes."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts of the plain forms by kind, and where every span stands."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("personal_data", lambda s: s["plain"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed(plain), 256).alias("base_sha256"), listed("personal_data").alias("spans"))


def checked_manifest(documents: DataFrame, received: dict[str, Column]) -> DataFrame:
    """A manifest of ``documents`` by language, and whether each document still fits it after ``received`` replaces columns."""
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    arrived = document_leaf(*[received.get(c, F.col(c)) for c in fields])
    manifest = merkle_manifest(documents.select("doc_id", "lang", document_leaf(*map(F.col, fields)).alias("leaf"), arrived.alias("arrived")), "lang", "doc_id")
    folded = manifest.withColumn("folded_root", fold_proof(F.col("arrived"), F.col("proof")))
    return folded.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document, its periodic runs: how many, the one with most repeats, and digests of all runs and of the text without them."""
    found = collapse_runs(documents.select("doc_id", "text"))
    longer = lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best)
    best = found.withColumn("best", F.aggregate("runs", F.get("runs", F.lit(0)), longer))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return best.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                       F.expr("1000 * best.length div best.period").alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"),
                       F.sha2("collapsed", 256).alias("collapsed_sha256"))
