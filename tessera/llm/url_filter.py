"""Allow or block pages by their address: explicit rules first, then the words in host and path.

Names like ``cheap-pills`` or ``cheappills`` are split into words by the most likely
division under a unigram model (Viterbi), and a multinomial naive Bayes model over the
words of host and path decides. The unigram model counts the words of page texts, not the
addresses that are to be split: a joined name stays joined however many pages a site has.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import WorkTables


class UrlRule(NamedTuple):
    """Covers ``host`` and all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "com", "/"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"), UrlRule("block", "net", "/fr/"),
)

#: Names of sites to start from, with spaces between their words; the pages teach the rest.
UNWANTED = (
    "casino win", "free bets", "cheap pills", "ads track", "online casino", "poker bonus", "slots jackpot", "adult cams", "sex chat", "porn tube",
    "xxx videos", "hot singles", "buy viagra", "pills shop", "payday loans", "fast cash", "free money", "crypto giveaway", "click track", "ad server",
    "pop ads", "banner ads", "track pixel", "warez download", "crack keygen", "serial keys", "torrent movies", "replica watches", "weight loss pills",
    "sports betting", "lucky win", "bet now", "spam farm", "link farm", "adult x",
)
ORDINARY = (
    "daily news", "city library", "science journal", "open source", "weather report", "cooking recipes", "travel guide", "local history", "music school",
    "art museum", "book review", "health care", "public radio", "garden club", "computer science", "state university", "football club", "film festival",
    "photo blog", "tech forum", "web docs", "code search", "river valley", "mountain hiking", "family doctor", "green energy", "world map", "house design",
    "language course", "math lessons", "train times", "bank holiday",
)

#: Parts of a host or path that say nothing about its content.
_PLAIN = "www m blog com net org html htm php index".split()
#: Letters of a word inside a joined name; shorter ones are found in too many names by chance.
_SHORTEST, _LONGEST = 3, 24
_SEED_PAGES = 500


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://`` (A-Z lower-cased) and the path up to ``?`` or ``#``; empty if there is none."""
    part = lambda i: F.coalesce(F.regexp_extract(url.cast("string"), r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _tokens(*texts: str) -> Column:
    return F.array_remove(F.array_except(F.split(F.lower(F.concat_ws(" ", *texts)), r"[^\p{L}]+"), F.array(*map(F.lit, _PLAIN))), "")


def divide(name: str, known: list[tuple[int, int, int]], total: int) -> list[str]:
    """The most likely words of a name; ``known`` has (start, length, count) of the words in it, unknown stretches cost by length."""
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, length, count in known:
        ending.setdefault(start + length, []).append((start, math.log(total / count)))
    unknown = math.log(total)
    # cheapest division up to each place, and cheapest one that an unknown stretch can go on from
    best, stretch = [(0.0, 0)], (0.0, 0)
    for end in range(1, len(name) + 1):
        options = [(best[start][0] + cost, start) for start, cost in ending.get(end, ())]
        options.append((stretch[0] + unknown + 4.0 * end, stretch[1]))
        best.append(min(options))
        stretch = min(stretch, (best[end][0] - 4.0 * end, end))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def word_counts(pages: DataFrame, text_column: str | None) -> DataFrame:
    """(piece, count): on how many pages a word stands, besides the seeds. Pages of a host that is named so are no evidence."""
    spark = pages.sparkSession
    seeds = spark.createDataFrame([(w, _SEED_PAGES) for w in sorted({w for name in UNWANTED + ORDINARY for w in name.split()})], "piece string, count long")
    if text_column is None:
        return seeds
    plain = F.lower(F.regexp_replace(F.col(text_column).cast("string"), r"<[^>]*+>", " "))
    words = pages.select("host", F.explode(F.array_distinct(F.split(plain, r"[^\p{L}]+"))).alias("piece"))
    words = words.filter(F.length("piece").between(_SHORTEST, _LONGEST) & ~F.col("host").contains(F.col("piece")))
    return words.groupBy("piece").agg(F.count("*").alias("count")).unionByName(seeds).groupBy("piece").agg(F.sum("count").alias("count"))


def divided_tokens(tokens: DataFrame, counts: DataFrame) -> DataFrame:
    """(token, word) for the words of every distinct token; each piece of a token is looked up in the whole count table."""
    total = (counts.agg(F.sum("count")).first()[0] or 0) + 1
    starts = tokens.select("token", F.explode(F.sequence(F.lit(0), F.length("token") - 1)).alias("start"))
    sized = starts.withColumn("length", F.explode(F.sequence(F.lit(1), F.least(F.lit(_LONGEST), F.length("token") - F.col("start"))))).filter(F.col("length") >= _SHORTEST)
    pieces = sized.withColumn("piece", F.expr("substring(token, start + 1, length)"))
    known = pieces.join(counts, "piece").groupBy("token").agg(F.collect_list(F.struct("start", "length", "count")).alias("known"))

    def run(batches):
        for batch in batches:
            words = [divide(t, [(k["start"], k["length"], k["count"]) for k in known or ()], total) for t, known in zip(*[c.to_pylist() for c in batch.columns])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.string()))], names=["token", "words"])

    divided = tokens.join(known, "token", "left").select("token", "known").mapInArrow(run, "token string, words array<string>")
    return divided.select("token", F.explode("words").alias("word"))


def _odds(words: DataFrame, smoothing: float) -> DataFrame:
    """(word, odds) from (word, bad, good), the hosts of either kind that use it."""
    sums = words.agg(F.sum("bad"), F.sum("good"), F.count("*")).first()
    share = lambda kind, total: F.log((F.col(kind) + smoothing) / (total + smoothing * sums[2]))
    return words.select("word", (share("bad", sums[0]) - share("good", sums[1])).alias("odds"))


def fit_url_model(pages: DataFrame, url_column: str = "url", text_column: str | None = None, rounds: int = 2, smoothing: float = 4.0) -> DataFrame:
    """The model: (token, odds), the log odds of an unwanted page for every host or path token.

    It starts from the site names above and learns from all hosts: in each round every host counts
    as unwanted to the degree that its words say so. A host counts once, whatever its number of
    pages. ``text_column`` holds the pages' HTML, for the word counts; without it only the
    words of the site names are known. ``smoothing`` is how many hosts a word needs to matter.
    """
    spark = pages.sparkSession
    bad, good = (Counter(w for name in names for w in name.split()) for names in (UNWANTED, ORDINARY))
    # a seed word counts as much as several hosts, so that learning can't turn it round
    seeds = spark.createDataFrame([(w, 10.0 * bad[w], 10.0 * good[w]) for w in sorted(bad | good)], "word string, bad double, good double")
    host, path = host_and_path(F.col(url_column))
    with WorkTables(spark, "url-model") as work:
        texts = [F.col(text_column).alias("text")] if text_column else []
        counts = work.keep(word_counts(pages.select(host.alias("host"), *texts), "text" if texts else None), "counts")
        named = work.keep(pages.select(host.alias("host"), path.alias("path")).distinct().select("host", F.explode(_tokens("host", "path")).alias("token")).distinct(), "tokens")
        words = work.keep(divided_tokens(named.select("token").distinct(), counts), "words")
        used = work.keep(named.join(words, "token").select("host", "word").distinct(), "used")
        odds = work.keep(_odds(seeds, smoothing), "odds-0")
        for i in range(1, rounds + 1):
            scores = used.join(odds, "word").groupBy("host").agg(F.sum("odds").alias("score"))
            # hosts without a telling word teach nothing
            sure = scores.select("host", (1 / (1 + F.exp(-F.col("score")))).alias("p")).filter("abs(p - 0.5) > 0.3")
            learnt = used.join(sure, "host").groupBy("word").agg(F.sum("p").alias("bad"), F.sum(1 - F.col("p")).alias("good"))
            odds = work.keep(_odds(learnt.unionByName(seeds).groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")), smoothing), f"odds-{i}")
        return work.keep(words.join(odds, "word").groupBy("token").agg(F.sum("odds").alias("odds")), "model", result=True)


def filter_urls(pages: DataFrame, model: DataFrame, rules: Sequence[UrlRule] = RULES, url_column: str = "url", threshold: float = 0.5) -> DataFrame:
    """``pages`` with host, path, ``rule``, ``unwanted`` (log odds by the words) and ``verdict``.

    The host stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; the path follows, up to ``?`` or ``#``. The longest rule that fits decides;
    without one, pages with log odds above ``threshold`` are blocked.

    A null address, or one without ``://``, has an empty host and path, so no rule fits and no
    word speaks against it: allowed. Every distinct address is scored once, so repeated rows get
    equal verdicts; an address of any length is read whole. Columns named like the added
    ones are replaced.
    """
    host, path = host_and_path(F.col(url_column))
    rows = pages.withColumns({"host": host, "path": path}).drop("unwanted")
    addresses = rows.select("host", "path").distinct().withColumn("token", F.explode(_tokens("host", "path")))
    scores = addresses.join(model, "token").groupBy("host", "path").agg(F.sum("odds").alias("unwanted"))
    rows = rows.join(scores, ["host", "path"], "left").withColumn("unwanted", F.coalesce("unwanted", F.lit(0.0)))
    fits = [(r, (F.concat(F.lit("."), "host").endswith(f".{r.host}")) & F.col("path").startswith(r.path))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    first = lambda value: F.coalesce(*[F.when(ok, F.lit(value(r))) for r, ok in fits], F.lit(None).cast("string"))
    return rows.withColumns({"rule": first(lambda r: r.host + r.path),
                             "verdict": F.coalesce(first(lambda r: r.verdict), F.when(F.col("unwanted") > threshold, "block").otherwise("allow"))})
