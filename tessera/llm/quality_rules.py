"""Quality rules for documents: a table of thresholds compiled into one projection.

Every measure is a Spark expression over the text, so the rules run inside the
scan's stage, without a shuffle and without user functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A document fails when the measure is outside ``least`` to ``most`` (None: no limit)."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Common short words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "was", "with", "as", "be", "by", "are", "this",
    "der", "die", "das", "und", "ist", "von", "mit", "den", "zu", "ein", "eine", "nicht", "auf", "im", "sich", "für",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "en", "est", "dans", "par", "pour", "sur",
    "el", "los", "las", "y", "se", "del", "con", "su", "al", "una", "lo", "es", "no",
)

#: Every document has to pass these, whatever the table of rules says.
BASE_RULES = (Rule("too_short", "n_words", least=50), Rule("repeats", "repeat_percent", most=50))

RULES = (
    Rule("too_long", "n_words", most=1_000_000),
    Rule("word_length", "mean_word_chars", least=2, most=20),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("shouting", "capital_share", most=0.3),
    Rule("no_stop_words", "stop_word_share", least=0.01),
    Rule("repeated_lines", "dup_line_share", most=0.6),
)


def _passes(rules: Sequence[Rule]) -> Column:
    out = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            out = out & (F.col(rule.measure) >= rule.least)
        if rule.most is not None:
            out = out & (F.col(rule.measure) <= rule.most)
    return out


def _failed(rules: Sequence[Rule]) -> Column:
    return F.filter(F.array(*[F.when(~_passes([r]), F.lit(r.name)) for r in rules]), lambda x: x.isNotNull())


def _measures(df: DataFrame, text_column: str, window: int) -> DataFrame:
    """Adds the measures; arrays used more than once are columns of their own, so they are built once."""
    plain, unmarked = F.col("__text"), F.col("__text")
    for space in "\t\n\x0b\x0c\r":
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    for symbol in "#*$%&|<>":
        unmarked = F.replace(unmarked, F.lit(symbol), F.lit(""))
    df = df.withColumn("__text", F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    df = df.withColumn("__words", F.array_remove(F.split(plain, " "), ""))
    df = df.withColumn("__lines", F.filter(F.split("__text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    df = df.withColumn("__hashes", F.transform("__words", lambda w: F.xxhash64(w)))
    df = df.withColumn("__hashes", F.when(F.size("__hashes") >= window, F.transform(
        F.sequence(F.lit(0), F.size("__hashes") - window), lambda i: F.xxhash64(*[F.get("__hashes", i + k) for k in range(window)]))))
    # runs in the order of their hashes, so that equal ones stand side by side; only where there are any
    df = df.withColumn("__runs", F.when(
        F.size(F.array_distinct("__hashes")) < F.size("__hashes"),
        F.sort_array(F.transform("__hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = F.filter("__runs", lambda x, i: F.get("__runs", i - 1)["h"].eqNullSafe(x["h"]) | F.get("__runs", i + 1)["h"].eqNullSafe(x["h"]))
    df = df.withColumn("__places", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    # each repeated run adds the words that the one before it has not covered
    covered = F.aggregate(
        F.transform("__places", lambda x, i: F.least(x - F.coalesce(F.get("__places", i - 1), F.lit(-window)), F.lit(window))),
        F.lit(0).cast("long"), lambda n, x: n + x)
    chars = lambda c: F.length(c).cast("long")
    df = df.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": chars(F.array_join("__words", "")),
        "n_symbols": chars("__text") - chars(unmarked),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0).cast("long")),
        "__capitals": chars("__text") - chars(F.regexp_replace("__text", r"\p{Lu}+", "")),
        "__stops": F.size(F.filter("__words", lambda w: F.lower(w).isin(*STOP_WORDS))),
        "__n_lines": F.size("__lines"),
    })
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return df.withColumns({
        "repeat_percent": 100 * share("n_repeat_words", "n_words"),
        "mean_word_chars": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "capital_share": share("__capitals", "word_chars"),
        "stop_word_share": share("__stops", "n_words"),
        "dup_line_share": share("n_dup_lines", "__n_lines"),
    })


def apply_quality_rules(documents: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text", window: int = 3) -> DataFrame:
    """``documents`` with the measures, ``base_failed``, the names of ``failed_rules``, and ``kept``.

    Words are runs without white space (space and U+0009 to U+000D). ``word_chars``
    counts characters in words, ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines``
    lines with a word that equal an earlier one, and ``n_repeat_words`` words inside
    runs of ``window`` words that occur twice or more, first occurrence included.

    Null and empty texts have no words: every measure is 0, so they are too short.
    Repeated rows each get their result; columns named like the added ones are
    replaced; an empty table gives an empty result.
    """
    kept = [c for c in documents.columns if not c.startswith("__")]
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *sorted({r.measure for r in [*BASE_RULES, *rules]} - {"n_words"}),
             "base_failed", "failed_rules", "kept"]
    judged = _measures(documents, text_column, window).withColumns({
        "base_failed": ~_passes(BASE_RULES), "failed_rules": _failed([*BASE_RULES, *rules]), "kept": _passes([*BASE_RULES, *rules])})
    return judged.select(*[c for c in kept if c.lower() not in added], *added)
