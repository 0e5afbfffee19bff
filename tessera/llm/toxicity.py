"""Toxicity of documents by a weighted finite-state grammar over clauses.

A lexicon turns words into symbols: insults and threats carry a weight; targets
("you"), negations ("not") and speech verbs ("said") shape how a match counts. One
small transducer per phenomenon reads the symbols of a clause, and their
composition scores whole clauses in one pass: an insult aimed at someone counts
for more, a negated or reported one for less. A logistic curve over what a
document's clauses add up to gives its score.

Besides a built-in lexicon, words and word beginnings are learnt from labelled
documents, so other languages and spellings need no list.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.annotate import with_text_columns
from tessera.llm.byte_words import LETTERS, words_of

INSULT, THREAT, TARGET, NEGATION, SPEECH = range(1, 6)

#: Words by the role that they play in a clause, in English, German, French and Spanish.
LEXICON = {
    INSULT: "idiot idiots moron stupid loser scum trash worthless pathetic disgusting clown dumb bastard "
            "dumm trottel abschaum imbécile crétin ordure estúpido imbécil basura",
    THREAT: "kill hurt destroy murder töten umbringen tuer détruire matar destruir",
    TARGET: "you your yourself du dich dein ihr euch tu toi ton vous tú vosotros usted ustedes",
    NEGATION: "not never nobody isn don nicht nie kein keine pas jamais nunca jamás",
    SPEECH: "said says wrote quoted claimed sagte schrieb dit écrit dijo escribió",
}
BUILT_IN_WEIGHT = 3.0


@dataclass(frozen=True)
class Transducer:
    """Reads symbols from state 0. ``arcs[state, symbol]`` gives the next state and a factor for the
    weight of the word read; a symbol without an arc leaves both as they are."""

    states: int
    arcs: dict[tuple[int, int], tuple[int, float]]

    def step(self, state: int, symbol: int) -> tuple[int, float]:
        return self.arcs.get((state, symbol), (state, 1.0))

    def compose(self, other: Transducer) -> Transducer:
        """Reads the same symbols with both; factors multiply."""
        arcs = {}
        for a, b, symbol in itertools.product(range(self.states), range(other.states), range(1, 6)):
            (next_a, x), (next_b, y) = self.step(a, symbol), other.step(b, symbol)
            arcs[a * other.states + b, symbol] = (next_a * other.states + next_b, x * y)
        return Transducer(self.states * other.states, arcs)


#: An insult counts for more once the clause has named a target.
AIMED = Transducer(2, {(0, TARGET): (1, 1.0), (1, INSULT): (1, 1.5)})
#: A threat needs a target: before or after it, or an insult in the same clause.
THREATENING = Transducer(2, {(0, TARGET): (1, 1.0), (0, INSULT): (1, 1.0), (0, THREAT): (0, 0.2), (1, THREAT): (1, 1.5)})
#: A negation covers the next insult or threat.
NEGATED = Transducer(2, {(0, NEGATION): (1, 1.0), (1, INSULT): (0, 0.4), (1, THREAT): (0, 0.4)})
#: After a verb of speech the words are somebody else's.
REPORTED = Transducer(2, {(0, SPEECH): (1, 1.0), (1, INSULT): (1, 0.6), (1, THREAT): (1, 0.6)})

GRAMMAR = AIMED.compose(THREATENING).compose(NEGATED).compose(REPORTED)

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}

_CLAUSE_END = np.zeros(256, dtype=np.int32)
_CLAUSE_END[[ord(c) for c in ".!?;:\n"]] = 1


@dataclass
class Lexicon:
    """Symbols and weights by word, and by the first bytes of longer words."""

    entries: dict[int | None, dict[bytes, tuple[int, float]]] = field(default_factory=dict)

    def add(self, text: str, symbol: int, weight: float, beginning: bool = False) -> None:
        key = text.encode()
        self.entries.setdefault(len(key) if beginning else None, {}).setdefault(key, (symbol, weight))

    def tables(self) -> list[tuple[int | None, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per kind of entry: a filter over the lowest hash bits, and sorted hashes with symbols and weights."""
        out = []
        for size, own in self.entries.items():
            hashes = words_of([b"\n".join(own)], LETTERS).hashes()
            order, seen = np.argsort(hashes), np.zeros(1 << 18, dtype=bool)
            seen[hashes & np.uint64((1 << 18) - 1)] = True
            values = np.array([own[k] for k in own])[order]
            out.append((size, seen, hashes[order], values[:, 0].astype(np.int64), values[:, 1]))
        return out


def built_in_lexicon() -> Lexicon:
    out = Lexicon()
    for symbol, words in LEXICON.items():
        for word in words.split():
            out.add(word, symbol, BUILT_IN_WEIGHT if symbol in (INSULT, THREAT) else 0.0)
    return out


def _evidence(texts: list[bytes], tables: list) -> np.ndarray:
    """Per text: the weights that its clauses add up to, the clauses with a match, and the words."""
    words = words_of(texts, LETTERS)
    symbols, weights = np.zeros(len(words.starts), dtype=np.int64), np.zeros(len(words.starts))
    for size, seen, hashes, kinds, values in tables:
        own = words.hashes(size)
        at = np.flatnonzero(seen[own & np.uint64((1 << 18) - 1)])
        place = np.minimum(np.searchsorted(hashes, own[at]), len(hashes) - 1)
        at, place = at[hashes[place] == own[at]], place[hashes[place] == own[at]]
        better = (symbols[at] == 0) | (values[place] > weights[at])
        symbols[at[better]], weights[at[better]] = kinds[place[better]], values[place[better]]
    clauses = np.cumsum(_CLAUSE_END[words.data])
    out = np.zeros((len(texts), 3))
    out[:, 2] = np.diff(words.first)
    scored = np.flatnonzero((symbols == INSULT) | (symbols == THREAT))
    for text in np.unique(np.searchsorted(words.first, scored, side="right") - 1):
        start, end = words.first[text], words.first[text + 1]
        told = start + np.flatnonzero(symbols[start:end])
        clause, state, total, before = -1, 0, 0.0, 0.0
        for symbol, weight, at in zip(symbols[told].tolist(), weights[told].tolist(), clauses[words.starts[told]].tolist()):
            if at != clause:
                out[text, 1] += total > before
                clause, state, before = at, 0, total
            state, factor = GRAMMAR.arcs[state, symbol]
            total += weight * factor
        out[text, 0], out[text, 1] = total, out[text, 1] + (total > before)
    return out


def _curve(evidence: np.ndarray) -> np.ndarray:
    total, clauses, words = evidence.T
    return np.stack([np.ones(len(total)), np.log1p(total), np.log1p(clauses), np.log1p(total / np.log(words + 8))], axis=1)


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _units(text: bytes) -> list[str]:
    """The distinct words of a text, and their beginnings of 4 to 7 characters, marked with a star."""
    words = set(_WORD.findall(text.decode().translate(_LOWER)))
    return [*words, *{f"{w[:n]}*" for w in words for n in range(4, min(8, len(w)))}]


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    curve: Sequence[float]


def fit_toxicity(labelled: DataFrame, label_column: str = "toxic", text_column: str = "text", most_rows: int = 12_000,
                 most_entries: int = 5_000, least_documents: int = 3, least_weight: float = 2.5, hash_column: str | None = None) -> ToxicityModel:
    """Learns words, word beginnings and the score's curve from labelled documents.

    At most about ``most_rows`` different texts are used, chosen by a hash of the text, so
    the choice doesn't depend on order. A repeated text counts once, as toxic if at least half
    of its labels say so. Two thirds of the texts teach the lexicon, the rest the curve. Rows
    without a label are ignored; without any toxic or any clean row the built-in lexicon
    and a default curve are used. ``hash_column`` can name a column with the texts' xxhash64,
    which spares moving all texts only to count them.
    """
    key = F.col(hash_column) if hash_column else F.xxhash64(F.col(text_column).cast("string"))
    rows = labelled.select(F.col(text_column).cast("string").alias("text"), F.col(label_column).cast("int").alias("y"), key.alias("key")).filter("y is not null and text is not null")
    share = min(1.0, most_rows / max(1, rows.select("key").distinct().count()))
    rows = rows.filter(F.pmod("key", F.lit(1 << 52)) < int(share * (1 << 52))).groupBy("text").agg((F.avg("y") >= 0.5).cast("int").alias("y")).withColumn("teach", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(3)) > 0).persist()
    lexicon = built_in_lexicon()
    taught = rows.filter("teach")
    toxic, clean = (taught.filter(F.col("y") == y).count() for y in (1, 0))
    if toxic and clean:
        counted = (with_text_columns(taught, "text", "units array<string>", lambda own: [[_units(t) for t in own]])
                   .select(F.explode("units").alias("unit"), "y").groupBy("unit").agg(F.sum("y").alias("t"), F.count("*").alias("n")))
        weight = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (clean + 1))
        learnt = counted.filter(F.col("t") >= least_documents).withColumn("weight", weight).filter(F.col("weight") >= least_weight)
        for row in learnt.orderBy(F.desc("weight"), "unit").limit(most_entries).collect():
            lexicon.add(row["unit"].rstrip("*"), INSULT, row["weight"], row["unit"].endswith("*"))
    tables = lexicon.tables()
    measured = with_text_columns(rows.filter("not teach"), "text", "total double, clauses double, words double",
                                 lambda own: list(_evidence(own, tables).T)).select("y", "total", "clauses", "words").toPandas()
    rows.unpersist()
    curve = np.array([-4.0, 1.5, 1.0, 0.5])
    if measured["y"].nunique() == 2:
        curve = _fit_logistic(_curve(measured[["total", "clauses", "words"]].to_numpy()), measured["y"].to_numpy(dtype=float))
    return ToxicityModel(lexicon, curve.tolist())


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``documents`` with ``toxicity`` (0 to 1) and ``toxic_clauses``, the clauses with a match.

    Words are letters and digits, A-Z lower-cased; sentence marks and line ends close
    a clause. Whole texts are read. Null and empty texts get the score of a text
    without any match; repeated rows get equal scores; columns named like the added
    ones are replaced.
    """
    tables, curve = model.lexicon.tables(), np.array(model.curve)

    def run(texts: list[bytes]) -> list:
        evidence = _evidence(texts, tables)
        return [1 / (1 + np.exp(-np.clip(_curve(evidence) @ curve, -30, 30))), evidence[:, 1].astype(np.int64)]

    return with_text_columns(documents, text_column, "toxicity double, toxic_clauses long", run)
