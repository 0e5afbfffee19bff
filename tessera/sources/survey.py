"""Fixed-width health survey records, parsed by a (name, start, length) layout.

The layout is data, not code: ``parse_fixed_width`` takes any layout, and
``read_layout_file`` loads one from a tab-separated file (a few dozen rows, read
on the driver) so new survey years need no code change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import parse_decimal

# Survey record layout: (field, 1-based start, length).
SURVEY_LAYOUT = [
    ("SEQNO", 1, 10),
    ("STATE", 11, 2),
    ("GENHLTH", 13, 1),
    ("PHYSHLTH", 14, 2),
    ("MENTHLTH", 16, 2),
    ("POORHLTH", 18, 2),
    ("HLTHPLN1", 20, 1),
    ("EXERANY2", 21, 1),
    ("SLEPTIM1", 22, 2),
    ("SMOKE100", 24, 1),
    ("ALCDAY5", 25, 3),
    ("EDUCA", 28, 1),
    ("SEX", 29, 1),
    ("MARITAL", 30, 1),
    ("EMPLOY1", 31, 1),
    ("INCOME2", 32, 2),
    ("CHILDREN", 34, 2),
    ("WEIGHT2", 36, 4),
    ("HEIGHT3", 40, 4),
    ("VETERAN3", 44, 1),
    ("RENTHOM1", 45, 1),
]
TARGETS = ["genhlth", "physhlth", "menthlth", "poorhlth"]
# The 14 predictors, in layout order.
PREDICTORS = [
    "exerany2", "sleptim1", "smoke100", "alcday5", "educa", "sex", "marital",
    "employ1", "income2", "children", "weight2", "height3", "veteran3", "renthom1",
]
DAY_COUNTS = ["physhlth", "menthlth", "poorhlth"]
NO_DAYS = 88.0


def read_layout_file(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """A layout file (columns start, name, length; tab-separated, with header)."""
    rows = (
        spark.read.option("header", "true").option("sep", "\t").csv(path)
        .select(F.col("name"), F.col("start").cast("int"), F.col("length").cast("int"))
        .collect()
    )
    return [(r["name"], r["start"], r["length"]) for r in rows]


def parse_fixed_width(
    lines: DataFrame,
    layout: Sequence[tuple[str, int, int]],
    fields: Sequence[str] | None = None,
    base: int = 1,
    on_bad: str = "null",
) -> DataFrame:
    """One double column per layout field (lower-case name).

    ``base`` is the numbering of ``start`` in the layout (1 or 0). A blank or
    non-numeric field becomes null (``on_bad="null"``), 0.0 (``"zero"``), or
    fails the job (``"error"``). All fields are cut and parsed by one
    ``transform`` over the layout, so the plan holds a single parse expression
    however many fields the layout has.
    """
    wanted = None if fields is None else {f.lower() for f in fields}
    chosen = [(n, s, ln) for n, s, ln in layout if wanted is None or n.lower() in wanted]
    spec = F.array(
        *[F.struct(F.lit(int(s + (1 - base))).alias("s"), F.lit(int(ln)).alias("l")) for _, s, ln in chosen]
    )
    values = F.transform(spec, lambda f: parse_decimal(F.trim(F.substring(F.col("line"), f["s"], f["l"]))))
    parsed = lines.select(values.alias("_v"))
    cols = []
    for i, (n, _, _) in enumerate(chosen):
        v = F.col("_v")[i]
        if on_bad == "zero":
            v = F.coalesce(v, F.lit(0.0))
        elif on_bad == "error":
            v = F.when(v.isNull(), F.raise_error(F.lit(f"field {n} is not a number"))).otherwise(v).cast("double")
        elif on_bad != "null":
            raise ValueError(f"on_bad must be null, zero or error, not {on_bad!r}")
        cols.append(v.alias(n.lower()))
    return parsed.select(*cols)


def survey_records(lines: DataFrame, layout=SURVEY_LAYOUT) -> DataFrame:
    """Parsed records: seqno as bigint, the 4 targets and 14 predictors as doubles."""
    parsed = parse_fixed_width(lines, layout, ["SEQNO", *TARGETS, *PREDICTORS])
    return parsed.withColumn("seqno", F.col("seqno").cast("bigint")).select("seqno", *TARGETS, *PREDICTORS)


def validity(records: DataFrame):
    """Column that is true for records with valid target codes (nulls fail)."""
    ok = F.col("genhlth") < 6
    for c in DAY_COUNTS:
        ok = ok & ((F.col(c) < 31) | (F.col(c) == NO_DAYS))
    return F.coalesce(ok, F.lit(False))


def valid_survey(lines: DataFrame, layout=SURVEY_LAYOUT) -> DataFrame:
    """Records with valid targets; a day count of 88 (none) becomes 0."""
    rec = survey_records(lines, layout)
    kept = rec.filter(validity(rec))
    return kept.withColumns({c: F.when(F.col(c) == NO_DAYS, F.lit(0.0)).otherwise(F.col(c)) for c in DAY_COUNTS})


def rejected_survey(lines: DataFrame, layout=SURVEY_LAYOUT) -> DataFrame:
    """Quarantine: raw lines whose target codes fail the validity rules."""
    targets = [(n, st, ln) for n, st, ln in layout if n.lower() in TARGETS]
    spec = F.array(*[F.struct(F.lit(st).alias("s"), F.lit(ln).alias("l")) for _, st, ln in targets])
    values = F.transform(spec, lambda f: parse_decimal(F.trim(F.substring(F.col("line"), f["s"], f["l"]))))
    tagged = lines.select("line", values.alias("_v")).select(
        "line", *[F.col("_v")[i].alias(n.lower()) for i, (n, _, _) in enumerate(targets)]
    )
    return tagged.filter(~validity(tagged)).select("line", F.lit("invalid_target_code").alias("reason"))
