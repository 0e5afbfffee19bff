"""General text files: delimited records bound to a schema or to header names, numeric
matrices, one file per year, and files that open with a preamble.

Records may hold separators, quotes and line breaks in quoted fields; large files are
read by many tasks all the same (``tessera.sources.records``).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import is_yyyymmdd
from tessera.sources.records import header_names, read_records

#: Fields of the yearly weather files, in order.
YEAR_FILE_FIELDS = ("station_id", "obs_date", "element", "value", "m_flag", "q_flag", "s_flag", "obs_time")


def strict_number(text: str | Column) -> Column:
    """A double from an optional minus, digits and optionally a point with digits, blanks around it aside; else null."""
    trimmed = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(trimmed.rlike(r"^-?[0-9]+([.][0-9]+)?$"), trimmed.cast("double"))


def read_delimited(spark: SparkSession, path, schema: T.StructType | str, sep: str = ",", header: bool = True) -> DataFrame:
    """Records bound by position to a schema, which may name only the leading columns.

    Text stays as it was written; only an empty field is null, as is a value that doesn't
    fit its column's type. A header takes up one line in every file.
    """
    schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    records = read_records(spark, path, sep, skip_lines=int(header))

    def column(i: int, field: T.StructField) -> Column:
        text = F.get("fields", F.lit(i))
        if isinstance(field.dataType, T.StringType):
            return text.alias(field.name)
        return (strict_number(text) if isinstance(field.dataType, T.DoubleType) else F.trim(text).try_cast(field.dataType)).alias(field.name)

    return records.select(*[column(i, field) for i, field in enumerate(schema)])


def read_by_header(spark: SparkSession, path, sep: str = ",", columns: Sequence[str] | None = None) -> DataFrame:
    """Every value as text in the column that its own file's header names; files may order their columns differently.

    ``columns`` are those of the result (by default the ones of any one file); a column that
    a file lacks is null there.
    """
    names = header_names(spark, path, sep)
    if columns is None:
        one = names.first()
        columns = one["names"] if one else []
    records = read_records(spark, path, sep, skip_lines=1).join(names, "file")
    place = lambda c: F.array_position("names", F.lit(c)).cast("int") - 1
    return records.select(*[F.when(place(c) >= 0, F.get("fields", place(c))).alias(c) for c in columns])


def read_numeric_matrix(spark: SparkSession, path, n_cols: int, on_bad: str = "zero", sep: str = "\t") -> DataFrame:
    """Headerless matrix of ``n_cols`` numbers named c1..cN.

    ``on_bad`` decides what an unparsable cell becomes: ``"zero"`` (0.0),
    ``"null"``, or ``"error"`` (the job fails on the first bad cell).
    """
    names = [f"c{i}" for i in range(1, n_cols + 1)]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = spark.read.schema(schema).option("header", "false").option("sep", sep).csv(path)
    cols = []
    for n in names:
        v = strict_number(n)
        if on_bad == "zero":
            v = F.coalesce(v, F.lit(0.0))
        elif on_bad == "error":
            v = F.when(v.isNull(), F.raise_error(F.concat(F.lit(f"not a number in {n}: "), F.coalesce(F.col(n), F.lit("null"))))).otherwise(v)
        elif on_bad != "null":
            raise ValueError(f"on_bad must be zero, null or error, not {on_bad!r}")
        cols.append(v.cast("double").alias(n))
    return raw.select(*cols)


def write_named_files(rows: DataFrame, folder: str, name_column: str, extension: str = ".csv", sep: str = ",") -> str:
    """Writes ``rows`` as headerless delimited files in ``folder``, one for each value of ``name_column``, which names it.

    Every value is quoted, so text with separators, quotes and line breaks comes back as it
    was; a null is an empty field. A file is one stream, so one task writes it, row by row.
    Existing files are never replaced: a name that is taken is an error.
    """
    spark = rows.sparkSession
    parts = f"{folder.rstrip('/')}/_parts-{uuid.uuid4().hex}"
    writer = rows.filter(F.col(name_column).isNotNull()).repartition(name_column).write.partitionBy(name_column)
    writer.options(sep=sep, quoteAll=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxRecordsPerFile=0).csv(parts)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(parts).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    for named in files.listStatus(path(parts)):
        if named.isDirectory():
            part, = [f.getPath() for f in files.listStatus(named.getPath()) if f.getPath().getName().startswith("part-")]
            target = path(folder, named.getPath().getName().split("=", 1)[1] + extension)
            if files.exists(target) or not files.rename(part, target):
                raise FileExistsError(target.toString())
    files.delete(path(parts), True)
    return folder


def read_years(spark: SparkSession, folder: str, years: Sequence[int] | None = None) -> DataFrame:
    """Weather readings from the headerless files ``<year>.csv`` of the chosen years (default: all), typed.

    ``file_year`` is the year in the file's name. Nothing is rejected: a date that isn't eight
    digits forming a real date is null, and repeated records stay.
    """
    base = folder.rstrip("/")
    paths = f"{base}/[0-9][0-9][0-9][0-9].csv" if years is None else [f"{base}/{int(y):04d}.csv" for y in years]
    text = {name: F.get("fields", F.lit(i)) for i, name in enumerate(YEAR_FILE_FIELDS)}
    typed = text | {"obs_date": F.when(is_yyyymmdd(text["obs_date"]), F.try_to_date(text["obs_date"], "yyyyMMdd")), "value": text["value"].try_cast("int")}
    return read_records(spark, paths).select(F.substring("file_name", 1, 4).cast("int").alias("file_year"), *[c.alias(n) for n, c in typed.items()])


def read_with_preamble(spark: SparkSession, path, skip: int = 2, sep: str = ",") -> DataFrame:
    """(file_name, fields) of every record, without the first ``skip`` lines of each file, whatever they hold."""
    return read_records(spark, path, sep, skip_lines=skip).select("file_name", "fields")
