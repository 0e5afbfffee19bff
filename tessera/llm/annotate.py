"""Adding columns computed from whole texts, batch by batch, in one pass over the rows."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.byte_words import text_blocks


def with_text_columns(df: DataFrame, text_column: str, added: str,
                      compute: Callable[[list[bytes]], list]) -> DataFrame:
    """``df`` with the columns of the schema text ``added``, computed from ``text_column``.

    ``compute`` takes UTF-8 texts (a null is an empty text) and returns one list or
    array of values per added column. All other columns pass through; one that has
    the name of an added column is replaced. There is no shuffle, and memory
    follows the longest text.
    """
    new = T.StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    old = [f for f in df.schema if f.name.lower() not in names]
    passed = [f.name for f in old]
    source = df.select(*[df[f"`{c}`"] for c in passed], df[f"`{text_column}`"].cast("string").alias("__text"))
    labels = [f.name for f in T.StructType([*old, *new])]

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        types = [f.type for f in to_arrow_schema(new)]
        for batch in batches:
            for row, texts in text_blocks(batch.column(len(passed))):
                columns = [c.slice(row, len(texts)) for c in batch.columns[: len(passed)]]
                values = [pa.array(v, t) for v, t in zip(compute(texts), types)]
                yield pa.RecordBatch.from_arrays(columns + values, names=labels)

    return source.mapInArrow(run, T.StructType([*old, *new]))
