"""Article records in XML: the subject descriptors of each citation.

Each record is one ``MedlineCitation`` element. ``from_xml`` with an explicit
schema parses it inside the JVM; only the descriptor path is declared, so the
parser skips the rest of the record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Only the path to the descriptors: MeshHeadingList/MeshHeading/DescriptorName.
DESCRIPTOR_SCHEMA = (
    "MeshHeadingList STRUCT<MeshHeading: ARRAY<STRUCT<"
    "DescriptorName: STRUCT<_VALUE: STRING, _UI: STRING, _MajorTopicYN: STRING>>>>"
)
RECORD_SCHEMA = "PMID STRUCT<_VALUE: BIGINT>, " + DESCRIPTOR_SCHEMA


def read_citation_files(spark: SparkSession, paths) -> DataFrame:
    """Reads XML files of ``MedlineCitation`` records into (pmid, file_name, descriptor array).

    The closing tag ends a piece of text, so tasks share a large file record by record.
    """
    end = "</MedlineCitation>"
    pieces = spark.read.option("lineSep", end).text(paths).select(
        F.regexp_extract("value", r"(?s)<MedlineCitation[\s>].*", 0).alias("record"), F.col("_metadata.file_name").alias("file_name"))
    parsed = pieces.filter("record != ''").select("file_name", F.from_xml(F.concat("record", F.lit(end)), RECORD_SCHEMA).alias("r"))
    return parsed.select(F.col("r.PMID._VALUE").alias("pmid"), "file_name", F.col("r.MeshHeadingList.MeshHeading.DescriptorName").alias("descriptors"))


def descriptor_occurrences(citations: DataFrame) -> DataFrame:
    """One row per descriptor occurrence: pmid, ui, name, major.

    Records without a heading list give no rows. Entities such as ``&amp;`` are
    decoded by the XML parser.
    """
    if "descriptors" in citations.columns:
        arr = F.col("descriptors")
    else:
        arr = F.from_xml(F.col("record_xml"), DESCRIPTOR_SCHEMA)["MeshHeadingList"]["MeshHeading"]["DescriptorName"]
    d = citations.select("pmid", F.explode(arr).alias("d"))
    return d.select(
        "pmid",
        F.col("d._UI").alias("ui"),
        F.col("d._VALUE").alias("name"),
        F.coalesce(F.col("d._MajorTopicYN") == "Y", F.lit(False)).alias("major"),
    ).filter(F.col("ui").isNotNull())


def citation_topics(citations: DataFrame) -> DataFrame:
    """One row per (pmid, ui): smallest name seen, major when any occurrence is major.

    A record repeated in a second file collapses into the same rows.
    """
    occ = descriptor_occurrences(citations)
    return occ.groupBy("pmid", "ui").agg(F.min("name").alias("name"), F.bool_or("major").alias("major"))
