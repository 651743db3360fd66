"""XML documents written from rows with Spark's XML data source.

Each row becomes one ``row_tag`` element under a single ``root_tag`` per
file; every column is a child element holding its value as escaped text,
and NULL columns are left out. Files are read back with surrounding spaces
kept, so string values return exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_xml(
    df: DataFrame,
    path: str,
    root_tag: str,
    row_tag: str,
    mode: str = "errorifexists",
    compression: str | None = None,
) -> None:
    """Write ``df`` as XML files, one ``root_tag`` document per task;
    ``compression`` may be ``gzip``."""
    w = df.write.mode(mode).format("xml").option("rootTag", root_tag).option("rowTag", row_tag)
    if compression:
        w = w.option("compression", compression)
    w.save(path)


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_xml`` back into rows of ``schema``."""
    return (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", "false")
        .option("mode", "FAILFAST")
        .schema(schema)
        .load(path)
    )
