"""A catalog of landed files kept current as files arrive.

Each micro-batch of file rows is reduced to one catalog row per path
(packaging by leading bytes, length, CRC-32 of the raw bytes, time) and
merged into the catalog: for every path the row with the latest modification
time wins. A batch writes only its own rows, and only the catalog columns
cross the shuffle, never the file bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sinks.upserts import UpsertTable
from ..sources.archives import kind_of
from . import file_stream, run_available

CATALOG_COLUMNS = ["path", "kind", "length", "crc32", "modification_time"]


def catalog_rows(files: DataFrame) -> DataFrame:
    return files.select(
        "path",
        kind_of("content").alias("kind"),
        F.col("length").cast("bigint").alias("length"),
        F.crc32("content").cast("bigint").alias("crc32"),
        F.col("modification_time").cast("timestamp").alias("modification_time"),
    )


def catalog_table(catalog_dir: str) -> UpsertTable:
    return UpsertTable(catalog_dir, ("path",), ("modification_time", "crc32", "length"))


def merge_catalog(catalog_dir: str, rows: DataFrame) -> None:
    """Merge catalog rows, of which several may have the same path."""
    table = catalog_table(catalog_dir)
    latest = F.max_by(F.struct(*CATALOG_COLUMNS[1:]), F.struct(*table.order)).alias("latest")
    table.upsert(rows.groupBy("path").agg(latest).select("path", "latest.*"))


def incremental_file_catalog(
    spark: SparkSession,
    source_dir: str,
    files_schema: T.StructType,
    catalog_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = 100,
) -> None:
    """Merge every file row that arrived in ``source_dir`` since the last
    run into the catalog at ``catalog_dir``, then stop."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_catalog(catalog_dir, catalog_rows(batch))

    stream = file_stream(spark, source_dir, files_schema, files_per_trigger)
    run_available(stream, handle, checkpoint_dir)
    catalog_table(catalog_dir).compact(spark)


def read_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    table = catalog_table(catalog_dir).read(spark)
    if table is None:
        raise ValueError(f"no catalog under {catalog_dir}")
    return table.select(*CATALOG_COLUMNS)
