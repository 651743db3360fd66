"""Complete listings of a storage folder.

Spark's own file readers pass over empty files, hidden names and empty folders.
Here executors list the folders themselves, one level of the tree after the other,
so a wide tree is listed by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import materialize
from ..storage import locate
from .batches import map_rows

ENTRIES = "path string, is_dir boolean, length long"
#: Folders that one task lists, where there are many.
TASK_FOLDERS = 1_000


def list_entries(spark: SparkSession, root: str) -> DataFrame:
    """``path`` below ``root``, ``is_dir`` and ``length`` of every file and
    folder at any depth."""

    def children(folder: dict) -> Iterator[tuple]:
        # the file system is found again on the executor, as it can't be sent there
        store, top = locate(root.rstrip("/"))
        for entry in store.get_file_info(fs.FileSelector(f"{top}/{folder['path']}".rstrip("/"))):
            is_dir = entry.type == fs.FileType.Directory
            yield entry.path[len(top) + 1 :], is_dir, 0 if is_dir else entry.size

    folders, found, n = spark.createDataFrame([("",)], "path string"), None, 1
    while n:
        tasks = max(n // TASK_FOLDERS, min(n, spark.sparkContext.defaultParallelism))
        level = materialize(map_rows(folders.repartition(tasks, "path"), children, StructType.fromDDL(ENTRIES)))
        found = level if found is None else found.unionByName(level)
        folders = level.filter("is_dir").select("path")
        n = folders.count()
    return found


def list_storage_tree(spark: SparkSession, root: str) -> DataFrame:
    """``list_entries`` with totals: a folder's ``length`` is the sum over all
    files below it, at any depth, and ``files`` their number (NULL for files).

    Files are summed up by their own folder first, so only one row per folder is
    counted again for each folder above it."""
    entries = list_entries(spark, root)
    steps = F.split("path", "/")
    folder = lambda n: F.array_join(F.slice(steps, 1, n), "/")
    direct = entries.filter("NOT is_dir").groupBy(folder(F.size(steps) - 1).alias("path")).agg(F.sum("length").alias("bytes"), F.count("*").alias("n"))
    above = F.explode(F.transform(F.sequence(F.lit(1), F.size(steps)), folder))
    totals = direct.filter("path != ''").select(above.alias("path"), "bytes", "n").groupBy("path").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
    folders = entries.filter("is_dir").join(totals, "path", "left")
    return entries.filter("NOT is_dir").withColumn("files", F.lit(None).cast("long")).unionByName(
        folders.select("path", "is_dir", F.coalesce("bytes", F.lit(0)).alias("length"), F.coalesce("n", F.lit(0)).alias("files"))
    )
