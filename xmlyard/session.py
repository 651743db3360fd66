"""Session helpers shared by all jobs.

Nothing here changes how a job computes its result. The helpers locate the
shared work folder the cluster names in ``spark.checkpoint.dir``, ship this
package to the Python workers, and materialise intermediate tables so that a
lost executor costs a re-read instead of a re-parse.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()
_LOCK = threading.Lock()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Make ``xmlyard`` importable on the Python workers of a local session
    (once per application).

    Local-mode workers may not share the driver's ``sys.path``, so a zip of
    the package is added with ``addPyFile``. On a cluster the package is
    shipped the usual way instead (``spark-submit --py-files xmlyard.zip``
    or installed on the workers), and nothing is written here.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    key = sc.applicationId
    with _LOCK:
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        staging = tempfile.mkdtemp(prefix="xmlyard-pyfiles-")
        base = os.path.join(staging, "xmlyard")
        archive = shutil.make_archive(
            base, "zip", root_dir=os.path.dirname(pkg_dir), base_dir="xmlyard"
        )
        sc.addPyFile(archive)
        _SHIPPED.add(key)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for outputs and lineage cuts.

    It is the session's checkpoint directory (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). A job that must write files fails
    with a clear message when the cluster names none.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            sc.setCheckpointDir(base)
            base = sc.getCheckpointDir()
    if not base and sc.master.startswith("local"):
        # A single-machine session (tests, notebooks) has no shared file
        # system to name, so a private folder of this process serves.
        base = tempfile.mkdtemp(prefix="xmlyard-work-")
        spark.conf.set("spark.checkpoint.dir", base)
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir to a folder every "
            "executor can reach"
        )
    return base.rstrip("/")


def by_document(df: DataFrame, keys, all_partitions: bool = False) -> DataFrame:
    """Hash-partition a per-document table by its document key.

    Nothing is cached beyond the job: a later job reads its tables again and
    sees what has been added to them. Passes within one job share the shuffle.
    Every later aggregate or window keyed by the document key plus more
    columns then runs inside these partitions without another shuffle,
    since Spark accepts a partitioning on a subset of the grouping keys.
    The node operators are written as such aggregates and windows (a node
    meets its parent or children through a union keyed by id), never as
    joins.

    With ``all_partitions`` Spark keeps ``spark.sql.shuffle.partitions`` of them
    instead of merging small ones. It merges by compressed size, which gives
    too large tasks where sorts and windows follow on all columns.
    """
    if all_partitions:
        return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    return df.repartition(*keys)


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the work folder for one job's output."""
    return f"{work_dir(spark)}/xmlyard/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage at a reliable checkpoint.

    The rows are written to the shared work folder with
    ``checkpoint(eager=True)``, so they survive the loss of the executors
    that computed them and later stages never re-run the Python parse.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
