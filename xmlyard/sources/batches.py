"""Arrow plumbing for the few stages that must run Python per payload.

``map_rows`` wraps ``DataFrame.mapInArrow``: each input row becomes zero or
more output tuples. Input and output batches are cut by row count *and* bytes,
so a task's memory depends on its largest row and not on how many rows it reads.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_ROWS = 4096
MAX_BYTES = 1 << 20

# How much Spark hands to Python at once; the rows there may be whole archives.
INPUT_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _size(row: tuple) -> int:
    n = 16
    for v in row:
        if isinstance(v, (bytes, str)):
            n += len(v)
        elif isinstance(v, list):
            n += 8 * len(v) + sum(len(x) for x in v if isinstance(x, (bytes, str)))
    return n


def rows_to_batches(
    rows: Iterable[tuple], schema: StructType, max_rows: int = MAX_ROWS, max_bytes: int = MAX_BYTES
) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(schema)
    buf: list[tuple] = []
    size = 0

    def emit():
        cols = list(zip(*buf))
        arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, arrow_schema)]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    for row in rows:
        buf.append(row)
        size += _size(row)
        if len(buf) >= max_rows or size >= max_bytes:
            yield emit()
            buf, size = [], 0
    if buf:
        yield emit()


def batch_rows(batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BYTES) -> Iterator[dict]:
    """The rows of Arrow batches as dicts, of which about ``max_bytes`` exist
    at once however large the batches are."""
    for batch in batches:
        n = max(1, batch.num_rows * max_bytes // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, n):
            yield from batch.slice(at, n).to_pylist()


def spread(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``df`` over at least as many partitions as the cluster runs tasks.

    A Python stage cannot be split after it starts, so an input that arrives
    in fewer partitions than there are cores (a table stored as a few row
    groups) is hash-partitioned first. Such an input is small by
    construction, since each partition holds at most
    ``spark.sql.files.maxPartitionBytes``; an input that already has enough
    partitions is left alone and never shuffled.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n, *keys) if keys else df.repartition(n)


def map_rows(
    df: DataFrame,
    fn: Callable[[dict], Iterable[tuple]],
    schema: StructType,
    max_rows: int = MAX_ROWS,
    spread_by: tuple[str, ...] | None = None,
) -> DataFrame:
    """Apply ``fn`` to every row (as a dict) of ``df`` on the executors.

    With ``spread_by`` (key columns, possibly empty) a narrow input is first
    spread over the cluster (see ``spread``). A session that doesn't set
    ``spark.sql.execution.arrow.maxBytesPerBatch`` gets 4 MB for it instead of
    Spark's 64 MB, of which each Python worker holds two."""
    from ..session import ship_package

    ship_package(df.sparkSession)
    if df.sparkSession.conf.get(INPUT_BYTES, None) is None:
        df.sparkSession.conf.set(INPUT_BYTES, "4m")
    if spread_by is not None:
        df = spread(df, spread_by)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (out for row in batch_rows(batches) for out in fn(row))
        yield from rows_to_batches(rows, schema, max_rows=max_rows)

    return df.mapInArrow(run, schema)
