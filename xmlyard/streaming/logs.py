"""Relay logs read while they are still being written.

A growing log lands again and again under the same path, each time with more of
its content. The stream remembers for each path how many lines it has given out,
so every version adds just the lines that are new. A line counts when its line
feed has arrived: what follows the last one may still grow.

The number of lines is kept in Spark's streaming state, together with the batch
that changed it, so a restart neither loses nor repeats a line.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..session import ship_package
from ..sources import containers as C
from . import file_stream

LINES = "path string, line_no long, text string"
#: Lines and characters that a task holds at once.
MOST_LINES, MOST_CHARS = 10_000, 16 << 20


def lines_of(content: bytes, whole: bool) -> Iterator[bytes]:
    """Lines of a gzipped text, as far as it can be read, without their LF and
    one CR before it. The text after the last LF is a line only if the log is
    ``whole``."""
    rest = bytearray()
    for chunk in C.gunzip_chunks(content):
        rest += chunk
        if b"\n" in chunk:
            *lines, last = rest.split(b"\n")
            rest = bytearray(last)
            yield from (bytes(line.removesuffix(b"\r")) for line in lines)
    if rest and whole and C.gunzip(content, keep_output=False)[1] in ("ok", "trailing_garbage"):
        yield bytes(rest)


def new_lines(key: tuple, versions: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Lines of one log that no earlier version had. Of several versions in a
    batch the longest tells; one that is shorter than what was read adds nothing."""
    content, whole = b"", False
    for frame in versions:
        for data, last in zip(frame["content"], frame["whole"]):
            if data is not None and (len(data), bool(last)) > (len(content), whole):
                content, whole = data, bool(last)
    done = state.get[0] if state.exists else 0
    found: list[tuple] = []
    number = size = 0
    for number, line in enumerate(lines_of(content, whole), 1):
        if number > done:
            found.append((key[0], number, line.decode("utf-8", errors="replace")))
            size += len(line)
            if len(found) >= MOST_LINES or size >= MOST_CHARS:
                yield pd.DataFrame(found, columns=["path", "line_no", "text"])
                found, size = [], 0
    state.update((max(done, number),))
    if found:
        yield pd.DataFrame(found, columns=["path", "line_no", "text"])


def follow_growing_logs(
    spark: SparkSession, source_dir: str, files_schema: T.StructType, out_dir: str, checkpoint_dir: str,
    whole: str | Column = "false", suffix: str = ".log.gz", files_per_trigger: int | None = 100,
) -> None:
    """Append the new lines of every log version that arrived in ``source_dir``
    since the last run to the Parquet files in ``out_dir``, then stop.

    ``source_dir`` receives Parquet files with ``path`` and ``content``, and
    ``whole`` says which rows hold a finished log. Without it the text after the
    last LF is never given out, since a gzip file may be complete so far and yet
    grow. Bytes that end in the middle of a gzip file are no error. Read the
    result with ``read_followed_lines``.
    """
    ship_package(spark)
    is_whole = F.expr(whole) if isinstance(whole, str) else whole
    versions = file_stream(spark, source_dir, files_schema, files_per_trigger).filter(F.col("path").endswith(suffix))
    lines = versions.select("path", "content", is_whole.alias("whole")).groupBy("path").applyInPandasWithState(
        new_lines, LINES, "lines long", "append", GroupStateTimeout.NoTimeout
    )
    writer = lines.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    query = writer.outputMode("append").trigger(availableNow=True).start()
    query.awaitTermination()


def read_followed_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """All lines given out so far. Spark's log of finished batches tells which
    files count, so what a failed attempt left behind is passed over."""
    return spark.read.schema(LINES).parquet(out_dir)
