"""The batch jobs run incrementally with Structured Streaming.

Every job reads a folder of Parquet files as a file stream, so files that
land there later are picked up by the next run, and handles each
micro-batch in ``foreachBatch``. Merging a batch into a table twice changes
nothing, and appended output is named by checkpoint and batch, of which
readers take one attempt. So a batch that Spark replays after a failure
counts once, and a new checkpoint adds to what is there.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession, source_dir: str, schema: StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """New Parquet files of ``source_dir`` as a stream, oldest first, however
    old they are when they land."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def checkpoint_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that Spark gives a checkpoint when its first run starts."""
    return json.loads(spark.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"].replace("-", "")


def run_available(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    name: str | None = None,
) -> None:
    """Process everything available now in as many micro-batches as the
    source's rate limit makes, then stop. Progress is kept in
    ``checkpoint_dir``; a later call continues where this one ended."""
    writer = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
