"""Shards of equal size by vector bin packing.

Texts are grouped into cells, copies of a text together, and each cell has a
size vector: bytes, tokens and rows. Cells go, the largest first, to the
shard whose remaining room gives the highest dot product with that vector.
The packing is done on cells, whose number is fixed, never on documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import read_table

#: Cells for each shard. A cell is the smallest thing that is placed.
CELLS = 512
#: What counts when choosing a shard: bytes, tokens, rows.
WEIGHTS = (1.0, 0.1, 0.1)


def text_size(text: str = "text") -> Column:
    """UTF-8 bytes and one more for the row itself."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``sizes`` (one column per dimension).

    All shards have the same capacity, an equal part of the total. A cell
    goes where the dot product of its vector with the remaining capacity is
    highest; cells that are large in bytes are placed first, so the small
    ones even out what is left.
    """
    share = sizes / np.maximum(sizes.sum(0), 1) * np.array(WEIGHTS[: sizes.shape[1]])
    room = np.tile(share.sum(0) / shards, (shards, 1))
    out = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-share[:, 0], kind="stable"):
        out[i] = int(np.argmax(room @ share[i]))
        room[out[i]] -= share[i]
    return out


@dataclass
class Packing:
    """Where each cell goes. ``heavy`` has the texts that were too common for
    one cell and into how many parts they were split; ``cells`` has
    ``cell, part, shard, offset`` for each part of a cell."""

    heavy: DataFrame
    cells: DataFrame
    n_cells: int
    text: str
    key: str

    def located(self, docs: DataFrame) -> DataFrame:
        """``docs`` with their ``__cell`` and ``__part``."""
        return with_cells(docs, self.heavy, self.n_cells, self.text, self.key)


def with_cells(docs: DataFrame, heavy: DataFrame, n_cells: int, text: str, key: str) -> DataFrame:
    hashed = docs.withColumn("__text_hash", F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    # the heavy texts are few: each has at least one part in n_cells of all bytes or rows
    joined = hashed.join(F.broadcast(heavy), "__text_hash", "left")
    part = F.pmod(F.xxhash64(F.lit("part"), key), F.coalesce("__parts", F.lit(1)))
    cell = F.when(F.col("__parts").isNull(), F.pmod("__text_hash", F.lit(n_cells))).otherwise(F.col("__text_hash"))
    return joined.withColumn("__cell", cell).withColumn("__part", F.when(F.col("__parts").isNull(), -1).otherwise(part)).drop("__parts")


def plan_packing(docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id", cells: int = CELLS) -> Packing:
    """Measure ``docs`` and pack its cells into ``shards`` shards.

    A text whose copies hold more than one part in ``shards * cells`` of all
    bytes or rows is a cell of its own, numbered in parts by ``key``. Copies
    stay in one shard unless they hold more bytes than a shard has room for;
    then the parts are placed one by one. What comes to the driver is a row for each part.
    """
    spark, n_cells = docs.sparkSession, shards * cells
    groups = docs.groupBy(F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("__text_hash")).agg(
        F.sum(text_size(text)).alias("size"), F.count("*").alias("rows")
    )
    size, rows = docs.agg(F.sum(text_size(text)), F.count("*")).first()
    share = F.greatest(F.col("size") / (size or 1), F.col("rows") / (rows or 1)) * n_cells
    heavy = groups.filter((share > 1) & (F.col("rows") > 1)).select("__text_hash", F.ceil(share).cast("long").alias("__parts"))
    heavy = spark.createDataFrame(heavy.collect(), heavy.schema)  # at most 2 * n_cells texts
    tokens = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"\S+"))
    found = sorted(
        tuple(r) for r in with_cells(docs, heavy, n_cells, text, key).groupBy("__cell", "__part").agg(
            F.sum(text_size(text)).alias("size"), F.sum(tokens).alias("tokens"), F.count("*").alias("rows")
        ).collect()
    )
    sizes = np.array([r[2:] for r in found], float).reshape(-1, 3)
    room = sizes[:, 0].sum() / shards
    apart = {cell for cell, parts in groupby(found, lambda r: r[0]) if sum(r[2] for r in parts) > room}
    units = {unit: i for i, unit in enumerate(dict.fromkeys((r[0], r[1] if r[0] in apart else -1) for r in found))}
    unit = np.array([units[r[0], r[1] if r[0] in apart else -1] for r in found], np.int64)
    unit_sizes = np.column_stack([np.bincount(unit, sizes[:, k], len(units)) for k in range(3)])
    placed, filled, table = pack(unit_sizes, shards), [0] * shards, []
    for (cell, part, _, _, n), shard in zip(found, placed[unit].tolist()):
        table.append((cell, part, shard, filled[shard]))
        filled[shard] += n
    return Packing(heavy, spark.createDataFrame(table, "__cell long, __part long, shard int, __offset long"), n_cells, text, key)


def assign_shards(docs: DataFrame, packing: Packing) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the row's place in its shard.

    Slots run from 0 without a gap. They are numbered within each cell and
    moved by the rows of the cells before it, so no task sees a whole shard;
    copies of a text stand next to each other. NULL texts count as empty and
    NULL keys are allowed. Columns ``shard`` and ``slot`` are replaced.
    """
    placed = packing.located(docs.drop("shard", "slot")).join(F.broadcast(packing.cells), ["__cell", "__part"])
    order = Window.partitionBy("__cell", "__part").orderBy("__text_hash", packing.key)
    return placed.withColumn("slot", F.col("__offset") + F.row_number().over(order) - 1).drop(
        "__cell", "__part", "__offset", "__text_hash"
    )


def write_shards(docs: DataFrame, packing: Packing, path: str) -> None:
    """Write ``docs`` as one folder per shard, each file in slot order."""
    assign_shards(docs, packing).repartition("shard", F.floor(F.col("slot") / 1_000_000)).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """The shard and slot of every document, in shards of nearly equal bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    sized = docs.withColumn("size", text_size()).withColumn(
        "text_crc32", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    )
    return assign_shards(sized, plan_packing(docs, shards)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
