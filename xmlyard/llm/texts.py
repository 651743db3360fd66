"""Run a function over the texts of a table in bounded pieces on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from ..session import ship_package

#: Bytes of text that a function gets at once; a longer text comes alone.
PIECE_BYTES = 2 << 20
#: Tables up to this size may be sent whole to every task.
BROADCAST_BYTES = 32 << 20
#: Distinct words whose hash a Python worker remembers.
REMEMBERED_WORDS = 250_000


def pieces(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows holding about ``PIECE_BYTES`` of text."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // PIECE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def with_text_columns(
    df: DataFrame,
    fn: Callable[[list[bytes | str | None]], list],
    fields: list[StructField],
    keep: list[str] | None = None,
    text: str = "text",
    binary: bool = False,
) -> DataFrame:
    """``df`` (or its columns ``keep``) with columns computed from the texts.

    ``fn`` gets the texts of some rows, as UTF-8 bytes with ``binary``, and
    returns one sequence per field. A new column replaces one of its name.
    One Python stage, no shuffle; memory is bounded by the piece size.
    """
    ship_package(df.sparkSession)
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    source = F.col(text).cast("binary" if binary else "string").alias("__text")
    out = StructType([df.schema[c] for c in kept] + fields)
    new_types = [f.type for f in to_arrow_schema(StructType(fields))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "__text"):
                values = fn(part.column("__text").to_pylist())
                arrays = [pa.array(v, type=t, from_pandas=False) for v, t in zip(values, new_types)]
                names = [*kept, *(f.name for f in fields)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *arrays], names=names)
        pa.default_memory_pool().release_unused()  # the worker lives on

    return df.select(*(F.col(f"`{c}`") for c in kept), source).mapInArrow(run, out)


def if_small(table: DataFrame, row_bytes: str | Column | int = 16) -> DataFrame:
    """``table``, marked for a broadcast join if its measured size allows it.

    A larger one is joined by shuffling both sides, with the same result. The
    table should be cheap to read twice.
    """
    size = table.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def remainder(key: str | Column, parts: int) -> Column:
    """CRC-32 of the key written as text, modulo ``parts``: a split of rows
    that never changes. NULL for a NULL key."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary") if isinstance(key, str) else key), F.lit(parts))


class WordHashes(dict):
    """64-bit hash of a word, remembered for the words seen lately."""

    def __missing__(self, word: bytes | str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes] | list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


#: Shared by all functions that run in a worker.
HASHES = WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, train: Column, per_class: int) -> DataFrame:
    """Texts of at most ``per_class`` labelled documents of each class, as
    ``text, label``: those of the lowest ids by hash among ``train`` rows.

    The ids are picked from the narrow label table, so only sampled texts
    are kept; ids labelled twice or unlabelled rows take no part.
    """
    known = (
        labels.select(F.col("doc_id").alias("sample_id"), F.col(column).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1) & F.col("sample_id").isNotNull() & train)
        .groupBy("sample_id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter("label = other").drop("other")
    )
    picked = None
    for label in (0, 1):
        part = known.filter(F.col("label") == label).orderBy(F.xxhash64("sample_id"), "sample_id").limit(per_class)
        picked = part if picked is None else picked.unionByName(part)
    # at most 2 * per_class ids
    return docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("sample_id")).select("text", "label")
