"""Near-duplicate documents by MinHash bands, odd sketches and exact checks.

1. Every text becomes its set of word shingles. Equal sets are one from here.
2. Sets that agree in a band of MinHash values meet. Their odd sketches, the
   parities of hashed MinHash samples, are compared: the bits that differ
   between two sketches tell how many samples do. Sets that look alike form
   clusters.
3. Within clusters the full sets are compared, and links that hold give the
   groups of near-duplicates.

Sets that meet are compared in blocks of bounded size, and a block returns a
link or less for each member, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from ..session import materialize, read_table, ship_package
from .components import connected_components
from .texts import HASHES, if_small, mix, with_text_columns

SHINGLE = 5
#: MinHash values in a band, and the chance that two sets which are just
#: similar enough share no band.
BAND_SIZE, MISSED = 5, 1e-5
#: Samples that are folded into a sketch, one for each part of the hash range,
#: and the bits of the sketch.
SAMPLES, SKETCH_BITS = 512, 1024
#: Estimates stray by 0.02 (one standard deviation); sets within five of that
#: are left to the exact check.
MARGIN = 0.1
#: Sets in a block. Larger groups are compared block by block.
BLOCK = 2_000


def bands_for(percent: int) -> int:
    """Bands needed so that sets with ``percent`` in common are ``MISSED`` at most."""
    shared = (percent / 100) ** BAND_SIZE
    return math.ceil(math.log(MISSED) / math.log1p(-shared)) if shared < 1 else 1


def shingles(text: bytes | None) -> np.ndarray:
    """The sorted set of hashed runs of five words, A-Z in small letters; the
    whole text if it has fewer words, and nothing if it has none."""
    words = HASHES.of((text or b"").lower().split())
    if not len(words):
        return words
    size = min(SHINGLE, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(out)]
    return np.unique(mix(out))


def sketch(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Odd sketches (rows of 64-bit words) and the samples in each.

    The hash range has ``SAMPLES`` parts; the lowest shingle in each part is a
    sample and flips the bit that it hashes to.
    """
    flat = np.concatenate([np.empty(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    part = flat // np.uint64(2**64 // SAMPLES)
    first = np.r_[True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])][: len(flat)]
    bits = owner[first] * SKETCH_BITS + (mix(flat[first]) % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = (np.bincount(bits, minlength=len(sets) * SKETCH_BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.uint64).reshape(len(sets), -1), np.bincount(owner[first], minlength=len(sets))


def alike(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Estimated similarity from sketches ``a``, ``b`` with ``n`` samples in both."""
    differ = np.minimum(np.bitwise_count(a ^ b).sum(-1, dtype=np.int64), SKETCH_BITS // 2 - 1)
    return 1 + SKETCH_BITS / 2 * np.log1p(-2 * differ / SKETCH_BITS) / np.maximum(n, 1)


def bands(sets: list[np.ndarray], count: int) -> np.ndarray:
    """A row of ``count`` hashed bands of MinHash values for each set."""
    factors = mix(np.arange(1, count * BAND_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    size = np.array([len(s) for s in sets])
    some = np.flatnonzero(size)
    out = np.zeros((len(sets), count), np.uint64)
    if len(some):
        flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        starts = np.r_[0, np.cumsum(size[some])[:-1]]
        for j, factor in enumerate(factors):
            lowest = np.minimum.reduceat(flat * factor, starts).astype(np.uint64)
            out[some, j // BAND_SIZE] = mix(out[some, j // BAND_SIZE] + lowest + np.uint64(j + 1))
    return out


def describe(texts: list[bytes | None], n_bands: int) -> list:
    """Set size, a fingerprint of the set, bands, sketch and samples."""
    sets = [shingles(t) for t in texts]
    sketches, samples = sketch(sets)
    prints = [np.array([s.sum(), mix(s).sum()], np.uint64).tobytes() for s in sets]
    return [[len(s) for s in sets], prints, bands(sets, n_bands).view(np.int64).tolist(), [s.tobytes() for s in sketches], samples]


DESCRIPTION = [
    StructField("n_shingles", LongType()), StructField("set_print", BinaryType()), StructField("bands", ArrayType(LongType())),
    StructField("sketch", BinaryType()), StructField("samples", LongType()),
]


@dataclass
class Groups:
    """Joins members of a block; the root of a group is its lowest member."""

    root: np.ndarray

    def join(self, a: int, b: int) -> None:
        a, b = self.root[a], self.root[b]
        if a != b:
            self.root[self.root == max(a, b)] = min(a, b)


def sketch_groups(sketches: np.ndarray, samples: np.ndarray, least: float) -> np.ndarray:
    """The lowest member that each is tied to by sketches that look alike."""
    groups = Groups(np.arange(len(samples)))
    for i in range(len(samples) - 1):
        near = alike(sketches[i + 1 :], sketches[i], samples[i + 1 :] + samples[i]) >= least
        for j in np.unique(groups.root[i + 1 :][near]).tolist():
            groups.join(i, j)
    return groups.root


def exact_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The lowest member that each is tied to by links between full sets.

    Only members that aren't tied yet and whose sketches look alike are
    compared; all of these at once.
    """
    groups, (sketches, samples) = Groups(np.arange(len(sets))), sketch(sets)
    vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
    size = np.array([len(s) for s in sets])
    ends = np.cumsum(size)
    mine = np.zeros(len(vocabulary), bool)
    for i in range(len(sets) - 1):
        near = alike(sketches[i + 1 :], sketches[i], samples[i + 1 :] + samples[i]) >= percent / 100 - MARGIN
        others = near & (groups.root[i + 1 :] != groups.root[i])
        if not others.any():
            continue
        own = codes[ends[i] - size[i] : ends[i]]
        mine[own] = True
        common = np.add.reduceat(mine[codes[ends[i] :]], ends[i:-1] - ends[i], dtype=np.int64)
        mine[own] = False
        linked = others & (100 * common >= percent * (size[i] + size[i + 1 :] - common))
        for j in (np.flatnonzero(linked) + i + 1).tolist():
            groups.join(i, j)
    return groups.root


def in_blocks(members: DataFrame, payload: DataFrame, link: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """``u, v``: links between the ``members`` (``group, id``) of each group.

    ``link`` gets some members with their ``payload`` (by ``id``) and returns
    for each the lowest position it is tied to. A group of more than ``BLOCK``
    members is cut into parts by id, and every two parts form a block, so that
    all its members meet while no task holds more than two parts.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("parts"), F.count("*").alias("n")).filter("n > 1")
    met = members.join(sizes.drop("n"), "group").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    placed = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).filter("parts = 1 OR part != other")
    block = F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other")).alias("block")
    dealt = placed.select(block, "id").join(payload, "id").repartition("block").sortWithinPartitions("block", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_blocks(batches):
            ids = rows.column("id").to_numpy(zero_copy_only=False)
            root = link(rows)
            tied = root != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[root[tied]])], names=["u", "v"])

    return dealt.mapInArrow(run, "u long, v long")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block together; they come sorted by ``block``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("block").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and held[0].column("block")[0].as_py() != keys[a]:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.concat_batches(held)


def near_duplicates(docs: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, text_key``: a row for each row of
    ``docs``, with the lowest id of its group of near-duplicates.

    Two documents are linked if their shingle sets have ``percent`` per cent
    of their union in common; groups are closed under links. Texts without a
    word are linked with nothing. A row without an id belongs to no group: its
    ``component_id`` is NULL and it is kept. Rows that share an id and a text
    are both kept or both not; ``text_key`` tells apart texts under one id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    rows = materialize(with_text_columns(source, partial(describe, n_bands=bands_for(percent)), DESCRIPTION, ["id", "text_key"], binary=True))
    same = ["bands", "sketch", "samples"]  # equal sets have equal descriptions
    sets = materialize(rows.filter("n_shingles > 0 AND id IS NOT NULL").groupBy("set_print").agg(
        F.min("id").alias("id"), *(F.any_value(c).alias(c) for c in same)
    ))

    def by_sketch(block):
        sketches = np.frombuffer(b"".join(block.column("sketch").to_pylist()), np.uint64).reshape(block.num_rows, -1)
        return sketch_groups(sketches, block.column("samples").to_numpy(), percent / 100 - MARGIN)

    def by_set(block):
        return exact_groups([shingles(t) for t in block.column("text").to_pylist()], percent)

    meeting = sets.select(F.explode("bands").alias("group"), "id")
    clusters = connected_components(in_blocks(meeting, sets.select("id", "sketch", "samples"), by_sketch))
    clusters = clusters.select(F.col("component").alias("group"), "id")
    texts = source.filter("id IS NOT NULL").join(if_small(clusters.select("id")), "id", "left_semi")
    linked = connected_components(in_blocks(clusters, texts.withColumn("text", F.col("text").cast("binary")), by_set))
    labels = sets.select("set_print", "id").join(linked, "id", "left").select("set_print", F.coalesce("component", "id").alias("component_id"))
    found = rows.select("id", "text_key", "set_print", "n_shingles").join(labels, "set_print", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"), "text_key",
    )


def keep_one(docs: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one of
    the lowest id. Of repeated rows of that document one stays."""
    found = materialize(near_duplicates(docs, percent, key, text))
    this = [key, "__text_key"]
    ids = found.select(F.col(key), F.col("text_key").alias("__text_key"), "kept").filter(F.col(key).isNotNull())
    keyed = docs.withColumn("__text_key", F.xxhash64(text))
    rest = keyed.join(if_small(ids.filter("NOT kept").select(this).distinct()), this, "left_anti")
    repeated = ids.filter("kept").groupBy(this).count().filter("count > 1").drop("count")
    if not repeated.isEmpty():
        rest = rest.join(repeated, this, "left_anti").unionByName(rest.join(repeated, this, "left_semi").dropDuplicates(this))
    return rest.select(docs.columns)


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the
    one to keep."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("text_key")
