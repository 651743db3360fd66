"""Benchmark decontamination with spaced seeds.

A seed is a window of words of which a fixed mask ignores some, so a passage
still matches when words at ignored places were changed. Seeds of the
benchmark are looked up at every word of every text; around each hit the text
and the benchmark item are compared word by word, allowing substitutions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField

from ..session import read_table, ship_package
from .texts import HASHES, mix, pieces, with_text_columns

#: Words of a window that are compared (1) and ignored (0). Every overlap that
#: the limits below accept fits one of them somewhere, wherever its changes are.
MASKS = ("1101111", "1111101", "10110111", "111010011", "111001101", "1100010111")
#: Items of fewer words turn up by chance and prove nothing.
SHORTEST_ITEM = 8
#: An overlap has this many words, or the whole item if it is shorter, ...
LEAST_WORDS = 13
#: ... of which this share is equal.
LEAST_EQUAL = 0.8
#: Words of benchmark text that one pass over the corpus looks for.
BLOCK_WORDS = 2_000_000
#: Pairs of a word in a text and one in an item that are held at once.
PAIRS = 200_000

WORD = re.compile(r"\w+")


def word_hashes(text: str | None) -> np.ndarray:
    """Hashed words of a text, in small letters and without punctuation."""
    return HASHES.of(WORD.findall((text or "").lower()))


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash for each place where ``mask`` fits."""
    n = len(words) - len(mask) + 1
    out = np.full(max(n, 0), len(mask), np.uint64)
    for k, used in enumerate(mask):
        if used == "1" and n > 0:
            out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    return mix(out)


@dataclass
class SeedTable:
    """Seeds of one mask, sorted, and where they stand: in which item and at
    which word. ``seen`` tells quickly that a seed isn't there."""

    mask: str
    keys: np.ndarray
    item: np.ndarray
    place: np.ndarray
    seen: np.ndarray

    @classmethod
    def of(cls, mask: str, items: list[int], words: list[np.ndarray]) -> SeedTable:
        found = [seeds(words[i], mask) for i in items]
        keys = np.concatenate([np.empty(0, np.uint64), *found])
        item = np.repeat(np.array(items, np.int32), [len(f) for f in found])
        place = np.concatenate([np.empty(0, np.int32), *(np.arange(len(f), dtype=np.int32) for f in found)])
        seen = np.zeros(1 << min(22, max(12, (8 * len(keys)).bit_length())), bool)
        seen[keys & np.uint64(len(seen) - 1)] = True
        order = np.argsort(keys, kind="stable")
        return cls(mask, keys[order], item[order], place[order], seen)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words at which a seed begins that is in the table, and its rows there."""
        mine = seeds(words, self.mask)
        at = np.flatnonzero(self.seen[mine & np.uint64(len(self.seen) - 1)])
        first, last = (np.searchsorted(self.keys, mine[at], side) for side in ("left", "right"))
        hit = last > first
        return at[hit], first[hit], last[hit]


@dataclass
class SeedIndex:
    """The seeds of benchmark items that have at least ``shortest`` words."""

    ids: list
    words: list[np.ndarray]
    shortest: int = SHORTEST_ITEM
    tables: list[SeedTable] = field(default_factory=list)

    def __post_init__(self):
        sizes = [len(w) for w in self.words]
        masks = {mask: [i for i, n in enumerate(sizes) if n >= max(self.shortest, 1)] for mask in MASKS}
        # an item shorter than every mask is looked for as a whole
        for n in {n for n in sizes if max(self.shortest, 1) <= n < min(map(len, MASKS))}:
            masks["1" * n] = [i for i, size in enumerate(sizes) if size == n]
        self.tables = [SeedTable.of(mask, items, self.words) for mask, items in masks.items()]

    def overlaps(self, texts: list[str | None]) -> list[list[tuple]]:
        """For each text ``(item id, first word, words, equal words)``: its
        longest overlap with each item."""
        words = [word_hashes(t) for t in texts]
        starts, joined = np.cumsum([0, *map(len, words)]), np.concatenate([np.empty(0, np.uint64), *words])
        best: dict[tuple[int, int], tuple] = {}
        for table in self.tables:
            at, first, last = table.find(joined)
            text = np.searchsorted(starts, at, "right") - 1
            while len(at):
                n = 1 + int(np.searchsorted(np.cumsum(last - first), PAIRS))
                rows = np.concatenate([np.arange(a, b) for a, b in zip(first[:n], last[:n])])
                of = np.repeat(np.arange(len(at[:n])), last[:n] - first[:n])
                shift = at[of] - starts[text[of]] - table.place[rows]
                self._compare(words, distinct(text[of], table.item[rows], shift), best)
                at, first, last, text = at[n:], first[n:], last[n:], text[n:]
                if len(at):  # many repeated words: leave out those whose items are found whole
                    kinds = zip(*(x.tolist() for x in distinct(text, first, last)))
                    more = {(t, a) for t, a, b in kinds if any(self._can_grow(words, best, t, i) for i in set(table.item[a:b].tolist()))}
                    left = np.array([key in more for key in zip(text.tolist(), first.tolist())])
                    at, first, last, text = (x[left] for x in (at, first, last, text))
        found: list[list[tuple]] = [[] for _ in texts]
        for (text, item), overlap in sorted(best.items()):
            found[text].append((self.ids[item], *overlap))
        return found

    def _can_grow(self, words: list[np.ndarray], best: dict, text: int, item: int) -> bool:
        most = min(len(words[text]), len(self.words[item]))
        return best.get((text, item), (0, 0, 0))[1:] < (most, most)

    def _compare(self, words: list[np.ndarray], diagonals: np.ndarray, best: dict) -> None:
        """Lay items over texts, the largest possible overlaps first."""
        text, item, shift = diagonals
        sizes, lengths = np.array([len(w) for w in self.words]), np.array([len(w) for w in words])
        room = np.minimum(sizes[item], lengths[text] - shift) - np.maximum(0, -shift)
        order = np.argsort(-room, kind="stable")
        for t, i, by, most in np.stack([text, item, shift, room]).T[order].tolist():
            known = best.get((t, i), (0, 0, 0))
            if (most, most) > known[1:]:
                found = best_stretch(words[t], self.words[i], by)
                if found and found[1:] > known[1:]:
                    best[t, i] = found


def distinct(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct rows of three columns of whole numbers, in order."""
    low = c.min()
    width, span = int(b.max()) + 1, int(c.max() - low) + 1
    rest, c = np.divmod(np.unique((a.astype(np.int64) * width + b) * span + (c - low)), span)
    return *np.divmod(rest, width), c + low


def best_stretch(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """Longest stretch of ``item``, laid over ``text`` at ``shift``, that
    begins and ends in equal words and has enough of them; None if too short."""
    a, b = max(0, -shift), min(len(item), len(text) - shift)
    equal = text[a + shift : b + shift] == item[a:b]
    at = np.flatnonzero(equal)
    need = min(LEAST_WORDS, len(item))
    if len(at) < LEAST_EQUAL * need:
        return None
    # value of word i: how far equal words are ahead of the share they need;
    # the farthest end whose value is no lower than at the start
    ahead = np.r_[0, np.cumsum(equal - LEAST_EQUAL)]
    latest = np.maximum.accumulate(ahead[at + 1][::-1])[::-1]
    last = at[np.searchsorted(-latest, -(ahead[at] - 1e-9), "right") - 1]
    longest = int(np.argmax(last - at))
    start, end = int(at[longest]), int(last[longest]) + 1
    if end - start < need:
        return None
    return start + a + shift, end - start, int(equal[start:end].sum())


def benchmark_blocks(spark: SparkSession, benchmark: DataFrame, shortest: int) -> Iterator[Broadcast]:
    """Broadcast seed indexes of the items (``item_id``, ``text``), in blocks
    of bounded size."""
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // (4 * BLOCK_WORDS)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield spark.sparkContext.broadcast(SeedIndex([r[0] for r in rows], [word_hashes(r[1]) for r in rows], shortest))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = SHORTEST_ITEM
) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, equal_words``: the documents
    that hold a passage of a benchmark item, once for each item.

    The benchmark is small next to the corpus, so its seeds go to every task,
    in blocks of bounded size: a larger benchmark takes more passes, and no
    text is shuffled. NULL and empty texts, and items of fewer than
    ``shortest`` words, overlap with nothing.
    """
    ship_package(docs.sparkSession)
    types = [docs.schema[key].dataType, benchmark.schema["item_id"].dataType]
    out = f"`{key}` {types[0].simpleString()}, item_id {types[1].simpleString()}, first_word long, n_words long, equal_words long"
    narrow = docs.select(key, F.col(text).alias("__text"))
    return reduce(DataFrame.unionByName, (
        narrow.mapInArrow(_search(index, key), out) for index in benchmark_blocks(docs.sparkSession, benchmark, shortest)
    ))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", shortest: int = SHORTEST_ITEM) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark.
    The same search as ``find_overlaps``; NULL and empty texts stay."""
    for index in benchmark_blocks(docs.sparkSession, benchmark, shortest):
        held = lambda texts, index=index: [[bool(found) for found in index.value.overlaps(texts)]]
        docs = with_text_columns(docs, held, [StructField("__leaks", BooleanType())], text=text).filter("NOT __leaks").drop("__leaks")
    return docs


def _search(index, key):
    def run(batches):
        for batch in batches:
            for part in pieces(batch, "__text"):
                keys, texts = part.column(0), part.column(1).to_pylist()
                found = [(i, *overlap) for i, overlaps in enumerate(index.value.overlaps(texts)) for overlap in overlaps]
                rows, *columns = zip(*found) if found else [()] * 5
                names = ["item_id", "first_word", "n_words", "equal_words"]
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)], names=[key, *names]
                )

    return run


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, and which."""
    return find_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
