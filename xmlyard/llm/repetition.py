"""Quality rules on repetition: how much of a text lies in repeated lines and
in repeated runs of words, found with rolling hashes of several lengths."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from ..session import read_table
from .texts import HASHES, mix, with_text_columns

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
#: UTF-8 bytes that continue a character.
CONTINUING = bytes(range(0x80, 0xC0))
#: Length of the runs whose words the base rule counts.
BASE_RUN = 8
#: Largest share of a text's characters in repeated runs of so many words.
RUN_LIMITS = {5: 0.45, 10: 0.35, 20: 0.30}
#: Largest share of a text's characters in lines that repeat an earlier one.
LINE_LIMIT = 0.30
#: Most characters of ``SYMBOLS`` for each word, as in strings of ### or $$$.
SYMBOL_LIMIT = 0.5
#: Fewest words, and the largest percentage of them in repeated runs.
LEAST_WORDS, BASE_PERCENT = 20, 30

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["dup_line_share", *(f"dup_{n}_word_share" for n in RUN_LIMITS)]


def characters(text: bytes) -> int:
    return len(text.translate(None, CONTINUING))


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and their characters."""
    seen = Counter(line for line in text.split(b"\n") if line.strip(SPACES))
    again = [(line, n - 1) for line, n in seen.items() if n > 1]
    return sum(n for _, n in again), sum(n * characters(line) for line, n in again)


def in_repeated_runs(hashes: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """For every word, whether it lies in a run of ``length`` words that its
    text holds twice or more."""
    n = len(hashes) - length + 1
    covered = np.zeros(len(hashes), bool)
    if n < 2:
        return covered
    rolled = owner[:n].astype(np.uint64)
    for k in range(length):  # a hash of the run and the text it is in
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    rolled = mix(rolled)
    whole = owner[:n] == owner[length - 1 :]
    ordered = np.sort(rolled[whole])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return covered
    at = np.minimum(np.searchsorted(twice, rolled), len(twice) - 1)
    starts = np.flatnonzero((twice[at] == rolled) & whole)
    edges = np.bincount(starts, minlength=len(hashes) + 1) - np.bincount(starts + length, minlength=len(hashes) + 1)
    return np.cumsum(edges[:-1]) > 0


def measure(texts: list[bytes | None]) -> list[list]:
    """The columns ``COUNTS`` and ``SHARES`` of some texts."""
    texts = [t or b"" for t in texts]
    split = [t.split() for t in texts]  # bytes split at ASCII white space only
    n_words = np.fromiter(map(len, split), np.int64, len(split))
    words = [w for ws in split for w in ws]
    owner = np.repeat(np.arange(len(texts)), n_words)
    hashes = mix(HASHES.of(words))
    word_chars = np.array([characters(t.translate(None, SPACES)) for t in texts], np.int64)
    sizes = np.fromiter(map(characters, words), np.int64, len(words))
    lines = [repeated_lines(t) for t in texts]
    per_text = lambda values: np.bincount(owner, values, len(texts))
    whole = np.maximum(word_chars, 1)
    return [
        n_words, word_chars, [len(t) - len(t.translate(None, SYMBOLS)) for t in texts], [n for n, _ in lines],
        per_text(in_repeated_runs(hashes, owner, BASE_RUN)).astype(np.int64),
        np.array([c for _, c in lines]) / np.maximum([characters(t) for t in texts], 1),
        *(per_text(in_repeated_runs(hashes, owner, n) * sizes) / whole for n in RUN_LIMITS),
    ]


def repetition(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with counts of words, symbols and repetitions, the shares of
    characters in repeated lines and runs, and ``repetitive``: whether one of
    the shares, or the number of symbols for each word, is over its limit.

    NULL and empty texts have counts and shares of 0. One pass over whole
    texts, without a shuffle.
    """
    fields = [StructField(c, LongType()) for c in COUNTS] + [StructField(c, DoubleType()) for c in SHARES]
    limits = dict(zip(SHARES, [LINE_LIMIT, *RUN_LIMITS.values()]))
    over = [F.col(c) > limit for c, limit in limits.items()]
    over.append(F.col("n_symbols") > SYMBOL_LIMIT * F.col("n_words"))
    measured = with_text_columns(docs, measure, fields, keep, text, binary=True)
    return measured.withColumn("repetitive", F.array_contains(F.array(*over), True))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts of every document and whether it passes the rules: enough
    words, few of them in repeated runs, and no excessive repetition."""
    found = repetition(read_table(spark, folder, "documents"), keep=["doc_id"])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > BASE_PERCENT * F.col("n_words"))
    return found.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & ~F.col("repetitive")).alias("kept"), *SHARES)
