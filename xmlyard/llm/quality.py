"""Quality classifier: an additive model with pairwise interactions.

Shallow trees are boosted one feature at a time, over and over, and summed
into a lookup table for each feature, then for the feature pairs that explain
most of the rest. A document's score is a sum of table entries.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from ..session import read_table
from .texts import HASHES, labelled_sample, remainder, with_text_columns

#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE = 8_000
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 60, 30, 6
RATE, SHRINK, LEAVES = 0.2, 5.0, 4

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = b"0123456789"
SYMBOLS = b"#*$%&|<>{}[]\\^~_=+@/"
MARKS = b".,;:'\"()-"
FEATURES = [
    "log_words", "word_length", "distinct_words", "repeated_next", "repeated_apart", "upper_share", "digit_share",
    "symbols_per_word", "marks_per_word", "exclamations_per_word", "words_per_line", "other_letters",
]


def features(texts: list[bytes | None]) -> np.ndarray:
    """A row of ``FEATURES`` for each text; zeros for a text without a word."""
    out = np.zeros((len(texts), len(FEATURES)))
    for row, text in zip(out, texts):
        words = (text or b"").split()
        if not words:
            continue
        n, size = len(words), len(text)
        count = lambda chars: size - len(text.translate(None, chars))
        upper, lower = count(UPPER), count(LOWER)
        ids = HASHES.of(words)
        ordered = np.sort(ids[:-1] * np.uint64(3) + ids[1:])
        row[:] = (
            np.log(n), size / n, len(set(words)) / n, np.mean(ids[1:] == ids[:-1]) if n > 1 else 0,
            np.mean(ordered[1:] == ordered[:-1]) if n > 2 else 0, upper / max(upper + lower, 1), count(DIGITS) / size,
            count(SYMBOLS) / n, count(MARKS) / n, text.count(b"!") / n, n / (text.count(b"\n") + 1),
            sum(map(text.count, (b"\xc3", b"\xd0", b"\xe4"))) / size,
        )
    return out


def leaf_values(grad: np.ndarray, hess: np.ndarray, leaves: int = LEAVES) -> np.ndarray:
    """The value of a shallow tree for every bin of one feature, grown by
    splitting the leaf that gains most."""
    g, h = np.r_[0, np.cumsum(grad)], np.r_[0, np.cumsum(hess)]
    worth = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + SHRINK)
    cuts = [0, len(grad)]
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gain = worth(a, at) + worth(at, b) - worth(a, b)
                best = max(best, (float(gain.max()), int(at[gain.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.empty(len(grad))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + SHRINK)
    return out


def pair_values(grad: np.ndarray, hess: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree with one cut on each of two features, and its gain."""
    corner = lambda m: np.pad(m.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    n = len(grad)
    inner = np.ix_(range(1, n), range(1, n))

    def quarters(m):
        """Sums over the four quarters around every possible crossing."""
        s = corner(m)
        above, left, first = s[1:n, n:], s[n:, 1:n], s[inner]
        return np.stack([first, above - first, left - first, s[n, n] - above - left + first])

    g, h = quarters(grad), quarters(hess)
    gain = (g**2 / (h + SHRINK)).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    a, b, c, d = g[:, i, j] / (h[:, i, j] + SHRINK)
    i, j, best = i + 1, j + 1, float(gain[i, j])
    out = np.empty_like(grad)
    out[:i, :j], out[:i, j:], out[i:, :j], out[i:, j:] = a, b, c, d
    return out, best


@dataclass
class AdditiveModel:
    """Lookup tables over binned features."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(x)
        total = self.base + self.tables[np.arange(len(self.edges)), bins].sum(1)
        coarse = bins * PAIR_BINS // BINS
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost the tables on features ``x`` and labels ``y`` (0 or 1). With no
    rows every score is 0.5."""
    n_features = len(FEATURES)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.array([]) for f in range(n_features)]
    rate = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(float(np.log(rate / (1 - rate))), edges, np.zeros((n_features, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if not len(x):
        return model
    bins = model.bins(x)
    total = np.full(len(y), model.base)

    def slopes(cells, size):
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, y - p, size), np.bincount(cells, p * (1 - p), size)

    for _ in range(ROUNDS):
        for f in range(n_features):
            step = RATE * leaf_values(*slopes(bins[:, f], BINS))
            model.tables[f] += step
            total += step[bins[:, f]]
    coarse = bins * PAIR_BINS // BINS
    cells = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a, b in combinations(range(n_features), 2)}
    grid = lambda pair: [s.reshape(PAIR_BINS, PAIR_BINS) for s in slopes(cells[pair], PAIR_BINS**2)]
    model.pairs = sorted(cells, key=lambda pair: -pair_values(*grid(pair))[1])[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for k, pair in enumerate(model.pairs):
            step = RATE * pair_values(*grid(pair))[0]
            model.pair_tables[k] += step
            total += step.ravel()[cells[pair]]
    return model


def learn_model(docs: DataFrame, labels: DataFrame, train: Column, sample: int = SAMPLE) -> AdditiveModel:
    """A model from at most ``sample`` labelled documents of each class whose
    label rows ``train`` allows. Only their features come to the driver."""
    rows = labelled_sample(docs, labels, "quality", train, sample)
    found = with_text_columns(
        rows, lambda t: [features(t).tolist()], [StructField("features", ArrayType(DoubleType()))], ["label"], binary=True
    ).toPandas()
    x = np.array(found["features"].tolist()).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)  # the same model, whatever order the rows come in
    return fit(x[order], found["label"].to_numpy(float)[order])


def score(docs: DataFrame, model: AdditiveModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``: how likely the text is of good quality, from 0
    to 1. NULL and empty texts get the score of a text without words. One
    pass over whole texts, without a shuffle."""
    return with_text_columns(docs, lambda t: [model.score(features(t))], [StructField("score", DoubleType())], keep, text, binary=True)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model fitted on the labels of three
    quarters of them."""
    docs = read_table(spark, folder, "documents")
    part = remainder("doc_id", 4)
    model = learn_model(docs, read_table(spark, folder, "labels"), part != 2)
    return score(docs, model, keep=["doc_id"]).select(
        "doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
