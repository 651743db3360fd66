"""Toxicity scores from a weighted lexicon.

The lexicon is learnt from labelled documents and matched by Aho-Corasick
in folded text: lower case, no accents, letters of other scripts and digits
that pass for a Latin letter replaced by it. Weights add up over a text,
phrases known to be harmless are left out, and the sum is set against the
text's length.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from ..session import materialize, read_table, ship_package
from .texts import labelled_sample, pieces, remainder, with_text_columns

#: Letters of other scripts that look like a Latin one.
HOMOGLYPHS = dict(zip("авекмнорстухіјѕԁɡαβεικνορτυχω", "abekmhopctyxijsdgabeikvoptuxw"))
#: Digits and signs written for a letter. l and 1 both stand for i, and i for l.
LOOKALIKES = dict(zip("0134578@$l", "oieastbasi"))
#: Harmless phrases that hold a word which is an insult elsewhere.
HARMLESS = ("trash can", "trash bag", "trash bin", "pond scum", "clown fish")
#: Labelled documents of each class that the lexicon is learnt from, at most.
SAMPLE = 2_000
#: A term must turn up in this many different surroundings in toxic texts.
LEAST_SUPPORT = 8
#: And be so many times likelier there (natural logarithm).
LEAST_WEIGHT = 3.5
#: Beginnings of words that are tried as terms.
SHORTEST, LONGEST = 4, 10


class Folding(dict):
    """Translation table from any character to folded letters or a space."""

    def __missing__(self, code: int) -> str:
        out = ""
        for c in unicodedata.normalize("NFKD", chr(code)).lower():
            c = HOMOGLYPHS.get(c, c)
            out += LOOKALIKES.get(c) or (c if c.isalnum() else "" if unicodedata.combining(c) else " ")
        self[code] = out
        return out


FOLDING = Folding()


def fold(text: str) -> str:
    """``text`` as folded words, each with a space before and after it."""
    return f" {text.translate(FOLDING)} "


@dataclass
class Lexicon:
    """Weights of word beginnings, harmless phrases, and the length-normalised
    sum of weights at which a text is as likely toxic as not."""

    weights: dict[str, float]
    harmless: tuple[str, ...] = HARMLESS
    cut: float = 1.0

    def __post_init__(self):
        self.matcher = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            self.matcher.add_word(" " + term, (len(term) + 1, weight))
        for phrase in self.harmless:
            self.matcher.add_word(folded := fold(phrase), (len(folded), 0.0))
        self.matcher.make_automaton()

    def __reduce__(self):
        return Lexicon, (self.weights, self.harmless, self.cut)

    def strength(self, text: str | None) -> float:
        """Sum of the weights of the terms in a text over the root of its words."""
        if not text or not self.weights:
            return 0.0
        folded = fold(text)
        found = [(end - size + 1, end, weight) for end, (size, weight) in self.matcher.iter(folded)]
        if not found:
            return 0.0
        spared = [(a, b) for a, b, weight in found if not weight]
        total = sum(w for at, _, w in found if w and not any(a <= at < b for a, b in spared))
        return total / math.sqrt(len(folded.split()))

    def score(self, text: str | None) -> float:
        """0 to 1; 0.5 at the cut, and 0 for a text without any term."""
        x = self.strength(text)
        return x / (x + self.cut)


def surroundings(sample: DataFrame) -> DataFrame:
    """``word, label, places``: in how many different surroundings (the word
    before and after) each folded word stands. Copies of a text add nothing."""
    ship_package(sample.sparkSession)

    def run(batches):
        for batch in batches:
            for part in pieces(batch, "text"):
                seen = set()
                for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                    words = ["", *fold(text or "").split(), ""]
                    seen.update(zip(words[1:], words, words[2:], [label] * len(words)))
                seen = [x for x in seen if x[0]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[0] for x in seen], pa.string()), pa.array([f"{x[1]} {x[2]}" for x in seen], pa.string()),
                     pa.array([x[3] for x in seen], pa.int32())], names=["word", "around", "label"])

    found = sample.mapInArrow(run, "word string, around string, label int")
    return found.select("word", "label", F.xxhash64("around").alias("around")).distinct().groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )


def choose(terms: Iterable[tuple[str, int, int]], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Terms to keep, with their weights, of ``(beginning, toxic, clean)``.

    Of beginnings of each other the longest that still has nearly all the
    toxic places stands for them, so that a word counts once.
    """
    weight = {t: math.log((a + 0.5) / (n_toxic + 1)) - math.log((b + 0.5) / (n_clean + 1)) for t, a, b in terms}
    places = {t: a for t, a, _ in terms if weight[t] >= LEAST_WEIGHT}
    kept: dict[str, float] = {}
    for term in sorted(places, key=lambda t: (len(t), t)):
        if any(term.startswith(k) for k in kept):
            continue
        longer = [t for t in places if t.startswith(term) and places[t] >= 0.95 * places[term]]
        term = max(longer, key=len)
        kept[term] = weight[term]
    return kept


def best_cut(strengths: np.ndarray, labels: np.ndarray) -> float:
    """The value that parts toxic from clean strengths with the fewest errors."""
    order = np.argsort(strengths, kind="stable")
    x, y = np.r_[0.0, strengths[order]], labels[order]
    errors = np.r_[0, np.cumsum(y)] + (len(y) - y.sum()) - np.r_[0, np.cumsum(1 - y)]
    errors[:-1][x[:-1] == x[1:]] = len(y) + 1  # equal strengths can't be parted
    at = int(np.argmin(errors))
    return float((x[at] + x[min(at + 1, len(x) - 1)]) / 2) or 1.0


def learn_lexicon(docs: DataFrame, labels: DataFrame, train, sample: int = SAMPLE) -> Lexicon:
    """A lexicon from at most ``sample`` labelled documents of each class.

    ``train`` says which label rows may be used, by ``doc_id``. Without toxic
    examples the lexicon is empty and every score is 0.
    """
    rows = materialize(labelled_sample(docs, labels, "toxic", train, sample))
    words = materialize(surroundings(rows))
    n_toxic, n_clean = rows.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    if not n_toxic:
        return Lexicon({})
    begun = words.withColumn(
        "term", F.explode(F.expr(f"transform(sequence({SHORTEST}, {LONGEST}), n -> left(word, n))"))
    ).filter(F.length("word") >= SHORTEST).distinct()
    terms = begun.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter(
        (F.col("toxic") >= LEAST_SUPPORT) & (F.col("toxic") > 4 * F.col("clean"))
    )
    weights = choose([tuple(r) for r in terms.collect()], n_toxic, n_clean or 0)
    spared = begun.filter(F.col("term").isin(list(weights)) & (F.col("toxic") == 0) & (F.col("clean") > 1)).select("word").distinct()
    lexicon = Lexicon(weights, (*HARMLESS, *(r[0] for r in spared.collect())))
    strengths = with_text_columns(rows, lambda t: [[lexicon.strength(x) for x in t]], [StructField("strength", DoubleType())], ["label"])
    found = strengths.toPandas()
    lexicon.cut = best_cut(found["strength"].to_numpy(), found["label"].to_numpy())
    return lexicon


def score(
    docs: DataFrame, lexicon: Lexicon, text: str = "text", keep: list[str] | None = None, into: str = "score"
) -> DataFrame:
    """``docs`` with a score from 0 to 1. NULL and empty texts score 0.

    One pass over whole texts, without a shuffle.
    """
    return with_text_columns(docs, lambda t: [[lexicon.score(x) for x in t]], [StructField(into, DoubleType())], keep, text)


def is_held_out() -> Column:
    """Documents that no lexicon is learnt from, to measure it on."""
    return F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))


def train_rows() -> Column:
    return remainder("doc_id", 5) != 0


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a lexicon learnt from the labels of
    four fifths of them."""
    docs = read_table(spark, folder, "documents")
    lexicon = learn_lexicon(docs, read_table(spark, folder, "labels"), train_rows())
    return score(docs, lexicon, keep=["doc_id"]).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
