"""Toxicity, quality and repetition: held-out accuracy and exact counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from odd_texts import prose
from pyspark.sql import functions as F

from xmlyard.llm import quality, repetition, toxicity

# Invented insults for the test, not real ones.
INSULTS = ["zorkel", "plimfer", "grunkit"]


@pytest.fixture(scope="module")
def judged(spark):
    rnd, docs, labels = random.Random(5), [], []
    for i in range(400):
        words = prose(i, 80).split(" ")
        if toxic := i % 4 == 0:
            for _ in range(4):
                words.insert(rnd.randrange(len(words)), rnd.choice(INSULTS))
        if junk := i % 5 == 0:
            words = [w + "###" for w in words]
        docs.append((i, " ".join(words)))
        labels.append((i, int(not junk), int(toxic)))
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def accuracy(scored, labels, column, cut=0.5):
    rows = scored.join(labels, "doc_id").filter("doc_id % 3 = 0").select("score", column).collect()
    return np.mean([(r[0] >= cut) == r[1] for r in rows])


def test_toxicity_on_held_out_rows(judged):
    docs, labels = judged
    lexicon = toxicity.learn_lexicon(docs, labels, F.col("doc_id") % 3 != 0)
    assert accuracy(toxicity.score(docs, lexicon), labels, "toxic") >= 0.98
    # disguised words are found, harmless phrases aren't
    assert lexicon.score("a river and a Zоrkеl stone") >= 0.5  # with Cyrillic letters
    assert lexicon.score("a river and a PL1MF3R stone") >= 0.5
    assert toxicity.Lexicon({"trash": 5.0}).score("put it into the trash can please") == 0
    assert toxicity.Lexicon({"trash": 5.0}).score("you are trash and can go") > 0.5


def test_toxicity_weakens_with_length():
    lexicon = toxicity.Lexicon({"zorkei": 5.0})
    assert lexicon.score("zorkel") > lexicon.score("zorkel " + prose(1, 100)) > lexicon.score("zorkel " + prose(1, 5000)) > 0


def test_toxicity_over_odd_rows(odd_docs, no_docs, judged):
    labels = judged[1]
    lexicon = toxicity.Lexicon({"river": 3.0})
    rows = toxicity.score(odd_docs, lexicon).select("text", "score").collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 and (r.text or r.score == 0) for r in rows)
    assert toxicity.learn_lexicon(no_docs, labels, F.lit(True)).score("zorkel") == 0
    assert toxicity.learn_lexicon(odd_docs, labels.limit(0), F.lit(True)).score("zorkel") == 0


def test_quality_on_held_out_rows(judged):
    docs, labels = judged
    model = quality.learn_model(docs, labels, F.col("doc_id") % 3 != 0)
    assert accuracy(quality.score(docs, model), labels, "quality", 0.7) >= 0.98


def test_quality_learns_an_interaction():
    rnd = np.random.default_rng(0)
    x = rnd.random((4000, len(quality.FEATURES)))
    y = ((x[:, 2] > 0.5) ^ (x[:, 7] > 0.5)).astype(float)  # neither feature tells anything alone
    model = quality.fit(x[:3000], y[:3000])
    assert np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.9


def test_quality_over_odd_rows(odd_docs, no_docs, judged):
    model = quality.learn_model(no_docs, judged[1], F.lit(True))
    rows = quality.score(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and all(r["score"] == 0.5 for r in rows)
    assert quality.score(no_docs, model).count() == 0


def brute_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


def test_repetition_counts_equal_brute_force(spark, odd_docs, no_docs):
    rnd = random.Random(3)
    texts = [None, "", "a b\u00a0c\x1cd", "é\n é\né #1 <b>"] + [
        "".join(rnd.choice(["ab ", "c ", "d\n", "é\t", "|"]) for _ in range(rnd.randrange(120))) for _ in range(80)
    ]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").unionByName(odd_docs.select("text"))
    for r in repetition.repetition(docs).collect():
        assert [r[c] for c in repetition.COUNTS] == brute_counts(r["text"])
    assert repetition.repetition(no_docs).count() == 0


def test_repetition_verdict(spark):
    texts = {"clean": prose(1, 200), "lines": (prose(2, 12) + "\n") * 9, "runs": " ".join([prose(3, 24).replace("\n", " ")] * 5), "symbols": "ab$$$ cd### " * 3 + prose(4, 5)}
    rows = repetition.repetition(spark.createDataFrame(list(texts.items()), "name string, text string")).collect()
    assert {r["name"]: r["repetitive"] for r in rows} == {"clean": False, "lines": True, "runs": True, "symbols": True}
