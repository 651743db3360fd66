"""Near-duplicates and benchmark passages against brute force; the pipeline."""

import itertools
import random
import re
import time

import corpus_pipeline
import numpy as np
import pytest
from odd_texts import prose

from xmlyard.llm import decontaminate, near_duplicates
from xmlyard.llm.components import connected_components


def edited(text, n, seed):
    """``text`` with ``n`` words replaced."""
    rnd, words = random.Random(seed), text.split(" ")
    for _ in range(n):
        words[rnd.randrange(len(words))] = f"w{rnd.randrange(10**6)}"
    return " ".join(words)


def brute_components(rows, percent=85):
    sets = {}
    for i, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    low = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if low[a] > low[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    low[a], changed = low[b], True
    return low


@pytest.fixture(scope="module")
def corpus():
    rows = [(i, prose(i, 150)) for i in range(40)]
    rows += [(100 + i, edited(prose(i % 12, 150), i % 5, i)) for i in range(90)]
    return rows + [(300, None), (301, ""), (302, "one two"), (303, "ONE  two"), (304, "two one"), (-5, prose(3, 150).upper())]


def test_groups_equal_brute_force(spark, corpus):
    got = near_duplicates.near_duplicates(spark.createDataFrame(corpus, "doc_id long, text string")).collect()
    want = brute_components(corpus)
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


@pytest.mark.parametrize("percent", [70, 80, 85, 95])
def test_sets_at_the_threshold_share_a_band(percent):
    shared = (percent / 100) ** near_duplicates.BAND_SIZE
    texts = [prose(1, 50).encode(), None]
    n_bands = {len(row) for row in near_duplicates.describe(texts, near_duplicates.bands_for(percent))[2]}
    assert n_bands == {near_duplicates.bands_for(percent)}
    assert (1 - shared) ** min(n_bands) <= 1e-5


def test_large_groups_are_compared_in_blocks(spark, corpus, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    got = near_duplicates.near_duplicates(spark.createDataFrame(corpus, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == brute_components(corpus)


def test_groups_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicates.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r["component_id"] for r in rows if r["doc_id"] is None} == {None}
    assert near_duplicates.near_duplicates(no_docs).count() == 0
    kept = near_duplicates.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = sorted((r["doc_id"] for r in kept.collect()), key=str)
    # -9, 1 and 1 share a text; the other text under id 1 stays, and rows without an id
    assert ids == sorted([-9, 1, 2, 3, 4, 5, 6, 7, 8, None, None], key=str)
    assert near_duplicates.keep_one(no_docs).count() == 0


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, prose(1, 50)), (1, prose(1, 50)), (2, prose(2, 50))]
    assert near_duplicates.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).count() == 2


def test_components_of_a_long_chain(spark):
    ids = list(range(200))
    random.Random(1).shuffle(ids)
    edges = list(zip(ids, ids[1:])) + [(500, 501), (501, 501), (501, 500)]
    got = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert sorted((r["id"], r["component"]) for r in got) == [(i, 0) for i in range(200)] + [(500, 500), (501, 500)]


def test_passages_are_found_despite_substitutions(spark):
    items = [(i, prose(900 + i, 40)) for i in range(20)] + [(50, "too short"), (51, None), (52, "")]
    docs = [(i, prose(i, 100)) for i in range(30)]
    docs += [(100 + i, f"{prose(i, 30)} {edited(prose(900 + i, 40).replace(chr(10), ' '), i // 5, i)} {prose(i + 40, 30)}") for i in range(20)]
    docs += [(200, prose(900, 40).upper().replace(" ", ", "))]
    got = decontaminate.find_overlaps(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(100 + i, i) for i in range(20)} | {(200, 0)}
    assert {r["first_word"] for r in got if r["doc_id"] < 105} == {30}


def accepted_patterns(n):
    """Which of ``n`` words are equal, for every overlap that is accepted: a
    whole item below 13 words begins and ends in equal ones. Of a longer overlap
    than 25 words, one half is accepted too."""
    inner = range(1, n - 1) if n < decontaminate.LEAST_WORDS else range(n)
    for places in itertools.combinations(inner, int(n * (1 - decontaminate.LEAST_EQUAL) + 1e-9)):
        yield sum(1 << i for i in range(n) if i not in places)


@pytest.mark.parametrize("n", range(8, 26))
def test_masks_hit_every_accepted_overlap(n):
    patterns = np.array(list(accepted_patterns(n)))
    hit = np.zeros(len(patterns), bool)
    for mask in decontaminate.MASKS:
        for at in range(n - len(mask) + 1):
            hit |= (patterns >> at) & int(mask, 2) == int(mask, 2)
    assert hit.all()


def test_overlaps_equal_laying_items_everywhere():
    rnd = random.Random(6)
    words = lambda n: [rnd.choice("abcdefgh") * 3 for _ in range(n)]
    items, texts = [words(rnd.randrange(5, 40)) for _ in range(12)], []
    for _ in range(60):
        copy = [w if rnd.random() < 0.85 else "new" for w in rnd.choice(items)]
        texts.append(words(rnd.randrange(20)) + copy + words(rnd.randrange(20)))
    hashed = [decontaminate.word_hashes(" ".join(i)) for i in items]
    index = decontaminate.SeedIndex(list(range(len(items))), hashed)
    for text, found in zip(texts, index.overlaps([" ".join(t) for t in texts])):
        mine, expected = decontaminate.word_hashes(" ".join(text)), {}
        for i, item in enumerate(hashed):
            laid = [decontaminate.best_stretch(mine, item, by) for by in range(-len(item), len(text))] if len(item) >= 8 else []
            if any(laid):
                expected[i] = max(o[1:] for o in laid if o)
        assert {i: overlap for i, _, *overlap in found} == {i: list(o) for i, o in expected.items()}


def test_repeated_words_take_little_time():
    index = decontaminate.SeedIndex([1], [decontaminate.word_hashes("la " * 1_000)])
    started = time.time()
    assert index.overlaps(["la " * 10_000, "la " * 500]) == [[(1, 0, 1000, 1000)], [(1, 0, 500, 500)]]
    assert time.time() - started < 5


def test_short_items_on_request(spark):
    docs = spark.createDataFrame([(1, "so it said three short words here")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Three short words"), (8, "")], "item_id long, text string")
    assert decontaminate.find_overlaps(docs, items).count() == 0
    assert [tuple(r) for r in decontaminate.find_overlaps(docs, items, shortest=3).collect()] == [(1, 7, 3, 3, 3)]


def test_overlaps_of_odd_rows(odd_docs, no_docs, spark):
    items = spark.createDataFrame([(1, prose(1, 60)), (None, prose(3, 60)), (2, None)], "item_id long, text string")
    got = decontaminate.find_overlaps(odd_docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got if r["doc_id"]) == [(-9, 1), (1, 1), (1, 1), (6, None)]
    rest = decontaminate.drop_contaminated(odd_docs, items)
    assert rest.columns == odd_docs.columns and rest.count() == odd_docs.count() - len(got)
    assert decontaminate.find_overlaps(no_docs, items).count() == 0
    assert decontaminate.drop_contaminated(odd_docs, items.limit(0)).count() == odd_docs.count()


def test_every_pipeline_stage_takes_odd_rows(spark, odd_docs, no_docs, scratch):
    labels = spark.createDataFrame([(1, 1, 0), (None, None, None), (6, 0, 1)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, prose(77, 60))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    from pyspark.sql import functions as F

    for docs in (odd_docs.withColumn("lang", F.lit(None).cast("string")), no_docs.withColumn("lang", F.lit("en"))):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, scratch).columns == docs.columns
        assert corpus_pipeline.tokenize(spark, docs, scratch).filter("NOT round_trip").count() == 0
        docs.write.mode("overwrite").parquet(f"{scratch}/documents.parquet")
        corpus_pipeline.run(spark, scratch).collect()
