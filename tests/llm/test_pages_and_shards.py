"""URL verdicts, boilerplate lines and shards."""

import re
from collections import Counter, defaultdict

import numpy as np
from odd_texts import prose
from pyspark.sql import functions as F

from xmlyard.llm import boilerplate, sharding, url_filter


def brute_rule(url):
    m = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in url_filter.RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return host, path, max(fits, key=len, default=None)


def test_rules_equal_brute_force(spark):
    urls = [
        None, "", "no scheme.com/", "http://A.com", "http://a.com/", "HTTPS://WWW.Example.COM/en/x?y#z", "http://x.example.com/en/1", "http://notexample.com/en/",
        "http://xcom/", "http://b.net/es/", "http://b.net/fr?x", "http://b.net/de/", "http://c.org?u=http://a.com/", "x://y://z.com/", "http://a.com#/", "http://İ.net/fr/\n",
    ]
    rows = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert [(r["host"], r["path"], r["rule"]) for r in rows] == [brute_rule(u) for u in urls]
    assert all(r["verdict"] == url_filter.RULES[r["rule"]] for r in rows if r["rule"])


def test_models_judge_urls_without_a_rule(spark):
    rules = {"good.org/": "allow", "bad.org/": "block"}
    urls = [f"http://good.org/library/{i}/archive" for i in range(50)] + [f"http://bad.org/casino-bonus-{i}" for i in range(50)]
    unknown = ["http://other.net/library/archive", "http://other.net/casino-bonus"]
    df = spark.createDataFrame([(u, "own") for u in urls + unknown], "url string, host string")
    verdicts = {r["url"]: r["verdict"] for r in url_filter.judge_urls(df, rules=rules).collect()}
    assert [verdicts[u] for u in unknown] == ["allow", "block"]


def test_models_tell_words_apart_that_share_all_runs_of_three(spark):
    rules = {"aa.org/": "allow", "bb.org/": "block"}
    good, bad = ("xabcy", "zabcw"), ("xabcw", "zabcy")
    path = lambda words, i: "".join(f"/{words[(i + k) % 2]}/-" for k in range(2))
    urls = [f"http://{host}.org{path(words, i)}" for host, words in (("aa", good), ("bb", bad)) for i in range(40)]
    unknown = [f"http://cc.org{path(words, i)}" for words in (good, bad) for i in range(2)]
    df = spark.createDataFrame([(u,) for u in urls + unknown], "url string")
    verdicts = {r["url"]: r["verdict"] for r in url_filter.judge_urls(df, rules=rules).collect()}
    assert [verdicts[u] for u in unknown] == ["allow", "allow", "block", "block"]


def test_urls_without_evidence_are_allowed(spark):
    df = spark.createDataFrame([("http://x.org/",), (None,)], "url string")
    assert {r["verdict"] for r in url_filter.judge_urls(df).collect()} == {"allow"}
    assert url_filter.judge_urls(df.limit(0)).count() == 0


def test_boilerplate_equals_brute_force(spark):
    rows = [(i, "\n".join([f"Menu of {i % 2}", *prose(i, 40).split("\n"), " Legal notice " if i % 3 else ""]), f"s{i % 2}") for i in range(120)]
    pages, sizes = defaultdict(set), Counter(s for *_, s in rows)
    for i, text, site in rows:
        for line in text.split("\n"):
            if line.strip():
                pages[site, line.strip()].add(i)
    cut = {k for k, v in pages.items() if len(v) >= boilerplate.LEAST_PAGES and len(v) > 0.1 * sizes[k[0]]}
    want = {i: "\n".join(x for x in text.split("\n") if (site, x.strip()) not in cut) for i, text, site in rows}
    got = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), ratio=0.1).collect()
    assert len(cut) == 4 and {r["doc_id"]: r["text"] for r in got} == want


def test_copies_keep_their_text(spark):
    rows = [(i, prose(7, 90), "s") for i in range(50)] + [(99, prose(8, 90), "s")]
    got = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["text"] for r in got} == {prose(7, 90), prose(8, 90)}


def test_short_pages_and_copies_lose_the_site_menu(spark):
    menu = "Home | Products | About us | Contact"
    bodies = [prose(i, 60) for i in range(60)] + [f"Page {i}" for i in range(5)] + [prose(99, 60)] * 40
    rows = [(i, f"{menu}\n{body}", "s") for i, body in enumerate(bodies)]
    got = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == dict(enumerate(bodies))
    assert {r["cut_lines"] for r in got} == {1}


def test_a_site_of_short_pages_loses_its_menu(spark):
    menu = "Home | Products | About us\nShop | Blog | Contact\nImprint and privacy notice"
    bodies = [f"{word} page {i}" for i, word in enumerate(prose(5, 200).split())]
    rows = [(i, f"{menu}\n{body}", "s") for i, body in enumerate(bodies)]
    got = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: (r["text"], r["cut_lines"]) for r in got} == {i: (body, 3) for i, body in enumerate(bodies)}


def test_near_copies_keep_their_text(spark):
    texts = []
    for i in range(60):
        words = re.split("( |\n)", prose(7, 120))
        words[i * 4] = f"changed{i}"
        texts.append("".join(words))
    rows = [(i, f"Home | Contact\n{t}", "s") for i, t in enumerate(texts + [prose(100 + i, 60) for i in range(80)])]
    got = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r["text"] == rows[r["doc_id"]][1].partition("\n")[2] for r in got)


def test_boilerplate_over_odd_rows(odd_docs, no_docs):
    got = boilerplate.drop_boilerplate(odd_docs)
    assert sorted(got.columns) == sorted(odd_docs.columns)
    assert got.count() == odd_docs.count() and got.filter("text IS NULL").count() == 2
    assert {r["keys"] for r in got.collect()} == {"own"}
    assert boilerplate.drop_boilerplate(no_docs).count() == 0


def slots_have_no_gap(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    return all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_even_and_hold_copies_together(spark):
    texts = [prose(i, 20 + i * 7 % 90) for i in range(600)] + [prose(1000 + i % 5, 50) for i in range(40)] + [prose(3000, 60)] * 320
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("size", sharding.text_size())
    rows = sharding.assign_shards(docs, sharding.plan_packing(docs, 4)).collect()
    assert len(rows) == len(texts) and slots_have_no_gap(rows)
    sizes = Counter()
    where = defaultdict(set)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        where[r["text"]].add(r["shard"])
    assert max(sizes.values()) - min(sizes.values()) <= 0.01 * np.mean(list(sizes.values()))
    assert {len(s) for t, s in where.items() if t != texts[-1]} == {1}
    assert len(where[texts[-1]]) == 4  # a third of all rows is one text


def test_copies_that_fit_into_a_shard_stay_together(spark):
    texts = [prose(1, 900)] * 2 + [prose(2, 300)] * 5 + [""] * 400 + [prose(10 + i, 30) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.assign_shards(docs.withColumn("size", sharding.text_size()), sharding.plan_packing(docs, 4)).collect()
    where, sizes = defaultdict(set), Counter()
    for r in rows:
        where[r["text"]].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert sum(len(t) for t in texts[:2]) > sum(sizes.values()) / 16
    assert all(len(shards) == 1 for shards in where.values()) and slots_have_no_gap(rows)
    assert max(sizes.values()) - min(sizes.values()) <= 0.03 * np.mean(list(sizes.values()))


def test_shards_of_odd_rows(odd_docs, no_docs):
    rows = sharding.assign_shards(odd_docs, sharding.plan_packing(odd_docs, 3)).collect()
    assert len(rows) == odd_docs.count() and slots_have_no_gap(rows)
    assert sharding.assign_shards(no_docs, sharding.plan_packing(no_docs, 3)).count() == 0


def test_written_shards_hold_all_rows(spark, scratch):
    docs = spark.createDataFrame([(i, prose(i, 30)) for i in range(50)], "doc_id long, text string")
    sharding.write_shards(docs, sharding.plan_packing(docs, 3), f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert {(r["doc_id"], r["text"]) for r in back.collect()} == {(i, prose(i, 30)) for i in range(50)}
    assert back.select(F.countDistinct("shard")).first()[0] == 3
