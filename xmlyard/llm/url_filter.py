"""URL filter: rules for sites, and character language models for the rest.

The URLs that the rules allow and those they block are counted by every run of
up to eight symbols. Each symbol of a URL is judged by how much likelier it is
in allowed URLs after the symbols before it, with estimates that lean on shorter
contexts where a longer one is rare. A URL without a rule is judged by the mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, read_table
from .texts import if_small

#: Site and path beginnings, and what they decide.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Symbols in the longest gram: one that is judged and the context before it.
LONGEST = 8
#: Grams seen less often than this say nothing about other URLs.
LEAST_SEEN = 2
#: Distinct URLs whose grams one task takes apart.
TASK_URLS = 4_000
#: A symbol's likelihood before any was seen.
EVEN = 1 / 256
#: Evidence that a longer context needs to count as much as the shorter one.
PRIOR = 5.0


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host with small letters and path; both empty without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    part = lambda n: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n)
    return F.translate(part(1), CAPITALS, SMALL), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits a host or a domain above it and begins the
    path; NULL if none does. ``rules`` is a short list kept by hand."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, slash, rest = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def symbols(url: str) -> Column:
    """The URL from its two slashes on, in small letters, as an array."""
    text = F.lower(F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?:(?=//)", ""))
    return F.filter(F.split(text, ""), lambda c: c != "")


def grams(codes: Column, shortest: int) -> Column:
    """For each symbol the runs of ``shortest`` to ``LONGEST`` symbols that end in it."""
    ending = lambda i: F.transform(
        F.sequence(F.lit(shortest), F.least(i, F.lit(LONGEST))), lambda n: F.array_join(F.slice(codes, i - n + 1, n), "")
    )
    places = F.when(F.size(codes) > 0, F.sequence(F.lit(1), F.size(codes))).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.transform(places, ending))


def gram_weights(labelled: DataFrame) -> DataFrame:
    """``key, weight``: what each gram (by its hash) adds to the logarithm of
    how much likelier its last symbol is in accepted URLs than in rejected.

    ``labelled`` has ``symbols``, ``accepted`` and ``copies``. A gram's weight
    is the difference to what the gram without its first symbol says, so the
    weights of all grams that end in a symbol sum up to the estimate for it.
    A gram that isn't in the table leaves it at that of the shorter ones. The
    table grows with the URLs.
    """
    side = lambda yes: F.sum(F.when(F.col("accepted") == F.lit(yes), F.col("copies")).otherwise(0))
    seen = labelled.select("accepted", "copies", F.explode(grams(F.col("symbols"), 0)).alias("gram"))
    counts = materialize(seen.groupBy("gram").agg(side(True).alias("a"), side(False).alias("r")).filter(F.col("a") + F.col("r") >= LEAST_SEEN))
    before = counts.toDF("context", "all_a", "all_r")
    after = counts.filter("gram != ''").withColumn("context", F.expr("left(gram, length(gram) - 1)")).join(before, "context")
    after = materialize(after.select("gram", F.struct(F.length("gram").alias("size"), "a", "r", "all_a", "all_r").alias("seen")))
    lengths = F.sequence(F.lit(1), F.length("gram"))
    ends = after.select("gram", F.explode(F.transform(lengths, lambda n: F.right("gram", n))).alias("end"))
    orders = ends.join(if_small(after.toDF("end", "seen"), 96), "end").groupBy("gram").agg(F.array_sort(F.collect_list("seen")).alias("orders"))
    state = lambda *values: F.struct(*(v.alias(k) for k, v in zip(("a", "r", "last_a", "last_r"), values)))
    step = lambda now, x: state(*((x[c] + PRIOR * now[c]) / (x[f"all_{c}"] + PRIOR) for c in "ar"), now["a"], now["r"])
    gain = lambda now: F.log(now["a"] / now["r"]) - F.log(now["last_a"] / now["last_r"])
    return orders.select(F.xxhash64("gram").alias("key"), F.aggregate("orders", state(*[F.lit(EVEN)] * 4), step, gain).alias("weight"))


def likelihoods(urls: DataFrame, weights: DataFrame) -> DataFrame:
    """``url, likelihood``: the mean of the estimates for a URL's symbols.
    ``urls`` has each ``url`` once with its ``symbols``; those without a known gram are left out."""
    keys = F.transform(grams(F.col("symbols"), 1), lambda gram: F.xxhash64(gram))
    found = urls.select("url", F.size("symbols").alias("n"), F.explode(keys).alias("key")).join(if_small(weights), "key")
    return found.groupBy("url").agg((F.sum("weight") / F.first("n")).alias("likelihood"))


def judge_urls(urls: DataFrame, url: str = "url", rules: dict[str, str] | None = None) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``likelihood`` and ``verdict``.

    The verdict is the rule's. Without a rule it is ``allow`` if the URL's
    ``likelihood`` reaches the cut that lies as many standard deviations above
    the mean of the blocked URLs as below that of the allowed ones. If the
    rules allow or block no URL at all there is nothing to compare with and
    the rest is allowed. NULL URLs have an empty host and path and a
    likelihood of 0.

    Each distinct URL is scored once, by joining its grams with the table of
    weights. That table goes to every task while it is small.
    """
    rules = RULES if rules is None else rules
    host, path = host_and_path(url)
    judged = urls.drop("host", "path", "rule", "likelihood", "verdict").withColumns({"host": host, "path": path})
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, verdict).otherwise(ruled)
    judged = judged.withColumn("__ruled", ruled)
    known = judged.filter(F.col(url).isNotNull()).groupBy(F.col(url).alias("url")).agg(F.first("__ruled").alias("ruled"), F.count("*").alias("copies"))
    known = materialize(known)
    # URLs are short but have hundreds of grams each, so Spark's own partitions would be too few
    distinct = known.repartition(1 + known.count() // TASK_URLS, "url").withColumn("symbols", symbols("url"))
    labelled = distinct.filter("ruled IS NOT NULL").withColumn("accepted", F.col("ruled") == "allow")
    scores = materialize(likelihoods(distinct, materialize(gram_weights(labelled)))).toDF("__url", "likelihood")
    small = if_small(scores, F.octet_length("__url") + 32)
    scored = judged.join(small, F.col(url) == F.col("__url"), "left").withColumn("likelihood", F.coalesce("likelihood", F.lit(0.0)))
    side = lambda f, verdict: f(F.when(F.col("__ruled") == verdict, F.col("likelihood")))
    spread = lambda verdict: side(F.stddev_pop, verdict) + 1e-9
    cut = scored.agg(
        ((side(F.avg, "allow") * spread("block") + side(F.avg, "block") * spread("allow")) / (spread("allow") + spread("block"))).alias("cut")
    )
    passes = F.coalesce(F.col("likelihood") >= cut.scalar(), F.lit(True))
    return scored.withColumn("verdict", F.coalesce("__ruled", F.when(passes, "allow").otherwise("block"))).drop("__ruled", "__url")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each crawled page by its URL, and the rule that says so."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "likelihood")
