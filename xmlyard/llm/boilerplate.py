"""Site boilerplate: lines that too many pages of the same site carry.

For every site the pages that contain a line are divided by all its pages.
Lines above a ratio are repeated: furniture of the site (menus, notices,
slogans), or text of pages that have copies. Their surroundings tell which:
a menu stands beside other words on every page, a copied line beside the same
ones. Only furniture is cut, so copies keep their text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, read_table
from .components import connected_components
from .texts import if_small

#: Largest share of a site's pages that may carry a line.
RATIO = 0.01
#: On small sites a line must be on this many pages to count as repeated.
LEAST_PAGES = 3
#: A line is tied to what stands beside it if the nearest words, so many, are
#: the same in more than this share of its places.
NEAREST_WORDS, TIED = 3, 0.5


def lines(text: str | Column) -> Column:
    return F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """Lines are the same if they differ only in white space around them."""
    return F.xxhash64(F.regexp_replace(line, r"^\s+|\s+$", ""))


def has_word(line: Column) -> Column:
    return line.rlike(r"\S")


def site_of(docs: DataFrame, site: str) -> Column:
    """Rows with a NULL site form a site of their own."""
    return F.coalesce(docs[site].cast("string"), F.lit(""))


def line_keys(text: str | Column) -> Column:
    return F.transform(F.filter(lines(text), has_word), line_key)


def repeated_lines(pages: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """``site, key``: the lines on too many of a site's pages. ``pages`` has
    the ``site`` and the ``keys`` of every page.

    Counting is by (site, line), so a large site is spread over tasks, and
    partial counts are combined before the shuffle. A site has at most
    (lines per page) / ``ratio`` such lines, however many pages it has.
    """
    counts = pages.select("site", F.explode(F.array_distinct("keys")).alias("key")).groupBy("site", "key").agg(F.count("*").alias("pages"))
    totals = pages.groupBy("site").agg(F.count("*").alias("all_pages"))
    often = counts.filter(F.col("pages") >= least_pages).join(totals, "site")
    return often.filter(F.col("pages") > ratio * F.col("all_pages")).select("site", "key")


def with_value(value: Column, fn: Callable[[Column], Column]) -> Column:
    """``fn(value)``, with the value computed once and not for each element
    that ``fn`` looks at."""
    return F.get(F.transform(F.array(value), fn), 0)


def line_ends(text: str) -> Column:
    """For each line with a word its key, first words and last words."""
    words = lambda line, n: F.xxhash64(F.substring_index(F.trim(line), " ", n))
    return F.transform(F.filter(lines(text), has_word), lambda x: F.struct(
        line_key(x).alias("key"), words(x, NEAREST_WORDS).alias("first"), words(x, -NEAREST_WORDS).alias("last")
    ))


def places(text: str) -> Column:
    """The key of each line, with the key and nearest words of the lines above
    and below. At the edge of a page these are NULL."""
    beside = lambda line, side, words: F.struct(F.lit(side).alias("side"), line["key"].alias("beside"), line[words].alias("words"))
    with_sides = lambda ends: F.transform(ends, lambda x, i: F.struct(
        x["key"].alias("key"), F.array(beside(F.get(ends, i - 1), -1, "last"), beside(F.get(ends, i + 1), 1, "first")).alias("sides")
    ))
    return with_value(line_ends(text), with_sides)


def usual_neighbours(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``site, key, side, beside, tied``: for each side of a repeated line (-1
    above, 1 below) its usual neighbour, and whether it is tied to that.
    ``docs`` has a ``site`` and a ``text``."""
    found = docs.select("site", F.explode(places("text")).alias("place")).select("site", "place.*")
    sides = found.join(if_small(repeated, 64), ["site", "key"]).select("site", "key", F.inline("sides"))
    one_side = ["site", "key", "side"]
    counts = sides.groupBy(*one_side, "words", "beside").agg(F.count("*").alias("n"))
    by_words = counts.groupBy(*one_side, "words").agg(F.max_by(F.struct("beside"), F.struct("n", "beside")).alias("line"), F.sum("n").alias("n"))
    usual = by_words.groupBy(*one_side).agg(
        F.max_by("line", F.struct("n", "words")).alias("line"), (F.max("n") > TIED * F.sum("n")).alias("tied")
    )
    return usual.select(*one_side, "line.beside", "tied")


def furniture(docs: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``site, keys``: the repeated lines that are furniture, for each site
    that has any. ``docs`` has a ``site`` and a ``text``.

    Lines that are tied to each other form a block, such as a menu of several
    lines or a copied page. A block is furniture if one of its lines has a
    side that isn't tied.
    """
    repeated = materialize(repeated_lines(docs.select("site", line_keys("text").alias("keys")), ratio, least_pages))
    usual = materialize(usual_neighbours(docs, repeated))
    node = lambda key: F.xxhash64("site", key)
    down = usual.filter("tied AND side = 1 AND beside IS NOT NULL").select(node("key").alias("u"), node("beside").alias("v"))
    up = usual.filter("tied AND side = -1 AND beside IS NOT NULL").select(node("beside").alias("u"), node("key").alias("v"))
    blocks = connected_components(down.intersect(up))
    sides = usual.withColumn("id", node("key")).join(if_small(blocks), "id", "left").withColumn("block", F.coalesce("component", "id"))
    loose = sides.filter("NOT tied").select("block").distinct()
    cut = sides.join(if_small(loose), "block", "left_semi").select("site", "key").distinct()
    return cut.groupBy("site").agg(F.sort_array(F.collect_list("key")).alias("keys"))


def drop_boilerplate(
    docs: DataFrame, site: str = "source", text: str = "text", ratio: float = RATIO, into: str = "cut_lines", least_pages: int = LEAST_PAGES
) -> DataFrame:
    """``docs`` without boilerplate lines in ``text``, and with the number of
    lines cut in the column ``into``, which replaces one of that name.

    Every row stays. Blank lines stay, and a NULL text stays NULL. The list of
    boilerplate is written once; if it is small each task gets it whole and no
    text is shuffled, else the two are joined by site.
    """
    pages = docs.select(site_of(docs, site).alias("site"), F.col(text).alias("text"))
    found = materialize(furniture(pages, ratio, least_pages))
    small = if_small(found, F.size("keys") * 8 + F.octet_length("site") + 32).toDF("__site", "__keys")
    kept = docs.drop(into)
    joined = kept.join(small, site_of(kept, site) == F.col("__site"), "left")
    without = lambda keys: F.filter(lines(text), lambda line: ~has_word(line) | ~F.array_contains(keys, line_key(line)))
    here = F.array_intersect(line_keys(text), "__keys")  # a page has few of its site's, so looking up each line is cheap
    cut = joined.withColumn("__rest", F.when(F.col("__keys").isNotNull(), with_value(here, without)))
    count = F.when(F.col("__rest").isNull() | F.col(text).isNull(), F.lit(0)).otherwise(F.size(lines(text)) - F.size("__rest"))
    return cut.withColumn(into, count).withColumn(
        text, F.when(F.col(into) > 0, F.array_join("__rest", "\n")).otherwise(F.col(text))
    ).drop("__rest", "__keys", "__site")


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that are boilerplate on their site."""
    return drop_boilerplate(read_table(spark, folder, "documents")).select("doc_id", "source", "lang", "text", "cut_lines")
