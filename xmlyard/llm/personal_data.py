"""Personal data in texts: where it stands and how sure that is.

Patterns propose spans, checksums confirm those that have one, and words nearby
raise the score. Kinds that other text looks like, such as secrets, count only
with such a word. Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table

#: Spans of a lower score are left out.
LEAST_SCORE = 0.5
#: What a word nearby adds to the score.
CONTEXT = 0.3
#: Characters before and after a span in which such words are looked for.
NEARBY = 40
#: Values that are summed up at once.
BLOCK = 256

SPAN = "struct<kind:string,start:int,end:int,score:double,value:string>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def digits(value: Column) -> Column:
    text = F.regexp_replace(value, "[^0-9]", "")
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(1)).cast("int"))


def has_digits(value: Column, least: int, most: int) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", "")).between(least, most)


def passes_luhn(value: Column) -> Column:
    """Every second digit from the right counts double, less 9 if above 9."""
    doubled = F.transform(F.reverse(digits(value)), lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """The account number with its first four characters moved to the end, and
    letters as numbers from 10 on, leaves 1 when divided by 97."""
    text = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(text, F.lit(5), F.length(text)), F.left(text, F.lit(4)))
    codes = F.transform(F.sequence(F.lit(1), F.length(moved)), lambda i: F.ascii(F.substring(moved, i, F.lit(1))))
    return F.aggregate(codes, F.lit(0), lambda a, c: F.when(c < 65, a * 10 + c - 48).otherwise(a * 100 + c - 55) % 97) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. A pattern begins only where a match can't begin
    earlier, so that long runs of its characters are read once."""

    name: str
    pattern: str
    #: Text that every match holds, if any.
    needs: str
    valid: Callable[[Column], Column]
    score: float
    words: str


#: Kinds that need no word nearby.
CERTAIN = (
    Kind(
        "email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
        lambda m: F.lit(True), 0.7, "mail|contact|write|reach",
    ),
    Kind(
        "ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
        lambda m: m.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
        0.5, "ip|address|host|server|login",
    ),
    Kind(
        "card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])", "",
        lambda m: has_digits(m, 13, 19) & passes_luhn(m), 0.6, "card|credit|debit|visa|mastercard|amex|payment",
    ),
    Kind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+",
        lambda m: has_digits(m, 9, 15), 0.6, "phone|tel|telephone|call|mobile|fax",
    ),
)
#: Kinds that a checksum or a word nearby must tell from other text.
OTHERS = (
    Kind(
        "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9][A-Z0-9]{3}){1,6}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "",
        passes_mod_97, 0.7, "iban|account|bank|konto|cuenta|compte",
    ),
    Kind(
        "ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "-",
        lambda m: F.lit(True), 0.3, "ssn|social security",
    ),
    Kind(
        "secret", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+", "",
        lambda m: m.rlike("(?:[0-9][^0-9]*){3}") & m.rlike("[A-Za-z]"), 0.3, "token|secret|password|passwd|api.?key|access.?key",
    ),
)


def running_sums(values: Column) -> Column:
    """The sum of ``values`` up to each of them.

    An array is copied whenever a value is added, so values are summed up in
    blocks, and the time stays nearly in proportion to their number."""
    grow = lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x))
    sums = lambda xs, start: F.aggregate(xs, F.array(start), grow)
    cut = lambda xs: F.transform(F.sequence(F.lit(0), F.floor((F.size(xs) - 1) / BLOCK).cast("int")), lambda b: F.slice(xs, b * BLOCK + 1, F.lit(BLOCK)))
    total = lambda xs: F.aggregate(xs, F.lit(0), lambda a, x: a + x)
    in_blocks = lambda blocks: let(
        sums(F.transform(blocks, total), F.lit(0)),
        lambda starts: F.flatten(F.transform(blocks, lambda xs, i: F.slice(sums(xs, F.get(starts, i)), F.lit(2), F.lit(BLOCK)))),
    )
    return F.when(F.size(values) > 0, let(cut(values), in_blocks)).otherwise(F.array().cast("array<int>"))


def spans_of(text: Column, kind: Kind) -> Column:
    """Spans of one kind, in order. Places come from the lengths of the matches
    and of the pieces between them, counted in characters."""

    def judged(pieces: Column, found: Column, ends: Column) -> Column:
        def span(match: Column, i: Column) -> Column:
            near = F.concat_ws(" ", F.right(F.get(pieces, i), F.lit(NEARBY)), F.left(F.get(pieces, i + 1), F.lit(NEARBY)))
            score = F.lit(kind.score) + F.when(near.rlike(rf"(?i)(?<![a-z])(?:{kind.words})"), CONTEXT).otherwise(0.0)
            end = F.get(ends, i)
            return F.when(kind.valid(match), F.struct(F.lit(kind.name), end - F.length(match), end, score, match).cast(SPAN))

        return F.filter(F.transform(found, span), lambda s: s["score"] >= LEAST_SCORE)

    pattern = F.lit(kind.pattern)
    lengths = lambda pieces, found: F.transform(found, lambda m, i: F.length(m) + F.length(F.get(pieces, i)))
    spans = let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(F.size(found) > 0, let(
        F.split(text, pattern), lambda pieces: let(running_sums_of(lengths(pieces, found)), lambda ends: judged(pieces, found, ends)),
    )))
    return F.coalesce(F.when(text.contains(kind.needs), spans), F.array().cast(f"array<{SPAN}>"))


def running_sums_of(values: Column) -> Column:
    return let(values, running_sums)


def with_spans(docs: DataFrame, text: str = "text", into: str = "spans", kinds: tuple[Kind, ...] = CERTAIN + OTHERS) -> DataFrame:
    """``docs`` with the personal data in ``text``: an array of ``kind``,
    ``start`` and ``end`` (in characters, the end excluded), ``score`` and
    ``value``, by kind and then by place. A column named ``into`` is replaced.

    Matches of a kind don't overlap, and what a rejected match covers is not
    searched again; spans of different kinds may overlap. NULL and empty texts
    have none. Every row is judged on its own, so nothing is shuffled.
    """
    return docs.withColumn(into, F.concat(*(spans_of(F.col(f"`{text}`"), kind) for kind in kinds)))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of the certain kinds, a digest of
    their spans, and all spans."""
    found = with_spans(read_table(spark, folder, "documents").select("doc_id", "text"))
    certain = [kind.name for kind in CERTAIN]
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return found.select(
        "doc_id", *map(count, certain),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(certain))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
