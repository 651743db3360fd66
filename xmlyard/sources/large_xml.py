"""Records of XML files of any size, read by many tasks per file.

A file is cut into ranges of bytes. Where a range begins, two things are unknown:
whether that place lies inside a comment or the like, and how deep it is nested.
So each range is read once to see what it makes of every possible beginning, these
short answers are chained in order, and then each range gives out the records
that begin in it. A record that reaches beyond its range is read to its end.

Ranges begin at a ``<``, which can't stand in an attribute, so no tag is cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators import xmldoc
from ..operators.records import RecordSpec, typed
from ..session import materialize
from ..storage import open_file
from .batches import map_rows
from .files import declared_encoding

RANGE_BYTES = 16 << 20
SLICE = 1 << 16

#: How markup without elements begins and ends. The position is its state: 0 is
#: ordinary content.
SECTIONS = ((b"", b""), (b"<!--", b"-->"), (b"<![CDATA[", b"]]>"), (b"<?", b"?>"))
#: One piece of markup. A section without an end reaches to the end of the data.
MARKUP = re.compile(
    rb"<!--.*?(?:(-->)|\Z)|<!\[CDATA\[.*?(?:(\]\]>)|\Z)|<\?.*?(?:(\?>)|\Z)"
    rb"""|<!DOCTYPE(?:[^\[>"']|"[^"]*"|'[^']*')*+(?:\[(?:<!--.*?-->|<\?.*?\?>|"[^"]*"|'[^']*'|(?!<!--|<\?)[^\]"'])*+\]\s*+)?+()>"""
    rb"""|</[^>]*>|<[^!?/](?:[^"'>]|"[^"]*"|'[^']*')*+>""",
    re.S,
)
NAME = re.compile(rb"<([^\s/>]+)")

RANGES = "path string, size long, number long"


def is_section(found: re.Match) -> bool:
    return found[0][1:2] in b"!?"


def is_open(found: re.Match) -> bool:
    return is_section(found) and found.lastindex is None


def depth_change(tag: bytes) -> int:
    return -1 if tag[1:2] == b"/" else 0 if tag.endswith(b"/>") else 1


def read_range(file: pa.NativeFile, size: int, number: int, length: int) -> tuple[int, bytes]:
    """Where a range begins and its bytes: from the first ``<`` in it to the
    first one in a later range."""

    def next_tag(at: int) -> int:
        file.seek(at)
        while at < size and (piece := file.read(SLICE)):
            if (found := piece.find(b"<")) >= 0:
                return at + found
            at += len(piece)
        return size

    start, end = next_tag(number * length) if number else 0, next_tag((number + 1) * length)
    file.seek(start)
    return start, file.read(end - start)


def outcomes(data: bytes) -> tuple[list[int], list[int]]:
    """For each state in which ``data`` may begin, the state in which it ends
    and by how many levels it changes the depth."""

    def walk(at: int) -> tuple[int, int, dict[int, int]]:
        depth, passed, state = 0, {}, 0
        for found in MARKUP.finditer(data, at):
            if not is_section(found):
                depth += depth_change(found[0])
            elif is_open(found):
                state = next(i for i, (start, _) in enumerate(SECTIONS) if i and found[0].startswith(start))
            else:
                passed[found.end()] = depth
        return state, depth, passed

    state, depth, passed = walk(0)
    ends, changes = [state], [depth]
    for inside, (_, end) in list(enumerate(SECTIONS))[1:]:
        at = data.find(end)
        if at < 0:
            ends.append(inside)
            changes.append(0)
            continue
        at += len(end)
        # usually an end that was also seen from ordinary content, with the same rest
        last, change = (state, depth - passed[at]) if at in passed else walk(at)[:2]
        ends.append(last)
        changes.append(change)
    return ends, changes


def chain(ranges: pd.DataFrame) -> pd.DataFrame:
    """The ranges of one file with the ``state`` and ``depth`` they begin in."""
    ranges, state, depth, begins = ranges.sort_values("number"), 0, 0, []
    for ends, changes in zip(ranges["ends"], ranges["changes"]):
        begins.append((state, depth))
        state, depth = int(ends[state]), depth + int(changes[state])
    return ranges[["path", "size", "number"]].assign(state=[b[0] for b in begins], depth=[b[1] for b in begins])


def rest_of_record(file: pa.NativeFile, data: bytes) -> bytes:
    """A record from its start in ``data`` to its end, read on from the file."""
    while True:
        depth = 0
        for found in MARKUP.finditer(data):
            depth += 0 if is_section(found) else depth_change(found[0])
            if not depth:
                return data[: found.end()]
        more = file.read(max(len(data), SLICE))
        if not more:
            return data
        data += more


def records_in(file: pa.NativeFile, start: int, data: bytes, state: int, depth: int, tag: bytes, level: int) -> Iterator[bytes]:
    """The elements ``tag`` at depth ``level`` that begin in a range."""
    at = begin = None
    if state:
        at = data.find(SECTIONS[state][1])
        if at < 0:
            return
        at += len(SECTIONS[state][1])
    for found in MARKUP.finditer(data, at or 0):
        if is_section(found):
            continue
        change = depth_change(found[0])
        if depth == level and change >= 0 and NAME.match(found[0])[1] == tag:
            begin = found.start()
        depth += change
        if depth == level and begin is not None:
            yield data[begin : found.end()]
            begin = None
    if begin is not None:
        file.seek(start + len(data))
        yield rest_of_record(file, data[begin:])


def convert_large_xml(spark: SparkSession, path: str, spec: RecordSpec, level: int = 1, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``path``, ``status``, ``error`` and the columns of ``spec`` for every
    record in the XML files under ``path``.

    Each element at depth ``level`` (0 is the root) that is named like the first
    step of the spec's record path is read like a document of its own. One that
    isn't well-formed gives a row with ``malformed_xml`` and no values. A file's
    prolog must fit into one range, and its encoding must write markup as ASCII
    does, such as UTF-8. Files without a byte are passed over.
    """
    record_path, tag = list(spec.record_path), spec.record_path[0].encode()
    columns = xmldoc.compile_columns(record_path, spec.paths)
    stored = spark.read.format("binaryFile").load(path).select("path", F.col("length").alias("size"))
    last = F.floor((F.col("size") - 1) / range_bytes)
    ranges = materialize(stored.select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("number")))
    tasks = max(1, ranges.count())

    def look(row: dict) -> Iterator[tuple]:
        with open_file(row["path"]) as file:
            yield row["path"], row["size"], row["number"], *outcomes(read_range(file, row["size"], row["number"], range_bytes)[1])

    def read(row: dict) -> Iterator[tuple]:
        with open_file(row["path"]) as file:
            encoding = declared_encoding(file.read(SLICE))
            start, data = read_range(file, row["size"], row["number"], range_bytes)
            for record in records_in(file, start, data, row["state"], row["depth"], tag, level):
                try:
                    for values in xmldoc.records_of(record.decode(encoding), record_path, columns):
                        yield row["path"], "ok", None, *values
                except (xmldoc.XmlReject, UnicodeError) as e:
                    yield row["path"], "malformed_xml", str(e), *[None] * len(columns)

    # a range is a short row here, so Spark must be told to give each a task
    dealt = lambda df: df.repartition(tasks, "path", "number")
    seen = map_rows(dealt(ranges), look, StructType.fromDDL(f"{RANGES}, ends array<int>, changes array<int>"))
    begun = materialize(seen.groupBy("path").applyInPandas(chain, f"{RANGES}, state int, depth int"))
    fields = [StructField(c, StringType()) for c in ("path", "status", "error", *(f"v{i}" for i in range(len(columns))))]
    found = map_rows(dealt(begun), read, StructType(fields))
    return found.select("path", "status", "error", *(typed(F.col(f"v{i}"), c.data_type).alias(c.name) for i, c in enumerate(spec.columns)))
