"""File listings, packaging labels and text decoding."""

from __future__ import annotations

import codecs
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .archives import kind_of
from .batches import map_rows

# Suffixes that mark a gzip (or compress) file; dropping one names the unpacked file.
UNPACK_SUFFIX_RE = r"(\.gz|-gz|\.z|-z|_z|\.Z)$"


def scan_files(
    spark: SparkSession,
    path: str,
    recursive: bool = True,
    glob: str | None = None,
    include_dirs: bool = False,
) -> DataFrame:
    """Read a directory tree as ``path, modification_time, length, content``.

    Spark's ``binaryFile`` source lists the files on the executors' file
    system. It skips zero-byte files and names starting with ``_`` or
    ``.``; load such files from a table instead. With ``include_dirs`` the result is the listing
    of ``scan_file_tree`` (files and the directories their paths imply,
    without content).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    )
    return scan_file_tree(df) if include_dirs else df


def scan_file_tree(files: DataFrame) -> DataFrame:
    """Files plus every directory implied by their paths.

    A directory is each distinct proper prefix of a path that ends before a
    ``/``; directories have null length and time. The distinct runs as an
    aggregate with map-side combining, so a folder shared by millions of
    files costs one row per task before the shuffle.
    """
    f = files.select(
        "path",
        F.lit(False).alias("is_dir"),
        F.col("length").cast("bigint").alias("length"),
        F.col("modification_time").cast("timestamp").alias("modification_time"),
    )
    parts = F.split(F.col("path"), "/")
    prefixes = F.when(
        F.size(parts) > 1,
        F.transform(
            F.sequence(F.lit(1), F.size(parts) - 1),
            lambda i: F.array_join(F.slice(parts, 1, i), "/"),
        ),
    ).otherwise(F.array().cast("array<string>"))
    dirs = (
        files.select(F.explode(prefixes).alias("path"))
        .distinct()
        .select(
            "path",
            F.lit(True).alias("is_dir"),
            F.lit(None).cast("bigint").alias("length"),
            F.lit(None).cast("timestamp").alias("modification_time"),
        )
    )
    return f.unionByName(dirs)


def classify_files(files: DataFrame) -> DataFrame:
    """Packaging by leading bytes, the unpacked name by suffix, and whether
    the two agree. Runs entirely in the JVM."""
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    kind = kind_of()
    has_gz_suffix = name.rlike(UNPACK_SUFFIX_RE)
    has_zip_suffix = F.lower(name).endswith(".zip")
    agrees = (
        F.when(kind == "zip", has_zip_suffix)
        .when(kind.isin("gzip", "lzw"), has_gz_suffix)
        .otherwise(~has_gz_suffix & ~has_zip_suffix)
    )
    return files.select(
        "path",
        kind.alias("kind"),
        F.regexp_replace(name, UNPACK_SUFFIX_RE, "").alias("unpacked_name"),
        agrees.alias("name_agrees"),
    )


# --------------------------------------------------------------------------
# decoding
# --------------------------------------------------------------------------

_DECL_ENCODING = re.compile(
    rb"\A(?:\xef\xbb\xbf)?<\?xml\s[^>]*?encoding\s*=\s*[\"']([A-Za-z][A-Za-z0-9._\-]*)[\"']"
)


def declared_encoding(data: bytes) -> str:
    """Encoding named by the XML declaration at the start, else UTF-8. A
    declaration cannot contain ``>``, so it ends at the first ``>`` byte."""
    end = data.find(b">")
    m = _DECL_ENCODING.match(bytes(data[: end + 1])) if end >= 0 else None
    return m.group(1).decode("ascii") if m else "utf-8"


def decode_payload(data: bytes | None, cut: bool = False) -> tuple[str | None, str, str | None]:
    """Bytes to text by the XML declaration's encoding (default UTF-8),
    dropping one leading byte-order mark. ``(text, status, error)``. With
    ``cut`` the data may end in the middle of a character, which is dropped."""
    if data is None:
        return None, "bad_encoding", "no bytes"
    data = bytes(data)
    enc = declared_encoding(data)
    try:
        text = codecs.getincrementaldecoder(enc)().decode(data) if cut else data.decode(enc)
        text.encode("utf-8")  # some codecs let through halves of surrogate pairs
    except LookupError:  # unknown, or a codec that isn't for text
        return None, "bad_encoding", f"unknown encoding {enc}"
    except UnicodeDecodeError as e:
        return None, "bad_encoding", f"invalid {enc} bytes at offset {e.start}"
    except UnicodeError as e:
        return None, "bad_encoding", f"invalid {enc} text: {e}"
    if text.startswith("﻿"):
        text = text[1:]
    return text, "ok", None


DOC_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("member_index", T.ArrayType(T.IntegerType())),
        T.StructField("xml", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _decode_row(row):
    text, status, error = decode_payload(row["content"])
    yield (row["doc_id"], row["path"], row["member_index"], text, status, error)


def doc_id_of(path: str = "path", member_index: str = "member_index"):
    """Stable document id: SHA-256 of the path and member positions. Indexes,
    not names, because a ZIP may repeat a member name."""
    return F.sha2(F.to_json(F.struct(F.col(path).alias("p"), F.col(member_index).alias("i"))), 256)


def load_documents(members: DataFrame) -> DataFrame:
    """Decode every usable payload (status ``ok`` or ``trailing_garbage``)
    into XML text; undecodable bytes give ``bad_encoding`` and null text."""
    usable = members.filter(F.col("status").isin("ok", "trailing_garbage")).select(
        doc_id_of().alias("doc_id"), "path", "member_index", "content"
    )
    return map_rows(usable, _decode_row, DOC_SCHEMA, max_rows=512)
