"""Archive and gzip jobs over a table of landed files.

Input is any DataFrame with at least ``path`` (string) and ``content``
(binary), such as the ``landed_files`` table or ``scan_files`` output. The
packaging is always told by content bytes, never by the name. Cheap tests on
leading bytes run in the JVM so that only the rows that need Python reach it;
inflating runs in one Arrow-batched Python stage per job, in parallel across
files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import containers as C
from .batches import map_rows, spread

MAX_DEPTH = 4
MAX_BYTES = 256 << 20
# The largest value a Spark binary column holds; a larger gunzipped payload
# cannot be returned and is reported limit_exceeded instead.
MAX_VALUE_BYTES = (1 << 31) - 1

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
_FOLD = str.maketrans(ASCII_UPPER, ASCII_LOWER)


def ascii_fold(s: str) -> str:
    """Fold ASCII A-Z to a-z; every other character compares exactly."""
    return s.translate(_FOLD)


def head_hex(col: str = "content", n: int = 4) -> Column:
    return F.hex(F.substring(F.col(col), 1, n))


def is_zip(col: str = "content") -> Column:
    return head_hex(col, 4).isin("504B0304", "504B0506")


def is_gzip(col: str = "content") -> Column:
    return head_hex(col, 2) == "1F8B"


def is_lzw(col: str = "content") -> Column:
    return head_hex(col, 2) == "1F9D"


def kind_of(col: str = "content") -> Column:
    """``zip``, ``gzip``, ``lzw`` or ``plain`` from the leading bytes."""
    return (
        F.when(is_zip(col), "zip")
        .when(is_gzip(col), "gzip")
        .when(is_lzw(col), "lzw")
        .otherwise("plain")
    )


# --------------------------------------------------------------------------
# one level of ZIP
# --------------------------------------------------------------------------

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member_index", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _zip_members(row, names=None, case_sensitive=True, password_col=None):
    data = row["content"]
    try:
        zf = C.open_zip(data)
        infos = zf.infolist()
    except C.ContainerError as e:
        yield (row["path"], None, None, None, e.status, str(e))
        return
    wanted = None
    if names is not None:
        wanted = set(names) if case_sensitive else {ascii_fold(n) for n in names}
    password = None
    if password_col is not None and row.get(password_col) is not None:
        password = row[password_col].encode("utf-8")
    for i, info in enumerate(infos):
        if C.is_dir_entry(info):
            continue
        if wanted is not None:
            key = info.filename if case_sensitive else ascii_fold(info.filename)
            if key not in wanted:
                continue
        content, status, error = C.read_member(zf, info, password)
        yield (row["path"], i, info.filename, content, status, error)


def explode_zip_members(files: DataFrame, names=None, case_sensitive: bool = True) -> DataFrame:
    """One row per non-directory member of every ZIP file, one level deep.

    ``member_index`` is the entry's 0-based position in the central
    directory. Members that are archives themselves are not opened. With
    ``names``, only members whose full stored name matches are inflated at
    all (ASCII case folding when ``case_sensitive`` is false). A file whose
    directory cannot be read gives one row with a null member.
    """
    zips = files.filter(is_zip()).select("path", "content")
    return map_rows(
        zips,
        lambda row: _zip_members(row, names, case_sensitive),
        MEMBER_SCHEMA,
        max_rows=512,
        spread_by=("path",),
    )


def select_members_by_name(files: DataFrame, names, case_sensitive: bool = False) -> DataFrame:
    """Extract only the first-level ZIP members named in ``names``."""
    return explode_zip_members(files, names=list(names), case_sensitive=case_sensitive)


# --------------------------------------------------------------------------
# nested unpacking and the landed-members table
# --------------------------------------------------------------------------

NESTED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member_path", T.ArrayType(T.StringType())),
        T.StructField("member_index", T.ArrayType(T.IntegerType())),
        T.StructField("depth", T.IntegerType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _nested(row, max_depth, max_bytes, extra_cols):
    name = row["path"].rsplit("/", 1)[-1]
    extra = tuple(row[c] for c in extra_cols)
    for mpath, midx, depth, content, status, error in C.unpack_nested(
        row["content"], name, max_depth=max_depth, max_bytes=max_bytes
    ):
        yield (row["path"], mpath, midx, depth, content, status, error) + extra


def explode_nested_archives(
    files: DataFrame,
    max_depth: int = MAX_DEPTH,
    max_bytes: int = MAX_BYTES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Unpack gzip and ZIP layers depth first, one row per final payload.

    ``member_path``/``member_index`` list the member names and directory
    positions per layer, outermost first; a gzip layer contributes the outer
    name without ``.gz`` and index 0. Plain files give one row with empty
    arrays. Content is null unless the status is ``ok`` or
    ``trailing_garbage``. ``keep`` names extra input columns to carry along.
    """
    schema = T.StructType(
        NESTED_SCHEMA.fields + [files.schema[c] for c in keep]
    )
    src = files.select("path", "content", *keep)
    return map_rows(
        src,
        lambda row: _nested(row, max_depth, max_bytes, keep),
        schema,
        max_rows=512,
        spread_by=("path",),
    )


def land_archive_members(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The unpacked-members table: one row per plain file and per member
    reached through gzip and ZIP layers (archives themselves are not kept)."""
    return explode_nested_archives(files, max_bytes=MAX_VALUE_BYTES, keep=keep).drop("depth")


def write_members(
    members: DataFrame, path: str, partition_by: str | None = "feed", rows_per_file: int = 2000
) -> None:
    """Store unpacked members as Parquet, cut into files of at most
    ``rows_per_file`` payloads, so later jobs read a large archive's members
    in parallel instead of one task per archive. Each unpacking task writes
    its own files; the payloads are not shuffled."""
    w = members.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
    if partition_by and partition_by in members.columns:
        w = w.partitionBy(partition_by)
    w.parquet(path)


# --------------------------------------------------------------------------
# gzip files
# --------------------------------------------------------------------------

GUNZIP_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def read_gzip_payloads(files: DataFrame, content: str = "content", keep_partial: bool = False) -> DataFrame:
    """Gunzip every row whose ``content`` starts ``1F 8B``: all concatenated
    members as one payload, with a status for junk, checks and truncation.
    With ``keep_partial`` a damaged file keeps the bytes up to the damage."""
    gz = files.filter(is_gzip(content)).select("path", F.col(content).alias("content"))

    def fn(row):
        payload, status, error = C.gunzip(row["content"], MAX_VALUE_BYTES, keep_partial=keep_partial)
        # the file does begin like gzip, so a header that makes no sense is damage
        yield (row["path"], payload, "corrupt" if status == "bad_header" else status, error)

    return map_rows(gz, fn, GUNZIP_SCHEMA, max_rows=512, spread_by=("path",))


HEADER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("text_flag", T.BooleanType()),
        T.StructField("mtime", T.TimestampType()),
        T.StructField("os", T.IntegerType()),
        T.StructField("extra", T.BinaryType()),
        T.StructField("name", T.StringType()),
        T.StructField("comment", T.StringType()),
    ]
)

def _header_row(row):
    try:
        h = C.parse_gzip_header(row["content"])
    except C.ContainerError:
        yield (row["path"], None, None, None, None, None, None)
        return
    yield (
        row["path"],
        h.text,
        C.unix_time(h.mtime),
        h.os,
        h.extra,
        h.name.decode("latin-1") if h.name is not None else None,
        h.comment.decode("latin-1") if h.comment is not None else None,
    )


def list_gzip_headers(files: DataFrame) -> DataFrame:
    """Header fields of the first member of every gzip file (``1F 8B 08``).

    The name and comment fields have no length limit, so the whole file is
    handed to the parser, which reads only as far as the header ends."""
    gz = files.filter(head_hex("content", 3) == "1F8B08").select("path", "content")
    return map_rows(gz, _header_row, HEADER_SCHEMA, spread_by=("path",))


# --------------------------------------------------------------------------
# catalogs, audits and integrity
# --------------------------------------------------------------------------

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("entry_index", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("method", T.IntegerType()),
        T.StructField("flags", T.IntegerType()),
        T.StructField("encrypted", T.BooleanType()),
        T.StructField("crc32", T.LongType()),
        T.StructField("compressed_size", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified", T.TimestampNTZType()),
        T.StructField("comment", T.StringType()),
    ]
)


def _entries(row):
    try:
        zf = C.open_zip(row["content"])
    except C.ContainerError:
        return
    for i, info in enumerate(zf.infolist()):
        yield (
            row["path"],
            i,
            info.orig_filename,
            info.filename.endswith("/"),
            info.compress_type,
            info.flag_bits,
            bool(info.flag_bits & 1),
            info.CRC,
            info.compress_size,
            info.file_size,
            C.dos_time(info),
            C.text_or_empty(info.comment, bool(info.flag_bits & 0x800)),
        )


def list_zip_entries(files: DataFrame) -> DataFrame:
    """Every central-directory entry of every ZIP file, without inflating."""
    return map_rows(
        files.filter(is_zip()).select("path", "content"), _entries, ENTRY_SCHEMA, spread_by=("path",)
    )


ENTRY_ATTRIBUTES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("entry_index", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("version_needed", T.IntegerType()),
        T.StructField("disk", T.IntegerType()),
        T.StructField("internal_attr", T.IntegerType()),
        T.StructField("external_attr", T.LongType()),
        T.StructField("extra", T.BinaryType()),
    ]
)


def _entry_attributes(row):
    try:
        zf = C.open_zip(row["content"])
    except C.ContainerError:
        return
    for i, info in enumerate(zf.infolist()):
        # zipfile splits both 16-bit version fields into their bytes
        version = info.create_system << 8 | info.create_version
        needed = info.reserved << 8 | info.extract_version
        yield (row["path"], i, info.orig_filename, version, needed, info.volume, info.internal_attr, info.external_attr, info.extra)


def zip_entry_attributes(files: DataFrame) -> DataFrame:
    """What restoring files needs beside ``list_zip_entries``: the stored
    versions, disk number, file attributes and extra field of every entry."""
    return map_rows(
        files.filter(is_zip()).select("path", "content"), _entry_attributes, ENTRY_ATTRIBUTES_SCHEMA, spread_by=("path",)
    )


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("entries", T.LongType()),
        T.StructField("comment", T.StringType()),
        T.StructField("compressed_bytes", T.LongType()),
        T.StructField("uncompressed_bytes", T.LongType()),
    ]
)


def _summary(row):
    try:
        zf = C.open_zip(row["content"])
    except C.ContainerError:
        yield (row["path"], None, None, None, None)
        return
    infos = zf.infolist()
    yield (
        row["path"],
        len(infos),
        C.text_or_empty(zf.comment, True),
        sum(i.compress_size for i in infos),
        sum(i.file_size for i in infos),
    )


def summarize_archives(files: DataFrame) -> DataFrame:
    """One row per ZIP file, empty archives included: entry count, archive
    comment and stored size totals. Unreadable archives have null counts."""
    return map_rows(
        files.filter(is_zip()).select("path", "content"), _summary, SUMMARY_SCHEMA, spread_by=("path",)
    )


RECONCILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("entry_index", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("stored_crc32", T.LongType()),
        T.StructField("actual_crc32", T.LongType()),
        T.StructField("stored_size", T.LongType()),
        T.StructField("actual_size", T.LongType()),
    ]
)


def _reconcile(row):
    data = bytes(row["content"])
    try:
        zf = C.open_zip(data)
    except C.ContainerError:
        return
    for i, info in enumerate(zf.infolist()):
        if C.is_dir_entry(info) or info.flag_bits & 1:
            continue
        actual = C.member_checksum(data, info)
        crc, size = actual if actual is not None else (None, None)
        if actual is None or crc != info.CRC or size != info.file_size:
            yield (row["path"], i, info.filename, info.CRC, crc, info.file_size, size)


def reconcile_checksums(files: DataFrame) -> DataFrame:
    """ZIP members whose actual CRC-32 or size differs from the catalog, or
    that cannot be inflated at all (actual values null)."""
    return map_rows(
        files.filter(is_zip()).select("path", "content"), _reconcile, RECONCILE_SCHEMA, spread_by=("path",)
    )


VERIFY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member_index", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# Names that promise gzip (or compress) content; used to report bad headers.
GZIP_NAMED = (".gz", ".z", ".Z")


def _verify(row):
    data = row["content"]
    kind = C.sniff(data)
    path = row["path"]
    if kind == "gzip":
        _, status, error = C.gunzip(data, keep_output=False)
        yield (path, None, status, error)
        return
    if path.endswith(GZIP_NAMED):
        yield (path, None, "bad_header", "named as gzip but not gzip data")
    if kind == "zip":
        for r in _zip_members({"path": path, "content": data}):
            yield (r[0], r[1], r[4], r[5])


def verify_archive_rows(files: DataFrame) -> DataFrame:
    """Integrity status per gzip file and per first-level ZIP member; the
    inflated bytes are discarded inside the task."""
    candidates = files.filter(
        is_gzip() | is_zip() | F.col("path").endswith(".gz") | F.col("path").endswith(".z")
        | F.col("path").endswith(".Z")
    ).select("path", "content")
    return map_rows(candidates, _verify, VERIFY_SCHEMA, spread_by=("path",))


def verify_archives(files: DataFrame) -> DataFrame:
    """Count of integrity results by status."""
    return verify_archive_rows(files).groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def _encrypted_members(row):
    try:
        zf = C.open_zip(row["content"])
        infos = zf.infolist()
    except C.ContainerError:
        return
    if not any(i.flag_bits & 1 for i in infos if not C.is_dir_entry(i)):
        return
    yield from _zip_members(row, password_col="password")


def decrypt_archives(files: DataFrame, passwords: DataFrame) -> DataFrame:
    """Unpack ZIP files holding encrypted members with the password on
    record for their exact path; unencrypted members unpack normally.

    Wrong or missing passwords give ``bad_password`` per member. Passwords
    travel only as a column, never in plan literals or error text. The
    join lets Spark broadcast the password table when its measured size is
    under the broadcast threshold and shuffle it otherwise.
    """
    zips = spread(files.filter(is_zip()).select("path", "content"), ("path",))
    keyed = zips.join(passwords.select("path", "password"), "path", "left")
    return map_rows(keyed, _encrypted_members, MEMBER_SCHEMA, max_rows=512)


def checksums(df: DataFrame, keys=("path",), content: str = "content") -> DataFrame:
    """Standard CRC-32 (unsigned) and byte length of a binary column, with
    Spark's built-in ``crc32``: no Python."""
    return df.select(
        *keys,
        F.crc32(content).cast("bigint").alias("crc32"),
        F.octet_length(content).cast("bigint").alias("length"),
    )


# --------------------------------------------------------------------------
# lines of gzipped text
# --------------------------------------------------------------------------

LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)


def _lines(row):
    path = row["path"]
    number = 0
    pending = b""
    for chunk in C.gunzip_chunks(row["content"]):
        parts = (pending + chunk).split(b"\n")
        pending = parts.pop()
        for line in parts:
            number += 1
            if line.endswith(b"\r"):
                line = line[:-1]
            yield (path, number, line.decode("utf-8", errors="replace"))
    if pending:
        # a final line without LF keeps everything, a trailing CR included
        yield (path, number + 1, pending.decode("utf-8", errors="replace"))


def read_gzip_lines(files: DataFrame, suffix: str | None = ".log.gz") -> DataFrame:
    """One row per LF-terminated line of gzipped text files (all members);
    the LF and one CR before it are dropped; ``line_no`` is 1-based. A damaged
    file gives the lines up to the damage; ``verify_archives`` names it."""
    src = files
    if suffix:
        src = src.filter(F.col("path").endswith(suffix))
    return map_rows(src.select("path", "content"), _lines, LINE_SCHEMA, spread_by=("path",))


# --------------------------------------------------------------------------
# compressed payload columns
# --------------------------------------------------------------------------


def inflate_payloads(
    df: DataFrame,
    key: str,
    content: str = "content",
    wrapper: str = "wrapper",
    dictionary: str | None = "dictionary",
) -> DataFrame:
    """Inflate a column of zlib, gzip or raw deflate streams, one status per
    row; ``wrapper`` names the format per row (``auto``/null: told by the
    header bytes) and ``dictionary`` a preset dictionary."""
    schema = T.StructType(
        [df.schema[key], T.StructField("payload", T.BinaryType()), T.StructField("status", T.StringType())]
    )
    cols = [key, content, wrapper] + ([dictionary] if dictionary else [])

    def fn(row):
        payload, status = C.inflate_stream(
            row[content], row[wrapper], row[dictionary] if dictionary else None
        )
        yield (row[key], payload, status)

    return map_rows(df.select(*cols), fn, schema, spread_by=(key,))
