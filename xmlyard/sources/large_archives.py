"""ZIP archives of any size, unpacked by many tasks straight from storage.

An archive over 2 GiB fits into no column, and one task would take long to read
it. Here only its directory is read first. Its members are then dealt out by
where they stand in the file, and each task reads just the ranges of its own.
"""

from __future__ import annotations

import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import materialize
from ..storage import open_file
from . import containers as C
from .batches import map_rows

#: Bytes of an archive whose members one task unpacks, and the least worth a task.
TASK_BYTES, LEAST_BYTES = 128 << 20, 64 << 10

ENTRIES = "path string, member_index int, name string, offset long, compressed long, size long, crc32 long, method int, encrypted boolean, status string"
MEMBERS = "path string, member_index int, name string, length long, crc32 long, status string, content binary"


class FileRange:
    """A range of an open file that is read where it is sliced."""

    def __init__(self, file: pa.NativeFile, start: int, size: int):
        self.file, self.start, self.size = file, start, size

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, part: slice) -> bytes:
        start, end, _ = part.indices(self.size)
        self.file.seek(self.start + start)
        return self.file.read(max(end - start, 0))


def read_directory(row: dict) -> Iterator[tuple]:
    """An archive's members, or one row that says why it has none."""
    try:
        with open_file(row["path"]) as file:
            entries = zipfile.ZipFile(file).infolist()
    except NotImplementedError:
        yield (row["path"], *[None] * 8, "unsupported")
    except (zipfile.BadZipFile, EOFError, ValueError, struct.error):
        yield (row["path"], *[None] * 8, "corrupt")
    else:
        for i, e in enumerate(entries):
            if not C.is_dir_entry(e):
                yield row["path"], i, e.orig_filename, e.header_offset, e.compress_size, e.file_size, e.CRC, e.compress_type, bool(e.flag_bits & 1), "ok"


def read_member(file: pa.NativeFile, entry: dict, keep_content: bool) -> tuple:
    """``length, crc32, status, content`` of one member, read piece by piece."""
    file.seek(entry["offset"])
    header = file.read(30)
    if header[:4] != C.ZIP_MAGICS[0] or len(header) < 30:
        return None, None, "corrupt", None
    start = entry["offset"] + 30 + sum(struct.unpack_from("<HH", header, 26))
    kept, length, crc = bytearray(), 0, 0
    try:
        for piece in C.unpacked(FileRange(file, start, entry["compressed"]), entry["method"]):
            length, crc = length + len(piece), zlib.crc32(piece, crc)
            if keep_content:
                kept += piece
    except C.ContainerError as e:
        return None, None, e.status, None
    except C.UNREADABLE:
        return None, None, "corrupt", None
    fits = (length, crc) == (entry["size"], entry["crc32"])
    return length, crc, "ok" if fits else "bad_checksum", bytes(kept) if keep_content and fits else None


def unpack_large_archives(spark: SparkSession, path: str, keep_content: bool = True) -> DataFrame:
    """One row per member of every ZIP file under ``path``: ``name``, unpacked
    ``length``, ``crc32``, ``status`` and ``content``.

    Members that are archives themselves are not opened. ``content`` is NULL
    unless the status is ``ok``; without ``keep_content`` it is always NULL,
    nothing is held in memory, and members may be of any size as well. An
    archive that can't be read gives one row without a member; files without a
    byte are passed over.
    """
    stored = spark.read.format("binaryFile").load(path).select("path")
    entries = materialize(map_rows(stored, read_directory, StructType.fromDDL(ENTRIES), spread_by=("path",)))
    packed = entries.agg(F.sum("compressed")).first()[0] or 0
    share = min(TASK_BYTES, max(LEAST_BYTES, packed // spark.sparkContext.defaultParallelism))
    # A fixed number of partitions, since Spark would merge them by the size of these short rows.
    dealt = entries.repartition(1 + packed // share, "path", F.floor(F.col("offset") / share)).sortWithinPartitions("path", "offset")
    last: dict = {}

    def unpack(entry: dict) -> Iterator[tuple]:
        head = entry["path"], entry["member_index"], entry["name"]
        if entry["status"] != "ok" or entry["encrypted"]:
            yield *head, None, None, "bad_password" if entry["encrypted"] else entry["status"], None
            return
        if last.get("path") != entry["path"]:
            last.update(path=entry["path"], file=open_file(entry["path"]))
        yield *head, *read_member(last["file"], entry, keep_content)

    return map_rows(dealt, unpack, StructType.fromDDL(MEMBERS), max_rows=512)
