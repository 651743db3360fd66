"""Per-payload helpers for gzip and ZIP containers.

These run inside Arrow-batched Spark tasks (``mapInArrow``); Spark spreads
the files over executors and each call handles one payload held in memory.
Decompression itself is Python's ``zlib`` and ``zipfile``; what lives here
are the rules for telling packagings apart and for naming every failure.

Status vocabulary used across the package::

    ok, trailing_garbage (a warning: the bytes are usable), bad_header,
    corrupt, truncated, bad_checksum, bad_length, bad_password,
    unsupported, limit_exceeded, bad_encoding, malformed_xml
"""

from __future__ import annotations

import bz2
import io
import lzma
import struct
import zipfile
import zlib
from dataclasses import dataclass
from datetime import datetime, timezone

# Leading bytes that identify a packaging.
ZIP_MAGICS = (b"PK\x03\x04", b"PK\x05\x06")  # local file header; empty archive
GZIP_MAGIC = b"\x1f\x8b"
LZW_MAGIC = b"\x1f\x9d"  # Unix compress

# Suffixes that name a gzip (or compress) layer; dropping one names the payload.
GZIP_SUFFIXES = (".gz", "-gz", ".z", "-z", "_z", ".Z")

# Statuses of payloads whose bytes are known up to a point.
DAMAGED = ("truncated", "bad_checksum", "bad_length")

CHUNK = 1 << 20  # most output at once
SLICE = 1 << 16  # input at once


def sniff(data: bytes | None) -> str:
    """Packaging by content: ``zip``, ``gzip``, ``lzw`` or ``plain``."""
    if data is None:
        return "plain"
    head = bytes(data[:4])
    if head in ZIP_MAGICS:
        return "zip"
    if head[:2] == GZIP_MAGIC:
        return "gzip"
    if head[:2] == LZW_MAGIC:
        return "lzw"
    return "plain"


class ContainerError(Exception):
    """A payload cannot be read; ``status`` names why."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


# --------------------------------------------------------------------------
# gzip
# --------------------------------------------------------------------------


@dataclass
class GzipHeader:
    text: bool
    mtime: int
    os: int
    extra: bytes | None
    name: bytes | None
    comment: bytes | None
    end: int  # offset of the deflate data


def parse_gzip_header(data: bytes, pos: int = 0) -> GzipHeader:
    """Parse one gzip member header starting at ``pos``."""
    n = len(data)
    if n - pos < 10:
        if data[pos : pos + 2] != GZIP_MAGIC[: max(0, n - pos)]:
            raise ContainerError("bad_header", "not a gzip header")
        raise ContainerError("truncated", "gzip header cut short")
    if data[pos : pos + 2] != GZIP_MAGIC:
        raise ContainerError("bad_header", "not a gzip header")
    method, flags = data[pos + 2], data[pos + 3]
    if method != 8:
        raise ContainerError("bad_header", f"unknown compression method {method}")
    if flags & 0xE0:
        raise ContainerError("bad_header", "reserved header flags set")
    mtime = struct.unpack_from("<I", data, pos + 4)[0]
    os_byte = data[pos + 9]
    p = pos + 10
    extra = name = comment = None
    if flags & 0x04:
        if p + 2 > n:
            raise ContainerError("truncated", "gzip extra field cut short")
        xlen = struct.unpack_from("<H", data, p)[0]
        if p + 2 + xlen > n:
            raise ContainerError("truncated", "gzip extra field cut short")
        extra = bytes(data[p + 2 : p + 2 + xlen])
        p += 2 + xlen
    if flags & 0x08:
        end = data.find(b"\x00", p)
        if end < 0:
            raise ContainerError("truncated", "gzip file name cut short")
        name = bytes(data[p:end])
        p = end + 1
    if flags & 0x10:
        end = data.find(b"\x00", p)
        if end < 0:
            raise ContainerError("truncated", "gzip comment cut short")
        comment = bytes(data[p:end])
        p = end + 1
    if flags & 0x02:
        if p + 2 > n:
            raise ContainerError("truncated", "gzip header check cut short")
        p += 2
    return GzipHeader(bool(flags & 0x01), mtime, os_byte, extra, name, comment, p)


class Inflated:
    """The bytes of one deflate stream that begins at ``start``, chunk by
    chunk; then ``end`` is the offset after it. Input is fed in slices of
    fixed size, so the time is in proportion to the input."""

    def __init__(self, data, start: int, decompressor=None):
        self.data, self.end = memoryview(data) if isinstance(data, bytes) else data, start
        self.decompressor = decompressor or zlib.decompressobj(-15)

    def __iter__(self):
        d, at, feed = self.decompressor, self.end, b""
        while not d.eof:
            if not feed:
                feed = self.data[at : at + SLICE]
                at += len(feed)
                if not feed:
                    tail = d.flush()
                    if tail:
                        yield tail
                    if not d.eof:
                        raise ContainerError("truncated", "deflate data ends early")
                    break
            chunk = d.decompress(feed, CHUNK)
            feed = d.unconsumed_tail
            if chunk:
                yield chunk
        self.end = at - len(d.unused_data)


def gunzip(
    data: bytes, max_bytes: int | None = None, keep_partial: bool = False, keep_output: bool = True
) -> tuple[bytes | None, str, str | None]:
    """Inflate every concatenated gzip member of ``data``.

    Returns ``(payload, status, error)``. ``payload`` is set for ``ok`` and
    ``trailing_garbage`` (bytes after the last complete member that do not
    start another member). A wrong trailer CRC gives ``bad_checksum``, a wrong
    length ``bad_length``; data that ends early gives ``truncated``; bad
    deflate data ``corrupt``; more than ``max_bytes`` of output
    ``limit_exceeded``. With ``keep_partial`` a ``DAMAGED`` result still
    carries the bytes up to the damage: to where the data ended, or to the end
    of the member whose checksum or length is wrong. With ``keep_output``
    false nothing is kept (integrity checks only), so memory stays at one
    chunk whatever the inflated size, and the payload is None.
    """
    data = bytes(data)
    out = bytearray()
    total = 0
    pos = 0
    n = len(data)
    try:
        while True:
            hdr = parse_gzip_header(data, pos)
            crc = size = 0
            member = Inflated(data, hdr.end)
            for chunk in member:
                crc = zlib.crc32(chunk, crc)
                size += len(chunk)
                total += len(chunk)
                if keep_output:
                    out += chunk
                if max_bytes is not None and total > max_bytes:
                    raise ContainerError("limit_exceeded", f"output exceeds {max_bytes} bytes")
            if n - member.end < 8:
                raise ContainerError("truncated", "gzip trailer missing or cut short")
            stored_crc, stored_size = struct.unpack_from("<II", data, member.end)
            if stored_crc != crc:
                raise ContainerError("bad_checksum", "gzip CRC-32 does not match the data")
            if stored_size != (size & 0xFFFFFFFF):
                raise ContainerError("bad_length", "gzip length does not match the data")
            pos = member.end + 8
            payload = bytes(out) if keep_output else None
            if pos >= n:
                return payload, "ok", None
            if data[pos : pos + 2] != GZIP_MAGIC:
                return payload, "trailing_garbage", f"{n - pos} bytes after the last member"
    except ContainerError as e:
        if keep_partial and keep_output and e.status in DAMAGED:
            return bytes(out), e.status, str(e)
        return None, e.status, str(e)
    except zlib.error as e:
        return None, "corrupt", f"bad deflate data: {e}"


def gunzip_chunks(data: bytes):
    """The inflated bytes of every concatenated gzip member, chunk by chunk,
    as far as they can be read: damage or bytes that start no other member
    end the output. Checksums aren't compared."""
    data, pos = bytes(data), 0
    try:
        while data[pos : pos + 2] == GZIP_MAGIC:
            member = Inflated(data, parse_gzip_header(data, pos).end)
            yield from member
            pos = member.end + 8
    except (ContainerError, zlib.error):
        return


# --------------------------------------------------------------------------
# raw deflate streams (zlib / gzip / raw wrappers, preset dictionaries)
# --------------------------------------------------------------------------


def inflate_stream(
    data: bytes, wrapper: str | None, dictionary: bytes | None = None
) -> tuple[bytes | None, str]:
    """Inflate one zlib, gzip or raw deflate stream; ``auto``/None tells zlib
    and gzip apart by the header bytes. Returns ``(payload, status)``."""
    data = bytes(data)
    w = (wrapper or "auto").strip().lower()
    if w == "auto":
        if data[:2] == GZIP_MAGIC:
            w = "gzip"
        elif len(data) >= 2 and (data[0] & 0x0F) == 8 and ((data[0] << 8) | data[1]) % 31 == 0:
            w = "zlib"
        else:
            return None, "bad_header"
    if w == "gzip":
        if len(data) < 2 and GZIP_MAGIC.startswith(data):
            return None, "truncated"
        if data[:2] != GZIP_MAGIC:
            return None, "bad_header"
        payload, status, _ = gunzip(data)
        if status in ("trailing_garbage", "bad_length"):
            return None, "corrupt"
        return payload, status
    if w == "zlib":
        if len(data) < 2:
            # Nothing or only the first header byte arrived: the data ended early.
            return None, "truncated" if not data or (data[0] & 0x0F) == 8 else "bad_header"
        if (data[0] & 0x0F) != 8 or ((data[0] << 8) | data[1]) % 31 != 0:
            return None, "bad_header"
        wbits = 15
    elif w == "raw":
        wbits = -15
    else:
        return None, "bad_header"
    needs_dict = wbits > 0 and bool(data[1] & 0x20)
    try:
        if needs_dict and dictionary is None:
            return None, "corrupt"
        if dictionary is not None and (wbits < 0 or needs_dict):
            d = zlib.decompressobj(wbits, zdict=bytes(dictionary))
        else:
            d = zlib.decompressobj(wbits)
        out = d.decompress(data)
        out += d.flush()
        if not d.eof:
            return None, "truncated"
        if d.unused_data:
            return None, "corrupt"
        return out, "ok"
    except zlib.error as e:
        msg = str(e)
        if "incorrect data check" in msg:
            return None, "bad_checksum"
        if "incorrect header check" in msg:
            return None, "bad_header"
        return None, "corrupt"


# --------------------------------------------------------------------------
# ZIP
# --------------------------------------------------------------------------


def open_zip(data: bytes) -> zipfile.ZipFile:
    try:
        return zipfile.ZipFile(io.BytesIO(bytes(data)))
    except NotImplementedError as e:
        raise ContainerError("unsupported", f"ZIP of a newer format: {e}") from None
    except (zipfile.BadZipFile, EOFError, OSError, ValueError, struct.error) as e:
        raise ContainerError("corrupt", f"unreadable ZIP directory: {e}") from None


def is_dir_entry(info: zipfile.ZipInfo) -> bool:
    return info.filename.endswith("/")


def read_member(
    zf: zipfile.ZipFile,
    info: zipfile.ZipInfo,
    password: bytes | None = None,
    max_bytes: int | None = None,
) -> tuple[bytes | None, str, str | None]:
    """Inflate one ZIP member with its stored checks."""
    encrypted = bool(info.flag_bits & 0x1)
    if encrypted and password is None:
        return None, "bad_password", "member is encrypted and no password was supplied"
    try:
        out = bytearray()
        with zf.open(info, pwd=password if encrypted else None) as fh:
            while True:
                chunk = fh.read(CHUNK)
                if not chunk:
                    break
                out += chunk
                if max_bytes is not None and len(out) > max_bytes:
                    return None, "limit_exceeded", f"member inflates past {max_bytes} bytes"
        return bytes(out), "ok", None
    except NotImplementedError as e:  # a RuntimeError too, so it comes first
        return None, "unsupported", str(e)
    except RuntimeError as e:
        if encrypted:
            return None, "bad_password", "wrong password"
        return None, "corrupt", str(e)
    except zipfile.BadZipFile as e:
        if encrypted:
            return None, "bad_password", "wrong password"
        msg = str(e)
        if "CRC" in msg:
            return None, "bad_checksum", msg
        return None, "corrupt", msg
    except (zlib.error, lzma.LZMAError, EOFError, OSError, ValueError, struct.error) as e:
        if encrypted:
            return None, "bad_password", "wrong password"
        return None, "corrupt", f"{type(e).__name__}: {e}"


UNREADABLE = (ContainerError, zlib.error, lzma.LZMAError, OSError, struct.error, IndexError, ValueError)


def member_checksum(data: bytes, info: zipfile.ZipInfo) -> tuple[int, int] | None:
    """CRC-32 and length of a member inflated straight from its local
    header, ignoring stored checks, one chunk at a time (nothing is kept);
    ``None`` when the bytes cannot be inflated."""
    crc = size = 0
    try:
        for chunk in member_chunks(data, info):
            crc, size = zlib.crc32(chunk, crc), size + len(chunk)
        return crc, size
    except UNREADABLE:
        return None


def unchecked_member(data: bytes, info: zipfile.ZipInfo) -> bytes | None:
    """A member's bytes whatever its stored checksum says; ``None`` when they
    cannot be inflated."""
    try:
        return b"".join(member_chunks(data, info))
    except UNREADABLE:
        return None


def member_chunks(data: bytes, info: zipfile.ZipInfo):
    """A member's bytes from its local header on, chunk by chunk."""
    off = info.header_offset
    if data[off : off + 4] != ZIP_MAGICS[0]:
        raise ContainerError("corrupt", "no local header")
    name_len, extra_len = struct.unpack_from("<HH", data, off + 26)
    start = off + 30 + name_len + extra_len
    raw = memoryview(data)[start : start + info.compress_size]
    yield from unpacked(raw, info.compress_type)


def unpacked(raw, method: int):
    """A ZIP member's bytes from its stored data, which may be anything that
    gives bytes when sliced."""
    if method == zipfile.ZIP_STORED:
        for at in range(0, len(raw), CHUNK):
            yield raw[at : at + CHUNK]
        return
    if method == zipfile.ZIP_DEFLATED:
        yield from Inflated(raw, 0)
        return
    makers = {zipfile.ZIP_BZIP2: bz2.BZ2Decompressor, zipfile.ZIP_LZMA: zipfile.LZMADecompressor}
    if method not in makers:
        raise ContainerError("unsupported", f"compression method {method}")
    d = makers[method]()
    for at in range(0, len(raw), SLICE):
        if d.eof:
            break
        yield d.decompress(bytes(raw[at : at + SLICE]))
    # a ZIP may store LZMA data without an end marker
    if not d.eof and method != zipfile.ZIP_LZMA:
        raise ContainerError("truncated", "compressed data ends early")


def dos_time(info: zipfile.ZipInfo) -> datetime | None:
    try:
        return datetime(*info.date_time)
    except (ValueError, TypeError):
        return None


def text_or_empty(raw: bytes | None, utf8: bool) -> str:
    if not raw:
        return ""
    return raw.decode("utf-8" if utf8 else "cp437", errors="replace")


def unix_time(seconds: int) -> datetime | None:
    if not seconds:
        return None
    return datetime.fromtimestamp(seconds, tz=timezone.utc)


# --------------------------------------------------------------------------
# nested unpacking
# --------------------------------------------------------------------------


def gzip_layer_name(name: str) -> str:
    """Name of the payload inside a gzip layer: the outer name without ``.gz``."""
    return name[:-3] if name.endswith(".gz") else name


def unpack_nested(
    data: bytes,
    outer_name: str,
    max_depth: int = 4,
    max_bytes: int | None = None,
    password: bytes | None = None,
    member_filter=None,
    keep_partial: bool = False,
):
    """Unpack gzip and ZIP layers depth first until each payload is neither.

    Yields ``(member_path, member_index, depth, content, status, error)`` per
    final payload, outermost layer first. ``depth`` is the number of layers
    opened. Nesting past ``max_depth`` or a payload inflating past
    ``max_bytes`` (if given) gives ``limit_exceeded``; an empty archive yields nothing.
    ``member_filter(name) -> bool`` limits which first-level ZIP members are
    opened at all; ``password`` opens encrypted members of the outermost
    archive. With ``keep_partial`` a ``DAMAGED`` payload comes with the bytes
    that are known, which aren't opened if they are an archive.
    """
    # Depth first, one member at a time: a task holds at most one inflated
    # payload per open layer, never a whole archive's members at once.

    def visit(mpath, midx, payload, name, status, error):
        depth = len(mpath)
        kind = sniff(payload)
        if kind == "plain":
            yield mpath, midx, depth, payload, status, error
            return
        if kind == "lzw":
            yield mpath, midx, depth, None, "unsupported", "LZW (compress) data is not supported"
            return
        if depth >= max_depth:
            yield mpath, midx, depth, None, "limit_exceeded", f"nesting deeper than {max_depth} layers"
            return
        if kind == "gzip":
            inner, gz_status, gz_error = gunzip(payload, max_bytes, keep_partial)
            child_path = mpath + [gzip_layer_name(name)]
            child_idx = midx + [0]
            if inner is None or gz_status in DAMAGED:
                yield child_path, child_idx, depth + 1, inner, gz_status, gz_error
            elif gz_status == "trailing_garbage":
                yield from visit(child_path, child_idx, inner, child_path[-1], gz_status, gz_error)
            else:
                yield from visit(child_path, child_idx, inner, child_path[-1], status, error)
            return
        try:
            zf = open_zip(payload)
            infos = zf.infolist()
        except ContainerError as e:
            yield mpath, midx, depth, None, e.status, str(e)
            return
        for i, info in enumerate(infos):
            if is_dir_entry(info):
                continue
            if depth == 0 and member_filter is not None and not member_filter(info.filename):
                continue
            pwd = password if depth == 0 else None
            content, m_status, m_error = read_member(zf, info, pwd, max_bytes)
            cpath, cidx = mpath + [info.filename], midx + [i]
            if content is None:
                known = unchecked_member(payload, info) if keep_partial and m_status in DAMAGED else None
                yield cpath, cidx, depth + 1, known, m_status, m_error
            else:
                yield from visit(cpath, cidx, content, info.filename, status, error)

    yield from visit([], [], bytes(data), outer_name, "ok", None)
