"""Jobs over the landing area: listings, archive catalogs, unpacking,
integrity audits and payload inventories.

Every function named after a job takes ``(spark, folder)``, where
``folder`` holds the Parquet tables (``landed_files``, ``archive_passwords``,
``payload_blobs``), and returns a DataFrame. The work itself lives in
``xmlyard.sources``; these functions choose the inputs and the output
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import documents as D
from ..session import new_output_dir, read_table
from ..sources import archives as A
from ..sources import files as FS

# Member names picked out by ``select_members_by_name``.
SELECTED_MEMBER_NAMES = ("part0.xml", "inner.zip")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


# The file tree in plain SQL over the landed_files table (DuckDB dialect):
# every file, plus every proper directory prefix of a path.
FILE_TREE_SQL = """
WITH parts AS (SELECT string_split(path, '/') AS p FROM landed_files),
dirs AS (
    SELECT DISTINCT array_to_string(p[1:i], '/') AS path
    FROM parts, range(1, len(p)) AS t(i)
)
SELECT path, false AS is_dir, length, modification_time FROM landed_files
UNION ALL
SELECT path, true AS is_dir, NULL AS length, NULL AS modification_time FROM dirs
"""

# Packaging labels in plain SQL over landed_files (DuckDB dialect).
FILE_KINDS_SQL = r"""
WITH f AS (
    SELECT path,
           regexp_extract(path, '[^/]*$') AS name,
           upper(substr(hex(content), 1, 8)) AS head
    FROM landed_files
), k AS (
    SELECT path, name,
           CASE WHEN head IN ('504B0304', '504B0506') THEN 'zip'
                WHEN substr(head, 1, 4) = '1F8B' THEN 'gzip'
                WHEN substr(head, 1, 4) = '1F9D' THEN 'lzw'
                ELSE 'plain' END AS kind,
           regexp_matches(name, '(\.gz|-gz|\.z|-z|_z|\.Z)$') AS gz_suffix,
           lower(name) LIKE '%.zip' AS zip_suffix
    FROM f
)
SELECT path, kind,
       regexp_replace(name, '(\.gz|-gz|\.z|-z|_z|\.Z)$', '') AS unpacked_name,
       CASE WHEN kind = 'zip' THEN zip_suffix
            WHEN kind IN ('gzip', 'lzw') THEN gz_suffix
            ELSE NOT gz_suffix AND NOT zip_suffix END AS name_agrees
FROM k
"""


def scan_file_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files plus every directory their paths imply."""
    return FS.scan_file_tree(landed_files(spark, folder))


def classify_files(spark: SparkSession, folder: str) -> DataFrame:
    """Packaging of every landed file by its bytes, with the unpacked name."""
    return FS.classify_files(landed_files(spark, folder))


def list_zip_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Central-directory catalog of every landed ZIP file."""
    return A.list_zip_entries(landed_files(spark, folder))


def zip_entry_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored versions, file attributes and extra field of every ZIP entry."""
    return A.zip_entry_attributes(landed_files(spark, folder))


def summarize_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Entry count, comment and size totals per landed ZIP file."""
    return A.summarize_archives(landed_files(spark, folder))


def explode_zip_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every first-level member of every landed ZIP file, inflated."""
    members = A.explode_zip_members(landed_files(spark, folder))
    return members.filter(F.col("member_index").isNotNull()).select(
        "path", "member_index", "name", "content", "status"
    )


def select_members_by_name(
    spark: SparkSession, folder: str, names=SELECTED_MEMBER_NAMES, case_sensitive: bool = False
) -> DataFrame:
    """Only the first-level ZIP members with the given names are inflated."""
    members = A.select_members_by_name(landed_files(spark, folder), names, case_sensitive)
    return members.filter(F.col("member_index").isNotNull()).select(
        "path", "member_index", "name", "content", "status"
    )


def explode_nested_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives inside archives unpacked depth first, with lineage."""
    return A.explode_nested_archives(landed_files(spark, folder)).select(
        "path", "member_path", "member_index", "depth", "content", "status"
    )


def landed_members(spark: SparkSession, folder: str) -> DataFrame:
    """Unpacked payload rows of every landed file (not written)."""
    return A.land_archive_members(landed_files(spark, folder)).select(
        "path", "member_path", "member_index", "content", "status"
    )


def land_archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack every landed file into a Parquet table of member payloads and
    return the table as written.

    The table is partitioned by feed and cut into many files, so jobs that
    read the payloads again get many parallel tasks instead of one per
    archive.
    """
    files = landed_files(spark, folder)
    members = A.land_archive_members(files, keep=("feed",))
    out = new_output_dir(spark, "landed-members")
    A.write_members(members, out, partition_by="feed")
    return spark.read.parquet(out).select("path", "member_path", "member_index", "content", "status")


def read_gzip_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed gzip file inflated, with an integrity status."""
    g = A.read_gzip_payloads(landed_files(spark, folder))
    return g.select("path", "payload", "status")


def list_gzip_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header fields of the first member of every landed gzip file."""
    return A.list_gzip_headers(landed_files(spark, folder))


def verify_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Integrity results of gzip files and ZIP members, counted by status."""
    return A.verify_archives(landed_files(spark, folder))


def decrypt_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Password-protected ZIP files unpacked with the password table."""
    files = landed_files(spark, folder)
    passwords = read_table(spark, folder, "archive_passwords")
    out = A.decrypt_archives(files, passwords)
    return out.filter(F.col("member_index").isNotNull()).select(
        "path", "member_index", "name", "content", "status"
    )


def relay_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Gzipped relay logs as one row per line."""
    return A.read_gzip_lines(landed_files(spark, folder), suffix=".log.gz")


def inflate_payload_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """The compressed payload column inflated, one status per row."""
    blobs = read_table(spark, folder, "payload_blobs")
    return A.inflate_payloads(blobs, "blob_id", "content", "wrapper", "dictionary")


def reconcile_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP members whose inflated bytes disagree with the catalog."""
    return A.reconcile_checksums(landed_files(spark, folder))


def checksum_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """CRC-32 and byte length of every unpacked payload.

    The checksum is Spark's built-in ``crc32`` over the binary column, so
    only unpacking runs in Python."""
    m = landed_members(spark, folder).filter(F.col("content").isNotNull())
    return A.checksums(m, ("path", "member_index"))


def duplicate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-identical payloads landed more than once.

    Payloads are grouped by their SHA-256 digest and length, so the shuffle
    moves 40 bytes per payload instead of the payload. Copies are counted
    first with a map-side combined aggregate; only digests seen at least
    twice gather their locations.
    """
    m = landed_members(spark, folder).filter(
        F.col("content").isNotNull() & (F.octet_length("content") > 0)
    )
    keyed = m.select(
        F.sha2("content", 256).alias("digest"),
        F.octet_length("content").cast("bigint").alias("length"),
        F.array_join(F.concat(F.array("path"), "member_path"), "!").alias("location"),
    )
    groups = keyed.groupBy("digest", "length").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("location")).alias("locations"),
    )
    return groups.filter(F.col("copies") >= 2).select("length", "copies", "locations")


def load_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every unpacked payload decoded to XML text."""
    docs = FS.load_documents(A.land_archive_members(landed_files(spark, folder)))
    return docs.select("doc_id", "path", "member_index", "xml", "status")


def validate_xml(spark: SparkSession, folder: str) -> DataFrame:
    """All decoded landed documents split into parsable ones and rejects."""
    docs = FS.load_documents(A.land_archive_members(landed_files(spark, folder)))
    ok = docs.filter(F.col("status") == "ok")
    return D.validate_documents(ok, ("path", "member_index"), "xml")


def payload_encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads per feed, declared encoding and decode status, with their
    bytes: finds feeds that send non-UTF-8 or undecodable XML.

    The declared encoding is read in the JVM from the start of each payload
    up to its first ``>`` (an XML declaration is ASCII in every encoding the
    feeds use);
    ``declared_encoding`` is null when there is no declaration, which means
    UTF-8. Only decoding itself runs in Python.
    """
    files = landed_files(spark, folder)
    members = A.land_archive_members(files, keep=("feed",)).filter(
        F.col("status").isin("ok", "trailing_garbage")
    )
    # A declaration cannot contain ">", so it ends at the first ">".
    head = F.substring_index(F.decode("content", "ISO-8859-1"), ">", 1)
    declared = F.regexp_extract(
        head, r"^(?:\u00ef\u00bb\u00bf)?<\?xml\s[^>]*?encoding\s*=\s*[\"']([A-Za-z][A-Za-z0-9._\-]*)[\"']", 1
    )
    keyed = members.select(
        "path", "member_index", "feed",
        F.when(declared != "", F.upper(declared)).alias("declared_encoding"),
        F.octet_length("content").cast("bigint").alias("bytes"),
    )
    docs = FS.load_documents(members).select("path", "member_index", "status")
    return (
        keyed.join(docs, ["path", "member_index"])
        .groupBy("feed", "declared_encoding", "status")
        .agg(F.count(F.lit(1)).alias("payloads"), F.sum("bytes").cast("bigint").alias("bytes"))
    )


def resend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose raw bytes were landed before under another path,
    each with the first landing of those bytes (earliest time, then path).

    Files are keyed by the SHA-256 of their bytes and length, so only the
    digest crosses the shuffle. The first copy per digest comes from an
    aggregate that combines map-side, so a file resent many times costs one
    partial row per task; the later copies meet their first copy in a join
    on the digest. Zero-byte files are not resends of each other.
    """
    files = landed_files(spark, folder).filter(F.col("length") > 0).select(
        "path", "feed", "modification_time",
        F.sha2("content", 256).alias("digest"), F.col("length").cast("bigint").alias("length"),
    )
    first = files.groupBy("digest", "length").agg(
        F.min_by(F.struct("path", "feed", "modification_time"), F.struct("modification_time", "path")).alias("f"),
        F.count(F.lit(1)).alias("copies"),
    ).filter(F.col("copies") >= 2)
    joined = files.join(first, ["digest", "length"])
    return joined.filter(F.col("path") != F.col("f.path")).select(
        "path", "feed", "modification_time",
        F.col("f.path").alias("first_path"), F.col("f.feed").alias("first_feed"),
        F.col("f.modification_time").alias("first_modification_time"), "length",
    )
