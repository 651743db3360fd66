"""Output jobs: CSV that reads back exactly, gzip-compressed output under
each save mode, and XML documents built from the events table.

Each job writes to a fresh folder under the session's shared work folder
and returns what it reads back, so the result shows what a downstream
reader of the files gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ..session import new_output_dir, read_table
from ..sinks.csv import read_csv, write_csv
from ..sinks.xml import read_xml, write_xml
from . import messages, orders

EVENTS_ROOT_TAG = "events"
EVENTS_ROW_TAG = "event"


# What the CSV round trip must return, in plain SQL (DuckDB dialect): the
# input values unchanged.
CSV_ROUNDTRIP_SQL = "SELECT msg_id, source, xml FROM xml_messages"


def write_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids, sources and raw XML written as CSV and read back.

    The XML text holds commas, quotes, backslashes, CR, LF, surrounding
    spaces and non-ASCII text, and the empty string must stay distinct from
    NULL; the dialect in ``xmlyard.sinks.csv`` keeps all of it.
    """
    rows = read_table(spark, folder, "xml_messages").select("msg_id", "source", "xml")
    out = new_output_dir(spark, "csv-roundtrip")
    write_csv(rows, out)
    return read_csv(spark, out, rows.schema)


GZIP_OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("order_key", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("price", T.DecimalType(18, 2)),
    ]
)


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """``(name, length, modification time)`` of the files in one folder,
    through the Hadoop file system the session writes with."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return sorted(
        (s.getPath().getName(), s.getLen(), s.getModificationTime())
        for s in fs.listStatus(p)
        if s.isFile()
    )


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Files of a folder without Spark's hidden and marker files."""
    return [f for f in list_files(spark, path) if not f[0].startswith(("_", "."))]


def write_gzip_output(spark: SparkSession, folder: str) -> DataFrame:
    """Converted order lines written as gzip-compressed CSV three times:
    ``overwrite``, then ``append`` to the same folder, then ``errorifexists``,
    which must refuse the existing folder and leave it untouched. Returns
    the folder read back: every line twice."""
    conv = orders.convert_orders(
        spark, read_table(spark, folder, "landed_files"), read_table(spark, folder, "record_specs")
    )
    rows = conv.lines.select(*GZIP_OUTPUT_SCHEMA.fieldNames())
    out = new_output_dir(spark, "orders-gzip")
    # The folder is new to this run, so the overwrite replaces nothing.
    write_csv(rows, out, mode="overwrite", compression="gzip")
    first = data_files(spark, out)
    write_csv(rows, out, mode="append", compression="gzip")
    second = data_files(spark, out)
    if not set(first) <= set(second):
        raise RuntimeError("append changed files that were already written")
    before_refusal = list_files(spark, out)
    try:
        write_csv(rows, out, mode="errorifexists", compression="gzip")
    except AnalysisException:
        pass
    else:
        raise RuntimeError("mode errorifexists wrote into an existing folder")
    if list_files(spark, out) != before_refusal:
        raise RuntimeError("a refused write changed the folder")
    if not all(name.endswith(".csv.gz") for name, _, _ in second):
        raise RuntimeError("output files are not gzip-compressed CSV")
    return read_csv(spark, out, GZIP_OUTPUT_SCHEMA)


XML_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("props", T.StringType()),
    ]
)


def write_xml_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The latest-revision events written as XML (root ``events``, one
    ``event`` element per row, NULL columns left out) and parsed back."""
    events = messages.message_events(spark, folder).select(*XML_EVENT_SCHEMA.fieldNames())
    out = new_output_dir(spark, "events-xml")
    write_xml(events, out, EVENTS_ROOT_TAG, EVENTS_ROW_TAG)
    return read_xml(spark, out, EVENTS_ROW_TAG, XML_EVENT_SCHEMA)
