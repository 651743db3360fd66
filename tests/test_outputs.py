"""Writers: CSV that reads back exactly, gzip output modes, XML documents."""

import glob
import gzip

import pytest
from landing_data import write_tables as write_landing
from message_data import write_tables as write_messages
from pyspark.sql import types as T

from xmlyard.plans import messages as M, outputs

ODD_VALUES = [" a ", "x,y", 'q"q', "back\\slash", "l1\nl2", "cr\r\nx", "é中", "", None, "\r", "\\", '"', '\\"',
              "#c", "a\rb", "  ", "null", "NULL", "\\N"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("landing"))
    write_landing(spark, path)
    return path


@pytest.fixture(scope="module")
def msg_folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("messages"))
    write_messages(spark, path)
    return path


def test_write_csv_roundtrip_job(spark, msg_folder):
    got = sorted(tuple(r) for r in outputs.write_csv_roundtrip(spark, msg_folder).collect())
    expected = sorted(tuple(r) for r in spark.read.parquet(f"{msg_folder}/xml_messages.parquet")
                      .select("msg_id", "source", "xml").collect())
    assert got == expected


def test_write_xml_documents(spark, msg_folder):
    got = sorted(tuple(r) for r in outputs.write_xml_documents(spark, msg_folder).collect())
    expected = sorted(tuple(r) for r in M.message_events(spark, msg_folder)
                      .select("msg_id", "event_type", "user_id", "amount", "props").collect())
    assert got == expected
    files = glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/**/events-xml-*/part-*", recursive=True)
    text = "".join(open(f, encoding="utf-8").read() for f in files)
    assert "<events>" in text and "<event>" in text and "a&amp;b" in text


def test_xml_gzip_output(spark, scratch):
    from xmlyard.sinks.xml import read_xml, write_xml

    df = spark.createDataFrame([(1, "a&b"), (2, None)], "id bigint, v string")
    write_xml(df, f"{scratch}/x", "rows", "row", compression="gzip")
    files = glob.glob(f"{scratch}/x/part-*")
    assert files and all(f.endswith(".gz") for f in files)
    back = sorted(tuple(r) for r in read_xml(spark, f"{scratch}/x", "row", df.schema).collect())
    assert back == [(1, "a&b"), (2, None)]
