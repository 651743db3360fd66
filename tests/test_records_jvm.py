"""The JVM record parser over regular documents, and its differences from
the spec-driven flattening."""

from pyspark.sql import functions as F

from xmlyard.operators.records import parse_records, read_xml_files

SCHEMA = ("_id STRING, _type STRING, device STRUCT<_os: STRING, _VALUE: STRING>, "
          "props STRING, tags STRUCT<tag: ARRAY<STRING>>, _corrupt_record STRING")


def test_parse_records_regular_documents(spark):
    docs = spark.createDataFrame([
        (1, '<event id="1" type=" view "><device os="ios">p</device><props> {"k": 1} </props>'
            '<tags><tag>a</tag><tag>b</tag></tags></event>'),
        (2, '<event id="2" type="click"><props/></event>'),
        (3, '<event id="3"><device></event>'),
    ], "k int, xml string")
    rows = {r.k: r.record for r in parse_records(docs, "xml", SCHEMA).collect()}
    assert (rows[1]._id, rows[1]._type, rows[1].device._os, rows[1].props, list(rows[1].tags.tag)) == (
        "1", " view ", "ios", ' {"k": 1} ', ["a", "b"])
    assert rows[2]._id == "2" and rows[2].device is None
    assert rows[3]._corrupt_record is not None


def test_read_xml_files(spark, scratch):
    text = "<events>" + "".join(f'<event id="{i}"><props>{i}</props></event>' for i in range(50)) + "</events>"
    with open(f"{scratch}/big.xml", "w", encoding="utf-8") as fh:
        fh.write(text)
    df = read_xml_files(spark, f"{scratch}/big.xml", "event", "_id STRING, props STRING")
    assert sorted(int(r._id) for r in df.collect()) == list(range(50))
    assert df.filter(F.col("props") == "7").count() == 1
