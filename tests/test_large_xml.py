"""Records of XML files that are cut into small ranges, against one parse of the
whole file. The files are made up of markup that is easily mistaken."""

import random

from xmlyard.operators import xmldoc
from xmlyard.operators.records import ColumnSpec, RecordSpec
from xmlyard.sources import large_xml

SPEC = RecordSpec(("event",), (
    ColumnSpec("id", ("event", "@id"), "bigint"), ColumnSpec("note", ("event", "note"), "string"), ColumnSpec("inner", ("event", "event", "@id"), "string"),
))
BITS = [
    "text", "é中", " > ", "<!-- </event> -->", "<!-- <event id='9'> -->", "<![CDATA[</event><event id='8'>]]>", "<![CDATA[-->]]>",
    "<?pi </event> ?>", "<note a='>' b=\"/>\">n<b/></note>", "<event id='inner'/>", "<event id='in'>deep</event>", "<note><![CDATA[]]]]></note>", "--&gt; ?&gt;",
]


def write_file(path, seed, records):
    rnd = random.Random(seed)
    parts = ["<?xml version='1.0' encoding='UTF-8'?><!DOCTYPE events [<!-- > --><!ELEMENT a ANY>]>\n<events>"]
    for i in range(records):
        body = "".join(rnd.choice(BITS) for _ in range(rnd.choice([0, 1, 3, 9, 200 if i % 17 == 0 else 2])))
        parts.append(f"<event id='{i}'/>" if i % 13 == 0 else f"<event id=\"{i}\" t='a>b'>{body}</event>")
        parts.append(rnd.choice(["", "\n", "<other><event id='77'/></other>", "<!-- <event id='6'/> -->"]))
    text = "".join(parts) + "</events><!-- end -->"
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)
    columns = xmldoc.compile_columns(["events", "event"], [["events", *c.path] for c in SPEC.columns])
    return xmldoc.extract_records(xmldoc.parse_tree(text), ["events", "event"], columns)


def test_ranges_equal_one_parse(spark, scratch):
    expected = [(int(i), note, inner) for seed in range(4) for i, note, inner in write_file(f"{scratch}/{seed}.xml", seed, 120)]
    for size in (500, 1 << 20):
        found = large_xml.convert_large_xml(spark, scratch, SPEC, range_bytes=size)
        rows = found.selectExpr("spark_partition_id() AS task", "*").collect()
        assert {r["status"] for r in rows} == {"ok"}
        assert sorted(((r["id"], r["note"], r["inner"]) for r in rows), key=str) == sorted(expected, key=str)
        assert size > 500 or len({r["task"] for r in rows if r["path"].endswith("0.xml")}) > 4


def test_every_range_size_without_spark(tmp_path):
    expected = write_file(tmp_path / "a.xml", 9, 40)
    size, raw = (tmp_path / "a.xml").stat().st_size, (tmp_path / "a.xml").read_bytes()
    columns = xmldoc.compile_columns(["event"], SPEC.paths)
    with large_xml.open_file(str(tmp_path / "a.xml")) as file:
        for length in (120, 131, 257, 1000, size):
            state = depth = 0
            found = []
            for number in range(-(-size // length)):
                start, data = large_xml.read_range(file, size, number, length)
                assert raw[start : start + len(data)] == data
                for record in large_xml.records_in(file, start, data, state, depth, b"event", 1):
                    found += xmldoc.records_of(record.decode(), ["event"], columns)
                ends, changes = large_xml.outcomes(data)
                state, depth = ends[state], depth + changes[state]
            assert (state, depth) == (0, 0) and found == expected


def test_a_broken_record_leaves_the_others(spark, scratch):
    with open(f"{scratch}/a.xml", "w") as file:
        file.write("<events><event id='1'/><event id='2'>&bad;</event><event id='3'></event></events>")
    rows = large_xml.convert_large_xml(spark, scratch, SPEC).orderBy("id").collect()
    assert [(r["id"], r["status"]) for r in rows] == [(None, "malformed_xml"), (1, "ok"), (3, "ok")]
