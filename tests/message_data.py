"""A small message feed made up for the tests: repeated rows,
redeliveries, corrections, malformed text and every node kind."""

from __future__ import annotations

import datetime as dt

T0 = dt.datetime(2026, 3, 1, 10, 0, 0, tzinfo=dt.timezone.utc)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


DOC1 = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<!DOCTYPE event>\n<?trace on?>\n'
        '<event id="1" type=" Purchase " user="42" at="2026-03-01T09:59:00Z">\n'
        '  <device os="ios">ph-1</device>\n  <amount currency="eur">12,50</amount>\n'
        '  <props>{"k": "a&amp;b"}</props>\n  <!-- audit -->\n'
        '  <tags><tag>x</tag><TAG>y</TAG><tag>z</tag></tags>\n'
        '  <note>see <b>bold</b> and <![CDATA[<raw>]]> text</note>\n  <ext:trace id="t"/>\n</event>\n')
DOC1_REV2 = DOC1.replace('id="1" type', 'id="1" rev="2" type').replace("12,50", " 13.75 ")
DOC2 = '<event id="2" type="view" at="2026-03-01T12:30:00" user="7"><device os="android" v="1">a</device><props/><note>  </note></event>'
DOC3_BAD = '<event id="3" type="view"><device></event>'
DOC4 = '<event id="4" type="VIEW" user="7" at="2026-03-02T08:00:00+02:00"><amount currency="usd">n/a</amount><props>{}</props><tags/></event>'
DOC5_AMP = '<event id="5" type="view">fish & chips</event>'
DOC6 = '﻿<event id="6" type="view" user="9" at="2026-03-03T00:00:00Z"><props>p</props></event>'

# msg_id, revision, received_at, source, xml
MESSAGES = [
    (1, 1, at(1), "north-hub", DOC1),
    (1, 1, at(1), "north-hub", DOC1),
    (1, 1, at(90), "east-relay", DOC1),
    (1, 2, at(30), "east-relay", DOC1_REV2),
    (2, 1, at(2), "south-gate", DOC2),
    (3, 1, at(3), "south-gate", DOC3_BAD),
    (4, 1, at(4), "north-hub", DOC4),
    (4, 2, at(2000), "north-hub", DOC3_BAD.replace('"3"', '"4"')),
    (5, 1, at(5), "east-relay", DOC5_AMP),
    (6, 1, at(3000), "north-hub", DOC6),
    (7, 1, at(6), "east-relay", ""),
    (8, 1, at(7), "east-relay", "<a>1</a><a>2</a>"),
]


def write_tables(spark, folder: str) -> None:
    from landing_data import ORDER_SPEC_ROWS

    event_spec = [
        # Column spec for events, as the record_specs table states it.
        ("events", ["event"], 1, "event_id", ["event", "@id"], "bigint"),
        ("events", ["event"], 2, "event_type", ["event", "@type"], "string"),
        ("events", ["event"], 3, "user_id", ["event", "@user"], "bigint"),
        ("events", ["event"], 4, "event_time", ["event", "@at"], "timestamp"),
        ("events", ["event"], 5, "os", ["event", "device", "@os"], "string"),
        ("events", ["event"], 6, "amount", ["event", "amount"], "decimal(18,2)"),
        ("events", ["event"], 7, "currency", ["event", "amount", "@currency"], "string"),
        ("events", ["event"], 8, "props", ["event", "props"], "string"),
    ]
    spark.createDataFrame(
        MESSAGES, "msg_id bigint, revision int, received_at timestamp, source string, xml string"
    ).write.parquet(f"{folder}/xml_messages.parquet")
    spark.createDataFrame(
        ORDER_SPEC_ROWS + event_spec,
        "spec_name string, record_path array<string>, position int, column_name string, path array<string>, data_type string",
    ).write.parquet(f"{folder}/record_specs.parquet")
