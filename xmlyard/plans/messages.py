"""Jobs over the XML event-message feed (``xml_messages``).

The feed repeats rows, redelivers messages later, sends corrections with
higher revisions and carries malformed XML. Two views are derived once:

* documents: one per ``(msg_id, revision)``; among its rows the latest
  ``received_at`` (then the greater text) wins. Picked with a ``max`` over a
  struct, an aggregate with map-side combining, so a message delivered a
  million times collapses inside each map task before the shuffle.
* nodes: the well-formed documents shredded into the node table.

Every function named after a query takes ``(spark, folder)`` where
``folder`` holds the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text as TX
from ..operators import documents as D, edits, nodes as N, xmldoc
from ..operators.records import RecordSpec, read_spec, typed, utc_date
from ..operators.serialize import serialize_nodes
from ..session import by_document, materialize, new_output_dir, read_table
from ..sinks.upserts import UpsertTable
from ..sources.batches import map_rows

EVENT_SPEC = "events"
KEYS = list(N.DOC_KEYS)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "xml_messages")


def message_documents(msgs: DataFrame) -> DataFrame:
    """One row per ``(msg_id, revision)``: the latest delivery's text."""
    best = F.max(F.struct("received_at", "xml", "source")).alias("w")
    return msgs.groupBy(*KEYS).agg(best).select(*KEYS, "w.received_at", "w.xml", "w.source")


def message_nodes(spark: SparkSession, folder: str, carry: tuple[str, ...] = ()) -> DataFrame:
    return N.shred_documents(message_documents(messages(spark, folder)), KEYS, "xml", carry)


def partitioned_nodes(spark: SparkSession, folder: str, all_partitions: bool = False) -> DataFrame:
    """The node table partitioned by document, for jobs that make several
    passes over it (union plus aggregate or window). It is parsed once and
    written to the shared folder, anew for each job."""
    return by_document(materialize(message_nodes(spark, folder)), KEYS, all_partitions)


# --------------------------------------------------------------------------
# validation
# --------------------------------------------------------------------------

SPLIT_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("xml", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("line", T.IntegerType()),
        T.StructField("column", T.IntegerType()),
    ]
)


def _split_row(row):
    ok, error, line, col, _ = xmldoc.check(row["xml"])
    yield (row["msg_id"], row["revision"], row["xml"], ok, error, line, col)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that are not well-formed XML, with the first error's place;
    writes the quarantine and the parsable messages as two tables.

    Each distinct text is checked once; the text travels with its verdict,
    so no join back to the feed is needed."""
    variants = messages(spark, folder).select(*KEYS, "xml").distinct()
    checked = materialize(map_rows(variants, _split_row, SPLIT_SCHEMA))
    out = new_output_dir(spark, "messages-split")
    bad = checked.filter(~F.col("ok")).select(
        *KEYS, F.lit("malformed_xml").alias("status"), "error", "line", "column"
    )
    bad.write.parquet(f"{out}/quarantine")
    checked.filter("ok").select(*KEYS, "xml").write.parquet(f"{out}/parsable")
    return spark.read.parquet(f"{out}/quarantine")


# --------------------------------------------------------------------------
# flattening by spec
# --------------------------------------------------------------------------


def flatten(docs: DataFrame, spec: RecordSpec) -> DataFrame:
    """One typed row per record element of every well-formed document."""
    return D.flatten_records(docs, spec, KEYS, "xml")


def flatten_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every revision of every well-formed message flattened by spec
    ``events``: one row per root ``event`` element."""
    spec = read_spec(read_table(spark, folder, "record_specs"), EVENT_SPEC)
    return flatten(message_documents(messages(spark, folder)), spec)


NESTED_EVENT = (
    "id string, type string, user string, at string, device struct<os:string,text:string>,"
    " amount struct<currency:string,text:string>, props string, tags array<string>"
)


def _nested_event(row):
    """The document as one nested record if its root is an event."""
    try:
        tops = xmldoc.parse_tree(row["xml"])
    except xmldoc.XmlReject:
        return

    def text(el):
        joined = "".join(el.texts)
        return joined if joined.strip(xmldoc.XML_SPACE) else ""

    for event in xmldoc.elements_at(tops, ["event"]):
        def first(name, attr):
            found = xmldoc.elements_at(event.children, [name])
            return {attr: xmldoc.attribute(found[0], attr), "text": text(found[0])} if found else None

        props = xmldoc.elements_at(event.children, ["props"])
        yield (
            row["msg_id"], row["revision"], *(xmldoc.attribute(event, a) for a in ("id", "type", "user", "at")),
            first("device", "os"), first("amount", "currency"), text(props[0]) if props else None,
            [text(tag) for tag in xmldoc.elements_at(event.children, ["tags", "tag"])],
        )


def nested_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-formed event message as one nested record of strings, with
    all its tags as a list."""
    docs = message_documents(messages(spark, folder)).select(*KEYS, "xml")
    schema = T.StructType([docs.schema[k] for k in KEYS] + T.StructType.fromDDL(NESTED_EVENT).fields)
    return map_rows(docs, _nested_event, schema)


# --------------------------------------------------------------------------
# changes between revisions
# --------------------------------------------------------------------------


def _path_entries(row):
    """One text ``path NUL value`` per element and attribute; XML holds no NUL."""
    try:
        values = xmldoc.path_values(row["xml"])
    except xmldoc.XmlReject:
        return
    yield (row["msg_id"], row["revision"], [f"{path}\0{value}" for path, value in values.items()])


def diff_message_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Each element and attribute that a correction added, removed or gave
    another value, against the message's previous well-formed revision.

    Only messages with several revisions are parsed. Two revisions meet in a
    window over the message, and Spark's array functions keep what differs."""
    per_message = Window.partitionBy("msg_id")
    docs = message_documents(messages(spark, folder)).select(*KEYS, "xml")
    revised = docs.withColumn("n", F.count(F.lit(1)).over(per_message)).filter("n > 1").drop("n")
    schema = T.StructType([docs.schema[k] for k in KEYS] + [T.StructField("entries", T.ArrayType(T.StringType()))])
    by_revision = per_message.orderBy("revision")
    pairs = map_rows(revised, _path_entries, schema).select(
        *KEYS, "entries",
        F.lag("revision").over(by_revision).alias("previous_revision"),
        F.lag("entries").over(by_revision).alias("previous"),
    ).filter("previous_revision IS NOT NULL")

    def side(entries: Column, is_new: bool) -> Column:
        return F.transform(entries, lambda e: F.struct(
            F.substring_index(e, "\0", 1).alias("path"), F.lit(is_new).alias("is_new"),
            F.substr(e, F.instr(e, "\0") + 1).alias("value"),
        ))

    changed = F.concat(side(F.array_except("entries", "previous"), True), side(F.array_except("previous", "entries"), False))
    return pairs.select(*KEYS, "previous_revision", F.explode(changed).alias("c")).groupBy(
        *KEYS, "previous_revision", F.col("c.path").alias("path")
    ).agg(
        F.max(F.when(~F.col("c.is_new"), F.col("c.value"))).alias("old_value"),
        F.max(F.when(F.col("c.is_new"), F.col("c.value"))).alias("new_value"),
    )


# --------------------------------------------------------------------------
# latest revision per message, merged into a target table
# --------------------------------------------------------------------------


def latest_candidates(msgs: DataFrame) -> DataFrame:
    """Per ``msg_id`` the row with the highest revision, then the latest
    ``received_at``, then the greater text."""
    best = F.max(F.struct("revision", "received_at", "xml")).alias("w")
    return msgs.groupBy("msg_id").agg(best).select(
        "msg_id", F.col("w.revision").alias("revision"), F.col("w.received_at").alias("received_at"),
        F.col("w.xml").alias("xml"),
    )


def _checked_records_fn(spec: RecordSpec):
    """One parse per candidate: well-formedness, root name and the spec
    values of its single record."""
    record_path = list(spec.record_path)
    columns = xmldoc.compile_columns(record_path, spec.paths)
    empty = (None,) * len(spec.columns)

    def fn(row):
        text = row["xml"]
        head = (row["msg_id"], row["revision"], row["received_at"], text)
        if text is None:
            yield head + (False, "no text") + empty
            return
        try:
            tops = xmldoc.parse_tree(text)
        except xmldoc.XmlReject as e:
            where = f" at line {e.line}, column {e.column}" if e.line is not None else ""
            yield head + (False, f"{e}{where}") + empty
            return
        if not tops or tops[0].name != record_path[0]:
            yield head + (False, f"root is not {record_path[0]}") + empty
            return
        records = xmldoc.extract_records(tops, record_path, columns)
        yield head + (True, None) + (tuple(records[0]) if records else empty)

    return fn


def event_rows(candidates: DataFrame, spec: RecordSpec) -> DataFrame:
    """Candidates checked and flattened in one Python pass: ``ok`` rows carry
    the typed spec columns; the others (malformed, or a root other than the
    record's) carry the error."""
    schema = T.StructType(
        [candidates.schema[c] for c in ("msg_id", "revision", "received_at", "xml")]
        + [T.StructField("ok", T.BooleanType()), T.StructField("error", T.StringType())]
        + [T.StructField(f"v{i}", T.StringType()) for i in range(len(spec.columns))]
    )
    raw = map_rows(candidates.select("msg_id", "revision", "received_at", "xml"), _checked_records_fn(spec), schema)
    cols = [typed(F.col(f"v{i}"), c.data_type).alias(c.name) for i, c in enumerate(spec.columns)]
    return raw.select("msg_id", "revision", "received_at", "xml", "ok", "error", *cols)


EVENT_COLUMNS = ["msg_id", "revision", "event_id", "event_type", "user_id", "event_time", "os", "amount", "currency", "props"]


def events_table(target: str) -> UpsertTable:
    """Per message the winning candidate, with its event columns or the error
    that quarantines it. A lower revision that arrives later never replaces a
    higher one, and a malformed newest revision hides older good ones."""
    return UpsertTable(target, ("msg_id",), ("revision", "received_at", "xml"))


def published(state: DataFrame) -> DataFrame:
    return state.filter("ok").select(*EVENT_COLUMNS)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Messages whose newest revision can't be read, with the error."""
    return events_table(target).read(spark).filter("NOT ok").select("msg_id", "revision", "error")


def ingest_events(spark: SparkSession, msgs: DataFrame, specs: DataFrame, target: str) -> DataFrame:
    """Merge the latest revision of every message in ``msgs`` into the
    target and return the target's published events."""
    table = events_table(target)
    table.upsert(event_rows(latest_candidates(msgs), read_spec(specs, EVENT_SPEC)))
    return published(table.read(spark))


def ingest_message_events(spark: SparkSession, folder: str) -> DataFrame:
    """The latest revision of every message as a typed events table, merged
    into a target table (a fresh one under the shared work folder)."""
    target = new_output_dir(spark, "events-target")
    return ingest_events(spark, messages(spark, folder), read_table(spark, folder, "record_specs"), target)


def message_events(spark: SparkSession, folder: str) -> DataFrame:
    """The published rows of ``ingest_message_events`` without a target."""
    spec = read_spec(read_table(spark, folder, "record_specs"), EVENT_SPEC)
    rows = event_rows(latest_candidates(messages(spark, folder)), spec)
    return rows.filter("ok").select(*EVENT_COLUMNS)


# --------------------------------------------------------------------------
# reports over events
# --------------------------------------------------------------------------


def message_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery lag after event time per source and UTC day of the event."""
    msgs = messages(spark, folder)
    first = msgs.groupBy(*KEYS).agg(
        F.min("received_at").alias("received_at"), F.min_by("source", "received_at").alias("source")
    )
    ev = message_events(spark, folder).filter(F.col("event_time").isNotNull())
    lag_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    j = ev.join(first, KEYS).withColumn("_lag_us", lag_us)
    return j.groupBy("source", utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_lag_us") > 86400 * 1_000_000, 1)).alias("late"),
        F.floor(F.max("_lag_us") / 1_000_000).cast("bigint").alias("max_lag_s"),
    )


def approx_distinct_users_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per delivering source and UTC day, estimated with a
    mergeable HyperLogLog sketch (exact in its small-count list mode)."""
    spec = read_spec(read_table(spark, folder, "record_specs"), EVENT_SPEC)
    msgs = messages(spark, folder)
    flat = flatten(message_documents(msgs), spec).filter(F.col("user_id").isNotNull())
    sources = msgs.select(*KEYS, "source").distinct()
    j = flat.join(sources, KEYS)
    return j.groupBy("source", utc_date(F.col("event_time")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 16)).cast("bigint").alias("users")
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and 99th percentile of amounts per currency (upper-cased,
    NULL kept as a group); ``n`` is exact."""
    ev = message_events(spark, folder).filter(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.25, 0.5, 0.75, 0.99], 10000)
    return ev.groupBy(F.upper("currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("currency", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
             F.col("q")[2].alias("p75"), F.col("q")[3].alias("p99"))


def approx_top_element_names(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent element names. Counts are a grouped count with
    map-side combining (one partial row per name per task), so the result
    is exact at the cost of an approximate one."""
    el = message_nodes(spark, folder).filter(F.col("kind") == "element")
    counts = el.groupBy("name").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), "name").limit(k)


# --------------------------------------------------------------------------
# node-table queries over the message corpus
# --------------------------------------------------------------------------


def shred_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-formed message document as node rows, in document order."""
    return message_nodes(spark, folder)


def filter_node_kinds(spark: SparkSession, folder: str) -> DataFrame:
    return N.filter_node_kinds(message_nodes(spark, folder)).select(*KEYS, "node_id", "kind", "name", "value")


def select_children(spark: SparkSession, folder: str) -> DataFrame:
    """Children named ``TAGS`` (ASCII case folded) of every root element."""
    nodes = partitioned_nodes(spark, folder)
    roots = nodes.filter((F.col("depth") == 1) & (F.col("kind") == "element"))
    return N.select_children(nodes, roots, "TAGS", case_sensitive=False).select(*KEYS, "parent_id", "node_id", "name")


def explode_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return N.explode_attributes(message_nodes(spark, folder))


def get_attribute(spark: SparkSession, folder: str) -> DataFrame:
    return N.get_attribute(message_nodes(spark, folder), "currency")


def extract_prolog(spark: SparkSession, folder: str) -> DataFrame:
    return N.extract_prolog(message_nodes(spark, folder))


def count_children(spark: SparkSession, folder: str) -> DataFrame:
    return N.count_children(partitioned_nodes(spark, folder))


def count_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return N.count_attributes(message_nodes(spark, folder))


def element_values(spark: SparkSession, folder: str) -> DataFrame:
    return N.element_values(partitioned_nodes(spark, folder))


def with_parent(spark: SparkSession, folder: str) -> DataFrame:
    return N.with_parent(partitioned_nodes(spark, folder))


def with_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    return N.with_ancestors(partitioned_nodes(spark, folder))


def extract_subtrees(spark: SparkSession, folder: str) -> DataFrame:
    nodes = partitioned_nodes(spark, folder)
    roots = (F.col("kind") == "element") & (F.col("name") == "tags")
    return N.extract_subtrees(nodes, roots).drop("attrs")


def pick_child(spark: SparkSession, folder: str) -> DataFrame:
    return N.pick_child(message_nodes(spark, folder), "tag", last=True)


def with_siblings(spark: SparkSession, folder: str) -> DataFrame:
    return N.with_siblings(message_nodes(spark, folder), "tag")


def with_adjacent_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return N.with_adjacent_attributes(message_nodes(spark, folder), "at")


def nearest_named_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """For every attribute the nearest ones named ``TYPE`` in any case."""
    return N.nearest_named_attributes(message_nodes(spark, folder), "TYPE", case_sensitive=False)


def serialize_message_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return serialize_nodes(partitioned_nodes(spark, folder, all_partitions=True))


def update_nodes(spark: SparkSession, folder: str) -> DataFrame:
    nodes = message_nodes(spark, folder)
    hit = (F.col("kind") == "element") & (F.col("name") == "device")
    return edits.update_nodes(nodes, hit, name="client").select(*KEYS, "node_id", "kind", "name", "value")


def insert_nodes(spark: SparkSession, folder: str) -> DataFrame:
    nodes = partitioned_nodes(spark, folder, all_partitions=True)
    hit = (F.col("kind") == "element") & (F.col("name") == "props")
    out = edits.insert_nodes(nodes, hit, "<checked>yes</checked>", "before")
    return out.select(*KEYS, "node_id", "parent_id", "open_seq", "close_seq", "depth", "kind", "name", "value")


def remove_nodes(spark: SparkSession, folder: str) -> DataFrame:
    nodes = message_nodes(spark, folder)
    hit = ((F.col("kind") == "element") & F.col("name").isin("tags", "note")) | (F.col("kind") == "comment")
    return edits.remove_nodes(nodes, hit, "node").select(*KEYS, "node_id", "open_seq", "close_seq", "kind", "name")


def update_attributes(spark: SparkSession, folder: str) -> DataFrame:
    nodes = message_nodes(spark, folder).filter(F.col("kind") == "element")
    hit = F.col("name") == "amount"

    def upper(v: Column) -> Column:
        return F.translate(v, N.ASCII_LOWER, N.ASCII_UPPER)

    return edits.update_attributes(nodes, hit, "currency", "ccy", upper).select(*KEYS, "node_id", "attrs")


def insert_attributes(spark: SparkSession, folder: str) -> DataFrame:
    nodes = message_nodes(spark, folder, carry=("source",)).filter(F.col("kind") == "element")
    hit = F.col("depth") == 1
    out = edits.insert_attributes(nodes, hit, "source", F.col("source"), "before", before="at")
    return out.select(*KEYS, "node_id", "attrs")


def remove_attributes(spark: SparkSession, folder: str) -> DataFrame:
    nodes = message_nodes(spark, folder).filter(F.col("kind") == "element")
    out = edits.remove_attributes(nodes, F.col("depth") == 1, "user", "named")
    out = edits.remove_attributes(out, F.col("name") == "device", scope="all")
    return out.select(*KEYS, "node_id", "attrs")


def redact_and_reserialize(spark: SparkSession, folder: str) -> DataFrame:
    """Blank every note (its descendants go) and drop every comment, then
    print the documents back as XML."""
    nodes = partitioned_nodes(spark, folder, all_partitions=True)
    no_notes = edits.remove_nodes(nodes, (F.col("kind") == "element") & (F.col("name") == "note"), "children")
    clean = edits.remove_nodes(no_notes, F.col("kind") == "comment", "node")
    return serialize_nodes(clean)


# --------------------------------------------------------------------------
# text functions over messages
# --------------------------------------------------------------------------


# Entity decoding in plain SQL over xml_messages (DuckDB dialect): the same
# tokens, each named entity or valid character reference replaced.
DECODED_MESSAGES_SQL = r"""
WITH tokens AS (
    SELECT msg_id, revision, received_at, xml,
           regexp_extract_all(xml, '&#?[A-Za-z0-9_]+;|[^&]+|&') AS toks
    FROM xml_messages
)
SELECT msg_id, revision, received_at,
       CASE WHEN xml IS NULL THEN NULL ELSE array_to_string(list_transform(toks, lambda t:
           CASE
               WHEN t = '&amp;' THEN '&'
               WHEN t = '&lt;' THEN '<'
               WHEN t = '&gt;' THEN '>'
               WHEN t = '&quot;' THEN '"'
               WHEN t = '&apos;' THEN chr(39)
               WHEN regexp_matches(t, '^&#[0-9]+;$')
                    AND TRY_CAST(substr(t, 3, length(t) - 3) AS BIGINT) BETWEEN 1 AND 1114111
                    AND NOT TRY_CAST(substr(t, 3, length(t) - 3) AS BIGINT) BETWEEN 55296 AND 57343
                   THEN chr(CAST(substr(t, 3, length(t) - 3) AS INTEGER))
               WHEN regexp_matches(t, '^&#x[0-9a-fA-F]+;$')
                    AND TRY_CAST('0x' || substr(t, 4, length(t) - 4) AS BIGINT) BETWEEN 1 AND 1114111
                    AND NOT TRY_CAST('0x' || substr(t, 4, length(t) - 4) AS BIGINT) BETWEEN 55296 AND 57343
                   THEN chr(CAST('0x' || substr(t, 4, length(t) - 4) AS INTEGER))
               ELSE t
           END), '') END AS decoded
FROM tokens
"""


def decode_entities(spark: SparkSession, folder: str) -> DataFrame:
    m = messages(spark, folder)
    return m.select(*KEYS, "received_at", TX.decode_entities(F.col("xml")).alias("decoded"))


def escape_text(spark: SparkSession, folder: str) -> DataFrame:
    d = message_nodes(spark, folder).filter(F.col("kind") == "data")
    return d.select(
        *KEYS, "node_id",
        TX.escape_text(F.col("value")).alias("text_escaped"),
        TX.quote_attribute(F.col("value")).alias("attr_escaped"),
    )


def clean_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    d = message_nodes(spark, folder).filter(F.col("kind") == "data")
    v = F.col("value")
    return d.select(
        *KEYS, "node_id",
        TX.trim_xml_space(v).alias("trimmed"),
        TX.normalize_xml_space(v).alias("normalized"),
        TX.clean_whitespace(v).alias("both"),
    )


def repair_xml(spark: SparkSession, folder: str, wrap_root: str = "wrapped") -> DataFrame:
    """Every distinct message text made parsable where a bare ``&``, an
    unknown entity or several roots were the only problem."""
    variants = messages(spark, folder).select(*KEYS, "xml").distinct()
    return D.repair_documents(variants, KEYS, "xml", wrap_root)


# --------------------------------------------------------------------------
# corpus profiles
# --------------------------------------------------------------------------


def element_path_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per element path: occurrences, documents, most per document, and
    elements without children. Two-level aggregate, both map-side combined."""
    nodes = partitioned_nodes(spark, folder)
    el = N.element_paths(nodes)
    per_doc = el.groupBy("path", *KEYS).agg(
        F.count(F.lit(1)).alias("c"),
        F.count(F.when(F.col("close_seq") == F.col("open_seq") + 1, 1)).alias("e"),
    )
    return per_doc.groupBy("path").agg(
        F.sum("c").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).alias("documents"),
        F.max("c").cast("bigint").alias("max_per_document"),
        F.sum("e").cast("bigint").alias("empty"),
    )


def leaf_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """For leaf element paths: how many values are blank, numeric, or
    timestamps, and how many distinct non-blank values occur.

    Paths come from the running ancestor window and each element's first
    data value and element-child count from one aggregate over its child
    marks; both are keyed by document, so nothing is shuffled before the
    final grouping by path."""
    nodes = partitioned_nodes(spark, folder)
    paths = N.element_paths(nodes).select(
        *KEYS, F.col("node_id").alias("_id"), "path", F.lit(None).cast("bigint").alias("element_children"),
        F.lit(None).cast("string").alias("first_data"),
    )
    summary = N.child_summary(nodes).select(
        *KEYS, F.col("node_id").alias("_id"), F.lit(None).cast("string").alias("path"), "element_children", "first_data"
    )
    per_element = paths.unionByName(summary).groupBy(*KEYS, "_id").agg(
        F.max("path").alias("path"), F.max("element_children").alias("element_children"),
        F.max("first_data").alias("first_data"),
    )
    leaves = per_element.filter(F.col("path").isNotNull() & (F.col("element_children") == 0))
    vals = leaves.withColumn("v", TX.trim_xml_space(F.coalesce("first_data", F.lit(""))))
    numeric = F.col("v").try_cast("decimal(38,10)").isNotNull()
    stamp = F.col("v").try_cast("timestamp").isNotNull() & ~numeric
    return vals.groupBy("path").agg(
        F.count(F.lit(1)).alias("values"),
        F.count(F.when(F.col("v") == "", 1)).alias("blank"),
        F.count(F.when(numeric, 1)).alias("numeric"),
        F.count(F.when(stamp, 1)).alias("timestamps"),
        F.countDistinct(F.when(F.col("v") != "", F.col("v"))).alias("distinct_values"),
    )


def mixed_content_text(spark: SparkSession, folder: str) -> DataFrame:
    """Full text of elements with mixed content (own text next to child
    elements): all descendant data and CDATA joined in document order.

    A window over each node and its child marks flags the mixed elements,
    the running ancestor window hands every text node the mixed elements
    above it, and one aggregate per element joins the texts; all keyed by
    document, with no join."""
    nodes = partitioned_nodes(spark, folder)
    own = nodes.select("*", F.col("node_id").alias("_id"), F.lit(True).alias("_self"),
                       F.lit(0).alias("_t"), F.lit(0).alias("_e"))
    kids = nodes.filter(F.col("parent_id").isNotNull()).select(
        *KEYS, F.col("parent_id").alias("_id"), F.lit(False).alias("_self"),
        F.when(F.col("kind") == "data", 1).otherwise(0).alias("_t"),
        F.when(F.col("kind") == "element", 1).otherwise(0).alias("_e"),
    )
    per_node = Window.partitionBy(*KEYS, "_id")
    flagged = (
        own.unionByName(kids, allowMissingColumns=True)
        .withColumn("_mixed", (F.max("_t").over(per_node) == 1) & (F.max("_e").over(per_node) == 1))
        .filter(F.col("_self"))
        .drop("_id", "_self", "_t", "_e")
    )
    mixed_el = F.when(F.col("_mixed") & (F.col("kind") == "element"), F.struct(F.col("node_id").alias("id"), F.col("name").alias("name")))
    lv = N.ancestor_levels(flagged, {"_anc": mixed_el})
    texts = lv.filter(F.col("kind").isin("data", "cdata")).select(
        *KEYS, "open_seq", "value",
        F.explode(F.filter(F.slice("_anc", 1, F.col("depth")), lambda x: x.isNotNull())).alias("el"),
    )
    return texts.groupBy(*KEYS, F.col("el.id").alias("node_id"), F.col("el.name").alias("name")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("open_seq", "value"))), lambda t: t["value"]), "").alias("text")
    )
