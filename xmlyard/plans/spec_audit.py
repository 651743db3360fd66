"""Reports on what the column specs of the conversions lose: values that
don't cast to their column's type, and content that no column picks up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import documents as D, xmldoc
from ..operators.records import XML_SPACE, RecordSpec, read_spec, typed
from ..session import read_table
from ..sources.batches import map_rows
from . import messages as M, orders as O

PATH_COUNT = [T.StructField("content_path", T.StringType()), T.StructField("n", T.LongType())]


def cast_outcomes(values: DataFrame, spec: RecordSpec) -> DataFrame:
    """One row per record and column of ``spec``: ``state`` is absent, blank,
    failed or fine, and ``bad`` the trimmed text that failed. ``values`` has
    the records' texts in ``v0``, ``v1``, ..."""
    cells = []
    for i, c in enumerate(spec.columns):
        text = F.btrim(F.col(f"v{i}"), F.lit(XML_SPACE))
        failed = typed(F.col(f"v{i}"), c.data_type).isNull()
        state = F.when(text.isNull(), "absent").when(text == "", "blank").when(failed, "failed").otherwise("fine")
        cells.append(F.struct(
            F.lit(c.position).alias("position"), F.lit(c.name).alias("column_name"),
            state.alias("state"), F.when(state == "failed", text).alias("bad"),
        ))
    return values.select(F.inline(F.array(*cells)))


def count_cast_failures(outcomes: DataFrame, spec: RecordSpec, spec_name: str) -> DataFrame:
    """Per column how its texts fared, and the text that failed most often.

    Equal outcomes are counted first, so each column's group holds one row
    per distinct bad text."""
    columns = outcomes.sparkSession.createDataFrame(
        [(c.position, c.name, None, None, 0) for c in spec.columns],
        "position int, column_name string, state string, bad string, n bigint",
    )
    counted = outcomes.groupBy("position", "column_name", "state", "bad").agg(F.count(F.lit(1)).alias("n"))

    def total(state: str):
        return F.sum(F.when(F.col("state") == state, F.col("n")).otherwise(0)).alias(state)

    most = F.when(F.col("bad").isNotNull(), F.struct(-F.col("n"), "bad"))
    return counted.unionByName(columns).groupBy("position", "column_name").agg(
        F.sum("n").alias("records"), total("absent"), total("blank"), total("failed"), F.min(most)["bad"].alias("top_failed")
    ).select(F.lit(spec_name).alias("spec_name"), "position", "column_name", "records", "absent", "blank", "failed", "top_failed")


def cast_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of both specs: records without a value, with a blank one,
    and with a text that the typed conversion turns into NULL."""
    specs = read_table(spark, folder, "record_specs")
    order_spec, event_spec = read_spec(specs, O.ORDER_SPEC), read_spec(specs, M.EVENT_SPEC)
    lines = O.stage(spark, read_table(spark, folder, "landed_files"), order_spec).filter("row_kind = 'line'")
    events = D.record_values(M.message_documents(M.messages(spark, folder)), event_spec, M.KEYS, "xml")
    return count_cast_failures(cast_outcomes(lines, order_spec), order_spec, O.ORDER_SPEC).unionByName(
        count_cast_failures(cast_outcomes(events, event_spec), event_spec, M.EVENT_SPEC)
    )


def _unmapped(counts: DataFrame, spec: RecordSpec, spec_name: str) -> DataFrame:
    """Totals of the paths that no column of ``spec`` names, from one row per
    document and path."""
    mapped = ["/" + "/".join(path) for path in spec.paths]
    return counts.filter(~F.col("content_path").isin(mapped)).groupBy(
        F.lit(spec_name).alias("spec_name"), F.col("content_path").alias("path")
    ).agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("documents"))


def _message_paths(row):
    try:
        yield from xmldoc.content_paths(xmldoc.parse_tree(row["xml"])).items()
    except xmldoc.XmlReject:
        return


def unmapped_content_report(spark: SparkSession, folder: str) -> DataFrame:
    """Element and attribute paths with content that no column of the specs
    picks up: how often they occur and in how many documents."""
    specs = read_table(spark, folder, "record_specs")
    in_orders = O.stage_documents(
        read_table(spark, folder, "landed_files"), lambda tops: xmldoc.content_paths(tops).items(), PATH_COUNT
    ).filter("row_kind = 'line'")
    docs = M.message_documents(M.messages(spark, folder)).select("xml")
    in_messages = map_rows(docs, _message_paths, T.StructType(PATH_COUNT))
    return _unmapped(in_orders, read_spec(specs, O.ORDER_SPEC), O.ORDER_SPEC).unionByName(
        _unmapped(in_messages, read_spec(specs, M.EVENT_SPEC), M.EVENT_SPEC)
    )
