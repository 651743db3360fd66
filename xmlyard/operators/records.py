"""Column specs and typed casting for flattened records.

A spec is plain data: a record path (the repeated element) and columns,
each with an element path whose last step may be an attribute ``@x``, and a
Spark type. Values are extracted as strings in the parse stage; the typed
casts then run in the JVM with ``try_cast`` so a bad value becomes NULL
instead of failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

XML_SPACE = " \t\r\n"


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    path: tuple[str, ...]
    data_type: str
    position: int | None = None


@dataclass(frozen=True)
class RecordSpec:
    record_path: tuple[str, ...]
    columns: tuple[ColumnSpec, ...]

    @property
    def paths(self) -> list[list[str]]:
        return [list(c.path) for c in self.columns]


def read_spec(specs: DataFrame, spec_name: str) -> RecordSpec:
    """Load one spec from a ``record_specs`` table (a handful of rows of
    configuration, collected to the driver once per job)."""
    rows = (
        specs.filter(F.col("spec_name") == spec_name)
        .select("record_path", "position", "column_name", "path", "data_type")
        .dropDuplicates(["position"])
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise ValueError(f"no spec named {spec_name!r}")
    return RecordSpec(
        tuple(rows[0]["record_path"]),
        tuple(ColumnSpec(r["column_name"], tuple(r["path"]), r["data_type"], r["position"]) for r in rows),
    )


def typed(value: Column, data_type: str) -> Column:
    """Cast extracted text: strings verbatim; other types from the text
    trimmed of XML whitespace, NULL when absent, empty or uncastable.
    Timestamps without an offset are read as UTC."""
    t = data_type.strip().lower()
    if t == "string":
        return value
    trimmed = F.btrim(value, F.lit(XML_SPACE))
    if t == "timestamp":
        # an offset follows a time; in a date alone the last two digits are the day
        has_zone = trimmed.rlike(r"(?i)(z|utc|gmt|:\d{1,2}(\.\d+)?\s*[+-]\d{1,2}(:?\d{2})?)$")
        naive = trimmed.try_cast("timestamp_ntz")
        as_utc = F.convert_timezone(F.lit("UTC"), F.current_timezone(), naive).cast("timestamp")
        return F.when(has_zone, trimmed.try_cast("timestamp")).otherwise(as_utc)
    return trimmed.try_cast(t)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    local = ts.cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), local))


# Options for Spark's XML parser that keep text as it is.
XML_PARSE_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def parse_records(df: DataFrame, xml_col: str, schema, options: dict | None = None) -> DataFrame:
    """XML text of a known shape to a nested struct column ``record`` with
    Spark's built-in XML parser, entirely in the JVM.

    This is the fast route when the documents are regular. It differs from
    the spec-driven flattening in ``xmlyard.plans``: a repeated element read
    into a scalar field keeps the last occurrence (declare such elements as
    arrays and take element 1), mixed content is returned with child markup,
    CDATA counts as text, and element names match case-insensitively under
    Spark's default settings. Rows that do not parse keep their text in
    ``record._corrupt_record`` when the schema declares that field.
    """
    opts = dict(XML_PARSE_OPTIONS)
    opts.update(options or {})
    return df.withColumn("record", F.from_xml(F.col(xml_col), schema, opts))


def read_xml_files(spark, path: str, row_tag: str, schema, options: dict | None = None) -> DataFrame:
    """Rows of ``row_tag`` elements straight from large plain XML files, split
    across tasks by Spark's XML source (no per-file size cap)."""
    opts = dict(XML_PARSE_OPTIONS)
    opts.update(options or {})
    return spark.read.format("xml").option("rowTag", row_tag).options(**opts).schema(schema).load(path)
