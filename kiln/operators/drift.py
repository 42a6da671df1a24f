"""What landing files really carry, next to the fixed schema that reads them.

The event schema leaves unknown fields out and turns values of another type into
nulls, so a changed sender shows only as missing data. This report counts the
fields and JSON types as they were sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.config import Layout
from kiln.schemas import EVENT_FIELDS

JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def landed_records(files: DataFrame, layout: Layout = Layout("")) -> DataFrame:
    """One row per record of the landed ``files`` (``path``, ``content``, ``modified_at``), as ingest splits them.

    Files of an indented layout hold one record, the others one per line.
    Those of white space only hold none.
    """
    whole = [F.col("path").contains(f"{layout.landing_dir(name)}/") for name, indented in layout.landing_layouts if indented]
    texts = F.when(F.array_contains(F.array(*whole), True), F.array("content")).otherwise(
        F.split("content", "\r\n|\r|\n"))
    return files.select("path", "modified_at", F.explode(texts).alias("record")).filter(F.col("record").rlike(r"[^ \t\r\n]"))


def _fields(record: Column) -> Column:
    """The top-level fields of a record with their JSON types; null if it is not one valid JSON object.

    The parser stops after the first value. A record with anything behind it breaks
    at least one of the two frames: the list or the object that it is put in.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), record, F.lit("]")))
    framed = F.try_parse_json(F.concat(F.lit('{"record":'), record, F.lit("}")))
    value = F.when(framed.isNotNull(), F.try_variant_get(listed, "$[0]", "variant"))
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), value).cast("map<string,variant>")


def _json_type(value: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    names = F.create_map(*(F.lit(text) for pair in JSON_TYPES.items() for text in pair))
    return F.coalesce(F.element_at(names, kind), F.lit("number"))


def schema_drift(records: DataFrame) -> DataFrame:
    """Fields and JSON types that occur in ``records``, with how many records and files hold them, and since when.

    An event field that a record lacks counts as type ``missing``. A record that is
    not one JSON object counts only as type ``invalid``, without a field; so does
    one that names a key twice, since it has no single value to report.
    """
    parsed = records.select("path", "modified_at", F.inline(F.array(F.struct(_fields(F.col("record")).alias("fields")))))
    sent = F.transform(F.map_entries("fields"), lambda e: F.struct(
        e["key"].alias("field"), _json_type(e["value"]).alias("json_type")))
    lacking = F.transform(F.array_except(F.array(*map(F.lit, EVENT_FIELDS)), F.map_keys("fields")), lambda name: F.struct(
        name.alias("field"), F.lit("missing").alias("json_type")))
    invalid = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("invalid").alias("json_type")))
    found = parsed.select("path", "modified_at", F.inline(F.coalesce(F.concat(sent, lacking), invalid)))
    # A file's records lie in one task, so counting by file first leaves a few rows per file to shuffle.
    by_file = found.groupBy("field", "json_type", "path").agg(
        F.count("*").alias("records"), F.min("modified_at").alias("first_seen"))
    return by_file.groupBy("field", "json_type").agg(
        F.sum("records").alias("records"), F.count("*").alias("files"), F.min("first_seen").alias("first_seen"))
