"""Read and write the published JSON documents, ``{"target": {key: value, ...}}``.

A document is a single file with one entry per line. Tasks serialize it in fragments, so no process
holds an entire entry in memory during the write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    from_json,
    length,
    lit,
    rtrim,
    substr,
    to_json,
    when,
)

from airledger.sources.files import Folder

_JSON_PREFIX = '{"target": {'
_INDENT = "  "
_JSON_SUFFIX = "\n}}\n"


def to_json_members(mapping: Column) -> Column:
    """Serialize a map to JSON without the enclosing braces, preserving null values."""
    json_text = to_json(mapping)
    return substr(json_text, lit(2), length(json_text) - 2)


def entry_prefix(is_first: Column) -> Column:
    """Return the separator and indentation that precede an entry's key."""
    return when(is_first, f"\n{_INDENT}").otherwise(f",\n{_INDENT}")


def write_document(fragments: DataFrame, folder: str, name: str) -> None:
    """Write a single sorted string column as a document, overwriting any existing one.

    Tasks write space-separated fragments to part files, which are then concatenated.
    """
    output = Folder(fragments.sparkSession, folder)
    with output.draft() as staging_name:
        fragments.write.text(
            output.locate(staging_name), compression="none", lineSep=" "
        )
        staging_folder = Folder(fragments.sparkSession, output.locate(staging_name))
        parts = [
            part for part in staging_folder.names("part-*") if staging_folder.size(part)
        ]
        parts.sort(key=lambda part: int(part.split("-")[1]))
        staging_folder.write_text("opening", _JSON_PREFIX)
        staging_folder.write_text("closing", _JSON_SUFFIX)
        staging_folder.concatenate(["opening", *parts, "closing"], name)
        output.publish(f"{staging_name}/{name}", name)


def read_document(
    spark: SparkSession, path: str, value_type: str = "string"
) -> DataFrame:
    """Read the output of `write_document` as one (``key``, ``value``) row per entry.

    Parsing fails if a value does not match ``value_type``. With ``string``, values stay JSON text.
    """
    line = col("value")
    json_text = concat(lit("{"), rtrim(line, lit(", ")), lit("}"))
    parsed = from_json(json_text, f"map<string, {value_type}>", {"mode": "FAILFAST"})
    return spark.read.text(path).where(line.startswith(_INDENT)).select(explode(parsed))
