"""Ingest station logger uploads: many small CSV files with varying headers and format errors.

Each upload is one row holding the full file text, because a file is accepted or rejected as a unit.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    asc_nulls_last,
    col,
    exists,
    expr,
    get,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_replace,
    size,
    when,
)

from airledger.distributed.frames import (
    broadcast_if_small,
    add_optimizer_barrier,
    materialize_as_parquet,
    union_all,
)
from airledger.distributed.ordering import with_global_row_number
from airledger.functions import csv_text
from airledger.schema import INSTRUMENT_LOG, MEASUREMENTS, TIME_FORMAT
from airledger.sources.inputs import parse_fields

_LAYOUTS = {"measurement": MEASUREMENTS, "instrument": INSTRUMENT_LOG}
ACCEPTED = "accepted"


def _strip_uri_scheme(column: str) -> Column:
    return regexp_replace(column, r"^\w+:/+", "").alias("path")


def read_upload_folder(
    spark: SparkSession, path: str, feed: str | None = None
) -> DataFrame:
    """Read a folder's files as uploads, numbered by modification time and then by name.

    Compressed files are decompressed. Zero-byte files and files that fail to decompress have null
    content and sort last. If ``feed`` is omitted, it is inferred from the header: files with an
    item code or instrument status column are instrument logs, and all others are measurements.
    """
    files = spark.read.option("ignoreCorruptFiles", True).text(path, wholetext=True)
    listing = spark.createDataFrame(
        pa.table({"uri": pa.array(files.inputFiles(), pa.string())})
    )
    files = files.select(
        _strip_uri_scheme("_metadata.file_path"),
        col("_metadata.file_modification_time").alias("modified"),
        make_valid_utf8("value").alias("content"),
    )
    files = materialize_as_parquet(files)
    listing = listing.select(_strip_uri_scheme("uri")).join(
        files.drop("content"), "path", "left"
    )
    upload_ids = with_global_row_number(
        listing, [asc_nulls_last("modified"), "path"], "upload_id"
    )
    header = get(csv_text.split_lines(col("content")), 0)
    is_log = header.contains("Instrument status") | header.contains("Item code")
    inferred_feed = when(is_log, "instrument").otherwise("measurement")
    readable_files = files.drop("modified").join(broadcast_if_small(upload_ids), "path")
    return union_all([readable_files, upload_ids.where("modified IS NULL")]).select(
        "upload_id",
        (lit(feed) if feed else inferred_feed).alias("feed"),
        expr(
            "url_decode(replace(substring_index(path, '/', -1), '+', '%2B')) AS file_name"
        ),
        "content",
    )


def _validation_verdict() -> Column:
    """Return the first rejection reason, or `ACCEPTED`, from ``feed``, ``lines`` and ``names``."""
    feed = col("feed")
    verdict = (
        when(feed.isNull() | ~feed.isin(*_LAYOUTS), "unknown_feed")
        .when(col("names").isNull(), "empty")
        .when(exists("lines", csv_text.is_badly_quoted), "bad_quoting")
    )
    for name, layout in _LAYOUTS.items():
        required_headers = lit(
            [field.header for field in layout.fields if field.required]
        )
        has_missing_column = size(array_except(required_headers, "names")) > 0
        verdict = verdict.when((feed == name) & has_missing_column, "missing_column")
    has_extra_cells = exists(
        "lines", lambda line: size(csv_text.split_cells(line)) > size("names")
    )
    return verdict.when(has_extra_cells, "long_line").otherwise(ACCEPTED)


def _inspect_uploads(uploads: DataFrame) -> DataFrame:
    return (
        uploads.withColumn("lines", csv_text.split_lines(col("content")))
        .withColumn("names", csv_text.parse_header(get("lines", 0)))
        .withColumn("verdict", _validation_verdict())
    )


def audit_uploads(uploads: DataFrame) -> DataFrame:
    """Add each upload's validation ``verdict`` and data line count, ``n_lines``."""
    n_lines = expr("bigint(greatest(array_size(lines) - 1, 0))")
    return add_optimizer_barrier(
        _inspect_uploads(uploads).withColumn("n_lines", n_lines).drop("lines", "names")
    )


def parse_upload_rows(
    uploads: DataFrame, feed: str, time_formats: Sequence[str] = (TIME_FORMAT,)
) -> DataFrame:
    """Parse the feed's accepted uploads into typed rows with ``upload_id`` and ``line_no``."""
    layout = _LAYOUTS[feed].with_time_formats(time_formats)
    column_indexes = {
        field.column: csv_text.find_column_index("names", field.header)
        for field in layout.fields
    }
    files = _inspect_uploads(uploads.where(col("feed") == feed)).withColumns(
        column_indexes
    )
    files = add_optimizer_barrier(
        files.select("upload_id", "lines", "verdict", *column_indexes)
    )
    lines = (
        files.where(col("verdict") == ACCEPTED)
        .select(
            "upload_id", *column_indexes, posexplode("lines").alias("line_no", "line")
        )
        .where("line_no > 0")
        .withColumn("cells", csv_text.split_cells(col("line")))
        .withColumns(
            {column: expr(f"get(cells, {column})") for column in column_indexes}
        )
    )
    cells = [csv_text.unquote(col(column)).alias(column) for column in column_indexes]
    return parse_fields(
        lines.select("upload_id", col("line_no").cast("bigint"), *cells), layout
    )
