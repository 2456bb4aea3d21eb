"""Read CSV files of any size into one raw table, mapping columns by each file's header."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    count,
    every,
    expr,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    translate,
    when,
    zip_with,
)

from airledger.distributed.frames import (
    broadcast_if_small,
    add_optimizer_barrier,
    materialize,
)
from airledger.distributed.ordering import with_global_row_number
from airledger.errors import InputError
from airledger.functions import csv_text
from airledger.schema import Field, Layout
from airledger.sources.files import Folder
from airledger.sources.tables import Table

# A row's position in the feed is packed into a bigint: split number * stride + index in its task.
_ROW_ID_STRIDE = 2**33

_SPLIT_KEYS = ["file", "split"]

_log = logging.getLogger(__name__)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read non-blank lines and split them into ``cells``, which is null for malformed quoting."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        f"monotonically_increasing_id() % {_ROW_ID_STRIDE} AS place",
        "if(endswith(value, '\\r'), left(value, length(value) - 1), value) AS line",
    )
    line = col("line")
    cells = when(~csv_text.is_badly_quoted(line), csv_text.split_cells(line))
    return lines.where(line.rlike(r"[^ \t]")).withColumn("cells", cells)


def _inspect_files(lines: DataFrame, header_marker: str) -> tuple[DataFrame, DataFrame]:
    """Return per-file metadata (``header``, ``names``, ``is_sound``) and the numbered splits.

    ``names`` is empty unless the file's first line contains ``header_marker``. Only matching lines
    are used as grouping keys, which keeps all other lines out of the aggregation's memory.
    """
    header_candidate = when(col("line").contains(header_marker), col("line")).alias(
        "header"
    )
    split_stats = materialize(
        lines.groupBy(*_SPLIT_KEYS, header_candidate).agg(
            F.min("place").alias("place"),
            F.max(array_size("cells")).alias("width"),
            every(isnotnull("cells")).alias("well_quoted"),
        )
    )
    files = split_stats.groupBy("file").agg(
        expr("min_by(header, (split, place)) AS header"),
        F.max("width").alias("width"),
        every("well_quoted").alias("well_quoted"),
    )
    files = files.withColumn(
        "names", coalesce(csv_text.parse_header(col("header")), array())
    )
    files = files.withColumn("is_sound", expr("well_quoted AND width <= size(names)"))
    return materialize(files), with_global_row_number(
        split_stats.select(*_SPLIT_KEYS).distinct(), _SPLIT_KEYS, "split_no"
    )


def _unknown_columns_to_json(known_headers: Sequence[str]) -> Column:
    """Serialize non-null values of unknown columns to JSON, independent of column order."""
    pairs = zip_with(
        "names",
        "cells",
        lambda name, cell: struct(
            name.alias("name"), csv_text.unquote(cell).alias("cell")
        ),
    )
    extras = F.filter(
        pairs,
        lambda pair: pair["cell"].isNotNull() & ~pair["name"].isin(*known_headers),
    )
    return to_json(sort_array(extras))


def read_csv_feed(
    spark: SparkSession,
    path: str,
    layout: Layout,
    required: Sequence[Field],
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read a CSV file or folder into the layout's raw columns, as strings.

    Files may reorder columns, omit optional ones and repeat their header. Large files are split
    across tasks, and the layout's order column still preserves line order. Unknown columns are
    kept in ``other_cells`` because rows that differ in them are not duplicates.

    Lines with malformed quoting or more cells than the header cannot be parsed unambiguously.
    They are written to the table at ``quarantine_path``, or raise `InputError` if it is not set.
    """
    known_headers = [field.header for field in layout.fields]
    required_headers = [field.header for field in required]
    files, splits = _inspect_files(_read_lines(spark, path), required_headers[0])
    missing = array_except(lit(required_headers), "names")
    n_files, has_extras, header_error, malformed_file = files.select(
        count("*"),
        F.max(size(array_except("names", lit(known_headers))) > 0),
        F.min(when(size(missing) > 0, struct("file", missing.alias("lacking")))),
        expr("min(if(is_sound, NULL, file))"),
    ).first()
    if not n_files:
        raise InputError(f"{path} holds no CSV header")
    if header_error:
        raise InputError(
            f"{header_error.file} lacks the columns {', '.join(header_error.lacking)}"
        )
    if malformed_file and not quarantine_path:
        raise InputError(
            f"{malformed_file} has malformed lines; name a quarantine to set them aside"
        )

    positions = {
        f.column: csv_text.find_column_index("names", f.header) for f in layout.fields
    }
    split_metadata = materialize(splits.join(files.withColumns(positions), "file"))
    lines = (
        _read_lines(spark, path)
        .join(broadcast_if_small(split_metadata), _SPLIT_KEYS)
        .where("line != header")
    )
    lines = lines.withColumn(
        layout.order, col("split_no") * _ROW_ID_STRIDE + col("place")
    )
    is_valid = expr("nvl(array_size(cells) <= size(names), false)")
    if quarantine_path:
        reason = expr("if(cells IS NULL, 'bad_quoting', 'long_line') AS reason")
        malformed = lines.where(~is_valid if malformed_file else lit(False))
        Table(spark, quarantine_path).replace(
            malformed.select(layout.order, "file", reason, "line")
        )
    if malformed_file:
        _log.warning(
            "Malformed lines of %s were set aside in %s", layout.name, quarantine_path
        )
    extras = (
        [_unknown_columns_to_json(known_headers).alias("other_cells")]
        if has_extras
        else []
    )
    cells = [
        csv_text.unquote(get("cells", col(name))).alias(name) for name in positions
    ]
    return add_optimizer_barrier(
        lines.where(is_valid).select(layout.order, *cells, *extras)
    )


def write_csv_feed(raw: DataFrame, layout: Layout, folder: str, name: str) -> None:
    """Atomically export raw rows to a new folder of CSV files with headers.

    Multiline values are not supported, so carriage returns and line feeds are replaced with ``?``.
    """
    cells = (translate(f.column, "\r\n", "??").alias(f.header) for f in layout.fields)
    output = Folder(raw.sparkSession, folder)
    with output.draft() as staging_name:
        raw.select(*cells).write.csv(
            output.locate(staging_name),
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        output.move(staging_name, name)
