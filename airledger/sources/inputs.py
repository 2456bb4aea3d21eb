"""Locate, validate and parse the raw inputs."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from airledger.errors import InputError
from airledger.functions.cells import read_code, parse_field
from airledger.schema import (
    FEEDS,
    INSTRUMENT_LOG,
    LAYOUTS,
    NORMAL_STATUS,
    POLLUTANT_FILE,
    TIME_FORMAT,
    Field,
    Layout,
)
from airledger.session import get_task_slots
from airledger.sources.csv_feeds import read_csv_feed
from airledger.sources.files import Folder
from airledger.sources.tables import Table

# Paths within a store: its completion state file and its table of valid readings.
STORE_STATE_FILE = "_store.json"
VALID_READINGS = "valid_readings"

_CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")

# Spark's minimum file split is 4 MB, which is close to a million feed rows per task.
_SPREAD_BYTES_PER_SLOT = 1 << 20
_MIN_REPARTITION_BYTES = 1 << 19


class Inputs:
    """Input locations, given as a base folder or as an explicit path per input.

    Within the folder, ``measurements`` resolves to ``measurements.parquet``,
    ``measurements.csv`` or ``measurements``. Each may be a file, a folder of files or a
    `Table` of already parsed and cleaned rows.

    Timestamps are parsed with the first matching format in ``time_formats``. Malformed CSV lines
    raise an error unless a ``quarantine`` folder is given. ``upload_feed`` sets the feed for all
    files in an uploads folder; otherwise it is inferred from their headers.
    """

    def __init__(
        self,
        folder: str | None = None,
        *,
        time_formats: Sequence[str] = (TIME_FORMAT,),
        quarantine: str | None = None,
        upload_feed: str | None = None,
        **paths: str | None,
    ):
        if unknown := sorted(paths.keys() - LAYOUTS.keys()):
            raise ValueError(f"Unknown inputs {unknown}; choose from {list(LAYOUTS)}")
        self._folder = folder
        self._paths = {name: str(path) for name, path in paths.items() if path}
        self.time_formats = tuple(time_formats)
        self.quarantine = quarantine
        self.upload_feed = upload_feed

    def locate(self, spark: SparkSession, layout: Layout) -> str:
        """Resolve the path of an input. Raises `InputError` if it cannot be found."""
        if layout.name in self._paths:
            candidates = [self._paths[layout.name]]
        elif self._folder:
            if store_is_complete(spark, self._folder) is False:
                raise InputError(f"{self._folder} holds no complete store")
            suffixes = (".parquet", *_CSV_SUFFIXES, "")
            candidates = [
                f"{self._folder}/{layout.name}{suffix}" for suffix in suffixes
            ]
        else:
            raise InputError(f"No location is given for {layout.name}")
        for path in candidates:
            if Folder(spark, path).exists():
                return path
        raise InputError(f"Cannot find {layout.name} at {candidates[-1]}")

    def valid_readings(self, spark: SparkSession) -> Table | None:
        """Return the valid readings table if the feeds and pollutant file all come from a store."""
        overrides = self._paths.keys() & {
            layout.name for layout in (*FEEDS, POLLUTANT_FILE)
        }
        if overrides or not self._folder or not store_is_complete(spark, self._folder):
            return None
        return Table(spark, f"{self._folder}/{VALID_READINGS}")


# Either explicit input locations or the path of a folder containing the inputs.
Source = Inputs | str


def store_is_complete(spark: SparkSession, path: str) -> bool | None:
    """Return whether all store tables were built from the same inputs; ``None`` if not a store."""
    folder = Folder(spark, path)
    if not folder.exists(STORE_STATE_FILE):
        return None
    return json.loads(folder.read_text(STORE_STATE_FILE))["complete"]


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a CSV file or a folder of CSV files, based on file extensions."""
    pattern = f"*{{{','.join(_CSV_SUFFIXES)}}}"
    return path.lower().endswith(_CSV_SUFFIXES) or Folder(spark, path).holds(pattern)


def compute_fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the names, sizes and modification times of all files under the paths."""
    files = spark.read.load(list(paths), format="binaryFile", recursiveFileLookup=True)
    hash_expr = "bit_xor(xxhash64(path, length, modificationTime))"
    return files.selectExpr(f"hex(nvl({hash_expr}, 0))").first()[0]


def _read_table(
    spark: SparkSession, path: str, layout: Layout, required: list[Field]
) -> DataFrame:
    if (clean_table := Table(spark, path)).exists():
        df = clean_table.read().withColumnsRenamed(
            {f.name: f.column for f in layout.fields}
        )
    else:
        df = spark.read.parquet(path)
    columns = set(df.columns)
    required_columns = [layout.order, *(field.column for field in required)]
    if missing := [column for column in required_columns if column not in columns]:
        raise InputError(f"{path} lacks the columns {', '.join(missing)}")

    def to_raw_expr(field: Field) -> str:
        expr = field.column if field.column in columns else "NULL"
        return (
            expr if field.kind == "timestamp" else f"string({expr}) AS {field.column}"
        )

    return df.selectExpr(
        layout.order, *map(to_raw_expr, layout.fields), *columns & {"other_cells"}
    )


def read_raw(
    spark: SparkSession, inputs: Inputs, layout: Layout, require: Collection[str] = ()
) -> DataFrame:
    """Read a raw input from Parquet or CSV, filling missing optional columns with null.

    Raises `InputError` if the input cannot be opened or is missing a column that is required by
    the layout or listed in ``require``.
    """
    path = inputs.locate(spark, layout)
    required = [
        field for field in layout.fields if field.required or field.column in require
    ]
    try:
        if not is_csv(spark, path):
            return _read_table(spark, path, layout, required)
        quarantine = inputs.quarantine and f"{inputs.quarantine}/{layout.name}"
        return read_csv_feed(spark, path, layout, required, quarantine)
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(f"Cannot read {layout.name} from {path}") from error


def spread(raw: DataFrame, path: str, layout: Layout, chunk_size: int = 1) -> DataFrame:
    """Repartition an input that has too few splits to use every task slot during parsing.

    Rows are partitioned by their unique arrival number in chunks of ``chunk_size``, so data values
    cannot cause skew. Larger inputs are returned unchanged: this never shuffles more than
    1 MB of files per task slot.
    """
    spark = raw.sparkSession
    slots = get_task_slots(spark)
    if (
        not _MIN_REPARTITION_BYTES
        < Folder(spark, path).size()
        < slots * _SPREAD_BYTES_PER_SLOT
    ):
        return raw
    return raw.repartition(slots, F.expr(f"{layout.order} DIV {chunk_size}"))


def parse_fields(raw: DataFrame, layout: Layout) -> DataFrame:
    """Parse the layout's fields into typed columns. Other columns pass through.

    Nearly every plan filters on timestamps and codes, and predicate pushdown would repeat their
    parsing in each filter. Emitting them from a generator prevents that. Other columns are
    pruned when unused, so they are neither parsed nor read.
    """
    fields = [field for field in layout.fields if field.column in raw.columns]
    parse_exprs = {field: parse_field(field, layout.time_formats) for field in fields}
    key_fields = [field for field in fields if field.kind in ("time", "code")]
    renames = {field.column: field.name for field in fields}
    parsed = raw.selectExpr(
        *(column for column in raw.columns if column not in renames),
        *(parse_exprs[field] for field in fields if field not in key_fields),
        f"inline(array(struct({', '.join(map(parse_exprs.get, key_fields))})))",
    )
    return parsed.selectExpr(*(renames.get(column, column) for column in raw.columns))


def filter_by_codes(raw: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """Filter raw rows to the given codes, so that other rows need not be fully parsed.

    ``codes`` must have a single column, and the caller must ensure it is small enough to broadcast.
    """
    broadcast_codes = broadcast(codes.toDF("wanted"))
    return raw.join(broadcast_codes, F.expr(f"{read_code(column)} = wanted"), "semi")


def parse_fault_rows(raw_log: DataFrame, layout: Layout = INSTRUMENT_LOG) -> DataFrame:
    """Parse only the log rows with a fault status. Most others are filtered out in the scan."""
    candidates = raw_log.where(f"instrument_status != '{NORMAL_STATUS}'")
    return parse_fields(candidates, layout).where(f"status != {NORMAL_STATUS}")
