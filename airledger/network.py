"""A monitoring network's inputs, and the derived DataFrames that most analyses start from."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Mapping
from contextlib import suppress
from copy import copy
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from airledger import schema
from airledger.distributed.frames import (
    MAX_BROADCAST_ROWS,
    materialize,
    materialize_as_parquet,
)
from airledger.errors import InputError
from airledger.functions.bands import BAND_PREDICATES
from airledger.functions.clock import calendar_features, month_start
from airledger.operators import cleaning, concentrations, validity
from airledger.operators.lookup import (
    filter_pollutants,
    resolve_pollutants,
    with_all_limits,
)
from airledger.schema import Layout
from airledger.session import estimate_moment_partitions
from airledger.sources.files import Folder
from airledger.sources.inputs import (
    Inputs,
    Source,
    filter_by_codes,
    is_csv,
    read_raw,
    spread,
    parse_fields,
    parse_fault_rows,
)
from airledger.sources.tables import Table
from airledger.sources.uploads import read_upload_folder, parse_upload_rows

# Rows with the same station and timestamp arrive consecutively. Keeping them in one partition
# lets Spark partially aggregate them before a shuffle.
_FEED_NEIGHBOURS = 1_024

_log = logging.getLogger(__name__)


class Network:
    """Lazy views over a set of inputs. Each input's files are listed on first access.

    A feed may be a stored table of cleaned rows. It then gives the same results without being
    parsed or deduplicated again, and filters are pushed down to the file scan.
    """

    def __init__(self, spark: SparkSession, inputs: Source):
        self.spark = spark
        self.inputs = inputs if isinstance(inputs, Inputs) else Inputs(inputs)
        self._opened: dict[Layout, DataFrame] = {}
        self._checked: dict[Layout, set[str]] = defaultdict(set)
        self._cleaned: dict[Layout, DataFrame | None] = {}
        self._cleans_once = False
        self._stations: DataFrame | None = None
        self._months: tuple[date, date] | None = None

    def _variant(self, **overrides) -> Network:
        """Return a copy with ``overrides`` applied, sharing opened inputs but not cached views."""
        network = copy(self)
        for name in vars(self):
            if isinstance(getattr(Network, name, None), cached_property):
                delattr(network, name)
        vars(network).update(overrides)
        return network

    def narrowed_to(self, requests: DataFrame) -> Network:
        """Return a network whose feeds are filtered to the stations in ``requests``.

        Results for these requests are unchanged. The filter is skipped if there are too many
        stations to broadcast.
        """
        stations = materialize(requests.select("station_code").distinct())
        return (
            self
            if stations.count() > MAX_BROADCAST_ROWS
            else self._variant(_stations=stations)
        )

    def in_months(self, start: date, end: date) -> Network:
        """Return a network with parsed feeds limited to the months of ``start`` through ``end``."""
        return self._variant(_months=(start.replace(day=1), end))

    def cleaning_once(self) -> Network:
        """Return a network that materializes each cleaned feed once, for reuse across jobs."""
        return self._variant(_cleans_once=True, _cleaned={})

    def path(self, layout: Layout) -> str:
        """Return the path of an input."""
        return self.inputs.locate(self.spark, layout)

    def reading(self, layout: Layout) -> Layout:
        """Return the layout configured with the time formats of these inputs."""
        return layout.with_time_formats(self.inputs.time_formats)

    @property
    def feeds(self) -> list[Layout]:
        """The layouts used to read the two feeds."""
        return [self.reading(layout) for layout in schema.FEEDS]

    def feed_bytes(self) -> int:
        """Return the total stored size of the two feeds in bytes, ignoring missing feeds."""
        total_bytes = 0
        for layout in schema.FEEDS:
            with suppress(InputError):
                total_bytes += Folder(self.spark, self.path(layout)).size()
        return total_bytes

    def require(self, required_columns: Mapping[Layout, Collection[str]]) -> None:
        """Open inputs eagerly. Raise `InputError` if one is missing or lacks a required column."""
        for layout, columns in required_columns.items():
            if layout not in self._opened or not self._checked[layout].issuperset(
                columns
            ):
                self._opened[layout] = read_raw(
                    self.spark, self.inputs, layout, columns
                )
                self._checked[layout].update(columns)

    def warn_if_rejected(self, layout: Layout) -> None:
        """Warn if every row of a non-empty feed is rejected, e.g. due to a wrong time format."""
        if (
            cleaning.filter_usable_rows(self._typed(layout)).isEmpty()
            and not self.raw(layout).isEmpty()
        ):
            formats = ", ".join(self.inputs.time_formats)
            _log.warning(
                "Every row of %s is rejected; times are read as %s",
                layout.name,
                formats,
            )

    def raw(self, layout: Layout) -> DataFrame:
        """Return an input's raw, unparsed rows."""
        self.require({layout: ()})
        return self._opened[layout]

    def raw_feed(self, layout: Layout) -> DataFrame:
        """Return a raw feed with enough partitions to parse it in parallel."""
        return spread(self.raw(layout), self.path(layout), layout, _FEED_NEIGHBOURS)

    def _typed(self, layout: Layout) -> DataFrame:
        return parse_fields(self.raw(layout), self.reading(layout))

    def _stored(self, layout: Layout) -> DataFrame | None:
        """Return the full cleaned feed if it is stored or `cleaning_once` applies, else None."""
        if layout not in self._cleaned:
            table = Table(self.spark, self.path(layout))
            df = table.read() if table.exists() else None
            if df is None and self._cleans_once:
                df = materialize_as_parquet(
                    cleaning.clean(
                        parse_fields(self.raw_feed(layout), self.reading(layout))
                    )
                )
            self._cleaned[layout] = df
        return self._cleaned[layout]

    def _feed(self, layout: Layout, **code_filters: DataFrame) -> DataFrame:
        """Return a feed's parsed rows.

        ``code_filters`` maps column names to small DataFrames of allowed values.
        """
        if self._stations is not None:
            code_filters["station_code"] = self._stations
        if (df := self._stored(layout)) is None:
            df = self.raw_feed(layout)
            for column, allowed_codes in code_filters.items():
                df = filter_by_codes(df, column, allowed_codes)
            df = parse_fields(df, self.reading(layout))
        else:
            for column, allowed_codes in code_filters.items():
                df = df.join(broadcast(allowed_codes), column, "semi").select(
                    *df.columns
                )
        return self._in_period(df)

    def _in_period(self, df: DataFrame) -> DataFrame:
        if self._months:
            month = (
                col("month_start") if "month_start" in df.columns else month_start("ts")
            )
            df = df.where(month.between(*self._months))
        return df.drop("month_start")

    def _without_repeats(self, df: DataFrame, layout: Layout) -> DataFrame:
        return cleaning.deduplicate(df) if self._stored(layout) is None else df

    @cached_property
    def measurements(self) -> DataFrame:
        """All parsed measurement rows. Unparseable values are null."""
        return self._feed(schema.MEASUREMENTS)

    @cached_property
    def log(self) -> DataFrame:
        """All parsed instrument log rows. Unparseable values are null."""
        return self._feed(schema.INSTRUMENT_LOG)

    @cached_property
    def faults(self) -> DataFrame:
        """Parsed log rows with a fault status."""
        layout = schema.INSTRUMENT_LOG
        if self._stored(layout) is None and not self._months:
            return parse_fault_rows(self.raw(layout), self.reading(layout))
        return self.log.where(col("status") != schema.NORMAL_STATUS)

    @cached_property
    def pollutant_lines(self) -> DataFrame:
        """Parsed rows of the pollutant file."""
        return self._typed(schema.POLLUTANT_FILE)

    @cached_property
    def lookup(self) -> DataFrame:
        """Lookup table of item code and band limits by pollutant name."""
        return resolve_pollutants(self.pollutant_lines)

    @cached_property
    def forecast_requests(self) -> DataFrame:
        """Parsed concentration forecast requests."""
        return self._typed(schema.FORECAST_REQUESTS)

    @cached_property
    def fault_requests(self) -> DataFrame:
        """Parsed fault prediction requests."""
        return self._typed(schema.FAULT_REQUESTS)

    @cached_property
    def sampler_readings(self) -> DataFrame:
        """Daily means reported by samplers, limited to parseable rows with a normal status."""
        df = cleaning.filter_usable_rows(self._typed(schema.SAMPLER_READINGS))
        is_known_pollutant = col("item_name").isin(*schema.POLLUTANTS)
        return df.where(is_known_pollutant).where(
            f"status = {schema.NORMAL_STATUS} AND value IS NOT NULL"
        )

    @cached_property
    def uploads(self) -> DataFrame:
        """Data logger uploads, from a table with one row per file or a folder of CSV files."""
        path = self.path(schema.CSV_UPLOADS)
        if is_csv(self.spark, path):
            return read_upload_folder(self.spark, path, self.inputs.upload_feed)
        return spread(self.raw(schema.CSV_UPLOADS), path, schema.CSV_UPLOADS)

    def uploaded(self, feed: str) -> DataFrame:
        """Return the parsed rows of the accepted ``measurement`` or ``instrument`` uploads."""
        return parse_upload_rows(self.uploads, feed, self.inputs.time_formats)

    @cached_property
    def clean_measurements(self) -> DataFrame:
        """Deduplicated measurements with a non-null timestamp and station."""
        return self._without_repeats(
            cleaning.filter_usable_rows(self.measurements), schema.MEASUREMENTS
        )

    @cached_property
    def clean_log(self) -> DataFrame:
        """Deduplicated log rows with a non-null timestamp, station and status."""
        return self._without_repeats(
            cleaning.filter_usable_rows(self.log), schema.INSTRUMENT_LOG
        )

    @cached_property
    def history(self) -> DataFrame:
        """Cleaned measurements that have all six pollutant values, with calendar features."""
        df = self._without_repeats(
            cleaning.complete(self.measurements), schema.MEASUREMENTS
        )
        return df.withColumns(calendar_features())

    @cached_property
    def statuses(self) -> DataFrame:
        """The earliest ingested status for each station, timestamp and item."""
        return cleaning.first_statuses(self.log)

    def _normal_statuses(self, pollutants: Collection[str]) -> DataFrame:
        if not pollutants:
            return validity.build_normal_status_masks(self.log, self.lookup)
        lookup = filter_pollutants(self.lookup, *pollutants)
        log = self._feed(schema.INSTRUMENT_LOG, item_code=lookup.select("item_code"))
        return validity.build_normal_status_masks(log, lookup)

    def valid(self, *pollutants: str) -> DataFrame:
        """Return valid readings in wide format for the given pollutants (all six by default)."""
        return validity.validate_readings(
            self.clean_measurements, self._normal_statuses(pollutants)
        )

    def readings(self) -> DataFrame:
        """Return `valid` readings in long format with a ``weight``, from the store if available."""
        if table := self.inputs.valid_readings(self.spark):
            columns = *schema.MOMENT_KEY, "item_name", "value", "1L AS weight"
            return self._in_period(table.read()).selectExpr(*columns)
        return validity.unpivot_readings(self.valid(), *schema.MOMENT_KEY)

    def _moments(
        self, measurements: DataFrame, pollutants: Collection[str], **predicates: str
    ) -> DataFrame:
        normal_masks = self._normal_statuses(pollutants)
        n_partitions = estimate_moment_partitions(self.spark, self.feed_bytes())
        return validity.aggregate_valid_moments(
            measurements, normal_masks, n_tasks=n_partitions, **predicates
        )

    def moments(self, *pollutants: str) -> DataFrame:
        """Aggregate the `valid` readings to one wide row per station and timestamp."""
        return self._moments(self.clean_measurements, pollutants)

    def graded_moments(self, *pollutants: str) -> DataFrame:
        """Return `moments` with reading counts per band, in ``*_good`` to ``*_very_bad``."""
        measurements = with_all_limits(self.clean_measurements, self.lookup)
        return self._moments(measurements, pollutants, **BAND_PREDICATES)

    def hourly(self) -> DataFrame:
        """Return means of the valid readings per station and clock hour, in wide format."""
        return concentrations.compute_hourly_means(self.moments())

    def daily(self, *pollutants: str) -> DataFrame:
        """Return means of the valid readings per station, pollutant and day."""
        return concentrations.daily_means(self.moments(*pollutants))
