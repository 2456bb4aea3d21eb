"""Builders for test input tables. All rows and data quality issues are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger import schema

HOUR = timedelta(hours=1)

DEFAULT_POLLUTANTS = [
    (1, "SO2", 0.002, 0.005, 0.015),
    (2, "NO2", 0.015, 0.03, 0.08),
    (3, "O3", 0.01, 0.03, 0.09),
    (4, "CO", 0.3, 0.6, 1.5),
    (5, "PM10", 25, 50, 120),
    (6, "PM2.5", 15, 35, 75),
]


def frame(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a small JVM-backed DataFrame that can be read without starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), ddl)


def write_table(path: Path, layout: schema.Layout, rows: Sequence[tuple]) -> None:
    """Write (ingest sequence, *fields) rows to Parquet, storing non-timestamp fields as strings."""
    dtypes = [
        pa.timestamp("us") if f.kind == "timestamp" else pa.string()
        for f in layout.fields
    ]
    columns = {layout.order: pa.array([row[0] for row in rows], pa.int64())}
    for index, (field, dtype) in enumerate(zip(layout.fields, dtypes), start=1):
        cells = [row[index] if index < len(row) else None for row in rows]
        if dtype == pa.string():
            cells = [None if cell is None else str(cell) for cell in cells]
        columns[field.column] = pa.array(cells, dtype)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_network(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all six input tables, assigning ingest sequence numbers in order before shuffling."""
    for name, layout in schema.LAYOUTS.items():
        rows = [(7 * index + 3, *row) for index, row in enumerate(tables.get(name, ()))]
        random.Random(0).shuffle(rows)
        write_table(data_dir / f"{name}.parquet", layout, rows)
    return str(data_dir)


_BASE_CONCENTRATIONS = (0.004, 0.025, 0.03, 0.6, 50, 35)
_DECIMAL_PLACES = (4, 3, 3, 2, 0, 0)
_INVALID_NUMBERS = (
    None,
    "",
    "NaN",
    "1d",
    "0,4",
    "Infinity",
    "1e999",
    "0x10",
    "９",
    "5\n",
    "\u00a05",
    ".",
)
_REMARKS = (None, None, "", "re-read", "é")
_INVALID_TIMESTAMPS = (
    "2023-02-29 01:00:00",
    "2023-01-01 24:00:00",
    "2023-01-01T01:00:00",
    "2023-01-01",
)

# These periods cover both daylight saving transitions and a year boundary.
_HOURS_BY_PERIOD_START = {
    datetime(2022, 1, 3): 30,
    datetime(2022, 11, 5): 60,
    datetime(2022, 12, 29): 130,
    datetime(2023, 3, 11): 60,
}

# Stations with so few timestamps that their calendar features are constant or collinear.
_SPARSE_STATIONS = {
    901: ["2022-05-02 03:00"],
    902: ["2022-05-02 03:00", "2022-06-07 09:00"],
    903: ["2022-05-02 03:00", "2022-06-07 09:00", "2023-02-05 20:30"],
    904: [
        "2022-05-02 00:00",
        "2022-05-03 01:00",
        "2022-05-04 02:00",
        "2023-05-04 03:00",
    ],
    905: ["1900-01-01 00:00", "1900-03-01 00:00:01", "1901-01-01 05:00"],
}


class _DirtyNetworkGenerator:
    """Generates a small network covering every kind of data quality issue the feeds can have."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.weather = {}

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def cell(self, value) -> str | None:
        if self.chance(0.01):
            return self.random.choice(_INVALID_NUMBERS + _INVALID_TIMESTAMPS)
        if self.chance(0.02):
            return f" {value}\t"
        if self.chance(0.02) and not isinstance(value, datetime):
            return f"{value:+.6e}"
        return str(value)

    def moments(self) -> Iterator[tuple[int, datetime]]:
        for station in (209, 204, 205, 206, 207, 208, -3, 10**14):
            for start, n_hours in _HOURS_BY_PERIOD_START.items():
                for hour in range(n_hours):
                    if station != 208 or hour % 40 > 8:
                        yield station, start + hour * HOUR
                    if station == 209:
                        second = self.random.choice((1, 1800, 3599))
                        yield station, start + hour * HOUR + timedelta(seconds=second)
        for station, timestamps in _SPARSE_STATIONS.items():
            yield from ((station, datetime.fromisoformat(ts)) for ts in timestamps)

    def values(self, station: int, ts: datetime) -> list[float]:
        weather = self.weather.setdefault(
            (station % 2, ts.date()), self.random.gauss(0, 0.5)
        )
        daily_cycle = 0.3 * math.sin((ts.hour + station % 5 * 4) / 24 * math.tau)
        values = []
        for baseline, decimals in zip(_BASE_CONCENTRATIONS, _DECIMAL_PLACES):
            spike = self.random.choice((2.5, 4)) if self.chance(0.015) else 0
            value = baseline * math.exp(
                weather + daily_cycle + spike + self.random.gauss(0, 0.1)
            )
            value = self.random.choice((-1, 0)) if self.chance(0.01) else value
            values.append(round(value, decimals))
        return [*values[:3], 0.5, values[4], 20] if station == 207 else values

    def feeds(self) -> tuple[list[tuple], list[tuple]]:
        measurements, log, statuses = [], [], {}
        for station, ts in sorted(self.moments(), key=lambda station_ts: station_ts[1]):
            if station in _SPARSE_STATIONS:
                measurements.append((ts, station, *self.values(station, ts)))
            elif not self.chance(0.05):
                for _ in range(1 + self.chance(0.04)):
                    self.send(measurements, ts, station, *self.values(station, ts))
            site_fault = self.chance(0.02)
            for item in (1, 2, 3, 4, 5, 6, 99):
                status = statuses.get((station, item), 0)
                if site_fault or self.chance(0.5 if status else 0.03):
                    status = self.random.choice((0, 0, 1, 2, 9, 9, 255, -4))
                statuses[station, item] = status
                if not self.chance(0.9 if item == 99 else 0.06):
                    self.send(log, ts, station, item, status)
                if self.chance(0.015):
                    self.send(log, ts, station, item, self.random.choice((0, 8, 9)))
        return self.delayed(measurements), self.delayed(log)

    def send(self, feed: list[tuple], *row) -> None:
        feed.append(tuple(map(self.cell, row)))
        while self.chance(0.06):
            feed.append((*map(self.cell, row), self.random.choice(_REMARKS)))

    def delayed(self, feed: list[tuple]) -> list[tuple]:
        delays = [self.random.random() * len(feed) * self.chance(0.05) for _ in feed]
        return [feed[i] for i in sorted(range(len(feed)), key=lambda i: i + delays[i])]

    def requests(self) -> list[tuple]:
        stations = (
            209,
            "209.0",
            " 204",
            205,
            207,
            -3,
            777,
            "x",
            None,
            *_SPARSE_STATIONS,
        )
        names = (*schema.POLLUTANTS, *schema.POLLUTANTS, "so2", " CO", "NH3", None)
        starts = (
            "2023-03-12 00:00",
            "2023-11-04 22:30",
            "2023-12-31 20:00:00.25",
            "2023-07-01",
        )
        durations = (0, 0.2, -0.2, -5, 5, 30.5, 50, 50)
        rows = []
        for _ in range(90):
            start = datetime.fromisoformat(self.random.choice(starts))
            bounds = [start, start + self.random.choice(durations) * HOUR]
            bounds = [None if self.chance(0.05) else bound for bound in bounds]
            rows.append(
                (self.random.choice(stations), self.random.choice(names), *bounds)
            )
        july = datetime(2023, 7, 1)
        return [
            *rows,
            (206, "CO", july, july + 2100 * HOUR),
            (208, "O3", july, july - 2 * HOUR),
        ]

    def upload(self, feed: str, rows: list[tuple]) -> tuple:
        layout = schema.MEASUREMENTS if feed == "measurement" else schema.INSTRUMENT_LOG
        columns = [
            (f.header, i) for i, f in enumerate(layout.fields) if not self.chance(0.06)
        ]
        columns += [
            extra for extra in (("Operator", 0), ("SO2", 3)) if self.chance(0.2)
        ]
        self.random.shuffle(columns)

        def format_csv_line(cells) -> str:
            texts = [
                "" if cell is None else str(cell).replace("\n", "\r") for cell in cells
            ]
            return ",".join(
                (
                    '"' + text.replace('"', '""') + '"'
                    if "," in text or self.chance(0.1)
                    else text
                )
                for text in texts
            )

        lines = [
            format_csv_line(
                f" {name}\t" if self.chance(0.2) else name for name, _ in columns
            )
        ]
        offset = self.random.randrange(60)
        for row in rows[offset : offset + self.random.randrange(12)]:
            row = [
                *row[: len(layout.fields) - 1],
                self.random.choice((None, ' a "b", c ', " ")),
            ]
            row[-2] = self.random.choice((row[-2], 1, 9))
            row[1] = self.random.choice((row[1], row[1], 300))
            cells = [row[index] for _, index in columns]
            corruption = self.random.choice(
                [""] * 80 + ['"', ",", ",1,2", "\n \t", "\n"]
            )
            lines.append(
                format_csv_line(cells[:-2] if self.chance(0.1) else cells) + corruption
            )
        line_ending = self.random.choice(("\n", "\r\n"))
        content = self.random.choice(("", "", "\ufeff", " \n")) + line_ending.join(
            lines
        )
        return feed, "logger.csv", content + self.random.choice((line_ending, ""))


def write_dirty_network(data_dir: Path, seed: int = 1) -> str:
    """Write inputs with invalid, duplicate, revised, conflicting and late-arriving rows.

    The request tables also include edge cases.
    """
    generator = _DirtyNetworkGenerator(seed)
    measurements, log = generator.feeds()
    uploads = [generator.upload("measurement", measurements) for _ in range(60)]
    uploads += [generator.upload("instrument", log) for _ in range(60)]
    uploads += [
        ("measurement", "odd.csv", text)
        for text in (None, "", "\ufeff \r\n", ",", '"a')
    ]
    uploads += [
        (feed, None, uploads[0][2]) for feed in (None, "Measurement", "instrument")
    ]
    pollutants = [
        (" 1", "SO2", 0.002, 0.005, 0.015),
        (2, "NO2", 0.015, None, 0.08),
        (3, "O3", 0.03, 0.01, 0.09),
        (15, "PM10", 25, 50, 120),
        *DEFAULT_POLLUTANTS[3:],
        (6, "PM2.5", 1, 2, 3),
        (6, "PM10", None, None, None),
        (4, "NH3", "n/a", None, None),
        (21, "so2", 2, 5, 15),
        (5, None, 1, 2, 3),
    ]
    return write_network(
        data_dir,
        measurements=measurements,
        instrument_log=log,
        pollutants=pollutants,
        forecast_requests=generator.requests(),
        fault_requests=generator.requests(),
        csv_uploads=uploads,
    )
