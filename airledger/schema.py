"""Domain constants (pollutants, statuses and quality bands) and input schemas."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

# Maps each of the six pollutants from its name in files and requests to its table column.
POLLUTANTS = {
    "SO2": "so2",
    "NO2": "no2",
    "O3": "o3",
    "CO": "co",
    "PM10": "pm10",
    "PM2.5": "pm25",
}

# Instrument statuses with a fixed meaning. Every status other than NORMAL_STATUS is a fault.
NORMAL_STATUS = 0
ABNORMAL_DATA_STATUS = 9

# Quality bands from best to worst.
BANDS = ("Good", "Normal", "Bad", "Very bad")

# Default train/test split: models evaluated on later data are trained on data before this date.
TRAINING_CUTOFF = "2023-01-01"

# Default timestamp format of the feeds. Callers can override it.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

SERIES_KEY = ("station_code", "item_name")
INSTRUMENT_KEY = ("station_code", "item_code")
MOMENT_KEY = ("station_code", "ts")


@dataclass(frozen=True)
class Field:
    """An input column: its CSV header, its name in raw tables and how it is parsed."""

    header: str
    column: str
    kind: Literal["time", "code", "number", "text", "timestamp"]
    required: bool = False
    rename: str | None = None

    @property
    def name(self) -> str:
        """The column name after parsing."""
        return self.rename or self.column


@dataclass(frozen=True)
class Layout:
    """An input schema: its name, arrival-order column and fields."""

    name: str
    order: str
    fields: tuple[Field, ...]
    time_formats: tuple[str, ...] = dataclasses.field(
        default=(TIME_FORMAT,), compare=False
    )

    def with_time_formats(self, formats: Sequence[str]) -> Layout:
        """Return a copy of this layout that accepts any of the given timestamp formats."""
        return dataclasses.replace(self, time_formats=tuple(formats))

    @property
    def ddl(self) -> str:
        """The DDL schema of the raw input, with every field typed as a string."""
        field_ddl = ", ".join(f"{field.column} string" for field in self.fields)
        return f"{self.order} bigint, {field_ddl}"


_TIME = Field(
    "Measurement date", "measurement_date", "time", required=True, rename="ts"
)
_STATION = Field("Station code", "station_code", "code", required=True)
_ITEM_CODE = Field("Item code", "item_code", "code", required=True)
_ITEM_NAME = Field("Item name", "item_name", "text", required=True)
_STATUS = Field(
    "Instrument status", "instrument_status", "code", required=True, rename="status"
)
_REMARK = Field("Remark", "remark", "text")
_VALUE_FIELDS = tuple(
    Field(name, column, "number") for name, column in POLLUTANTS.items()
)
_LIMIT_FIELDS = tuple(Field(band, band.lower(), "number") for band in BANDS[:-1])
_REQUEST_FIELDS = (
    _STATION,
    _ITEM_NAME,
    Field("Start", "start_ts", "timestamp", required=True),
    Field("End", "end_ts", "timestamp", required=True),
)

MEASUREMENTS = Layout(
    "measurements", "ingest_seq", (_TIME, _STATION, *_VALUE_FIELDS, _REMARK)
)
INSTRUMENT_LOG = Layout(
    "instrument_log", "ingest_seq", (_TIME, _STATION, _ITEM_CODE, _STATUS, _REMARK)
)
FEEDS = (MEASUREMENTS, INSTRUMENT_LOG)
POLLUTANT_FILE = Layout(
    "pollutants", "line_no", (_ITEM_CODE, _ITEM_NAME, *_LIMIT_FIELDS)
)
FORECAST_REQUESTS = Layout("forecast_requests", "request_id", _REQUEST_FIELDS)
FAULT_REQUESTS = Layout("fault_requests", "request_id", _REQUEST_FIELDS)
CSV_UPLOADS = Layout(
    "csv_uploads",
    "upload_id",
    (
        Field("Feed", "feed", "text", required=True),
        Field("File name", "file_name", "text"),
        Field("Content", "content", "text", required=True),
    ),
)
SAMPLER_READINGS = Layout(
    "sampler_readings",
    "ingest_seq",
    (
        _TIME,
        _STATION,
        _ITEM_NAME,
        Field("Value", "value", "number", required=True),
        _STATUS,
    ),
)

_REQUEST_LAYOUTS = (FORECAST_REQUESTS, FAULT_REQUESTS)
LAYOUTS = {
    layout.name: layout
    for layout in (
        *FEEDS,
        POLLUTANT_FILE,
        *_REQUEST_LAYOUTS,
        CSV_UPLOADS,
        SAMPLER_READINGS,
    )
}
