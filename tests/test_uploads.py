"""Test ingestion of data logger CSV uploads, using Python's CSV reader as the reference."""

from __future__ import annotations

import csv
import gzip
import os
import re

import pandas as pd
import pyarrow.parquet as pq

from airledger import Inputs, Table
from airledger.plans import feeds
from airledger.schema import POLLUTANTS
from tests.by_hand import parse_code, parse_number, parse_timestamp
from tests.compare import assert_same, parametrize_plans
from tests.networks import write_network

TIME, STATION = "Measurement date", "Station code"
REQUIRED_COLUMNS = {
    "measurement": {TIME, STATION},
    "instrument": {TIME, STATION, "Item code", "Instrument status"},
}


def parse_csv_line(line: str) -> list[str] | None:
    """Split a CSV line into fields, or return None if its quoting does not round-trip."""
    fields = next(csv.reader([line.replace("\r", "\0")]))
    fields, remaining = [field.replace("\0", "\r") for field in fields], line + ","
    for field in fields:
        needs_quotes = remaining.startswith('"') or '"' in field
        serialized = (
            '"' + field.replace('"', '""') + '",' if needs_quotes else field + ","
        )
        if not remaining.startswith(serialized):
            return None
        remaining = remaining.removeprefix(serialized)
    return fields


def validate_upload(feed: str | None, content: str | None) -> tuple[str, list]:
    """Return an upload's verdict and data lines, as dicts keyed by column name if accepted."""
    lines = re.split("\r?\n", (content or "").removeprefix("\ufeff"))
    lines = [parse_csv_line(line) for line in lines if line.strip(" \t")]
    if feed not in REQUIRED_COLUMNS:
        return "unknown_feed", lines[1:]
    if not lines:
        return "empty", []
    if None in lines:
        return "bad_quoting", lines[1:]
    header = [name.strip(" \t") for name in lines[0]]
    if not REQUIRED_COLUMNS[feed] <= set(header):
        return "missing_column", lines[1:]
    if max(map(len, lines)) > len(header):
        return "long_line", lines[1:]
    return "accepted", [dict(reversed(list(zip(header, line)))) for line in lines[1:]]


def validate_all_uploads(folder: str) -> list[tuple]:
    uploads = (
        pq.read_table(f"{folder}/csv_uploads.parquet").sort_by("upload_id").to_pylist()
    )
    return [
        (row["upload_id"], row["feed"], *validate_upload(row["feed"], row["content"]))
        for row in uploads
    ]


def get_accepted_lines(folder: str, target_feed: str) -> list[tuple]:
    return [
        (
            upload_id,
            line_number,
            parse_timestamp(line.get(TIME)),
            parse_code(line.get(STATION)),
            line,
        )
        for upload_id, feed, verdict, lines in validate_all_uploads(folder)
        if (feed, verdict) == (target_feed, "accepted")
        for line_number, line in enumerate(lines, start=1)
    ]


def parse_measurement_lines(folder: str) -> list[tuple]:
    return [
        (
            *key_fields,
            *(parse_number(line.get(name)) for name in POLLUTANTS),
            line.get("Remark") or None,
        )
        for *key_fields, line in get_accepted_lines(folder, "measurement")
    ]


@parametrize_plans("csv_upload_audit")
def test_audit_verdicts_match_reference(run):
    uploads = validate_all_uploads(run.folder)
    assert_same(
        run.rows,
        [(upload_id, verdict, len(lines)) for upload_id, _, verdict, lines in uploads],
    )


@parametrize_plans("read_measurement_csv")
def test_measurement_csv_matches_reference(run):
    assert_same(run.rows, parse_measurement_lines(run.folder))


@parametrize_plans("read_instrument_csv")
def test_instrument_csv_flags_first_valid_record_per_key(run):
    expected, seen = [], set()
    for upload_id, line_number, ts, station, line in get_accepted_lines(
        run.folder, "instrument"
    ):
        key = (ts, station, parse_code(line.get("Item code")))
        status = line.get("Instrument status")
        is_first = None not in (*key, parse_code(status)) and key not in seen
        seen.update([key] * is_first)
        expected.append((upload_id, line_number, *key, parse_code(status), is_first))
    assert_same(run.rows, expected)


def test_merge_is_idempotent(spark, data, tmp_path):
    first_result = feeds.merge_uploaded_measurements(
        spark, data["messy"], str(tmp_path)
    ).toArrow()
    second_result = feeds.merge_uploaded_measurements(
        spark, data["messy"], str(tmp_path)
    ).toArrow()
    assert_same(
        second_result.drop_columns("action"), first_result.drop_columns("action")
    )
    assert set(second_result["action"].to_pylist()) == {"kept", "unchanged"}


def test_rejected_uploads_are_quarantined_in_full(spark, data, tmp_path):
    feeds.csv_upload_audit(spark, data["messy"], str(tmp_path))
    verdicts = {
        upload_id: verdict
        for upload_id, _, verdict, _ in validate_all_uploads(data["messy"])
    }
    uploads = pd.read_parquet(f"{data['messy']}/csv_uploads.parquet")
    rejected = uploads.assign(verdict=uploads.upload_id.map(verdicts)).query(
        "verdict != 'accepted'"
    )
    assert rejected.verdict.nunique() == 5
    assert_same(Table(spark, str(tmp_path)).read().drop("n_lines"), rejected)


def test_upload_files_are_read_in_modification_time_order(spark, tmp_path):
    # Synthetic uploads, listed from oldest to newest.
    files = {
        "z.csv": "\ufeffStation code,Measurement date,CO\r\n1,2023-01-01 00:00:00,0.5\r\n",
        "y.csv": f"{TIME},{STATION},Item code,Instrument status\n2023-01-01 00:00:00,1,4,9",
        "x.csv": f"Instrument status,Item code,{STATION},{TIME}\n0,4,1,2023-01-01 00:00:00",
        "w.csv": 'Measurement date,Station code\n"left open,2\n',
    }
    for mtime, (name, content) in enumerate(files.items(), start=1):
        (tmp_path / name).write_bytes(content.encode())
        os.utime(tmp_path / name, (mtime, mtime))
    inputs = Inputs(csv_uploads=tmp_path)
    readings_df = feeds.read_measurement_csv(spark, inputs)
    assert_same(readings_df.select("upload_id", "station_code", "co"), [(1, 1, 0.5)])
    statuses_df = feeds.read_instrument_csv(spark, inputs)
    assert_same(
        statuses_df.select("upload_id", "status", "is_first"),
        [(2, 9, True), (3, 0, False)],
    )


def test_long_quoted_fields_are_not_truncated(spark, tmp_path):
    remark = 'a, "b" ' * 50_000
    content = (
        'Measurement date,Station code,Remark\n,1,"' + remark.replace('"', '""') + '"'
    )
    folder = write_network(tmp_path, csv_uploads=[("measurement", "long.csv", content)])
    assert feeds.read_measurement_csv(spark, folder).first().remark == remark


def test_merge_preserves_previously_merged_uploads(spark, tmp_path):
    def run_merge(batch_name, station, feed_rows):
        upload = (
            "measurement",
            "a.csv",
            f"{TIME},{STATION},SO2\n2023-01-01 00:00:00,{station},7",
        )
        rows = [("2023-01-01 00:00:00", *row) for row in feed_rows]
        folder = write_network(
            tmp_path / batch_name, measurements=rows, csv_uploads=[upload]
        )
        merged_df = feeds.merge_uploaded_measurements(
            spark, folder, str(tmp_path / "out")
        )
        return merged_df.select("station_code", "so2", "no2", "action")

    run_merge("first", 1, feed_rows=[(3, 0.1)])
    assert_same(
        run_merge("second", 2, feed_rows=[(3, 0.2), (1, 5, 6)]),
        [(1, 7.0, 6.0, "inserted"), (2, 7.0, None, "inserted"), (3, 0.2, None, "kept")],
    )


def test_audit_classifies_empty_compressed_and_incomplete_files(spark, tmp_path):
    valid_csv = f"{TIME},{STATION},CO\n2023-01-01 00:00:00,1,0.5".encode()
    # Synthetic uploads; the last one has a .gz extension but is not compressed.
    files = {
        "no status.csv": f"{TIME},{STATION},Item code\n2023-01-01 00:00:00,2,4".encode(),
        "a+b.csv.gz": gzip.compress(valid_csv),
        "nothing.csv": b"",
        "broken.csv.gz": valid_csv,
    }
    (folder := tmp_path / "in").mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content)
    inputs = Inputs(csv_uploads=folder)
    assert feeds.csv_upload_audit(spark, inputs, str(tmp_path / "out")).count() == 4
    assert_same(
        Table(spark, tmp_path / "out").read().select("file_name", "verdict"),
        [
            ("no status.csv", "missing_column"),
            ("nothing.csv", "empty"),
            ("broken.csv.gz", "empty"),
        ],
    )
    assert_same(
        feeds.read_measurement_csv(spark, inputs).select("station_code", "co"),
        [(1, 0.5)],
    )
    instrument_inputs = Inputs(csv_uploads=folder, upload_feed="instrument")
    assert feeds.read_measurement_csv(spark, instrument_inputs).isEmpty()
