"""Tests for discovering inputs and reading them from CSV files and tables."""

import csv
import gzip
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airledger import InputError, Inputs, Network, Table
from airledger.schema import INSTRUMENT_LOG, MEASUREMENTS
from airledger.sources.csv_feeds import write_csv_feed
from tests.compare import assert_same, stated
from tests.networks import write_network


def test_split_files_with_different_headers_preserve_row_order(spark, data, tmp_path):
    log = pq.read_table(f"{data['sf0.001']}/instrument_log.parquet").sort_by(
        "ingest_seq"
    )
    for index, batch in enumerate(log.to_batches(max_chunksize=4000)):
        fields = random.Random(index).sample(
            INSTRUMENT_LOG.fields, len(INSTRUMENT_LOG.fields)
        )
        opener, name = (
            (gzip.open, "1.csv.gz") if index == 1 else (open, f"{index} log.csv")
        )
        with opener(tmp_path / name, "wt", newline="", encoding="utf-8-sig") as file:
            writer = csv.writer(file)
            writer.writerow(f" {field.header}" for field in fields)
            writer.writerows(
                [row[field.column] for field in fields] for row in batch.to_pylist()
            )

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    network = Network(session, Inputs(instrument_log=tmp_path))
    actual = network.raw(INSTRUMENT_LOG).toArrow().sort_by("ingest_seq")
    assert len(actual["ingest_seq"].unique()) == log.num_rows
    for field in INSTRUMENT_LOG.fields:
        assert actual[field.column].to_pylist() == [
            c or None for c in log[field.column].to_pylist()
        ]
    expected = stated(data["sf0.001"], "first_statuses").drop_columns("ingest_seq")
    assert_same(network.statuses.drop("ingest_seq"), expected)


def test_deduplication_compares_unknown_columns(spark, tmp_path):
    ts = "2023-01-01 00:00:00"
    (tmp_path / "a.csv").write_text(
        f"Measurement date,Station code,Lat.,Lon\n{ts},1,37,127\n{ts},1,38,127\n{ts},1"
    )
    (tmp_path / "b.csv").write_text(
        f"\nLon,Lat.,Station code,Measurement date\n127,37,1,{ts}"
    )
    (tmp_path / "c.csv").write_text(f"Station code,Measurement date\n1,{ts}\n")
    network = Network(spark, Inputs(measurements=tmp_path))
    assert (network.measurements.count(), network.clean_measurements.count()) == (5, 3)


def test_reads_tables_with_typed_columns(spark, tmp_path):
    timestamps = pa.array(["2023-03-12 02:30:00"]).cast(pa.timestamp("us"))
    columns = {
        "ingest_seq": [1],
        "measurement_date": timestamps,
        "station_code": [209.0],
        "so2": [1e-5],
    }
    pq.write_table(pa.table(columns), tmp_path / "measurements.parquet")
    clean_df = Network(spark, str(tmp_path)).clean_measurements
    assert_same(clean_df, [(1, timestamps[0].as_py(), 209, 1e-5, *[None] * 6)])


# Synthetic inputs that are invalid for every job.
@pytest.mark.parametrize(
    ("name", "content", "complaint"),
    [
        ("other.csv", "", "Cannot find measurements"),
        ("measurements.csv", "\n \n", "holds no CSV header"),
        (
            "measurements.csv",
            "Measurement date,station code\n",
            "lacks the columns Station code",
        ),
        (
            "measurements.csv",
            "Export\nMeasurement date,Station code\n",
            "lacks the columns",
        ),
        ("measurements.parquet", "this is not Parquet", "Cannot read measurements"),
    ],
)
def test_invalid_inputs_raise_descriptive_errors(
    spark, tmp_path, name, content, complaint
):
    (tmp_path / name).write_text(content)
    with pytest.raises(InputError, match=complaint):
        Network(spark, str(tmp_path)).raw(MEASUREMENTS)


def test_malformed_lines_raise_or_are_quarantined(spark, tmp_path):
    # Synthetic lines: a decimal comma, an extra empty field, an unclosed quote, and a valid line.
    suffixes = ["1,0,004", "2,0.5,", '3,"0.5', '4,"0.5"']
    lines = [f"2023-01-01 00:00:00,{suffix}" for suffix in suffixes]
    (folder := tmp_path / "measurements").mkdir()
    (folder / "a.csv").write_text(
        "\n".join(["Measurement date,Station code,SO2", *lines])
    )
    (folder / "wider.csv").write_text("Measurement date,Station code,SO2,NO2,O3\n")
    with pytest.raises(InputError, match="a.csv has malformed lines"):
        Network(spark, str(tmp_path)).raw(MEASUREMENTS)
    network = Network(spark, Inputs(str(tmp_path), quarantine=f"{tmp_path}/aside"))
    assert_same(network.clean_measurements.select("station_code", "so2"), [(4, 0.5)])
    quarantined_df = (
        Table(spark, f"{tmp_path}/aside/measurements").read().select("line", "reason")
    )
    assert_same(
        quarantined_df, list(zip(lines, ["long_line", "long_line", "bad_quoting"]))
    )


def test_csv_export_round_trip(spark, tmp_path):
    remarks = [" padded\t", 'a, "b"', '"', "back\\slash\\", "#hash", "é\x00", None]
    rows = [
        (None, n, *[None] * 6, remark)
        for n, remark in enumerate([*remarks, "a\r\nb", ""])
    ]
    raw_df = Network(spark, write_network(tmp_path, measurements=[*rows, ()])).raw(
        MEASUREMENTS
    )
    write_csv_feed(raw_df, MEASUREMENTS, str(tmp_path / "csv"), "measurements")
    actual = Network(spark, str(tmp_path / "csv")).measurements.select(
        "station_code", "remark"
    )
    assert_same(actual, [*enumerate([*remarks, "a??b", None]), (None, None)])


def test_timestamps_are_parsed_only_in_configured_formats(spark, tmp_path):
    cases = {
        " 12/03/2023 02:30\t": datetime(2023, 3, 12, 2, 30),
        "2023-03-12T02:30:59": datetime(2023, 3, 12, 2, 30, 59),
        "2023.03.12": datetime(2023, 3, 12),
        **dict.fromkeys(["2023-03-12 02:30:00", "2023x03x12", "29/02/2023 00:00"]),
        **dict.fromkeys(
            ["1/3/2023 02:30", "12/03/2023 24:00", "12/03/1899 00:00", None]
        ),
    }
    folder = write_network(
        tmp_path, measurements=[(text, n) for n, text in enumerate(cases)]
    )
    formats = ["dd/MM/yyyy HH:mm", "yyyy-MM-dd'T'HH:mm:ss", "yyyy.MM.dd"]
    actual = Network(spark, Inputs(folder, time_formats=formats)).measurements
    assert_same(actual.select("station_code", "ts"), list(enumerate(cases.values())))
