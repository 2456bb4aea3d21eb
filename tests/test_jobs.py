"""End-to-end tests for the publishing jobs, using CSV inputs with hand-computed expected results."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airledger import InputError, Inputs, Network, Table, cli
from airledger.jobs import faults, forecast, report, runner
from airledger.plans import catalog
from tests.compare import assert_same, stated

EXAMPLES = Path(__file__).parents[1] / "examples"

# Synthetic feeds with a duplicate, conflicting statuses, and invalid, negative and boundary values.
INPUT_FILES = {
    "measurements.csv": """\
Measurement date,Station code,SO2,NO2,O3,CO,PM10,PM2.5
2023-01-02 00:00:00,209,0.002,0.02,0.01,0.4,30,15
2023-01-02 00:00:00,209,0.002,0.02,0.01,0.4,30,15
2023-01-02 01:00:00,209,0.004,0.02,0.02,0.6,30,35
2023-07-03 00:00:00,209,0.009,0.02,0.02,0.2,30,75
2023-07-03 01:00:00,209,junk,0.02,0.08,9.9,30,76
2023-07-03 01:00:00,210,0.500,0.02,NaN,0.3,30,-1
2023-07-03 02:00:00,210,0.001,0.02,0.03,0.3,30,NaN
,209,0.001,0.02,0.03,0.3,30,10
2023-07-03 03:00:00,abc,0.001,0.02,0.03,0.3,30,10
""",
    "instrument_log.csv": "Measurement date,Station code,Item code,Instrument status\n"
    + "".join(
        f"2023-{time}:00:00,{station},{item},{status}\n"
        for time, station, statuses in [
            ("01-02 00", 209, {1: " 0", 3: "0.0", 4: 0, 6: 0}),
            ("01-02 01", 209, {1: 0, 3: 0, 4: 0, 6: 0}),
            ("07-03 00", 209, {1: 0, 3: 0, 4: 0, 6: 0}),
            ("07-03 01", 209, {1: 0, 3: 0, 4: 9, 6: 0}),
            ("07-03 01", 210, {1: 1, 3: 0, 4: 2, 6: 0}),
            ("07-03 02", 210, {6: 0, 1: "x"}),
            ("07-03 01", 209, {4: 9}),
            ("07-03 01", 210, {1: 8}),
        ]
        for item, status in statuses.items()
    ),
    "pollutants.csv": """\
Item code, Item name ,Good,Normal,Bad
1,SO2,0.002,0.005,0.015
3,O3,0.01,0.03,0.09
4,CO,0.3,0.6,1.5
7,PM2.5,15,35,75
6,PM2.5,1,2,3
""",
    "forecast_requests.csv": """\
Station code,Item name,Start,End
209,CO,2023-08-01 00:00:00,2023-08-31 23:00:00
209.0,PM10,2023-08-01 00:30:00,2023-08-01 02:10:00
210,CO,2023-08-01 00:00:00,2023-08-01 00:00:00
211,CO,2023-08-02 00:00:00,2023-08-01 00:00:00
""",
    "fault_requests.csv": (EXAMPLES / "fault_requests.csv").read_text(),
}

EXPECTED_ANSWERS = {
    "Q1": 0.006,
    "Q2": {"1": 0.5, "3": 0.2},
    "Q3": 1,
    "Q4": 209,
    "Q5": 210,
    "Q6": {"Good": 2, "Normal": 1, "Bad": 1, "Very bad": 1},
}


@pytest.fixture
def inputs(tmp_path: Path) -> Path:
    folder = tmp_path / "in"
    folder.mkdir()
    for name, content in INPUT_FILES.items():
        (folder / name).write_text(content)
    return folder


@pytest.fixture
def out(tmp_path: Path) -> Path:
    return tmp_path / "out"


def read_target(path: Path) -> dict:
    return json.loads(path.read_text())["target"]


class InterruptedNetwork(Network):
    """A network that simulates a process interruption when the forecast job starts."""

    @property
    def forecast_requests(self):
        raise KeyboardInterrupt


def test_interrupted_run_resumes_and_changed_inputs_trigger_rerun(spark, inputs, out):
    def run_jobs(*names):
        return runner.run_jobs(
            Network(spark, str(inputs)), str(out), names or runner.JOBS
        )

    with pytest.raises(KeyboardInterrupt):
        runner.run_jobs(InterruptedNetwork(spark, str(inputs)), str(out))
    assert [path.name for path in out.glob("*.json")] == [report.DOCUMENT]
    written_at = (out / report.DOCUMENT).stat().st_mtime_ns

    manifest = [
        ("report", "questions.json", 6 + 22, 6),
        ("forecast", "predictions_task_2.json", 3, 3),
        ("faults", "predictions_task_3.json", 21, 6),
    ]
    assert_same(run_jobs(), manifest)
    assert (out / report.DOCUMENT).stat().st_mtime_ns == written_at
    assert read_target(out / report.DOCUMENT) == EXPECTED_ANSWERS
    assert read_target(out / forecast.DOCUMENT) == {
        "209": {"2023-08-01 00:30:00": 30.0, "2023-08-01 01:30:00": 30.0},
        "210": {"2023-08-01 00:00:00": 0.0},
        "211": {},
    }
    assert read_target(out / faults.DOCUMENT).keys() == {
        "205",
        "209",
        "223",
        "224",
        "226",
        "227",
    }
    assert "recall" in Table(spark, out / faults.HOLDOUT_TABLE).read().columns

    (inputs / "forecast_requests.csv").write_text(
        (EXAMPLES / "forecast_requests.csv").read_text()
    )
    run_jobs("forecast")
    assert sum(map(len, read_target(out / forecast.DOCUMENT).values())) == 4416


def test_report_uses_defaults_for_empty_input(spark, data, out):
    report.run(Network(spark, data["empty"]), str(out))
    assert read_target(out / report.DOCUMENT) == {
        "Q1": 0.0,
        "Q2": dict.fromkeys("1234", 0.0),
        "Q3": 0,
        "Q4": None,
        "Q5": None,
        "Q6": dict.fromkeys(EXPECTED_ANSWERS["Q6"], 0),
    }


def test_fault_document_matches_job_predictions(spark, data, out):
    predictions = faults.run(
        Network(spark, data["sf0.001"]), str(out)
    ).answers.toPandas()
    latest_requests = (
        stated(data["sf0.001"], "latest_requests").to_pandas().query("kind == 'fault'")
    )
    expected = {str(station): {} for station in latest_requests.station_code}
    for row in predictions.merge(latest_requests).itertuples():
        expected[str(row.station_code)][str(row.ts)] = row.predicted_status
    assert read_target(out / faults.DOCUMENT) == expected
    assert any(expected.values())


@pytest.mark.parametrize(
    ("name", "content", "complaint"),
    [
        ("pollutants", "Item code,Item name,Good,Normal,Bad\n", "names no pollutant"),
        (
            "measurements",
            "Measurement date,Station code,SO2,O3,CO,PM2.5\n",
            "NO2, PM10",
        ),
    ],
)
def test_inputs_are_validated_before_any_job_writes(
    spark, data, tmp_path, name, content, complaint
):
    (tmp_path / "flawed.csv").write_text(content)
    network = Network(spark, Inputs(data["messy"], **{name: tmp_path / "flawed.csv"}))
    with pytest.raises(InputError, match=complaint):
        runner.run_jobs(network, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_cli_runs_single_job(spark, data, out, capsys):
    requests_path = str(EXAMPLES / "forecast_requests.csv")
    options = [
        "--data",
        data["sf0.001"],
        "--forecast-requests",
        requests_path,
        "--out",
        str(out),
    ]
    assert cli.main(["run", "--job", "forecast", *options]) == 0
    assert [path.name for path in out.glob("*.json")] == [forecast.DOCUMENT]
    assert forecast.DOCUMENT in capsys.readouterr().out


def test_cli_writes_plan_output_to_table(spark, inputs, out):
    assert (
        cli.main(["plan", "pollutant_lookup", "--data", str(inputs), "--out", str(out)])
        == 0
    )
    assert cli.main(["compact", str(out)]) == 0
    pm25_df = Table(spark, out).read().where("item_name = 'PM2.5'")
    assert_same(pm25_df, [("PM2.5", 6, 15.0, 35.0, 75.0, 2, True)])


def test_cli_fails_on_missing_input(spark, out, capsys):
    assert (
        cli.main(["run", "--job", "faults", "--data", str(out), "--out", str(out)]) == 1
    )
    assert "Cannot find instrument_log" in capsys.readouterr().err


def test_cli_lists_plans(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )


def test_minute_precision_timestamps_warn_and_require_explicit_format(
    spark, inputs, out, caplog
):
    for name in ("measurements.csv", "instrument_log.csv"):
        (inputs / name).write_text(INPUT_FILES[name].replace(":00:00", ":00"))
    command = ["run", "--job", "report", "--data", str(inputs), "--out", str(out)]
    assert cli.main(command) == 0
    assert "Every row of measurements is rejected" in caplog.text
    assert cli.main([*command, "--time-format", "yyyy-MM-dd HH:mm"]) == 0
    assert read_target(out / report.DOCUMENT) == EXPECTED_ANSWERS


def test_custom_report_runs_from_store_without_raw_feeds(spark, inputs, tmp_path, out):
    store_path = str(tmp_path / "store")
    assert cli.main(["report", store_path, "--out", str(out)]) == 1
    assert (
        cli.main(["plan", "load_store", "--data", str(inputs), "--out", store_path])
        == 0
    )
    inputs.rename(tmp_path / "elsewhere")
    options = ["--station", "210", "--seasonal", "PM2.5", "--daily", "CO"]
    assert cli.main(["report", store_path, "--out", str(out), *options]) == 0
    assert read_target(out / report.DOCUMENT) == {
        **EXPECTED_ANSWERS,
        "Q1": 0.35,
        "Q2": {"3": -1.0},
    }
