"""Tests for invariants that every plan must satisfy, regardless of what it computes."""

import re

import pytest

from airledger import InputError
from airledger.plans import catalog, sql
from tests.compare import parametrize_plans

STATUS_DEPENDENT_JOBS = [
    "run_all_jobs",
    "fault_prediction_job",
    "fault_json_export",
    "fault_holdout_report",
    "fault_risk_calendar",
    "fault_model_selection",
]


def get_final_plan(run) -> str:
    return run.plan.split("\n+- == Initial Plan ==")[0]


def test_every_plan_has_docstring():
    assert all(plan.__doc__ for plan in catalog().values())


@parametrize_plans(*catalog(), on=["messy"])
def test_no_cross_joins_or_row_wise_python_udfs(run):
    for plan in (*run.stored_steps, run.plan):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )


@parametrize_plans(
    "run_all_jobs", "stored_report_job", "outage_backfill_job", on=["messy"]
)
def test_end_to_end_jobs_scan_each_raw_feed_once(run):
    scans = re.findall(
        r"FileScan parquet \[\S*measurement_date#", "".join(run.stored_steps)
    )
    assert len(scans) == 2 and "measurement_date" not in run.plan


@parametrize_plans(
    *sorted(catalog().keys() - {*sql.names(), *STATUS_DEPENDENT_JOBS}), on=["empty"]
)
def test_empty_feeds_produce_empty_output(run):
    assert run.rows.num_rows == 0


@pytest.mark.parametrize("name", STATUS_DEPENDENT_JOBS)
def test_random_forest_training_raises_on_empty_log(spark, data, name):
    with pytest.raises(InputError, match="no readable status"):
        catalog()[name](spark, data["empty"])


@parametrize_plans(
    "forecast_backtest",
    "fault_episodes",
    "hourly_station_means",
    "late_arrivals",
    on=["sf0.01"],
)
def test_each_feed_is_scanned_once(run):
    scans = re.findall(
        r"FileScan parquet \[\S*measurement_date#(\d+)", get_final_plan(run)
    )
    assert scans and len(scans) == len(set(scans))


@parametrize_plans(
    "late_arrivals", "reporting_gaps", "training_statuses", on=["sf0.01"]
)
def test_unused_columns_are_pruned(run):
    assert "remark" not in run.plan and "so2" not in run.plan


@parametrize_plans("approx_faulty_station_hours", on=["sf0.01"])
def test_status_filter_is_pushed_down_to_scan(run):
    assert "Not(EqualTo(instrument_status,0))" in run.plan


@parametrize_plans("worst_station_days", on=["sf0.01"])
def test_top_n_limit_is_applied_before_shuffle(run):
    assert re.search(r"WindowGroupLimit .* Partial", run.plan)
