"""Tests that streaming results match batch results regardless of input file splits or restarts."""

from datetime import timedelta

import pytest

from routeworks.queries import sql, streams
from routeworks.streaming import intake, run_monitor, tool_plans
from routeworks.streaming.arrivals import read_file_stream
from tests.plant import START, make_production_operation, write_rows
from tests.results import collect_in_sheet_order, collect_sorted

# Maps each stream name to its entry point and source tables.
STREAMS = {
    "stream_request_intake": (intake.check_arriving_requests, ["change_requests"]),
    "stream_tool_plan_changes": (
        tool_plans.track_current_details,
        ["tool_plan_matrix"],
    ),
    "stream_hourly_outcomes": (run_monitor.track_hourly_outcomes, ["run_log"]),
    "stream_request_turnaround": (
        run_monitor.track_turnaround,
        ["change_requests", "run_log"],
    ),
}


def test_intake_checks_valid_requests_and_returns_null_findings_for_invalid_ones(plant):
    plant.routing("2", "M1", make_production_operation())
    plant.bom("1")
    for overrides in ({}, {"resource": "M2"}, {"material": "999"}, {"dept": "QA"}):
        plant.request(**overrides)
    assert collect_in_sheet_order(
        plant.ask(streams.stream_request_intake),
        "error",
        "skip",
        "group_counter",
        "alt_bom_count",
    ) == [
        (None, 1, "2", 1),
        (None, 0, "", 1),
        (None, 2, "", 0),
        ("Dept 'QA' unknown (use MD, AS, PLT, STP)", None, None, None),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_small_batch_prunes_master_data_scan(spark):
    bucketed_master = intake.store_by_material(
        spark.range(400_000).selectExpr("string(id) AS material")
    )
    (pruned_df,) = intake.read_matching_buckets(
        spark.sql("SELECT '4711' AS material"), bucketed_master
    )
    assert ("4711",) in pruned_df.collect()
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000


def test_keeps_latest_cdc_record_and_ignores_deletes(plant):
    day = timedelta(days=1)
    plant.detail("M1", "T1", ideal_cycle_time=2.0, hvr_change_time=START + day)
    plant.detail("M1", "T1", ideal_cycle_time=1.0)
    plant.detail(
        "M1",
        "T1",
        ideal_cycle_time=3.0,
        hvr_change_time=START + 2 * day,
        hvr_is_deleted=1,
    )
    plant.detail("M1", None, ideal_cycle_time=4.0, hvr_change_time=None)
    plant.detail("M1", None, ideal_cycle_time=5.0, hvr_change_time=None)
    assert collect_sorted(
        plant.ask(streams.stream_tool_plan_changes),
        "tool_plan",
        "detail_id",
        "ideal_cycle_time",
    ) == [
        (None, "d0004", 5),
        ("T1", "d0000", 2),
    ]


def test_hourly_window_is_start_inclusive_and_deduplicates_log_entries(plant):
    for seconds, status in [
        (0, "done"),
        (1, "Skipped"),
        (2, " "),
        (3, "Failed"),
        (3599, "redo"),
        (3600, "Done"),
    ]:
        plant.log(
            1, "CreateRouting", status, logged_at=START + timedelta(seconds=seconds)
        )
    plant.rows["run_log"] *= 2
    hourly_df = plant.ask(streams.stream_hourly_outcomes).selectExpr(
        "hour(hour_start)", "* EXCEPT (hour_start, step)"
    )
    assert collect_sorted(hourly_df) == [(0, 1, 1, 2, 0.5), (1, 1, 0, 0, 0)]


def test_counts_attempts_within_one_day_after_submission(plant):
    for row_id, seconds in [
        (1, -1),
        (1, 90.9),
        (1, 86_400),
        (1, 86_401),
        (2, 0),
        (3, 86_401),
        (9, 5),
    ]:
        plant.log(
            row_id, "CreateRouting", None, logged_at=START + timedelta(seconds=seconds)
        )
    plant.rows["run_log"] *= 2
    for _ in range(4):
        plant.request()
    assert collect_in_sheet_order(
        plant.ask(streams.stream_request_turnaround),
        "wait_seconds",
        "attempts",
        "overdue",
    ) == [
        (90, 2, False),
        (0, 1, False),
        (None, 0, True),
        (None, 0, True),
    ]


def write_batch_and_track(plant, base_dir, batch_name, **options):
    """Write the plant's requests and log entries to one new file each, then run the turnaround stream."""
    input_streams = []
    for table in ("change_requests", "run_log"):
        write_rows(table, plant.rows[table], base_dir / table / f"{batch_name}.parquet")
        input_streams.append(
            read_file_stream(plant.spark, str(base_dir / table), table)
        )
    return run_monitor.track_turnaround(
        *input_streams, str(base_dir / "out"), **options
    )


def test_skewed_request_log_entries_are_spread_across_state_partitions(plant, tmp_path):
    for attempt in range(3000):
        plant.log(
            1,
            "CreateRouting",
            "Failed",
            logged_at=START + timedelta(seconds=30 * attempt + 7),
        )
    assert write_batch_and_track(plant, tmp_path, "lines first", lanes=64).isEmpty()
    plant.request()
    result_df = write_batch_and_track(plant, tmp_path, "all again")
    assert collect_sorted(result_df, "row_id", "wait_seconds", "attempts") == [
        (1, 7, 2880)
    ]
    state_reader = plant.spark.read.format("statestore").option("joinSide", "right")
    log_state_df = state_reader.load(str(tmp_path / "out" / "progress" / "turnaround"))
    partition_counts = [
        count for _, count in log_state_df.groupBy("partition_id").count().collect()
    ]
    assert sum(partition_counts) == 3000 and max(partition_counts) < 1500


def test_restart_with_different_salt_count_keeps_all_entries_and_uses_latest_submission(
    plant, tmp_path
):
    plant.request()
    plant.request()
    write_batch_and_track(plant, tmp_path, "requests", lanes=2)
    for hours in range(1, 21):
        for row_id in (1, 2):
            plant.log(
                row_id,
                "CreateRouting",
                "Failed",
                logged_at=START + timedelta(hours=hours),
            )
    plant.rows["change_requests"][1]["submitted_at"] = START + timedelta(hours=10.5)
    result_df = write_batch_and_track(plant, tmp_path, "lines", lanes=16)
    assert collect_sorted(result_df, "row_id", "wait_seconds", "attempts") == [
        (1, 3600, 20),
        (2, 1800, 10),
    ]
