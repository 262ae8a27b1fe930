"""Streaming run metrics computed from the run log."""

from pyspark.sql import DataFrame, SparkSession

from routeworks.functions.relational import aggregate, last_per_group, union_all
from routeworks.operators.changes.history import parse_log_outcomes
from routeworks.operators.changes.steps import DONE, FAILED, SKIPPED
from routeworks.sources.files import CommitLog
from routeworks.sources.stored import KeyedTable, SummaryTable
from routeworks.streaming.arrivals import run_stream

# A request is overdue if no run has attempted it within this time.
PICKUP_SECONDS = 24 * 3600

# Default number of salt buckets used to spread one request's log lines across tasks.
NUM_SALT_BUCKETS = 8

_SUBMISSION_KEY = ["row_id", "submitted_at"]


def track_hourly_outcomes(
    lines: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Upsert attempt counts per UTC hour, step and status into `<output>/hourly_outcomes`.

    A duplicate log line can arrive arbitrarily late, so the deduplication state retains every log id seen.
    """
    key_cols = ["hour_start", "step"]
    table = KeyedTable(lines.sparkSession, f"{output}/hourly_outcomes", key_cols)
    hour_expr = (
        "timestamp_seconds(floor(unix_seconds(logged_at) / 3600) * 3600) AS hour_start"
    )
    attempts_df = (
        parse_log_outcomes(lines)
        .selectExpr("log_id", hour_expr, "step", "status")
        .dropDuplicates(["log_id"])
    )
    counts_df = aggregate(
        attempts_df,
        key_cols,
        *(
            f"count_if(status = '{status}') AS {status.lower()}"
            for status in (DONE, SKIPPED, FAILED)
        ),
    )
    outcomes_df = counts_df.selectExpr(
        "*", "failed / (done + skipped + failed) AS failure_rate"
    )
    run_stream(
        outcomes_df, table.upsert, f"{output}/progress/hourly_outcomes", interval
    )
    return table.read()


def track_turnaround(
    requests: DataFrame,
    lines: DataFrame,
    output: str,
    interval: str | None = None,
    lanes: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Track each request's time to first attempt in `<output>/turnaround` and return the result of `read_turnaround`.

    A stream-stream outer join requires a watermark and would drop late rows. Instead, attempts are matched with an
    inner join, which needs no watermark, and unioned with a zero-attempt row for every request. Each micro-batch
    reads and writes only the affected requests, however late a log line arrives.

    The state holds one small row per log line. To limit skew, the join is salted into `lanes` buckets and each
    submission is replicated to all of them, so an endlessly retried request is spread over that many tasks. The
    bucket count is pinned on the first run.
    """
    spark = requests.sparkSession
    lanes = _pin_salt_bucket_count(spark, output, lanes)
    submissions_df = requests.select(*_SUBMISSION_KEY)
    salted_submissions_df = submissions_df.distinct().selectExpr(
        "*", f"explode(sequence(0, {lanes - 1})) AS lane"
    )
    logs_df = lines.select("log_id", "row_id", "logged_at").dropDuplicates(["log_id"])
    logs_df = logs_df.selectExpr(
        "row_id", "logged_at", f"pmod(hash(log_id), {lanes}) AS lane"
    )
    in_pickup_window = (
        f"{_wait_micros_expr('logged_at')} BETWEEN 0 AND {PICKUP_SECONDS * 10**6}"
    )
    attempts_df = salted_submissions_df.join(logs_df, ["row_id", "lane"]).filter(
        in_pickup_window
    )
    increments_df = union_all(
        attempts_df.selectExpr(
            *_SUBMISSION_KEY, "logged_at AS first_logged_at", "1L AS attempts"
        ),
        submissions_df.selectExpr("*", "0L AS attempts"),
    )
    run_stream(
        increments_df,
        _get_attempts_table(spark, output).add,
        f"{output}/progress/turnaround",
        interval,
        "append",
    )
    return read_turnaround(spark, output)


def read_turnaround(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per request processed by `track_turnaround`, using the request's latest submission."""
    totals_df = _get_attempts_table(spark, output).read()
    return last_per_group(
        totals_df, ["row_id"], ["submitted_at"], "first_logged_at", "attempts"
    ).selectExpr(
        *_SUBMISSION_KEY,
        "first_logged_at",
        f"{_wait_micros_expr('first_logged_at')} DIV 1000000 AS wait_seconds",
        "attempts",
        "attempts = 0 AS overdue",
    )


def _get_attempts_table(spark: SparkSession, output: str) -> SummaryTable:
    return SummaryTable(
        spark,
        f"{output}/turnaround",
        _SUBMISSION_KEY,
        {"first_logged_at": "min", "attempts": "sum"},
    )


def _wait_micros_expr(end_col: str) -> str:
    """Return a SQL expression for the microseconds between submission and `end_col`."""
    return f"(unix_micros({end_col}) - unix_micros(submitted_at))"


def _pin_salt_bucket_count(spark: SparkSession, output: str, lanes: int) -> int:
    """Return the persisted salt bucket count, storing `lanes` on the first run.

    If the count changed after a restart, new log lines would fail to match the submissions in the join state.
    """
    if lanes < 1:
        raise ValueError("A request needs at least one lane")
    settings_log = CommitLog(spark, f"{output}/progress/turnaround_settings")
    if stored_settings := settings_log.latest()[1]:
        return stored_settings["lanes"]
    settings_log.write(0, {"lanes": lanes})
    return lanes
