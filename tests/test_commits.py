"""Tests that reports and partitioned tables commit atomically, regardless of where a job fails."""

from contextlib import suppress
from itertools import count

import pytest

from routeworks import read_sheet
from routeworks.sources import files
from routeworks.sources.sinks import get_report_paths, write_report
from tests.results import collect_sorted

TABLES = ("sheet", "upload", "audit")


def report(spark, version: int) -> dict:
    return dict.fromkeys(
        TABLES, spark.range(version, version + 1, numPartitions=1).toDF("row_id")
    )


def read_report_versions(spark, paths) -> list[int]:
    return [
        row.row_id
        for row in spark.read.schema("row_id long").parquet(*map(str, paths)).collect()
    ]


def inject_move_failure(patch, fail_after: int) -> None:
    call_counter, original_move = count(), files.move

    def move_or_raise(*args):
        if next(call_counter) == fail_after:
            raise InterruptedError
        original_move(*args)

    patch.setattr(files, "move", move_or_raise)


@pytest.mark.parametrize("moves_done", range(2 * len(TABLES) + 2))
def test_interrupted_commit_never_mixes_table_versions(
    spark, tmp_path, monkeypatch, moves_done
):
    folder = str(tmp_path)
    write_report(report(spark, 1), folder)
    with monkeypatch.context() as patch, suppress(InterruptedError):
        inject_move_failure(patch, moves_done)
        write_report(report(spark, 2), folder)

    assert (
        len(
            set(
                read_report_versions(
                    spark,
                    [tmp_path / name for name in TABLES if (tmp_path / name).exists()],
                )
            )
        )
        <= 1
    )
    committed_version = 2 if moves_done else 1
    assert read_report_versions(spark, get_report_paths(spark, folder).values()) == [
        committed_version
    ] * len(TABLES)
    assert collect_sorted(read_sheet(spark, folder, verify_ids=False)) == [
        (committed_version,)
    ]

    write_report({"other": spark.range(1)}, folder)
    assert read_report_versions(spark, [tmp_path / name for name in TABLES]) == [
        committed_version
    ] * len(TABLES)


def test_failed_write_preserves_previous_report_and_replaced_files_are_archived(
    spark, tmp_path
):
    (tmp_path / "upload").mkdir()
    (tmp_path / "upload" / "mine.txt").write_text("kept")
    write_report(report(spark, 1), str(tmp_path))
    with pytest.raises(Exception, match="stopped midway"):
        failing_df = spark.range(1).selectExpr(
            "bigint(raise_error('stopped midway')) AS row_id"
        )
        write_report(report(spark, 2) | {"audit": failing_df}, str(tmp_path))
    assert read_report_versions(spark, [tmp_path / name for name in TABLES]) == [
        1,
        1,
        1,
    ]
    assert [
        path.read_text()
        for path in tmp_path.glob("_reports/*/replaced/upload/mine.txt")
    ] == ["kept"]


def test_commit_log_rejects_duplicate_version(spark, tmp_path):
    commit_log = files.CommitLog(spark, str(tmp_path))
    assert commit_log.latest() == (-1, {})
    commit_log.write(0, {"by": "first ü"})
    with pytest.raises(OSError):
        commit_log.write(0, {"by": "second"})
    assert commit_log.latest() == (0, {"by": "first ü"})
