"""The command line, from files to files."""

import csv
import inspect
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from routeworks import cli, read_sheet
from routeworks.plans import intake
from tests.plant import make_production_operation
from tests.results import collect_in_sheet_order, collect_sorted

STREAM_SOURCE_TABLES = {
    "request_folder": "change_requests",
    "log_folder": "run_log",
    "change_folder": "tool_plan_matrix",
    "header_folder": "routing_header",
    "operation_folder": "routing_operation",
}


def write_sheet(folder, *lines):
    folder.mkdir()
    with (folder / "requests.csv").open("w", newline="") as file:
        csv.writer(file).writerows(lines)
    return str(folder)


def test_a_check_keeps_other_columns_and_can_run_on_its_own_output(
    plant, tmp_path, capsys
):
    plant.routing("2", "M1 - 700", make_production_operation(), werks="3615")
    plant.bom("1", werks="3615")
    header = ["Material", "Resource", "group counter", "Owner"]
    sheet = write_sheet(
        tmp_path / "in", header, ["700.0", "M1", "9", "a, b"], ["999", "M1", "9", "c"]
    )
    output = str(tmp_path / "out")
    command = [
        "preflight-requests",
        "--data",
        plant.folder,
        "--plant",
        "3615",
        "--format",
        "csv",
        "-o",
        output,
    ]

    assert cli.main([*command, "-i", sheet]) == 0
    assert "skip 1: Routing already exists: 1" in capsys.readouterr().out
    written = read_sheet(plant.spark, output)
    assert collect_in_sheet_order(
        written, "material", "Owner", "skip", "group_counter", "alt_bom_count"
    ) == [
        ("700.0", "a, b", "1", "2", "1"),
        ("999", "c", "2", None, "0"),
    ]
    first = (written.columns, collect_sorted(written))

    assert cli.main([*command, "-i", output]) == 0
    rewritten = read_sheet(plant.spark, output)
    assert (rewritten.columns, collect_sorted(rewritten)) == first


def test_failures_exit_with_a_message(plant, tmp_path, capsys):
    sheet = write_sheet(tmp_path / "in", ["Material"], ["700"])
    options = ["-i", sheet, "-o", str(tmp_path / "out"), "--data"]
    assert cli.main(["check-operation-values", *options, plant.folder]) == 1
    assert "missing required columns: capacity, resource" in capsys.readouterr().err
    assert cli.main(["check-alt-bom-count", *options, str(tmp_path / "nowhere")]) == 1
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("job", "missing"),
    [
        ("check-operation-values", "capacity, material, resource"),
        ("check-routing-condition", "material, resource"),
        ("check-summary", "capacity, group_counter, material, resource, routing_group"),
        ("plan-changes", "action, dept, material, resource"),
    ],
)
def test_all_missing_columns_are_named_at_once(plant, tmp_path, capsys, job, missing):
    sheet = write_sheet(tmp_path / "in", ["Tool"], ["T1"])
    assert (
        cli.main(
            [job, "-i", sheet, "-o", str(tmp_path / "out"), "--data", plant.folder]
        )
        == 1
    )
    assert f"missing required columns: {missing}\n" in capsys.readouterr().err


def test_a_first_run_needs_no_log_and_continues_from_its_own(plant, tmp_path, capsys):
    plant.routing("1", "M1", make_production_operation())
    sheet = write_sheet(
        tmp_path / "in",
        ["Action", "Dept", "Material", "Resource"],
        ["Delete", "AS", "700", "M1"],
    )
    output = str(tmp_path / "out")
    command = [
        "run-change-requests",
        "--data",
        plant.folder,
        "--format",
        "csv",
        "-o",
        output,
    ]
    assert cli.main([*command, "-i", sheet]) == 0
    assert capsys.readouterr().out.startswith("Pending: 1\nSkipped: 1\n")
    assert cli.main([*command, "-i", output, "--log", f"{output}/run_log"]) == 0
    assert capsys.readouterr().out.startswith("Finished: 2\n")
    assert collect_in_sheet_order(
        read_sheet(plant.spark, output), "result_routing", "attempts"
    ) == [("Done: G/1 inactive", "2")]


def test_a_row_appended_between_two_runs_is_handed_over_once_and_so_are_the_others(
    plant, tmp_path, capsys
):
    plant.routing("1", "M1", make_production_operation())
    header = ["row_id", "Action", "Dept", "Material", "Resource", "Capacity"]
    first = [3, "Add", "PLT", "700", "M3", 9]
    appended = ["Add", "PLT", "700", "M4", 9]
    command = [
        "run-change-requests",
        "--data",
        plant.folder,
        "-o",
        str(tmp_path / "out"),
        "-i",
    ]

    assert cli.main([*command, write_sheet(tmp_path / "first", header, first)]) == 0
    assert (
        cli.main(
            [
                *command,
                write_sheet(tmp_path / "second", header, first, [None, *appended]),
            ]
        )
        == 0
    )
    inserts = plant.spark.read.parquet(
        str(tmp_path / "out" / "changes" / "run=*" / "2_routing_inserts")
    )
    assert collect_sorted(inserts, "row_id", "group_counter", "description") == [
        (3, "2", "M3 - 700"),
        (4, "3", "M4 - 700"),
    ]
    written = read_sheet(plant.spark, str(tmp_path / "out"))
    assert collect_in_sheet_order(written, "result_routing") == [
        "Done: G/2 copied from G/1",
        "Done: G/3 copied from G/1",
    ]

    assert (
        cli.main(
            [
                *command,
                write_sheet(tmp_path / "repeated", header, first, [3, *appended]),
            ]
        )
        == 1
    )
    assert "row_id 3 more than once" in capsys.readouterr().err
    assert (
        cli.main([*command, write_sheet(tmp_path / "moved", header, [3, *appended])])
        == 1
    )
    assert (
        "Row 3 was run for 700 on M3, but now asks for 700 on M4"
        in capsys.readouterr().err
    )


def test_an_efficiency_sheet_overrides_the_stored_factors(plant, tmp_path, capsys):
    plant.center("M1", factor_row=1, efficiency="0.9", utilization="0.9")
    plant.detail("M1", "T1")
    plant.request()
    sheet = f"{plant.folder}/change_requests.parquet"
    output = str(tmp_path / "out")
    command = [
        "add-tool-plans",
        "--data",
        plant.folder,
        "-i",
        sheet,
        "-o",
        output,
        "--factors",
    ]
    header = ["Work Center", "Owner", "Efficiency", "Utilization"]
    assert (
        cli.main(
            [
                *command,
                write_sheet(
                    tmp_path / "new", header, ["M1", "", 1, 0.7], [" M1", "", 1, 0.5]
                ),
            ]
        )
        == 0
    )
    assert collect_sorted(
        plant.spark.read.parquet(f"{output}/upload"), "ideal_cycle_time"
    ) == [(500,)]
    assert collect_sorted(
        plant.spark.read.parquet(f"{output}/calculation_audit"), "final_utilization"
    ) == [(0.5,)]
    assert (
        cli.main([*command, write_sheet(tmp_path / "short", header[:3], ["M1", "", 1])])
        == 1
    )
    assert (
        "efficiency sheet is missing required columns: utilization"
        in capsys.readouterr().err
    )


def test_selection_options():
    options = [
        "--rows",
        "5-7,10",
        "--only",
        "assign components",
        "--phase",
        "version",
        "--dry-run",
    ]
    parsed = cli.build_parser().parse_args(
        ["run-change-requests", "-i", "a", "-o", "b", "--data", "c", *options]
    )
    assert parsed.rows == ((5, 7), (10, 10))
    assert (parsed.only, parsed.phase, parsed.dry_run) == (
        "Assign Components",
        ["version"],
        True,
    )


def test_every_job_writes_its_tables_as_csv(spark, data_root, tmp_path):
    data = data_root / "sf0.001"
    options = {
        "sheet": ["--input", data / "change_requests.parquet"],
        "earlier_sheet": ["--earlier", data / "change_requests.parquet"],
        "master": ["--data", data],
        "feeds": ["--input", data],
        "run_log": ["--log", data / "run_log.parquet"],
    }
    for name, table in STREAM_SOURCE_TABLES.items():
        (tmp_path / name).mkdir()
        shutil.copy(data / f"{table}.parquet", tmp_path / name)
        options[name] = [f"--{name.replace('_', '-')}", tmp_path / name]

    def succeeds(job):
        output = tmp_path / job.__name__
        given = [
            option
            for name in inspect.signature(job).parameters
            for option in options.get(name, [])
        ]
        command = [
            job.__name__.replace("_", "-"),
            "--output",
            output,
            "--format",
            "csv",
            *given,
        ]
        return cli.main(list(map(str, command))) == 0 and any(output.glob("*/*.csv"))

    reporting = [
        job
        for job in cli.JOBS
        if job not in (intake.land_from_catalog, intake.bucket_master_data)
    ]
    with ThreadPoolExecutor(5) as pool:
        outcomes = dict(zip(reporting, pool.map(succeeds, reporting), strict=True))
    assert [job.__name__ for job, succeeded in outcomes.items() if not succeeded] == []
