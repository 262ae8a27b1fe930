"""Tests for run rollback, using hand-written logs and a randomized round trip."""

from random import Random

from routeworks import cli
from routeworks.operators.changes.rollback import (
    plan_rollback,
    build_rollback_change_sets,
)
from routeworks.sources.scratch import materialize
from tests.plant import PlantBuilder
from tests.results import collect_sorted

CREATE = "CreateRouting"
INACTIVATE = "InactivateRouting"
ADD_VERSION = "CreateProductionVersion"
DELETE_VERSION = "DeleteProductionVersion"


def log_completed_steps(plant, *entries):
    """Log each (step, counter, message) tuple as a Done entry for a separate request."""
    for row_id, (step, counter, message) in enumerate(entries, start=1):
        plant.log(
            row_id,
            step,
            "Done",
            routing_group="G",
            group_counter=counter,
            message=message,
        )


def test_cli_rolls_back_entries_from_first_log_id(plant, tmp_path, capsys):
    plant.routing("1", "older run")
    plant.routing("2", "created")
    plant.routing("3", "inactivated", delkz="X")
    plant.version("0001", "2", "1")
    plant.version("0003", "2", "2")
    log_completed_steps(
        plant,
        (CREATE, "1", None),
        (INACTIVATE, "3", None),
        (CREATE, "2", None),
        (DELETE_VERSION, "3", "deleted 0001 (B1), 0002 (B2, locked)"),
        (ADD_VERSION, "2", "0001 (B1), 0003 (B2)"),
    )
    plant.log(6, CREATE, "Failed", routing_group="G", group_counter="1")
    plant.rows["run_log"] *= 2
    input_args = [
        "--data",
        plant.folder,
        "--log",
        f"{plant.folder}/run_log.parquet",
        "--first-log-id",
        "2",
    ]
    assert cli.main(["roll-back-run", *input_args, "-o", str(tmp_path / "out")]) == 0
    assert "RestoreProductionVersion: 2" in capsys.readouterr().out

    def read_output(name):
        return collect_sorted(
            plant.spark.read.parquet(str(tmp_path / "out" / name)).drop("material")
        )

    assert read_output("1_version_deletes") == [
        (5, "G/2", "0001", 1),
        (5, "G/2", "0003", 2),
    ]
    assert read_output("2_routing_updates") == [
        (2, "G/3", "", "4"),
        (3, "G/2", "X", "1"),
    ]
    assert read_output("3_version_restores") == [
        (4, "G/3", "0001", 1, False),
        (4, "G/3", "0002", 2, True),
    ]
    assert read_output("skipped") == []


def test_rollback_skips_ambiguous_stale_and_conflicting_steps(plant):
    for counter in "1235":
        plant.routing(counter, "active")
    plant.routing("4", "flagged", delkz="X")
    plant.version("0009", "1", "A1")
    cases = [
        (CREATE, "1", None, "other versions use the routing"),
        (INACTIVATE, "2", None, "the replica does not show the step"),
        (CREATE, "4", None, "already undone by line 4"),
        (INACTIVATE, "4", None, "settled with line 3"),
        (CREATE, "8", None, "routing not in the replica"),
        (CREATE, None, None, "the log names no routing"),
        ("AllocateComponents", "3", "B1 0020: 2", "the log names no changed rows"),
        (ADD_VERSION, "3", "saved", "the log names no changed rows"),
        (ADD_VERSION, "3", "0005 (B1)", "the replica does not show the step"),
        (DELETE_VERSION, "4", "deleted 0006 (B1)", "routing will not be active"),
        (DELETE_VERSION, "3", "deleted 0009 (B1)", "version number in use"),
        (DELETE_VERSION, "1", "deleted 0006 (B1)", "RestoreProductionVersion"),
        (DELETE_VERSION, "3", "deleted 0006 (B1)", "version number in use"),
        (CREATE, "5", None, INACTIVATE),
        (DELETE_VERSION, "5", "deleted 0007 (B1)", "routing will not be active"),
    ]
    log_completed_steps(plant, *(case[:3] for case in cases))
    plan_df = plan_rollback(plant.run_log, plant.master)
    assert collect_sorted(
        plan_df.selectExpr("log_id", "concat_ws('', undo, skip_reason)")
    ) == [(log_id, case[3]) for log_id, case in enumerate(cases, start=1)]


def add_routings_and_versions(plant, active_flags, versions):
    """Populate the plant from `active_flags`, keyed by (material, counter), and `versions`.

    `versions` maps (material, verid) to (counter, BOM alternative).
    """
    for (material, counter), is_active in active_flags.items():
        plant.routing(
            counter, "any", material=material, delkz=" " if is_active else "X"
        )
    for (material, verid), (counter, alternative) in versions.items():
        plant.version(verid, counter, str(alternative), material=material)
    return plant


def test_rollback_of_random_runs_restores_initial_state_and_is_idempotent(
    plant, tmp_path
):
    rng = Random(4)
    materials = [str(number) for number in range(700, 730)]
    active_flags = {
        (material, counter): True for material in materials for counter in "12"
    }
    versions = {
        (material, counter.zfill(4)): (counter, 1) for material, counter in active_flags
    }
    initial_state = set(active_flags), dict(versions)
    for row_id in range(300):
        material, counter = rng.choice(materials), rng.choice("1234")
        routing_fields = {
            "material": material,
            "routing_group": "G",
            "group_counter": counter,
        }
        active_flags[material, counter] = is_add = not active_flags.get(
            (material, counter)
        )
        plant.log(row_id, CREATE if is_add else INACTIVATE, "Done", **routing_fields)
        version_keys = [(material, f"{number:04}") for number in range(1, 5)]
        if is_add:
            version_key = next(key for key in version_keys if key not in versions)
            _, alternative = versions[version_key] = counter, rng.randint(1, 2)
        else:
            version_key = next(
                key
                for key in version_keys
                if key in versions and versions[key][0] == counter
            )
            _, alternative = versions.pop(version_key)
        message = f"{version_key[1]} (B{alternative})"
        plant.log(
            row_id,
            ADD_VERSION if is_add else DELETE_VERSION,
            "Done",
            message=message,
            **routing_fields,
        )

    add_routings_and_versions(plant, active_flags, versions)
    deletes_df, updates_df, restores_df = build_rollback_change_sets(
        materialize(plan_rollback(plant.run_log, plant.master))
    ).values()
    for row in deletes_df.collect():
        del versions[row.material, row.verid]
    active_flags |= {
        (row.material, row.routing_key[2:]): row.delkz != "X"
        for row in updates_df.collect()
    }
    for row in restores_df.collect():
        assert (row.material, row.verid) not in versions
        versions[row.material, row.verid] = row.routing_key[2:], row.alt_bom
    assert (
        {routing for routing, is_active in active_flags.items() if is_active},
        versions,
    ) == initial_state

    restored_plant = add_routings_and_versions(
        PlantBuilder(plant.spark, tmp_path / "restored"), active_flags, versions
    )
    assert (
        plan_rollback(plant.run_log, restored_plant.master)
        .filter("undo IS NOT NULL")
        .isEmpty()
    )


def test_empty_log_produces_empty_rollback_plan(plant):
    plant.routing("1", "untouched")
    assert plan_rollback(plant.run_log, plant.master).isEmpty()
