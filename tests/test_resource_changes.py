"""Tests for resource changes and donor routing suggestions."""

from random import Random

import pytest

from routeworks.operators.changes.donors import Likeness
from routeworks.plans import changes as jobs
from tests.plant import make_final_operation, make_operation, make_production_operation
from tests.results import collect_in_sheet_order, collect_sorted


def test_routing_replacement_is_all_or_nothing(plant):
    plant.routing(
        "1", "M1 - T1", make_production_operation("M1"), make_final_operation()
    )
    plant.routing(
        "2",
        "M2 - T2",
        make_production_operation("M2"),
        make_final_operation(),
        statu="1",
    )
    plant.routing(
        "3",
        "M3 - T1",
        make_production_operation("M3"),
        make_final_operation(),
        delkz="X",
    )
    plant.bom("1", [("1", "Carton", "")])
    plant.bom("2")
    plant.version("0001", "2", "1")
    plant.version("0002", "1", "1")
    requested_changes = [
        ("M5", "T1"),
        ("M5", "T1"),
        ("M1", "T1"),
        ("M3", "T1"),
        ("M5", ""),
        ("M5", "T9"),
        ("M5", "T2"),
        ("", "T1"),
    ]
    for resource, tool in requested_changes:
        plant.request(
            action=" change RESOURCE", resource=resource, tool=tool, alt_bom="ALL BOM"
        )
    plant.request(
        action="Change Resource", resource="M6", routing_group="G", group_counter="02"
    )
    plant.request(resource="M9")

    report = jobs.change_resources(plant.sheet, plant.master)
    assert collect_sorted(report["outcomes"].filter("outcome = 'Replace'")) == [
        (2, "Replace", "G/1", "M1", None, "G/1", "M5 - 700", "B1, B2", 1)
    ]
    assert collect_sorted(report["left_out"], "row_id", "outcome", "reason") == [
        (1, "Duplicate", "a later request replaces G/1"),
        (3, "Unchanged", "G/1 already runs on M1"),
        (4, "Blocked", "routing inactive G/3, untick the deletion flag"),
        (5, "Ambiguous", "2 routings match, fill group / group counter"),
        (6, "Not found", "no active routing with this key or tool"),
        (7, "Conflict", "other requests want another successor for G/2"),
        (8, "Invalid", "Material or Resource missing"),
        (9, "Conflict", "other requests want another successor for G/2"),
    ]
    pairs_df = report["request_pairs"]
    assert collect_sorted(
        pairs_df,
        "row_id",
        "source_row_id",
        "action",
        "resource",
        "routing_group",
        "group_counter",
    ) == [
        (3, 2, "Add", "M5", None, None),
        (4, 2, "Delete", "M1", "G", "1"),
    ]
    assert collect_in_sheet_order(
        jobs.ChangePlan(pairs_df, plant.master).routings, "creates", "inactivates"
    ) == [(True, False), (False, True)]

    assert [
        (name, set(collect_in_sheet_order(df, "row_id")))
        for name, df in sorted(report.items())
        if name[0].isdigit()
    ] == [
        ("1_routing_inserts", {3}),
        ("2_setup_updates", set()),
        ("3_operation_updates", {3}),
        ("4_component_allocations", {3}),
        ("5_routing_updates", {4}),
        ("6_version_deletes", {4}),
        ("7_version_inserts", {3}),
    ]
    assert collect_sorted(report["5_routing_updates"]) == [
        (4, "700", "G", "1", "X", "1")
    ]
    assert collect_sorted(report["6_version_deletes"], "verid") == [("0002",)]
    assert collect_sorted(report["7_version_inserts"], "verid", "version_text") == [
        ("0002", "M5 - 700 B1"),
        ("0003", "M5 - 700 B2"),
    ]
    assert not any(
        name[0].isdigit()
        for name in jobs.change_resources(plant.sheet, plant.master, dry_run=True)
    )


def test_donors_are_ranked_by_similarity_then_fit_then_recency(plant):
    tool_kwargs = {"tools": [{"matnr": " 00t1", "loekz": ""}]}
    plant.routing(
        "1",
        "tool only",
        make_production_operation("M2", **tool_kwargs),
        make_final_operation(),
        group="A",
        material="801",
    )
    plant.routing(
        "1",
        "tool and machine, no final step",
        make_production_operation("M1", **tool_kwargs),
        group="B",
        material="802",
    )
    plant.routing(
        "1",
        "machine only",
        make_production_operation("M1"),
        make_final_operation(),
        group="C",
        material="803",
    )
    plant.routing(
        "2",
        "newer",
        make_production_operation("M1", tools=[{"matnr": "T1", "loekz": "X"}]),
        make_final_operation(),
        group="D",
        material="804",
    )
    plant.routing(
        "3",
        "newest, but no final step",
        make_production_operation("M1"),
        group="E",
        material="805",
    )
    plant.routing(
        "1",
        "TRIAL",
        make_production_operation("M1", **tool_kwargs),
        make_final_operation(),
        group="F",
        material="806",
    )
    plant.routing(
        "1",
        "flagged",
        make_production_operation("M9", **tool_kwargs),
        make_final_operation(),
        delkz="X",
    )
    plant.request(tool="T1")
    plant.request(resource="M7")
    plant.request(material="801", tool="T1")
    plant.request(copy_from_group="G", copy_from_gc="9")
    report = jobs.suggest_donor_routings(plant.sheet, plant.master)
    assert collect_sorted(report["suggestions"]) == [
        (1, 1, "802", "B/1", 6, False),
        (1, 2, "801", "A/1", 4, True),
        (1, 3, "804", "D/2", 2, True),
        (2, 0, None, None, None, None),
    ]
    assert collect_sorted(report["summary"]) == [
        ("requests with a donor", 1),
        ("requests without a donor", 1),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "likeness", [Likeness(1, 1, 1, least=2), Likeness(2, 0, 3, least=0)]
)
def test_top_k_index_lookup_matches_brute_force_scoring(plant, likeness):
    rng = Random(8)

    def generate_features() -> tuple[str, str, str]:
        return (
            f"T{rng.randrange(25)}",
            f"M{max(rng.randrange(-9, 20), 0)}",
            f"YMHI-{rng.randrange(4)}",
        )

    donors = [
        (str(800 + i), rng.randrange(1, 4), rng.random() < 0.7, generate_features())
        for i in range(150)
    ]
    for material, counter, fits, (tool, machine, sorter) in donors:
        operations = [
            make_production_operation(machine, tools=[{"matnr": tool}] * 2),
            make_operation("0030", sorter),
            *[make_final_operation()] * fits,
        ]
        plant.routing(
            str(counter), "any", *operations, group=material, material=material
        )
    expected = []
    for row_id in range(1, 80):
        request_features = generate_features()
        request_fields = dict(zip(("tool", "resource", "sorting"), request_features))
        plant.request(
            dept="MD", tool_cavity="1", sorting_capacity="1", **request_fields
        )
        ranking = sorted(
            (
                -sum(
                    weight
                    for weight, requested, actual in zip(
                        likeness.weights, request_features, donor_features
                    )
                    if requested == actual
                ),
                -fits,
                -counter,
                donor_material,
            )
            for donor_material, counter, fits, donor_features in donors
        )
        top_donors = [
            (donor_material, -neg_score)
            for neg_score, _, _, donor_material in ranking[:5]
            if -neg_score >= likeness.least
        ]
        expected += [
            (row_id, rank, *donor) for rank, donor in enumerate(top_donors, start=1)
        ] or [(row_id, 0, None, None)]
    suggestions_df = jobs.suggest_donor_routings(
        plant.sheet, plant.master, likeness, most=5
    )["suggestions"]
    assert (
        collect_sorted(suggestions_df, "row_id", "rank", "source_material", "score")
        == expected
    )
