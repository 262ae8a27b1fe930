"""Tests for conversation repair against a brute-force search of edit sequences. All chat turns are synthetic."""

import hashlib
import heapq
import re
from itertools import groupby, pairwise
from random import Random

import pytest
import regex

from routeworks.llm import conversation_repair
from routeworks.llm.conversation_repair import audit_conversations, repair_conversations
from routeworks.llm.role_lattice import ZERO_COSTS, Lattice, EditCosts
from tests.llm.corpus import with_colliding_columns
from tests.results import assert_scalable, collect_sorted

VALID_ROLES_PATTERN = regex.compile("(s?(ua)+)?")


def turns(spark, rows):
    return spark.createDataFrame(
        list(rows), "conv_id long, turn long, role string, text string"
    ).coalesce(2)


def find_min_cost_repair(
    rows: list[tuple[str, str, str | None]],
) -> tuple[int, str, str]:
    """Return the first repair, in (cost, audit) order, that consumes all rows and has a valid role sequence."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, pos, initials, lines = heapq.heappop(queue)
        if (
            not VALID_ROLES_PATTERN.fullmatch(initials, partial=True)
            or (pos, initials[-1:]) in visited
        ):
            continue
        visited.add((pos, initials[-1:]))
        if pos == len(rows) and VALID_ROLES_PATTERN.fullmatch(initials):
            return cost, audit, "\n".join(lines)
        edits = [("I", 5, 0, role, "") for role in ("user", "assistant")]
        for role, text, fault in rows[pos : pos + 1]:
            heapq.heappush(queue, (cost + 2, audit + "D", pos + 1, initials, lines))
            if fault in (None, "truncated"):
                role_edits = [
                    ("K", 0, role or "?"),
                    ("R", 1, "user"),
                    ("R", 1, "assistant"),
                ]
                edits += [
                    (op, op_cost + 5 * bool(fault), 1, new_role, text)
                    for op, op_cost, new_role in role_edits
                ]
        for op, op_cost, consumed, role, text in edits:
            heapq.heappush(
                queue,
                (
                    cost + op_cost,
                    audit + op,
                    pos + consumed,
                    initials + role[0],
                    (*lines, f"{role}:{text}"),
                ),
            )


def brute_force_audits(rows: list[tuple]) -> list[tuple]:
    rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    audits = []
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    for conv_id, conv_rows in groupby(sorted_rows, lambda row: row[0]):
        _, turn_numbers, roles, texts = zip(*conv_rows)
        messages, faults = list(zip(roles, texts)), []
        for i, text in enumerate(texts):
            last_char = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
            truncation_fault = (
                None if last_char in (["."], ["!"], ["?"]) else "truncated"
            )
            faults.append(
                "blank"
                if not last_char
                else "duplicate" if messages[i] in messages[:i] else truncation_fault
            )
        non_null_turns = set(turn_numbers) - {None}
        num_gaps = (
            max(non_null_turns) - min(non_null_turns) + 1 - len(non_null_turns)
            if non_null_turns
            else 0
        )
        num_illegal = sum(
            prev[:1] + curr[:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(roles)
        )
        cost, audit, repaired = find_min_cost_repair(list(zip(roles, texts, faults)))
        fault_counts = map(faults.count, conversation_repair.FAULT_TYPES)
        audits.append(
            (
                conv_id,
                num_gaps,
                *fault_counts,
                num_illegal,
                cost,
                audit,
                hashlib.sha256(repaired.encode()).hexdigest(),
            )
        )
    return audits


def repair_and_audit(turns_df, **options) -> list[tuple]:
    return collect_sorted(
        audit_conversations(repair_conversations(turns_df, **options), turns_df)
    )


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be kind."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", " "),
        ("user", "So"),
    ]
    turns_df = turns(spark, [(1, 2 * turn, *row) for turn, row in enumerate(messages)])
    repair = repair_conversations(turns_df, chunk_rows=2)
    assert collect_sorted(assert_scalable(repair.findings)) == [(1, 5, 1, 1, 1, 4)]
    assert [
        row[1:]
        for row in collect_sorted(
            repair.edits, "place", "turn", "edit", "cost", "fault"
        )
    ] == [
        (0, "K", 0, None),
        (2, "K", 0, None),
        (4, "D", 2, "duplicate"),
        (6, "R", 1, None),
        (8, "D", 2, "blank"),
        (10, "D", 2, "truncated"),
    ]
    assert [row[2:] for row in collect_sorted(repair.turns)] == [
        *messages[:2],
        ("assistant", "Hello."),
    ]
    # Three role changes cost 3, whereas an insertion plus one role change costs 6.
    rerole_repair = repair_conversations(turns_df, EditCosts(delete=20))
    expected_turns = [
        ("user", "Be kind."),
        ("assistant", "Hi!"),
        messages[3],
        ("assistant", "So"),
    ]
    assert [row[2:] for row in collect_sorted(rerole_repair.turns)] == expected_turns
    insert_repair = repair_conversations(turns_df, EditCosts(rerole=4, delete=20))
    assert [row[2:] for row in collect_sorted(insert_repair.turns)][2:] == [
        ("assistant", ""),
        messages[3],
        ("assistant", "So"),
    ]


@pytest.mark.parametrize("chunk_rows", [1, 5, 256])
def test_repair_matches_brute_force_for_any_chunk_size(spark, chunk_rows):
    rng, rows = Random(chunk_rows), []
    for conv_id in range(250):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 14])):
            role = rng.choice(
                [("user", "assistant")[turn % 2]] * 4
                + ["system", "user", "assistant", "tool"]
            )
            rows.append(
                (
                    conv_id,
                    turn,
                    role,
                    rng.choice(
                        [f"Turn {turn}.", f"{turn}? ", f"Cut {turn}", "Again!", ""]
                    ),
                )
            )
    assert repair_and_audit(
        turns(spark, rows), chunk_rows=chunk_rows
    ) == brute_force_audits(rows)


def test_fix_up_stops_early_when_cost_vectors_converge():
    lattice = Lattice(EditCosts())
    symbols = "ua" * 100
    end_costs = (0.0, 10.0, 5.0, 0.0)
    assert lattice.sweep(symbols, end_costs)[0] == lattice.sweep(symbols, ZERO_COSTS)[0]
    assert lattice.fix_up(symbols, end_costs, ZERO_COSTS, "as before") == "as before"
    assert lattice.fix_up("---", end_costs, ZERO_COSTS, "as before") == end_costs


@pytest.mark.usefixtures("as_on_a_cluster")
def test_long_non_converging_conversations_need_one_look_ahead(spark, monkeypatch):
    calls = []
    original_look_ahead = conversation_repair._look_ahead
    monkeypatch.setattr(
        conversation_repair,
        "_look_ahead",
        lambda *args: calls.append(1) or original_look_ahead(*args),
    )
    rows = [(1, turn, "user", f"Turn {turn}.") for turn in range(1101)]
    rows += [
        (2, 0, "user", "Hi."),
        *[(2, 1, "user", "Again.")] * 1200,
        (2, 2, "assistant", "Bye."),
    ]
    assert repair_and_audit(turns(spark, rows), chunk_rows=4) == brute_force_audits(
        rows
    )
    assert len(calls) == 1


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, None),
        (None, 1, "user", "No id?"),
        (None, 2, None, "No role."),
        (1, None, "user", "B."),
        (1, None, "user", "A."),
        (2, -(2**40), "User", "日本語。"),
        (2, 7, "usher", "long " * 200_000 + "!\t\x0b\x0c\r\n"),
        (2, 7, "agent", "Tied.\xa0"),
        (2, 8, "agent", "Done."),
        *[(3, 0, "system", "Alone.")] * 2,
    ]
    turns_df = with_colliding_columns(
        turns(spark, rows), "chunk", "line", "content", "cost", "origin"
    )
    assert repair_and_audit(turns_df, chunk_rows=3) == brute_force_audits(rows)


def test_audit_handles_missing_conversation_and_empty_table(spark):
    repair = repair_conversations(turns(spark, []))
    expected_df = turns(spark, [(4, 0, "user", "Lost.")] * 2)
    assert collect_sorted(audit_conversations(repair, expected_df)) == [
        (4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    ]
    assert audit_conversations(repair, turns(spark, [])).isEmpty()
