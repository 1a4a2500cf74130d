"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql.functions import lit

from tablewarden.llm import turn_edits as edits
from tablewarden.llm.conversations import repair_conversations, summarize_repairs
from tests.support import assert_same_rows, explain_plan, collect_rows

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"u": "user", "a": "assistant"}


def brute_force_repair(turns):
    """Search full edit sequences for the optimal repair of ``(role, text, fault)`` turns.

    Returns the repair's cost, audit string and transcript.
    """
    queue, visited = [(0, "", "", 0, ())], set()
    while True:
        cost, audit, role_codes, position, lines = heapq.heappop(queue)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (state := (position, role_codes[-1:], audit[-1:] == "I")) in visited
        ):
            continue
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, "\n".join(lines)
        visited.add(state)
        transitions = [
            (2, "I", role_code, 0, (f"{role}:",)) for role_code, role in ROLES.items()
        ]
        for role, text, fault in turns[position : position + 1]:
            transitions.append((3, "D", "", 1, ()))
            if fault in (None, "truncated"):
                transitions.append(
                    (bool(fault), "K", role[:1] or "?", 1, (f"{role}:{text}",))
                )
                transitions += [
                    (2 + bool(fault), "R", role_code, 1, (f"{new_role}:{text}",))
                    for role_code, new_role in ROLES.items()
                ]
        for edit_cost, edit, role_code, step, new_lines in transitions:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    role_codes + role_code,
                    position + step,
                    lines + new_lines,
                ),
            )


def reference_report(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        messages, turn_numbers = [turn[2:] for turn in sorted(turns)], {
            turn[1] for turn in turns
        } - {None}
        faults = [
            (
                "blank"
                if not re.search(r"[^\x20\x09-\x0D]", text)
                else (
                    "duplicate"
                    if (role, text) in messages[:i]
                    else (
                        None
                        if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text)
                        else "truncated"
                    )
                )
            )
            for i, (role, text) in enumerate(messages)
        ]
        cost, audit, transcript = brute_force_repair(
            [(*message, fault) for message, fault in zip(messages, faults)]
        )
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid_transitions = sum(
            role[:1] + next_role[:1] not in ("su", "ua", "au")
            for (role, _), (next_role, _) in pairwise(messages)
        )
        digest = hashlib.sha256(transcript.encode()).hexdigest()
        yield conv_id, n_gaps, *map(
            faults.count, edits.FAULTS
        ), n_invalid_transitions, cost, audit, digest


def make_edge_case_turns():
    rng = Random(1)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "agent",
        "tool",
        "User",
        "",
        None,
    ]
    texts = [None, "", " \t\n", "\xa0", "Yes.", "No! \n", "Why?", "and then"]
    rows = [
        (conv_id, rng.choice([None, *range(-2, 2 * n_turns)]), rng.choice(roles), text)
        for conv_id, n_turns in [
            (None, 40),
            (-1, 300),
            *((i, rng.randint(1, 9)) for i in range(300)),
        ]
        for turn in range(n_turns)
        for text in [rng.choice([rng.choice(texts), f"Turn {turn}."])]
    ]
    return [
        *rows,
        *rows[::17],
        *[(900, 0, "user", "Hi.")] * 100,
        (901, None, "user", "é" * 500_000),
    ]


def test_short_conversation_repairs_minimize_cost_and_break_ties_by_audit():
    turn_types = [*product("sua", (None, "truncated")), ("t", None), ("u", "blank")]
    for turns in (
        turns
        for n_turns in range(1, 5)
        for turns in product(turn_types, repeat=n_turns)
    ):
        steps = [*(edits.turn_step(*turn) for turn in turns), edits.FINAL_STEP]
        path = list(edits.find_min_cost_path(steps, edits.START, edits.START))
        actual = sum(transition.cost for transition in path), "".join(
            transition.audit for transition in path
        )
        assert (
            actual
            == brute_force_repair([(role, "", fault) for role, fault in turns])[:2]
        )


def test_repair_matches_hand_computed_example(table):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Hello!"),
        ("user", "And"),
    ]
    rows = [(1, turn, *message) for turn, message in zip((0, 1, 1, 2, 5), messages)]
    [repaired] = repair_conversations(table(rows, SCHEMA)).collect()
    # KKDRKI has the same cost but loses the lexicographic tie-break.
    assert repaired[3:10] == (2, 0, 1, 1, 3, 8, "KKDIKR")
    assert repaired.turns == [
        *messages[:2],
        ("assistant", ""),
        ("user", "Hello!"),
        ("assistant", "And"),
    ]


@pytest.mark.parametrize("part_bytes", [1 << 22, 400], ids=["whole", "in parts"])
def test_repairs_match_brute_force_on_edge_cases(crowded, part_bytes):
    rows = make_edge_case_turns()
    turns = crowded(rows, SCHEMA).withColumns(
        dict.fromkeys(("part", "end", "copy", "cut", "audit"), lit("extra"))
    )
    assert_same_rows(
        summarize_repairs(repair_conversations(turns, part_bytes)),
        reference_report(rows),
    )


def test_large_conversation_is_split_without_changing_repair(table, every_group_hot):
    rng = Random(2)
    rows = [
        (1, turn, rng.choice(["user", "assistant"]), f"{rng.randrange(9000)}.")
        for turn in range(6000)
    ]
    turns = table(
        [*rows, *[(1, 77, "user", "Again.")] * 3000, (2, 0, "user", "Hi.")], SCHEMA
    )
    repaired_parts = repair_conversations(turns, part_bytes=20_000)
    assert (
        max(len(audit) for (audit,) in collect_rows(repaired_parts.select("audit")))
        < 500
    )
    assert_same_rows(
        summarize_repairs(repaired_parts),
        summarize_repairs(repair_conversations(turns)),
    )


def test_short_conversations_shuffle_once_and_empty_input_returns_no_rows(table):
    assert (
        len(
            re.findall(
                r"\) Exchange",
                explain_plan(
                    summarize_repairs(
                        repair_conversations(table(make_edge_case_turns(), SCHEMA))
                    )
                ),
            )
        )
        == 1
    )
    assert summarize_repairs(repair_conversations(table([], SCHEMA))).count() == 0
