"""Tests for conversation repair. All chat turns, including the malformed ones, are synthetic."""

import heapq
import itertools
import random
import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from storekeep.llm import jobs
from storekeep.llm.conversations import repair_conversations, build_repair_report
from storekeep.llm.survivors import SurvivorPaths
from storekeep.llm.turn_grammar import END, START, EditCosts, Grammar
from tests.build import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns

ROLES = ["user", "assistant", "system", "tool", "admin", "", None]


def make_turns_df(spark, rows):
    df = make_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    return with_clashing_columns(df).withColumns(
        dict.fromkeys(["part", "cost", "repeated"], lit("taken"))
    )


def min_cost_edit_script(messages, faults, costs=EditCosts()) -> tuple[int, str, tuple]:
    """Search edit scripts by cost, breaking ties lexicographically, until one yields a valid role sequence."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, consumed, result = heapq.heappop(heap)
        initials = "".join((role or "?")[0] for role, _ in result)
        if consumed == len(messages) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, result
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (consumed, initials[-1:]) in visited
        ):
            continue
        visited.add((consumed, initials[-1:]))
        edits = [("I", costs.insert, 0, [(role, "")]) for role in ROLES[:2]]
        if consumed < len(messages):
            edits.append(("D", costs.delete, 1, []))
            if faults[consumed] in (None, "truncated"):
                penalty = costs.truncated if faults[consumed] else 0
                edits.append(("K", penalty, 1, [messages[consumed]]))
                edits += [
                    ("R", costs.rerole + penalty, 1, [(role, messages[consumed][1])])
                    for role in ROLES[:2]
                ]
        for edit, edit_cost, step, added in edits:
            heapq.heappush(
                heap,
                (cost + edit_cost, audit + edit, consumed + step, (*result, *added)),
            )


def reference_reports(rows, also=()) -> dict:
    conversations = {conv_id: [] for conv_id in also}
    reports = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        messages, turn_numbers, faults = (
            [row[2:] for row in sorted(turns)],
            {row[1] for row in turns if row[0]},
            [],
        )
        for i, (role, text) in enumerate(messages):
            stripped = re.sub("[ \t-\r]", "", text)
            conditions = [
                not stripped,
                (role, text) in messages[:i],
                not stripped.endswith((".", "!", "?")),
                True,
            ]
            faults.append(
                ["blank", "duplicate", "truncated", None][conditions.index(True)]
            )
        cost, audit, result = min_cost_edit_script(messages, faults)
        reports[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                a[:1] + b[:1] not in ("su", "ua", "au")
                for (a, _), (b, _) in itertools.pairwise(messages)
            ),
            cost,
            audit,
            sha256(
                "\n".join(f"{role}:{text}" for role, text in result).encode()
            ).hexdigest(),
        )
    return reports


def collect_by_conversation(report_df) -> dict:
    rows = report_df.collect()
    assert len(rows) == len({row.conv_id for row in rows})
    return {row.conv_id: row[1:] for row in rows}


def random_rows(num_conversations: int, max_turns: int) -> list[tuple]:
    rng = random.Random(3)
    texts = [None, " \n", "cut off", "Why? ", *(f"Line {n}." for n in range(max_turns))]
    return [
        (
            conv_id,
            rng.choice([None, *range(-2, 2 * size)]),
            rng.choice(ROLES[: 1 + conv_id % 7]),
            rng.choice(texts),
        )
        for conv_id in range(num_conversations)
        for size in [rng.randint(1, max_turns)]
        for _ in range(size)
    ]


def run_decoder(symbols, grammar) -> tuple[int, str, int]:
    """Return the cost, the audit string and the peak number of messages awaiting a decision."""
    decoder = SurvivorPaths(START, grammar.costs.margin)
    moves = []
    max_backlog = 0
    for count, symbol in enumerate(symbols, 1):
        moves += decoder.advance(grammar.moves(*symbol))
        max_backlog = max(max_backlog, count - len(moves))
    moves += decoder.advance(grammar.closing)
    return decoder.costs()[END], "".join(moves), max_backlog


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(5, 1, 3, 2), EditCosts(4, 9, 1, 3)],
)
def test_decoder_matches_brute_force_on_all_short_conversations(costs):
    grammar = Grammar(costs)
    symbols = [*itertools.product("suax", (None, "truncated")), ("u", "blank")]
    for conversation in (
        sequence
        for size in range(5)
        for sequence in itertools.product(symbols, repeat=size)
    ):
        messages = [(initial, "") for initial, _ in conversation]
        faults = [fault for _, fault in conversation]
        assert (
            run_decoder(conversation, grammar)[:2]
            == min_cost_edit_script(messages, faults, costs)[:2]
        )


def test_decoder_emits_edits_incrementally_for_long_conversation():
    rng = random.Random(1)
    symbols = [
        ("s", None),
        *(("ua"[n % 2], None) for n in range(20_000) if rng.random() > 0.05),
    ]
    assert run_decoder(symbols, Grammar(EditCosts()))[2] < 20


@pytest.mark.parametrize(("count", "opening"), [(20_000, "R"), (20_001, "D")])
def test_decoder_compares_full_paths_when_last_message_breaks_tie(count, opening):
    _, audit, max_backlog = run_decoder([("x", None)] * count, Grammar(EditCosts()))
    assert (audit, max_backlog) == (opening.ljust(count, "R"), count)


def test_repair_matches_hand_computed_result(spark):
    turns = [
        (0, "system", "Be brief."),
        *[(1, "user", "Hi!")] * 2,
        (4, "user", "Hello"),
        (5, "user", "So?"),
    ]
    turns += [(6, "assistant", "Well."), (7, "user", "Bye.")]
    (row,) = repair_conversations(
        make_turns_df(spark, [(7, *message) for message in turns])
    ).collect()
    assert row[:-1] == (7, 0, True, 2, 0, 1, 1, 3, 8, "KKDRKKKI")
    assert row.messages == [
        *turns[:2],
        (4, "assistant", "Hello"),
        *turns[4:],
        (None, "assistant", ""),
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 1500, 1])
def test_random_conversations_match_brute_force_for_any_part_size(
    spark, many_blocks, part_bytes
):
    rows = random_rows(150, 30)
    repaired_df = repair_conversations(
        make_turns_df(spark, rows), part_bytes=part_bytes
    )
    assert collect_by_conversation(
        build_repair_report(repaired_df)
    ) == reference_reports(rows)


def test_skewed_conversation_is_split_into_bounded_parts(
    spark, many_blocks, no_broadcast
):
    rows = random_rows(200, 20)
    rows += [
        (None, n // 400, ROLES[n % 7 % 3], f"Line {n % 900}.")
        for n in range(len(rows) // 2)
    ]
    repaired_df = repair_conversations(make_turns_df(spark, rows), part_bytes=20_000)
    assert collect_by_conversation(
        build_repair_report(repaired_df)
    ) == reference_reports(rows)
    assert (
        max(
            len(audit.replace("I", ""))
            for (audit,) in collect_sorted(repaired_df, "audit")
        )
        < 80
    )


def test_handles_edge_case_rows_and_empty_conversations(spark):
    rows = [
        (n % 3 or None, n % 4 or None, ROLES[n % 7], text)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    report_df = build_repair_report(
        repair_conversations(make_turns_df(spark, rows)),
        make_turns_df(spark, [(1,), (9,), (9,), ()]),
    )
    assert collect_by_conversation(report_df) == reference_reports(rows, also=[9])
    assert (
        build_repair_report(repair_conversations(make_turns_df(spark, []))).collect()
        == []
    )


def test_clamps_gap_count_and_rejects_invalid_costs(spark):
    extreme_turns_df = make_turns_df(
        spark, [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")]
    )
    assert collect_sorted(repair_conversations(extreme_turns_df), "gaps", "audit") == [
        (2**63 - 1, "KK")
    ]
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/conversations.parquet").to_pylist()
    ]
    assert collect_by_conversation(
        build_repair_report(jobs.run_conversation_repair(spark, sample_dir))
    ) == reference_reports(rows)
