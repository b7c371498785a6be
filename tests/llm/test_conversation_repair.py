"""Tests for the auction shortest-path algorithm and conversation repair. All turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product
from math import inf

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace

from callweave.llm.auction import (
    Arc,
    condense_layers,
    compute_prices,
    trace_shortest_path,
)
from callweave.llm.conversation_repair import repair_conversations, summarize_repairs
from callweave.llm.queries import read_table, repaired_conversations
from callweave.llm.segments import SegmentSize
from tests.llm.support import get_physical_plan, with_conflicting_columns
from tests.support import make_df, sort_rows, collect_sorted_rows

ROLES = ["system", "user", "assistant", "tool"]


def make_messages_df(spark, rows):
    return make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    ).repartition(3)


def find_min_cost_edits(turns, defects):
    """Run a uniform-cost search for edits that give a valid role sequence, breaking ties alphabetically."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, index, result = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in result)
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, result
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (index, initials[-1:], audit[-1:]) in visited
        ):
            continue
        visited.add((index, initials[-1:], audit[-1:]))
        steps = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(turns):
            steps.append((4, "D", 1, []))
            if defects[index] in (None, "truncated"):
                penalty = 3 if defects[index] else 0
                steps.append((penalty, "K", 1, [turns[index]]))
                steps += [
                    (3 + penalty, "R", 1, [(role, turns[index][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, consumed, emitted in steps:
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + edit, index + consumed, (*result, *emitted)),
            )


def reference_reports(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    reports = []
    for conv_id, messages in conversations.items():
        turns, defects = [message[1:] for message in sort_rows(messages)], []
        for index, (role, text) in enumerate(turns):
            non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
            checks = {
                "blank": not non_whitespace,
                "duplicate": (role, text) in turns[:index],
                "truncated": non_whitespace and non_whitespace[-1] not in ".!?",
            }
            defects.append(next(filter(checks.get, checks), None))
        turn_numbers = {turn for turn, _, _ in messages if turn is not None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, audit, result = find_min_cost_edits(turns, defects)
        digest = hashlib.sha256("\n".join(map(":".join, result)).encode()).hexdigest()
        defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
        reports.append(
            (conv_id, gaps, *defect_counts, invalid_transitions, cost, audit, digest)
        )
    return sort_rows(reports)


def generate_random_turns(seed, conv_id, count):
    rng = random.Random(seed)
    texts = [
        None,
        " \t",
        *(f"say {i}{suffix}" for i in range(count) for suffix in (".", "?\n", "!", "")),
    ]
    turn_numbers = [None, *range(count + count // 4)]
    roles = rng.choices([*ROLES, None], [1, 6, 6, 1, 1], k=count)
    return [
        (conv_id, rng.choice(turn_numbers), role, rng.choice(texts)) for role in roles
    ]


@pytest.mark.parametrize("seed", range(30))
def test_auction_finds_first_shortest_path_and_feasible_prices(seed):
    rng = random.Random(seed)

    def generate_arcs():
        return tuple(
            Arc(rng.randrange(3), rng.randrange(3))
            for _ in range(rng.choice([0, 2, 2, 2, 3]))
        )

    layers = [
        (generate_arcs(), generate_arcs(), generate_arcs())
        for _ in range(rng.randint(2, 13))
    ]
    for start, goal in product(range(3), repeat=2):
        paths = [(0, [], start)]
        for layer in layers:
            paths = [
                (cost + arc.cost, [*path, (rank, arc)], arc.target)
                for cost, path, state in paths
                for rank, arc in enumerate(layer[state])
            ]
        cost, path, _ = min(
            (candidate for candidate in paths if candidate[2] == goal),
            default=(inf, None, None),
        )
        prices = compute_prices(layers, goal)
        assert prices[0][start] == cost
        assert path is None or trace_shortest_path(layers, prices, start) == path
        for layer, (layer_prices, next_prices) in zip(layers, pairwise(prices)):
            for price, outgoing_arcs in zip(layer_prices, layer):
                assert all(
                    price <= arc.cost + next_prices[arc.target] for arc in outgoing_arcs
                )
    assert condense_layers(
        [condense_layers(layers[:1]), condense_layers(layers[1:])]
    ) == condense_layers(layers)


def test_all_short_conversations_get_min_cost_repair_in_one_shuffle(spark):
    turn_templates = [*product(ROLES, ["{}.", "{}"]), ("user", "")]
    conversations = [
        turns
        for length in range(1, 5)
        for turns in product(turn_templates, repeat=length)
    ]
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, turns in enumerate(conversations)
        for turn, (role, text) in enumerate(turns)
    ]
    messages = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    reports = summarize_repairs(repair_conversations(messages))
    assert get_physical_plan(reports).count("Exchange") == 1
    assert collect_sorted_rows(reports) == reference_reports(rows)


def test_repaired_turns_record_edit_operations(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hi."),
        (2, "assistant", "Hi."),
        (5, "user", "Wh"),
    ]
    (repaired,) = repair_conversations(
        make_messages_df(spark, [(1, *turn) for turn in turns])
    ).collect()
    assert repaired[2:9] == (2, 0, 1, 1, 2, 11, "KIKDD")
    assert list(map(tuple, repaired.turns)) == [
        (0, "system", "Be brief.", None, "K"),
        (None, "user", "", None, "I"),
        (1, "assistant", "Hi.", None, "K"),
    ]


@pytest.mark.parametrize("size", [SegmentSize(), SegmentSize(turns=5, chars=1_000)])
def test_edge_cases_and_skewed_input_match_reference_with_and_without_segmentation(
    spark, as_if_large, size
):
    rows = [
        row
        for conv_id in range(40)
        for row in generate_random_turns(conv_id, conv_id, 1 + conv_id % 14)
    ]
    rows += [
        *generate_random_turns(1, None, 150),
        *[(50, 3, "user", "Again.")] * 12,
        (51, None, None, None),
    ]
    rows += [
        (52, turn, ROLES[1 + turn % 2], "é " * 100_000 + "?!"[turn == 2])
        for turn in range(4)
    ]
    messages = with_conflicting_columns(
        make_messages_df(spark, rows), "segment", "whole", "position", "load", "audit"
    )
    repaired = repair_conversations(messages, size)
    assert collect_sorted_rows(summarize_repairs(repaired)) == reference_reports(rows)
    assert (
        repaired.agg(F.max(F.length(replace("audit", lit("I"))))).first()[0]
        <= size.turns
    )


def test_handles_extreme_turn_numbers_and_empty_input(spark):
    messages = make_messages_df(
        spark, [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")]
    )
    assert collect_sorted_rows(
        repair_conversations(messages), "gaps", "audit", "whole"
    ) == [(2**63 - 1, "KK", True)]
    assert (
        summarize_repairs(repair_conversations(make_messages_df(spark, []))).count()
        == 0
    )


def test_repaired_conversations_match_reference(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "conversations"),
        "conv_id",
        "turn",
        "role",
        "text",
    )
    assert collect_sorted_rows(
        summarize_repairs(repaired_conversations(spark, sample_dir))
    ) == reference_reports(rows)
