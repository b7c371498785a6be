"""Repair conversation structure with minimum-cost edits.

A valid conversation is empty, or has an optional system turn followed by alternating user and assistant
turns, ending with the assistant. Roles are identified by their first character. Each turn is a layer in a
lattice whose states track the previous role and whose arcs are edits; ``auction`` finds the shortest path.

A normal-sized conversation is shuffled once and solved by one task. An oversized one is split into
segments. Each is condensed into a single layer, those layers are solved the same way, and each segment is
then repaired between its resulting boundary states. The result is identical to solving it unsplit.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import groupby, pairwise, starmap
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    asc_nulls_first,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    length,
    lit,
    sha2,
    sign,
    struct,
    transform,
    unhex,
)

from callweave.llm.auction import (
    Arc,
    Layer,
    condense_layers,
    compute_prices,
    trace_shortest_path,
)
from callweave.llm.segments import SegmentSize, split_large_conversations
from callweave.llm.tasks import map_rows
from callweave.operators.joins import look_up
from callweave.operators.sequence import running_max
from callweave.storage.scratch import Measured, materialize

# Costs to keep (K), reassign the role of (R), delete (D) or insert (I) a turn, and to retain a truncated one.
EDIT_COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATION_COST = 3
FAULT_TYPES = ("blank", "duplicate", "truncated")
METRICS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
# A state is the first character of the previous role. Paths start and end in the empty boundary state.
_STATES = ("", "s", "u", "a")
_BOUNDARY_STATE = 0
_MAX_LONG = 2**63 - 1

_METRICS_SCHEMA = ", ".join(f"{name} long" for name in METRICS)
_TURNS_SCHEMA = "turns array<struct<turn: long, role: string, text: string, fault: string, edit: string>>"
_LAYER_SCHEMA = "layer array<array<struct<cost: long, target: int, label: string>>>"


def repair_conversations(
    messages_df: DataFrame, segment_size: SegmentSize = SegmentSize()
) -> DataFrame:
    """Diagnose and repair ``messages_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    A turn's fault is the first that applies: ``blank`` (only whitespace), ``duplicate`` (same role and text
    as an earlier turn) or ``truncated`` (no trailing ``.``, ``!`` or ``?``). Blank and duplicate turns are
    always deleted. Among equal-cost repairs, the lexicographically smallest sequence of edit codes is chosen.

    Returns ``conv_id``, ``segment``, the number of turns with each fault, ``gaps`` (missing turn numbers),
    ``illegal`` (invalid role transitions between adjacent turns), ``cost``, ``audit`` (the edit codes),
    the repaired ``turns`` with their ``fault`` and ``edit``, and ``whole``. Inserted turns have empty text
    and a null turn number. A conversation exceeding ``segment_size`` spans multiple rows, ordered by
    ``segment``, with ``whole`` set to false; ``segment_size`` has no other effect on the result.

    Null turn numbers sort first, and ties are broken by role and text, so a repeated row is a duplicate.
    A null role or text is treated as empty, null ids form one conversation, ``gaps`` saturates at 64 bits,
    and other columns are ignored. Texts of any length are compared in full. Empty input gives empty output.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turns_df = messages_df.select("conv_id", col("turn").cast("long"), role, text)
    order_by = [asc_nulls_first("turn"), "role", "text"]
    previous = running_max(struct("turn", "role"))
    small_df, segmented_df = split_large_conversations(
        turns_df, order_by, length("text"), segment_size, previous=previous
    )
    key_schema = f"conv_id {turns_df.dtypes[0][1]}, segment long"
    schema = f"{key_schema}, {_METRICS_SCHEMA}, audit string, {_TURNS_SCHEMA}"

    unsplit_defaults = {
        "segment": 0,
        "is_last": True,
        "previous": None,
        "repeated": False,
    }
    unsplit_df = _sort_turns(
        small_df.withColumns(
            {name: lit(value) for name, value in unsplit_defaults.items()}
        ),
        order_by,
    )
    repaired_df = map_rows(
        unsplit_df,
        lambda rows: starmap(_repair_segment, _diagnose_segments(rows)),
        schema,
    )
    if segmented_df is None:
        return repaired_df.withColumn("whole", lit(True))

    def diagnose_and_condense(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (*diagnosis, condense_layers(_build_lattice(*diagnosis[-2:])))
            for diagnosis in _diagnose_segments(rows)
        )

    diagnosis_schema = f"{key_schema}, gaps long, illegal long, {_TURNS_SCHEMA}, is_last boolean, {_LAYER_SCHEMA}"
    diagnosed_df = materialize(
        map_rows(
            _sort_turns(_flag_duplicate_turns(segmented_df), ["position"]),
            diagnose_and_condense,
            diagnosis_schema,
        )
    )
    keyed_df = diagnosed_df.withColumn("conversation", struct("conv_id"))
    boundary_states_df = _find_segment_boundary_states(
        keyed_df.select("conversation", "segment", "layer"), max(segment_size.turns, 2)
    )
    joined_df = keyed_df.join(boundary_states_df, ["conversation", "segment"])
    repair_input_df = joined_df.select(
        *diagnosed_df.drop("layer").columns, "start", "goal"
    )
    repaired_segments_df = map_rows(
        repair_input_df, lambda rows: starmap(_repair_segment, rows), schema
    )
    return repaired_df.withColumn("whole", lit(True)).union(
        repaired_segments_df.withColumn("whole", lit(False))
    )


def summarize_repairs(repaired_df: DataFrame) -> DataFrame:
    """Aggregate ``repair_conversations`` output to one row per ``conv_id`` with metrics, ``audit`` and a digest.

    ``repaired_sha256`` hashes the repaired turns as ``role:text`` lines, or the empty string if there are no
    turns. Hashing is sequential, so a single task streams all segments of a split conversation in order.
    Unsplit conversations are not reshuffled.
    """
    lines = array_join(
        transform("turns", lambda turn: concat_ws(":", turn.role, turn.text)), "\n"
    )
    summary_cols = ["conv_id", *METRICS, "audit"]
    unsplit_df = repaired_df.filter("whole").select(
        *summary_cols, sha2(lines, 256).alias("repaired_sha256")
    )
    segments_df = repaired_df.filter(~col("whole")).select(
        *summary_cols, lines.alias("lines"), "segment"
    )
    sorted_df = (
        segments_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .drop("segment")
    )
    schema = f"conv_id {unsplit_df.dtypes[0][1]}, {_METRICS_SCHEMA}, audit string, repaired_sha256 string"
    return unsplit_df.union(map_rows(sorted_df, _aggregate_segments, schema))


def _sort_turns(turns: DataFrame, order_by: list) -> DataFrame:
    sorted_df = turns.repartition("conv_id", "segment").sortWithinPartitions(
        "conv_id", "segment", *order_by
    )
    return sorted_df.select(
        "conv_id", "segment", "is_last", "previous", "repeated", "turn", "role", "text"
    )


def _flag_duplicate_turns(segmented_df: DataFrame) -> DataFrame:
    """Add a ``repeated`` flag for turns whose role and text occur earlier in the conversation, across segments."""
    keyed_df = segmented_df.withColumn(
        "saying", struct("conv_id", "role", unhex(sha2("text", 256)).alias("text"))
    )
    occurrences_df = keyed_df.groupBy("saying").agg(
        F.min("position").alias("first"), count("*").alias("copies")
    )
    duplicates_df = materialize(occurrences_df.filter(col("copies") > 1))
    joined_df = look_up(keyed_df, "saying", duplicates_df, "left", spread_by="position")
    return joined_df.withColumn("repeated", col("position") > col("first"))


def _find_segment_boundary_states(layers_df: DataFrame, fan_in: int) -> DataFrame:
    """Find the ``start`` and ``goal`` states where the shortest path enters and exits each condensed ``segment``."""
    key_schema = f"conversation {layers_df.dtypes[0][1]}, segment long"
    parent_segment = call_function("div", col("segment"), lit(fan_in)).alias("segment")
    members = array_sort(
        collect_list("member"), lambda a, b: sign(a.segment - b.segment).cast("int")
    )
    nested_df = layers_df.select(
        "conversation", parent_segment, struct("segment", "layer").alias("member")
    )
    grouped_df = nested_df.groupBy("conversation", "segment").agg(
        members.alias("members")
    )
    groups = Measured(grouped_df, last=F.max("segment"))
    routing_input_df = groups.rows
    if groups.measures["last"]:
        parent_layers_df = map_rows(
            groups.rows,
            lambda rows: starmap(_condense_group, rows),
            f"{key_schema}, {_LAYER_SCHEMA}",
        )
        routing_input_df = groups.rows.join(
            _find_segment_boundary_states(parent_layers_df, fan_in),
            ["conversation", "segment"],
        )
    return map_rows(
        routing_input_df, _route_groups, f"{key_schema}, start int, goal int"
    )


def _parse_layers(members: list[dict]) -> list[Layer]:
    return [
        tuple(tuple(Arc(**arc) for arc in arcs) for arcs in member["layer"])
        for member in members
    ]


def _condense_group(conversation: dict, segment: int, members: list[dict]) -> tuple:
    return conversation, segment, condense_layers(_parse_layers(members))


def _route_groups(groups: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, _, members, *boundary_states in groups:
        layers, (state, goal) = _parse_layers(members), boundary_states or (
            _BOUNDARY_STATE,
            _BOUNDARY_STATE,
        )
        for member, (_, arc) in zip(
            members, trace_shortest_path(layers, compute_prices(layers, goal), state)
        ):
            yield conversation, member["segment"], state, arc.target
            state = arc.target


def _diagnose_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Group rows by segment, count gaps and invalid role transitions, and label each turn with its fault."""
    for segment_key, segment_rows in groupby(rows, itemgetter(0, 1)):
        _, _, is_last, previous, *columns = zip(*segment_rows)
        turns, seen = [], set()
        for is_duplicate, turn_number, role, text in zip(*columns):
            fault = _detect_fault(text, is_duplicate or (role, text) in seen)
            turns.append(
                {"turn": turn_number, "role": role, "text": text, "fault": fault}
            )
            seen.add((role, text))
        turns_with_previous = [previous[0], *turns] if previous[0] else turns
        turn_numbers = {turn["turn"] for turn in turns_with_previous} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        role_initials = (turn["role"][:1] for turn in turns_with_previous)
        invalid_transitions = sum(
            prev + curr not in _VALID_ROLE_TRANSITIONS
            for prev, curr in pairwise(role_initials)
        )
        yield *segment_key, min(gaps, _MAX_LONG), invalid_transitions, turns, is_last[
            -1
        ]


def _detect_fault(text: str, is_duplicate: bool) -> str | None:
    content = text.rstrip(_WHITE_SPACE)
    if not content:
        return "blank"
    if is_duplicate:
        return "duplicate"
    return None if content.endswith(_SENTENCE_ENDS) else "truncated"


def _repair_segment(
    conv_id: object,
    segment: int,
    gaps: int,
    illegal: int,
    turns: list[dict],
    is_last: bool,
    start: int = _BOUNDARY_STATE,
    goal: int = _BOUNDARY_STATE,
) -> tuple:
    layers = _build_lattice(turns, is_last)
    prices = compute_prices(layers, goal)
    audit = "".join(arc.label for _, arc in trace_shortest_path(layers, prices, start))
    repaired_turns = []
    input_turns = iter(turns)
    prev_initial = _STATES[start]
    for edit in audit:
        turn = {"text": ""} if edit == "I" else next(input_turns)
        if edit != "D":
            role = turn["role"] if edit == "K" else _next_role(prev_initial)
            repaired_turns.append(turn | {"role": role, "edit": edit})
            prev_initial = role[0]
    fault_counter = Counter(turn["fault"] for turn in turns)
    fault_counts = (fault_counter[fault] for fault in FAULT_TYPES)
    return (
        conv_id,
        segment,
        gaps,
        *fault_counts,
        illegal,
        prices[0][start],
        audit,
        repaired_turns,
    )


def _next_role(initial: str) -> str:
    return "assistant" if initial == "u" else "user"


def _build_lattice(turns: list[dict], is_last: bool) -> list[Layer]:
    layers = [_build_turn_layer(turn["role"][:1], turn["fault"]) for turn in turns]
    return [*layers, _build_closing_layer()] if is_last else layers


@cache
def _build_turn_layer(initial: str, fault: str | None) -> Layer:
    """Build the layer of candidate edits for one turn, with each state's arcs sorted by label.

    An insertion is part of the arc of the next retained turn. Inserting before a deletion is never better,
    and two consecutive insertions help only at the end of the conversation.
    """

    def generate_arcs(state: str) -> Iterator[Arc]:
        yield _build_arc("D", state)
        if fault in ("blank", "duplicate"):
            return
        penalty = TRUNCATION_COST * (fault == "truncated")
        for edit_prefix, prev_initial in (("", state), ("I", _next_role(state)[0])):
            if prev_initial + initial in _VALID_ROLE_TRANSITIONS or (
                not prev_initial and initial in ("s", "u")
            ):
                yield _build_arc(f"{edit_prefix}K", initial, penalty)
            yield _build_arc(f"{edit_prefix}R", _next_role(prev_initial)[0], penalty)

    return tuple(
        tuple(sorted(generate_arcs(state), key=lambda arc: arc.label))
        for state in _STATES
    )


@cache
def _build_closing_layer() -> Layer:
    missing_turns = {"s": 2, "u": 1}
    return tuple(
        (_build_arc("I" * missing_turns.get(state, 0), _STATES[_BOUNDARY_STATE]),)
        for state in _STATES
    )


def _build_arc(edits: str, target_state: str, penalty: int = 0) -> Arc:
    return Arc(
        sum(map(EDIT_COSTS.get, edits)) + penalty, _STATES.index(target_state), edits
    )


def _aggregate_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, segments in groupby(rows, itemgetter(0)):
        totals, audits, digest, separator = (
            [0] * len(METRICS),
            [],
            hashlib.sha256(),
            b"",
        )
        for _, *metrics, audit, lines in segments:
            totals = [
                min(total + metric, _MAX_LONG) for total, metric in zip(totals, metrics)
            ]
            audits.append(audit)
            if lines:
                digest.update(separator + lines.encode())
                separator = b"\n"
        yield conv_id, *totals, "".join(audits), digest.hexdigest()
