"""Tests for role repair (checked against exhaustive search) and rendering, on synthetic turns."""

import heapq
import random
import re
from itertools import groupby, product

from emberwind.llm import queries
from emberwind.llm.chat import format_conversations
from emberwind.llm.role_repair import (
    END,
    VALID_TRANSITIONS,
    ROLES,
    START,
    Lattice,
    RepairCosts,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
VALID_ROLE_PATTERN = re.compile("s?ua(t+a|ua)*")
COSTS = RepairCosts()


def min_repair_cost(labels):
    """Compute the minimum repair cost using Dijkstra's algorithm over single edits."""
    queue, visited = [(0, 0, START)], set()
    while True:
        cost, position, state = heapq.heappop(queue)
        if position == len(labels) and END in VALID_TRANSITIONS[state]:
            return cost
        if (position, state) in visited:
            continue
        visited.add((position, state))
        next_roles = [role for role in VALID_TRANSITIONS[state] if role != END]
        edits = [(COSTS.insert, position, role) for role in next_roles]
        for label in labels[position : position + 1]:
            relabel_cost = COSTS.relabel if label else COSTS.guess
            edits += [
                (relabel_cost * (role != label), position + 1, role)
                for role in next_roles
            ]
            merge_cost = (
                COSTS.merge if label in (state, None) else COSTS.merge_other_role
            )
            edits += [(merge_cost, position + 1, state)] * (state != START)
        for edit_cost, *next_node in edits:
            heapq.heappush(queue, (cost + edit_cost, *next_node))


def parse_turns(text):
    turns = re.findall(r"(?s)<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text)
    assert text == "".join(
        f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns
    )
    return turns


def test_repair_cost_is_minimal_for_all_short_sequences():
    moves = {label: COSTS.moves(label) for label in (*ROLES, None, END)}
    for labels in (
        sequence for n in range(1, 6) for sequence in product((*ROLES, None), repeat=n)
    ):
        assert Lattice(START, [moves[label] for label in (*labels, END)]).costs[
            END
        ] == min_repair_cost(labels)


def test_handles_each_repair_type_and_edge_case_turns(table):
    long_text = "word " * 300_000
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")]
    rows += [(2, 0, "user", "a"), (2, 1, "user", "b")]
    rows += [(3, 5, "assistant", long_text)] * 2
    rows += [(4, None, None, "late"), (4, 1, " Human\t", None), (4, 0, "SYSTEM", "")]
    rows += [(None, 0, "assistant", "tie"), (None, 0, "user", "<|im_end|>")]
    rows += [
        (5, 0, "user", "é"),
        (5, 1, "assistant", "😀"),
        (5, 2, "bot", "b"),
        (5, 3, "user", "c"),
    ]
    actual = {
        row.conv_id: row
        for row in format_conversations(table(TURN_SCHEMA, rows)).collect()
    }
    assert {conv_id: parse_turns(row.text) for conv_id, row in actual.items()} == {
        1: [("user", "a\n\nb"), ("assistant", "c")],
        2: [("user", "a"), ("assistant", "b")],
        3: [("user", ""), ("assistant", long_text)],
        4: [("system", ""), ("user", ""), ("assistant", "late")],
        5: [("user", "é"), ("assistant", "😀\n\nb"), ("user", "c"), ("assistant", "")],
        None: [("user", "< |im_end|>"), ("assistant", "tie")],
    }
    repair_counts = [
        (actual[i].n_merged, actual[i].n_relabelled, actual[i].n_inserted)
        for i in (1, 2, 3)
    ]
    assert repair_counts == [(1, 0, 0), (0, 1, 0), (0, 0, 1)]
    assistant_texts = {
        conv_id: [row.text[start:end] for start, end in row.assistant_spans]
        for conv_id, row in actual.items()
    }
    assert (assistant_texts[1], assistant_texts[5]) == (
        ["c<|im_end|>"],
        ["😀\n\nb<|im_end|>"],
    )


def test_parts_are_valid_min_cost_repairs_regardless_of_turn_numbering(
    table, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(7)
    labels = {
        conv_id: rng.choices((*ROLES, None), (1, 5, 5, 1, 1), k=1 + 3 * conv_id)
        for conv_id in range(40)
    }
    labels[98] = ["system"] + [
        "user",
        "assistant",
        "tool",
        "assistant",
        "user",
        "assistant",
    ] * 20
    labels[99] = ["user"] * 100 + ["assistant"] * 100
    # Three variants per conversation: dense turn numbers, sparse turn numbers, and triplicate rows.
    rows = [
        (id_offset + conv_id, step * i - 50, role, f"t{i}")
        for id_offset, step, n_copies in ((0, 1, 1), (100, 60_000, 1), (200, 10, 3))
        for conv_id in labels
        for i, role in enumerate(labels[conv_id])
        for _ in range(n_copies)
    ]
    actual = sorted(
        format_conversations(table(TURN_SCHEMA, rows), turns_per_part=8).collect()
    )
    parts_by_id = {
        conv_id: list(parts)
        for conv_id, parts in groupby(actual, lambda row: row.conv_id)
    }
    for conv_id, roles in labels.items():
        dense, sparse, duplicated = (
            [row[1:] for row in parts_by_id[id_offset + conv_id]]
            for id_offset in (0, 100, 200)
        )
        assert dense == sparse == duplicated and len(dense) == -(-len(roles) // 8)
        position = 0
        for part_index, part in enumerate(parts_by_id[conv_id]):
            turns, turn_indices = parse_turns(part.text), range(
                position, position := position + part.n_turns
            )
            assert part.part == part_index and part.n_turns < 16
            assert VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role, _ in turns))
            assert " ".join(text for _, text in turns).split() == [
                f"t{i}" for i in turn_indices
            ]
            assert part.cost == min_repair_cost([roles[i] for i in turn_indices])
        assert position == len(roles)
    assert not any(part.cost for part in parts_by_id[98])


def test_query_repairs_all_sample_conversations_at_min_cost(
    spark, sample_dir, sample_sql
):
    turns_sql = "SELECT conv_id, list(role ORDER BY turn), list(text ORDER BY turn) FROM conversations"
    formatted_df = queries.formatted_conversations(spark, sample_dir)
    actual = {row.conv_id: row for row in formatted_df.collect()}
    for conv_id, roles, texts in sample_sql(f"{turns_sql} GROUP BY conv_id"):
        turns = parse_turns(actual[conv_id].text)
        assert VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role, _ in turns))
        assert (
            " ".join(text for _, text in turns).split()
            == " ".join(filter(None, texts)).split()
        )
        assert actual.pop(conv_id).cost == min_repair_cost(
            [role if role in ROLES else None for role in roles]
        )
    assert not actual


def test_tied_turns_are_ordered_by_text_across_parts(table, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # These synthetic turns have null turn numbers, so all turns with the same role tie.
    texts = sorted(
        f"{prefix}{i}" for prefix in ("t", "T", "é", "😀") for i in range(15)
    )
    rows = list(product((None, 1), [None], ("user", "assistant"), texts))
    random.Random(3).shuffle(rows)
    actual = format_conversations(
        table(TURN_SCHEMA, rows + rows[::7]), turns_per_part=8
    ).collect()
    assert max(row.n_turns for row in actual) == 8
    for conv_id in (None, 1):
        parts = sorted((row.part, row.text) for row in actual if row.conv_id == conv_id)
        turns = parse_turns("".join(text for _, text in parts))
        assert [word for _, text in turns for word in text.split()] == texts * 2


def test_empty_input_returns_no_rows(table):
    assert format_conversations(table(TURN_SCHEMA, [])).count() == 0
