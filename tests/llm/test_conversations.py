"""Test conversation repair against an exhaustive edit search. All chat turns are synthetic."""

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import lit

from gavelworks.llm.auction import Auction, merge_layers
from gavelworks.llm.conversations import (
    EditCosts,
    repair_conversations,
    build_repair_report,
)
from tests.support import collect_mapping, collect_tuples

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows, costs=EditCosts()):
    """Return the expected repair report for each conversation, keyed by conversation ID."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    return {
        key: _report([x[1:] for x in sorted(turns)], costs)
        for key, turns in conversations.items()
    }


def _report(rows, costs):
    defects, seen = [], set()
    for _, role, text in rows:
        content = text.strip(" \t\n\v\f\r")
        is_truncated = content[-1:] not in ".!?"
        defects.append(
            "b" if not content else "d" if (role, text) in seen else "-t"[is_truncated]
        )
        seen.add((role, text))
    turns = {turn for turn, _, _ in rows} - {None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, edits, lines = _find_min_cost_edits(rows, defects, costs)
    digest = sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *map(defects.count, "bdt"), invalid_transitions, cost, edits, digest


def _find_min_cost_edits(rows, defects, costs):
    """Find the lowest-cost edits that give a valid conversation, breaking ties alphabetically."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, edits, pos, lines = heapq.heappop(queue)
        initials = "".join(line[0] for line in lines)
        if not re.fullmatch("s?(ua)*u?", initials) or (pos, initials[-1:]) in visited:
            continue
        visited.add((pos, initials[-1:]))
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edits, lines
        candidates = [
            (costs.insert, "I", 0, [f"{role}:"]) for role in ("user", "assistant")
        ]
        if pos < len(rows):
            (_, original_role, text), penalty = rows[pos], costs.truncated * (
                defects[pos] == "t"
            )
            candidates.append((costs.delete, "D", 1, []))
            if defects[pos] not in "bd":
                candidates.append((penalty, "K", 1, [f"{original_role}:{text}"]))
                for role in ("user", "assistant"):
                    candidates.append(
                        (penalty + costs.rerole, "R", 1, [f"{role}:{text}"])
                    )
        for edit_cost, edit, step, added in candidates:
            heapq.heappush(
                queue, (cost + edit_cost, edits + edit, pos + step, (*lines, *added))
            )


def generate_conversation(seed, conv_id, n_rows):
    rng = random.Random(seed)
    roles = ["user", "assistant", "system", "tool", "admin", "", None]
    return [
        (
            conv_id,
            rng.choices([n, n + 2, None], [20, 3, 1])[0],
            roles[n % 2] if rng.random() < 0.7 else rng.choice(roles),
            rng.choices(
                [f"Line {n}.", f"Cut {n}", "Again! \n", " \t", None], [9, 2, 2, 1, 1]
            )[0],
        )
        for n in range(n_rows)
    ]


def reports(parts):
    report = build_repair_report(parts)
    return collect_mapping(report, *report.columns)


def test_auction_finds_first_shortest_path_in_original_and_merged_layers():
    def iter_paths(layers, state):
        if not layers:
            yield 0, [], state
        for rank, (next_state, cost) in enumerate(layers[0][state] if layers else ()):
            for remaining_cost, ranks, end in iter_paths(layers[1:], next_state):
                yield cost + remaining_cost, [rank, *ranks], end

    def generate_arcs():
        return [(rng.randrange(3), rng.randrange(3)) for _ in range(rng.randrange(4))]

    rng = random.Random(1)
    for _, origin, goal in product(range(60), range(3), range(3)):
        layers = [[generate_arcs() for _ in range(3)] for _ in range(6)]
        best = min(
            (path for path in iter_paths(layers, origin) if path[2] == goal),
            default=None,
        )
        path = Auction(layers, [origin], goal).trace(origin)
        merged_path = Auction(
            [merge_layers(layers[:3]), merge_layers(layers[3:])], [origin], goal
        ).trace(origin)
        assert (path and [rank for rank, _ in path]) == (best and best[1])
        assert (merged_path and merged_path[0][1][0]) == (path and path[2][1][0])


def test_each_kind_of_repair(frame):
    conversations = [
        [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello.")],
        [("user", "Hi!"), ("user", "Hello.")],
        [("user", "Hi!"), ("user", "Hi!"), ("assistant", " "), ("assistant", "Hello.")],
        [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hel")],
        [("user", "Hi!")],
    ]
    rows = [
        (n, turn, *row)
        for n, turns in enumerate(conversations)
        for turn, row in enumerate(turns)
    ]
    repaired = repair_conversations(frame(SCHEMA, rows))
    exchange = ["user", "assistant"], ["Hi!", "Hello."]
    assert collect_tuples(
        repaired, "conv_id", "cost", "audit", "turns.role", "turns.text"
    ) == [
        (0, 0, "KKK", ["system", *exchange[0]], ["Be brief.", *exchange[1]]),
        (1, 1, "KR", *exchange),
        (2, 4, "KDDK", *exchange),
        (3, 4, "RRD", exchange[0], ["Be brief.", "Hi!"]),
        (4, 2, "D", [], []),
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=3, delete=4, insert=1, truncated=2)]
)
def test_repairs_match_brute_force(frame, costs):
    lengths = (1 + n % 9 + 60 * (n % 50 == 7) for n in range(400))
    rows = [
        row
        for n, length in enumerate(lengths)
        for row in generate_conversation(n, n or None, length)
    ]
    rows += [
        *rows[:20],
        (-1, 0, "user", "long " * 400_000 + "."),
        (-1, 1, "assistant", "Yes."),
    ]
    conflicting_cols = dict.fromkeys(
        ("key", "size", "rows", "part", "total", "digest"), lit(1)
    )
    actual = reports(
        repair_conversations(frame(SCHEMA, rows).withColumns(conflicting_cols), costs)
    )
    assert actual == brute_force(rows, costs)
    assert costs.insert > costs.delete or any(
        "I" in report[6] for report in actual.values()
    )


def test_large_conversations_repaired_in_parts_match_brute_force(frame, large_tables):
    duplicates = [(2, None, "user", "Same.")] * 60
    rows = [
        *generate_conversation(1, 1, 300),
        *generate_conversation(2, None, 40),
        *duplicates,
        *generate_conversation(3, 3, 4),
    ]
    rows.append((1, 150, "user", "long " * 5000 + "."))
    parts = repair_conversations(frame(SCHEMA, rows), part_bytes=2000, fan_in=8).cache()
    assert reports(parts) == brute_force(rows)
    assert parts.filter("conv_id = 1").count() > 30
    assert parts.selectExpr("max(length(audit))").first()[0] < 12
    parts.unpersist()


def test_handles_empty_input_and_rejects_zero_edit_cost(frame):
    assert reports(repair_conversations(frame(SCHEMA, []))) == {}
    with pytest.raises(ValueError):
        EditCosts(insert=0)
