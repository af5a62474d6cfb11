"""Synthetic conversations and brute-force reference implementations of the prefix trie and conversation repair."""

import hashlib
import random
from collections import defaultdict
from functools import cache
from itertools import pairwise

from linkscope.llm.repair_search import EditCosts
from linkscope.llm.tables import SCHEMAS
from linkscope.operators.rows import create_local_df
from tests.llm.support import split_words
from tests.support import sort_rows

EDGE_CASE_TURNS = [
    (-7, None, None, None),
    (-7, None, "user", "b."),
    (-7, 4, "user", "tied b"),
    (-7, 4, "user", "tied a?\n"),
    (-7, 4, "user", "tied a?\n"),
    (-7, 9, "agent", "\N{NO-BREAK SPACE}"),
    (900, 0, "", "many words " * 20_000),
    (900, 2, "user", " \t\v"),
    (None, 0, "user", "Nobody's."),
    (None, 1, "tool", "\N{SNOWMAN}!"),
]


def turn_table(spark, records):
    return create_local_df(spark, records, SCHEMAS["conversations"])


def random_turns(
    seed, conv_ids, max_turns, texts=("Yes.", "No", "Why not?", "", "a b c!")
):
    rng = random.Random(seed)
    return [
        (
            conv_id,
            turn,
            rng.choices(["user", "assistant", "system", "tool"], [5, 5, 1, 1])[0],
            rng.choice(texts),
        )
        for conv_id in conv_ids
        for turn in sorted(rng.sample(range(2 * max_turns), rng.randint(1, max_turns)))
    ]


def group_sorted_turns(records):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in records:
        turns_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_trie(records, branches=()):
    """Compute the expected trie nodes by enumerating every conversation prefix."""
    original = group_sorted_turns(records)
    resolved = dict(original)
    for conv_id, base_id, prefix_length in branches:
        base_turns = [] if base_id is None else original.get(base_id, [])
        resolved[conv_id] = (
            base_turns[:prefix_length] + original.get(conv_id, [])[prefix_length:]
        )
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id in sorted(resolved, key=lambda id_: (id_ is None, id_)):
        for depth in range(len(resolved[conv_id]) + 1):
            ids_by_prefix[tuple(resolved[conv_id][:depth])].append(conv_id)
    nodes = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_stats = ids_by_prefix[prefix], children[prefix]
        num_leaves = sum(n for n, _ in child_stats) or 1
        saved_words = sum(n for _, n in child_stats) + (len(ids) - 1) * len(
            split_words(prefix[-1][1] if prefix else "")
        )
        terminal_ids = ",".join(
            str(id_)
            for id_ in ids
            if id_ is not None and len(resolved[id_]) == len(prefix)
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent,
                len(ids),
                len(child_stats),
                num_leaves,
                saved_words,
                sha256(terminal_ids),
            )
        )
        children[prefix[:-1]].append((num_leaves, saved_words))
    return sort_rows(nodes)


def reference_faults(turns):
    def detect_fault(index, text):
        if not split_words(text):
            return "blank"
        if turns[index] in turns[:index]:
            return "duplicate"
        return None if split_words(text)[-1][-1] in ".!?" else "truncated"

    return [detect_fault(index, text) for index, (_, text) in enumerate(turns)]


def reference_repair(turns, costs=EditCosts()):
    """Return the minimum cost, edit script and repaired turns, trying all edits with up to two consecutive inserts."""
    faults = reference_faults(turns)

    @cache
    def search(index, prev_role, num_inserts):
        candidates = [(0, "", ())] if index == len(turns) and prev_role in "^a" else []
        edits = [
            ("I", costs.insert, (role, ""))
            for role in ("user", "assistant")
            if num_inserts < 2
        ]
        if index < len(turns):
            edits.append(("D", costs.delete, None))
            if faults[index] in (None, "truncated"):
                penalty = costs.truncated * (faults[index] is not None)
                edits.append(("K", penalty, turns[index]))
                edits += [
                    ("R", costs.rerole + penalty, (role, turns[index][1]))
                    for role in ("user", "assistant")
                ]
        for op, cost, turn in edits:
            if turn is None or prev_role + turn[0][:1] in (
                "^s",
                "^u",
                "su",
                "ua",
                "au",
            ):
                next_state = (index, num_inserts + 1) if op == "I" else (index + 1, 0)
                if suffix := search(
                    next_state[0], turn[0][0] if turn else prev_role, next_state[1]
                ):
                    candidates.append(
                        (
                            cost + suffix[0],
                            op + suffix[1],
                            ((turn,) if turn else ()) + suffix[2],
                        )
                    )
        return min(candidates, default=None)

    return search(0, "^", 0)


def reference_report(records, costs=EditCosts()):
    report = []
    for conv_id, turns in group_sorted_turns(records).items():
        turn_numbers = {
            turn for id_, turn, *_ in records if id_ == conv_id and turn is not None
        }
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        counts = map(reference_faults(turns).count, ("blank", "duplicate", "truncated"))
        invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, edit_script, repaired = reference_repair(turns, costs)
        report.append(
            (
                conv_id,
                gaps,
                *counts,
                invalid_transitions,
                cost,
                edit_script,
                sha256("\n".join(map(":".join, repaired))),
            )
        )
    return sort_rows(report)
