"""Detect faults in conversations and repair their role order at minimum edit cost.

A turn's ``fault`` is the first that applies: ``blank`` if it has no words, ``duplicate`` if an earlier turn
has the same role and text, ``truncated`` if its last word does not end in ``.``, ``!`` or ``?``. Blank and
duplicate turns must be deleted. Any other turn may be kept, assigned a new role or deleted, and an empty
turn may be inserted anywhere. Roles are matched by their first letter. The *audit* string encodes the edits
as K, R, D and I. Cost ties are broken by the lexicographically smallest audit string.

The search (:mod:`linkscope.llm.repair_search`) uses a two-character code per turn instead of the text. Long
conversations are split into parts, and each part is solved for all pairs of start and end states. A search
over those results selects the boundary states, so the repair is identical to that of a single search.

See :mod:`linkscope.llm.turns` for the handling of nulls, ties, duplicate rows and extra columns. In
particular, null text is ``blank`` and a repeated row is a ``duplicate``. Texts of any length are preserved
in full, and empty input produces empty output.
"""

import math
from collections.abc import Callable
from itertools import batched, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.llm import repair_search as search
from linkscope.llm.documents import WHITE_SPACE, WORD_PATTERN, let
from linkscope.llm.repair_search import ASSISTANT, NOTHING, EditCosts, Move, Step
from linkscope.llm.turns import (
    conversation_key,
    hash_concatenated_parts,
    paginate_turns,
    turn_digest,
)
from linkscope.operators.batches import make_arrow_udf
from linkscope.operators.joins import salted_join
from linkscope.operators.rows import with_columns_once
from linkscope.storage.scratch import save

FAULTS = ("blank", "duplicate", "truncated")

# Maximum number of turns, or parts, covered by a single search.
PART_TURNS = 64

# Initials of the roles allowed in consecutive turns.
_VALID_ROLE_PAIRS = ("su", "ua", "au")

# Pattern sentinels: _NONE marks an unknown role or no fault, and _END marks the end of the conversation.
_NONE, _END = "-", "$$"

_STEP_SCHEMA = "ARRAY<ARRAY<STRUCT<state: INT, cost: BIGINT>>>"
_REPAIR_SCHEMA = "STRUCT<cost: BIGINT, audit: STRING, picks: ARRAY<STRUCT<place: INT, role: STRING>>>"


class RepairResult(NamedTuple):
    """Repaired conversation ``parts``. ``has_several`` is true if any conversation has multiple parts.

    Each part has a ``conv_id``, its index ``part`` out of ``n_parts``, the repaired ``turns`` as ``role``
    and ``text``, the repair's ``cost`` and ``audit``, and a count of each fault. ``gaps`` counts missing
    turn numbers, and ``illegal`` counts invalid role transitions.
    """

    parts: DataFrame
    has_several: bool

    def turns(self) -> DataFrame:
        """Return one row per repaired turn. Turn numbers increase from 0 but are not contiguous across parts."""
        exploded = self.parts.selectExpr(
            "conv_id", "part", "posexplode(turns) AS (nth, turn)"
        )
        return exploded.selectExpr(
            "conv_id", "shiftleft(part, 32) + nth AS turn", "turn.*"
        )

    def report(self, expected_ids: DataFrame | None = None) -> DataFrame:
        """Return one row per conversation, including the ``repaired_sha256`` of its ``role:text`` lines.

        A ``conv_id`` in ``expected_ids`` that has no turns also gets a row, with zero counts and an empty audit.
        """
        metric_cols = ["gaps", *FAULTS, "illegal", "cost"]
        part_text = F.expr(
            r"array_join(transform(turns, turn -> turn.role || ':' || turn.text), '\n')"
        )
        parts = self.parts.withColumns({"conv": conversation_key(), "piece": part_text})
        result = parts.filter("n_parts = 1").select(
            "conv", *metric_cols, "audit", F.sha2("piece", 256).alias("sha256")
        )
        if self.has_several:
            multipart = save(parts.filter("n_parts > 1").drop("turns"))
            totals = multipart.groupBy("conv").agg(
                *(F.try_sum(name).alias(name) for name in metric_cols),
                F.expr(
                    "array_join(sort_array(collect_list(struct(part, audit))).audit, '') AS audit"
                ),
            )
            result = result.union(
                totals.join(
                    hash_concatenated_parts(
                        multipart.filter("piece != ''"), "conv", "\n"
                    ),
                    "conv",
                    "left",
                )
            )
        if expected_ids is not None:
            result = result.join(
                expected_ids.select(conversation_key().alias("conv")).distinct(),
                "conv",
                "full",
            )
        return result.selectExpr(
            "conv.conv_id",
            *(f"if(audit IS NULL, 0, {name}) AS {name}" for name in metric_cols),
            "coalesce(audit, '') AS audit",
            "coalesce(sha256, sha2('', 256)) AS repaired_sha256",
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = PART_TURNS
) -> RepairResult:
    """Find the minimum-cost repair for each conversation. ``part_turns`` only affects how the work is split."""
    if part_turns < 2:
        raise ValueError("a part must hold two turns")
    pages, max_parts = paginate_turns(turns, part_turns)
    pages = with_columns_once(
        pages, refs=F.transform("turns", lambda turn: turn_digest(turn.role, turn.text))
    )
    parse_pattern = _make_pattern_parser(costs)
    if max_parts == 1:
        pages = _prepare_single_part(pages)
    else:
        stored = save(pages)
        multipart = _prepare_multipart(
            stored.filter("n_parts > 1"), max_parts, part_turns, parse_pattern
        )
        pages = _prepare_single_part(stored.filter("n_parts = 1")).unionByName(
            multipart
        )

    repair_udf = make_arrow_udf(
        lambda pattern, start, end: _repair(parse_pattern(pattern), start, end),
        _REPAIR_SCHEMA,
    )
    prev_turn = "coalesce(get(turns, nth - 1), previous)"
    gap_size = f"if({prev_turn}.turn < turn.turn, try_subtract(turn.turn - 1, {prev_turn}.turn), 0L)"
    is_illegal = (
        f"left({prev_turn}.role, 1) || left(turn.role, 1) NOT IN {_VALID_ROLE_PAIRS}"
    )
    parts = pages.withColumn(
        "repair", repair_udf("pattern", "start", "end")
    ).selectExpr(
        "conv.conv_id",
        "part",
        "n_parts",
        f"aggregate(transform(turns, (turn, nth) -> {gap_size}), 0L, (total, gap) -> try_add(total, gap)) AS gaps",
        *(
            f"bigint(size(filter(faults, fault -> fault = '{name}'))) AS {name}"
            for name in FAULTS
        ),
        f"bigint(size(filter(turns, (turn, nth) -> {is_illegal}))) AS illegal",
        "repair.cost",
        "repair.audit",
        """transform(repair.picks, pick -> struct(
            coalesce(pick.role, get(turns, pick.place).role) AS role,
            coalesce(get(turns, pick.place).text, '') AS text)) AS turns""",
    )
    return RepairResult(parts, max_parts > 1)


def _with_faults(pages: DataFrame) -> DataFrame:
    """Add the ``faults`` and ``pattern`` columns. ``seen`` must hold the ``refs`` that occur in earlier parts."""

    def detect_fault(turn: Column, index: Column) -> Column:
        ref = F.get("refs", index)
        last_char = F.right(F.rtrim(turn.text, F.lit(WHITE_SPACE)), F.lit(1))
        return (
            F.when(~turn.text.rlike(WORD_PATTERN), "blank")
            .when(
                (F.array_position("refs", ref) <= index)
                | F.array_contains("seen", ref),
                "duplicate",
            )
            .when(~last_char.isin(".", "!", "?"), "truncated")
        )

    def encode_turn(turn: Column, fault: Column) -> Column:
        initial = let(
            F.left(turn.role, F.lit(1)),
            lambda char: F.when(char.isin(*"sua"), char).otherwise(_NONE),
        )
        return F.concat(initial, F.coalesce(F.left(fault, F.lit(1)), F.lit(_NONE)))

    end_marker = F.when(F.expr("part + 1 = n_parts"), _END)
    pages = with_columns_once(pages, faults=F.transform("turns", detect_fault))
    return pages.withColumn(
        "pattern",
        F.concat_ws("", F.zip_with("turns", "faults", encode_turn), end_marker),
    )


def _prepare_single_part(pages: DataFrame) -> DataFrame:
    """Add the same columns as :func:`_prepare_multipart` for single-part conversations."""
    context_exprs = (
        "slice(refs, 1, 0) AS seen",
        "get(turns, -1) AS previous",
        f"{NOTHING} AS start",
        f"{ASSISTANT} AS end",
    )
    return _with_faults(pages.selectExpr("*", *context_exprs))


def _prepare_multipart(
    pages: DataFrame,
    max_parts: int,
    block_size: int,
    parse_pattern: Callable[[str], list[Step]],
) -> DataFrame:
    """Apply :func:`_with_faults` and add each part's ``previous`` turn and ``start`` and ``end`` states."""
    part_key = ["conv", "part"]
    part_refs = pages.selectExpr(*part_key, "explode(array_distinct(refs)) AS ref")
    first_seen = save(
        part_refs.groupBy("conv", "ref")
        .agg(F.expr("min(part) AS first"), F.expr("count(*) AS count"))
        .filter("count > 1")
    )
    duplicates = salted_join(
        part_refs, first_seen, ["conv", "ref"], key_counts=first_seen
    ).filter("first < part")
    last_turn = "element_at(turns, -1)"
    prev_turns = pages.selectExpr(
        "conv",
        "part + 1 AS part",
        f"struct({last_turn}.turn AS turn, {last_turn}.role AS role, '' AS text) AS previous",
    )
    seen_refs = duplicates.groupBy(*part_key).agg(F.expr("collect_list(ref) AS seen"))
    enriched = save(
        _with_faults(
            pages.join(seen_refs, part_key, "left").join(prev_turns, part_key, "left")
        )
    )
    compose_udf = make_arrow_udf(
        lambda pattern: _step_to_rows(search.compose_steps(parse_pattern(pattern))),
        _STEP_SCHEMA,
    )
    states = _find_boundary_states(
        enriched.select(*part_key, compose_udf("pattern").alias("step")),
        max_parts,
        block_size,
    )
    return enriched.join(states, part_key)


def _find_boundary_states(
    steps: DataFrame, max_parts: int, block_size: int
) -> DataFrame:
    """Find each part's ``start`` and ``end`` states on the minimum-cost path through the per-part ``steps``."""
    blocks = save(
        steps.groupBy("conv", F.expr(f"part div {block_size} AS block"))
        .agg(F.expr("sort_array(collect_list(struct(part, step))).step AS steps"))
        .withColumnRenamed("block", "part")
    )
    if max_parts > block_size:
        compose_udf = make_arrow_udf(
            lambda rows: _step_to_rows(search.compose_steps(_rows_to_steps(rows))),
            _STEP_SCHEMA,
        )
        block_steps = blocks.select("conv", "part", compose_udf("steps").alias("step"))
        blocks = blocks.join(
            _find_boundary_states(
                block_steps, math.ceil(max_parts / block_size), block_size
            ),
            ["conv", "part"],
        )
    else:
        blocks = blocks.withColumns({"start": F.lit(NOTHING), "end": F.lit(ASSISTANT)})
    path_udf = make_arrow_udf(
        lambda rows, *endpoints: [
            move.state
            for move in search.find_min_cost_path(_rows_to_steps(rows), *endpoints)
        ],
        "ARRAY<INT>",
    )
    return (
        blocks.withColumn("way", path_udf("steps", "start", "end"))
        .selectExpr("conv", "part", "start", "way", "posexplode(way) AS (nth, end)")
        .selectExpr(
            "conv",
            f"part * {block_size} + nth AS part",
            "coalesce(get(way, nth - 1), start) AS start",
            "end",
        )
    )


def _make_pattern_parser(costs: EditCosts) -> Callable[[str], list[Step]]:
    """Return a function that parses a pattern (one role and one fault character per turn) into search steps."""
    steps_by_code = {
        (initial, (fault or _NONE)[0]): search.turn_step(initial, fault, costs)
        for initial in f"sua{_NONE}"
        for fault in (None, *FAULTS)
    }
    steps_by_code[tuple(_END)] = search.closing_step(costs)
    return lambda pattern: [steps_by_code[code] for code in batched(pattern, 2)]


def _repair(
    steps: list[Step], start: int, end: int
) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Return the cost, the audit string, and each repaired turn's original index and newly assigned role."""
    moves = search.find_min_cost_path(steps, start, end)
    audit = "".join(move.edits for move in moves)
    indices = count()
    roles = (role for move in moves for role in move.roles)
    indexed_edits = [(edit, None if edit == "I" else next(indices)) for edit in audit]
    output_turns = [
        (index, None if edit == "K" else next(roles))
        for edit, index in indexed_edits
        if edit != "D"
    ]
    return sum(move.cost for move in moves), audit, output_turns


def _step_to_rows(step: Step) -> list[list[tuple[int, int]]]:
    return [[(move.state, move.cost) for move in moves] for moves in step]


def _rows_to_steps(rows: list[list[list[dict]]]) -> list[Step]:
    return [[[Move(**move) for move in moves] for moves in step] for step in rows]
