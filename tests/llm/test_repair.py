"""Check conversation repairs against an exhaustive search over edits. All turns are synthetic."""

import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkscope.llm.repair import repair_conversations
from linkscope.llm.repair_search import (
    EditCosts,
    find_min_cost_path,
    closing_step,
    suffix_bounds,
    turn_step,
)
from tests.llm.conversations import (
    EDGE_CASE_TURNS,
    group_sorted_turns,
    random_turns,
    sha256,
    reference_faults,
    reference_repair,
    reference_report,
    turn_table,
)
from tests.llm.support import with_clashing_columns
from tests.support import rows

ROLES = ("system", "user", "assistant", "tool")
MANY_TEXTS = (
    "",
    *(
        f"Text {number}{punctuation}"
        for number in range(40)
        for punctuation in (".", "?", "")
    ),
)


def run_repair_search(turns, costs=EditCosts()):
    steps = [
        turn_step(role[:1], fault, costs)
        for (role, _), fault in zip(turns, reference_faults(turns))
    ]
    moves = find_min_cost_path(steps := [*steps, closing_step(costs)])
    assert suffix_bounds(steps)[0] <= sum(move.cost for move in moves)
    return sum(move.cost for move in moves), "".join(move.edits for move in moves)


def test_repair_is_optimal_for_all_short_conversations():
    for length in range(4):
        for turn_templates in product(product(ROLES, ("{}.", "{}", "")), repeat=length):
            turns = [
                (role, template.format(index))
                for index, (role, template) in enumerate(turn_templates)
            ]
            assert run_repair_search(turns) == reference_repair(turns)[:2]


@given(
    st.lists(
        st.tuples(st.sampled_from(ROLES), st.sampled_from(MANY_TEXTS)), max_size=25
    ),
    st.builds(
        EditCosts,
        st.integers(0, 6),
        st.integers(0, 9),
        st.integers(1, 6),
        st.integers(0, 6),
    ),
)
def test_search_is_optimal_for_arbitrary_edit_costs(turns, costs):
    assert run_repair_search(turns, costs) == reference_repair(turns, costs)[:2]


def test_cost_ties_are_broken_by_edit_string_order():
    assert run_repair_search([("user", "a."), ("user", "")]) == (7, "KDI")
    assert run_repair_search([("assistant", "a."), ("user", "b.")]) == (6, "IKKI")


def test_report_and_turns_match_reference_on_random_and_edge_case_rows(spark):
    records = random_turns(2, range(200), 9) + EDGE_CASE_TURNS
    repairs = repair_conversations(with_clashing_columns(turn_table(spark, records)))
    assert rows(repairs.report()) == reference_report(records)
    repaired = group_sorted_turns(rows(repairs.turns()))
    for conv_id, turns in group_sorted_turns(records).items():
        assert tuple(repaired.get(conv_id, ())) == reference_repair(turns)[2]
        assert re.fullmatch(
            "(s?(ua)+)?", "".join(role[0] for role, _ in repaired.get(conv_id, ()))
        )


def test_chunked_repair_of_long_conversations_matches_reference(
    spark, large_data_plans
):
    records = random_turns(3, range(30), 60, MANY_TEXTS) + EDGE_CASE_TURNS
    records += [(-1, turn, "user", "Again.") for turn in range(150)] + [
        (-2, None, "user", "")
    ] * 9
    report_df = repair_conversations(turn_table(spark, records), part_turns=4).report()
    assert rows(report_df) == reference_report(records)


def test_expected_conversations_without_turns_need_no_repair(spark):
    repairs = repair_conversations(turn_table(spark, []))
    assert rows(repairs.report()) == []
    assert rows(repairs.report(turn_table(spark, EDGE_CASE_TURNS[:2]))) == [
        (-7, 0, 0, 0, 0, 0, 0, "", sha256(""))
    ]


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)
