"""Repair plans against a search through all edits, and against a plain one turn by turn for long conversations."""

import heapq
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from batchwise.llm import turn_plans


def cheapest(turns: str) -> tuple[int, str]:
    """By cost, then text: the first complete repair that a search over single edits meets."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        state = (at, roles[-1:])
        if state in seen:
            continue
        seen.add(state)
        steps = [(5, "I", 0, r) for r in "ua"]
        if at < len(turns):
            role, fault = divmod(ord(turns[at]) - 65, 4)
            steps.append((2, "D", 1, ""))
            if fault not in (1, 2):
                more = 5 * (fault == 3)
                steps += [(1 + more, "R", 1, r) for r in "ua"] + [(more, "K", 1, "sua?"[role])]
        for price, edit, step, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + price, audit + edit, at + step, roles + role))


conversations = st.lists(st.text(st.sampled_from(turn_plans.LETTERS), max_size=9), max_size=12)


@settings(max_examples=300, deadline=None)
@given(conversations)
def test_plans_are_the_cheapest_and_least(found):
    plans = turn_plans.plan_repairs(found)
    assert [(plan.cost, plan.audit) for plan in plans] == [cheapest(turns) for turns in found]
    for turns, plan in zip(found, plans):
        roles = [(ord(turn) - 65) // 4 for turn in turns]
        assert plan.illegal == sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in zip(roles, roles[1:]))
        assert plan[:3] == tuple(sum((ord(turn) - 65) % 4 == fault for turn in turns) for fault in (1, 2, 3))
        places, names = turn_plans.kept_turns(turns, plan.audit)
        new = "".join((name or turn_plans.ROLES[(ord(turns[place or 0]) - 65) // 4])[0] for place, name in zip(places, names))
        assert re.fullmatch("(s?(ua)+)?", new)


def test_long_conversations():
    draw = random.Random(3)
    long = ["".join(draw.choices("AEIGKM", k=3000)), "EI" * 50_000, "E" * 9999, "".join(draw.choices(turn_plans.LETTERS, k=2000))]
    plans = turn_plans.plan_repairs(long)
    assert [(plan.cost, plan.audit) for plan in plans[2:]] == [cheapest(turns) for turns in long[2:]]
    assert (plans[0].cost, plans[0].audit) == cheapest(long[0])
    assert (plans[1].cost, plans[1].audit) == (0, "K" * 100_000)
