"""Conversation repair against a search of all edits.  All turns are made up for the tests."""

import heapq
import itertools
import random
import re

from hybridrank.llm import conversations

LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest_by_search(turns):
    """The first repair in the order of (cost, audit), tried edit by edit."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and LEGAL.fullmatch(roles):
            return cost, audit
        if re.fullmatch(r"s?(ua)*u?", roles) is None or len(roles) > len(turns) + 3:
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 5, audit + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles))
            if fault not in ("b", "d"):
                more = 5 if fault == "t" else 0
                if initial:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(heap, (cost + 1 + more, audit + "R", at + 1, roles + role))


def test_every_short_conversation_gets_the_cheapest_repair():
    kinds = [("u", ""), ("a", ""), ("s", ""), ("x", ""), ("u", "t"), ("a", "t"), ("a", "b")]
    for n in range(4):
        for turns in itertools.product(kinds, repeat=n):
            assert conversations.cheapest_repair(turns) == cheapest_by_search(turns), turns
    rng = random.Random(3)
    for _ in range(60):
        turns = tuple(rng.choice([*kinds, ("u", ""), ("a", ""), ("", "")]) for _ in range(rng.randint(4, 8)))
        assert conversations.cheapest_repair(turns) == cheapest_by_search(turns), turns


def test_repaired_turns_and_counts(spark):
    rows = [
        (1, 0, "user", "Hi?"), (1, 1, "assistant", "Hello."),
        (2, 0, "system", "Be kind."), (2, 1, "user", "Why?"), (2, 1, "user", "Why?"), (2, 4, "user", "Because!  "),
        (3, 5, "assistant", " \t"), (3, None, None, None),
        (4, 0, "user", "What is"), (4, 1, "assistant", "Fine."),
        (5, None, "user", "A."), (5, None, "tool", "B."),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversations.repair_conversations(table).collect()}
    counts = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in got.items()}
    assert counts == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 0, 1, 0, 2, 3, "KKDR"), 3: (0, 2, 0, 0, 1, 4, "DD"),
        4: (0, 0, 0, 1, 0, 4, "DD"), 5: (0, 0, 0, 0, 1, 2, "RR"),
    }
    assert [tuple(t) for t in got[2].repaired] == [("system", "Be kind."), ("user", "Why?"), ("assistant", "Because!  ")]
    assert got[3].repaired == []
    assert conversations.repair_conversations(table.limit(0)).count() == 0


def test_very_long_conversations_take_time_in_proportion():
    turns = (("u", ""), ("a", ""), ("a", "t"), ("u", "b")) * 5000
    cost, audit = conversations.cheapest_repair(turns)
    assert cost == 20_000 and audit == "KKDD" * 5000
