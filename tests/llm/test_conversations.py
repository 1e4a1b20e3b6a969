"""Conversation repair against a search of all edits."""

import heapq
import itertools

import pytest

from feedscore.llm.conversations import END, START, best_edits, repair_conversations, solved_turn

SCHEMA = "conv_id long, turn long, role string, text string, cost string, said string"


def cheapest(word):
    """(cost, audit) by trying edits in order of cost; the roles so far decide what may follow."""
    todo = [(0, "", 0, "")]
    while todo:
        cost, audit, at, roles = heapq.heappop(todo)
        rest = roles[1:] if roles.startswith("s") else roles
        if at == len(word) and (roles == "" or rest and len(rest) % 2 == 0):
            return cost, audit
        due = "au"[len(rest) % 2 == 0]
        if len(roles) < len(word) + 3:
            heapq.heappush(todo, (cost + 2, audit + "I", at, roles + due))
        if at < len(word):
            heapq.heappush(todo, (cost + 3, audit + "D", at + 1, roles))
            own, extra = word[at].lower(), word[at].isupper()
            if own != "x":
                heapq.heappush(todo, (cost + 2 + extra, audit + "R", at + 1, roles + due))
                if own == due or own == "s" and not roles:
                    heapq.heappush(todo, (cost + extra, audit + "K", at + 1, roles + own))


@pytest.mark.parametrize("length", range(5))
def test_every_short_conversation_gets_the_cheapest_edits(length):
    for word in map("".join, itertools.product("suaoxUA", repeat=length)):
        nodes = [END]
        for letter in reversed(word):
            nodes.append(solved_turn(letter, nodes[-1]))
        assert (nodes[-1][START][0], best_edits(word, nodes)[0]) == cheapest(word), word


def test_repair_of_odd_conversations(spark):
    # Turns made up for the test.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
            (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 5, "assistant", "cut off"),
            (3, None, None, None), (3, 1, "tool", "x."), (None, 1, "assistant", "Alone."),
            (4, None, "user", "\n  "), (4, None, "assistant", "Yes!")]
    rows += [(5, i, "ua"[i % 2], f"Turn {i}.") for i in range(3000)]
    table = spark.createDataFrame([(*row, "a", "b") for row in rows], SCHEMA)
    found = {r.conv_id: r for r in repair_conversations(spark, table).collect()}
    brief = lambda i: tuple(found[i])[1:8]
    assert brief(1) == (0, 0, 0, 0, 0, 0, "KKK")
    assert brief(2) == (4, 0, 1, 1, 1, 4, "KDK")
    assert [tuple(m) for m in found[2].messages] == [("user", "One."), ("assistant", "cut off")]
    assert brief(3) == (0, 1, 0, 0, 1, 6, "DD") and found[3].messages == []
    assert brief(None) == (0, 0, 0, 0, 0, 2, "IK")
    assert [tuple(m) for m in found[None].messages] == [("user", ""), ("assistant", "Alone.")]
    assert found[4].blank == 0 and found[4].truncated == 1 and found[4].gaps == 0
    assert brief(5) == (0, 0, 0, 0, 0, 0, "K" * 3000) and found[5].messages[2999].text == "Turn 2999."
    assert repair_conversations(spark, table.where("false")).count() == 0
