"""The conversation trie against brute force. All chat turns are made up for the test."""

import hashlib
import random

import pytest

from sparkwright.llm import conversation_trie


def brute_force(conversations):
    """The nodes of ``{conv_id: [(role, text), ...]}``."""
    members, children, below = {}, {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    rows = []
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        found = [below[c] for c in children.get(node, [])]
        below[node] = sum(f[0] for f in found) or 1, saved + sum(f[1] for f in found)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(found), *below[node],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("cells", [1, 40, 1 << 19])
def test_trie_equals_brute_force_wherever_it_is_cut(spark, monkeypatch, cells):
    monkeypatch.setattr(conversation_trie, "MATRIX_CELLS", cells)
    monkeypatch.setattr(conversation_trie, "IDS_AT_ONCE", 7)
    draw = random.Random(cells)
    conversations = {i: [(draw.choice(["user", "assistant"]), draw.choice(["", "hi", "é 字"])) for _ in range(draw.choice([1, 2, 3, 7]))] for i in range(160)}
    conversations |= {i: [("user", "hi"), ("assistant", "same for all")] for i in range(200, 320)}  # copies
    conversations |= {-4: [("user", str(i)) for i in range(300)], 900: [("user", str(i)) for i in range(299)]}  # long
    rows = [(c, t, role, text or None, "extra") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    found = conversation_trie.prefix_trie(conversation_trie.conversation_turns(table))
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(conversations)


def test_turnless_conversations_and_empty_tables(spark):
    turns = conversation_trie.conversation_turns(spark.createDataFrame([(1, None, None, None), (None, 1, "user", "x")],
                                                                       "conv_id long, turn long, role string, text string"))
    cut = turns.selectExpr("conv_id", "slice(turns, 1, 0) as turns")
    assert sorted(map(tuple, conversation_trie.prefix_trie(cut).collect())) == brute_force({1: []})
    assert sorted(map(tuple, conversation_trie.prefix_trie(turns).collect()), key=str) == brute_force({1: [("", "")]})
    assert conversation_trie.prefix_trie(turns.limit(0)).count() == 0
