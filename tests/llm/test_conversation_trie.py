"""The prefix trie of conversations against plain Python on small made-up turns."""

import hashlib
import random

from rentscope.llm.conversation_trie import FastTrie, prefix_trie, two_fattest

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(conversations):
    """``conversations``: id to its list of (role, text)."""
    members = {}
    for one, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(one)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [one for one in below if not any(len(x) == len(one) + 1 and x[: len(one)] == one for x in below)]
        saved = sum((len(members[one]) - 1) * len(one[-1][1].split()) for one in below if one)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_conversations():
    """Made-up chat turns with common beginnings, repeated conversations and some without turns."""
    draw = random.Random(3)
    turns = [("user", "hello there"), ("user", "x"), ("assistant", "one two three"), ("", ""), ("user", "")]
    found = {number: [draw.choice(turns[: draw.randint(1, 5)]) for _ in range(draw.choice([0, 1, 2, 3, 9, 17]))]
             for number in range(120)}
    found |= {200 + number: list(found[5]) for number in range(9)}
    return found


def test_trie_matches_plain_python(spark):
    conversations = made_conversations()
    rows = []
    for one, turns in conversations.items():
        for place, (role, text) in enumerate(turns):
            # An empty role or text may be missing, and so may the number of the first turn.
            rows.append((one, place or None, role or None, text if one % 2 else text or None, "own"))
    rows.append((None, 1, "user", "nobody's", "own"))
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(one,) for one in conversations], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids).collect()
    assert len(got) == len(set(got))
    assert {tuple(row) for row in got} == expected(conversations)


def test_no_conversations_have_no_beginnings(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_exit_nodes_are_the_longest_shared_beginnings():
    draw = random.Random(11)
    trie, seen = FastTrie(), []
    for number in range(400):
        path = [0]
        for _ in range(draw.randint(0, 20)):
            path.append(hash((path[-1], draw.choice("ab") if len(path) < 7 else draw.choice("aaaaab"))))
        shared = max((sum(x == y for x, y in zip(path, other)) - 1 for other in seen), default=0)
        assert trie.exit_node(path)[1] == shared
        trie.insert(path, number)
        seen.append(path)


def test_two_fattest():
    for low in range(40):
        for high in range(low + 1, 41):
            best = max(range(low + 1, high + 1), key=lambda number: number & -number)
            assert two_fattest(low, high) == best
