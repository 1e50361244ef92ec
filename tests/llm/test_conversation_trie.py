"""The conversation trie compared with one built from nested loops. All chat turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from tunefair.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def expected_nodes(conversations):
    members = defaultdict(list)
    for i, turns, _ in conversations:
        if i is not None:
            turns = tuple((role or "", text or "") for role, text in turns or [])
            for depth in range(len(turns) + 1):
                members[turns[:depth]].append((i, len(turns)))
    rows = []
    for node, own in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        is_leaf = lambda x: not any(len(o) == len(x) + 1 and o[: len(x)] == x for o in subtree)
        ends = ",".join(str(i) for i, n in sorted(own) if n == len(node))
        rows.append((
            min(own)[0], len(node), min(members[node[:-1]])[0] if node else None, len(own), sum(len(o) == len(node) + 1 for o in subtree),
            sum(map(is_leaf, subtree)), sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in subtree if o), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=repr)


def made_conversations():
    rng = random.Random(11)
    says = [("user", "hé"), ("assistant", "hello"), ("user", None), (None, "ok"), ("user", "a longer question")]
    rows = [(i, [rng.choice(says) for _ in range(rng.randrange(6))], "clash") for i in range(400)]
    opening = [("system", f"rule {i}") for i in range(12)]  # a long opening that many share
    rows += [(1000 + i, opening + rng.choices(says, k=i % 4), "clash") for i in range(120)]
    rows += [(2000 - i, opening[:5], "clash") for i in range(30)]
    return rows + [(3000, None, None), (None, opening, None), (7, opening, None), (7, opening, None), (-5, [("user", "hé")], None)]


@pytest.mark.parametrize("container_paths", [3, 40, 1000])
def test_nodes_equal_nested_loops(spark, container_paths):
    rows = made_conversations()
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), container_paths=container_paths).collect()
    assert sorted(map(tuple, got), key=repr) == expected_nodes(rows)


def test_conversations_without_turns_and_empty_tables(spark):
    docs = spark.createDataFrame([(4, [], None), (2, None, None)], SCHEMA)
    assert [tuple(r) for r in conversation_trie(docs).collect()] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())]
    assert conversation_trie(docs.limit(0)).count() == 0
