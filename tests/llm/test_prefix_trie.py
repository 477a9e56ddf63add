"""The conversation trie against plain dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from crashlens.llm.prefix_trie import prefix_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    rows = set()
    for node, found in members.items():
        ended = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(node))
        subtree = list(below(node))
        rows.add((
            min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children[node]),
            sum(not children[n] for n in subtree), sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n),
            hashlib.sha256(ended.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("shard_conversations", [3, 64, 10_000])
def test_trie_matches_plain_dictionaries(spark, shard_conversations):
    made_up = random.Random(6)
    said = [("user", "hi"), ("user", "hé日"), ("assistant", ""), ("user", "long " * 200), ("", ""), ("user", "1"), ("use", "r1")]
    conversations = {
        made_up.randint(-50, 10**6): made_up.choices(said, k=made_up.choice([0, 1, 1, 2, 3, 5])) for _ in range(400)
    }
    conversations[7] = said * 60  # one that goes on much longer than all others
    rows = [(c, None if i == 0 else i, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    made_up.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    found = prefix_trie(turns, ids, shard_conversations=shard_conversations).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == plain_trie(conversations)


def test_trie_of_few_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(4,), (3,)], "conv_id long")
    assert prefix_trie(turns).collect() == []
    assert {tuple(row) for row in prefix_trie(turns, ids).collect()} == plain_trie({3: [], 4: []})
