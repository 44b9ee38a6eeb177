"""The trie of conversations, against one built by hand."""

import hashlib
import random
from collections import Counter, defaultdict

from tickvault.llm import dialogue_trie


def by_hand(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for key, turns in conversations.items():
        ends[turns].append(key)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, who in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(who) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (min(who), len(node), min(members[node[:-1]]) if node else -1, len(who), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, who in members.items())


def found(df):
    return sorted(tuple(-1 if c is None else c for c in r) for r in df.collect())


def test_trie_matches_brute_force(spark):
    rng = random.Random(13)
    # Made-up turns from a small stock, so that many conversations share beginnings or are equal.
    stock = [("user", "hi"), ("assistant", "hello there"), ("", ""), ("user", "é😀"), ("user", "x" * 50)]
    conversations = {rng.randint(-9000, 9000): tuple(rng.choices(stock, k=rng.choice([1, 2, 3, 5]))) for _ in range(400)}
    conversations |= {key: (stock[0], stock[3]) for key in range(10_000, 13_000)} | {20_000: tuple(rng.choices(stock, k=900)), 20_001: (), 20_002: ()}
    rows = [(key, i or None, role or None, text or None, "x", 1) for key, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, high string, depth int").repartition(5)
    listed = spark.createDataFrame([(key, 1) for key in conversations], "conv_id long, depth int")
    assert found(dialogue_trie.build_trie(table, listed)) == by_hand(conversations)


def test_rows_without_conversation_and_repeated_turns(spark):
    rows = [(None, 1, "user", "lost"), (1, 1, "user", "a"), (1, 1, "user", "a"), (2, 1, "user", "a"), (2, 2, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    turn = ("user", "a")
    assert found(dialogue_trie.build_trie(table)) == by_hand({1: (turn, turn), 2: (turn, turn)})
    assert dialogue_trie.build_trie(table.limit(0)).count() == 0
