import random
from collections import defaultdict
from hashlib import sha256

from panelflow.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """The same rows from a dictionary of all beginnings."""
    members, children = defaultdict(list), defaultdict(int)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    leaves, saved = defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, ids in members.items():
        words = len(path[-1][1].split()) if path else 0
        for d in range(len(path) + 1):
            leaves[path[:d]] += children[path] == 0
            saved[path[:d]] += (len(ids) - 1) * words
    return sorted((
        ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), children[path], leaves[path], saved[path],
        sha256(",".join(str(c) for c in ids if len(conversations[c]) == len(path)).encode()).hexdigest(),
    ) for path, ids in members.items())


def rows_of(spark, conversations, ids=None):
    turns = [(c, t, role, text, "x") for c, path in conversations.items() for t, (role, text) in enumerate(path)]
    random.Random(1).shuffle(turns)
    named = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    return sorted((tuple(r) for r in trie.prefix_trie(spark.createDataFrame(turns, SCHEMA), named).collect()), key=lambda r: r[:2])


def by_start(rows):
    return sorted(rows, key=lambda r: r[:2])


def test_equals_a_dictionary_of_all_beginnings(spark):
    # Invented turns; few choices make the conversations branch and end inside one another.
    r = random.Random(4)
    said = [("user", "a b"), ("assistant", "a b"), ("user", "hello you there"), ("user", "")]
    made = {c * 7 % 1009: [r.choice(said) for _ in range(r.randint(1, 6))] for c in range(400)}
    made[3] = [("user", "long")] * 300
    made[5000] = [("user", "long")] * 299
    assert rows_of(spark, made) == by_start(plain_trie(made))


def test_bitmaps_of_one_shard():
    paths = [[b"%16d" % (i >> d) for d in (3, 2, 1, 0)] for i in range(16)]
    assert sorted((n.depth, trie.positions(n.members).tolist()) for n in trie.nodes(paths)) == sorted(
        (d, list(range(lo, lo + 16 // width))) for d, width in enumerate((1, 2, 4, 8, 16)) for lo in range(0, 16, 16 // width))


def test_nulls_ties_empty_conversations_and_no_rows(spark):
    rows = [(1, None, None, "x", "d"), (1, 1, "", "y", "d"), (1, 1, "", "y", "d"), (2, 0, "", "x", "d"), (None, 0, "user", "lost", "d")]
    ids = spark.createDataFrame([(9,), (None,), (1,)], "conv_id long")
    found = by_start(tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect())
    assert found == by_start(plain_trie({1: [("", "x"), ("", "y"), ("", "y")], 2: [("", "x")], 9: []}))
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
