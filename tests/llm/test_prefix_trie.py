"""The trie of first turns against one built in memory, on conversations made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from wattframe.llm import prefix_trie as module
from wattframe.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def in_memory(rows, others=()):
    turns = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, own in turns.items():
        path = tuple(t[2:] for t in sorted(own))
        for d in range(len(path) + 1):
            members[path[:d]].append((conv, len(path) == d))
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path in members:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(members[path]) - 1) * words
    return sorted((min(who)[0], len(path), min(members[path[:-1]])[0] if path else None, len(who), children[path],
                   leaves[path], saved[path],
                   hashlib.sha256(",".join(str(c) for c, end in sorted(who) if end).encode()).hexdigest())
                  for path, who in members.items())


def found(df):
    return sorted(tuple(r) for r in df.select(*COLUMNS).collect())


def test_totals_equal_those_of_a_trie_in_memory(spark, monkeypatch):
    rng, rows = random.Random(5), []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 3, 40, 70])):
            same = turn < rng.choice([0, 5, 30])
            rows.append((conv, turn * 2, "user", "a b" if same else f"x{rng.randrange(3)} y"))
    monkeypatch.setattr(module, "HEIGHT", 3)  # four levels of bands
    monkeypatch.setattr(module, "TURNS_TOGETHER", 7)
    monkeypatch.setattr(module, "IDS_TOGETHER", 2)
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == in_memory(rows)


def test_nulls_ties_repeated_rows_and_conversations_without_turns(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a\tb  c"), (1, 0, "user", "a\tb  c"), (2, None, "", ""),
            (2, 5, "user", "a\tb  c"), (3, 1, "user", "z"), (3, 1, "bot", "z"), (4, 1, "bot", "z"), (4, 2, "user", "z"),
            (None, 1, "user", "lost"), (None, None, None, None), (-7, 3, "user", "word " * 30_000)]
    more = spark.createDataFrame([(9,), (1,), (9,), (None,)], "conv_id long")
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("kept") for c in ("depth", "key", "line", "block")})
    nodes = found(prefix_trie(turns, more))
    expected = in_memory(rows, others=(9, 1))
    assert len(nodes) == len(expected)
    # Turns 3 and 4 hold the same two rows; which comes first among rows of one turn is not specified.
    assert [n for n in nodes if n[0] not in (3, 4)] == [n for n in expected if n[0] not in (3, 4)]


def test_empty_table_has_no_nodes(spark):
    assert found(prefix_trie(spark.createDataFrame([], SCHEMA))) == []
