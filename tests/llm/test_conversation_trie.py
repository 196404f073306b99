"""The prefix tree of conversations."""

from __future__ import annotations

import hashlib
import random

from tarifflow.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def rows_of(conversations):
    """Made-up conversations, each a list of one-word turns, as rows in mixed order."""
    rows = [(c, t, "user" if t % 2 else "assistant", text, "x") for c, turns in conversations.items() for t, text in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return rows


def test_small_tree(spark):
    talks = {1: ["hi", "how are"], 2: ["hi", "how are", "fine"], 5: ["hi", "how are", "fine"], 7: ["bye"]}
    frame = spark.createDataFrame(rows_of(talks), SCHEMA)
    trie = conversation_trie.prefix_trie(frame, spark.createDataFrame([(3,), (7,), (None,)], "conv_id long"))
    sha = lambda ids: hashlib.sha256(ids.encode()).hexdigest()
    assert sorted(map(tuple, trie.nodes.collect())) == [
        (1, 0, None, 5, 2, 2, 2 + 4 + 1, sha("3")), (1, 1, 1, 3, 1, 1, 2 + 4 + 1, sha("")),
        (1, 2, 1, 3, 1, 1, 4 + 1, sha("1")), (2, 3, 1, 2, 0, 1, 1, sha("2,5")), (7, 1, 1, 1, 0, 1, 0, sha("7"))]
    assert sorted(map(tuple, trie.ends.collect())) == [(1, 0, 3), (1, 2, 1), (2, 3, 2), (2, 3, 5), (7, 1, 7)]


def test_long_conversations_are_split(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BLOCK", 3)
    talks = {1: ["a"] * 40, 2: ["a"] * 33 + ["b"] * 7, 3: ["a"] * 20}
    found = {(r.conv_id, r.depth): r for r in conversation_trie.prefix_trie(spark.createDataFrame(rows_of(talks), SCHEMA)).nodes.collect()}
    assert len(found) == 1 + 40 + 7
    assert [found[1, d].n_convs for d in (0, 20, 21, 33, 34)] == [3, 3, 2, 2, 1]
    assert found[1, 0].saved_tokens == 2 * 20 + 13 and found[1, 30].saved_tokens == 4


def test_odd_rows(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).nodes.count() == 0
    # Rows made up for this test: nulls in every column, repeated rows, a very long text.
    odd = [(4, None, None, None, None), (4, 2, "user", "x " * 100000, None), (4, 2, "user", "x " * 100000, None), (None, 1, "user", "lost", None),
           (9, None, "", "", None), (9, 2, "user", "x " * 100000, None), (9, 2, "user", "x " * 100000, None)]
    nodes = conversation_trie.prefix_trie(spark.createDataFrame(odd, SCHEMA)).nodes.collect()
    assert sorted((r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in nodes) == [(4, 0, 2, 200000), (4, 1, 2, 200000), (4, 2, 2, 200000), (4, 3, 2, 100000)]
