"""Order-dependent operators against brute force on rows built by the test,
including a hot group that holds most rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tarifflow.operators import ordering


def rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        doc = "hot" if rnd.random() < 0.6 else f"d{rnd.randint(0, 20)}"
        out.append((i, doc, rnd.randint(0, 30), rnd.random() < 0.05))
    return out


def test_renumber_global_and_grouped(spark):
    data = rows()
    df = spark.createDataFrame(data, "id long, doc string, page int, hit boolean")
    got = {r.id: r.n for r in ordering.renumber(df, ["doc", "page", "id"], "n").collect()}
    want = {r[0]: i for i, r in enumerate(sorted(data, key=lambda r: (r[1], r[2], r[0])))}
    assert got == want
    got = {r.id: r.n for r in ordering.renumber(df, ["page", "id"], "n", partition_by=["doc"]).collect()}
    want = {}
    for doc in {r[1] for r in data}:
        for i, r in enumerate(sorted((r for r in data if r[1] == doc), key=lambda r: (r[2], r[0]))):
            want[r[0]] = i
    assert got == want


def test_rows_after_match(spark):
    data = rows()
    df = spark.createDataFrame(data, "id long, doc string, page int, hit boolean")
    got = {r.id for r in ordering.rows_after_match(df, F.col("hit"), ["page", "id"], ["doc"], 5).collect()}
    want = set()
    for doc in {r[1] for r in data}:
        seq = sorted((r for r in data if r[1] == doc), key=lambda r: (r[2], r[0]))
        for i, r in enumerate(seq):
            if r[3]:
                want.update(x[0] for x in seq[i:i + 6])
    assert got == want


def test_take_pages_until(spark):
    # Pages 1-4 hold 2, 1, 0, 3 rows: pages 1 and 2 are kept.
    df = spark.createDataFrame([(1, 1, 2), (1, 2, 1), (1, 3, 0), (1, 4, 3), (2, 1, 1)], "k int, page int, n int")
    kept = ordering.take_pages_until(df, "k", "page", F.col("n") == 0)
    assert sorted((r.k, r.page) for r in kept.collect()) == [(1, 1), (1, 2), (2, 1)]


def test_zip_and_slice(spark):
    left = spark.createDataFrame([(i * 3, f"c{i}") for i in range(7)], "a long, code string")
    right = spark.createDataFrame([(i * 5, f"r{i}") for i in range(4)], "b long, v string")
    got = sorted((r.i, r.code, r.v) for r in ordering.zip_rows(left, right, ["a"], ["b"]).collect())
    assert got == [(i, f"c{i}", f"r{i}" if i < 4 else None) for i in range(7)]
    sl = sorted((r.pos, r.code) for r in ordering.slice_rows(left, ["a"], 2, 3).collect())
    assert sl == [(2, "c2"), (3, "c3"), (4, "c4")]
