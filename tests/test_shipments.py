"""Duty on shipped lines. All orders and clients are made up for the test."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tarifflow.plans import shipments
from tarifflow.sources import tables


def test_claims_go_to_more_tasks_and_count_their_orders(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(tables, "TASK_ROWS", 5)
    lines = [(order, line, 4 * line, 100.0, 0.5, date(1995 + line % 2, 1, 1)) for order in range(30) for line in range(1, 5)]
    lines += [(None, 1, 4, 100.0, 0.5, date(1995, 1, 1)), (99, 1, 4, 100.0, 0.5, None)]
    for name, rows, schema in (
            ("lineitem", lines, "l_orderkey long, l_linenumber int, l_partkey long, l_extendedprice double, l_tax double, l_shipdate date"),
            ("part", [(4 * k, 1) for k in range(1, 5)], "p_partkey long, p_size int"),
            ("orders", [(order, order % 3) for order in range(30)], "o_orderkey long, o_custkey long"),
            ("customer", [(0, "a"), (1, "b")], "c_custkey long, c_name string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = shipments.client_reclaim_statement(spark, str(tmp_path))
    found.explain()
    assert re.search(r"hashpartitioning\(l_orderkey#\d+L?, 25\)", capsys.readouterr().out)
    rows = {(r.client, r.year): r for r in found.collect()}
    assert {k: (r.name, r.orders, r.lines) for k, r in rows.items()} == {
        (0, 1995): ("a", 10, 20), (0, 1996): ("a", 10, 20), (1, 1995): ("b", 10, 20), (1, 1996): ("b", 10, 20),
        (2, 1995): (None, 10, 20), (2, 1996): (None, 10, 20), (None, 1995): (None, 0, 1), (None, None): (None, 1, 1)}
    assert all(r.paid == 50.0 * r.lines and r.reclaim == pytest.approx(r.paid - r.owed) for r in rows.values())
