"""Saved VAT state: what each run adds to the last one, and which result wins."""

from __future__ import annotations

import datetime as dt
from tarifflow.streaming import vat_state as stream

SAVED = "seq long, query_id string, tax_id string, vat_rate string, status string, error string, saved_at timestamp"


def day(text):
    return dt.datetime.fromisoformat(text)


def land(spark, root, rows):
    spark.createDataFrame(rows, SAVED).coalesce(1).write.mode("append").parquet(f"{root}/vat_state.parquet")


JANUARY = [(1, "01", "a", "13%", "ok", None, day("2024-01-02")), (2, "01", "b", None, "error", "x", day("2024-01-31 23:59:59")),
           (3, "01", "c", "Error", "error", "x", day("2024-01-05"))]
MARCH = [(4, "02", "a", "Error: x", "error", "x", day("2024-03-01")), (5, "02", "b", "9%", "ok", None, day("2024-03-02")),
         (6, "02", "d", "N/A", "ok", None, day("2024-03-02")), (7, "02", "e", None, "not_found", None, day("2024-03-09"))]
APRIL = [(8, "03", "a", "13%", "ok", None, day("2024-04-01"))]


def test_the_query_id_comes_from_the_latest_hit(spark):
    saved = spark.createDataFrame([(1, "01", "a", "13%", "ok", None, None), (2, "02", "a", None, "error", None, None),
                                   (3, "03", "b", None, "error", None, None)], SAVED)
    events = [("hit", "a", "77", None, None, day("2024-05-01"), 1), ("hit", "a", "88", None, None, day("2024-05-02"), 2),
              ("result", "a", None, None, "error", day("2024-06-01"), 3), ("result", "c", None, "5%", "ok", day("2024-06-01"), 4)]
    fold = lambda rows: sorted(map(tuple, stream.fold(saved, spark.createDataFrame(rows, stream.EVENT_SCHEMA)).collect()))
    assert fold(events) == [("a", "88", "13%", "ok"), ("b", "03", None, "error"), ("c", None, "5%", "ok")]
    assert fold(events[2:]) == [("a", "02", "13%", "ok"), ("b", "03", None, "error"), ("c", None, "5%", "ok")]
