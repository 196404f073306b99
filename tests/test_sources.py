"""Landed files and state: CSV records, encodings, CSV dialects, JSON state,
stage tables, and the streaming fold across a restart."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import shutil
import tempfile

import duckdb
import pytest
from tarifflow.sources import  state_json
from tarifflow.streaming import vat_state as stream


def python_records(content: bytes):
    if content.startswith(b"\xef\xbb\xbf"):
        text, enc = content[3:].decode("utf-8"), "utf-8"
    else:
        try:
            text, enc = content.decode("utf-8"), "utf-8"
        except UnicodeDecodeError:
            text, enc = content.decode("cp1252"), "windows-1252"
    return enc, [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def test_state_json_round_trip_and_corrupt(spark):
    df = spark.createDataFrame([("0101", "13%"), ("0202", None), ("x\"y", "é")], "tax_id string, vat_rate string")
    path = os.path.join(tempfile.mkdtemp(prefix="json-"), "state")
    state_json.export_state_json(df, path, files=2)
    back = sorted(tuple(r) for r in state_json.import_state_json(spark, path).collect())
    assert back == sorted(tuple(r) for r in df.collect())
    assert state_json.import_state_json(spark, path + "-missing").count() == 0
    bad = tempfile.mkdtemp(prefix="json-bad-")
    with open(os.path.join(bad, "part-0.txt"), "w") as fh:
        fh.write("{not json")  # made-up corrupt state file
    with pytest.raises(Exception):
        state_json.import_state_json(spark, bad).collect()


def test_stream_restart_equals_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    pages = spark.read.parquet(os.path.join(root, "fetched_pages.parquet"))
    saved = spark.read.parquet(os.path.join(root, "vat_state.parquet"))
    want = sorted(tuple(r) for r in stream.batch_state(saved, pages).collect())
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    # Land the table as several files in landed_at order; the stream reads
    # them one file per micro-batch.
    days = pages.select("landed_at").orderBy("landed_at").collect()
    cut = [days[len(days) * k // 4].landed_at for k in range(1, 4)]
    bounds = [dt.datetime.min] + cut + [dt.datetime.max]
    for k in range(4):
        part = pages.filter((pages.landed_at >= bounds[k]) & (pages.landed_at < bounds[k + 1]))
        part.coalesce(1).write.parquet(os.path.join(work, f"batch{k}"))
    os.makedirs(landing)

    def land(k):
        src = os.path.join(work, f"batch{k}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(src, f), os.path.join(landing, f"b{k}-{f}"))

    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    land(0)
    land(1)
    stream.run_stream(spark, landing, saved, out, ckpt, max_files=1)
    land(2)
    land(3)
    final = stream.run_stream(spark, landing, saved, out, ckpt, max_files=1)
    assert sorted(tuple(r) for r in final.collect()) == want
    replay = stream.run_stream(spark, landing, saved, out, ckpt, max_files=1)
    assert sorted(tuple(r) for r in replay.collect()) == want


def test_stream_reads_a_file_or_a_folder_and_continues(spark, data_dir, tmp_path):
    from tarifflow.plans.vat_stream import vat_state_stream
    root = os.path.join(data_dir, "sf0.001")
    pages, saved = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("fetched_pages", "vat_state"))
    want = sorted(map(tuple, stream.batch_state(saved, pages).collect()))
    assert sorted(map(tuple, vat_state_stream(spark, root).collect())) == want
    pages.repartition(3).write.parquet(f"{tmp_path}/fetched_pages.parquet")
    saved.write.parquet(f"{tmp_path}/vat_state.parquet")
    for _ in range(2):
        assert sorted(map(tuple, vat_state_stream(spark, str(tmp_path), f"{tmp_path}/run").collect())) == want


def test_rejects_keep_rows_and_reason(spark):
    from tarifflow.plans import documents as D
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "u1", "s", 200, None, t, t, "<p>ok</p>"), (2, "u1", "s", 503, "busy", t, t, None),
            (3, "u2", "s", 200, None, t, t, "  \n "), (4, "u3", "s", 200, None, t, t, None),
            (5, "u4", "s", 404, "gone", t, t, "<p>not found</p>")]
    pages = spark.createDataFrame(rows, "fetch_id long, url string, source string, http_status int, error string, "
                                        "fetched_at timestamp, landed_at timestamp, body string")
    got = {r.fetch_id: (r.reason, r.body) for r in D.rejects(pages).collect()}
    assert got == {2: ("status", None), 3: ("empty", "  \n "), 4: ("empty", None), 5: ("status", "<p>not found</p>")}
    flags = {r.fetch_id: (r.accepted, r.latest) for r in D.ingest(pages).collect()}
    assert flags == {1: (True, True), 2: (False, False), 3: (False, False), 4: (False, False), 5: (False, False)}


def test_pages_are_parsed_once_per_pages_table(spark):
    """A job that asks twice for a source's elements or latest fetches reads
    one stage table; another pages table gets its own. Pages are made up for
    the test."""
    from tarifflow.sources import documents
    t = dt.datetime(2024, 1, 1)
    schema = ("fetch_id long, url string, source string, http_status int, error string, "
              "fetched_at timestamp, landed_at timestamp, body string")
    rows = [(1, "u", "s", 200, None, t, t, "<table><tr><td>a</td></tr></table>"),
            (2, "u", "s", 200, None, t + dt.timedelta(hours=1), t, "<table><tr><td>b</td></tr></table>")]
    pages = spark.createDataFrame(rows, schema)
    first, again = documents.parsed_elements(pages, "s"), documents.parsed_elements(pages, "s")
    assert first is again
    assert documents.latest_fetches(pages, "s") is documents.latest_fetches(pages, ["s"])
    assert {r.fetch_id for r in first.collect()} == {2}
    other = spark.createDataFrame(rows, schema)
    assert documents.parsed_elements(other, "s") is not first
