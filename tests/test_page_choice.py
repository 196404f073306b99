"""Which landed pages a job parses, and how its progress is kept."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest

from tarifflow.plans import egypt
from tarifflow.sources import documents, markup, state_json

PAGES = "fetch_id long, url string, source string, http_status int, error string, fetched_at timestamp, landed_at timestamp, body string"


def fetch(number, url, source, body, status=200):
    at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=number)
    return number, url, source, status, None if status == 200 else "failed", at, at, body


def test_superseded_pages_are_not_parsed(spark):
    rows = [fetch(k, f"u{k % 5}", "au_chapter", f"<p>{k}</p>") for k in range(20)] + [fetch(30, "u0", "au_chapter", None, 500), fetch(31, "u1", "other", "<p>31</p>")]
    pages, seen = spark.createDataFrame(rows, PAGES), []

    def extractor(docs):
        seen.extend(r.fetch_id for r in docs.select("fetch_id").collect())
        return markup.html_elements(docs)

    found = documents.extract_latest(pages, "au_chapter", extractor)
    assert sorted(seen) == sorted({r.fetch_id for r in found.collect()}) == [16, 17, 18, 19]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("LeftSemi")


def test_more_winners_than_may_be_sent(spark, monkeypatch):
    monkeypatch.setattr(documents, "SENT_IDS", 1)
    pages = spark.createDataFrame([fetch(k, f"u{k % 2}", "au_chapter", f"<p>{k}</p>") for k in range(6)], PAGES)
    assert {r.fetch_id for r in documents.extract_latest(pages, "au_chapter", markup.html_elements).collect()} == {4, 5}


def test_a_stopped_tax_lookup_goes_on(spark, tmp_path, monkeypatch):
    # Made-up responses: one rate, nothing found, a failure, and no response.
    items = f"<item><accountName>{egypt.AR_IMPORT}</accountName><description>5%</description></item><item><ACCOUNTNAME>{egypt.AR_VAT}</ACCOUNTNAME><description>14%</description></item>"
    url = egypt.EG_TAX_URL.replace("{code}", "%s")
    spark.createDataFrame([fetch(1, url % "0101210010", "eg_tax", f"<response><code>0101210010</code><description>horses</description>{items}</response>"),
                           fetch(2, url % "0101210020", "eg_tax", "<response></response>"), fetch(3, url % "0101210030", "eg_tax", None, 500)], PAGES
                          ).write.parquet(str(tmp_path / "fetched_pages.parquet"))
    codes = [" 0101210010 ", "0101210020", "0101210030", "0101210040", "0101210010", "123"]
    spark.createDataFrame([(k, "eg_tax", code, None) for k, code in enumerate(codes)], "request_id long, job string, code string, requested_at timestamp"
                          ).write.parquet(str(tmp_path / "requested_codes.parquet"))
    expected = [("0101210010", "horses", "5%", None, "14%", "ok"), ("0101210020", None, None, None, None, "not_found"),
                ("0101210030", None, None, None, None, "error"), ("0101210040", None, None, None, None, "error")]
    lookup, calls = egypt.code_taxes, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return lookup(*args)

    monkeypatch.setattr(egypt, "code_taxes", stopping)
    with pytest.raises(RuntimeError):
        egypt.egypt_taxes(spark, str(tmp_path), str(tmp_path / "out"), batches=4)
    found = egypt.egypt_taxes(spark, str(tmp_path), str(tmp_path / "out"), batches=4)
    assert sorted(map(tuple, found.collect())) == expected and len(calls) == 5


@pytest.mark.parametrize("harm", ["empty", "cut", "missing"])
def test_incomplete_json_state_is_an_error(spark, tmp_path, harm):
    path = str(tmp_path / "state")
    rates = {f"{k:04}": None if k % 3 == 0 else f"{k}%" for k in range(50)}
    state_json.export_state_json(spark.createDataFrame(list(rates.items()), "tax_id string, vat_rate string"), path, files=3)
    assert {r.tax_id: r.vat_rate for r in state_json.import_state_json(spark, path).collect()} == rates
    part = sorted(glob.glob(f"{path}/part-*"))[0]
    text = open(part, encoding="utf-8").read()
    for checksum in glob.glob(f"{path}/.*.crc"):
        open(checksum, "wb").close()
    # A file that is whole JSON but lost its entries stands for a missing one.
    with open(part, "w", encoding="utf-8") as file:
        file.write({"empty": "", "cut": text[:len(text) // 2], "missing": "{}"}[harm])
    with pytest.raises(Exception, match="corrupt state file"):
        state_json.import_state_json(spark, path).collect()
