"""Page extraction: pages rendered by the test from known rows are extracted
back; the expected rows come straight from the rows, not from the parser.
All page text here is made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tarifflow.operators import extract
from tarifflow.sources import documents, markup

T0 = dt.datetime(2024, 1, 1)


def pages_df(spark, rows):
    """rows: (fetch_id, url, source, http_status, body, minutes after T0)."""
    data = [(f, u, s, st, None if st == 200 else "err", T0 + dt.timedelta(minutes=m), T0, b)
            for f, u, s, st, b, m in rows]
    return spark.createDataFrame(data, "fetch_id long, url string, source string, http_status int, "
                                       "error string, fetched_at timestamp, landed_at timestamp, body string")


def elements(spark, rows, source):
    return documents.extract_latest(pages_df(spark, rows), source, markup.html_elements)


def test_table_rows_nearest_table_only(spark):
    rows = [["25", "No", "=-Rings"], ["", "", ""], ["7 &amp; 8", "kg", "line\r\nwrap"]]
    body = ("<html><!-- <table><tr><td>x</td></tr></table> --><script>var t='<td>';</script>"
            "<table><tr><th>h</th></tr>"
            + "".join("<tr>" + "".join(f"<td> {c} </td>" for c in r) + "</tr>" for r in rows)
            + "<tr><td>outer<table><tr><td>head</td></tr><tr><td>inner</td></tr></table></td></tr>"
            + "</table></html>")
    els = elements(spark, [(1, "u1", "au", 200, body, 0)], "au")
    got = {(r.table_no, r.row_no): list(r.cells) for r in extract.table_rows(els).collect()}
    assert got == {
        (0, 1): ["25", "No", "=-Rings"],
        (0, 3): ["7 & 8", "kg", "line wrap"],
        (0, 4): ["outerheadinner"],
        (1, 1): ["inner"],
    }


def test_latest_response_wins_even_when_failed(spark):
    good = "<table><tr><th>h</th></tr><tr><td>a</td></tr></table>"
    rows = [(1, "u1", "au", 200, good, 0), (2, "u1", "au", 500, None, 5),
            (3, "u2", "au", 200, good, 0), (4, "u2", "au", 200, good.replace(">a<", ">b<"), 5)]
    els = elements(spark, rows, "au")
    got = sorted((r.url, r.cells[0]) for r in extract.table_rows(els).collect())
    assert got == [("u2", "b")]


def test_label_blocks_last_wins_direct_text(spark):
    body = ('<div class="span12 content"><strong>Description: </strong>Rings <b>gold</b></div>'
            '<div class="span6 content"><strong>VAT: </strong>14%</div>'
            '<div class="span6 content"><strong>VAT: </strong> 5% </div>'
            '<div class="span6 content"><strong>Unit: </strong></div>')
    els = elements(spark, [(1, "d1", "eg", 200, body, 0)], "eg")
    last = extract.labelled_fields(els, {"unit": "Unit", "vat": "VAT", "fee": "Custom Fee"}).collect()[0]
    assert (last.description, last.unit, last.vat, last.fee) == ("Rings", "", "5%", None)
    first = extract.labelled_fields(els, {"vat": "VAT"}, last=False, value="rest").collect()[0]
    assert (first.description, first.vat) == ("Rings gold", "14%")


def test_agreement_pairs_and_sequential_pairs(spark):
    body = ('<div class="span6 content"><strong>Unit: </strong>kg</div><p class="agree"></p>'
            '<div class="row deals"><div class="span6"><strong>Agreement</strong></div>'
            '<div class="span6"><strong>Rate</strong></div>'
            '<div class="span6">Egypt-A</div><div class="span6">0%</div>'
            '<div class="span6">Egypt-B</div><div class="span6">Free</div>'
            '<div class="span6">Egypt-C</div></div>')
    els = elements(spark, [(1, "d1", "eg", 200, body, 0)], "eg")
    pairs = sorted((r.pos, r.agreement, r.rate) for r in extract.agreement_pairs(els).collect())
    assert pairs == [(0, "Egypt-A", "0%"), (1, "Egypt-B", "Free")]
    seq = sorted((r.pos, r.text) for r in extract.sequential_pairs(els).collect())
    # The 'Unit' block pairs too, so pairs shift: ('Unit: kg', 'Egypt-A'),
    # ('0%', 'Egypt-B'), ('Free', 'Egypt-C'), each cut at 'Egypt'.
    assert seq == [(0, "Egypt-A"), (1, "Egypt-B"), (2, "Egypt-C")]
    joined = extract.join_pairs(extract.agreement_pairs(els),
                                F.concat(F.col("agreement"), F.lit(": "), F.col("rate"))).collect()
    assert joined[0].agreements == "Egypt-A: 0% | Egypt-B: Free"


def test_search_hits_and_classes(spark):
    ok = ('<div id="noResult" style="display: none"></div><div id="result" style="display: block">'
          '<table id="listData"><tbody><tr><td>1</td><td> 0101210010 </td>'
          '<td><a class="showDetailA" name="k1">more</a></td></tr>'
          '<tr><td>2</td><td>0101210020</td><td></td></tr></tbody></table></div>')
    none = '<div id="noResult" style="display: block">none</div><div id="result" style="display: none"></div>'
    nodata = '<div style="display: block"><span>暂无数据</span></div>'
    hidden = '<div id="result" style="display: none"><table id="listData"><tbody><tr><td>1</td><td>9</td></tr></tbody></table></div>'
    hidden_nodata = '<div style="display: none"><span>暂无数据</span></div>'
    rows = [(1, "q1", "s", 200, ok, 0), (2, "q2", "s", 200, none, 0), (3, "q3", "s", 200, nodata, 0),
            (4, "q4", "s", 200, hidden, 0), (5, "q5", "s", 200, hidden_nodata, 0)]
    els = elements(spark, rows, "s")
    hits = sorted((r.url, r.pos, r.tax_id, r.detail_url, r.status)
                  for r in extract.search_hits(els, detail_prefix="D=").collect())
    assert hits == [("q1", 0, "0101210010", "D=k1", "ok"), ("q1", 1, "0101210020", None, "error")]
    classes = {r.url: r.status for r in extract.response_classes(els).collect()}
    assert classes == {"q1": "ok", "q2": "not_found", "q3": "not_found", "q4": "error", "q5": "error"}


def test_detail_cells(spark):
    rows = [(1, "a", "d", 200, '<table class="showTable"><tbody id="add"><tr><td>9%</td><td> 13% </td></tr>'
                               '<tr><td>1</td><td>2</td></tr></tbody></table>', 0),
            (2, "b", "d", 200, '<table class="showTable"><tbody id="add"><tr><td>9%</td><td></td></tr></tbody></table>', 0),
            (3, "c", "d", 200, '<table class="showTable"><tbody id="add"></tbody></table>', 0)]
    got = {r.url: (r.value, r.status) for r in extract.detail_cells(elements(spark, rows, "d")).collect()}
    assert got == {"a": ("13%", "ok"), "b": (None, "not_found"), "c": (None, "error")}


def test_tax_items_case_insensitive_last_wins(spark):
    body = ("<response><Code>0101210010</Code><Description> Rings </Description>"
            "<item><ACCOUNTNAME>IMP</ACCOUNTNAME><Description>5%</Description><RcbName/></item>"
            "<item><AccountName>IMP</AccountName><Description>0%</Description><RcbName>EFTA deal</RcbName></item>"
            "<item><AccountName>IMP</AccountName><Description>2%</Description><RcbName>other</RcbName></item>"
            "<item><Description>no account</Description></item></response>")
    els = elements(spark, [(1, "t1", "x", 200, body, 0), (2, "t2", "x", 200, "<response></response>", 0)], "x")
    items = extract.tax_items(els)
    got = sorted((r.url, r.pos, r.account, r.value, r.rcb) for r in items.collect() if r.url == "t1")
    assert got == [("t1", 0, "IMP", "5%", ""), ("t1", 1, "IMP", "0%", "EFTA deal"), ("t1", 2, "IMP", "2%", "other")]
    piv = {r.url: (r.code, r.basic, r.efta, r.vat) for r in extract.pivot_tax_items(items, "VAT", "IMP", "EFTA").collect()}
    assert piv == {"t1": ("0101210010", "2%", "0%", None), "t2": (None, None, None, None)}


def test_tax_items_outside_the_response_do_not_count(spark):
    item = "<item><AccountName>{}</AccountName></item>"
    body = f"<all>{item.format('before')}<response><Code>1</Code><list>{item.format('in')}</list></response><response>{item.format('after')}</response></all>"
    assert [(r.pos, r.account) for r in extract.tax_items(elements(spark, [(1, "t", "x", 200, body, 0)], "x")).collect()] == [(0, "in")]


def test_empty_usable_bodies_still_report(spark):
    """A 200 response with an empty body has no elements but is a usable page:
    every per-page extraction still gives its one row."""
    tax = [(1, "t1", "x", 200, "", 0), (2, "t2", "x", 200, "<response><Code>1</Code></response>", 0),
           (3, "t3", "x", 500, "<response/>", 0)]
    pages = pages_df(spark, tax)
    els = documents.extract_latest(pages, "x", markup.html_elements)
    items = extract.tax_items(els, documents.usable_latest(pages, "x"))
    assert sorted((r.url, r.pos, r.code) for r in items.collect()) == [("t1", None, None), ("t2", None, "1")]

    cells = [(1, "c1", "y", 200, "", 0), (2, "c2", "y", 200, "<table><tr><td>L</td><td> 9% </td></tr></table>", 0)]
    pages = pages_df(spark, cells)
    els = documents.extract_latest(pages, "y", markup.html_elements)
    got = {r.url: (r.found, r.value) for r in extract.label_cells(els, "L", documents.usable_latest(pages, "y")).collect()}
    assert got == {"c1": (False, None), "c2": (True, "9%")}
    fields = extract.labelled_fields(els, {"unit": "Unit"}, docs=documents.usable_latest(pages, "y"))
    assert sorted(r.url for r in fields.collect()) == ["c1", "c2"]


def test_scan_records_each_elements_table_row():
    """Every element knows its nearest row's index within that row's table and
    the table's document order; nested tables count their own rows."""
    body = ("<table><tr><th>h</th></tr><tr><td>a<table><tr><td>x</td></tr><tr><td>y</td></tr></table></td></tr>"
            "<tr></tr><tr><td>b</td></tr></table><p>out</p>")
    recs = markup.parse_elements(body)
    tds = [(r["text"], r["row_index"], r["row_table"]) for r in recs if r["tag"] == "td"]
    assert tds == [("axy", 1, 0), ("x", 0, 1), ("y", 1, 1), ("b", 3, 0)]
    trs = [(r["row_index"], r["row_table"]) for r in recs if r["tag"] == "tr"]
    assert trs == [(0, 0), (1, 0), (0, 1), (1, 1), (2, 0), (3, 0)]
    p = next(r for r in recs if r["tag"] == "p")
    assert (p["row_index"], p["row_table"]) == (None, None)
