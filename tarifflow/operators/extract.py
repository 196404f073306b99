"""Extraction from document element rows (see :mod:`tarifflow.sources.markup`).

Each operator takes element rows of a set of documents and returns narrow
rows keyed by ``fetch_id`` and ``url``: table rows, listed items, labelled
fields, agreement pairs, search hits, response classes, detail cells and XML
tax items. Selection is relational: filters on tag, class and id, the
nearest-ancestor position carried by every element, and per-document
aggregates. No document body is shuffled; only the selected element rows
move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifflow.functions import text as T
from tarifflow.sources.markup import attr, clean_cell, has_class, nearest_ancestor, shown, strip

DOC = ["fetch_id", "url"]


def _ordered_texts(col: str = "cells") -> Column:
    """Texts of an array of struct(pos, text), sorted by pos."""
    return F.transform(F.array_sort(F.col(col)), lambda s: s["text"])


# -- tables -----------------------------------------------------------------

def table_rows(els: DataFrame, skip_first: bool = True) -> DataFrame:
    """Every tr of every table with its td texts, counted in its nearest table.

    Columns: fetch_id, url, table_no (document order of the table), tr_pos,
    row_no (0-based tr index within its table), cells (td texts, cleaned).
    Rows with no td or only empty cells are dropped; the first tr of each
    table is skipped when ``skip_first``.
    """
    # Every td carries its row's index and table (set by the element scan),
    # so one aggregation per row builds it: no numbering window and no joins.
    tds = els.filter((F.col("tag") == "td") & F.col("row_index").isNotNull())
    if skip_first:
        tds = tds.filter(F.col("row_index") > 0)
    rows = (tds.groupBy("fetch_id", nearest_ancestor("tr").alias("tr_pos"))
               .agg(F.any_value("url").alias("url"), F.any_value("row_table").alias("table_no"),
                    F.any_value("row_index").cast("long").alias("row_no"),
                    F.collect_list(F.struct(F.col("pos"), clean_cell(F.col("text")).alias("text"))).alias("cells")))
    rows = rows.select(*DOC, "table_no", "tr_pos", "row_no", _ordered_texts().alias("cells"))
    return rows.filter(F.exists("cells", lambda c: c != ""))


def first_table_rows(els: DataFrame, table_class: str = "table") -> DataFrame:
    """Rows after the header of each document's first table with a class.

    Columns: fetch_id, url, row_no (0-based among the rows after the
    header), tr_pos, cells (td texts stripped, all kept). Rows without a td
    are not returned (their numbers are still counted).
    """
    first = (els.filter((F.col("tag") == "table") & has_class(table_class))
                .groupBy("fetch_id").agg(F.min("nth").alias("first_table")))
    tds = (els.filter((F.col("tag") == "td") & (F.col("row_index") >= 1))
              .join(first, "fetch_id")
              .filter(F.col("row_table") == F.col("first_table")))
    rows = (tds.groupBy("fetch_id", nearest_ancestor("tr").alias("tr_pos"))
               .agg(F.any_value("url").alias("url"), (F.any_value("row_index") - 1).cast("long").alias("row_no"),
                    F.collect_list(F.struct(F.col("pos"), strip(F.col("text")).alias("text"))).alias("cells")))
    return rows.select(*DOC, "row_no", "tr_pos", _ordered_texts().alias("cells"))


def table_has_body(els: DataFrame, table_class: str = "table") -> DataFrame:
    """Per document: does its first table with the class have a tr after the
    first? Documents without such a table are absent."""
    first = (els.filter((F.col("tag") == "table") & has_class(table_class))
                .groupBy("fetch_id").agg(F.min("nth").alias("table_no")))
    # A table has a row after its first exactly when some tr has index 1.
    second = (els.filter((F.col("tag") == "tr") & (F.col("row_index") == 1))
                 .select("fetch_id", F.col("row_table").alias("table_no"), F.lit(True).alias("has_rows")))
    return (first.join(second, ["fetch_id", "table_no"], "left")
                 .select("fetch_id", F.coalesce(F.col("has_rows"), F.lit(False)).alias("has_rows")))


def listed_items(els: DataFrame, table_class: str = "table") -> DataFrame:
    """Listing rows with 2+ td; item is the first cell without '/'.

    Columns: fetch_id, url, row_no, item. Rows whose item is missing or
    empty are dropped; case and inner spaces are kept.
    """
    rows = first_table_rows(els, table_class).filter(F.size("cells") >= 2)
    item = F.try_element_at(F.filter("cells", lambda c: ~c.contains("/")), F.lit(1))
    return (rows.select(*DOC, "row_no", item.alias("item"))
                .filter(F.col("item").isNotNull() & (F.col("item") != "")))


# -- cells after a label ------------------------------------------------------

def label_cells(els: DataFrame, label: str, docs: DataFrame | None = None) -> DataFrame:
    """Per document: the td that follows (in document order) the first td
    whose stripped text equals ``label``. Columns: fetch_id, url, found, value.
    ``docs`` (fetch_id, url) lists the documents to report (by default those
    with elements).
    """
    tds = els.filter(F.col("tag") == "td").select(*DOC, "pos", strip(F.col("text")).alias("text"))
    first_label = (tds.filter(F.col("text") == label)
                      .groupBy("fetch_id").agg(F.min("pos").alias("label_pos")))
    after = (tds.join(first_label, "fetch_id")
                .filter(F.col("pos") > F.col("label_pos"))
                .groupBy("fetch_id").agg(F.min_by("text", "pos").alias("value")))
    if docs is None:
        docs = els.select(*DOC).distinct()
    return (docs.select(*DOC).join(first_label, "fetch_id", "left").join(after, "fetch_id", "left")
                .select(*DOC, F.col("value").isNotNull().alias("found"), "value"))


# -- labelled blocks ----------------------------------------------------------

def label_blocks(els: DataFrame) -> DataFrame:
    """Divs whose first child is <strong>Label: </strong>.

    Columns: fetch_id, url, pos, classes, label, direct (direct text after
    the label, stripped), rest (all text less the label, stripped).
    """
    divs = els.filter((F.col("tag") == "div") & (F.col("first_tag") == "strong")
                      & (strip(F.col("lead_text")) == ""))
    label = F.regexp_replace(strip(F.col("first_text")), r":$", "")
    direct = strip(F.col("own_text").substr(F.length("lead_text") + 1, F.lit(1 << 30)))
    text = F.col("text")
    rest = strip(F.when(text.startswith(F.col("first_text")),
                        text.substr(F.length("first_text") + 1, F.lit(1 << 30))).otherwise(text))
    return divs.select(*DOC, "pos", "classes", strip(label).alias("label"),
                       direct.alias("direct"), rest.alias("rest"))


def labelled_fields(els: DataFrame, fields: dict[str, str], last: bool = True,
                    value: str = "direct", description_class: str = "span12",
                    field_class: str = "span6", content_class: str = "content",
                    docs: DataFrame | None = None) -> DataFrame:
    """One row per document with a column per label.

    ``fields`` maps an output column to a label ('unit' -> 'Unit'). The
    description is the first block in a div.span12.content; other fields
    come from div.span6.content blocks. With ``last`` the last block of a
    label wins, else the first. ``value`` is 'direct' (direct text after the
    label) or 'rest' (all text less the label). ``docs`` (fetch_id, url)
    lists the documents to report (by default those with elements).
    """
    blocks = label_blocks(els)
    pick = F.max_by if last else F.min_by
    in_desc = F.array_contains("classes", description_class) & F.array_contains("classes", content_class)
    in_field = F.array_contains("classes", field_class) & F.array_contains("classes", content_class)
    aggs = [F.min_by(F.when(in_desc, F.col(value)), F.when(in_desc, F.col("pos"))).alias("description")]
    for out, lab in fields.items():
        cond = in_field & (F.col("label") == lab)
        aggs.append(pick(F.when(cond, F.col(value)), F.when(cond, F.col("pos"))).alias(out))
    per_doc = blocks.groupBy("fetch_id").agg(*aggs)
    if docs is None:
        docs = els.select(*DOC).distinct()
    return docs.select(*DOC).join(per_doc, "fetch_id", "left")


# -- agreement pairs ----------------------------------------------------------

def _pair_up(items: DataFrame, order: str, text: str) -> DataFrame:
    """Items (per document, ordered) paired 1st with 2nd, ...; an odd last
    item drops. Columns: fetch_id, url, pos, agreement, rate."""
    w = Window.partitionBy("fetch_id").orderBy(order)
    k = items.withColumn("k", F.row_number().over(w) - 1)
    return (k.groupBy(*DOC, (F.col("k") / 2).cast("int").alias("pos"))
              .agg(F.min_by(F.col(text), F.col("k")).alias("agreement"),
                   F.max_by(F.col(text), F.col("k")).alias("rate"),
                   F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") == 2).drop("n"))


def agreement_pairs(els: DataFrame, header_class: str = "agree",
                    deals_classes: Sequence[str] = ("row", "deals")) -> DataFrame:
    """(agreement, rate) pairs of the first div.row.deals after p.agree.

    The first two div.span6 children are header cells and are skipped.
    Columns: fetch_id, url, pos, agreement, rate.
    """
    header = (els.filter((F.col("tag") == "p") & has_class(header_class))
                 .groupBy("fetch_id").agg(F.min("pos").alias("hdr")))
    deals_cond = F.col("tag") == "div"
    for c in deals_classes:
        deals_cond = deals_cond & has_class(c)
    deals = (els.filter(deals_cond).select("fetch_id", "pos").join(header, "fetch_id")
                .filter(F.col("pos") > F.col("hdr"))
                .groupBy("fetch_id").agg(F.min("pos").alias("deals")))
    cells = (els.filter((F.col("tag") == "div") & has_class("span6"))
                .join(deals, (els.fetch_id == deals.fetch_id) & (els.parent == deals.deals), "left_semi")
                .select(*DOC, "pos", strip(F.col("text")).alias("text")))
    w = Window.partitionBy("fetch_id").orderBy("pos")
    cells = cells.withColumn("k", F.row_number().over(w)).filter("k > 2").drop("k")
    return _pair_up(cells, "pos", "text")


def sequential_pairs(els: DataFrame, header_class: str = "agree",
                     skip: Sequence[str] = ("Agreement", "Rate"), marker: str = "Egypt") -> DataFrame:
    """Older reading: when the page has p.agree, every div.span6 on the page
    (stripped text; empty and header cells dropped) paired in order, each
    pair as 'a: b' cut to start at its first ``marker``.
    Columns: fetch_id, url, pos, text."""
    has_header = els.filter((F.col("tag") == "p") & has_class(header_class)).select("fetch_id").distinct()
    cells = (els.filter((F.col("tag") == "div") & has_class("span6"))
                .join(has_header, "fetch_id", "left_semi")
                .select(*DOC, "pos", strip(F.col("text")).alias("text"))
                .filter((F.col("text") != "") & ~F.col("text").isin(*skip)))
    pairs = _pair_up(cells, "pos", "text")
    joined = F.concat(F.col("agreement"), F.lit(": "), F.col("rate"))
    return pairs.select(*DOC, "pos", T.trim_before(joined, marker).alias("text"))


def join_pairs(pairs: DataFrame, text: Column, sep: str = " | ") -> DataFrame:
    """Pair texts per document joined in page order; no pairs gives null."""
    return (pairs.groupBy(*DOC)
                 .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", text.alias("t")))),
                                               lambda s: s["t"]), sep).alias("agreements")))


# -- search and detail pages -------------------------------------------------

def search_hits(els: DataFrame, table_id: str = "listData", link_class: str = "showDetailA",
                detail_prefix: str = "https://vat-cn.example/detail?name=") -> DataFrame:
    """Rows of a shown result table: tax id in cell 2 and the detail link.

    Columns: fetch_id, url, pos, tax_id, detail_url, status ('ok', or
    'error' when the row has no link).
    """
    tables = (els.filter((F.col("tag") == "table") & (attr("id") == table_id) & shown())
                 .select("fetch_id", F.col("pos").alias("table_pos")))
    trs = (els.filter((F.col("tag") == "tr") & F.array_contains("anc_tags", "tbody"))
              .select(*DOC, F.col("pos").alias("tr_pos"), nearest_ancestor("table").alias("table_pos"))
              .join(tables, ["fetch_id", "table_pos"], "left_semi"))
    w = Window.partitionBy("fetch_id").orderBy("tr_pos")
    trs = trs.withColumn("pos", F.row_number().over(w) - 1)
    # Cells and the first detail link of each row in one aggregation.
    is_td = F.col("tag") == "td"
    is_link = (F.col("tag") == "a") & has_class(link_class)
    per_row = (els.filter(is_td | is_link)
                  .groupBy("fetch_id", nearest_ancestor("tr").alias("tr_pos"))
                  .agg(F.collect_list(F.when(is_td, F.struct("pos", strip(F.col("text")).alias("text"))))
                        .alias("cells"),
                       F.min_by(F.when(is_link, attr("name")), F.when(is_link, F.col("pos"))).alias("name")))
    out = trs.join(per_row, ["fetch_id", "tr_pos"], "left")
    link = F.when(F.col("name").isNotNull(), F.concat(F.lit(detail_prefix), F.col("name")))
    return out.select(*DOC, F.col("pos").cast("int").alias("pos"),
                      F.get(_ordered_texts(), 1).alias("tax_id"), link.alias("detail_url"),
                      F.when(link.isNotNull(), "ok").otherwise("error").alias("status"))


def response_classes(els: DataFrame, no_result_id: str = "noResult", no_data: str = "暂无数据",
                     result_id: str = "result", table_id: str = "listData") -> DataFrame:
    """Per document: not_found (shown div#noResult, or a shown element with
    the no-data text), ok (shown div#result holding table#listData), else
    error. Columns: fetch_id, url, status."""
    is_div = F.col("tag") == "div"
    no_result = is_div & (attr("id") == no_result_id) & shown()
    no_data_el = shown() & F.col("own_text").contains(no_data)
    result_div = is_div & (attr("id") == result_id) & shown()
    list_tab = (F.col("tag") == "table") & (attr("id") == table_id)
    results = (els.filter(result_div).select("fetch_id", F.col("pos").alias("div_pos")))
    has_list = (els.filter(list_tab).select("fetch_id", F.explode("anc").alias("div_pos"))
                   .join(results, ["fetch_id", "div_pos"], "left_semi")
                   .select("fetch_id").distinct().withColumn("ok", F.lit(True)))
    flags = els.groupBy(*DOC).agg(F.bool_or(no_result).alias("no_result"),
                                 F.bool_or(no_data_el).alias("no_data"))
    out = flags.join(has_list, "fetch_id", "left")
    status = (F.when(F.col("no_result"), "not_found").when(F.col("no_data"), "not_found")
               .when(F.coalesce(F.col("ok"), F.lit(False)), "ok").otherwise("error"))
    return out.select(*DOC, status.alias("status"))


def detail_cells(els: DataFrame, table_class: str = "showTable", body_id: str = "add",
                 cell: int = 2) -> DataFrame:
    """Cell ``cell`` (1-based) of the first tr of tbody#add in table.showTable.

    Columns: fetch_id, url, value (stripped, null when empty), status
    ('ok', 'not_found' for an empty cell, 'error' when row or cell is absent).
    """
    bodies = (els.filter((F.col("tag") == "tbody") & (attr("id") == body_id))
                 .filter(F.exists("anc_sigs", lambda s: F.array_contains(F.split(s, r"\."), table_class)
                                  & s.startswith("table")))
                 .select("fetch_id", F.col("pos").alias("body_pos")))
    first_tr = (els.filter(F.col("tag") == "tr")
                   .select("fetch_id", "pos", nearest_ancestor("tbody").alias("body_pos"))
                   .join(bodies, ["fetch_id", "body_pos"], "left_semi")
                   .groupBy("fetch_id").agg(F.min("pos").alias("tr_pos")))
    tds = (els.filter(F.col("tag") == "td")
              .select("fetch_id", nearest_ancestor("tr").alias("tr_pos"),
                      F.struct("pos", strip(F.col("text")).alias("text")).alias("c"))
              .join(first_tr, ["fetch_id", "tr_pos"], "left_semi")
              .groupBy("fetch_id").agg(F.collect_list("c").alias("cells")))
    docs = els.select(*DOC).distinct()
    v = F.get(_ordered_texts(), cell - 1)
    out = docs.join(tds, "fetch_id", "left")
    return out.select(*DOC, F.nullif(v, F.lit("")).alias("value"),
                      F.when(v.isNull(), "error").when(v == "", "not_found").otherwise("ok").alias("status"))


# -- XML tax responses ---------------------------------------------------------

def tax_items(els: DataFrame, docs: DataFrame | None = None, scope_tag: str = "response") -> DataFrame:
    """Code, description and each item (with an accountname) of XML responses.

    Scope is the first ``response`` element, else the whole document. Columns:
    fetch_id, url, code, description, pos (null when no item), account,
    value, rcb. ``docs`` (fetch_id, url) lists every response to report, so
    that an empty body still gives its one row; by default the documents
    that have elements.
    """
    scope = (els.filter(F.col("tag") == scope_tag).groupBy("fetch_id").agg(F.min("pos").alias("scope")))
    scoped = els.join(scope, "fetch_id", "left").withColumn("scope", F.coalesce("scope", F.lit(-1)))
    under = F.col("parent") == F.col("scope")
    head = (scoped.filter(under & F.col("tag").isin("code", "description"))
                  .groupBy("fetch_id")
                  .agg(F.min_by(F.when(F.col("tag") == "code", strip(F.col("text"))),
                                F.when(F.col("tag") == "code", F.col("pos"))).alias("code"),
                       F.min_by(F.when(F.col("tag") == "description", strip(F.col("text"))),
                                F.when(F.col("tag") == "description", F.col("pos"))).alias("description")))
    kids = (els.filter(F.col("tag").isin("accountname", "description", "rcbname"))
               .select("fetch_id", F.col("parent").alias("item_pos"), "tag", "pos", strip(F.col("text")).alias("t")))
    fields = kids.groupBy("fetch_id", "item_pos").agg(
        *[F.min_by(F.when(F.col("tag") == t, F.col("t")), F.when(F.col("tag") == t, F.col("pos"))).alias(n)
          for t, n in (("accountname", "account"), ("description", "value"), ("rcbname", "rcb"))],
        F.bool_or(F.col("tag") == "accountname").alias("has_account"))
    inside = (F.col("scope") < 0) | F.array_contains("anc", F.col("scope"))
    items = (scoped.filter((F.col("tag") == "item") & inside).select("fetch_id", F.col("pos").alias("item_pos"))
                .join(fields, ["fetch_id", "item_pos"], "inner").filter("has_account"))
    w = Window.partitionBy("fetch_id").orderBy("item_pos")
    items = items.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))
    if docs is None:
        docs = els.select(*DOC).distinct()
    return (docs.select(*DOC).join(head, "fetch_id", "left").join(items, "fetch_id", "left")
                .select(*DOC, "code", "description", "pos", "account", "value", "rcb"))


def pivot_tax_items(items: DataFrame, vat: str, imp: str, efta: str) -> DataFrame:
    """One row per document: the last item per class gives its value.

    An account containing ``vat`` is VAT; else one containing ``imp`` is EFTA
    when its rcbname contains ``efta``, else basic; others are ignored.
    """
    klass = (F.when(F.col("account").contains(vat), "vat")
              .when(F.col("account").contains(imp),
                    F.when(F.coalesce(F.col("rcb").contains(efta), F.lit(False)), "efta").otherwise("basic")))
    k = items.withColumn("klass", klass)
    aggs = [F.max_by(F.when(F.col("klass") == c, F.coalesce(F.col("value"), F.lit(""))),
                     F.when(F.col("klass") == c, F.col("pos"))).alias(c) for c in ("basic", "efta", "vat")]
    return k.groupBy(*DOC).agg(F.first("code", ignorenulls=True).alias("code"),
                               F.first("description", ignorenulls=True).alias("description"),
                               F.bool_or(F.col("pos").isNotNull()).alias("has_items"), *aggs)
