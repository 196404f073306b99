"""Egypt: paged chapter listings, item detail pages and XML tax responses.

The customs schedule lists item codes on paged chapter listings; each item
has a detail page with 'Label: value' blocks (description, unit, custom fee,
VAT, product type) and a block of trade agreements with their rates. Detail
pages exist for the 6-digit subheading and for the full code; the job uses
the 6-digit record unless it lacks VAT. A separate tax service answers XML
with basic, EFTA and VAT rates per 10-digit code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.functions import codes as C
from tarifflow.functions import text as T
from tarifflow.functions.html import url_param
from tarifflow.operators import extract, ordering
from tarifflow.plans.requests import EG_TAX_URL, fill_template
from tarifflow.session import work_dir
from tarifflow.sources import csv_io, documents, snapshot, state, tables

DETAIL_URL = "https://customs-eg.example/item?code={code}"

#: Detail page labels per output column.
DETAIL_LABELS = {"unit": "Unit", "custom_fee": "Custom Fee", "vat": "VAT", "product_type": "Product Type"}
FIELDS = ["description", "unit", "custom_fee", "vat", "product_type"]

# Arabic account names of the tax service: VAT, import duty, and the EFTA
# agreement marker in the agreement name.
AR_VAT = "ضريبة قيمه مضافه"
AR_IMPORT = "ضريبة الوارد"
AR_EFTA = "الافتا"

# Marker values of the schedule export.
MISSING = "N/A"
FAILED = "ERROR"


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return tables.fetched_pages(spark, root)


def latest_elements(pages: DataFrame, source: str) -> DataFrame:
    """Element rows of the usable latest response of each url of a source
    (parsed once per job)."""
    return documents.parsed_elements(pages, source)


# -- listings -----------------------------------------------------------------

def _chapter_page(url: Column) -> list[Column]:
    return [url_param(url, "chapter").cast("int").alias("chapter"),
            url_param(url, "page").cast("int").alias("page")]


def listing_rows(pages: DataFrame) -> DataFrame:
    """Listed items of usable latest listing pages: chapter, page, row_no, item."""
    items = extract.listed_items(latest_elements(pages, "eg_listing"))
    return items.select(*_chapter_page(F.col("url")), "row_no", "item", "fetch_id")


def listing_items(spark: SparkSession, root: str) -> DataFrame:
    """Item codes on paged chapter listings with their chapter and page."""
    return listing_rows(_pages(spark, root)).select("chapter", "page", "row_no", "item")


def kept_listing_pages(pages: DataFrame) -> DataFrame:
    """Per chapter, the listing pages before the first page without data
    (failed, no listing table, or no row after its header)."""
    latest = documents.latest_fetches(pages, "eg_listing").select(
        "url", "fetch_id", "usable", *_chapter_page(F.col("url")))
    body = extract.table_has_body(latest_elements(pages, "eg_listing"))
    flagged = latest.join(body, "fetch_id", "left")
    stop = ~F.col("usable") | ~F.coalesce(F.col("has_rows"), F.lit(False))
    return ordering.take_pages_until(flagged, "chapter", "page", stop)


def take_pages_until(spark: SparkSession, root: str) -> DataFrame:
    """Listing pages kept per chapter up to the first empty or failed page."""
    return kept_listing_pages(_pages(spark, root)).select("chapter", "page", "fetch_id")


def schedule_listing(pages: DataFrame) -> DataFrame:
    """Listed rows of the kept listing pages."""
    kept = kept_listing_pages(pages).select("fetch_id")
    return listing_rows(pages).join(kept, "fetch_id", "left_semi")


# -- detail pages ---------------------------------------------------------------

def detail_fields(pages: DataFrame, last: bool = True, value: str = "direct") -> DataFrame:
    """Labelled fields per usable latest detail page."""
    return extract.labelled_fields(latest_elements(pages, "eg_detail"), DETAIL_LABELS, last, value,
                                   docs=documents.usable_latest(pages, "eg_detail"))


def labelled_fields(spark: SparkSession, root: str) -> DataFrame:
    """'Label: value' blocks of item detail pages as columns."""
    return detail_fields(_pages(spark, root)).select("url", *FIELDS)


def agreement_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Agreements and rates listed on each item detail page."""
    pairs = extract.agreement_pairs(latest_elements(_pages(spark, root), "eg_detail"))
    return pairs.select("url", F.col("pos").cast("int").alias("pos"), "agreement", "rate")


def pair_text() -> Column:
    return F.concat(F.col("agreement"), F.lit(": "), F.col("rate"))


def detail_agreements(pages: DataFrame) -> DataFrame:
    """Per usable latest detail page, its agreement pairs joined in order."""
    els = latest_elements(pages, "eg_detail")
    joined = extract.join_pairs(extract.agreement_pairs(els), pair_text())
    return documents.usable_latest(pages, "eg_detail").join(joined.drop("url"), "fetch_id", "left")


def join_agreement_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each detail page's agreement pairs as one text, null without pairs."""
    return detail_agreements(_pages(spark, root)).select("url", "agreements")


def sequential_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Older agreement reading: all half-width blocks paired in order."""
    pairs = extract.sequential_pairs(latest_elements(_pages(spark, root), "eg_detail"))
    return pairs.select("url", F.col("pos").cast("int").alias("pos"), "text")


# -- record choice ----------------------------------------------------------------

def detail_records(pages: DataFrame, with_agreements: bool) -> DataFrame:
    """Records of detail urls: url, usable, fields (null when not usable)."""
    latest = documents.latest_fetches(pages, "eg_detail").select("url", "usable")
    fields = detail_fields(pages).drop("fetch_id")
    rec = latest.join(fields, "url", "left")
    if with_agreements:
        rec = rec.join(detail_agreements(pages).drop("fetch_id"), "url", "left")
    return rec


def _record(prefix: str, names: list[str]) -> Column:
    return F.struct(*[F.col(f"{prefix}_{n}").alias(n) for n in names])


def choose_records(items: DataFrame, records: DataFrame, names: list[str],
                   any_names: list[str]) -> DataFrame:
    """Choose the prefix or the full-code record per item, as a whole.

    Prefix when usable and its VAT is present ('' counts); else the full
    record when the item is longer than six and the full record is usable
    with some field present; else any usable record, prefix first; else none.
    Adds ``source`` ('prefix', 'full' or null) and the chosen fields.
    """
    def side(name: str) -> DataFrame:
        return records.select(F.col("url").alias(f"{name}_url"), F.col("usable").alias(f"{name}_usable"),
                              *[F.col(n).alias(f"{name}_{n}") for n in names])
    keyed = items.withColumns({
        "prefix_url": fill_template(DETAIL_URL, code=C.code_prefix("item", 6)),
        "full_url": fill_template(DETAIL_URL, code=F.col("item")),
    })
    j = (keyed.join(side("prefix"), "prefix_url", "left")
              .join(side("full"), "full_url", "left"))
    p_ok = F.coalesce(F.col("prefix_usable"), F.lit(False))
    f_ok = F.coalesce(F.col("full_usable"), F.lit(False)) & (F.length("item") > 6)
    f_any = F.lit(False)
    for n in any_names:
        f_any = f_any | F.col(f"full_{n}").isNotNull()
    source = (F.when(p_ok & F.col("prefix_vat").isNotNull(), "prefix")
               .when(f_ok & f_any, "full")
               .when(p_ok, "prefix")
               .when(f_ok, "full"))
    chosen = F.when(source == "prefix", _record("prefix", names)).when(source == "full", _record("full", names))
    out = j.withColumn("source", source).withColumn("rec", chosen)
    return out.select(*items.columns, "source", *[F.col("rec")[n].alias(n) for n in names])


def fallback_lookup(spark: SparkSession, root: str) -> DataFrame:
    """For each listed item, the 6-digit or full-code record as a whole."""
    pages = _pages(spark, root)
    items = listing_rows(pages).select("item").distinct()
    records = snapshot.stage(detail_records(pages, False), "egypt_detail_records")
    chosen = choose_records(items, records, FIELDS, FIELDS)
    return chosen.select("item", "source", *FIELDS)


def render_outcomes(df: DataFrame, fields: list[str], status: str = "status") -> DataFrame:
    """Export markers: every field 'ERROR' on failed rows, missing fields 'N/A'."""
    return df.select(*[
        (F.when(F.col(status) == "error", F.lit(FAILED)).otherwise(F.coalesce(F.col(c), F.lit(MISSING)))
         if c in fields else F.col(c)).alias(c) for c in df.columns])


def schedule_rows(pages: DataFrame) -> DataFrame:
    """Listed items per chapter with fees, VAT and agreements, kept as a stage table."""
    listing = schedule_listing(pages).select("chapter", "page", "row_no", "item")
    names = FIELDS + ["agreements"]
    # Records are read twice (as prefix and as full-code record): write the
    # narrow table once instead of extracting the pages twice.
    records = snapshot.stage(detail_records(pages, True), "egypt_detail_records")
    chosen = choose_records(listing, records, names, names)
    return snapshot.stage(chosen.select("chapter", "page", "row_no", "item", *names,
                                        F.when(F.col("source").isNotNull(), "ok").otherwise("error")
                                        .alias("status")), "egypt_schedule")


def egypt_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Listed items per chapter with fees, VAT and agreements; the 6-digit
    record is used unless it lacks VAT. Exports an all-quoted CSV."""
    out = schedule_rows(_pages(spark, root))
    export = render_outcomes(out.withColumn("item", C.protect_code("item")), FIELDS + ["agreements"])
    csv_io.write_table_csv(export, work_dir(spark, "egypt-schedule"), "quote_all")
    return out


def egypt_schedule_v1(spark: SparkSession, root: str) -> DataFrame:
    """Older listing-plus-detail job: full-code record only, first label
    blocks with all their text, agreements from every half-width block."""
    pages = _pages(spark, root)
    listing = schedule_listing(pages).select("chapter", "page", "row_no", "item")
    latest = documents.latest_fetches(pages, "eg_detail").select("url", "usable")
    els = latest_elements(pages, "eg_detail")
    fields = extract.labelled_fields(els, {k: v for k, v in DETAIL_LABELS.items() if k != "product_type"},
                                     last=False, value="rest")
    pairs = extract.sequential_pairs(els)
    agreements = extract.join_pairs(pairs, F.col("text"))
    rec = (latest.join(fields.drop("fetch_id"), "url", "left")
                 .join(agreements.drop("fetch_id"), "url", "left"))
    keyed = listing.withColumn("url", fill_template(DETAIL_URL, code=F.col("item")))
    j = keyed.join(rec, "url", "left")
    ok = F.coalesce(F.col("usable"), F.lit(False))
    names = ["description", "unit", "custom_fee", "vat", "agreements"]
    return j.select("chapter", "page", "row_no", "item",
                    *[F.when(ok, F.col(n)).alias(n) for n in names],
                    F.when(ok, "ok").otherwise("error").alias("status"))


# -- tax responses ------------------------------------------------------------------

def response_items(pages: DataFrame) -> DataFrame:
    """Tax items of each usable latest tax response (one row with null item
    fields for a response without items, an empty body included)."""
    docs = documents.latest_fetches(pages, "eg_tax").filter("usable").select("fetch_id", "url")
    return extract.tax_items(latest_elements(pages, "eg_tax"), docs)


def tax_items(spark: SparkSession, root: str) -> DataFrame:
    """Code, description and every tax item of each XML tax response."""
    items = response_items(_pages(spark, root))
    return items.select("url", "pos", "code", "description", "account", "value", "rcb")


def pivot_taxes(spark: SparkSession, root: str) -> DataFrame:
    """Basic, EFTA and VAT rates chosen from each response's tax items."""
    piv = extract.pivot_tax_items(response_items(_pages(spark, root)), AR_VAT, AR_IMPORT, AR_EFTA)
    return piv.select("url", "code", "basic", "efta", "vat")


def code_taxes(codes: DataFrame, pages: DataFrame) -> DataFrame:
    """Rates and a status for each code (``hs_code``, ``url``) from its response."""
    latest = documents.latest_fetches(pages, "eg_tax").select("url", "usable")
    piv = extract.pivot_tax_items(response_items(pages), AR_VAT, AR_IMPORT, AR_EFTA).drop("fetch_id")
    j = codes.join(latest, "url", "left").join(piv, "url", "left")
    ok = F.coalesce(F.col("usable"), F.lit(False))
    content = F.col("code").isNotNull() | F.col("description").isNotNull() | F.coalesce(F.col("has_items"), F.lit(False))
    status = F.when(~ok, "error").when(content, "ok").otherwise("not_found")
    return j.select("hs_code",
                    F.when(ok, F.col("description")).alias("description"),
                    F.when(ok, F.col("basic")).alias("import_tax_basic"),
                    F.when(ok, F.col("efta")).alias("import_tax_efta"),
                    F.when(ok, F.col("vat")).alias("vat"),
                    status.alias("status"))


def egypt_taxes(spark: SparkSession, root: str, folder: str | None = None, batches: int = 2) -> DataFrame:
    """Rates and a status per requested 10-digit code.

    Codes are looked up in batches, and each finished one is a version of the
    table in ``folder``. A run that was stopped goes on there with the batches
    that are missing, so their number has to stay the same; new requests need a
    new folder.
    """
    folder = folder or work_dir(spark, "egypt-taxes")
    codes = (tables.requested_codes(spark, root).filter(F.col("job") == "eg_tax")
             .select(T.strip_ws("code").alias("hs_code"))
             .filter(F.col("hs_code").rlike("^[0-9]{10}$")).distinct()
             .withColumn("url", fill_template(EG_TAX_URL, code=F.col("hs_code"))))
    done = state.versions(spark, folder)
    for batch in range(batches):
        if batch not in done:
            mine = F.pmod(F.xxhash64("url"), F.lit(batches)) == batch
            taxes = code_taxes(codes.filter(mine), _pages(spark, root).filter(mine))
            taxes.write.mode("overwrite").parquet(state.version_path(folder, batch))
    return spark.read.parquet(*[state.version_path(folder, batch) for batch in range(batches)])


# -- agreements compared ------------------------------------------------------------

def _percent(text: str | Column, unit: str = "%") -> Column:
    """N of 'N%', or null."""
    return F.regexp_extract(T.strip_ws(text), rf"(?i)^([0-9]+(?:\.[0-9]+)?){unit}\z", 1).try_cast("double")


def cheapest_agreements(items: DataFrame) -> DataFrame:
    """The lowest rate among each item's agreement ``pairs``, all agreements that
    grant it, and what it saves against the duty in ``custom_fee``.

    A rate is 'Free', 'N%' or 'N% of MFN', a share of the duty. Others are left
    out, as are shares of a duty that can't be read. The normal duty stays open to
    importers, so that a dearer agreement saves 0.
    """
    rate = lambda pair: F.coalesce(F.when(F.lower(T.strip_ws(pair["rate"])) == "free", 0.0), _percent(pair["rate"]), _percent(pair["rate"], "% of mfn") * F.col("duty") / 100)
    priced = items.withColumn("duty", _percent("custom_fee")).withColumn("priced", F.transform(
        F.coalesce("pairs", F.array().cast("array<struct<agreement:string,rate:string>>")), lambda p: F.struct(p["agreement"].alias("agreement"), rate(p).alias("rate"))))
    best = priced.withColumn("best_rate", F.array_min(F.transform("priced", lambda p: p["rate"])))
    names = F.transform(F.filter("priced", lambda p: p["rate"] == F.col("best_rate")), lambda p: p["agreement"])
    saving = F.col("duty") - F.col("best_rate")
    return best.select("item", "duty", "best_rate", F.array_sort(F.array_distinct(names)).alias("best_agreements"), F.when(saving < 0, 0.0).otherwise(saving).alias("saving"))


def egypt_best_agreement(spark: SparkSession, root: str) -> DataFrame:
    """The trade agreements with each listed item's lowest duty, for sourcing advice."""
    pages = _pages(spark, root)
    pairs = (extract.agreement_pairs(latest_elements(pages, "eg_detail")).groupBy("url")
             .agg(F.collect_list(F.struct("agreement", "rate")).alias("pairs")))
    records = snapshot.stage(detail_records(pages, False).join(pairs, "url", "left"), "egypt_detail_pairs")
    names = [*FIELDS, "pairs"]
    chosen = choose_records(schedule_listing(pages).select("item").distinct(), records, names, names)
    return cheapest_agreements(chosen.filter("source IS NOT NULL"))
