"""When each code's VAT rate changed, from all repeated lookups, and which rates
were in force at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarifflow.functions import codes as C
from tarifflow.functions.html import url_param
from tarifflow.operators import extract
from tarifflow.plans.china_vat import DETAIL_PREFIX
from tarifflow.sources import documents, markup, snapshot, tables


def collapse_runs(rows: DataFrame, *group: str) -> DataFrame:
    """Neighbours in time with the same ``vat_rate`` as one row each: ``at`` is the
    run's first time, ``observations`` their sum. ``group`` starts with the tax id."""
    order = Window.partitionBy(*group).orderBy("at")
    starts = ~F.lag("vat_rate").over(order).eqNullSafe(F.col("vat_rate"))
    numbered = rows.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*group, "run").agg(F.min("at").alias("at"), F.any_value("vat_rate").alias("vat_rate"), F.sum("observations").alias("observations")).drop("run")


def rate_periods(observed: DataFrame) -> DataFrame:
    """Periods of validity from observations (``tax_id``, ``fetch_id``, ``at``,
    ``vat_rate``) in any order. Of those at the same time the one with the
    greatest ``fetch_id`` counts. A code that is looked up very often is collapsed
    month by month first, so that only its changes meet in one place."""
    single = observed.groupBy("tax_id", "at").agg(F.max_by("vat_rate", "fetch_id").alias("vat_rate")).withColumn("observations", F.lit(1).cast("long"))
    monthly = collapse_runs(single.withColumn("month", F.trunc("at", "month")), "tax_id", "month")
    runs = collapse_runs(monthly, "tax_id")
    until = F.lead("at").over(Window.partitionBy("tax_id").orderBy("at"))
    return runs.select("tax_id", F.col("at").alias("valid_from"), until.alias("valid_to"), "vat_rate", "observations")


def vat_rate_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods of each code's VAT rate over all usable detail responses, late and
    repeated ones too. Failed fetches and empty cells start and end nothing."""
    details = tables.fetched_pages(spark, root).filter(
        (F.col("source") == "cn_detail") & documents.usable_flag() & F.col("url").startswith(f"{DETAIL_PREFIX}k"))
    elements = snapshot.stage(markup.html_elements(documents.spread(details.select("fetch_id", "url", "body"))), "detail_elements")
    cells = extract.detail_cells(elements).filter("status = 'ok'")
    times = details.select("fetch_id", F.col("fetched_at").alias("at"), F.substring(url_param("url", "name"), 2, 1 << 30).alias("tax_id"))
    return rate_periods(cells.select("fetch_id", F.col("value").alias("vat_rate")).join(times, "fetch_id"))


def rates_in_force(requests: DataFrame, periods: DataFrame) -> DataFrame:
    """The VAT rates that held at ``requested_at`` for the codes under each ``id``.

    An id stands for every tax id that begins with it. Periods are keyed by all
    beginnings that are asked for, so that requests find them by an equality join,
    which splits an id that very many requests name. Requests without an id, or
    before a code's first period, get no rates.
    """
    asked = requests.filter("id IS NOT NULL").select("id").distinct()
    beginnings = F.transform(F.sequence(F.lit(1), F.length("tax_id")), lambda n: F.substring("tax_id", 1, n))
    keyed = periods.filter("tax_id != ''").select("valid_from", "valid_to", "vat_rate", F.explode(beginnings).alias("id")).join(asked, "id", "left_semi")
    held = requests.join(keyed, "id").filter("valid_from <= requested_at AND (valid_to IS NULL OR requested_at < valid_to)")
    found = held.groupBy("request_id").agg(F.count("*").alias("tax_ids"), F.array_sort(F.collect_set("vat_rate")).alias("vat_rates"))
    return requests.join(found, "request_id", "left").select(
        "request_id", "id", F.coalesce("tax_ids", F.lit(0)).cast("long").alias("tax_ids"), F.coalesce("vat_rates", F.array().cast("array<string>")).alias("vat_rates"))


def vat_on_request_date(spark: SparkSession, root: str) -> DataFrame:
    """Each VAT request with the rates in force when it was made, to check import
    bills of that time. Later changes of a rate don't alter a row."""
    requests = tables.requested_codes(spark, root).filter("job = 'cn_vat'").select("request_id", C.lookup_id("code").alias("id"), "requested_at")
    return rates_in_force(requests, snapshot.stage(vat_rate_history(spark, root), "vat_periods"))
