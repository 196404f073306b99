"""Landed responses as a whole: ingestion with rejects, run summaries,
request manifests and a cross-country comparison of listed subheadings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.functions import codes as C
from tarifflow.plans import australia, china_vat, egypt
from tarifflow.plans.requests import fill_template
from tarifflow.session import work_dir
from tarifflow.sources import tables

# Tariff sections and their chapter ranges (inclusive), I to XXI.
SECTION_CHAPTERS = (
    ("i", 1, 5), ("ii", 6, 14), ("iii", 15, 15), ("iv", 16, 24), ("v", 25, 27),
    ("vi", 28, 38), ("vii", 39, 40), ("viii", 41, 43), ("ix", 44, 46), ("x", 47, 49),
    ("xi", 50, 63), ("xii", 64, 67), ("xiii", 68, 70), ("xiv", 71, 71), ("xv", 72, 83),
    ("xvi", 84, 85), ("xvii", 86, 89), ("xviii", 90, 92), ("xix", 93, 93), ("xx", 94, 96),
    ("xxi", 97, 97),
)
AU_CHAPTER_URL = "https://tariff-au.example/schedule/section-{section}/chapter-{chapter}"

# Schedule PDF editions: year, sections published in it, file-name suffix.
EDITIONS = (
    (2024, ("i", "iii", "v", "vii", "viii", "ix", "x", "xi", "xii", "xiii", "xiv", "xv", "xvi",
            "xvii", "xviii", "xix", "xx", "xxi"), "-july-2024"),
    (2025, ("ii", "iv", "vi"), ""),
)
NZ_PDF_URL = "https://tariff-nz.example/wtd-{year}/section-{section}{suffix}.pdf"

EG_LISTING_URL = "https://customs-eg.example/tariff?chapter={key}&page={page}"


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return tables.fetched_pages(spark, root)


def reject_reason() -> Column:
    """Why a response is set aside: 'status' (not HTTP 200) or 'empty' (no
    body, or only whitespace); null for a usable response."""
    return (F.when(F.col("http_status") != 200, "status")
             .when(F.col("body").isNull() | F.col("body").rlike(r"(?U)^\s*$"), "empty"))


def rejects(pages: DataFrame) -> DataFrame:
    """Responses set aside, whole, with their reason. The reason is a per-row
    test, so this is a map-side filter of the scan: no join and no shuffle of
    bodies."""
    return pages.withColumn("reason", reject_reason()).filter(F.col("reason").isNotNull())


def ingest(pages: DataFrame) -> DataFrame:
    """Accept or reject each response and mark the latest accepted per url."""
    flagged = pages.select("fetch_id", "url", "source", "fetched_at", reject_reason().alias("reason"))
    accepted = flagged.filter(F.col("reason").isNull())
    latest = (accepted.groupBy("url")
              .agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))
              .select("fetch_id", F.lit(True).alias("latest")))
    return (flagged.join(latest, "fetch_id", "left")
                   .select("fetch_id", "url", "source", F.col("reason").isNull().alias("accepted"),
                           "reason", F.coalesce(F.col("latest"), F.lit(False)).alias("latest")))


def ingest_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scan landed responses; rejects are written to their own table."""
    pages = _pages(spark, root)
    rejects(pages).write.parquet(work_dir(spark, "ingest") + "/rejects")
    return ingest(pages)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts per page kind and status: fetches, urls, empty, late."""
    late = F.col("landed_at") > F.col("fetched_at") + F.expr("INTERVAL 1 DAY")
    return (_pages(spark, root).groupBy("source", "http_status")
            .agg(F.count(F.lit(1)).alias("fetches"), F.countDistinct("url").alias("urls"),
                 F.count_if(F.col("body").isNull()).alias("empty"), F.count_if(late).alias("late")))


def mark_landed(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``landed``: some fetch of the url has status 200. The manifest is
    built from parameters, so its size is bounded and it is broadcast."""
    small = F.broadcast(manifest.select("url").distinct())
    landed = (pages.filter(F.col("http_status") == 200).select("url")
                   .join(small, "url", "left_semi").distinct()
                   .withColumn("landed", F.lit(True)))
    return (manifest.join(landed, "url", "left")
                    .withColumn("landed", F.coalesce(F.col("landed"), F.lit(False))))


def manifest_by_range(spark: SparkSession, root: str, template: str = AU_CHAPTER_URL,
                      sections: Sequence = SECTION_CHAPTERS) -> DataFrame:
    """One request per chapter of the 21 sections (97 in all)."""
    ranges = spark.createDataFrame(list(sections), "section string, lo int, hi int")
    manifest = ranges.select("section", F.explode(F.sequence("lo", "hi")).alias("chapter"))
    manifest = manifest.withColumn("url", fill_template(template, section=F.col("section"),
                                                        chapter=F.col("chapter")))
    return mark_landed(manifest, _pages(spark, root)).select("section", "chapter", "url", "landed")


def manifest_by_edition(spark: SparkSession, root: str, template: str = NZ_PDF_URL,
                        editions: Sequence = EDITIONS) -> DataFrame:
    """One PDF request per edition year and section, with its suffix."""
    rows = [(y, list(secs), suffix) for y, secs, suffix in editions]
    eds = spark.createDataFrame(rows, "year int, sections array<string>, suffix string")
    manifest = eds.select("year", "suffix", F.posexplode("sections").alias("pos", "section"))
    manifest = manifest.select("year", F.col("pos").cast("int").alias("pos"), F.lower("section").alias("section"),
                               fill_template(template, year=F.col("year"), section=F.lower("section"),
                                             suffix=F.col("suffix")).alias("url"))
    return mark_landed(manifest, _pages(spark, root)).select("year", "pos", "section", "url", "landed")


def manifest_paged(spark: SparkSession, root: str, keys: Sequence[int] = tuple(range(1, 100)),
                   first: int = 1, last: int = 99, template: str = EG_LISTING_URL) -> DataFrame:
    """Each key crossed with the page range as listing requests."""
    ks = spark.createDataFrame([(int(k),) for k in sorted(set(keys))], "key int")
    manifest = ks.select("key", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("page"))
    manifest = manifest.withColumn("url", fill_template(template, key=F.col("key"), page=F.col("page")))
    return mark_landed(manifest, _pages(spark, root)).select("key", "page", "url", "landed")


# -- countries compared ---------------------------------------------------------------

def country_codes(pages: DataFrame) -> DataFrame:
    """(country, digits) of codes each country's usable pages list."""
    au_rows = australia.table_rows(pages)
    au = au_rows.select(F.explode(F.transform(
        "cells", lambda c: F.regexp_extract_all(c, F.lit(r"(\d{4}\.\d{2}\.\d{2})"), 1))).alias("codes"))
    au = au.select(F.lit("au").alias("country"), F.explode("codes").alias("code"))
    eg = egypt.listing_rows(pages).select(F.lit("eg").alias("country"), F.col("item").alias("code"))
    cn = china_vat.mined_codes(pages).select(F.lit("cn").alias("country"), "code")
    codes = au.unionByName(eg).unionByName(cn)
    return (codes.select("country", C.digits_only("code").alias("digits"))
                 .filter(F.length("digits") >= 6))


def compare_countries_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Countries listing each 6-digit subheading, rolled up by chapter."""
    codes = country_codes(_pages(spark, root)).select(
        "country", "digits", F.substring("digits", 1, 2).alias("chapter"),
        F.substring("digits", 1, 6).alias("subheading"))
    pair = F.concat_ws(":", "country", "digits")
    return (codes.rollup("chapter", "subheading")
                 .agg(F.countDistinct("country").alias("n_countries"), F.countDistinct(pair).alias("n_codes")))


# -- reference SQL (DuckDB) --------------------------------------------------------------

INGEST_DOCUMENTS_SQL = """
WITH f AS (
  SELECT fetch_id, url, source, fetched_at,
    CASE WHEN http_status <> 200 THEN 'status'
         WHEN body IS NULL OR regexp_matches(body, '^\\s*$') THEN 'empty' END AS reason
  FROM fetched_pages),
l AS (SELECT url, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM f WHERE reason IS NULL GROUP BY url)
SELECT f.fetch_id, f.url, f.source, f.reason IS NULL AS accepted, f.reason,
       l.fetch_id IS NOT NULL AS latest
FROM f LEFT JOIN l ON l.fetch_id = f.fetch_id
"""

RUN_SUMMARY_SQL = """
SELECT source, http_status, count(*) AS fetches, count(DISTINCT url) AS urls,
       count(*) FILTER (WHERE body IS NULL) AS empty,
       count(*) FILTER (WHERE landed_at > fetched_at + INTERVAL 1 DAY) AS late
FROM fetched_pages GROUP BY source, http_status
"""

MANIFEST_PAGED_SQL = """
WITH m AS (
  SELECT k.key::INTEGER AS key, p.page::INTEGER AS page,
         'https://customs-eg.example/tariff?chapter=' || k.key || '&page=' || p.page AS url
  FROM range(1, 100) k(key), range(1, 100) p(page))
SELECT m.key, m.page, m.url,
       EXISTS (SELECT 1 FROM fetched_pages f WHERE f.url = m.url AND f.http_status = 200) AS landed
FROM m
"""
