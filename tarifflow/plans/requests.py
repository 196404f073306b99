"""Jobs over the lists of codes submitted to lookup jobs.

Requested codes arrive in many forms ('"0101.2100"', padded with spaces,
with lost zeros, 'ex' prefixes, trailing notes). These jobs derive lookup ids
and request urls, pick distinct keys, slice and pair request lists, export
them as CSV and attach the landed responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.functions import codes as C
from tarifflow.functions import text as T
from tarifflow.operators import ordering
from tarifflow.session import work_dir
from tarifflow.sources import csv_io, documents, tables

#: Request url of a code at the Egyptian tax service.
EG_TAX_URL = "https://taxgate-eg.example/api/tariff/{code}"


def fill_template(template: str, **cols) -> F.Column:
    """``template`` with each ``{name}`` replaced by that column's text."""
    parts, rest = [], template
    while rest:
        i = rest.find("{")
        if i < 0:
            parts.append(F.lit(rest))
            break
        j = rest.index("}", i)
        if i:
            parts.append(F.lit(rest[:i]))
        parts.append(cols[rest[i + 1:j]].cast("string"))
        rest = rest[j + 1:]
    return F.concat(*parts)


def code_to_id(spark: SparkSession, root: str) -> DataFrame:
    """Requested codes of the 'dddd.dddd' form as numeric lookup ids."""
    df = tables.requested_codes(spark, root)
    return df.select("request_id", C.code_to_id("code").alias("id"))


def distinct_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stripped codes per job, with the first request and a count."""
    df = tables.requested_codes(spark, root).select(
        "job", "request_id", T.strip_ws("code").alias("code"))
    return (df.filter(F.col("code").isNotNull() & (F.col("code") != ""))
              .groupBy("job", "code")
              .agg(F.min("request_id").alias("first"), F.count(F.lit(1)).alias("n")))


def requests_for_job(requested: DataFrame, job: str, template: str) -> DataFrame:
    """Distinct stripped codes of one job with their request url."""
    codes = (requested.filter(F.col("job") == job)
             .select(T.strip_ws("code").alias("code"))
             .filter(F.col("code").isNotNull() & (F.col("code") != ""))
             .distinct())
    return codes.select("code", fill_template(template, code=F.col("code")).alias("url"))


def manifest_by_key(spark: SparkSession, root: str, job: str = "eg_tax",
                    template: str = EG_TAX_URL) -> DataFrame:
    """One lookup request per distinct requested code of ``job``."""
    return requests_for_job(tables.requested_codes(spark, root), job, template)


def attach(requests: DataFrame, pages: DataFrame, source: str | None = None) -> DataFrame:
    """Each request with its url's latest fetch: ok, error, or missing.

    Only fetches of requested urls are compared, and whether they have a body
    is settled before, so that no body moves."""
    marked = pages.withColumn("body", F.when(F.col("body").isNotNull(), F.lit("")))
    asked = marked.join(requests.select("url").distinct(), "url", "left_semi")
    latest = documents.latest_fetches(asked, source).select(
        "url", "fetch_id", "http_status", "usable")
    joined = requests.join(latest, "url", "left")
    status = (F.when(F.col("fetch_id").isNull(), "missing")
               .when(F.col("usable"), "ok").otherwise("error"))
    return joined.withColumn("status", status).drop("usable")


def attach_responses(spark: SparkSession, root: str) -> DataFrame:
    """Egyptian tax requests with their landed responses."""
    req = manifest_by_key(spark, root, "eg_tax", EG_TAX_URL)
    out = attach(req, tables.fetched_pages(spark, root))
    return out.select("code", "url", "fetch_id", "http_status", "status")


def slice_rows(spark: SparkSession, root: str, offset: int = 0, count: int = 10) -> DataFrame:
    """Requested codes at positions offset..offset+count-1 by request id."""
    df = tables.requested_codes(spark, root).select("request_id", "code")
    return ordering.slice_rows(df, ["request_id"], offset, count, "pos").select("pos", "request_id", "code")


def zip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Requests by id paired row by row with saved results by save order."""
    left = tables.requested_codes(spark, root).select("request_id", "code")
    right = tables.vat_state(spark, root).select("seq", "vat_rate")
    return ordering.zip_rows(left, right, ["request_id"], ["seq"], "i").select(
        "i", "request_id", "code", "seq", "vat_rate")


def write_table_csv(spark: SparkSession, root: str, dialect: str = "bom") -> DataFrame:
    """Export the request list as CSV in a dialect and read it back."""
    df = tables.requested_codes(spark, root)
    cols = ["request_id", "job", "code", "requested_at"]
    as_text = df.select(
        F.col("request_id").cast("string").alias("request_id"), "job", "code",
        F.date_format("requested_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("requested_at"))
    path = work_dir(spark, "requests-csv")
    csv_io.write_table_csv(as_text, path, dialect, order=["request_id"])
    read_cols = (["index"] if dialect == "index" else []) + cols
    if dialect == "bom":
        read_cols[0] = csv_io.BOM + read_cols[0]
    back = csv_io.read_csv_strings(spark, path, read_cols)
    back = back.withColumnRenamed(read_cols[0], read_cols[0].lstrip(csv_io.BOM))
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols])


# -- reference SQL (DuckDB) -------------------------------------------------

CODE_TO_ID_SQL = """
WITH s AS (SELECT request_id, regexp_replace(code, '^"+|"+$', '', 'g') AS s FROM requested_codes)
SELECT request_id,
  CASE WHEN regexp_matches(s, '^[0-9]+\\.[0-9]+$') AND length(replace(s, '.', '')) >= 4
       THEN replace(s, '.', '') END AS id
FROM s
"""

DISTINCT_LOOKUP_KEYS_SQL = """
WITH s AS (SELECT job, request_id, regexp_replace(code, '^\\s+|\\s+$', '', 'g') AS code FROM requested_codes)
SELECT job, code, min(request_id) AS first, count(*) AS n
FROM s WHERE code IS NOT NULL AND code <> '' GROUP BY job, code
"""

MANIFEST_BY_KEY_SQL = """
SELECT DISTINCT code, 'https://taxgate-eg.example/api/tariff/' || code AS url
FROM (SELECT regexp_replace(code, '^\\s+|\\s+$', '', 'g') AS code FROM requested_codes WHERE job = 'eg_tax')
WHERE code IS NOT NULL AND code <> ''
"""

ATTACH_RESPONSES_SQL = """
WITH r AS (
  SELECT DISTINCT code, 'https://taxgate-eg.example/api/tariff/' || code AS url
  FROM (SELECT regexp_replace(code, '^\\s+|\\s+$', '', 'g') AS code FROM requested_codes WHERE job = 'eg_tax')
  WHERE code IS NOT NULL AND code <> ''),
l AS (
  SELECT url, fetch_id, http_status, body IS NOT NULL AS has_body,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rk
  FROM fetched_pages)
SELECT r.code, r.url, l.fetch_id, l.http_status,
  CASE WHEN l.fetch_id IS NULL THEN 'missing'
       WHEN l.http_status = 200 AND l.has_body THEN 'ok' ELSE 'error' END AS status
FROM r LEFT JOIN l ON l.url = r.url AND l.rk = 1
"""

SLICE_ROWS_SQL = """
SELECT pos, request_id, code FROM (
  SELECT row_number() OVER (ORDER BY request_id) - 1 AS pos, request_id, code FROM requested_codes)
WHERE pos >= 0 AND pos < 10
"""

ZIP_ROWS_SQL = """
WITH l AS (SELECT row_number() OVER (ORDER BY request_id) - 1 AS i, request_id, code FROM requested_codes),
     r AS (SELECT row_number() OVER (ORDER BY seq) - 1 AS i, seq, vat_rate FROM vat_state)
SELECT coalesce(l.i, r.i) AS i, l.request_id, l.code, r.seq, r.vat_rate
FROM l FULL OUTER JOIN r ON l.i = r.i
"""

WRITE_TABLE_CSV_SQL = """
SELECT CAST(request_id AS VARCHAR) AS request_id, coalesce(job, '') AS job, coalesce(code, '') AS code,
       coalesce(strftime(requested_at, '%Y-%m-%d %H:%M:%S.%f'), '') AS requested_at
FROM requested_codes
"""
