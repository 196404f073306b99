"""Selection of landed HTTP responses.

A url can be fetched many times. Only the latest response per url counts
(greatest ``fetched_at``, then greatest ``fetch_id``), and a page is usable
only when that latest response has status 200 and a body; otherwise the page
is failed, even if an earlier fetch succeeded.

Bodies are not shuffled for that. The winner per url is chosen from narrow
columns with a partially aggregated ``max_by`` (a refetched hot url is combined
map-side before the exchange). The winners' ids then filter the pages where
they lie, so superseded pages are never parsed.

A job reads its pages several times (winners per source, element rows,
mined codes), so these narrow results are written once per job as stage
tables (:func:`staged_once`) and every later use reads the stage.
"""

from __future__ import annotations

import weakref
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifflow.sources import markup, snapshot

#: Ids (about 30 bytes each) that may be sent to every machine as a filter.
SENT_IDS = 2_000_000

#: Stage tables per pages table (see :func:`staged_once`).
_STAGED: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def usable_flag(status: str = "http_status", body: str = "body") -> Column:
    return (F.col(status) == 200) & F.col(body).isNotNull()


def _sources(source: str | list[str] | None) -> tuple[str, ...] | None:
    if source is None:
        return None
    return (source,) if isinstance(source, str) else tuple(source)


def latest_fetches(pages: DataFrame, source: str | list[str] | None = None) -> DataFrame:
    """One row per url: its latest fetch and whether that fetch is usable.

    Columns: url, source, fetch_id, fetched_at, http_status, error, usable.

    Usability needs ``body IS NOT NULL``, which reads the body column, the
    largest of the table, and a page job asks for the latest fetches of a
    source several times. So the narrow result (one row per url) is written
    once per job and source as a stage table and reused.
    """
    sources = _sources(source)
    name = "latest_" + ("_".join(sorted(sources)) if sources else "all")
    return staged_once(pages, ("latest", tuple(sorted(sources)) if sources else None), name,
                       lambda p: _latest_plan(p, sources))


def _latest_plan(pages: DataFrame, sources: tuple[str, ...] | None) -> DataFrame:
    df = pages
    if sources is not None:
        df = df.filter(F.col("source").isin(list(sources)))
    rec = F.struct(
        F.col("fetch_id"), F.col("source"), F.col("fetched_at"), F.col("http_status"),
        F.col("error"), usable_flag().alias("usable"))
    order = F.struct(F.col("fetched_at"), F.col("fetch_id"))
    return (df.groupBy("url")
              .agg(F.max_by(rec, order).alias("r"))
              .select("url", "r.*"))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the input has fewer
    partitions than that (a few large files); a finely split input is left
    as it is, so large inputs are not shuffled."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def usable_latest(pages: DataFrame, source: str | list[str] | None = None) -> DataFrame:
    """(fetch_id, url) of each url whose latest fetch is usable: the pages an
    extraction reports on, empty bodies included."""
    return latest_fetches(pages, source).filter("usable").select("fetch_id", "url")


def usable_pages(pages: DataFrame, source: str | list[str] | None = None) -> DataFrame:
    """Every usable fetch (not yet deduplicated): fetch_id, url, body.

    Parsing a page is the costly step, so coarse inputs are spread first."""
    df, sources = pages, _sources(source)
    if sources is not None:
        df = df.filter(F.col("source").isin(list(sources)))
    return spread(df.filter(usable_flag()).select("fetch_id", "url", "body"))


def keep_latest(rows: DataFrame, pages: DataFrame,
                source: str | list[str] | None = None) -> DataFrame:
    """Rows extracted from fetches, kept only for each url's usable winner."""
    winners = latest_fetches(pages, source).filter("usable").select("fetch_id")
    return rows.join(winners, "fetch_id", "left_semi")


def extract_latest(pages: DataFrame, source: str | list[str],
                   extractor: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``extractor`` over the latest usable fetch of each url.

    ``extractor`` takes (fetch_id, url, body) rows and returns rows that keep
    ``fetch_id``. The choice comes first. Only when there are more winners than
    ``SENT_IDS`` is every usable fetch extracted, and the narrow result filtered,
    as that moves less than a shuffle of all bodies.
    """
    winners = latest_fetches(pages, source).filter("usable").select("fetch_id")
    if winners.count() > SENT_IDS:
        return keep_latest(extractor(usable_pages(pages, source)), pages, source)
    chosen = pages.filter(F.col("source").isin(*_sources(source))).select("fetch_id", "url", "body").join(F.broadcast(winners), "fetch_id", "left_semi")
    return extractor(spread(chosen))


def staged_once(pages: DataFrame, key: tuple, name: str,
                build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``build(pages)`` written once as stage table ``name`` per ``pages``
    DataFrame and ``key``; later calls in the same job read the stage."""
    staged = _STAGED.setdefault(pages, {})
    if key not in staged:
        staged[key] = snapshot.stage(build(pages), name)
    return staged[key]


def parsed_elements(pages: DataFrame, source: str) -> DataFrame:
    """Element rows of the usable latest fetch of each url of ``source``,
    parsed once per pages table.

    The element scan is Python and the costliest step of a page job, and
    every extraction branches into several selections (tables, rows, cells,
    labels) that would each re-run it. So the first call writes the element
    rows as a stage table under the checkpoint folder; every selection then
    reads those files, pruned to the columns it uses, and a lost executor
    re-reads the stage instead of re-parsing pages. Later calls with the same
    ``pages`` DataFrame (the same job) reuse the stage.
    """
    return staged_once(pages, ("elements", source), f"elements_{source}",
                       lambda p: extract_latest(p, source, markup.html_elements))
