"""VAT state kept current from landed search and detail responses.

Every landed response is an event. Detail pages (url ``name=k<TAX_ID>``)
give a result for their tax id: the stripped second cell of the first row
of ``tbody#add`` (empty is not_found; a missing row or a failed response is
an error). Search pages give hits (query id, tax id); a hit without a detail
link is an error result for its tax id. Each result ranks by the
(fetched_at, fetch_id) of its response, after all saved rows. The state is,
per tax id, the latest ok result, else the latest result.

The fold depends only on the set of responses seen, not on their arrival
order, so a stream split into any micro-batches, or restarted, ends in the
same state as the batch fold over the whole table. Moreover only two events
per tax id can ever decide it: the latest hit and the best result (an ok one
before any other, then the latest). So the events seen so far are kept
compacted to those two rows per tax id, and each micro-batch merges its own
events into them: its cost follows the number of tax ids and the batch, not
the length of the stream's history.

Streaming: ``readStream`` over a folder of landed page files, one
``foreachBatch`` per micro-batch. A batch writes the compacted events as
``events/version=<id>`` and then a complete state version
``state/version=<id>``. The query checkpoint records which files were
processed, so a restart continues without loss; a batch that committed its
state version is skipped when replayed, and one replayed after writing only
its events merges the same events again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.functions.html import url_param
from tarifflow.operators import extract
from tarifflow.sources import documents, markup, snapshot, state

DETAIL_PREFIX = "https://vat-cn.example/detail?name="

EVENT_SCHEMA = ("kind string, tax_id string, query_id string, vat_rate string, status string, "
                "at timestamp, id bigint")
STATE_SCHEMA = "tax_id string, query_id string, vat_rate string, status string"

PAGE_SCHEMA = ("fetch_id bigint, url string, source string, http_status int, error string, "
               "fetched_at timestamp, landed_at timestamp, body string")


def response_events(pages: DataFrame) -> DataFrame:
    """Events of cn_search and cn_detail responses (every fetch counts).

    kind 'result' rows carry a tax id's rate and status; kind 'hit' rows
    name the query id that found a tax id.
    """
    resp = pages.filter(F.col("source").isin("cn_search", "cn_detail")).select(
        "fetch_id", "url", "source", "fetched_at", documents.usable_flag().alias("usable"), "body")
    # Each page is parsed once; the selections below read its stored elements.
    elements = lambda source: snapshot.stage(markup.html_elements(resp.filter(F.col("usable") & (F.col("source") == source))), f"{source}_elements")
    # Detail results.
    det = resp.filter(F.col("source") == "cn_detail")
    cells = extract.detail_cells(elements("cn_detail"))
    det = det.select("fetch_id", "url", "fetched_at", "usable").join(
        cells.select("fetch_id", "value", F.col("status").alias("cell_status")), "fetch_id", "left")
    det_status = F.when(~F.col("usable"), "error").otherwise(F.coalesce("cell_status", F.lit("error")))
    results = det.select(
        F.lit("result").alias("kind"),
        F.regexp_replace(url_param(F.col("url"), "name"), "^k", "").alias("tax_id"),
        F.lit(None).cast("string").alias("query_id"),
        F.when(det_status == "ok", F.col("value")).alias("vat_rate"), det_status.alias("status"),
        F.col("fetched_at").alias("at"), F.col("fetch_id").alias("id"))
    # Search hits, and error results for hits without a detail link.
    hits = extract.search_hits(elements("cn_search"), detail_prefix=DETAIL_PREFIX)
    hits = hits.join(resp.select("fetch_id", "fetched_at"), "fetch_id")
    hit_rows = hits.select(F.lit("hit").alias("kind"), "tax_id",
                           url_param(F.col("url"), "taxId").alias("query_id"),
                           F.lit(None).cast("string").alias("vat_rate"),
                           F.lit(None).cast("string").alias("status"),
                           F.col("fetched_at").alias("at"), F.col("fetch_id").alias("id"))
    unlinked = hits.filter(F.col("status") == "error").select(
        F.lit("result").alias("kind"), "tax_id", url_param(F.col("url"), "taxId").alias("query_id"),
        F.lit(None).cast("string").alias("vat_rate"), F.lit("error").alias("status"),
        F.col("fetched_at").alias("at"), F.col("fetch_id").alias("id"))
    return results.unionByName(hit_rows).unionByName(unlinked).filter(F.col("tax_id").isNotNull())


def fold(saved: DataFrame, events: DataFrame) -> DataFrame:
    """State from saved rows and response events (see the module docstring)."""
    res = events.filter(F.col("kind") == "result").select(
        "tax_id", "vat_rate", "status", F.struct(F.lit(1).alias("new"), F.lit(None).cast("long").alias("seq"), "at", "id").alias("order"))
    old = saved.select("tax_id", "vat_rate", "status", F.struct(
        F.lit(0).alias("new"), F.col("seq").cast("long").alias("seq"), F.lit(None).cast("timestamp").alias("at"),
        F.lit(None).cast("long").alias("id")).alias("order"))
    best = old.unionByName(res).groupBy("tax_id").agg(
        F.max_by(F.struct("vat_rate", "status"), F.struct((F.col("status") == "ok").alias("ok"), "order")).alias("r"))
    # Which query found a tax id is apart from which result decides its rate.
    hits = events.filter(F.col("kind") == "hit").groupBy("tax_id").agg(F.max_by("query_id", F.struct("at", "id")).alias("hit_query"))
    queries = saved.groupBy("tax_id").agg(F.max_by("query_id", "seq").alias("saved_query"))
    return (best.join(hits, "tax_id", "left").join(queries, "tax_id", "left")
                .select("tax_id", F.coalesce("hit_query", "saved_query").alias("query_id"),
                        F.when(F.col("r.status") == "ok", F.col("r.vat_rate")).alias("vat_rate"), "r.status"))


def compact(events: DataFrame) -> DataFrame:
    """Per tax id, the events that can still decide its state: the latest hit
    and the best result (ok before any other status, then the latest).
    Partially aggregated, so a hot tax id is combined map-side."""
    rec = F.struct(*[F.col(c) for c in events.columns])
    is_hit = F.col("kind") == "hit"
    hits = (events.filter(is_hit).groupBy("tax_id")
                  .agg(F.max_by(rec, F.struct("at", "id")).alias("e")))
    results = (events.filter(~is_hit).groupBy("tax_id")
                     .agg(F.max_by(rec, F.struct((F.col("status") == "ok").alias("ok"), "at", "id")).alias("e")))
    return hits.unionByName(results).select("e.*")


def batch_state(saved: DataFrame, pages: DataFrame) -> DataFrame:
    """The fold over a whole table of pages at once."""
    return fold(saved, response_events(pages))


def _done(spark: SparkSession, root: str, batch_id: int) -> bool:
    return batch_id in state.versions(spark, f"{root}/state")


def run_stream(spark: SparkSession, landing: str, saved: DataFrame, out_root: str,
               checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Process every page file at ``landing`` (a folder or one file) not yet
    processed (availableNow) and return the newest state version, or the
    saved state while no page has been processed."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # As a pattern, the path may be a single file; a plain path has to be a folder.
    stream = reader.parquet(f"{landing[:-1]}[{landing[-1]}]")
    events_root = f"{out_root}/events"

    def process(batch: DataFrame, batch_id: int) -> None:
        if _done(spark, out_root, batch_id):
            return
        seen = state.read_latest(spark, events_root, EVENT_SCHEMA)
        merged = compact(seen.unionByName(response_events(batch)))
        path = state.version_path(events_root, batch_id)
        merged.write.mode("overwrite").parquet(path)
        current = fold(saved, spark.read.schema(EVENT_SCHEMA).parquet(path))
        current.write.mode("overwrite").parquet(state.version_path(f"{out_root}/state", batch_id))

    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not state.versions(spark, f"{out_root}/state"):
        return fold(saved, spark.createDataFrame([], EVENT_SCHEMA))
    return state.read_latest(spark, f"{out_root}/state", STATE_SCHEMA)
