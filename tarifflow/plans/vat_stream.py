"""The landed page table folded into VAT state by a Structured Streaming
query (see :mod:`tarifflow.streaming.vat_state`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarifflow.session import work_dir
from tarifflow.sources import tables
from tarifflow.streaming import vat_state as S


def vat_state_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream the landed responses into VAT state, starting from the saved
    state, and return the final state version.

    ``folder`` keeps the stream's checkpoint and state versions; a later call
    with the same one continues there. Without it the run starts afresh.
    """
    folder = folder or work_dir(spark, "vat-stream")
    out = S.run_stream(spark, tables.table_path(root, "fetched_pages"), tables.vat_state(spark, root), f"{folder}/out", f"{folder}/checkpoint")
    return out.select("tax_id", "query_id", "vat_rate", "status")
