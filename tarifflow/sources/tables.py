"""Readers for the landed input tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Columns are read
by name so that Catalyst prunes what a job does not use and pushes filters
(for example ``source = 'eg_detail'``) into the scan.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

#: Rows for one task where several sorts or aggregations in a row keep them all in memory.
TASK_ROWS = 250_000

#: The raw tables the tariff jobs read.
TARIFF_TABLES = (
    "fetched_pages",      # one row per landed HTTP response
    "pdf_words",          # one row per word box of a schedule PDF page
    "pdf_rulings",        # one row per ruling line of a ruled page
    "cn_stacked_rows",    # stacked rows of the ruled duty schedule
    "vat_state",          # saved VAT lookup results
    "requested_codes",    # codes submitted to lookup jobs
    "section_files",      # landed section CSV files (path, content bytes)
    "schedule_words",     # word boxes of schedule PDF pages that print their headers
    "schedule_rulings",   # ruling lines of the ruled ones among those pages
)

#: Column order of the stacked duty schedule rows: the code cell, then the
#: rate columns as extracted (they drift), then two overflow and two guard
#: columns.
STACKED_COLUMNS = (
    "code_text", "mfn", "agr_rate", "agr_parties", "special", "general",
    "return_general", "over1", "over2", "guard1", "guard2",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to so many tasks that each gets about ``TASK_ROWS`` of
    ``rows`` rows, so that a task needs the same memory at any size of the input."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, ceil(rows / TASK_ROWS)), *keys)


def fetched_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetched_pages")


def stacked_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cn_stacked_rows")


def vat_state(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vat_state")


def requested_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "requested_codes")


def section_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "section_files")


def pdf_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pdf_words")


def pdf_rulings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pdf_rulings")
