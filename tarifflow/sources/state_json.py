"""Key-to-rate state as JSON objects.

The export is one JSON object per file, ``{"<tax_id>": "<rate>" | null, ...}``,
written by Spark tasks: rows are hash-partitioned by key and each partition
streams its own object, so no single task or the driver holds the whole state.
A manifest next to the folder lists its files and their entries. Reading back
takes every object file; a missing folder is empty state, and a file that is
empty, cut off, missing or no JSON object of strings is an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class CorruptStateError(ValueError):
    """A state file that cannot be read as a JSON object."""


def _object_lines(batches):
    """Per partition: the entries of one JSON object, one entry per line."""
    import json

    import pyarrow as pa
    first = True
    for batch in batches:
        keys = batch.column("k").to_pylist()
        vals = batch.column("v").to_pylist()
        lines = []
        for k, v in zip(keys, vals):
            entry = json.dumps(k, ensure_ascii=False) + ": " + json.dumps(v, ensure_ascii=False)
            lines.append(("{" if first else ",") + entry)
            first = False
        if lines:
            yield pa.RecordBatch.from_pydict({"value": lines})
    yield pa.RecordBatch.from_pydict({"value": ["{}" if first else "}"]})


def export_state_json(df: DataFrame, path: str, key: str = "tax_id", value: str = "vat_rate",
                      files: int | None = None) -> None:
    """Write (key, value) rows as JSON object files, one object per file.

    Rows are hash-partitioned by key; each task streams its entries into its
    own object, so no task collects a group and nothing passes the driver.
    """
    spark = df.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = (df.select(F.col(key).cast("string").alias("k"), F.col(value).cast("string").alias("v"))
                 .repartition(n, "k"))
    entries.mapInArrow(_object_lines, "value string").write.mode("overwrite").text(path)
    # Every line but an object's last one is an entry.
    lines = spark.read.text(path).groupBy(_file_name().alias("file")).agg((F.count("*") - 1).alias("entries"))
    lines.coalesce(1).write.mode("overwrite").json(_manifest(path))


def _manifest(path: str) -> str:
    return path.rstrip("/") + "-manifest"


def _file_name() -> Column:
    return F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def import_state_json(spark: SparkSession, path: str, key: str = "tax_id",
                      value: str = "vat_rate") -> DataFrame:
    """Rows (key, value) from JSON object files; missing path is no rows."""
    schema = f"{key} string, {value} string"
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    files = spark.read.text(path, wholetext=True).select(_file_name().alias("file"), F.from_json("value", "map<string,string>").alias("m"))
    if _exists(spark, _manifest(path)):
        listed = spark.read.schema("file string, entries long").json(_manifest(path))
        files = listed.join(files, "file", "full")
    else:
        files = files.withColumn("entries", F.size("m").cast("long"))
    whole = F.coalesce(F.size("m") == F.col("entries"), F.lit(False))
    checked = files.select(F.when(whole, F.col("m")).otherwise(F.raise_error(F.concat(F.lit("corrupt state file: "), "file"))).alias("m"))
    return checked.select(F.explode("m").alias(key, value))
