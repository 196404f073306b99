"""Order-dependent operators: gap-free numbering, context windows, paging
cut-offs, positional pairing and slices.

Global order is never computed in one task. :func:`renumber` range-partitions
the rows by the order keys, numbers rows inside each sorted partition, and
adds the offset of the partition (per group) from a table of partition counts
that has at most one row per (partition, group). Rows of one hot group spread
over many partitions, so a group holding a third of the data does not land in
one task. The numbered rows are checkpointed once (``spark.checkpoint.dir``)
so that the counts and the rows come from the same copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifflow.session import checkpoint_dir

_PID, _LOCAL = "__pid", "__local"


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def renumber(df: DataFrame, order: Sequence[str], out: str = "n",
             partition_by: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Add ``out``: 0-based position of each row in ``order`` (within each
    ``partition_by`` group), gap-free and without repeats.

    ``order`` must make rows unique (end it with a key column).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(partition_by) + list(order)
    ranged = (df.repartitionByRange(n, *_cols(keys))
                .sortWithinPartitions(*_cols(keys))
                .withColumn(_PID, F.spark_partition_id())
                .withColumn(_LOCAL, F.monotonically_increasing_id()))
    # monotonically_increasing_id = (partition id << 33) + index in partition;
    # the partition is sorted, so the index is the row's rank in it.
    ranged = ranged.withColumn(_LOCAL, F.col(_LOCAL) - F.shiftleft(F.col(_PID).cast("long"), 33))
    # Counts and rows must see the same partitioning; range bounds are
    # sampled per evaluation, so materialise once in reliable storage.
    checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    group = list(partition_by)
    # Rank within the group inside the partition: a group's rows are
    # contiguous in a sorted partition, so subtract the group's first index.
    counts = ranged.groupBy(_PID, *group).agg(F.count(F.lit(1)).alias("__cnt"),
                                              F.min(_LOCAL).alias("__first"))
    w = Window.partitionBy(*group).orderBy(_PID) if group else Window.orderBy(_PID)
    offsets = counts.select(
        _PID, *group, "__first",
        (F.sum("__cnt").over(w.rowsBetween(Window.unboundedPreceding, -1))).alias("__off"))
    offsets = offsets.fillna(0, subset=["__off"])
    joined = ranged.join(offsets, [_PID, *group], "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("__off") + F.col(_LOCAL) - F.col("__first")).cast("long").alias(out))


def rows_after_match(df: DataFrame, hit: Column, order: Sequence[str], group: Sequence[str],
                     after: int = 5) -> DataFrame:
    """Each hit row and the ``after`` rows that follow it in its group; rows
    covered by several windows appear once. Adds boolean ``hit``."""
    numbered = renumber(df.withColumn("hit", F.coalesce(hit, F.lit(False))),
                        order, "__n", partition_by=group)
    covered = (numbered.filter("hit")
               .select(*group, F.explode(F.sequence(F.col("__n"), F.col("__n") + after)).alias("__n"))
               .distinct())
    return numbered.join(covered, [*group, "__n"], "left_semi").drop("__n")


def take_pages_until(pages: DataFrame, key: str, page: str, stop: Column) -> DataFrame:
    """Per key, keep pages numbered below the key's first stopping page (all
    pages when none stops); pages after a stop are dropped even with data."""
    first_stop = (pages.filter(F.coalesce(stop, F.lit(False)))
                  .groupBy(key).agg(F.min(page).alias("__stop")))
    return (pages.join(first_stop, key, "left")
                 .filter(F.col("__stop").isNull() | (F.col(page) < F.col("__stop")))
                 .drop("__stop"))


def slice_rows(df: DataFrame, order: Sequence[str], offset: int = 0, count: int = 10,
               out: str = "pos") -> DataFrame:
    """Rows at positions ``offset`` to ``offset + count - 1`` of ``order``;
    ``out`` is the position in the whole order. Only the slice is sorted
    into one partition, so this is for a bounded ``count``."""
    top = df.orderBy(*_cols(order)).limit(offset + count)
    w = Window.orderBy(*_cols(order))
    return (top.withColumn(out, (F.row_number().over(w) - 1).cast("long"))
               .filter(F.col(out) >= offset))


def zip_rows(left: DataFrame, right: DataFrame, left_order: Sequence[str],
             right_order: Sequence[str], out: str = "i") -> DataFrame:
    """Pair the i-th rows of two tables, each in its own order; the shorter
    side is padded with nulls."""
    li = renumber(left, left_order, out)
    ri = renumber(right, right_order, out)
    return li.join(ri, out, "full")
