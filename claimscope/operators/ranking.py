"""Exact positions over a whole table without a single-partition window.

An unpartitioned ``row_number()`` window moves every row into one task. Here the
table is range-partitioned and sorted by the full ordering instead (Spark samples
the keys, so a hot leading key is split across partitions when later keys
differ), each row's index inside its partition is read from
``monotonically_increasing_id``, and a running total of partition sizes, a table
with one row per partition, turns that index into a global position. The sorted
rows are checkpointed to the shared checkpoint folder so that both passes see
the same partitions even if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.session import checkpoint_root

_PID = "_rank_pid"
_MID = "_rank_mid"


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, gap-free.

    ``order`` must make the order total (end it with a unique column) for the
    positions to be reproducible; ties are otherwise broken arbitrarily.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_rank_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_offset"))
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), _PID)
            .withColumn(name, (F.col("_rank_offset") + local + 1).cast("long"))
            .drop(_PID, _MID, "_rank_offset"))


def with_row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """Attach the table's row count to every row through a one-row broadcast."""
    total = df.agg(F.count(F.lit(1)).alias(name))
    return df.crossJoin(F.broadcast(total))
