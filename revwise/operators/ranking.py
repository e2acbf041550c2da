"""Global ranking without funnelling every row through one task.

``Window.orderBy`` with no partition moves all rows to a single task, which
fails on a large key set (millions of streams). ``global_row_number`` sorts
with Spark's range partitioning, counts the rows of each sorted partition,
and adds to every row the number of rows in the partitions before it. Only
the per-partition counts, one row per partition, are gathered. The sorted
table is checkpointed first, so the counts and the numbering see the same
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revwise.session import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank", first: int = 1, kind: str = "int") -> DataFrame:
    """``df`` with ``name`` = ``first``, ``first`` + 1, ... in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) for the
    numbering to be deterministic.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = sorted_df.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(name, (F.col("_off") + local + first).cast(kind)).drop("_pid", "_mid", "_off")


def small_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Rank a table known to be small (one row per country, say) in one window."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
