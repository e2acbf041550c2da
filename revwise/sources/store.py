"""The daily store and the series collection, as Parquet tables.

The daily store holds one row per (date, country) with its revenue and
views. Batches are appended; reading drops rows equal in every column (a
rerun of the same batch) and reports (date, country) pairs that still have
more than one row as conflicts, leaving them out.

The series collection is written partitioned by series. A collection is
reused only when its completion marker exists, which Spark writes after
every task has committed.

Nothing is deleted: a store reset starts a new generation folder beside the
old one, a rebuilt collection is a new generation too, and readers take the
newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revwise.sources import versions as V

DAILY_COLUMNS = ("date", "country", "price", "times_viewed")


def write_daily_store(daily: DataFrame, path: str, reset: bool = False) -> None:
    """Append daily totals to the store, or start it afresh when ``reset``."""
    out = daily.select(F.col("date").cast("date"), "country",
                       F.col("price").cast("decimal(28,2)"), F.col("times_viewed").cast("bigint"))
    out.write.mode("append").parquet(V.generation_path(daily.sparkSession, path, new=reset))


def read_daily_store(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(clean, conflicts) of the store: exact repeats dropped, conflicting keys split off."""
    rows = (spark.read.parquet(V.generation_path(spark, path, new=False))
            .select(*DAILY_COLUMNS).dropDuplicates())
    counted = rows.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("date", "country")))
    clean = counted.where(F.col("_n") == 1).drop("_n")
    conflicts = counted.where(F.col("_n") > 1).drop("_n")
    return clean, conflicts


def series_collection(spark: SparkSession, path: str, build, rebuild: bool = False) -> str:
    """Folder of the newest complete collection under ``path``, built first when needed.

    ``build`` is a function returning the collection DataFrame. A write that
    was interrupted leaves no completion marker and is never read; a rebuild
    writes a new generation beside the old one.
    """
    latest = V.latest_complete(spark, path, "gen=")
    if rebuild or latest is None:
        target = V.generation_path(spark, path, new=True)
        build().write.partitionBy("series_id").parquet(target)
        latest = target
    return latest
