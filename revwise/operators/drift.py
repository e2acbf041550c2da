"""How far two samples of a measure are apart, for many series at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Different values, in hundredths, that one range of values can hold.
RANGE_SIZE = 4096


def distribution_distance(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Largest difference between the cumulative shares of two samples, per combination of ``keys``.

    ``counts`` has the keys, value (a decimal with two places, or null), and n_history and
    n_batch, how often each sample holds the value; a value may have several rows. Nulls
    count for nothing, but a key that has only nulls still gives a row. Returns the keys,
    n_history, n_batch, mean_history, mean_batch (null without values) and distance (null
    unless both samples have values).

    Values are cut into ranges. Sums over whole ranges give the share below each, and only
    the values of one range are ordered in one task, so a series with very many values is
    spread over as many tasks as it has ranges.
    """
    part = F.floor(F.col("value") * 100 / RANGE_SIZE).alias("part")
    sums = [F.sum(n).alias(n) for n in ("n_history", "n_batch")]
    values = counts.groupBy(*keys, part, "value").agg(*sums)
    parts = values.groupBy(*keys, "part").agg(*sums, *(F.sum(F.col("value") * F.col(n)).alias(f"total_{n}") for n in ("n_history", "n_batch")))
    parts = parts.where("part IS NOT NULL")
    below = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(*keys)
    names = ("history", "batch")
    parts = parts.select(*keys, "part", *(F.coalesce(F.sum(f"n_{n}").over(below), F.lit(0)).alias(f"below_{n}") for n in names),
                         *(F.sum(f"n_{n}").over(every).alias(f"all_{n}") for n in names),
                         *(F.sum(f"total_n_{n}").over(every).alias(f"total_{n}") for n in names))
    upto = Window.partitionBy(*keys, "part").orderBy("value")
    shares = [(F.col(f"below_{n}") + F.sum(f"n_{n}").over(upto)) / F.col(f"all_{n}") for n in names]
    gaps = values.join(parts, [*keys, "part"]).withColumn("gap", F.when(
        (F.col("all_history") > 0) & (F.col("all_batch") > 0), F.abs(shares[0] - shares[1])))
    found = gaps.groupBy(*keys).agg(*(F.first(f"{c}_{n}").alias(f"{c}_{n}") for c in ("all", "total") for n in names),
                                    F.max("gap").alias("distance"))
    return (counts.select(*keys).distinct().join(found, keys, "left")
            .select(*keys, *(F.coalesce(f"all_{n}", F.lit(0)).cast("bigint").alias(f"n_{n}") for n in names),
                    *(F.when(F.col(f"all_{n}") > 0, F.col(f"total_{n}").cast("double") / F.col(f"all_{n}")).alias(f"mean_{n}") for n in names),
                    "distance"))
