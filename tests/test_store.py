"""The stored series collection: reused when complete, rebuilt on demand."""

from __future__ import annotations

import os

from revwise.sources import store as ST


def test_collection_is_reused_rebuilt_and_never_read_half_written(spark, scratch):
    builds = []

    def build():
        builds.append(len(builds))
        return spark.createDataFrame([("all", len(builds)), ("norway", len(builds))], "series_id string, revenue int")

    def read(**how):
        return sorted(map(tuple, spark.read.parquet(ST.series_collection(spark, f"{scratch}/series", build, **how)).select("series_id", "revenue").collect()))

    first = [("all", 1), ("norway", 1)]
    assert read() == first and read() == first and len(builds) == 1
    os.makedirs(f"{scratch}/series/gen=000002/series_id=all")  # as a rebuild leaves it when it is stopped
    assert read() == first and len(builds) == 1
    assert read(rebuild=True) == [("all", 2), ("norway", 2)] == read() and len(builds) == 2
