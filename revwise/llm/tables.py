"""Intermediate tables in the shared checkpoint folder, and connected components over them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revwise.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table under the shared checkpoint folder and read it back.

    Later steps then read the table instead of repeating the work, also after an
    executor is lost.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/revwise/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut sorted batches into one table for each run of rows with equal ``keys`` (integers without null)."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(key).to_numpy() for key in keys], axis=1)
        edges = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(values)]
        for begin, end in zip(edges, edges[1:]):
            key = values[begin].tolist()
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: the smallest node reachable over ``links`` (columns a, b).

    Alternates between linking a node's larger neighbours and its smaller ones to
    the smallest, until every component is a star. A node with very many links is
    only ever reduced by a minimum or joined, never gathered. Links of a node to
    itself and null ends are ignored; nodes without links have no row.
    """
    def tally(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    before = None
    while (now := tally(links)) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        links = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).where("a > b").distinct())
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        links = stored(links.join(least, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("root").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("link"))
            .select("link.*").where("a > b").distinct(), "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(links.select("b", "b").distinct()))


def joined_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Components ``roots``, as ``connected_components`` gives them, after further ``links``.

    Only links between different components are followed, so few remain to be solved.
    """
    first = roots.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
    second = roots.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
    between = (links.select("a", "b").join(first, "a", "left").join(second, "b", "left")
               .select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")))
    merged = connected_components(between)
    least = merged.select(F.col("node").alias("root"), F.col("root").alias("least"))
    return stored(roots.join(least, "root", "left").select("node", F.coalesce("least", "root").alias("root"))
                  .union(merged.join(roots.select("node"), "node", "left_anti").select("node", "root")), "components")
