"""Mixing of document sources to target weights.

Each source's documents are cut into blocks in a random order. A splitting tree deals
the exact numbers of blocks out among the shards of the mix: each node halves its
blocks by a multivariate hypergeometric draw, as if all blocks had been shuffled
together. A shard then takes the next blocks of each source, which no other shard
takes, and shuffles their documents. Only counts pass through the tree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revwise.llm.tables import stored

WEIGHTS = (3, 1, 2)
# Most room that a shard takes, in bytes of text, and blocks that it holds on average.
SHARD_BYTES, SHARD_BLOCKS = 1 << 28, 16
HASH_BITS, BIN_BITS = 40, 12


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``number`` (order by code point, null last) and ``target`` to source, source_size.

    Targets are proportional to the weights and add up to ``share`` of all sizes, but
    none exceeds ``most`` times its source's size: from the tightest limit on, a source
    whose limit is below its part gets the limit, and the rest is shared by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    by_limit = everything.orderBy("tightness", "number")
    weights = F.array(*map(F.lit, WEIGHTS))
    rows = sizes.withColumn("number", F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))))
    rows = (rows.withColumn("weight", F.element_at(weights, ((F.col("number") - 1) % len(WEIGHTS) + 1).cast("int")))
            .withColumn("limit", F.col("source_size") * most).withColumn("tightness", F.col("limit") / F.col("weight")))
    left = share * F.sum("source_size").over(everything) - F.coalesce(
        F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    level = F.min_by(F.when(F.col("tightness") > F.col("level"), F.col("level")),
                     F.when(F.col("tightness") > F.col("level"), F.struct("tightness", "number"))).over(everything)
    target = F.least("limit", F.coalesce(F.col("weight") * level, F.col("limit")))
    return rows.select("source", "source_size", "number", target.alias("target"))


def _hypergeometric(good: Column, total: Column, draws: Column, chance: Column) -> Column:
    """Number of ``good`` items among ``draws`` of ``total``, at the quantile ``chance``.

    Sums the probabilities ten standard deviations to both sides of the mean, each
    from the one before.
    """
    good, total, draws = good.cast("double"), total.cast("double"), draws.cast("double")
    mean = draws * good / F.greatest(total, F.lit(1.0))
    reach = 10 * F.sqrt(mean) + 3
    low = F.greatest(F.lit(0.0), draws + good - total, F.floor(mean - reach).cast("double")).cast("long")
    high = F.least(good, draws, F.ceil(mean + reach).cast("double")).cast("long")

    def following(weight: Column, x: Column) -> Column:
        return weight * (good - x) * (draws - x) / ((x + 1) * F.greatest(total - good - draws + x + 1, F.lit(1.0)))

    def add(state: Column, x: Column) -> Column:
        return F.struct(following(state["weight"], x).alias("weight"), (state["sum"] + state["weight"]).alias("sum"))

    weights = F.aggregate(F.sequence(low, high), F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum")), add, lambda s: s["sum"])

    def pick(state: Column, x: Column) -> Column:
        left = state["left"] - state["weight"]
        return F.struct(following(state["weight"], x).alias("weight"), left.alias("left"),
                        (state["x"] + (left > 0).cast("long")).alias("x"))

    start = F.struct(F.lit(1.0).alias("weight"), (weights * chance).alias("left"), low.alias("x"))
    return F.least(high, F.aggregate(F.sequence(low, high), start, pick, lambda s: s["x"]))


def split_blocks(blocks: DataFrame, depth: int, seed: int) -> DataFrame:
    """Deal each source's blocks out among 2**depth shards; rows number, block, shard.

    ``blocks`` has number and blocks, one row per source. The sizes of shards differ by
    at most one block for each level.
    """
    def deal(state: Column, item: Column) -> Column:
        chance = F.pmod(F.xxhash64(F.lit(seed), "level", "shard", item["number"]), F.lit(1 << 52)) / float(1 << 52)
        taken = _hypergeometric(item["blocks"], state["total"], state["draws"], chance)
        return F.struct((state["total"] - item["blocks"]).alias("total"), (state["draws"] - taken).alias("draws"),
                        F.concat(state["taken"], F.array(taken)).alias("taken"))

    nodes = blocks.groupBy().agg(F.sort_array(F.collect_list(F.struct("number", "blocks"))).alias("items"))
    nodes = nodes.select(F.lit(0).cast("long").alias("shard"), "items")
    for level in range(depth):
        total = F.aggregate("items", F.lit(0).cast("long"), lambda n, item: n + item["blocks"])
        start = F.struct(total.alias("total"), F.floor((total + F.col("shard") % 2) / 2).alias("draws"), F.array().cast("array<long>").alias("taken"))
        nodes = (nodes.withColumn("level", F.lit(level))
                 .withColumn("taken", F.aggregate("items", start, deal, lambda s: s["taken"]))
                 .withColumn("side", F.explode(F.array(F.lit(0), F.lit(1)))))
        items = F.zip_with("items", "taken", lambda item, n: F.struct(
            item["number"].alias("number"), F.when(F.col("side") == 0, n).otherwise(item["blocks"] - n).alias("blocks")))
        nodes = nodes.select((F.col("shard") * 2 + F.col("side")).alias("shard"), items.alias("items"))
        if level % 8 == 7:
            nodes = nodes.repartition("shard")
    before = F.sum("blocks").over(Window.partitionBy("number").orderBy("shard")) - F.col("blocks")
    return (nodes.select("shard", F.inline("items")).where("blocks > 0").withColumn("before", before)
            .select("number", "shard", F.explode(F.sequence("before", F.col("before") + F.col("blocks") - 1)).alias("block")))


def mix(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 1, room: Column | None = None) -> DataFrame:
    """Draw a mix of ``share`` times all words, with sources weighted 3, 1, 2 and so on in order.

    ``docs`` has doc_id, source and size (words; null counts as 0) and any other
    columns; ``room`` tells the bytes that a row takes, by default 8 for each word. There
    are at least as many shards as shuffle partitions, and more where these would grow
    too large. Returns a row for each time a document is taken: row (all columns of
    ``docs``), copy (from 0), shard, source_size and target, with the rows of a shard
    together and in random order. A source is repeated from its start when its target
    exceeds its size, so copies of documents differ by at most one, and its taken words
    miss the target by at most half a document. The same documents and seed give the
    same mix. Rows that share a doc_id are taken together. Documents without words are
    taken as often as others around them. No documents give an empty mix.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 64 - HASH_BITS)
    size = F.coalesce("size", F.lit(0)).cast("long")
    room = F.coalesce(8 * F.col("size") if room is None else room, F.lit(0)) + 1
    docs = docs.select(F.struct("*").alias("row"), "source", size.alias("size"), place.alias("place"), room.cast("long").alias("room"))
    rows = stored(docs.select("source", "size", "place", "room"), "mix-sizes")
    docs = docs.drop("room")
    part = F.shiftright("place", HASH_BITS - BIN_BITS)
    bins = stored(rows.groupBy("source", part.alias("bin")).agg(F.sum("size").alias("size"), F.sum("room").alias("room")), "mix-bins")
    sources = bins.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum("room").alias("room"))
    targets = source_targets(sources, share, most)
    targets = stored(targets.join(sources.select(F.col("source").alias("of"), "room"), F.col("source").eqNullSafe(F.col("of"))).drop("of"), "mix-targets")

    # Where a source's last, partial pass ends: first the bin, then the document.
    passes = F.floor(F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)) + 1e-12)
    targets = targets.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    before = F.sum("size").over(Window.partitionBy("number").orderBy("bin")) - F.col("size")
    same = bins["source"].eqNullSafe(targets["source"])
    ends = (bins.join(targets, same).select("number", "bin", "size", "rest").withColumn("before", before)
            .where("before < rest and rest <= before + size").select("number", "bin", (F.col("rest") - F.col("before")).alias("rest")))
    last = rows.join(targets.select("source", "number"), rows["source"].eqNullSafe(targets["source"])).withColumn("bin", part)
    running = F.sum("size").over(Window.partitionBy("number").orderBy("place"))
    last = (last.join(ends, ["number", "bin"]).withColumn("running", running)
            .groupBy("number").agg(F.max(F.when(F.col("running") - F.col("size") / 2 < F.col("rest"), F.col("place") + 1)).alias("after"),
                                   F.min("place").alias("first")))
    total = targets.agg(F.sum(F.col("room") * F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    depth = math.ceil(math.log2(max(1, partitions, total / SHARD_BYTES)))
    blocks = F.greatest(F.ceil(F.col("room") / max(1.0, total / (SHARD_BLOCKS << depth))), F.lit(1)).cast("long")
    targets = (targets.join(last, "number", "left").withColumn("until", F.coalesce("after", "first", F.lit(0)))
               .withColumn("blocks", blocks))

    def block(position: Column) -> Column:
        return F.floor(position * F.col("blocks") / float(1 << HASH_BITS)).cast("long")

    drawn = F.col("passes") * F.col("blocks") + F.when(F.col("until") > 0, block(F.col("until") - 1) + 1).otherwise(0)
    targets = stored(targets.withColumn("drawn", drawn), "mix-targets")
    shards = split_blocks(targets.where("drawn > 0").select("number", F.col("drawn").alias("blocks")), depth, seed)

    taken = (docs.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("passes"))))
             .where("copy < passes or place < until").withColumn("block", F.col("copy") * F.col("blocks") + block(F.col("place"))))
    return (taken.join(stored(shards, "mix-shards"), ["number", "block"]).select("row", "copy", "shard", "source_size", "target", "place")
            .repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed + 1), "place", "copy")).drop("place"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document, and the shards that each of its copies went to."""
    docs = (spark.read.parquet(f"{tables_dir}/documents.parquet")
            .select("doc_id", "source", word_count(F.col("text")).alias("size"), F.octet_length("text").alias("bytes")))
    docs = stored(docs, "document-sizes")
    dealt = mix(docs, room=F.col("bytes")).groupBy("row.doc_id").agg(F.sort_array(F.collect_set(F.struct("copy", "shard"))).alias("dealt"))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, 1.5, 2.0).withColumnRenamed("source", "of").drop("number")
    shards = F.coalesce(F.col("dealt")["shard"], F.array().cast("array<long>"))
    return (docs.join(dealt, docs["doc_id"].eqNullSafe(dealt["doc_id"]), "left").drop(dealt["doc_id"])
            .join(targets, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.size(shards)).alias("taken"), shards.alias("shards")))
