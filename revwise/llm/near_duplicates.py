"""Near-duplicate documents by SetSketch registers over word shingles.

Each distinct shingle set is reduced to registers: truncated logarithms of minima
that are spaced exponentially. Registers of the same set are equal, and two sets
share a register about as often as they share shingles. Sets that agree on all
registers of a band become candidates, the joint likelihood of their registers
estimates their similarity, and the full shingle sets confirm each link.

Identical sets are one node from the start, so exact copies never form pairs. Bands
that have their smallest node in common are compared as one group. A group is cut into
tiles of bounded size, and a tile returns only links that join different components,
so a group of thousands of loose copies gives fewer links than it has nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwise.llm.tables import connected_components, joined_components, runs, stored
from revwise.llm.words import chunks, mix, text_shingles

BANDS, BAND_SIZE = 25, 4
REGISTERS = BANDS * BAND_SIZE
BASE, RATE, TOP = 1.001, 20.0, 32767
# About how many nodes a tile may have, and how many shingles in all.
TILE_NODES, TILE_SHINGLES = 2048, 1 << 20

_MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 31, (REGISTERS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes; the larger of two sketches is that of the union."""
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(least, (_MULTIPLIERS * short[None, i:i + 1024]).min(axis=1), out=least)
    smallest = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP).astype(np.int16)


def log_likelihood(above: np.ndarray, below: np.ndarray, share: np.ndarray, similarity: float) -> np.ndarray:
    """Log likelihood of a Jaccard similarity, for pairs of sets of which the first has ``share`` of both sizes.

    ``above`` and ``below`` tell how many registers of the first set are larger and smaller.
    """
    def chance(part):
        return -np.log1p(-np.clip(part, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    up, down = chance(share - (1 - share) * similarity), chance((1 - share) - share * similarity)
    return (above * np.log(np.maximum(up, 1e-12)) + below * np.log(np.maximum(down, 1e-12))
            + (REGISTERS - above - below) * np.log(np.maximum(1 - up - down, 1e-12)))


def worth_checking(x: np.ndarray, y: np.ndarray, n_x: np.ndarray, n_y: np.ndarray, percent: int) -> np.ndarray:
    """Pairs whose most likely similarity is less than five standard errors below the threshold.

    The likelihood has one peak, so it still rises at that level where the peak is above it.
    """
    level = percent / 100
    level -= 5 * np.sqrt(level * (1 - level) / REGISTERS)
    above, below, share = (x > y).sum(axis=1), (x < y).sum(axis=1), n_x / (n_x + n_y)
    return log_likelihood(above, below, share, level) >= log_likelihood(above, below, share, level - 0.01)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """One row per document: its id, a key of its text, the size and digest of its set, its registers."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                hashes, first = text_shingles(part.column("text"), words)
                sizes, nodes, sketches = [], [], []
                for i in range(part.num_rows):
                    found = np.unique(hashes[first[i]:first[i + 1]])
                    sizes.append(len(found))
                    nodes.append(int(mix(found + np.uint64(len(found))).sum().astype(np.int64)))
                    sketches.append(registers(found) if len(found) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(sizes, pa.int64()),
                     pa.array(nodes, pa.int64()), pa.array(sketches, pa.list_(pa.int16()))],
                    ["doc_id", "text_key", "n_shingles", "node", "registers"])

    return docs.mapInArrow(sketch, "doc_id long, text_key long, n_shingles long, node long, registers array<short>")


def _shingle_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Registers and the full shingle set of each wanted node, from one document that has it."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                hashes, first = text_shingles(part.column("text"), words)
                found = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("node"), part.column("registers"), pa.array(found, pa.list_(pa.int64()))],
                                                 ["node", "registers", "shingles"])

    same = (docs.doc_id.eqNullSafe(wanted.doc_id)) & (docs.text_key == wanted.text_key)
    return docs.join(wanted, same).select("node", "registers", "text").mapInArrow(
        sets, "node long, registers array<short>, shingles array<long>")


def joining_links(tile: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Links of a tile that reach the threshold and join nodes of different components.

    ``tile`` has node, root, n_shingles, registers, shingles and of_row, which says whether
    a node meets all others. Each node is held against those whose registers make a link
    likely. Their full sets then decide, and linked components count as one from there on,
    so fewer links come out than the tile has nodes.
    """
    node, n, of_row = (tile.column(c).to_numpy() for c in ("node", "n_shingles", "of_row"))
    label = np.unique(tile.column("root").to_numpy(), return_inverse=True)[1]
    sketches = tile.column("registers").combine_chunks().flatten().to_numpy().reshape(-1, REGISTERS)
    first = np.append(0, np.cumsum(n))
    places = marked = None
    # Far fewer registers agree than at the threshold, where about ``percent`` of them do.
    least = REGISTERS * (2 * percent / 100 - 1)
    links = []
    for i in np.flatnonzero(of_row):
        # Two nodes that both meet all others are compared once.
        others = np.flatnonzero((label != label[i]) & (~of_row | (np.arange(len(node)) > i))
                                & (np.minimum(n, n[i]) * 100 >= percent * np.maximum(n, n[i])))
        others = others[(sketches[others] == sketches[i]).sum(axis=1) >= least]
        if len(others):
            same = np.full(len(others), i)
            others = others[worth_checking(sketches[same], sketches[others], n[same], n[others], percent)]
        if not len(others):
            continue
        if places is None:
            places = np.unique(tile.column("shingles").combine_chunks().flatten().to_numpy(), return_inverse=True)[1]
            marked = np.zeros(len(places), bool)
        own = places[first[i]:first[i + 1]]
        marked[own] = True
        if 8 * len(others) < len(node):
            shared = np.array([np.count_nonzero(marked[places[first[j]:first[j + 1]]]) for j in others])
        else:
            shared = np.add.reduceat(marked[places], first[:-1], dtype=np.int64)[others]
        marked[own] = False
        for j in others[100 * shared >= percent * (n[i] + n[others] - shared)]:
            if label[j] != label[i]:
                links.append((int(node[i]), int(node[j])))
                label[label == label[j]] = label[i]
    return links


def _tiles(rows: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Joining links (a, b) of all tiles; ``keys`` tell which rows form a tile."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, keys):
            found = joining_links(tile, percent)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(ends, pa.int64()) for ends in zip(*found, strict=True)], ["a", "b"])

    columns = [*keys, "node", "root", "n_shingles", "registers", "shingles", "of_row"]
    return stored(rows.select(columns).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long"), "near-links")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by ``percent`` or more.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row per
    row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to, its own included) and kept (doc_id = component_id). A text with fewer
    words is one shingle; null texts and texts without words have none and link with
    nothing. Rows with equal sets always share a component. A row without doc_id
    takes the component of its links, or null, and is kept only in the latter case. No
    documents give no rows. Similarity of 80 percent is found with a chance of all but 2
    in a million.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    rows = stored(_sketches(docs, words), "sketches")
    nodes = rows.where("n_shingles > 0").dropDuplicates(["node"]).select("node", "n_shingles", "registers")
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda i: F.xxhash64(i, F.slice("registers", i * BAND_SIZE + 1, BAND_SIZE)))
    bands = stored(nodes.select("node", "n_shingles", F.explode(keys).alias("band")), "bands")
    # Bands with the same smallest node hold much the same nodes, and are compared as one group.
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.count("*").alias("n")).where("n > 1")
    members = stored(bands.join(shared, "band").select("low", "node", "n_shingles").distinct(), "members")
    groups = members.groupBy("low").agg(F.greatest(F.ceil(F.count("*") / TILE_NODES), F.ceil(F.sum("n_shingles") / TILE_SHINGLES)).cast("int").alias("parts"))

    source = (rows.join(members.select("node").distinct(), "node", "left_semi").groupBy("node")
              .agg(F.min(F.struct("doc_id", "text_key")).alias("source"), F.first("registers").alias("registers")))
    sets = stored(_shingle_sets(docs, source.select("node", "source.*", "registers"), words).dropDuplicates(["node"]), "sets")
    members = members.join(groups, "low")

    def part(number: str, salt: int) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(salt)), F.col(number)).cast("int")

    alone = members.withColumn("root", F.col("node")).withColumn("of_row", F.lit(True)).withColumn("part", part("parts", 0))
    roots = connected_components(_tiles(alone.join(sets, "node"), ["low", "part"], percent))

    # Groups of several tiles go on: dealt out anew, then with all that is outside their largest component against all.
    for salt, complete in ((1, False), (2, True)):
        large = members.where("parts > 1").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        sizes = large.groupBy("low", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
        main = F.max(F.struct("n", "root", "total"))
        mixed = sizes.groupBy("low").agg(main["root"].alias("main"), F.count("*").alias("roots"), (F.sum("n") - main["n"]).alias("n"),
                                         (F.sum("total") - main["total"]).alias("total")).where("roots > 1")
        row_parts = F.greatest(F.ceil(F.col("n") / TILE_NODES), F.ceil(F.col("total") / TILE_SHINGLES)).cast("int")
        large = stored(large.join(mixed.select("low", "main", row_parts.alias("row_parts")), "low"), "large-groups")
        if large.isEmpty():
            break
        if complete:
            every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
            others = F.explode(F.sequence(F.lit(0), F.col("row_parts") - 1))
            outside = large.where("root != main").withColumn("of_row", F.lit(True)).withColumn("row", part("row_parts", salt))
            large = (outside.withColumn("part", every)
                     .union(large.withColumn("of_row", F.lit(False)).withColumn("row", others).withColumn("part", part("parts", salt))))
        else:
            large = large.withColumn("of_row", F.lit(True)).withColumn("row", F.lit(0)).withColumn("part", part("parts", salt))
        roots = joined_components(roots, _tiles(large.join(sets, "node"), ["low", "row", "part"], percent))

    rows = (rows.select("doc_id", "n_shingles", "node").join(roots, "node", "left")
            .withColumn("root", F.coalesce("root", "node")))
    least = rows.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return (rows.join(least, "root", "left").withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85 percent of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=3, percent=85)
