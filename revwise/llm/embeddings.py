"""Near-duplicate embeddings by tiles of vectors in the order of their principal components.

Vectors are turned so that the dimensions with the most variance come first. A tile
compares two blocks of vectors. It adds up products of the leading dimensions, and
drops a pair once the lengths of what remains cannot lift its cosine to the
threshold. Equal vectors are one node from the start.

Blocks are cut along the leading dimensions, so each lies in a box of its own there. Two
blocks whose boxes are further apart than any linked vectors can be never meet, which
keeps most tiles of clustered vectors from being formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwise.llm.tables import connected_components, stored

THRESHOLD = 0.95
BLOCK = 8192
ROWS = 256
# Leading dimensions that blocks are cut along, vectors that the cuts are placed by, and how often space is halved at most.
LEADING, SAMPLE, HALVINGS = 8, 20_000, 10


def _moments(vectors: DataFrame, size: int) -> np.ndarray:
    """Sum of the products of all pairs of dimensions, over vectors of length 1."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("vector"), size)
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["sums"])

    rows = vectors.select("vector").mapInArrow(add, "sums array<double>")
    sums = rows.select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return sums.sort_values("place")["value"].to_numpy().reshape(size, size)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros to ``size``, each divided by its length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values, lengths = column.flatten().to_numpy(zero_copy_only=False).astype(float), column.value_lengths().to_numpy()
    rows = np.zeros((len(lengths), size))
    rows[np.arange(size)[None, :] < lengths[:, None]] = values
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def halving_cuts(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Dimension and value of the cuts that halve ``points`` and each half again, ``depth`` times, in breadth-first order."""
    dimensions, values, halves = [], [], [points]
    for _ in range(depth):
        following = []
        for half in halves:
            dimension = int(half.var(axis=0).argmax()) if len(half) else 0
            value = float(np.median(half[:, dimension])) if len(half) else 0.0
            dimensions.append(dimension)
            values.append(value)
            above = half[:, dimension] > value
            following += [half[~above], half[above]]
        halves = following
    return np.array(dimensions, int), np.array(values)


def cell_of(points: np.ndarray, cuts: tuple[np.ndarray, np.ndarray], depth: int) -> np.ndarray:
    """Number of the cell that each point lies in."""
    cell = np.zeros(len(points), np.int64)
    for level in range(depth):
        cut = (1 << level) - 1 + cell
        cell = 2 * cell + (points[np.arange(len(points)), cuts[0][cut]] > cuts[1][cut])
    return cell


def _near_cells(cells: DataFrame, threshold: float) -> DataFrame:
    """Pairs cell, other of cells whose boxes (low, high) are close enough to hold linked vectors, both ways."""
    rows = cells.toPandas()  # 2**HALVINGS at most
    if not len(rows):
        return cells.sparkSession.createDataFrame([], "cell long, other long")
    low, high = np.stack(rows["low"]), np.stack(rows["high"])
    pairs = []
    for i, cell in enumerate(rows["cell"]):
        gap = np.maximum(0, np.maximum(low - high[i], low[i] - high))
        # Vectors of length 1 with this cosine are as far apart as this.
        near = (gap ** 2).sum(axis=1) <= 2 - 2 * threshold + 1e-9
        pairs += [(int(cell), int(other)) for other in rows["cell"][near]]
    return cells.sparkSession.createDataFrame(pairs, "cell long, other long")


def _blocks(nodes: DataFrame, basis: np.ndarray | None, total: int, threshold: float) -> tuple[DataFrame, int]:
    """Rows of all tiles, and their number: each vector in its block, once for every block that may hold links of it."""
    depth = min(HALVINGS, max(0, int(np.ceil(np.log2(max(1, total / BLOCK))))))
    parts = max(1, -(-total // (BLOCK << depth)))
    size = 0 if basis is None else len(basis)
    sample = nodes.orderBy(F.xxhash64("node", F.lit(3))).limit(SAMPLE).select("vector").toArrow()
    cuts = halving_cuts(_matrix(sample.column("vector"), size) @ basis[:, :LEADING] if depth else np.zeros((0, 1)), depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leading = _matrix(batch.column("vector"), size) @ basis[:, :LEADING]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell_of(leading, cuts, depth)), pa.array(list(leading), pa.list_(pa.float64()))],
                                                 [*batch.schema.names, "cell", "leading"])

    placed = nodes.mapInArrow(place, "node long, vector array<double>, copies long, cell long, leading array<double>")
    width = min(LEADING, size)
    boxes = placed.groupBy("cell").agg(*(F.array(*(pick(F.get("leading", i)) for i in range(width))).cast("array<double>").alias(name)
                                         for name, pick in (("low", F.min), ("high", F.max))))
    near = _near_cells(boxes, threshold)
    block = F.col("cell") * parts + F.pmod(F.xxhash64("node", F.lit(5)), F.lit(parts))
    others = F.explode(F.sequence(F.col("other") * parts, F.col("other") * parts + parts - 1)).alias("meets")
    rows = placed.select("node", "vector", "copies", "cell", block.cast("int").alias("block")).join(F.broadcast(near), "cell")
    tiles = rows.select("node", "vector", "copies", "block", others).select(
        F.least("block", "meets").cast("int").alias("first"), F.greatest("block", "meets").cast("int").alias("second"), "block", "node", "vector", "copies")
    return tiles, max(1, near.count() * parts * parts // 2)


def similar(x: np.ndarray, y: np.ndarray, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of ``x``, in order, the rows of ``y`` whose cosine reaches the threshold, if any."""
    size = x.shape[1]
    steps = sorted({min(size, max(8, size // 4)), max(size // 2, 1), size})
    slack = 1e-9
    rests = [(np.sqrt((x[:, s:] ** 2).sum(axis=1)), np.sqrt((y[:, s:] ** 2).sum(axis=1))) for s in steps]
    for top in range(0, len(x), ROWS):
        rows = x[top:top + ROWS]
        sums = rows[:, :steps[0]] @ y[:, :steps[0]].T
        left, right = np.nonzero(sums + np.outer(rests[0][0][top:top + ROWS], rests[0][1]) >= threshold - slack)
        found = []
        for begin in range(0, len(left), 1 << 16):
            a, b = left[begin:begin + (1 << 16)], right[begin:begin + (1 << 16)]
            part = sums[a, b]
            for low, high, (rest_x, rest_y) in zip(steps, steps[1:], rests[1:]):
                part = part + np.einsum("ij,ij->i", rows[a, low:high], y[b, low:high])
                possible = part + rest_x[top + a] * rest_y[b] >= threshold - slack
                a, b, part = a[possible], b[possible], part[possible]
            found.append((a, b))
        a, b = (np.concatenate(parts) if parts else np.zeros(0, int) for parts in zip(*found, strict=True)) if found else (left, right)
        for row in np.unique(a):
            yield top + int(row), b[a == row]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``, in double precision.

    ``vectors`` has vec_id and embedding. Returns one row per row of it: vec_id, n_links
    (other rows linked directly), component_id (the smallest vec_id that links lead to,
    its own included) and kept (vec_id = component_id). Vectors that are null, empty or
    zero, or hold null or non-finite numbers, link with nothing, and vectors of
    different lengths never link. Rows with equal vectors are linked. A row without
    vec_id takes the component of its links, or null. No vectors give no rows.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    rows = stored(vectors.select("vec_id", F.when(usable, F.col("vector")).alias("vector"))
                  .withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))), "vectors")
    nodes = stored(rows.where("node is not null").groupBy("node", "vector").agg(F.count("*").alias("copies")), "distinct-vectors")
    size, total = nodes.agg(F.max(F.size("vector")), F.count("*")).first()
    basis = np.linalg.eigh(_moments(nodes, size))[1][:, ::-1] if total else None

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        first, second = key[0].as_py(), key[1].as_py()
        own = table.column("block").to_numpy()
        parts = [table.filter(pa.array(own == first)), table.filter(pa.array(own == second))]
        raw = [_matrix(p.column("vector"), size) for p in parts]
        ids, copies = (np.concatenate([p.column(c).to_numpy() for p in parts]) for c in ("node", "copies"))
        n = len(raw[0])
        lengths = [p.column("vector").combine_chunks().value_lengths().to_numpy() for p in parts]
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if first == second:
            label[n:] = np.arange(n)
        for row, found in similar(raw[0] @ basis, raw[1] @ basis, threshold):
            found = found[((raw[0][row] * raw[1][found]).sum(axis=1) >= threshold) & (lengths[1][found] == lengths[0][row])]
            found = found[found != row] if first == second else found
            if not len(found):
                continue
            links[row] += copies[n + found].sum()
            if first != second:
                links[n + found] += copies[row]
            joined = np.unique(np.append(label[n + found], label[row]))
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
        seen = links > 0
        return pa.table({"a": ids[seen], "b": ids[label[seen]], "n": links[seen]})

    tiles, number = _blocks(nodes, basis, total, threshold)
    tiles = tiles.repartition(number, "first", "second")
    found = stored(tiles.groupBy("first", "second").applyInArrow(compare, "a long, b long, n long"), "vector-links")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    roots = connected_components(found.select("a", "b"))
    rows = (rows.select("vec_id", "node").join(nodes.select("node", "copies"), "node", "left").join(links, "node", "left")
            .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    least = rows.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("least"))
    component = F.when(F.col("root").isNull(), F.col("vec_id")).otherwise(F.col("least"))
    return (rows.join(least, "root", "left").withColumn("component_id", component)
            .select("vec_id", (F.coalesce("n", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
                    "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
