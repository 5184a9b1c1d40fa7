"""All pairs of vectors above a cosine, by cover trees traversed two at a time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.components import connected_components
from tallyline.session import new_work_dir

#: Covering radii of the trees' levels on the unit sphere, each half the one before.
RADII = (1.0, 0.5, 0.25, 0.125)
#: Bytes of the unit vectors in a block (a subtree), and the most pivots that vectors are dealt by.
BLOCK_BYTES, PIVOTS = 4 << 20, 1024
#: Blocks in a portion. Each task compares two portions.
PORTION = 4
#: Bounds are loosened by this much, for rounding; what they leave open is computed.
SLACK = 1e-9

UNITS = "node long, copies long, unit binary, cell int, apart double"
TREE = "block int, cell int, node array<long>, copies array<long>, units binary, paths array<int>"


def _units(column: pa.Array) -> np.ndarray:
    """Unit vectors stored as bytes, one a row."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _tree_paths(units: np.ndarray) -> np.ndarray:
    """For each vector, the centre of the node that covers it on each level.

    A level's centres are further apart than its radius, and every centre stays
    one on the levels below.
    """
    paths = np.tile(np.arange(len(units), dtype=np.int32), (len(RADII), 1))
    nodes = [np.arange(len(units))]
    for level, radius in enumerate(RADII):
        children = []
        for left in nodes:
            while len(left):
                near = units[left] @ units[left[0]] >= 1 - radius ** 2 / 2
                near[0] = True
                paths[level, left[near]] = left[0]
                if near.sum() > 1:
                    children.append(left[near])
                left = left[~near]
        nodes = children
    return paths.T


@dataclass
class Tree:
    """Vectors in an order in which every node of every level is a range."""

    nodes: np.ndarray
    copies: np.ndarray
    units: np.ndarray
    starts: list[np.ndarray]
    centres: list[np.ndarray]
    radii: list[np.ndarray]

    @classmethod
    def of(cls, block: pa.StructScalar) -> Tree:
        nodes, copies, paths = (block[name].values.to_numpy() for name in ("node", "copies", "paths"))
        units = np.frombuffer(block["units"].as_buffer(), np.float64).reshape(len(nodes), -1)
        paths = paths.reshape(len(nodes), -1)
        order = np.lexsort(paths.T[::-1])
        paths, units = paths[order], units[order]
        starts, centres, radii = [], [], []
        for level in range(len(RADII)):
            first = np.flatnonzero(np.r_[True, paths[1:, level] != paths[:-1, level]])
            middle = np.add.reduceat(units, first)
            middle /= np.maximum(np.linalg.norm(middle, axis=1, keepdims=True), 1e-12)
            apart = np.linalg.norm(units - np.repeat(
                middle, np.diff(np.r_[first, len(units)]), axis=0), axis=1)
            starts.append(np.r_[first, len(units)])
            centres.append(middle)
            radii.append(np.maximum.reduceat(apart, first))
        return cls(nodes[order], copies[order], units, starts, centres, radii)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of unit vectors, row by row."""
    return np.linalg.norm(a - b, axis=1)


def _products(a: Tree, b: Tree, level: int, i: np.ndarray, j: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a child of node i with a child of node j, for each pair (i, j)."""
    first_a, last_a = (np.searchsorted(a.starts[level + 1], a.starts[level][i + k]) for k in (0, 1))
    first_b, last_b = (np.searchsorted(b.starts[level + 1], b.starts[level][j + k]) for k in (0, 1))
    wide = last_b - first_b
    n = (last_a - first_a) * wide
    pair = np.repeat(np.arange(len(i)), n)
    nth = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
    return first_a[pair] + nth // wide[pair], first_b[pair] + nth % wide[pair]


def _linked_ranges(a: Tree, b: Tree, cosine: float) -> Iterator[tuple[slice, slice, bool]]:
    """Ranges of ``a`` and ``b`` that may hold links, and whether all their pairs are links.

    Pairs of nodes descend level by level. A pair is dropped once its centres are
    further apart than both covering radii and the reach of a link, and taken
    whole once even its farthest members are within that reach.
    """
    reach = np.sqrt(2 - 2 * cosine)
    rows = max(1, 4_000_000 // len(b.centres[0]))
    for top in range(0, len(a.centres[0]), rows):
        cosines = a.centres[0][top:top + rows] @ b.centres[0].T
        bound = a.radii[0][top:top + rows, None] + b.radii[0] + reach + SLACK
        i, j = np.nonzero(2 - 2 * cosines <= bound ** 2)
        i += top
        for level in range(len(RADII)):
            apart = _distances(a.centres[level][i], b.centres[level][j])
            radii = a.radii[level][i] + b.radii[level][j]
            near, whole = apart <= radii + reach + SLACK, apart + radii <= reach - SLACK
            last = level == len(RADII) - 1
            for x in np.flatnonzero(near if last else whole):
                yield (slice(*a.starts[level][i[x]:i[x] + 2]),
                       slice(*b.starts[level][j[x]:j[x] + 2]), bool(whole[x]))
            if not last:
                open_pairs = near & ~whole
                i, j = _products(a, b, level, i[open_pairs], j[open_pairs])


def _smallest_reached(n: int, ends: np.ndarray) -> np.ndarray:
    """For each of n points, the smallest one that the links in ``ends`` reach."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[ends[0]], label[ends[1]])
        new = label.copy()
        for end in ends:
            np.minimum.at(new, label[end], low)
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def links_between(a: Tree, b: Tree | None, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """How many linked vectors each one has, and the first vector that its links reach.

    Without ``b``, the links within ``a``, each vector with itself included. Copies
    count. Both results are in the order of ``a``, then ``b``.
    """
    other = b or a
    counts = [np.zeros(len(a.nodes), np.int64), np.zeros(len(other.nodes), np.int64)]
    ends, shift = [np.zeros((2, 0), np.int64)], len(a.nodes) if b else 0
    for one, two, whole in _linked_ranges(a, other, cosine):
        if whole:
            counts[0][one] += other.copies[two].sum()
            counts[1][two] += a.copies[one].sum()
            firsts = np.arange(one.start, one.stop), np.arange(two.start, two.stop) + shift
            ends += [np.stack([firsts[0], np.full(len(firsts[0]), firsts[1][0])]),
                     np.stack([np.full(len(firsts[1]), firsts[0][0]), firsts[1]])]
        else:
            hit = a.units[one] @ other.units[two].T >= cosine
            counts[0][one] += hit @ other.copies[two]
            counts[1][two] += a.copies[one] @ hit
            i, j = np.nonzero(hit)
            ends.append(np.stack([i + one.start, j + two.start + shift]))
    n = len(a.nodes) + (len(b.nodes) if b else 0)
    reached = _smallest_reached(n, np.concatenate(ends, axis=1))
    return (np.concatenate(counts) if b else counts[0]), reached


def _with_units(distinct: DataFrame, dimension: int, pivots: np.ndarray) -> DataFrame:
    """The unit vector of each usable row, its nearest pivot and how far that is."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            full = np.flatnonzero(lists.value_lengths().fill_null(-1).to_numpy() == dimension)
            values = lists.take(pa.array(full)).flatten().cast(pa.float64())
            vectors = values.to_numpy(zero_copy_only=False).reshape(-1, dimension)  # null is NaN
            largest = np.abs(vectors).max(1, initial=0)
            usable = np.isfinite(largest) & (largest > 0)
            vectors = vectors[usable] / largest[usable, None]
            units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            cell = (units @ pivots.T).argmax(1) if len(pivots) else np.zeros(len(units), int)
            apart = _distances(units, pivots[cell]) if len(pivots) else np.zeros(len(units))
            own = batch.select(["node", "copies"]).take(pa.array(full[usable]))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array([unit.tobytes() for unit in units], pa.binary()),
                 pa.array(cell.astype(np.int32)), pa.array(apart)],
                [field.split()[0] for field in UNITS.split(", ")])

    return distinct.select("node", "copies", "embedding").mapInArrow(convert, UNITS)


def _near_cells(cells: list, pivots: np.ndarray, cosine: float) -> Iterator[list[int]]:
    """For each cell, those that may hold links with it, its own included."""
    numbers = np.array([cell.cell for cell in cells], int)
    radii = np.array([cell.radius for cell in cells], float)
    for number, radius in zip(numbers, radii):
        apart = _distances(pivots[numbers], pivots[number])
        near = apart <= radii + radius + np.sqrt(2 - 2 * cosine) + SLACK
        yield numbers[near].tolist()


def _plant(table: pa.Table) -> pa.Table:
    """The cover tree of one block, as one row."""
    units = _units(table.column("unit").combine_chunks())
    lists = [table.column(name).to_numpy() for name in ("node", "copies")]
    return pa.table([
        table.column("block")[:1], table.column("cell")[:1],
        *(pa.array([values], pa.list_(pa.int64())) for values in lists),
        pa.array([units.tobytes()], pa.binary()),
        pa.array([_tree_paths(units).ravel()], pa.list_(pa.int32()))],
        [field.split()[0] for field in TREE.split(", ")])


def link_embeddings(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Groups of ``vectors`` (vec_id, embedding) linked by a cosine of at least ``cosine``.

    Returns vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id that links reach, the row's own included) and kept (whether
    that is its own), for each input row. Cosines are taken in double precision.
    Rows link with nothing if their vector is null, zero, of another length than
    most or has null or infinite parts. Copies link with each other and count. A
    null vec_id stays null and isn't kept. Other columns are left out.

    Equal vectors are compared once. The top of the cover tree deals the others to
    cells around pivots, a sample of at most ``PIVOTS`` vectors; cells are cut into
    blocks of about ``BLOCK_BYTES``, each with a tree of its own. Every pair of blocks
    that the cells' radii leave open is compared. Tasks read the blocks that they
    compare from where these lie, so that what is stored grows with the vectors, not
    with the pairs of blocks.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "embeddings")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    (rows.filter("embedding IS NOT NULL").groupBy("embedding")
     .agg(F.min("vec_id").alias("smallest"), F.count("*").alias("copies"))
     .withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    most = (distinct.groupBy(F.size("embedding").alias("size")).count()
            .orderBy(F.desc("count"), "size").first())
    dimension, n = (most["size"], most["count"]) if most else (0, 0)
    block_size = max(1, BLOCK_BYTES // (8 * max(dimension, 1)))

    def units_of(frame: DataFrame, pivots: np.ndarray) -> DataFrame:
        return _with_units(frame.filter(F.size("embedding") == dimension), dimension, pivots)

    sample = distinct.orderBy(F.xxhash64("node")).limit(min(PIVOTS, -(-n // block_size)))
    units = units_of(sample, np.empty((0, dimension))).select("unit").toArrow().column("unit")
    pivots = _units(units.combine_chunks()) if len(units) else np.zeros((1, dimension))
    units_of(distinct, pivots).write.parquet(f"{folder}/units")
    dealt = spark.read.parquet(f"{folder}/units")
    cells = (dealt.groupBy("cell").agg(F.count("*").alias("n"), F.max("apart").alias("radius"))
             .orderBy("cell").collect())
    sizes = [-(-row.n // block_size) for row in cells]
    firsts = [sum(sizes[:i]) for i in range(len(sizes))]
    blocks = dealt.join(F.broadcast(spark.createDataFrame(
        [(row.cell, *numbers) for row, *numbers in zip(cells, firsts, sizes)],
        "cell int, first int, blocks int")), "cell")
    (blocks.withColumn("block", (F.col("first") + F.pmod(F.xxhash64("node"), "blocks")).cast("int"))
     .groupBy("block").applyInArrow(_plant, TREE).write.parquet(f"{folder}/trees"))
    near = spark.createDataFrame(
        [(row.cell, numbers) for row, numbers in zip(cells, _near_cells(cells, pivots, cosine))],
        "cell int, near array<int>")
    trees = (spark.read.parquet(f"{folder}/trees").join(F.broadcast(near), "cell")
             .select("block", "cell", "near", F.struct("node", "copies", "units", "paths").alias("tree"))
             .repartition(max(1, -(-sum(sizes) // PORTION))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, two, same in zip(*(batch.column(name) for name in ("tree", "other", "same"))):
                pair = [Tree.of(one), None if same.as_py() else Tree.of(two)]
                links, reached = links_between(*pair, cosine)
                nodes = np.concatenate([tree.nodes for tree in pair if tree])
                told = (links > 0) | same.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column[told]) for column in (nodes, links, nodes[reached])],
                    ["node", "links", "reached"])

    # Of a pair's two orders one is taken, such that every two portions get about as many pairs.
    one, two = F.col("one.block"), F.col("two.block")
    chosen = (one == two) | ((one < two) == ((one + two) % 2 == 0))
    (trees.alias("one").join(trees.alias("two").hint("shuffle_replicate_nl"),
                             chosen & F.array_contains("one.near", F.col("two.cell")))
     .select("one.tree", F.col("two.tree").alias("other"), (one == two).alias("same"))
     .mapInArrow(compare, "node long, links long, reached long")
     .write.parquet(f"{folder}/links"))
    found = spark.read.parquet(f"{folder}/links")
    groups = connected_components(found.select("node", "reached"))
    members = (distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node")
               .join(groups, F.col("node") == F.col("id"), "left")
               .withColumn("component", F.coalesce("component", "node")))
    names = members.groupBy("component").agg(F.min("smallest").alias("component_id"))
    known = members.join(names, "component").select("embedding", "links", "component_id")
    component = F.when(F.col("links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (rows.join(known, "embedding", "left")
            .select("vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"),
                    component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept")))
