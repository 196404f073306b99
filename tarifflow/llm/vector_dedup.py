"""Finds near-equal embeddings with an inverted product-quantised index.

Centroids, fitted on a bounded sample, divide the vectors into cells. In its
cell a vector is kept as the codes of its residual in several subspaces, with
the size of the error that the codes make. A query looks into every cell
whose border it is close enough to, reads distances to all codes there from
tables that it fills once, and compares exactly what the distance less the
error leaves. It is enough that one vector of a pair looks into the other's
cell. Only the choice of cells is approximate; see ``margin``.

Equal vectors count as one. Cells are split into blocks of bounded size, and
a block returns counts and one link for each vector, not pairs, so a cell
that holds a large part of all vectors spreads over many tasks.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm.components import connected_components
from tarifflow.sources.snapshot import stage
from tarifflow.sources.tables import read_table

COSINE = 0.95
#: Vectors that centroids and codes are fitted on, at most about.
SAMPLE = 20_000
MOST_CELLS = 1024
SUBSPACES = 8
CODES = 64
#: Vectors in a block.
BLOCK = 2048
#: Standard deviations of two near vectors' difference across a border that are searched on each side of it.
SPREADS = 1.5


def packed_vectors(vectors: DataFrame, kind: str) -> DataFrame:
    """``vec_id`` and ``packed``, the vector's numbers as bytes of type ``kind``; null
    for vectors that are null, empty, zero, or hold a null or non-finite number."""
    def pack(batches):
        for batch in batches:
            packed = []
            for vector in batch.column("embedding"):
                values = vector.values.to_numpy(zero_copy_only=False) if vector.is_valid else np.zeros(0)
                packed.append(values.astype(kind).tobytes() if 0 < np.abs(values.astype(float)).max(initial=0.0) < np.inf else None)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(packed, pa.binary())], ["vec_id", "packed"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(pack, "vec_id long, packed binary")


def _units(packed: list[bytes], kind: str) -> np.ndarray:
    """Packed vectors of one length, scaled to length 1, as 64-bit numbers."""
    values = np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1).astype(float)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _means(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``count`` clusters of the points, or of as many as there are points."""
    centres = points[np.random.default_rng(7).permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        order = np.argsort(nearest, kind="stable")
        held, begins = np.unique(nearest[order], return_index=True)
        centres[held] = np.add.reduceat(points[order], begins) / np.diff(np.append(begins, len(points)))[:, None]
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


class Index:
    """Centroids and residual codes for vectors of one length."""

    def __init__(self, sample: np.ndarray, total: int):
        self.centres = _means(sample, min(MOST_CELLS, ceil(2 * total ** 0.5)))
        squares = (self.centres ** 2).sum(axis=1)
        self.between = np.sqrt(np.maximum(squares[:, None] + squares - 2 * self.centres @ self.centres.T, 1e-30))
        residuals = sample - self.centres[_nearest(sample, self.centres)]
        # Near vectors differ as the vectors of a cell do; the direction in which those differ most bounds the others.
        spread = np.linalg.eigvalsh(residuals.T @ residuals)
        self.margin = min(0.5, SPREADS * float(np.sqrt(spread[-1] / spread.sum()))) if spread[-1] > 1e-9 else 0.5
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [_means(residuals[:, part], CODES) for part in self.parts]

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector, and how far the border of each cell is."""
        scores = (self.centres ** 2).sum(axis=1) - 2 * points @ self.centres.T
        cell = scores.argmin(axis=1)
        return cell, (scores - scores.min(axis=1, keepdims=True)) / (2 * self.between[cell])

    def codes(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals in each subspace, and how far off they are."""
        codes = np.stack([_nearest(residuals[:, part], book) for part, book in zip(self.parts, self.books)])
        error = sum(((residuals[:, part] - book[own]) ** 2).sum(axis=1) for part, book, own in zip(self.parts, self.books, codes))
        return codes, np.sqrt(error)

    def distances(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance from each residual to each coded vector, summed from tables."""
        total = np.zeros((len(residuals), codes.shape[1]))
        for part, book, own in zip(self.parts, self.books, codes):
            table = ((residuals[:, part][:, None] - book[None]) ** 2).sum(axis=2)
            total += table[:, own]
        return np.sqrt(total)


def _labels(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each of ``count`` nodes reaches over links ``a``-``b``."""
    labels = np.arange(count)
    while len(a):
        low = np.minimum(labels[a], labels[b])
        after = labels.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == labels).all():
            break
        labels = after
    return labels


def _search(index: Index, cosine: float, centre: np.ndarray, queries: np.ndarray, held: np.ndarray):
    """Pairs of a query and a held vector of one cell whose cosine is large enough."""
    reach = np.sqrt(2 - 2 * cosine) + 1e-9
    codes, error = index.codes(held - centre)
    for at in range(0, len(queries), 64):
        some = queries[at:at + 64]
        a, b = np.nonzero(index.distances(some - centre, codes) <= reach + error)
        for k in range(0, len(a), 1 << 15):
            x, y = a[k:k + (1 << 15)], b[k:k + (1 << 15)]
            near = np.einsum("ij,ij->i", some[x], held[y]) >= cosine
            yield x[near] + at, y[near]


def link_vectors(vectors: DataFrame, cosine: float = COSINE, margin: float | None = None) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    ``n_links`` counts the other vectors with at least this cosine, and
    ``component_id`` is the smallest id reached over links. Vectors without a
    direction (see :func:`packed_vectors`), or of different lengths, never link.
    Only ``vec_id`` and ``embedding`` are read.

    A vector looks into the cells whose border is nearer than ``margin`` times
    the linking distance. 0.5 finds every link, but where vectors spread evenly
    in many dimensions that is most cells for each vector. Without ``margin``
    it follows from how the vectors of a cell differ, and a link is lost only if
    its ends differ much more across a border than such vectors do.
    """
    spark = vectors.sparkSession
    kind = "<f4" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "<f8"
    size_of = (F.octet_length("packed") / int(kind[-1])).cast("int")
    rows = stage(packed_vectors(vectors, kind).withColumn("key", F.unhex(F.sha2("packed", 256))), "vectors")
    usable = rows.where("packed IS NOT NULL")
    sizes = {r["size"]: r["count"] for r in usable.groupBy(size_of.alias("size")).count().collect()}
    indexes = {}
    for size, total in sizes.items():
        chosen = usable.where((size_of == size) & (F.pmod(F.xxhash64("key"), F.lit(total)) < SAMPLE))
        sample = chosen.select("key", "packed").distinct().orderBy("key").limit(2 * SAMPLE).toPandas()["packed"]
        if len(sample):
            indexes[size] = Index(_units(list(sample), kind), total)
    known = spark.sparkContext.broadcast(indexes)
    distance = float(np.sqrt(2 - 2 * cosine))

    def assign(batches):
        for batch in batches:
            packed = batch.column("packed").to_pylist()
            lengths = np.array([len(p) // int(kind[-1]) for p in packed])
            for size in np.unique(lengths):
                rows = np.flatnonzero(lengths == size)
                index = known.value[int(size)]
                home, border = index.encode(_units([packed[k] for k in rows], kind))
                # Centres that are near each other themselves divide a group of linked vectors; no link there is worth losing.
                reach = distance * (np.where(index.between[home] < distance, 0.5, index.margin) if margin is None else margin) + 1e-9
                visits = [np.flatnonzero(near).tolist() for near in border <= reach]
                own = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(np.full(len(rows), size), pa.int32()), pa.array(home, pa.int32()), pa.array(visits, pa.list_(pa.int32()))],
                                                 ["id", "n", "packed", "size", "home", "visits"])

    classes = usable.groupBy("key", "packed").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    placed = stage(classes.select("id", "n", "packed").mapInArrow(assign, "id long, n long, packed binary, size int, home int, visits array<int>"), "placed")
    held = placed.withColumn("cell", F.col("home"))
    asking = placed.withColumn("cell", F.explode("visits"))
    # Both sides of a cell are cut into blocks, and each block of one side meets each of the other.
    blocks = lambda rows, name: rows.groupBy("size", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    cut = blocks(held, "parts").join(blocks(asking, "groups"), ["size", "cell"])
    number = lambda of: F.pmod(F.xxhash64("id"), F.col(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    columns = ["id", "n", "packed", "size", "home", "cell"]
    held = held.join(cut, ["size", "cell"]).select(*columns, "visits", number("parts").alias("part"), every("groups").alias("group"), F.lit(False).alias("asks"))
    asking = asking.join(cut, ["size", "cell"]).select(*columns, F.lit(None).cast("array<int>").alias("visits"), every("parts").alias("part"), number("groups").alias("group"), F.lit(True).alias("asks"))

    def compare(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, n, home = (table.column(c).to_numpy() for c in ("id", "n", "home"))
        index = known.value[table.column("size")[0].as_py()]
        units = _units(table.column("packed").to_pylist(), kind)
        a_rows, b_rows = np.flatnonzero(asks), np.flatnonzero(~asks)
        found = [(a_rows[x], b_rows[y]) for x, y in _search(index, cosine, index.centres[table.column("cell")[0].as_py()], units[a_rows], units[b_rows])]
        a, b = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in (0, 1))
        other = ids[a] != ids[b]
        a, b = a[other], b[other]
        # A held vector that looks into the other's cell too counts the link there.
        looks = np.zeros((len(ids), len(index.centres)), bool)
        visits = table.column("visits").to_pylist()
        for k in b_rows:
            looks[k, visits[k]] = True
        once = ~looks[b, home[a]]
        links = (np.bincount(a, weights=n[b], minlength=len(ids)) + np.bincount(b[once], weights=n[a[once]], minlength=len(ids))).astype(np.int64)
        # Numbers in order of id, so that the smallest number is the smallest id.
        nodes, node = np.unique(ids, return_inverse=True)
        least = nodes[_labels(len(nodes), node[a], node[b])][node]
        told = (links > 0) | (least != ids)
        return pa.table({"id": ids[told], "links": links[told], "least": least[told]})

    met = stage(held.unionAll(asking).groupBy("size", "cell", "part", "group").applyInArrow(compare, "id long, links long, least long"), "met")
    parts = connected_components(met.select("id", "least"))
    counted = met.groupBy("id").agg(F.sum("links").alias("links"))
    sizes_of = usable.groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    named = (sizes_of.join(counted, "id", "left").join(parts.withColumnRenamed("node", "id"), "id", "left")
             .select("key", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (rows.select("vec_id", "key").join(named, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))


def near_equal_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding."""
    return link_vectors(read_table(spark, root, "embeddings"))
