"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a sample of at most about ``SAMPLE`` vectors; then every vector goes down to a leaf.
Each vector gets one more coordinate that gives all the same length, so that the largest inner product
becomes the smallest distance. A query goes through the tree best bin first: a priority queue holds the
nodes met so far, and the closest is opened next. How many leaves to open is calibrated: for some of the
queries the true neighbours are found by brute force, and visits are widened until ``RECALL`` of these
neighbours lie in the leaves opened.

Leaves are put together into blocks of vectors, and queries into chunks. Each pair of a block and a chunk
is one task, which multiplies every leaf by the queries that open it. Both have a limit, whatever the sizes
of leaves and tables.

Equal vectors are folded into one, which keeps its smallest ids (no result can show more of them), and
equal queries are searched once. Vectors that are null, empty or zero or hold a null or non-finite
component, and rows without an id, take no part. A shorter vector counts as if filled up with zeros.
Repeated rows count once; rows with one id and different vectors are candidates of their own. Equal
inner products go by the smaller id. Very few vectors give shorter results, and an empty table an empty one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starforge.llm.storage import saved
from starforge.sources.tables import read_source

SAMPLE = 32_768  # vectors that the tree is fitted on
LEAF = 32  # of them in a leaf, at least
BRANCHES = 16
CALIBRATED = 256  # queries whose neighbours are also found by brute force
RECALL = 0.96
SIDE = 65_536  # vectors in a block and queries in a chunk, at most
CELLS = 1 << 22  # inner products held at once, about
RESULT = "query_id long, rank int, vec_id long, score double"


def _usable(width: int):
    """Each usable vector as bytes of doubles, with its fingerprint and length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, vector in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "embedding"))):
                x = np.zeros(width)
                x[:len(vector)] = vector  # a null component becomes nan
                if np.isfinite(x).all() and x.any():
                    x += 0.0  # minus zero is zero
                    rows.append((vec_id, x.tobytes(), xxhash.xxh3_128_digest(x.tobytes()), float(np.linalg.norm(x))))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary(), pa.float64()))],
                                             ["vec_id", "vector", "print", "norm"])
    return run


def _matrix(vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors)).reshape(len(vectors), -1)


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less the squared length of each row of ``x``."""
    return (centres * centres).sum(axis=1) - 2 * x @ centres.T


class Tree:
    """Nodes with their centres; the children of a node follow one another."""

    def __init__(self, sample: np.ndarray, longest: float, seed: int = 0):
        self.longest = longest
        self.centres, self.children = [], []
        x, random = self.levelled(sample), np.random.default_rng(seed)
        waiting = [x]
        self.centres.append(x.mean(axis=0))
        while len(self.children) < len(self.centres):
            x = waiting[len(self.children)]
            parts = self._split(x, random) if len(x) >= 2 * LEAF else []
            self.children.append(range(len(self.centres), len(self.centres) + len(parts)))
            waiting += parts
            self.centres += [part.mean(axis=0) for part in parts]
        self.centres = np.array(self.centres)

    def levelled(self, x: np.ndarray) -> np.ndarray:
        """``x`` in units of the longest vector, with the coordinate that makes all lengths one."""
        x = x / self.longest
        return np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))])

    @staticmethod
    def _split(x: np.ndarray, random: np.random.Generator, rounds: int = 12) -> list[np.ndarray]:
        """k-means: the members of each cluster; nothing if all fall into one."""
        centres = x[random.choice(len(x), min(BRANCHES, len(x) // LEAF), replace=False)]
        for _ in range(rounds):
            nearest = _distances(x, centres).argmin(axis=1)
            centres = np.array([x[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        nearest = _distances(x, centres).argmin(axis=1)
        parts = [x[nearest == i] for i in np.unique(nearest)]
        return parts if len(parts) > 1 else []

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each vector falls into, always by the nearest centre."""
        x = self.levelled(x)
        at, moving = np.zeros(len(x), np.int64), [(0, np.arange(len(x)))]
        while moving:
            node, rows = moving.pop()
            at[rows] = node
            below = self.children[node]
            if below and len(rows):
                nearest = _distances(x[rows], self.centres[below.start:below.stop]).argmin(axis=1)
                moving += [(child, rows[nearest == i]) for i, child in enumerate(below)]
        return at

    def leaves_for(self, queries: np.ndarray, visits: int) -> list[list[int]]:
        """The leaves that each query opens, best bin first. A query's own length changes no order."""
        q = queries / np.linalg.norm(queries, axis=1)[:, None]
        return [self._open(far, visits) for far in _distances(np.column_stack([q, np.zeros(len(q))]), self.centres)]

    def _open(self, far: np.ndarray, visits: int) -> list[int]:
        queue, opened = [(0.0, 0)], []
        while queue and len(opened) < visits:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                opened.append(node)
            for child in self.children[node]:
                heapq.heappush(queue, (far[child], child))
        return opened


def _best(scores: np.ndarray, queries: np.ndarray, x: np.ndarray, first_ids: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """The ``k`` best columns of each row: (row, column, inner product), equal ones by the smaller id. The
    products are taken anew, since a matrix product may round equal ones differently."""
    k = min(k, scores.shape[1])
    limit = np.partition(scores, -k, axis=1)[:, -k]
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(x, axis=1).max()
    row, column = np.nonzero((scores >= (limit - slack)[:, None]) & (scores > -np.inf))
    exact = (queries[row] * x[column]).sum(axis=1)
    order = np.lexsort((first_ids[column], -exact, row))
    row, column, exact = row[order], column[order], exact[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return zip(row[place < k].tolist(), column[place < k].tolist(), exact[place < k].tolist())


def _true_neighbours(queries: list[tuple[bytes, bytes]], k: int):
    """For a partition of points: the leaves of the points closest to each query, itself left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q, prints = _matrix([v for _, v in queries]), {p: i for i, (p, _) in enumerate(queries)}
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("vector").to_pylist())
            scores = q @ x.T
            for column, own in enumerate(batch.column("print").to_pylist()):
                if own in prints:
                    scores[prints[own], column] = -np.inf
            found = list(_best(scores, q, x, np.arange(len(x)), k))
            leaves = batch.column("leaf").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.float64()),
                                              pa.array([int(leaves[f[1]]) for f in found], pa.int64())], ["query", "score", "leaf"])
    return run


def calibrated_visits(tree: Tree, points: DataFrame, queries: DataFrame, k: int, recall: float = RECALL) -> int:
    """How many leaves to open so that they hold ``recall`` of the true neighbours of some queries."""
    some = [(bytes(r["print"]), bytes(r["vector"])) for r in queries.orderBy("print").limit(CALIBRATED).collect()]
    nearest = Window.partitionBy("query").orderBy(F.desc("score"))
    truth = points.mapInArrow(_true_neighbours(some, k), "query long, score double, leaf long").withColumn(
        "place", F.row_number().over(nearest)).filter(F.col("place") <= k).select("query", "leaf").collect()
    opened = [{leaf: i for i, leaf in enumerate(leaves)} for leaves in tree.leaves_for(_matrix([v for _, v in some]), len(tree.children))]
    visits = 1
    while sum(opened[query][leaf] < visits for query, leaf in truth) < recall * len(truth):
        visits += 1 + visits // 16
    return visits


def _search(k: int):
    """The best ``k`` points of a block for each query of a chunk, among the leaves that it opens."""
    def run(points: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(points) and len(queries):
            points = points.sort_by("leaf")
            x, leaves, ids = _matrix(points["vector"].to_pylist()), points["leaf"].to_numpy(), points["ids"].to_pylist()
            first_ids = np.array([i[0] for i in ids])
            step = max(1, CELLS // len(x))
            for at in range(0, len(queries), step):
                part = queries.slice(at, step)
                q, prints = _matrix(part["vector"].to_pylist()), part["print"].to_pylist()
                opened = [np.frombuffer(o, np.int64) for o in part["opened"].to_pylist()]
                who, where = np.repeat(np.arange(len(q)), [len(o) for o in opened]), np.concatenate(opened)
                order = np.argsort(where, kind="stable")
                who, where = who[order], where[order]
                scores = np.full((len(q), len(x)), -np.inf)
                for leaf in np.unique(where):
                    a, b = np.searchsorted(leaves, (leaf, leaf + 1))
                    rows = who[slice(*np.searchsorted(where, (leaf, leaf + 1)))]
                    scores[rows, a:b] = q[rows] @ x[a:b].T
                found += [(prints[row], score, ids[column]) for row, column, score in _best(scores, q, x, first_ids, k)]
        columns = list(zip(*found)) or [[]] * 3
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("print", "score", "ids"), columns, (pa.binary(), pa.float64(), pa.list_(pa.int64())))})
    return run


def _opened(tree: Tree, visits: int, blocks: dict[int, range], chunks: int):
    """Each query once for every block that it looks into, with the leaves that it opens there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            vectors, prints = batch.column("vector").to_pylist(), batch.column("print").to_pylist()
            for vector, own, leaves in zip(vectors, prints, tree.leaves_for(_matrix(vectors), visits) if vectors else []):
                wanted: dict[int, list[int]] = {}
                for leaf in leaves:
                    for block in blocks.get(leaf, ()):  # a leaf without points has no block
                        wanted.setdefault(block, []).append(leaf)
                rows += [(block, own[0] * 256 + own[1], own, vector, np.array(there).tobytes()) for block, there in wanted.items()]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array([c % chunks for c in columns[1]], pa.int64()),
                                              *(pa.array(c, pa.binary()) for c in columns[2:])], ["block", "chunk", "print", "vector", "opened"])
    return run


def _blocks(sizes: dict[int, int], side: int) -> dict[int, range]:
    """Leaves with their numbers of points to blocks of at most about ``side`` points: small leaves share one, large have several."""
    out, block, filled = {}, 0, 0
    for leaf, size in sorted(sizes.items()):
        if filled and filled + size > side:
            block, filled = block + 1, 0
        out[leaf] = range(block, block + -(-size // side))
        if size > side:
            block, filled = out[leaf].stop, 0
        else:
            filled += size
    return out


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` vectors with the largest inner products for every query, its own id left out.

    ``vectors`` and ``queries`` hold vec_id and embedding; returns query_id, rank (from 1), vec_id and score."""
    spark, both = vectors.sparkSession, [df.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0)) for df in (vectors, queries)]
    width = max(df.agg(F.max(F.size("embedding"))).first()[0] or 0 for df in both)
    kind = "vec_id long, vector binary, print binary, norm double"
    vectors, queries = (df.mapInArrow(_usable(width), kind) for df in both)
    # One id is the query's own, so that k + 1 are enough; Spark cuts each vector's ids before it shuffles them.
    ids = vectors.withColumn("place", F.dense_rank().over(Window.partitionBy("print").orderBy("vec_id"))).filter(F.col("place") <= k + 1)
    folded = saved(ids.groupBy("print").agg(F.first("vector").alias("vector"), F.first("norm").alias("norm"),
                                            F.sort_array(F.collect_set("vec_id")).alias("ids")), "vectors")
    queries = saved(queries.select("vec_id", "print", "vector").dropDuplicates(["vec_id", "print"]), "queries")
    once = saved(queries.groupBy("print").agg(F.first("vector").alias("vector")), "distinct_queries")
    n, longest = folded.agg(F.count(F.lit(1)), F.max("norm")).first()
    n_queries = once.count()
    if not n or not n_queries:
        return spark.createDataFrame([], RESULT)
    share = F.conv(F.hex(F.substring("print", 1, 4)), 16, 10).cast("long") < int(min(1, SAMPLE / n) * (1 << 32)) + 1
    tree = Tree(_matrix([bytes(r["vector"]) for r in (folded.filter(share).select("vector").collect() or folded.select("vector").limit(1).collect())]), longest)

    def to_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.leaf_of(_matrix(batch.column("vector").to_pylist())) if batch.num_rows else []
            yield batch.append_column("leaf", pa.array(leaves, pa.int64()))
    points = saved(folded.select("print", "vector", "ids").mapInArrow(to_leaf, "print binary, vector binary, ids array<long>, leaf long"), "leaves")
    visits = calibrated_visits(tree, points, once, k, recall)

    # At least four parts of each table, so that a small one is shared out too.
    blocks = _blocks({r["leaf"]: r["count"] for r in points.groupBy("leaf").count().collect()}, min(SIDE, n // 4 + 1))
    chunks = -(-n_queries // min(SIDE, n_queries // 4 + 1))
    place = spark.createDataFrame([(leaf, r.start, len(r)) for leaf, r in blocks.items()], "leaf long, first long, parts long")
    dealt = points.join(F.broadcast(place), "leaf").withColumn(  # one row for each leaf, and the tree has SAMPLE / LEAF at most
        "block", F.col("first") + F.pmod(F.xxhash64("print"), F.col("parts"))).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))))
    asked = once.select("print", "vector").mapInArrow(
        _opened(tree, visits, blocks, chunks), "block long, chunk long, print binary, vector binary, opened binary")
    found = dealt.select("block", "chunk", "vector", "ids", "leaf").groupBy("block", "chunk").cogroup(
        asked.groupBy("block", "chunk")).applyInArrow(_search(k + 1), "print binary, score double, ids array<long>")

    best = Window.partitionBy("print").orderBy(F.desc("score"), F.col("ids")[0])
    best = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
    lists = best.groupBy("print").agg(F.collect_list(F.struct("score", "ids")).alias("found")).select("print", F.slice(F.sort_array(F.flatten(
        F.transform("found", lambda f: F.transform(f["ids"], lambda i: F.struct((-f["score"]).alias("minus"), i.alias("vec_id")))))), 1, k + 1).alias("found"))
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return queries.select(F.col("vec_id").alias("query_id"), "print").join(saved(lists, "neighbours"), "print").select(
        "query_id", F.posexplode(others).alias("at", "f")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "f.vec_id", (-F.col("f.minus")).alias("score"))


def vector_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every vector whose id is divisible by 20, among all vectors."""
    vectors = read_source(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
