"""Near-duplicate embeddings by a nearest-neighbour graph (NN-descent).

The graph starts from buckets of random hyperplanes, where every vector gets its closest
bucket-mates as neighbours. Rounds of NN-descent then introduce the neighbours of each vector
to one another, and every vector keeps the closest it has met, until no list changes any more.
Edges at or above the threshold join vectors into components.

A vector in a dense group has more linked neighbours than a list holds. Each vector therefore has
two lists: the closest of its own component, and the closest outside it. An outside vector that is
linked joins the component and so frees its place. Where that leaves a list without any outside
vector, links may have found no room, so new buckets and rounds follow. A brute-force search for a
fixed number of vectors then audits the components: as long as these vectors miss too large a share
of their links on average, the search goes on. Last, the members of each component are compared
exactly, in double precision and block by block, and counted.

Equal vectors are folded into one first, with their number as its weight. Vectors that are
null, empty or zero, or hold a null or non-finite component, link with nothing; nor do vectors
of different lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm.components import connected_components
from starforge.llm.groups import whole_groups
from starforge.llm.storage import saved
from starforge.sources.tables import read_source

THRESHOLD = 0.9
NEIGHBOURS = 8
TABLES = 12
BUCKET = 64  # vectors in a bucket, about
BLOCK = 1_024  # vectors compared at once
AUDITED = 2_000  # vectors compared with all others to measure recall
RECALL = 0.98
PAIRS = 1 << 22  # cosines held at once, about
EDGE = "node long, other long, closeness float, outside boolean"


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length one, as bytes of doubles and of floats, with a fingerprint; null where a vector cannot link."""
    for batch in batches:
        units = []
        for vector in batch.column("embedding").to_pylist():
            x = np.array(vector if vector else [np.nan], dtype=float)
            largest = np.abs(x).max()  # scaled first, so that squares neither overflow nor vanish
            units.append(x / largest / np.linalg.norm(x / largest) if np.isfinite(x).all() and largest > 0 else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id")] + [pa.array([None if u is None else form(u) for u in units], pa.binary()) for form in (
                lambda u: u.tobytes(), lambda u: u.astype(np.float32).tobytes(), lambda u: xxhash.xxh3_128_digest(u.tobytes()))],
            ["vec_id", "unit", "single", "print"])


def _matrix(units: list[bytes], kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(units), kind).reshape(len(units), -1)


def _bucketed(seed: int, bits: int, tables: int):
    """Each vector once per table, with the bucket of its signs on that table's hyperplanes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.binary_length(batch.column("single")).to_numpy()
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                x = _matrix(rows.column("single").to_pylist(), np.float32)
                planes = np.random.default_rng([seed, int(length)]).standard_normal((x.shape[1], tables * bits))
                signs = (x @ planes > 0).reshape(len(x), tables, bits)
                codes = (signs.astype(np.int64) << np.arange(bits)).sum(axis=2) + (np.arange(tables) << bits) + (int(length) << 40)
                for table in range(tables):
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(codes[:, table])], ["node", "component", "single", "bucket"])
    return run


def _closest(nodes: np.ndarray, components: np.ndarray, x: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Edges (node, other, closeness, outside) from each node to the ``most`` closest others of its
    component and the ``most`` closest outside it. The first axis of all arrays is the group."""
    near = x @ x.transpose(0, 2, 1)
    own = components[:, :, None] == components[:, None, :]
    near[:, np.arange(nodes.shape[1]), np.arange(nodes.shape[1])] = -2
    k = min(most, nodes.shape[1] - 1)
    for outside in (False, True):
        allowed = np.where(own != outside, near, -2)
        best = np.argpartition(-allowed, k - 1, axis=2)[:, :, :k]
        closeness = np.take_along_axis(allowed, best, axis=2)
        group, row, place = np.nonzero(closeness > -1.5)
        yield nodes[group, row], nodes[group, best[group, row, place]], closeness[group, row, place], np.full(len(group), outside)


def _meet(keys: list[str], most: int):
    """The closest pairs within each group of rows (node, component, single)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, keys):
            nodes, components, units = rows["node"].to_numpy(), rows["component"].to_numpy(), rows["single"].to_pylist()
            shapes = np.column_stack([np.diff(bounds), pc.binary_length(rows["single"]).to_numpy()[bounds[:-1]]])
            for size, length in np.unique(shapes[shapes[:, 0] > 1], axis=0):
                starts = bounds[:-1][(shapes == (size, length)).all(axis=1)]
                for some in np.array_split(starts, -(-len(starts) * size * size // PAIRS)):  # groups of one size at once
                    at = some[:, None] + np.arange(size)
                    x = _matrix([units[i] for i in at.reshape(-1)], np.float32).reshape(*at.shape, -1)
                    for edges in _closest(nodes[at], components[at], x, most):
                        yield pa.RecordBatch.from_arrays([pa.array(e) for e in edges], ["node", "other", "closeness", "outside"])
    return run


def _keep_closest(edges: DataFrame, most: int) -> DataFrame:
    """The ``most`` closest of each list; an edge found several times counts once, and as fresh only if it never was in a list."""
    once = edges.repartition("node").groupBy("node", "outside", "other").agg(F.max("closeness").alias("closeness"), F.min("fresh").alias("fresh"))
    lists = once.groupBy("node", "outside").agg(F.sort_array(F.collect_list(F.struct("closeness", "other", "fresh")), asc=False).alias("all"))
    return lists.select("node", "outside", F.explode(F.slice("all", 1, most)).alias("e")).select("node", "e.other", "e.closeness", "outside", "e.fresh")


def _bucket_mates(vectors: DataFrame, n: int, seed: int, neighbours: int, tables: int) -> DataFrame:
    """Edges to the closest vectors in the same buckets."""
    bits = max(1, int(np.ceil(np.log2(max(2, n / BUCKET)))))
    rows = vectors.select("node", "component", "single").mapInArrow(
        _bucketed(seed, bits, tables), "node long, component long, single binary, bucket long")
    large = saved(rows.groupBy("bucket").count().filter(F.col("count") > BLOCK), "large_buckets")
    rows = rows.join(large, "bucket", "left").select("node", "component", "single", "bucket", F.coalesce(
        F.pmod(F.xxhash64("node", "bucket"), F.ceil(F.col("count") / BLOCK)), F.lit(0)).alias("block"))
    return rows.repartition("bucket", "block").sortWithinPartitions("bucket", "block").mapInArrow(
        _meet(["bucket", "block"], neighbours // 2), EDGE).withColumn("fresh", F.lit(True))


def _descend(graph: DataFrame, vectors: DataFrame, neighbours: int) -> DataFrame:
    """One round of NN-descent: the neighbours of each vector meet, along with about as many of
    the vectors that have it as a neighbour. Where none of them is fresh, all have met before."""
    popular = graph.groupBy("other").agg(F.count(F.lit(1)).alias("n"))
    drawn = F.pmod(F.xxhash64("node", "other"), F.lit(1_000_000)) < neighbours / F.col("n") * 1_000_000
    around = graph.select(F.col("node").alias("centre"), F.col("other").alias("node"), "fresh").union(
        graph.join(popular, "other").filter(drawn).select(F.col("other").alias("centre"), "node", "fresh"))
    around = around.join(around.filter("fresh").select("centre").distinct(), "centre", "left_semi").select("centre", "node").distinct()
    met = around.join(vectors.select("node", "component", "single"), "node").select("centre", "node", "component", "single").repartition(
        "centre").sortWithinPartitions("centre").mapInArrow(_meet(["centre"], 2), EDGE).withColumn("fresh", F.lit(True))
    return _keep_closest(graph.withColumn("fresh", F.lit(False)).union(met), neighbours)


def _placed(graph: DataFrame, components: DataFrame) -> DataFrame:
    """The edges, told anew whether they lead outside the component."""
    ends = [components.select(F.col("node").alias(e), F.col("component").alias(f"{e}_in")) for e in ("node", "other")]
    return graph.join(ends[0], "node").join(ends[1], "other").select("node", "other", "closeness", (F.col("node_in") != F.col("other_in")).alias("outside"), "fresh")


def _recall(members: DataFrame, threshold: float, audited: int) -> float:
    """The share of a vector's links to others that stay within its component, as the mean over
    those of ``audited`` vectors that have links."""
    queries = members.orderBy(F.xxhash64("node")).limit(audited).select("node", "component", "unit").toArrow()
    sizes = pc.binary_length(queries["unit"]).to_numpy()
    nodes, components = queries["node"].to_numpy(), queries["component"].to_numpy()
    asked = {length: _matrix(queries["unit"].filter(pa.array(sizes == length)).to_pylist()) for length in set(sizes)}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, held = np.zeros((2, len(nodes)), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                lengths = pc.binary_length(block.column("unit")).to_numpy()
                for length in set(asked) & set(lengths):
                    rows, at = block.filter(pa.array(lengths == length)), sizes == length
                    near = asked[length] @ _matrix(rows.column("unit").to_pylist()).T >= threshold
                    near &= nodes[at][:, None] != rows.column("node").to_numpy()
                    links[at] += near.sum(axis=1)
                    held[at] += (near & (components[at][:, None] == rows.column("component").to_numpy())).sum(axis=1)
        some = links > 0
        yield pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(links[some]), pa.array(held[some])], ["node", "links", "held"])

    found = members.select("node", "component", "unit").mapInArrow(search, "node long, links long, held long").groupBy("node").agg(
        (F.sum("held") / F.sum("links")).alias("share"))
    return found.agg(F.coalesce(F.avg("share"), F.lit(1.0))).first()[0]


def _count_links(threshold: float):
    """Links between the two blocks of each group, or within its one block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, ["component", "low", "high"]):
            nodes, weights = rows["node"].to_numpy(), rows["copies"].to_numpy()
            left, two = rows["block"].to_numpy() == rows["low"].to_numpy(), rows["low"].to_numpy() != rows["high"].to_numpy()
            units, links = rows["unit"].to_pylist(), np.zeros(len(nodes), np.int64)
            for a, b in zip(bounds[:-1], bounds[1:]):
                x, w, side = _matrix(units[a:b]), weights[a:b], left[a:b]
                if two[a]:
                    near = x[side] @ x[~side].T >= threshold
                    links[a:b][side], links[a:b][~side] = near @ w[~side], w[side] @ near
                else:
                    near = x @ x.T >= threshold
                    np.fill_diagonal(near, False)
                    links[a:b] = near @ w
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links)], ["node", "links"])
    return run


def link_embeddings(vectors: DataFrame, threshold: float = THRESHOLD, neighbours: int = NEIGHBOURS,
                    tables: int = TABLES, recall: float = RECALL) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id (the smallest linked
    vec_id, itself included) and kept, true where that is the vector's own."""
    id_type = dict(vectors.dtypes)["vec_id"]
    rows = saved(vectors.select("vec_id", "embedding").mapInArrow(
        _unit_vectors, f"vec_id {id_type}, unit binary, single binary, print binary").withColumn("row", F.monotonically_increasing_id()), "vectors")
    folded = saved(rows.filter("print IS NOT NULL").groupBy("print").agg(
        F.min("row").alias("node"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")), "distinct_vectors")
    own = saved(rows.join(folded.drop("print"), F.col("row") == F.col("node")).select("node", "copies", "unit", "single"), "nodes")
    n, components, graph, seed, full = own.count(), own.select("node", F.col("node").alias("component")), None, 0, True
    while n > 1 and (full or _recall(own.join(components, "node"), threshold, AUDITED) < recall):
        placed = saved(own.join(components, "node"), "placed_vectors")
        found = _bucket_mates(placed, n, seed, neighbours, tables)
        graph = saved(_keep_closest(found if graph is None else graph.union(found), neighbours), "graph")
        while seed and not graph.filter("fresh").isEmpty():  # what the first buckets show is joined at once
            graph = saved(_descend(graph, placed, neighbours), "graph")
        links = graph.filter(F.col("outside") & (F.col("closeness") >= threshold - 1e-5)).select(F.col("node").alias("a"), F.col("other").alias("b"))
        # Floats can be a little off: the links that join components are tested in double precision.
        ends = [placed.select(F.col("node").alias(e), F.col("unit").alias(f"unit_{e}"), F.col("component").alias(f"component_{e}")) for e in "ab"]
        links = saved(links.join(ends[0], "a").join(ends[1], "b").mapInArrow(_exact(threshold), "a long, b long"), "links")
        full = seed == 0
        if not links.isEmpty():
            larger = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("larger"))
            components = saved(components.join(larger, "component", "left").select("node", F.coalesce("larger", "component").alias("component")), "components")
            graph = saved(_placed(graph, components), "graph")
            # A list that held nothing but links may have had no room for others.
            full = full or graph.filter("outside").select("node").distinct().count() < n
        seed += 1
    blocks = saved(components.groupBy("component").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "component_sizes").select(
        "component", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    members = components.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))).join(own.drop("single"), "node")
    meetings = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "unit")
    links = meetings.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high").mapInArrow(
        _count_links(threshold), "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))
    named = folded.join(components, "node")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = named.join(smallest, "component").join(links, "node", "left").select(
        "print", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("vec_id", "print").join(classes, "print", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _exact(threshold: float):
    """Of pairs of vectors with their components, the components of those that are linked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist())) for c in ("unit_a", "unit_b"))
                ends = np.cumsum(pc.binary_length(batch.column("unit_a")).to_numpy() // a.itemsize)
                cosines = np.add.reduceat(a * b, np.concatenate([[0], ends[:-1]]))
                yield batch.select(["component_a", "component_b"]).rename_columns(["a", "b"]).filter(pa.array(cosines >= threshold))
    return run


def embedding_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_embeddings(read_source(spark, folder, "embeddings"))
