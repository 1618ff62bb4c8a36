"""Dealing documents into shards by a consistent-hash ring with bounded loads.

Every shard stands at many points of a ring; a document belongs to the first point clockwise
of its own hash. A shard takes no more than its equal part of the documents; those that do not
fit continue clockwise to the next point whose shard has room. So counts differ by one at
most, and when a shard is added or removed most documents stay where they are.

Which document goes where depends only on its place on its arc of the ring. Spark orders the
documents along the ring and counts them per arc; from these counts alone (one number per
ring point) the driver works out which stretch of each arc goes to which shard.

Null ids and repeated rows are documents as any other. A null text has no bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm.storage import saved
from starforge.operators.keys import with_dense_ids
from starforge.sources.tables import read_source

SHARDS = 40
POINTS_PER_SHARD = 128
OVERHEAD_BYTES = 16  # of each record in a shard


def ring_points(shards: int, points_per_shard: int = POINTS_PER_SHARD) -> list[tuple[int, int]]:
    """(position, shard) clockwise; a shard's points do not depend on how many shards there are."""
    return sorted((xxhash.xxh64_intdigest(f"{s}/{p}") - (1 << 63), s)
                  for s in range(shards) for p in range(points_per_shard))


def fill_ring(demand: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int]]:
    """Deal arcs holding ``demand[i]`` documents to the shard ``owners[i]`` at their end, what does
    not fit going on clockwise. Returns stretches (arc, first place in the arc, shard, first slot)."""
    total = sum(demand)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    stretches = []
    waiting = [[(arc, 0, n)] if n else [] for arc, n in enumerate(demand)]
    while any(waiting):
        onward: list[list[tuple[int, int, int]]] = [[] for _ in owners]
        for point, queue in enumerate(waiting):
            shard = owners[point]
            for arc, start, n in queue:
                taken = min(n, room[shard] - used[shard])
                if taken:
                    stretches.append((arc, start, shard, used[shard]))
                    used[shard] += taken
                if n > taken:
                    onward[(point + 1) % len(owners)].append((arc, start + taken, n - taken))
        waiting = onward
    return stretches


def shard_documents(docs: DataFrame, shards: int = SHARDS, points_per_shard: int = POINTS_PER_SHARD) -> DataFrame:
    """Per document: doc_id, size, text_crc32, shard, and its slot there, from 0 without gaps."""
    ring = ring_points(shards, points_per_shard)
    # Rows with one id still spread along the ring's order: text and row number break the tie.
    rows = saved(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.col("doc_id").cast("string")).alias("position")).withColumn("row", F.monotonically_increasing_id()), "positions")
    ordered = with_dense_ids(rows, "place", [F.col("position"), F.col("text_crc32"), F.col("row")], start=0)

    places = np.array([p for p, _ in ring], dtype=np.int64)

    def arcs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arc, n = np.unique(np.searchsorted(places, batch.column(0).to_numpy()), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(arc), pa.array(n)], ["arc", "n"])

    counts = dict(map(tuple, rows.select("position").mapInArrow(arcs, "arc long, n long").groupBy("arc").agg(F.sum("n")).collect()))
    demand = [counts.get(i, 0) for i in range(len(ring) + 1)]
    starts = np.concatenate([[0], np.cumsum(demand)])
    # The stretch after the last point is an arc of its own that ends at the first point.
    stretches = sorted((int(starts[arc]) + first, shard, slot) for arc, first, shard, slot in fill_ring(
        demand, [s for _, s in ring] + [ring[0][1]], shards))

    shard_of, slot_of = np.array([s[1] for s in stretches], np.int32), np.array([s[2] for s in stretches], np.int64)
    first_place = np.array([s[0] for s in stretches], np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            at = np.searchsorted(first_place, place, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "size", "text_crc32")]
                + [pa.array(shard_of[at]), pa.array(slot_of[at] + place - first_place[at])],
                ["doc_id", "size", "text_crc32", "shard", "slot"])

    return ordered.select("doc_id", "size", "text_crc32", "place").mapInArrow(
        deal, f"doc_id {dict(docs.dtypes)['doc_id']}, size long, text_crc32 long, shard int, slot long")


def balanced_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most."""
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    return shard_documents(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))
