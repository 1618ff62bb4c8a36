"""Updating a table by key: only the partitions that the keys fall in are written again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from starforge.store import Warehouse

BUCKET = "_bucket"


def bucket_of(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def upsert_by_key(wh: Warehouse, table: str, updates: DataFrame, keys: list[str], buckets: int = 64) -> list[int]:
    """Rows of ``updates`` replace stored rows with equal ``keys``; new keys are added. The table is partitioned by a
    hash of the keys, and keeps the number of ``buckets`` that it began with. Returns those written. Doing it again changes nothing."""
    if wh.exists(table):
        buckets = int(wh.get_property(table, "buckets"))
    new = updates.withColumn(BUCKET, bucket_of(keys, buckets)).checkpoint(eager=True)
    touched = [r[0] for r in new.select(BUCKET).distinct().collect()]  # at most ``buckets``
    if wh.exists(table):
        old = wh.stored(table).where(F.col(BUCKET).isin(touched))
        new = old.join(new.select(*keys), keys, "left_anti").unionByName(new.select(*old.columns))
        wh.replace_partitions(table, new, [BUCKET])
    else:
        wh.write(table, new, partition_by=[BUCKET])
        wh.set_property(table, "buckets", str(buckets))
    return touched
