"""Surrogate keys.

``with_unique_ids`` gives unique, gap-allowed BIGINT ids without any shuffle; callers
must write the result before reusing it, since recomputation can renumber rows.

``with_dense_ids`` gives ids without gaps, and without an unpartitioned window: each row's position
in its partition comes from ``monotonically_increasing_id``, and a per-partition offset (a table
with one row per partition, so bounded by the partition count) is broadcast back. With an order,
rows are range-partitioned and sorted on it first, which makes the ids repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

_LOW_BITS = (1 << 33) - 1
_TASK_BITS = 20  # a stage has fewer than a million tasks


def with_unique_ids(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Ids from ``start`` on. Partitions take turns, so that the highest id follows the size of the largest
    partition rather than the number of partitions, and a table can be appended to for millions of loads."""
    own = F.monotonically_increasing_id()
    task, position = F.shiftright(own, 33), own.bitwiseAND(_LOW_BITS)
    checked = F.when(task < 1 << _TASK_BITS, task).otherwise(F.raise_error(F.lit("more than a million partitions to number")).cast("long"))
    return df.withColumn(name, F.shiftleft(position, _TASK_BITS) + checked + F.lit(start).cast("long"))


def with_dense_ids(df: DataFrame, name: str, order: list[Column] | None = None, num_partitions: int | None = None,
                   checkpoint: bool = True, start: int = 1) -> DataFrame:
    """Number rows ``start``, ``start``+1, ... by ``order`` if given; equal rows get consecutive ids."""
    spark = df.sparkSession
    if order:
        n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranked = df.withColumn("_mid", F.monotonically_increasing_id())
    # Materialize once so positions are computed exactly once.
    ranked = ranked.checkpoint(eager=True) if checkpoint else ranked
    ranked = ranked.withColumn("_pid", F.shiftright("_mid", 33)).withColumn("_pos", F.col("_mid").bitwiseAND(_LOW_BITS))
    sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_off"))
    # One row per partition: a proven size bound for the broadcast.
    out = ranked.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_off") + F.col("_pos") + F.lit(start)).drop("_mid", "_pid", "_pos", "_off")
