"""How rows are dealt over tasks: small inputs over several, and the rows of one stored partition over few."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def spread(df: DataFrame, by: str | None = None, min_partitions: int | None = None) -> DataFrame:
    """Deal ``df`` over ``min_partitions`` (default: the cluster's parallelism)
    only when it has fewer partitions than that, as one small file does. A large input
    already has many splits and passes through with no shuffle. ``by`` names a column, if
    ``df`` has it, whose equal values should stay together."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, by) if by in df.columns else df.repartition(target)
    return df


def deal_evenly(df: DataFrame) -> DataFrame:
    """Deal the rows over all tasks, whatever files they come from. Spark cannot split a row group, so a file may
    come as many partitions of which one has all the rows. For work that costs more per row than the shuffle does."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()))


def keep_together(df: DataFrame, column: str) -> DataFrame:
    """Bring equal values of ``column`` into few tasks, before a write partitioned by it.

    After a join on other columns every task holds rows of every partition, and would write a file for each.
    Adaptive execution still divides a value with very many rows among several tasks."""
    return df.hint("rebalance", F.col(column))
