"""Heavy-hitter summary: approximate top-k counts from bounded per-partition summaries.

Each task counts its own values exactly and keeps only its ``capacity`` largest
counters. A value's estimate is the sum of its kept counters, an undercount by at most
``rows_in_task / capacity`` per task, so by at most ``N / capacity`` overall. Only
``capacity`` rows per task are shuffled, whatever the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starforge.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)


def _partition_summary(capacity: int, column: str):
    def summarise(batches):
        import pandas as pd

        counts: pd.Series | None = None
        for batch in batches:
            vc = batch[column].value_counts(dropna=True)
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        if counts is None or counts.empty:
            return
        top = counts.nlargest(capacity)
        yield pd.DataFrame({column: top.index.astype(object), "_count": top.to_numpy().astype("int64")})

    return summarise


def heavy_hitters(df: DataFrame, column: str, k: int, capacity: int = 2000) -> DataFrame:
    """The ``k`` values of ``column`` with the largest estimated counts (``est_count``)."""
    schema = f"`{column}` {df.schema[column].dataType.simpleString()}, _count long"
    summaries = df.select(column).where(F.col(column).isNotNull()).mapInPandas(
        _partition_summary(capacity, column), schema)
    merged = summaries.groupBy(column).agg(F.sum("_count").alias("est_count"))
    return merged.orderBy(F.col("est_count").desc(), F.col(column)).limit(k)
