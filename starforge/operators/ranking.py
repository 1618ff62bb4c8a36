"""Competition rank over a whole table without an unpartitioned window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def rank_desc(df: DataFrame, column: str, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + the number of rows with a greater ``column`` (ties share a rank).

    Ranking all rows with one global window would sort the whole table in one task.
    Instead the rows are counted per distinct value (a partial aggregate), the small
    histogram of distinct values is ranked, and the ranks are joined back; the
    histogram holds one row per distinct count, far fewer than the rows.
    """
    hist = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    above = F.coalesce(F.sum("_n").over(
        Window.orderBy(F.col(column).desc()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = hist.select(column, (above + 1).cast("int").alias(name))
    return df.join(ranks, column)
