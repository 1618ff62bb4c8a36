"""Column rules checked while a table is written: a breaking row fails the write job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def fail_when(df: DataFrame, column: str, bad: Column, message: str, detail: Column | None = None) -> DataFrame:
    """Replace ``column`` by itself, raising ``message`` on any row where ``bad`` holds.

    The check runs inside the write's own tasks (no separate counting pass). ``column``
    must be one the written output keeps: a dropped column is pruned with its check.
    ``detail`` (default: the column's value) is appended to the error message.
    """
    shown = detail if detail is not None else F.col(column)
    msg = F.concat(F.lit(message + ": "), F.coalesce(shown.cast("string"), F.lit("NULL")))
    return df.withColumn(column, F.when(bad, F.raise_error(msg)).otherwise(F.col(column)))


def enforce_not_null(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    for c in columns:
        df = fail_when(df, c, F.col(c).isNull(), f"{table}.{c} must not be NULL")
    return df
