"""One row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[Column], columns: list[str] | None = None) -> DataFrame:
    """Keep, for each value of ``keys``, the whole row that sorts first by ``order``.

    ``order`` is a list of ascending sort expressions (negate or flag a column to rank it
    the other way). All output values come from the same chosen row. This is a
    ``min_by`` aggregate rather than a ranking window, so each task reduces its rows to
    one per key before the shuffle: a key holding a third of the data costs no more than
    any other key.
    """
    columns = columns or [c for c in df.columns if c not in keys]
    order_key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    chosen = F.min_by(F.struct(*[F.col(c) for c in columns]), order_key).alias("_chosen")
    return df.groupBy(*keys).agg(chosen).select(*keys, *[F.col(f"_chosen.{c}").alias(c) for c in columns])
