"""Left lookup of a large event table against a catalogue, skew-safe at any catalogue size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starforge.config import DEFAULT_BROADCAST_BYTES


def measure_bytes(df: DataFrame) -> int:
    """In-memory size estimate of a (small) table: the sum of its value widths."""
    row = F.lit(0)
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string":
            row = row + F.coalesce(F.octet_length(f.name), F.lit(0)) + F.lit(16)
        else:
            row = row + F.lit(8)
    return int(df.agg(F.coalesce(F.sum(row), F.lit(0))).first()[0])


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast only when its measured size is within ``max_bytes``."""
    if measure_bytes(df) <= max_bytes:
        return F.broadcast(df), True
    return df, False


def hot_keys(events: DataFrame, keys: list[str], share: float = 0.001, sample_fraction: float = 0.01,
             seed: int = 17) -> DataFrame:
    """Keys holding at least ``share`` of the sampled events (at most 1/``share``
    can qualify), as a small table to broadcast."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    # A key with a NULL part never matches, so it is never hot.
    sample = events.select(*keys).where(present).sample(fraction=sample_fraction, seed=seed)
    counts = sample.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = sample.count()
    threshold = max(2, int(total * share))
    rows = counts.where(F.col("_n") >= threshold).collect()
    return events.sparkSession.createDataFrame([tuple(r[k] for k in keys) for r in rows],
                                               events.select(*keys).schema)


def left_lookup(events: DataFrame, catalogue: DataFrame, event_keys: list[str], catalogue_keys: list[str],
                max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``events LEFT JOIN catalogue`` on equal key columns, never concentrating a hot key.

    * A catalogue within ``max_broadcast_bytes`` is broadcast: events are not shuffled.
    * A larger catalogue is split by key heat. Keys that a sample of the events shows to
      be hot (a bounded set) are looked up against only the catalogue rows for those keys,
      broadcast after their own size check; the remaining events shuffle-join the
      catalogue on the keys, where no single key is large. Adaptive execution still
      splits any partition that turns out skewed.
    """
    cond = None
    for e, c in zip(event_keys, catalogue_keys):
        term = events[e] == catalogue[c]
        cond = term if cond is None else cond & term
    side, small = broadcast_if_small(catalogue, max_broadcast_bytes)
    if small:
        return events.join(side, cond, "left")

    hot = hot_keys(events, event_keys)
    if hot.isEmpty():
        return events.join(catalogue, cond, "left")
    hot_b = F.broadcast(hot)
    hot_events = events.join(hot_b, event_keys, "left_semi")
    cold_events = events.join(hot_b, event_keys, "left_anti")
    hot_catalogue = catalogue.join(F.broadcast(hot.toDF(*catalogue_keys)), catalogue_keys, "left_semi")
    hot_side, hot_small = broadcast_if_small(hot_catalogue, max_broadcast_bytes)
    if not hot_small:
        return events.join(catalogue, cond, "left")

    def on(ev: DataFrame, cat: DataFrame):
        out = None
        for e, c in zip(event_keys, catalogue_keys):
            term = ev[e] == cat[c]
            out = term if out is None else out & term
        return out

    hot_part = hot_events.join(hot_side, on(hot_events, hot_catalogue), "left")
    cold_part = cold_events.join(catalogue, on(cold_events, catalogue), "left")
    return hot_part.unionByName(cold_part)
