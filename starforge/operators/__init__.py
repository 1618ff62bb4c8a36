"""Reusable DataFrame operators the star jobs are built from."""

from starforge.operators.dedup import first_per_key
from starforge.operators.keys import with_unique_ids, with_dense_ids
from starforge.operators.checks import fail_when, enforce_not_null
from starforge.operators.lookup import left_lookup, broadcast_if_small, measure_bytes

__all__ = [
    "first_per_key", "with_unique_ids", "with_dense_ids", "fail_when",
    "enforce_not_null", "left_lookup", "broadcast_if_small", "measure_bytes",
]
