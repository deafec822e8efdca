"""Row comparison and fingerprinting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def differing_columns(left: str, right: str, columns: Sequence[str]) -> Column:
    """Return comma-separated names of the fields that differ between two structs (null-safe)."""
    diff_exprs = ", ".join(
        f"IF({left}.{name} <=> {right}.{name}, NULL, '{name}')" for name in columns
    )
    return F.expr(f"concat_ws(',', {diff_exprs})")


def group_digest(columns: Sequence[str]) -> Column:
    """Aggregate a group's rows into an order-independent 128-bit fingerprint."""
    # xxhash64 skips nulls, so each value is hashed together with its null flag.
    hash_inputs = ", ".join(f"{name} IS NULL, {name}" for name in columns)
    hash_sums = ", ".join(
        f"sum(CAST(xxhash64({seed}, {hash_inputs}) AS decimal(38,0)))"
        for seed in (1, 2)
    )
    return F.expr(f"md5(concat_ws(':', {hash_sums}))")
