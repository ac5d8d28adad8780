"""Joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

# Largest row count of a narrow side (a few ids and a path) that is broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str],
               how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when it has at most
    ``max_rows`` rows; beyond that both sides shuffle on the key.

    ``small`` is counted first, so it should be cheap to evaluate (a small
    table, or a persisted or checkpointed result).
    """
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
