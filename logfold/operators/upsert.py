"""Key-based merge of a fresh rollup into its stored table.

Fresh rows replace stored rows with the same key, new keys are added, and
every other stored row is kept as it is: nothing is ever deleted, so a
rollup keeps history that staging no longer holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def upsert(stored: DataFrame, fresh: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is absent from ``fresh``, plus all of ``fresh``.

    Keys compare exactly (null-safe), so an empty or oddly cased service is
    its own key. Both sides shuffle on the key once; the anti join needs only
    the fresh keys.
    """
    columns = stored.columns
    fresh = fresh.select(*columns)
    old = stored.alias("old")
    new_keys = fresh.select(*keys).alias("new")
    cond = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]
    kept = old.join(new_keys, cond, "left_anti").select(*[F.col(f"old.{c}") for c in columns])
    return kept.unionByName(fresh)
