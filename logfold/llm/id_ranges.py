"""Divide documents into ranges of ascending doc_id that fit in memory."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

RANGE_BYTES = 16 * 2**20
NO_ID = -(2**63)


def id_key() -> Column:
    """doc_id as a number that sorts null first."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


class IdRanges:
    """Ranges of about equal text size. Each starts at an id that occurs; `firsts` holds
    those ids, one number for each `range_bytes` of text."""

    def __init__(self, firsts: list[int]):
        self.firsts = sorted(firsts)

    @classmethod
    def of(cls, docs: DataFrame, range_bytes: int = RANGE_BYTES) -> IdRanges:
        n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        parts = math.ceil(n_bytes / range_bytes)
        if parts < 2:
            cuts = []
        else:
            steps = [i / parts for i in range(1, parts)]
            cuts = docs.agg(F.percentile_approx(id_key(), steps, max(10_000, 20 * parts))).first()[0]
        cut = cls(sorted(set(cuts)))
        firsts = docs.groupBy(cut.number(id_key()).alias("range")).agg(F.min(id_key()).alias("first"))
        return cls([r["first"] for r in firsts.collect()])

    def number(self, key: Column) -> Column:
        """The range of an id; ids before the first range get -1."""
        firsts = np.array(self.firsts, np.int64)

        @F.pandas_udf("long")
        def find(ids: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(firsts, ids.to_numpy(), side="right") - 1)

        return find(key)

    def starts(self, key: Column) -> Column:
        """Whether an id is the first of its range."""
        firsts = np.array(self.firsts, np.int64)

        @F.pandas_udf("boolean")
        def find(ids: pd.Series) -> pd.Series:
            return ids.isin(firsts)

        return find(key)
