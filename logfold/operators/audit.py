"""Compare stored rollups with what staging yields now."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from logfold.schemas import ROLLUP_DDL, ROLLUP_KEYS, columns_of

NOT_COMPARED = ("last_updated",)
TOLERANCE = 1e-9


def differs(column: str) -> Column:
    """Whether a stored value isn't the fresh one; means may be apart by rounding."""
    new, old = F.col(f"fresh.{column}"), F.col(f"stored.{column}")
    if not column.startswith("avg_"):
        return ~new.eqNullSafe(old)
    apart = F.abs(new - old) > TOLERANCE * F.greatest(F.abs(new), F.abs(old))
    return (new.isNull() != old.isNull()) | F.coalesce(apart, F.lit(False))


def out_of_date(name: str, fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """``(rollup, name, log_date, problem)`` for every key of ``fresh`` that the stored
    rollup lacks (``missing``) or has other values for (``stale``).

    Keys that only the stored rollup has are history and no problem."""
    keys = ROLLUP_KEYS[name]
    values = [c for c in columns_of(ROLLUP_DDL[name]) if c not in keys and c not in NOT_COMPARED]
    both = fresh.alias("fresh").join(
        stored.withColumn("found", F.lit(True)).alias("stored"),
        [F.col(f"fresh.{k}").eqNullSafe(F.col(f"stored.{k}")) for k in keys], "left")
    stale = reduce(Column.__or__, map(differs, values))
    problem = F.when(F.col("stored.found").isNull(), "missing").when(stale, "stale")
    subject = "service" if "service" in keys else "endpoint"
    day = F.col("fresh.log_date") if "log_date" in keys else F.lit(None).cast("date")
    return both.select(F.lit(name).alias("rollup"), F.col(f"fresh.{subject}").alias("name"),
                       day.alias("log_date"), problem.alias("problem")).where("problem IS NOT NULL")
