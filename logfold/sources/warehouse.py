"""The writable log warehouse: staging, rollups, reports and quarantine.

All tables are Parquet under one root folder, which should sit on shared
storage (HDFS, an object store) so any executor can read and write it.

* ``staging_logs`` is partitioned by ``log_date`` and then by ``load_id``,
  the id of the load (an ingest run or a stream batch) that wrote the rows.
  A load writes with dynamic partition overwrite, so it only ever adds its
  own partitions, and a retried load replaces exactly what its earlier
  attempt wrote: appends are idempotent per load, never per row, so loading
  the same rows under a new load id still doubles them. Filters on
  ``log_date`` prune partitions.
* Each rollup is divided into parts: months, or groups of endpoints or services. A merge
  writes the parts it touches as ``<rollup>/version=<id>/part=<part>`` and then adds a
  numbered commit to ``commits/<rollup>``, which names the version of every part. Readers
  follow the last commit, so they see the old or the new table, never a mix, and an
  interrupted refresh changes nothing. Of two merges at once, the second to commit finds its
  number taken and merges again. Files of untouched parts stay as they are.
* Days of staging can move out of the folders of their loads: into merged files under
  ``merged_staging``, or into the archive. A commit in ``commits/staging_logs`` names, for
  each such day, where its rows are now and which loads' folders no longer count for it.
* ``latency_sums``, ``latency_sketches``, ``error_slots`` and ``error_endpoints`` hold small
  summaries of each load (see :mod:`logfold.plans.summaries`).
* ``ingest_report``, ``quarantine``, ``stream_rejects`` and the provenance
  tables ``stream_loaded`` and ``landing_loaded`` (which staged id came from
  which message or file element) are append-only tables partitioned by
  ``load_id``.
* ``finished_loads`` names the loads whose rows readers of staging see. A load is
  added to it last, so a load that was stopped shows nothing. It may replace earlier
  loads, whose rows disappear in the same step. ``load_claims``
  holds the requests that a batch load took on before it wrote anything, and
  ``summarized_loads`` the loads that the rollups include.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from logfold import schemas
from logfold.operators.upsert import upsert
from logfold.sources.commits import add_commit, latest_commit

STAGING_STORED_DDL = schemas.STAGING_DDL + ", load_id string"
REPORT_DDL = (
    "request_id bigint, path string, status string, found bigint, skipped bigint, "
    "rejected bigint, loaded bigint, load_id string"
)
QUARANTINE_DDL = (
    "request_id bigint, file_id bigint, position int, reason string, element string, "
    "load_id string"
)
STREAM_REJECTS_DDL = (
    "shard int, seq bigint, status string, payload string, load_id string"
)
STREAM_LOADED_DDL = "shard int, seq bigint, id bigint, load_id string"
LANDING_LOADED_DDL = "file_id bigint, position int, id bigint, load_id string"
LANDING_REPORT_DDL = (
    "file_id bigint, path string, status string, found bigint, skipped bigint, "
    "rejected bigint, loaded bigint, load_id string"
)
STAGING_LOADS_DDL = "rows bigint, max_id bigint, written_at timestamp_ntz, load_id string"
STAGING_BASE_DDL = "path string, load_id string"
# Declared staging columns of an adopted table (it carries no log_date).
STAGING_SOURCE_DDL = ", ".join(schemas.STAGING_DDL.split(", ")[:-1])
ADOPTED_LOAD = "adopted"
ROLLUP_TABLES = ("daily_error_counts", "endpoint_latency", "service_health")
LOAD_CLAIMS_DDL = "request_id bigint, path string, load_id string"
FINISHED_LOADS_DDL = "finished_at timestamp_ntz, replaces array<string>, load_id string"
SUMMARIZED_LOADS_DDL = "summarized string, load_id string"
RETRIED_REJECTS_DDL = "rejected_by string, request_id bigint, position int, id bigint, load_id string"
LATENCY_SUMS_DDL = "log_date date, endpoint string, total_ms bigint, requests bigint, load_id string"
LATENCY_SKETCHES_DDL = "log_date date, endpoint string, requests bigint, sketch binary, load_id string"
ERROR_SLOTS_DDL = (
    "log_date date, service string, slot timestamp_ntz, endpoint string, first timestamp_ntz, "
    "last timestamp_ntz, errors bigint, load_id string"
)
ERROR_ENDPOINTS_DDL = "log_date date, service string, endpoints binary, load_id string"
# Endpoints, and services with their incidents, are divided into so many parts.
NAME_PARTS = 8
# A merge is tried so often when other writers keep coming first.
MERGE_ATTEMPTS = 10
# Append-only tables partitioned by load_id, with their schemas.
LOAD_TABLES = {
    "ingest_report": REPORT_DDL,
    "quarantine": QUARANTINE_DDL,
    "stream_rejects": STREAM_REJECTS_DDL,
    "stream_loaded": STREAM_LOADED_DDL,
    "landing_loaded": LANDING_LOADED_DDL,
    "landing_report": LANDING_REPORT_DDL,
    "staging_loads": STAGING_LOADS_DDL,
    "staging_base": STAGING_BASE_DDL,
    "load_claims": LOAD_CLAIMS_DDL,
    "finished_loads": FINISHED_LOADS_DDL,
    "summarized_loads": SUMMARIZED_LOADS_DDL,
    "retried_rejects": RETRIED_REJECTS_DDL,
    "latency_sums": LATENCY_SUMS_DDL,
    "latency_sketches": LATENCY_SKETCHES_DDL,
    "error_slots": ERROR_SLOTS_DDL,
    "error_endpoints": ERROR_ENDPOINTS_DDL,
}


ROLLUP_PLACE_DDL = ", version string, part string"


def new_load_id(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """Paths and read/write helpers for one warehouse root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- creation -----------------------------------------------------------

    def _exists(self, name: str) -> bool:
        try:
            self.spark.read.schema("_probe int").parquet(self.path(name))
            return True
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def create_tables(self) -> None:
        """Create any missing table, empty, with its declared schema; safe to repeat.

        Optional: readers treat a table that was never written as empty.
        """
        empty = {"staging_logs": (STAGING_STORED_DDL, ["log_date", "load_id"])}
        for name, ddl in LOAD_TABLES.items():
            empty[name] = (ddl, ["load_id"])
        for name, ddl in schemas.ROLLUP_DDL.items():
            empty[name] = (ddl + ROLLUP_PLACE_DDL, ["version", "part"])
        for name, (ddl, parts) in empty.items():
            if not self._exists(name):
                (self.spark.createDataFrame([], ddl).write.mode("ignore")
                 .partitionBy(*parts).parquet(self.path(name)))

    # -- staging ------------------------------------------------------------

    def _read(self, name: str, ddl: str) -> DataFrame:
        """A table of the warehouse, or an empty one with its schema when it
        has not been written yet."""
        if not self._exists(name):
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(self.path(name))

    def adopt_staging(self, path: str) -> None:
        """Use an existing staging table in place, without copying it.

        ``path`` is a Parquet table with the declared staging columns (no
        ``log_date``). Its rows are read under the warehouse's own loads as the
        ``adopted`` load; its row count and largest id are recorded once, so
        later loads continue its ids without scanning it. Adopted rows cannot
        be purged; import them (copy) instead when old days must be deleted.
        """
        base = self.spark.read.schema(STAGING_SOURCE_DDL).parquet(path)
        count, max_id = base.agg(F.count(F.lit(1)), F.max("id")).first()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        record = self.spark.createDataFrame(
            [(int(count), None if max_id is None else int(max_id), now)],
            "rows bigint, max_id bigint, written_at timestamp_ntz")
        self.append_table("staging_loads", record, ADOPTED_LOAD)
        self.append_table("staging_base", self.spark.createDataFrame([(path,)], "path string"),
                          ADOPTED_LOAD)
        self._base = path
        self.finish_load(ADOPTED_LOAD)

    def adopted_path(self) -> str | None:
        if not hasattr(self, "_base"):
            rows = self.table("staging_base").select("path").limit(1).collect()
            self._base = rows[0][0] if rows else None
        return self._base

    def _adopted_is_live(self) -> bool:
        """Whether no clean-up has replaced the adopted table, which then isn't read any more."""
        return self.table("finished_loads").where(F.array_contains("replaces", ADOPTED_LOAD)).isEmpty()

    def staging_layout(self) -> tuple[int, dict]:
        """The number and content of the last commit that moved days of staging.

        ``days`` has, for each moved day, the ``version`` that holds its merged rows (none if
        they left staging) and the ``loads`` whose own folders no longer count for that day.
        ``archives`` lists the complete archives."""
        number, layout = latest_commit(self.spark, self._commits("staging_logs"))
        return number, {"days": {}, "archives": []} | layout

    def commit_layout(self, number: int, layout: dict) -> bool:
        """Put a new layout in force at once; False if another writer came first."""
        return add_commit(self.spark, self._commits("staging_logs"), number, layout)

    def stored_staging(self, days: dict) -> list[DataFrame]:
        """Rows in the folders of loads, and in merged days, for a layout's ``days``. Rows of
        replaced and unfinished loads are among them."""
        own = self._read("staging_logs", STAGING_STORED_DDL)
        moved = [f"'{day}/{load}'" for day, place in days.items() for load in place["loads"]]
        if moved:
            # Only partition columns, so Spark doesn't open the files.
            own = own.where(F.expr(f"coalesce(concat(log_date, '/', load_id) NOT IN ({', '.join(moved)}), true)"))
        root = self.path("merged_staging")
        paths = [f"{root}/version={place['version']}/log_date={day}" for day, place in days.items() if place["version"]]
        if not paths:
            return [own]
        merged = self.spark.read.schema(STAGING_STORED_DDL).option("basePath", root).parquet(*paths)
        return [own, merged.select(*own.columns)]

    def staging_with_load_id(self) -> DataFrame:
        days = self.staging_layout()[1]["days"]
        live = F.broadcast(self.live_loads())
        own = functools.reduce(DataFrame.unionByName, self.stored_staging(days))
        own = own.join(live, "load_id", "left_semi").select(*own.columns)
        path = self.adopted_path()
        if path is None or not self._adopted_is_live():
            return own
        base = self.spark.read.schema(STAGING_SOURCE_DDL).parquet(path)
        base = base.withColumn("log_date", F.col("timestamp").cast("date")).withColumn(
            "load_id", F.lit(ADOPTED_LOAD))
        moved = [dt.date.fromisoformat(day) for day, place in days.items() if ADOPTED_LOAD in place["loads"]]
        if moved:
            base = base.where(F.col("log_date").isNull() | ~F.col("log_date").isin(moved))
        return own.unionByName(base.join(live, "load_id", "left_semi"))

    def staging(self) -> DataFrame:
        """Every staged row, with the declared staging columns."""
        return self.staging_with_load_id().select(*schemas.STAGING_COLUMNS)

    def live_loads(self) -> DataFrame:
        """The loads whose rows staging shows, one small row each."""
        finished = self.table("finished_loads")
        replaced = finished.select(F.explode("replaces").alias("load_id"))
        return finished.select("load_id").join(replaced, "load_id", "left_anti")

    def finish_load(self, load_id: str, replaces: Sequence[str] = ()) -> None:
        """Let readers of staging see the load's rows, and no longer those of the loads
        that it replaces."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.append_table("finished_loads", self.spark.createDataFrame(
            [(now, list(replaces))], "finished_at timestamp_ntz, replaces array<string>"), load_id)

    def append_staging(self, rows: DataFrame, load_id: str, finish: bool = True) -> None:
        """Append rows to staging under ``load_id``; rerunning a load replaces its rows.

        A load that writes other tables too passes ``finish=False`` and calls
        :meth:`finish_load` at its end.

        The load's row count and largest id are recorded in ``staging_loads``
        before the rows are written, so the next load can continue the ids
        without scanning staging; a load that fails after recording leaves
        only a gap in the ids.
        """
        out = rows.select(*schemas.STAGING_COLUMNS).withColumn("load_id", F.lit(load_id))
        count, max_id = out.agg(F.count(F.lit(1)), F.max("id")).first()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        record = self.spark.createDataFrame(
            [(int(count), None if max_id is None else int(max_id), now)],
            "rows bigint, max_id bigint, written_at timestamp_ntz")
        self.append_table("staging_loads", record, load_id)
        # By day and id, so a task writes few days and a large day is shared among tasks.
        out = out.repartitionByRange("log_date", "id")
        _write_partitions(out, self.path("staging_logs"), ["log_date", "load_id"])
        if finish:
            self.finish_load(load_id)

    def max_staging_id(self) -> int:
        """The largest id in staging, or 0 when it is empty.

        Read from the per-load records; staging itself is scanned only when it
        holds rows written without such records.
        """
        loads = self.table("staging_loads").agg(F.max("max_id"), F.count(F.lit(1))).first()
        if loads[1]:
            return int(loads[0] or 0)
        row = self._read("staging_logs", STAGING_STORED_DDL).agg(F.max("id")).first()
        return int(row[0]) if row and row[0] is not None else 0

    # -- rollups ------------------------------------------------------------

    def _read_parts(self, name: str, versions: dict[str, str]) -> DataFrame:
        """The given parts, each in the given version; no other folder is looked at."""
        ddl = schemas.ROLLUP_DDL[name]
        if not versions:
            return self.spark.createDataFrame([], ddl)
        paths = [f"{self.path(name)}/version={version}/part={part}" for part, version in versions.items()]
        return self.spark.read.schema(ddl).parquet(*paths)

    def _commits(self, name: str) -> str:
        return self.path(f"commits/{name}")

    def rollup(self, name: str) -> DataFrame:
        """A rollup as the last complete merge left it."""
        return self._read_parts(name, latest_commit(self.spark, self._commits(name))[1])

    def merge_rollup(self, name: str, fresh: DataFrame) -> None:
        """Let the rows of ``fresh`` replace those with their keys, and keep all others.

        Only parts with a fresh row are written. ``fresh`` is read twice, so it should be
        cheap to evaluate."""
        fresh = fresh.select(*schemas.columns_of(schemas.ROLLUP_DDL[name]))
        touched = [r[0] for r in fresh.select(rollup_part(name)).distinct().collect()]
        self.rewrite_rollup(name, touched, lambda stored: upsert(stored, fresh, schemas.ROLLUP_KEYS[name]))

    def rewrite_rollup(self, name: str, touched: Sequence[str],
                       rewrite: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the rows of the touched parts by what ``rewrite`` makes of them, which must
        leave some row in each part. It is called again when another writer came first."""
        for _ in range(MERGE_ATTEMPTS if touched else 0):
            number, versions = latest_commit(self.spark, self._commits(name))
            stored = self._read_parts(name, {part: versions[part] for part in touched if part in versions})
            version = uuid.uuid4().hex
            (rewrite(stored).withColumn("part", rollup_part(name)).hint("rebalance", "part")
             .write.partitionBy("part").parquet(f"{self.path(name)}/version={version}"))
            if add_commit(self.spark, self._commits(name), number + 1, versions | dict.fromkeys(touched, version)):
                return
        if touched:
            raise RuntimeError(f"other writers kept changing {name}; merge again")

    def replace_rollup(self, name: str, rewrite: Callable[[DataFrame], DataFrame]) -> None:
        """Replace all rows of a rollup by what ``rewrite`` makes of them. It is called again
        when another writer came first."""
        for _ in range(MERGE_ATTEMPTS):
            number, versions = latest_commit(self.spark, self._commits(name))
            rows = rewrite(self._read_parts(name, versions)).withColumn("part", rollup_part(name)).checkpoint()
            parts = [r[0] for r in rows.select("part").distinct().collect()]
            version = uuid.uuid4().hex
            rows.hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.path(name)}/version={version}")
            if add_commit(self.spark, self._commits(name), number + 1, dict.fromkeys(parts, version)):
                return
        raise RuntimeError(f"other writers kept changing {name}; try again")

    # -- reports ------------------------------------------------------------

    def append_table(self, name: str, rows: DataFrame, load_id: str) -> None:
        out = rows.withColumn("load_id", F.lit(load_id))
        _write_partitions(out, self.path(name), ["load_id"])

    def replace_loads(self, name: str, rows: DataFrame, loads: Sequence[str]) -> None:
        """Let ``rows`` (with their ``load_id``) replace all rows of the given loads. A row
        without values marks each load, so one that has no rows left is replaced as well."""
        marks = self.spark.createDataFrame([(load_id,) for load_id in loads], "load_id string")
        rows = rows.where("log_date IS NOT NULL").unionByName(marks, allowMissingColumns=True)
        _write_partitions(rows.hint("rebalance", "load_id"), self.path(name), ["load_id"])

    def table(self, name: str) -> DataFrame:
        """One of the append-only load tables (reports, quarantine, provenance)."""
        return self._read(name, LOAD_TABLES[name])


def rollup_part(name: str) -> Column:
    """The part of a rollup that a row belongs to: its month, or a group of names."""
    if "log_date" in schemas.ROLLUP_KEYS[name]:
        part = F.date_format("log_date", "yyyy-MM")
    else:
        part = F.pmod(F.xxhash64(schemas.ROLLUP_KEYS[name][0]), F.lit(NAME_PARTS))
    return F.coalesce(part.cast("string"), F.lit("none"))


def _write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` replacing only the partitions it holds (idempotent per partition)."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .parquet(path))
