"""Upkeep of the staging table: merging small files, and archiving old days as JSON files.

Both move whole days out of the folders of their loads and put the move in force by one
commit. Readers see each row once at any time, and a job that was stopped can simply run
again. Files that are no longer read stay in the warehouse folder until the storage's own
clean-up deletes them.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid

from pyspark.sql import Column, DataFrame, functions as F

from logfold.plans.summaries import forget_days_before
from logfold.schemas import STAGING_COLUMNS
from logfold.sources.warehouse import MERGE_ATTEMPTS, STAGING_SOURCE_DDL, Warehouse

#: A day with less than this lies in one file, a larger one in files of about this size.
MERGED_FILE_BYTES = 128 * 1024 * 1024
#: An archived file is one JSON array, which one task must be able to read.
ARCHIVED_FILE_BYTES = 16 * 1024 * 1024
ARCHIVED_COLUMNS = [c for c in STAGING_COLUMNS if c != "log_date"]
TIME_COLUMNS = ["timestamp", "ingestion_time"]


def staging_files(warehouse: Warehouse, days: dict) -> DataFrame:
    """The files that hold each load's visible rows of each day, with their number. Reads no column."""
    file = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")]
    places = [rows.select("log_date", "load_id", *file) for rows in warehouse.stored_staging(days)]
    rows = functools.reduce(DataFrame.unionByName, places).where("log_date IS NOT NULL")
    return (rows.join(F.broadcast(warehouse.live_loads()), "load_id", "left_semi")
            .groupBy("log_date", "load_id", "file", "bytes").agg(F.count(F.lit(1)).alias("records")))


def compact_staging(warehouse: Warehouse, file_bytes: int = MERGED_FILE_BYTES) -> DataFrame:
    """Merge the small files of each day, and return log_date, records, loads and files per day.

    Rows keep the load that brought them. Days that already have few enough files aren't
    rewritten, unless their merged files still hold rows that a correction has replaced.
    An adopted table stays as it is and isn't counted."""
    for _ in range(MERGE_ATTEMPTS):
        number, layout = warehouse.staging_layout()
        files = staging_files(warehouse, layout["days"]).checkpoint()
        by_day = files.groupBy("log_date").agg(
            F.sum("records").alias("records"), F.collect_set("load_id").alias("load_ids"),
            F.collect_set(F.struct("file", "bytes")).alias("places")).select(
            "log_date", "records", "load_ids", F.size("places").alias("files"),
            F.aggregate("places.bytes", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("bytes"))
        live = {r[0] for r in warehouse.live_loads().collect()}
        stale = [day for day, place in layout["days"].items() if place["version"] and set(place["loads"]) - live]
        allowed = F.when(F.col("bytes") < file_bytes, 1).otherwise(F.col("bytes") / file_bytes + 1)
        crowded = by_day.where((F.col("files") > allowed) | F.col("log_date").cast("string").isin(stale)).select(
            "log_date", "load_ids", F.greatest(F.lit(1), F.floor(F.col("bytes") / file_bytes)).alias("parts"))
        merged = {r.log_date.isoformat(): r.load_ids for r in crowded.collect()}
        if not merged and not stale:
            return by_day.select("log_date", "records", F.size("load_ids").cast("bigint").alias("loads"),
                                 F.col("files").cast("bigint").alias("files"))
        version = uuid.uuid4().hex
        if merged:
            write_merged(warehouse, layout["days"], crowded, files, version)
        places = {day: {"version": version if day in merged else None,
                        "loads": sorted(live.intersection(layout["days"].get(day, {"loads": []})["loads"])
                                        | set(merged.get(day, [])))}
                  for day in {*merged, *stale}}
        # Whether this or another writer came first, the next turn sees what is left to do.
        warehouse.commit_layout(number + 1, layout | {"days": layout["days"] | places})
    raise RuntimeError("other writers kept moving days of staging; merge again")


def write_merged(warehouse: Warehouse, days: dict, crowded: DataFrame, files: DataFrame, version: str) -> None:
    """Write the crowded days, each in its number of parts, with the rows of the counted loads only."""
    counted = files.join(F.broadcast(crowded), "log_date").select("log_date", "load_id", "parts").distinct()
    rows = functools.reduce(DataFrame.unionByName, warehouse.stored_staging(days))
    (rows.join(F.broadcast(counted), ["log_date", "load_id"])
     .repartition("log_date", F.pmod(F.xxhash64("id", "timestamp"), "parts")).drop("parts")
     .sortWithinPartitions("log_date", "load_id", "id")
     .write.partitionBy("log_date").parquet(warehouse.path(f"merged_staging/version={version}")))


def checksum(rows: DataFrame) -> tuple:
    """Equal for equal rows in any order, repeated ones included."""
    digest = F.xxhash64(*ARCHIVED_COLUMNS, *(F.col(c).isNull() for c in ARCHIVED_COLUMNS))
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(digest.cast("decimal(38,0)")), F.bit_xor(digest)).first())


def iso_text(column: str) -> Column:
    return F.replace(F.col(column).cast("string"), F.lit(" "), F.lit("T")).alias(column)


def archive_before(warehouse: Warehouse, cutoff: dt.date) -> None:
    """Move staged records from before `cutoff` into JSON log files; rollups stay as they are.

    The files are read back and compared with staging. One commit then shows the archive and
    hides its records from staging, so none is lost or archived twice."""
    number, layout = warehouse.staging_layout()
    old = warehouse.staging_with_load_id().where(F.col("log_date") < F.lit(cutoff))
    record = F.to_json(F.struct(*(iso_text(c) if c in TIME_COLUMNS else F.col(c) for c in ARCHIVED_COLUMNS)),
                       {"ignoreNullFields": "false"})
    size = F.sum(F.octet_length(record))
    found = old.groupBy("log_date", "load_id").agg(size.alias("bytes")).checkpoint()
    loads = {r[0].isoformat(): r[1] for r in found.groupBy("log_date").agg(F.collect_set("load_id")).collect()}
    if loads:
        parts = found.groupBy("log_date").agg(F.ceil(F.sum("bytes") / ARCHIVED_FILE_BYTES).alias("parts"))
        # Loads that finish from now on wait for the next archive.
        old = old.join(F.broadcast(found.select("log_date", "load_id")), ["log_date", "load_id"], "left_semi")
        archive = uuid.uuid4().hex
        body = F.concat(F.lit("["), F.array_join(F.collect_list("record"), ",\n"), F.lit("]"))
        (old.withColumn("record", record).join(F.broadcast(parts), "log_date")
         .groupBy("log_date", F.pmod(F.xxhash64("id", "timestamp"), "parts").alias("part")).agg(body.alias("body"))
         .write.partitionBy("log_date", "part").text(warehouse.path(f"archive/{archive}")))
        if checksum(old) != checksum(records_of(files_of(warehouse, [archive]))):
            raise RuntimeError(f"archive {archive} differs from staging, which stays unchanged")
        known = layout["days"]
        places = {day: {"version": None, "loads": sorted({*ids, *known.get(day, {"loads": []})["loads"]})}
                  for day, ids in loads.items()}
        if not warehouse.commit_layout(number + 1, {"days": known | places,
                                                    "archives": [*layout["archives"], archive]}):
            raise RuntimeError("another job moved days of staging; archive again")
    forget_days_before(warehouse, cutoff)


def files_of(warehouse: Warehouse, archives: list[str]) -> DataFrame:
    if not archives:
        return warehouse.spark.createDataFrame([], "file_id bigint, path string, body string")
    paths = [warehouse.path(f"archive/{archive}/*/*") for archive in archives]
    path = F.col("_metadata.file_path")
    return warehouse.spark.read.text(paths, wholetext=True).select(
        F.xxhash64(path).alias("file_id"), path.alias("path"), F.col("value").alias("body"))


def archived_files(warehouse: Warehouse) -> DataFrame:
    """The archived files as `file_id, path, body`, ready to be loaded again."""
    return files_of(warehouse, warehouse.staging_layout()[1]["archives"])


def records_of(files: DataFrame) -> DataFrame:
    text = STAGING_SOURCE_DDL.replace("timestamp_ntz", "string")
    rows = files.select(F.inline(F.from_json("body", f"array<struct<{text}>>")))
    times = {c: F.col(c).cast("timestamp_ntz") for c in TIME_COLUMNS}
    return rows.withColumns(times).withColumn("log_date", F.col("timestamp").cast("date"))


def archived_records(warehouse: Warehouse) -> DataFrame:
    """All archived records, with the columns of staging."""
    return records_of(archived_files(warehouse))
