"""Changes to rows that are already staged: unified service names and erased accounts.

Only loads that hold a changed row are written again, as one new load that replaces them in
one step. Readers see the old or the new rows, and after a stop the job can simply run again.
Replaced files stay in the warehouse folder, unread, until the storage's own clean-up
deletes them; after an erasure that clean-up should follow soon.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from logfold.operators.rollups import daily_error_counts, endpoint_latency, service_health
from logfold.operators.trends import incidents_of_slots
from logfold.operators.upsert import upsert
from logfold.plans.summaries import summaries
from logfold.schemas import ROLLUP_KEYS, STAGING_COLUMNS
from logfold.sources.warehouse import Warehouse, new_load_id

#: All characters that Unicode counts as white space.
WHITE_SPACE = (r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
OUTER_WHITE_SPACE = rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z"
ACCOUNT = "^/accounts/([0-9]+)"


def replace_changed_loads(warehouse: Warehouse, rows: DataFrame) -> None:
    """Store staged rows as given in `rows`, which has all of them with their `load_id` and
    whether they are `changed`."""
    loads = [r[0] for r in rows.where("changed").select("load_id").distinct().collect()]
    if loads:
        load_id = new_load_id("rewrite")
        rows = rows.where(F.col("load_id").isin(loads)).select(*STAGING_COLUMNS)
        warehouse.append_staging(rows.checkpoint(), load_id, finish=False)
        warehouse.finish_load(load_id, replaces=loads)


def unified_name(service: Column) -> Column:
    """The name in lower case, without white space at either end."""
    return F.regexp_replace(F.lower(service), OUTER_WHITE_SPACE, "")


def unify_services(warehouse: Warehouse) -> None:
    """Merge spellings of a service that differ in case or outer white space only, in staging
    and in the rollups of errors, health and incidents.

    Stored counts of merged spellings are added up, and mean latencies weighted by requests.
    Counts that staging still yields replace them. Null names stay null."""
    staged = warehouse.staging_with_load_id().withColumn("unified", unified_name(F.col("service")))
    replace_changed_loads(warehouse, staged.withColumn("changed", ~F.col("unified").eqNullSafe(F.col("service")))
                          .withColumn("service", F.col("unified")))
    timed = F.when(F.col("avg_response_time_ms").isNotNull(), F.col("total_requests"))
    mean = F.sum(F.col("avg_response_time_ms") * timed) / F.nullif(F.sum(timed), F.lit(0))
    totals = {"daily_error_counts": [F.sum("error_count").alias("error_count")],
              "service_health": [*(F.sum(c).alias(c) for c in ("total_requests", "error_count", "success_count")),
                                 mean.alias("avg_response_time_ms")]}
    for name, compute in (("daily_error_counts", daily_error_counts), ("service_health", service_health)):
        fresh = compute(warehouse.staging()).checkpoint()

        def rewrite(stored: DataFrame) -> DataFrame:
            merged = stored.withColumn("service", unified_name(F.col("service"))).groupBy(
                "log_date", "service").agg(*totals[name])
            return upsert(merged.select(stored.columns), fresh, ROLLUP_KEYS[name])

        warehouse.replace_rollup(name, rewrite)
    if not warehouse.rollup("error_incidents").isEmpty():
        incidents = incidents_of_slots(summaries(warehouse, "error_slots")).checkpoint()
        warehouse.replace_rollup("error_incidents", lambda stored: incidents.select(stored.columns))


def account_of(endpoint: Column) -> Column:
    """The account number in an endpoint such as /accounts/17/orders, or null."""
    return F.nullif(F.regexp_extract(endpoint, ACCOUNT, 1), F.lit(""))


def without_accounts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """`rows` with an x in place of the given account numbers, and whether a row `changed`.

    In endpoints only the account itself is replaced, in messages every run of digits that
    equals a given number. Each distinct message is searched once."""
    known = accounts.select("account").where("account IS NOT NULL").distinct()
    runs = F.array_distinct(F.regexp_extract_all("message", F.lit("[0-9]+"), F.lit(0)))
    named = (rows.select("message").where(F.col("message").rlike("[0-9]")).distinct()
             .select("message", F.explode(runs).alias("account")).join(known, "account")
             .groupBy("message").agg(F.collect_set("account").alias("named")))
    pieces = F.regexp_extract_all("message", F.lit("[0-9]+|[^0-9]+"), F.lit(0))
    message = F.array_join(F.transform(pieces, lambda p: F.when(
        F.array_contains("named", p), "x").otherwise(p)), "")
    # Rows without an account get keys of their own, so that a shuffle spreads them.
    key = F.coalesce(account_of(F.col("endpoint")), F.concat(F.lit("-"), F.xxhash64("id", "timestamp")))
    return (rows.withColumn("account", key).join(known.withColumn("erased", F.lit(True)), "account", "left")
            .join(named, "message", "left")
            .withColumn("changed", F.col("erased").isNotNull() | F.col("named").isNotNull())
            .withColumn("endpoint", F.when(F.col("erased"), F.regexp_replace("endpoint", ACCOUNT, "/accounts/x"))
                        .otherwise(F.col("endpoint")))
            .withColumn("message", F.when(F.col("named").isNotNull(), message).otherwise(F.col("message")))
            .select(*rows.columns, "changed"))


def erase_accounts(warehouse: Warehouse, accounts: DataFrame, now: dt.datetime) -> None:
    """Erase customer accounts (column `account`, digits as text) from staging and from the
    latency rollup. No row is lost, so the statistics of services stay as they are."""
    accounts = accounts.select("account").distinct().checkpoint()
    replace_changed_loads(warehouse, without_accounts(warehouse.staging_with_load_id(), accounts))
    fresh = endpoint_latency(warehouse.staging(), now).checkpoint()

    def rewrite(stored: DataFrame) -> DataFrame:
        kept = stored.withColumn("account", account_of(F.col("endpoint"))).join(accounts, "account", "left_anti")
        return upsert(kept.select(stored.columns), fresh, ROLLUP_KEYS["endpoint_latency"])

    warehouse.replace_rollup("endpoint_latency", rewrite)
