"""Unified service names and erased accounts. The small rows are made up for the tests."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from logfold.plans import flows, rewrites, sql
from logfold.sources.tables import read_table, table_path
from logfold.sources.warehouse import Warehouse

NOW = dt.datetime(2025, 11, 4)
D = dt.datetime
DDL = ("id bigint, timestamp timestamp_ntz, service string, level string, endpoint string, "
       "response_time_ms int, status_code int, message string, ingestion_time timestamp_ntz")


def _rows(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rewrites_match_reference_sql(spark, data_dir, scratch, scale):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    for t in ("staging_logs", "rollup_errors", "rollup_latency"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")

    def warehouse(name):
        wh = Warehouse(spark, f"{scratch}/{name}")
        flows.adopt_tables(wh, table_path(folder, "staging_logs"), errors=read_table(spark, folder, "rollup_errors"),
                           latency=read_table(spark, folder, "rollup_latency"))
        return wh

    wh = warehouse("unify")
    rewrites.unify_services(wh)
    want = con.execute(sql.UNIFIED_ERROR_COUNTS.format(outer=rewrites.OUTER_WHITE_SPACE)).fetchall()
    assert _rows(wh.rollup("daily_error_counts").collect()) == _rows(want)

    wh = warehouse("erase")
    endpoints = wh.staging().select("endpoint").unionByName(wh.rollup("endpoint_latency").select("endpoint"))
    accounts = endpoints.select(rewrites.account_of(F.col("endpoint")).alias("account")).where("account LIKE '%7'")
    rewrites.erase_accounts(wh, accounts, NOW)
    assert _rows(wh.staging().collect()) == _rows(con.execute(sql.STAGING_WITHOUT_ACCOUNTS).fetchall())
    assert wh.rollup("endpoint_latency").where("endpoint RLIKE '^/accounts/[0-9]*7(/|$)'").isEmpty()


def test_only_loads_with_changes_are_rewritten(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    rows = [(1, D(2025, 9, 1), " Cart ", "ERROR", "/accounts/17/orders", 5, 200, "17 of 170, 17\n017 é", NOW),
            (2, D(2025, 9, 1), "cart", "ERROR", "/accounts/170", 7, 200, None, NOW)]
    plain = [(3, D(2025, 9, 2), "search", "ERROR", None, 9, 200, "", NOW)]
    flows.append_staging(wh, spark.createDataFrame(rows, DDL))
    untouched = flows.append_staging(wh, spark.createDataFrame(plain, DDL))
    accounts = spark.createDataFrame([("17",), ("17",), (None,)], "account string")
    for _ in range(2):
        rewrites.erase_accounts(wh, accounts, NOW)
        rewrites.unify_services(wh)
        got = {r.id: (r.service, r.endpoint, r.message) for r in wh.staging().collect()}
        assert got == {1: ("cart", "/accounts/x/orders", "x of 170, x\n017 é"), 2: ("cart", "/accounts/170", None),
                       3: ("search", None, "")}
        loads = {r[0] for r in wh.live_loads().collect()}
        assert untouched in loads and len(loads) == 2
    errors = {(r.log_date.day, r.service): r.error_count for r in wh.rollup("daily_error_counts").collect()}
    assert errors == {(1, "cart"): 2, (2, "search"): 1}
    assert {r.endpoint for r in wh.rollup("endpoint_latency").collect()} == {"/accounts/x/orders", "/accounts/170"}
