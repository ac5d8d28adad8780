"""Merging small files of staging, archiving old days, and retrying rejected records.
The small rows are made up for the tests."""

import datetime as dt
import json

import duckdb
import pytest

from logfold.plans import flows, ingest, refresh, retries, rewrites, sql, upkeep
from logfold.schemas import RECORD_FIELDS, STAGING_COLUMNS, TextLimits
from logfold.sources.tables import table_path
from logfold.sources.warehouse import Warehouse

NOW = dt.datetime(2025, 11, 4)
D = dt.datetime
DDL = ("id bigint, timestamp timestamp_ntz, service string, level string, endpoint string, "
       "response_time_ms int, status_code int, message string, ingestion_time timestamp_ntz")
ODD_TEXT = 'a "quote"\\ \r\n\t\x00\x01\x7f  é 漢字 😀 ], [ '


def _rows(df, columns=STAGING_COLUMNS):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def _row(i, day, service="cart", message=None, ingested=NOW):
    return (i, D(2025, 9, day, 10, 0, i % 60), service, "ERROR", "", None, 200, message, ingested)


def _append(spark, wh, *rows):
    return flows.append_staging(wh, spark.createDataFrame(list(rows), DDL))


def test_merged_days_keep_all_rows_and_their_loads(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    _append(spark, wh, _row(1, 1), _row(2, 2), _row(2, 2))
    _append(spark, wh, _row(3, 1, " Cart", ODD_TEXT), _row(4, 3))
    before = _rows(wh.staging_with_load_id(), [*STAGING_COLUMNS, "load_id"])
    want = [(dt.date(2025, 9, 1), 2, 2, 1), (dt.date(2025, 9, 2), 2, 1, 1), (dt.date(2025, 9, 3), 1, 1, 1)]
    for _ in range(2):
        assert sorted(tuple(r) for r in upkeep.compact_staging(wh).collect()) == want
        assert _rows(wh.staging_with_load_id(), [*STAGING_COLUMNS, "load_id"]) == before
        assert wh.staging_layout()[0] == 0
    # A late row makes only its own day crowded again.
    _append(spark, wh, _row(5, 1))
    upkeep.compact_staging(wh)
    number, layout = wh.staging_layout()
    assert number == 1 and list(layout["days"]) == ["2025-09-01"]
    assert {r.id for r in wh.staging().collect()} == {1, 2, 3, 4, 5}
    # Replaced rows leave the merged files at the next run.
    rewrites.unify_services(wh)
    staged = _rows(wh.staging())
    upkeep.compact_staging(wh)
    assert _rows(wh.staging()) == staged and {r[2] for r in staged} == {"cart"}
    merged = wh.stored_staging(wh.staging_layout()[1]["days"])[1:]
    assert all(rows.where("service != 'cart'").isEmpty() for rows in merged)
    refresh.purge_staging_before(wh, dt.date(2025, 9, 2))
    assert {r.id for r in wh.staging().collect()} == {2, 4}


def test_large_days_are_shared_among_files(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    for start in range(0, 4000, 1000):
        _append(spark, wh, *(_row(i, 1, message=f"{i * 7919 % 10007} {i * i}") for i in range(start, start + 1000)))
    limit = 20_000
    got = upkeep.compact_staging(wh, limit).first()
    places = wh.stored_staging(wh.staging_layout()[1]["days"])
    sizes = {r[0]: r[1] for rows in places
             for r in rows.selectExpr("_metadata.file_path", "_metadata.file_size").distinct().collect()}
    assert got.records == 4000 and got.loads == 4 and got.files == len(sizes)
    assert got.files == 1 if sum(sizes.values()) < limit else 1 < got.files <= sum(sizes.values()) / limit + 1
    number = wh.staging_layout()[0]
    assert upkeep.compact_staging(wh, limit).first() == got and wh.staging_layout()[0] == number


def test_a_stopped_merge_changes_nothing(spark, scratch, monkeypatch):
    wh = Warehouse(spark, f"{scratch}/wh")
    _append(spark, wh, _row(1, 1))
    _append(spark, wh, _row(2, 1))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "commit_layout", stop)
        for job in (upkeep.compact_staging, lambda w: upkeep.archive_before(w, dt.date(2025, 9, 2))):
            with pytest.raises(KeyboardInterrupt):
                job(wh)
            assert {r.id for r in wh.staging().collect()} == {1, 2}
            assert upkeep.archived_records(wh).isEmpty()
    assert upkeep.compact_staging(wh).first().files == 1
    upkeep.archive_before(wh, dt.date(2025, 9, 2))
    assert _rows(upkeep.archived_records(wh), ["id"]) == [(1,), (2,)] and wh.staging().isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_and_staging_together_are_all_rows(spark, data_dir, scratch, scale):
    folder = f"{data_dir}/{scale}"
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.adopt_staging(table_path(folder, "staging_logs"))
    _append(spark, wh, _row(10**9, 1, ODD_TEXT, ODD_TEXT, D(2025, 9, 1, 1, 2, 3, 456789)), _row(10**9 + 1, 1, "", ""))
    before = _rows(wh.staging())
    cutoff = dt.date(2025, 9, 8)
    for _ in range(2):
        upkeep.archive_before(wh, cutoff)
        assert _rows(upkeep.archived_records(wh)) == [r for r in before if r[-1] < cutoff]
        assert _rows(wh.staging()) == [r for r in before if r[-1] >= cutoff]
    late = _row(10**9 + 2, 2)
    _append(spark, wh, late)
    upkeep.archive_before(wh, cutoff)
    assert len(_rows(upkeep.archived_records(wh))) == len([r for r in before if r[-1] < cutoff]) + 1
    assert _rows(wh.staging()) == [r for r in before if r[-1] >= cutoff]


def test_archive_matches_reference_sql(spark, data_dir, scratch):
    table = table_path(f"{data_dir}/sf0.001", "staging_logs")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW staging_logs AS SELECT * FROM read_parquet('{table}')")
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.adopt_staging(table)
    upkeep.archive_before(wh, dt.date(2025, 9, 20))
    want = con.execute(sql.ARCHIVED_LOGS.format(cutoff="2025-09-20")).fetchall()
    assert _rows(upkeep.archived_records(wh)) == sorted(want, key=repr)


def test_archived_files_load_again(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    _append(spark, wh, _row(1, 1, message=ODD_TEXT), _row(2, 1, "s" * 51), _row(3, 2, ""))
    before = _rows(wh.staging().where("length(service) <= 50"), RECORD_FIELDS)
    upkeep.archive_before(wh, dt.date(2025, 9, 3))
    files = upkeep.archived_files(wh).checkpoint()
    assert all(set(record) == set(STAGING_COLUMNS) - {"log_date"} for f in files.collect() for record in json.loads(f.body))
    requests = files.selectExpr("row_number() OVER (ORDER BY path) AS request_id", "path")
    ingest.ingest_logs(wh, requests, files, NOW, on_violation="skip_row")
    assert _rows(wh.staging(), RECORD_FIELDS) == before


def test_rejects_load_once_under_wider_limits(spark, data_dir, scratch):
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
    requests, files = read("load_requests"), read("raw_log_files")
    keys = ["request_id", "position"]
    strict, lenient = Warehouse(spark, f"{scratch}/strict"), Warehouse(spark, f"{scratch}/lenient")
    loaded = ingest.ingest_logs(strict, requests, files, NOW).loaded
    skipping = ingest.ingest_logs(lenient, requests, files, NOW, on_violation="skip_row").loaded
    top = strict.max_staging_id()
    rows = retries.retry_rejects(strict, NOW, TextLimits(100, 20, 200))
    pardoned = _rows(rows.where("reason = 'file_rejected'"), [*keys, *RECORD_FIELDS])
    assert pardoned == _rows(skipping.join(loaded, keys, "left_anti"), [*keys, *RECORD_FIELDS])
    ids = [r.id for r in rows.collect()]
    assert min(ids) > top and len(set(ids)) == len(ids)
    assert strict.staging().count() == loaded.count() + len(ids)
    assert retries.retry_rejects(strict, NOW, TextLimits(100, 20, 200)).isEmpty()


def test_retry_judges_each_record_alone_and_survives_a_stop(spark, scratch, monkeypatch):
    def record(**fields):
        return {"timestamp": "2025-09-01T10:00:00Z", "service": "cart", "level": "INFO"} | fields

    elements = [record(message=ODD_TEXT), record(service="s" * 51), record(service="s" * 101), record(level="l" * 20),
                record(level="l" * 21), record(endpoint="e" * 200), record(endpoint="e" * 201), record(service=None),
                record(status_code="x"), record(timestamp="never"), {"level": "INFO"}, 7]
    files = spark.createDataFrame([(1, "a", json.dumps(elements)), (2, "b", json.dumps([record()]))],
                                  "file_id bigint, path string, body string")
    requests = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c")], "request_id bigint, path string")
    wh = Warehouse(spark, f"{scratch}/wh")
    ingest.ingest_logs(wh, requests, files, NOW)

    def stop(*_):
        raise KeyboardInterrupt

    limits = TextLimits(100, 20, 200)
    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "finish_load", stop)
        with pytest.raises(KeyboardInterrupt):
            retries.retry_rejects(wh, NOW, limits)
    assert wh.staging().count() == 1
    got = _rows(retries.retry_rejects(wh, NOW, limits), ["request_id", "position", "reason"])
    valid = [(0, "file_rejected"), (1, "constraint"), (3, "constraint"), (5, "constraint")]
    assert got == [(request, *row) for request in (1, 2) for row in valid]
    assert wh.staging().count() == 9 and [r.message for r in wh.staging().collect()].count(ODD_TEXT) == 2
    assert retries.set_aside(wh).count() == 2 * (len(elements) - len(valid))
