"""Plan shapes: pushed filters, pruned columns, Python only in the tokenizer."""

import datetime as dt

from logfold.plans import jobs


def _formatted(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_staging_questions_push_filters_and_prune_columns(spark, data_dir, capsys):
    folder = f"{data_dir}/sf0.001"
    plan = _formatted(jobs.weekly_top_error_services(spark, folder, dt.date(2025, 10, 31)), capsys)
    assert "EqualTo(level,ERROR)" in plan
    assert "GreaterThanOrEqual(timestamp," in plan
    assert "ReadSchema: struct<timestamp:timestamp_ntz,service:string,level:string>" in plan
    assert "TakeOrderedAndProject" in plan
    for job in (jobs.service_health, jobs.daily_error_counts, jobs.error_report):
        text = _formatted(job(spark, folder), capsys)
        assert "Python" not in text and "MapInArrow" not in text


def test_health_for_one_day_reads_only_that_day(spark, data_dir, capsys):
    plan = _formatted(jobs.health_report_from_staging(spark, f"{data_dir}/sf0.001", dt.date(2025, 10, 15)), capsys)
    assert "GreaterThanOrEqual(timestamp,2025-10-15T00:00)" in plan
    assert "LessThan(timestamp,2025-10-16T00:00)" in plan
    assert "message" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_file_jobs_run_python_only_in_the_tokenizer(spark, data_dir, capsys):
    plan = _formatted(jobs.project_log_fields(spark, f"{data_dir}/sf0.001"), capsys)
    assert plan.count("MapInArrow (") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<file_id:bigint,body:string>" in plan
