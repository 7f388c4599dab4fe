"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from tests.frames import data_dir
from thermoline.plans import kafka_jobs, sensor_jobs, word_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsing_reads_two_columns_and_does_not_shuffle(spark):
    plan = _plan(sensor_jobs.parsed_readings(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan
    assert "Exchange" not in plan
    assert plan.count("split(") == 1


def test_routing_and_union_are_one_stage(spark):
    for job in (sensor_jobs.status_records, sensor_jobs.routes_union, sensor_jobs.mixed_records):
        assert "Exchange" not in _plan(job(spark, data_dir("sf0.001")))


def test_counts_aggregate_before_the_shuffle(spark):
    for df in (word_jobs.text_word_counts(spark, data_dir("sf0.001")), sensor_jobs.temperature_totals(spark, data_dir("sf0.001"))):
        plan = _plan(df)
        assert "partial_count" in plan or "partial_sum" in plan


def test_running_windows_are_keyed_by_bucket(spark):
    plan = _plan(sensor_jobs.temperature_running_sum(spark, data_dir("sf0.001")))
    assert "hashpartitioning(id" in plan and "_bucket" in plan
    window_lines = [line for line in plan.splitlines() if "Window [" in line]
    assert any("_bucket" in line.split("], [", 1)[-1] for line in window_lines)


def test_last_values_use_partial_aggregation(spark):
    plan = _plan(sensor_jobs.last_readings(spark, data_dir("sf0.001")))
    assert "partial_max_by" in plan


def _scans(df, table: str) -> int:
    return sum("FileScan" in line and f"{table}.parquet" in line for line in _plan(df).splitlines())


def test_merges_and_topic_reports_scan_once(spark):
    folder = data_dir("sf0.001")
    for job in (sensor_jobs.sql_table_after_upsert, sensor_jobs.hash_after_upsert, sensor_jobs.store_reconciliation):
        assert _scans(job(spark, folder), "reading_lines") == 1
    for job in (kafka_jobs.topic_quality, kafka_jobs.topic_partition_moves):
        assert _scans(job(spark, folder), "sensor_messages") == 1


def test_topic_parse_splits_each_message_once(spark):
    for job in (kafka_jobs.topic_readings, kafka_jobs.topic_rejects):
        optimized = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert optimized.count("split(") == 1


def test_rendering_readings_stays_in_the_jvm(spark):
    plan = _plan(sensor_jobs.rendered_readings(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "Exchange" not in plan
