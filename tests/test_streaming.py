"""Test that streams produce the same tables regardless of micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from adlogs.plans.folding import COMPACTION_SETTING
from adlogs.sources.tables import Table
from adlogs.streaming import (
    ad_totals,
    alerts,
    csv_lines,
    day_metrics,
    monitor,
    record_log,
    sql,
)
from adlogs.streaming.runner import BATCH_BYTES_SETTING, append_once
from tests import odd_data
from tests.compare import assert_matches_sql
from tests.rows import feed, march, record, values

# Map each stream to its input table and the reference SQL for its final output.
STREAMS = {
    csv_lines.stream_csv_to_staging: ("export_lines", sql.STAGED_LINES),
    record_log.stream_clean_reports: ("ad_reports", sql.CLEAN_REPORTS),
    day_metrics.stream_campaign_day_metrics: ("ad_reports", sql.CAMPAIGN_DAY_METRICS),
    ad_totals.stream_ad_totals: ("ad_reports", sql.AD_TOTALS),
    monitor.stream_quality_monitor: ("ad_reports", sql.FEED_QUALITY),
    alerts.stream_spend_spikes: ("ad_reports", sql.SPEND_ALERTS),
}


@contextmanager
def crash_after_next_write():
    """Fail a micro-batch after one table commits, before the other tables and the checkpoint do."""
    original_commit = Table.commit

    def commit_and_crash(table, commit):
        original_commit(table, commit)
        raise OSError("lost the cluster")

    with mock.patch.object(Table, "commit", commit_and_crash):
        with pytest.raises(StreamingQueryException, match="lost the cluster"):
            yield


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_stream_resumes_without_losing_or_duplicating_rows(
    spark, warehouse, tmp_path, stream
):
    input_name, expected_sql = STREAMS[stream]
    tables = odd_data.make_edge_case_inputs()
    input_table = tables.pop(input_name)
    source = odd_data.write_source(tmp_path, tables)
    input_dir = tmp_path / f"{input_name}.parquet"
    input_dir.mkdir()
    midpoint = input_table.num_rows // 2

    pq.write_table(input_table.slice(midpoint), input_dir / "first.parquet")
    assert_matches_sql(stream(spark, source, warehouse.root), source, expected_sql)
    pq.write_table(input_table.slice(0, midpoint), input_dir / "second.parquet")
    with crash_after_next_write():
        stream(spark, source, warehouse.root)
    assert_matches_sql(stream(spark, source, warehouse.root), source, expected_sql)


def test_running_stream_processes_backlog_in_multiple_batches(
    spark, warehouse, tmp_path, setting
):
    setting(BATCH_BYTES_SETTING, 1)
    records = odd_data.make_edge_case_inputs()["ad_reports"]
    input_dir = tmp_path / "ad_reports.parquet"
    input_dir.mkdir()
    for start in range(3):
        pq.write_table(records[start::3], input_dir / f"{start}.parquet")
    with ThreadPoolExecutor(1) as pool:
        args = (spark, str(tmp_path), warehouse.root)
        future = pool.submit(ad_totals.stream_ad_totals, *args, every="1 second")
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        query.processAllAvailable()
        query.stop()
    assert ad_totals.AD_TOTALS.table(warehouse).version() == 3
    assert_matches_sql(future.result(), str(tmp_path), sql.AD_TOTALS)


def test_compaction_after_every_batch_preserves_alerts(
    spark, warehouse, tmp_path, setting
):
    setting(COMPACTION_SETTING, 1)
    records = odd_data.make_edge_case_inputs()["ad_reports"]
    for batch_id in range(4):
        alerts.update_alerts(
            spark.createDataFrame(records[batch_id::4]), batch_id, warehouse
        )
    source = odd_data.write_source(tmp_path, {"ad_reports": records})
    assert_matches_sql(warehouse.read(alerts.SPEND_ALERTS), source, sql.SPEND_ALERTS)


def test_stream_supports_single_file_source(spark, odd_source, warehouse):
    staged = csv_lines.stream_csv_to_staging(spark, odd_source, warehouse.root)
    assert_matches_sql(staged, odd_source, sql.STAGED_LINES)
    reasons = values(
        warehouse.read(csv_lines.QUARANTINED_LINES).orderBy("line_id"), "reason"
    )
    malformed = ["unclosed_quote", "too_many_fields", *["bad_number"] * 4]
    assert reasons == ["bad_header"] * 2 + malformed


def test_line_with_unknown_file_is_quarantined(spark, odd_source, warehouse):
    lines = spark.sql("SELECT 1L AS line_id, 404L AS file_id, '1,2' AS line")
    csv_lines.load_lines(odd_source, lines, 0, warehouse)
    quarantined = warehouse.read(csv_lines.QUARANTINED_LINES)
    assert values(quarantined, "reason", "line") == [("unknown_file", "1,2")]


def test_allowed_lateness_is_seven_full_days_after_report_date(spark, warehouse):
    on_time = record(1, day=1, delay=7.999)
    late = record(2, day=1, delay=8, clicks=99)
    day_metrics.update_day_metrics(feed(spark, on_time, late, late), 0, warehouse)
    day_metrics.update_day_metrics(feed(spark, late), 1, warehouse)
    assert values(day_metrics.DAY_METRICS.read(warehouse), "total_clicks") == [10]
    assert values(warehouse.read(day_metrics.LATE_RECORDS), "record_id") == [2]


def test_alert_is_retracted_when_earlier_day_is_restated(spark, warehouse):
    baseline = [record(day, day, spent=1.0) for day in (1, 2, 3)]
    alerts.update_alerts(
        feed(spark, *baseline, record(8, day=8, spent=3.01)), 0, warehouse
    )
    result = warehouse.read(alerts.SPEND_ALERTS).collect()
    assert [tuple(row) for row in result] == [(10, march(8), 301, 3, 300)]
    alerts.update_alerts(
        feed(spark, record(9, day=1, delay=20, spent=1.01)), 1, warehouse
    )
    assert warehouse.read(alerts.SPEND_ALERTS).collect() == []


def test_alert_stays_open_when_only_later_days_change(spark, warehouse):
    baseline = [record(day, day, spent=1.0) for day in (1, 2, 3)]
    alerts.update_alerts(
        feed(spark, *baseline, record(4, day=4, spent=5.0)), 0, warehouse
    )
    alerts.update_alerts(feed(spark, record(8, day=8, spent=6.01)), 1, warehouse)
    result = values(
        warehouse.read(alerts.SPEND_ALERTS), "report_date", "base_days", "base_cents"
    )
    assert sorted(result) == [(march(4), 3, 300), (march(8), 4, 800)]


def test_append_once_detects_lost_checkpoint(spark, warehouse):
    table = warehouse.table("log")
    append_once(table, spark.range(1), batch_id=5)
    with pytest.raises(RuntimeError, match="checkpoint"):
        append_once(table, spark.range(1), batch_id=0)
