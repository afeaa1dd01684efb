"""Tests for CLI commands and exit codes."""

import pytest

from adlogs.cli import main
from adlogs.plans.ad_days import read_ad_days
from adlogs.plans.feed_metrics import FEED_METRICS
from adlogs.plans.quarantine import QUARANTINE
from adlogs.plans.staging import load_logs
from adlogs.queries import find_queries
from adlogs.schema import LOG_COLUMNS
from adlogs.sources.warehouse import CAMPAIGN_METRICS
from tests.rows import export, feed, march, record, values


@pytest.fixture
def run(spark, warehouse):
    return lambda *args: main([*args, "--warehouse", warehouse.root])


def test_refresh_steps_run_individually(run, warehouse, tmp_path, capsys):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        ",".join(LOG_COLUMNS) + "\n1,10,100,30-34,M,7,1000,10,12.5,2,1\n"
    )
    assert run("check-staging") == 1
    assert run("load-staging", "--csv", str(csv_path)) == 0
    for step in ("check-staging", "build-data-model", "build-campaign-metrics"):
        assert run(step) == 0
    assert values(warehouse.read(CAMPAIGN_METRICS), "gender", "spent_rate") == [
        ("Male", 1.25)
    ]
    assert run("describe", CAMPAIGN_METRICS) == 0
    assert "Money paid per click" in capsys.readouterr().out


def test_failed_quality_check_exits_with_code_one(run, odd_source):
    assert (
        run("check-staging", "--table", f"staging={odd_source}/ad_staging.parquet") == 1
    )
    assert run("refresh", "--logs", f"{odd_source}/ad_logs.parquet") == 1


def test_salvage_refresh_output_is_registered_and_documented(
    run, spark, warehouse, tmp_path, capsys
):
    lines = [
        f"{ad},10,100,30-34,{gender},7,4321,10,12.5,2,1"
        for ad, gender in enumerate("FX")
    ]
    (tmp_path / "whole.csv").write_text("\n".join([",".join(LOG_COLUMNS), *lines]))
    (tmp_path / "ids only.csv").write_text(
        "ad_id,xyz_campaign_id,fb_campaign_id\n2,10,100"
    )
    assert (
        run(
            "refresh",
            "--csv",
            f"{tmp_path}/*.csv",
            "--salvage",
            "--database",
            "salvaged",
        )
        == 0
    )
    assert values(spark.table(f"salvaged.{CAMPAIGN_METRICS}"), "gender") == ["Female"]
    assert sorted(values(warehouse.read(QUARANTINE), "ad_id")) == [1, 2]
    assert run("reconcile") == 0
    assert capsys.readouterr().out.count("4321") == 5
    assert run("report") == run("document") == 0
    assert values(warehouse.read("report_pages"), "impressions") == [4321] * 14
    assert all(values(warehouse.read("data_dictionary"), "description"))


def test_merges_delivery_and_backfills_one_day(run, spark, warehouse, tmp_path, capsys):
    delivery = str(tmp_path / "delivery")
    feed(
        spark, record(1, day=1), record(2, day=1, clicks=3), record(3, day=2)
    ).write.save(delivery)
    assert run("merge", "--delivery", delivery) == 0
    assert sorted(values(read_ad_days(warehouse), "record_id")) == [2, 3]
    assert values(FEED_METRICS.read(warehouse), "total_clicks") == [13]
    date_args = ("--first-day", "2025-03-01", "--last-day", "2025-03-01")
    for _ in range(2):
        assert run("backfill", "--feed", delivery, *date_args) == 0
    assert values(warehouse.read("campaign_days"), "total_clicks") == [3]
    assert run("expose", "campaign_days", "--database", "days") == 0
    assert values(spark.table("days.campaign_days"), "report_date") == [march(1)]
    (tmp_path / "warehouse/campaign_days/_data/write=of-a-crash").mkdir()
    assert run("unused", "campaign_days") == 0
    assert capsys.readouterr().out.rpartition("/")[2] == "write=of-a-crash\n"


def test_backfill_query_accepts_dates_and_preserves_other_days(
    run, spark, warehouse, tmp_path
):
    def run_backfill(day: int, clicks: int) -> None:
        records = [record(n, n, delay=40, clicks=clicks) for n in (1, 2)]
        feed(spark, *records).write.save(f"{tmp_path}/{day}/ad_reports.parquet")
        date_args = ("--first-day", f"2025-03-0{day}", "--last-day", f"2025-03-0{day}")
        assert (
            run(
                "query",
                "backfill_report_days",
                "--source",
                f"{tmp_path}/{day}",
                *date_args,
            )
            == 0
        )

    run_backfill(day=1, clicks=5)
    run_backfill(day=2, clicks=6)
    assert sorted(values(warehouse.read("campaign_days"), "total_clicks")) == [5, 6]
    with pytest.raises(SystemExit):
        run("query", "wasted_spend", "--first-day", "2025-03-01")


def test_zero_byte_export_exits_with_code_one_and_preserves_tables(
    run, warehouse, tmp_path
):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        ",".join(LOG_COLUMNS) + "\n1,10,100,30-34,M,7,1000,10,12.5,2,1\n"
    )
    assert run("refresh", "--csv", str(csv_path), "--min-rows", "2") == 1
    assert run("refresh", "--csv", str(csv_path)) == 0
    csv_path.write_text("")
    assert run("refresh", "--csv", str(csv_path)) == 1
    assert (
        warehouse.read("staging").count()
        == warehouse.read(CAMPAIGN_METRICS).count()
        == 1
    )


def test_compaction_preserves_rows_and_last_batch_id(run, spark, warehouse):
    table = warehouse.table("lines")
    for batch_id in range(2):
        table.append(spark.range(2), batch_id)
    assert run("compact", "lines") == 0
    assert (len(table.folders()), table.read().count(), table.position()) == (1, 4, 1)


def test_csv_audit_reports_file_name_and_line_number(run, warehouse, tmp_path):
    (tmp_path / "desk.csv").write_text("ad_id,clicks\n1,2\n\n3,many\n")
    assert run("audit-csv", "--csv", str(tmp_path / "*.csv")) == 0
    (row,) = warehouse.read("csv_malformed_lines").collect()
    assert row.file_name.endswith("desk.csv") and (row.line_id, row.line) == (
        4,
        "3,many",
    )


def test_query_result_is_published_under_query_name(run, warehouse, odd_source):
    assert run("query", "wasted_spend", "--source", odd_source) == 0
    assert "wasted_share" in warehouse.read("wasted_spend").columns


def test_query_without_source_reads_last_two_loads(run, spark, warehouse):
    load_logs(export(spark, {}, {}), warehouse)
    assert run("query", "export_diff") == 1
    load_logs(export(spark, {}, {"ad_id": 3}, {"ad_id": 3}), warehouse)
    assert run("query", "export_diff") == run("query", "duplicate_key_groups") == 0
    changes = values(warehouse.read("export_diff"), "ad_id", "change")
    assert sorted(changes) == [(2, "removed"), (3, "added")]
    assert values(warehouse.read("duplicate_key_groups"), "ad_id") == [3]
    assert run("query", "report_gaps") == 1


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(find_queries())
    assert all(line.endswith(".") for line in lines)
