"""Tests for the historical tables: the star schema and the weekly spend ledger."""

import pytest

from adlogs.errors import DataError
from adlogs.operators.ad_days import get_valid_records
from adlogs.plans import sql, star_schema
from adlogs.plans.weekly_close import SPEND_LEDGER, close_spend_ledger, close_weeks
from adlogs.schema import LOG_COLUMNS, TARGETING_COLUMNS
from tests.compare import assert_matches_sql
from tests.rows import export, feed, march, record, values


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_surrogate_keys_map_one_to_one_to_dimension_members(spark, either_source):
    facts_df = star_schema.build_star_schema(spark, either_source)
    without_keys_df = facts_df.drop("campaign_key", "audience_key")
    assert_matches_sql(without_keys_df, either_source, sql.DESCRIBED_FACTS)
    for dimension in star_schema.DIMENSIONS:
        rows = set(values(facts_df, dimension.key, *dimension.attributes))
        assert (
            len(rows)
            == len({row[0] for row in rows} - {None})
            == len({row[1:] for row in rows})
        )


def test_surrogate_keys_are_stable_and_missing_member_is_detected(spark, warehouse):
    campaign_dim = warehouse.table("campaign_dimension")
    for load_no, fb_campaign_ids in [(1, [5]), (2, [7, None, 5]), (2, [1])]:
        logs_df = export(
            spark, *({"fb_campaign_id": fb_id} for fb_id in fb_campaign_ids)
        )
        star_schema.load_export(logs_df, load_no, warehouse)
    assert values(campaign_dim.read().orderBy("campaign_key"), "fb_campaign_id") == [
        5,
        None,
        7,
        1,
    ]
    facts_df = warehouse.read(star_schema.AD_FACTS)
    assert sorted(values(facts_df, "load_no", "campaign_key")) == [(1, 1), (2, 4)]
    campaign_dim.replace(campaign_dim.read().filter("campaign_key != 4"))
    with pytest.raises(DataError, match="0 members with the key 4"):
        star_schema.check_referential_integrity(facts_df, warehouse)


def test_load_scans_export_once_for_dimensions_and_once_for_facts(spark, warehouse):
    logs_df, rows_read = with_read_counter(
        export(spark, {}, {"fb_campaign_id": 5}, {"interest": 8})
    )
    assert star_schema.load_export(logs_df, 1, warehouse) == 3
    assert rows_read.value == 2 * 3


def test_integrity_check_validates_both_dimensions_in_one_fact_scan(spark, warehouse):
    star_schema.load_export(export(spark, {}, {"interest": 8}), 1, warehouse)
    facts_df, rows_read = with_read_counter(warehouse.read(star_schema.AD_FACTS))
    star_schema.check_referential_integrity(facts_df, warehouse)
    assert rows_read.value == 2
    null_key_df = facts_df.selectExpr("bigint(NULL) AS campaign_key", "audience_key")
    with pytest.raises(
        DataError, match="campaign_dimension has 0 members with the key None"
    ):
        star_schema.check_referential_integrity(null_key_df, warehouse)
    audience_dim = warehouse.table("audience_dimension")
    audience_dim.append(audience_dim.read().filter("audience_key = 2"))
    with pytest.raises(
        DataError, match="audience_dimension has 2 members with the key 2"
    ):
        star_schema.check_referential_integrity(facts_df, warehouse)


def test_dimension_without_new_members_is_not_republished(spark, warehouse):
    for load_no, interest in [(1, 7), (2, 8), (2, 8)]:
        star_schema.load_export(
            export(spark, {"interest": interest}), load_no, warehouse
        )
    assert [warehouse.table(dim.name).version() for dim in star_schema.DIMENSIONS] == [
        1,
        2,
    ]


def test_load_handles_empty_exports_null_members_and_duplicate_rows(spark, warehouse):
    assert star_schema.load_export(export(spark), 1, warehouse) == 0
    assert star_schema.read_denormalised_facts(warehouse).count() == 0
    null_keys = dict.fromkeys(("ad_id", *TARGETING_COLUMNS))
    logs_df = export(
        spark, {}, null_keys, null_keys, dict.fromkeys(LOG_COLUMNS), {"clicks": -1}
    )
    for load_no, export_df in [(2, logs_df), (2, logs_df), (3, export(spark))]:
        star_schema.load_export(export_df, load_no, warehouse)
    facts_df = star_schema.read_denormalised_facts(warehouse).orderBy("ad_id")
    assert [fact[:9] for fact in facts_df.collect()] == [
        (2, None, 1, 2, None, None, "nan", "Other", "NA"),
        (2, None, 1, 2, None, None, "nan", "Other", "NA"),
        (2, 1, 2, 1, 10, 100, "30-34", "Male", "7"),
    ]


def test_load_can_be_retried_after_failing_between_dimensions(spark, warehouse):
    campaign_df = spark.sql(
        "SELECT 4L AS campaign_key, 10L AS campaign_id, 100L AS fb_campaign_id"
    )
    warehouse.table("campaign_dimension").append(campaign_df)
    star_schema.load_export(export(spark, {}, {"fb_campaign_id": 5}), 1, warehouse)
    facts_df = warehouse.read(star_schema.AD_FACTS)
    assert sorted(values(facts_df, "ad_id", "campaign_key", "audience_key")) == [
        (1, 4, 1),
        (2, 5, 1),
    ]


def test_reassigned_spend_credits_old_campaign_and_debits_new_one(spark, warehouse):
    initial = [
        record(1, day=4, spent=1.005),
        record(2, day=5, spent=2),
        record(3, day=5, spent=3),
    ]
    reassigned = record(4, day=4, delay=6, spent=1.5, xyz_campaign_id=None)
    unchanged = record(5, day=5, delay=13, spent=3)
    records_df = get_valid_records(
        feed(spark, *initial, *initial, reassigned, unchanged)
    )
    cutoffs = [march(1), march(9), march(9), None, None]
    assert [close_weeks(records_df, warehouse, cutoff) for cutoff in cutoffs] == [
        0,
        1,
        0,
        2,
        0,
    ]
    assert set(map(tuple, warehouse.read(SPEND_LEDGER).collect())) == {
        (march(3), 10, march(3), 401, 401),
        (march(10), 10, march(3), -101, 300),
        (march(10), None, march(3), 150, 150),
    }


def test_incremental_ledger_close_matches_full_close(spark, small_source, warehouse):
    initial_files = close_spend_ledger(
        spark, small_source, warehouse.root, march(20)
    ).inputFiles()
    ledger_df = close_spend_ledger(spark, small_source, warehouse.root)
    assert set(initial_files) < set(ledger_df.inputFiles())
    assert_matches_sql(ledger_df, small_source, sql.SPEND_LEDGER)
