"""Test the skew-handling operators and the query plan properties that job performance relies on."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adlogs.errors import DataError
from adlogs.learning import click_rate, factors, interests
from adlogs.operators import rules
from adlogs.operators.components import connected_components
from adlogs.operators.frames import collect_bounded, create_local_df
from adlogs.operators.joins import (
    BROADCAST_BYTES_SETTING,
    broadcast_if_small,
    join_null_safe,
)
from adlogs.operators.ranking import with_row_numbers, with_running_totals
from adlogs.operators.skew import split_hot_keys
from adlogs.quality.csv_audit import csv_malformed_lines, build_file_report
from adlogs.quality.export_changes import export_diff
from adlogs.quality.repair import lenient_data_model
from adlogs.reports.audiences import cube
from adlogs.reports.campaigns import top_ads_per_campaign
from adlogs.reports.feed import report_gaps
from adlogs.sources.csv_export import CsvExport
from tests.rows import staging, values


@pytest.fixture
def plan_of(setting):
    """Provide a function that executes a DataFrame and returns its final physical plan."""
    setting("spark.sql.maxMetadataStringLength", 10_000)

    def get_executed_plan(df) -> str:
        df.collect()
        return (
            df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        )

    return get_executed_plan


def estimated_bytes(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    rng = random.Random(1)
    groups = ["hot"] * 5 + [None] * 3 + ["a", "z"]
    rows = [(rng.choice(groups), key, rng.randrange(-5, 9)) for key in range(400)]
    df = create_local_df(spark, rows, "name string, key int, weight int")
    result = with_running_totals(df, ["name"], [F.desc("key")], ["weight"])
    totals, running_totals = Counter(), {}
    for name, key, weight in reversed(rows):
        totals[name] += weight
        running_totals[key] = totals[name]
    expected = [(key, running_totals[key], totals[name]) for name, key, _ in rows]
    assert sorted(values(result, "key", "running_weight", "group_weight")) == expected


def test_row_numbers_are_stable_after_shuffle_data_loss(spark, many_partitions):
    df = spark.range(0, 3000, 1, 3).selectExpr(
        "if(id % 3 = 0, id % 7, 0) AS name", "id"
    )
    numbered = with_row_numbers(df, ["name"], [F.desc("id")])
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    counts, expected = Counter(), []
    for name, row_id in reversed(df.collect()):
        counts[name] += 1
        expected.append((row_id, counts[name]))
    assert sorted(values(numbered, "id", "position")) == sorted(expected)


def test_connected_components_handle_long_chains_and_star_graphs(spark):
    chain = [(node, node + 1) for node in range(100)]
    star = [(-1, node) for node in range(1000, 1300)]
    edges = create_local_df(
        spark, [*chain, *star, *star, (500, 500)], "a bigint, b bigint"
    )
    components = connected_components(edges)
    assert estimated_bytes(components) < 10**100
    component_stats = components.groupBy("leader").agg(F.min("node"), F.count("*"))
    assert sorted(row[1:] for row in component_stats.collect()) == [
        (-1, 301),
        (0, 101),
        (500, 1),
    ]


def test_size_estimates_do_not_grow_between_sweeps(spark, monkeypatch):
    monkeypatch.setattr(factors, "MAX_WINDOWED_CELLS", 0)
    fit = factors.FactorFit(
        staging(spark, {}), ["age", "gender"], "clicks", "impressions"
    )
    fit.sweep()
    assert estimated_bytes(fit.cells) < 10**6


def test_scoring_with_large_model_shuffles_only_by_campaign(spark, setting, plan_of):
    logs = staging(spark, *({"xyz_campaign_id": n} for n in range(500)))
    model = click_rate.fit_click_rates(logs)
    setting(BROADCAST_BYTES_SETTING, 2000)
    plan = plan_of(click_rate.with_predicted_rate(logs, model))
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (3, 1)
    assert plan.count("Exchange hashpartitioning") == 2


def test_rules_on_same_columns_share_scans(spark, small_source, monkeypatch, plan_of):
    queries, union_all = [], rules.union_all
    monkeypatch.setattr(
        rules, "union_all", lambda dfs: queries.append(union_all(dfs)) or queries[-1]
    )
    table = spark.read.parquet(f"{small_source}/ad_staging.parquet")
    base_rules = [
        rules.Rule("unique", ("gender",)),
        rules.Rule("duplicate_key", ("ad_id", "age")),
    ]
    extra_rules = [
        rules.Rule("accepted_values", ("gender",), accepted=(code,)) for code in "mfo"
    ]
    extra_rules += [
        rules.Rule("duplicate_key", cols) for cols in (("gender",), ("age", "ad_id"))
    ]
    rules.evaluate_rules(table, base_rules)
    rules.evaluate_rules(table, base_rules + extra_rules)
    assert [plan_of(query).count("FileScan") for query in queries] == [2, 2]


def test_small_lookup_is_broadcast(spark, setting, plan_of):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(spark.range(100).join(broadcast_if_small(spark.range(10)), "id"))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_large_lookup_with_hot_key_uses_skew_join(spark, setting, plan_of):
    setting(BROADCAST_BYTES_SETTING, 100)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    df = spark.range(0, 5000, 1, 4).selectExpr(
        "if(id % 20 = 0, id, NULL) AS key", "hash(id) n"
    )
    joined = join_null_safe(df, broadcast_if_small(df.groupBy("key").count()), ["key"])
    assert "SortMergeJoin(skew=true)" in plan_of(joined)
    assert joined.count() == 5000


def test_file_report_uses_skew_join_when_headers_exceed_broadcast_limit(
    spark, setting, plan_of
):
    setting(BROADCAST_BYTES_SETTING, 100)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    files = spark.range(20).selectExpr(
        "id AS file_id", "'a.csv' AS file_name", "'ad_id' AS header"
    )
    lines = spark.range(0, 5000, 1, 4).selectExpr(
        "id AS line_id", "if(id < 20, id, 0) AS file_id", "string(hash(id)) AS line"
    )
    assert "SortMergeJoin(skew=true)" in plan_of(
        build_file_report(CsvExport(files, lines))
    )


@pytest.mark.parametrize("hot_key", [-1, None])
def test_split_hot_keys_isolates_hot_key_without_losing_rows(spark, hot_key):
    key = F.when(F.col("id") % 5 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    df = spark.range(20_000).select(key.alias("key"))
    non_hot, hot = (
        Counter(values(subset, "key")) for subset in split_hot_keys(df, "key")
    )
    assert non_hot + hot == Counter(values(df, "key")) and not non_hot & hot
    assert hot[hot_key] == 4000 and hot.total() < 5000


def test_export_diff_shuffles_once_without_hot_keys(spark, medium_source, plan_of):
    plan = plan_of(export_diff(spark, medium_source))
    assert [plan.count(node) for node in ("FileScan", "Exchange ", "Sort [")] == [
        2,
        1,
        1,
    ]


def test_cube_shuffles_and_sorts_ads_once_with_many_null_ids(spark, plan_of):
    null_id_rows = [{"ad_id": None, "interest": str(i % 200)} for i in range(2000)]
    plan = plan_of(cube(staging(spark, *[{}] * 4000, *null_id_rows)))
    assert [
        plan.count(node) for node in ("Exchange hashpartitioning(ad_id", "Sort [")
    ] == [1, 1]


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(DataError, match="more than 2 things"):
        collect_bounded(spark.range(3), 2, "things")


def test_top_ads_are_limited_before_shuffle(spark, small_source, plan_of):
    plan = plan_of(top_ads_per_campaign(spark, small_source))
    assert re.search(r"WindowGroupLimit .*, 5, Partial", plan)


@pytest.mark.parametrize("query", [top_ads_per_campaign, report_gaps])
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_source, plan_of, query
):
    plan = plan_of(query(spark, small_source))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert (
        "IsNotNull(ad_id)" in pushed_filters
        and "GreaterThanOrEqual(clicks,0)" in pushed_filters
    )
    assert "string" not in read_schema


def test_lenient_data_model_avoids_shuffles_and_python_udfs(
    spark, small_source, plan_of
):
    assert not re.search(
        "Exchange|Python", plan_of(lenient_data_model(spark, small_source))
    )


def test_csv_lines_are_split_once_and_never_shuffled(spark, small_source, plan_of):
    plan = plan_of(csv_malformed_lines(spark, small_source))
    assert plan.count("split(") == 1
    assert not re.search("Exchange hashpartitioning|Python", plan)


@pytest.mark.parametrize("widest", [3, 200])
def test_partial_interest_scores_are_ranked_without_shuffle(spark, plan_of, widest):
    narrow = spark.range(300).selectExpr(
        "id AS campaign_id",
        "explode(array(id % 20, (id + 1) % 20, (id + 7) % 20)) AS interest",
    )
    broad = spark.range(widest).selectExpr("-1L AS campaign_id", "id AS interest")
    last_stage = plan_of(interests.suggest_interests(narrow.union(broad))).split(
        "Exchange"
    )[0]
    assert "similarity" in last_stage
