"""Tests for physical plan properties that determine job performance at scale."""

import contextlib
import datetime as dt
import io
import re

import pytest

from spokehouse.operators import activity, availability, changes, feed, marts
from spokehouse.operators.rows import join_lookup
from spokehouse.queries.marts import station_scorecard
from spokehouse.session import materialized, workspace
from spokehouse.sources.dataset import load


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_plan_nodes(df, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", get_query_plan(df), re.MULTILINE))


@pytest.fixture
def staged(spark, small_sample):
    return load(spark, small_sample, "staged_readings")


@pytest.mark.parametrize(
    "operator",
    [
        marts.station_velocity,
        activity.truck_visits,
        availability.station_history,
        availability.stockout_episodes,
        availability.time_weighted_availability,
    ],
)
def test_per_station_operators_use_one_shuffle_and_no_python_udfs(staged, operator):
    result_df = operator(staged)
    assert count_plan_nodes(result_df, "Exchange") == 1
    assert "Python" not in get_query_plan(result_df)


def test_personas_reuse_velocity_partitioning(staged):
    assert (
        count_plan_nodes(
            marts.station_personas(marts.station_velocity(staged)), "Exchange"
        )
        == 1
    )


def test_latest_reading_uses_partial_aggregation_before_shuffle(staged):
    assert "partial_max" in get_query_plan(marts.station_health_latest(staged))


def test_lookup_against_aggregate_uses_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(0, 20_000, 1, 4).selectExpr(
        "id", "IF(id % 50 = 0, id, 1) AS key"
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_query_plan(joined_df)


def test_hourly_baseline_uses_predicate_pushdown_and_column_pruning(staged):
    plan = get_query_plan(marts.hourly_baseline(staged, dt.date(2025, 3, 31)))
    assert "LessThan(reported_at," in plan
    assert (
        "ReadSchema: struct<station_id:string,free_bikes:int,reported_at:timestamp>"
        in plan
    )


def test_feed_payloads_are_parsed_once_without_shuffle(spark, small_sample):
    snapshots_df = feed.normalize(load(spark, small_sample, "feed_payloads")).filter(
        "city = 'X' AND run_id = 7"
    )
    plan = get_query_plan(snapshots_df)
    assert (plan.count("parseJson("), count_plan_nodes(snapshots_df, "Exchange")) == (
        1,
        0,
    )
    assert "EqualTo(run_id,7)" in plan


def test_scorecard_scans_staging_once_per_required_mart(spark, small_sample):
    assert count_plan_nodes(station_scorecard(spark, small_sample), "Scan parquet") == 4


def test_cdc_messages_are_parsed_once_without_shuffle(spark, small_sample):
    parsed_df = changes.new_rows(load(spark, small_sample, "change_messages"))
    assert (
        get_query_plan(parsed_df).count("from_json("),
        count_plan_nodes(parsed_df, "Exchange"),
    ) == (1, 0)


def test_intermediate_results_are_written_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with workspace(session) as materialize:
        assert materialize(session.range(3)).count() == 3
        assert list(tmp_path.rglob("*.parquet"))
    assert not list(tmp_path.iterdir())
    assert all(
        str(tmp_path) in file for file in materialized(session.range(3)).inputFiles()
    )
