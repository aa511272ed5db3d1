"""Tests for Timeline window operations against a Python reference, with and without skew splitting."""

import itertools
import random

import pytest

from spokehouse.operators.timeline import Timeline
from tests.builders import make_df
from tests.comparing import assert_same_rows

SCHEMA = "key string, time int, value int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    random_rows = [
        {
            "key": rng.choice(["hot", "hot", None, f"rare{rng.randrange(30)}"]),
            "time": rng.choice([None, *range(40)]),
            "value": rng.choice([None, 1, 1, 1, 2]),
        }
        for _ in range(300)
    ]
    return random_rows + [{"key": "hot", "time": 20, "value": 1}] * 150


def _group_and_sort_by_key(rows: list[dict]) -> list[list[dict]]:
    def sort_key(row: dict) -> list:
        return [
            -1 if row[column] is None else row[column] for column in ("time", "value")
        ]

    return [
        sorted((r for r in rows if r["key"] == key), key=sort_key)
        for key in {r["key"] for r in rows}
    ]


def test_splits_only_skewed_keys(spark, crowded_spark, rows):
    assert Timeline.of(make_df(spark, SCHEMA, rows), ["key"]).crowded is None
    skewed_df = Timeline.of(make_df(crowded_spark, SCHEMA, rows), ["key"]).crowded
    assert {row.key for row in skewed_df.collect()} == {"hot", None}


def test_window_columns_match_python_reference(either_spark, rows):
    expected = []
    for group in _group_and_sort_by_key(rows):
        values = [None, *(row["value"] for row in group), None]
        for position, row in enumerate(group, 1):
            neighbors = {
                "prev_value": values[position - 1],
                "next_value": values[position + 1],
            }
            neighbors["upcoming_value"] = next(
                filter(None, values[position + 1 :]), None
            )
            running_sum = sum(value or 0 for value in values[: position + 1])
            aggregates = {
                "running_value": running_sum,
                "position": position,
                "length": len(group),
            }
            expected.append(row | neighbors | aggregates)
    timeline = Timeline.of(make_df(either_spark, SCHEMA, rows).repartition(4), ["key"])
    window_kwargs = dict.fromkeys(
        ["previous", "following", "upcoming", "running"], ["value"]
    )
    result = timeline.walk(["time"], **window_kwargs, numbered=True)
    assert_same_rows(result.rows(), expected)


def test_consecutive_runs_match_python_reference(either_spark, rows):
    expected = []
    for group in _group_and_sort_by_key(rows):
        runs = [
            list(run)
            for _, run in itertools.groupby(group, key=lambda row: row["value"])
        ]
        for run_number, run in enumerate(runs, 1):
            next_time = runs[run_number][0]["time"] if run_number < len(runs) else None
            expected.append(
                run[0]
                | {
                    "next_time": next_time,
                    "run_number": run_number,
                    "run_rows": len(run),
                }
            )
    timeline = Timeline.of(make_df(either_spark, SCHEMA, rows).repartition(4), ["key"])
    assert_same_rows(
        timeline.runs(["time", "value"], same=["value"], following=["time"]).rows(),
        expected,
    )


def test_duplicate_rows_are_distributed_across_partitions(crowded_spark):
    duplicates_df = crowded_spark.range(0, 400, 1, 4).selectExpr(
        "'hot' AS key", "1 AS time", "1 AS value"
    )
    skewed_df = (
        Timeline.of(duplicates_df, ["key"]).walk(["time"], numbered=True).crowded
    )
    assert len(skewed_df.inputFiles()) == 4
    assert sorted(row.position for row in skewed_df.collect()) == list(range(1, 401))
