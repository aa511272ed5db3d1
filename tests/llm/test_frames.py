import random

from pyspark.sql import functions as F

from spokehouse.llm.frames import find_connected_components
from spokehouse.operators.rows import bitmap_anti_join, bitmap_semi_join
from spokehouse.llm.sampling import sample_labelled_texts
from spokehouse.session import materialized, work_folder
from tests.llm.corpora import (
    connected_components,
    make_docs_df,
    sort_rows,
    make_labels_df,
    generate_prose,
)


def test_connected_components_converge_quickly_on_long_paths_and_stars(spark):
    rng, materialized_dfs = random.Random(4), []
    edges = [(node, node + 1) for node in range(200)] + [
        (500, leaf) for leaf in range(400, 600)
    ]
    edges += [(rng.randrange(700, 800), rng.randrange(800, 900)) for _ in range(80)]

    def materialize_and_track(df):
        materialized_dfs.append(materialized(df))
        return materialized_dfs[-1]

    actual = dict(
        find_connected_components(
            spark.createDataFrame(edges, "node long, other long"), materialize_and_track
        ).collect()
    )
    expected = connected_components(900, edges)
    assert actual.keys() == {node for edge in edges for node in edge}
    assert all(
        expected[node] == expected[component] for node, component in actual.items()
    )
    assert len(set(actual.values())) == len({expected[node] for node in actual})
    assert len(materialized_dfs) < 2 * 14


def test_bitmap_semi_join_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(100_000).select(F.nullif("id", F.lit(0)).alias("id"))
    keys = df.filter("id % 100 = 0 OR id IS NULL")
    actual_ids = {row.id for row in bitmap_semi_join(df, keys, ["id"]).collect()}
    assert {None, *range(100, 100_000, 100)} <= actual_ids and len(actual_ids) < 1020


def test_bitmap_semi_and_anti_joins_are_complementary(spark):
    df = spark.range(1000).select(F.nullif("id", F.lit(0)).alias("id"))
    keys = df.filter("id % 100 = 0")
    combined = bitmap_semi_join(df, keys, ["id"]).union(
        bitmap_anti_join(df, keys, ["id"])
    )
    assert sort_rows(combined.collect()) == sort_rows(df.collect())


def test_sampling_respects_limits_and_deduplicates_texts(spark):
    rows = [(doc_id, generate_prose(min(doc_id, 40), 100)) for doc_id in range(100)]
    docs = make_docs_df(spark, rows)
    labels = make_labels_df(spark, [(doc_id, 1) for doc_id in range(100)])
    with work_folder(spark) as folder:
        row_limited_texts = [
            row.text
            for row in sample_labelled_texts(docs, labels, 30, 10**6, folder).collect()
        ]
        byte_limited_texts = [
            row.text
            for row in sample_labelled_texts(docs, labels, 100, 5000, folder).collect()
        ]
    assert 5 < len(row_limited_texts) == len(set(row_limited_texts)) <= 30
    assert 4000 < len("".join(byte_limited_texts).encode()) <= 5000
