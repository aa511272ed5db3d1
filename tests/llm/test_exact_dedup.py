import hashlib
from collections import defaultdict

import pytest

from spokehouse.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_docs_df,
    sort_rows,
    with_clashing_columns,
)


def reference_exact_dedup(rows, select_keep_id):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, ids in groups.items():
        keep_id = select_keep_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for i, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), i == ids.index(keep_id), hashlib.sha256(
                text
            ).hexdigest()


@pytest.mark.parametrize(
    "keep, pick, fan_in", [("smallest", min, 2), ("largest", max, 3)]
)
def test_multi_round_dedup_matches_direct_grouping(spark, keep, pick, fan_in):
    session = spark.newSession()
    # Prevent Spark from combining several small files into one partition.
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    rows = EDGE_CASE_ROWS + [(100 + i, f"Text {i % 170}") for i in range(600)]
    rows += [
        (-1000 - i, "One Hot Text" if i % 2 else "one hot text") for i in range(300)
    ]
    actual = find_exact_duplicates(
        with_clashing_columns(make_docs_df(session, rows, partitions=7)),
        keep,
        fan_in=fan_in,
    )
    assert sort_rows(actual.collect()) == sort_rows(reference_exact_dedup(rows, pick))


@pytest.mark.parametrize(
    "ignore_case, keepers", [(True, [1, 1, 3, 4]), (False, [1, 2, 3, 4])]
)
def test_ignore_case_applies_only_to_ascii_letters(spark, ignore_case, keepers):
    docs = make_docs_df(
        spark, [(1, "Été X"), (2, "Été x"), (3, "été x"), (4, "été x ")]
    )
    actual = find_exact_duplicates(docs, ignore_case=ignore_case).collect()
    assert [row.keep_id for row in sorted(actual)] == keepers


def test_hash_collision_raises_error(spark, monkeypatch):
    monkeypatch.setattr(
        "spokehouse.llm.exact_dedup._key", lambda text: len(text).to_bytes(48)
    )
    with pytest.raises(ValueError, match="Different texts"):
        find_exact_duplicates(make_docs_df(spark, [(1, "one"), (2, "two")]))


def test_empty_input_produces_no_groups(spark):
    assert find_exact_duplicates(make_docs_df(spark, [])).collect() == []
