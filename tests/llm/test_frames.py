"""Tests for joining wide rows to a lookup table that matches only a few of them."""

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id

from flightstate.llm import frames
from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_column, collect_tuples


@pytest.mark.parametrize(
    ("broadcast_bytes", "bitmap_words"), [(2**20, 4), (0, 4), (0, 1)]
)
def test_all_join_strategies_return_same_rows(
    spark, monkeypatch, broadcast_bytes, bitmap_words
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(frames, "BITMAP_WORDS", bitmap_words)
    ids = [None, 0, *range(300)]
    values = {n: f"value {n}" for n in range(0, 300, 3)}
    df = with_conflicting_columns(table(spark, "id int", zip(ids)), "key")
    lookup_df = table(
        spark, "key bigint, value string", [*values.items(), (None, "no key")]
    )

    joined_df = frames.join_sparse_lookup(df, col("id"), lookup_df, "left")
    assert collect_tuples(joined_df, "id", "value") == [(n, values.get(n)) for n in ids]
    unmatched_df = frames.join_sparse_lookup(df, col("id"), lookup_df, "left_anti")
    assert unmatched_df.dtypes == df.dtypes
    assert collect_tuples(unmatched_df, "id") == [(n,) for n in ids if n not in values]


def test_rows_that_cannot_match_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    unmatched_df = frames.join_sparse_lookup(
        spark.range(0, 4000, 1, 4), col("id"), spark.range(0, 4000, 10), "left_anti"
    )
    same_partition = collect_column(
        unmatched_df.select(
            (spark_partition_id() == floor(col("id") / 1000)).alias("stayed")
        ),
        "stayed",
    )
    assert len(same_partition) == 3600 and sum(same_partition) > 3590
