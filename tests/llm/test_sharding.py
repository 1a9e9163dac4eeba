"""Tests for stratified sharding: balanced row counts, contiguous slots and the same source mix in every shard."""

import zlib
from collections import Counter
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from flightstate.llm import queries
from flightstate.llm.sharding import assign_shards, write_shards
from tests.brute_force import group_by
from tests.llm.support import run_sql, table, with_conflicting_columns
from tests.support import collect_records, collect_tuples


def make_documents_df(spark, rows):
    return table(spark, "doc_id bigint, source string, text string", rows)


def assert_balanced(rows, num_shards):
    rows_by_shard = group_by(rows, itemgetter("shard"))
    source_totals = Counter(row["source"] for row in rows)
    assert rows_by_shard.keys() <= set(range(num_shards))
    for shard_rows in (rows_by_shard[shard] for shard in range(num_shards)):
        assert len(shard_rows) in (len(rows) // num_shards, -(-len(rows) // num_shards))
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        source_counts = Counter(row["source"] for row in shard_rows)
        assert all(
            abs(source_counts[source] - total / num_shards) <= 2.5
            for source, total in source_totals.items()
        )


def test_sample_manifest_matches_documents_and_is_balanced(spark, data_dir):
    manifest = collect_records(queries.shard_manifest(spark, data_dir), "doc_id")
    texts = [
        (row["text"] or "").encode()
        for row in collect_records(run_sql("FROM documents", data_dir), "doc_id")
    ]
    get_metadata = itemgetter("size", "text_crc32", "law", "grown_shard")
    assert list(map(get_metadata, manifest)) == [
        (len(text) + 8, zlib.crc32(text), "rows", None) for text in texts
    ]
    assert_balanced(manifest, 24)


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    docs_df = make_documents_df(
        spark,
        [(n, "hot" if n % 3 == 0 else f"source {n % 7}", "same") for n in range(3001)],
    )
    sharded_df = assign_shards(docs_df, 7)
    assert_balanced(collect_records(sharded_df), 7)
    assignments = collect_tuples(sharded_df, "doc_id", "shard", "slot")
    assert (
        collect_tuples(
            assign_shards(docs_df.repartition(5), 7), "doc_id", "shard", "slot"
        )
        == assignments
    )
    assert (
        len(
            set(
                collect_tuples(
                    assign_shards(docs_df, 7, seed=1), "doc_id", "shard", "slot"
                )
            )
            & set(assignments)
        )
        < 30
    )


def test_edge_case_rows_are_assigned_slots_and_written_in_order(spark, tmp_path):
    rows = [
        (None, None, None),
        (None, "", "x" * 2_000_000),
        (1, "null", ""),
        (2, "a", "other"),
    ]
    rows += [(2, "a", "again")] * 9
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "row rank range total stratum shard"
    )
    sharded_df = assign_shards(docs_df, 3)
    assert_balanced(collect_records(sharded_df), 3)
    assert collect_tuples(
        sharded_df, "doc_id", "source", "text", "rank"
    ) == collect_tuples(docs_df, "doc_id", "source", "text", "rank")
    write_shards(sharded_df, str(tmp_path / "shards"))
    part_files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    assert [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(5))
    assert_balanced(collect_records(assign_shards(docs_df, 24)), 24)


@pytest.mark.parametrize("hot_id", [None, 7])
def test_hot_key_rows_are_distributed_across_all_shards(spark, hot_id):
    docs_df = make_documents_df(
        spark,
        [(hot_id if n % 3 == 0 else 100 + n, "web", f"text {n}") for n in range(1800)],
    )
    rows = collect_records(assign_shards(docs_df, 6))
    assert_balanced(rows, 6)
    hot_rows_per_shard = Counter(
        row["shard"] for row in rows if row["doc_id"] == hot_id
    )
    assert len(hot_rows_per_shard) == 6 and max(hot_rows_per_shard.values()) < 150
