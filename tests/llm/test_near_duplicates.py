"""Tests for SimHash deduplication, embedding deduplication and connected components against brute force."""

import math
import random
import re
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, format_string, spark_partition_id, when

from flightstate.llm import bk_tree, cells, queries, simhash, subspaces
from flightstate.llm.components import find_connected_components
from flightstate.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.support import (
    documents,
    prose,
    run_sql,
    min_id_by_component,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def expected_groups(texts: dict) -> list[tuple]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = min_id_by_component(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    return sorted((doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in texts)


def test_connected_components_of_chain_star_and_pairs(spark):
    chain = random.Random(1).sample(range(-300, 300), 120)
    star_edges = [(5000, leaf) for leaf in range(1000, 1400)]
    edges = [*pairwise(chain), *star_edges, (2**62, 9000), (9000, 2**62), (777, 777)]
    expected = (
        dict.fromkeys(chain, min(chain))
        | dict.fromkeys([5000, *range(1000, 1400)], 1000)
        | {2**62: 9000}
    )
    components_df = find_connected_components(
        table(spark, "a bigint, b bigint", edges).repartition(5), links_per_shard=50
    )
    assert collect_tuples(components_df, "node", "component") == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_bk_tree_radius_search_matches_brute_force(radius, monkeypatch):
    monkeypatch.setattr(bk_tree, "VISITS_PER_STEP", 500)
    rng = random.Random(2)
    values = {
        sum(1 << bit for bit in rng.sample(range(44, 64), rng.randrange(8)))
        for _ in range(400)
    }
    fingerprints = np.array(list(values), np.uint64).view(np.int64)
    actual = [
        pair
        for batch in bk_tree.search(
            fingerprints, bk_tree.build_forest(fingerprints, 0), 0, fingerprints, radius
        )
        for pair in zip(*batch)
    ]
    expected = [
        (i, j)
        for i, a in enumerate(values)
        for j, b in enumerate(values)
        if (a ^ b).bit_count() <= radius
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(("fingerprints", "masks"), [(0, 4), (10**8, 10), (10**11, 20)])
def test_at_least_one_mask_matches_at_hamming_distance_three(fingerprints, masks):
    search_masks = simhash.build_search_masks(3, fingerprints)
    rng = random.Random(3)
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(2000)
    ]
    assert len(search_masks) == masks
    assert all(
        any(not mask & difference for mask in search_masks)
        for difference in differences
    )


def test_sample_simhash_groups_match_brute_force(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in run_sql("FROM documents", data_dir).to_pylist()
    }
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected_groups(texts)
    ]
    assert (
        collect_tuples(
            queries.simhash_duplicates(spark, data_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_sharding_large_near_duplicate_cluster_preserves_groups(spark):
    words = prose(120).split()
    texts = {
        n: " ".join([*words[: n % 120], f"edit{n}", *words[n % 120 + 1 :]])
        for n in range(300)
    }
    edge_cases = [
        None,
        "",
        " \t\v",
        "ONE",
        "one",
        "É é",
        "é É",
        "a\xa0b c",
        "a b c",
        prose(150_000, 1),
    ]
    texts |= dict(enumerate(edge_cases, -20))
    docs_df = with_conflicting_columns(
        documents(spark, texts.items()), "fingerprint node component_id cell"
    )
    actual = collect_tuples(
        simhash.find_near_duplicate_groups(docs_df, shard_rows=30),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert [
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ] == expected_groups(texts)
    assert 10 < len({group for *_, group in actual}) < 200


def test_duplicate_id_does_not_shuffle_other_documents(spark):
    doc_id = (
        when(col("id") % 3 == 0, -1).otherwise(col("id")).cast("int").alias("doc_id")
    )
    docs_df = spark.range(0, 600, 1, 4).select(
        format_string("word%03d", "id").alias("text"), doc_id
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df).withColumn(
        "task", spark_partition_id()
    )
    hot_key_row, *other_rows = collect_tuples(deduplicated_df, "doc_id", "text", "task")
    assert hot_key_row[:2] == (-1, "word000")
    assert other_rows == [(n, f"word{n:03}", n // 150) for n in range(600) if n % 3]


def test_deduplication_keeps_one_row_per_group_and_null_id_rows(spark):
    rows = [
        (2, "a b"),
        (1, "A  b"),
        (1, "A  b"),
        (4, None),
        (5, ""),
        (None, "a b"),
        (None, "c"),
        (6, "d"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "component_id n_rows")
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "a b"),
        (None, "c"),
        (1, "A  b"),
        (4, None),
        (6, "d"),
    ]


def vectors(spark, rows):
    return table(spark, "vec_id bigint, embedding array<double>", rows)


@pytest.mark.parametrize(
    ("dims", "block_dims", "shard_values"),
    [(20, 8, 1500), (64, 8, 2**21), (64, None, 2**13)],
)
def test_vector_links_match_brute_force_near_threshold(
    spark, dims, block_dims, shard_values
):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, dims))[
        np.minimum(rng.integers(60, size=900), 39)
    ]
    points = centres + 0.34 * rng.standard_normal(centres.shape)
    points[:50] = points[50]
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    groups = min_id_by_component(range(len(points)), lambda a, b: adjacency[a, b])
    result_df = find_near_duplicate_vectors(
        vectors(spark, enumerate(points.tolist())), 0.9, block_dims, shard_values
    )
    assert collect_tuples(result_df, *result_df.columns) == [
        (n, adjacency[n].sum() - 1, groups[n], groups[n] == n) for n in range(900)
    ]


def test_finer_grid_yields_fewer_candidate_pairs():
    points = subspaces.rotate_and_quantize(
        np.random.default_rng(5).standard_normal((4000, 64)),
        subspaces.build_rotation_matrix(64),
    )

    def compute_candidate_ratio(depth):
        _, cell_ids, is_primary = subspaces.assign_to_grid(
            points, subspaces.split_into_blocks(64, 8, 0.9)[0], depth
        )
        primaries, replicas = (
            np.bincount(cell_ids[mask], minlength=2**depth)
            for mask in (is_primary, ~is_primary)
        )
        return (primaries @ replicas + primaries @ (primaries - 1) / 2) / math.comb(
            len(points), 2
        )

    assert (
        compute_candidate_ratio(16)
        < 0.05
        < compute_candidate_ratio(8)
        < 0.3
        < compute_candidate_ratio(2)
        < 1
    )


def test_block_size_decreases_with_grid_depth():
    sizes = [subspaces.choose_block_dims(64, 0.9, depth) for depth in (2, 12, 16)]
    assert sizes[0] == 16 > sizes[1] >= sizes[2]


def test_sharding_replica_heavy_cell_duplicates_only_primary_rows(spark):
    df = spark.range(1010).selectExpr("id AS node", "0 AS cell", "id < 10 AS home")
    task_sizes_df = cells.group_shard_pairs(
        cells.shard_cells_with_replicas(df, ["cell"], 50), ["cell"]
    ).count()
    sizes = [size for (size,) in collect_tuples(task_sizes_df, "count")]
    assert sum(sizes) == 1000 + 10 * 21 and max(sizes) < 100


def test_invalid_vectors_have_no_links_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 0.0],
        [math.nan, 1.0, 0.0],
        [-math.inf, 1.0, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [3.0, 1.0, 0.0]),
        (20, [3.0, 1.0, 0.0]),
        (20, None),
        (21, [3.0, 0.0, 1.0]),
    ]
    rows += [
        (22, [3.0, 1.0]),
        (23, [0.0, 1e300, 0.0]),
        (24, [0.0, 1e-300, 0.0]),
        (None, [3.0, 1.0, 0.0]),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(vectors(spark, rows), "vector node kept dims")
    )
    expected_valid = [(20, 1, 20), (21, 1, 20), (22, 0, 22), (23, 1, 23), (24, 1, 23)]
    assert (
        collect_tuples(result_df, "vec_id", "n_links", "component_id")
        == [(n, 0, n) for n in range(12)] + expected_valid
    )


def test_sample_vector_groups_match_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.embedding_duplicates(spark, data_dir),
        run_sql(queries.EMBEDDING_DUPLICATES_SQL, data_dir),
    )
