"""Near-duplicate document detection using SimHash fingerprints and BK-tree search."""

import math
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from flightstate.cluster import checkpoint, has_rows
from flightstate.llm import bk_tree
from flightstate.llm.cells import group_shard_pairs, shard_cells
from flightstate.llm.components import find_connected_components, union_groups
from flightstate.llm.frames import (
    join_sparse_lookup,
    materialize_lookup,
    apply_text_udf,
    prefilter_by_keys,
    make_temp_column_name,
)

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHARD_ROWS = 4096
# Masks are sized so that, on average, at most this many unrelated fingerprints share a tree.
COLLISIONS_PER_TREE = 64
CELL_KEY = ("mask", "cell")
FOREST_SCHEMA = "mask bigint, cell bigint, shard bigint, shards bigint, " + ", ".join(
    f"{name} array<bigint>" for name in ("nodes", "fingerprints", "edges")
)


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle counts. Text with
    fewer than `shingle_words` words forms a single shingle, and text with no words has fingerprint zero.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Group documents (`doc_id`, `text`) into connected components, linking fingerprints within `max_distance` bits.

    Returns one row per ID: `doc_id`, `fingerprint`, `component_id` (the group's smallest ID) and `n_rows`.

    Fingerprints are deduplicated before the search. Each shard of up to roughly `shard_rows` fingerprints builds its
    BK-trees and sends them to every shard that could contain a match. Trees are shuffled between executors and never
    collected to the driver. A search returns only enough edges to connect its matches, not every pair.

    Null and empty texts have fingerprint zero, so they are grouped together. Rows that share an ID are treated as
    one document with their minimum fingerprint, and `n_rows` counts them. Rows with a null ID are excluded. Other
    columns are ignored.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or shingle_words < 1:
        raise ValueError(
            "max_distance must be from 0 to 63, and shingle_words at least 1"
        )
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    fingerprint_col = apply_text_udf(
        docs_with_id,
        "text",
        lambda texts: [fingerprint(text, shingle_words) for text in texts],
        "bigint",
    )
    doc_fingerprints = checkpoint(
        docs_with_id.select(
            col("doc_id").cast("bigint"), fingerprint_col.alias("fingerprint")
        )
        .groupBy("doc_id")
        .agg(F.min("fingerprint").alias("fingerprint"), count("*").alias("n_rows"))
    )
    distinct_fingerprints = checkpoint(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = find_connected_components(
        _find_near_duplicate_pairs(distinct_fingerprints, max_distance, shard_rows)
    )
    fingerprint_components = distinct_fingerprints.join(
        components.hint("merge"), "node", "left"
    )
    return doc_fingerprints.join(
        fingerprint_components.hint("merge"), "fingerprint"
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component", "node").alias("component_id"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest ID in each group from `find_near_duplicate_groups`, preserving all columns.

    If several rows share a retained ID, the one whose text sorts first is kept. Only those rows are shuffled to find
    it. All rows with a null ID are kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    is_near_duplicate = col("doc_id") != col("component_id")
    duplicates = checkpoint(groups.filter(is_near_duplicate | (col("n_rows") > 1)))
    unique_docs = join_sparse_lookup(
        docs, col("doc_id"), duplicates.select("doc_id"), "left_anti"
    )
    repeated_ids = duplicates.filter(~is_near_duplicate).select(
        col("doc_id").cast(docs.schema["doc_id"].dataType)
    )
    return (
        unique_docs.union(_deduplicate_by_id(docs, repeated_ids))
        if has_rows(repeated_ids)
        else unique_docs
    )


def _deduplicate_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the first row in text order for each ID in `ids`. Each task shuffles one row per ID, even for hot keys."""
    temp_col = make_temp_column_name(docs)
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    first_rows = (
        prefilter_by_keys(docs, ids, "doc_id")
        .withColumn(temp_col, row_number)
        .filter(col(temp_col) == 1)
        .drop(temp_col)
    )
    return first_rows.join(
        materialize_lookup(ids.toDF(temp_col)),
        col("doc_id") == col(temp_col),
        "left_semi",
    )


def build_search_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `max_distance` bits match under at least one mask.

    The bits are split into blocks, at most `max_distance` of which can differ. Each mask selects all but that many
    blocks. Larger inputs use more blocks, giving more and wider masks, which keeps the trees small.
    """
    required_bits = math.log2(max(num_fingerprints / COLLISIONS_PER_TREE, 1))
    blocks_per_mask = next(
        (
            n
            for n in (1, 2)
            if FINGERPRINT_BITS * n / (n + max_distance) >= required_bits
        ),
        3,
    )
    blocks = np.array_split(
        np.int64(1) << np.arange(FINGERPRINT_BITS), blocks_per_mask + max_distance
    )
    return [
        int(np.bitwise_or.reduce(np.concatenate(selected)))
        for selected in combinations(blocks, blocks_per_mask)
    ]


def _find_near_duplicate_pairs(
    distinct_fingerprints: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return enough pairs of `node` IDs to connect all fingerprints within Hamming distance `max_distance`."""
    num_fingerprints = distinct_fingerprints.count()
    masks = array(
        *(
            lit(mask).cast("bigint")
            for mask in build_search_masks(max_distance, num_fingerprints)
        )
    )
    cell = pmod(
        xxhash64(col("fingerprint").bitwiseAND(col("mask"))),
        lit(2 + 2 * num_fingerprints // shard_rows),
    )
    bucketed = distinct_fingerprints.withColumn("mask", explode(masks)).withColumn(
        "cell", cell
    )
    forests = (
        shard_cells(bucketed, CELL_KEY, shard_rows)
        .groupBy(*CELL_KEY, "shard")
        .applyInArrow(_build_shard_forest, FOREST_SCHEMA)
    )

    def search(shards: pa.Table) -> pa.Table:
        return _search_forest(shards, max_distance)

    return group_shard_pairs(forests, CELL_KEY).applyInArrow(
        search, "node bigint, leader bigint"
    )


def _build_shard_forest(shard: pa.Table) -> pa.Table:
    nodes = shard["node"].to_numpy()
    fingerprints = shard["fingerprint"].to_numpy()
    edges = bk_tree.build_forest(fingerprints, shard["mask"][0].as_py())
    shard_metadata = {name: shard[name][:1] for name in (*CELL_KEY, "shard", "shards")}
    return pa.table(
        {
            **shard_metadata,
            "nodes": [nodes],
            "fingerprints": [fingerprints],
            "edges": [edges],
        }
    )


def _search_forest(shards: pa.Table, max_distance: int) -> pa.Table:
    """Probe the first shard's trees with the last shard's fingerprints. A single shard is searched against itself."""
    nodes, fingerprints = (
        shards[name].combine_chunks().flatten().to_numpy()
        for name in ("nodes", "fingerprints")
    )
    edges = shards["edges"][0].values.to_numpy()
    mask = shards["mask"][0].as_py()
    probe_offset = len(nodes) - len(shards["nodes"][-1])
    leader = np.arange(len(nodes))
    for probe, match in bk_tree.search(
        fingerprints[: len(edges)],
        edges,
        mask,
        fingerprints[probe_offset:],
        max_distance,
    ):
        union_groups(leader, probe_offset + probe, match)
    return pa.table({"node": nodes, "leader": nodes[leader]}).filter(
        nodes != nodes[leader]
    )
