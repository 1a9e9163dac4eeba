"""Tests for benchmark decontamination against a brute-force comparison of every item and document."""

import random
import re

from flightstate.llm import frames, queries
from flightstate.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    mark_contaminated,
)
from tests.llm.support import documents, prose, run_sql, table, with_conflicting_columns
from tests.support import collect_column, collect_tuples

CONTAMINATION_COLUMNS = ("doc_id", "contaminated", "n_items", "containment", "item_id")


def shingles(text, length=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return frozenset(
        tuple(words[i : i + length])
        for i in range(max(len(words) - length + 1, bool(words)))
    )


def expected_contamination(docs, items, min_containment=0.8):
    id_by_shingles = {
        shingles(text): item_id
        for item_id, text in sorted(items, key=lambda item: -item[0])
        if shingles(text)
    }
    rows = []
    for doc_id, text in docs:
        doc_shingles = frozenset().union(
            *(shingles(text, length) for length in range(1, 6))
        )
        ranked = sorted(
            (-len(item & doc_shingles) / len(item), item_id)
            for item, item_id in id_by_shingles.items()
        )
        matches = [
            (-neg_score, item_id)
            for neg_score, item_id in ranked
            if -neg_score >= min_containment
        ]
        rows.append(
            (
                doc_id,
                bool(matches),
                len(matches),
                *(matches[0] if matches else (0.0, None)),
            )
        )
    return rows


def benchmark(spark, rows):
    return table(spark, "item_id bigint, text string", rows)


def test_sample_contamination_matches_brute_force(spark, data_dir):
    docs, items = (
        [
            tuple(row.values())
            for row in run_sql(
                f"SELECT #1, text FROM {name} ORDER BY 1", data_dir
            ).to_pylist()
        ]
        for name in ("documents", "benchmark")
    )
    expected = expected_contamination(docs, items)
    assert sum(row[1] for row in expected) > 10
    assert (
        collect_tuples(queries.benchmark_leaks(spark, data_dir), *CONTAMINATION_COLUMNS)
        == expected
    )


def test_measures_partial_containment_across_item_and_document_sizes(
    spark, monkeypatch
):
    """Simulate a large corpus: nothing is small enough to broadcast, and the bitmap is nearly saturated."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(frames, "BITMAP_WORDS", 1)
    rng = random.Random(1)
    items = [
        (n, prose(num_words, n))
        for n, num_words in enumerate([5, 9, 14, 24, 60, 300] * 2)
    ]
    docs = []
    for n in range(240):
        words = rng.choice(items)[1].split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.65, 1))]).upper()
        docs.append(
            (n, f"{prose(rng.choice([0, 30, 500, 4000]), 100 + n)} ({excerpt})")
        )
    expected = expected_contamination(docs, items)
    assert 60 < sum(row[1] for row in expected) < 180 and any(
        row[3] == 0.8 for row in expected
    )
    assert (
        collect_tuples(
            mark_contaminated(documents(spark, docs), benchmark(spark, items)),
            *CONTAMINATION_COLUMNS,
        )
        == expected
    )


def test_handles_edge_case_documents_and_items(spark):
    first, second = prose(20, 1), prose(20, 2)
    items = [
        (7, first),
        (7, first),
        (8, first.upper()),
        (3, second),
        (4, None),
        (5, "?!"),
        (6, "Yes, sir"),
    ]
    docs = [
        (0, None),
        (1, ""),
        (2, "yes sir"),
        (3, "Yes, sir, she said"),
        (4, f"{first} {second}"),
    ]
    docs += [(5, f"{prose(150_000)} {first}"), (6, first), (6, first)]
    column_names = "digest shingles hash item item_id size rank contaminated"
    docs_df = with_conflicting_columns(documents(spark, docs), column_names)
    marked_df = mark_contaminated(
        docs_df, with_conflicting_columns(benchmark(spark, items), "item")
    )
    assert collect_tuples(marked_df, *CONTAMINATION_COLUMNS) == expected_contamination(
        docs, items
    )
    assert set(collect_column(marked_df, "digest")) == {"mine"}


def test_detects_items_shorter_than_a_shingle_in_longer_documents(spark):
    short_items = ["Zebra", "red fox", "old grey owl", "one two three four"]
    items_df = benchmark(spark, enumerate([*short_items, prose(30, 1)]))
    texts = [
        f"zebra {prose(9)}",
        f"{prose(5000)} Red, fox! {prose(9)}",
        "an old grey owl",
        "zero one two three four",
    ]
    texts += [
        f"{prose(400)} {prose(30, 1)}",
        "zebras, fox red, old owl, one two three and four",
    ]
    docs_df = documents(spark, enumerate(texts))
    expected = [*((n, True, 1, 1.0, n) for n in range(5)), (5, False, 0, 0.0, None)]
    assert (
        collect_tuples(mark_contaminated(docs_df, items_df), *CONTAMINATION_COLUMNS)
        == expected
    )
    assert collect_column(drop_contaminated(docs_df, items_df), "doc_id") == [5]


def test_drop_contaminated_matches_on_text_regardless_of_id(spark):
    item = prose(24)
    excerpt = " ".join(item.split()[:14])
    docs_df = documents(spark, [(None, excerpt), (None, "clean"), (1, item), (1, None)])
    clean_df = drop_contaminated(
        docs_df,
        benchmark(spark, [(None, item)]),
        ContaminationRule(min_containment=0.5),
    )
    assert collect_tuples(clean_df, *docs_df.columns) == [(None, "clean"), (1, None)]
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 4
