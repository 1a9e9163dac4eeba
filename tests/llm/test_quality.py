"""Tests for the quality classifier, evaluated on held-out labels. The low-quality text is synthetic."""

import zlib
from itertools import product

import numpy as np
import pytest

from flightstate.llm import network, quality, queries
from tests.llm.support import documents, prose, run_sql, table, with_conflicting_columns
from tests.support import collect_column, collect_records, collect_tuples


def labels(spark, rows):
    return table(spark, "doc_id bigint, quality int", rows)


def test_classifies_held_out_sample_documents(spark, data_dir):
    scored = {
        row["doc_id"]: row
        for row in collect_records(queries.quality_scores(spark, data_dir))
    }
    assert len(scored) == run_sql("FROM documents", data_dir).num_rows
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    ground_truth = collect_records(
        run_sql(
            "FROM labels JOIN documents USING (doc_id) WHERE text IS NOT NULL", data_dir
        )
    )
    for label in (0, 1):
        labelled = (
            scored[row["doc_id"]] for row in ground_truth if row["quality"] == label
        )
        held_out = [row for row in labelled if row["held_out"]]
        assert len(held_out) > 10
        assert np.mean([row["predicted"] == label for row in held_out]) > 0.9


def test_drops_repetitive_text_with_unseen_words_and_keeps_short_clean_text(spark):
    def make_repetitive_text(seed):
        return " ".join(word for word in prose(30, seed).split() for _ in range(4))

    texts = [prose(30 + n, n) if n % 8 else make_repetitive_text(n) for n in range(80)]
    labels_df = labels(spark, [(n, min(n % 8, 1)) for n in range(80)])
    model = quality.fit_quality(documents(spark, enumerate(texts)), labels_df)
    unseen_texts = [
        prose(2, 500),
        prose(8, 501),
        "Quux " * 200,
        make_repetitive_text(502),
    ]
    assert collect_column(
        quality.drop_low_quality(documents(spark, enumerate(unseen_texts)), model),
        "doc_id",
    ) == [0, 1]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    outcomes = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert network.fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.1)


def test_hidden_layer_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(2).normal(size=(1500, 2))
    same_sign = (points[:, 0] * points[:, 1] > 0).astype(float)
    model = network.fit_network(points[:1000], same_sign[:1000])
    assert (
        np.mean((model.probabilities(points[1000:]) >= 0.5) == same_sign[1000:]) > 0.95
    )


def test_word_vectors_reflect_context_regardless_of_partitioning(spark):
    texts = [f"we feed {animal} every day" for animal in ("cats", "dogs")] + [
        "rain falls on wet roofs"
    ]
    docs_df = documents(spark, enumerate(texts * 5))
    vectors = quality.learn_word_vectors(docs_df)
    means = quality.pool_word_vectors(["cats", "dogs", "on"], vectors)[
        :, : quality.DIMS
    ]
    cats, dogs, on = means / np.linalg.norm(means, axis=1, keepdims=True)
    assert cats @ dogs == pytest.approx(1, abs=1e-5) and cats @ on < 0.5
    assert np.array_equal(quality.learn_word_vectors(docs_df.repartition(4)), vectors)


def test_vectors_of_unrelated_words_do_not_collide(spark):
    words = ["".join(letters) for letters in product("abcd", repeat=7)]
    vocabulary = words[:5000]
    unseen_words = words[5000:]
    vectors = quality.learn_word_vectors(
        documents(
            spark, ((n, f"a{n} {word} b{n}") for n, word in enumerate(vocabulary))
        )
    )
    assert len(
        np.unique(
            quality.pool_word_vectors(vocabulary, vectors)[:, : quality.DIMS], axis=0
        )
    ) == len(vocabulary)
    assert not quality.pool_word_vectors(unseen_words, vectors)[:, : quality.DIMS].any()


def test_rare_words_get_vectors_without_affecting_frequent_words(spark):
    rare_words = ["".join(letters) for letters in product("abcdefg", repeat=5)]
    texts = ["we feed cats", "we feed dogs"] * 2 + [f"no {word}" for word in rare_words]
    vectors = quality.learn_word_vectors(
        documents(spark, enumerate(texts)), own_words=5
    )
    cats, dogs, *rare_vectors = quality.pool_word_vectors(
        ["cats", "dogs", *rare_words], vectors
    )[:, : quality.DIMS]
    assert np.array_equal(cats, dogs)
    assert all(
        vector.any() and not np.array_equal(vector, cats) for vector in rare_vectors
    )


def test_edge_case_scores_depend_only_on_full_text(spark):
    def make_noisy_text(num_words, seed):
        return prose(num_words, seed).upper().replace(" ", "!! ")

    texts = [(prose if n % 2 else make_noisy_text)(20 + 3 * n, n) for n in range(80)]
    labels_df = labels(
        spark,
        [
            *((n, n % 2) for n in range(80)),
            (1, 1),
            (2, None),
            (3, 7),
            (None, 0),
            (999, 0),
        ],
    )
    model = quality.fit_quality(
        documents(spark, [*enumerate(texts), (1, texts[1]), (None, None)]),
        labels_df,
        60,
    )
    clean_text = prose(100, 500)
    rows = [
        (None, clean_text),
        (1, clean_text),
        (1, clean_text),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, f"{clean_text} {make_noisy_text(100_000, 1)}"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "score quality features")
    scores = collect_column(quality.score_quality(docs_df, model), "score", "doc_id")
    assert scores[:3] == pytest.approx([scores[0]] * 3) and scores[
        3:6
    ] == pytest.approx([scores[3]] * 3)
    assert scores[0] > 0.5 > scores[6]
    filtered_df = quality.drop_low_quality(docs_df.filter("length(text) > 9"), model)
    assert collect_tuples(filtered_df, "doc_id", "score") == [
        (None, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(0, 1)], 2 / 3)])
def test_score_is_constant_when_training_labels_lack_a_class(spark, known, score):
    docs_df = documents(spark, enumerate(["some words", "!!!"]))
    model = quality.fit_quality(docs_df, labels(spark, known))
    assert collect_column(
        quality.score_quality(docs_df, model), "score"
    ) == pytest.approx([score] * 2)
