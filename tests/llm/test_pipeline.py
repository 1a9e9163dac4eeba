"""Tests for the end-to-end pipeline and every query on empty tables. The corpus and its credential are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from flightstate.llm import frames, queries, tables
from tests.brute_force import group_by
from tests.llm.support import prose, table, with_conflicting_columns
from tests.support import collect_records, collect_tuples

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
QUERIES = [
    value
    for value in vars(queries).values()
    if getattr(value, "__module__", None) == queries.__name__
]


def write_corpus(spark, corpus_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        table(spark, schema, rows_by_table.get(name, [])).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    clean_docs = {n: prose(60 + n, n) for n in range(40)}
    low_quality_docs = {
        n: prose(n - 40, n).upper().replace(" ", "!! ") for n in range(100, 140)
    }
    item = prose(20, 999)
    injected_docs = {
        200: clean_docs[1],
        201: clean_docs[2].replace(" ", "\n"),
        202: f"{prose(80, 202)} {item}",
    }
    injected_docs[203] = f"{prose(90, 203)} password=made-up-1"
    labels = [
        (n, int(n in clean_docs)) for n in [*clean_docs, *low_quality_docs] if n % 4
    ]
    docs = (clean_docs | low_quality_docs | injected_docs).items()
    corpus_dir = write_corpus(
        spark, tmp_path, documents=docs, labels=labels, benchmark=[(0, item)]
    )

    pieces = collect_records(corpus_pipeline.run(spark, corpus_dir), "doc_id", "piece")
    tokenizer = Tokenizer.from_file(tables.get_tokenizer_path())
    texts = {
        doc_id: tokenizer.decode(
            np.frombuffer(b"".join(piece["ids"] for piece in doc_pieces), "<u4")[
                :-1
            ].tolist()
        )
        for doc_id, doc_pieces in group_by(
            pieces, lambda piece: piece["doc_id"]
        ).items()
    }
    assert texts == clean_docs | {203: f"{prose(90, 203)} password=[SECRET]"}


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    list(zip(dict(corpus_pipeline.STAGES).values(), (6, 4, 6, 6))),
)
def test_stage_preserves_schema_for_edge_case_documents(
    spark, empty_dir, stage, rows_left
):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, prose(100_000)),
    ]
    docs_df = with_conflicting_columns(
        table(spark, SCHEMAS["documents"], rows), "score fingerprint digest secrets"
    )
    result_df = stage(spark, docs_df, empty_dir)
    assert (result_df.dtypes, len(collect_records(result_df))) == (
        docs_df.dtypes,
        rows_left,
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).toArrow().num_rows == 0


def test_lookup_over_size_limit_is_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1000)
    joined_df = frames.join_lookup(
        spark.range(2),
        col("id"),
        table(spark, "key bigint, value string", [(1, "x" * 1000)]),
    )
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_tuples(joined_df, "id", "value") == [(0, None), (1, "x" * 1000)]
