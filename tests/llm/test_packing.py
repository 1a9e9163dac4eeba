"""Exact round-trip tests for tokenization and sequence packing."""

import math
import os
import random
import zlib
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from flightstate.llm import encoding, packing, queries, tables
from tests.brute_force import group_by
from tests.llm.support import documents, prose, run_sql, with_conflicting_columns
from tests.support import collect_records


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tables.get_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def assert_contiguous(pieces, capacity):
    for sequence_pieces in group_by(
        sorted(pieces, key=itemgetter("offset")), itemgetter("sequence_id")
    ).values():
        *offsets, total = accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert [
            piece["offset"] for piece in sequence_pieces
        ] == offsets and total <= capacity


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_open_bins_match_reference_best_fit(limit):
    rng, bins, free_space = random.Random(limit), packing.OpenBins(100, limit), []
    for piece_id in range(3000):
        length = rng.randint(1, 100)
        best_fit = min((space for space in free_space if space >= length), default=100)
        if best_fit < 100 or len(free_space) == limit:
            free_space.remove(best_fit if best_fit < 100 else min(free_space))
        free_space += [best_fit - length] * (best_fit > length)
        assert (bins.place(length, piece_id)[1], bins.count) == (
            100 - best_fit,
            len(free_space),
        )


def test_fast_encoder_matches_tokenizer(ids_of):
    rng = random.Random(1)
    fragments = [
        *" \n\t\xa0\x1c\x85\u2003'sdé7²漢😀\u0301-",
        "'ll",
        "  ",
        "<|endoftext|>",
        "word",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(2000)] + [
        "a" * 100_000,
        " " * 100_000 + "x",
    ]
    code_points = [code for code in range(0, 0x20000, 3) if not 0xD800 <= code < 0xE000]
    texts += [
        " ".join(f"a{chr(code)}'s" for code in code_points[i : i + 500])
        for i in range(0, len(code_points), 500)
    ]
    encoders = encoding.load_encoders(tables.get_tokenizer_path())
    assert encoders[1] is not None
    assert [
        [*ids.tolist(), 2] for ids in encoding.encode(pa.array(texts), *encoders)
    ] == list(map(ids_of, texts))


def test_falls_back_to_tokenizer_when_fast_encoder_is_unsupported():
    tokenizer, fast_encoder = encoding.load_encoders(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    (ids,) = encoding.encode(pa.array(["Some Words"]), tokenizer, fast_encoder)
    assert (
        fast_encoder is None
        and ids.tolist() == tokenizer.encode("Some Words", add_special_tokens=False).ids
    )


def test_sample_packing_is_lossless_and_near_optimal(spark, data_dir, ids_of):
    pieces = collect_records(queries.packed_pieces(spark, data_dir), "doc_id", "piece")
    expected = []
    for doc in collect_records(run_sql("FROM documents", data_dir), "doc_id"):
        ids = np.array(ids_of(doc["text"]), "<u4")
        start = 0
        for index, chunk in enumerate(
            np.split(ids, range(len(ids) % 1024 or 1024, len(ids), 1024))
        ):
            expected.append(
                (doc["doc_id"], index, start, len(chunk), zlib.crc32(chunk))
            )
            start += len(chunk)
    assert (
        list(map(itemgetter("doc_id", "piece", "start", "length", "ids_crc32"), pieces))
        == expected
    )
    assert_contiguous(pieces, 1024)
    min_sequences = math.ceil(sum(piece["length"] for piece in pieces) / 1024)
    assert len({piece["sequence_id"] for piece in pieces}) <= 1.01 * min_sequences


def test_edge_case_rows_round_trip_with_few_open_bins(spark, ids_of):
    rows = [(n, prose(n % 17, n)) for n in range(200)] + [
        (200, None),
        (201, " a" * 15),
        (202, " a" * 31),
    ]
    rows += [(None, "no id"), (203, "twice"), (203, "twice"), (204, prose(30_000))]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "ids length lane number offset"
    )
    packed_df = packing.pack_documents(
        docs_df, tables.get_tokenizer_path(), end_id=2, capacity=16, open_bins=8
    )
    pieces = collect_records(packed_df, "doc_id", "piece")
    assert_contiguous(pieces, 16)
    sequence_rows = collect_records(packing.assemble_sequences(packed_df))
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4") for row in sequence_rows
    }
    restored = {
        doc_id: [
            token
            for p in doc_pieces
            for token in sequences[p["sequence_id"]][
                p["offset"] : p["offset"] + p["length"]
            ]
        ]
        for doc_id, doc_pieces in group_by(pieces, itemgetter("doc_id")).items()
    }
    assert restored == {doc_id: ids_of(text) for doc_id, text in rows} | {
        203: ids_of("twice") * 2
    }
    assert [
        piece["length"] for piece in pieces if piece["doc_id"] in (200, 201, 202)
    ] == [1, 16, 16, 16]


@pytest.mark.parametrize(
    "rows", [[(None, "same")] * 800, [(7, f"text {n}") for n in range(800)]]
)
def test_hot_key_rows_are_distributed_across_tasks(spark, rows):
    packed_df = packing.pack_documents(
        documents(spark, rows),
        tables.get_tokenizer_path(),
        end_id=2,
        capacity=16,
        open_bins=8,
    )
    pieces = collect_records(packed_df.withColumn("task", spark_partition_id()))
    assert_contiguous(pieces, 16)
    assert (
        len(pieces) == 800
        and max(map(len, group_by(pieces, itemgetter("task")).values())) < 200
    )
