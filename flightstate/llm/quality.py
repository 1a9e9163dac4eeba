"""A quality classifier: random-indexing word vectors, pooled per document and scored by a small neural network.

Every word has a sparse random *index vector*. Its *word vector* is the sum of its neighbours' index vectors over
the whole corpus, so words used in similar contexts get similar vectors. Each word has a dedicated slot in the
embedding table. If the vocabulary exceeds `own_words`, the rarest words are hashed into shared slots, grouped by
case and length class. This keeps the model small enough to broadcast: at most 43 MB by default.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, xxhash64

from flightstate.llm.frames import (
    batch_texts,
    limit_arrow_batches,
    apply_text_udf,
    make_temp_column_name,
    text_or_empty,
)
from flightstate.llm.network import Network, fit_network
from flightstate.llm.tokens import DIGIT, LOWER, UPPER, Tokens

DIMS = 64
INDEX_SIGNS = (1, -1, 1, -1)
INDEX_MIX = np.uint64(0x9E3779B97F4A7C15)
CONTEXT_OFFSETS = (-2, -1, 1, 2)
LENGTH_CLASSES = (3, 6, 10)
CASE_CLASSES = 4
HASH_BITS = 11
SHARED_SLOTS = CASE_CLASSES * (len(LENGTH_CLASSES) + 1) << HASH_BITS
VOCAB_SIZE = 2**17
# A word key consists of the word's case and length class, followed by its 32-bit hash.
WORD_BITS = 36
# Shared slots come first and have no word key. Vocabulary slots follow, sorted by word key.
SLOT_DTYPE = np.dtype([("word", np.int64), ("vector", np.float32, DIMS)])
BLOCK_SLOTS = 256
# Give each pooled vector the same total weight as one scalar feature, so the network does not memorise words.
FEATURE_SCALES = np.array([DIMS**-0.5] * (2 * DIMS) + [1.0] * 5)
NUM_FEATURES = len(FEATURE_SCALES)
PRIOR_TOKENS = 16
MAX_TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class QualityModel:
    """The broadcast word vectors (one `SLOT_DTYPE` record each) and the network that scores the pooled features."""

    word_vectors: Broadcast
    network: Network


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
    own_words: int = VOCAB_SIZE,
) -> QualityModel:
    """Learn word vectors from all documents (`doc_id`, `text`) and train the network on `labels` (`doc_id`, `quality`).

    The network trains on at most `training_rows` labelled documents, sampled by a seeded hash of their ids. Labels
    that are not 0 or 1, or that match no document, are ignored. Duplicate labels count once, and conflicting labels
    are both kept. If either class is missing, all texts get the same score, which is 0.5 if there are no labels.
    """
    word_vectors = docs.sparkSession.sparkContext.broadcast(
        learn_word_vectors(docs, own_words)
    )
    valid_labels_df = (
        labels.select("doc_id", col("quality").cast("double"))
        .filter(col("quality").isin(0, 1))
        .distinct()
    )
    sort_keys = xxhash64("doc_id", lit(seed)), "doc_id", "quality"
    sampled_labels_df = (
        valid_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(training_rows)
    )
    examples_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    pooled = apply_text_udf(
        examples_df,
        "text",
        lambda texts: map(bytes, pool_word_vectors(texts, word_vectors.value)),
        "binary",
    )
    features_df = examples_df.select(
        "doc_id", "quality", pooled.alias("features")
    ).distinct()
    sample = features_df.orderBy(*sort_keys, "features").limit(training_rows).toArrow()
    features = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.float32
    ).reshape(-1, NUM_FEATURES)
    network = fit_network(
        features.astype(np.float64), sample["quality"].to_numpy(), FEATURE_SCALES, seed
    )
    return QualityModel(word_vectors, network)


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add a column with the predicted probability that each row's `text` has quality 1.

    The score depends only on the full text, so duplicate rows get the same score and ids may be null. Null, empty
    and whitespace-only texts all score the same.
    """

    def score_batch(texts: list[str]) -> np.ndarray:
        return model.network.probabilities(
            pool_word_vectors(texts, model.word_vectors.value)
        )

    return docs.withColumn(
        output_col, apply_text_udf(docs, "text", score_batch, "double")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score at least `threshold`, preserving the input schema."""
    score_col = make_temp_column_name(docs)
    return (
        score_quality(docs, model, score_col)
        .filter(col(score_col) >= threshold)
        .drop(score_col)
    )


def learn_word_vectors(docs: DataFrame, own_words: int = VOCAB_SIZE) -> np.ndarray:
    """Return each slot's word key and its mean-centred, L2-normalised context vector. Unseen slots get zero vectors.

    The sums are integers, so the result does not depend on how the corpus is partitioned.
    """
    limit_arrow_batches(docs.sparkSession)
    corpus_df = docs.select(text_or_empty("text"))
    vocabulary = _build_vocabulary(corpus_df, own_words)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _sum_contexts(
            (texts for batch in batches for texts in batch_texts(batch[0].to_pylist())),
            vocabulary,
        )
        for first_slot in range(0, len(sums), BLOCK_SLOTS):
            if (block := sums[first_slot : first_slot + BLOCK_SLOTS]).any():
                yield pa.record_batch(
                    {"first": [first_slot], "sums": [_compress_block(block)]}
                )

    def sum_block(partials: pa.Table) -> pa.Table:
        return pa.table(
            {
                "first": partials["first"][:1],
                "sums": [
                    _compress_block(sum(map(_decompress_block, partials["sums"])))
                ],
            }
        )

    schema = "first bigint, sums binary"
    totals = (
        corpus_df.mapInArrow(sum_partition, schema)
        .groupBy("first")
        .applyInArrow(sum_block, schema)
        .toArrow()
    )
    global_sums = sum(
        (_decompress_block(block).sum(axis=0) for block in totals["sums"]),
        np.zeros(DIMS + 1, np.int64),
    )
    slots = np.zeros(SHARED_SLOTS + len(vocabulary), SLOT_DTYPE)
    slots["word"][SHARED_SLOTS:] = vocabulary
    for first_slot, sums in zip(
        totals["first"].to_pylist(), map(_decompress_block, totals["sums"])
    ):
        seen = np.flatnonzero(sums[:, DIMS])
        deviations = (
            sums[seen, :DIMS] / sums[seen, DIMS:]
            - global_sums[:DIMS] / global_sums[DIMS]
        )
        norms = np.linalg.norm(deviations, axis=1, keepdims=True)
        slots["vector"][first_slot + seen] = deviations / np.maximum(norms, 1e-12)
    return slots


def pool_word_vectors(texts: list[str], word_vectors: np.ndarray) -> np.ndarray:
    """Return the mean and standard deviation of each text's word vectors, followed by five scalar features.

    The scalars are vector coherence, word frequency concentration, the top word's relative frequency, the rate of
    consecutive repeats, and the log token count. Short texts give noisy estimates, so every text is smoothed as if
    it had `PRIOR_TOKENS` extra tokens with random directions.
    """
    tokens = Tokens.of(texts)
    word_keys = _word_keys(tokens)
    packed_keys = (
        _lookup_slots(word_keys, word_vectors["word"][SHARED_SLOTS:]) << WORD_BITS
        | word_keys
    )
    features = np.zeros((len(texts), NUM_FEATURES), np.float32)
    for row, (start, end) in zip(features, pairwise(tokens.bounds)):
        if end > start:
            text_keys = packed_keys[start:end]
            smoothed_count = end - start + PRIOR_TOKENS
            unique_keys, counts = np.unique(text_keys, return_counts=True)
            freqs = (counts / smoothed_count).astype(np.float32)
            vectors = word_vectors["vector"][unique_keys >> WORD_BITS]
            row[:DIMS] = mean = freqs @ vectors
            second_moment = freqs @ np.square(vectors) + (1 - freqs.sum()) / DIMS
            row[DIMS : 2 * DIMS] = np.sqrt(np.maximum(second_moment - mean**2, 0))
            repeat_rate = (
                np.count_nonzero(text_keys[1:] == text_keys[:-1]) / smoothed_count
            )
            row[2 * DIMS :] = (
                mean @ mean,
                freqs @ freqs,
                freqs.max(),
                repeat_rate,
                np.log(smoothed_count),
            )
    return features


def _word_keys(tokens: Tokens) -> np.ndarray:
    case_class = np.where(tokens.kinds & DIGIT, 0, tokens.kinds & (LOWER | UPPER))
    word_shape = (
        np.searchsorted(LENGTH_CLASSES, tokens.end - tokens.start) * CASE_CLASSES
        + case_class
    )
    return word_shape << 32 | tokens.hashes


def _lookup_slots(word_keys: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Look up each word's slot in the sorted vocabulary. Out-of-vocabulary words are hashed into shared slots."""
    unique_keys, inverse = np.unique(word_keys, return_inverse=True)
    indices = np.searchsorted(vocabulary, unique_keys)
    in_vocabulary = indices < len(vocabulary)
    in_vocabulary[in_vocabulary] = (
        vocabulary[indices[in_vocabulary]] == unique_keys[in_vocabulary]
    )
    return np.where(
        in_vocabulary, SHARED_SLOTS + indices, unique_keys >> (32 - HASH_BITS)
    )[inverse]


def _build_vocabulary(corpus_df: DataFrame, vocab_size: int) -> np.ndarray:
    """Return the `vocab_size` most frequent word keys, sorted by key. Frequency ties go to the smaller key."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            word_keys = np.concatenate(
                [
                    _word_keys(Tokens.of(texts))
                    for texts in batch_texts(batch[0].to_pylist())
                ]
            )
            yield pa.record_batch(
                list(np.unique(word_keys, return_counts=True)), ["word", "uses"]
            )

    counts_df = (
        corpus_df.mapInArrow(count_words, "word bigint, uses bigint")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    return np.sort(
        counts_df.orderBy(desc("uses"), "word")
        .limit(vocab_size)
        .toArrow()["word"]
        .to_numpy()
    )


def _sum_contexts(
    text_batches: Iterator[list[str]], vocabulary: np.ndarray
) -> np.ndarray:
    """Sum each slot's context index vectors, rotated by their offsets. The last column is the occurrence count."""
    sums = np.zeros((SHARED_SLOTS + len(vocabulary)) * (DIMS + 1), np.int64)
    for texts in text_batches:
        tokens = Tokens.of(texts)
        word_keys = _word_keys(tokens)
        row_starts, hashes = (
            _lookup_slots(word_keys, vocabulary) * (DIMS + 1),
            word_keys.astype(np.uint64) * INDEX_MIX,
        )
        index_axes = [
            (hashes >> (56 - 8 * n)).astype(np.uint8) for n in range(len(INDEX_SIGNS))
        ]
        np.add.at(sums, row_starts + DIMS, 1)
        for offset in CONTEXT_OFFSETS:
            distance = abs(offset)
            left = np.flatnonzero(tokens.text[:-distance] == tokens.text[distance:])
            target_starts, context_indices = (
                (row_starts[left], left + distance)
                if offset > 0
                else (row_starts[left + distance], left)
            )
            for sign, axes in zip(INDEX_SIGNS, index_axes):
                np.add.at(
                    sums,
                    target_starts + (axes.take(context_indices) + offset % DIMS) % DIMS,
                    sign,
                )
    return sums.reshape(-1, DIMS + 1)


def _compress_block(sums: np.ndarray) -> bytes:
    """Compress a block of sums for the shuffle. Most values are near zero, so they compress well."""
    return zlib.compress(sums.tobytes(), 1)


def _decompress_block(block: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zlib.decompress(block.as_py()), np.int64).reshape(-1, DIMS + 1)
