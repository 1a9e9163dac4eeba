"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from flightstate.llm.encoding import encode, load_encoders
from flightstate.llm.frames import (
    limit_arrow_batches,
    checkpoint_to_parquet,
    text_or_empty,
)

MAX_OPEN_BINS = 8192
# Target shard size in pieces per open bin. At this size, a shard rarely closes a bin that a later piece could use.
PIECES_PER_BIN = 2
TOKEN_ID_DTYPE = np.dtype("<u4")


class OpenBins:
    """A pool of at most `limit` open bins. Bit `n` of a bitset is set if any bin has exactly `n` free positions."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.count = 0
        self._bitset = 0
        self._by_free_space: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int, new_bin_id: int) -> tuple[int, int]:
        """Assign a piece to the fullest bin that fits it, and return the bin id and the piece's offset.

        If no bin fits, open one with id `new_bin_id`, first closing the fullest bin if the pool is at its limit.
        """
        if candidate_bits := self._bitset >> length:
            free_space = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            if self.count == self.limit:
                self._take(_lowest_set_bit(self._bitset))
            free_space, bin_id = self.capacity, new_bin_id
        if remaining := free_space - length:
            self._by_free_space[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self.count += 1
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        bin_ids = self._by_free_space[free_space]
        if len(bin_ids) == 1:
            self._bitset ^= 1 << free_space
        self.count -= 1
        return bin_ids.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 1024,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Tokenize documents (`doc_id`, `text`), append `end_id`, and pack them into sequences of up to `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (within the document), `length`, `ids`
    (little-endian uint32), `sequence_id` (arbitrary) and `offset` (within the sequence, contiguous from 0).

    Only documents longer than `capacity` are split, with every piece after the first filling a whole sequence.
    Full-length pieces are never shuffled. The rest are hashed by id and content into shards (the `lane` column),
    whose number scales with the corpus. Each shard streams its pieces through `open_bins` bins, ordered by
    descending length and then by id.

    Null or empty text is encoded as just `end_id`. Every row is packed, including duplicates and rows with a null
    id. Other columns are ignored.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be at least 1")
    split_df = split_into_pieces(docs, tokenizer_file, end_id, capacity)
    # A sequence's id is the `number` of its first piece. Checkpointing keeps these stable if an executor is lost.
    pieces_df = checkpoint_to_parquet(
        split_df.withColumn("number", monotonically_increasing_id()), "pieces"
    )
    single_piece_cols = {"sequence_id": col("number"), "offset": lit(0).cast("bigint")}
    full_df = pieces_df.filter(col("length") == capacity)
    partial_df = pieces_df.filter(col("length") < capacity)
    num_shards = max(1, math.ceil(partial_df.count() / (PIECES_PER_BIN * open_bins)))
    num_partitions = min(
        num_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # Hashing on doc_id alone would skew all rows with a null or duplicate id into a single shard.
    shard_hash = xxhash64("doc_id", "ids", when(col("doc_id").isNull(), col("number")))
    sharded_df = (
        partial_df.withColumn("lane", pmod(shard_hash, lit(num_shards)).cast("int"))
        .repartitionById(num_partitions, "lane")
        .sortWithinPartitions("lane", desc("length"), "doc_id", "number")
    )
    packed_df = sharded_df.mapInArrow(
        lambda batches: _assign_bins(batches, capacity, open_bins),
        sharded_df.withColumns(single_piece_cols).schema,
    )
    return (
        full_df.withColumns(single_piece_cols)
        .unionByName(packed_df.drop("lane"))
        .drop("number")
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize and split documents for `pack_documents`, returning `doc_id`, `piece`, `start`, `length` and `ids`."""
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    encoders = spark.sparkContext.broadcast(load_encoders(tokenizer_file))
    end_token = np.array([end_id], TOKEN_ID_DTYPE)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            pieces = []
            for row_index, text_ids in enumerate(
                encode(batch["text"], *encoders.value)
            ):
                ids = np.concatenate([text_ids, end_token], dtype=TOKEN_ID_DTYPE)
                for piece_index, (start, stop) in enumerate(
                    pairwise([0, *reversed(range(len(ids), 0, -capacity))])
                ):
                    pieces.append(
                        (
                            row_index,
                            piece_index,
                            start,
                            stop - start,
                            ids[start:stop].tobytes(),
                        )
                    )
            row_indices, piece_indices, *other_columns = zip(*pieces)
            columns = [
                batch["doc_id"].take(pa.array(row_indices)),
                pa.array(piece_indices, pa.int32()),
                *map(pa.array, other_columns),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    texts_df = docs.select("doc_id", text_or_empty("text").alias("text"))
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    return texts_df.mapInArrow(
        tokenize_and_split,
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary",
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per `sequence_id`, with concatenated `ids`, `doc_ids` and `offsets`."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        pieces_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _assign_bins(
    batches: Iterator[pa.RecordBatch], capacity: int, open_bins: int
) -> Iterator[pa.RecordBatch]:
    """Assign pieces to bins in input order, starting with an empty bin pool for each shard."""
    bins, current_shard = None, None
    for batch in batches:
        assignments = []
        for shard, length, piece_id in zip(
            *(batch[name].to_pylist() for name in ("lane", "length", "number"))
        ):
            if shard != current_shard:
                bins = OpenBins(capacity, open_bins)
                current_shard = shard
            assignments.append(bins.place(length, piece_id))
        sequence_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
        yield batch.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )
