"""Benchmark decontamination using a size-partitioned MinHash containment search in native DataFrame operations.

Each text is represented as a set of word shingle hashes, the smallest of which form its bottom-k MinHash signature.
The *containment* of a benchmark item in a document is the fraction of the item's shingles found in the document.

No single signature length suits all documents: the longer a document, the lower its similarity to a short item it
contains. Documents and items are therefore partitioned by size in powers of two, and each pair of partitions uses
the signature length required by its worst case: the shortest item in the longest document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from flightstate.cluster import checkpoint
from flightstate.llm.frames import (
    join_lookup,
    join_sparse_lookup,
    materialize_lookup,
    prefilter_by_keys,
    text_or_empty,
)

WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\p{M}]+"


@dataclass(frozen=True)
class ContaminationRule:
    """Shingle size, containment threshold, and the false negative probability for an item at that threshold."""

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_chance: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_containment <= 1
            or not 0 <= self.miss_chance < 1
        ):
            raise ValueError(f"not a usable rule: {self}")


def mark_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Flag rows whose `text` contains benchmark items (`item_id`, `text`).

    Adds `contaminated`, `n_items`, and the `containment` and `item_id` of the item with the highest containment
    (0 and null for clean text; ties are broken by the smallest id).

    Matching ignores case and punctuation. An item shorter than a shingle matches any text that contains its words
    consecutively. Texts and items without words never match. Items with identical shingles are deduplicated,
    keeping the smallest id. Results depend only on the text, so duplicate rows get the same flags and ids may be null.
    """
    best_match = F.min(struct((-col("containment")).alias("shortfall"), "item_id"))
    digest_stats = (
        _find_contamination(docs, items, rule)
        .groupBy("digest")
        .agg(
            count("*").alias("n_items"),
            F.max("containment").alias("containment"),
            best_match["item_id"].alias("item_id"),
        )
    )
    return join_lookup(docs, _text_digest(), digest_stats).withColumns(
        {
            "contaminated": col("n_items").isNotNull(),
            "n_items": coalesce("n_items", lit(0)),
            "containment": coalesce("containment", lit(0.0)),
        }
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that `mark_contaminated` would flag, preserving the input schema."""
    return join_sparse_lookup(
        docs,
        _text_digest(),
        _find_contamination(docs, items, rule).select("digest").distinct(),
        "left_anti",
    )


def shingle_hashes(
    text: Column, shingle_words: int, short_lengths: Sequence[int] = ()
) -> Column:
    """Return the distinct hashes of a text's word shingles in ascending order, or null if it has no words.

    Also includes shingles of each length in `short_lengths`. A text shorter than a shingle forms a single shingle.
    """

    def hash_shingles(words: Column, length: int) -> Column:
        starts = sequence(lit(0), greatest(size(words) - length, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(*(get(words, start + n) for n in range(length))),
        )

    def hash_all_shingles(words: Column) -> Column:
        return when(
            size(words) > 0,
            concat(
                *(
                    hash_shingles(words, length)
                    for length in (shingle_words, *short_lengths)
                )
            ),
        )

    # Bind the words to a lambda argument so that tokenization runs once per text instead of once per shingle.
    return sort_array(
        array_distinct(transform(array(_hash_words(text)), hash_all_shingles)[0])
    )


def _hash_words(text: Column) -> Column:
    word_hashes = transform(
        split(lower(text), WORD_SEPARATOR_PATTERN), lambda word: xxhash64(word)
    )
    return array_remove(word_hashes, xxhash64(lit("")))


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty("text"), 256))


def _find_contamination(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each contaminated text's `digest`, with the `item_id` and exact `containment` of every matching item."""
    text = col("text")
    distinct_items = items.groupBy(
        shingle_hashes(text, rule.shingle_words).alias("shingles")
    ).agg(
        F.min("item_id").alias("item_id"), F.min(size(_hash_words(text))).alias("words")
    )
    keyed_items = checkpoint(
        distinct_items.withColumn("item", monotonically_increasing_id())
    )
    item_shingles = keyed_items.filter(col("shingles").isNotNull()).withColumn(
        "size", size("shingles")
    )

    # An item shorter than a shingle only matches shingles of its own length, so shingle documents at those lengths too.
    short_lengths = (
        item_shingles.filter(col("words") < rule.shingle_words)
        .agg(collect_set("words"))
        .first()[0]
    )
    shingles = shingle_hashes(text, rule.shingle_words, sorted(short_lengths)).alias(
        "shingles"
    )
    texts = docs.select(_text_digest().alias("digest"), "text")
    candidates = checkpoint(
        _find_candidate_pairs(texts.select("digest", shingles), item_shingles, rule)
    )
    scored_pairs = (
        prefilter_by_keys(texts, candidates, "digest")
        .select("digest", explode_outer(shingles).alias("hash"))
        .join(
            materialize_lookup(
                item_shingles.select(
                    "item", "item_id", "size", explode("shingles").alias("hash")
                )
            ),
            "hash",
        )
        .join(materialize_lookup(candidates), ["digest", "item"], "left_semi")
        .groupBy("digest", "item", "item_id", "size")
        .agg((count_distinct("hash") / col("size")).alias("containment"))
    )
    return scored_pairs.filter(col("containment") >= rule.min_containment).select(
        "digest", "item_id", "containment"
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Find (`digest`, `item`) pairs whose signatures overlap, at the signature length for their size partitions."""
    # Prefix filter: index one more hash than a matching text may lack, so the smallest shared hash is always included.
    prefix_length = (col("size") - floor(col("size") * rule.min_containment) + 1).cast(
        "int"
    )
    inverted_index = items.select(
        "item",
        F.pow(2, floor(log2("size"))).alias("least_size"),
        explode(F.slice("shingles", 1, prefix_length)).alias("hash"),
    )
    min_item_size = inverted_index.agg(F.min("least_size")).first()[0] or 1.0
    partitioned = texts.withColumn(
        "most_size", F.pow(2, ceil(log2(array_size("shingles"))))
    )
    signature = F.slice(
        "shingles", 1, _signature_length(col("most_size"), lit(min_item_size), rule)
    )
    # `posexplode_outer` stops the optimizer from inferring a non-empty filter, which would recompute the shingles.
    doc_hashes = partitioned.select(
        "digest", "most_size", posexplode_outer(signature).alias("rank", "hash")
    )
    in_signature = col("rank") < _signature_length(
        col("most_size"), col("least_size"), rule
    )
    return (
        doc_hashes.join(materialize_lookup(inverted_index), "hash")
        .filter(in_signature)
        .select("digest", "item")
        .distinct()
    )


def _signature_length(
    text_size: Column, item_size: Column, rule: ContaminationRule
) -> Column:
    """Compute the signature length that misses a contained item with probability at most `rule.miss_chance`.

    A signature covering a fraction `f` of a text misses all `s` shared shingles with probability below `(1 - f) ** s`.
    """
    fraction = 1 - F.pow(rule.miss_chance, 1 / (item_size * rule.min_containment))
    return ceil(text_size * fraction).cast("int")
