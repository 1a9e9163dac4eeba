"""Predefined queries. Each applies one operator to a full table in a corpus directory and returns row-level results."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from flightstate.cluster import checkpoint, create_scratch_dir
from flightstate.llm import quality, secret_scan, tables, warc
from flightstate.llm.decontamination import mark_contaminated
from flightstate.llm.embedding_dedup import find_near_duplicate_vectors
from flightstate.llm.frames import text_or_empty
from flightstate.llm.main_text import extract_main_text
from flightstate.llm.packing import pack_documents
from flightstate.llm.sharding import assign_shards
from flightstate.llm.simhash import find_near_duplicate_groups
from flightstate.llm.url_filter import ALLOW, BLOCK, SPAM_WORDS, Rule, classify_urls

NUM_SHARDS = 24
ROW_OVERHEAD_BYTES = 8
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Independent brute-force DuckDB implementations of two queries, used as references in the tests.
EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT own.vec_id, other.vec_id AS other_id
    FROM usable own
    JOIN usable other ON own.vec_id <> other.vec_id AND len(own.vector) = len(other.vector)
    WHERE try(list_cosine_similarity(own.vector, other.vector)) >= 0.9
),
reach(vec_id, reached_id) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reach.vec_id, other_id FROM reach JOIN links ON reached_id = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(reached_id) AS component_id, min(reached_id) = vec_id AS kept
FROM reach
GROUP BY vec_id
"""
ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, i, 5))::INTEGER + 1] FOR i IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to, 'ok' AS status
FROM payloads
"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count (cosine similarity >= 0.9), its duplicate group, and whether it is kept."""
    return find_near_duplicate_vectors(
        tables.read(spark, data_dir, "embeddings"), threshold=0.9
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of the pattern spans, and all pattern and tagger spans.

    Pattern spans cover the full match, so an assignment's span starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    docs = tables.read_texts(spark, data_dir, "documents")
    scanned = secret_scan.find_secrets(
        docs, secret_scan.train_tagger(), whole_matches=True
    )
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(serialize_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("secrets")).alias("spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    extracted = extract_main_text(tables.read_texts(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles, and identify the item."""
    docs = tables.read_texts(spark, data_dir, "documents")
    marked = mark_contaminated(docs, tables.read(spark, data_dir, "benchmark"))
    return marked.select("doc_id", "contaminated", "n_items", "containment", "item_id")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC. Return each page's payload size and digest, and the page it duplicates."""
    archive_dir = create_scratch_dir(spark, "archives")
    warc.write_archives(
        tables.read_texts(spark, data_dir, "pages"),
        archive_dir,
        datetime.now(timezone.utc),
    )
    captures = warc.read_archives(spark, archive_dir).withColumn(
        "bytes", length("payload").cast("bigint")
    )
    index = checkpoint(captures.drop("payload", "url", "date", "archive"))
    return warc.resolve_revisits(index, ["page_id", "bytes"]).select(
        "page_id",
        coalesce("original_bytes", "bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original_page_id").alias("refers_to"),
        "status",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. Training excludes the held-out third of the labels."""
    docs = tables.read_texts(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs, quality.fit_quality(docs, tables.read_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        tables.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each packed piece's position in its document and training sequence, and a checksum of its token IDs."""
    docs = tables.read_texts(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, tables.get_tokenizer_path(), tables.EOS_TOKEN_ID, tables.SEQUENCE_LENGTH
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in one of 24 row-balanced shards stratified by source."""
    text = text_or_empty("text")
    doc_metadata = tables.read(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    # Shards are balanced by row count, so no row has a guaranteed assignment after a shard is added.
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(doc_metadata, NUM_SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming distance <= 3."""
    groups = find_near_duplicate_groups(
        tables.read_texts(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to URL templates labelled from the rules and spam words."""
    classified = classify_urls(
        tables.read(spark, data_dir, "pages"), URL_RULES, bad_words=SPAM_WORDS
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )
