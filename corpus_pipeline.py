"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the Spark session, the previous stage's output, and the directory containing the corpus tables.
All stages except the last preserve their input columns, regardless of name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from flightstate import files
from flightstate.cluster import create_scratch_dir
from flightstate.llm import tables
from flightstate.llm.decontamination import drop_contaminated
from flightstate.llm.packing import pack_documents
from flightstate.llm.quality import drop_low_quality, fit_quality
from flightstate.llm.secret_scan import redact_secrets, train_tagger
from flightstate.llm.simhash import drop_near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the quality classifier. Null text is scored as empty; all rows are kept if there are no labels."""
    return drop_low_quality(
        docs, fit_quality(docs, tables.read_training_labels(spark, sf_dir))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row per group (lowest ID). Empty texts form one group; null IDs are kept."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, tables.read(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`. All rows are kept; null text becomes empty."""
    return redact_secrets(docs, train_tagger()).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's tokens into chunks and pack them into sequences. Empty text yields only the EOS token."""
    chunks = pack_documents(
        docs, tables.get_tokenizer_path(), tables.EOS_TOKEN_ID, tables.SEQUENCE_LENGTH
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next stage completes.
    """
    docs = tables.read_texts(spark, sf_dir, "documents")
    scratch_dir = create_scratch_dir(spark, "corpus")
    previous_dir = None
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        stage_dir = files.ManagedDirectory(spark, f"{scratch_dir}/{name}")
        result.write.parquet(stage_dir.path, mode="append")
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result.schema).parquet(
            files.escape_glob(stage_dir.path)
        )
        previous_dir = stage_dir
    return docs
