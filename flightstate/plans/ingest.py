"""Ingestion: deliver each collected poll once to the topic and once to the lake."""

import logging
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    lit,
    max_by,
    min_by,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from flightstate.cluster import prepare_skewed_lookup, cached
from flightstate.functions.clock import get_distinct_dates, utc_date
from flightstate.operators.polls import (
    RECEIPT_FIELDS,
    explode_poll_messages,
    prepare_crawl,
)
from flightstate.schemas import to_ddl
from flightstate.sinks.objects import put_objects
from flightstate.sinks.tables import (
    StepMarkerStore,
    get_or_create_job_id,
    replace_partitions,
)
from flightstate.sources.tables import read_partitions, read_table_or_empty
from flightstate.sources.topics import Topic

log = logging.getLogger(__name__)

RECEIPT_SCHEMA = f"{to_ddl(RECEIPT_FIELDS)}, fetched_on date, batch bigint"


class IngestError(RuntimeError):
    """Raised after all sinks have been attempted if any write failed. A rerun retries only the failed sinks."""

    def __init__(self, failures: dict[str, Exception], counts: Counter):
        super().__init__(f"could not write to the {' and the '.join(failures)}")
        self.failures, self.counts = failures, counts


@dataclass(frozen=True)
class Ingestion:
    """Writes polls to the topic and lake sinks, tracking per-poll receipts and step completion markers in `folder`."""

    spark: SparkSession
    folder: str
    topic: Topic
    lake_root: str
    name: str

    def receipts(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the receipts recording each poll's outcome and batch, optionally filtered by date."""
        if dates is None:
            return read_table_or_empty(
                self.spark, f"{self.folder}/receipts", RECEIPT_SCHEMA
            )
        return read_partitions(
            self.spark, f"{self.folder}/receipts", RECEIPT_SCHEMA, "fetched_on", dates
        )

    def outcomes(self) -> DataFrame:
        """Return the latest receipt for each poll. A skipped poll gets another receipt if its data arrives later."""
        latest_receipt = max_by(struct(*RECEIPT_FIELDS), "batch").alias("last")
        return self.receipts().groupBy("poll_id").agg(latest_receipt).select("last.*")

    def progress(self, step: str) -> StepMarkerStore:
        """Return the batch completion markers for a step: 'receipts', 'topic', 'lake' or 'finished'."""
        return StepMarkerStore(self.spark, f"{self.folder}/progress/{step}")

    def deliver(
        self, prepared_polls: DataFrame, previous_receipts: DataFrame, batch_id: int
    ) -> Counter:
        """Run the remaining delivery steps for a batch of prepared polls and return its counts.

        `previous_receipts` holds the receipts of earlier batches. A failure in one sink does not block the other.
        """
        failures = {}
        batch_name = (
            f"{self.name}-{get_or_create_job_id(self.spark, self.folder)}-{batch_id}"
        )
        with cached(prepared_polls) as polls:
            receipts = polls.select(
                *RECEIPT_FIELDS,
                utc_date("fetched_at").alias("fetched_on"),
                lit(batch_id).alias("batch"),
            )
            if batch_id not in self.progress("receipts"):
                replace_partitions(
                    receipts, f"{self.folder}/receipts", ["fetched_on", "batch"]
                )
                self.progress("receipts").add(batch_id)
            sink_writers = {
                "topic": lambda: self.topic.publish(
                    explode_poll_messages(polls), batch_name
                ),
                "lake": lambda: put_objects(
                    _build_lake_objects(polls, receipts.unionByName(previous_receipts)),
                    self.lake_root,
                ),
            }
            for sink, write in sink_writers.items():
                if batch_id not in self.progress(sink):
                    try:
                        write()
                        self.progress(sink).add(batch_id)
                    except Exception as error:
                        failures[sink] = error
            counts = Counter(errors=len(failures), **_count(receipts))
        log.info("%s batch %d: %s", self.name, batch_id, dict(counts))
        if failures:
            raise IngestError(failures, counts) from next(iter(failures.values()))
        self.progress("finished").add(batch_id)
        return counts


def _count(receipts: DataFrame) -> dict[str, int]:
    totals = receipts.agg(
        count("*").alias("polls"),
        count_if(col("source") == "none").alias("skipped_polls"),
        zeroifnull(F.sum("skipped_vectors")).alias("skipped_vectors"),
        zeroifnull(F.sum("messages_sent")).alias("messages"),
    )
    return totals.first().asDict()


def _build_lake_objects(polls: DataFrame, receipts: DataFrame) -> DataFrame:
    """Build lake objects. Paths have one-second resolution, so later polls get a poll ID suffix on collision."""
    path_collisions = prepare_skewed_lookup(
        receipts.filter(col("lake_path").isNotNull())
        .groupBy("lake_path")
        .agg(
            min_by("poll_id", struct("batch", "poll_id")).alias("owner"),
            count("*").alias("claims"),
        )
        .filter(col("claims") > 1)
    )
    suffixed_path = regexp_replace(
        "lake_path", lit(r"\.json$"), format_string("_%d.json", "poll_id")
    )
    object_path = when(col("owner") != col("poll_id"), suffixed_path).otherwise(
        col("lake_path")
    )
    return (
        polls.filter(col("lake_path").isNotNull())
        .join(path_collisions, "lake_path", "left")
        .select(object_path.alias("object_path"), col("document").alias("body"))
    )


def run_crawl_ingest(
    pages: DataFrame, api_responses: DataFrame, ingestion: Ingestion
) -> Counter:
    """Ingest undelivered polls from their crawled pages, falling back to the feed's API responses.

    A poll with no data stays pending in case a page or response arrives later. An incomplete batch from an
    earlier run is first replayed with its original polls and sources. Only receipts for the input dates and
    adjacent days are read. Returns counts of polls, messages, skips and errors.
    """
    counts = Counter()
    batch_id = len(ingestion.progress("finished").steps())
    fetch_dates = get_distinct_dates(
        pages.select("fetched_at").union(api_responses.select("fetched_at")),
        "fetched_at",
    )
    receipt_dates = sorted(
        {day + timedelta(days=offset) for day in fetch_dates for offset in (-1, 0, 1)}
    )
    is_skipped = col("source") == "none"

    if batch_id in ingestion.progress("receipts"):
        receipts = ingestion.receipts(receipt_dates)
        batch_sources = receipts.filter(col("batch") == batch_id).select(
            "poll_id", "source"
        )

        def restore_batch_input(
            df: DataFrame, content_column: str, source: str
        ) -> DataFrame:
            return df.join(batch_sources, "poll_id").withColumn(
                content_column, when(col("source") == source, col(content_column))
            )

        replay_polls = prepare_crawl(
            restore_batch_input(pages, "html", "page"),
            restore_batch_input(api_responses, "body", "api"),
        )
        counts.update(
            ingestion.deliver(
                replay_polls, receipts.filter(col("batch") < batch_id), batch_id
            )
        )
        batch_id += 1

    previous_receipts = ingestion.receipts(receipt_dates).filter(
        col("batch") < batch_id
    )
    delivered_ids = previous_receipts.filter(~is_skipped).select("poll_id")
    prepared_polls = prepare_crawl(
        *(
            df.join(delivered_ids, "poll_id", "left_anti")
            for df in (pages, api_responses)
        )
    )
    new_or_updated_polls = prepared_polls.join(
        previous_receipts.filter(is_skipped), ["poll_id", "source"], "left_anti"
    )
    counts.update(ingestion.deliver(new_or_updated_polls, previous_receipts, batch_id))
    return counts
