"""Jobs that publish to the topic from incoming feed responses and scraped pages, or from the lake after data loss."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from flightstate import files
from flightstate.cluster import cached
from flightstate.functions.clock import get_distinct_dates
from flightstate.functions.feed import to_payload
from flightstate.operators.documents import extract_lake_states
from flightstate.operators.polls import prepare_responses
from flightstate.plans.ingest import Ingestion, run_crawl_ingest
from flightstate.sinks.tables import get_or_create_job_id
from flightstate.sources.lake import Lake
from flightstate.sources.topics import FolderTopic, Topic
from flightstate.streaming.job import AVAILABLE_NOW_TRIGGER, StreamJob


@dataclass(frozen=True)
class _Publisher(StreamJob):
    topic: Topic

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the messages published so far, with their lineage columns."""
        if not isinstance(self.topic, FolderTopic):
            raise TypeError("only a topic in a folder can be read back as a table")
        return self.topic.read(spark, self.schema)


@dataclass(frozen=True)
class FeedIngest(_Publisher):
    """Publish the flight states in each logged feed response and write the poll to the lake.

    Responses are deduplicated against ingestion receipts, no matter how much later a duplicate is logged.
    """

    lake_root: str
    schema = "poll_id bigint, state_index int, lake_path string, payload string"

    def outputs(self, spark: SparkSession) -> Ingestion:
        """Return the `Ingestion` that writes to the topic and the lake and tracks receipts for those writes."""
        return Ingestion(spark, self.folder, self.topic, self.lake_root, "feed")

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        def ingest_batch(responses: DataFrame, batch_id: int) -> None:
            ingestion = self.outputs(responses.sparkSession)
            prior_receipts = ingestion.receipts(
                get_distinct_dates(responses, "fetched_at")
            ).filter(col("batch") < batch_id)
            new_responses = responses.dropDuplicates(["poll_id"]).join(
                prior_receipts, "poll_id", "left_anti"
            )
            ingestion.deliver(
                prepare_responses(new_responses), prior_receipts, batch_id
            )

        return {"ingest": source.writeStream.foreachBatch(ingest_batch)}


@dataclass(frozen=True)
class CrawlIngest(_Publisher):
    """Ingest polls from scraped pages, falling back to feed responses. Each log file is read once.

    The source is the combined stream returned by `union_pages_and_responses`.
    """

    lake_root: str
    schema = FeedIngest.schema

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        def ingest_batch(batch_df: DataFrame, _: int) -> None:
            ingestion = Ingestion(
                batch_df.sparkSession, self.folder, self.topic, self.lake_root, "crawl"
            )
            pages = batch_df.filter("is_page").drop("body")
            responses = batch_df.filter(isnull("is_page"))
            run_crawl_ingest(pages, responses, ingestion)

        return {"ingest": source.writeStream.foreachBatch(ingest_batch)}


def union_pages_and_responses(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Union the page and response logs into a single source stream for `CrawlIngest`."""
    return pages.withColumn("is_page", lit(True)).unionByName(
        responses, allowMissingColumns=True
    )


@dataclass(frozen=True)
class LakeReplay(_Publisher):
    """Rebuild the speed layer by publishing each flight state in a stream of lake files as a message.

    The lake is replayed in periods of `days_per_period` date partitions, each with its own stream, file index and
    checkpoint. Do not change `days_per_period` for an existing job.
    """

    days_per_period: int = 1
    schema = "object_path string, state_index int, payload string"

    def catch_up(
        self, lake: Lake, include_dates: Collection[date] | None = None
    ) -> None:
        """Publish pending files, oldest date first, optionally restricted to `include_dates`."""
        dates = (
            day for day in lake.dates() if include_dates is None or day in include_dates
        )
        for period, period_dates in groupby(
            dates, lambda day: (day - date.min).days // self.days_per_period
        ):
            period_start = date.fromordinal(1 + period * self.days_per_period)
            job = replace(self, folder=self.path(f"from-{period_start}"))
            job.run(
                lake.read_stream(list(period_dates), index=job._index(lake.spark)),
                AVAILABLE_NOW_TRIGGER,
            )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        batch_prefix = (
            f"replay-{get_or_create_job_id(source.sparkSession, self.folder)}"
        )

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                self.topic.publish(batch_df, f"{batch_prefix}-{batch_id}")

        payload = to_payload(col("polled_at")).alias("payload")
        messages = extract_lake_states(source).select(
            "polled_at", "object_path", "state_index", payload
        )
        return {"replay": messages.writeStream.foreachBatch(publish_batch)}

    def _index(self, spark: SparkSession) -> str | None:
        """Return the file index path, or None if the period started without one (adding it would republish files)."""
        index_path = self.path("index")
        has_checkpoint = files.exists(spark, self.path("checkpoints"))
        return (
            None
            if has_checkpoint and not files.exists(spark, index_path)
            else index_path
        )
