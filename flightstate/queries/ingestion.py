"""Ingestion queries over API responses, scraped pages and topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from flightstate.cluster import create_scratch_dir
from flightstate.functions.clock import timestamp_literal, get_max_timestamp
from flightstate.functions.feed import to_payload
from flightstate.operators.layers import compare_outputs
from flightstate.operators.messages import decode
from flightstate.operators.pages import extract_page_flights
from flightstate.plans.archives import archive_messages, describe_raw_archive
from flightstate.plans.daily_batch import DENSITY_SCHEMA, run_daily_batch
from flightstate.plans.ingest import Ingestion, run_crawl_ingest
from flightstate.schemas import FEED_FIELDS
from flightstate.sinks.stores import FolderStore
from flightstate.sources.lake import Lake
from flightstate.sources.replay import stream_table
from flightstate.sources.tables import read_for_parsing, read_reports, read_table
from flightstate.sources.topics import FolderTopic
from flightstate.streaming.ingest import FeedIngest
from flightstate.streaming.job import AVAILABLE_NOW_TRIGGER
from flightstate.streaming.messages import SpeedLayer, TopicArchive


def feed_to_serving_job(
    spark: SparkSession, data_dir: str, num_ingest_jobs: int = 2
) -> DataFrame:
    """Run the pipeline end to end on the API responses and compare the batch and speed layer outputs by hour.

    Collectors are sharded across ingestion jobs that write to one topic and one lake. The speed layer reads only the
    topic and the daily batch only the lake, so `served_positions` equals `flight_count` only if no data was lost.
    """
    work_dir = create_scratch_dir(spark, "system")
    lake_root = create_scratch_dir(spark, "lake")
    topic = FolderTopic(f"{work_dir}/topic")
    lake = Lake(spark, f"{lake_root}/*")
    store = FolderStore(f"{work_dir}/reports")
    for shard in range(num_ingest_jobs):
        responses = stream_table(spark, data_dir, "api_polls").filter(
            pmod("collector_id", lit(num_ingest_jobs)) == shard
        )
        FeedIngest(f"{work_dir}/ingest-{shard}", topic, lake_root).run(
            responses, AVAILABLE_NOW_TRIGGER
        )
    serving_df = SpeedLayer(f"{work_dir}/speed").replay(
        spark, [topic.read_stream(spark)]
    )
    run_daily_batch(lake, store, *lake.dates())
    return compare_outputs(store.read(spark, "density", DENSITY_SCHEMA), serving_df)


def producer_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses to the topic and the lake, and return the published states.

    One row per complete state vector in each valid response, with the request timestamp, trimmed callsign and lake
    file path. Responses logged twice are deduplicated, and truncated vectors are skipped without affecting the rest.
    """
    work_dir = create_scratch_dir(spark, "feed")
    job = FeedIngest(work_dir, FolderTopic(f"{work_dir}/topic"), f"{work_dir}/lake")
    return decode(job.replay(spark, [stream_table(spark, data_dir, "api_polls")])).drop(
        "payload", "well_formed"
    )


def crawler_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each poll from its scraped page, falling back to the API response, and return the outcomes.

    One row per poll, with its source ('page', 'api' or 'none'), counts of states stored and messages published,
    and lake file path. Truncated vectors are stored but not published.
    """
    work_dir = create_scratch_dir(spark, "crawl")
    ingestion = Ingestion(
        spark, work_dir, FolderTopic(f"{work_dir}/topic"), f"{work_dir}/lake", "crawl"
    )
    pages = read_for_parsing(spark, data_dir, "scraped_pages")
    responses = read_table(spark, data_dir, "api_polls")
    run_crawl_ingest(pages, responses, ingestion)
    return ingestion.outcomes().select(
        "poll_id", "source", "states_stored", "messages_sent", "lake_path"
    )


def html_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract flights from the HTML tables of all scraped pages.

    A flight is a table row with at least seven cells, an ICAO address and two non-zero decimal coordinates. Altitude
    is parsed from the first sequence of digits in its cell, so '10,500 m' yields 10.
    """
    return extract_page_flights(read_for_parsing(spark, data_dir, "scraped_pages"))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive topic messages as typed states before their retention expires, and return the archive.

    One row per message ID. Payloads that are not JSON objects are kept with `well_formed` false and null fields.
    In other payloads, a type mismatch nulls only the affected field.
    """
    archive = archive_messages(
        read_table(spark, data_dir, "flight_messages"),
        create_scratch_dir(spark, "archive"),
    )
    return archive.select("message_id", "well_formed", "timestamp", *FEED_FIELDS)


def topic_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw topic messages to the lake in two overlapping runs, and summarize the archive.

    The first run excludes the topic's last day, and the second reprocesses the whole topic. One row per hour and
    partition, with the ID range and payload size. Messages are deduplicated by ID regardless of payload.
    """
    work_dir = create_scratch_dir(spark, "raw-archive")
    messages = stream_table(spark, data_dir, "flight_messages")
    last_day = get_max_timestamp(
        read_table(spark, data_dir, "flight_messages"), "appended_at"
    ).date()
    for run_index, run_messages in enumerate(
        (messages.filter(col("appended_at") < timestamp_literal(last_day)), messages)
    ):
        TopicArchive(f"{work_dir}/run-{run_index}", f"{work_dir}/lake").run(
            run_messages, AVAILABLE_NOW_TRIGGER
        )
    return describe_raw_archive(spark, f"{work_dir}/lake")


def state_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored report as a topic message, ready to publish.

    The payload is single-line JSON with the poll time and all feed fields, including nulls.
    """
    return read_reports(spark, data_dir).select(
        "state_id", to_payload(col("polled_at")).alias("payload")
    )
