"""Write pages to web archive (WARC) files and read them back, reassembling segmented records."""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    collect_list,
    count,
    length,
    lit,
    min_by,
    sequence,
    sha1,
    sha2,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flightstate import files
from flightstate.llm import warc_format
from flightstate.llm.frames import (
    ARROW_BATCH_BYTES,
    join_lookup,
    join_sparse_lookup,
    limit_arrow_batches,
    text_or_empty,
)
from flightstate.llm.warc_format import FramingError, parse_int64

SEGMENT_BYTES = 16 * 1024
GZIP_LEVEL = 3
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
UNSAFE_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")
OK = "ok"
METADATA_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    [*METADATA_SCHEMA, ("status", pa.string()), ("block", pa.binary())]
)
SEGMENT_SCHEMA = pa.schema(
    [
        *RECORD_SCHEMA,
        ("origin_id", pa.string()),
        ("number", pa.int64()),
        ("total_length", pa.int64()),
    ]
)
CAPTURE_SCHEMA = pa.schema(
    [*METADATA_SCHEMA, ("status", pa.string()), ("payload", pa.binary())]
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime,
    segment_bytes: int = SEGMENT_BYTES,
    min_revisit_bytes: int = 0,
) -> None:
    """Write pages (`page_id`, `url`, `html`) as one `.warc.gz` file per partition to a directory with no archives.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID is written as a response
    and the rest as revisit records. Responses longer than `segment_bytes` are split using continuation records. Each
    file is written atomically, and a retried task overwrites its own output.

    Null HTML becomes an empty payload. A null or empty URL is written as `about:blank`, and spaces and control
    characters in URLs are percent-encoded. Null IDs sort last. Duplicate rows produce duplicate records. Other
    columns are ignored.
    """
    spark = pages.sparkSession
    if segment_bytes < 1:
        raise ValueError("segment_bytes must be at least 1")
    if files.glob(spark, f"{files.escape_glob(output_dir)}/*.warc*"):
        raise FileExistsError(f"{output_dir} already holds archives")
    files.make_dirs(spark, output_dir)
    limit_arrow_batches(spark)
    output_uri = files.to_uri(spark, output_dir)
    warc_date = f"{fetched_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        records = chain.from_iterable(
            _build_page_records(row, warc_date, segment_bytes) for row in rows
        )
        if first_record := next(records, None):
            filename = f"part-{TaskContext.get().partitionId():06}.warc.gz"
            _write_file(output_uri, filename, chain([first_record], records))
            yield pa.record_batch({"archive": [filename]})

    pages_with_refs = _add_revisit_references(pages, min_revisit_bytes)
    pages_with_refs.mapInArrow(write_partition, "archive string").write.format(
        "noop"
    ).mode("append").save()


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's `.warc` and `.warc.gz` files into one `CAPTURE_SCHEMA` row per logical record.

    Segments may be spread across files in any order. They are grouped by origin ID, sorted by number and validated
    against the total length; unsegmented records are never shuffled. A response's `payload` is its de-chunked body,
    from which `payload_digest` is computed. Other records keep their block and declared digest.

    `status` is `ok` or the reason the payload is missing: `missing_segment`, `conflicting_segments`, `wrong_length`,
    `bad_framing` or `wrong_digest`. A truncated archive yields the records read so far plus one `damaged_archive`
    row. Segments are deduplicated, but unsegmented records are not.
    """
    limit_arrow_batches(spark)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    uris = reader.load(files.escape_glob(input_dir)).select("_metadata.file_path")

    def scan_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (
                _decode_record(row)
                for row in _scan_archives(batches)
                if row.get("origin_id") is None
            ),
            CAPTURE_SCHEMA,
            "payload",
        )

    def scan_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (
                row
                for row in _scan_archives(batches)
                if row.get("origin_id") is not None
            ),
            SEGMENT_SCHEMA,
            "block",
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (_decode_record(row) for batch in batches for row in batch.to_pylist()),
            CAPTURE_SCHEMA,
            "payload",
        )

    reassembled = reassemble_segments(
        uris.mapInArrow(scan_segments, from_arrow_schema(SEGMENT_SCHEMA))
    )
    output_schema = from_arrow_schema(CAPTURE_SCHEMA)
    return uris.mapInArrow(scan_unsegmented, output_schema).union(
        reassembled.mapInArrow(decode_batches, output_schema)
    )


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Merge `SEGMENT_SCHEMA` rows into one `RECORD_SCHEMA` row per origin. Each group holds only one record's data."""
    deduplicated = segments.dropDuplicates(
        ["origin_id", "number", "total_length", "block"]
    )
    grouped = deduplicated.groupBy("origin_id").agg(
        min_by(struct(*METADATA_SCHEMA.names), "number").alias("first"),
        array_sort(collect_list(struct("number", "block"))).alias("parts"),
        F.max("total_length").alias("total_length"),
    )
    # Cast to strings to concatenate in a single pass. Both casts preserve the raw bytes.
    block = array_join(col("parts.block").cast("array<string>"), "").cast("binary")
    numbers = col("parts.number")
    status = (
        when(size(array_distinct(numbers)) < size(numbers), "conflicting_segments")
        .when(
            col("total_length").isNull() | (numbers != sequence(lit(1), size(numbers))),
            "missing_segment",
        )
        .when(length("block") != col("total_length"), "wrong_length")
        .otherwise(OK)
    )
    metadata = col("first").withField("record_id", col("origin_id"))
    reassembled = grouped.withColumns({"block": block, "first": metadata})
    return reassembled.select("first.*", status.alias("status"), "block")


def resolve_revisits(captures: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `columns` from each revisit's referenced response as `original_NAME`. Other records get nulls."""
    referenced_ids = captures.select(col("refers_to").alias("record_id")).distinct()
    responses = captures.where(col("record_type") == "response").join(
        referenced_ids, "record_id", "left_semi"
    )
    originals = responses.groupBy("record_id").agg(
        *(F.max(name).alias(f"original_{name}") for name in columns)
    )
    return join_lookup(captures, col("refers_to"), originals)


def _add_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's record `name` and, for duplicate payloads, the name and URL of the first page with that payload."""
    payload = text_or_empty("html").cast("binary").alias("payload")
    hashed_pages = pages.select("page_id", "url", payload).withColumn(
        "content", sha2("payload", 256)
    )
    named_pages = hashed_pages.withColumn(
        "name", sha1(to_json(struct("page_id", "url", "content")))
    )
    first_page = F.min(struct(col("page_id").isNull(), "page_id", "name", "url"))
    originals = (
        named_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            first_page["name"].alias("original_name"),
            first_page["url"].alias("original_url"),
            count("*").alias("copies"),
        )
    )
    return join_sparse_lookup(
        named_pages, col("content"), originals.where(col("copies") > 1), "left"
    ).drop("content", "copies")


def _build_page_records(
    page: dict, warc_date: str, segment_bytes: int
) -> Iterator[bytes]:
    is_revisit = page["original_name"] not in (None, page["name"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": warc_format.record_id(page["name"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _to_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(page['payload'])}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = warc_format.record_id(page["original_name"])
        headers["WARC-Refers-To-Target-URI"] = _to_target_uri(page["original_url"])
        headers["WARC-Refers-To-Date"] = warc_date
        return warc_format.serialize_records(headers, b"", segment_bytes)
    headers["Content-Type"] = "application/http;msgtype=response"
    return warc_format.serialize_records(
        headers, warc_format.build_chunked_response(page["payload"]), segment_bytes
    )


def _to_target_uri(url: str | None) -> str:
    return UNSAFE_FIELD_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _write_file(output_uri: str, filename: str, records: Iterable[bytes]) -> None:
    """Write an archive atomically, with one gzip member per record so that readers can seek to any record."""
    fs, output_dir = files.locate(output_uri)
    temp_path = f"{output_dir}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for record in records:
            stream.write(gzip.compress(record, GZIP_LEVEL, mtime=0))
    fs.move(temp_path, f"{output_dir}/{filename}")


def _scan_archives(uri_batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Stream archive records as `SEGMENT_SCHEMA` rows. Only segments have an `origin_id`."""
    for uri in chain.from_iterable(batch[0].to_pylist() for batch in uri_batches):
        fs, path = files.locate(uri)
        with io.BufferedReader(
            fs.open_input_stream(path, compression=None), 2**20
        ) as stream:
            try:
                for headers, block in warc_format.read_records(
                    gzip.open(stream) if path.endswith(".gz") else stream
                ):
                    yield _parse_metadata(headers) | {
                        "archive": uri,
                        "status": OK,
                        "block": block,
                    }
            except (FramingError, EOFError, gzip.BadGzipFile, zlib.error):
                yield {"archive": uri, "status": "damaged_archive"}


def _parse_metadata(headers: dict[str, str]) -> dict:
    record_id = headers.get("warc-record-id")
    segment_number = parse_int64(headers.get("warc-segment-number"))
    digest_match = re.fullmatch(
        "SHA1:([A-Z2-7]{32})", headers.get("warc-payload-digest", "").upper()
    )
    return {
        "record_id": record_id,
        "record_type": headers.get("warc-type"),
        "page_id": parse_int64(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": digest_match and digest_match[1],
        "origin_id": headers.get(
            "warc-segment-origin-id", None if segment_number is None else record_id
        ),
        "number": segment_number or 0,
        "total_length": parse_int64(headers.get("warc-segment-total-length")),
    }


def _decode_record(record: dict) -> dict:
    """Convert a `RECORD_SCHEMA` row to a `CAPTURE_SCHEMA` row."""
    if record["status"] != OK:
        return record
    if record["record_type"] != "response":
        return record | {"payload": record["block"]}
    try:
        payload = warc_format.extract_response_payload(record["block"])
    except FramingError:
        return record | {"status": "bad_framing"}
    digest = warc_format.payload_digest(payload)
    if record["payload_digest"] not in (None, digest):
        return record | {"status": "wrong_digest"}
    return record | {"payload": payload, "payload_digest": digest}


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, binary_column: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into size-limited Arrow batches. Row size is estimated as the length of `binary_column` plus 1 KiB."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += 1024 + len(row.get(binary_column, b""))
        if batch_bytes >= ARROW_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
