"""List and read whole files on the executors. Spark's built-in readers would collect every path on the driver."""

import math
import uuid
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, regexp_replace, zeroifnull

from flightstate import files
from flightstate.cluster import cached, checkpoint

# `uri` is the bucket URI, `path` starts with the bucket name, and `below` is relative to the listed directory.
FILE_LISTING_SCHEMA = "uri string, path string, below string, size_bytes bigint, modified_micros bigint, bundle string"
FILE_CONTENT_SCHEMA = "path string, modified_micros bigint, content binary"

# Estimated cost of opening a file, expressed as bytes read.
OPEN_COST_BYTES = 64 * 2**10
# Adjacent files are grouped into bundles of about BUNDLE_BYTES, which are assigned to tasks of about TASK_BYTES.
BUNDLE_BYTES = 4 * 2**20
TASK_BYTES = 128 * 2**20


def list_files(spark: SparkSession, locations: Iterable[tuple[str, str]]) -> DataFrame:
    """Recursively list the files at each `(uri, path)` location, as `FILE_LISTING_SCHEMA` rows."""
    return spark.createDataFrame(list(locations), "uri string, path string").mapInArrow(
        _list, FILE_LISTING_SCHEMA
    )


def read_files(listing_df: DataFrame) -> DataFrame:
    """Read files as `FILE_CONTENT_SCHEMA` rows. The listing is checkpointed so every action sees the same files."""
    listing_df = checkpoint(listing_df)
    return _read_file_contents(listing_df, _estimate_task_count(listing_df))


def stream_files(
    listing_df: DataFrame, index_dir: str, files_per_batch: int
) -> DataFrame:
    """Add newly listed files to the index in `index_dir`, and stream all indexed files as `FILE_CONTENT_SCHEMA` rows.

    The index holds one Parquet manifest per micro-batch, and the stream tracks only these manifests.
    """
    spark = listing_df.sparkSession
    index_glob = files.escape_glob(index_dir)

    def read_index() -> DataFrame:
        return spark.read.schema(FILE_LISTING_SCHEMA).parquet(
            index_glob, recursiveFileLookup=True
        )

    files.make_dirs(spark, index_dir)
    with cached(
        listing_df.join(read_index().hint("merge"), ["uri", "path"], "left_anti")
    ) as new_files_df:
        if num_batches := math.ceil(new_files_df.count() / files_per_batch):
            _add_to_index(new_files_df, index_dir, num_batches, files_per_batch)
    reader = spark.readStream.schema(FILE_LISTING_SCHEMA).options(
        recursiveFileLookup=True, maxFilesPerTrigger=1
    )
    return _read_file_contents(
        reader.parquet(index_glob), _estimate_task_count(read_index(), files_per_batch)
    )


def _add_to_index(
    new_files_df: DataFrame, index_dir: str, num_batches: int, files_per_batch: int
) -> None:
    """Range-partition files into batches by bucket-relative path, and write each batch's manifest atomically."""
    spark = new_files_df.sparkSession
    write_id = uuid.uuid4().hex
    sort_keys = (regexp_replace("path", "^[^/]*", ""), "uri")
    staging_dir = files.ManagedDirectory(spark, f"{index_dir}/_{write_id}")
    try:
        sorted_df = new_files_df.repartitionByRange(
            num_batches, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        sorted_df.write.option("maxRecordsPerFile", files_per_batch).parquet(
            f"{staging_dir.path}/parts"
        )
        reader = spark.read.schema(FILE_LISTING_SCHEMA)
        parts_dir = files.escape_glob(f"{staging_dir.path}/parts")
        row_counts = sorted(
            reader.parquet(parts_dir).groupBy("_metadata.file_name").count().collect()
        )
        # The streaming file source processes files in the order they were written.
        for batch_number, parts in enumerate(
            _pack_by_size(row_counts, files_per_batch)
        ):
            batch_df = reader.parquet(*(f"{parts_dir}/{part}" for part in parts))
            batch_df.coalesce(1).write.parquet(
                f"{index_dir}/{write_id}-{batch_number:06d}"
            )
    finally:
        staging_dir.remove()


def _pack_by_size(sizes: Iterable[tuple[str, int]], max_size: int) -> list[list[str]]:
    """Pack names, preserving order, into the fewest groups whose total size is at most `max_size` each."""
    groups, remaining_capacity = [], 0
    for name, size in sizes:
        if size > remaining_capacity:
            groups.append([])
            remaining_capacity = max_size
        groups[-1].append(name)
        remaining_capacity -= size
    return groups


def _estimate_task_count(
    listing_df: DataFrame, files_per_batch: float = math.inf
) -> int:
    num_files, mean_bytes = listing_df.agg(
        count("*"), zeroifnull(avg("size_bytes"))
    ).first()
    num_files = min(num_files, files_per_batch)
    num_cores = listing_df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(num_files, num_cores),
        math.ceil(num_files * (mean_bytes + OPEN_COST_BYTES) / TASK_BYTES),
    )


def _read_file_contents(listing_df: DataFrame, num_tasks: int) -> DataFrame:
    return (
        listing_df.drop("below")
        .repartition(num_tasks, "bundle")
        .drop("bundle")
        .mapInArrow(_read_file_batches, FILE_CONTENT_SCHEMA)
    )


def _resolve_bucket_path(bucket_root: str, path: str) -> str:
    """Resolve a path by replacing its leading bucket name with `bucket_root`."""
    return bucket_root.rstrip("/") + "".join(path.partition("/")[1:])


def _list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    resolve_uri = cache(files.locate)
    for location in (location for batch in batches for location in batch.to_pylist()):
        fs, bucket_root = resolve_uri(location["uri"])
        base_info = fs.get_file_info(
            base_path := _resolve_bucket_path(bucket_root, location["path"])
        )
        entries = (
            [base_info]
            if base_info.is_file
            else fs.get_file_info(FileSelector(base_path, recursive=True))
        )
        if file_entries := sorted(
            (entry for entry in entries if entry.is_file), key=lambda entry: entry.path
        ):
            relative_paths = [
                entry.path.removeprefix(base_path) for entry in file_entries
            ]
            cumulative_costs = accumulate(
                entry.size + OPEN_COST_BYTES for entry in file_entries
            )
            yield pa.record_batch(
                {
                    "uri": [location["uri"]] * len(file_entries),
                    "path": [
                        location["path"] + relative_path
                        for relative_path in relative_paths
                    ],
                    "below": relative_paths,
                    "size_bytes": [entry.size for entry in file_entries],
                    "modified_micros": [
                        entry.mtime_ns // 1000 for entry in file_entries
                    ],
                    "bundle": [
                        f"{location['path']}/{cost // BUNDLE_BYTES}"
                        for cost in cumulative_costs
                    ],
                }
            )


def _read_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    resolve_uri = cache(files.locate)
    rows = []
    buffered_bytes = 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        if rows and buffered_bytes + file["size_bytes"] > BUNDLE_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, buffered_bytes = [], 0
        fs, bucket_root = resolve_uri(file["uri"])
        with fs.open_input_file(
            _resolve_bucket_path(bucket_root, file["path"])
        ) as stream:
            rows.append(
                {
                    "path": file["path"],
                    "modified_micros": file["modified_micros"],
                    "content": stream.read(),
                }
            )
        buffered_bytes += file["size_bytes"]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
