"""Data lake access. The lake stores one JSON file per poll, partitioned by hour, with one bucket per collector."""

from collections.abc import Collection
from contextlib import suppress
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_trunc,
    lit,
    nullif,
    regexp_replace,
    substring_index,
    timestamp_micros,
)

from flightstate import files
from flightstate.functions.lake_paths import (
    DATE_PREFIX_PATTERN,
    folder_date,
    parse_partition_hour,
    is_poll_file,
    to_object_path,
)
from flightstate.schemas import TABLE_SCHEMAS
from flightstate.sinks.objects import put_objects
from flightstate.sources.objects import list_files, read_files, stream_files
from flightstate.sources.tables import empty_table

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
JSON_FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.json"}
# Paths that Spark's readers also ignore: temporary files and directories, markers and in-progress copies.
HIDDEN_PATH_PATTERN = r"/(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(/|\z)"


@dataclass(frozen=True)
class Lake:
    """A data lake reader. `buckets` is a single bucket path, like `s3a://flights`, or a glob, like `/lake/*`.

    Each file is read as one row with the `lake_files` schema, so multiline documents are supported.
    Directory listing and file reads are distributed across the executors.
    """

    spark: SparkSession
    buckets: str

    def dates(self) -> list[date]:
        """Return the partition dates found in any bucket, in ascending order."""
        partition_dates = set()
        for date_dir in self._folders("????/??/??"):
            with suppress(ValueError):
                partition_dates.add(
                    date.fromisoformat(date_dir[-10:].replace("/", "-"))
                )
        return sorted(partition_dates)

    def read(self, dates: Collection[date]) -> DataFrame:
        """Read the JSON files for the given dates without listing other partitions."""
        return self._load(
            self._folders(_build_date_glob(dates)) if dates else [], ".json"
        )

    def read_everything(self) -> DataFrame:
        """Read all non-empty, non-hidden files, even those outside the expected layout, for inventories and audits."""
        return self._load(self._folders(""), "")

    def list_objects(self, *dates: date) -> DataFrame:
        """List all objects for the given dates with their size and modification time, without opening them.

        Listing is distributed across the executors. Unlike Spark's readers, it includes empty and hidden files.
        """
        listing_df = self._list(
            self._folders(_build_date_glob(dates)) if dates else []
        ).filter(col("below") != "")
        return listing_df.withColumn("object_path", to_object_path(col("path"))).select(
            "object_path",
            substring_index("object_path", "/", 1).alias("bucket"),
            folder_date(DATE_PREFIX_PATTERN).alias("folder_date"),
            parse_partition_hour(DATE_PREFIX_PATTERN).alias("hour"),
            "size_bytes",
            timestamp_micros("modified_micros").alias("modified_at"),
        )

    def read_stream(
        self,
        dates: Collection[date] | None = None,
        files_per_batch: int = 100_000,
        index: str | None = None,
    ) -> DataFrame:
        """Stream existing and newly arriving JSON files for the given dates, or for all dates by default.

        Spark lists new files on every trigger and keeps all their paths in memory. For a large lake, pass `index`,
        a directory with the same lifetime as the stream's checkpoint. The executors then discover new files on
        each call to this method and record their paths in the index.
        """
        if index:
            listing_df = self._readable(
                self._folders(_build_date_glob(dates) if dates else ""), ".json"
            )
            return _as_lake_files(stream_files(listing_df, index, files_per_batch))
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .options(**JSON_FILE_OPTIONS)
        )
        pattern = f"{self.buckets}/{_build_date_glob(dates)}" if dates else self.buckets
        # With the default maxFileAge, Spark would skip files more than a week older than the newest file.
        return self._as_objects(
            reader.load(
                pattern, maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
            )
        )

    def _load(self, directories: list[str], suffix: str) -> DataFrame:
        if not directories:
            return empty_table(self.spark, TABLE_SCHEMAS["lake_files"])
        return _as_lake_files(read_files(self._readable(directories, suffix)))

    def _readable(self, directories: list[str], suffix: str) -> DataFrame:
        # A file at the same level as the buckets has an empty relative path, so fall back to its name.
        relative_path = coalesce(nullif("below", lit("")), concat(lit("/"), "path"))
        return self._list(directories).filter(
            relative_path.endswith(suffix)
            & ~relative_path.rlike(HIDDEN_PATH_PATTERN)
            & (col("size_bytes") > 0)
        )

    def _list(self, directories: list[str]) -> DataFrame:
        bucket_depth = self._above_bucket()
        split_paths = [directory.split("/") for directory in directories]
        locations = [
            ("/".join(parts[: bucket_depth + 1]), "/".join(parts[bucket_depth:]))
            for parts in split_paths
        ]
        uris = {bucket: files.to_uri(self.spark, bucket) for bucket in dict(locations)}
        return list_files(
            self.spark, ((uris[bucket], path) for bucket, path in locations)
        )

    def _folders(self, pattern: str) -> list[str]:
        """Expand a glob within the buckets. Missing dates are allowed, but a missing lake root raises an error."""
        parent, _, basename = self.buckets.rstrip("/").rpartition("/")
        if not files.glob(
            self.spark, f"{parent if basename == '*' else self.buckets}/"
        ):
            raise FileNotFoundError(f"no lake at {self.buckets}")
        return files.glob(self.spark, f"{self.buckets}/{pattern}")

    def _above_bucket(self) -> int:
        """Return the number of slashes before the bucket name in a fully qualified path."""
        return files.qualify_path(self.spark, f"{self.buckets}/name").count("/") - 1

    def _as_objects(self, binary_files_df: DataFrame) -> DataFrame:
        bucket_depth = self._above_bucket()
        return binary_files_df.select(
            to_object_path(
                regexp_replace("path", f"^([^/]*/){{{bucket_depth}}}", "")
            ).alias("object_path"),
            col("modificationTime").alias("modified_at"),
            col("content").cast("string").alias("body"),
        )


def _build_date_glob(dates: Collection[date]) -> str:
    """Build a bucket-relative glob matching the directories for the given dates."""
    return (
        "{"
        + ",".join(day.isoformat().replace("-", "/") for day in sorted(set(dates)))
        + "}"
    )


def _as_lake_files(contents_df: DataFrame) -> DataFrame:
    return contents_df.select(
        to_object_path(col("path")).alias("object_path"),
        date_trunc("millisecond", timestamp_micros("modified_micros")).alias(
            "modified_at"
        ),
        col("content").cast("string").alias("body"),
    )


def restore_lake(objects: DataFrame, root: str, only_polls: bool = True) -> Lake:
    """Restore a `lake_files` archive under `root`: poll files if `only_polls`, otherwise all date-partitioned files."""
    put_objects(
        objects.filter(
            is_poll_file()
            if only_polls
            else folder_date(DATE_PREFIX_PATTERN).isNotNull()
        ),
        root,
    )
    return Lake(objects.sparkSession, f"{root}/*")
