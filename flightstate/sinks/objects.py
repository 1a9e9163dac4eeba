"""Write files with data-dependent names, which Spark's built-in writers do not support."""

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flightstate import files
from flightstate.functions.lake_paths import to_file_path


def put_objects(objects: DataFrame, root: str) -> None:
    """Write each row's `body` to its `object_path` under `root`, on the executors.

    Each file is written atomically, and task retries rewrite the same content.
    """
    files.make_dirs(objects.sparkSession, root)
    uri = files.to_uri(objects.sparkSession, root)
    contents = objects.select(
        to_file_path(col("object_path")).alias("path"), col("body").cast("binary")
    )
    contents.mapInArrow(
        partial(_write_object_batches, uri=uri), "path string"
    ).write.format("noop").mode("append").save()


def _write_object_batches(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, root = files.locate(uri)
    temp_name = f".{uuid.uuid4().hex}.draft"
    for batch in batches:
        paths = [f"{root}/{path}" for path in batch["path"].to_pylist()]
        for parent_dir in set(map(posixpath.dirname, paths)):
            fs.create_dir(parent_dir)
        for path, body in zip(paths, batch["body"]):
            temp_path = f"{posixpath.dirname(path)}/{temp_name}"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(body.as_buffer())
            fs.move(temp_path, path)
        yield batch.select(["path"])
