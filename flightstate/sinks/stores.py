"""Output stores for final reports, backed by a file system or any system with a Spark connector."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, sha2, struct, to_json
from pyspark.sql.streaming import DataStreamWriter

from flightstate import files
from flightstate.sinks.tables import truncate_partitions, replace_partitions
from flightstate.sources.tables import read_table_or_empty


@dataclass(frozen=True)
class FolderStore:
    """A file-based store with one directory per table under `root`, partitioned by the first key column."""

    root: str
    file_format: str = "parquet"

    def save(
        self,
        table: str,
        df: DataFrame,
        key_columns: Sequence[str],
        covering: Collection = (),
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate those in `covering` for which it has no rows."""
        path = f"{self.root}/{table}"
        column = key_columns[0]
        existing_values = {
            value
            for value in covering
            if files.exists(df.sparkSession, f"{path}/{column}={value}")
        }
        if existing_values:
            stale_values = existing_values - set(df.agg(collect_set(column)).first()[0])
            truncate_partitions(
                df.drop(column),
                (f"{path}/{column}={value}" for value in stale_values),
                self.file_format,
            )
        replace_partitions(df, path, [column], self.file_format)

    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        """Read the current contents of a table."""
        return read_table_or_empty(
            spark, f"{self.root}/{table}", schema, self.file_format
        )


@dataclass(frozen=True)
class ConnectorStore:
    """A search index or document store accessed through its Spark connector.

    `{table}` in an option value is replaced with the table name. Saved rows get an `id_column` hashed from their key;
    configure the connector to use it as the document ID so that reruns upsert rows instead of duplicating them.
    """

    connector: str
    options: Mapping[str, str]
    id_column: str = "row_id"

    def save(
        self,
        table: str,
        df: DataFrame,
        key_columns: Sequence[str],
        covering: Collection = (),
    ) -> None:
        """Write rows with an ID hashed from `key_columns`. Stale rows cannot be deleted through a connector."""
        keyed_df = df.withColumn(
            self.id_column, sha2(to_json(struct(*key_columns)), 256)
        )
        keyed_df.write.format(self.connector).options(**self._options(table)).mode(
            "append"
        ).save()

    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        """Read the current contents of a table."""
        return (
            spark.read.schema(schema)
            .format(self.connector)
            .options(**self._options(table))
            .load()
        )

    def stream_writer(self, table: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a streaming DataFrame to a table."""
        return df.writeStream.format(self.connector).options(**self._options(table))

    def _options(self, table: str) -> dict[str, str]:
        return {
            name: value.replace("{table}", table)
            for name, value in self.options.items()
        }


Store = FolderStore | ConnectorStore
