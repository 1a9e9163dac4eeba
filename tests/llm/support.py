"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ra ten sul vo ne di pé".split()
STOP_WORDS = "the of and to in".split()


def prose(words: int, seed: int = 0) -> str:
    """Generate deterministic synthetic text with the given number of words."""
    rng, tokens = random.Random(seed), []
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(STOP_WORDS) if rng.random() < 0.3 else word
        word = word.title() if not tokens or tokens[-1].endswith(".") else word
        tokens.append(word + rng.choice([".", ",", *[""] * 12]))
    return " ".join(tokens)


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return table(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add string columns that collide with an operator's column names, plus some with edge-case names."""
    return df.withColumns(
        {name: lit("mine") for name in [*names.split(), "_spare0", "with.dot"]}
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(statement).to_arrow_table()


def min_id_by_component(ids, is_linked) -> dict:
    """Map each ID to the minimum ID in its connected component, using breadth-first search."""
    components = {}
    for root in sorted(ids):
        queue = [] if root in components else [root]
        components.setdefault(root, root)
        for node in queue:
            neighbors = [
                other
                for other in ids
                if other not in components and is_linked(node, other)
            ]
            components |= dict.fromkeys(neighbors, root)
            queue += neighbors
    return components
