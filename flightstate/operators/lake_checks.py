"""Data quality checks for lake objects: inventory, validation, duplicate detection and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    map_keys,
    map_values,
    nullif,
    octet_length,
    posexplode,
    schema_of_variant,
    sha2,
    size,
    substring_index,
    try_variant_get,
    when,
)

from flightstate.cluster import prepare_skewed_lookup
from flightstate.functions import evaluate_once
from flightstate.functions.lake_paths import (
    folder_date,
    parse_partition_hour,
    is_poll_file,
)
from flightstate.operators.documents import (
    element_field,
    is_state,
    parse_documents,
    with_json_object,
)


def build_inventory(objects: DataFrame) -> DataFrame:
    """Aggregate object counts and sizes per bucket and partition hour. Unpartitioned objects have a null date."""
    size_bytes = octet_length("body").cast("bigint")
    return objects.groupBy(
        substring_index("object_path", "/", 1).alias("bucket"),
        folder_date().alias("folder_date"),
        parse_partition_hour().alias("hour"),
    ).agg(
        F.count("*").alias("objects"),
        count_if(col("object_path").endswith(".json")).alias("json_files"),
        F.sum(size_bytes).alias("total_bytes"),
        F.min(size_bytes).alias("min_bytes"),
        F.max(size_bytes).alias("max_bytes"),
        F.max("modified_at").alias("last_modified"),
    )


def inspect_objects(objects: DataFrame) -> DataFrame:
    """Add each object's `verdict` (stray, unreadable, empty or ok), its element counts, and a `digest` if ok."""
    candidates = objects.withColumnRenamed("body", "content").withColumn(
        "is_poll_file", is_poll_file()
    )
    parsed = parse_documents(
        candidates.withColumn("body", when(col("is_poll_file"), col("content"))),
        ["icao24"],
    )
    states = F.filter("elements", is_state)
    counts = {
        "elements": size("elements"),
        "usable": size(states),
        "skipped": size("elements") - size(states),
        "without_address": size(
            F.filter(states, lambda state: element_field(state, "icao24").isNull())
        ),
    }
    verdict = (
        when(~col("is_poll_file"), "stray")
        .when(~col("readable"), "unreadable")
        .when(size("elements") == 0, "empty")
        .otherwise("ok")
    )
    return parsed.select(
        "object_path",
        "modified_at",
        col("content").alias("body"),
        verdict.alias("verdict"),
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        when(verdict == "ok", sha2("content", 256)).alias("digest"),
    )


def with_duplicate_of(inspected: DataFrame) -> DataFrame:
    """Replace `digest` with `duplicate_of`: the minimum path with the same digest, or null for non-duplicates."""
    # Fall back to the object path as the join key to avoid skew from null digests.
    keyed = inspected.withColumn(
        "digest", coalesce("digest", concat(lit("/"), "object_path"))
    )
    originals = keyed.groupBy("digest").agg(
        F.min("object_path").alias("original"), F.count("*").alias("copies")
    )
    return (
        keyed.join(
            prepare_skewed_lookup(originals.filter(col("copies") > 1)), "digest", "left"
        )
        .withColumn("duplicate_of", nullif("original", "object_path"))
        .drop("digest", "original", "copies")
    )


def _json_type(type_name: Column) -> Column:
    return (
        when(type_name == "VOID", "null")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name == "STRING", "string")
        .when(type_name.startswith("ARRAY"), "array")
        .when(type_name.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def profile_json_types(objects: DataFrame) -> DataFrame:
    """Count occurrences and distinct files for each JSON type, per partition date, layout and field."""
    poll_files = objects.filter(is_poll_file()).select(
        "object_path", folder_date().alias("folder_date"), "body"
    )
    elements = with_json_object(
        poll_files, "document", col("body"), "states variant"
    ).select(
        "object_path",
        "folder_date",
        explode(try_variant_get("document.states", "$", "array<variant>")).alias(
            "element"
        ),
    )
    named = try_variant_get("element", "$", "map<string, variant>")
    values = coalesce(
        map_values("named"), try_variant_get("element", "$", "array<variant>")
    )
    entries = arrays_zip(
        coalesce(map_keys("named"), array()).alias("key"), values.alias("value")
    )
    return (
        elements.withColumn("named", named)
        .select(
            "object_path", "folder_date", posexplode(entries).alias("place", "entry")
        )
        .withColumn("type_name", evaluate_once(schema_of_variant("entry.value")))
        .groupBy(
            "folder_date",
            when(isnull("entry.key"), "vector").otherwise("named").alias("layout"),
            coalesce("entry.key", col("place").cast("string")).alias("field"),
            _json_type(col("type_name")).alias("json_kind"),
        )
        .agg(
            F.count("*").alias("occurrences"),
            count_distinct("object_path").alias("files"),
        )
    )
