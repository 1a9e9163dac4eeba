"""Throttle events without a sequential scan per key, so that no task has to process all of a key's events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnull, lit, when

from flightstate.cluster import checkpoint, has_rows
from flightstate.primitives.sequences import Sequences


def throttle(events: DataFrame, key: str, cooldown: int) -> DataFrame:
    """Return the `key` and `moment` of the events emitted when each emitted event suppresses its key for `cooldown`.

    `cooldown` must be positive, and `moment` values must be integers that are unique within a key. An event after a
    gap of at least `cooldown` is always emitted. The rest are found by pointer jumping: each event links to the one
    that would be emitted next, and each iteration follows the links from all emitted events, then doubles their
    length. A chain of n emitted events therefore takes about log2(n) rounds of joins.
    """
    event_time = col("moment")
    # Interleave cooldown-end markers with the events. A marker sorts before an event with the same timestamp.
    markers = events.select(
        key, event_time, explode(lit([False, True])).alias("is_event")
    )
    timeline = markers.withColumn(
        "at", when(col("is_event"), event_time).otherwise(event_time + cooldown)
    )
    time_if_event = when(col("is_event"), event_time)
    ordered = Sequences.of(timeline, [key], ["at", "is_event"])
    linked = checkpoint(
        ordered.with_max_before("before", time_if_event)
        .with_min_after("next", time_if_event)
        .rows
    )

    is_chain_start = isnull("before") | (event_time - col("before") >= cooldown)
    emitted = linked.filter(col("is_event") & is_chain_start).select(key, event_time)
    # Skip links to events that are always emitted, which keeps the chains short.
    links = linked.filter(
        ~col("is_event") & (col("next") - col("before") < cooldown)
    ).select(key, event_time, "next")
    while has_rows(links):
        emitted = checkpoint(
            emitted.union(emitted.join(links, [key, "moment"]).select(key, "next"))
        )
        two_hop_links = links.join(links.toDF(key, "next", "beyond"), [key, "next"])
        links = checkpoint(
            two_hop_links.select(key, event_time, col("beyond").alias("next"))
        )
    return emitted
