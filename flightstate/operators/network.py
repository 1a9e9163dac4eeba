"""Flight network analytics: routes, hubs and corridors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    shiftleft,
    shiftright,
    struct,
    when,
)

from flightstate.cluster import prepare_skewed_lookup, checkpoint
from flightstate.functions import ColumnOrName, as_column
from flightstate.functions.clock import seconds_between
from flightstate.functions.geo import grid_index, inside, has_valid_position
from flightstate.primitives.bursts import sessionize_bursts
from flightstate.primitives.graphs import connected_components, page_rank
from flightstate.primitives.percentiles import cumulative_counts, median
from flightstate.settings import GLOBE, LEG_GAP_SECONDS

# A cell ID packs the grid row and column, offset to be positive, into this many bits each. IDs sort in row-major order.
CELL_BITS = 20
CELL_OFFSET = 1 << (CELL_BITS - 1)


def _cell(cells_per_degree: int) -> Column:
    row, column = (
        grid_index(name, cells_per_degree) + CELL_OFFSET
        for name in ("latitude", "longitude")
    )
    return shiftleft(row.cast("bigint"), CELL_BITS) + column


def _decode_cell_id(
    cell_id: ColumnOrName, row_alias: str, column_alias: str
) -> tuple[Column, Column]:
    row = shiftright(cell_id, CELL_BITS)
    column = as_column(cell_id).bitwiseAND((1 << CELL_BITS) - 1)
    return (row - CELL_OFFSET).cast("int").alias(row_alias), (
        column - CELL_OFFSET
    ).cast("int").alias(column_alias)


def trips(reports: DataFrame) -> DataFrame:
    """Return flight legs that start and end on the ground in different one-degree cells, `source` and `target`."""
    report = struct("polled_at", "state_id", "on_ground", _cell(1).alias("cell"))
    endpoint_aggs = (F.min(report).alias("first"), F.max(report).alias("last"))
    return (
        sessionize_bursts(
            reports.filter(has_valid_position()),
            ["icao24"],
            LEG_GAP_SECONDS,
            *endpoint_aggs,
        )
        .groupBy("icao24", "session")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .filter(
            col("first.on_ground")
            & col("last.on_ground")
            & (col("first.cell") != col("last.cell"))
        )
        .select(
            "icao24",
            col("first.cell").alias("source"),
            col("last.cell").alias("target"),
            seconds_between("first.polled_at", "last.polled_at").alias("seconds"),
        )
    )


def aggregate_routes(reports: DataFrame) -> DataFrame:
    """Compute the trip count, distinct aircraft count and exact median duration per origin-destination pair."""
    trips_df = checkpoint(trips(reports))
    route_keys = ["source", "target"]
    totals = trips_df.groupBy(*route_keys).agg(
        count("*").alias("trips"), count_distinct("icao24").alias("aircraft")
    )
    durations = (
        cumulative_counts(trips_df, route_keys, col("seconds"))
        .groupBy(*route_keys)
        .agg(median().alias("median_seconds"))
    )
    return totals.join(durations, route_keys).select(
        *_decode_cell_id("source", "from_lat", "from_lon"),
        *_decode_cell_id("target", "to_lat", "to_lon"),
        "trips",
        "aircraft",
        "median_seconds",
    )


def rank_hubs(reports: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute departures, arrivals and PageRank for every cell where a trip starts or ends."""
    edges = checkpoint(
        trips(reports).groupBy("source", "target").agg(count("*").alias("weight"))
    )
    movements = (
        edges.unpivot("weight", ["source", "target"], "end", "node")
        .groupBy("node")
        .agg(
            F.sum(when(col("end") == "source", col("weight")).otherwise(0)).alias(
                "departures"
            ),
            F.sum(when(col("end") == "target", col("weight")).otherwise(0)).alias(
                "arrivals"
            ),
        )
    )
    ranked = movements.join(page_rank(edges, iterations), "node")
    return ranked.select(
        *_decode_cell_id("node", "cell_lat", "cell_lon"),
        "departures",
        "arrivals",
        "score",
    )


def find_corridors(reports: DataFrame, cells_per_degree: int = 8) -> DataFrame:
    """Return cells with at least average airborne traffic, each labelled with its corridor (connected component)."""
    airborne = reports.filter(~col("on_ground") & inside(GLOBE))
    cells = checkpoint(
        airborne.groupBy(_cell(cells_per_degree).alias("node")).agg(
            count("*").alias("positions")
        )
    )
    total_positions, cell_count = cells.agg(F.sum("positions"), count("*")).first()
    dense_cells = cells.filter(
        col("positions") >= (-(-total_positions // cell_count) if cell_count else 0)
    )

    # Emit a self-loop and edges to neighbours with higher IDs; neighbours with lower IDs emit the remaining edges.
    row_stride = 1 << CELL_BITS
    neighbours = explode(
        array(
            *(
                col("node") + offset
                for offset in (0, 1, row_stride - 1, row_stride, row_stride + 1)
            )
        )
    )
    edges = dense_cells.select(col("node").alias("a"), neighbours.alias("b")).join(
        dense_cells.toDF("b", "_"), "b", "left_semi"
    )
    components = connected_components(edges)
    corridors = components.groupBy("component").agg(
        F.min("node").alias("least"), count("*").alias("corridor_cells")
    )
    return (
        dense_cells.join(components, "node")
        .join(prepare_skewed_lookup(corridors), "component")
        .select(
            *_decode_cell_id("node", "cell_y", "cell_x"),
            "positions",
            *_decode_cell_id("least", "corridor_y", "corridor_x"),
            "corridor_cells",
        )
    )
