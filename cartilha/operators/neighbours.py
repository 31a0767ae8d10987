"""Exact k-nearest neighbours in low dimensions, without an all-pairs comparison.

A point's neighbours on a Z-order curve give an upper bound on its search radius. Only the grid
cells within that radius are searched, using a grid whose cell width is close to the radius.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.operators.joins import skew_join_details, skew_join_dimension
from cartilha.operators.ordering import with_range_id
from cartilha.operators.ranking import top_n_per_key
from cartilha.session import materialize


def find_nearest_neighbours(
    df: DataFrame, key: str, coord_cols: Sequence[str], k: int
) -> DataFrame:
    """Return each key's `k` nearest neighbours as `neighbour`, Euclidean `distance` and `rank`.

    Keys must be unique and coordinates finite. Ties are broken by lowest key. Rows with identical
    coordinates share one query, and at most `k + 1` of them are kept as candidates.
    """
    points = materialize(df.select(key, F.array(*coord_cols).alias("point")))
    (extent,) = points.agg(
        F.max(F.array_max(F.transform("point", lambda x: F.abs(x))))
    ).first()
    extent = 1.001 * (extent or 1.0)
    eligible = top_n_per_key(points, ["point"], k + 1, "copy", [], [key])
    z_indexed = eligible.withColumn(
        "z", _z_order(F.col("point"), len(coord_cols), extent)
    )
    candidates = with_range_id(z_indexed, ["z"], "range")

    def distance_to(other: Column) -> Column:
        return F.sqrt(
            sum(
                (F.col("point")[axis] - other[axis]) ** 2
                for axis in range(len(coord_cols))
            )
        )

    z_window = (
        Window.partitionBy("range").orderBy("z", "point").rowsBetween(-2 * k, 2 * k)
    )
    upper_bound = F.get(F.sort_array(F.transform("around", distance_to)), k)
    radius = (
        F.coalesce(upper_bound, F.lit(2 * extent * len(coord_cols))) + extent * 1e-12
    )
    queries = materialize(
        candidates.withColumn("around", F.collect_list("point").over(z_window))
        .filter("copy = 1")
        .select(
            "point",
            radius.alias("radius"),
            F.pow(2, F.ceil(F.log2(radius))).alias("width"),
        )
    )
    # Widths are powers of two between the tolerance above and the extent, so there are fewer than 50.
    widths = [width for (width,) in queries.select("width").distinct().collect()]

    cell_cols = [f"cell_{axis}" for axis in range(len(coord_cols))]
    grid_index = candidates.select(
        F.col(key).alias("neighbour"),
        F.col("point").alias("other"),
        F.explode(F.lit(widths).cast("array<double>")).alias("width"),
    )
    for axis, cell_col in enumerate(cell_cols):
        low, high = (F.col("point")[axis] + sign * F.col("radius") for sign in (-1, 1))
        queries = queries.withColumn(
            cell_col, F.explode(F.sequence(_grid_cell(low), _grid_cell(high)))
        )
        grid_index = grid_index.withColumn(cell_col, _grid_cell(F.col("other")[axis]))
    pairs = skew_join_details(queries, grid_index, ["width", *cell_cols]).withColumn(
        "distance", distance_to(F.col("other"))
    )
    within_radius = pairs.filter("distance <= radius").select(
        "point", "distance", "neighbour"
    )
    nearest = (
        top_n_per_key(
            within_radius, ["point"], k + 1, "rank", [], ["distance", "neighbour"]
        )
        .groupBy("point")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda x: x["neighbour"] != F.col(key)), 1, k
    )
    exploded = skew_join_dimension(points, nearest, ["point"]).select(
        key, F.posexplode(neighbours)
    )
    return exploded.select(
        key, "col.neighbour", "col.distance", (F.col("pos") + 1).alias("rank")
    )


def _grid_cell(coordinate: Column) -> Column:
    return F.floor(coordinate / F.col("width"))


def _z_order(point: Column, dimensions: int, extent: float) -> Column:
    """Interleave the coordinate bits into a locality-preserving Z-order (Morton) code."""
    bits = 62 // dimensions
    quantised = [
        F.floor((point[axis] / extent + 1) * 2 ** (bits - 1))
        for axis in range(dimensions)
    ]

    def append_bits(code: Column, bit: Column) -> Column:
        for coordinate in quantised:
            code = 2 * code + F.bit_get(coordinate, bit)
        return code

    return F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)), F.lit(0).cast("long"), append_bits
    )
