"""Fixed-radius neighbour counts using a 3D grid, independent of postal code boundaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from regilink.functions.sphere import (
    chord_metres,
    great_circle_metres,
    position,
    squared_chord,
)
from regilink.geo.places import COORDINATE_COLUMNS
from regilink.operators.joins import TILE_ROWS, skew_safe_join, tiled_join
from regilink.sources.scratch import materialize

NEIGHBOURHOOD_METRES = 500

_OWN = ("x", "y", "z")
_OTHER = ("other_x", "other_y", "other_z")
_CELL_COLUMNS = ("cell_x", "cell_y", "cell_z")


def _compute_neighbourhood_stats(
    points_df: DataFrame, radius_metres: float, tile_rows: int
) -> DataFrame:
    """Count association establishments at (``here``) and ``around`` each point.

    ``nearest`` is the distance to the closest one around it. Points with associations are
    replicated to all adjacent grid cells, so each point only needs to join on its own cell.
    """

    def get_cell_index(axis: str) -> Column:
        return floor(col(axis) / (radius_metres + 1))

    query_points_df = points_df.withColumns(
        {name: get_cell_index(axis) for name, axis in zip(_CELL_COLUMNS, _OWN)}
    )
    candidates_df = points_df.filter(col("here") > 0).toDF(
        *(f"other_{name}" for name in points_df.columns)
    )
    for name, axis in zip(_CELL_COLUMNS, _OTHER):
        candidates_df = candidates_df.withColumn(
            name, explode(sequence(get_cell_index(axis) - 1, get_cell_index(axis) + 1))
        )

    chord_squared = squared_chord(tuple(map(col, _OWN)), tuple(map(col, _OTHER)))
    is_different_point = expr(
        "latitude <> other_latitude OR longitude <> other_longitude"
    )
    join_condition = (
        chord_squared <= chord_metres(radius_metres) ** 2
    ) & is_different_point
    return (
        tiled_join(
            query_points_df, candidates_df, _CELL_COLUMNS, join_condition, tile_rows
        )
        .select(
            *COORDINATE_COLUMNS,
            col("other_here").alias("around"),
            chord_squared.alias("chord"),
        )
        .unionByName(
            points_df.select(*COORDINATE_COLUMNS, "here"), allowMissingColumns=True
        )
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            F.sum("here").alias("here"),
            zeroifnull(F.sum("around")).alias("around"),
            great_circle_metres(F.min("chord")).alias("nearest"),
        )
    )


def count_nearby_associations(
    geocoded_df: DataFrame,
    links_df: DataFrame,
    radius_metres: float = NEIGHBOURHOOD_METRES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Count other linked sirets within ``radius_metres`` of each siret, with the nearest distance.

    Co-located establishments, such as a business centre, are grouped and compared only once.
    """
    linked_sirets_df = links_df.select("siret", lit(1).alias("own")).distinct()
    sites_df = materialize(
        geocoded_df.groupBy("siret")
        .agg(F.min(struct(*COORDINATE_COLUMNS)).alias("point"))
        .join(linked_sirets_df, "siret", "left")
        .select("siret", "point.*", zeroifnull("own").alias("own")),
        "sites",
    )
    points_df = materialize(
        sites_df.groupBy(*COORDINATE_COLUMNS)
        .agg(F.sum("own").alias("here"))
        .withColumns(dict(zip(_OWN, position(*map(col, COORDINATE_COLUMNS))))),
        "points",
    )
    colocated_count = col("here") - col("own")
    return skew_safe_join(
        sites_df,
        _compute_neighbourhood_stats(points_df, radius_metres, tile_rows),
        COORDINATE_COLUMNS,
        "left",
    ).select(
        "siret",
        (colocated_count + col("around")).alias("neighbours"),
        when(colocated_count > 0, 0)
        .otherwise(F.round("nearest"))
        .cast("int")
        .alias("nearest_metres"),
    )
