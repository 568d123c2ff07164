"""A terrain model fitted to points with a recorded elevation.

Records are first aggregated to one median per small grid cell. This limits the effect of data entry errors and
oversampled locations, and makes later steps scale with the area covered rather than the record count. The medians
are interpolated onto lattices of increasing spacing. Predictions are a weighted average of the lattices, favouring
the finest one with nearby data, so they are detailed where records are dense and smooth where they are sparse.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildledger.functions import geometry, rules
from wildledger.operators.skew import salted_join
from wildledger.operators.spatial import CELL_KEY, points
from wildledger.session import materialise

SQUARE_METRES = 250
LATTICE_METRES = (500, 2000, 8000, 32_000)

_NODE_KEY = ["spacing", "node_x", "node_y"]


class TerrainModel(NamedTuple):
    """Lattice nodes with their ``height`` and ``trust`` weight, and a fallback height for points far from any node."""

    nodes: DataFrame
    fallback: float


def _get_bilinear_weights(cells: DataFrame) -> DataFrame:
    """Return the four nodes around each cell's centre in each lattice, with their bilinear weights in ``share``."""
    coords = {
        axis: f"(cell_{axis} + 0.5D) * {SQUARE_METRES} / spacing" for axis in "xy"
    }
    return (
        cells.withColumn("spacing", F.explode(F.lit(list(LATTICE_METRES))))
        .selectExpr("*", "stack(4, 0, 0, 0, 1, 1, 0, 1, 1) AS (step_x, step_y)")
        .withColumns(
            {
                f"node_{axis}": F.expr(f"floor({coords[axis]}) + step_{axis}")
                for axis in "xy"
            }
        )
        .withColumn(
            "share",
            F.expr(
                f"(1 - abs({coords['x']} - node_x)) * (1 - abs({coords['y']} - node_y))"
            ),
        )
    )


def fit_terrain(samples: DataFrame) -> TerrainModel:
    """Fit a terrain model to rows with ``x``, ``y`` and a non-null ``height``."""
    medians = samples.groupBy(
        *rules.alias_columns(geometry.grid_cell(SQUARE_METRES))
    ).agg(F.expr("double(percentile_approx(height, 0.5, 100)) AS height"))
    nodes = materialise(
        _get_bilinear_weights(medians)
        .groupBy(*_NODE_KEY)
        .agg(
            F.expr("sum(share * height) / sum(share) AS height"),
            F.expr("least(sum(share), 1) / pow(spacing, 3) AS trust"),
        )
    )
    return TerrainModel(nodes, nodes.agg(F.avg("height")).first()[0] or 0.0)


def predict_height(df: DataFrame, model: TerrainModel, row_id: str) -> DataFrame:
    """Add a ``predicted`` height to rows with ``x`` and ``y``, computed once per grid cell from position alone."""
    gridded = df.withColumns(geometry.grid_cell(SQUARE_METRES))
    heights = (
        _get_bilinear_weights(gridded.select(*CELL_KEY).distinct())
        .join(model.nodes, _NODE_KEY)
        .groupBy(*CELL_KEY)
        .agg(F.expr("sum(share * trust * height) / sum(share * trust) AS predicted"))
    )
    return (
        salted_join(gridded, heights, CELL_KEY, row_id, "left")
        .drop(*CELL_KEY)
        .fillna({"predicted": model.fallback})
    )


def estimate_elevations(deliveries: DataFrame, train_before: date) -> DataFrame:
    """Train on elevations recorded before ``train_before`` and predict the elevation of all other point sightings."""
    elevation = rules.usable_elevation()
    is_training = (
        elevation.isNotNull() & (rules.sighting_day() < train_before)
    ).eqNullSafe(True)
    point_sightings = points(deliveries, "geometrie").withColumns(
        {"height": elevation, "training": is_training}
    )
    sightings = materialise(
        point_sightings.select("id_obs", "x", "y", "height", "training").distinct()
    )
    predictions = predict_height(
        sightings.filter("NOT training"),
        fit_terrain(sightings.filter("training")),
        "id_obs",
    )
    return predictions.selectExpr("id_obs", "height AS recorded", "predicted")
