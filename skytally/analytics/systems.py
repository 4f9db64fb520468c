"""Precipitation systems: connected components of rain and snow observations adjacent in space and time.

A node is one hour in a one-degree grid cell. The grid is partitioned into fixed-size tiles that overlap by one
node. Each tile is labelled within a single task, then local components that share a node are merged globally.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    pmod,
)

from skytally.functions.times import hour_number, hour_start
from skytally.functions.weather import is_wet
from skytally.operators.components import connected_components, label_local_components
from skytally.session import materialize

_LONGITUDE_CELLS = 360
# Includes one padding row so that neighbour offsets never wrap from one pole to the other.
_LATITUDE_CELLS = 182
_GRID_CELLS = _LATITUDE_CELLS * _LONGITUDE_CELLS


def _label_tile_components(tile: pa.Table) -> pa.Table:
    """Add a ``piece`` column with the minimum node ID of each node's connected component within the tile."""
    tile = tile.select(["node", "readings", "max_wind"]).sort_by("node")
    nodes = tile["node"].to_numpy()
    lon = nodes % _LONGITUDE_CELLS
    src_indices, dst_indices = [], []
    for d_hour, d_lat, d_lon in itertools.product((0, 1), (-1, 0, 1), (-1, 0, 1)):
        neighbours = (
            nodes
            + d_hour * _GRID_CELLS
            + d_lat * _LONGITUDE_CELLS
            - lon
            + (lon + d_lon) % _LONGITUDE_CELLS
        )
        neighbour_indices = np.minimum(
            np.searchsorted(nodes, neighbours), len(nodes) - 1
        )
        matched_indices = np.flatnonzero(nodes[neighbour_indices] == neighbours)
        src_indices.append(matched_indices)
        dst_indices.append(neighbour_indices[matched_indices])
    labels = label_local_components(
        len(nodes), np.concatenate(src_indices), np.concatenate(dst_indices)
    )
    return tile.append_column("piece", pa.array(nodes[labels]))


def _assign_tiles(coord: Column, prev_coord: Column, tile_size: int) -> Column:
    """Assign a node to its own tile and its predecessor's tile along one axis, with one row per distinct tile."""
    return explode(
        array_distinct(array(floor(coord / tile_size), floor(prev_coord / tile_size)))
    )


def find_precipitation_systems(
    observations: DataFrame, tile_hours: int = 96, tile_degrees: int = 45
) -> DataFrame:
    """Return one row per system, identified by its minimum node. A default tile holds at most 205,000 nodes."""
    latitude = col("latitude")
    longitude = col("longitude")
    is_on_grid = latitude.between(-90, 90) & (longitude >= -180) & (longitude < 180)
    hour, lat, lon, node = map(col, ("hour", "lat", "lon", "node"))
    tiled_df = (
        observations.filter(is_wet() & col("api_timestamp").isNotNull() & is_on_grid)
        .groupBy(
            hour_number("api_timestamp").alias("hour"),
            (floor(latitude) + 90).alias("lat"),
            (floor(longitude) + 180).alias("lon"),
        )
        .agg(count("*").alias("readings"), F.max("wind_speed").alias("max_wind"))
        .withColumn("node", hour * _GRID_CELLS + lat * _LONGITUDE_CELLS + lon)
        .withColumn("hour_tile", _assign_tiles(hour, hour - 1, tile_hours))
        .withColumn("lat_tile", _assign_tiles(lat, lat - 1, tile_degrees))
        .withColumn(
            "lon_tile",
            _assign_tiles(lon, pmod(lon - 1, lit(_LONGITUDE_CELLS)), tile_degrees),
        )
        .drop("hour", "lat", "lon")
    )
    nodes_df = materialize(
        tiled_df.groupBy("hour_tile", "lat_tile", "lon_tile")
        .applyInArrow(
            _label_tile_components,
            "node bigint, readings bigint, max_wind double, piece bigint",
        )
        .groupBy("node", "readings", "max_wind")
        .agg(F.min("piece").alias("piece"), collect_set("piece").alias("pieces"))
    )
    overlap_edges_df = nodes_df.select(
        col("piece").alias("src"), explode("pieces").alias("dst")
    )
    components_df = connected_components(overlap_edges_df).withColumnRenamed(
        "node", "piece"
    )

    first_cell = pmod(F.min(node), lit(_GRID_CELLS))
    return (
        nodes_df.join(components_df, "piece", "left")
        .groupBy(coalesce("component", "piece").alias("system"))
        .agg(
            hour_start(floor(F.min(node) / _GRID_CELLS)).alias("first_hour"),
            (floor(first_cell / _LONGITUDE_CELLS) - 90).cast("int").alias("first_lat"),
            (first_cell % _LONGITUDE_CELLS - 180).cast("int").alias("first_lon"),
            hour_start(floor(F.max(node) / _GRID_CELLS)).alias("last_hour"),
            count("*").alias("node_count"),
            count_distinct(pmod(node, lit(_GRID_CELLS))).alias("cell_count"),
            F.sum("readings").alias("readings"),
            F.max("max_wind").alias("max_wind"),
        )
        .drop("system")
    )
