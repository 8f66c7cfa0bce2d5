"""Local outlier factor (Breunig et al., 2000) over two features, exactly,
without an all-pairs join.

Rows are reduced to distinct points with multiplicities (repeated rows sit at
distance 0 from each other).  The points are cut into tiles of about equal
size: slabs along x, each cut along y.  A first search within a point's own
tile bounds its k-distance from above; later ones also ask those other tiles that the
disc of that radius touches.  A tile answers each point with one row: first the distances
of its k nearest rows there, which give the k-distance, then the sum of their reach
distances, which gives the local reachability density, then the sum of their densities,
which gives the factor.  Tiles find the neighbours anew each time, so that no pairs of
neighbours are stored or sent: there are k of them, ties not counted, for each point.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.star import dense_ids
from ledgerlens.session import cut_lineage

EPS = 1e-10
TILE_POINTS = 1024
BLOCK_POINTS = 1024


def _tiles(points: DataFrame, distinct: int, tile_points: int) -> DataFrame:
    """Add ``pid``, ``slab`` and ``tile`` to distinct points (x, y, w)."""
    cuts = max(1, math.isqrt(distinct // tile_points))
    by_x = dense_ids(points, ["x", "y"], id_col="pid").withColumn(
        "slab", F.floor(F.col("pid").cast("long") * cuts / distinct))
    by_y = dense_ids(by_x, ["y", "x"], ["slab"], id_col="place")
    in_slab = distinct // cuts + 1
    return cut_lineage(by_y.select(
        F.col("pid").cast("long").alias("pid"), "x", "y", "w", "slab",
        (F.col("slab") * cuts + F.floor(F.col("place").cast("long") * cuts / in_slab)).alias("tile")))


def _nearest(k: int):
    def answer(points: pd.DataFrame, dist: np.ndarray, rows: np.ndarray) -> dict:
        """Distances of the k nearest rows in ascending order."""
        few = min(k + 1, len(points))
        first = np.argpartition(dist, few - 1, axis=1)[:, :few]
        first = np.take_along_axis(first, np.argsort(np.take_along_axis(dist, first, 1), axis=1), 1)
        near, copies = np.take_along_axis(dist, first, 1), np.minimum(np.take_along_axis(rows, first, 1), k)
        return {"nearest": [np.repeat(d, n)[:k] for d, n in zip(near, copies)]}

    return answer


def _answers(tiles: DataFrame, others: DataFrame | None, answer, schema: str) -> DataFrame:
    """Each point of ``tiles`` asks its own tile, and those that ``others`` (pid, tile) names;
    one row for each point and tile asked.

    ``answer`` gets the tile's points, their distances to the asked ones and how many rows
    each of them is, 0 beyond ``kdist``."""
    asked = tiles.select("pid", "x", "y", "kdist", "tile")
    if others is not None:
        asked = asked.unionByName(asked.drop("tile").join(others, "pid"))
    asked = asked.select(*[F.col(c).alias(f"asked_{c}") for c in asked.columns])
    columns = [field.split()[0] for field in schema.split(", ")]

    def search(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame(columns=["pid", *columns])]
        x, y, w, ids = (points[c].to_numpy() for c in ("x", "y", "w", "pid"))
        for start in range(0, len(asked), BLOCK_POINTS):
            block = asked.iloc[start:start + BLOCK_POINTS]
            dist = np.sqrt((block["asked_x"].to_numpy()[:, None] - x) ** 2 + (block["asked_y"].to_numpy()[:, None] - y) ** 2)
            # A row is no neighbour of itself, but its copies are.
            rows = w - (block["asked_pid"].to_numpy()[:, None] == ids)
            rows = np.where(dist <= block["asked_kdist"].to_numpy()[:, None], rows, 0)
            found.append(pd.DataFrame({"pid": block["asked_pid"].to_numpy(), **answer(points, dist, rows)}))
        return pd.concat(found[1:] or found)

    return (tiles.drop("slab").groupBy("tile").cogroup(asked.groupBy("asked_tile"))
            .applyInPandas(search, f"pid long, {schema}"))


def _other_tiles(tiles: DataFrame) -> DataFrame:
    """Points (pid) with every other tile that their disc of radius ``kdist`` touches."""
    boxes = tiles.groupBy("slab", "tile").agg(F.min("x").alias("x0"), F.max("x").alias("x1"),
                                              F.min("y").alias("y0"), F.max("y").alias("y1"))
    asked = tiles.select("pid", "x", "y", "kdist", F.col("tile").alias("home"))
    # Rounding must not lose a tile that a disc only just touches.
    reach = F.col("kdist") + 1e-9 * (1 + F.abs("x") + F.abs("y"))
    reached = asked.groupBy("home").agg(
        F.min(F.col("x") - reach).alias("rx0"), F.max(F.col("x") + reach).alias("rx1"),
        F.min(F.col("y") - reach).alias("ry0"), F.max(F.col("y") + reach).alias("ry1"))
    # Tiles find each other through the slabs, whose number is the root of the tiles' number.
    slabs = boxes.groupBy("slab").agg(F.min("x0").alias("sx0"), F.max("x1").alias("sx1"))
    touched = (reached.join(slabs, (F.col("rx0") <= F.col("sx1")) & (F.col("rx1") >= F.col("sx0")))
               .join(boxes, "slab").where("tile != home and ry0 <= y1 and ry1 >= y0")
               .select("home", "tile", "x0", "x1", "y0", "y1"))
    dx = F.greatest(F.col("x0") - F.col("x"), F.col("x") - F.col("x1"), F.lit(0.0))
    dy = F.greatest(F.col("y0") - F.col("y"), F.col("y") - F.col("y1"), F.lit(0.0))
    return asked.join(touched, "home").where(F.sqrt(dx * dx + dy * dy) <= reach).select("pid", "tile")


def _with_k_distance(tiles: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """(tiled points with ``kdist``, the other tiles that hold neighbours of theirs)."""
    nearest = "nearest array<double>"
    own = _answers(tiles.withColumn("kdist", F.lit(math.inf)), None, _nearest(k), nearest)
    bound = F.coalesce(F.try_element_at("nearest", F.lit(k)), F.lit(math.inf))
    bounded = cut_lineage(tiles.join(own.select("pid", bound.alias("kdist")), "pid"))
    others = cut_lineage(_other_tiles(bounded))
    found = _answers(bounded, others, _nearest(k), nearest).groupBy("pid").agg(
        F.array_sort(F.flatten(F.collect_list("nearest")))[k - 1].alias("kdist"))
    return cut_lineage(tiles.join(found, "pid")), others


def lof_scores(points: DataFrame, x: str, y: str, k: int = 20, tile_points: int = TILE_POINTS) -> DataFrame:
    """``points`` has one row per input row; returns distinct (x, y) with ``lof``."""
    points = points.where(~F.isnan(F.col(x) + F.col(y)))  # nothing is near to a point without a value
    pts = cut_lineage(points.groupBy(F.col(x).alias("x"), F.col(y).alias("y")).agg(F.count(F.lit(1)).alias("w")))
    size = pts.agg(F.count(F.lit(1)).alias("distinct"), F.sum("w").alias("rows")).first()
    kk = min(k, (size["rows"] or 0) - 1)
    if kk <= 0:
        return pts.select(F.col("x").alias(x), F.col("y").alias(y), F.lit(1.0).alias("lof"))
    # ``kk`` is below the number of rows, and a tile holds more points than that.
    tiles, others = _with_k_distance(_tiles(pts, size["distinct"], max(tile_points, 2 * (kk + 1))), kk)
    reach = _answers(tiles, others, lambda points, dist, rows: {
        "neighbours": rows.sum(axis=1), "total": (rows * np.maximum(dist, points["kdist"].to_numpy())).sum(axis=1)},
        "neighbours long, total double").groupBy("pid").agg(
        F.sum("neighbours").alias("neighbours"), (F.sum("total") / F.sum("neighbours")).alias("mr"))
    dense = cut_lineage(tiles.join(reach, "pid").withColumn("lrd", 1.0 / (F.lit(EPS) + F.col("mr"))).drop("mr"))
    around = _answers(dense, others, lambda points, dist, rows: {
        "total": (rows * points["lrd"].to_numpy()).sum(axis=1)},
        "total double").groupBy("pid").agg(F.sum("total").alias("total"))
    return dense.join(around, "pid").select(
        F.col("x").alias(x), F.col("y").alias(y), (F.col("total") / F.col("neighbours") / F.col("lrd")).alias("lof"))
