"""Near-duplicate vectors by an exact metric range join around pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.llm.groups import by_tile, components, in_tile, roots, tiles, whole_groups
from postsift.session import keep, table_path

SLACK = 1e-9  # widens a cell's border by more than the rounding errors of a distance


@F.pandas_udf(T.BinaryType())
def unit_vector(vectors: pd.Series) -> pd.Series:
    """The vector at length 1, as the bytes of doubles; null for one without a direction."""
    def unit(v):
        if v is None or not len(v):
            return None
        v = np.array(v, dtype=float)
        if not np.isfinite(v).all() or not v.any():
            return None
        v = v / np.abs(v).max()
        return (v / np.sqrt(v @ v)).tobytes()
    return vectors.map(unit)


def matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=float).reshape(len(column), -1)


def border_distances(units: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest pivot, and its distance to the plane midway to every other pivot.

    A vector within distance r of another can be nearer to a different pivot only
    if it lies within r of the plane between the two pivots (triangle inequality).
    """
    near = units @ pivots.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-12))
    return home, (near[np.arange(len(units)), home][:, None] - near) / apart[home]


def choose_pivots(sample: np.ndarray, total: int, radius: float, tile_rows: int, most: int) -> np.ndarray:
    """The number of pivots that makes the fewest rows, counted on a sample.

    More pivots make smaller cells, but a vector near a border is copied into
    each neighbouring cell; where vectors spread evenly over many dimensions
    nearly all lie near borders and few pivots are best. The result of the join
    is the same for any number.
    """
    best, cost = sample[:1], np.inf
    count = 4
    while count <= min(most, max(4, len(sample) // 4)):
        pivots = np.unique(sample[:count], axis=0)
        home, border = border_distances(sample, pivots)
        member = (border <= radius) & (np.arange(len(pivots)) <= home[:, None])
        cells = member.sum(axis=0) / len(sample) * total
        rows = (cells * np.ceil(cells / tile_rows)).sum()
        if rows < cost:
            best, cost = pivots, rows
        count *= 4
    return best


def near_vectors(vectors: DataFrame, id_col: str, vector_col: str, group_col: str, threshold: float = 0.93,
                 tile_rows: int = 2048, sample_rows: int = 4096, most_pivots: int = 1024) -> DataFrame:
    """Links and components of vectors with cosine >= threshold within a group.

    Exact: equal vectors of a group become one first; pivots (chosen on at most
    `sample_rows` vectors) cut the sphere into cells, vectors within the search
    radius of a cell's border are copied into it, and each cell is joined on its
    own, in tiles of at most 2 x tile_rows vectors. A pair is compared once, in the cell
    of the lower-numbered of its two home pivots.

    Returns one row per input row: the id, n_links (other rows linked directly),
    component_id (smallest id reachable) and kept (id = component_id). Vectors
    that are null, empty, zero or not finite, and rows without a group, link with
    nothing; a row without an id as well (component_id null, kept). Vectors of
    different lengths never link. Repeated rows count as vectors of their own.
    Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(group_col).alias("grp"),
                          unit_vector(F.col(vector_col)).alias("unit"))
    usable = F.col("id").isNotNull() & F.col("grp").isNotNull() & F.col("unit").isNotNull()
    # Equal vectors of a group share 128 bits of hashes.
    rows = rows.withColumn("h1", F.when(usable, F.xxhash64("grp", "unit"))).withColumn(
        "h2", F.when(usable, F.xxhash64(F.lit(1), "unit", "grp")))
    rows = keep(rows, "near_vectors")
    points = (rows.where("h1 is not null").groupBy("h1", "h2")
              .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"),
                   F.first("grp").alias("grp"), F.first("unit").alias("unit")))
    points = keep(points, "near_vectors")

    radius = float(np.sqrt(2 - 2 * threshold)) + SLACK
    total, widths = points.agg(F.count(F.lit(1)), F.collect_set(F.length("unit"))).first()
    pivots = {}
    for width in widths:
        sample = (points.where(F.length("unit") == width).orderBy(F.xxhash64(F.lit(3), "h1"), "node")
                  .select("unit").limit(sample_rows).toPandas())
        pivots[width] = choose_pivots(matrix(sample["unit"]), total, radius, tile_rows, most_pivots)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for width, part in frame.groupby(frame["unit"].str.len()):
                home, border = border_distances(matrix(part["unit"]), pivots[width])
                row, cell = np.nonzero((border <= radius) & (np.arange(border.shape[1]) <= home[:, None]))
                out = part.iloc[row]
                yield out.assign(pivot=cell, home=home[row] == cell, width=width)

    placed = points.select("node", "copies", "grp", "unit").mapInPandas(
        place, points.select("node", "copies", "grp", "unit", F.lit(0).alias("pivot"),
                             F.lit(True).alias("home"), F.lit(0).alias("width")).schema)
    placed = placed.select("node", "copies", "unit", "home",
                           F.xxhash64("grp", "pivot", "width").alias("cell"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(frames):
            home = group["home"].to_numpy()
            if not home.any():
                continue
            units, node, copies = matrix(group["unit"]), group["node"].to_numpy(), group["copies"].to_numpy()
            linked = (units @ units.T >= threshold) & in_tile(group) & (home[:, None] | home[None, :])
            found = np.flatnonzero(linked.any(axis=0))
            if found.size:
                yield pd.DataFrame({"node": node[found], "links": (linked @ copies)[found],
                                    "root": node[roots(linked)[found]]})

    links = keep(by_tile(tiles(placed, "cell", "node", tile_rows), "node").mapInPandas(compare, "node long, links long, root long"),
                 "near_vectors")
    reach = components(links, "near_vectors", "node", "root")
    per_point = (points.select("h1", "h2", "node", "copies")
                 .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                 .join(reach, "node", "left"))
    component = F.coalesce("component", "node", "id")
    return rows.select("id", "h1", "h2").join(per_point, ["h1", "h2"], "left").select(
        F.col("id").alias(id_col),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate vectors of `embeddings`, compared within their label at cosine 0.93."""
    return near_vectors(spark.read.parquet(table_path(table_dir, "embeddings")), "vec_id", "embedding", "label")
