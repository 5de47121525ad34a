"""The nearest profiles of every profile, among all others, without comparing all pairs.

Several trees cut the space of profiles into cells of about equal numbers. Each level of a
tree cuts along a random direction at the median of the cell above, so profiles in one cell
are alike. A profile is compared exactly with all others in its cell of each tree, and the
nearest of these are its answer: true distances, to profiles that are nearly always the
nearest there are. Up to ``CELL`` profiles make one cell, and the answer is exact.

The medians come from at most ``SAMPLE`` profiles. If a cell still holds many more than it
should, such as many equal profiles, it is dealt out in random parts.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python workers need not have this package installed: its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL = 2048
TREES = 12
SAMPLE = 200_000


class Tree:
    """Cuts along one random direction for each level, at a median for each cell of that level."""

    def __init__(self, sample: np.ndarray, levels: int, rng: np.random.Generator):
        self.directions, self.cuts = [], []
        cell = np.zeros(len(sample), np.int64)
        for level in range(levels):
            direction = rng.normal(size=sample.shape[1])
            along = sample @ direction
            medians = np.zeros(1 << level)
            order = np.lexsort((along, cell))
            bounds = np.searchsorted(cell[order], np.arange((1 << level) + 1))
            filled = np.flatnonzero(np.diff(bounds))
            medians[filled] = along[order[(bounds[filled] + bounds[filled + 1] - 1) // 2]]
            self.directions.append(direction)
            self.cuts.append(medians)
            cell = 2 * cell + (along > medians[cell])

    def cells(self, x: np.ndarray) -> np.ndarray:
        cell = np.zeros(len(x), np.int64)
        for direction, medians in zip(self.directions, self.cuts, strict=True):
            cell = 2 * cell + (x @ direction > medians[cell])
        return cell


def nearest_in_cell(x: np.ndarray, owner: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, other row, distance) of the up to ``k`` nearest rows of other owners, for each row."""
    found, squares = [], (x * x).sum(1)
    for start in range(0, len(x), 256):
        rows = np.arange(start, min(start + 256, len(x)))
        rough = squares[rows, None] + squares - 2 * x[rows] @ x.T
        rough[owner[rows, None] == owner] = np.inf
        near = np.argpartition(rough, min(k + 5, len(x) - 1), axis=1)[:, : k + 6]
        exact = np.sqrt(((x[rows, None, :] - x[near]) ** 2).sum(2))
        exact[owner[rows, None] == owner[near]] = np.inf
        best = np.argsort(exact, axis=1, kind="stable")[:, :k]
        distance = np.take_along_axis(exact, best, 1)
        real = np.isfinite(distance)
        found.append((np.repeat(rows, real.sum(1)), np.take_along_axis(near, best, 1)[real], distance[real]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def standard_scores(rows: DataFrame, features: list[str]) -> DataFrame:
    """Each feature less its mean, over its population standard deviation (1 if that is 0)."""
    stats = rows.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("spread")).alias(c) for c in features]).first()
    return rows.withColumns({c: (F.col(c) - F.lit(stats[c]["mean"] or 0.0)) / F.lit(stats[c]["spread"] or 1.0) for c in features})


def nearest_profiles(profiles: DataFrame, features: list[str], season: str = "season", owner: str = "player_id", k: int = 5,
                     seed: int = 42) -> DataFrame:
    """(season, owner, rank, similar_season, similar_owner, distance): the nearest profiles of other owners.

    ``profiles`` has one row for each season and owner, without nulls.
    """
    x = profiles.select(F.col(season).alias("season"), F.col(owner).alias("owner"), F.array(*[F.col(c).cast("double") for c in features]).alias("x"))
    total = profiles.count()
    levels = max(0, math.ceil(math.log2(max(total, 1) / CELL)))
    taken = x.orderBy(F.xxhash64("season", "owner")).limit(SAMPLE).select("x").toArrow()["x"] if levels else []
    sample = np.array([v.as_py() for v in taken]).reshape(len(taken), len(features))
    rng = np.random.default_rng(seed)
    trees = [Tree(sample, min(levels, int(math.log2(len(sample) / 8))), rng) for _ in range(TREES)] if levels else [Tree(sample, 0, rng)]

    @F.arrow_udf("array<long>")
    def cells(points: pa.Array) -> pa.Array:
        table = points.flatten().to_numpy().reshape(len(points), -1)
        return pa.array(np.column_stack([tree.cells(table) for tree in trees]).tolist(), pa.list_(pa.int64()))

    placed = x.select("*", F.posexplode(cells("x")).alias("tree", "cell"))
    sizes = placed.groupBy("tree", "cell").agg(F.ceil(F.count("*") / (4 * CELL)).alias("parts"))
    dealt = placed.join(sizes, ["tree", "cell"]).withColumn("part", F.pmod(F.xxhash64("season", "owner", "tree"), F.col("parts")))
    kinds = {c: profiles.schema[n].dataType.simpleString() for c, n in (("season", season), ("owner", owner))}

    def compare(rows: pa.Table) -> pa.Table:
        points = rows["x"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
        names = rows["owner"].combine_chunks().dictionary_encode().indices.to_numpy()
        a, b, distance = nearest_in_cell(points, names, k)
        one, other = rows.select(["season", "owner"]).take(a), rows.select(["season", "owner"]).take(b)
        return pa.table([*one.columns, *other.columns, pa.array(distance)], ["season", "owner", "similar_season", "similar_owner", "distance"])

    pairs = dealt.groupBy("tree", "cell", "part").applyInArrow(
        compare, f"season {kinds['season']}, owner {kinds['owner']}, similar_season {kinds['season']}, similar_owner {kinds['owner']}, distance double")
    # At most k pairs from each tree.
    found = F.array_sort(F.collect_set(F.struct("distance", "similar_season", "similar_owner")))
    best = pairs.groupBy("season", "owner").agg(F.slice(found, 1, k).alias("best"))
    return best.select(F.col("season").alias(season), F.col("owner").alias(owner), F.posexplode("best").alias("rank", "b")).select(
        season, owner, (F.col("rank") + 1).cast("long").alias("rank"), F.col("b.similar_season").alias(f"similar_{season}"),
        F.col("b.similar_owner").alias(f"similar_{owner}"), F.col("b.distance").alias("distance"))
