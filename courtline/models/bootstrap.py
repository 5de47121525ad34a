"""Linear models refitted on many resamples of the rows, in one pass over them.

Drawing as many rows as there are, with replacement, takes each row a nearly Poisson-distributed
number of times. A row's numbers for all resamples come from hashes of its key, so they don't
depend on partitions, and the weighted moments of all resamples are one matrix product for
each batch. Only moments are shuffled.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.models.linear import Moments

# Python workers need not have this package installed: its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Chance of at most 0, 1, 2, .. draws of a row.
AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(17)])
#: Rows whose numbers a task holds at once.
BLOCK = 4096


def draw_counts(keys: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """How often each resample takes each row: Poisson numbers with mean 1, from 64-bit keys."""
    x = keys.view(np.uint64)[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(AT_MOST, (x ^ (x >> np.uint64(31))) / 2.0**64).astype(float)


def resampled_moments(rows: DataFrame, features: list[str], keys: list[str], draws: int = 500, label: str = "y",
                      seed: int = 42) -> list[Moments]:
    """The moments of (features, label) in each resample of ``rows``, which ``keys`` tell apart."""
    p = len(features)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((draws, (p + 2) ** 2))
        for batch in batches:
            table = np.column_stack([np.ones(batch.num_rows), *(batch[c].to_numpy(zero_copy_only=False) for c in [*features, label])])
            key = batch["key"].to_numpy()
            for i in range(0, len(key), BLOCK):
                part = table[i : i + BLOCK]
                products = (part[:, :, None] * part[:, None, :]).reshape(len(part), -1)
                total += draw_counts(key[i : i + BLOCK], draws, seed).T @ products
        yield pa.RecordBatch.from_arrays([pa.array(range(draws), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["draw", "sums"])

    inputs = rows.select(F.xxhash64(*keys).alias("key"), *[F.col(c).cast("double").alias(c) for c in [*features, label]])
    parts = inputs.mapInArrow(summed, "draw int, sums array<double>").select("draw", F.posexplode("sums").alias("place", "value"))
    sums = parts.groupBy("draw", "place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros((draws, (p + 2) ** 2))
    out[sums["draw"].to_numpy(), sums["place"].to_numpy()] = sums["value"].to_numpy()
    return [Moments(m[0, 0], m[0, 1:-1], m[0, -1], m[1:-1, 1:-1], m[1:-1, -1], m[-1, -1]) for m in out.reshape(draws, p + 2, p + 2)]
