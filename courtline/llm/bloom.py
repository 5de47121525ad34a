"""Bloom filters of bounded size over the hashes of a table's keys.

Two slots of a bit array stand for a key. The slots are counted in Spark and only
the set bits go to the driver and to the tasks, never more than ``MAX_BITS``. A
filter that has become too small for its table lets more rows through, so callers
do more work but get the same results: each checks what passes exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.storage import stored

MAX_BITS = 1 << 28
BITS_PER_KEY = 16


class KeyFilter:
    """Tells which keys may be among those with all slots set."""

    def __init__(self, keys: DataFrame, key: str, min_rows: int = 1, max_bits: int = MAX_BITS):
        """``min_rows=2`` keeps only slots that at least two rows share: the filter then
        passes every key that may occur more than once."""
        wanted = max(64, BITS_PER_KEY * keys.count())
        self.bits = min(max_bits, 1 << (wanted - 1).bit_length())
        slots = keys.select(F.explode(F.array(*self._slots(F.col(key)))).alias("slot"))
        if min_rows > 1:
            slots = slots.groupBy("slot").count().where(F.col("count") >= min_rows)
        one = F.expr("shiftleft(1L, cast(slot % 64 as int))")
        set_bits = slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
        words = np.zeros(self.bits // 64, np.int64)
        words[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy()
        self._words = keys.sparkSession.sparkContext.broadcast(words)

    def _slots(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(self.bits)) for i in range(2)]

    def may_have(self, key: Column) -> Column:
        """True for every key of the filter and for few others; null keys count as keys."""
        shared = self._words

        @F.pandas_udf("boolean")
        def all_set(a, b):
            import pandas as pd

            words = shared.value
            found = np.ones(len(a), bool)
            for slot in (a.to_numpy(), b.to_numpy()):
                found &= (words[slot >> 6] >> (slot & 63)) & 1 == 1
            return pd.Series(found)

        return all_set(*self._slots(key))


def without_keys(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose ``key`` is in the one column of ``dropped``.

    Rows that the filter clears pass straight through; only the others meet the dropped
    keys in a join. Rows with a null key stay.
    """
    dropped = stored(dropped.distinct(), "dropped")
    name = dropped.columns[0]
    # Hashes of equal numbers differ between types.
    may_go = KeyFilter(dropped, name).may_have(F.col(key).cast(dropped.schema[name].dataType))
    d = dropped.select(F.col(name).alias("dropped_key"))
    checked = rows.where(may_go).join(d, F.col(key) == F.col("dropped_key"), "left_anti")
    return rows.where(~may_go).union(checked)
