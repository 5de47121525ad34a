"""Tables written between the steps of a job, and objects shared with all tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from courtline.sources.tables import output_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the cluster's shared folder and read back.

    Later steps read the files, so a lost executor costs only its own tasks and no
    step before this one runs again.
    """
    path = output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_object(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """A function that gives tasks a copy of ``value``, whose state is broadcast.

    The state alone travels in the broadcast; the class comes with the function that calls
    this one, so workers need not be able to import it.
    """
    state, kind = spark.sparkContext.broadcast(vars(value)), type(value)

    def copy() -> Any:
        out = object.__new__(kind)
        out.__dict__ = state.value
        return out

    return copy
