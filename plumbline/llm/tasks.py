"""Helpers for broadcasting models and sizing the Arrow batches passed to tasks."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 8 MB unless already configured, and return ``docs`` unchanged.

    Spark's default suits narrow rows. A text batch of that size is copied several times in off-heap memory.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return docs


def broadcast_with_class(model: Any) -> Broadcast:
    """Broadcast a bounded-size object along with its class, so executors do not need this package installed."""
    return SparkSession.active().sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that serialises an object with cloudpickle and unpickles as that object."""

    def __init__(self, model: Any):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
