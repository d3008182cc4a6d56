"""Shared helpers: reading tables and writing intermediate results."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later jobs read the written columns they need instead of computing the
    plan again, also after an executor is lost. The shuffle files of the write
    are freed when it ends, so a job of many steps holds those of one step.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/llm-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


FILTER_BITS = 22


def broadcast_marks(keys: DataFrame, key: Column) -> Broadcast:
    """A table of 2**FILTER_BITS flags, one set for the first bits of each
    ``key``, a hash. It has the same size however many keys there are, and
    lets tasks drop rows early that a later join would drop."""
    marks = keys.select(F.shiftrightunsigned(key, 64 - FILTER_BITS).cast("int").alias("mark")).distinct().toArrow()
    flags = np.zeros(1 << FILTER_BITS, bool)
    flags[marks["mark"].to_numpy()] = True
    return keys.sparkSession.sparkContext.broadcast(flags)


def is_marked(marks: Broadcast, hashes: np.ndarray) -> np.ndarray:
    return marks.value[(hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
