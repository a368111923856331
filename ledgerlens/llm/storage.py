"""Intermediate tables in the shared folder, which every executor can reach."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.outputs import CHECKPOINT_CONF, shared_root


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a compressed table in the shared folder and read it back.

    This cuts the lineage: later stages reread the files instead of repeating the
    work, also after an executor is lost.  The folder name is new for each call.
    Where ``spark.checkpoint.dir`` is unset (a session on one machine), a
    temporary folder takes its place.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that does not exist yet, where every executor can write."""
    return f"{_root(spark)}/ledgerlens/llm/{name}-{uuid.uuid4().hex}"


def _root(spark: SparkSession) -> str:
    return shared_root(spark) if spark.conf.get(CHECKPOINT_CONF, None) else _own_root()


@cache
def _own_root() -> str:
    return tempfile.mkdtemp(prefix="ledgerlens-")
