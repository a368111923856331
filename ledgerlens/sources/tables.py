"""Readers for the fact tables and lookups of one data folder.

A data folder holds one Parquet dataset per table: ``fact_transaction_<year>``
and the four ``dim_*`` lookups.  Every read goes through :func:`read_declared`,
which checks the stored schema against the declared one and then scans with the
declared schema, so Catalyst still prunes columns and pushes filters down.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyarrow import parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.sources.schemas import (
    FACT_SCHEMA,
    LOOKUP_BROADCAST_MAX_ROWS,
    LOOKUP_SCHEMAS,
)

YEARS = (2019, 2020)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


# Checks already passed in this process, keyed by path and the stored files'
# signature (total length, file count, modification time): a file that changes
# is checked again, an unchanged one is not re-read for every job.
_SCHEMA_OK: dict[tuple, bool] = {}
_ROW_BOUND: dict[tuple, bool] = {}


def file_signature(spark: SparkSession, path: str) -> tuple:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    return (path, summary.getLength(), summary.getFileCount(), fs.getFileStatus(p).getModificationTime())


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``path`` under ``schema``, rejecting drifted files.

    Missing columns and columns of another type raise :class:`SchemaMismatch`
    instead of being filled with NULLs or cast.  Extra columns are ignored.
    """
    key = (file_signature(spark, path), schema.json())
    if key not in _SCHEMA_OK:
        _check_schema(spark, path, schema)
        _SCHEMA_OK[key] = True
    return spark.read.schema(schema).parquet(path)


def _stored_type(column) -> str:
    """The Spark type, by name, of one Parquet column; its Parquet types if Spark has no flat type for it."""
    logical = json.loads(column.logical_type.to_json())
    kind = (column.physical_type, logical["Type"])
    if kind == ("INT64", "Timestamp") and logical["timeUnit"] != "nanoseconds":
        return "timestamp" if logical["isAdjustedToUTC"] else "timestamp_ntz"
    if kind in (("INT32", "Int"), ("INT64", "Int")) and logical["isSigned"]:
        return {8: "tinyint", 16: "smallint", 32: "int", 64: "bigint"}[logical["bitWidth"]]
    plain = {
        ("INT32", "None"): "int",
        ("INT64", "None"): "bigint",
        ("INT96", "None"): "timestamp",
        ("BYTE_ARRAY", "None"): "binary",
        ("BYTE_ARRAY", "String"): "string",
        ("BYTE_ARRAY", "Enum"): "string",
        ("BYTE_ARRAY", "JSON"): "string",
    }
    return plain.get(kind, " ".join(kind))


def _stored_types(path: str) -> dict[str, str]:
    """Column names and types from the footer of one file, in any store that pyarrow reaches."""
    store, inner = fs.FileSystem.from_uri(path)
    with store.open_input_file(inner) as file:
        footer = pq.ParquetFile(file).schema
        return {c.path: _stored_type(c) for c in map(footer.column, range(len(footer)))}


def _differences(stored: dict[str, str], declared: dict[str, str]) -> str:
    return "; ".join(
        f"missing column {name}" if name not in stored else f"column {name} is {stored[name]}, declared {kind}"
        for name, kind in declared.items()
        if stored.get(name) != kind
    )


def _check_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Check every file of a dataset in one job, whose tasks read the footers.

    Only files that differ come back to the driver.  Where a store is one that only
    Spark's own readers reach, Spark reads those footers, one file at a time.
    """
    declared = {f.name: f.dataType.simpleString() for f in schema.fields}

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for file in batch.column("path").to_pylist():
                try:
                    problem = _differences(_stored_types(file), declared)
                except (OSError, pa.ArrowInvalid, pa.ArrowNotImplementedError):
                    problem = None
                if problem != "":
                    found.append((file, problem))
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in zip(*found)] or [pa.array([], pa.string())] * 2, ["path", "problem"])

    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have this package
    files = spark.read.format("binaryFile").load(path).select("path")
    problems = []
    for file, problem in files.mapInArrow(check, "path string, problem string").collect():
        if problem is None:
            problem = _differences({f.name: f.dataType.simpleString() for f in spark.read.parquet(file).schema.fields}, declared)
        if problem:
            problems.append(f"{file}: {problem}")
    if problems:
        raise SchemaMismatch("\n".join(problems))


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows.  Beyond the bound the frame is
    returned unmarked and Spark plans a shuffled join instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


class Tables:
    """The star schema stored under one folder, read with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def fact(self, year: int) -> DataFrame:
        """One year's fact table, as delivered (copies, retries and late rows included)."""
        if year not in YEARS:
            raise ValueError(f"no fact table for year {year}; expected one of {YEARS}")
        key = f"fact_{year}"
        if key not in self._cache:
            self._cache[key] = read_declared(
                self.spark, self.path(f"fact_transaction_{year}"), FACT_SCHEMA
            )
        return self._cache[key]

    def facts(self, years=YEARS) -> DataFrame:
        """The union of the yearly tables with ``source_year``, the year in the table's name."""
        parts = [
            self.fact(y).withColumn("source_year", F.lit(y).cast("int")) for y in years
        ]
        return reduce(DataFrame.unionByName, parts)

    def lookup(self, name: str) -> DataFrame:
        """A lookup as stored, marked for broadcast when its size is proven small."""
        if name not in self._cache:
            path = self.path(name)
            raw = read_declared(self.spark, path, LOOKUP_SCHEMAS[name])
            key = (file_signature(self.spark, path), LOOKUP_BROADCAST_MAX_ROWS)
            if key not in _ROW_BOUND:
                _ROW_BOUND[key] = raw.limit(LOOKUP_BROADCAST_MAX_ROWS + 1).count() <= LOOKUP_BROADCAST_MAX_ROWS
            self._cache[name] = F.broadcast(raw) if _ROW_BOUND[key] else raw
        return self._cache[name]

    @property
    def scenario(self) -> DataFrame:
        return self.lookup("dim_scenario")

    @property
    def status(self) -> DataFrame:
        return self.lookup("dim_status")

    @property
    def channel(self) -> DataFrame:
        return self.lookup("dim_payment_channel")

    @property
    def platform(self) -> DataFrame:
        return self.lookup("dim_platform")
