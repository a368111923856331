"""Cut a table into shards of bounded size by extendible hashing.

A row's place is a string of hash bits.  A directory starts from no bits at all,
and a bucket that exceeds the byte limit splits on one more bit until every
bucket fits.  Only sizes per bit prefix are added up to build the directory; rows
are never sorted or gathered.  Everything is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import materialise

SHARD_BYTES = 128 << 20
#: Bits that one pass over the sizes adds below the depth at which buckets should fit.
SPARE_BITS = 4


def _directory(rows: DataFrame, top: int, depth: int, limit: int) -> DataFrame:
    """``(cell, shard_bits)``: how many bits name the shard of each ``depth``-bit cell, null if even the cell is too large."""
    cells = rows.groupBy(F.substring("bits", 1, depth).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows"))
    above = cells.withColumn("n_bits", F.explode(F.sequence(F.lit(top), F.lit(depth)))).withColumn("bucket", F.expr("substring(cell, 1, n_bits)"))
    buckets = above.groupBy("n_bits", "bucket").agg(F.sum("n_bytes").alias("bucket_bytes"), F.sum("n_rows").alias("bucket_rows"))
    fits = (F.col("bucket_bytes") <= limit) | (F.col("bucket_rows") == 1)
    return above.select("cell", "n_bits", "bucket").join(buckets, ["n_bits", "bucket"]).groupBy("cell").agg(F.min(F.when(fits, F.col("n_bits"))).alias("shard_bits"))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_bytes, shard)`` for every row, where each shard's texts have at most ``limit`` bytes together.

    A shard is named by the hash bits that its rows share.  The first 32 bits come
    from the id, so that a row keeps its place when others are added.  The other
    bits also depend on the row's position, so that even a key, or one row
    repeated, that exceeds the limit is spread over several shards.  A single text
    above the limit has a shard to itself.  Null texts have 0 bytes, null ids are
    hashed like a value, and other columns are ignored.
    """
    key = F.lpad(F.bin(F.xxhash64(F.col(id_column))), 64, "0")
    row = F.lpad(F.bin(F.xxhash64(F.col(id_column), F.monotonically_increasing_id())), 64, "0")
    return _placed(
        docs.select(
            F.col(id_column).alias("id"),
            F.coalesce(F.octet_length(F.col(text_column)), F.lit(0)).cast("long").alias("n_bytes"),
            F.concat(F.substring(key, 1, 32), F.substring(row, 1, 32)).alias("bits"),
        ),
        limit,
    )


def _placed(rows: DataFrame, limit: int) -> DataFrame:
    """``(id, n_bytes, shard)`` for rows of ``(id, n_bytes, bits)``.

    Rows that still share all 64 bits in a bucket above the limit get a shard each.
    """
    rows = materialise(rows, "sizes")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    top, depth = 0, min(64, max(0, math.ceil(math.log2(max(total, 1) / limit))) + SPARE_BITS)
    done = []
    while True:
        directory = materialise(_directory(rows, top, depth, limit), "directory")
        placed = rows.join(directory, F.substring("bits", 1, depth) == F.col("cell"))
        done.append(placed.where("shard_bits is not null").select("id", "n_bytes", F.expr("substring(bits, 1, shard_bits)").alias("shard")))
        if directory.where("shard_bits is null").isEmpty():
            break
        rows = materialise(placed.where("shard_bits is null").select("id", "n_bytes", "bits"), "sizes")
        if depth == 64:
            done.append(rows.select("id", "n_bytes", F.concat_ws("-", "bits", F.monotonically_increasing_id()).alias("shard")))
            break
        top, depth = depth, min(64, depth + 2 * SPARE_BITS)
    out = done[0]
    for part in done[1:]:
        out = out.union(part)
    return out


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's size and the shard that it belongs to."""
    out = assign_shards(spark.read.parquet(f"{root}/documents.parquet"))
    return out.select(F.col("id").alias("doc_id"), "n_bytes", "shard")
