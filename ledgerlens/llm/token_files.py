"""Store token ids in Parquet files from which texts and their places can be read alone.

A file holds one shard: documents in ascending order of their id, each with the number
of tokens before it in the shard and its ids as a list column.  Ids are written through
a dictionary, and the other columns as differences, in row groups and pages of a set
size.  Parquet's page indexes let a reader fetch a few documents, or only lengths and
places, without the rest.  A small second table says where each shard begins.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from ledgerlens.llm.cutting import byte_strings, cut_texts, special_tokens
from ledgerlens.llm.storage import new_folder
from ledgerlens.llm.words import pieces
from ledgerlens.sources.tables import bounded_broadcast

VOCABULARY = "byte_bpe_50k.json"
END_TOKEN = 2
ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10
#: No page has more rows than this, so that one document is found in a small part of a file.
PAGE_ROWS = 1000
#: A task remembers the ids of at most so many distinct pieces.
REMEMBERED = 500_000


class PieceEncoder:
    """Encodes texts by a byte-level vocabulary; each distinct piece is encoded once while it is remembered."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.model, self.special = tokenizer.model, special_tokens(path)
        self.special_ids = {t.content.encode(): [i] for i, t in tokenizer.get_added_tokens_decoder().items()}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        # The vocabulary writes each byte as one visible character.
        self.shown = {b: b for b in printable} | {b: 256 + k for k, b in enumerate(others)}
        self.known: dict[bytes, list[int]] = {}

    def _ids(self, piece: bytes) -> list[int]:
        found = self.known.get(piece)
        if found is None:
            found = self.known[piece] = [t.id for t in self.model.tokenize(piece.decode("latin-1").translate(self.shown))]
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        out, counts = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        for found in cut_texts(texts, self.special):
            distinct = found.words.dictionary_encode()
            number = distinct.indices.to_numpy()
            ids = [self._ids(piece) for piece in byte_strings(distinct.dictionary)]
            for k in np.unique(number[found.special]):
                # A special token is a piece of its own; its string never is one in other text.
                ids[k] = self.special_ids[distinct.dictionary[int(k)].as_py()]
            size = np.fromiter(map(len, ids), np.int64, len(ids))
            start = np.cumsum(size) - size
            flat = np.fromiter((i for piece in ids for i in piece), np.int32, int(size.sum()))
            each = size[number]
            out.append(flat[np.repeat(start[number] - (np.cumsum(each) - each), each) + np.arange(each.sum())])
            counts += np.bincount(found.text, each, len(texts)).astype(np.int64)
        return np.concatenate(out), counts


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def write_token_files(
    docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text", path: str | None = None, end_token: int | None = END_TOKEN,
    row_group_bytes: int = ROW_GROUP_BYTES, page_bytes: int = PAGE_BYTES, page_rows: int = PAGE_ROWS,
) -> None:
    """Encode every row's whole text and write the ids under ``folder``, in ascending order of the documents' ids.

    ``path`` is a byte-level BPE file of the tokenizers library; by default the one in
    the folder that TOKENIZER_DIR names.  ``end_token`` is appended to each document; None
    appends nothing.  A null text counts as empty.  Null ids come first, rows that repeat
    an id are all kept, side by side, and other columns are ignored.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    # The second and third key only spread the rows of an id that is repeated very often.
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text"), F.monotonically_increasing_id()]
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).repartitionByRange(*order).sortWithinPartitions("doc_id")
    end = np.array([] if end_token is None else [end_token], np.int32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in pieces(batches, "text"):
            ids, counts = _encoder(path).encode([text or "" for text in batch.column("text").to_pylist()])
            ids = np.insert(ids, np.repeat(np.cumsum(counts), len(end)), np.tile(end, len(counts)))
            counts += len(end)
            ends = np.cumsum(counts)
            lists = pa.LargeListArray.from_arrays(np.append(0, ends), pa.array(ids)).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("shard"), batch.column("doc_id"), pa.array(before + ends - counts), pa.array(counts), lists], ["shard", "doc_id", "offset", "n_tokens", "ids"])
            before += int(ends[-1])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    tokens = rows.withColumn("shard", F.spark_partition_id()).mapInArrow(encode, f"shard int, doc_id {id_type}, offset long, n_tokens long, ids array<int>")
    tokens.write.options(
        **{
            "compression": "zstd",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": "true",
            "parquet.block.size": str(row_group_bytes),
            "parquet.page.size": str(page_bytes),
            "parquet.page.row.count.limit": str(page_rows),
        }
    ).parquet(f"{folder}/tokens")
    shards = docs.sparkSession.read.parquet(f"{folder}/tokens").groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every stored document; ``start`` counts the ids of all before it.

    Only the columns that are used are read, and only the pages that a filter on
    ``doc_id`` leaves.
    """
    shards = bounded_broadcast(spark.read.parquet(f"{folder}/shards"))
    found = spark.read.parquet(f"{folder}/tokens").join(shards, "shard")
    return found.select("doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids")


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """The CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""
    at, flat = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4")
    return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(at[:-1], at[1:])], pa.int64())


def stored_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents and read back each one's place, length and checksum."""
    folder = new_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
