"""Encode and decode texts through a table of distinct words.

A word-level byte-pair vocabulary encodes each word alone, so a corpus needs each
distinct word encoded once.  Texts are taken in blocks of a bounded number of distinct
words.  Each block's words are brought together by word with those of all other blocks,
encoded once, and their ids joined back to the block by the words' positions in it.
A block's texts, by then rows of word numbers, become ids through that table, and
decoded texts through the vocabulary's pieces, which the ids are joined to.
"""

from __future__ import annotations

import hashlib
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.cutting import WORDS_ONLY, byte_strings, cut_texts, special_tokens
from ledgerlens.llm.words import pieces

VOCABULARY = "word_bpe_49k.json"
#: A block ends with the batch of texts that brings it to so many distinct words.
BLOCK_WORDS = 500_000
#: So many words are encoded in one call.
ENCODED_AT_ONCE = 10_000


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the word vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _id_type(path: str) -> str:
    """The smallest type that holds every id, for the way between tasks."""
    return "<u2" if _tokenizer(path).get_vocab_size(with_added_tokens=True) <= 1 << 16 else "<u4"


def normalised(text: str) -> str:
    """The form that the vocabulary's words have; capital sigma has one lower-case form, wherever it stands."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def split_words(text: str, path: str) -> list[str]:
    """The normalised words of ``text`` in order; special tokens stay whole."""
    found = cut_texts([text], special_tokens(path), WORDS_ONLY, normalised)
    return [word.decode() for part in found for word in part.words.to_pylist()]


def _blocks(batches: Iterator[pa.RecordBatch], path: str, block_words: int) -> Iterator[tuple[int, dict[bytes, int], list[tuple[pa.Array, list[bytes]]]]]:
    """Blocks of texts of one partition: a key, the number of each distinct word, and ids beside texts as compressed word numbers.

    The key names the words and their order.  If texts come in another order when they
    are read again, their blocks find no ids instead of wrong ones.
    """
    numbers: dict[bytes, int] = {}
    texts: list[tuple[pa.Array, list[bytes]]] = []
    squeeze = zstandard.ZstdCompressor(level=3)

    def key() -> int:
        name = hashlib.md5(b" ".join(numbers), usedforsecurity=False).digest()[:4]
        return int.from_bytes(name) << 31 | part

    for batch in pieces(batches, "text"):
        part = batch.column("part")[0].as_py()
        of_words, of_texts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for found in cut_texts([text or "" for text in batch.column("text").to_pylist()], special_tokens(path), WORDS_ONLY, normalised):
            distinct = found.words.dictionary_encode()
            known = np.array([numbers.setdefault(word, len(numbers)) for word in byte_strings(distinct.dictionary)], np.uint32)
            of_words.append(known[distinct.indices.to_numpy()])
            of_texts.append(found.text)
        ends = np.searchsorted(np.concatenate(of_texts), np.arange(batch.num_rows + 1))
        planes = np.concatenate(of_words).astype("<u4").view(np.uint8).reshape(-1, 4).T
        texts.append((batch.column("id"), [squeeze.compress(planes[:, a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]))
        if len(numbers) >= block_words:
            yield key(), numbers, texts
            numbers, texts = {}, []
    if texts:
        yield key(), numbers, texts


def _encode(words: list[bytes], path: str) -> list[bytes]:
    out = []
    for k in range(0, len(words), ENCODED_AT_ONCE):
        found = _tokenizer(path).encode_batch_fast([word.decode() for word in words[k : k + ENCODED_AT_ONCE]], add_special_tokens=False)
        out += [np.array(e.ids, _id_type(path)).tobytes() for e in found]
    return out


class _Table:
    """The ids of a block's words by number, in one row of ids."""

    def __init__(self, numbers: list[np.ndarray], ids: list[bytes], id_type: str):
        order = np.argsort(np.concatenate([np.zeros(0, np.int64), *numbers]))
        raw = np.frombuffer(b"".join(ids), id_type)
        size = np.array([len(x) // raw.itemsize for x in ids], np.int64)
        self.size = size[order]
        self.start = (np.cumsum(size) - size)[order]
        self.ids = raw
        self.texts: np.ndarray | None = None

    def encode(self, words: np.ndarray) -> np.ndarray:
        if len(words) and words.max() >= len(self.size):
            raise ValueError("the texts were not the same when they were read again; write them to a table first")
        size = self.size[words]
        skipped = np.cumsum(size) - size
        return self.ids[np.repeat(self.start[words] - skipped, size) + np.arange(size.sum())].astype("<u4")

    def decode(self, words: np.ndarray, piece: np.ndarray) -> str:
        if self.texts is None:
            joined = piece[self.ids]
            self.texts = np.array([" ".join(joined[a : a + n]) for a, n in zip(self.start.tolist(), self.size.tolist())], object)
        return " ".join(self.texts[words])


def encode_and_decode(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", path: str | None = None, keep: bool = True, decode: bool = True, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Token ids and decoded text of every row: ``(id, n_tokens, ids, decoded, ids_sha256, decoded_sha256)``.

    Equals the tokenizers library's ``encode`` without added special tokens and
    its ``decode`` with special tokens kept.  A null text counts as empty: no
    tokens, an empty decoded text.  Repeated rows and null ids are encoded like all
    others; other columns are ignored.  ``keep=False`` leaves ``ids`` and
    ``decoded`` null where only the digests are wanted, and ``decode=False`` all that
    concerns decoded texts.  ``block_words`` moves work, not results.
    """
    path = vocabulary_path(path)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.spark_partition_id().alias("part"))
    id_type = rows.schema["id"].dataType.simpleString()

    def words_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every distinct word of each block, numbered as it first appears there."""
        for block, numbers, _ in _blocks(batches, path, block_words):
            n = len(numbers)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, block)), pa.array(np.arange(n, dtype=np.int32)), pa.array(list(numbers), pa.binary())], ["block", "number", "word"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids of each row's word; equal words stand together and are encoded once."""
        last, last_ids = None, b""
        for batch in batches:
            distinct = batch.column("word").dictionary_encode()
            words = distinct.dictionary.to_pylist()
            ids = [last_ids, *_encode(words[1:], path)] if words and words[0] == last else _encode(words, path)
            if words:
                last, last_ids = words[-1], ids[-1]
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("number"), pa.array(ids, pa.binary()).take(distinct.indices)], ["block", "number", "data"])

    def texts_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, texts in _blocks(batches, path, block_words):
            for ids, data in texts:
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(data), block)), ids, pa.array(data, pa.binary())], ["block", "id", "data"])

    def assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A block's word ids come first and then its texts."""
        expand = zstandard.ZstdDecompressor()
        vocabulary = _tokenizer(path).get_vocab(with_added_tokens=True)
        piece = np.empty(max(vocabulary.values()) + 1, object)
        piece[list(vocabulary.values())] = list(vocabulary)
        here, numbers, ids, table = None, [], [], None
        for batch in pieces(batches, "data", limit=1 << 19, rows=1 << 14):
            block, is_text = batch.column("block").to_numpy(), batch.column("is_text").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(is_text.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(block)]):
                if block[a] != here:
                    here, numbers, ids, table = block[a], [], [], None
                part = batch.slice(a, b - a)
                data = part.column("data").to_pylist()
                if not is_text[a]:
                    numbers.append(part.column("number").to_numpy())
                    ids += data
                    continue
                if table is None:
                    table = _Table(numbers, ids, _id_type(path))
                    numbers, ids = [], []
                counts, kept, decoded, id_digests, text_digests = [], [], [], [], []
                for packed in data:
                    words = np.ascontiguousarray(np.frombuffer(expand.decompress(packed), np.uint8).reshape(4, -1).T).view("<u4").ravel()
                    own = table.encode(words)
                    counts.append(len(own))
                    id_digests.append(hashlib.sha256(own.tobytes()).hexdigest())
                    kept.append(own.astype(np.int32) if keep else None)
                    text = table.decode(words, piece) if decode else None
                    text_digests.append(hashlib.sha256(text.encode()).hexdigest() if decode else None)
                    decoded.append(text if keep else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(counts, pa.int64()), pa.array(kept, pa.list_(pa.int32())), pa.array(decoded, pa.string()), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())],
                    ["id", "n_tokens", "ids", "decoded", "ids_sha256", "decoded_sha256"],
                )

    answers = (
        rows.mapInArrow(words_of_blocks, "block long, number int, word binary")
        .repartition("word").sortWithinPartitions("word").mapInArrow(encoded, "block long, number int, data binary")
    )
    texts = rows.mapInArrow(texts_of_blocks, f"block long, id {id_type}, data binary")
    both = answers.withColumn("is_text", F.lit(False)).unionByName(texts.withColumn("is_text", F.lit(True)), allowMissingColumns=True)
    return both.repartition("block").sortWithinPartitions("block", "is_text").mapInArrow(
        assembled, f"id {id_type}, n_tokens long, ids array<int>, decoded string, ids_sha256 string, decoded_sha256 string"
    )


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them."""
    out = encode_and_decode(spark.read.parquet(f"{root}/documents.parquet"), keep=False)
    return out.select(F.col("id").alias("doc_id"), "n_tokens", "ids_sha256", "decoded_sha256")
