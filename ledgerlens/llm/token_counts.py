"""Count byte-level BPE tokens with finite-state transducers.

One transducer cuts the texts into pieces (:mod:`ledgerlens.llm.cutting`).  Another
reads a piece's bytes.  Each transition carries the change in the number of tokens that
the prefix read so far encodes to; a longer token that replaces shorter ones carries a
negative number.  Its transitions are compiled from the vocabulary when a text first
needs them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.cutting import cut_texts, special_tokens
from ledgerlens.llm.words import pieces

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
#: Beyond so many compiled states a task starts compiling anew, which bounds its memory.
MOST_STATES = 250_000


class TokenTransducer:
    """Counts the tokens of byte strings for one byte-level BPE vocabulary.

    A state holds what later bytes can depend on: the longest suffix that begins
    some token, and for each place in it the last token of the text up to there
    and how many tokens fewer that text has.
    """

    def __init__(self, path: str):
        self.model = Tokenizer.from_file(path).model
        special = set(Tokenizer.from_file(path).get_added_tokens_decoder())
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        # The vocabulary writes each byte as one visible character.
        self.shown = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}
        vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=False)
        self.tokens = {token: i for token, i in vocabulary.items() if i not in special}
        self.names = {i: token for token, i in self.tokens.items()}
        self.prefixes = {token[:k] for token in self.tokens for k in range(len(token))}
        self.forget()

    def forget(self) -> None:
        """Drop all compiled transitions."""
        self.pairs: dict[tuple[int, int], bool] = {}
        self.states = [("", ((-1, 0),))]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, int]] = {}
        self.keys, self.to, self.change = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _follows(self, one: int, other: int) -> bool:
        """Whether the two tokens, side by side, encode to themselves."""
        if one < 0:
            return True
        if (one, other) not in self.pairs:
            self.pairs[one, other] = [t.id for t in self.model.tokenize(self.names[one] + self.names[other])] == [one, other]
        return self.pairs[one, other]

    def _compile(self, key: int) -> tuple[int, int]:
        suffix, places = self.states[key >> 8]
        text = suffix + self.shown[key & 255]
        for start in range(len(text)):
            token = self.tokens.get(text[start:])
            if token is not None and self._follows(places[start][0], token):
                change = places[start][1] + 1
                break
        else:
            raise ValueError("the vocabulary lacks a single byte")
        places = (*((t, n - change) for t, n in places), (token, 0))
        cut = next(k for k in range(len(text) + 1) if text[k:] in self.prefixes)
        state = (text[cut:], places[cut:])
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        self.steps[key] = self.numbers[state], change
        return self.steps[key]

    def _walk(self, text: bytes) -> int:
        state = total = 0
        for byte in text:
            key = state << 8 | byte
            state, change = self.steps.get(key) or self._compile(key)
            total += change
        return total

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Where each transition is in the table; those it lacks are compiled first."""
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        if known.all():
            return at
        new = np.unique(keys[~known])
        to, change = np.array([self.steps.get(key) or self._compile(key) for key in new.tolist()], np.int64).T
        place = np.searchsorted(self.keys, new)
        self.to, self.change = np.insert(self.to, place, to), np.insert(self.change, place, change)
        self.keys = np.insert(self.keys, place, new)
        return np.searchsorted(self.keys, keys)

    def count(self, words: pa.Array) -> np.ndarray:
        """The number of tokens of each byte string; all strings advance together, byte by byte."""
        at = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        raw = np.frombuffer(words.buffers()[2], np.uint8)
        size = np.diff(at)
        out = np.zeros(len(words), np.int64)
        for k in np.flatnonzero(size > 64):
            out[k] = self._walk(raw[at[k] : at[k + 1]].tobytes())
        size = np.where(size > 64, 0, size)
        rest = np.argsort(-size, kind="stable")
        state = np.zeros(len(words), np.int64)
        for k in range(int(size.max(initial=0))):
            rest = rest[: np.searchsorted(-size[rest], -k, "left")]  # those longer than k
            found = self._look_up(state[rest] << 8 | raw[at[rest] + k])
            out[rest] += self.change[found]
            state[rest] = self.to[found]
        return out


@lru_cache(maxsize=2)
def _transducer(path: str) -> TokenTransducer:
    return TokenTransducer(path)


def count_tokens(texts: list[str], path: str) -> np.ndarray:
    """The number of tokens of each text; a special token's string in a text counts as that token."""
    transducer = _transducer(path)
    if len(transducer.states) > MOST_STATES:
        transducer.forget()
    total = np.zeros(len(texts), np.int64)
    for found in cut_texts(texts, special_tokens(path)):
        distinct = found.words.filter(pa.array(~found.special)).dictionary_encode()
        counts = np.ones(len(found.text), np.int64)
        if len(distinct):
            counts[~found.special] = transducer.count(distinct.dictionary)[distinct.indices.to_numpy()]
        total += np.bincount(found.text, counts, len(texts)).astype(np.int64)
    return total


def token_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", path: str | None = None) -> DataFrame:
    """``(id, n_bytes, n_tokens)`` for every row's whole text.

    ``path`` is a byte-level BPE file of the tokenizers library; by default the
    one in the folder that TOKENIZER_DIR names.  A null text counts as empty and
    has no tokens.  Repeated rows and null ids are counted like all others; other
    columns are ignored.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pc.binary_length(texts).cast(pa.int64()), pa.array(count_tokens(texts.to_pylist(), path))], ["id", "n_bytes", "n_tokens"]
            )

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per document its size in bytes and tokens, and whether it exceeds the token limit."""
    counts = token_counts(spark.read.parquet(f"{root}/documents.parquet"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
