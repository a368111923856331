"""Find benchmark passages in documents by greedy string tiling.

A document and a benchmark item that share a seed of consecutive words are
tiled: the longest run of words that both hold and no tile covers yet becomes a
tile, again and again, down to a shortest length.  Rolling Karp-Rabin hashes find
the runs.  An item whose words are mostly covered has leaked, also when its parts
stand in another order or apart.

The benchmark is cut into blocks of bounded size, which take their turns.  Each block
is sent to all tasks, which read the documents where they lie, so no document is
shuffled, and neither the driver nor a task ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import materialise
from ledgerlens.llm.words import NOT_ALPHANUMERIC, ngram_hashes, text_column, word_hashes

SEED_WORDS = 5
COVERAGE = 0.75
#: Bytes of benchmark text in one block; a longer item makes a block of its own.
BLOCK_BYTES = 8 << 20

_TILE = pa.struct([("start", pa.int32()), ("item_start", pa.int32()), ("length", pa.int32())])
_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.list_(_TILE))]))
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 2**64)


class _Runs:
    """Rolling hashes of all runs of one word sequence that no tile covers yet."""

    def __init__(self, words: np.ndarray):
        powers = np.full((2, len(words) + 1), 1, np.uint64)
        powers[0, 1:], powers[1, 1:] = _BASE, _INVERSE
        powers = np.multiply.accumulate(powers, axis=1)
        self.inverse = powers[1]
        self.total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers[0, :-1], dtype=np.uint64)))
        self.taken = np.zeros(len(words), bool)

    def free(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the free runs of ``length`` words start, and their hashes."""
        covered = np.concatenate(([0], np.cumsum(self.taken)))
        start = np.flatnonzero(covered[length:] == covered[: len(covered) - length])
        return start, (self.total[start + length] - self.total[start]) * self.inverse[start]


def tiles(document: np.ndarray, item: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of two sequences of word hashes: ``(document start, item start, length)``, longest first."""
    one, other = _Runs(document), _Runs(item)
    out = []
    longest = min(len(document), len(item))
    while longest >= shortest:
        low, high = shortest - 1, longest  # the longest shared free run has a length in this range
        while low < high:
            middle = (low + high + 1) // 2
            if np.isin(other.free(middle)[1], one.free(middle)[1]).any():
                low = middle
            else:
                high = middle - 1
        if low < shortest:
            break
        start, hashes = one.free(low)
        order = np.argsort(hashes, kind="stable")
        start, hashes = start[order], hashes[order]
        next_place: dict[int, int] = {}
        for at, value in zip(*other.free(low)):
            if other.taken[at : at + low].any():
                continue
            k = next_place.get(int(value), int(np.searchsorted(hashes, value)))
            while k < len(hashes) and hashes[k] == value and one.taken[start[k] : start[k] + low].any():
                k += 1
            next_place[int(value)] = k
            if k < len(hashes) and hashes[k] == value:
                one.taken[start[k] : start[k] + low] = other.taken[at : at + low] = True
                out.append((int(start[k]), int(at), low))
        longest = low - 1
    return out


def _item_words(texts: list[str]) -> list[np.ndarray]:
    words, at = word_hashes(pc.utf8_lower(pa.array(texts, pa.string())), NOT_ALPHANUMERIC)
    return [words[a:b] for a, b in zip(at[:-1], at[1:])]


def _search(block: list[tuple[int, str]]) -> Callable:
    """A column function that tiles texts with the items of one block."""
    ids, items = [i for i, _ in block], _item_words([t for _, t in block])
    seeds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for n in {min(SEED_WORDS, len(words)) for words in items} - {0}:
        own = [(ngram_hashes(words, n), k) for k, words in enumerate(items) if min(SEED_WORDS, len(words)) == n]
        hashes, of = np.concatenate([h for h, _ in own]), np.concatenate([np.full(len(h), k) for h, k in own])
        order = np.argsort(hashes)
        seeds[n] = hashes[order], of[order]

    def shared(words: np.ndarray) -> set[int]:
        found: set[int] = set()
        for n, (hashes, of) in seeds.items():
            if len(words) >= n:
                own = np.unique(ngram_hashes(words, n))
                first, last = np.searchsorted(hashes, own), np.searchsorted(hashes, own, "right")
                for k in np.flatnonzero(last > first):
                    found.update(of[first[k] : last[k]].tolist())
        return found

    def found(texts: pa.Array) -> list[list[dict]]:
        words, at = word_hashes(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
        out = []
        for a, b in zip(at[:-1], at[1:]):
            out.append([])
            for i in sorted(shared(words[a:b])):
                placed = tiles(words[a:b], items[i], min(SEED_WORDS, len(items[i])))
                share = sum(length for _, _, length in placed) / len(items[i])
                if share >= COVERAGE:
                    out[-1].append({"item_id": ids[i], "coverage": share, "tiles": [{"start": x, "item_start": y, "length": n} for x, y, n in placed]})
        return out

    return text_column("array<struct<item_id:long,coverage:double,tiles:array<struct<start:int,item_start:int,length:int>>>>", found, _LEAKS)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def leaks_in(benchmark: DataFrame) -> Iterator[Callable]:
    """Column functions, one per block of ``benchmark(item_id, text)``, that list the items a text holds.

    A block is read when its turn comes.  Write what one function finds before taking
    the next, so that a plan holds one block only.

    An item counts as held if tiles of at least five words cover 75 percent of its
    words; an item of fewer words must occur whole.  Letter case and punctuation
    don't matter.  Null and empty texts, on either side, match nothing.  Rows that
    repeat an item or a document are each matched.
    """
    return map(_search, _blocks(benchmark))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, coverage, n_tiles)`` for every item that a document of ``documents(doc_id, text)`` holds."""
    found = []
    for leaks in leaks_in(benchmark):
        leak = documents.select("doc_id", F.explode(leaks("text")).alias("leak"))
        found.append(materialise(leak.select("doc_id", "leak.item_id", "leak.coverage", F.size("leak.tiles").alias("n_tiles")), "leaks"))
    return reduce(DataFrame.union, found)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and how much of it was found."""
    return benchmark_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
