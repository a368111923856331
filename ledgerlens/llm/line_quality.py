"""Document quality from a linear-chain conditional random field over lines.

The field labels each line good or bad.  A line's features describe how its
characters and words are made up, and repeat those of the lines before and after
it.  Forward-backward gives each line's probability of being good in view of the
whole document, and the mean of these, weighted by line length, is the document's
score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import materialise
from ledgerlens.llm.words import pieces, text_column, utf8, word_hashes

#: About so many labelled documents are learnt from, each with all its lines.
TRAINING_DOCUMENTS = 4000
ROUNDS, STEP, PENALTY = 150, 0.1, 1e-4

_KINDS = 6  # letters, capitals, digits, signs, bars, marks that end a clause


def _byte_kinds() -> np.ndarray:
    table = np.zeros((_KINDS, 256), np.float32)
    for b in range(256):
        c = chr(b)
        table[0, b] = b >= 0xC0 or b < 128 and c.isalpha()
        table[1, b] = b < 128 and c.isupper()
        table[2, b] = b < 128 and c.isdigit()
        table[3, b] = b < 128 and c.isprintable() and not c.isalnum() and c not in " .,;:'\"-|"
        table[4, b] = c == "|"
        table[5, b] = b < 128 and c in ".,;:"
    return table


_TABLE = _byte_kinds()
FEATURES = 3 * (_KINDS + 4) + 1


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, each line's bytes, and the index of each text's first line.

    Lines end at line feeds; lines without a word are left out.  The last array has
    one entry more than there are texts.
    """
    raw, at = utf8(texts)
    begins = np.zeros(len(raw) + 1, bool)
    begins[at] = True
    begins[1:] |= np.append(raw == 10, False)[:-1]
    start = np.flatnonzero(begins[:-1])
    if not len(start):
        return np.zeros((0, FEATURES), np.float32), np.zeros(0), np.zeros(len(at), np.int64)
    size = np.diff(np.append(start, len(raw)))
    text = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(np.append(start, len(raw)).astype(np.int64)), pa.py_buffer(raw)])
    words, word_at = word_hashes(text.cast(pa.large_string()))
    n_words = np.diff(word_at)
    line_of = np.repeat(np.arange(len(start)), n_words)
    repeated = np.zeros(len(words), bool)
    for back in range(1, 9):
        repeated[back:] |= (words[back:] == words[:-back]) & (line_of[back:] == line_of[:-back])
    share = lambda x, of: x / np.maximum(of, 1)
    kinds = np.stack([share(np.add.reduceat(row[raw], start), size) for row in _TABLE])
    kinds[1] = share(kinds[1], kinds[0])
    capitals = raw - np.uint8(0x80) < 0x1F  # the second bytes of accented capitals
    capitals[1:] &= raw[:-1] == 0xC3
    capitals[0] = False
    own = np.stack(
        [*np.minimum(kinds * 4, 2), share(np.add.reduceat(capitals.astype(np.float32), start), size) * 4,
         share(np.bincount(line_of, repeated, len(start)), n_words), np.log1p(n_words) / 4, np.minimum(share(size, n_words) / 8, 3)], axis=1,
    ).astype(np.float32)
    full = n_words > 0
    own, size, first = own[full], size[full], np.concatenate(([0], np.cumsum(full)))[np.searchsorted(start, at)]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    has_text = first[:-1] < first[1:]
    before[first[:-1][has_text]] = 0
    after[first[1:][has_text] - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1), np.float32)]), size, first


def _in_step(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents from most lines to fewest, and how many of them have a k-th line, for each k."""
    lines = np.diff(first)
    order = np.argsort(-lines, kind="stable")
    return order, np.searchsorted(-lines[order], -np.arange(int(lines.max(initial=0))), "left")


def good_marginals(x: np.ndarray, first: np.ndarray, weight: np.ndarray, link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of (bad, good) and, summed over neighbours, of each pair of labels.

    All documents advance together, line by line; every step is scaled to sum to one.
    """
    field = np.exp(np.clip(np.stack([np.zeros(len(x)), x @ weight], axis=1), -30, 30))
    transition = np.exp(link)
    forward, backward = np.empty((len(x), 2)), np.ones((len(x), 2))
    order, alive = _in_step(first)
    start = first[order]
    pairs = np.zeros((2, 2))
    for k, n in enumerate(alive):
        at = start[:n] + k
        now = field[at] * (forward[at - 1] @ transition if k else 1)
        forward[at] = now / now.sum(axis=1, keepdims=True)
    for k in range(len(alive) - 2, -1, -1):
        at = start[: alive[k + 1]] + k
        later = field[at + 1] * backward[at + 1]
        both = forward[at][:, :, None] * transition * later[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        now = later @ transition.T
        backward[at] = now / now.sum(axis=1, keepdims=True)
    marginal = forward * backward
    return marginal / marginal.sum(axis=1, keepdims=True), pairs


def _train(documents: list[tuple[int, np.ndarray]]) -> dict:
    """Maximise the likelihood of the line labels; all lines of a document carry its label."""
    labels = np.array([label for label, _ in documents])
    x = np.concatenate([lines for _, lines in documents])
    lines = np.array([len(lines) for _, lines in documents])
    first = np.concatenate(([0], np.cumsum(lines)))
    # Long documents don't outweigh short ones.
    y, share = np.repeat(labels, lines), np.repeat(1 / lines, lines)
    observed = np.diag([(lines - 1)[labels == 0].sum(), (lines - 1)[labels == 1].sum()]).astype(float)
    weight, link = np.zeros(x.shape[1]), np.zeros((2, 2))
    speed = [np.zeros_like(weight), np.zeros_like(weight), np.zeros_like(link), np.zeros_like(link)]
    for k in range(1, ROUNDS + 1):
        marginal, pairs = good_marginals(x, first, weight, link)
        slopes = (x.T @ ((y - marginal[:, 1]) * share) / len(labels) - PENALTY * weight, (observed - pairs) / max(observed.sum(), 1) - PENALTY * 10 * link)
        for i, (value, slope) in enumerate(zip((weight, link), slopes)):  # steps scaled by the size of recent slopes
            speed[2 * i] = 0.9 * speed[2 * i] + 0.1 * slope
            speed[2 * i + 1] = 0.99 * speed[2 * i + 1] + 0.01 * slope**2
            value += STEP * (speed[2 * i] / (1 - 0.9**k)) / (np.sqrt(speed[2 * i + 1] / (1 - 0.99**k)) + 1e-8)
    return {"weight": weight, "link": link, "prior": float(labels.mean())}


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        x, _, first = line_features(batch.column("text"))
        lines = [x[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(lines, pa.binary())], ["label", "lines"])


def _chosen(texts: DataFrame, hashed: str) -> DataFrame:
    """Some :data:`TRAINING_DOCUMENTS` of the distinct texts, told apart by their hash; equal texts are chosen together."""
    share = min(1.0, TRAINING_DOCUMENTS / max(texts.select(hashed).distinct().count(), 1))
    return texts.where(F.pmod(F.col(hashed), F.lit(1 << 20)) < int(share * (1 << 20)))


def fit_quality(labelled: DataFrame) -> dict:
    """Learn from ``labelled(text, label)``, where label 1 is good and 0 is bad.

    Rows with a null text or label, and texts without a word, take no part.
    Without both labels the model has no preference beyond their share.
    """
    full = labelled.select("text", F.col("label").cast("int").alias("label")).where("text is not null and label in (0, 1)")
    return _fitted(_chosen(full.withColumn("hash", F.xxhash64("text")), "hash"))


def _fitted(chosen: DataFrame) -> dict:
    rows = chosen.select("label", "text").distinct().mapInArrow(_sample_features, "label int, lines binary").collect()
    documents = sorted((r.label, bytes(r.lines)) for r in rows if r.lines)
    if len({label for label, _ in documents}) < 2:
        prior = documents[0][0] if documents else 0.5
        return {"weight": np.zeros(FEATURES), "link": np.zeros((2, 2)), "prior": float(prior)}
    return _train([(label, np.frombuffer(lines, np.float32).reshape(-1, FEATURES)) for label, lines in documents])


def quality_score(model: dict) -> Callable:
    """A column function: the chance, from 0 to 1, that a whole text is good.

    Texts that are null or have no word get the share of good documents among
    those learnt from.
    """

    def scores(texts: pa.Array) -> np.ndarray:
        x, size, first = line_features(texts)
        good = good_marginals(x, first, model["weight"], model["link"])[0][:, 1] if len(x) else np.zeros(0)
        total = np.concatenate(([0], np.cumsum(size)))
        weighed = np.concatenate(([0], np.cumsum(good * size)))
        length = (total[first[1:]] - total[first[:-1]]).astype(float)
        return np.clip(np.where(length > 0, (weighed[first[1:]] - weighed[first[:-1]]) / np.maximum(length, 1), model["prior"]), 0, 1)

    return text_column("double", scores, pa.float64())


def learnt_quality(spark: SparkSession, root: str, learnt_from=None) -> dict:
    """The model of the labelled documents under ``root``, or of those whose doc_id meets ``learnt_from``."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label")).where("label is not null").distinct()
    labels = labels if learnt_from is None else labels.where(learnt_from)
    docs = spark.read.parquet(f"{root}/documents.parquet").where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("hash"))
    # Hashes stand for the texts until it is known which are learnt from.
    known = docs.select("doc_id", "hash").join(labels.where("label in (0, 1)"), "doc_id").select("hash", F.col("label").cast("int").alias("label")).distinct()
    chosen = materialise(_chosen(known, "hash"), "labelled-texts")
    return _fitted(docs.join(F.broadcast(chosen), "hash"))  # about TRAINING_DOCUMENTS rows


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document after learning from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    score = quality_score(learnt_quality(spark, root, ~held_out))
    scored = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
