"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of its letter trigrams, hashed to a fixed number
of places and scaled to length one.  The vectors of each language are clustered,
and a text gets the language of the centroid with the greatest cosine.  A text
that is farther from that centroid than nearly all texts of its cluster is marked
as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import pieces, utf8

PLACES = 4096
CENTROIDS = 6
#: About so many texts of each language are clustered; document frequencies come from all.
SAMPLE_PER_LANGUAGE = 1500
#: The share of a cluster's own texts that lie beyond its rejection distance.
REJECTED_SHARE = 0.002
UNKNOWN = "und"

# Bytes of letters stay, in lower case; every other ASCII byte becomes a blank.
_LETTER = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """How often each hashed trigram occurs in each text: one row per text."""
    raw, at = utf8(pc.utf8_lower(texts))
    letters = _LETTER[raw]
    text_of = np.repeat(np.arange(len(at) - 1), np.diff(at))
    if len(raw) < 3:
        return np.zeros((len(at) - 1, PLACES))
    code = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    solid = (text_of[:-2] == text_of[2:]) & ((letters[1:-1] != 32) | (letters[2:] != 32))
    place = (code * np.uint32(2654435761)) >> np.uint32(32 - 12)
    return np.bincount(text_of[:-2][solid] * PLACES + place[solid], minlength=(len(at) - 1) * PLACES).reshape(-1, PLACES)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weight = np.log1p(counts, dtype=np.float32) * idf
    return weight / np.maximum(np.linalg.norm(weight, axis=1, keepdims=True), 1e-9)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(PLACES + 1, np.int64)  # the last place counts texts
    for batch in pieces(batches, "text"):
        total[:-1] += (trigram_counts(batch.column("text")) > 0).sum(axis=0)
        total[-1] += batch.num_rows
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(PLACES + 1)), pa.array(total)], ["place", "n"])


def _cluster(idf: np.ndarray):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        """Spherical k-means over one language's sample, from spread-out starting points."""
        group = group.sort_values("text", kind="stable")
        x = np.concatenate([_vectors(trigram_counts(pa.array(part)), idf) for part in np.array_split(group["text"].to_numpy(), len(group) // 256 + 1)])
        centre = x.mean(axis=0, keepdims=True)
        while len(centre) < min(CENTROIDS, len(x)):
            centre = np.vstack([centre, x[(x @ centre.T).max(axis=1).argmin()]])
        for _ in range(25):
            near = (x @ centre.T).argmax(axis=1)
            centre = np.stack([x[near == k].mean(axis=0) if (near == k).any() else centre[k] for k in range(len(centre))])
            centre /= np.maximum(np.linalg.norm(centre, axis=1, keepdims=True), 1e-9)
        cosine = x @ centre.T
        near = cosine.argmax(axis=1)
        limit = [float(np.quantile(cosine[near == k, k], REJECTED_SHARE)) if (near == k).any() else 1.0 for k in range(len(centre))]
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": [c.tolist() for c in centre], "least_cosine": limit})

    return run


def fit_languages(labelled: DataFrame) -> dict:
    """Learn centroids from ``labelled(text, lang)``; rows where either is null take no part."""
    full = labelled.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    frequency = {r.place: r.n for r in full.select("text").mapInArrow(_document_frequencies, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()}
    texts = frequency.get(PLACES, 0)
    idf = np.log((1 + texts) / (1 + np.array([frequency.get(k, 0) for k in range(PLACES)]))).astype(np.float32) + np.float32(0.1)
    share = full.groupBy("lang").agg(F.least(F.lit(1.0), F.lit(float(SAMPLE_PER_LANGUAGE)) / F.count_distinct(F.xxhash64("text"))).alias("share"))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    # Equal texts count once and are chosen together, so one of them is enough.
    sample = full.join(F.broadcast(share), "lang").where(chosen).select("lang", "text").distinct()
    found = sample.groupBy("lang").applyInPandas(_cluster(idf), "lang string, centre array<float>, least_cosine double").collect()
    found.sort(key=lambda r: (r.lang, r.centre))
    return {
        "idf": idf,
        "lang": [r.lang for r in found],
        "centre": np.array([r.centre for r in found], np.float32).reshape(-1, PLACES),
        "least_cosine": np.array([r.least_cosine for r in found]),
    }


def identify_languages(docs: DataFrame, model: dict, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, lang, score, rejected)`` for every row: the nearest centroid's language and its cosine.

    A text that is null or has no letter, and any text under a model without
    centroids, gets ``und``, score 0 and is rejected.  Repeated rows and null ids
    are treated like all others; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known["lang"], UNKNOWN], object)
        for batch in pieces(batches, "text"):
            text = pc.fill_null(batch.column("text"), "")
            lettered = pc.match_substring_regex(text, r"\p{L}").to_numpy(zero_copy_only=False)
            near, score, rejected = np.full(len(text), len(names) - 1), np.zeros(len(text)), np.ones(len(text), bool)
            if len(names) > 1:
                cosine = _vectors(trigram_counts(text), known["idf"]) @ known["centre"].T
                best = cosine.argmax(axis=1)
                near[lettered] = best[lettered]
                score[lettered] = np.clip(cosine.max(axis=1), 0, 1)[lettered]
                rejected[lettered] = score[lettered] < known["least_cosine"][best[lettered]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names[near], pa.string()), pa.array(score), pa.array(rejected)], ["id", "lang", "score", "rejected"]
            )

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang string, score double, rejected boolean")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict each document's language from centroids learnt on three quarters of the documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    out = identify_languages(docs, model).withColumnRenamed("id", "doc_id")
    return out.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected")
