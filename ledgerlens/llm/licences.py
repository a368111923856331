"""Detect licences in files and let files inherit that of their nearest directory.

Every run of words as long as a licence template, every line and every text as a
whole is compared with the template by the cosine of sparse TF-IDF vectors.  So a
notice is found wherever its lines break and whatever stands beside it.  Where a
licence text opens, the words that follow are compared with the whole text; those
of a whole licence don't count as notices of the other licences they name.  A file without a notice takes the licence of
the nearest directory above it that holds a licence file, found by joining
directories with their ancestors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files as package_files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import materialise
from ledgerlens.llm.words import NOT_ALPHANUMERIC, pieces, utf8, word_hashes

LEAST_COSINE = 0.7
#: Added to the share of texts that hold a word, so that weights don't depend on the number of texts.
LEAST_SHARE = 0.001
#: A notice may share this part of its words with more similar ones.
MOST_SHARED = 0.25

#: Notices and opening sentences by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "GNU General Public License, Version 2, June 1991."),
    ("GPL-3.0", "GNU General Public License, Version 3, 29 June 2007."),
    ("GPL-1.0-or-later", "Licensed under the GNU General Public License."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-2.0-or-later", "Licensed under the GNU Lesser General Public License."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution 4.0 International Public License."),
    ("CC-BY-SA-4.0", "You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-ShareAlike 4.0 International Public License."),
    ("CC-BY-NC-4.0", "You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-NonCommercial 4.0 International Public License."),
)
#: So many of its first words show where a licence text begins.
OPENING = 40
_LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-][^/]*)?$"


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(pc.utf8_lower(texts), NOT_ALPHANUMERIC)


def _licence_texts() -> list[tuple[str, str]]:
    """Whole licence texts by SPDX identifier."""
    found = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in package_files(__package__).joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    # The Affero licence is the GPL under another name but for its preamble and section 13.
    affero = re.sub(r"(?i)\bGNU\s+General\b", "GNU Affero General", dict(found)["GPL-3.0"]).replace("29 June", "19 November")
    return sorted([*found, ("AGPL-3.0", affero)])


_TEXTS = _licence_texts()
#: The licences of all templates: notices, then the openings of the licence texts, then these texts.
_NAMES = [name for name, _ in (*TEMPLATES, *_TEXTS, *_TEXTS)]


def _vocabulary() -> tuple[np.ndarray, np.ndarray]:
    """The templates' distinct words, sorted, and how often each template has each of them."""
    words, at = _hashes(pa.array([text for _, text in (*TEMPLATES, *_TEXTS)]))
    parts = np.split(words, at[1:-1])
    parts[len(TEMPLATES) :] = [text[:OPENING] for text in parts[len(TEMPLATES) :]] + parts[len(TEMPLATES) :]
    distinct = np.unique(words)
    return distinct, np.array([np.bincount(np.searchsorted(distinct, part), minlength=len(distinct)) for part in parts])


_WORDS, _TEMPLATE_COUNTS = _vocabulary()


def _places(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in the vocabulary, and whether it is there."""
    place = np.minimum(np.searchsorted(_WORDS, words), len(_WORDS) - 1)
    return place, _WORDS[place] == words


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(_WORDS) + 1, np.int64)  # the last place counts texts
    for batch in pieces(batches, "text"):
        words, at = _hashes(batch.column("text"))
        place, known = _places(words)
        of = np.repeat(np.arange(batch.num_rows), np.diff(at))
        total[:-1] += np.bincount(np.unique(of[known] * len(_WORDS) + place[known]) % len(_WORDS), minlength=len(_WORDS))
        total[-1] += batch.num_rows
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "n"])


def _by_line(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines, and the index of the text that each belongs to."""
    raw, at = utf8(texts)
    begins = np.zeros(len(raw) + 1, bool)
    begins[at] = True
    begins[1:] |= np.append(raw == 10, False)[:-1]
    start = np.flatnonzero(begins[:-1])
    lines = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(np.append(start, len(raw)).astype(np.int64)), pa.py_buffer(raw.tobytes())])
    return lines, np.searchsorted(at, start, "right") - 1


def _cosines(place: np.ndarray, start: np.ndarray, end: np.ndarray, gain: np.ndarray, square: np.ndarray) -> np.ndarray:
    """The cosine of each run of words with a template whose words add ``gain`` each."""
    out = np.zeros(len(start))
    size = end - start
    part = np.cumsum(size) // (1 << 20)
    for k in np.unique(part):
        own = np.flatnonzero(part == k)
        run = np.repeat(np.arange(len(own)), size[own])
        words = place[np.arange(len(run)) + np.repeat(start[own] - np.cumsum(size[own]) + size[own], size[own])]
        key, n = np.unique(run * len(square) + words, return_counts=True)
        word = key % len(square)
        n = n.astype(float)
        length = np.bincount(key // len(square), square[word] * np.where(word < len(square) - 1, n * n, n), len(own))
        out[own] = np.bincount(run, gain[words], len(own)) / np.sqrt(length)
    return out


def _match(weight: np.ndarray):
    """Find the templates in texts; ``weight`` has a last place for words that no template has."""
    square = weight**2
    gains = np.pad(_TEMPLATE_COUNTS * square[:-1], ((0, 0), (0, 1)))
    gains /= np.sqrt((_TEMPLATE_COUNTS**2 * square[:-1]).sum(axis=1, keepdims=True))
    sizes = _TEMPLATE_COUNTS.sum(axis=1)

    def similar(place: np.ndarray, at: np.ndarray, line_at: np.ndarray) -> Iterator[tuple[float, int, int, int]]:
        """``(cosine, template, start, end)`` of all runs of words that are similar enough to a template."""
        text_end = np.repeat(at[1:], np.diff(at))
        start, end = np.unique(np.stack((np.append(line_at[:-1], at[:-1]), np.append(line_at[1:], at[1:]))), axis=1)
        start, end = start[end > start], end[end > start]
        total = np.append(0, np.cumsum(square[place]))
        # Repeated words only lengthen a vector, so these lengths are never too large.
        length = np.sqrt(total[end] - total[start])
        for template, (gain, size) in enumerate(zip(gains[: -len(_TEXTS)], sizes)):
            dot = np.append(0, np.cumsum(gain[place]))
            fixed = np.flatnonzero(dot[size:] - dot[:-size] >= (LEAST_COSINE - 1e-6) * np.sqrt(total[size:] - total[:-size]))
            fixed = fixed[fixed + size <= text_end[fixed]]
            other = dot[end] - dot[start] >= (LEAST_COSINE - 1e-6) * length
            a, b = np.append(fixed, start[other]), np.append(fixed + size, end[other])
            cosine = _cosines(place, a, b, gain, square)
            near = cosine >= LEAST_COSINE
            yield from zip(cosine[near].round(6).tolist(), [template] * int(near.sum()), a[near].tolist(), b[near].tolist())

    def whole(place: np.ndarray, at: np.ndarray, notices: list) -> Iterator[tuple[float, int, int, int]]:
        """The same for whole licence texts, which begin where their openings were found."""
        seen = set()
        for _, template, start, _ in notices:
            step = start // OPENING
            if template < len(TEMPLATES) or (template, step) in seen:
                continue
            seen |= {(template, step + k) for k in (-1, 0, 1)}
            text = template + len(_TEXTS)
            end = min(start + sizes[text], at[np.searchsorted(at, start, "right")])
            cosine = _cosines(place, np.array([start]), np.array([end]), gains[text], square)[0]
            if cosine >= LEAST_COSINE:
                yield round(float(cosine), 6), text, start, int(end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = lambda x: (-x[0], x[2] - x[3], x[1])
        for batch in pieces(batches, "text"):
            lines, text_of = _by_line(batch.column("text"))
            words, line_at = _hashes(lines)
            at = line_at[np.searchsorted(text_of, np.arange(batch.num_rows + 1))]
            place, known = _places(words)
            place = np.where(known, place, len(_WORDS))
            taken, own, best = np.zeros(len(place), bool), [set() for _ in range(batch.num_rows)], np.zeros(batch.num_rows)
            notices = sorted(similar(place, at, line_at), key=order)
            # Licences share many words: of those that overlap only the most similar one counts, whole texts first.
            for cosine, template, start, end in [*sorted(whole(place, at, notices), key=order), *notices]:
                if taken[start:end].mean() <= MOST_SHARED:
                    taken[start:end] = True
                    text = int(np.searchsorted(at, start, "right")) - 1
                    own[text].add(_NAMES[template])
                    best[text] = max(best[text], cosine)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("path"), pa.array(map(sorted, own), pa.list_(pa.string())), pa.array(best)], ["id", "path", "own", "cosine"])

    return run


def _directory(path: Column) -> Column:
    """The directory of a path, without a slash at its end; empty for a file at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licences(files: DataFrame, id_column: str = "doc_id", path_column: str = "path", text_column: str = "text") -> DataFrame:
    """``(id, path, licences, origin, cosine)`` for every row of ``files``.

    ``licences`` lists SPDX identifiers.  ``origin`` is the file's own path if it
    holds a notice, else the nearest directory at or above it with a licence file
    (LICENSE, COPYING or the like) that was recognised, else null with an empty
    list.  Several licence files in one directory add up.  Null and empty texts hold
    no notice; a null path inherits nothing.  ``cosine`` is that of the file's most
    similar notice, 0 without one.  Repeated rows and null ids are scanned
    like all others; other columns are ignored.
    """
    rows = files.select(F.col(id_column).alias("id"), F.col(path_column).alias("path"), F.col(text_column).alias("text"))
    counts = {r.place: r.n for r in rows.select("text").mapInArrow(_document_frequencies, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()}
    share = np.array([counts.get(k, 0) for k in range(len(_WORDS))] + [0]) / max(counts.get(len(_WORDS), 0), 1)
    weight = 0.1 - np.log((share + LEAST_SHARE) / (1 + LEAST_SHARE))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, path string, own array<string>, cosine double"
    own = materialise(rows.mapInArrow(_match(weight), schema).withColumn("directory", _directory(F.col("path"))), "notices")

    licensed = (
        own.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(_LICENCE_FILE) & (F.size("own") > 0))
        .select(F.col("directory").alias("above"), F.explode("own").alias("licence"))
        .groupBy("above").agg(F.sort_array(F.collect_set("licence")).alias("inherited"))
    )
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        own.select("directory").where("directory is not null").distinct()
        .withColumn("above", F.explode(F.array_distinct(ancestors)))
        .join(licensed, "above")
        .groupBy("directory").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("nearest"))
    )
    has_own = F.size("own") > 0
    return own.join(nearest, "directory", "left").select(
        "id",
        "path",
        F.when(has_own, F.col("own")).otherwise(F.coalesce("nearest.inherited", F.array().cast("array<string>"))).alias("licences"),
        F.when(has_own, F.col("path")).otherwise(F.col("nearest.above")).alias("origin"),
        "cosine",
    )
