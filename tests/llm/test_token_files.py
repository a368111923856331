"""Token files hold what the tokenizers library gives, in order, and can be read in part."""

from __future__ import annotations

import glob
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import token_files

#: Made-up texts with the odd cases: null, empty, blank, repeated, very long, a special token.
TEXTS = [None, "", " \n ", "It's 12 o'clock.\n\n  中文 🙂", "It's 12 o'clock.", "a <|endoftext|> b", "g" * 3000 + " " + "word, " * 20_000] + [f"text {k} " * k for k in range(60)]


def test_files_hold_the_ids_of_the_library_in_order(spark, scratch):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    rows = [(97 * k % 67 if k else None, text, "x", 1) for k, text in enumerate(TEXTS)] + [(5, "again", "x", 1)]
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string, shard int").repartition(5), scratch, page_rows=10)
    found = token_files.read_token_files(spark, scratch)
    got = found.withColumn("crc", token_files.ids_crc32("ids")).orderBy("start").collect()
    encode = lambda text: [*library.encode(text or "", add_special_tokens=False).ids, 2]
    assert sorted((-1 if r.doc_id is None else r.doc_id, r["ids"]) for r in got) == sorted((-1 if i is None else i, encode(text)) for i, text, *_ in rows)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    before = 0
    for r in got:
        assert r.start == before and r.n_tokens == len(r["ids"]) and r.crc == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        before += r.n_tokens


def test_lengths_are_read_without_ids_and_pages_are_indexed(spark, scratch):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.repeat(F.lit("one two "), F.col("id").cast("int")).alias("text"))
    token_files.write_token_files(docs, scratch, page_rows=10)
    plan = token_files.read_token_files(spark, scratch).where("doc_id = 7").select("start")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,7)" in plan and "ids:" not in plan
    for file in glob.glob(f"{scratch}/tokens/*.parquet"):
        for column in (pq.ParquetFile(file).metadata.row_group(0).column(k) for k in range(5)):
            assert column.has_offset_index and column.has_column_index
            assert ("RLE_DICTIONARY" if "ids" in column.path_in_schema else "DELTA_BINARY_PACKED") in column.encodings


def test_no_documents_make_no_tokens(spark, scratch):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), scratch)
    assert token_files.read_token_files(spark, scratch).collect() == []
