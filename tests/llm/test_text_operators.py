"""Text operators against plain versions of the same rule, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
import re
import textwrap
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import cutting, decontamination, language_id, licences, line_quality, secrets, token_counts, word_bpe
from ledgerlens.llm.words import NOT_ALPHANUMERIC, word_hashes

#: Made-up texts with the odd cases: null, empty, blank, repeated, very long, special tokens, unusual characters.
TEXTS = [
    None, "", "  \n ", "one", "The quick brown fox jumps over the lazy dog.", "The quick brown fox jumps over the lazy dog.",
    "It's WE'RE <|endoftext|> x12 \x1c\x85 ΣΑΣ été !'s 're\n\n  中文 🙂", "g" * 3000 + " " + "word, " * 20_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k if k != 3 else None, text, "x") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string")


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("block_words", [1, 30, 100_000])  # with few, nearly every text is a block of its own
def test_word_table_encodes_and_decodes_like_the_library(docs, block_words):
    library = tokenizer(word_bpe.VOCABULARY)
    encoded = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    expected = sorted((ids, library.decode(ids, skip_special_tokens=False)) for ids in encoded)
    rows = word_bpe.encode_and_decode(docs, block_words=block_words).collect()
    assert sorted((r["ids"], r["decoded"]) for r in rows) == expected
    for r in rows:
        assert r["ids_sha256"] == hashlib.sha256(np.array(r["ids"], "<u4").tobytes()).hexdigest()


def test_token_counts_equal_the_library(docs):
    library = tokenizer(token_counts.VOCABULARY)
    expected = sorted((len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for t in TEXTS)
    assert sorted((r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs).collect()) == expected


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=" \n\t'srtvedlmaA1!é中🙂-́", max_size=60), min_size=1, max_size=5))
def test_any_text_has_as_many_tokens_as_in_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    library = tokenizer(token_counts.VOCABULARY)
    assert token_counts.count_tokens(texts, path).tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=" \n\t\x1c'srtvedlmaAΣ1½!é中🙂-́", max_size=60))
def test_any_text_has_the_words_of_the_library(text):
    library = tokenizer(word_bpe.VOCABULARY)
    words = word_bpe.split_words(text, word_bpe.vocabulary_path())
    assert [i for word in words for i in library.encode(word, add_special_tokens=False).ids] == library.encode(text, add_special_tokens=False).ids


def test_long_texts_are_cut_where_a_piece_begins(monkeypatch):
    text = "It's  x12 \n\n 中文, we'll <|endoftext|> see. " * 40
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    pieces = lambda: [w for part in cutting.cut_texts([text, "", text], cutting.special_tokens(path)) for w in part.words.to_pylist()]
    whole = pieces()
    monkeypatch.setattr(cutting, "SLICE", 7)
    assert pieces() == whole


def _der(tag: int, body: bytes) -> bytes:
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + size + body


def test_secrets_are_confirmed_by_their_structure():
    # All credentials here are made up for the test.
    key = base64.b64encode(_der(0x30, _der(2, b"\0") + b"".join(_der(2, bytes([k]) * 20) for k in range(1, 9)))).decode()
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"
    assert secrets.find_secrets(f"x {key} y") == [("key", 2, 2 + len(key))]
    assert secrets.find_secrets(f"x {token}") == [("token", 2, 2 + len(token))]
    assert secrets.find_secrets(f"x {part({'typ': 'JWT'})}.{part({})}.abc") == []
    assert secrets.find_secrets(f"x {base64.b64encode(bytes(range(90))).decode()}") == []
    assert secrets.find_secrets('é Password = "abcdefgh" AKIAABCDEFGHIJKL token=short') == [("assign", 2, 22), ("access", 24, 40)]
    assert secrets.mask_secrets("a token=0123456789abcdef0123456789abcdef z") == f"a {secrets.MASK} z"


def test_keys_are_found_however_their_lines_are_joined():
    # All keys here are made up for the test.
    key = base64.b64encode(_der(0x30, _der(2, b"\0") + b"".join(_der(2, bytes([k]) * 65) for k in range(1, 9)))).decode().rstrip("=")
    lines = lambda width: [key[k : k + width] for k in range(0, len(key), width)]
    for width, join in [(64, "\n    "), (64, "\\n"), (64, "\\\\n"), (64, '\\n" +\n  "'), (20, "\n")]:
        before, body = f"key: -----BEGIN RSA PRIVATE KEY-----{join}", join.join(lines(width))
        text = f"{before}{body}{join}-----END RSA PRIVATE KEY-----\nend"
        assert secrets.find_secrets(text) == [("key", len(before), len(before) + len(body))], join
    string = lambda data: len(data).to_bytes(4) + data
    ssh = b"openssh-key-v1\0" + string(b"none") * 2 + string(b"") + b"\0\0\0\1" + string(b"\1" * 51) + string(b"\2" * 136)
    for body in (key, "\n  ".join(lines(64)), "\\n".join(lines(64)), base64.b64encode(ssh).decode().rstrip("=")):
        for after in ("\nfollowing words", "\n  following", "\\nword", " word", ""):
            assert secrets.find_secrets(f"x {body}{after}") == [("key", 2, 2 + len(body))]
    assert secrets.find_secrets(f"x {key[:300]}\nfollowing words " + "word " * 200) == []


def test_private_keys_of_all_kinds_are_secrets_and_public_ones_are_not():
    # All keys here are made up for the test.
    name, numbers = _der(0x30, _der(6, b"\x2a\x86\x48") + _der(5, b"")), lambda n: b"".join(_der(2, bytes([k]) * 24) for k in range(1, n + 1))
    zero = _der(2, b"\0")
    private = {
        "PKCS#8": zero + name + _der(4, b"\7" * 90), "encrypted PKCS#8": name + _der(4, b"\7" * 90), "DSA": zero + numbers(5), "RSA": zero + numbers(8),
        "SEC1": _der(2, b"\1") + _der(4, b"\7" * 32) + _der(0xA0, b"\1" * 10),
    }
    public = {"with algorithm": name + _der(3, b"\0" + b"\7" * 90), "RSA": numbers(2)}
    for kind, fields in (private | {f"public {k}": v for k, v in public.items()}).items():
        for text in (base64.b64encode(_der(0x30, fields)).decode(), _der(0x30, fields).hex()):
            assert ("key" in {k for k, *_ in secrets.find_secrets(f"x {text} y")}) == (kind in private), kind
    string = lambda data: len(data).to_bytes(4) + data
    assert secrets.find_secrets("ssh-ed25519 " + base64.b64encode(string(b"ssh-ed25519") + string(b"\1" * 32)).decode()) == []


def test_report_digests_equal_plain_patterns(spark, sf001):
    patterns = [
        ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8), ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32),
    ]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    for r in secrets.secret_report(spark, sf001).collect():
        found, counts = [], []
        for order, (kind, pattern, group, least) in enumerate(patterns):
            folded = re.sub(r"^\((.*?)\)", r"((?i:\1))", pattern) if kind == "assign" else pattern
            spans = [m.span() for m in re.finditer(folded, texts[r.doc_id]) if len(m[group]) >= least]
            counts.append(len(spans))
            found += [(start, order, f"{kind}:{start}:{end}") for start, end in spans]
        assert [r.n_assign, r.n_access, r.n_hex] == counts
        assert r.base_sha256 == hashlib.sha256(",".join(text for *_, text in sorted(found)).encode()).hexdigest()


def test_secret_columns_keep_odd_rows(docs):
    rows = docs.select("text", secrets.secrets_in("text").alias("found"), secrets.without_secrets("text").alias("masked")).collect()
    assert len(rows) == len(TEXTS) and all(r.found == [] and r.masked == r.text for r in rows)


def _words(text: str) -> np.ndarray:
    return word_hashes(pa.array([text]), NOT_ALPHANUMERIC)[0]


def test_tiles_find_reordered_passages_once():
    item = "a b c d e f g h i j"
    assert decontamination.tiles(_words("x f g h i j y a b c d e z"), _words(item), 5) == [(7, 0, 5), (1, 5, 5)]
    assert decontamination.tiles(_words("r r r r r r"), _words("r r r"), 2) == [(0, 0, 3)]
    assert decontamination.tiles(_words("a b c"), _words("d e f"), 1) == []


def test_leaks_need_most_of_an_item(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    benchmark = spark.createDataFrame([(1, passage), (2, None), (3, ""), (4, "two words")], "item_id long, text string")
    words = passage.split()
    texts = ["x " + passage.upper().replace(" ", ", ") + " y", " ".join(words[6:] + ["-", "and"] + words[:6]), " ".join(words[:6]), "just two words here", None, ""]
    found = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for leaks in decontamination.leaks_in(benchmark):
        found = found.withColumn("leaks", leaks("text"))
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect()} == {0: [1], 1: [1], 2: [], 3: [4], 4: [], 5: []}
    assert decontamination.benchmark_leaks(found, benchmark.limit(0)).collect() == decontamination.benchmark_leaks(found.limit(0), benchmark).collect() == []


def _plain_tiles(document: list[str], item: list[str], shortest: int) -> int:
    """The item's words that tiles cover: longest first, then the item's and the document's first free place."""
    taken, covered = [False] * len(document), [False] * len(item)
    for n in range(min(len(document), len(item)), shortest - 1, -1):
        for b in range(len(item) - n + 1):
            for a in range(len(document) - n + 1):
                if document[a : a + n] == item[b : b + n] and not any(taken[a : a + n] + covered[b : b + n]):
                    taken[a : a + n] = covered[b : b + n] = [True] * n
                    break
    return sum(covered)


def test_leaks_equal_plain_tiling_whatever_the_blocks(spark, monkeypatch):
    rng = random.Random(6)
    items = {k: [rng.choice("abcdefgh") for _ in range(rng.choice([2, 12, 25]))] for k in range(12)}
    texts = {}
    for k in range(60):
        parts = [items[rng.randrange(12)] for _ in range(rng.randint(0, 3))]
        cuts = [part[c:] + part[:c] for part in parts for c in [rng.randrange(len(part))]]
        texts[k] = [w for part in cuts for w in [*part, rng.choice("xyab")]]
    texts[60] = texts[59] * 40  # a long text
    expected = set()
    for d, words in texts.items():
        for i, item in items.items():
            share = _plain_tiles(words, item, min(5, len(item))) / len(item)
            if share >= 0.75:
                expected.add((d, i, share))
    assert len(expected) > 60
    documents = spark.createDataFrame([(d, " ".join(w), "x") for d, w in texts.items()] + [(0, " ".join(texts[0]), "x")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(w), 1) for i, w in items.items()], "item_id long, text string, coverage int")
    for size in (decontamination.BLOCK_BYTES, 60):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        found = decontamination.benchmark_leaks(documents, benchmark).collect()
        assert {(r.doc_id, r.item_id, r.coverage) for r in found} == expected
        assert len(found) == len(expected) + sum(d == 0 for d, _, _ in expected)  # the repeated row is matched too


def test_line_field_marginals_equal_enumeration():
    rng = np.random.default_rng(3)
    x, weight, link = rng.normal(size=(4, line_quality.FEATURES)), rng.normal(size=line_quality.FEATURES) / 5, rng.normal(size=(2, 2))
    total, good = 0.0, np.zeros(4)
    for code in range(16):
        labels = [code >> k & 1 for k in range(4)]
        p = np.exp(sum(x[k] @ weight for k in range(4) if labels[k]) + sum(link[a, b] for a, b in zip(labels, labels[1:])))
        total, good = total + p, good + p * np.array(labels)
    found, _ = line_quality.good_marginals(x, np.array([0, 4]), weight, link)
    np.testing.assert_allclose(found[:, 1], good / total, rtol=1e-9)


def test_quality_is_learnt_from_openings_and_endings_too(spark):
    # Made-up documents that differ only far from their middle.
    middle, bad = ["The river runs through the old town."] * 400, ["BUY | NOW | $$$ 99 !!!"] * 60
    rows = [("\n".join([f"Day {k} was calm.", *(bad if k % 2 else []), *middle, *(bad if k % 2 else [])]), 1 - k % 2) for k in range(40)]
    score = line_quality.quality_score(line_quality.fit_quality(spark.createDataFrame(rows, "text string, label int")))
    found = spark.createDataFrame([("\n".join(bad),), ("\n".join(middle),)], "text string").select(score("text").alias("score")).collect()
    assert found[0].score < 0.2 < 0.5 <= found[1].score


def test_quality_and_language_on_held_out_documents(spark, sf001):
    quality = line_quality.document_quality(spark, sf001).where("held_out")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    assert quality.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    languages = language_id.document_languages(spark, sf001).where("held_out")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert languages.join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_models_accept_odd_and_missing_rows(docs, spark):
    none = spark.createDataFrame([], "text string, label int")
    scores = docs.select(line_quality.quality_score(line_quality.fit_quality(none))("text").alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scores)
    model = language_id.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang for r in language_id.identify_languages(docs, model).collect()} == {"und"}
    model = language_id.fit_languages(docs.select("text", F.lit("en").alias("lang")))
    assert {r.score == 0 for r in language_id.identify_languages(docs, model).collect() if r.lang == "und"} == {True}


def test_licences_come_from_the_nearest_directory(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.txt", "nothing here"), (3, "a/b/COPYING.txt", "Licensed under CC BY-NC 4.0."),
        (4, "a/y.txt", "some text\nLicensed under the Apache License, Version 2.0.\nmore text"), (5, "a/z.txt", None), (6, "other/z.txt", ""), (None, None, "text"), (8, "ab/q.txt", "text"),
    ]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    assert {r.id: (r.licences, r.origin) for r in found.collect()} == {
        1: (["MIT"], "a/LICENSE"), 2: (["CC-BY-NC-4.0"], "a/b"), 3: (["CC-BY-NC-4.0"], "a/b/COPYING.txt"), 4: (["Apache-2.0"], "a/y.txt"),
        5: (["MIT"], "a"), 6: ([], None), None: ([], None), 8: ([], None),
    }


@pytest.mark.parametrize("others", [10, 3000])
def test_notices_are_found_among_other_words_in_any_number_of_texts(spark, others):
    texts = {
        "This library is released under the MIT License.": ["MIT"],
        "Copyright 2021 Example Inc. Released under the MIT License.": ["MIT"],
        "Written by somebody.\n# Licensed under the\n# Apache License,\n# Version 2.0.\nimport this": ["Apache-2.0"],
        "Licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "We met under the old bridge near the river.": [],
    }
    rows = [(k, "x", text) for k, text in enumerate([*texts, *("The weather of the day was good under the sun." for _ in range(others))])]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).where(F.col("id") < len(texts))
    assert {r.id: r.licences for r in found.collect()} == dict(enumerate(texts.values()))


def test_whole_licences_and_wrapped_headers_are_recognised(spark):
    texts = dict(licences._licence_texts())
    head = "{} License\n\nCopyright (c) 2020 Jane Doe\n\n"  # a made-up holder
    rows = [(name, [name], head.format(name.split("-")[0]) + text if len(text) < 3000 else text) for name, text in texts.items()]
    rows += [(f"{name} wrapped", [name], textwrap.fill(text, 60)) for _, (name,), text in rows]
    rows += [(f"{name} in code", [name], "import this\n" * 30 + textwrap.indent(text, "# ") + "\nprint(1)" * 300) for _, (name,), text in rows[: len(texts)]]
    rows += [(f"{name} notice", [name], "x = 1\n" + textwrap.indent(textwrap.fill(text, 50), " * ") + "\ny = 2") for name, text in licences.TEMPLATES]
    rows += [("title", ["GPL-1.0-or-later"], "GNU GENERAL PUBLIC LICENSE"), ("title 2", ["GPL-2.0"], "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991")]
    found = licences.scan_licences(spark.createDataFrame([(k, f"{k}/LICENSE", text) for k, (_, _, text) in enumerate(rows)], "doc_id long, path string, text string"))
    assert {k: r for k, r in ((rows[r.id][0], (r.licences, rows[r.id][1])) for r in found.collect()) if r[0] != r[1]} == {}


def test_repeated_texts_leave_the_training_samples_at_their_size(spark, monkeypatch):
    monkeypatch.setattr(line_quality, "TRAINING_DOCUMENTS", 100)
    monkeypatch.setattr(language_id, "SAMPLE_PER_LANGUAGE", 100)
    rows = spark.range(6000).select(F.when(F.col("id") < 5800, "one text that is often repeated").otherwise(F.concat(F.lit("text number "), "id")).alias("text"), F.lit("en").alias("lang"))
    sizes = []
    monkeypatch.setattr(line_quality, "_fitted", lambda chosen: sizes.append(chosen.select("text").distinct().count()))
    line_quality.fit_quality(rows.withColumn("label", F.lit(1)))
    monkeypatch.setattr(language_id, "_cluster", lambda idf: lambda group: group.assign(centre=[[0.0]] * len(group), least_cosine=0.0)[["lang", "centre", "least_cosine"]])
    monkeypatch.setattr(language_id, "PLACES", 1)
    sizes.append(len(language_id.fit_languages(rows)["lang"]))
    assert all(70 < n < 130 for n in sizes)
