"""Find secrets in texts: known notations, and encoded keys confirmed by their structure.

Three notations are reported as they stand: assignments to names like
``password``, access key ids and long hexadecimal runs.  Base64 and hexadecimal
candidates are also decoded.  A candidate is reported only if its bytes parse as
a private key (nested ASN.1 lengths that fit exactly, or an OpenSSH key blob) or if it is
a signed token whose header is a JSON object that names its algorithm.  A key ends
where its own lengths say, whatever follows; its lines may be indented or joined by
escaped line breaks, and between BEGIN and END marks also quoted.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import text_column

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "token", "key")
MASK = "[secret removed]"

_ASSIGN = re.compile(r"""(?:(?ia:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_NAME = re.compile(r"(?ia:passw|secret|token|api)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(r"\beyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_BASE64 = re.compile(r"[A-Za-z0-9+/]+")
_PADDING = re.compile(r"={0,2}")
#: The first characters of encoded keys, at the start of a word or after an escaped line break.
_KEY_START = re.compile(r"(?:M[A-P]|b3)(?:(?<![A-Za-z0-9+/]..)|(?<=\\[nrt]..))(?=(?:[A-Za-z0-9+/]|\\/){36})")
_LINE_BREAK = re.compile(r"\\+(?=/)|[^\S\n]*(?:\n|\\+[nr])(?:\s|\\+[nrt])*")
_MARKED = re.compile(r"-----BEGIN [A-Z0-9 ]*KEY-----((?:[^-]++|-(?!----))*+)-----END")
_NOT_BASE64 = re.compile(r"""(?:\\+[nrt]|["']\s*\+\s*["']|[^A-Za-z0-9+/])+""")
_HEX_KEY = re.compile(r"[0-9A-Fa-f]{64,}")


def _fields(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """The (tag, start, end) of each ASN.1 field in ``data[at:end]``; None unless they fill it exactly."""
    out = []
    while at < end:
        if at + 2 > end:
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > end:
                return None
            size, at = int.from_bytes(data[at : at + n]), at + n
        if at + size > end:
            return None
        out.append((tag, at, at + size))
        at += size
    return out


def is_key(data: bytes) -> bool:
    """Whether ``data`` is a private key: DER (PKCS#1, PKCS#8 plain or encrypted, DSA, SEC1) or OpenSSH."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    if data[:1] != b"\x30":
        return False
    outer = _fields(data, 0, len(data))
    if not outer or len(outer) != 1:
        return False
    inner = _fields(data, *outer[0][1:])
    if not inner or len(inner) < 2:
        return False
    tags = [tag for tag, _, _ in inner]
    names_algorithm = lambda field: bool(found := _fields(data, *field[1:])) and found[0][0] == 0x06
    if all(tag == 0x02 for tag in tags):  # version and numbers: five in a DSA key, eight in an RSA key
        return len(tags) in (6, 9) and data[inner[0][1] : inner[0][2]] == b"\0" and inner[-1][2] - inner[0][1] >= 32
    if tags == [0x30, 0x04]:  # how it is encrypted, then the encrypted key
        return names_algorithm(inner[0]) and inner[1][2] - inner[1][1] >= 32
    if tags[:3] == [0x02, 0x30, 0x04]:  # version, algorithm, private key
        return names_algorithm(inner[1])
    return tags[:2] == [0x02, 0x04] and data[inner[0][1] : inner[0][2]] == b"\x01"  # elliptic-curve private key


def is_signed_token(text: str) -> bool:
    """Whether the first two parts of ``text`` decode to JSON objects and the first names an algorithm."""
    try:
        header, claims = (json.loads(base64.urlsafe_b64decode(x + "=" * (-len(x) % 4))) for x in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def _key_size(data: bytes) -> int:
    """How many bytes the key at the start of ``data`` has by its own lengths; 0 if no key starts so."""
    if data[:1] == b"\x30":
        n = data[1] & 0x7F if data[1] & 0x80 else 0
        return 2 + n + int.from_bytes(data[2 : 2 + n] if n else data[1:2]) if n <= 4 else 0
    if data.startswith(b"openssh-key-v1\0"):
        at = _after_strings(data, 15, 3)
        return _after_strings(data, at + 4, int.from_bytes(data[at : at + 4]) + 1)
    return 0


def _after_strings(data: bytes, at: int, n: int) -> int:
    """The place after ``n`` strings, each led by its length, or the end of ``data`` if that comes first."""
    while n and at < len(data):
        at, n = at + 4 + int.from_bytes(data[at : at + 4]), n - 1
    return min(at, len(data))


def _characters(size: int) -> int:
    """The length of ``size`` bytes in base64, without padding."""
    return (4 * size + 2) // 3


def _decoded(plain: str) -> bytes:
    plain = plain[: len(plain) - (len(plain) % 4 == 1)]
    return base64.b64decode(plain + "=" * (-len(plain) % 4))


def _key_end(text: str, start: int, end: int, between: re.Pattern) -> int | None:
    """Where the encoded key that begins at ``start`` ends, its lines parted by ``between``; None if there is none."""
    runs, have, need = [], 0, 0
    while run := _BASE64.match(text, start, end):
        runs.append(run)
        have += len(run[0])
        if not need and have >= 24:  # enough to tell what kind of key this may be
            head = _decoded("".join(r[0] for r in runs))
            need = _characters(_key_size(head))
            if not need or need - have > end - run.end():
                return None
            if head[0] != 0x30:
                need = end + 1  # only the whole key tells its size
        if need and have >= need or not (gap := between.match(text, run.end(), end)):
            break
        start = gap.end()
    data = _decoded("".join(r[0] for r in runs))
    size = _key_size(data)
    if not size or not is_key(data[:size]):
        return None
    spare = have - _characters(size)
    while spare >= len(runs[-1][0]):
        spare -= len(runs.pop()[0])
    return _PADDING.match(text, runs[-1].end() - spare, end).end()


def _encoded_keys(text: str) -> list[tuple[int, int]]:
    """The spans of all keys in base64, without their BEGIN and END marks."""
    found = []
    for m in _MARKED.finditer(text) if "-----BEGIN" in text else ():
        gap = _NOT_BASE64.match(text, *m.span(1))
        start = gap.end() if gap else m.start(1)
        if end := _key_end(text, start, m.end(1), _NOT_BASE64):
            found.append((start, end))
    marked, at = dict(found), 0
    while m := _KEY_START.search(text, at):
        end = marked.get(m.start())
        if not end and (end := _key_end(text, m.start(), len(text), _LINE_BREAK)):
            found.append((m.start(), end))
        at = end or m.end()
    return found


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then kind; code points, end exclusive."""
    found = []
    if _NAME.search(text):
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "eyJ" in text:
        found += [("token", *m.span()) for m in _TOKEN.finditer(text) if is_signed_token(m[0])]
    found += [("key", *span) for span in _encoded_keys(text)]
    found += [("key", *m.span()) for m in _HEX_KEY.finditer(text) if m[0][:2] in ("30", "6f") and is_key(bytes.fromhex(m[0][: len(m[0]) // 2 * 2]))]
    return sorted(set(found), key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def mask_secrets(text: str) -> str:
    """``text`` with every secret span, overlaps merged, replaced by a mark."""
    out, done = [], 0
    for _, start, end in find_secrets(text):
        if start >= done:
            out += [text[done:start], MASK]
        done = max(done, end)
    return "".join(out) + text[done:]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

def secrets_in(text: str) -> Column:
    """The secrets of a whole text column as (kind, start, end); none for null."""
    found = lambda texts: [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t or "")] for t in texts.to_pylist()]
    return text_column("array<struct<kind:string,start:long,end:long>>", found, _SPANS)(text)


def without_secrets(text: str) -> Column:
    """A text column with its secrets masked; null stays null."""
    return text_column("string", lambda texts: [None if t is None else mask_secrets(t) for t in texts.to_pylist()], pa.string())(text)


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number of secrets in each notation and the spans of all secrets."""
    found = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", secrets_in("text").alias("secrets"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(joined(of(*KINDS[:3])), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[3:]),
    )
