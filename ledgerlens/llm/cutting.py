"""Cut texts into the pieces that a byte-pair vocabulary encodes one by one.

A transducer reads character classes and marks where a piece begins.  It has few
states, so each fixed-length chunk of a text gives a map from every entry state to an
exit state; a parallel prefix scan composes the maps, and all chunks are then marked at
once.  Texts are cut a bounded number of characters at a time, however long they are.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

CHUNK = 256
#: So many characters are cut at once.  A longer text is taken apart before white space, where a piece always begins.
SLICE = 1 << 20

# Character classes. The letters of 's 't 'm 'd 're 've 'll are told apart.
END, LETTER, NUMBER, SPACE, OTHER_SPACE, QUOTE, SIGN, SUFFIX, R, V, E, L = range(12)
# What the current piece is so far.
START, WORD, DIGITS, SIGNS, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L, DONE, ONE_SPACE, ONE_OTHER, SPACES, SPACES_OTHER = range(13)
# Marks: a piece begins at this character, or at the one before it.
HERE, BEFORE = 1, 2


class Rule(NamedTuple):
    """Tables for ``bytes.translate``: a state in the upper four bits and a class in the lower give the next state, and marks."""

    following: bytes
    marks: bytes
    blanks: bool


def _rule(blanks: bool) -> Rule:
    """How a vocabulary cuts: with ``blanks``, a blank belongs to the word after it and digits stay together."""
    letters = {LETTER, SUFFIX, R, V, E, L}
    fresh = {END: START, NUMBER: DIGITS, SPACE: ONE_SPACE, OTHER_SPACE: ONE_OTHER, QUOTE: QUOTED, SIGN: SIGNS} | dict.fromkeys(letters, WORD)
    if not blanks:
        fresh |= {NUMBER: DONE, OTHER_SPACE: ONE_SPACE}
    after_space = fresh | {QUOTE: SIGNS}
    following, marks = bytearray(256), bytearray(256)
    for state in range(13):
        for kind in range(12):
            to, mark = fresh[kind], HERE
            space, solid = kind in (SPACE, OTHER_SPACE), kind not in (SPACE, OTHER_SPACE, END)
            if state == WORD and kind in letters or state == DIGITS and kind == NUMBER:
                mark = 0
            elif state in (SIGNS, QUOTED) and kind in (SIGN, QUOTE):
                to, mark = SIGNS, 0
            elif state == QUOTED and kind in (SUFFIX, R, V, L):
                to, mark = {SUFFIX: DONE, R: QUOTED_R, V: QUOTED_V, L: QUOTED_L}[kind], 0
            elif (state, kind) in ((QUOTED_R, E), (QUOTED_V, E), (QUOTED_L, L)):
                to, mark = DONE, 0
            elif state in (QUOTED_R, QUOTED_V, QUOTED_L):  # no contraction: the letter began a word
                mark = BEFORE if kind in letters else BEFORE | HERE
            elif state == ONE_SPACE and not blanks:
                mark = 0 if space else HERE
            elif state >= ONE_SPACE and space:
                to, mark = (SPACES if kind == SPACE else SPACES_OTHER), 0
            elif state >= ONE_SPACE and solid:  # the last white space leaves the run; a blank joins what follows
                joins = state in (ONE_SPACE, SPACES)
                to = after_space[kind] if joins else fresh[kind]
                mark = (0 if joins else HERE) | (BEFORE if state in (SPACES, SPACES_OTHER) else 0)
            following[state << 4 | kind], marks[state << 4 | kind] = to << 4, mark
    return Rule(bytes(following), bytes(marks), blanks)


#: Byte-level vocabularies, whose pieces hold all of a text.
WITH_BLANKS = _rule(True)
#: Word vocabularies, which drop white space and encode each digit alone.
WORDS_ONLY = _rule(False)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    out = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    for i in range(sys.maxunicode + 1):
        major = unicodedata.category(chr(i))[0]
        if major in "LN":
            out[i] = LETTER if major == "L" else NUMBER
    for c in regex.findall(r"\s", "".join(map(chr, range(0x3001)))):
        out[ord(c)] = OTHER_SPACE
    for kind, characters in ((SPACE, " "), (QUOTE, "'"), (SUFFIX, "stmd"), (R, "r"), (V, "v"), (E, "e"), (L, "l")):
        for c in characters:
            out[ord(c)] = kind
    return out


def piece_starts(kinds: np.ndarray, rule: Rule = WITH_BLANKS) -> np.ndarray:
    """Whether a piece begins at each character, from the classes of texts that each close with END."""
    n = len(kinds)
    chunks = np.full((-(-n // CHUNK), CHUNK), END, np.uint8)
    chunks.ravel()[:n] = kinds
    columns = np.ascontiguousarray(chunks.T)
    step_all = lambda at, table: np.frombuffer(at.tobytes().translate(table), np.uint8).reshape(at.shape)
    # The state in which each chunk ends, for each state in which it may begin.
    state = np.repeat((np.arange(13, dtype=np.uint8) << 4)[:, None], len(chunks), axis=1)
    for column in columns:
        state = step_all(state | column, rule.following)
    # Prefix scan: after step k, a map spans the 2**k chunks up to its own.
    state, step = (state >> 4).astype(np.intp), 1
    while step < len(chunks):
        state[:, step:] = np.take_along_axis(state[:, step:], state[:, :-step], axis=0)
        step *= 2
    now = np.concatenate(([START], state[START, :-1])).astype(np.uint8) << 4
    marks = np.empty_like(columns)
    for k, column in enumerate(columns):
        at = now | column
        marks[k] = step_all(at, rule.marks)
        now = step_all(at, rule.following)
    marks = marks.T.ravel()[:n]
    begins = (marks & HERE).astype(bool)
    begins[:-1] |= (marks[1:] & BEFORE).astype(bool)
    return begins


def byte_strings(column: pa.Array) -> list[bytes]:
    """The values of a large binary column without nulls; faster than ``to_pylist``."""
    if not len(column):
        return []
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1].tolist()
    raw = column.buffers()[2].to_pybytes() if at[-1] else b""
    return [raw[a:b] for a, b in zip(at, at[1:])]


class Pieces(NamedTuple):
    """Pieces in order: their bytes, the number of the text that each is from, and whether it is a special token."""

    words: pa.Array
    text: np.ndarray
    special: np.ndarray


@lru_cache(maxsize=4)
def special_tokens(path: str) -> regex.Pattern | None:
    """Matches the special tokens of a vocabulary file, which are cut out of a text before anything else."""
    added = [t.content for t in Tokenizer.from_file(path).get_added_tokens_decoder().values()]
    return regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None


def _slices(text: str) -> Iterator[str]:
    while len(text) > SLICE and (found := regex.compile(r"(?<=\S)\s").search(text, SLICE)):
        yield text[: found.start()]
        text = text[found.start() :]
    yield text


def _parts(texts: Iterable[str], special: regex.Pattern | None, normal: Callable[[str], str] | None) -> Iterator[tuple[int, str, bool]]:
    """What is cut alone: special tokens, and what stands between them in slices."""
    for k, text in enumerate(texts):
        found = special.split(text) if special else [text]
        for place, part in enumerate(found):
            if place % 2:
                yield k, part, True
            elif part:
                for own in _slices(normal(part) if normal else part):
                    yield k, own, False


def cut_texts(texts: Iterable[str], special: regex.Pattern | None, rule: Rule = WITH_BLANKS, normal: Callable[[str], str] | None = None) -> Iterator[Pieces]:
    """The pieces of all texts in order, some :data:`SLICE` characters at a time.

    ``normal`` is applied to a text first, but not to the special tokens in it.
    """
    ready: list[tuple[int, str, bool]] = []
    size = 0
    for part in _parts(texts, special, normal):
        ready.append(part)
        size += len(part[1])
        if size >= SLICE:
            yield _cut(ready, rule)
            ready, size = [], 0
    if ready:
        yield _cut(ready, rule)


def _cut(parts: list[tuple[int, str, bool]], rule: Rule) -> Pieces:
    raw = "".join([part + "\0" for _, part, _ in parts]).encode()
    points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(part) + 1 for _, part, _ in parts]) - 1
    kinds = _classes()[points]
    kinds[ends] = END
    whole = np.array([special for _, _, special in parts])
    for k in np.flatnonzero(whole):
        kinds[ends[k] - len(parts[k][1]) : ends[k]] = LETTER  # one piece
    begins = np.flatnonzero(piece_starts(kinds, rule))
    first = kinds[begins]
    solid = first != END
    if not rule.blanks:
        solid &= (first != SPACE) & (first != OTHER_SPACE)
    byte_at = np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)[begins]
    words = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(np.append(byte_at, len(raw)).astype(np.int64)), pa.py_buffer(raw)])
    part = np.searchsorted(ends, begins[solid])
    return Pieces(words.filter(pa.array(solid)), np.array([k for k, _, _ in parts])[part], whole[part])
