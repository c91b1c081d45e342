"""Count byte-level BPE tokens with finite-state transducers instead of running the tokenizer.

Two deterministic transducers are compiled from a tokenizer file:

* one over kinds of characters marks where the words begin that are tokenized on their own.  Texts are
  cut into blocks of equal length; each block becomes a map from every state to the state behind it, and
  a parallel prefix scan composes the maps, so all blocks are read at the same time;
* one over the bytes of a word has on each transition how many tokens the byte adds.  BPE gives every
  prefix of a word the tokens that follow from the last token of a shorter prefix, so a state needs only
  the last tokens at places where a longer token could still begin.  Transitions are compiled when a
  text first needs them.
"""
from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clickweave.llm.words import chunks, mix, span_hashes

BLOCK = 64
#: States of the word transducer that a Python worker keeps; beyond that it is compiled anew.
STATES = 120_000

COUNTED = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

# Kinds of characters. Letters that can end a contraction such as 's or 'll have their own.
LETTER, SHORT, R, V, L, E, NUMBER, BLANK, WHITE, QUOTE, OTHER, END = range(12)
# States: what the character before was part of.
FRESH, LETTERS, NUMBERS, OTHERS, BLANKS, WHITES, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L = range(10)


def _word_starts() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each state and kind: the next state, whether a word begins here, and whether one began just before."""
    inside = {LETTER: LETTERS, SHORT: LETTERS, R: LETTERS, V: LETTERS, L: LETTERS, E: LETTERS, NUMBER: NUMBERS, BLANK: BLANKS, WHITE: WHITES, QUOTE: QUOTED, OTHER: OTHERS, END: FRESH}
    to, here, before = (np.zeros((10, 12), np.uint8) for _ in range(3))
    for state in range(10):
        for kind, own in inside.items():
            next_, starts, late = own, True, False
            as_ = LETTERS if state in (QUOTED_R, QUOTED_V, QUOTED_L) else OTHERS if state == QUOTED else state
            if (state, kind) in ((QUOTED_R, E), (QUOTED_V, E), (QUOTED_L, L)) or (state == QUOTED and kind == SHORT):
                next_, starts = FRESH, False
            elif state == QUOTED and kind in (R, V, L):
                next_, starts = {R: QUOTED_R, V: QUOTED_V, L: QUOTED_L}[kind], False
            else:
                late = state in (QUOTED_R, QUOTED_V, QUOTED_L)
                if as_ == OTHERS and kind in (QUOTE, OTHER):
                    next_, starts = OTHERS, False
                elif as_ in (BLANKS, WHITES):
                    if kind in (BLANK, WHITE):
                        starts = False
                    elif kind != END:
                        late, starts = True, as_ == WHITES
                        next_ = OTHERS if kind == QUOTE and as_ == BLANKS else own
                elif as_ == own and as_ in (LETTERS, NUMBERS):
                    starts = False
            to[state, kind], here[state, kind], before[state, kind] = next_, starts and kind != END, late
    return to, here, before


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for point in range(0x110000):
        category = unicodedata.category(chr(point))[0]
        if category in "LN":
            kinds[point] = LETTER if category == "L" else NUMBER
    kinds[[9, 10, 11, 12, 13, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = WHITE
    for characters, kind in ((" ", BLANK), ("'", QUOTE), ("stmd", SHORT), ("r", R), ("v", V), ("l", L), ("e", E)):
        kinds[[ord(c) for c in characters]] = kind
    return kinds


def word_starts(kinds: np.ndarray) -> np.ndarray:
    """Where words begin in a row of character kinds, in which every text ends with ``END``."""
    to, here, before = _word_starts()
    blocks = -(-len(kinds) // BLOCK)
    padded = np.full(blocks * BLOCK, END, np.uint8)
    padded[: len(kinds)] = kinds
    columns = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T)
    maps = np.broadcast_to(np.arange(len(to), dtype=np.uint8), (blocks, len(to)))
    for column in columns:
        maps = to[maps, column[:, None]]
    # After each step a map covers twice as many blocks before it.
    reach = 1
    while reach < blocks:
        maps = np.concatenate((maps[:reach], np.take_along_axis(maps[reach:], maps[:-reach], axis=1)))
        reach *= 2
    state = np.concatenate(([FRESH], maps[:-1, FRESH])).astype(np.uint8)
    starts, late = np.empty((2, BLOCK, blocks), bool)
    for k, column in enumerate(columns):
        starts[k], late[k] = here[state, column], before[state, column]
        state = to[state, column]
    starts, late = starts.T.ravel(), late.T.ravel()
    starts[:-1] |= late[1:]
    return starts[: len(kinds)]


class WordTransducer:
    """Counts the tokens of words, one byte of all words at a time."""

    def __init__(self, vocabulary: dict[bytes, int], merges: dict[tuple[bytes, bytes], int]):
        self.merges = merges
        self.tokens = {t for t in vocabulary if self._encode(t) == [t]}
        self.prefixes = {t[:k] for t in self.tokens for k in range(len(t))}
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.reset()

    def reset(self) -> None:
        self.states: dict[tuple, int] = {}
        self.keys: list[tuple] = []
        self.to = np.full((1024, 256), -1, np.int32)
        self.adds = np.zeros((1024, 256), np.int8)
        self._state(((b"", b"", 0),))

    def _encode(self, text: bytes) -> list[bytes]:
        parts = [text[k : k + 1] for k in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.merges.get(pair, len(self.merges)), k) for k, pair in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.merges):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _state(self, key: tuple) -> int:
        if key not in self.states:
            self.states[key] = len(self.keys)
            self.keys.append(key)
            if len(self.keys) > len(self.to):
                self.to = np.concatenate((self.to, np.full_like(self.to, -1)))
                self.adds = np.concatenate((self.adds, np.zeros_like(self.adds)))
        return self.states[key]

    def _compile(self, state: int, byte: int) -> None:
        """A key has for each open place what was read since, the last token before it, and the tokens since."""
        following, last, added = [], None, 0
        for read, before, since in self.keys[state]:
            token = read + bytes([byte])
            if last is None and token in self.tokens:
                if before and (before, token) not in self.fits:
                    self.fits[before, token] = self._encode(before + token) == [before, token]
                if not before or self.fits[before, token]:
                    last, added = token, 1 - since
            if token in self.prefixes:
                following.append((token, before, since))
        key = (*((read, before, since + added) for read, before, since in following), (b"", last, 0))
        self.to[state, byte], self.adds[state, byte] = self._state(key), added

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each word."""
        if len(self.keys) > STATES:
            self.reset()
        order = np.argsort(starts - ends, kind="stable")
        starts, size = starts[order], (ends - starts)[order]
        total, state = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        for k in range(int(size[0]) if len(size) else 0):
            live = int(np.searchsorted(-size, -k))
            state, byte = state[:live], data[starts[:live] + k]
            new = np.flatnonzero(self.to[state, byte] < 0)
            for key in np.unique(state[new] * 256 + byte[new]).tolist():
                self._compile(key >> 8, key & 255)
            total[:live] += self.adds[state, byte]
            state = self.to[state, byte].astype(np.int64)
        result = np.empty_like(total)
        result[order] = total
        return result


class Counter:
    """Token counts as the tokenizers library gives them for a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            description = json.load(file)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        # The file writes the other bytes as characters from 256 on, in order.
        written = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        spell = lambda token: bytes(written[c] for c in token)
        self.special = [x["content"] for x in description["added_tokens"]]
        names = {x["content"] for x in description["added_tokens"]}
        vocabulary = {spell(t): k for t, k in description["model"]["vocab"].items() if t not in names}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in description["model"]["merges"])
        self.words = WordTransducer(vocabulary, {(spell(a), spell(b)): k for k, (a, b) in enumerate(pairs)})

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; a special token written in a text is one token."""
        parts, owner, extra = [], [], np.zeros(len(texts), np.int64)
        for k, text in enumerate(texts):
            own = [text]
            for special in self.special:
                if special in text:
                    own = [x for part in own for x in part.split(special)]
            extra[k] = len(own) - 1
            parts += own
            owner += [k] * len(own)
        # A character 0 behind each part gets the kind END below.
        points = np.frombuffer(("\0".join(parts) + "\0").encode("utf-32-le"), np.uint32)
        kinds = _kinds()[points]
        part_ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        kinds[part_ends] = END
        first = np.flatnonzero(word_starts(kinds))
        if not len(first):
            return extra
        part = np.searchsorted(part_ends, first)
        width = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        byte = np.concatenate(([0], np.cumsum(width)))
        data = np.frombuffer(("\0".join(parts) + "\0").encode(), np.uint8)
        starts, ends = byte[first], byte[np.minimum(np.append(first[1:], len(points)), part_ends[part])]
        name = mix(span_hashes(data)(starts, ends) + (ends - starts).astype(np.uint64))
        _, one, which = np.unique(name, return_index=True, return_inverse=True)
        tokens = self.words.count(data, starts[one], ends[one])[which]
        return extra + np.bincount(np.array(owner)[part], tokens, minlength=len(texts)).astype(np.int64)


@cache
def _counter(path: str) -> Counter:
    return Counter(path)


def _count(tokenizer: str, text: str, into: str, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(SparkFiles.get(tokenizer))
        for batch in chunks(batches, text):
            texts = [x or "" for x in batch.column(text).to_pylist()]
            counts = pa.StructArray.from_arrays(
                [pa.array([len(x.encode()) for x in texts], pa.int64()), pa.array(counter.count(texts))], fields=list(schema.field(into).type))
            yield pa.RecordBatch.from_arrays([counts if x.name == into else batch.column(x.name) for x in schema], schema=schema)

    return run


def count_tokens(documents: DataFrame, tokenizer: str, text: str = "text", into: str = "counted") -> DataFrame:
    """Documents with a struct column ``into``: ``n_bytes`` of the text in UTF-8 and its ``n_tokens``.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library; Spark copies it to the
    executors.  No begin, end or other tokens are added, and nothing is cut off or padded.

    A null text is counted like an empty one, as no tokens.  A column that is already called ``into`` is
    replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    documents = documents.drop(into)
    documents.sparkSession.sparkContext.addFile(tokenizer)
    schema = T.StructType([*documents.schema.fields, T.StructField(into, COUNTED)])
    return documents.mapInArrow(_count(os.path.basename(tokenizer), text, into, to_arrow_schema(schema)), schema)
