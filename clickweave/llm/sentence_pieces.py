"""Encode and decode text with a merge-type SentencePiece vocabulary.

Merges never cross from a word into the spaces behind it, so each different word of an Arrow batch is
encoded once.  A word starts as its characters.  Its adjacent pairs that form a piece wait on an agenda,
best score first and leftmost on a tie; the best pair is joined and its new neighbours join the agenda,
until none is left.  Words of a batch take these steps together as rows of numpy arrays; a very long
word has a heap of its own.  Each batch is checked against the sentencepiece library, word by word.
"""
from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clickweave.llm.words import chunks

SPACE = "▁"
#: Characters from which on a word has its own heap.
LONG = 48
#: Words that a Python worker remembers with their ids.
REMEMBERED = 400_000
#: Bytes of text whose words are encoded together.
TOGETHER = 4 << 20

ENCODED = T.StructType([
    T.StructField("n_tokens", T.LongType()),
    T.StructField("ids_sha256", T.StringType()),
    T.StructField("decoded_sha256", T.StringType()),
    T.StructField("ids", T.ArrayType(T.IntegerType())),
    T.StructField("decoded", T.StringType()),
])


class Pieces:
    """A merge-type vocabulary, read from a model file."""

    def __init__(self, model: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=model)
        size = self.library.get_piece_size()
        names = [self.library.id_to_piece(k) for k in range(size)]
        special = {k for k in range(size) if self.library.is_control(k) or self.library.is_unknown(k) or self.library.is_unused(k)}
        self.bytes = {int(names[k][3:5], 16): k for k in range(size) if self.library.is_byte(k)}
        self.ids = {name: k for k, name in enumerate(names) if k not in special and not self.library.is_byte(k)}
        #: What each id decodes to; ids that stand for single bytes are put together before decoding.
        self.text = [b"" if k in special else name.replace(SPACE, " ").encode() for k, name in enumerate(names)]
        for byte, k in self.bytes.items():
            self.text[k] = bytes([byte])
        self.decimal = [b"%d," % k for k in range(size)]
        scores = np.array([self.library.get_score(k) for k in range(size)])
        #: Place of each piece on the agenda: 0 is the best score.  Equal scores share a place.
        self.place = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        pairs = {}
        for name, k in self.ids.items():
            for cut in range(1, len(name)):
                one, two = self.ids.get(name[:cut]), self.ids.get(name[cut:])
                if one is not None and two is not None:
                    pairs[one * size + two] = k
        self.size, self.pairs = size, pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.none = np.int64(len(scores) + 1)
        self.agenda_place = self.place[self.joined]
        #: Most pairs form no piece; a slot that is not set says so without a search.
        self.slots = np.zeros(1 << 22, bool)
        self.slots[self._slot(self.keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def _agenda(self, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair forms, and its place on the agenda; ``none`` if it forms no piece."""
        key = np.where((one >= 0) & (two >= 0), one * self.size + two, -1)
        piece, place = np.full(len(key), -1), np.full(len(key), self.none)
        maybe = np.flatnonzero(self.slots[self._slot(key)] & (key >= 0))
        at = np.minimum(np.searchsorted(self.keys, key[maybe]), len(self.keys) - 1)
        same = self.keys[at] == key[maybe]
        piece[maybe[same]], place[maybe[same]] = self.joined[at[same]], self.agenda_place[at[same]]
        return piece, place

    def _spelled(self, character: str) -> list[int]:
        """The ids of a character that is no piece: its UTF-8 bytes, or else the unknown id."""
        found = [self.bytes.get(x) for x in character.encode()]
        return [self.library.unk_id()] if None in found else found

    def encode_long(self, word: str) -> list[int]:
        """Encode one word with a heap as agenda."""
        symbols: list[int | str | None] = [self.ids.get(c, c) for c in word]
        before, behind = list(range(-1, len(word) - 1)), [*range(1, len(word)), -1]
        agenda: list[tuple[int, int, int, int, int]] = []

        def add(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and isinstance(symbols[left], int) and isinstance(symbols[right], int):
                piece = self.pairs.get(symbols[left] * self.size + symbols[right])
                if piece is not None:
                    heapq.heappush(agenda, (int(self.place[piece]), left, right, symbols[left], symbols[right]))

        for k in range(len(word) - 1):
            add(k, k + 1)
        while agenda:
            _, left, right, one, two = heapq.heappop(agenda)
            if symbols[left] != one or symbols[right] != two or behind[left] != right:
                continue
            symbols[left], symbols[right] = self.pairs[one * self.size + two], None
            behind[left] = behind[right]
            if behind[right] >= 0:
                before[behind[right]] = left
            add(before[left], left)
            add(left, behind[left])
        return [x for s in symbols if s is not None for x in ([s] if isinstance(s, int) else self._spelled(s))]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode different words, each a row; a step joins the best pair of every row that has one."""
        result: list[list[int]] = [[] for _ in words]
        by_length = np.argsort(lengths := np.array([len(w) for w in words], np.int64), kind="stable")
        start = 0
        while start < len(words):
            width = int(lengths[by_length[start]])
            if width > LONG:
                for k in by_length[start:].tolist():
                    result[k] = self.encode_long(words[k])
                break
            rows = by_length[start : int(np.searchsorted(lengths[by_length], width, "right"))]
            start += len(rows)
            own = [words[k] for k in rows.tolist()]
            for k, ids in zip(rows.tolist(), self._encode_rows(own, width), strict=True):
                result[k] = ids
        return result

    def _encode_rows(self, words: list[str], width: int) -> list[list[int]]:
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        different, which = np.unique(points, return_inverse=True)
        characters = [chr(c) for c in different.tolist()]
        #: A character that is no piece is a negative number, and so in no pair.
        ids = np.array([self.ids.get(c, -2 - k) for k, c in enumerate(characters)], np.int64)
        symbols = ids[which].reshape(len(words), width)
        if width > 1:
            piece, place = (x.reshape(len(words), width - 1) for x in self._agenda(symbols[:, :-1].ravel(), symbols[:, 1:].ravel()))
            done = np.empty((len(words), width), np.int64)
            size = np.full(len(words), width)
            live = np.arange(len(words))
            while len(live):
                best = np.argmin(place, axis=1)
                row = np.arange(len(live))
                open_ = place[row, best] < self.none
                done[live[~open_], : symbols.shape[1]] = symbols[~open_]
                live, symbols, piece, place, best = live[open_], symbols[open_], piece[open_], place[open_], best[open_]
                if not len(live):
                    break
                size[live] -= 1
                row = np.arange(len(live))
                symbols[row, best] = piece[row, best]
                columns = np.arange(symbols.shape[1] - 1)
                behind = columns > best[:, None]
                symbols = np.where(behind, symbols[:, 1:], symbols[:, :-1])
                if symbols.shape[1] == 1:
                    done[live, :1] = symbols
                    break
                columns = columns[:-1]
                behind = columns >= best[:, None]
                piece = np.where(behind, piece[:, 1:], piece[:, :-1])
                place = np.where(behind, place[:, 1:], place[:, :-1])
                for at in (best - 1, best):
                    valid = np.flatnonzero((at >= 0) & (at < symbols.shape[1] - 1))
                    at = at[valid]
                    piece[valid, at], place[valid, at] = self._agenda(symbols[valid, at], symbols[valid, at + 1])
                # Rows keep one width; those that are shorter end with symbols that are in no pair.
        else:
            done, size = symbols, np.ones(len(words), np.int64)
        if (ids < 0).any():
            spelled = {-2 - k: self._spelled(c) for k, c in enumerate(characters) if ids[k] < 0}
            return [[x for s in row[:n] for x in (spelled[s] if s < 0 else (s,))] for row, n in zip(done.tolist(), size.tolist(), strict=True)]
        return [row[:n] for row, n in zip(done.tolist(), size.tolist(), strict=True)]


class Encoder:
    """Encodes texts and remembers what the words of earlier texts became."""

    def __init__(self, model: str):
        self.pieces = Pieces(model)
        #: Decimal ids of each word, with a comma behind each.
        self.known: dict[str, bytes] = {}
        #: What words decode to, where that is not the word itself.
        self.changed: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        """Encode words that are not known yet, and check them against the library."""
        new = list(words.difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            self.changed.clear()
            new = list(words)
        if not new:
            return
        found = self.pieces.encode_words(new)
        # The library puts a space before each text, which every word already has.
        plain = [w.replace(SPACE, " ") for w in new]
        wanted = self.pieces.library.encode([w[1:] for w in plain], num_threads=1)
        decimal, text = self.pieces.decimal.__getitem__, self.pieces.text.__getitem__
        for word, shown, own, ids in zip(new, plain, found, wanted, strict=True):
            if own != ids and word != SPACE:
                raise ValueError(f"{word!r} was encoded as {own}; the library gives {ids}")
            self.known[word] = b"".join(map(decimal, own))
            decoded = b"".join(map(text, own))
            if decoded != shown.encode():
                self.changed[word] = decoded

    def encode(self, text: str, words: list[str]) -> tuple[bytes, bytes]:
        """Decimal ids of a text, with a comma behind each, and what they decode to; all its words are known."""
        ids = b"".join(map(self.known.__getitem__, words))
        if self.changed.keys().isdisjoint(words):
            return ids, text.replace(SPACE, " ").encode()
        decoded = b"".join([self.changed[w] if w in self.changed else w.replace(SPACE, " ").encode() for w in words])
        return ids, decoded[1:].decode("utf-8", "replace").encode()

    def words(self, text: str) -> list[str]:
        """The text in pieces that are encoded alone: spaces and the word behind them."""
        if not text:
            return []
        parts = (SPACE + text).replace(" ", SPACE).split(SPACE)[1:]
        if "" not in parts:
            return [SPACE + x for x in parts]
        found, spaces = [], ""
        for part in parts:
            spaces += SPACE
            if part:
                found.append(spaces + part)
                spaces = ""
        return [*found, spaces] if spaces else found


@cache
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def _encode(model: str, text: str, into: str, schema: pa.Schema, full: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(model))
        for batch in chunks(batches, text, TOGETHER):
            texts = [x or "" for x in batch.column(text).to_pylist()]
            same: dict[str, str] = {}  # one string for all places of a word
            words = [[same.setdefault(word, word) for word in encoder.words(x)] for x in texts]
            encoder.learn(set(same))
            row = 0
            for part in chunks([batch], text):
                rows = slice(row, row := row + part.num_rows)
                found = list(map(encoder.encode, texts[rows], words[rows]))
                columns = [
                    [ids.count(b",") for ids, _ in found],
                    [hashlib.sha256(ids[:-1]).hexdigest() for ids, _ in found],
                    [hashlib.sha256(decoded).hexdigest() for _, decoded in found],
                    [[int(k) for k in ids.split(b",")[:-1]] if full else None for ids, _ in found],
                    [decoded.decode() if full else None for _, decoded in found],
                ]
                kind = schema.field(into).type
                encoded = pa.StructArray.from_arrays([pa.array(x, field.type) for x, field in zip(columns, kind, strict=True)], fields=list(kind))
                yield pa.RecordBatch.from_arrays([encoded if x.name == into else part.column(x.name) for x in schema], schema=schema)

    return run


def encode(documents: DataFrame, model: str, text: str = "text", into: str = "encoded", full: bool = True) -> DataFrame:
    """Documents with a struct column ``into``: what a SentencePiece model makes of their texts.

    ``model`` is the path of a merge-type model with identity normalisation; Spark copies the file to
    the executors.  The struct has ``n_tokens``, ``ids``, the ``decoded`` text, and SHA-256 digests of
    the comma-joined ids and of the decoded text.  ``ids`` and ``decoded`` are null unless ``full``.
    No begin or end ids are added.

    A null text is encoded like an empty one, as no ids.  A column that is already called ``into`` is
    replaced.  A word that the library would encode in another way stops the job.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    documents = documents.drop(into)
    documents.sparkSession.sparkContext.addFile(model)
    schema = T.StructType([*documents.schema.fields, T.StructField(into, ENCODED)])
    return documents.mapInArrow(_encode(os.path.basename(model), text, into, to_arrow_schema(schema), full), schema)
