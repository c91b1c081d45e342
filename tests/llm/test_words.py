"""The word kernel against regular expressions on small made-up texts."""
import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from clickweave.llm import words as w

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def texts():
    chance = random.Random(1)
    return [None, "", " a  b c a b c", "Hello\nwörld x", "x", "y z a b c", "É é  ", "\x00\x1f a", "a", "b"] + [
        "".join(chance.choice("abB \n") for _ in range(chance.randrange(12))) for _ in range(500)
    ]


@pytest.mark.parametrize("n", [1, 2, 4])
def test_windows_are_named_by_content(n):
    column = pa.array([None, *texts()])[1:]
    split = w.split_words(column, lower=True)
    expected = [tuple(f[k : k + n]) for t in texts() for f in [WORD.findall(lower(t))] for k in range(len(f) - n + 1)]
    hashes, first = w.windows(split, n)
    assert len(hashes) == len(expected) and len(first) == len(expected)
    names = dict(zip(expected, hashes.tolist(), strict=True))
    assert [names[x] for x in expected] == hashes.tolist()
    assert len(set(names.values())) == len(names)


def test_words_keep_their_bytes():
    split = w.split_words(pa.array(texts()))
    found = [bytes(split.data[a:b]).decode() for a, b in zip(split.starts, split.ends, strict=True)]
    assert found == [x for t in texts() for x in WORD.findall(t or "")]


def test_chunks_hold_every_row_once():
    batch = pa.RecordBatch.from_pydict({"text": texts()})
    parts = list(w.chunks([batch], size=50))
    assert len(parts) > 10 and pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))


def test_many_texts_are_held_in_small_parts():
    batch = pa.record_batch({"text": ["some words of a text " * 50] * 4_000})
    tracemalloc.start()
    for part in w.chunks([batch]):
        w.windows(w.split_words(part.column("text")), 13)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 << 20
