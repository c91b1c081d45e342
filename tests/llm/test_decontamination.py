"""Benchmark passages found by the FM-index against a plain search, on made-up texts."""
import random
import re

import numpy as np
import pytest

from clickweave.llm.decontamination import find_passages
from clickweave.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENT, ITEM = "doc_id bigint, text string, found int", "item_id bigint, text string"


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(texts, items, window):
    result = {}
    for doc, text in texts:
        found, hit, names = words(text), set(), set()
        for item, phrase in items:
            phrase = words(phrase)
            n = min(window, len(phrase))
            wanted = {tuple(phrase[k : k + n]) for k in range(len(phrase) - n + 1)} if n else set()
            for k in range(len(found) - n + 1):
                if n and tuple(found[k : k + n]) in wanted:
                    hit |= set(range(k, k + n))
                    names |= {str(item)} - {"None"}
        result[doc] = (len(found), len(hit), sorted(names), [w for k, w in enumerate(found) if k not in hit])
    return result


@pytest.mark.parametrize("block_words", [10, 500_000])
def test_same_as_plain_search(spark, block_words):
    chance = random.Random(3)
    text = lambda n, letters="abcdE": "".join(chance.choice(letters) + chance.choice([" ", ", ", "\n", "\x01"]) for _ in range(n))
    items = [(k, text(chance.randrange(1, 9))) for k in range(20)] + [(3, text(9)), (None, text(5)), (90, None), (91, ""), (92, "é z9")]
    texts = [(k, text(chance.randrange(60), "abcdeéxyz")) for k in range(60)]
    texts += [(100, None), (101, ""), (102, "Z9"), (103, items[5][1]), (104, "É é Z9!"), (105, text(3000)), (106, texts[3][1])]
    documents = spark.createDataFrame([(d, t, 7) for d, t in texts], DOCUMENT)
    rows = find_passages(documents, spark.createDataFrame(items, ITEM), window=4, block_words=block_words).collect()
    want = expected(texts, items, 4)
    assert len(rows) == len(texts)
    for row in rows:
        found = row["found"]
        left = words(row["text"] if found["clean"] is None else found["clean"])
        assert (found["n_words"], found["n_hit"], found["items"], left) == want[row["doc_id"]], row["doc_id"]


def test_empty_tables(spark):
    documents, items = spark.createDataFrame([(1, "a b", 0)], DOCUMENT), spark.createDataFrame([], ITEM)
    assert [r["found"]["n_hit"] for r in find_passages(documents, items).collect()] == [0]
    assert find_passages(documents.limit(0), spark.createDataFrame([(1, "a b")], ITEM)).collect() == []


def test_index_finds_every_occurrence():
    chance = np.random.default_rng(5)
    text = chance.integers(0, 4, 3000)
    text[-1] = 0
    phrases = np.array([[0, 1, 2], [1, 1, 1], [3, 2, 1], [0, 0, 3], [9, 9, 9]])
    lengths = np.array([2, 3, 3, 1, 3])
    index = FMIndex(text, sample=7)
    position, phrase = index.locate(*index.search(phrases, lengths))
    found = {(p, k) for p, k in zip(position.tolist(), phrase.tolist(), strict=True)}
    assert found == {(p, k) for k in range(5) for p in range(len(text)) if text[p : p + lengths[k]].tolist() == phrases[k, 3 - lengths[k] :].tolist()}
