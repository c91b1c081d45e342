"""Language-model scores against exact counts, on made-up texts."""
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickweave.llm.language_model import score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")), "\n"]


@pytest.mark.parametrize("frequent", [0, 12, 1000])
def test_scores(spark, frequent):
    chance = random.Random(7)
    cat = lambda: " ".join(chance.choice(["the cat sat", "a dog ran", "The bird sang", "x%d" % chance.randrange(300)]) for _ in range(chance.randrange(1, 30)))
    rows = [(k, cat()) for k in range(300)] + [(300, None), (301, ""), (302, "unseen words"), (303, "the cat"), (None, "a"), (7, "a dog")]
    documents = spark.createDataFrame([(d, t, 5) for d, t in rows], "doc_id bigint, text string, count int")
    found = score_texts(documents, F.col("doc_id") % 3 == 0, bits=1 << 20, frequent=frequent).collect()
    counts = Counter(w for d, t in rows if d is None or d % 3 for w in tokens(t))
    total = sum(counts.values())
    want = sorted((str(d), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(t)), 6)) for d, t in rows)
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in found) == want
    assert {r["train_tokens"] for r in found} == {total}
    held = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in held) > 0.8 * sum(r["base_score"] for r in held)


def test_no_name_is_left_out(spark):
    """Scores do not depend on how much of the filter is broadcast at one time."""
    chance = random.Random(3)
    rows = [(k, " ".join(f"w{chance.randrange(3000)}" for _ in range(40))) for k in range(400)] + [(None, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    whole, parts = (
        sorted((str(r["doc_id"]), r["n_known"], round(r["score"], 6)) for r in score_texts(documents, F.col("doc_id") % 5 == 0, bits=bits, frequent=10).collect())
        for bits in (1 << 24, 1 << 17))
    assert whole == parts


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    row = score_texts(documents, F.lit(True), bits=1 << 20).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0.0)
    assert score_texts(documents.limit(0), F.lit(False), bits=1 << 20).collect() == []
