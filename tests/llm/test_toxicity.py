"""Toxicity of made-up texts: insults that were never spelled this way, and odd rows."""
import random

from clickweave.llm.toxicity import score_toxicity

INSULTS = ["dunderhead", "nincompoop", "blockheaded", "scoundrel"]


def test_held_out_misspellings(spark):
    chance = random.Random(8)
    word = lambda: "".join(chance.choice(["ba", "lo", "mi", "ter", "san", "ku"]) for _ in range(chance.randrange(1, 4)))

    def text(toxic, misspelt=False):
        words = [word() for _ in range(chance.randrange(20, 200))]
        for _ in range(3 * toxic):
            insult = chance.choice(INSULTS)
            at = chance.randrange(3, len(insult) - 1)
            words.insert(chance.randrange(len(words)), insult[:at] + insult[at] * 2 + insult[at + 1 :] if misspelt else insult)
        return " ".join(words)

    rows = [(k, text(k % 4 == 0, k >= 800)) for k in range(900)] + [(1900, None), (1901, ""), (1902, text(False) * 20), (None, "x")]
    labels = [(k, int(k % 4 == 0)) for k in range(800)] + [(5, None), (None, 1), (1900, 0)]
    documents, known = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id bigint, text string, label int"), spark.createDataFrame(labels, "doc_id bigint, toxic int")
    found = {r["doc_id"]: r["toxicity"] for r in score_toxicity(documents, known).collect()}
    assert len(found) == len(rows) and all(0 <= s["score"] <= 1 and s["predicted"] == (s["score"] >= 0.5) for s in found.values())
    held = range(800, 900)
    assert sum(found[k]["predicted"] == (k % 4 == 0) for k in held) >= 95
    assert found[1900] == found[1901] and found[1900]["predicted"] == 0


def test_without_labels(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert [r["toxicity"]["score"] for r in score_toxicity(documents, labels).collect()] == [0.5]
    assert score_toxicity(documents.limit(0), labels).collect() == []
