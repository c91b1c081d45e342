"""Line-first cleaning against plain Python counts, on made-up texts."""
import random
import re

from clickweave.llm.quality_rules import clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    found = WORD.findall(text)
    runs = [tuple(found[k : k + 3]) for k in range(len(found) - 2)]
    again = {k + n for k, run in enumerate(runs) if runs.count(run) > 1 for n in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
            len(found) < 50 or 100 * len(again) > 50 * len(found))


def test_counts(spark):
    chance = random.Random(9)
    parts = ["a ", "b ", "é🙂 ", "# ", "<x> ", "\n", "a b c\n", "\n\n", "\t", "spam spam spam spam ", "w%d "]
    texts = [None, "", " \n", "a", "a b", "a b c", "a b a b", "spam " * 500] + ["".join(chance.choice(parts).replace("%d", str(chance.randrange(99))) for _ in range(chance.randrange(150))) for _ in range(200)]
    rows = clean_lines(spark.createDataFrame([(t, 1) for t in texts], "text string, quality int")).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert [tuple(r["quality"][x] for x in names) for r in rows] == [expected(t) for t in texts]


def test_lines(spark):
    sentence = " ".join(f"word{k}" for k in range(60)) + "."
    texts = [sentence, f"Home | News | Sport | Weather\n{sentence}\nWe use cookies.", "\n".join(f"menu{k} | item{k} | page{k} | more{k}" for k in range(30)), sentence[:-1] + "\n" + "ends without a mark"]
    rows = [r["quality"] for r in clean_lines(spark.createDataFrame([(t,) for t in texts], "text string")).collect()]
    assert [r["kept"] for r in rows] == [True, True, False, True]
    assert rows[1]["clean"] == sentence and rows[3]["clean"] == sentence[:-1]


def test_no_rows(spark):
    assert clean_lines(spark.createDataFrame([], "text string")).collect() == []
