"""Periodic runs against a search of all periods, on made-up texts."""
import random

import pytest
from pyspark.sql import functions as F

from clickweave.llm.periodic_runs import find_runs


def expected(text):
    """All runs as (start, length, period), and the text without their repeats."""
    words = (text or "").encode().split()
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            smaller = any(words[at : at + length - p] == words[at + p : at + length] for p in range(1, period) if period % p == 0)
            if end > at and length >= max(6, 4 * period) and not smaller:
                found.append((at, length, period))
            at = max(end, at + 1)
    gone = {k for start, length, period in found for k in range(start + period, start + length)}
    return sorted(found), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()


def made_up(chance):
    words = []
    for _ in range(chance.randrange(6)):
        block = [chance.choice(["a", "b", "é", "漢", "x1"][: chance.choice([1, 2, 5])]) for _ in range(chance.randrange(1, 14))]
        words += (block * chance.choice([1, 1, 2, 4, 5, 9, 20]))[: -chance.randrange(1, 4)]
    return "".join(w + chance.choice([" ", "  ", "\n", "\t\r\n"]) for w in words)


@pytest.mark.parametrize("tile", [1, 16, 4096])
def test_same_as_searching_all_periods(spark, tile):
    """Small tiles cut most runs into parts, which are stitched again."""
    chance = random.Random(tile)
    texts = [None, "", " ", "a", "a " * 5, "a " * 6, "a b " * 3 + "a b", " ".join(["no", "run"] + [f"w{k}" for k in range(50)]), "y z " * 700, *(made_up(chance) for _ in range(250))]
    texts += texts[-3:]
    rows = [(k // 2, t, 7) for k, t in enumerate(texts)]
    found = find_runs(spark.createDataFrame(rows, "row int, text string, periodic int").repartition(3), tile=tile)
    found = [(r["row"], r["text"] or "", sorted(map(tuple, r["periodic"]["runs"])), r["periodic"]["collapsed"]) for r in found.collect()]
    assert sorted(found) == sorted((k, t or "", *expected(t)) for k, t, _ in rows)


def test_a_long_loop(spark):
    loop = " ".join(f"w{k}" for k in range(3000))
    text = F.concat(F.lit("start "), F.repeat(F.lit(loop + " "), 40), F.lit("end"))
    row = find_runs(spark.range(1).select(text.alias("text"))).first()["periodic"]
    assert [tuple(r) for r in row["runs"]] == [(1, 120_000, 3000)]
    assert row["collapsed"] == f"start {loop} end"


def test_no_rows(spark):
    assert find_runs(spark.createDataFrame([], "text string")).collect() == []
