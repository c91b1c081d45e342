"""Groups of similar documents against a comparison of all pairs, on made-up texts."""
import random
import re

from clickweave.llm import jaccard_join
from clickweave.llm.components import components
from clickweave.llm.jaccard_join import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, n, percent):
    sets = []
    for d, text in rows:
        found = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        sets.append((d, {tuple(found[k : k + n]) for k in range(max(1, len(found) - n + 1))} if found else set()))
    group = {d: d for d, _ in rows}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, (a, one) in enumerate(sets):
        for b, two in sets[:i]:
            if one and 100 * len(one & two) >= percent * len(one | two):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return sorted((d, len(s), root(d)) for d, s in sets)


def made_up(chance, size):
    word = lambda: chance.choice("abcdefghijklmnopqrstuvwxyz") + chance.choice("aeiou")
    base = [[word() for _ in range(chance.randrange(20, 120))] for _ in range(8)]
    footer = [word() for _ in range(15)]
    rows = [(100, None), (101, ""), (102, " \n"), (103, "a B"), (104, "A b"), (105, "a b c"), (106, "a b c d"), (107, "a b a b a b a b"), (108, "a b a b a b")]
    for k in range(size):
        text = list(chance.choice(base))
        for _ in range(chance.choice([0, 0, 1, 1, 2, 3, 6])):
            text[chance.randrange(len(text))] = word()
        rows.append((200 + (k * 7919) % 1009, " ".join(text + footer * (chance.random() < 0.3))))
    return rows


def test_same_as_all_pairs(spark):
    for seed, n, percent in ((1, 4, 85), (2, 5, 80)):
        rows = made_up(random.Random(seed), 250)
        documents = spark.createDataFrame([(t, d, 1) for d, t in rows], "text string, doc_id bigint, size int")
        found = sorted(map(tuple, near_duplicates(documents, shingle=n, percent=percent).collect()))
        want = expected(rows, n, percent)
        assert found == want
        assert 10 < len({c for _, _, c in want}) < len(rows) - 50


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_long_chains_are_one_component(spark):
    chain = [(k * 37 % 101, (k + 1) * 37 % 101) for k in range(99)] + [(500, 501), (7, 7), (501, 500)]
    found = dict(map(tuple, components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()))
    least = min(x for pair in chain[:99] for x in pair)
    assert found == {x: least for pair in chain[:99] for x in pair} | {500: 500, 501: 500}


def test_shingles_of_all_documents_are_counted(spark):
    texts = spark.range(90_000).selectExpr("if(id % 3 = 0, 'same text', concat('text ', id)) text").repartition(3)
    counts = jaccard_join._shingle_counts(texts, 4)
    assert counts.sum() == 90_000
    assert 30_000 <= counts.max() < 30_010
