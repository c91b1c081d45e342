"""Repeated passages against a plain comparison of all windows, on made-up texts."""
import random
import re

from clickweave.llm.substring_dedup import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    texts = [(d, WORD.findall(t or "")) for d, t in rows]
    first = {}
    for d, found in texts:
        for k in range(len(found) - window + 1):
            if d is not None:
                name = tuple(found[k : k + window])
                first[name] = min(d, first.get(name, d))
    result = []
    for d, found in texts:
        gone = set()
        for k in range(len(found) - window + 1):
            if d is not None and first[tuple(found[k : k + window])] < d:
                gone |= set(range(k, k + window))
        result.append((d, len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone)))
    return result


def made_up(chance):
    passage = [" ".join(chance.choice("abcdefgh") for _ in range(chance.randrange(5, 40))) for _ in range(12)]
    passage += ["spam " * 30, "spam " * 17, "x y " * 12]
    rows = [(k, "\n".join(chance.choice(passage) if chance.random() < 0.5 else " ".join(chance.choice("abcdefghijklmnopqrstuvwxyzé") for _ in range(20))
                          for _ in range(chance.randrange(5)))) for k in range(150)]
    rows += [(200 + k, rows[k % 7][1]) for k in range(30)]
    return rows + [(5, rows[9][1]), (5, rows[9][1]), (None, rows[3][1]), (300, None), (301, ""), (302, " \n"), (303, "a b c"), (-4, rows[8][1])]


def test_same_as_plain_comparison(spark):
    rows = made_up(random.Random(2))
    documents = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id bigint, text string, id string, deduplicated int")
    found = remove_repeats(documents)
    assert found.columns == ["doc_id", "text", "id", "deduplicated"]
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    result = sorted(((r["doc_id"], *r["deduplicated"]) for r in found.collect()), key=key)
    assert result == sorted(expected(rows, 13), key=key)
    for row in remove_repeats(documents, in_place=True).collect():
        kept = row["deduplicated"]["kept"]
        assert row["deduplicated"]["n_removed"] or kept == (row["text"] or "")
        assert (row["doc_id"], *row["deduplicated"][:2], " ".join(WORD.findall(kept))) in result


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_no_task_needs_two_python_workers(spark):
    """Python functions of one stage would each hold a worker with its memory."""
    plan = remove_repeats(spark.createDataFrame([(1, "a"), (2, "b")], "doc_id bigint, text string"))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.find("Union") < plan.find("MapInArrow")
