"""Damage that the test does to copies of made-up archive records."""
from clickweave.llm.fixity import audit

SCHEMA = "copy string, archive string, offset bigint, record_id bigint, content string, hash int"


def test_finds_the_damage_and_nothing_else(spark):
    copies = {c: {(f"file{k % 3}", k * 700_000): [k, f"page {k}"] for k in range(300)} for c in "xyz"}
    copies["x"]["file0", 3 * 700_000][1] = "changed"
    del copies["y"]["file1", 4 * 700_000]
    copies["z"]["file2", 10**15] = [900, None]
    copies["x"]["file2", 5 * 700_000][1], copies["y"]["file2", 5 * 700_000][1] = None, ""
    rows = [(c, a, o, r, t, 1) for c, records in copies.items() for (a, o), (r, t) in records.items()]
    rows += [(c, "file9", 0, 1, "twice", 1) for c in "xxyyzz"] + [(None, "file0", 0, 5, "a", 1), ("x", None, 0, 5, "a", 1)]
    found = sorted(map(tuple, audit(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert found == [
        ("file0", 3 * 700_000, [3], ["x"], []), ("file1", 4 * 700_000, [4], [], ["y"]),
        ("file2", 5 * 700_000, [5], ["x", "y", "z"], []), ("file2", 10**15, [900], ["z"], ["x", "y"])]


def test_one_copy_or_none(spark):
    one = spark.createDataFrame([("x", "a", 1, 1, "t", 1)], SCHEMA)
    assert audit(one).collect() == [] and audit(one.limit(0)).collect() == []
