"""Sink round trips without a server: files read back, file-backed hash and index."""

import json
import os
import uuid
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from clickweave.operators import layout
from clickweave.plans.streams import clicks_to_rolling_files, ingest_log_folder
from clickweave.sinks import jdbc, kv, search
from clickweave.sources import logs
from tests.helpers import bag, rows_of, seq_clicks


def test_hash_merge(spark):
    # Made-up users: 'Name ' and 'Name' are two fields.
    old = spark.createDataFrame([("Name ", "./old"), ("Keep", "./k"), ("Name", "./n0")], "field string, value string")
    batch = seq_clicks(spark, [("Name", "./a", 1), ("New", "./b", 2), ("Name", "./c", 3), (None, "./x", 4), ("New", None, 5)])
    merged = kv.merge_hash(old, kv.last_url_per_user(batch))
    assert rows_of(merged) == bag([("Name ", "./old"), ("Keep", "./k"), ("Name", "./c"), ("New", "./b")])


class NotedStore:
    """A store that notes in a folder when it is opened and closed."""

    def __init__(self, folder):
        self.folder = folder
        self.note("open")

    def note(self, what):
        open(os.path.join(self.folder, f"{what}-{TaskContext.get().partitionId()}-{uuid.uuid4().hex}"), "w").close()

    def get(self, fields):
        if "bad" in fields:
            raise OSError("store is gone")
        return {x: f"./{x}" for x in fields if x in ("ann", "")}

    def close(self):
        self.note("close")


def notes(folder, what):
    return sorted(f.split("-")[1] for f in os.listdir(folder) if f.startswith(what))


def test_store_is_opened_once_for_each_task(spark, scratch):
    rows = [(k, x, None) for k, x in enumerate(["ann", "Ann", "ann ", "", None, "ann"] * 20)]
    clicks = spark.createDataFrame(rows, "seq int, user_name string, url string").repartition(3)
    found = kv.with_last_url(clicks, lambda: NotedStore(scratch)).collect()
    known = {"ann": "./ann", "": "./"}
    assert {r["seq"]: (r["known"], r["last_url"]) for r in found} == {k: (x in known, known.get(x)) for k, x, _ in rows}
    assert notes(scratch, "open") == notes(scratch, "close") == ["0", "1", "2"]


def test_store_is_closed_after_an_error(spark, scratch):
    clicks = spark.createDataFrame([(1, "bad", None)], "seq int, user_name string, url string")
    with pytest.raises(PythonException, match="store is gone"):
        kv.with_last_url(clicks, lambda: NotedStore(scratch)).collect()
    assert notes(scratch, "open") == notes(scratch, "close") != []


def test_hash_files(spark, scratch):
    hash = spark.range(3000).selectExpr("concat('u', id) as field", "if(id = 7, '', concat('./', id)) as value")
    kv.write_hash_files(hash, f"file:{scratch}/hash")
    store = kv.HashFiles(f"file:{scratch}/hash")
    assert store.get(["u7", "u2999", "U7", "u7 ", ""]) == {"u7": "", "u2999": "./2999"}
    assert store.get([]) == {}


def test_log_folder_is_taken_in_over_restarts(spark, scratch):
    """Lines end at LF only, and names may hold any character."""
    # Made-up log files.
    first = {"edge 1/a+b%20.log": "ann, ./home, 5\nbad\rann,b,1\n\nann,./a,7\r\n", "b.log": "x,y,1"}
    second = {"edge 1/c.log": "\n" * 3 + "é,y,-1,z\n", "empty.log": ""}
    for files_ in (first, second):
        for name, text in files_.items():
            path = os.path.join(scratch, "logs", name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", encoding="utf-8", newline="") as file:
                file.write(text)
        table = ingest_log_folder(spark, f"{scratch}/logs", f"{scratch}/job", files_per_batch=1)
    assert rows_of(table) == bag([
        ("edge 1/a+b%20.log", 1, "ann", "./home", 5), ("edge 1/a+b%20.log", 2, "bad\rann", "b", 1), ("edge 1/a+b%20.log", 4, "ann", "./a", 7), ("b.log", 1, "x", "y", 1), ("edge 1/c.log", 4, "é", "y", -1)])
    assert rows_of(spark.read.parquet(f"{scratch}/job/quarantine"), "file_name", "line_no", "value") == bag(
        [("edge 1/a+b%20.log", 3, ""), *(("edge 1/c.log", k, "") for k in (1, 2, 3))])


def test_search_documents_replace_by_id(spark, scratch):
    c = seq_clicks(spark, [("Vera", "./home", 1), ("Otto", None, 2), (None, "./x", 3)])
    docs = search.click_documents(c)
    assert [json.loads(r["doc"]) for r in docs.orderBy("doc_id").collect()] == [{"Vera": "./home"}, {"Otto": None}]
    index = search.ParquetIndex(f"{scratch}/index")
    index.write(docs, 0)
    index.write(docs, 1)
    assert index.read(spark).count() == 2


def test_jdbc_rows_keep_nulls(spark):
    c = seq_clicks(spark, [("a", None, 1), (None, "./x", 2), ("a", None, 3)])
    assert rows_of(jdbc.jdbc_rows(c)) == bag([("a", None), (None, "./x"), ("a", None)])


def test_strict_ingest_fails_on_bad_line(spark, scratch):
    lines = spark.createDataFrame([(1, "f", 1, "bad")], "line_id bigint, file_name string, line_no bigint, value string")
    with pytest.raises(Exception):
        logs.ingest_click_files(lines, f"{scratch}/c", f"{scratch}/q", strict=True)


def test_shards_are_folders_and_large_ones_have_several_files(spark, scratch):
    clicks = spark.range(100).select(F.col("id").alias("seq"), F.when(F.col("id") > 10, "hot").alias("user_name")).repartition(4)
    back = layout.write_shards(layout.shard_by_key(clicks, n=4), f"{scratch}/users", 4)
    assert rows_of(back.select("seq", "user_name")) == rows_of(clicks)
    hot = back.where("user_name = 'hot'").select("shard").distinct().collect()
    assert len(hot) == 1
    assert len([x for x in os.listdir(f"{scratch}/users/shard={hot[0][0]}") if x.endswith(".parquet")]) > 2

    back = layout.write_shards(layout.shard_by_rule(clicks.select("seq"), n=4), f"{scratch}/rule", 4)
    assert rows_of(back) == bag([(x, x % 2) for x in range(100)])
    assert sorted(x for x in os.listdir(f"{scratch}/rule") if x.startswith("shard")) == [f"shard={x}" for x in range(4)]
    assert spark.read.parquet(f"{scratch}/rule/shard=3").count() == 0


def test_text_files_are_numbered_across_blocks(spark, scratch):
    texts = {"a.log": [f"user{x}, ./home, {x}" for x in range(50)], "b.log": ["bad", "Vera, ./cart, 7"]}
    for name, lines in texts.items():
        with open(f"{scratch}/{name}", "w") as f:
            f.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        found = logs.read_text_lines(spark, scratch)
        rows = found.orderBy("line_id").collect()
        clicks = logs.accepted_clicks(found).count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(x["line_id"], x["line_no"], x["value"]) for x in rows] == [
        (n, no, line) for n, (no, line) in enumerate([x for lines in texts.values() for x in enumerate(lines, 1)], 1)]
    assert clicks == 51


def test_rows_are_not_sorted_to_write_shards(spark, scratch):
    """Sorted runs of rows would hold a task's copies for all shards in memory."""
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    rows = layout.replicate_to_shards(spark.range(100).withColumnRenamed("id", "seq").repartition(1).orderBy(F.desc("seq")), 4)
    back = layout.write_shards(rows, f"{scratch}/copies", 4)
    assert rows_of(back) == bag([(x, k) for x in range(100) for k in range(4)])
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    with layout._open_together(spark, 4):
        assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 4
