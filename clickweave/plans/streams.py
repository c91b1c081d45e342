"""Streaming and writing jobs over a folder of input tables, run to completion.

Each job reads its table as a stream (every file present, then stops),
keeps its checkpoint and state in a new folder under the session's
checkpoint folder, and returns what it emitted or wrote, read back.  On an
unbounded source the same handlers run with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.operators.ranking import top_n_per_group
from clickweave.session import scratch_path
from clickweave.sinks import files, jdbc, kv, search
from clickweave.sources import logs, topics
from clickweave.sources.tables import read_table, stream_table
from clickweave.streaming import aggregates, runner
from clickweave.streaming.count_windows import CountWindowJob
from clickweave.streaming.event_windows import ExactWindowJob
from clickweave.streaming.followups import EventTimeFollowups, await_followups, earliest_per_timer, handled_clicks, start_clock_followups
from clickweave.streaming.late_data import LateDataJob
from clickweave.streaming.reminders import CartReminders
from clickweave.streaming.runner import await_done, start_batches
from clickweave.streaming.sessions import SessionJob
from clickweave.streaming.timers import ProcessingTimeTimerJob


#: Size of rewritten log files.
LOG_FILE_BYTES = 64 << 20


def _clicks_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return stream_table(spark, folder, "click_events", files_per_batch)


def _run_windows(spark: SparkSession, folder: str, name: str, keys, size, slide, finish, schema) -> DataFrame:
    root = scratch_path(spark, name)
    job = ExactWindowJob(keys, size, slide, finish, schema, f"{root}/out", f"{root}/state")
    stream = _clicks_stream(spark, folder)
    await_done(start_batches(stream, job, f"{root}/checkpoint"))
    job.flush(spark, stream.schema)
    return job.result(spark)


def _bounds(df: DataFrame, size: int) -> DataFrame:
    return df.withColumn("window_end", F.col("window_start") + F.lit(size))


# Event-time windows with a per-click watermark ---------------------------------------


def user_clicks_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user per 10 s window; clicks for closed windows are dropped."""
    schema = T.StructType(
        [T.StructField(n, t) for n, t in [("user_name", T.StringType()), ("window_start", T.LongType()), ("window_end", T.LongType()), ("cnt", T.LongType())]]
    )

    def finish(w: DataFrame) -> DataFrame:
        return _bounds(w, 10_000).select("user_name", "window_start", "window_end", F.col("n").alias("cnt"))

    return _run_windows(spark, folder, "user_clicks_stream", ["user_name"], 10_000, None, finish, schema)


def url_views_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Views per URL per 10 s window; clicks for closed windows are dropped."""
    schema = T.StructType(
        [T.StructField(n, t) for n, t in [("url", T.StringType()), ("cnt", T.LongType()), ("window_start", T.LongType()), ("window_end", T.LongType())]]
    )

    def finish(w: DataFrame) -> DataFrame:
        return _bounds(w, 10_000).select("url", F.col("n").alias("cnt"), "window_start", "window_end")

    return _run_windows(spark, folder, "url_views_stream", ["url"], 10_000, None, finish, schema)


def unique_visitors_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per 10 s window, kept as (window, user) rows in state."""
    schema = T.StructType(
        [T.StructField(n, T.LongType()) for n in ("window_start", "window_end", "uv")]
    )

    def finish(w: DataFrame) -> DataFrame:
        return _bounds(w.groupBy("window_start").agg(F.count(F.lit(1)).alias("uv")), 10_000).select(
            "window_start", "window_end", "uv"
        )

    return _run_windows(spark, folder, "unique_visitors_stream", ["user_name"], 10_000, None, finish, schema)


def pv_per_uv_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Site-wide PV per UV in 10 s windows sliding by 2 s."""
    schema = T.StructType(
        [T.StructField(n, T.LongType()) for n in ("window_start", "window_end", "pv", "uv")]
        + [T.StructField("pv_per_uv", T.DoubleType()), T.StructField("pv_per_uv_exact", T.DoubleType())]
    )

    def finish(w: DataFrame) -> DataFrame:
        a = w.groupBy("window_start").agg(F.sum("n").cast("bigint").alias("pv"), F.count(F.lit(1)).alias("uv"))
        return _bounds(a, 10_000).select(
            "window_start",
            "window_end",
            "pv",
            "uv",
            F.expr("pv div uv").cast("double").alias("pv_per_uv"),
            (F.col("pv") / F.col("uv")).alias("pv_per_uv_exact"),
        )

    return _run_windows(spark, folder, "pv_per_uv_stream", ["user_name"], 10_000, 2_000, finish, schema)


def top_urls_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Top 2 URLs per 10 s window sliding by 5 s, ranked once when the window closes."""
    schema = T.StructType(
        [
            T.StructField("window_start", T.LongType()),
            T.StructField("window_end", T.LongType()),
            T.StructField("rnk", T.IntegerType()),
            T.StructField("url", T.StringType()),
            T.StructField("cnt", T.LongType()),
        ]
    )

    def finish(w: DataFrame) -> DataFrame:
        ranked = top_n_per_group(_bounds(w.withColumnRenamed("n", "cnt"), 10_000), "window_start", "url", 2)
        return ranked.select("window_start", "window_end", F.col("rnk").cast("int"), "url", "cnt")

    return _run_windows(spark, folder, "top_urls_stream", ["url"], 10_000, 5_000, finish, schema)


# Late data ---------------------------------------------------------------------------


def _run_late(spark: SparkSession, stream: DataFrame, name: str) -> LateDataJob:
    root = scratch_path(spark, name)
    job = LateDataJob(f"{root}/out", f"{root}/too_late", f"{root}/state")
    await_done(start_batches(stream, job, f"{root}/checkpoint"))
    job.flush(spark)
    return job


def late_url_views(spark: SparkSession, folder: str) -> DataFrame:
    """URL views per 10 s window, 2 s delay, 1 min lateness: first counts and corrections."""
    return _run_late(spark, _clicks_stream(spark, folder), "late_url_views").result(spark)


def too_late_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """The side output of the late-data job: clicks past the allowed lateness."""
    return _run_late(spark, _clicks_stream(spark, folder), "too_late_clicks").side_output(spark)


def late_url_views_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """The late-data job from raw log lines: parse (bad lines quarantined), then count."""
    root = scratch_path(spark, "late_url_views_from_log")
    lines = stream_table(spark, folder, "click_log_lines")
    parsed = logs.parse_lines(lines)
    job = LateDataJob(f"{root}/out", f"{root}/too_late", f"{root}/state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        runner.write_batch(batch.filter(F.col("_click").isNull()).drop("_click"), f"{root}/quarantine", batch_id)
        good = batch.filter(F.col("_click").isNotNull()).select(
            F.col("line_id").alias("seq"), "_click.user_name", "_click.url", "_click.ts_ms"
        )
        job(good, batch_id)

    await_done(start_batches(parsed, handle, f"{root}/checkpoint"))
    job.flush(spark)
    return job.result(spark)


# Timers ------------------------------------------------------------------------------


def event_time_followups(spark: SparkSession, folder: str) -> DataFrame:
    """Per click an echo with the watermark; per (user, ts + 10 s) a timer kept in per-user state."""
    return earliest_per_timer(event_time_followups_stream(spark, folder))


def event_time_followups_stream(spark: SparkSession, folder: str, job_folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per click an echo, and per user a timer 10 s later that can be set again after it has fired.

    With the same ``job_folder`` a later run goes on where this one stopped.
    """
    job = EventTimeFollowups(job_folder or scratch_path(spark, "event_time_followups_stream"))
    await_done(start_batches(_clicks_stream(spark, folder, files_per_batch), job, f"{job.folder}/checkpoint"))
    return job.result(spark)


def cart_reminders_stream(spark: SparkSession, folder: str, job_folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A reminder for each cart that was not paid for half an hour later.

    With the same ``job_folder`` a later run goes on where this one stopped.
    """
    job = CartReminders(job_folder or scratch_path(spark, "cart_reminders_stream"))
    await_done(start_batches(_clicks_stream(spark, folder, files_per_batch), job, f"{job.folder}/checkpoint"))
    return job.result(spark)


def processing_time_followups_stream(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """When each click was handled by the running job, and when it was followed up 10 s later by the clock.

    With the same ``job_folder`` a later run goes on where this one stopped.
    """
    root = job_folder or scratch_path(spark, "processing_time_followups_stream")
    await_followups(spark, start_clock_followups(_clicks_stream(spark, folder), root), root)
    return handled_clicks(spark, root)


def processing_time_followups(spark: SparkSession, folder: str) -> DataFrame:
    """Per click an echo at its arrival time; per (user, arrival + 10 s) a timer fired by the clock."""
    root = scratch_path(spark, "processing_time_followups")
    job = ProcessingTimeTimerJob(f"{root}/out", f"{root}/state", 10_000)
    await_done(start_batches(_clicks_stream(spark, folder), job, f"{root}/checkpoint"))
    job.flush(spark)
    return job.result(spark)


# Count windows, totals, words, sessions ----------------------------------------------


def count_windows_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One row per complete group of 10 clicks of a user, open groups held in state."""
    root = scratch_path(spark, "count_windows_stream")
    job = CountWindowJob(f"{root}/out", f"{root}/state", 10)
    await_done(start_batches(_clicks_stream(spark, folder), job, f"{root}/checkpoint"))
    return job.result(spark)


def user_click_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks per user, emitted as updates by a checkpointed aggregation."""
    root = scratch_path(spark, "user_click_totals_stream")
    agg = aggregates.user_click_totals(_clicks_stream(spark, folder))
    await_done(aggregates.write_updates(agg, f"{root}/out", f"{root}/checkpoint"))
    return aggregates.current_values(spark, f"{root}/out", aggregates.USER_COUNTS, ["user_name"])


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over a stream of text lines, emitted as updates."""
    root = scratch_path(spark, "stream_word_count")
    agg = aggregates.word_totals(stream_table(spark, folder, "text_lines"))
    await_done(aggregates.write_updates(agg, f"{root}/out", f"{root}/checkpoint"))
    return aggregates.current_values(spark, f"{root}/out", aggregates.WORD_COUNTS, ["word"])


def user_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user session windows (2 s gap) under a 2 s watermark, appended when closed."""
    root = scratch_path(spark, "user_sessions_stream")
    sessions = aggregates.user_sessions(_clicks_stream(spark, folder))
    await_done(aggregates.write_sessions(sessions, f"{root}/out", f"{root}/checkpoint"))
    return spark.read.schema(aggregates.SESSIONS).parquet(f"{root}/out")


def user_sessions_exact_stream(spark: SparkSession, folder: str, job_folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per-user sessions (2 s gap), each final when the per-click watermark (2 s delay) passes its end.

    With the same ``job_folder`` a later run goes on where this one stopped.
    """
    job = SessionJob(job_folder or scratch_path(spark, "user_sessions_exact_stream"))
    await_done(start_batches(_clicks_stream(spark, folder, files_per_batch), job, f"{job.folder}/checkpoint"))
    return job.result(spark)


def ingest_log_folder(spark: SparkSession, logs_folder: str, job_folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Take the click log files that are new in a folder into a click table, and return the whole table.

    ``job_folder`` keeps the tables and which files have been taken; run the job again with it when
    files have arrived.  The table has ``file_name`` (in the folder), ``line_no``, ``user_name``, ``url``
    and ``ts_ms``; lines that do not parse go to the table ``quarantine`` unchanged.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = logs.parse_lines(logs.number_lines(batch)).withColumn("file_name", logs.name_in(logs_folder))
        good = lines.where("_click is not null").select("file_name", "line_no", "_click.*")
        runner.write_batch(good, f"{job_folder}/clicks", batch_id)
        runner.write_batch(lines.where("_click is null").select("file_name", "line_no", "value"), f"{job_folder}/quarantine", batch_id)

    await_done(start_batches(logs.stream_log_files(spark, logs_folder, files_per_batch), handle, f"{job_folder}/checkpoint"))
    schema = T.StructType([T.StructField(n, T.LongType() if n in ("line_no", "ts_ms") else T.StringType()) for n in ("file_name", "line_no", "user_name", "url", "ts_ms")])
    return runner.read_batches(spark, f"{job_folder}/clicks", schema).drop(runner.BATCH)


# Topics ----------------------------------------------------------------------------------


def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    return topics.topic_records(stream_table(spark, folder, "topic_records"), "clicks")


def click_topic_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records parsed into a click table (exactly once), bad records quarantined."""
    root = scratch_path(spark, "click_topic_ingest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        runner.write_batch(topics.clicks_from_records(batch), f"{root}/clicks", batch_id)
        runner.write_batch(topics.rejected_records(batch), f"{root}/quarantine", batch_id)

    await_done(start_batches(_topic_stream(spark, folder), handle, f"{root}/checkpoint"))
    schema = T.StructType(
        [
            T.StructField("topic_partition", T.IntegerType()),
            T.StructField("record_offset", T.LongType()),
            T.StructField("user_name", T.StringType()),
            T.StructField("url", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
        ]
    )
    return runner.read_batches(spark, f"{root}/clicks", schema).drop(runner.BATCH)


def click_log_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records rendered as Event text, written unkeyed to the events topic.

    Without a broker here, the events topic is a folder of per-batch files
    (``clickweave.sinks.kafka.write_topic`` is the broker form).
    """
    root = scratch_path(spark, "click_log_to_topic")

    def handle(batch: DataFrame, batch_id: int) -> None:
        runner.write_batch(topics.event_records(batch), f"{root}/events", batch_id)
        runner.write_batch(topics.rejected_records(batch), f"{root}/quarantine", batch_id)

    await_done(start_batches(_topic_stream(spark, folder), handle, f"{root}/checkpoint"))
    schema = T.StructType(
        [
            T.StructField("topic_partition", T.IntegerType()),
            T.StructField("record_offset", T.LongType()),
            T.StructField("value", T.StringType()),
        ]
    )
    return runner.read_batches(spark, f"{root}/events", schema).drop(runner.BATCH)


def top_urls_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Top 2 URLs per 10 s window sliding by 5 s, from the topic, ranked once per window.

    Records are taken in arrival order (append time, then partition and
    offset), the watermark advances after every record, and the windows are
    counted and ranked as in ``top_urls_stream``: state is one row per
    window and URL, never a list per window.
    """
    schema = T.StructType(
        [
            T.StructField("window_start", T.LongType()),
            T.StructField("window_end", T.LongType()),
            T.StructField("rnk", T.IntegerType()),
            T.StructField("url", T.StringType()),
            T.StructField("cnt", T.LongType()),
        ]
    )

    def finish(w: DataFrame) -> DataFrame:
        ranked = top_n_per_group(_bounds(w.withColumnRenamed("n", "cnt"), 10_000), "window_start", "url", 2)
        return ranked.select("window_start", "window_end", F.col("rnk").cast("int"), "url", "cnt")

    root = scratch_path(spark, "top_urls_from_topic")
    order = ["arrival_us", "topic_partition", "record_offset"]
    job = ExactWindowJob(["url"], 10_000, 5_000, finish, schema, f"{root}/out", f"{root}/state", order=order)
    records = _topic_stream(spark, folder).withColumn("arrival_us", F.unix_micros("append_ts"))
    parsed = topics.parsed_records(records).filter(F.col("_click").isNotNull()).select(
        *order, "_click.user_name", "_click.url", "_click.ts_ms"
    )
    await_done(start_batches(parsed, job, f"{root}/checkpoint"))
    job.flush(spark, parsed.schema)
    return job.result(spark)


# Sinks -------------------------------------------------------------------------------------


def latest_url_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """The user-to-last-URL hash after the click stream, kept current by a checkpointed aggregation."""
    root = scratch_path(spark, "latest_url_per_user")
    last = kv.last_url_per_user(_clicks_stream(spark, folder))
    await_done(aggregates.write_updates(last, f"{root}/out", f"{root}/checkpoint"))
    return aggregates.current_values(spark, f"{root}/out", kv.HASH, ["field"])


def upsert_latest_url_store(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the click batch into the existing hash and write it back."""
    path = scratch_path(spark, "upsert_latest_url_store")
    updates = kv.last_url_per_user(read_table(spark, folder, "click_events", ["seq", "user_name", "url"]))
    kv.merge_hash(read_table(spark, folder, "last_url_hash", ["field", "value"]), updates).write.parquet(path)
    return spark.read.schema(kv.HASH).parquet(path)


def enrich_clicks_from_store(spark: SparkSession, folder: str) -> DataFrame:
    """Each click with the page its user last saw before this batch, looked up in the key-value store."""
    path = scratch_path(spark, "enrich_clicks_from_store")
    kv.write_hash_files(read_table(spark, folder, "last_url_hash", ["field", "value"]), path)
    return kv.with_last_url(read_table(spark, folder, "click_events", ["seq", "user_name", "url"]), lambda: kv.HashFiles(path))


def click_search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One search document per click (user as field name), indexed by seq."""
    root = scratch_path(spark, "click_search_documents")
    index = search.ParquetIndex(f"{root}/index")

    def handle(batch: DataFrame, batch_id: int) -> None:
        index.write(search.click_documents(batch), batch_id)

    await_done(start_batches(_clicks_stream(spark, folder), handle, f"{root}/checkpoint"))
    return index.read(spark)


def clicks_to_rolling_files(spark: SparkSession, folder: str, job_folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Every click as an Event text line in UTF-8 files that roll at 1,024 bytes; returns what they hold.

    With the same ``job_folder`` a later run goes on where this one stopped.
    """
    root = job_folder or scratch_path(spark, "clicks_to_rolling_files")

    def handle(batch: DataFrame, batch_id: int) -> None:
        files.write_lines(files.rendered_lines(batch), root, 1024, batch_id=batch_id)

    await_done(start_batches(_clicks_stream(spark, folder, files_per_batch), handle, f"{root}/checkpoint"))
    return files.read_lines(spark, root)


def clicks_to_jdbc_table(spark: SparkSession, folder: str) -> DataFrame:
    """The (user, url) rows the JDBC sink appends for every click."""
    rows = jdbc.jdbc_rows(read_table(spark, folder, "click_events", ["user_name", "url"]))
    return rows.select(F.col("user").alias("user_name"), "url")


# Batch file jobs -----------------------------------------------------------------------------


def click_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse click log lines, write the click table and the quarantine; return the clicks."""
    root = scratch_path(spark, "click_file_ingest")
    lines = read_table(spark, folder, "click_log_lines")
    logs.ingest_click_files(lines, f"{root}/clicks", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/clicks")


def normalize_click_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite good log lines as Event text files, quarantine bad ones; return line_id and line."""
    root = scratch_path(spark, "normalize_click_log_files")
    lines = read_table(spark, folder, "click_log_lines")
    files.write_lines(logs.normalized_lines(lines), root, LOG_FILE_BYTES, "line_id")
    logs.rejected_lines(lines).write.parquet(f"{root}/quarantine")
    return files.read_lines(spark, root, "line_id")

