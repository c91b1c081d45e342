"""Batch jobs over a folder of input tables, with their default parameters.

Durations are in milliseconds: 10 s windows, 5 s or 2 s slides, 2 s session
gap and watermark delay, 1 min allowed lateness, N = 2 for top URLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import arrival, lateness, layout, paths, projections, ranking, sessions, timers, visitors, windows, words
from clickweave.session import scratch_path
from clickweave.sinks import traffic
from clickweave.sources import history, logs, topics
from clickweave.sources.tables import read_clicks, read_table

ALL_CLICK_COLUMNS = ("seq", "user_name", "url", "ts_ms", "ingest_ts")


def _clicks(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return read_clicks(spark, folder, cols or ("seq", "user_name", "url", "ts_ms"))


# Windows and rankings -------------------------------------------------------


def url_views_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Views per URL in 10 s windows sliding by 5 s."""
    return windows.url_views(_clicks(spark, folder, "user_name", "url", "ts_ms"), 10_000, 5_000)


def url_views_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Views per URL in 10 s tumbling windows."""
    return windows.url_views(_clicks(spark, folder, "user_name", "url", "ts_ms"), 10_000)


def user_clicks_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user in 10 s tumbling windows."""
    return windows.user_clicks(_clicks(spark, folder, "user_name", "url", "ts_ms"), 10_000)


def user_clicks_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user in 1 h tumbling windows."""
    return windows.user_clicks(_clicks(spark, folder, "user_name", "url", "ts_ms"), 3_600_000)


def user_clicks_sliding_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user in 1 h windows sliding by 5 min."""
    return windows.user_clicks(_clicks(spark, folder, "user_name", "url", "ts_ms"), 3_600_000, 300_000)


def user_mean_time(spark: SparkSession, folder: str) -> DataFrame:
    """Mean event time per user and 10 s window, by integer division, with its text."""
    return windows.user_mean_time(_clicks(spark, folder, "user_name", "url", "ts_ms"), 10_000)


def pv_per_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Site-wide page views per unique visitor, 10 s windows sliding by 2 s."""
    return windows.pv_per_uv(_clicks(spark, folder, "user_name", "url", "ts_ms"), 10_000, 2_000)


def unique_visitors_full_window(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users per 10 s window."""
    return windows.unique_visitors(_clicks(spark, folder, "user_name", "url", "ts_ms"), 10_000)


def unique_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog distinct users per 10 s window."""
    return windows.unique_visitors_approx(_clicks(spark, folder, "user_name", "url", "ts_ms"), 10_000)


def window_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard row per 10 s window: pv, uv, distinct URLs, top URL."""
    return windows.traffic_summary(_clicks(spark, folder, "user_name", "url", "ts_ms"), 10_000)


def top_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Top 2 URLs per 10 s window sliding by 5 s."""
    return ranking.top_urls(_clicks(spark, folder, "user_name", "url", "ts_ms"), 2, 10_000, 5_000)


def top_urls_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Top 2 URLs per sliding window, as one list per window."""
    return ranking.top_urls_per_window(_clicks(spark, folder, "user_name", "url", "ts_ms"), 2, 10_000, 5_000)


def top_urls_report(spark: SparkSession, folder: str) -> DataFrame:
    """Top 2 URLs per sliding window, as printable text blocks."""
    return ranking.top_urls_report(_clicks(spark, folder, "user_name", "url", "ts_ms"), 2, 10_000, 5_000)


def top_users_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Top 2 users per 10 s window."""
    return ranking.top_users_per_window(_clicks(spark, folder, "user_name", "url", "ts_ms"), 2, 10_000)


# Sessions ------------------------------------------------------------------


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user sessions closing after 2 s without a click."""
    return sessions.user_sessions(_clicks(spark, folder), 2_000)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: bounds, clicks, entry and exit page, distinct pages."""
    return sessions.session_summary(_clicks(spark, folder), 2_000)


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: clicks, distinct URLs, first and last time, sessions, favourite URL."""
    return sessions.user_activity_profile(_clicks(spark, folder), 2_000)


# Arrival order -----------------------------------------------------------------


def running_max_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """After each click, the user's highest event time so far and first URL."""
    return arrival.running_max_timestamp(_clicks(spark, folder))


def running_max_by_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """After each click, the user's click with the highest event time so far."""
    return arrival.running_max_by_timestamp(_clicks(spark, folder))


def running_user_click_count(spark: SparkSession, folder: str) -> DataFrame:
    """After each click, its user's clicks so far."""
    return arrival.running_user_click_count(_clicks(spark, folder))


def most_active_user_running(spark: SparkSession, folder: str) -> DataFrame:
    """After each click, the user with the most clicks so far."""
    return arrival.most_active_user(_clicks(spark, folder))


def count_window_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """One row per complete group of 10 clicks of a user."""
    return arrival.count_window_tumbling(_clicks(spark, folder), 10)


def count_window_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """On every 2nd click of a user, a result over its last 10 clicks."""
    return arrival.count_window_sliding(_clicks(spark, folder), 10, 2)


# Watermarks, late data and timers ------------------------------------------------


def lateness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per click, the watermark in force on arrival (2 s delay) and whether it was behind."""
    return lateness.lateness_audit(_clicks(spark, folder), 2_000)


def late_url_views(spark: SparkSession, folder: str) -> DataFrame:
    """URL views per 10 s window with 2 s delay and 1 min allowed lateness."""
    return lateness.late_url_views(_clicks(spark, folder), 10_000, 2_000, 60_000)


def too_late_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks whose window had expired on arrival (the side output)."""
    return lateness.too_late_clicks(_clicks(spark, folder), 10_000, 2_000, 60_000)


def lateness_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per 10 s window, on-time, late-update and too-late click counts."""
    return lateness.lateness_summary(_clicks(spark, folder), 10_000, 2_000, 60_000)


def late_url_views_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """The late-data job from raw log lines: parse, then count with lateness."""
    lines = read_table(spark, folder, "click_log_lines", ["line_id", "value"])
    return lateness.late_url_views(logs.accepted_clicks(lines), 10_000, 2_000, 60_000)


def event_time_followups(spark: SparkSession, folder: str) -> DataFrame:
    """Per click an echo with the watermark, per (user, ts + 10 s) a follow-up timer."""
    return timers.event_time_followups(_clicks(spark, folder), 2_000, 10_000)


def processing_time_followups(spark: SparkSession, folder: str) -> DataFrame:
    """Per click an echo at its arrival time, per (user, arrival + 10 s) a follow-up."""
    return timers.processing_time_followups(_clicks(spark, folder, "seq", "user_name", "ingest_ts"), 10_000)


# Per-click transforms ----------------------------------------------------------


def project_click_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every click as (seq, user_name, url, 1)."""
    return projections.project_fields(_clicks(spark, folder, "seq", "user_name", "url"))


def filter_user_clicks(spark: SparkSession, folder: str, name: str = "Tom") -> DataFrame:
    """The clicks of one named user, all columns."""
    return projections.filter_user(_clicks(spark, folder, *ALL_CLICK_COLUMNS), name)


def unpivot_click_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Three text rows per click: user, URL, timestamp."""
    return projections.unpivot_fields(_clicks(spark, folder))


def conditional_expand_clicks(spark: SparkSession, folder: str, name_a: str = "Tom", name_b: str = "Rot") -> DataFrame:
    """The user for name_a's clicks, all three fields for name_b's."""
    return projections.conditional_expand(_clicks(spark, folder), name_a, name_b)


def click_messages(spark: SparkSession, folder: str, name: str = "Rot") -> DataFrame:
    """user + 'click' + url for one named user's clicks."""
    return projections.click_messages(_clicks(spark, folder, "seq", "user_name", "url"), name)


# Layout -------------------------------------------------------------------------


def shard_clicks_by_user(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Write one shard per group of users; returns what the shards hold: seq, user_name, shard."""
    sharded = layout.shard_by_key(_clicks(spark, folder, "seq", "user_name"), "user_name", n)
    return layout.write_shards(sharded, scratch_path(spark, "shards-by-user"), n)


def shard_clicks_evenly(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Write shards of equal size; returns what they hold: seq, shard."""
    return layout.write_shards(layout.shard_evenly(_clicks(spark, folder, "seq"), n), scratch_path(spark, "even-shards"), n)


def shard_clicks_by_rule(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Write each click to shard ``seq mod 2`` out of n; returns what the shards hold: seq, shard."""
    return layout.write_shards(layout.shard_by_rule(_clicks(spark, folder, "seq"), None, n), scratch_path(spark, "shards-by-rule"), n)


def replicate_clicks_to_shards(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Write every click to every shard; returns what the shards hold: seq, shard."""
    return layout.write_shards(layout.replicate_to_shards(_clicks(spark, folder, "seq"), n), scratch_path(spark, "replicated-shards"), n)


# Text ----------------------------------------------------------------------------


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count every word of the text lines."""
    return words.word_count(read_table(spark, folder, "text_lines", ["value"]))


def bounded_stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token with its word's running count."""
    return words.running_word_count(read_table(spark, folder, "text_lines", ["line_id", "value"]))


def top_words(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n most frequent words."""
    return words.top_words(read_table(spark, folder, "text_lines", ["value"]), n)


# Logs and topics -------------------------------------------------------------------


def click_file_ingest_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Good log lines as typed clicks (without writing)."""
    return logs.accepted_clicks(read_table(spark, folder, "click_log_lines", ["line_id", "value"]))


def normalized_click_log(spark: SparkSession, folder: str) -> DataFrame:
    """Good log lines as Event text (without writing)."""
    return logs.normalized_lines(read_table(spark, folder, "click_log_lines", ["line_id", "value"]))


def resume_from_committed_offsets(spark: SparkSession, folder: str, group: str = "consumer-group") -> DataFrame:
    """What a consumer group reads when it restarts from its committed offsets."""
    records = read_table(spark, folder, "topic_records", ["topic", "topic_partition", "record_offset", "record_value"])
    commits = read_table(spark, folder, "offset_commits")
    return topics.records_after_positions(records, commits, group, "clicks")


def consumer_lag_history(spark: SparkSession, folder: str) -> DataFrame:
    """How far each consumer group was behind the end of each partition at each of its commits."""
    records = read_table(spark, folder, "topic_records", ["topic", "topic_partition", "record_offset", "append_ts"])
    return topics.consumer_lag(records, read_table(spark, folder, "offset_commits"), "clicks")


def hourly_traffic_backfill(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Hourly clicks and users, brought up to date by one run for each hour in which clicks arrived.

    ``job_folder`` holds the table; hours of arrival that it has already can be run again.
    """
    clicks = _clicks(spark, folder, "user_name", "url", "ts_ms", "ingest_ts")
    root = job_folder or scratch_path(spark, "hourly_traffic_backfill")
    for hour in traffic.arrival_hours(clicks):
        traffic.add_arrivals(clicks, hour, root)
    return traffic.hourly_traffic(spark, root)


# Paths through the site ------------------------------------------------------------------


def unique_visitors_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users in 10 s windows sliding by 5 s."""
    return windows.unique_visitors(_clicks(spark, folder, "user_name", "url", "ts_ms"), 10_000, 5_000)


def purchase_funnel_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Users per hour who went from the home page to the cart and on to payment."""
    return paths.funnel(_clicks(spark, folder), ["./home", "./cart", "./pay"], 3_600_000)


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often each page was followed by each other page within a session (2 s gap)."""
    return paths.page_transitions(_clicks(spark, folder), 2_000)


def products_viewed_together(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products most often seen in the same sessions (2 s gap) as each product."""
    return paths.viewed_together(_clicks(spark, folder), 10, 2_000)


def visitor_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The visitor behind each spelling of a user name."""
    return visitors.visitor_directory(_clicks(spark, folder, "user_name"))


def click_history_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Write every different click of collector, log files and topic once, with its copies in each.

    Lines and records that do not parse go to a quarantine table beside the history.
    """
    root = scratch_path(spark, "click_history_all_sources")
    lines, records = read_table(spark, folder, "click_log_lines"), read_table(spark, folder, "topic_records")
    history.click_history(_clicks(spark, folder), lines, records).write.parquet(f"{root}/history")
    history.rejected_clicks(lines, records).write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/history")
