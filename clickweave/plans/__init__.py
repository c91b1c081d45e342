"""End-to-end jobs over a folder of input tables.

Each job takes ``(spark, folder)`` -- the folder holding ``click_events``,
``click_log_lines``, ``topic_records``, ``offset_commits``,
``last_url_hash`` and ``text_lines`` as ``<name>.parquet`` -- and returns
its result as a DataFrame.  Jobs that write (files, tables, streams) write
under the session's checkpoint folder and return what they wrote, read back.
"""
