"""Readers: click tables, click log lines, topic records, text files, generated clicks."""
