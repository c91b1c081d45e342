"""Batch operators over click, line and token frames."""
