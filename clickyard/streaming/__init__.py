"""Structured Streaming pipelines over the message log and the increment feed.

Every pipeline takes a streaming DataFrame (the envelope columns for the log)
and a folder for its tables and checkpoint, and returns the started query with
the sink object that reads its results.
"""
