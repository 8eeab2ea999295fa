"""Readers for the project tables, delimited files, databases and landed API payloads, plus sinks."""
