"""Structured Streaming jobs that incrementally update stored tables.

Each call processes the input that arrived since the last call with the same `output_dir`, then
returns. Late data is never dropped, so results do not depend on input order or batching.
"""
