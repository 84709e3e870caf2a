"""Structured Streaming jobs: landing, scoring, event-time buckets, online learning.

Each job reads a streaming DataFrame (broker topics or a landing folder),
keeps its progress in a checkpoint folder, and writes results keyed by
micro-batch id so that a replayed batch rewrites, never duplicates.
"""
