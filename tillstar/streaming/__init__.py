"""Structured Streaming jobs: ingest, enrich, load, retry and live aggregates.

The feed arrives as files in a landing folder. Each trigger reads a bounded
number of files, and every job keeps its progress in a checkpoint folder, so
a stopped job resumes where it stopped.
"""
