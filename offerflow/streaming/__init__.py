"""Structured Streaming versions of ingest, reward labelling, arm statistics, drift and serving.

Streams chain through exactly-once file sinks: raw impressions -> ingested impressions ->
reward events -> arm and ridge statistics. Each stage keeps its state in a checkpoint in
the shared folder, so a stopped run resumes where it stopped without losing or repeating
rows. Bounded replays end with ``drain``, which feeds one heartbeat row far in event time so
that every open window and timeout closes.
"""
