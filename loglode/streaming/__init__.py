"""Structured Streaming jobs: ingest, per-minute counts, first-seen hosts and scoring.

Sources are folders of collector files read with a fixed schema.  Every
sink is keyed by micro-batch id (a replayed batch overwrites its own
output), and every query keeps its progress in a checkpoint folder, so a
stopped job resumes with no row lost or written twice.
"""
