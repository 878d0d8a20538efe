"""Structured Streaming jobs that incrementally update output tables.

Each job takes a streaming DataFrame and a `folder` for its checkpoints and tables, and resumes from
there with exactly-once semantics. By default it processes all available data and stops; with a trigger
`interval` it keeps running. No job uses a watermark, because late ratings must never be dropped.
"""
