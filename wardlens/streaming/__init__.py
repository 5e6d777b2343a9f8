"""Structured Streaming jobs.

Each job monitors a directory for new files and incrementally updates its output tables. By default
it processes all available data, stops, and returns the table. Rerunning with the same
``output_dir`` resumes from the checkpoint. With ``every="1 minute"`` it keeps running at that
trigger interval.

Jobs don't use watermarks because late rows must never be dropped. Unbounded state, such as the
rows already seen, is stored in tables rather than in executor state.
"""
