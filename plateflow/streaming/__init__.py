"""Structured Streaming jobs that keep results current as rows arrive.

Sources are file streams over table folders, read with declared schemas;
progress and state live in checkpoints below the shared folder, so a job
stopped at any point restarts without losing or double counting rows.
"""
