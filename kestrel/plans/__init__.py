"""Runnable jobs: each takes a session and the folder holding the tables (plus output paths)
and returns the result DataFrame, writing files where the job's purpose calls for it."""
